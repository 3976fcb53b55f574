"""Test the run time CSV export. All timings in this file are synthetic."""

import pytest

from gridlume.jobs.run_times import export_run_times
from tests.rows import to_sorted_tuples


def test_single_csv_is_written_and_read_by_multiple_tasks(spark, tmp_path):
    columns = (
        "id AS query_no",
        "string(spark_partition_id()) AS tipo",
        "repeat('x', 1000) AS formato",
    )
    timings_df = spark.range(12_000, numPartitions=4).selectExpr(
        *columns, "0.5d AS load_time", "2d AS exec_time"
    )
    result_df = export_run_times(spark, timings_df, str(tmp_path))
    assert to_sorted_tuples(result_df, "query_no", "tipo") == [
        (i, str(i // 3000)) for i in range(12_000)
    ]
    assert result_df.rdd.getNumPartitions() > 1
    (csv_path,) = tmp_path.rglob("*.csv")
    assert csv_path.read_text().count("Query,Tipo") == 1 and list(
        tmp_path.iterdir()
    ) == [csv_path.parent]


@pytest.mark.parametrize("labels", [[], ["", ' a,"b" '], ["a\nb", "c"]])
def test_export_overwrites_previous_output_and_preserves_strings(
    spark, tmp_path, labels
):
    export_run_times(spark, [(9, "df", "csv", 1.0, 1.0)], str(tmp_path))
    timings = [(i, label, "csv", 0.1, 2.0) for i, label in enumerate(labels)]
    assert to_sorted_tuples(export_run_times(spark, timings, str(tmp_path))) == timings
    assert len(list(tmp_path.rglob("*.csv"))) == 1
