from datetime import datetime

import pytest
from pyspark.errors import SparkRuntimeException

from gridlume.jobs.analysis import MONTHLY_SCHEMA, YEARLY_SCHEMA
from gridlume.jobs.serve import yearly_dashboard
from gridlume.operators import dashboards, statistics
from gridlume.operators.rankings import rank_months, get_top_months
from gridlume.plans import reports
from gridlume.sources.documents import JsonFolderStore
from tests.rows import (
    INF,
    NAN,
    make_reading,
    make_readings_df,
    to_sorted_tuples,
    write_tables,
)

# The published yearly statistics: country, year, then minimum, maximum and mean of carbon and of the carbon-free share.
PUBLISHED_YEARS = [
    ("Italy", 2021, 121.24, 439.06, 280.0842455580899, 15.41, 77.02, 46.30593152242164),
    (
        "Italy",
        2022,
        121.38,
        447.33,
        321.61797585073674,
        13.93,
        77.44,
        41.24412671833822,
    ),
    ("Italy", 2023, 74.44, 429.93, 251.81946459643916, 20.39, 85.02, 51.59605707251318),
    ("Italy", 2024, 50.18, 345.65, 207.29918953977213, 20.9, 90.26, 57.43182830146102),
    ("Sweden", 2021, 1.5, 55.07, 5.946325342418397, 92.8, 99.65, 98.96241098430059),
    ("Sweden", 2022, 0.54, 50.58, 3.8758230581607447, 94.16, 99.97, 99.5517225265503),
    ("Sweden", 2023, 0.31, 51.57, 3.903308219932122, 94.12, 99.98, 99.52559933597094),
    ("Sweden", 2024, 0.25, 45.61, 3.726148680775326, 94.27, 99.98, 99.55792811833227),
]

# Italy's published monthly means (year, month, carbon, carbon-free share) for the months that appear in a ranking.
ITALIAN_MONTHS = [
    (2021, 11, 346.73, 33.08),
    (2021, 12, 329.30, 37.87),
    (2022, 1, 326.95, 36.60),
    (2022, 2, 330.49, 38.98),
    (2022, 3, 347.36, 35.82),
    (2022, 10, 335.78, 39.17),
    (2022, 12, 360.52, 35.84),
    (2023, 5, 203.49, 59.88),
    (2024, 3, 192.85, 60.92),
    (2024, 4, 170.67, 66.25),
    (2024, 5, 158.24, 68.99),
    (2024, 6, 171.98, 65.49),
    (2024, 7, 200.60, 57.94),
]
ITALIAN_RANKINGS = {
    "ca": [(2024, 5), (2024, 4), (2024, 6), (2024, 3), (2024, 7)],
    "cd": [(2022, 12), (2022, 3), (2021, 11), (2022, 10), (2022, 2)],
    "cfea": [(2021, 11), (2022, 3), (2022, 12), (2022, 1), (2021, 12)],
    "cfed": [(2024, 5), (2024, 4), (2024, 6), (2024, 3), (2023, 5)],
}


def get_ranked_months(monthly_df, **options) -> dict[str, list[tuple]]:
    rankings = {}
    for ranking, _, year, month in to_sorted_tuples(
        rank_months(monthly_df, **options), "ranking", "position", "year", "month"
    ):
        rankings.setdefault(ranking, []).append((year, month))
    return rankings


def test_published_rankings_are_reproduced(spark):
    monthly_df = spark.createDataFrame(ITALIAN_MONTHS, MONTHLY_SCHEMA)
    assert get_ranked_months(monthly_df) == ITALIAN_RANKINGS
    for name, months in ITALIAN_RANKINGS.items():
        assert [
            (row.year, row.month) for row in get_top_months(monthly_df, name).collect()
        ] == months


def test_null_mean_ranks_lowest_and_ties_resolve_to_earlier_month(spark):
    months = [
        (2022, 1, 5.0, 1.0),
        (2021, 12, 5.0, 1.0),
        (None, None, 5.0, 1.0),
        (2023, 1, None, 1.0),
    ]
    monthly_df = spark.createDataFrame(months, MONTHLY_SCHEMA)
    tied_months = [(None, None), (2021, 12), (2022, 1)]
    rankings = get_ranked_months(monthly_df)
    assert (rankings["ca"], rankings["cd"]) == (
        [(2023, 1), *tied_months],
        [*tied_months, (2023, 1)],
    )
    assert get_ranked_months(monthly_df, skip_missing=True)["ca"] == tied_months


def test_missing_values_are_skipped_per_measure(spark):
    ts_2021 = datetime(2021, 12, 31, 23)
    ts_2022 = datetime(2022, 1, 1)
    rows = [
        make_reading(ts_2021, -10, NAN),
        make_reading(ts_2021, 30, None),
        make_reading(ts_2021, INF, -INF),
        make_reading(ts_2022, 7, 8),
        make_reading(None),
    ]
    assert to_sorted_tuples(statistics.yearly_stats(make_readings_df(spark, rows))) == [
        ("Italy", None, 100, 100, 100, 50, 50, 50),
        ("Italy", 2021, -10, 30, 10, None, None, None),
        ("Italy", 2022, 7, 7, 7, 8, 8, 8),
    ]


def test_yearly_stats_are_sorted_by_key_with_nulls_first(spark, odd_dir):
    keys = [
        (row.country, row.year)
        for row in reports.yearly_stats(spark, odd_dir).collect()
    ]
    assert keys == sorted(
        keys, key=lambda key: [(part is not None, part) for part in key]
    )


@pytest.mark.parametrize("missing", [None, NAN])
def test_strict_stats_raise_on_missing_measure_when_only_count_is_selected(
    spark, missing
):
    incomplete_df = make_readings_df(
        spark, [make_reading(datetime(2021, 1, 1), cfe=missing)]
    )
    with pytest.raises(SparkRuntimeException, match="both measures"):
        statistics.compute_strict_stats(incomplete_df, ["year"]).select(
            "n_readings"
        ).collect()


def test_incomplete_readings_are_quarantined(spark, tmp_path):
    ts = datetime(2021, 1, 1)
    rows = [
        make_reading(ts, record_id=1),
        make_reading(ts, NAN, None, record_id=2),
        make_reading(ts, 5, INF, record_id=3),
    ]
    result_df = reports.yearly_stats_strict(
        spark, write_tables(tmp_path, readings=rows), str(tmp_path / "out")
    )
    assert to_sorted_tuples(result_df, "n_readings", "avg_carbon_intensity") == [
        (1, 100)
    ]
    quarantine_df = spark.read.parquet(str(tmp_path / "out" / "quarantine"))
    assert to_sorted_tuples(quarantine_df, "record_id", "reasons") == [
        (2, "no_carbon,no_cfe"),
        (3, "no_cfe"),
    ]


def test_time_range_filters_on_period_start_not_reading_timestamp(spark):
    rows = [
        make_reading(datetime(2024, 12, 31, 23)),
        make_reading(datetime(2025, 12, 1)),
        make_reading(datetime(2020, 12, 31)),
    ]
    assert to_sorted_tuples(
        dashboards.get_series_in_range(make_readings_df(spark, rows)),
        "grain",
        "timestamp",
    ) == [
        ("month", datetime(2024, 12, 1)),
        ("year", datetime(2024, 1, 1)),
        ("year", datetime(2025, 1, 1)),
    ]


def test_yearly_dashboard_returns_published_means(spark, tmp_path):
    store = JsonFolderStore(str(tmp_path))
    store.write(spark.createDataFrame(PUBLISHED_YEARS, YEARLY_SCHEMA), "query_1")
    assert to_sorted_tuples(yearly_dashboard(spark, store)) == [
        (panel, row[0], datetime(row[1], 1, 1), row[mean_index])
        for panel, mean_index in (("carbon", 4), ("cfe", 7))
        for row in PUBLISHED_YEARS
    ]
