"""Check that approximate results stay within their documented error bounds."""

from collections import Counter
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridlume.operators import sketches
from gridlume.plans import approximate
from gridlume.plans import shared_sql as sql
from gridlume.sources import tables
from tests.compare import assert_same_rows, run_sql
from tests.rows import make_reading, to_sorted_tuples, write_tables

CARBON_BY_GROUP_SQL = f"""
SELECT country, year, list(carbon) AS carbon FROM {sql.READINGS_WITH_COUNTRY_AND_TIME} WHERE isfinite(carbon) GROUP BY ALL"""


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def get_carbon_by_group(data_dir: str) -> dict[tuple, np.ndarray]:
    groups = run_sql(CARBON_BY_GROUP_SQL, data_dir).to_pylist()
    return {
        (group["country"], group["year"]): np.array(group["carbon"]) for group in groups
    }


def test_percentiles_are_input_values_within_one_percent_rank_error(spark, data_dir):
    groups = get_carbon_by_group(data_dir)
    for row in approximate.approx_yearly_percentiles(spark, data_dir).collect():
        values = groups.pop((row.country, row.year))
        assert row.n_values == len(values)
        assert row.p05 <= row.p50 <= row.p95 <= row.p99
        for name, quantile in sketches.DEFAULT_APPROX_PERCENTILES.items():
            assert row[name] in values
            assert (values < row[name]).mean() <= quantile + 0.01
            assert (values <= row[name]).mean() >= quantile - 0.01
    assert not groups


def test_distinct_zone_hours_are_within_five_percent(spark, data_dir):
    exact_sql = f"""
    SELECT country, year, count(*) AS n_rows, count(DISTINCT (zone_id, hour)) AS zone_hours
    FROM (SELECT country, year, zone_id, hour FROM {sql.READINGS}
          UNION ALL SELECT country, year(ts), zone_id, date_trunc('hour', ts) FROM reading_feed)
    WHERE COLUMNS(*) IS NOT NULL GROUP BY year, ROLLUP (country)"""
    groups = {
        (row["country"], row["year"]): row
        for row in run_sql(exact_sql, data_dir).to_pylist()
    }
    for row in approximate.approx_distinct_zone_hours(spark, data_dir).collect():
        expected = groups.pop((row.country, row.year))
        assert (row.n_rows, row.zone_hours) == (
            expected["n_rows"],
            pytest.approx(expected["zone_hours"], rel=0.05, abs=2),
        )
    assert not groups


def assert_frequency_estimates(result_rows, exact_counts: Counter):
    estimates = {(carbon, cfe): count for carbon, cfe, count in result_rows}
    assert len(estimates) == len(result_rows)
    assert {
        pair
        for pair, count in exact_counts.items()
        if count >= 0.0005 * exact_counts.total()
    } <= set(estimates)
    for pair, estimate in estimates.items():
        assert exact_counts[pair] >= 0.00025 * exact_counts.total()
        assert 0 <= exact_counts[pair] - estimate <= 0.0005 / 8 * exact_counts.total()


def test_frequent_pairs(spark, odd_dir):
    pairs = run_sql(
        f"SELECT carbon, cfe FROM {sql.READINGS} WHERE isfinite(carbon) AND isfinite(cfe)",
        odd_dir,
    )
    exact_counts = Counter(zip(*pairs.to_pydict().values()))
    assert_frequency_estimates(
        to_sorted_tuples(approximate.approx_frequent_values(spark, odd_dir)),
        exact_counts,
    )


def test_frequent_pairs_when_cardinality_exceeds_sketch_capacity(spark):
    carbon_expr = "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 1200 = 1 THEN -2 WHEN id % 4500 = 2 THEN -3 ELSE id END"
    pairs_df = spark.range(0, 720_000, numPartitions=2).selectExpr(
        f"float({carbon_expr}) AS carbon", "float(1) AS cfe"
    )
    (rare_value, _, n_rare), (hot_value, _, n_hot) = to_sorted_tuples(
        sketches.find_frequent_pairs(pairs_df)
    )
    assert (rare_value, hot_value) == (-2, -1)
    assert 600 - 45 <= n_rare <= 600
    assert 240_000 - 45 <= n_hot <= 240_000


def test_sampled_means_are_within_margin_of_error(spark, data_dir):
    groups = get_carbon_by_group(data_dir)
    for row in approximate.sampled_yearly_means(spark, data_dir).collect():
        values = groups.pop((row.country, row.year))
        assert (row.n_values, row.n_sampled) == (len(values), min(len(values), 200))
        margin = 4 * values.std() / np.sqrt(200) if len(values) > 200 else 1e-9
        assert row.est_avg_carbon == pytest.approx(values.mean(), abs=margin)
    assert not groups


def test_sample_depends_on_seed_but_not_file_layout(spark, odd_dir, tmp_path):
    readings_df = tables.readings(spark, odd_dir)
    sample_df = sketches.sample_country_years(readings_df, size=20, seed=1)
    tables.scan_table(spark, odd_dir, "readings").repartition(5).write.parquet(
        f"{tmp_path}/readings.parquet"
    )
    assert_same_rows(
        sketches.sample_country_years(
            tables.readings(spark, str(tmp_path)), size=20, seed=1
        ),
        sample_df,
    )
    assert to_sorted_tuples(
        sketches.sample_country_years(readings_df, size=20, seed=2), "record_id"
    ) != to_sorted_tuples(sample_df, "record_id")


def test_duplicate_records_are_sampled_as_separate_rows(spark, tmp_path):
    """Sampling 10 of 30 rows, 10 of which are duplicates, should give a hypergeometric duplicate count."""
    rows = [
        make_reading(
            datetime(2024, 1, 1),
            float(i < 10),
            country=str(group),
            record_id=100 * group + max(i, 9),
        )
        for group in range(600)
        for i in range(30)
    ]
    sample_df = sketches.sample_country_years(
        tables.readings(spark, write_tables(tmp_path, readings=rows)), size=10
    )
    duplicate_counts = np.array(
        to_sorted_tuples(
            sample_df.groupBy("country").agg(F.sum("carbon").alias("copies")), "copies"
        )
    )
    assert duplicate_counts.mean() == pytest.approx(10 / 3, abs=0.2)
    assert duplicate_counts.var() == pytest.approx(
        10 * (1 / 3) * (2 / 3) * (20 / 29), abs=0.35
    )
