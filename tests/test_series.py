"""Test per-zone hourly time series operations, especially across time block boundaries."""

import random
from datetime import datetime

import pytest
from pyspark.sql.functions import col, lit

from gridlume.functions.clock import BLOCK_HOURS
from gridlume.operators import copies, coverage, hourly, runs
from gridlume.plans import countries, zones
from tests.compare import assert_same_rows, run_sql
from tests.odd_tables import BLOCK_BOUNDARY
from tests.rows import (
    HOUR,
    NAN,
    make_reading,
    make_readings_df,
    make_series,
    to_sorted_tuples,
    write_tables,
)


def add_record_ids(rows: list[dict]) -> list[dict]:
    return [{**row, "record_id": record_id} for record_id, row in enumerate(rows)]


def test_runs_are_merged_across_block_boundaries(spark):
    n_hours = 2 * BLOCK_HOURS + 5
    start = BLOCK_BOUNDARY - 3 * HOUR
    readings_df = make_readings_df(spark, make_series(start, [7.0] * n_hours, cfe=90.0))
    expected_run = ("A", start, start + (n_hours - 1) * HOUR, n_hours)
    assert to_sorted_tuples(runs.find_stuck_runs(readings_df)) == [(*expected_run, 7.0)]
    assert to_sorted_tuples(runs.find_clean_energy_runs(readings_df)) == [
        (*expected_run, 90.0, 90.0)
    ]


def test_run_ends_at_missing_hour_correction_or_value_change(spark):
    start = BLOCK_BOUNDARY - 6 * HOUR
    rows = make_series(
        start, [1.0] * 6 + [2.0] * 6 + [0.0] * 6 + [3.0] * 11 + [4.0] * 11
    )
    del rows[23]
    rows.append(make_reading(start + 34.5 * HOUR, NAN))
    assert to_sorted_tuples(
        runs.find_stuck_runs(make_readings_df(spark, rows)), "carbon", "n_hours"
    ) == [(1, 6), (2, 6)]


def test_detects_outage_spanning_decades(spark):
    first_ts = datetime(1969, 12, 31, 23, 30)
    last_ts = datetime(2021, 1, 1)
    gap_start = datetime(1970, 1, 1)
    outages_df = coverage.find_outages(
        make_readings_df(
            spark,
            [
                make_reading(first_ts),
                make_reading(last_ts, None, None),
                make_reading(last_ts + HOUR),
            ],
        )
    )
    assert to_sorted_tuples(outages_df) == [
        ("A", gap_start, last_ts - HOUR, (last_ts - gap_start) // HOUR)
    ]


@pytest.mark.parametrize("hours_before_edge", [1, 4, 7])
def test_interpolates_gaps_up_to_six_hours(spark, hours_before_edge):
    start = BLOCK_BOUNDARY - hours_before_edge * HOUR
    rows = [
        make_reading(start, 0),
        make_reading(start + HOUR, NAN),
        make_reading(start + 7 * HOUR, 70),
        make_reading(start + 15 * HOUR, 0),
    ]
    interpolated_df = hourly.interpolate_gaps(make_readings_df(spark, rows))
    assert to_sorted_tuples(interpolated_df) == [
        ("A", start + step * HOUR, 10.0 * step, 6) for step in range(1, 7)
    ]


def test_extreme_value_does_not_corrupt_later_rolling_means(spark, tmp_path):
    values = [0.1 * i for i in range(500)]
    values[20], values[190], values[191] = 3e38, -1e12, NAN
    data_dir = write_tables(
        tmp_path,
        readings=add_record_ids(make_series(BLOCK_BOUNDARY - 200 * HOUR, values)),
    )
    assert_same_rows(
        zones.rolling_means(spark, data_dir), run_sql(zones.ROLLING_MEANS_SQL, data_dir)
    )


def test_extreme_value_does_not_corrupt_its_peer_mean(spark, tmp_path):
    rows = [
        make_reading(BLOCK_BOUNDARY, carbon, zone_id=zone)
        for zone, carbon in {"A": 3e38, "B": 0.1, "C": 0.2}.items()
    ]
    data_dir = write_tables(tmp_path, readings=add_record_ids(rows))
    assert_same_rows(
        zones.zone_vs_country(spark, data_dir),
        run_sql(zones.ZONE_VS_COUNTRY_SQL, data_dir),
    )


def test_duplicate_zones_require_bitwise_equality_except_signed_zero(spark):
    hourly_values = [float(hour) for hour in range(24)]
    values_by_zone = {
        "A": hourly_values,
        "B": [-0.0, *hourly_values[1:]],
        "C": [0.0, 1 + 2**-23, *hourly_values[2:]],
    }
    rows = [
        row
        for zone, carbon in values_by_zone.items()
        for row in make_series(BLOCK_BOUNDARY, carbon, zone_id=zone)
    ]
    assert to_sorted_tuples(
        copies.find_duplicate_zone_groups(make_readings_df(spark, rows))
    ) == [("A", "A", 2), ("B", "A", 2), ("C", "C", 1)]


def test_downsampling_is_idempotent(spark):
    rng = random.Random(0)
    downsampled_df = hourly.downsample_weekly(
        make_readings_df(
            spark, make_series(BLOCK_BOUNDARY, [rng.randrange(9) for _ in range(400)])
        )
    )
    rerun_df = hourly.downsample_weekly(
        downsampled_df.withColumns({"ts": col("hour"), "record_id": lit(1)})
    )
    assert_same_rows(rerun_df, downsampled_df)


def test_percentiles_are_exact_across_float_range(spark, tmp_path):
    rng = random.Random(0)
    wide_values = [rng.choice([-1, 1]) * 2 ** rng.uniform(-149, 60) for _ in range(400)]
    narrow_values = [300 + rng.randrange(40) / 1000 for _ in range(400)]
    groups = {
        "wide": wide_values,
        "narrow": narrow_values,
        "one": [5.0],
        "zeros": [-1e-45, -0.0, 0.0, 1e-45],
    }
    rows = [
        row
        for country, values in groups.items()
        for row in make_series(BLOCK_BOUNDARY, values, country=country)
    ]
    data_dir = write_tables(tmp_path, readings=add_record_ids(rows))
    assert_same_rows(
        countries.yearly_percentiles(spark, data_dir),
        run_sql(countries.YEARLY_PERCENTILES_SQL, data_dir),
    )


def test_correlation_is_null_when_series_is_constant_in_overlapping_hours(
    spark, tmp_path
):
    start = BLOCK_BOUNDARY - 12 * HOUR
    values = {
        "flat": [0.1] * 24 + [9.0],
        "rising": range(24),
        "step": [5.0] * 12 + [1.0] * 12,
        "short": range(23),
    }
    rows = [
        row
        for country, carbon in values.items()
        for row in make_series(start, carbon, country=country)
    ]
    country_rows = [{"country": name, "dataset": name} for name in values]
    result_df = countries.country_correlations(
        spark,
        write_tables(tmp_path, readings=add_record_ids(rows), countries=country_rows),
    )
    assert to_sorted_tuples(result_df) == [
        ("flat", "rising", 24, None),
        ("flat", "step", 24, None),
        ("rising", "step", 24, pytest.approx(-0.866778)),
    ]
