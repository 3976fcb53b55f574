"""Task count scales with input size while the data per task stays bounded."""

import math
import random
import re
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, spark_partition_id

from gridlume import runtime
from gridlume.functions.clock import BLOCK_HOURS, EPOCH
from gridlume.operators.anomalies import find_largest_ramps
from gridlume.operators.current import get_latest_per_split, current_readings
from gridlume.operators.timeline import get_current_with_overlap
from gridlume.plans.quality import reconcile_feed
from gridlume.sources import tables
from tests.rows import (
    HOUR,
    NAN,
    make_message,
    make_reading,
    make_readings_df,
    to_sorted_tuples,
    write_tables,
)

N_HOURS = 20


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(runtime, "STORED_BYTES_PER_TASK", 10_000)


def write_zones(data_dir: Path, n_zones: int) -> str:
    """Write a readings table and a feed with one matching message per reading."""
    rng = random.Random(0)
    start = datetime(2024, 1, 1)
    readings = []
    messages = []
    for i in range(n_zones * N_HOURS):
        zone = str(i // N_HOURS)
        ts = start + i % N_HOURS * HOUR
        carbon = rng.random()
        readings.append(make_reading(ts, carbon, zone_id=zone, record_id=i))
        messages.append(make_message(i, ts, carbon, zone_id=zone))
    data_dir.mkdir()
    return write_tables(data_dir, readings=readings, reading_feed=messages)


def count_rows_per_partition(df: DataFrame) -> list[int]:
    return [size for _, size in df.groupBy(spark_partition_id()).count().collect()]


@pytest.mark.parametrize(
    "resolve", [current_readings, lambda df: get_current_with_overlap(df, before=1)]
)
def test_current_readings_partition_size_stays_bounded(spark, tmp_path, resolve):
    small_input_counts, large_input_counts = (
        count_rows_per_partition(
            resolve(
                tables.readings(spark, write_zones(tmp_path / str(n_zones), n_zones))
            )
        )
        for n_zones in (300, 1500)
    )
    assert (sum(small_input_counts), sum(large_input_counts)) == (
        300 * N_HOURS,
        1500 * N_HOURS,
    )
    assert max(large_input_counts) < 2 * max(small_input_counts)


def test_reconcile_feed_partition_size_stays_bounded(spark, tmp_path, capsys):
    def measure_hours_per_task(n_zones: int) -> float:
        audit_df = reconcile_feed(spark, write_zones(tmp_path / str(n_zones), n_zones))
        audit_df.explain()
        plan = capsys.readouterr().out
        assert not re.search("Aggregate|Sort", plan.rpartition("Exchange")[2])
        assert (
            to_sorted_tuples(audit_df.drop("zone_id"))
            == [(0, 0, 0, N_HOURS, 0, None)] * n_zones
        )
        _, *shuffle_partition_counts = re.findall(
            r"Exchange hashpartitioning\(.*, (\d+)\)", plan
        )
        return n_zones * N_HOURS / min(map(int, shuffle_partition_counts))

    assert measure_hours_per_task(1500) < 2 * measure_hours_per_task(300)


def test_partition_estimate_counts_only_input_files_and_handles_special_characters(
    spark, tmp_path
):
    data_dir = tmp_path / "a b+c 50%"
    readings_df = tables.readings(spark, write_zones(data_dir, 1500))
    assert runtime.estimate_num_partitions(readings_df) == math.ceil(
        (data_dir / "readings.parquet").stat().st_size / 10_000
    )


@pytest.mark.parametrize(("most", "expected"), [(5, 8), (20, 20)])
def test_partition_estimate_is_capped_unless_session_setting_is_higher(
    spark, tmp_path, monkeypatch, most, expected
):
    monkeypatch.setattr(runtime, "MOST_SIZED_PARTITIONS", most)
    assert (
        runtime.estimate_num_partitions(
            tables.readings(spark, write_zones(tmp_path / "data", 1500))
        )
        == expected
    )


def test_hot_key_is_reduced_to_one_row_per_split(spark):
    versions_df = spark.range(0, 4000, numPartitions=4).withColumn("key", col("id") % 1)
    assert to_sorted_tuples(
        get_latest_per_split(versions_df, ["key"], "id", ["key"]), "id"
    ) == [(999,), (1999,), (2999,), (3999,)]


def test_correction_at_block_boundary_propagates_to_next_block(spark):
    boundary = EPOCH + 200 * BLOCK_HOURS * HOUR
    originals = [
        make_reading(ts, carbon, zone_id=zone)
        for zone in "AB"
        for ts, carbon in ((boundary - HOUR, 10.0), (boundary, 50.0))
    ]
    corrections = [
        make_reading(boundary - HOUR, 20.0, zone_id="A"),
        make_reading(boundary - HOUR, NAN, zone_id="B"),
    ]
    assert to_sorted_tuples(
        find_largest_ramps(make_readings_df(spark, originals + corrections)),
        "zone_id",
        "ramp",
    ) == [("A", 30.0)]
