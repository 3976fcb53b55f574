"""Approximate aggregations with known error bounds, using fixed-size sketches and samples."""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    count,
    explode,
    expm1,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    log1p,
    percentile_approx,
    row_number,
    sequence,
    shiftrightunsigned,
    xxhash64,
    year,
)

from gridlume.functions.clock import to_epoch_hour
from gridlume.functions.measures import is_complete, is_finite
from gridlume.operators.prepare import union_by_name
from gridlume.operators.statistics import drop_missing_country_or_time
from gridlume.runtime import materialise, materialized, pickle_module_by_value

pickle_module_by_value(__name__)

DEFAULT_APPROX_PERCENTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}

# 2 ** 14 HyperLogLog registers: 8 KB per sketch and a standard error of 0.8%.
_LOG_REGISTERS = 14

_ROWS_PER_MERGE = 250_000
_OVERSAMPLING_MARGIN = 200


def approximate_percentiles(
    readings: DataFrame,
    percentiles: Mapping[str, float] = DEFAULT_APPROX_PERCENTILES,
    rank_error: float = 0.002,
) -> DataFrame:
    """Estimate carbon percentiles per country and year, with a relative rank error of at most ``rank_error``."""
    estimates = percentile_approx(
        "carbon", list(percentiles.values()), round(1 / rank_error)
    )
    grouped = (
        drop_missing_country_or_time(readings)
        .where(is_finite("carbon"))
        .groupBy("country", "year")
    )
    return grouped.agg(
        count("*").alias("n_values"),
        *(estimates[i].alias(name) for i, name in enumerate(percentiles)),
    )


def build_zone_hour_sketches(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute a row count and a mergeable HyperLogLog sketch of distinct zone-hours per table, country and year."""
    labelled = [
        df.select(lit(name).alias("table"), "country", "zone_id", "ts")
        for name, df in tables.items()
    ]
    zone_hour_hash = xxhash64("zone_id", to_epoch_hour(col("ts")))
    return (
        union_by_name(*labelled)
        .dropna()
        .groupBy("table", "country", year("ts").alias("year"))
        .agg(
            count("*").alias("n_rows"),
            hll_sketch_agg(zone_hour_hash, _LOG_REGISTERS).alias("sketch"),
        )
    )


def estimate_zone_hours(sketches: DataFrame) -> DataFrame:
    """Estimate distinct zone-hours across all tables per country and year, plus yearly totals with a null country."""
    estimate = hll_sketch_estimate(hll_union_agg("sketch"))
    grouped = sketches.groupingSets([["country", "year"], ["year"]], "country", "year")
    return grouped.agg(F.sum("n_rows").alias("n_rows"), estimate.alias("zone_hours"))


def _misra_gries(
    batches: Iterator[pa.RecordBatch], n_counters: int
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's heavy-hitter (carbon, cfe) pairs, followed by its total row count.

    Each pair's two floats are packed into 64 bits. Counts are underestimated by at most ``n_rows / n_counters``.
    """
    pairs, counts = np.empty(0, np.int64), np.empty(0, np.int64)
    buffer, n_rows, n_merged = [], 0, 0

    def merge_buffer() -> tuple[np.ndarray, np.ndarray]:
        weights = np.concatenate([counts, np.ones(n_rows - n_merged)])
        unique_pairs, inverse_indices = np.unique(
            np.concatenate([pairs, *buffer]), return_inverse=True
        )
        totals = np.bincount(inverse_indices, weights).astype(np.int64)
        if len(totals) > n_counters:
            totals -= np.partition(totals, -n_counters - 1)[-n_counters - 1]
        return unique_pairs[totals > 0], totals[totals > 0]

    for batch in batches:
        # Adding zero normalises -0.0 to 0.0.
        floats = np.column_stack(
            [column.to_numpy() for column in batch.columns]
        ) + np.float32(0)
        buffer.append(floats.view(np.int64).ravel())
        n_rows += len(batch)
        if n_rows - n_merged >= _ROWS_PER_MERGE:
            (pairs, counts), buffer, n_merged = merge_buffer(), [], n_rows
    pairs, counts = merge_buffer()
    carbon, cfe = pairs.view(np.float32).reshape(-1, 2).T
    summary = pa.record_batch({"carbon": carbon, "cfe": cfe, "count": counts})
    yield summary
    yield pa.RecordBatch.from_pylist([{"count": n_rows}], schema=summary.schema)


def find_frequent_pairs(readings: DataFrame, support: float = 0.0005) -> DataFrame:
    """Find all (carbon, cfe) pairs whose frequency among complete readings is at least ``support``.

    Runs in a single pass: each task builds a Misra-Gries summary, and only the summaries are shuffled. Pairs below
    ``support / 2`` are never returned. ``est_count`` never overcounts, and undercounts by at most ``support / 8`` of
    the complete readings.
    """
    n_counters = round(8 / support)
    summaries = (
        readings.where(is_complete())
        .select("carbon", "cfe")
        .mapInArrow(
            lambda batches: _misra_gries(batches, n_counters),
            "carbon float, cfe float, count long",
        )
    )
    merged = materialise(
        summaries.groupBy("carbon", "cfe").agg(F.sum("count").alias("est_count"))
    )
    is_total = col("carbon").isNull()
    n_rows = merged.where(is_total).select("est_count").scalar()
    return merged.where(~is_total & (col("est_count") >= n_rows * (support * 3 / 4)))


def sample_country_years(
    readings: DataFrame, size: int = 200, seed: int = 0
) -> DataFrame:
    """Sample up to ``size`` rows with finite carbon per country and year, uniformly and without replacement.

    The rows with the smallest random keys are selected. Keys are exponentially distributed and hashed from the seed,
    ``record_id`` and duplicate index, so the sample is independent of file layout and partitioning. Renyi's spacings
    generate the keys of a record's duplicates in ascending order, so at most ``size`` are needed per record.

    A first pass counts each group's rows as ``n_values``. Only keys below a threshold derived from that count are
    sorted (Meng, 2013); the probability that too few remain is below 1e-40.
    """
    group_keys = ["country", "year"]
    n_copies = col("count")
    population = drop_missing_country_or_time(readings).where(is_finite("carbon"))
    group_sizes = materialized(
        population.groupBy(*group_keys).agg(count("*").alias("n_values"))
    )

    def exponential_spacing(copy_no: Column) -> Column:
        uniform = (
            shiftrightunsigned(
                xxhash64(lit(seed).cast("long"), "record_id", copy_no), 11
            )
            / 2.0**53
        )
        return -log1p(-uniform) / (n_copies - copy_no)

    def is_candidate(key: Column) -> Column:
        return -expm1(-key) * col("n_values") <= 2 * size + _OVERSAMPLING_MARGIN

    first_copy = lit(0)
    random_key = aggregate(
        sequence(first_copy, "copy_no"),
        lit(0.0),
        lambda acc, i: acc + exponential_spacing(i),
    )
    return (
        population.groupBy(*group_keys, "record_id", "zone_id", "ts", "carbon")
        .count()
        .join(group_sizes, group_keys)
        .where(is_candidate(exponential_spacing(first_copy)))
        .withColumn(
            "copy_no",
            explode(sequence(first_copy, least(n_copies, lit(size)).cast("int") - 1)),
        )
        .withColumn("draw", random_key)
        .withColumn(
            "position",
            row_number().over(
                Window.partitionBy(*group_keys).orderBy("draw", "record_id")
            ),
        )
        .where(col("position") <= size)
        .select(*group_keys, "n_values", "record_id", "zone_id", "ts", "carbon")
    )


def estimate_means(sample: DataFrame) -> DataFrame:
    """Return the sample's mean carbon per country and year, with the sample and population sizes."""
    grouped = sample.groupBy("country", "year", "n_values")
    return grouped.agg(
        count("*").alias("n_sampled"), avg("carbon").alias("est_avg_carbon")
    )
