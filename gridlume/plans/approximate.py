"""Approximate queries with bounded error, for data too large to sort or count exactly."""

from pyspark.sql import DataFrame, SparkSession

from gridlume.operators import sketches
from gridlume.runtime import new_work_folder
from gridlume.sources import tables
from gridlume.sources.formats import save_table


def approx_yearly_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate carbon percentiles per country and year in a single pass, without sorting.

    The 5th, 50th, 95th and 99th percentiles are observed values with a rank error of at most 0.2% of the group size.
    """
    return sketches.approximate_percentiles(tables.readings(spark, data_dir))


def approx_distinct_zone_hours(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Estimate the number of distinct zone-hours across the readings and the feed.

    Writes a HyperLogLog sketch per table, country and year to ``sketches``, then merges them. Returns one row per
    country and year, plus a total per year with a null country. The standard error is 0.8%.
    """
    inputs = {
        "readings": tables.readings(spark, data_dir),
        "reading_feed": tables.read_feed(spark, data_dir),
    }
    path = f"{destination or new_work_folder(spark, 'zone-hours')}/sketches"
    return sketches.estimate_zone_hours(
        save_table(sketches.build_zone_hour_sketches(inputs), path)
    )


def approx_frequent_values(
    spark: SparkSession, data_dir: str, support: float = 0.0005
) -> DataFrame:
    """Find pairs of carbon and carbon-free share frequent enough to suggest a source's fallback values.

    Returns every pair whose frequency among complete readings is at least ``support``, and none below ``support / 2``.
    ``est_count`` may slightly undercount but never overcounts.
    """
    return sketches.find_frequent_pairs(tables.readings(spark, data_dir), support)


def sampled_yearly_means(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    size: int = 200,
    seed: int = 0,
) -> DataFrame:
    """Estimate mean carbon per country and year from a small stratified random sample, for previews.

    Writes up to ``size`` rows per group to ``sample``. The sample is deterministic for the same input and ``seed``.
    """
    sample = sketches.sample_country_years(tables.readings(spark, data_dir), size, seed)
    return sketches.estimate_means(
        save_table(sample, f"{destination or new_work_folder(spark, 'preview')}/sample")
    )
