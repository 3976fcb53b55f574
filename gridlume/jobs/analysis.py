"""The two standard queries, computed from a single scan.

Query 1: the min, max and mean of both measures per country and year. Query 2: one country's monthly means
and its highest- and lowest-ranked months.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from gridlume.defaults import FOCUS_COUNTRY, MONTHLY_RESULT, YEARLY_RESULT
from gridlume.operators.prepare import prepare
from gridlume.operators.rankings import rank_months
from gridlume.operators.summaries import (
    merged_extremes_and_means,
    merged_means,
    summarise,
)
from gridlume.runtime import materialise, run_concurrently
from gridlume.schema import REQUIRED_COLUMNS
from gridlume.sources.datasets import get_dataset_path, load_datasets, write_dataset
from gridlume.sources.formats import FORMATS, format_of

YEARLY_SCHEMA = (
    "country string, year int, min_carbon_intensity float, max_carbon_intensity float, avg_carbon_intensity double, "
    "min_cfe float, max_cfe float, avg_cfe double"
)
MONTHLY_SCHEMA = "year int, month int, avg_carbon_intensity double, avg_cfe double"


def compute_yearly_and_monthly_stats(
    readings_df: DataFrame, in_focus: Column, within: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Compute yearly statistics for all readings and monthly means for those ``in_focus``, grouped by ``within``.

    Both derive from the same checkpointed monthly summaries, so they can be written repeatedly without rescanning
    the input.
    """
    return merge_monthly_summaries(
        materialise(compute_monthly_summaries(readings_df, in_focus, within)), within
    )


def compute_monthly_summaries(
    readings_df: DataFrame, in_focus: Column, within: Sequence[str] = ()
) -> DataFrame:
    """Compute the partial aggregates that both queries need, per country and month."""
    return summarise(
        readings_df, *within, in_focus.alias("in_focus"), "country", "year", "month"
    )


def merge_monthly_summaries(
    summaries_df: DataFrame, within: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Roll up the output of ``compute_monthly_summaries`` into yearly statistics and ``in_focus`` monthly means."""
    yearly_df = summaries_df.groupBy(*within, "country", "year").agg(
        *merged_extremes_and_means()
    )
    monthly_df = (
        summaries_df.where("in_focus")
        .groupBy(*within, "year", "month")
        .agg(*merged_means())
    )
    return yearly_df, monthly_df


def union_results(
    yearly_df: DataFrame, rankings_df: DataFrame, monthly_df: DataFrame | None = None
) -> DataFrame:
    """Union all results, with ``output`` as the discriminator column. Missing columns are filled with null."""
    combined_df = yearly_df.withColumn("output", lit(YEARLY_RESULT))
    combined_df = combined_df.unionByName(
        rankings_df.withColumnRenamed("ranking", "output"), allowMissingColumns=True
    )
    if monthly_df is not None:
        combined_df = combined_df.unionByName(
            monthly_df.withColumn("output", lit(MONTHLY_RESULT)),
            allowMissingColumns=True,
        )
    country_index = yearly_df.columns.index("country")
    group_cols = yearly_df.columns[:country_index]
    stat_cols = yearly_df.columns[country_index + 2 :]
    return combined_df.select(
        *group_cols, "output", "position", "country", "year", "month", *stat_cols
    )


def compare_formats(
    readings_df: DataFrame,
    base_path: str,
    formats: Sequence[str] = FORMATS,
    country: str = FOCUS_COUNTRY,
) -> DataFrame:
    """Write the readings in each format under ``base_path`` and run both queries on each copy.

    Identical results across formats show that each one preserves the data the reports depend on.
    """
    spark = readings_df.sparkSession
    paths = [get_dataset_path("readings", file_format) for file_format in formats]
    run_concurrently(
        spark,
        [
            partial(
                write_dataset, readings_df.select(*REQUIRED_COLUMNS), base_path, path
            )
            for path in paths
        ],
    )
    loaded_df = load_datasets(spark, base_path, paths, prepare, format=format_of)
    yearly_df, monthly_df = compute_yearly_and_monthly_stats(
        loaded_df, col("country") == country, within=["format"]
    )
    return union_results(yearly_df, rank_months(monthly_df, within=["format"]))
