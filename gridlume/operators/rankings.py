"""The highest and lowest months by mean carbon intensity and by mean carbon-free share."""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, row_number, when

from gridlume.operators.prepare import union_by_name

RANKING_SIZE = 5


class Ranking(NamedTuple):
    """The sort column and direction used to rank months."""

    mean: str
    ascending: bool

    def sort_key(self) -> Column:
        """Return an ascending sort key for this ranking. A null mean is treated as the lowest value."""
        value = coalesce(col(self.mean), lit(-math.inf))
        return value if self.ascending else -value


# The published rankings by name: carbon ("c") or carbon-free share ("cfe"), ascending ("a") or descending ("d").
RANKINGS = {
    "ca": Ranking("avg_carbon_intensity", ascending=True),
    "cd": Ranking("avg_carbon_intensity", ascending=False),
    "cfea": Ranking("avg_cfe", ascending=True),
    "cfed": Ranking("avg_cfe", ascending=False),
}


def get_top_months(
    monthly: DataFrame, ranking_name: str, size: int = RANKING_SIZE
) -> DataFrame:
    """Return the top ``size`` months of one ranking in rank order, breaking ties by earliest month."""
    return monthly.orderBy(RANKINGS[ranking_name].sort_key(), "year", "month").limit(
        size
    )


def _case_by_ranking(build_expr: Callable[[Ranking], Column]) -> Column:
    """Build an expression per ranking and select the one matching each row's ``ranking`` column."""
    return coalesce(
        *(
            when(col("ranking") == name, build_expr(ranking))
            for name, ranking in RANKINGS.items()
        )
    )


def with_positions(entries: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Add each month's 1-based ``position``, partitioned by the ``within`` columns and ``ranking``."""
    sort_key = _case_by_ranking(Ranking.sort_key)
    window = Window.partitionBy(*within, "ranking").orderBy(sort_key, "year", "month")
    other_cols = [name for name in entries.columns if name not in (*within, "ranking")]
    return entries.select(
        *within, "ranking", row_number().over(window).alias("position"), *other_cols
    )


def _explode_rankings(monthly: DataFrame, skip_missing: bool = False) -> DataFrame:
    """Explode each month into one row per ranking, with the ``mean`` that the ranking sorts by."""
    entries = monthly.withColumn("ranking", explode(lit(list(RANKINGS))))
    entries = entries.withColumn(
        "mean", _case_by_ranking(lambda ranking: col(ranking.mean))
    )
    return entries.where(col("mean").isNotNull()) if skip_missing else entries


def rank_months(
    monthly: DataFrame,
    within: Sequence[str] = (),
    size: int = RANKING_SIZE,
    skip_missing: bool = False,
) -> DataFrame:
    """Compute all four rankings for each ``within`` group, evaluating ``monthly`` only once.

    If ``skip_missing`` is set, a month is excluded from any ranking for which its mean is null.
    """
    return (
        with_positions(_explode_rankings(monthly, skip_missing), within)
        .where(col("position") <= size)
        .drop("mean")
    )


def compare_rankings(size: int = RANKING_SIZE, **versions: DataFrame) -> DataFrame:
    """Return the months in the top ``size`` of any named version, with their position and mean in each version."""
    monthly = union_by_name(
        *(means.withColumn("version", lit(name)) for name, means in versions.items())
    )
    pivot_aggs = [
        F.max(when(col("version") == name, col(metric))).alias(f"{name}_{metric}")
        for name in versions
        for metric in ("position", "mean")
    ]
    by_month = with_positions(_explode_rankings(monthly), within=["version"]).groupBy(
        "ranking", "year", "month"
    )
    return (
        by_month.agg(*pivot_aggs, F.min("position").alias("best"))
        .where(col("best") <= size)
        .drop("best")
    )
