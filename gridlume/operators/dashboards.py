"""Time series for the dashboards, as views over the yearly statistics and the monthly means."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from gridlume.defaults import COMPARED_COUNTRIES, MONTHLY_TIME_RANGE, YEARLY_TIME_RANGE
from gridlume.functions.clock import instant, period_start
from gridlume.functions.rows import explode_variants
from gridlume.operators.statistics import drop_missing_country_or_time
from gridlume.operators.summaries import merged_means, summarise
from gridlume.schema import MEASURES

TimeRange = tuple[datetime, datetime]

# Legend labels for the monthly dashboard's two panels.
MONTHLY_LABELS = {"carbon": "carbon intensity", "cfe": ""}


def _unpivot_to_panels(
    results: DataFrame, labels: dict[str, Column | str], timestamp: Column
) -> DataFrame:
    return results.select(
        explode_variants(
            {
                "panel": panel,
                "label": label,
                "timestamp": timestamp,
                "value": col(f"avg_{MEASURES[panel]}"),
            }
            for panel, label in labels.items()
        )
    )


def build_yearly_panels(
    yearly: DataFrame, countries: Sequence[str] = COMPARED_COUNTRIES
) -> DataFrame:
    """Build one carbon and one carbon-free data point per selected country and year, timestamped 1 January."""
    selected = yearly.where(col("country").isin(*countries))
    return _unpivot_to_panels(
        selected, dict.fromkeys(MEASURES, col("country")), period_start(col("year"))
    )


def build_monthly_panels(monthly: DataFrame) -> DataFrame:
    """Build one carbon and one carbon-free data point per month, timestamped on the first of the month."""
    return _unpivot_to_panels(
        monthly, MONTHLY_LABELS, period_start(col("year"), col("month"))
    )


def in_time_range(timestamp: Column, time_range: TimeRange) -> Column:
    """Check whether a timestamp falls within a dashboard's time range, inclusive."""
    return timestamp.between(*map(instant, time_range))


def get_series_in_range(
    readings: DataFrame,
    yearly_range: TimeRange = YEARLY_TIME_RANGE,
    monthly_range: TimeRange = MONTHLY_TIME_RANGE,
) -> DataFrame:
    """Return yearly and monthly means per country. Ranges filter on period start, so periods are never truncated."""
    grains = {
        "year": (period_start(col("year")), yearly_range),
        "month": (period_start(col("year"), col("month")), monthly_range),
    }
    points = explode_variants(
        {
            "grain": grain,
            "timestamp": timestamp,
            "shown": in_time_range(timestamp, time_range),
        }
        for grain, (timestamp, time_range) in grains.items()
    )
    monthly = summarise(
        drop_missing_country_or_time(readings), "country", "year", "month"
    )
    return (
        monthly.select("*", points)
        .where("shown")
        .groupBy("grain", "country", "timestamp")
        .agg(*merged_means())
    )
