"""Validation rules for raw CSV lines, and statistics over the valid lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from gridlume.functions.cells import is_blank, parse_text
from gridlume.functions.clock import epoch_hour_to_date
from gridlume.functions.measures import is_in_valid_range
from gridlume.functions.rows import concat_matching_labels
from gridlume.operators.current import key_by_zone_hour, get_latest_per_key
from gridlume.operators.prepare import prepare_text
from gridlume.operators.summaries import merged_extremes_and_means, summarise
from gridlume.schema import HEADERS, REQUIRED_COLUMNS
from gridlume.sources.quarantine import with_original_values, with_validation_status


def _rejection_reasons(**key_checks: Column) -> Column:
    measure_checks = {
        "bad_carbon": ~is_in_valid_range("carbon"),
        "bad_cfe": ~is_in_valid_range("cfe"),
    }
    reasons = concat_matching_labels(
        {"bad_ts": col("ts").isNull(), **key_checks, **measure_checks}
    )
    return when(col("original.ts") == HEADERS["ts"], "header").otherwise(reasons)


def load_rejection_reasons() -> Column:
    """Return all reasons for rejecting a line at load time. A header row in the data gets only ``header``."""
    return _rejection_reasons(
        no_country=is_blank(col("country")), no_zone=is_blank(col("zone_id"))
    )


def report_rejection_reasons() -> Column:
    """Return all reasons for excluding a line from ``compute_reported_yearly_stats``. Country is not required."""
    return _rejection_reasons(no_zone=parse_text(col("zone_id")).isNull())


def validate_lines(lines: DataFrame, rejection_reasons: Column) -> DataFrame:
    """Parse raw lines into typed columns and add a validation status. Quarantined lines keep their original values."""
    with_original = with_original_values(
        lines, [name for name in HEADERS if name in lines.columns]
    )
    parsed = prepare_text(
        with_original,
        keep=[name for name in with_original.columns if name not in REQUIRED_COLUMNS],
    )
    return with_validation_status(parsed, rejection_reasons)


def with_estimate_flag(lines: DataFrame) -> DataFrame:
    """Add ``is_estimate``, which is set when the raw ``data_estimated`` value is exactly the string ``true``."""
    return lines.withColumn("is_estimate", col("data_estimated").eqNullSafe("true"))


def compute_reported_yearly_stats(
    valid_lines: DataFrame, countries: DataFrame
) -> DataFrame:
    """Compute yearly statistics from the latest valid line per zone-hour, looking up the country by dataset."""
    latest_lines = get_latest_per_key(
        key_by_zone_hour(valid_lines), ["hour_no", "zone_id", "dataset"], "line_id"
    )
    year = F.year(epoch_hour_to_date(col("hour_no"))).alias("year")
    country_lookup = countries.groupBy("dataset").agg(F.min("country").alias("country"))
    n_readings = F.sum("n_rows")
    return (
        summarise(latest_lines, "dataset", year, n_estimates=count_if("is_estimate"))
        .join(country_lookup, "dataset", "left")
        .groupBy("country", "year")
        .agg(
            n_readings.alias("n_readings"),
            (F.sum("n_estimates") / n_readings).alias("estimated_share"),
            *merged_extremes_and_means(),
        )
    )
