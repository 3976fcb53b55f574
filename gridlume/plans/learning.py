"""Model-based queries: nearest neighbours, level shifts, trends, clustering, anomaly detection and forecasting."""

from pyspark.sql import DataFrame, SparkSession

from gridlume.defaults import REPORTED_YEARS
from gridlume.models import (
    clustering,
    daily_levels,
    estimated,
    forecast,
    imputation,
    neighbours,
    outlook,
    shapes,
)
from gridlume.runtime import new_work_folder
from gridlume.sources import tables
from gridlume.sources.formats import write_files


def similar_zones(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Find each zone's nearest neighbours by daily profile, for use as benchmarks or proxies.

    A zone's feature vector is its mean carbon-free share in each of the 24 UTC hours, all of which are required.
    Returns one row per zone and each of its ``k`` nearest neighbours, with the Euclidean distance. The search is exact.
    """
    return neighbours.find_nearest_zones(
        neighbours.compute_daily_profiles(tables.readings(spark, data_dir)), k
    )


SIMILAR_ZONES_SQL = """
WITH hours AS (
    SELECT zone_id, hour(datetime__utc_) AS hour_of_day, avg(carbon_free_energy_percentage__cfe__) AS cfe FROM readings
    WHERE zone_id IS NOT NULL AND datetime__utc_ IS NOT NULL AND carbon_free_energy_percentage__cfe__ BETWEEN 0 AND 100
    GROUP BY zone_id, hour_of_day QUALIFY count(*) OVER (PARTITION BY zone_id) = 24)
SELECT zone_id, (row_number() OVER (PARTITION BY zone_id ORDER BY distance, neighbour_id))::INT AS position,
       neighbour_id, distance
FROM (SELECT a.zone_id, b.zone_id AS neighbour_id, sqrt(sum((a.cfe - b.cfe) ** 2 ORDER BY a.hour_of_day)) AS distance
      FROM hours AS a JOIN hours AS b ON a.hour_of_day = b.hour_of_day AND a.zone_id <> b.zone_id GROUP BY ALL)
QUALIFY position <= 5"""


def level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each zone's carbon intensity at level shifts, such as after a plant closure or methodology change.

    Applies binary segmentation to the daily means of in-range values. A split must leave at least five days on each
    side and reduce the squared error by more than 25%. Returns one row per final segment.
    """
    return daily_levels.detect_level_segments(
        daily_levels.compute_daily_carbon(tables.readings(spark, data_dir))
    )


def robust_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each zone's carbon intensity trend in g/kWh per year using outlier-robust regression.

    Fits a Huber regression for each zone with at least ten daily means. ``intercept`` is the fitted value at the
    start of the reported years.
    """
    return daily_levels.fit_robust_trends(
        daily_levels.compute_daily_carbon(tables.readings(spark, data_dir))
    )


def cluster_zone_years(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Cluster zone-years into four tiers, from low-carbon (0) to high-carbon (3).

    Runs k-means on the standardised yearly means of zone-years with at least 24 in-range readings. The cluster
    centres and scaling parameters are written to ``centres``.
    """
    assignments, centres = clustering.cluster_zone_years(
        tables.readings(spark, data_dir)
    )
    write_files(
        centres,
        f"{destination or new_work_folder(spark, 'zone-tiers')}/centres",
        "parquet",
    )
    return assignments


def cluster_day_shapes(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Cluster complete zone-days into six groups by shape, such as days with a solar peak.

    A day's shape is its mean-centred vector of 24 carbon-free shares. Runs k-means on the shapes and writes the
    cluster centres to ``centres``.
    """
    assignments, centres = clustering.cluster_day_shapes(
        tables.readings(spark, data_dir)
    )
    write_files(
        centres,
        f"{destination or new_work_folder(spark, 'day-shapes')}/centres",
        "parquet",
    )
    return assignments


def unusual_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days with an anomalous carbon-free shape, which may indicate faults or rare grid events.

    Returns one row per zone and complete day. ``score`` is the reconstruction error (residual norm) of a
    three-component PCA. A day is flagged as ``unusual`` if its score exceeds three times the mean score.
    """
    return shapes.detect_anomalous_days(tables.readings(spark, data_dir))


def forecast_day_ahead(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    test_year: int = REPORTED_YEARS[-1],
) -> DataFrame:
    """Forecast hourly carbon intensity one day ahead for a held-out year.

    The model is trained on the years before ``test_year`` and saved to ``model``. Returns one row per in-range current
    reading in the test year that has a counterpart one day earlier, which serves as the persistence ``baseline``.
    """
    readings = tables.readings(spark, data_dir)
    model = forecast.train_forecast(
        forecast.build_examples_before_year(readings, test_year)
    )
    model.save(spark, f"{destination or new_work_folder(spark, 'day-ahead')}/model")
    return forecast.forecast(
        forecast.build_examples_for_year(readings, test_year), model
    )


def impute_carbon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing carbon intensity from the carbon-free share.

    Rows with the role ``filled`` had a missing or out-of-range carbon intensity. Every sixth hour is held out from
    training with the role ``test``, so that ``predicted`` can be evaluated against ``actual``.
    """
    return imputation.impute_carbon(tables.readings(spark, data_dir))


def classify_estimated(
    spark: SparkSession, data_dir: str, test_year: int = REPORTED_YEARS[-1]
) -> DataFrame:
    """Score how likely each reading is to be estimated rather than metered.

    The classifier is trained on the labelled readings before ``test_year``. Returns one row per remaining complete
    current reading, with a ``score`` from 0 to 1 and the reading's own label, which is never used for scoring.
    """
    return estimated.score_estimated(tables.readings(spark, data_dir), test_year)


def long_range_outlook(
    spark: SparkSession, data_dir: str, n_years: int = 3, longest_gap: int = 120
) -> DataFrame:
    """Forecast each country's monthly means, three years ahead by default.

    Returns one row per country, measure and month after the end of that series, with the ``expected`` value and its
    95% prediction interval. ``model`` depends on the series length: a trend with seasonality, a trend only, or a
    constant level without intervals. ``target_month`` is when the carbon-free trend reaches 80%, if it does within a
    century. Months separated from the main series by more than ``longest_gap`` empty months are treated as timestamp
    errors and only counted in ``n_stray_months``.
    """
    return outlook.project(
        outlook.fit_monthly_series(tables.readings(spark, data_dir), longest_gap),
        n_years,
    )
