"""Multi-year projections of each country's monthly series: linear trend, annual seasonality and prediction intervals.

The model is least squares with one level per calendar month and a common slope, solved in closed form from sums
over a country's monthly means. Series with too little history fall back to a simpler model, recorded in ``model``:
``seasonal_trend`` needs two years of data covering every calendar month, ``trend`` needs three months, and ``level``
is the mean of any shorter series, without prediction intervals.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    floor,
    greatest,
    lag,
    lit,
    map_from_entries,
    regr_sxx,
    regr_sxy,
    regr_syy,
    sequence,
    size,
    sqrt,
    struct,
    try_divide,
    when,
)

from gridlume.defaults import CLEAN_CFE_THRESHOLD
from gridlume.functions.clock import to_month_index, period_start
from gridlume.functions.measures import clamp_to_valid_range, is_in_valid_range
from gridlume.operators.statistics import drop_missing_country_or_time
from gridlume.schema import MEASURES

_SERIES_KEYS = ["country", "measure"]
_MIN_MONTHS_FOR_TREND = 3
_MIN_MONTHS_FOR_SEASON = 24
_MAX_HORIZON_MONTHS = 100 * 12


def _t_quantile_975(dof: Column) -> Column:
    """Return the 97.5% quantile of Student's t with ``dof`` degrees of freedom.

    Uses tabulated values up to two degrees of freedom and the Cornish-Fisher expansion above that.
    """
    expansion = (
        1.95996 + 2.37227 / dof + 2.82250 / dof**2 + 2.55585 / dof**3 + 1.58953 / dof**4
    )
    return when(dof == 1, 12.7062).when(dof == 2, 4.3027).otherwise(expansion)


def _month_start(month_index: Column) -> Column:
    return period_start(
        floor(month_index / 12).cast("int"), (month_index % 12 + 1).cast("int")
    )


def build_monthly_series(readings: DataFrame, max_gap_months: int) -> DataFrame:
    """Compute the mean ``y`` of valid values per country, measure and month ``t``, for each series' longest segment.

    Bad timestamps can put a few readings decades away, for example in 1970. Each series is therefore split wherever
    more than ``max_gap_months`` consecutive months are missing, and only the segment with the most months is kept
    (the latest on a tie). The dropped months are counted in ``n_stray_months``.
    """
    t = col("t")
    series_window = Window.partitionBy(*_SERIES_KEYS)
    segment = struct(
        count("*")
        .over(Window.partitionBy(*_SERIES_KEYS, "stretch_no"))
        .alias("n_months"),
        "stretch_no",
    )
    return (
        drop_missing_country_or_time(readings)
        .groupBy("country", to_month_index(col("year"), col("month")).alias("t"))
        .agg(
            *(
                avg(when(is_in_valid_range(name), col(name))).alias(name)
                for name in MEASURES
            )
        )
        .unpivot(["country", "t"], list(MEASURES), "measure", "y")
        .where(col("y").isNotNull())
        .withColumn(
            "follows_gap",
            t - lag(t).over(series_window.orderBy(t)) > max_gap_months + 1,
        )
        .withColumn(
            "stretch_no", count_if("follows_gap").over(series_window.orderBy(t))
        )
        .withColumn("stretch", segment)
        .withColumn("main", F.max("stretch").over(series_window))
        .withColumn(
            "n_stray_months", count("*").over(series_window) - col("main.n_months")
        )
        .where(col("stretch") == col("main"))
        .select(*_SERIES_KEYS, t, "y", "n_stray_months")
    )


def fit_monthly_series(readings: DataFrame, max_gap_months: int = 120) -> DataFrame:
    """Fit one model per series from ``build_monthly_series``, regardless of length, up to its ``last_month``.

    ``levels`` maps each season to its month count ``n``, mean month index ``t`` and mean value ``y``.
    """
    t, y = col("t"), col("y")
    series_window = Window.partitionBy(*_SERIES_KEYS)
    has_every_month = size(collect_set(t % 12).over(series_window)) == 12
    has_seasonality = (
        count("*").over(series_window) >= _MIN_MONTHS_FOR_SEASON
    ) & has_every_month
    months = build_monthly_series(readings, max_gap_months).withColumn(
        "n_seasons", when(has_seasonality, 12).otherwise(1)
    )
    group_keys = [*_SERIES_KEYS, "n_seasons", "n_stray_months"]
    season_stats = months.groupBy(
        *group_keys, (t % col("n_seasons")).alias("season")
    ).agg(
        struct(count("*").alias("n"), avg(t).alias("t"), avg(y).alias("y")).alias(
            "level"
        ),
        F.max(t).alias("last_month"),
        regr_sxx(y, t).alias("tt"),
        regr_sxy(y, t).alias("ty"),
        regr_syy(y, t).alias("yy"),
    )
    has_trend = F.sum("level.n") >= _MIN_MONTHS_FOR_TREND
    slope = when(has_trend, try_divide(F.sum("ty"), F.sum("tt"))).otherwise(0.0)
    dof = F.sum("level.n") - col("n_seasons") - 1
    return season_stats.groupBy(*group_keys).agg(
        when(col("n_seasons") > 1, "seasonal_trend")
        .when(has_trend, "trend")
        .otherwise("level")
        .alias("model"),
        F.max("last_month").alias("last_month"),
        F.sum("level.n").alias("n_months"),
        map_from_entries(collect_list(struct("season", "level"))).alias("levels"),
        slope.alias("slope"),
        (avg("level.y") - slope * avg("level.t")).alias("trend_at_zero"),
        F.sum("tt").alias("tt"),
        dof.alias("freedom"),
        try_divide(greatest(F.sum("yy") - slope * F.sum("ty"), lit(0.0)), dof).alias(
            "noise_variance"
        ),
    )


def project(
    fits: DataFrame, n_years: int = 3, target: float = CLEAN_CFE_THRESHOLD
) -> DataFrame:
    """Project each series ``n_years`` ahead, with a monthly ``expected`` mean and ``lower`` and ``upper`` 95% bounds.

    ``target_month`` is the first month after the series ends in which the country's deseasonalised carbon-free trend
    is at least ``target``; it is null if the trend does not reach the target within a century.
    """
    start = col("last_month") + 1
    has_trend = col("model") != "level"
    t = col("t")
    slope = col("slope")
    measure = col("measure")
    shortfall = target - (col("trend_at_zero") + slope * start)
    months_to_target = when(shortfall <= 0, 0).when(
        slope * _MAX_HORIZON_MONTHS >= shortfall, ceil(shortfall / slope)
    )
    target_month = F.max(
        when(measure == "cfe", _month_start(start + months_to_target).cast("date"))
    ).over(Window.partitionBy("country"))

    level = col("levels")[t % col("n_seasons")]
    expected = level["y"] + slope * (t - level["t"])
    leverage = 1 / level["n"] + (t - level["t"]) ** 2 / col("tt")
    margin = _t_quantile_975(col("freedom")) * sqrt(
        col("noise_variance") * (1 + leverage)
    )

    def clamp(value: Column) -> Column:
        return coalesce(
            *(
                when(measure == name, clamp_to_valid_range(name, value))
                for name in MEASURES
            )
        )

    return (
        fits.withColumn("target_month", target_month)
        .withColumn("t", explode(sequence(start, start + 12 * n_years - 1)))
        .withColumns({"expected": expected, "margin": when(has_trend, margin)})
        .select(
            *_SERIES_KEYS,
            _month_start(t).alias("timestamp"),
            clamp(col("expected")).alias("expected"),
            when(has_trend, clamp(col("expected") - col("margin"))).alias("lower"),
            when(has_trend, clamp(col("expected") + col("margin"))).alias("upper"),
            when(has_trend, slope * 12).alias("change_per_year"),
            "model",
            "n_months",
            "n_stray_months",
            "target_month",
        )
    )
