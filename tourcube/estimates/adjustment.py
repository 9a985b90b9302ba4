"""X-11-style seasonal adjustment using moving averages on log-transformed series.

1. Remove a fixed seasonal component.
2. Smooth the result into a trend, separately for the periods before and after the pandemic. Each
   pandemic quarter is treated as its own level shift and enters the trend unsmoothed.
3. Flag quarters far from the trend as outliers.
4. Update the seasonal component with the remaining quarters' residuals, smoothed across years.

Every step uses windows within a single series, so all steps share one shuffle.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tourcube.datasets import PANDEMIC_YEARS
from tourcube.estimates.seasonal_model import log_to_count, with_seasonal_model
from tourcube.functions.arithmetic import quarter_index
from tourcube.jobs import job
from tourcube.operators.medians import MAD_SCALE_FACTOR
from tourcube.operators.series import SERIES_KEYS, is_pandemic_year, quarterly_series
from tourcube.plans.marts import BY_ACCOMMODATION

# Outlier threshold in standard deviations from the trend. Sigma has a floor of one percent.
OUTLIER_SIGMAS = 3.5
MIN_SIGMA = 0.01


def decompose_series(mart_df: DataFrame) -> DataFrame:
    """Decompose each series into `tourists = trend * seasonal_factor * remainder`.

    A year's four seasonal factors have a geometric mean of 1, and `adjusted` is
    `tourists / seasonal_factor`. Every missing quarter within a series, regardless of gap length,
    gets a row flagged `is_gap` with only a trend and a seasonal factor. A series with no positive
    values has a trend of 0 and a null remainder.
    """
    components_df = (
        quarterly_series(mart_df)
        .transform(_fill_missing_quarters)
        .transform(_with_fixed_seasonality)
        .transform(_with_trend)
        .transform(_with_outlier_flag)
        .transform(_with_moving_seasonality)
    )
    return components_df.selectExpr(
        *SERIES_KEYS,
        "period_date",
        "tourists",
        f"{log_to_count('trend_level + growth * time')} AS trend",
        f"{log_to_count('season')} AS seasonal_factor",
        "try_divide(tourists, trend * seasonal_factor) AS remainder",
        "try_divide(tourists, seasonal_factor) AS adjusted",
        "tourists IS NULL AS is_gap",
        "is_outlier",
    )


def _fill_missing_quarters(series: DataFrame) -> DataFrame:
    """Add a row with null `tourists` for each missing quarter between two observed quarters."""
    next_period = F.lead("period_date").over(
        Window.partitionBy(*SERIES_KEYS).orderBy("period_date")
    )
    gap_length = quarter_index(next_period) - quarter_index("period_date") - 1
    exploded_df = series.withColumn("absent", gap_length).selectExpr(
        "*", "explode(sequence(0, zeroifnull(absent))) AS step"
    )
    filled_df = exploded_df.withColumn(
        "period_date", F.expr("add_months(period_date, 3 * step)")
    )
    return filled_df.selectExpr(
        *SERIES_KEYS,
        "period_date",
        "year(period_date) AS year",
        "quarter(period_date) AS quarter",
        "if(step = 0, tourists, NULL) AS tourists",
    )


def _with_fixed_seasonality(series: DataFrame) -> DataFrame:
    """Add the log seasonal component `season` and the deseasonalised, detrended log `level`."""
    row_num = F.row_number().over(
        Window.partitionBy(*SERIES_KEYS, "quarter").orderBy("year")
    )
    # Weight each season equally in the mean, regardless of how many years it appears in.
    mean_level = F.expr("avg(if(visit = 1, season_level, NULL))").over(
        Window.partitionBy(*SERIES_KEYS)
    )
    log_tourists = "if(tourists > 0, ln(tourists), NULL)"
    return (
        with_seasonal_model(series.withColumn("visit", row_num), F.lit(True))
        .withColumn("season", F.zeroifnull(F.col("season_level") - mean_level))
        .withColumn("level", F.expr(f"{log_tourists} - season - growth * time"))
    )


def _with_trend(series: DataFrame) -> DataFrame:
    """Add `trend_level`: a 5-quarter rolling median, interpolated over long gaps, then smoothed."""
    regime = F.when(is_pandemic_year(), 0).otherwise(
        F.signum(F.col("year") - PANDEMIC_YEARS[0])
    )
    asc_window = Window.partitionBy(*SERIES_KEYS, "era").orderBy("quarter_no")
    desc_window = Window.partitionBy(*SERIES_KEYS, "era").orderBy(F.desc("quarter_no"))
    last_non_null = F.last(
        F.expr("nvl2(middle, struct(time, middle), NULL)"), ignorenulls=True
    )
    fraction = "try_divide(time - earlier.time, later.time - earlier.time)"
    interpolated = f"earlier.middle + {fraction} * (later.middle - earlier.middle)"
    filled_level = F.expr(
        f"coalesce({interpolated}, earlier.middle, later.middle, overall)"
    )
    rolling_median = F.percentile("level", 0.5).over(desc_window.rangeBetween(-2, 2))
    moving_average = F.avg(filled_level).over(asc_window.rangeBetween(-1, 1))
    return (
        series.withColumns({"era": regime, "quarter_no": quarter_index("period_date")})
        .withColumn("overall", F.avg("level").over(Window.partitionBy(*SERIES_KEYS)))
        .withColumn(
            "middle",
            F.when(is_pandemic_year(), F.col("level")).otherwise(rolling_median),
        )
        .withColumn("later", last_non_null.over(desc_window))
        .withColumn("earlier", last_non_null.over(asc_window))
        .withColumn(
            "trend_level",
            F.when(is_pandemic_year(), filled_level).otherwise(moving_average),
        )
    )


def _with_outlier_flag(series: DataFrame) -> DataFrame:
    """Add the log residual `irregular` and `is_outlier`. Non-positive values are always flagged."""
    mad = F.median(F.when(~is_pandemic_year(), F.abs("irregular")))
    threshold = (
        f"{OUTLIER_SIGMAS}D * greatest({MAD_SCALE_FACTOR}D * usual_miss, {MIN_SIGMA}D)"
    )
    is_outlier = f"coalesce(tourists <= 0 OR abs(irregular) > {threshold}, false)"
    return (
        series.withColumn("irregular", F.col("level") - F.col("trend_level"))
        .withColumn("usual_miss", mad.over(Window.partitionBy(*SERIES_KEYS)))
        .withColumn("is_outlier", F.expr(is_outlier))
    )


def _with_moving_seasonality(series: DataFrame) -> DataFrame:
    """Adjust `season` by a 3x5 moving average of the same quarter's residuals across years.

    Pandemic years and outliers are excluded from the average.
    """
    season_window = Window.partitionBy(*SERIES_KEYS, "quarter").orderBy("year")
    valid_residual = F.when(
        ~is_pandemic_year() & ~F.col("is_outlier"), F.col("irregular")
    )
    yearly_mean = F.avg("drift").over(Window.partitionBy(*SERIES_KEYS, "year"))
    return (
        series.withColumn(
            "drift", F.avg(valid_residual).over(season_window.rangeBetween(-2, 2))
        )
        .withColumn(
            "drift",
            F.zeroifnull(F.avg("drift").over(season_window.rangeBetween(-1, 1))),
        )
        .withColumn("season", F.col("season") + F.col("drift") - yearly_mean)
    )


@job
def seasonally_adjust_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each territory-country series into trend, seasonal and remainder components.

    Accounts for missing quarters and the pandemic years.
    """
    return decompose_series(BY_ACCOMMODATION.read(spark, data_dir))
