"""Log-linear trends with seasonal intercepts, fitted to all series at once.

With one intercept per calendar quarter, least squares reduces to a simple regression on values
centred on their seasonal means. This takes two window passes and needs no solver.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tourcube.datasets import PANDEMIC_YEARS, PRE_PANDEMIC_YEAR
from tourcube.functions.arithmetic import percent, sum_where
from tourcube.jobs import job
from tourcube.operators.series import SERIES_KEYS, is_pandemic_year, quarterly_series
from tourcube.plans.marts import BY_ACCOMMODATION

MIN_POINTS = 12


def fit_series_trends(mart_df: DataFrame) -> DataFrame:
    """Return quarterly rows with annual `slope` and `fitted` log value for series with enough `points`.

    Only non-pandemic quarters with positive counts are used for training and have a `log_value`.
    """
    series_window = Window.partitionBy(*SERIES_KEYS)
    season_window = Window.partitionBy(*SERIES_KEYS, "quarter")
    is_training_row = (F.col("tourists") > 0) & ~is_pandemic_year()
    points_df = (
        quarterly_series(mart_df)
        .repartition(*SERIES_KEYS)
        .withColumns(
            {
                "log_value": F.when(is_training_row, F.log("tourists")),
                "point_year": F.when(is_training_row, F.col("year")),
            }
        )
    )
    season_means_df = points_df.withColumns(
        {
            "season_level": F.avg("log_value").over(season_window),
            "season_year": F.avg("point_year").over(season_window),
        }
    )
    centred_year = F.col("point_year") - F.col("season_year")
    cross_product_sum = F.sum(
        centred_year * (F.col("log_value") - F.col("season_level"))
    ).over(series_window)
    slopes_df = season_means_df.withColumns(
        {
            "points": F.count("log_value").over(series_window),
            "slope": F.try_divide(
                cross_product_sum,
                F.sum(centred_year * centred_year).over(series_window),
            ),
        }
    )
    fitted = F.expr("season_level + slope * (year - season_year)")
    return slopes_df.filter(F.col("points") >= MIN_POINTS).withColumn("fitted", fitted)


def summarise_trends(mart_df: DataFrame) -> DataFrame:
    """Return each series' annual growth factor and error factor (exponentiated log-scale RMSE)."""
    grouped_series = fit_series_trends(mart_df.filter(~is_pandemic_year())).groupBy(
        *SERIES_KEYS, "points"
    )
    return grouped_series.agg(
        F.exp(F.max("slope")).alias("growth_factor"),
        F.expr("exp(sqrt(avg(pow(log_value - fitted, 2))))").alias("error_factor"),
    )


def compute_pandemic_losses(mart_df: DataFrame) -> DataFrame:
    """Compare trend-projected and actual tourist counts per territory and pandemic year.

    Only series with all four quarters in the last pre-pandemic year are included. Their fitted
    values for those quarters are extrapolated using the trend slope.
    """
    is_baseline = (F.col("year") == PRE_PANDEMIC_YEAR) & F.isnotnull("log_value")
    outcomes = (
        F.struct(
            F.lit(year).cast("bigint").alias("year"),
            sum_where(
                is_baseline, F.expr(f"exp(fitted + slope * {year - PRE_PANDEMIC_YEAR})")
            ).alias("expected"),
            F.zeroifnull(sum_where(F.col("year") == year, "tourists")).alias("actual"),
        )
        for year in PANDEMIC_YEARS
    )
    return (
        fit_series_trends(mart_df)
        .groupBy(*SERIES_KEYS)
        .agg(
            F.count_if(is_baseline).alias("base_quarters"),
            F.array(*outcomes).alias("outcomes"),
        )
        .filter("base_quarters = 4")
        .select("territory_code", F.inline("outcomes"))
        .groupBy("territory_code", "year")
        .agg(
            F.count("*").alias("series_count"),
            F.sum("expected").alias("expected_tourists"),
            F.sum("actual").alias("actual_tourists"),
        )
        .withColumn(
            "retained_pct",
            percent(F.col("actual_tourists"), F.col("expected_tourists")),
        )
    )


@job
def fit_series_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate annual growth for each territory's markets, net of seasonality and the pandemic."""
    return summarise_trends(BY_ACCOMMODATION.read(spark, data_dir))


@job
def pandemic_loss_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each territory's tourist count without the pandemic, and the share retained."""
    return compute_pandemic_losses(BY_ACCOMMODATION.read(spark, data_dir))
