"""Time series reports by territory and country of residence."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tourcube.datasets import PRE_PANDEMIC_YEAR
from tourcube.functions.arithmetic import quarter_index, sum_where
from tourcube.functions.periods import QUARTERS
from tourcube.jobs import job
from tourcube.operators.series import SERIES_KEYS, is_pandemic_year, quarterly_series
from tourcube.plans.marts import BY_ACCOMMODATION


def compute_rolling_totals(mart: DataFrame) -> DataFrame:
    """Compute each quarter's rolling sum over four calendar quarters and its year-to-date total."""
    series_window = Window.partitionBy(*SERIES_KEYS).orderBy("quarter_no")
    rolling_window = series_window.rangeBetween(-3, 0)
    ytd_window = Window.partitionBy(*SERIES_KEYS, "year").orderBy("quarter_no")
    indexed_series = quarterly_series(mart).withColumn(
        "quarter_no", quarter_index("period_date")
    )
    return indexed_series.select(
        *SERIES_KEYS,
        "period_date",
        "tourists",
        F.sum("tourists").over(rolling_window).alias("rolling_tourists"),
        F.count("*").over(rolling_window).alias("quarters_present"),
        F.sum("tourists").over(ytd_window).alias("year_to_date"),
    )


def compute_seasonal_indexes(mart: DataFrame) -> DataFrame:
    """Compute each quarter's ratio to the quarterly average, using complete non-pandemic years."""
    quarter_cols = [f"q{quarter}" for quarter in QUARTERS]
    year_total_sql = " + ".join(quarter_cols)
    pivoted = (
        mart.filter(F.col("territory_code").isNotNull() & ~is_pandemic_year())
        .groupBy(*SERIES_KEYS, "year")
        .agg(
            *(
                sum_where(F.col("quarter") == quarter, "total_tourists").alias(name)
                for quarter, name in zip(QUARTERS, quarter_cols)
            )
        )
    )
    # A missing quarter makes the sum null, so this filter also excludes incomplete years.
    series_totals = (
        pivoted.filter(f"{year_total_sql} > 0")
        .groupBy(*SERIES_KEYS)
        .agg(
            F.count("*").alias("years_used"),
            *(F.sum(name).alias(name) for name in quarter_cols),
        )
        .withColumn(
            "peak", F.array_position(F.array(*quarter_cols), F.greatest(*quarter_cols))
        )
    )
    return series_totals.select(
        "*", F.posexplode(F.array(*quarter_cols)).alias("index", "level")
    ).selectExpr(
        *SERIES_KEYS,
        "bigint(index + 1) AS quarter",
        "years_used",
        f"4 * double(level) / ({year_total_sql}) AS seasonal_index",
        "index + 1 = peak AS is_peak",
    )


def compute_pandemic_recovery(mart: DataFrame) -> DataFrame:
    """Find each series' pandemic trough and the first subsequent quarter at or above baseline.

    The baseline is the same quarter of the last pre-pandemic year and must be positive.
    """
    is_baseline_year = F.col("year") == PRE_PANDEMIC_YEAR
    series_window = Window.partitionBy(*SERIES_KEYS)
    quarter_window = Window.partitionBy(*SERIES_KEYS, "quarter")
    trough_sort_key = F.when(is_pandemic_year(), F.struct("ratio", "period_date"))
    with_baseline = (
        quarterly_series(mart.filter(F.col("year") >= PRE_PANDEMIC_YEAR))
        .repartition(*SERIES_KEYS)
        .withColumn(
            "base", sum_where(is_baseline_year, "tourists").over(quarter_window)
        )
        .filter("base > 0")
        .withColumn("ratio", F.col("tourists") / F.col("base"))
        .withColumn("trough", F.min(trough_sort_key).over(series_window))
    )
    is_recovered = F.expr("period_date > trough.period_date AND tourists >= base")
    summary = with_baseline.groupBy(*SERIES_KEYS).agg(
        F.count_if(is_baseline_year).alias("base_quarters"),
        sum_where(is_baseline_year, "tourists").alias(f"tourists_{PRE_PANDEMIC_YEAR}"),
        F.min("trough.period_date").alias("trough_date"),
        F.min("trough.ratio").alias("trough_ratio"),
        F.min(F.when(is_recovered, F.col("period_date"))).alias("recovered_date"),
        F.max_by("ratio", "period_date").alias("latest_ratio"),
    )
    return summary.filter("base_quarters = 4 AND trough_date IS NOT NULL").drop(
        "base_quarters"
    )


@job
def rolling_four_quarters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling annual and year-to-date totals to show growth without seasonality."""
    return compute_rolling_totals(BY_ACCOMMODATION.read(spark, data_dir))


@job
def seasonality_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each quarter's seasonal index and flag the peak quarter."""
    return compute_seasonal_indexes(BY_ACCOMMODATION.read(spark, data_dir))


@job
def pandemic_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the pandemic trough and recovery date for each territory and origin market."""
    return compute_pandemic_recovery(BY_ACCOMMODATION.read(spark, data_dir))
