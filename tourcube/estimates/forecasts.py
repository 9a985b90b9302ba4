"""Year-ahead forecasts for every territory and country of residence."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tourcube.estimates.seasonal_model import log_to_count, with_seasonal_model
from tourcube.functions.arithmetic import quarter_index
from tourcube.jobs import job
from tourcube.operators.series import SERIES_KEYS, quarterly_series
from tourcube.plans.marts import BY_ACCOMMODATION

RECENT_QUARTERS = 6


def forecast_year_ahead(mart_df: DataFrame, year: int) -> DataFrame:
    """Forecast each quarter of `year` for series with all four quarters in the previous year.

    The model is fitted on earlier years only and bias-corrected by the median residual of the most
    recent quarters.
    """
    series_window = Window.partitionBy(*SERIES_KEYS)
    season_window = Window.partitionBy(*SERIES_KEYS, "quarter")
    series_df = quarterly_series(mart_df.filter(F.col("year") <= year)).repartition(
        *SERIES_KEYS
    )
    is_recent = quarter_index("period_date") > 4 * year - RECENT_QUARTERS
    recent_residual = F.when(is_recent, F.col("level") - F.col("season_level"))
    is_previous_year = F.col("year") == year - 1
    fitted_df = with_seasonal_model(series_df, F.col("year") < year).withColumns(
        {
            "actual": F.max(F.when(F.col("year") == year, F.col("tourists"))).over(
                season_window
            ),
            "shift": F.zeroifnull(F.median(recent_residual).over(series_window)),
            "last_quarters": F.count_if(is_previous_year).over(series_window),
        }
    )
    forecast = log_to_count("season_level + shift + growth * (time + 1)")
    return fitted_df.filter(
        is_previous_year & (F.col("last_quarters") == 4)
    ).selectExpr(
        *SERIES_KEYS,
        "add_months(period_date, 12) AS period_date",
        "actual",
        f"{forecast} AS forecast",
    )


@job
def forecast_quarterly_tourists(
    spark: SparkSession, data_dir: str, year: int = 2025
) -> DataFrame:
    """Forecast a year's quarterly tourists from earlier years, with actuals where available."""
    return forecast_year_ahead(BY_ACCOMMODATION.read(spark, data_dir), year)
