"""Reports on tourist spending."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tourcube.datasets import PERSONS, SPENDING
from tourcube.functions.arithmetic import sum_where
from tourcube.jobs import job
from tourcube.plans.marts import BY_INCOME


def compute_average_spending(mart: DataFrame) -> DataFrame:
    """Divide total spending by total tourists for each territory, year and income level.

    Only cells with both measures are included, since a suppressed measure would bias the ratio.
    """
    keys = ["territory_code", "year", "income_level_code"]
    measure = F.col("measure_code")
    cells = mart.groupBy(*keys, "country_code", "period_date").agg(
        sum_where(measure == SPENDING, "total_value").alias("spend"),
        sum_where(measure == PERSONS, "total_value").alias("tourists"),
    )
    return (
        cells.filter("spend IS NOT NULL AND tourists IS NOT NULL")
        .groupBy(*keys)
        .agg(
            F.count("*").alias("cells"),
            F.sum("spend").alias("spend"),
            F.sum("tourists").alias("tourists"),
        )
        .withColumn("spend_per_tourist", F.try_divide("spend", "tourists"))
    )


@job
def spend_per_tourist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average spending per tourist by territory, year and income level."""
    return compute_average_spending(BY_INCOME.read(spark, data_dir))
