"""Impute tourist spending for territories missing from the revenue dataset."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tourcube.jobs import job
from tourcube.operators.hierarchy import build_transitive_closure
from tourcube.operators.totals import sum_tourists
from tourcube.plans.marts import BY_ACCOMMODATION, BY_INCOME
from tourcube.reports.spending import compute_average_spending
from tourcube.scratch import checkpoint_rows
from tourcube.sources.tables import read_table

_KEYS = ["territory_code", "year"]


def estimate_spending(
    stays_df: DataFrame, income_df: DataFrame, territories_df: DataFrame
) -> DataFrame:
    """Estimate spending per territory and year as tourists times that year's per-tourist `rate`.

    Use the territory's own rate or that of its nearest ancestor, recording the source in
    `rate_territory_code`. If neither exists, use the rate pooled over all territories that have one.
    """
    aggregations = F.sum("spend").alias("spend"), F.sum("tourists").alias("spenders")
    reported_df = (
        compute_average_spending(income_df.filter("territory_code IS NOT NULL"))
        .groupBy(*_KEYS)
        .agg(*aggregations)
    )
    reported_df = checkpoint_rows(reported_df.filter("spend > 0 AND spenders > 0"))
    rates_df = reported_df.selectExpr(
        "territory_code AS ancestor_code", "year", "spend / spenders AS rate"
    )
    nearest_rates_df = (
        build_transitive_closure(territories_df)
        .join(rates_df, "ancestor_code")
        # A territory missing from the hierarchy still gets its own rate.
        .unionByName(
            rates_df.selectExpr("*", "ancestor_code AS territory_code", "0 AS distance")
        )
        .groupBy(*_KEYS)
        .agg(F.min(F.struct("distance", "ancestor_code", "rate")).alias("nearest"))
    )
    decimal_sum_template = "sum(CAST({} AS decimal(20)))"
    pooled_rate_expr = f"double({decimal_sum_template.format('spend')}) / double({decimal_sum_template.format('spenders')})"
    # Safe to broadcast: at most one row per calendar year.
    pooled_rates_df = F.broadcast(
        reported_df.groupBy("year").agg(F.expr(pooled_rate_expr).alias("pooled_rate"))
    )
    return (
        sum_tourists(stays_df.filter("territory_code IS NOT NULL"), *_KEYS)
        .join(nearest_rates_df, _KEYS, "left")
        .join(pooled_rates_df, "year", "left")
        .selectExpr(
            *_KEYS,
            "tourists",
            "nearest.ancestor_code AS rate_territory_code",
            "coalesce(nearest.rate, pooled_rate) AS rate",
            "tourists * rate AS estimated_spend",
        )
    )


@job
def estimate_territory_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate annual tourist spending for every territory, including those that report none."""
    return estimate_spending(
        BY_ACCOMMODATION.read(spark, data_dir),
        BY_INCOME.read(spark, data_dir),
        read_table(spark, data_dir, "territories"),
    )
