"""Reports that compare territories with each other."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tourcube.datasets import OTHER
from tourcube.functions.arithmetic import percent
from tourcube.jobs import job
from tourcube.operators.hierarchy import build_transitive_closure, with_leaf_flag
from tourcube.operators.ranking import with_rank
from tourcube.operators.totals import sum_tourists
from tourcube.plans.marts import BY_ACCOMMODATION
from tourcube.reports.markets import compute_growth_contributions
from tourcube.scratch import checkpoint_rows, materialize_with_size_stats
from tourcube.sources.tables import read_table


def build_territory_ancestry(territories: DataFrame) -> DataFrame:
    """Return all territory-ancestor pairs, with each territory's root region if it has one."""
    closure = build_transitive_closure(territories)
    regions = territories.filter("parent_code IS NULL").selectExpr(
        "territory_code AS root_code"
    )
    roots = closure.selectExpr("territory_code", "ancestor_code AS root_code").join(
        regions, "root_code", "left_semi"
    )
    return closure.join(roots, "territory_code", "left")


def get_top_destinations(
    mart: DataFrame, territories: DataFrame, places: int
) -> DataFrame:
    """Return the top `places` leaf territories by tourists for each country and year.

    Excludes the `OTHER` country code. Shares are relative to the market's total over all leaves.
    Spark applies the row number limit in each task before the shuffle, so a market that spans
    every territory does not send all its rows to one partition.
    """
    market_keys = ["country_code", "year"]
    leaves = with_leaf_flag(territories).filter("is_leaf")
    named_markets = mart.filter(F.col("country_code") != OTHER)
    visits = sum_tourists(named_markets, *market_keys, "territory_code").join(
        leaves, "territory_code", "left_semi"
    )
    rank_window = Window.partitionBy(*market_keys).orderBy(
        F.desc("tourists"), "territory_code"
    )
    ranked = visits.withColumn("place", F.row_number().over(rank_window))
    market_totals = visits.groupBy(*market_keys).agg(F.sum("tourists").alias("whole"))
    share = percent(F.col("tourists"), F.col("whole")).alias("share_pct")
    return (
        ranked.filter(F.col("place") <= places)
        .join(market_totals, market_keys)
        .select(*market_keys, "place", "territory_code", "tourists", share)
    )


def compute_tourism_intensity(mart: DataFrame, territories: DataFrame) -> DataFrame:
    """Compute tourists per resident for each inhabited territory, ranked within each year."""
    inhabited = territories.filter("residents > 0").select(
        "territory_code", "residents"
    )
    yearly_intensity = (
        sum_tourists(mart, "year", "territory_code")
        .join(inhabited, "territory_code")
        .select("year", "territory_code", "tourists", "residents")
        .withColumn("per_resident", F.col("tourists") / F.col("residents"))
    )
    return with_rank(yearly_intensity, ["year"], "per_resident", "intensity_rank")


def compute_shift_share(mart: DataFrame, territories: DataFrame) -> DataFrame:
    """Decompose each leaf territory's yearly `change` in tourists into three shift-share effects.

    `overall_effect` is the change expected at the combined growth rate of all leaves. `mix_effect`
    is the additional change due to the territory's markets growing faster or slower than that rate
    across all leaves. `own_effect` is the residual.
    """
    market_keys = ["year", "country_code"]
    leaves = with_leaf_flag(territories).filter("is_leaf")
    contributions = checkpoint_rows(
        compute_growth_contributions(mart).join(leaves, "territory_code", "left_semi")
    )
    market_totals = contributions.groupBy(*market_keys).agg(
        F.sum("tourists").alias("now"), F.sum("previous_tourists").alias("before")
    )
    year_window = Window.partitionBy("year")
    overall_factor = F.try_divide(
        F.sum("now").over(year_window), F.sum("before").over(year_window)
    )
    growth_factors = market_totals.withColumn("overall", overall_factor).selectExpr(
        *market_keys,
        "overall",
        "coalesce(try_divide(now, before), overall) AS of_market"
    )
    return (
        contributions.join(materialize_with_size_stats(growth_factors), market_keys)
        .groupBy("territory_code", "year")
        .agg(
            F.expr("sum(tourists - previous_tourists)").alias("change"),
            F.expr("sum(previous_tourists * (overall - 1))").alias("overall_effect"),
            F.expr("sum(previous_tourists * (of_market - overall))").alias(
                "mix_effect"
            ),
        )
        .withColumn("own_effect", F.expr("change - overall_effect - mix_effect"))
    )


@job
def shift_share_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each leaf territory's growth to overall, market mix and local effects."""
    mart = BY_ACCOMMODATION.read(spark, data_dir)
    return compute_shift_share(mart, read_table(spark, data_dir, "territories"))


@job
def territory_ancestry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the territory hierarchy so any level can be filtered or aggregated with one join."""
    return build_territory_ancestry(read_table(spark, data_dir, "territories"))


@job
def top_destinations_per_market(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """Return the most visited leaf territories for each country of residence and year."""
    mart = BY_ACCOMMODATION.read(spark, data_dir)
    return get_top_destinations(
        mart, read_table(spark, data_dir, "territories"), places
    )


@job
def tourist_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank territories by tourists per resident within each year, for regional planning."""
    mart = BY_ACCOMMODATION.read(spark, data_dir)
    return compute_tourism_intensity(mart, read_table(spark, data_dir, "territories"))
