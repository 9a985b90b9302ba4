"""Reports on origin markets, i.e. tourists' countries of residence.

Windows run over a territory's yearly totals, so each partition has at most one row per country.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tourcube.concurrency import map_concurrently
from tourcube.datasets import COUNTRY, FEMALE, HIGHEST_INCOME, OTHER, PERSONS, YOUNGER
from tourcube.functions.arithmetic import percent, sum_where
from tourcube.jobs import job
from tourcube.operators.series import SERIES_KEYS
from tourcube.operators.totals import union_by_name, sum_tourists, with_share
from tourcube.plans.marts import BY_ACCOMMODATION, BY_DEMOGRAPHICS, BY_INCOME
from tourcube.sources.tables import read_table

# Maps each pivot column name to its accommodation category.
CATEGORY_COLUMNS = {
    "hotel": "Hotel",
    "apartment_villa": "Apartment / villa",
    "private_rental": "Private rental",
    "free_accommodation": "Free accommodation",
    "other": "Other",
    "unmapped": None,
}


def category_sum(category: str | None) -> Column:
    """Build an aggregate that sums tourists in one accommodation category (0 if it has no rows)."""
    matches = F.col("accommodation_category").eqNullSafe(category)
    return F.sum(F.when(matches, F.col("total_tourists")).otherwise(0))


def pivot_categories(mart: DataFrame) -> DataFrame:
    """Sum yearly tourists by territory and country, with one column per accommodation category."""
    agg_exprs = (
        category_sum(category).alias(name)
        for name, category in CATEGORY_COLUMNS.items()
    )
    return mart.groupBy(*SERIES_KEYS, "year").agg(
        *agg_exprs, F.sum("total_tourists").alias("tourists")
    )


def compute_market_concentration(mart: DataFrame) -> DataFrame:
    """Compute the Herfindahl index of origin markets by territory and year, excluding `OTHER`.

    Also returns the top market and the number of markets needed to cover 80% of tourists.
    """
    keys = ["territory_code", "year"]
    named_markets = mart.filter(F.col("country_code") != OTHER)
    rank_window = Window.partitionBy(*keys).orderBy(F.desc("arrivals"), "country_code")
    preceding_window = rank_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    markets = (
        sum_tourists(named_markets, *keys, "country_code")
        .withColumnRenamed("tourists", "arrivals")
        .filter("arrivals > 0")
        .select(
            *keys,
            "arrivals",
            F.sum("arrivals").over(full_window).alias("tourists"),
            F.first("country_code").over(full_window).alias("top_country_code"),
            F.zeroifnull(F.sum("arrivals").over(preceding_window)).alias("covered"),
        )
    )
    summary = markets.groupBy(*keys, "tourists", "top_country_code").agg(
        F.count("*").alias("markets"),
        F.expr("sum(pow(arrivals / tourists, 2))").alias("concentration"),
        F.expr("count_if(5 * covered < 4 * tourists)").alias("markets_for_80_pct"),
    )
    return summary.select(
        *keys,
        "markets",
        "tourists",
        "concentration",
        "top_country_code",
        "markets_for_80_pct",
    )


def compute_growth_contributions(mart: DataFrame) -> DataFrame:
    """Compute each country's contribution to a territory's yearly growth, in percentage points.

    New and lost markets are included. Each yearly total is emitted for both its own year and the
    next to avoid a self-join.
    """
    keys = ["territory_code", "year"]
    yearly_totals = sum_tourists(
        mart.filter("territory_code IS NOT NULL"), *keys, "country_code"
    )
    stacked = yearly_totals.selectExpr(
        *SERIES_KEYS,
        "stack(2, year, tourists, NULL, year + 1, NULL, tourists) AS (year, now, before)",
    )
    territory_window = Window.partitionBy(*keys)
    yoy_totals = (
        stacked.repartition(*keys)
        .groupBy(*keys, "country_code")
        .agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
        .withColumns(
            {
                f"all_{period}": F.sum(period).over(territory_window)
                for period in ("now", "before")
            }
        )
        .filter("all_now IS NOT NULL AND all_before IS NOT NULL")
    )
    current = F.zeroifnull("now")
    previous = F.zeroifnull("before")
    return yoy_totals.select(
        *keys,
        "country_code",
        current.alias("tourists"),
        previous.alias("previous_tourists"),
        percent(current - previous, F.col("all_before")).alias("contribution_pct"),
    )


def build_market_profiles(
    by_accommodation: DataFrame, by_demographics: DataFrame, by_income: DataFrame
) -> DataFrame:
    """Compute hotel, female, younger and high-income shares by territory, country and year.

    Excludes the `OTHER` country code. The marts are unioned and aggregated in one shuffle rather
    than aggregated separately and joined.
    """
    unioned = union_by_name(
        [
            by_accommodation.withColumnRenamed("total_tourists", "guests"),
            by_demographics.withColumnRenamed("total_tourists", "people"),
            by_income.filter(F.col("measure_code") == PERSONS),
        ]
    )

    def compute_share(value_col: str, dimension_col: str, member: str) -> Column:
        member_total = sum_where(F.col(dimension_col) == member, value_col)
        return percent(F.zeroifnull(member_total), F.sum(value_col))

    return (
        unioned.filter(
            F.col("territory_code").isNotNull() & (F.col("country_code") != OTHER)
        )
        .groupBy(*SERIES_KEYS, "year")
        .agg(
            F.sum("guests").alias("tourists"),
            compute_share("guests", "accommodation_category", "Hotel").alias(
                "hotel_pct"
            ),
            compute_share("people", "sex_code", FEMALE).alias("female_pct"),
            compute_share("people", "age_group_code", YOUNGER).alias("younger_pct"),
            compute_share("total_value", "income_level_code", HIGHEST_INCOME).alias(
                "high_income_pct"
            ),
        )
    )


def compute_area_totals(
    mart: DataFrame, territories: DataFrame, code_lists: DataFrame
) -> DataFrame:
    """Sum yearly tourists in top-level regions by market area (null for unmapped countries)."""
    regions = territories.filter("parent_code IS NULL").select("territory_code")
    areas = code_lists.filter(F.col("dimension_name") == COUNTRY.name).selectExpr(
        "code AS country_code", "area_code"
    )
    totals = (
        sum_tourists(mart, *SERIES_KEYS, "year")
        .join(regions, "territory_code", "left_semi")
        .groupBy("year", "country_code")
        .agg(F.sum("tourists").alias("tourists"))
        .join(areas, "country_code", "left")
        .repartition("year")
        .groupBy("year", "area_code")
        .agg(F.count("*").alias("countries"), F.sum("tourists").alias("tourists"))
    )
    return with_share(totals, ["year"])


@job
def accommodation_mix_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot tourist totals on accommodation category for each territory, country and year."""
    return pivot_categories(BY_ACCOMMODATION.read(spark, data_dir))


@job
def market_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute origin market concentration by territory and year."""
    return compute_market_concentration(BY_ACCOMMODATION.read(spark, data_dir))


@job
def growth_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each territory's year-over-year change by country of residence."""
    return compute_growth_contributions(BY_ACCOMMODATION.read(spark, data_dir))


@job
def market_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each territory's origin markets by accommodation, demographics and income."""
    marts = (BY_ACCOMMODATION, BY_DEMOGRAPHICS, BY_INCOME)
    return build_market_profiles(
        *map_concurrently(spark, marts, lambda mart: mart.read(spark, data_dir))
    )


@job
def market_area_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum yearly tourists by market area, using only top-level regions to avoid double counting."""
    return compute_area_totals(
        BY_ACCOMMODATION.read(spark, data_dir),
        read_table(spark, data_dir, "territories"),
        read_table(spark, data_dir, "code_lists"),
    )
