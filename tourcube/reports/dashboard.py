"""Reports for the dashboard's charts and tiles.

In all report modules, a `mart` argument can be either the stored mart table or its underlying
fact rows. Jobs pass whichever is available in their input directory.

Without a `territory_code` filter, a chart sums both regions and their subdivisions.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tourcube.jobs import job
from tourcube.operators.totals import (
    filter_by_selectors,
    union_by_name,
    sum_tourists,
    with_share,
)
from tourcube.plans.marts import BY_ACCOMMODATION, BY_DEMOGRAPHICS

CATEGORY_COLUMN = "accommodation_category"
SEGMENT_KEYS = ("sex_code", "age_group_code")


def compute_category_shares(
    mart: DataFrame, *group_cols: str, **selectors: object
) -> DataFrame:
    """Sum tourists by accommodation category, with percentage shares within `group_cols`.

    Selectors filter the mart before aggregation, e.g. `year=2024, country_name="Veldrunia"`.
    """
    return with_share(
        sum_tourists(
            filter_by_selectors(mart, **selectors), *group_cols, CATEGORY_COLUMN
        ),
        group_cols,
    )


def compute_category_shares_per_selection(mart: DataFrame) -> DataFrame:
    """Compute category shares for every combination of the optional year and country filters."""
    base_totals = sum_tourists(mart, "year", "country_name", CATEGORY_COLUMN)
    grouping_sets = [[], ["year"], ["country_name"], ["year", "country_name"]]
    by_year = F.grouping("year") == 0
    by_country = F.grouping("country_name") == 0
    selection = (
        F.when(by_year & by_country, "year_country")
        .when(by_year, "year")
        .when(by_country, "country")
        .otherwise("none")
    )
    totals = (
        base_totals.groupingSets(
            [[*cols, CATEGORY_COLUMN] for cols in grouping_sets],
            "year",
            "country_name",
            CATEGORY_COLUMN,
        )
        .agg(selection.alias("selection"), F.sum("tourists").alias("tourists"))
        .filter("country_name IS NOT NULL OR selection IN ('none', 'year')")
        .select("selection", "year", "country_name", CATEGORY_COLUMN, "tourists")
    )
    return with_share(totals, ["selection", "year", "country_name"])


def sum_by_year_and_age_group(mart: DataFrame, **selectors: object) -> DataFrame:
    """Sum tourists by year and age group label. Selectors filter the mart, e.g. `sex="Male"`."""
    return sum_tourists(filter_by_selectors(mart, **selectors), "year", "age_group")


def compute_segment_shares(mart: DataFrame, *group_cols: str) -> DataFrame:
    """Sum tourists by sex and age group, with percentage shares within `group_cols`."""
    return with_share(sum_tourists(mart, *group_cols, *SEGMENT_KEYS), group_cols)


def get_selector_options(mart: DataFrame, *selector_cols: str) -> DataFrame:
    """Return each selector column's distinct non-null values as `choice`, with tourist totals."""
    totals = sum_tourists(mart, *selector_cols)
    string_cols = [F.col(name).cast("string").alias(name) for name in selector_cols]
    choices = totals.unpivot("tourists", string_cols, "selector", "choice").dropna()
    return choices.groupBy("selector", "choice").agg(
        F.sum("tourists").alias("tourists")
    )


@job
def dashboard_selector_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the drop-down options for year, country and sex, with their tourist totals."""
    return union_by_name(
        [
            get_selector_options(
                BY_ACCOMMODATION.read(spark, data_dir), "year", "country_name"
            ),
            get_selector_options(BY_DEMOGRAPHICS.read(spark, data_dir), "sex"),
        ]
    )


@job
def share_by_category(
    spark: SparkSession,
    data_dir: str,
    year: int | None = None,
    country_name: str | None = None,
    territory_code: str | None = None,
) -> DataFrame:
    """Compute each accommodation category's percentage of tourists for the pie chart."""
    selectors = {
        "year": year,
        "country_name": country_name,
        "territory_code": territory_code,
    }
    return compute_category_shares(BY_ACCOMMODATION.read(spark, data_dir, **selectors))


@job
def share_by_category_and_country(
    spark: SparkSession, data_dir: str, territory_code: str | None = None
) -> DataFrame:
    """Compute accommodation category shares for each country of residence."""
    mart = BY_ACCOMMODATION.read(spark, data_dir, territory_code=territory_code)
    return compute_category_shares(mart, "country_code")


@job
def share_by_category_selectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute the pie chart for every year and country selection, for dashboard lookups."""
    return compute_category_shares_per_selection(BY_ACCOMMODATION.read(spark, data_dir))


@job
def filter_territory(
    spark: SparkSession, data_dir: str, territory_code: str = "XT000001"
) -> DataFrame:
    """Compute yearly category shares for one territory, without rolling up its subdivisions."""
    mart = BY_ACCOMMODATION.read(spark, data_dir, territory_code=territory_code)
    return compute_category_shares(mart, "year")


@job
def tourists_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum tourists by territory and quarter, keyed by code so a rename does not split a series."""
    mart = BY_ACCOMMODATION.read(spark, data_dir)
    return sum_tourists(mart, "territory_code", "period_date")


@job
def tourists_by_year_age_group(
    spark: SparkSession, data_dir: str, territory_code: str | None = None
) -> DataFrame:
    """Sum tourists by year and age group for the bar chart."""
    return sum_by_year_and_age_group(
        BY_DEMOGRAPHICS.read(spark, data_dir, territory_code=territory_code)
    )


@job
def age_group_years_for_sex(
    spark: SparkSession,
    data_dir: str,
    sex: str | None = "Female",
    territory_code: str | None = None,
) -> DataFrame:
    """Return the bar chart data for one English sex label, or for all tourists if `sex` is None."""
    mart = BY_DEMOGRAPHICS.read(spark, data_dir, sex=sex, territory_code=territory_code)
    return sum_by_year_and_age_group(mart)


@job
def sex_age_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each territory's tourist distribution by sex and age group across all quarters."""
    return compute_segment_shares(
        BY_DEMOGRAPHICS.read(spark, data_dir), "territory_code"
    )


@job
def demographic_segment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sex and age segment's tourist total and share by territory and quarter."""
    mart = BY_DEMOGRAPHICS.read(spark, data_dir)
    return compute_segment_shares(mart, "territory_code", "period_date")
