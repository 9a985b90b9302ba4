"""Reconciliation checks for values that the statistics office publishes in more than one way."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tourcube.datasets import (
    ACCOMMODATIONS,
    AGE_SEX,
    COUNTRY,
    OTHER,
    PERSONS,
    REVENUE,
    TOTAL,
    Dataset,
)
from tourcube.functions.arithmetic import sum_where
from tourcube.functions.periods import is_annual
from tourcube.jobs import job
from tourcube.operators.cells import CELL_CODES, extract_accommodation_cells, cell_rows
from tourcube.operators.hierarchy import build_transitive_closure, with_leaf_flag
from tourcube.operators.totals import filter_by_selectors, sum_tourists
from tourcube.plans.marts import BY_ACCOMMODATION
from tourcube.sources.tables import read_table, union_datasets

# Output column for each dataset's tourist total in the cross-dataset comparison.
TOTAL_COLUMNS = {
    ACCOMMODATIONS.name: "accommodation_total",
    AGE_SEX.name: "age_sex_total",
    REVENUE.name: "revenue_total",
}


def find_total_mismatches(cells: DataFrame) -> DataFrame:
    """Return totals over types or countries that differ from the sum of their members."""
    stacked_df = cells.selectExpr(
        "territory_code",
        "time_period_code",
        "obs_value",
        f"""stack(2,
            'type', country_code, accommodation_type_code = '{TOTAL}',
            'country', accommodation_type_code, country_code = '{TOTAL}'
        ) AS (summed_over, other_code, is_total)""",
    )
    published_total = sum_where(F.col("is_total"), "obs_value")
    member_sum = F.zeroifnull(sum_where(~F.col("is_total"), "obs_value"))
    return (
        stacked_df.groupBy(
            "summed_over", "territory_code", "time_period_code", "other_code"
        )
        .agg(
            published_total.alias("published_total"),
            member_sum.alias("member_sum"),
            (published_total - member_sum).alias("difference"),
            F.expr("count_if(NOT is_total AND obs_value IS NULL)").alias(
                "blank_members"
            ),
        )
        .filter("difference <> 0")
    )


def find_annual_mismatches(cells: DataFrame) -> DataFrame:
    """Return annual values that differ from the sum of their quarters."""
    valid_cells = cells.filter("obs_value IS NOT NULL").withColumn(
        "is_quarter", F.isnotnull("period_date")
    )
    is_quarter = F.col("is_quarter")
    return (
        valid_cells.filter(is_quarter | F.expr(is_annual("time_period_code")))
        .groupBy("dataset", *CELL_CODES, F.col("year").cast("bigint").alias("year"))
        .agg(
            sum_where(~is_quarter, "obs_value").alias("annual_value"),
            F.zeroifnull(sum_where(is_quarter, "obs_value")).alias("quarter_sum"),
            # Count quarters with a bitmask to avoid the extra shuffle of a distinct count.
            F.expr("bigint(bit_count(bit_or(if(is_quarter, 1 << quarter, 0))))").alias(
                "quarters"
            ),
        )
        .withColumn("difference", F.col("annual_value") - F.col("quarter_sum"))
        .filter("difference <> 0")
    )


def stated_totals(raw: DataFrame, dataset: Dataset) -> DataFrame:
    """Return a dataset's published tourist totals per territory, country and quarter.

    Excludes the rest-of-world category because each dataset lists different countries.
    """
    selectors = {dim.source_code: TOTAL for dim in dataset.breakdowns}
    selectors |= {dim.source_code: PERSONS for dim in dataset.units}
    totals = filter_by_selectors(raw, **selectors).filter(
        F.col(COUNTRY.source_code) != OTHER
    )
    required_columns = ["territory_code", "country_code", "period_date", "obs_value"]
    return cell_rows(totals, dataset).select("dataset", *required_columns).dropna()


def compare_dataset_totals(totals: DataFrame) -> DataFrame:
    """Pivot published totals by dataset and compute the spread where at least two are present."""
    columns = list(TOTAL_COLUMNS.values())
    pivoted_df = totals.groupBy("territory_code", "country_code", "period_date").agg(
        *(
            F.max(F.when(F.col("dataset") == dataset, F.col("obs_value"))).alias(column)
            for dataset, column in TOTAL_COLUMNS.items()
        )
    )
    comparable_df = pivoted_df.dropna(thresh=2, subset=columns)
    return comparable_df.withColumn("spread", F.greatest(*columns) - F.least(*columns))


def compute_rollup_differences(mart_df: DataFrame, territories: DataFrame) -> DataFrame:
    """Compare each parent territory's quarterly value with the sum of its leaf descendants."""
    # Leaves roll up to all of their ancestors; non-leaf territories map only to themselves.
    rollup_mapping = (
        build_transitive_closure(territories)
        .join(with_leaf_flag(territories), "territory_code")
        .filter("is_leaf = (distance > 0)")
    )
    is_leaf = F.col("is_leaf")
    return (
        sum_tourists(mart_df, "territory_code", "period_date")
        .join(rollup_mapping, "territory_code")
        .groupBy(F.col("ancestor_code").alias("territory_code"), "period_date")
        .agg(
            sum_where(~is_leaf, "tourists").alias("published_tourists"),
            sum_where(is_leaf, "tourists").alias("leaf_tourists"),
            F.count_if(is_leaf).alias("reporting_leaves"),
        )
        .withColumn("difference", F.col("published_tourists") - F.col("leaf_tourists"))
    )


@job
def reconcile_dimension_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report published accommodation totals that differ from the member sums used by the marts."""
    raw = read_table(spark, data_dir, ACCOMMODATIONS.name)
    return find_total_mismatches(extract_accommodation_cells(raw))


@job
def reconcile_annual_quarters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report annual values that differ from the sum of their quarters, across all datasets."""
    return find_annual_mismatches(union_datasets(spark, data_dir, cell_rows))


@job
def reconcile_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare tourist totals across the three datasets per territory, country and quarter."""
    return compare_dataset_totals(union_datasets(spark, data_dir, stated_totals))


@job
def territory_rollup_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each parent territory's published value with the sum of its leaf territories."""
    mart_df = BY_ACCOMMODATION.read(spark, data_dir)
    return compute_rollup_differences(
        mart_df, read_table(spark, data_dir, "territories")
    )
