"""Reshape observations for publication."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tourcube.datasets import TOTAL
from tourcube.functions.periods import QUARTER_SEPARATOR
from tourcube.jobs import job
from tourcube.operators.cells import CELL_CODES, cell_rows
from tourcube.operators.cleaning import HAS_VALID_VALUE
from tourcube.plans.marts import BY_DEMOGRAPHICS
from tourcube.scratch import resolve_output_root
from tourcube.sinks.folders import write_parquet
from tourcube.sources.tables import union_datasets


def build_long_observations(cells: DataFrame) -> DataFrame:
    """Filter cell rows from any dataset to those with a valid value, and flag totals."""
    codes = F.array("country_code", "code_1", "code_2")
    is_total = F.array_contains(codes, TOTAL).eqNullSafe(True).alias("is_total")
    observation_columns = [
        "time_period_code",
        "period_date",
        "obs_value",
        is_total,
        "status_code",
    ]
    return cells.filter(HAS_VALID_VALUE).select(
        "dataset", *CELL_CODES, *observation_columns
    )


def build_cube_with_totals(mart_df: DataFrame) -> DataFrame:
    """Aggregate the demographics mart per quarter and year, with country, sex and age totals.

    These columns are never null in the mart, so a null in a grouping set always marks a subtotal.
    """
    code_columns = ["country_code", "sex_code", "age_group_code"]
    fixed_keys = ["territory_code", "year"]
    cube_keys = ["quarter", *code_columns]
    sizes = range(len(cube_keys) + 1)
    grouping_sets = [
        [*fixed_keys, *subset]
        for size in sizes
        for subset in combinations(cube_keys, size)
    ]
    aggregated_df = mart_df.groupingSets(grouping_sets, *fixed_keys, *cube_keys).agg(
        F.sum("total_tourists").alias("tourists")
    )
    return aggregated_df.select(
        "territory_code",
        F.concat_ws(QUARTER_SEPARATOR, "year", "quarter").alias("time_period_code"),
        *(F.coalesce(column, F.lit(TOTAL)).alias(column) for column in code_columns),
        "tourists",
    )


@job
def unified_observations(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write valid observations from all datasets as one long table, partitioned by dataset."""
    df = build_long_observations(union_datasets(spark, data_dir, cell_rows))
    return write_parquet(
        df, f"{resolve_output_root(spark, root)}/observations", partition_by=["dataset"]
    )


@job
def rebuild_cube_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a publishable age and sex cube whose dimension and annual totals reconcile exactly."""
    return build_cube_with_totals(BY_DEMOGRAPHICS.read(spark, data_dir))
