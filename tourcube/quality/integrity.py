"""Post-build integrity checks for the marts."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tourcube.concurrency import map_concurrently
from tourcube.datasets import OLDER, YOUNGER
from tourcube.functions.arithmetic import quarter_index
from tourcube.jobs import job
from tourcube.operators.series import SERIES_KEYS
from tourcube.operators.totals import union_by_name, tag
from tourcube.plans.marts import BY_ACCOMMODATION, BY_DEMOGRAPHICS, Mart
from tourcube.scratch import materialize

# Row-level checks per mart, mapping each check name to the SQL predicate for failing rows.
_COMMON_ROW_CHECKS = {
    "null_territory": "territory_code IS NULL",
    "negative_total": "total_tourists < 0",
}
ROW_CHECKS = {
    BY_ACCOMMODATION: {
        **_COMMON_ROW_CHECKS,
        "null_label": "territory_name IS NULL OR country_name IS NULL",
        "unmapped_code": "accommodation_category IS NULL",
    },
    BY_DEMOGRAPHICS: {
        **_COMMON_ROW_CHECKS,
        "null_label": "territory_name IS NULL OR country_name IS NULL OR sex IS NULL",
        "unmapped_code": f"age_group_code NOT IN ('{YOUNGER}', '{OLDER}')",
    },
}


def failing_rows(mart_df: DataFrame, checks: Mapping[str, str]) -> DataFrame:
    """Count the rows of an aggregated mart that fail each check, in a single pass.

    Always includes the `split_cell` check, which counts duplicate rows that differ only in labels.
    """
    cell_keys = [
        "period_date",
        *(name for name in mart_df.columns if name.endswith("_code")),
    ]
    failures_per_cell = mart_df.groupBy(*cell_keys).agg(
        *(
            F.expr(f"count_if({condition})").alias(name)
            for name, condition in checks.items()
        ),
        F.expr("if(count(*) > 1, count(*), 0)").alias("split_cell"),
    )
    check_names = [*checks, "split_cell"]
    return (
        failures_per_cell.selectExpr(
            *(f"zeroifnull(sum({name})) AS {name}" for name in check_names)
        )
        .unpivot([], check_names, "check_name", "failing_rows")
        .withColumn("passed", F.col("failing_rows") == 0)
    )


def find_series_gaps(mart_df: DataFrame) -> DataFrame:
    """Return each range of missing quarters within a territory and country time series."""
    next_date = F.lead("period_date").over(
        Window.partitionBy(*SERIES_KEYS).orderBy("period_date")
    )
    periods = (
        mart_df.select(*SERIES_KEYS, "period_date")
        .distinct()
        .withColumn("following", next_date)
    )
    missing_quarters = quarter_index("following") - quarter_index("period_date") - 1
    return periods.select(
        *SERIES_KEYS,
        F.add_months("period_date", 3).alias("gap_start"),
        F.add_months("following", -3).alias("gap_end"),
        missing_quarters.cast("bigint").alias("missing_quarters"),
    ).filter("missing_quarters > 0")


@job
def mart_integrity_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run and report all five data tests on each dashboard mart, even if some fail."""

    def run_checks(mart: Mart) -> DataFrame:
        mart_df = mart.read_summed(spark, data_dir)
        return tag(
            materialize(failing_rows(mart_df, ROW_CHECKS[mart])), model=mart.name
        )

    return union_by_name(map_concurrently(spark, list(ROW_CHECKS), run_checks))


@job
def series_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing quarters within each territory and country time series."""
    return find_series_gaps(BY_ACCOMMODATION.read(spark, data_dir))
