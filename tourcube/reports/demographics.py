"""Reports on year-over-year changes in the age and sex distribution of tourists."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tourcube.datasets import OLDER, YOUNGER
from tourcube.functions.arithmetic import percent, sum_where
from tourcube.jobs import job
from tourcube.operators.series import previous_year_value
from tourcube.plans.marts import BY_DEMOGRAPHICS
from tourcube.reports.dashboard import (
    SEGMENT_KEYS,
    sum_by_year_and_age_group,
    compute_segment_shares,
)


def with_yearly_change(yearly_totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the previous calendar year's `tourists` and the year-over-year percentage change."""
    with_previous = yearly_totals.withColumn(
        "previous_tourists", previous_year_value("tourists", keys)
    )
    previous = F.col("previous_tourists")
    return with_previous.withColumn(
        "change_pct", percent(F.col("tourists") - previous, previous)
    )


def compute_segment_changes(mart: DataFrame) -> DataFrame:
    """Compute yearly changes in tourists and share (percentage points) by territory and segment."""
    keys = ["territory_code", *SEGMENT_KEYS]
    changes = with_yearly_change(
        compute_segment_shares(mart, "territory_code", "year"), keys
    )
    share_change = F.col("share_pct") - previous_year_value("share_pct", keys)
    metric_cols = ["tourists", "previous_tourists", "change_pct", "share_pct"]
    return changes.select(
        *keys, "year", *metric_cols, share_change.alias("share_change")
    )


def find_age_crossovers(mart: DataFrame) -> DataFrame:
    """Find the years in which a territory had more younger than older tourists.

    `is_switch` is true if the previous year has both totals and younger did not exceed older.
    """
    age_group = F.col("age_group_code")
    yearly_totals = (
        mart.groupBy("territory_code", "year")
        .agg(
            sum_where(age_group == YOUNGER, "total_tourists").alias("younger"),
            sum_where(age_group == OLDER, "total_tourists").alias("older"),
        )
        .withColumn("younger_lead", F.col("younger") > F.col("older"))
    )
    is_switch = previous_year_value("younger_lead", ["territory_code"]).eqNullSafe(
        False
    )
    return (
        yearly_totals.withColumn("is_switch", is_switch)
        .filter("younger_lead")
        .drop("younger_lead")
    )


@job
def yoy_change_by_age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bar chart's yearly totals by age group, with their year-over-year change."""
    yearly_totals = sum_by_year_and_age_group(BY_DEMOGRAPHICS.read(spark, data_dir))
    return with_yearly_change(yearly_totals, ["age_group"])


@job
def yoy_change_by_age_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year growth and share change by territory, sex and age group."""
    return compute_segment_changes(BY_DEMOGRAPHICS.read(spark, data_dir))


@job
def age_group_crossover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the territories and years in which younger tourists outnumbered older ones."""
    return find_age_crossovers(BY_DEMOGRAPHICS.read(spark, data_dir))
