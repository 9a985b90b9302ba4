"""Revision history of published figures across releases.

Records are first deduplicated to one per cell and release, which keeps window partitions small.
"""

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tourcube.functions.arithmetic import percent
from tourcube.jobs import job
from tourcube.operators.cells import CELL
from tourcube.operators.ranking import get_latest_per_key
from tourcube.revisions.records import (
    IS_MART_CELL,
    VERSION_COLUMNS,
    figures,
    read_releases,
)
from tourcube.scratch import resolve_output_root
from tourcube.sinks.folders import write_parquet

# SQL predicate for each change type, comparing a cell's value in a release with its previous value.
CHANGE_CONDITIONS = {
    "added": "previous IS NULL AND tourists IS NOT NULL",
    "revised": "previous <> tourists",
    "confirmed": "previous = tourists",
    "withdrawn": "previous IS NOT NULL AND tourists IS NULL",
    "still_blank": "previous IS NULL AND tourists IS NULL",
}


def get_latest_per_release(records: DataFrame) -> DataFrame:
    """Return the latest record per cell and release, adding `previous` and `statement_no`."""
    cell_window = Window.partitionBy(*CELL).orderBy("published_at")
    return get_latest_per_key(
        figures(records), [*CELL, "published_at"], ["record_id"]
    ).select(
        *CELL,
        "published_at",
        "tourists",
        F.lag("tourists").over(cell_window).alias("previous"),
        F.row_number().over(cell_window).alias("statement_no"),
    )


def build_version_history(records: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each cell's value, including intervals when it was null."""
    cell_window = Window.partitionBy(*CELL).orderBy("published_at")
    changes = get_latest_per_release(records).filter(
        "statement_no = 1 OR tourists IS DISTINCT FROM previous"
    )
    return changes.select(
        *CELL,
        F.row_number().over(cell_window).alias("version_no"),
        "tourists",
        F.col("published_at").alias("valid_from"),
        F.lead("published_at").over(cell_window).alias("valid_to"),
    )


def summarize_release_changes(records: DataFrame) -> DataFrame:
    """Count each release's cells by change type and sum its net and absolute revisions."""
    by_release = get_latest_per_release(records).groupBy("published_at")
    return by_release.agg(
        *(
            F.expr(f"count_if({condition})").alias(change_type)
            for change_type, condition in CHANGE_CONDITIONS.items()
        ),
        F.expr("zeroifnull(sum(tourists - previous))").alias("net_revision"),
        F.expr("zeroifnull(sum(abs(tourists - previous)))").alias("absolute_revision"),
    )


def compare_totals_as_of(records: DataFrame, moment: datetime.datetime) -> DataFrame:
    """Compare point-in-time and current tourist totals by territory and quarter.

    The point-in-time totals use only records received before `moment`.
    """
    version_key = F.struct(*VERSION_COLUMNS)
    is_before_cutoff = F.expr(f"received_at < TIMESTAMP_NTZ '{moment.isoformat()}'")
    cells = (
        figures(records)
        .filter(IS_MART_CELL)
        .groupBy(*CELL, "period_date")
        .agg(
            F.max_by("tourists", F.when(is_before_cutoff, version_key)).alias(
                "earlier"
            ),
            F.max_by("tourists", version_key).alias("latest"),
        )
    )
    return (
        cells.groupBy("territory_code", "period_date")
        .agg(
            F.sum("earlier").alias("tourists_then"),
            F.sum("latest").alias("tourists_now"),
        )
        .dropna(how="all", subset=["tourists_then", "tourists_now"])
        .withColumn("revision", F.col("tourists_now") - F.col("tourists_then"))
    )


def compute_first_release_errors(records: DataFrame) -> DataFrame:
    """Compare the first published and current values of detail cells, aggregated by quarter.

    A cell is included only if its value is non-null in both its first and latest release.
    """
    # Invert the ID so that the minimum key selects the latest record of the earliest release.
    first_release_key = F.struct("published_at", F.bitwise_not("record_id"))
    cells = (
        figures(records)
        .filter(IS_MART_CELL)
        .groupBy(*CELL, "period_date")
        .agg(
            F.min_by("tourists", first_release_key).alias("initial"),
            F.max_by("tourists", F.struct(*VERSION_COLUMNS)).alias("latest"),
        )
    )
    revision = F.col("latest") - F.col("initial")
    by_period = cells.filter(revision.isNotNull()).groupBy("period_date")
    return by_period.agg(
        F.count("*").alias("cells"),
        F.count_if(revision > 0).alias("revised_up"),
        F.count_if(revision < 0).alias("revised_down"),
        percent(F.sum(revision), F.sum("initial")).alias("net_revision_pct"),
        percent(F.sum(F.abs(revision)), F.sum("initial")).alias(
            "absolute_revision_pct"
        ),
    )


@job
def revision_history(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write each cell's version history, with validity intervals, to Parquet."""
    history = build_version_history(read_releases(spark, data_dir))
    return write_parquet(
        history, f"{resolve_output_root(spark, root)}/revision_history"
    )


@job
def release_change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cells each release added, revised, confirmed or withdrew, and sum its revisions."""
    return summarize_release_changes(read_releases(spark, data_dir))


@job
def revision_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the direction and size of revisions to assess the reliability of first releases."""
    return compute_first_release_errors(read_releases(spark, data_dir))


@job
def mart_as_of(
    spark: SparkSession,
    data_dir: str,
    moment: datetime.datetime = datetime.datetime(2025, 7, 2),
) -> DataFrame:
    """Return the totals as of `moment` (UTC) alongside the current totals."""
    return compare_totals_as_of(read_releases(spark, data_dir), moment)
