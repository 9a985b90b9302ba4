"""Load the warehouse from delivered extracts, which may be malformed or overlap."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tourcube.concurrency import run_concurrently
from tourcube.datasets import COUNTRY, TERRITORY
from tourcube.extracts.landing import IS_USABLE, SOURCE_FILES
from tourcube.extracts.parsing import (
    DIMENSION_COLUMNS,
    extract_fields,
    get_malformed_lines,
    with_header,
    with_rejection_reason,
)
from tourcube.jobs import job
from tourcube.operators.cleaning import empty_strings_to_null, parse_value_and_period
from tourcube.operators.ranking import get_latest_per_key
from tourcube.operators.totals import union_by_name
from tourcube.plans.workspace import Workspace
from tourcube.scratch import checkpoint_rows, materialize_with_size_stats
from tourcube.sinks.catalog import MonthlyTable
from tourcube.sinks.folders import write_parquet
from tourcube.sources.tables import read_table

_FILE_KEYS = ("dataset", "file_name")
_CELL_KEYS = (
    "dataset",
    *(name for name in DIMENSION_COLUMNS if "_code" in name),
    "time_period_code",
)
# The highest rank takes precedence: downloads over backups, then the most recent copy.
_RANK_EXPR = "struct(origin = 'fresh' AS is_fresh, fetched_at, file_id) AS rank"


def get_deliveries_table(workspace: Workspace) -> MonthlyTable:
    """Return the warehouse table that holds the cleaned extract rows of all datasets."""
    cluster_by = ["dataset", TERRITORY.source_code, COUNTRY.source_code]
    return MonthlyTable(
        workspace.namespace("raw"), "delivered_observations", cluster_by
    )


def validate_copies(copies_df: DataFrame) -> DataFrame:
    """Return each copy's keys, `rank` and rejection `reason` (null if valid), without its text."""
    reason_expr = (
        f"if({IS_USABLE}, reason, 'failed download or empty backup') AS reason"
    )
    return with_rejection_reason(with_header(copies_df)).selectExpr(
        *_FILE_KEYS, "file_id", _RANK_EXPR, reason_expr
    )


def parse_delivered_lines(files_df: DataFrame) -> DataFrame:
    """Parse the well-formed lines of ranked files and add `has_value` and `is_kept` flags.

    If several files contain a cell, `is_kept` marks all its lines in the top-ranked file only.
    """
    fields_df = (
        extract_fields(with_header(files_df), "rank")
        .filter("is_complete")
        .drop("is_complete")
    )
    normalised_df = empty_strings_to_null(fields_df).withColumn(
        "has_value", F.isnotnull("obs_value")
    )
    # Use a struct as the join key, because struct equality is null-safe for its fields.
    lines_df = materialize_with_size_stats(
        parse_value_and_period(normalised_df)
    ).withColumn("cell", F.struct(*_CELL_KEYS))
    best_files_df = materialize_with_size_stats(
        lines_df.groupBy("cell").agg(F.max("rank")["file_id"].alias("best_file"))
    )
    flagged_df = lines_df.join(best_files_df, "cell").withColumn(
        "is_kept", F.col("file_id") == F.col("best_file")
    )
    return flagged_df.drop("cell", "rank", "best_file", "year")


def load_deliveries(workspace: Workspace, copies_df: DataFrame) -> DataFrame:
    """Overwrite the table with the top-ranked valid copy of each file and return a load summary.

    Before loading, write unusable copies and their rejection reasons to `deliveries/rejected`,
    files with no valid copy to `deliveries/missing`, and malformed lines from the selected copies
    to `deliveries/quarantine`.
    """
    validated_df = checkpoint_rows(validate_copies(copies_df))
    output_dir = f"{workspace.root}/deliveries"
    selected_df = get_latest_per_key(
        validated_df.filter("reason IS NULL"), _FILE_KEYS, ["rank"]
    )
    files_df = copies_df.join(
        materialize_with_size_stats(selected_df.select("file_id", "rank")), "file_id"
    )
    rejected_df = validated_df.filter("reason IS NOT NULL").drop("rank")
    missing_df = (
        validated_df.select(*_FILE_KEYS)
        .distinct()
        .join(selected_df, [*_FILE_KEYS], "left_anti")
    )
    lines_df, *_ = run_concurrently(
        workspace.spark,
        lambda: parse_delivered_lines(files_df),
        lambda: write_parquet(rejected_df, f"{output_dir}/rejected"),
        lambda: write_parquet(missing_df, f"{output_dir}/missing"),
        lambda: write_parquet(
            get_malformed_lines(files_df), f"{output_dir}/quarantine"
        ),
    )
    is_loaded = F.col("is_kept") & F.col("has_value")
    stored_df = get_deliveries_table(workspace).replace(
        lines_df.filter(is_loaded).drop("is_kept", "has_value")
    )

    key_exprs = ("dataset", f"{TERRITORY.source_code} AS territory_code", "period_date")
    loaded_df = stored_df.selectExpr(*key_exprs, "true AS is_loaded", "obs_value")
    excluded_df = lines_df.filter(~is_loaded).selectExpr(
        *key_exprs, "NOT is_kept AS is_superseded"
    )
    return (
        union_by_name([loaded_df, excluded_df])
        .groupBy("dataset", "territory_code", "period_date")
        .agg(
            F.count_if("is_loaded").alias("loaded_rows"),
            F.count_if("is_superseded").alias("superseded_rows"),
            F.sum("obs_value").alias("value_sum"),
        )
    )


@job
def refresh_from_deliveries(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load the delivered extracts, skipping invalid copies and deduplicating cells across files."""
    return load_deliveries(
        Workspace.at(spark, root), read_table(spark, data_dir, SOURCE_FILES)
    )
