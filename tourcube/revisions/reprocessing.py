"""Apply released revisions to stored outputs without rebuilding all of them."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tourcube import storage
from tourcube.concurrency import map_concurrently
from tourcube.datasets import ACCOMMODATIONS
from tourcube.functions.periods import period_start, period_year
from tourcube.jobs import job
from tourcube.operators.cells import HAS_CELL, SOURCE_CELL
from tourcube.operators.cleaning import clean_rows, normalize_raw_columns
from tourcube.operators.ranking import get_latest_per_key
from tourcube.operators.totals import exclude_totals, union_by_name, tag
from tourcube.plans.marts import BY_ACCOMMODATION
from tourcube.plans.transform import read_by_year, write_by_year
from tourcube.plans.workspace import Workspace
from tourcube.revisions.records import VERSION_COLUMNS, read_releases
from tourcube.scratch import materialize, materialize_with_size_stats
from tourcube.sinks.catalog import MonthlyTable
from tourcube.sinks.folders import create_overwrite_writer, write_parquet
from tourcube.sinks.merge_table import MergeTable, by_quarter, quarter_partition
from tourcube.sources.tables import read_cleaned
from tourcube.task_sizes import bounded_tasks

TableReplacement = tuple[MonthlyTable, DataFrame]

# Number of hash buckets for period codes. Bounds the size of the collected list of revised periods.
_PERIOD_HASHES = 4096


def apply_revisions(cleaned_df: DataFrame, records: DataFrame) -> DataFrame:
    """Return the cleaned rows with each revised cell replaced by its latest record.

    The latest record replaces all rows of the cell; a record with no value deletes the cell. Rows
    from periods without revisions bypass the shuffle.
    """
    revisions_df = normalize_raw_columns(records.filter(HAS_CELL))
    latest_df = clean_rows(
        get_latest_per_key(revisions_df, SOURCE_CELL, VERSION_COLUMNS)
    )
    period_bucket = F.pmod(F.hash("time_period_code"), F.lit(_PERIOD_HASHES))
    in_revised_bucket = period_bucket.isin(
        revisions_df.agg(F.collect_set(period_bucket)).first()[0]
    )
    revised_keys_df = revisions_df.select(*SOURCE_CELL).distinct()
    unchanged_df = cleaned_df.filter(in_revised_bucket).join(
        revised_keys_df, [*SOURCE_CELL], "left_anti"
    )
    unchanged_df = unchanged_df.unionByName(cleaned_df.filter(~in_revised_bucket))
    return unchanged_df.unionByName(latest_df, allowMissingColumns=True).to(
        cleaned_df.schema
    )


def refresh_revised_quarters(
    table: MonthlyTable, cleaned_df: DataFrame, records: DataFrame
) -> set[datetime.date]:
    """Rebuild and return the quarters of the accommodation mart that have unapplied revisions.

    The latest record per cell is stored alongside the table, and the table metadata holds a
    checksum of the versions applied to each quarter. `records` may therefore be the latest batch or
    the full history. If `cleaned_df` is the warehouse's raw table, only the returned quarters are
    scanned.
    """
    summed_codes = [
        dimension.source_code for dimension in ACCOMMODATIONS.summed_dimensions
    ]
    date_expr = period_start("time_period_code")
    detail_df = exclude_totals(
        records.filter(f"{HAS_CELL} AND {date_expr} IS NOT NULL"), summed_codes
    )
    folder = f"{table.location}/newest_records"
    latest_table = MergeTable(
        records.sparkSession,
        folder,
        SOURCE_CELL,
        VERSION_COLUMNS,
        by_quarter(date_expr),
    )
    latest_table.merge(detail_df)

    # Safe to collect: at most one row per calendar quarter.
    checksums = dict(
        latest_table.read()
        .groupBy(F.expr(date_expr))
        .agg(F.bit_xor(F.xxhash64(*VERSION_COLUMNS)))
        .collect()
    )
    applied_checksums = table.notes().get("revisions", {})
    stale_quarters = {
        quarter
        for quarter, checksum in checksums.items()
        if applied_checksums.get(str(quarter)) != checksum
    }
    if stale_quarters:
        affected_df = cleaned_df.filter(F.col("period_date").isin(list(stale_quarters)))
        revised_df = apply_revisions(
            affected_df, latest_table.read(list(map(quarter_partition, stale_quarters)))
        )
        facts_df = BY_ACCOMMODATION.facts(BY_ACCOMMODATION.staging.stage(revised_df))
        table.replace_months(BY_ACCOMMODATION.summed(facts_df), stale_quarters)
        table.note(
            revisions={
                str(quarter): checksum for quarter, checksum in checksums.items()
            }
        )
    return stale_quarters


def build_accommodation_replacements(
    workspace: Workspace, cleaned_df: DataFrame
) -> list[TableReplacement]:
    """Pair the raw accommodation table and its mart with their new rows from `cleaned_df`."""
    mart = BY_ACCOMMODATION
    return [
        (workspace.raw_table(ACCOMMODATIONS), cleaned_df.drop("year")),
        (mart.table(workspace), mart.facts(mart.staging.stage(cleaned_df))),
    ]


def reload_accommodations(workspace: Workspace, cleaned_df: DataFrame) -> None:
    """Replace the raw accommodation table and its mart. Replacement is atomic per table."""
    map_concurrently(
        workspace.spark,
        build_accommodation_replacements(workspace, cleaned_df),
        lambda pair: pair[0].replace(pair[1]),
    )


def summarize_accommodation_months(workspace: Workspace) -> DataFrame:
    """Return monthly row counts and value sums of the raw table and mart, read via the catalog."""
    raw_table = workspace.raw_table(ACCOMMODATIONS)
    mart_table = BY_ACCOMMODATION.table(workspace)
    values_df = union_by_name(
        tag(
            table.read().selectExpr("period_date", f"{value_column} AS value"),
            table_name=table.name,
        )
        for table, value_column in (
            (raw_table, "obs_value"),
            (mart_table, BY_ACCOMMODATION.total),
        )
    )
    by_month = values_df.groupBy("table_name", "period_date")
    return by_month.agg(
        F.count("*").alias("row_count"), F.sum("value").alias("value_sum")
    )


def rewrite_year(
    stored_df: DataFrame, folder: str, records: DataFrame, year: int
) -> DataFrame:
    """Apply revisions to one year partition of the cleaned `folder` and re-read the folder.

    `stored_df` reads `folder`. Stored rows carry no release version, so `records` must include the
    latest record for each cell. The partition is both input and output, so the revised rows are
    materialized before it is overwritten.
    """
    year_records_df = records.filter(F.expr(period_year("time_period_code")) == year)
    revised_df = materialize(
        apply_revisions(stored_df.filter(F.col("year") == year), year_records_df)
    )
    if revised_df.isEmpty():
        write_parquet(revised_df.drop("year"), f"{folder}/year={year:d}")
    else:
        with bounded_tasks(revised_df):
            create_overwrite_writer(revised_df, whole_folder=False).parquet(
                folder, partitionBy="year"
            )
    return stored_df.sparkSession.read.schema(stored_df.schema).parquet(folder)


@job
def incremental_mart_refresh(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Apply new releases to the affected quarters only, building the mart first if missing."""
    workspace = Workspace.at(spark, root)
    table = BY_ACCOMMODATION.table(workspace)
    if not table.exists():
        BY_ACCOMMODATION.build(workspace, BY_ACCOMMODATION.read_facts(spark, data_dir))
    cleaned_df = read_cleaned(spark, data_dir, ACCOMMODATIONS)
    refresh_revised_quarters(table, cleaned_df, read_releases(spark, data_dir))
    return table.read().select(*BY_ACCOMMODATION.group_columns, BY_ACCOMMODATION.total)


@job
def backfill_year(
    spark: SparkSession, data_dir: str, root: str | None = None, year: int = 2024
) -> DataFrame:
    """Backfill one year of the cleaned accommodation folder, writing the folder first if missing."""
    folder = Workspace.at(spark, root).cleaned(ACCOMMODATIONS)
    if storage.is_complete(spark, folder):
        stored_df = read_by_year(spark, folder)
    else:
        stored_df = write_by_year(read_cleaned(spark, data_dir, ACCOMMODATIONS), folder)
    by_year = rewrite_year(
        stored_df, folder, read_releases(spark, data_dir), year
    ).groupBy("year")
    return by_year.agg(
        F.count("*").alias("row_count"), F.sum("obs_value").alias("value_sum")
    )


@job
def reload_with_revisions(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Fully reload the accommodation table and its mart from source with all releases applied."""
    workspace = Workspace.at(spark, root)
    cleaned_df = read_cleaned(spark, data_dir, ACCOMMODATIONS)
    revised_df = materialize_with_size_stats(
        apply_revisions(cleaned_df, read_releases(spark, data_dir))
    )
    reload_accommodations(workspace, revised_df)
    return summarize_accommodation_months(workspace)
