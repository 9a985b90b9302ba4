"""Overwrite folders of CSV and Parquet files, leaving no stale files from earlier writes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter

from tourcube import storage
from tourcube.functions.quoting import quoted
from tourcube.session import SMALL_TASK_SETTINGS, default_settings
from tourcube.sources.csv_files import CSV_OPTIONS

# About 50 MB of text. A landed CSV file is read by a single task.
CSV_ROWS_PER_FILE = 250_000
# Labels repeat on every line, so even the fastest compression level cuts the size by over 90%.
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# With one open writer per partition, a task need not buffer and sort its rows. Above this limit, it
# sorts the remaining rows. Every unsorted partitioned write must acquire this setting through
# `default_settings`: the write fails if another thread unsets it between planning and execution.
CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "64"}


def create_overwrite_writer(
    df: DataFrame, whole_folder: bool = True
) -> DataFrameWriter:
    """Return a writer that overwrites either the whole folder or only the partitions in `df`.

    A whole-folder overwrite also writes a `_SUCCESS` marker. Both options override cluster defaults.
    """
    return (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "static" if whole_folder else "dynamic")
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", whole_folder)
    )


def write_csv(df: DataFrame, folder: str) -> None:
    """Overwrite `folder` with gzipped CSV files, each with a header, preserving text verbatim."""
    with default_settings(df.sparkSession, SMALL_TASK_SETTINGS):
        create_overwrite_writer(df).options(
            maxRecordsPerFile=CSV_ROWS_PER_FILE, **_GZIP_OPTIONS
        ).csv(
            folder,
            lineSep="\n",
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
            **CSV_OPTIONS,
        )


def write_parquet(
    df: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite `folder` with Parquet files, without a shuffle, and read them back."""
    spark = df.sparkSession
    with default_settings(spark, SMALL_TASK_SETTINGS | CONCURRENT_WRITER_SETTINGS):
        create_overwrite_writer(df).parquet(folder, partitionBy=list(partition_by))
    if partition_by and not storage.has_glob_match(spark, f"{folder}/*=*"):
        # An empty DataFrame writes no partitions, but readers need a file to infer the schema.
        null_partition = "/".join(f"{name}={_NULL_PARTITION}" for name in partition_by)
        df.drop(*partition_by).filter("false").write.parquet(
            f"{folder}/{null_partition}"
        )
    stored_df = spark.read.schema(df.schema).parquet(folder)
    return stored_df.selectExpr(*map(quoted, df.columns))


def write_partitions(
    df: DataFrame, folder: str, partition_by: Sequence[str], sort_by: Sequence[str] = ()
) -> DataFrame:
    """Rebalance `df` by the partition columns, then write it with `write_parquet`.

    Use when each output partition's rows are spread across all tasks. A small partition becomes one
    file rather than one per task, and a large one is split across tasks according to its size.
    """
    rebalanced_df = df.hint("rebalance", *partition_by)
    if sort_by:
        rebalanced_df = rebalanced_df.sortWithinPartitions(*partition_by, *sort_by)
    return write_parquet(rebalanced_df, folder, partition_by)
