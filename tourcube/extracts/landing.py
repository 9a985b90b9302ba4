"""Select one copy of each extract from its downloads and backups and write it to the landing zone."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tourcube.jobs import job
from tourcube.scratch import resolve_output_root
from tourcube.sinks.folders import write_partitions
from tourcube.sources.parquet_folders import read_parquet_folder
from tourcube.sources.tables import read_table

SOURCE_FILES = "source_files"

# A download with a null HTTP status has timed out. File content is not validated here.
IS_USABLE = """coalesce(
    csv_text IS NOT NULL AND (origin = 'backup' OR origin = 'fresh' AND http_status < 400), false
)"""


def select_best_copies(copies_df: DataFrame) -> DataFrame:
    """Return one row per file: the latest usable download, else the latest backup, else `missing`.

    Each task keeps only its top-ranked copy of a file before the shuffle, regardless of fetch count.
    """
    priority_window = Window.partitionBy("dataset", "file_name").orderBy(
        F.desc("is_usable"), F.desc("is_fresh"), F.desc("fetched_at"), F.desc("file_id")
    )
    candidates_df = copies_df.selectExpr(
        "dataset",
        "file_name",
        "origin",
        "fetched_at",
        f"{IS_USABLE} AS is_usable",
        "origin = 'fresh' AS is_fresh",
        "if(is_usable, file_id, NULL) AS file_id",
        "if(is_usable, csv_text, NULL) AS csv_text",
    )
    selected_df = candidates_df.withColumn(
        "choice", F.row_number().over(priority_window)
    ).filter("choice = 1")
    outcome_expr = "if(is_usable, origin, 'missing') AS outcome"
    return selected_df.selectExpr(
        "dataset", "file_name", outcome_expr, "file_id", "csv_text"
    )


def land_extracts(
    copies_df: DataFrame, landing_dir: str, strict: bool = False
) -> DataFrame:
    """Overwrite `landing_dir` with the selected copy of each file and return their metadata.

    The text is stored unchanged in Parquet, partitioned by dataset and sorted by file name, since
    millions of small files would overload the file system. With `strict`, raise FileNotFoundError
    if any file has no usable copy, leaving previously landed data intact.
    """
    selected_df = select_best_copies(copies_df)
    if strict:
        files_df = copies_df.groupBy("dataset", "file_name").agg(
            F.expr(f"any({IS_USABLE}) AS found")
        )
        missing_file = (
            files_df.filter("NOT found").orderBy("dataset", "file_name").first()
        )
        if missing_file:
            raise FileNotFoundError(
                f"No usable copy of {missing_file.dataset}/{missing_file.file_name}"
            )
    output_df = selected_df.withColumn(
        "size_bytes", F.octet_length("csv_text").cast("bigint")
    )
    landed_df = write_partitions(
        output_df, landing_dir, ["dataset"], sort_by=["file_name"]
    )
    return landed_df.drop("csv_text")


def read_landed_extract(
    spark: SparkSession, landing_dir: str, dataset: str, file_name: str
) -> DataFrame:
    """Read a landed file's `file_id` and `csv_text`. The result is empty if the file was missing."""
    predicate = (F.col("dataset") == dataset) & (F.col("file_name") == file_name)
    return (
        read_parquet_folder(spark, landing_dir)
        .filter(predicate)
        .select("file_id", "csv_text")
        .dropna()
    )


@job
def ingest_with_fallback(
    spark: SparkSession, data_dir: str, root: str | None = None, strict: bool = False
) -> DataFrame:
    """Ingest each extract from its download, falling back to its backup if the download failed."""
    copies_df = read_table(spark, data_dir, SOURCE_FILES)
    return land_extracts(
        copies_df, f"{resolve_output_root(spark, root)}/extracts/raw", strict
    )
