"""Parse each extract by its own header to handle schema drift in column order, naming and count."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tourcube.concurrency import run_concurrently
from tourcube.datasets import COUNTRY, DATASETS, TERRITORY
from tourcube.extracts.landing import IS_USABLE, SOURCE_FILES, select_best_copies
from tourcube.functions import csv_text
from tourcube.functions.headers import cleaned_name_of
from tourcube.jobs import job
from tourcube.operators.cleaning import clean_rows, evaluate_once
from tourcube.scratch import resolve_output_root
from tourcube.sinks.folders import write_parquet, write_partitions
from tourcube.sources.tables import read_table

REQUIRED_COLUMNS = ("time_period_code", "obs_value")
DIMENSION_COLUMNS = (
    TERRITORY.source_label,
    TERRITORY.source_code,
    COUNTRY.source_label,
    COUNTRY.source_code,
    *(
        dimension.source_code
        for dataset in DATASETS
        for dimension in dataset.own_dimensions
    ),
)
_LINEAGE_COLUMNS = ("file_id", "line_no", "dataset")


def with_header(files_df: DataFrame) -> DataFrame:
    """Add `clean_names`, an array with the normalised name of each header field."""
    return evaluate_once(
        files_df, clean_names=F.transform(_raw_header_names(), cleaned_name_of)
    )


def explode_data_lines(files_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode the non-empty data lines into `line_no` and `line_text`, keeping `passthrough_cols`.

    Lines are repartitioned evenly so that a large file is not parsed by a single task.
    """
    exploded_lines = F.posexplode(csv_text.lines(F.col("csv_text"))).alias(
        "index", "line_text"
    )
    lines_df = files_df.select(*passthrough_cols, exploded_lines).selectExpr(
        *passthrough_cols, "index + 1 AS line_no", "line_text"
    )
    return lines_df.filter("line_no > 1 AND line_text <> ''").repartition(
        "file_id", "line_no"
    )


def explode_header_fields(copies_df: DataFrame) -> DataFrame:
    """Return one row per header field of each usable copy, with its clean name and a collision flag."""
    fields_df = copies_df.filter(IS_USABLE).select(
        "file_id", F.posexplode(_raw_header_names())
    )
    names_df = fields_df.select(
        "file_id",
        (F.col("pos") + 1).alias("field_no"),
        F.col("col").alias("raw_name"),
        cleaned_name_of(F.col("col")).alias("clean_name"),
    )
    name_count = F.count("clean_name").over(Window.partitionBy("file_id", "clean_name"))
    return names_df.withColumn("collides", name_count > 1)


def with_rejection_reason(files_df: DataFrame) -> DataFrame:
    """Add a rejection `reason` where the parsed header has duplicates or lacks required columns."""
    sorted_names = F.sort_array("clean_names")
    previous_names = F.array_prepend(sorted_names, F.lit(None))
    duplicates = F.zip_with(
        sorted_names,
        previous_names,
        lambda name, previous: F.when(name == previous, name),
    )
    duplicate_names = F.array_compact(F.array_distinct(duplicates))
    missing_names = F.array_except(F.lit(list(REQUIRED_COLUMNS)), "clean_names")

    def format_reason(prefix: str, names: Column) -> Column:
        return F.when(
            F.size(names) > 0, F.concat(F.lit(prefix), F.array_join(names, ", "))
        )

    reasons = [
        format_reason("colliding columns: ", duplicate_names),
        format_reason("absent columns: ", missing_names),
    ]
    return files_df.withColumn("reason", F.coalesce(*reasons))


def extract_fields(files_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Extract each line's known columns as strings using the parsed header, keeping `passthrough_cols`.

    Short lines are padded and extra fields are ignored; `is_complete` is false in both cases. Lines
    with an unclosed quote are skipped because their field boundaries are ambiguous.
    """
    columns = [*DIMENSION_COLUMNS, *REQUIRED_COLUMNS]
    positions = ", ".join(
        f"int(array_position(clean_names, '{name}')) - 1" for name in columns
    )
    layout_cols = {
        "positions": F.expr(f"array({positions})"),
        "width": F.size("clean_names"),
    }
    line = F.col("line_text")
    lines_df = explode_data_lines(
        files_df.withColumns(layout_cols),
        "file_id",
        "dataset",
        *passthrough_cols,
        *layout_cols,
    )
    split_df = evaluate_once(
        lines_df.filter(~csv_text.has_open_quote(line)),
        fields=csv_text.split_fields(line),
    )
    projected_df = split_df.selectExpr(
        *_LINEAGE_COLUMNS,
        *passthrough_cols,
        "size(fields) = width AS is_complete",
        *(
            f"get(fields, positions[{index}]) AS {name}"
            for index, name in enumerate(columns)
        ),
    )
    return projected_df.withColumns(
        {name: csv_text.unquote(F.col(name)) for name in columns}
    )


def parse_extracts(files_df: DataFrame) -> DataFrame:
    """Return cleaned rows for all lines that `extract_fields` can read. Requires parsed headers."""
    return clean_rows(extract_fields(files_df)).select(
        *_LINEAGE_COLUMNS,
        *DIMENSION_COLUMNS,
        "time_period_code",
        "period_date",
        "obs_value",
        "year",
    )


def find_rejected_files(copies_df: DataFrame) -> DataFrame:
    """Return selected copies that fail header validation, with reasons. Only headers are shuffled."""
    headers_df = copies_df.withColumn(
        "csv_text", csv_text.first_line(F.col("csv_text"))
    )
    rejected_df = _validate_best_copies(headers_df).filter("reason IS NOT NULL")
    return rejected_df.select("dataset", "file_name", "file_id", "reason")


def clean_extracts(
    copies_df: DataFrame, output_dir: str, rejects_dir: str
) -> DataFrame:
    """Overwrite `output_dir` with the selected copies' rows and list rejected files in `rejects_dir`."""
    cleaned_df = parse_extracts(
        _validate_best_copies(copies_df).filter("reason IS NULL")
    )
    stored_df, _ = run_concurrently(
        copies_df.sparkSession,
        lambda: write_partitions(cleaned_df, output_dir, ["dataset", "year"]),
        lambda: write_parquet(find_rejected_files(copies_df), rejects_dir),
    )
    return stored_df


def get_malformed_lines(copies_df: DataFrame) -> DataFrame:
    """Return lines of usable copies that have an unclosed quote or differ from the header in field count."""
    line = F.col("line_text")
    headers_df = copies_df.filter(IS_USABLE).withColumn(
        "header", csv_text.header_line(F.col("csv_text"))
    )
    field_counts_df = headers_df.withColumn(
        "expected_fields", F.size(csv_text.split_fields(F.col("header")))
    )
    line_stats_df = evaluate_once(
        explode_data_lines(field_counts_df, "file_id", "expected_fields"),
        found_fields=F.size(csv_text.split_fields(line)),
        is_open=csv_text.has_open_quote(line),
    )
    reason_expr = """CASE
        WHEN is_open THEN 'open_quote'
        WHEN found_fields < expected_fields THEN 'too_few_fields'
        WHEN found_fields > expected_fields THEN 'too_many_fields'
    END AS reason"""
    validated_df = line_stats_df.selectExpr(
        "file_id",
        "line_no",
        reason_expr,
        "expected_fields",
        "found_fields",
        "line_text",
    )
    return validated_df.filter("reason IS NOT NULL")


def _validate_best_copies(copies_df: DataFrame) -> DataFrame:
    return with_rejection_reason(
        with_header(select_best_copies(copies_df.filter(IS_USABLE)))
    )


def _raw_header_names() -> Column:
    line = csv_text.header_line(F.col("csv_text"))
    fields = F.transform(csv_text.split_fields(line), csv_text.unquote)
    return F.when(line != "", fields).otherwise(F.array())


@job
def normalize_source_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise the header of every extract and flag column name collisions."""
    return explode_header_fields(read_table(spark, data_dir, SOURCE_FILES))


@job
def clean_source_files(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Parse all extracts into one cleaned table, matching columns by name, not by position."""
    output_dir = f"{resolve_output_root(spark, root)}/extracts"
    copies_df = read_table(spark, data_dir, SOURCE_FILES)
    return clean_extracts(
        copies_df, f"{output_dir}/cleaned", f"{output_dir}/rejected"
    ).drop("year")


@job
def quarantine_malformed_lines(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Quarantine lines that a permissive CSV reader would silently pad, truncate or misparse."""
    malformed_df = get_malformed_lines(read_table(spark, data_dir, SOURCE_FILES))
    return write_parquet(
        malformed_df, f"{resolve_output_root(spark, root)}/extracts/quarantine"
    )
