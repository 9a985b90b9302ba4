"""Read CSV files with a header, treating every column as a string."""

import csv

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tourcube import storage
from tourcube.functions import csv_text
from tourcube.functions.headers import validate_unique_names

# RFC 4180: a quote inside a quoted field is doubled, and a backslash is an ordinary character.
_DIALECT = {"sep": ",", "escape": '"'}
CSV_OPTIONS = {"header": True, **_DIALECT}

# The subfolder of a landed dataset that holds unmodified source files.
DELIVERED_SUBFOLDER = "delivered"


def read_csv(spark: SparkSession, path: str, **options: str | bool) -> DataFrame:
    """Read a CSV file, or a folder of files with the same header, with one record per line.

    Large files are split across tasks. Raises FileNotFoundError for missing or empty input and
    ValueError for duplicate column names. A header mismatch between files fails the read.
    """
    schema = _schema_from_header(_read_header_line(spark, path))
    return spark.read.csv(path, schema, enforceSchema=False, **CSV_OPTIONS, **options)


def read_landed_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read the records of a landed dataset.

    Malformed lines in unmodified source files are skipped. Files written by `write_csv` may contain
    multiline records and are not splittable, but each is small enough for one task.
    """
    delivered_path = f"{folder}/{DELIVERED_SUBFOLDER}"
    if not storage.exists(spark, delivered_path):
        return read_csv(spark, folder, multiLine=True, lineSep="\n")
    parsed_record = F.from_csv(
        "line_text",
        _schema_from_header(_read_header_line(spark, delivered_path)).toDDL(),
        _DIALECT,
    )
    return (
        validate_csv_lines(spark, delivered_path)
        .filter("is_sound")
        .select(F.inline(F.array(parsed_record)))
    )


def validate_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return `file_name`, `line_text` and the validity flag `is_sound` for each data line.

    A line is valid if it has as many fields as the header and no unclosed quote.
    """
    header = _read_header_line(spark, path)
    line = F.col("line_text")
    field_count_matches = F.size(csv_text.split_fields(line)) == len(
        _schema_from_header(header)
    )
    lines_df = spark.read.text(path).selectExpr(
        "_metadata.file_name", "value AS line_text"
    )
    is_valid = field_count_matches & ~csv_text.has_open_quote(line)
    return lines_df.filter(~line.isin("", header)).withColumn("is_sound", is_valid)


def require_matching_headers(spark: SparkSession, path: str) -> None:
    """Raise ValueError if any file at `path` does not contain the first file's header."""
    has_header = F.bool_or(F.col("value") == _read_header_line(spark, path)).alias(
        "has_header"
    )
    lines_df = (
        spark.read.text(path)
        .select("_metadata.file_path", "value")
        .filter("value <> ''")
    )
    if (
        mismatch := lines_df.groupBy("file_path")
        .agg(has_header)
        .filter("NOT has_header")
        .first()
    ):
        raise ValueError(
            f"The header of {mismatch.file_path} differs from that of the other files"
        )


def _read_header_line(spark: SparkSession, path: str) -> str:
    if not storage.exists(spark, path):
        raise FileNotFoundError(f"No CSV input at {path}")
    first_line = spark.read.text(path).filter("value <> ''").first()
    if first_line is None:
        raise FileNotFoundError(f"The CSV input at {path} is empty")
    return first_line.value


def _schema_from_header(header_line: str) -> StructType:
    """Build an all-string schema, rejecting duplicate names that Spark would silently suffix."""
    column_names = next(csv.reader([header_line]))
    validate_unique_names(column_names, column_names)
    return StructType([StructField(name, StringType()) for name in column_names])
