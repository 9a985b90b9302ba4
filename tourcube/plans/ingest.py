"""Step `ingest`: land each dataset as CSV with its source header, falling back to a backup."""

import csv
import logging

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from tourcube import storage
from tourcube.datasets import ACCOMMODATIONS, CODE_LISTS, DATASETS, Dataset
from tourcube.functions.headers import validate_required_fields
from tourcube.jobs import job
from tourcube.operators.totals import union_by_name, tag
from tourcube.plans.workspace import Workspace
from tourcube.sinks.copies import write_copy
from tourcube.sinks.folders import write_csv, write_parquet
from tourcube.sources.csv_files import (
    DELIVERED_SUBFOLDER,
    validate_csv_lines,
    read_landed_csv,
    require_matching_headers,
)
from tourcube.sources.tables import find_table, read_source, read_table

log = logging.getLogger(__name__)

_SOURCE_ERRORS = (OSError, ValueError, csv.Error, PySparkException, Py4JJavaError)


def ingest(
    space: Workspace, dataset: Dataset, data_dir: str, backup_dir: str | None = None
) -> str:
    """Land a dataset and return the source directory that was used.

    Falls back to `backup_dir` (default: the `backup` subdirectory) if the source is missing, lacks
    a required column or fails at any point during the copy. Raises FileNotFoundError if the backup
    is missing. Existing landed data is only overwritten after the new header has been validated.

    CSV files are copied byte for byte, and their malformed lines are recorded in quarantine.
    """
    try:
        _land_dataset(space, dataset, data_dir)
        return data_dir
    except _SOURCE_ERRORS as exc:
        backup_dir = backup_dir or f"{data_dir}/backup"
        log.warning(
            "Source of %s failed, trying %s: %.300s", dataset.name, backup_dir, exc
        )
        try:
            _land_dataset(space, dataset, backup_dir)
        except FileNotFoundError:
            message = (
                f"{dataset.name} is not readable in {data_dir} and not in {backup_dir}"
            )
            raise FileNotFoundError(message) from exc
    return backup_dir


def ingest_code_lists(space: Workspace, data_dir: str) -> None:
    """Land any code lists available in the source. The marts do not depend on them."""
    for name in CODE_LISTS:
        try:
            write_parquet(
                read_table(space.spark, data_dir, name), space.landed_list(name)
            )
        except FileNotFoundError:
            log.info("%s has no table %s; an earlier one stays in use", data_dir, name)


def _land_dataset(space: Workspace, dataset: Dataset, data_dir: str) -> None:
    spark = space.spark
    path = find_table(spark, data_dir, dataset.name)
    source_df = read_source(spark, data_dir, dataset.name)
    validate_required_fields(source_df.columns, dataset)
    if not path.endswith(".csv"):
        write_csv(source_df, space.landed(dataset))
        return
    require_matching_headers(spark, path)
    malformed_df = (
        validate_csv_lines(spark, path).filter("NOT is_sound").drop("is_sound")
    )
    if count := write_parquet(malformed_df, space.quarantine(dataset)).count():
        log.warning(
            "%d malformed lines of %s are in %s", count, path, space.quarantine(dataset)
        )
    write_copy(spark, path, space.landed(dataset), DELIVERED_SUBFOLDER)


def require_output(spark: SparkSession, output_dir: str, step: str) -> str:
    """Return `output_dir`, or raise FileNotFoundError if `step` has not finished writing it."""
    if not storage.is_complete(spark, output_dir):
        raise FileNotFoundError(
            f"{output_dir} is missing or incomplete; it is made by step '{step}'"
        )
    return output_dir


def read_landed(space: Workspace, dataset: Dataset) -> DataFrame:
    """Read a dataset's landed CSV with all columns as strings."""
    landed_dir = require_output(space.spark, space.landed(dataset), "ingest")
    return read_landed_csv(space.spark, landed_dir)


def get_landing_status(space: Workspace) -> DataFrame:
    """Report each dataset's status (`landed` or `missing`) and input row count for `transform`."""

    def get_status(dataset: Dataset) -> DataFrame:
        try:
            return read_landed(space, dataset).selectExpr("'landed'", "count(*)")
        except FileNotFoundError:
            return space.spark.sql("SELECT 'missing', bigint(NULL)")

    return union_by_name(
        tag(get_status(dataset).toDF("status", "row_count"), dataset=dataset.name)
        for dataset in DATASETS
    )


@job
def scan_csv(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Land the accommodation dataset as CSV and read it back as the transform step would."""
    space = Workspace.at(spark, root)
    ingest(space, ACCOMMODATIONS, data_dir)
    return read_landed(space, ACCOMMODATIONS)
