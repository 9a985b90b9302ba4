"""Read tables from the input folder, where each is stored as `NAME.parquet` or `NAME.csv`.

Either may be a single file or a folder of files.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tourcube import storage
from tourcube.concurrency import map_concurrently
from tourcube.datasets import CODE_LISTS, DATASETS, Dataset
from tourcube.functions.headers import header_spelling, table_spelling
from tourcube.operators.cleaning import (
    clean_rows,
    rename_columns,
    normalize_columns,
    normalize_raw_columns,
)
from tourcube.operators.totals import union_by_name
from tourcube.sources.csv_files import read_csv
from tourcube.sources.stored_tables import read_stored_table


def find_table(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the path of the named table, or raise FileNotFoundError if it is not in `data_dir`."""
    for path in (f"{data_dir}/{name}.parquet", f"{data_dir}/{name}.csv"):
        if storage.exists(spark, path):
            return path
    raise FileNotFoundError(f"Neither {name}.parquet nor {name}.csv is in {data_dir}")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with snake_case column names, such as `territorio_en`.

    Code lists may also be stored as warehouse tables, as they are in the mart layer.
    """
    if name in CODE_LISTS and (
        stored_df := read_stored_table(spark, f"{data_dir}/{name}")
    ):
        return stored_df
    path = find_table(spark, data_dir, name)
    if path.endswith(".csv"):
        return rename_columns(read_csv(spark, path), table_spelling)
    return spark.read.parquet(path)


def read_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """An input table with columns spelled as the office publishes them, like `TERRITORIO#en`."""
    path = find_table(spark, data_dir, name)
    if path.endswith(".csv"):
        return read_csv(spark, path)
    return rename_columns(spark.read.parquet(path), header_spelling)


def read_normalized(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with the columns kept by cleaning, such as `territorio`, as strings."""
    path = find_table(spark, data_dir, name)
    if path.endswith(".csv"):
        return normalize_columns(read_csv(spark, path))
    return normalize_raw_columns(spark.read.parquet(path))


def read_cleaned(spark: SparkSession, data_dir: str, dataset: Dataset) -> DataFrame:
    """Read a dataset and clean it on the fly."""
    return clean_rows(read_normalized(spark, data_dir, dataset.name))


def union_datasets(
    spark: SparkSession,
    data_dir: str,
    transform: Callable[[DataFrame, Dataset], DataFrame],
) -> DataFrame:
    """Apply `transform` to the raw table of every registered dataset and union the results."""
    return union_by_name(
        map_concurrently(
            spark,
            DATASETS,
            lambda dataset: transform(
                read_table(spark, data_dir, dataset.name), dataset
            ),
        )
    )
