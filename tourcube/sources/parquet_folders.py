"""Read folders of Parquet files, inferring the schema from the files."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

_NO_DATA_ERROR_CLASSES = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def read_parquet_folder(
    spark: SparkSession, folder: str, partitioned: bool = True
) -> DataFrame:
    """Read the `.parquet` files under `folder`, or raise FileNotFoundError if there are none.

    If `partitioned` is true, subfolders such as `year=2019` become partition columns. Otherwise,
    files are listed recursively without partition discovery.
    """
    try:
        return spark.read.parquet(
            folder, pathGlobFilter="*.parquet", recursiveFileLookup=not partitioned
        )
    except AnalysisException as error:
        if error.getCondition() in _NO_DATA_ERROR_CLASSES:
            raise FileNotFoundError(f"No Parquet files under {folder}") from error
        raise
