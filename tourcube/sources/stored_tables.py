"""Read a warehouse table by path, without a catalog."""

from pyspark.sql import DataFrame, SparkSession

from tourcube.storage import Journal


def get_table_journal(spark: SparkSession, location: str) -> Journal:
    """Return a table's journal, whose latest entry has its `schema` and data subfolder (`files`)."""
    return Journal(spark, f"{location}/journal")


def read_stored_table(spark: SparkSession, location: str) -> DataFrame | None:
    """Read the current version of the table at `location`, or return None if it does not exist."""
    state = get_table_journal(spark, location).latest()
    return state and spark.read.schema(state["schema"]).parquet(
        f"{location}/{state['files']}"
    )
