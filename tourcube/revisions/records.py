"""Release records, each holding the value of one accommodation cell as of one publication.

A cell's records are versioned by publication time, with the higher record ID breaking ties.
Arrival time does not affect the ordering, and a replayed record is treated as a duplicate.
"""

from pyspark.sql import DataFrame, SparkSession

from tourcube.datasets import ACCOMMODATIONS
from tourcube.functions.codes import are_member_codes
from tourcube.operators.cells import CELL, extract_accommodation_cells
from tourcube.operators.cleaning import IS_QUARTERLY
from tourcube.sources.tables import read_table

RELEASES_TABLE = "accommodation_releases"

# Names and types of the metadata columns that precede the accommodation dataset's columns.
RECORD_COLUMNS = {
    "record_id": "bigint",
    "published_at": "timestamp_ntz",
    "received_at": "timestamp_ntz",
}
VERSION_COLUMNS = ("published_at", "record_id")

_IS_DETAIL = are_member_codes(
    dimension.code for dimension in ACCOMMODATIONS.summed_dimensions
)
IS_MART_CELL = f"{_IS_DETAIL} AND {IS_QUARTERLY}"


def read_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw release records from `data_dir`."""
    return read_table(spark, data_dir, RELEASES_TABLE)


def figures(records: DataFrame) -> DataFrame:
    """Extract values from records with a complete cell key. `tourists` is null for withdrawals."""
    cells = extract_accommodation_cells(records, *RECORD_COLUMNS)
    return cells.selectExpr(
        *CELL, "period_date", "obs_value AS tourists", *RECORD_COLUMNS
    )
