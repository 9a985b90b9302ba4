"""Project raw rows onto a cube cell schema shared by all datasets."""

from pyspark.sql import DataFrame

from tourcube.datasets import ACCOMMODATIONS, COUNTRY, TERRITORY, Dataset
from tourcube.functions.codes import are_non_empty
from tourcube.functions.quoting import sql_literal
from tourcube.operators.cleaning import empty_strings_to_null, parse_value_and_period

# Key columns of a cell in any dataset, excluding the time period.
CELL_CODES = ("territory_code", "country_code", "code_1", "code_2")

# Key columns of an accommodation cube cell, under their business and source names.
ACCOMMODATION_CODES = tuple(dimension.code for dimension in ACCOMMODATIONS.dimensions)
CELL = (*ACCOMMODATION_CODES, "time_period_code")
SOURCE_CELL = (
    *(dimension.source_code for dimension in ACCOMMODATIONS.dimensions),
    "time_period_code",
)
HAS_CELL = are_non_empty(SOURCE_CELL)


def cell_rows(raw: DataFrame, dataset: Dataset) -> DataFrame:
    """Project a raw table onto the cell schema and parse value and period, keeping all rows.

    `code_1` and `code_2` are the dataset-specific codes. `has_text` distinguishes an unparseable
    value from a missing one.
    """
    dataset_codes = [
        *(dimension.source_code for dimension in dataset.own_dimensions),
        "string(NULL)",
    ]
    renamed = raw.selectExpr(
        f"{sql_literal(dataset.name)} AS dataset",
        f"{TERRITORY.source_code} AS territory_code",
        f"{COUNTRY.source_code} AS country_code",
        f"{dataset_codes[0]} AS code_1",
        f"{dataset_codes[1]} AS code_2",
        "time_period_code",
        "estado_observacion_code AS status_code",
        "coalesce(obs_value <> '', false) AS has_text",
        "obs_value",
    )
    return parse_value_and_period(empty_strings_to_null(renamed))


def extract_accommodation_cells(raw: DataFrame, *extra_columns: str) -> DataFrame:
    """Select raw accommodation rows with a complete `CELL` key and parse value and period."""
    key_exprs = (f"{source} AS {name}" for source, name in zip(SOURCE_CELL, CELL))
    return parse_value_and_period(
        raw.filter(HAS_CELL).selectExpr(*key_exprs, "obs_value", *extra_columns)
    )
