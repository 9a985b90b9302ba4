"""Convert column names between the CSV, raw and cleaned naming conventions.

CSV header `TERRITORIO#en` becomes `territorio_en` in a raw table and `territorio` in a cleaned table.
"""

import re
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tourcube.datasets import Dataset

SPANISH_TAG = "#es"
ENGLISH_TAG = "#en"

# Observation metadata fields (confidentiality, notes, status), which are dropped during cleaning.
METADATA_FIELDS = (
    "CONFIDENCIALIDAD_OBSERVACION#en",
    "CONFIDENCIALIDAD_OBSERVACION#es",
    "NOTAS_OBSERVACION",
    "ESTADO_OBSERVACION#en",
    "ESTADO_OBSERVACION#es",
    "ESTADO_OBSERVACION_CODE",
)


def raw_columns(dataset: Dataset) -> list[str]:
    """Return the expected columns of a dataset's raw table."""
    base_names = [
        *(dimension.source_label for dimension in dataset.dimensions),
        "time_period",
    ]
    dimension_cols = [
        f"{name}_{suffix}" for name in base_names for suffix in ("es", "en", "code")
    ]
    return [*dimension_cols, "obs_value", *map(table_spelling, METADATA_FIELDS)]


def header_spelling(column: str) -> str:
    """Convert a raw table column name to its source CSV header name."""
    return re.sub(r"_(ES|EN)$", lambda match: "#" + match[1].lower(), column.upper())


def table_spelling(field: str) -> str:
    """Convert a CSV header field to its raw table column name."""
    return normalise_column_name(field).replace("#", "_")


def normalise_column_name(field: str) -> str:
    """Trim and lowercase a name, replacing the remaining spaces with underscores."""
    return field.strip(" ").lower().replace(" ", "_")


def untagged(field: str) -> str:
    """Remove the English language tag wherever it appears in a header field."""
    return field.replace(ENGLISH_TAG, "")


def cleaned_name(field: str) -> str | None:
    """Return a header field's column name in the cleaned table, or None if it is dropped."""
    is_dropped = field.endswith(SPANISH_TAG) or field in METADATA_FIELDS
    return None if is_dropped else normalise_column_name(untagged(field))


def cleaned_name_of(field: Column) -> Column:
    """Apply the `cleaned_name` rules to header fields stored in a column."""
    is_dropped = field.endswith(SPANISH_TAG) | field.isin(*METADATA_FIELDS)
    without_tag = F.replace(field, F.lit(ENGLISH_TAG))
    return F.when(~is_dropped, F.translate(F.lower(F.trim(without_tag)), " ", "_"))


def validate_unique_names(fields: Sequence[str], names: Sequence[str]) -> None:
    """Raise ValueError if `names` (one per field) has duplicates, ignoring case as Spark does."""
    name_counts = Counter(name.lower() for name in names)
    colliding_fields = [
        field for field, name in zip(fields, names) if name_counts[name.lower()] > 1
    ]
    if colliding_fields:
        raise ValueError(f"Column names collide: {colliding_fields}")


def validate_required_fields(fields: Sequence[str], dataset: Dataset) -> None:
    """Raise ValueError unless the header has each column required for staging exactly once."""
    retained_fields = [field for field in fields if cleaned_name(field) is not None]
    names = [cleaned_name(field) for field in retained_fields]
    validate_unique_names(retained_fields, names)
    labelled_dimensions = (
        dimension for dimension in dataset.dimensions if dimension not in dataset.units
    )
    required_cols = [dimension.source_code for dimension in dataset.dimensions]
    required_cols += [
        *(dimension.source_label for dimension in labelled_dimensions),
        "time_period_code",
        "obs_value",
    ]
    if missing_cols := [name for name in required_cols if name not in names]:
        raise ValueError(
            f"The header of {dataset.name} lacks the columns {', '.join(missing_cols)}"
        )
