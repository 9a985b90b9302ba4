"""Builders of small input folders. Every row that they hold is made up for the tests."""

import datetime
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

HOTEL = "HOTEL_ESTRELLAS_5"
VILLA = "APARTAMENTO_VILLA"
RENTAL = "VIVIENDA_HABITACION_ALQUILADA_PARTICULAR"
FREE = "VIVIENDA_GRATUITA"


def _string_fields(*names: str) -> list[tuple[str, pa.DataType]]:
    return [(name, pa.string()) for name in names]


def _observation_fields(*extra_dimensions: str) -> list[tuple[str, pa.DataType]]:
    def get_dimension_columns(*dimensions: str) -> list[str]:
        return [
            f"{name}_{suffix}" for name in dimensions for suffix in ("es", "en", "code")
        ]

    return _string_fields(
        *get_dimension_columns(
            "territorio", "pais_residencia", *extra_dimensions, "time_period"
        ),
        "obs_value",
        *get_dimension_columns("estado_observacion"),
        "confidencialidad_observacion_es",
        "confidencialidad_observacion_en",
        "notas_observacion",
    )


SCHEMAS = {
    "tourist_accommodations": _observation_fields("tipo_alojamiento"),
    "tourist_age_sex": _observation_fields("sexo", "edad"),
    "tourist_revenue": _observation_fields("nivel_ingresos", "medidas"),
    "accommodation_releases": [
        ("record_id", pa.int64()),
        ("published_at", pa.timestamp("us")),
        ("received_at", pa.timestamp("us")),
        *_observation_fields("tipo_alojamiento"),
    ],
    "source_files": [
        ("file_id", pa.int64()),
        *_string_fields("dataset", "file_name", "origin"),
        ("fetched_at", pa.timestamp("us")),
        ("http_status", pa.int32()),
        ("csv_text", pa.string()),
    ],
    "territories": [
        *_string_fields("territory_code", "parent_code", "name_es", "name_en"),
        ("residents", pa.int64()),
    ],
    "code_lists": _string_fields(
        "dimension_name", "code", "label_es", "label_en", "area_code"
    ),
}


def make_arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the named table's schema. Missing columns default to null."""
    return pa.Table.from_pylist(list(rows), pa.schema(SCHEMAS[name]))


def write_tables(folder: Path, **rows_by_table: Iterable[dict]) -> str:
    """Write all input tables to `folder` and return its path. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, rows_by_table.pop(name, [])),
            folder / f"{name}.parquet",
        )
    assert not rows_by_table
    return str(folder)


def make_observation(
    value: object, period="2019-Q1", territory="T1", country="AA", **more
) -> dict:
    """Build a row with the columns shared by all datasets. A non-null `value` is cast to string."""
    return {
        "territorio_code": territory,
        "territorio_en": f"Land {territory}",
        "pais_residencia_code": country,
        "pais_residencia_en": f"State {country}",
        "time_period_code": period,
        "obs_value": None if value is None else str(value),
        **more,
    }


def stay(value: object, period="2019-Q1", kind=HOTEL, **more) -> dict:
    """Build a row of the accommodation dataset."""
    return make_observation(value, period, tipo_alojamiento_code=kind, **more)


def person(value: object, period="2019-Q1", sex="F", age="Y16T44", **more) -> dict:
    """Build a row of the age and sex dataset."""
    label = {"F": "Female", "M": "Male"}.get(sex)
    return make_observation(
        value, period, sexo_code=sex, sexo_en=label, edad_code=age, **more
    )


def income(
    value: object, period="2019-Q1", level="TRAMO_1", measure="TURISTAS", **more
) -> dict:
    """Build a row of the revenue dataset."""
    return make_observation(
        value, period, nivel_ingresos_code=level, medidas_code=measure, **more
    )


def make_release_record(
    record_id: int, published: str, observation: dict, delay_hours: float = 1
) -> dict:
    """Build a release record for `observation`, a row of the accommodation dataset."""
    published_at = datetime.datetime.fromisoformat(published)
    received_at = published_at + datetime.timedelta(hours=delay_hours)
    return {
        "record_id": record_id,
        "published_at": published_at,
        "received_at": received_at,
    } | observation


def copy(
    file_id: int,
    csv_text: str | None,
    file_name="a.csv",
    origin="fresh",
    status=200,
    day=1,
) -> dict:
    """Build a `source_files` row for a download attempt or backup of an accommodation extract."""
    return {
        "file_id": file_id,
        "dataset": "tourist_accommodations",
        "file_name": file_name,
        "origin": origin,
        "fetched_at": datetime.datetime(2025, 1, day),
        "http_status": status if origin == "fresh" else None,
        "csv_text": csv_text,
    }


def make_territory(
    code: str, parent: str | None = None, residents: int | None = 100
) -> dict:
    """Build a row of the territory code list."""
    return {"territory_code": code, "parent_code": parent, "residents": residents}


def quarters(first_year: int, last_year: int) -> list[str]:
    """Return the quarterly period codes from `first_year` to `last_year`, inclusive."""
    years = range(first_year, last_year + 1)
    return [f"{year}-Q{quarter}" for year in years for quarter in (1, 2, 3, 4)]
