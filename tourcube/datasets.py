"""Registry of datasets, their dimensions and special codes.

Every dataset is a cube with one row per territory, country of residence, period and combination of
dataset-specific dimensions. Totals are stored alongside detail rows, so a naive sum double-counts.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

TOTAL = "_T"
OTHER = "_O"

YOUNGER = "Y16T44"
OLDER = "Y_GE44"
FEMALE = "F"
HIGHEST_INCOME = "TRAMO_4"
PERSONS = "TURISTAS"
SPENDING = "GASTO"

PRE_PANDEMIC_YEAR = 2019
PANDEMIC_YEARS = (2020, 2021)

# Fallback English labels for accommodation types and age groups with no label in the source.
ACCOMMODATION_LABELS = {
    "HOTEL_ESTRELLAS_5": "5-star hotel",
    "HOTEL_ESTRELLAS_4": "4-star hotel",
    "HOTEL_ESTRELLAS_S1": "1-3 star hotel",
    "APARTAMENTO_VILLA": "Apartment / villa",
    "VIVIENDA_HABITACION_ALQUILADA_PARTICULAR": "Private rental room",
    "VIVIENDA_GRATUITA": "Free accommodation",
    TOTAL: "Total",
    OTHER: "Other",
}
AGE_LABELS = {
    OLDER: "From 44 years and over",
    YOUNGER: "From 16 to 44 years",
    TOTAL: "Total",
}

# Maps each accommodation type to its dashboard category. Totals and unknown types are unmapped.
ACCOMMODATION_CATEGORIES = {
    "HOTEL_ESTRELLAS_5": "Hotel",
    "HOTEL_ESTRELLAS_4": "Hotel",
    "HOTEL_ESTRELLAS_S1": "Hotel",
    "APARTAMENTO_VILLA": "Apartment / villa",
    "VIVIENDA_HABITACION_ALQUILADA_PARTICULAR": "Private rental",
    "VIVIENDA_GRATUITA": "Free accommodation",
    OTHER: "Other",
}


@dataclass(frozen=True)
class Dimension:
    """A cube dimension: its source name and the business names of its code and label columns."""

    name: str
    code: str
    label: str
    fallback_labels: Mapping[str, str] = field(default_factory=dict, compare=False)

    @property
    def source_label(self) -> str:
        """Name of the English label column in a cleaned table."""
        return self.name.lower()

    @property
    def source_code(self) -> str:
        """Name of the code column in a raw or cleaned table."""
        return f"{self.source_label}_code"


TERRITORY = Dimension("TERRITORIO", "territory_code", "territory_name")
COUNTRY = Dimension("PAIS_RESIDENCIA", "country_code", "country_name")
ACCOMMODATION_TYPE = Dimension(
    "TIPO_ALOJAMIENTO",
    "accommodation_type_code",
    "accommodation_type",
    ACCOMMODATION_LABELS,
)
SEX = Dimension("SEXO", "sex_code", "sex")
AGE_GROUP = Dimension("EDAD", "age_group_code", "age_group", AGE_LABELS)
INCOME_LEVEL = Dimension("NIVEL_INGRESOS", "income_level_code", "income_level")
MEASURE = Dimension("MEDIDAS", "measure_code", "measure")


@dataclass(frozen=True)
class Dataset:
    """A cube definition. Its `name` is the same in every layer, from source to warehouse.

    `breakdowns` are additive dimensions that segment the same tourists. `units` distinguish
    measures that must never be summed together, such as tourist counts and spending. `cluster_by`
    sets the sort order of the warehouse table.
    """

    name: str
    breakdowns: tuple[Dimension, ...]
    cluster_by: tuple[Dimension, ...]
    units: tuple[Dimension, ...] = ()

    @property
    def own_dimensions(self) -> tuple[Dimension, ...]:
        """Dimensions specific to this dataset."""
        return self.breakdowns + self.units

    @property
    def dimensions(self) -> tuple[Dimension, ...]:
        """All dimensions except time."""
        return (TERRITORY, COUNTRY, *self.own_dimensions)

    @property
    def summed_dimensions(self) -> tuple[Dimension, ...]:
        """Dimensions whose total rows must be excluded before summing."""
        return (COUNTRY, *self.breakdowns)


ACCOMMODATIONS = Dataset(
    "tourist_accommodations",
    breakdowns=(ACCOMMODATION_TYPE,),
    cluster_by=(TERRITORY, ACCOMMODATION_TYPE, COUNTRY),
)
AGE_SEX = Dataset(
    "tourist_age_sex",
    breakdowns=(SEX, AGE_GROUP),
    cluster_by=(TERRITORY, COUNTRY, SEX, AGE_GROUP),
)
REVENUE = Dataset(
    "tourist_revenue",
    breakdowns=(INCOME_LEVEL,),
    units=(MEASURE,),
    cluster_by=(TERRITORY, COUNTRY, INCOME_LEVEL),
)
DATASETS = (ACCOMMODATIONS, AGE_SEX, REVENUE)

# Reference tables for territories and the codes of the other dimensions.
CODE_LISTS = ("territories", "code_lists")
