"""Staging layer: valid observations with business column names and fallback labels."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tourcube.datasets import (
    ACCOMMODATION_CATEGORIES,
    ACCOMMODATION_TYPE,
    ACCOMMODATIONS,
    AGE_SEX,
    REVENUE,
    TERRITORY,
    Dataset,
    Dimension,
)
from tourcube.functions.codes import are_member_codes, label_or_fallback, translate
from tourcube.jobs import job
from tourcube.operators.cleaning import HAS_VALID_VALUE
from tourcube.plans.load import load_from_source
from tourcube.plans.workspace import Workspace
from tourcube.sources.tables import read_cleaned

CATEGORY_EXPR = translate(ACCOMMODATION_TYPE.source_code, ACCOMMODATION_CATEGORIES)
# Derived from the date rather than the period code, so that annual rows get a null year.
YEAR = "bigint(year(period_date))"


@dataclass(frozen=True)
class StagingModel:
    """A dataset's staging logic, usable as a DataFrame transformation or a SQL view."""

    dataset: Dataset
    derived_columns: tuple[str, ...] = ()
    without_totals_of: tuple[Dimension, ...] = ()

    @property
    def name(self) -> str:
        """The name of the staging view."""
        return f"stg_{self.dataset.name}"

    def stage(self, cleaned_df: DataFrame) -> DataFrame:
        """Apply the staging filter and projection to a cleaned batch or streaming DataFrame."""
        return cleaned_df.filter(self._condition()).selectExpr(*self._columns())

    def create_view(self, space: Workspace) -> DataFrame:
        """Create or replace the view over the loaded raw table. The view reflects later reloads."""
        table = space.raw_table(self.dataset)
        table.attach()
        columns = ", ".join(self._columns())
        query = f"SELECT {columns} FROM {table.full_name} WHERE {self._condition()}"
        return space.namespace("staging").replace_view(self.name, query)

    def _condition(self) -> str:
        member_filter = are_member_codes(
            dim.source_code for dim in self.without_totals_of
        )
        return f"{HAS_VALID_VALUE} AND {member_filter}"

    def _columns(self) -> list[str]:
        dimension_exprs = []
        for dim in (TERRITORY, *self.dataset.summed_dimensions):
            label_expr = label_or_fallback(dim, dim.source_code, dim.source_label)
            dimension_exprs.append(f"{dim.source_code} AS {dim.code}")
            dimension_exprs.append(f"{label_expr} AS {dim.label}")
        return [
            *dimension_exprs,
            *self.derived_columns,
            "time_period_code",
            "period_date",
            f"{YEAR} AS year",
            "bigint(quarter) AS quarter",
            "obs_value AS tourists",
        ]


STAGED_ACCOMMODATIONS = StagingModel(
    ACCOMMODATIONS, (f"{CATEGORY_EXPR} AS accommodation_category",)
)
STAGED_AGE_SEX = StagingModel(AGE_SEX, without_totals_of=AGE_SEX.breakdowns)
STAGED_REVENUE = StagingModel(REVENUE)
STAGING_MODELS = (STAGED_ACCOMMODATIONS, STAGED_AGE_SEX, STAGED_REVENUE)


def _load_and_stage(model: StagingModel, space: Workspace, data_dir: str) -> DataFrame:
    load_from_source(space, model.dataset, data_dir)
    return model.create_view(space)


@job
def stg_tourist_accommodations(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Build the accommodation staging view with fallback labels and categories, keeping totals."""
    return _load_and_stage(STAGED_ACCOMMODATIONS, Workspace.at(spark, root), data_dir)


@job
def stg_tourist_age_sex(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Build the age and sex staging view. Drops sex and age totals but keeps country totals."""
    return _load_and_stage(STAGED_AGE_SEX, Workspace.at(spark, root), data_dir)


@job
def stg_tourist_revenue(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Build the staging view of revenue by income level.

    The view omits the measure column, so `tourists` mixes person counts and monetary amounts. Use
    `mart_revenue_by_income` when summing values.
    """
    return _load_and_stage(STAGED_REVENUE, Workspace.at(spark, root), data_dir)


@job
def materialize_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the staged accommodation rows as the temporary view `staged_accommodations`.

    The view reads the source directly, so nothing has to be loaded first.
    """
    staged_df = STAGED_ACCOMMODATIONS.stage(
        read_cleaned(spark, data_dir, ACCOMMODATIONS)
    )
    staged_df.createOrReplaceTempView("staged_accommodations")
    return spark.table("staged_accommodations")
