"""Mart layer: quarterly aggregates that exclude total rows and can safely be rolled up further.

Territories are the exception. A region and its subdivisions all have rows, so summing across
territories can still double-count tourists.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tourcube.datasets import MEASURE, REVENUE
from tourcube.functions.periods import year_pushdown_filter
from tourcube.jobs import job
from tourcube.operators.cleaning import IS_QUARTERLY, clean_rows
from tourcube.operators.totals import exclude_totals, filter_by_selectors
from tourcube.plans.staging import STAGED_ACCOMMODATIONS, STAGED_AGE_SEX, StagingModel
from tourcube.plans.workspace import Workspace
from tourcube.sinks.catalog import MONTH_COLUMN, MonthlyTable
from tourcube.sources.stored_tables import read_stored_table
from tourcube.sources.tables import read_normalized


@dataclass(frozen=True)
class Mart:
    """A mart that aggregates staged rows by quarter and `keys`.

    Label columns in `keys` are part of the grain, so a code with varying labels gets multiple rows.
    """

    name: str
    staging: StagingModel
    keys: tuple[str, ...]
    cluster_by: tuple[str, ...]
    total: str = "total_tourists"

    @property
    def group_columns(self) -> tuple[str, ...]:
        """The grouping columns: every mart column except the total."""
        return ("period_date", "year", "quarter", *self.keys)

    def members(self, staged_df: DataFrame) -> DataFrame:
        """Filter out staged rows that are totals of other rows."""
        dimensions = self.staging.dataset.summed_dimensions
        return exclude_totals(staged_df, (dim.code for dim in dimensions))

    def facts(self, staged_df: DataFrame) -> DataFrame:
        """Project quarterly, non-total rows to the mart's schema without aggregating them.

        Summing these rows gives the same result as summing the mart and avoids the mart's shuffle.
        """
        quarterly_df = self.members(staged_df).filter(IS_QUARTERLY)
        return quarterly_df.selectExpr(*self.group_columns, f"tourists AS {self.total}")

    def read_facts(
        self, spark: SparkSession, data_dir: str, **selectors: object
    ) -> DataFrame:
        """Read facts directly from the source, filtered by selectors such as `sex="Female"`."""
        dataset = self.staging.dataset
        # Also filter on the source columns so that the predicates are pushed down to the scan.
        source_filters = {
            dim.source_code: selectors.get(dim.code) for dim in dataset.dimensions
        } | {
            dim.source_label: selectors.get(dim.label)
            for dim in dataset.dimensions
            if not dim.fallback_labels
        }
        df = filter_by_selectors(
            read_normalized(spark, data_dir, dataset.name), **source_filters
        )
        if selectors.get("year") is not None:
            df = df.filter(
                year_pushdown_filter("time_period_code", [selectors["year"]])
            )
        detail_df = exclude_totals(
            df, (dim.source_code for dim in dataset.summed_dimensions)
        )
        return filter_by_selectors(
            self.facts(self.staging.stage(clean_rows(detail_df))), **selectors
        )

    def read(
        self, spark: SparkSession, data_dir: str, **selectors: object
    ) -> DataFrame:
        """Read report input from the stored mart in `data_dir`, falling back to source facts."""
        stored_df = self._stored_in(spark, data_dir)
        if stored_df is None:
            return self.read_facts(spark, data_dir, **selectors)
        if selectors.get("year") is not None:
            stored_df = stored_df.filter(F.year(MONTH_COLUMN) == selectors["year"])
        return filter_by_selectors(stored_df, **selectors)

    def read_summed(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the stored mart in `data_dir`, or aggregate it from the source if there is none."""
        stored_df = self._stored_in(spark, data_dir)
        return (
            self.summed(self.read_facts(spark, data_dir))
            if stored_df is None
            else stored_df
        )

    def summed(self, facts_df: DataFrame) -> DataFrame:
        """Aggregate facts to the mart's grain."""
        return facts_df.groupBy(*self.group_columns).agg(
            F.sum(self.total).alias(self.total)
        )

    def table(self, space: Workspace) -> MonthlyTable:
        """Return the mart's warehouse table, which aggregates facts on write."""
        return MonthlyTable(
            space.namespace("mart"), self.name, self.cluster_by, self.total
        )

    def build(self, space: Workspace, facts_df: DataFrame) -> DataFrame:
        """Overwrite the mart table and return a DataFrame that reads it."""
        table = self.table(space).counting_rows()
        return table.replace(facts_df.select(*self.group_columns, self.total))

    def _stored_in(self, spark: SparkSession, data_dir: str) -> DataFrame | None:
        return read_stored_table(spark, f"{data_dir}/{self.name}")


_GEOGRAPHY_COLUMNS = (
    "territory_code",
    "territory_name",
    "country_code",
    "country_name",
)

BY_ACCOMMODATION = Mart(
    "mart_tourists_by_accommodation",
    STAGED_ACCOMMODATIONS,
    keys=(
        *_GEOGRAPHY_COLUMNS,
        "accommodation_type_code",
        "accommodation_type",
        "accommodation_category",
    ),
    cluster_by=("country_code", "accommodation_type_code"),
)
BY_DEMOGRAPHICS = Mart(
    "mart_tourists_by_demographics",
    STAGED_AGE_SEX,
    keys=(*_GEOGRAPHY_COLUMNS, "sex_code", "sex", "age_group_code", "age_group"),
    cluster_by=("country_code", "sex_code", "age_group_code"),
)
# The revenue staging view omits the measure column, so this mart uses a staging model that adds it.
BY_INCOME = Mart(
    "mart_revenue_by_income",
    StagingModel(REVENUE, (f"{MEASURE.source_code} AS {MEASURE.code}",)),
    keys=("territory_code", "country_code", "income_level_code", "measure_code"),
    cluster_by=("territory_code", "measure_code"),
    total="total_value",
)


@job
def mart_tourists_by_accommodation(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Materialize quarterly tourists by territory, country of residence and accommodation type."""
    facts_df = BY_ACCOMMODATION.read_facts(spark, data_dir)
    return BY_ACCOMMODATION.build(Workspace.at(spark, root), facts_df)


@job
def mart_tourists_by_demographics(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Materialize quarterly tourists by territory, country of residence, sex and age group."""
    facts_df = BY_DEMOGRAPHICS.read_facts(spark, data_dir)
    return BY_DEMOGRAPHICS.build(Workspace.at(spark, root), facts_df)


@job
def mart_revenue_by_income(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Materialize quarterly totals by territory, country and income level.

    Person counts and spending are kept as separate measures.
    """
    return BY_INCOME.build(
        Workspace.at(spark, root), BY_INCOME.read_facts(spark, data_dir)
    )


def summarize_quarters(mart_df: DataFrame) -> DataFrame:
    """Return the row count and tourist total for each partition of a stored tourist mart."""
    return mart_df.groupBy("period_date").agg(
        F.count("*").alias("mart_rows"), F.sum("total_tourists").alias("total_tourists")
    )


@job
def materialize_table(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Materialize the demographics mart and report each partition's row count and tourist total."""
    return summarize_quarters(mart_tourists_by_demographics(spark, data_dir, root))
