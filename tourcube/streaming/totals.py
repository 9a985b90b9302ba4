"""Streaming jobs that incrementally update the dashboard totals between full refreshes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tourcube.datasets import (
    ACCOMMODATION_CATEGORIES,
    ACCOMMODATION_TYPE,
    AGE_SEX,
    TERRITORY,
)
from tourcube.functions.codes import translate
from tourcube.jobs import job
from tourcube.operators.cells import SOURCE_CELL
from tourcube.operators.cleaning import IS_QUARTERLY, HAS_VALID_VALUE, clean_rows
from tourcube.operators.totals import exclude_totals
from tourcube.plans.staging import YEAR
from tourcube.revisions.current import CELL_PARTITIONING, CurrentSnapshotTable
from tourcube.revisions.records import (
    IS_MART_CELL,
    RECORD_COLUMNS,
    RELEASES_TABLE,
    figures,
)
from tourcube.scratch import resolve_output_root
from tourcube.streaming.feeds import TotalsJob, for_each_batch


class DemographicsTotals(TotalsJob):
    """Aggregates incoming age and sex rows into yearly totals using the demographics mart rules."""

    columns = (
        *(dim.source_code for dim in AGE_SEX.dimensions),
        "time_period_code",
        "obs_value",
    )
    key = ("territory_code", "year", "sex_code", "age_group_code")
    partition = "year"

    def outputs(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        summed_columns = (dim.source_code for dim in AGE_SEX.summed_dimensions)
        column_mapping = {
            dim.source_code: dim.code for dim in (TERRITORY, *AGE_SEX.breakdowns)
        }
        totals_df = (
            exclude_totals(clean_rows(stream_df), summed_columns)
            .filter(f"{HAS_VALID_VALUE} AND {IS_QUARTERLY}")
            .withColumnsRenamed(column_mapping)
            .withColumn("year", F.expr(YEAR))
            .groupBy(*self.key)
            .agg(F.sum("obs_value").alias("tourists"))
        )
        return {"totals": self.keep_equal_to(totals_df)}


class CurrentTotals(TotalsJob):
    """Maintains totals per category using only the latest record for each cell.

    Revisions replace earlier values, so totals cannot simply be incremented. Each micro-batch is
    upserted into the current snapshot, from which the affected quarters are then re-aggregated.
    """

    columns = (*RECORD_COLUMNS, *SOURCE_CELL, "obs_value")
    key = ("territory_code", "period_date", "accommodation_category")
    partition = CELL_PARTITIONING

    def outputs(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "totals": for_each_batch(
                figures(stream_df).filter(IS_MART_CELL), self._store
            )
        }

    def result(self) -> DataFrame:
        return super().result().filter("cells > 0")

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        cells_table = CurrentSnapshotTable(self.spark, self.folder).cells
        affected_quarters = cells_table.merge(batch_df)
        category = F.expr(translate(ACCOMMODATION_TYPE.code, ACCOMMODATION_CATEGORIES))
        totals_df = (
            cells_table.read(affected_quarters)
            .withColumn("accommodation_category", category)
            .groupBy(*self.key)
            .agg(
                F.count("tourists").alias("cells"), F.sum("tourists").alias("tourists")
            )
        )
        self.table.replace(
            totals_df.withColumn("batch_id", F.lit(batch_id)), affected_quarters
        )


@job
def stream_demographics_totals(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Update the totals for the age and sex chart as raw files arrive."""
    stream = DemographicsTotals(
        spark, f"{resolve_output_root(spark, root)}/streams/demographics_totals"
    )
    return stream.consume(data_dir, AGE_SEX.name)


@job
def stream_current_totals(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Maintain current totals per accommodation category from a stream of revisions."""
    stream = CurrentTotals(
        spark, f"{resolve_output_root(spark, root)}/streams/current_totals"
    )
    return stream.consume(data_dir, RELEASES_TABLE)
