"""Snapshot table of current figures, maintained by upserting batches of release records."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tourcube.concurrency import run_concurrently
from tourcube.jobs import job
from tourcube.operators.cells import CELL, HAS_CELL
from tourcube.revisions.records import VERSION_COLUMNS, figures, read_releases
from tourcube.scratch import resolve_output_root
from tourcube.sinks.folders import write_parquet
from tourcube.sinks.merge_table import MergeTable, by_quarter

# Cells that have no date, such as annual ones, share one partition.
CELL_PARTITIONING = by_quarter("period_date")


@dataclass(frozen=True)
class CurrentSnapshotTable:
    """Table holding the latest record for each cell, stored under `folder`.

    A withdrawal is kept as a tombstone (a null-valued record hidden from readers) so that an
    older, late-arriving record cannot restore the cell.
    """

    spark: SparkSession
    folder: str

    @property
    def cells(self) -> MergeTable:
        """The table of cell values, including tombstones, partitioned by reporting quarter."""
        return MergeTable(
            self.spark, f"{self.folder}/cells", CELL, VERSION_COLUMNS, CELL_PARTITIONING
        )

    @property
    def quarantine(self) -> MergeTable:
        """The table of raw records with an incomplete cell key, deduplicated by `record_id`."""
        path = f"{self.folder}/quarantine"
        return MergeTable(
            self.spark, path, ["record_id"], ["received_at"], "year(published_at)"
        )

    def merge(self, records: DataFrame) -> None:
        """Upsert one batch of raw records, quarantining those with an incomplete cell key."""
        self._set_aside(records)
        self.cells.merge(figures(records))

    def merge_by_quarter(self, records: DataFrame) -> None:
        """Upsert an archive of raw records in order, batched by calendar quarter of arrival."""
        run_concurrently(
            self.spark,
            lambda: self._set_aside(records),
            lambda: self._merge_archive(records),
        )

    def read(self) -> DataFrame:
        """Return current values with their record ID and publication time, excluding tombstones."""
        active_cells = self.cells.read().filter("tourists IS NOT NULL")
        return active_cells.select(*CELL, "tourists", "record_id", "published_at")

    def _set_aside(self, records: DataFrame) -> None:
        self.quarantine.merge(records.filter(f"({HAS_CELL}) IS NOT TRUE"))

    def _merge_archive(self, records: DataFrame) -> None:
        """Stage the archive once, partitioned by batch, so each merge reads only its own batch."""
        batched = figures(records).withColumn(
            "delivery", F.expr(by_quarter("received_at"))
        )
        staged = write_parquet(
            batched, resolve_output_root(self.spark), partition_by=["delivery"]
        )
        batches = staged.groupBy("delivery").agg(self.cells.touched()).collect()
        # If the archive has no cells, merge one empty batch so the table is still created.
        for quarter, affected_partitions in sorted(batches) or [(0, [])]:
            self.cells.merge(
                staged.filter(F.col("delivery") == quarter).drop("delivery"),
                affected_partitions,
            )


@job
def upsert_release_revisions(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Apply inserts, updates and withdrawals to the current snapshot in quarterly batches."""
    snapshot = CurrentSnapshotTable(
        spark, f"{resolve_output_root(spark, root)}/current_figures"
    )
    snapshot.merge_by_quarter(read_releases(spark, data_dir))
    return snapshot.read()
