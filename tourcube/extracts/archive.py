"""Archive every delivered file byte for byte in the data lake's raw zone for a retention period.

File contents are stored as Parquet rows, since millions of small files would overload the file
system. The archive is partitioned by fetch date, so a run rewrites only the affected partitions. An
expired copy keeps its row, size and checksum, but its `content` is set to null.
"""

import datetime
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tourcube import storage
from tourcube.extracts.landing import SOURCE_FILES
from tourcube.jobs import job
from tourcube.plans.workspace import Workspace
from tourcube.scratch import materialize_with_size_stats
from tourcube.sinks.folders import create_overwrite_writer, write_parquet
from tourcube.sources.tables import read_table

_ID_COLUMNS = ("file_id", "dataset", "file_name")
_SCHEMA = (
    "file_id bigint, dataset string, file_name string, size_bytes bigint, sha256 string, "
    "expires_at timestamp_ntz, content binary, fetched_on date"
)


@dataclass(frozen=True)
class Archive:
    """A workspace's archive as of `now`, which is timezone-naive like the fetch timestamps."""

    space: Workspace
    now: datetime.datetime
    retention_days: int = 90

    def read(self) -> DataFrame:
        """Read all archived copies."""
        spark = self.space.spark
        path = self.space.delivery_archive()
        if not storage.exists(spark, path):
            return spark.createDataFrame([], _SCHEMA).limit(0)
        return spark.read.schema(_SCHEMA).parquet(path)

    def content(self, dataset: str, file_name: str, file_id: int) -> bytes:
        """Return a copy's bytes. Raise FileNotFoundError if it has expired or was never archived."""
        predicate = (F.col("dataset") == dataset) & (F.col("file_name") == file_name)
        row = self.read().filter(predicate & (F.col("file_id") == file_id)).first()
        if row is None or row.content is None:
            raise FileNotFoundError(
                f"Copy {file_id} of {dataset}/{file_name} is not archived"
            )
        return bytes(row.content)

    def add(self, copies_df: DataFrame) -> None:
        """Store copies with non-null text that are not yet archived, regardless of their status."""
        existing_df = self.read().filter(F.isnotnull("content") | ~self._is_due_to_stay)
        self._write(
            self._entries(copies_df).join(
                existing_df.select("file_id"), "file_id", "left_anti"
            )
        )

    def verify(self, copies_df: DataFrame) -> None:
        """Raise ValueError unless each delivered copy is archived with a matching checksum."""
        archived_df = self.read().selectExpr(
            "file_id", "coalesce(sha2(content, 256), sha256) AS sha256"
        )
        delivered_df = self._entries(copies_df).select(*_ID_COLUMNS, "sha256")
        if mismatch := delivered_df.join(
            archived_df, ["file_id", "sha256"], "left_anti"
        ).first():
            name = f"{mismatch.dataset}/{mismatch.file_name}"
            raise ValueError(
                f"The archived copy {mismatch.file_id} of {name} is not as delivered"
            )

    def expire(self) -> None:
        """Purge the content of copies that are past their retention period."""
        expired_df = self.read().filter(F.isnotnull("content") & ~self._is_due_to_stay)
        self._write(expired_df.withColumn("content", F.lit(None).cast("binary")))

    def write_manifest(self) -> DataFrame:
        """Overwrite the manifest of all copies ever archived and return a DataFrame that reads it."""
        manifest_df = self.read().withColumn("is_retained", F.isnotnull("content"))
        path = f"{self.space.delivery_archive()}_manifest"
        return write_parquet(manifest_df.drop("content", "fetched_on"), path)

    @property
    def _is_due_to_stay(self) -> Column:
        return F.col("expires_at") > F.lit(self.now.isoformat()).cast("timestamp_ntz")

    def _entries(self, copies_df: DataFrame) -> DataFrame:
        return copies_df.filter("csv_text IS NOT NULL").selectExpr(
            *_ID_COLUMNS,
            "bigint(octet_length(csv_text)) AS size_bytes",
            "sha2(csv_text, 256) AS sha256",
            f"fetched_at + make_dt_interval({self.retention_days:d}) AS expires_at",
            "binary(csv_text) AS content",
            "date(fetched_at) AS fetched_on",
        )

    def _write(self, updates_df: DataFrame) -> None:
        """Upsert rows by `file_id`. A date partition is replaced only once it has been rewritten."""
        updates_df = materialize_with_size_stats(updates_df)
        # Safe to collect: at most one value per calendar day.
        if affected_dates := updates_df.agg(F.collect_set("fetched_on")).first()[0]:
            existing_df = self.read().filter(F.col("fetched_on").isin(affected_dates))
            merged_df = existing_df.join(
                updates_df.select("file_id"), "file_id", "left_anti"
            ).union(updates_df)
            sorted_df = merged_df.hint("rebalance", "fetched_on").sortWithinPartitions(
                "fetched_on", "dataset", "file_name"
            )
            writer = create_overwrite_writer(sorted_df, whole_folder=False).partitionBy(
                "fetched_on"
            )
            writer.parquet(self.space.delivery_archive())


@job
def archive_raw_deliveries(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    now: datetime.datetime = datetime.datetime(2026, 6, 20),
) -> DataFrame:
    """Archive delivered files unchanged, verify them, purge expired content and write a manifest."""
    archive = Archive(Workspace.at(spark, root), now)
    copies_df = read_table(spark, data_dir, SOURCE_FILES)
    archive.add(copies_df)
    archive.verify(copies_df)
    archive.expire()
    return archive.write_manifest()
