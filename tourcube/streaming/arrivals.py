"""Streaming jobs that monitor the timeliness of the release feed.

Lateness is computed from each record's own timestamps rather than its position in the stream, so
results are independent of micro-batch boundaries.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tourcube.datasets import TERRITORY
from tourcube.jobs import job
from tourcube.revisions.records import RECORD_COLUMNS, RELEASES_TABLE
from tourcube.scratch import resolve_output_root
from tourcube.streaming.feeds import TotalsJob, append_to
from tourcube.streaming.replays import deduplicate_records

IS_DELAYED = "received_at > published_at + INTERVAL 24 HOURS"
IS_AFTER_CLOSING = "received_at > published_at + INTERVAL 7 DAYS"


class DailyArrivalCounter(TotalsJob):
    """Counts the total, late and blank records received each day."""

    columns = (*RECORD_COLUMNS, "obs_value")
    key = ("window_start",)
    partition = "year(window_start)"

    def outputs(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        arrivals_df = stream_df.selectExpr(
            "record_id",
            "published_at",
            "received_at",
            "coalesce(obs_value, '') = '' AS is_blank",
        )
        daily_counts_df = (
            deduplicate_records(arrivals_df)
            .groupBy(F.window("received_at", "1 day").start.alias("window_start"))
            .agg(
                F.count("*").alias("records"),
                F.count_if(F.expr(IS_DELAYED)).alias("late_records"),
                F.count_if("is_blank").alias("blank_records"),
                F.min("published_at").alias("oldest_published_at"),
            )
        )
        return {"totals": self.keep_equal_to(daily_counts_df)}


class ReleaseCutoffProcessor(TotalsJob):
    """Counts records per release and territory, and routes late records to a separate sink."""

    key = ("published_at", "territory_code")
    partition = "year(published_at)"

    def outputs(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        arrivals_df = stream_df.selectExpr(
            "record_id",
            "published_at",
            f"nullif({TERRITORY.source_code}, '') AS territory_code",
            f"if({IS_AFTER_CLOSING}, NULL, received_at) AS on_time_at",
        )
        release_counts_df = (
            deduplicate_records(arrivals_df)
            .groupBy(*self.key)
            .agg(
                F.count("on_time_at").alias("on_time_records"),
                F.count_if(F.isnull("on_time_at")).alias("late_records"),
                F.max("on_time_at").alias("last_on_time_at"),
            )
        )
        late_df = deduplicate_records(stream_df.filter(IS_AFTER_CLOSING))
        return {
            "totals": self.keep_equal_to(release_counts_df),
            "late": append_to(late_df, f"{self.folder}/late"),
        }

    def late_records(self) -> DataFrame:
        """Return the deduplicated raw records that arrived after their release cutoff."""
        return self.spark.read.schema(self.schema).parquet(f"{self.folder}/late")


@job
def stream_arrival_windows(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Monitor the release feed with daily counts of total, late and blank records."""
    stream = DailyArrivalCounter(
        spark, f"{resolve_output_root(spark, root)}/streams/arrival_windows"
    )
    return stream.consume(data_dir, RELEASES_TABLE)


@job
def stream_close_releases(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Close each territory's release a week after publication and store late records separately."""
    stream = ReleaseCutoffProcessor(
        spark, f"{resolve_output_root(spark, root)}/streams/release_closing"
    )
    return stream.consume(data_dir, RELEASES_TABLE)
