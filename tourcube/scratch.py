"""Materialize intermediate results in shared storage so that they survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from tourcube.session import SMALL_TASK_SETTINGS, default_settings, is_local
from tourcube.task_sizes import bounded_tasks

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It may be unset only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tourcube-"))
    return sc.getCheckpointDir()


def resolve_output_root(spark: SparkSession, root: str | None = None) -> str:
    """Return `root` if provided, otherwise a unique path under the shared folder."""
    return root or f"{get_shared_folder(spark).rstrip('/')}/tourcube-{uuid.uuid4().hex}"


def checkpoint_rows(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared folder and return the checkpointed DataFrame."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(df.sparkSession))
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to the shared folder as Parquet, with bounded task sizes, and read it back.

    Use instead of `checkpoint_rows` for data about as large as the observation tables: Parquet
    takes a small fraction of the space of a checkpoint.
    """
    spark = df.sparkSession
    folder = resolve_output_root(df.sparkSession)
    with default_settings(spark, SMALL_TASK_SETTINGS), bounded_tasks(df):
        df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def materialize_with_size_stats(df: DataFrame) -> DataFrame:
    """Materialize a join input that is usually, but not always, small enough to broadcast.

    Storing it as Parquet gives Spark size statistics before it plans the join. Spark broadcasts
    the input if it is within `spark.sql.autoBroadcastJoinThreshold` and shuffles it otherwise.
    """
    return materialize(df)
