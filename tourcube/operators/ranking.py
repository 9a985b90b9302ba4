"""Distributed ranking for groups that are too large to sort in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tourcube.scratch import checkpoint_rows


def compute_bucket_offsets(
    df: DataFrame, group_cols: Sequence[str], weight: str = "1"
) -> DataFrame:
    """Return each bucket's starting offset (`rows_before`) and its group's size (`group_rows`).

    `df` must have an ordered bucket ID column named `band`. `weight` is a SQL expression for the
    number of rows that each input row represents.
    """
    running_window = Window.partitionBy(*group_cols).orderBy("band")
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bucket_sizes = df.groupBy(*group_cols, "band").agg(
        F.expr(f"sum({weight})").alias("size")
    )
    return bucket_sizes.select(
        *group_cols,
        "band",
        (F.sum("size").over(running_window) - F.col("size")).alias("rows_before"),
        F.sum("size").over(group_window).alias("group_rows"),
    )


def with_position(
    df: DataFrame,
    order_cols: Sequence[Column | str],
    group_cols: Sequence[str] = (),
    weight: str = "1",
) -> DataFrame:
    """Add `position`, the number of preceding rows in the group. `group_cols` must be non-null.

    Rows are range-partitioned into buckets of similar size, numbered within each bucket and offset
    by the row count of earlier buckets. Range boundaries are sampled, so the buckets are
    checkpointed to ensure that both steps see the same partitioning.
    """
    partitioned_df = df.repartitionByRange(*group_cols, *order_cols).withColumn(
        "band", F.spark_partition_id()
    )
    bucketed_df = checkpoint_rows(partitioned_df)
    bucket_window = Window.partitionBy(*group_cols, "band").orderBy(*order_cols)
    preceding_rows = F.expr(f"sum({weight})").over(
        bucket_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    position = (F.col("rows_before") + F.zeroifnull(preceding_rows)).alias("position")
    offsets = compute_bucket_offsets(bucketed_df, group_cols, weight)
    return bucketed_df.join(offsets, [*group_cols, "band"]).select(
        *df.columns, position
    )


def with_rank(
    df: DataFrame, group_cols: Sequence[str], value_col: str, rank_col: str
) -> DataFrame:
    """Add the descending rank of `value_col` within each group. Ties share a rank and leave gaps.

    Only distinct values are sorted, so ties do not skew the sort. `group_cols` and `value_col`
    must be non-null.
    """
    df = checkpoint_rows(df)
    value_counts = df.groupBy(*group_cols, value_col).agg(F.count("*").alias("ties"))
    positions = with_position(
        value_counts, [F.desc(value_col)], group_cols, weight="ties"
    )
    rank = (F.col("position") + 1).alias(rank_col)
    return df.join(positions, [*group_cols, value_col]).select(*df.columns, rank)


def get_latest_per_key(
    df: DataFrame, key_cols: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate on `key_cols`, keeping one row with the highest `version_cols` per key.

    Spark applies the row number limit in each task before the shuffle, so even a heavily skewed
    key shuffles only one row per task.
    """
    latest_first = Window.partitionBy(*key_cols).orderBy(*map(F.desc, version_cols))
    return (
        df.withColumn("_age", F.row_number().over(latest_first))
        .filter("_age = 1")
        .drop("_age")
    )
