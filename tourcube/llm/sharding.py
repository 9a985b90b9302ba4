"""Sharding on a consistent-hash ring with virtual nodes and bounded loads.

Keys and the shards' virtual nodes are hashed onto one ring. An arc is the hash range ending at a
node, and its keys belong to that node's shard. When a shard is full, keys overflow clockwise to
the next node whose shard has capacity (Mirrokni, Thorup and Zadimoghaddam, 2018).

All keys in an arc share a probe sequence, so overflow is planned from per-arc row counts. Spark
ranks the rows within each arc, and the plan maps rank ranges to shards.
"""

import hashlib
import math
from collections.abc import Iterator, Mapping
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tourcube.llm import frames

_RING_BITS = 24
# Arcs are indexed by the ring sectors they overlap, turning the range lookup into an equi-join.
_SECTOR_BITS = 14


def assign_shards(
    df: DataFrame,
    n_shards: int,
    key: str = "doc_id",
    virtual_nodes: int = 128,
    slack: float = 0.0,
) -> DataFrame:
    """Assign each row of `df` a zero-based `shard` and a consecutive `slot` within that shard.

    No shard exceeds `1 + slack` times the mean row count, rounded up. Without slack, shard sizes
    differ by at most one. Adding a shard or rows reassigns few existing rows, and slack reduces
    that further. If keys are unique, the result depends only on the set of keys.

    Null is treated as a regular key. Rows with equal keys, including duplicates, are adjacent on
    the ring, and each gets its own slot, which is stable across task retries. Texts may be null,
    empty or of any length. Empty input produces no rows. All columns are preserved, except that
    existing `shard` and `slot` columns are overwritten.
    """
    if n_shards < 1 or virtual_nodes < 1 or slack < 0:
        raise ValueError(
            "There must be a shard and a virtual node, and slack cannot be negative"
        )
    spark = df.sparkSession
    ring = build_ring(n_shards, virtual_nodes)
    sectors = frames.create_literal_df(
        spark, _iter_sector_arcs(ring), "sector int, low int, high int, arc int"
    )

    # Count and rank each key's rows per source partition to avoid skew from hot keys.
    hashed = frames.materialise(
        df.select(
            F.struct("*").alias("row"),
            F.xxhash64(key).alias("hash"),
            F.spark_partition_id().alias("origin"),
        )
    )
    key_groups = hashed.groupBy("hash", "origin").agg(F.count("*").alias("rows"))
    key_groups = key_groups.withColumn(
        "point", F.shiftrightunsigned("hash", 64 - _RING_BITS)
    )
    points = frames.materialise(
        key_groups.groupBy("point")
        .agg(F.sum("rows").alias("rows"))
        .withColumn("sector", F.shiftright("point", _SECTOR_BITS))
        .join(F.broadcast(sectors), "sector")
        .filter(F.col("point").between(F.col("low"), F.col("high")))
        .select(
            "point", "arc", "rows", _row_offset("arc", "point").alias("before_point")
        )
    )

    loads = dict(points.groupBy("arc").agg(F.sum("rows")).collect())
    assignments = plan_overflow(
        ring, loads, _shard_capacities(sum(loads.values()), n_shards, slack)
    )
    plan = frames.create_literal_df(
        spark, assignments, "arc int, first long, last long, shard int, slot long"
    )

    group_offset = _row_offset("point", "hash", "origin")
    key_groups = key_groups.withColumn("in_point", group_offset).join(
        points.drop("rows"), "point"
    )
    # Break ties by content. With arrival order, a task retry could drop or duplicate rows.
    row_hash = F.xxhash64(F.to_json("row"))
    rank_in_group = (
        F.row_number().over(Window.partitionBy("hash", "origin").orderBy(row_hash)) - 1
    )
    slot = F.col("slot") + F.col("rank") - F.col("first")
    row = F.col("row").withField("shard", F.col("shard")).withField("slot", slot)
    return (
        hashed.join(key_groups, ["hash", "origin"])
        .withColumn("rank", F.col("before_point") + F.col("in_point") + rank_in_group)
        .join(F.broadcast(plan), "arc")
        .filter(F.col("rank").between(F.col("first"), F.col("last")))
        .select(row.alias("row"))
        .select("row.*")
    )


def write_shards(assigned: DataFrame, output_dir: str) -> None:
    """Write the output of `assign_shards` to a new directory as Parquet, partitioned by shard.

    Large shards are written by multiple tasks. A shard's files, sorted by name, are in slot order.
    """
    ordered = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(output_dir)


def build_ring(n_shards: int, virtual_nodes: int) -> list[tuple[int, int]]:
    """Return (ring position, shard) for every virtual node, sorted by position."""

    def hash_node(shard: int, node: int) -> int:
        digest = hashlib.sha256(f"{shard}/{node}".encode()).digest()
        return int.from_bytes(digest[: _RING_BITS // 8])

    return sorted(
        (hash_node(shard, node), shard)
        for shard in range(n_shards)
        for node in range(virtual_nodes)
    )


def plan_overflow(
    ring: list[tuple[int, int]], loads: Mapping[int, int], capacities: list[int]
) -> Iterator[tuple[int, int, int, int, int]]:
    """Yield (arc, first rank, last rank, shard, first slot) assignments for the per-arc `loads`.

    All arcs advance one node per round, so a shard takes its own keys before any overflow.
    """
    shard_sizes = [0] * len(capacities)
    pending = dict(sorted(loads.items()))
    for hop in count():
        for arc, remaining in pending.items():
            _, shard = ring[(arc + hop) % len(ring)]
            if n_assigned := min(remaining, capacities[shard] - shard_sizes[shard]):
                first_rank = loads[arc] - remaining
                yield arc, first_rank, first_rank + n_assigned - 1, shard, shard_sizes[
                    shard
                ]
                shard_sizes[shard] += n_assigned
                pending[arc] -= n_assigned
        pending = {arc: remaining for arc, remaining in pending.items() if remaining}
        if not pending:
            return


def _shard_capacities(n_rows: int, n_shards: int, slack: float) -> list[int]:
    if slack:
        return [math.ceil((1 + slack) * n_rows / n_shards)] * n_shards
    return [
        n_rows // n_shards + (shard < n_rows % n_shards) for shard in range(n_shards)
    ]


def _iter_sector_arcs(
    ring: list[tuple[int, int]],
) -> Iterator[tuple[int, int, int, int]]:
    """Yield (sector, first point, last point, arc index) for each sector that an arc overlaps."""
    low = 0
    for arc, high in enumerate([*(point for point, _ in ring), (1 << _RING_BITS) - 1]):
        for sector in range(low >> _SECTOR_BITS, (high >> _SECTOR_BITS) + 1):
            yield sector, low, high, arc % len(ring)
        low = high + 1


def _row_offset(partition_col: str, *order_cols: str) -> Column:
    return F.sum("rows").over(
        Window.partitionBy(partition_col).orderBy(*order_cols)
    ) - F.col("rows")
