"""Test consistent hashing with bounded loads against a sequential per-key reference."""

from bisect import bisect_left
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_input_columns,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, collect_sorted_tuples
from tourcube.llm.sharding import assign_shards, build_ring, write_shards


def keys(spark, count: int, num_partitions: int = 4):
    return spark.range(count, numPartitions=num_partitions).toDF("doc_id")


def assert_balanced_and_contiguous(sharded_df, num_shards: int) -> None:
    assignments = collect_sorted_tuples(sharded_df, "shard", "slot")
    sizes = [
        sum(shard == row_shard for row_shard, _ in assignments)
        for shard in range(num_shards)
    ]
    assert max(sizes) - min(sizes) <= 1
    assert assignments == [
        (shard, slot) for shard in range(num_shards) for slot in range(sizes[shard])
    ]


def test_assigns_keys_to_first_clockwise_shard_with_capacity(spark):
    ring = build_ring(5, 4)
    capacity = [201, 201, 201, 200, 200]
    hashes = keys(spark, 1003).select("doc_id", F.xxhash64("doc_id")).collect()
    ring_positions = [position for position, _ in ring]
    sorted_keys = sorted(
        (
            bisect_left(ring_positions, key_hash % 2**64 >> 40) % len(ring),
            key_hash % 2**64,
            key,
        )
        for key, key_hash in hashes
    )
    expected = {}
    for hop in range(len(ring)):
        for arc, _, key in sorted_keys:
            shard = ring[(arc + hop) % len(ring)][1]
            if key not in expected and capacity[shard]:
                expected[key], capacity[shard] = shard, capacity[shard] - 1
    sharded_df = assign_shards(keys(spark, 1003), 5, virtual_nodes=4)
    assert dict(collect_sorted_tuples(sharded_df, "doc_id", "shard")) == expected
    assert_balanced_and_contiguous(sharded_df, 5)
    assert collect_sorted_tuples(
        assign_shards(keys(spark, 1003, 7), 5, virtual_nodes=4)
    ) == collect_sorted_tuples(sharded_df)


@pytest.mark.parametrize(("slack", "most_moved"), [(0, 0.2), (0.25, 0.14)])
def test_adding_shard_reassigns_few_keys(spark, slack, most_moved):
    before, after = (
        dict(
            collect_sorted_tuples(
                assign_shards(keys(spark, 9000), num_shards, slack=slack),
                "doc_id",
                "shard",
            )
        )
        for num_shards in (8, 9)
    )
    assert sum(before[key] != after[key] for key in before) <= most_moved * 9000
    assert max(Counter(after.values()).values()) <= (1 + slack) * 1000


def test_balances_hot_keys_nulls_and_duplicates(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "long " * 200_000]),
        *[(7, "same")] * 100,
        *[(None, None)] * 30,
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    sharded_df = assign_shards(docs_df.withColumn("shard", F.lit("old")), 8)
    assert_balanced_and_contiguous(sharded_df, 8)
    assert collect_sorted_tuples(sharded_df, "doc_id", "text") == collect_sorted_tuples(
        docs_df, "doc_id", "text"
    )
    assert preserves_input_columns(sharded_df.drop("shard", "slot"), docs_df)


def test_slots_for_duplicate_keys_are_independent_of_input_order(spark):
    rows = [(7, f"text {i}", {"tag": i}) for i in range(40)]
    schema = "doc_id long, text string, tags map<string, int>"
    forward_df, reversed_df = (
        assign_shards(spark.createDataFrame(ordered_rows, schema).coalesce(1), 4).drop(
            "tags"
        )
        for ordered_rows in (rows, rows[::-1])
    )
    assert collect_sorted_tuples(forward_df) == collect_sorted_tuples(reversed_df)


@pytest.mark.parametrize("count", [0, 3])
def test_fewer_rows_than_shards(spark, count):
    sharded_df = assign_shards(keys(spark, count), 8)
    assert sharded_df.count() == count
    assert_balanced_and_contiguous(sharded_df, 8)
    assert "Python" not in get_physical_plan(
        sharded_df
    ) and "Arrow" not in get_physical_plan(sharded_df)


def test_written_shards_are_in_slot_order(spark, root):
    write_shards(assign_shards(keys(spark, 600), 2), root)
    for shard in range(2):
        files = sorted(Path(root, f"shard={shard}").glob("part-*"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(300))
