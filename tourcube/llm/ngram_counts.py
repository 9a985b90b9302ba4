"""Distributed aggregation of n-gram counts, shuffled as compressed blocks.

A tally is an unsigned integer matrix with one column per n-gram. The first `key_width` rows hold
the n-gram key and the rest hold counts. Tasks pre-aggregate before shuffling by n-gram hash, which
avoids skew: a frequent word costs its shard no more than a rare word that occurs in every task.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tourcube.llm import frames
from tourcube.llm.arrays import hash_columns, run_offsets
from tourcube.llm.batches import Columns
from tourcube.llm.hash_tables import hashes_to_shards

BLOCKS_SCHEMA = "shard int, size int, planes array<array<binary>>"

_AGGREGATION_THRESHOLD = 1 << 20


def summed(tally: np.ndarray, key_width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sum counts by n-gram and return the distinct hashes in ascending order with their tally."""
    hashes = hash_columns(tally[:key_width])
    order = np.argsort(hashes)
    hashes = hashes[order]
    starts = run_offsets(hashes)[:-1]
    sums = np.empty((len(tally), len(starts)), np.uint64)
    sums[:key_width] = tally[:key_width].take(order[starts], axis=1)
    for row in range(key_width, len(tally)):
        sums[row] = (
            np.add.reduceat(tally[row][order], starts) if tally[row].any() else 0
        )
    return hashes[starts], sums


def to_blocks(tally: np.ndarray, key_width: int, n_shards: int) -> Columns:
    """Aggregate a tally and partition it into compressed blocks by shard.

    Each block is sorted by its first row, which is delta-encoded. Each byte plane of each row is
    compressed separately.
    """
    hashes, tally = summed(tally, key_width)
    shard_ids = hashes_to_shards(hashes, n_shards)
    offsets = run_offsets(shard_ids)
    tally = tally.take(
        np.argsort(shard_ids.astype(np.uint64) << 40 | tally[0] % (1 << 40)), axis=1
    )
    base_values = tally[0, offsets[:-1]]
    tally[0, 1:] = np.diff(tally[0])
    tally[0, offsets[:-1]] = base_values
    compress = zstandard.ZstdCompressor(level=1).compress
    rows = [_split_byte_planes(row) for row in tally]
    planes = [
        [[compress(plane[start:end]) for plane in row] for row in rows]
        for start, end in pairwise(offsets)
    ]
    return {
        "shard": shard_ids[offsets[:-1]],
        "size": np.diff(offsets),
        "planes": planes,
    }


def reduce_shards(
    blocks: DataFrame,
    n_shards: int,
    shape: tuple[int, int],
    finalise_shard: Callable[[int, np.ndarray, np.ndarray], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Call `finalise_shard` with each shard's id, hashes and aggregated tally, even if empty.

    `shape` is the tally's (number of key rows, number of count rows).
    """
    key_width, n_rows = shape[0], sum(shape)

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows = (block for batch in batches for block in batch.to_pylist())
        for shard, shard_blocks in groupby(rows, itemgetter("shard")):
            buffer, n_pending = [], 0
            for block in shard_blocks:
                buffer.append(_unpack_block(block, n_rows))
                n_pending += block["size"]
                if n_pending > _AGGREGATION_THRESHOLD:
                    buffer = [summed(np.hstack(buffer), key_width)[1]]
                    n_pending = 0
            yield from finalise_shard(shard, *summed(np.hstack(buffer), key_width))

    empty_blocks = blocks.sparkSession.range(n_shards, numPartitions=1).select(
        F.col("id").cast("int"), F.lit(0), F.array()
    )
    partitioned = blocks.union(empty_blocks).repartitionById(n_shards, "shard")
    return frames.map_batches(partitioned, reduce_partition, schema)


def _split_byte_planes(row: np.ndarray) -> list[np.ndarray]:
    bits = int(row.max(initial=0)).bit_length()
    return [(row >> shift).astype(np.uint8) for shift in range(0, bits, 8)]


def _unpack_block(block: dict, n_rows: int) -> np.ndarray:
    data = np.zeros((n_rows, block["size"], 8), np.uint8)
    for row, planes in enumerate(block["planes"]):
        for byte, plane in enumerate(planes):
            data[row, :, byte] = np.frombuffer(zstandard.decompress(plane), np.uint8)
    tally = data.view("<u8")[:, :, 0]
    np.cumsum(tally[0], out=tally[0])
    return tally
