"""Lookup tables from 64-bit hashes to integer rows, stored as sorted, memory-mapped arrays.

The upper 32 bits of a hash select a shard (one file) and a bucket of about `_BUCKET_SIZE` entries
within it. Entries in a bucket are found by binary search. Rows are deduplicated within each shard.
"""

import os
import uuid
from dataclasses import dataclass
from itertools import pairwise
from urllib.parse import urlsplit

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.fs
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from tourcube.llm.arrays import (
    to_list_array,
    hash_columns,
    lengths_to_offsets,
    run_offsets,
)

_BUCKET_SIZE = 8
_LOW_32_MASK = np.uint64(0xFFFFFFFF)


def hashes_to_shards(hashes: np.ndarray, n_shards: int) -> np.ndarray:
    """Range-partition hashes into shard ids, preserving their order."""
    return ((hashes >> 32) * np.uint64(n_shards) >> 32).astype(
        np.min_scalar_type(n_shards)
    )


def is_mounted(folder: str) -> bool:
    """Return whether a shared folder URI refers to a path mounted locally on every worker."""
    return urlsplit(folder).scheme == "file"


@dataclass(frozen=True)
class HashTable:
    """A sharded table `name` in `folder`. If that is not `mounted`, workers use local copies.

    An `exact` table stores full hashes. Otherwise each key holds only the low four bytes, which its
    bucket does not determine, giving a false positive rate of about two per billion.
    """

    folder: str
    mounted: bool
    name: str
    shards: int
    exact: bool = False

    def write(self, shard: int, hashes: np.ndarray, values: np.ndarray) -> None:
        """Write one shard, given `values` with one column per hash. The write is idempotent."""
        n_buckets = len(hashes) // _BUCKET_SIZE + 1
        bucket_ids, keys = self.locate(hashes, n_buckets)
        order = (
            np.lexsort((keys, bucket_ids))
            if self.exact
            else np.argsort(bucket_ids << 32 | keys)
        )
        codes, _ = pd.factorize(hash_columns(values))
        unique_rows = np.zeros((codes.max(initial=-1) + 1, len(values)), np.int64)
        unique_rows[codes] = values.T
        arrays = {
            "starts": lengths_to_offsets(
                np.bincount(bucket_ids, minlength=n_buckets)
            ).astype(np.uint32),
            "keys": keys[order],
            "codes": codes[order].astype(np.min_scalar_type(len(unique_rows))),
            "rows": unique_rows.ravel().astype(
                np.min_scalar_type(unique_rows.max(initial=0))
            ),
        }
        batch = pa.record_batch(
            {name: to_list_array(a, [0, len(a)]) for name, a in arrays.items()}
        )

        if self.mounted:
            fs = pyarrow.fs.LocalFileSystem()
            folder = self._mount
        else:
            fs, folder = pyarrow.fs.FileSystem.from_uri(self.folder)
        fs.create_dir(folder)
        temp_path = f"{folder}/draft-{uuid.uuid4().hex}"
        with fs.open_output_stream(temp_path) as sink, pa.ipc.new_file(
            sink, batch.schema
        ) as writer:
            writer.write_batch(batch)
        fs.move(temp_path, f"{folder}/{self._file_name(shard)}")

    def publish(self, spark: SparkSession) -> None:
        """Distribute the written shard files to the executors, unless the folder is mounted."""
        for shard in () if self.mounted else range(self.shards):
            spark.sparkContext.addFile(f"{self.folder}/{self._file_name(shard)}")

    def read(self, shard: int) -> dict[str, np.ndarray]:
        """Return a shard's arrays as views of its memory-mapped file."""
        folder = self._mount if self.mounted else SparkFiles.getRootDirectory()
        batch = pa.ipc.open_file(
            pa.memory_map(f"{folder}/{self._file_name(shard)}")
        ).get_batch(0)
        return {name: batch[name].values.to_numpy() for name in batch.schema.names}

    def locate(
        self, hashes: np.ndarray, n_buckets: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each hash's bucket id within its shard and the key stored for it."""
        within_shard = (hashes >> 32) * np.uint64(self.shards) & _LOW_32_MASK
        bucket_ids = (within_shard * np.uint64(n_buckets) >> 32).astype(np.int64)
        return bucket_ids, hashes if self.exact else hashes.astype(np.uint32)

    @property
    def _mount(self) -> str:
        return self.folder.removeprefix("file:")

    def _file_name(self, shard: int) -> str:
        return f"{os.path.basename(self.folder)}-{self.name}-{shard:06d}.arrow"


class MappedTable:
    """A reader that looks up rows of `width` integers, memory-mapping each shard on first use."""

    def __init__(self, table: HashTable, width: int) -> None:
        self._table, self._width = table, width
        self._shards: dict[int, dict[str, np.ndarray]] = {}

    def lookup(self, hashes: np.ndarray) -> np.ndarray:
        """Return the row for each hash, or zeros if the hash is not found."""
        inverse, unique_hashes = pd.factorize(hashes)
        shard_ids = hashes_to_shards(unique_hashes, self._table.shards)
        order = np.argsort(shard_ids, kind="stable")
        rows = np.zeros((len(unique_hashes), self._width), np.int64)
        for start, end in pairwise(run_offsets(shard_ids[order])):
            indices = order[start:end]
            matched_idx, matched_rows = self._search(
                int(shard_ids[indices[0]]), unique_hashes[indices]
            )
            rows[indices[matched_idx]] = matched_rows
        return rows.take(inverse, axis=0)

    def _search(self, shard: int, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if shard not in self._shards:
            self._shards[shard] = self._table.read(shard)
        starts, keys, codes, rows = self._shards[shard].values()
        bucket_ids, query_keys = self._table.locate(hashes, len(starts) - 1)
        positions = starts[bucket_ids].astype(np.int64)
        sizes = starts[bucket_ids + 1] - positions
        nonempty = np.flatnonzero(sizes)
        positions = positions[nonempty]
        sizes = sizes[nonempty]
        query_keys = query_keys[nonempty]
        for _ in range(int(sizes.max(initial=1) - 1).bit_length()):
            half = sizes >> 1
            positions += half * (keys[positions + half] <= query_keys)
            sizes -= half
        is_match = keys[positions] == query_keys
        return nonempty[is_match], rows.reshape(-1, self._width).take(
            codes[positions[is_match]], axis=0
        )
