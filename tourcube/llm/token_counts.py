"""Token counting with a cache keyed by text digest to avoid re-encoding the same text."""

import hashlib
from collections.abc import Callable, Iterator
from importlib.metadata import version
from itertools import pairwise, repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from tourcube import storage
from tourcube.llm import frames
from tourcube.llm.arrays import lengths_to_offsets, run_offsets
from tourcube.llm.batches import SLICE_BYTES, Columns, slice_text_batches
from tourcube.llm.words import deduplicate_chunks, get_utf8_buffers
from tourcube.scratch import resolve_output_root

_CACHE_SCHEMA = "digest binary, n_tokens long"
_MAX_CACHED_CHUNKS = 500_000
_CHARACTERS_PER_CALL = 20_000


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    cache_dir: str | None = None,
    normalise: Callable[[Column], Column] = lambda text: text,
) -> DataFrame:
    """Return each row's `doc_id`, `n_bytes`, `n_tokens` and a `cached` flag for cache hits.

    `tokenizer_file` is a driver-local path to a tokenizers .json file or a sentencepiece .model
    file. No special tokens are added, and truncation and padding are disabled.

    Counts are cached in `cache_dir` (a new directory by default), keyed by the SHA-256 of the
    normalised text and a digest of the tokenizer file and library version. On a cache miss, one
    copy of the text is encoded and its count is appended to the cache. Case, whitespace and
    Unicode form all affect the count, so by default only nulls (to empty strings) and malformed
    bytes are normalised. Any further changes by `normalise` apply to both the digest and the count.

    Returns one row per input row, including duplicates and rows with a null id. Empty texts have
    zero tokens, long texts are counted in full, empty input produces no rows, and other columns
    are ignored.
    """
    spark = docs.sparkSession
    counter_cls = _get_counter_class(tokenizer_file)
    model = Path(tokenizer_file).read_bytes()
    library_version = f"{counter_cls.library} {version(counter_cls.library)}".encode()
    cache_path = f"{resolve_output_root(spark, cache_dir)}/tokenizer={hashlib.sha256(library_version + model).hexdigest()}"
    texts = docs.select(
        frames.doc_id(), normalise(frames.sanitise_text()).alias("text")
    )
    texts = texts.withColumn("digest", F.unhex(F.sha2("text", 256)))

    with frames.working_tables(spark) as materialise:
        doc_digests = materialise(
            texts.select("doc_id", "digest", F.octet_length("text").alias("n_bytes"))
        )
        cache_entries = frames.create_literal_df(spark, [], _CACHE_SCHEMA)
        if storage.exists(spark, cache_path):
            cache_entries = (
                spark.read.schema(_CACHE_SCHEMA)
                .parquet(cache_path)
                .dropDuplicates(["digest"])
            )
        unique_digests = doc_digests.groupBy("digest").agg(
            F.min("doc_id").alias("doc_id")
        )
        unique_digests = materialise(
            unique_digests.join(cache_entries, "digest", "left")
        )

        # Include the id in the join key to spread duplicate texts across tasks and avoid skew.
        join_key = F.xxhash64("doc_id", "digest")
        cache_misses = materialise(
            unique_digests.filter("n_tokens IS NULL").select(join_key.alias("missed"))
        )
        counts = unique_digests.filter("n_tokens IS NOT NULL").drop("doc_id")
        counts = counts.withColumn("cached", F.lit(True))
        if not cache_misses.isEmpty():
            uncached_texts = texts.join(
                frames.prevent_broadcast(cache_misses),
                join_key == F.col("missed"),
                "left_semi",
            )
            new_counts = materialise(
                _compute_token_counts(uncached_texts, counter_cls, model).distinct()
            )
            new_counts.write.mode("append").parquet(cache_path)
            counts = counts.unionByName(new_counts.withColumn("cached", F.lit(False)))
        doc_counts = doc_digests.join(counts, "digest")
        return frames.materialise(
            doc_counts.select(
                "doc_id", F.col("n_bytes").cast("long"), "n_tokens", "cached"
            )
        )


class SentencePieceCounter:
    library = "sentencepiece"

    def __init__(self, model: bytes) -> None:
        self._processor = sentencepiece.SentencePieceProcessor(model_proto=model)

    def count(self, texts: pa.Array) -> np.ndarray:
        return np.array(
            [len(self._processor.encode(text)) for text in texts.to_pylist()]
        )


class TokenizersCounter:
    """Token counter backed by `tokenizers`. Counts word by word when that gives exact results."""

    library = "tokenizers"

    def __init__(self, model: bytes) -> None:
        self._tokenizer = tokenizer = Tokenizer.from_buffer(model)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._known: dict[str, int] = {}
        pre_tokenizer = tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        # With these settings, no token spans a visible character and the space that follows it.
        self._splits_at_spaces = (
            tokenizer.normalizer is None
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not any(" " in token.content or token.rstrip for token in added_tokens)
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        if not self._splits_at_spaces:
            return self._count_each(texts.to_pylist())
        data, text_offsets = get_utf8_buffers(texts)
        is_visible = (data > ord(" ")) & (data <= ord("~"))
        split_offsets = np.flatnonzero(is_visible[:-1] & (data[1:] == ord(" "))) + 1
        unique_chunks, indices, offsets = deduplicate_chunks(
            data, text_offsets, split_offsets
        )
        chunks = unique_chunks.to_numpy(zero_copy_only=False)
        counts = np.fromiter(
            map(self._known.get, chunks, repeat(-1)), np.int64, len(chunks)
        )
        cache_misses = np.flatnonzero(counts < 0)
        counts[cache_misses] = self._count_each(chunks[cache_misses].tolist())
        if len(self._known) > _MAX_CACHED_CHUNKS:
            self._known.clear()
        # Cache only short chunks. Long ones rarely recur and would make memory usage unbounded.
        cacheable = cache_misses[counts[cache_misses] <= 8]
        self._known.update(zip(chunks[cacheable], counts[cacheable].tolist()))
        return np.diff(lengths_to_offsets(counts[indices])[offsets])

    def _count_each(self, chunks: list[str]) -> np.ndarray:
        counts = np.zeros(len(chunks), np.int64)
        batch_ids = (
            np.cumsum(np.fromiter(map(len, chunks), np.int64)) // _CHARACTERS_PER_CALL
        )
        for start, end in pairwise(run_offsets(batch_ids)):
            encoding = self._tokenizer.encode(
                chunks[start:end], is_pretokenized=True, add_special_tokens=False
            )
            chunk_indices = np.array(encoding.word_ids, np.int64)
            counts[start:end] = np.bincount(chunk_indices, minlength=end - start)
        return counts


def _get_counter_class(tokenizer_file: str) -> type:
    counters = {".json": TokenizersCounter, ".model": SentencePieceCounter}
    suffix = Path(tokenizer_file).suffix
    if suffix not in counters:
        raise ValueError(f"{tokenizer_file} is neither a .json nor a .model tokenizer")
    return counters[suffix]


def _compute_token_counts(
    texts: DataFrame, counter_cls: type, model: bytes
) -> DataFrame:
    broadcast_model = texts.sparkSession.sparkContext.broadcast(model)

    def count_batch_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counter = None
        for batch in slice_text_batches(batches, 4 * SLICE_BYTES):
            counter = counter or counter_cls(broadcast_model.value)
            yield {"digest": batch["digest"], "n_tokens": counter.count(batch["text"])}

    return frames.map_batches(
        texts.select("digest", "text"), count_batch_tokens, _CACHE_SCHEMA
    )
