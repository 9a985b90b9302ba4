"""An interpolated modified Kneser-Ney n-gram model (Chen and Goodman, 1998), without pruning.

Text is ASCII-lowercased, split on ASCII whitespace and terminated with an end token. The initial
contexts are padded with start tokens, and all out-of-vocabulary words map to one extra token.

The model is stored as hash tables in a shared folder. The vocabulary maps each token to its id and
count. One table per order holds the n-gram counts, which below the highest order are continuation
counts (the number of distinct predecessors). Lower-order tables also hold context statistics: the
total count of the n-gram's extensions, and how many of them have a count of 1, 2 and 3+. All of
these are additive, so each order needs one hash-partitioned shuffle and no grouping by context.
"""

import math
import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tourcube import storage
from tourcube.llm import frames
from tourcube.llm.arrays import hash_columns, lengths_to_offsets, lengths_to_segment_ids
from tourcube.llm.batches import SLICE_BYTES, Columns, slice_text_batches
from tourcube.llm.hash_tables import HashTable, MappedTable, is_mounted
from tourcube.llm.ngram_counts import BLOCKS_SCHEMA, reduce_shards, to_blocks
from tourcube.llm.words import tokenize_whitespace
from tourcube.scratch import resolve_output_root

_END_HASH = 0
_START_ID, _FIRST_WORD_ID = 1, 2
_CONTEXT_COLUMNS = 4
# Fallback discounts for counts of 1, 2 and 3+ when the corpus is too small or atypical to fit them.
_DEFAULT_DISCOUNTS = (0.5, 1.0, 1.5)
_SLICE_BYTES = 3 * SLICE_BYTES
_SCORES_SCHEMA = "doc_id long, n_tokens long, n_known long, base_score double, score double, perplexity double"


@dataclass(frozen=True)
class LanguageModel:
    """The storage location and summary statistics of a trained model.

    `summaries` has one entry per order, starting at 1: the total count, the number of distinct
    n-grams, and how many of those have a count of 1, 2, 3 and 4.
    """

    folder: str
    mounted: bool
    order: int
    shards: int
    tokens: int = 0
    vocabulary_size: int = 0
    summaries: tuple[tuple[int, ...], ...] = ()

    @property
    def vocabulary(self) -> HashTable:
        return HashTable(
            self.folder, self.mounted, "vocabulary", self.ngrams(1).shards, exact=True
        )

    def ngrams(self, order: int) -> HashTable:
        """Return the table for `order`. There are far fewer unigrams, so they get fewer shards."""
        shards = math.ceil(self.shards / 8) if order == 1 else self.shards
        return HashTable(self.folder, self.mounted, f"order{order}", shards)

    def width(self, order: int) -> int:
        """Return the number of columns in the table for `order`."""
        return 1 if order == self.order else 1 + _CONTEXT_COLUMNS

    def discounts(self, order: int) -> np.ndarray:
        """Return the discounts for counts of 0, 1, 2 and 3+."""
        n = (0, *self.summaries[order - 1][2:])
        discounts = [0.0, *_DEFAULT_DISCOUNTS]
        for count in (1, 2, 3) if all(n[1:]) else ():
            estimate = (
                count - (count + 1) * n[1] / (n[1] + 2 * n[2]) * n[count + 1] / n[count]
            )
            if estimate > 0:
                discounts[count] = estimate
        return np.array(discounts)


def train_language_model(
    docs: DataFrame,
    order: int = 3,
    folder: str | None = None,
    text_per_shard: int = 8 << 20,
) -> LanguageModel:
    """Train a model on the `text` column and save it to `folder` (default: a new shared folder).

    Tables get one shard per `text_per_shard` bytes of text. Null text is treated as empty and
    contributes only an end token. Long texts are not truncated and rows are not deduplicated.
    Empty input produces a model with an empty vocabulary. Other columns are ignored.
    """
    if order < 1:
        raise ValueError("The order must be at least 1")
    spark = docs.sparkSession
    folder = storage.qualify_path(spark, resolve_output_root(spark, folder))
    texts = docs.select(frames.sanitise_text())
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    path = f"{folder}/tables-{uuid.uuid4().hex}"
    model = LanguageModel(
        path, is_mounted(path), order, math.ceil(total_bytes / text_per_shard)
    )

    with frames.eager_shuffle_cleanup(spark):
        n_tokens, vocabulary_size = _build_vocabulary(texts, model)
        model = replace(model, tokens=n_tokens, vocabulary_size=vocabulary_size)
        model.vocabulary.publish(spark)
        blocks = frames.map_batches(
            texts, partial(_count_highest_order_ngrams, model), BLOCKS_SCHEMA
        )
        for n in range(order, 0, -1):
            shape, write_shard = (n, model.width(n)), partial(
                _write_ngram_shard, model, n
            )
            blocks = reduce_shards(
                blocks, model.ngrams(n).shards, shape, write_shard, BLOCKS_SCHEMA
            )
        blocks.write.format("noop").mode("append").save()
    for n in range(1, order + 1):
        model.ngrams(n).publish(spark)
    model = replace(model, summaries=_collect_order_summaries(spark, model))
    storage.Journal(spark, f"{folder}/models").append(asdict(model))
    return model


def load_language_model(spark: SparkSession, folder: str) -> LanguageModel:
    """Load the latest model saved in `folder`, or raise FileNotFoundError if there is none."""
    metadata = storage.Journal(spark, f"{folder}/models").latest()
    if metadata is None:
        raise FileNotFoundError(f"No language model in {folder}")
    return LanguageModel(
        **metadata | {"summaries": tuple(map(tuple, metadata["summaries"]))}
    )


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known`, `base_score`, `score` and `perplexity` for each row.

    `score` is the log10 probability of the text under the model. `base_score` is a unigram
    baseline with add-one smoothing. Both are 0 if the model's vocabulary is empty.

    Every input row produces one output row, including duplicates and rows with a null id. Null or
    empty text is scored as a single end token, and long texts are not truncated. Empty input
    returns no rows. Other columns are ignored.
    """
    orders = range(1, model.order + 1)
    for table in (model.vocabulary, *map(model.ngrams, orders)):
        table.publish(docs.sparkSession)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        vocabulary = MappedTable(model.vocabulary, 2)
        tables = [
            MappedTable(model.ngrams(order), model.width(order)) for order in orders
        ]
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            hashes, lengths = _hash_tokens(batch["text"])
            ids, counts = vocabulary.lookup(hash_columns([hashes])).T
            starts = lengths_to_offsets(lengths)[:-1]
            base_log_probs = np.log10(
                (counts + 1) / (model.tokens + model.vocabulary_size + 1)
            )
            probs = _interpolate_probabilities(
                model, tables, _build_ngrams(ids, lengths, model.order)
            )
            scores = np.add.reduceat(np.log10(probs), starts)
            yield {
                "doc_id": batch["doc_id"],
                "n_tokens": lengths,
                "n_known": np.add.reduceat(counts > 0, starts, dtype=np.int64),
                "base_score": np.add.reduceat(base_log_probs, starts),
                "score": scores,
                "perplexity": 10 ** (-scores / lengths),
            }

    return frames.map_batches(
        docs.select(frames.doc_id(), frames.sanitise_text()),
        score_partition,
        _SCORES_SCHEMA,
    )


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every token and the token count of each text."""
    words = tokenize_whitespace(pc.ascii_lower(texts))
    return np.insert(words.hashes, words.offsets[1:], _END_HASH), words.counts + 1


def _build_ngrams(ids: np.ndarray, lengths: np.ndarray, order: int) -> np.ndarray:
    """Return one column per token, holding the ids of the n-gram that ends at that token."""
    positions = np.arange(len(ids)) + (order - 1) * (
        lengths_to_segment_ids(lengths) + 1
    )
    padded = np.full(len(ids) + (order - 1) * len(lengths), _START_ID, np.uint64)
    padded[positions] = ids
    return np.array([padded[positions - lag] for lag in range(order - 1, -1, -1)])


def _build_vocabulary(texts: DataFrame, model: LanguageModel) -> tuple[int, int]:
    """Write the vocabulary table and return the total and distinct token counts."""
    table = model.vocabulary

    def count_tokens(batch: pa.RecordBatch) -> Columns:
        hashes, counts = np.unique(_hash_tokens(batch["text"])[0], return_counts=True)
        return to_blocks(np.array([hashes, counts.astype(np.uint64)]), 1, table.shards)

    def write_shard(
        shard: int, hashes: np.ndarray, tally: np.ndarray
    ) -> Iterator[Columns]:
        # Assign small ids to frequent words so that the n-gram blocks compress well.
        counts = tally[1].astype(np.int64)
        order = np.argsort(-counts, kind="stable")
        ids = _FIRST_WORD_ID + shard + table.shards * np.arange(len(order))
        table.write(shard, hashes[order], np.array([ids, counts[order]]))
        yield {"tokens": [counts.sum()], "words": [len(counts)]}

    blocks = frames.map_texts(texts, count_tokens, BLOCKS_SCHEMA, _SLICE_BYTES)
    sizes = reduce_shards(
        blocks, table.shards, (1, 1), write_shard, "tokens long, words long"
    )
    return tuple(sizes.agg(F.sum("tokens"), F.sum("words")).first())


def _count_highest_order_ngrams(
    model: LanguageModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    vocabulary = MappedTable(model.vocabulary, 2)
    for batch in slice_text_batches(batches, _SLICE_BYTES):
        hashes, lengths = _hash_tokens(batch["text"])
        ngrams = _build_ngrams(
            vocabulary.lookup(hash_columns([hashes]))[:, 0], lengths, model.order
        )
        tally = np.vstack([ngrams, np.ones_like(ngrams[0])])
        yield to_blocks(tally, model.order, model.ngrams(model.order).shards)


def _write_ngram_shard(
    model: LanguageModel, order: int, shard: int, hashes: np.ndarray, tally: np.ndarray
) -> Iterator[Columns]:
    """Write a shard and yield its continuation counts and context statistics for `order - 1`."""
    model.ngrams(order).write(shard, hashes, tally[order:])
    if order == 1:
        return
    tally = tally[: order + 1].compress(tally[order] > 0, axis=1)
    ngrams = tally[:order]
    counts = tally[order]
    shards = model.ngrams(order - 1).shards
    yield to_blocks(np.vstack([ngrams[1:], np.ones_like(counts)]), order - 1, shards)
    context_stats = counts, counts == 1, counts == 2, counts > 2
    context_tally = np.vstack([ngrams[:-1], np.zeros_like(counts), *context_stats])
    yield to_blocks(context_tally, order - 1, shards)


def _collect_order_summaries(
    spark: SparkSession, model: LanguageModel
) -> tuple[tuple[int, ...], ...]:
    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            for order in range(1, model.order + 1):
                if shard < model.ngrams(order).shards:
                    arrays = model.ngrams(order).read(shard)
                    counts = arrays["rows"][:: model.width(order)][
                        arrays["codes"]
                    ].astype(np.int64)
                    counts_of_counts = np.bincount(np.minimum(counts, 5), minlength=5)[
                        1:5
                    ]
                    sums = [counts.sum(), np.count_nonzero(counts), *counts_of_counts]
                    yield {"order": [order], "sums": [sums]}

    stats = frames.map_batches(
        spark.range(model.shards), summarise, "order int, sums array<long>"
    )
    totals = stats.groupBy("order").agg(*(F.sum(F.col("sums")[i]) for i in range(6)))
    return tuple(row[1:] for row in sorted(totals.collect()))


def _interpolate_probabilities(
    model: LanguageModel, tables: list[MappedTable], ngrams: np.ndarray
) -> np.ndarray:
    """Return P(last token | context) per n-gram, interpolating up from a uniform distribution."""
    probs = np.full(ngrams.shape[1], 1 / (model.vocabulary_size + 1))
    total, distinct, n1, n2 = model.summaries[0][:4]
    contexts = np.array([[total, n1, n2, distinct - n1 - n2]])
    for order, table in enumerate(tables, 1):
        rows = table.lookup(hash_columns(ngrams[-order:]))
        discounts = model.discounts(order)
        counts = rows[:, 0]
        totals = contexts[:, 0]
        mass = (
            counts
            - discounts[np.minimum(counts, 3)]
            + contexts[:, 1:] @ discounts[1:] * probs
        )
        np.divide(mass, totals, out=probs, where=totals > 0)
        if order < model.order:
            # The next order's context is the n-gram that ends one token earlier.
            contexts = np.roll(rows[:, 1:], 1, axis=0)
            start_context_hash = hash_columns(np.full((order, 1), _START_ID))
            contexts[ngrams[-2] == _START_ID] = table.lookup(start_context_hash)[:, 1:]
    return probs
