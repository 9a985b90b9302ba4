"""Detect training documents that contain benchmark items.

The items are indexed with BM25, and every passage of every document is run as a query. Each
retrieved item is verified by measuring how much of its question and answer the passage contains.
The documents are only scanned, never shuffled.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tourcube.llm import frames
from tourcube.llm.arrays import covered, lengths_to_offsets
from tourcube.llm.batches import Columns, rows_to_columns, slice_text_batches
from tourcube.llm.wand import BlockMaxIndex
from tourcube.llm.words import Words, tokenize_normalized, hash_ngrams

_LEAKS_SCHEMA = (
    "doc_id long, text_hash long, item long, leak string, score double, "
    "question_overlap double, answer_overlap double"
)
_MIN_STRIDE = 64
# Index entries per item: the full text, the question and the answer.
_NUM_ITEM_PARTS = 3


@dataclass(frozen=True)
class DecontaminationConfig:
    """Retrieval and verification settings. Word matching ignores case and punctuation.

    Index terms are n-grams of `term_words` words, weighted by BM25 with `k1` and `b`. Each item is
    indexed in full. Questions and answers of at least `min_words` words are also indexed
    separately, so that a long answer cannot mask a leaked question or vice versa. A passage
    retrieves an entry if it scores at least `min_score` times the entry's score against itself.

    An item's word counts as overlapping if it is in an n-gram of `overlap_words` words that also
    occurs in the passage. A leak requires at least `min_words` overlapping words, and an overlap
    ratio of at least `min_overlap` for the question or the answer.

    Each broadcast index holds items totalling about `index_words` words. A larger benchmark is
    split across several indexes, and the documents are scanned once per index.
    """

    term_words: int = 2
    k1: float = 1.2
    b: float = 0.75
    min_score: float = 0.3
    overlap_words: int = 4
    min_overlap: float = 0.5
    min_words: int = 8
    index_words: int = 2_000_000


def split_question_answer(items: DataFrame) -> DataFrame:
    """Split `text` into `question` and `answer` for items that lack those columns.

    The answer starts after the last question mark that is followed by words. If there is none, the
    item is treated as a completion task, with the last quarter of its words as the answer.
    """
    text = frames.sanitise_text()
    question_match = F.regexp_extract(
        text, r"(?s)^(.*\?)(?=[^\p{L}\p{N}]*+[\p{L}\p{N}])", 1
    )
    words = F.split(text, r"(?<=\s)(?=\S)")
    prefix = F.array_join(
        F.slice(words, 1, F.ceil(F.size(words) * 0.75).cast("int")), ""
    )
    question = (
        F.when(question_match != "", question_match).otherwise(prefix).alias("question")
    )
    answer = F.substr(F.col("text"), F.length("question") + 1).alias("answer")
    return items.select("item_id", text, question).select("item_id", "question", answer)


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Return one row per document and leaked item from `items` (`item_id, question, answer`).

    The output columns are `doc_id`, `text_hash`, `item_id`, the `leak` type ("question and answer",
    "question" or "answer"), and the best passage's `score` for the full item, `question_overlap`
    and `answer_overlap`. Passages overlap by at least the length of the longest item, so a leaked
    item always fits within a single passage.

    Null and empty texts never match, and long texts are not truncated. A null or empty question
    or answer has an overlap of 0, and items shorter than `min_words` words are never detected. Null
    ids are preserved. Duplicate rows in either input produce one result, while identical items with
    different ids produce one each. An empty input produces no rows, and extra columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(frames.doc_id(), frames.text_hash(), frames.sanitise_text())
    items = items.select(
        "item_id", frames.sanitise_text("question"), frames.sanitise_text("answer")
    )
    with frames.working_tables(spark) as materialise:
        items = materialise(
            items.distinct().withColumn("item", F.monotonically_increasing_id())
        )
        items = items.withColumn("text", F.concat_ws(" ", "question", "answer"))
        parsed = materialise(_parse_items(items, config))
        n_items, total_words, max_words = parsed.agg(
            F.count("*"), F.sum("n_words"), F.max("n_words")
        ).first()
        postings = materialise(
            _build_postings(
                parsed, n_items, (total_words or 1) / (n_items or 1), config
            )
        )

        leak_dfs = []
        n_shards = math.ceil((total_words or 1) / config.index_words)
        for shard in range(n_shards):
            in_shard = F.pmod(F.xxhash64("item"), F.lit(n_shards)) == shard
            tables = (
                parsed.filter(in_shard).drop("terms").toArrow(),
                postings.filter(in_shard).toArrow(),
            )
            broadcast_tables = spark.sparkContext.broadcast(tables)
            leak_dfs.append(
                materialise(
                    _scan_for_leaks(
                        texts,
                        broadcast_tables,
                        max(max_words or 0, _MIN_STRIDE),
                        config,
                    )
                )
            )
            broadcast_tables.destroy()
        leaks = reduce(DataFrame.union, leak_dfs).distinct().join(items, "item")
        result_cols = "leak", "score", "question_overlap", "answer_overlap"
        return frames.materialise(
            leaks.select("doc_id", "text_hash", "item_id", *result_cols)
        )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Drop the rows of `docs` flagged by `find_leaks`, preserving all columns."""
    key_col = frames.unique_column_name(docs, "key")
    contaminated_keys = find_leaks(docs, items, config).select(
        F.struct("doc_id", "text_hash").alias(key_col)
    )
    return docs.join(
        contaminated_keys, frames.row_join_key() == F.col(key_col), "left_anti"
    )


def _parse_items(items: DataFrame, config: DecontaminationConfig) -> DataFrame:
    def parse_batch(batch: pa.RecordBatch) -> Columns:
        words = tokenize_normalized(batch["text"])
        hashes_per_item = [words.of(i) for i in range(len(batch))]
        return {
            "n_words": words.counts,
            "question_words": tokenize_normalized(batch["question"]).counts,
            "words": [hashes.tobytes() for hashes in hashes_per_item],
            "terms": [
                hash_ngrams(hashes, config.term_words).view(np.int64)
                for hashes in hashes_per_item
            ],
        }

    schema = (
        "item long, n_words long, question_words long, words binary, terms array<long>"
    )
    parsed = frames.map_texts(
        items.select("item", "question", "text"), parse_batch, schema
    )
    return parsed.filter(F.col("n_words") >= config.min_words)


def _build_postings(
    items: DataFrame, n_items: int, mean_words: float, config: DecontaminationConfig
) -> DataFrame:
    """Compute BM25 term weights for each part of each item, normalised to sum to 1 per part."""
    question_len = F.col("question_words")
    item_len = F.col("n_words")
    spans = F.array(
        F.array(F.lit(0), item_len),
        F.array(F.lit(0), question_len),
        F.array(question_len, item_len),
    )
    start = F.col("span")[0]
    length = F.col("span")[1] - F.col("span")[0]
    terms = F.slice(
        "terms", start + 1, F.greatest(length - config.term_words + 1, F.lit(0))
    )
    term_freqs = (
        items.select("*", F.posexplode(spans).alias("part", "span"))
        .filter(length >= config.min_words)
        .select("item", "part", length.alias("n_words"), F.explode(terms).alias("term"))
        .groupBy("item", "part", "n_words", "term")
        .agg(F.count("*").alias("uses"))
    )
    doc_freqs = (
        term_freqs.filter("part = 0").groupBy("term").agg(F.count("*").alias("holders"))
    )
    idf = F.log1p((n_items - F.col("holders") + 0.5) / (F.col("holders") + 0.5))
    length_norm = config.k1 * (1 - config.b + config.b * F.col("n_words") / mean_words)
    weight = idf * F.col("uses") * (config.k1 + 1) / (F.col("uses") + length_norm)
    normalised_weight = weight / F.sum(weight).over(Window.partitionBy("item", "part"))
    return term_freqs.join(doc_freqs, "term").select(
        "item", "part", "term", normalised_weight.alias("weight")
    )


def _scan_for_leaks(
    texts: DataFrame, tables: Broadcast, stride: int, config: DecontaminationConfig
) -> DataFrame:
    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        index = _BenchmarkIndex(*tables.value, stride, config)
        for batch in slice_text_batches(batches):
            best_matches = index.leaks_in(tokenize_normalized(batch["text"]))
            rows = [
                (
                    batch["doc_id"][text_idx].as_py(),
                    batch["text_hash"][text_idx].as_py(),
                    item,
                    *result,
                )
                for (text_idx, item), result in best_matches.items()
            ]
            yield rows_to_columns(rows, _LEAKS_SCHEMA)

    return frames.map_batches(texts, scan_partition, _LEAKS_SCHEMA)


class _BenchmarkIndex:
    """Indexed benchmark items. Passages start every `stride` words and span `2 * stride` words."""

    def __init__(
        self,
        items: pa.Table,
        postings: pa.Table,
        stride: int,
        config: DecontaminationConfig,
    ) -> None:
        self._items = items.sort_by("item")
        self._stride = stride
        self._leaks = config
        item_indices = np.searchsorted(
            self._items["item"].to_numpy(), postings["item"].to_numpy()
        )
        terms = postings["term"].to_numpy()
        weights = postings["weight"].to_numpy()
        entries = item_indices * _NUM_ITEM_PARTS + postings["part"].to_numpy()
        self._index = BlockMaxIndex(terms, entries, weights)

    def leaks_in(
        self, words: Words
    ) -> dict[tuple[int, int], tuple[str, float, float, float]]:
        """Return the best passage's leak type, score and overlaps, keyed by (text index, item)."""
        matches = []
        for text_idx, start, item_idx in self._retrieve(words):
            item = self._items.slice(item_idx, 1).to_pylist()[0]
            passage = words.of(text_idx)[start : start + 2 * self._stride]
            overlaps = self._overlaps(passage, item)
            is_leaked = (overlap >= self._leaks.min_overlap for overlap in overlaps)
            if leak_type := " and ".join(compress(("question", "answer"), is_leaked)):
                terms = hash_ngrams(passage, self._leaks.term_words).view(np.int64)
                score = self._index.score(terms, item_idx * _NUM_ITEM_PARTS)
                matches.append(
                    (
                        sum(overlaps),
                        score,
                        (text_idx, item["item"]),
                        (leak_type, score, *overlaps),
                    )
                )
        return {key: result for *_, key, result in sorted(matches)}

    def _retrieve(self, words: Words) -> Iterator[tuple[int, int, int]]:
        term_starts, terms = words.kmers(self._leaks.term_words)
        posting_list_ids = self._index.lists_of(terms.view(np.int64))
        term_starts = term_starts[posting_list_ids >= 0]
        posting_list_ids = posting_list_ids[posting_list_ids >= 0]
        text_indices = words.owners[term_starts]
        passage_indices = (term_starts - words.offsets[text_indices]) // self._stride
        passage_offsets = lengths_to_offsets(words.counts // self._stride + 1)
        cursors = (
            passage_offsets[text_indices] + passage_indices << 32 | posting_list_ids
        )
        cursors = np.unique(
            np.concatenate([cursors, cursors[passage_indices > 0] - (1 << 32)])
        )
        hits = self._index.search(
            cursors >> 32, cursors & 0xFFFFFFFF, self._leaks.min_score
        )
        for passage_id, item_idx in {
            (passage_id, entry // _NUM_ITEM_PARTS) for passage_id, entry, _ in hits
        }:
            text_idx = int(np.searchsorted(passage_offsets, passage_id, "right")) - 1
            yield text_idx, (
                passage_id - passage_offsets[text_idx]
            ) * self._stride, item_idx

    def _overlaps(self, passage: np.ndarray, item: dict) -> tuple[float, float]:
        words = np.frombuffer(item["words"], np.uint64)
        ngram_size = self._leaks.overlap_words
        in_passage = np.isin(
            hash_ngrams(words, ngram_size), hash_ngrams(passage, ngram_size)
        )
        overlap_mask = covered(np.flatnonzero(in_passage), ngram_size, len(words))
        if overlap_mask.sum() < self._leaks.min_words:
            return 0.0, 0.0
        question, answer = np.split(overlap_mask, [item["question_words"]])
        return question.sum() / max(len(question), 1), answer.sum() / max(
            len(answer), 1
        )
