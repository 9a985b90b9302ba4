"""Near-duplicate clustering using Order MinHash candidates, verified by banded alignment.

1. Deduplicate texts with identical words into a single node, each with its own sketches.
2. Bucket nodes by sketch and align each with its bucket's most central member, the leader. This
   keeps the number of alignments linear in the group size.
3. Buckets that still span several clusters may contain missed edges. Generate exact candidate
   pairs for their members with a prefix filter on the rarest shingles, and align those too. This
   step never pairs texts that only share a common passage.
"""

import hashlib
import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tourcube.llm import frames
from tourcube.llm.alignment import (
    NO_ALIGNMENT,
    banded_edit_distances,
    unmatched_symbols,
)
from tourcube.llm.arrays import (
    to_list_array,
    hash_columns,
    cumcount,
    lengths_to_offsets,
)
from tourcube.llm.batches import SLICE_BYTES, Columns
from tourcube.llm.components import connected_components, with_root
from tourcube.llm.order_minhash import compute_sketch_keys
from tourcube.llm.words import tokenize_normalized, hash_ngrams

# Floating-point tolerance, so that a similarity exactly at the threshold still matches.
_EPSILON = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate matching and candidate generation.

    Each text is a sequence of shingles of `shingle_words` words, ignoring case and punctuation.
    Similarity is 1 - (edit distance / length of the longer sequence). A pair that meets
    `threshold` is missed with probability at most `miss_rate`.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    samples: int = 3
    sketches: int = 64
    miss_rate: float = 1e-4

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.sure_agreements < 1:
            raise ValueError(
                "The threshold must be at most 1, and a low one needs more sketches"
            )

    @property
    def sure_agreements(self) -> int:
        """Minimum sketch collisions for a matching pair, with probability >= 1 - `miss_rate`."""
        n = self.sketches
        p = (self.threshold / (2 - self.threshold)) ** self.samples
        pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(cdf <= self.miss_rate for cdf in accumulate(pmf))

    def covers(self, shingles: Column, size: Column) -> Column:
        """Check whether `shingles` matches out of `size` are enough to meet the threshold."""
        return shingles >= size * self.threshold - _EPSILON


def cluster_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `text_hash`, `class_id`, `class_size` and `kept` flag.

    A cluster is a connected component of matching texts. The row with the smallest `doc_id` is
    kept and provides the `class_id`. Ties are broken by text hash, null ids sort last, and exactly
    one copy is kept when that row is duplicated.

    Texts shorter than one shingle match only if their words are identical. Texts with no words
    match only if they are equal, treating null as empty. Long texts are sketched and aligned
    without truncation. Empty input returns no rows. Other columns are ignored.
    """
    with frames.working_tables(docs.sparkSession) as store:
        rows = store(
            _compute_sketches(docs, likeness).withColumn(
                "row", F.monotonically_increasing_id()
            )
        )
        sort_key = F.struct(
            F.isnull("doc_id").alias("no_id"), "doc_id", "text_hash", "row"
        )
        nodes = store(
            rows.groupBy("digest")
            .agg(F.min(sort_key).alias("first"), F.count("*").alias("copies"))
            .withColumn("node", F.col("first.row"))
        )
        members = _find_shared_buckets(rows, nodes, store)
        shingles = store(
            _compute_shingles(
                docs, store(nodes.join(members, "node", "left_semi")), likeness
            )
        )

        edges = _verify_pairs(
            _pairs_with_leaders(members, likeness, store), shingles, likeness
        )
        components = connected_components(edges, store)
        candidates = shingles.join(
            _find_candidate_nodes(members, components, likeness, store), "node"
        )
        edges = _verify_pairs(
            _prefix_filter_pairs(candidates, likeness, store), shingles, likeness
        )
        components = connected_components(components.union(edges), store)

        nodes = store(with_root(nodes, components))
        clusters = nodes.groupBy("root").agg(F.min("first"), F.sum("copies"))
        nodes = nodes.join(store(clusters.toDF("root", "keeper", "class_size")), "root")
        return frames.materialise(
            rows.join(nodes, "digest").select(
                "doc_id",
                "text_hash",
                F.col("keeper.doc_id").alias("class_id"),
                "class_size",
                (F.col("row") == F.col("keeper.row")).alias("kept"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the row that `cluster_near_duplicates` keeps for each cluster, with all columns."""
    key_col = frames.unique_column_name(docs, "key")
    representatives = cluster_near_duplicates(docs, likeness).filter("kept")
    representatives = representatives.select(
        F.struct("doc_id", "text_hash").alias(key_col)
    )
    unique_docs = docs.withColumn(key_col, frames.row_join_key()).dropDuplicates(
        [key_col]
    )
    return unique_docs.join(representatives, key_col, "left_semi").drop(key_col)


def _compute_sketches(docs: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    def sketch_batch(batch: pa.RecordBatch) -> Columns:
        words = tokenize_normalized(batch["text"])
        sizes = np.maximum(words.counts - likeness.shingle_words + 1, 0)
        keys = compute_sketch_keys(
            words, likeness.shingle_words, likeness.samples, likeness.sketches
        )
        offsets = lengths_to_offsets(sizes > 0) * likeness.sketches
        contents = (
            words.of(i) if count else batch["text"][i].as_buffer()
            for i, count in enumerate(words.counts)
        )
        return {
            "digest": [
                hashlib.blake2b(content, digest_size=16).digest()
                for content in contents
            ],
            "size": sizes,
            "keys": to_list_array(keys.ravel().view(np.int64), offsets),
        }

    texts = docs.select(frames.doc_id(), frames.text_hash(), frames.sanitise_text())
    schema = "doc_id long, text_hash long, digest binary, size long, keys array<long>"
    # Use small slices so the data stays in the CPU cache across all hash permutations.
    return frames.map_texts(texts, sketch_batch, schema, SLICE_BYTES // 2)


def _find_shared_buckets(
    rows: DataFrame, nodes: DataFrame, store: frames.Materialiser
) -> DataFrame:
    """Return each node's shared sketch keys, with the total size of those buckets as `company`."""
    node_sketches = rows.withColumnRenamed("row", "node").join(
        nodes, "node", "left_semi"
    )
    keys = store(node_sketches.select("node", "size", F.explode("keys").alias("key")))
    buckets = store(keys.groupBy("key").count().filter("count > 1"))
    centrality = F.sum("count").over(Window.partitionBy("node")).alias("company")
    return store(keys.join(buckets, "key").select("key", "node", "size", centrality))


def _compute_shingles(
    docs: DataFrame, nodes: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    def shingle_batch(batch: pa.RecordBatch) -> Columns:
        words = tokenize_normalized(batch["text"])
        hashes = hash_ngrams(words.hashes, likeness.shingle_words)
        spans = zip(words.offsets, words.offsets[1:] - likeness.shingle_words + 1)
        return {"shingles": [hashes[start:end].tobytes() for start, end in spans]}

    node_keys = nodes.select(
        "node", F.struct("first.doc_id", "first.text_hash").alias("key")
    )
    texts = docs.select(frames.row_join_key().alias("key"), frames.sanitise_text())
    texts = texts.join(frames.prevent_broadcast(node_keys), "key").drop("key")
    shingles = frames.map_texts(texts, shingle_batch, "node long, shingles binary")
    return shingles.dropDuplicates(["node"])


def _pairs_with_leaders(
    members: DataFrame, likeness: SimilarityConfig, store: frames.Materialiser
) -> DataFrame:
    leader = F.max(F.struct("company", "node", "size")).alias("leader")
    pairs = members.join(store(members.groupBy("key").agg(leader)), "key")
    sizes = F.col("size"), F.col("leader.size")
    pairs = pairs.filter(likeness.covers(F.least(*sizes), F.greatest(*sizes)))
    # The leader is joined last, when skewed partitions are large enough for Spark to split them.
    pairs = pairs.selectExpr("node AS one", "leader.node AS other")
    return store(pairs.filter("one != other").distinct())


def _find_candidate_nodes(
    members: DataFrame,
    components: DataFrame,
    likeness: SimilarityConfig,
    store: frames.Materialiser,
) -> DataFrame:
    """Return nodes that share enough buckets with other clusters to potentially match one."""
    members = store(with_root(members.select("key", "node"), components))
    buckets = members.groupBy("key").agg((F.min("root") < F.max("root")).alias("mixed"))
    collisions = (
        members.join(store(buckets.filter("mixed")), "key")
        .groupBy("node", "root")
        .count()
    )
    return store(
        collisions.filter(F.col("count") >= likeness.sure_agreements).drop("count")
    )


def _prefix_filter_pairs(
    nodes: DataFrame, likeness: SimilarityConfig, store: frames.Materialiser
) -> DataFrame:
    """Return all cross-cluster node pairs that may share enough shingles to match.

    With shingles sorted rarest first, a matching pair's first shared shingle must come early
    enough in both texts for the remaining shingles (`ahead`) to meet the threshold.
    """

    def label_occurrences(batch: pa.RecordBatch) -> Columns:
        hashes = [
            hash_columns([s, cumcount(s)]) for s in _decode_shingles(batch["shingles"])
        ]
        sizes = [len(doc_hashes) for doc_hashes in hashes]
        labelled = to_list_array(
            np.concatenate(hashes).view(np.int64), lengths_to_offsets(sizes)
        )
        return {"size": sizes, "all": labelled}

    schema = "node long, root long, size long, all array<long>"
    labelled = frames.map_texts(nodes, label_occurrences, schema, sized_by="shingles")
    postings = store(
        labelled.select("node", "root", "size", F.explode("all").alias("shingle"))
    )
    shared = store(postings.groupBy("shingle").count().filter("count > 1"))
    window = Window.partitionBy("node").orderBy(F.desc("count"), "shingle")
    postings = postings.join(shared, "shingle").withColumn(
        "ahead", F.row_number().over(window)
    )
    prefixes = store(postings.filter(likeness.covers(F.col("ahead"), F.col("size"))))

    # Exclude each shingle's largest cluster from one join side to avoid pairing its own members.
    cluster_counts = prefixes.groupBy("shingle", "root").count()
    largest_clusters = cluster_counts.groupBy("shingle").agg(
        F.max_by("root", "count").alias("root")
    )
    remaining_prefixes = prefixes.join(
        store(largest_clusters), ["shingle", "root"], "left_anti"
    )
    pairs = (
        remaining_prefixes.alias("a")
        .join(prefixes.alias("b"), "shingle")
        .filter("a.root != b.root")
        .filter(likeness.covers(F.col("a.ahead"), F.col("b.size")))
        .filter(likeness.covers(F.col("b.ahead"), F.col("a.size")))
        .select(F.least("a.node", "b.node"), F.greatest("a.node", "b.node"))
    )
    return store(pairs.toDF("one", "other").distinct())


def _verify_pairs(
    pairs: DataFrame, shingles: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    def align_batch(batch: pa.RecordBatch) -> Columns:
        left = _decode_shingles(batch["first"])
        right = _decode_shingles(batch["second"])
        max_lengths = np.maximum([len(s) for s in left], [len(s) for s in right])
        limits = max_lengths - np.ceil(
            max_lengths * likeness.threshold - _EPSILON
        ).astype(np.int64)
        candidates = np.flatnonzero(
            np.array(list(map(unmatched_symbols, left, right))) <= limits
        )
        edits = banded_edit_distances(
            [left[i] for i in candidates],
            [right[i] for i in candidates],
            limits[candidates],
        )
        return {
            col: batch[col].take(candidates[edits != NO_ALIGNMENT])
            for col in ("one", "other")
        }

    pairs = frames.prevent_broadcast(pairs).join(shingles.toDF("one", "first"), "one")
    pairs = pairs.join(shingles.toDF("other", "second"), "other")
    return frames.map_texts(
        pairs, align_batch, "one long, other long", 4 * SLICE_BYTES, "first"
    )


def _decode_shingles(shingles: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(value, np.uint64) for value in shingles.to_pylist()]
