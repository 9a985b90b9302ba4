"""Multi-label toxicity classification using a classifier chain on hashed word features."""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tourcube.llm import frames
from tourcube.llm.arrays import (
    to_list_array,
    hash_columns,
    mix64,
    lengths_to_segment_ids,
)
from tourcube.llm.batches import Columns
from tourcube.llm.classifier_chain import (
    LinkModel,
    SparseRows,
    fit_chain,
    predict_chain,
)
from tourcube.llm.words import (
    Words,
    hash_spans,
    is_any_of,
    tokenize_normalized,
    get_utf8_buffers,
)

_EXAMPLE_SCHEMA = "doc_id long, text_hash long, labels array<double>, columns array<int>, values array<float>"
_FEATURE_BITS = 20
_FEATURES = 1 << _FEATURE_BITS
_STEM_BYTES = (4, 6)
# Added to each text's word count so that a single word cannot dominate a very short text.
_PADDING_WORDS = 30


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier chain and the out-of-fold accuracy of each link."""

    categories: tuple[str, ...]
    links: list[LinkModel]
    accuracies: tuple[float, ...]


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_examples: int = 20_000,
    num_folds: int = 5,
    l2_penalty: float = 0.03,
) -> ToxicityModel:
    """Train a classifier chain that predicts `categories` in the given order.

    `labels` holds `doc_id` and one column per category. Training uses the `max_examples` labelled
    documents with the smallest id hashes, and only their features are collected to the driver.
    Identical texts are assigned to the same fold. `l2_penalty` is the regularization strength.

    A label is positive if it is true or above 0 in any row for the id. A null label excludes the
    document from that category. Unmatched labels and null ids are ignored. If several texts share
    an id, the one with the smallest hash is used. A category with no training examples always
    gets probability 0.5. Other columns are ignored.
    """
    texts = docs.select(frames.doc_id(), frames.text_hash(), frames.sanitise_text())
    label_exprs = (
        F.max(F.col(name).cast("double") > 0).cast("double") for name in categories
    )
    sampled_labels = (
        labels.groupBy(frames.doc_id())
        .agg(F.array(*label_exprs).alias("labels"))
        .join(texts, "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    features_df = frames.map_texts(
        texts.join(F.broadcast(sampled_labels), "doc_id"),
        _featurize_batch,
        _EXAMPLE_SCHEMA,
    )
    example = F.min(F.struct(*features_df.columns[1:])).alias("example")
    matrix, targets, hashes = _collect_examples(
        features_df.groupBy("doc_id").agg(example).select("example.*")
    )

    targets = targets.reshape(-1, len(categories))
    links, out_of_fold_scores = fit_chain(
        matrix, targets, hashes % num_folds, l2_penalty
    )
    num_correct = ((out_of_fold_scores > 0.5) == targets).sum(axis=0)
    num_labelled = (~np.isnan(targets)).sum(axis=0)
    return ToxicityModel(
        tuple(categories), links, tuple(num_correct / np.maximum(num_labelled, 1))
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return `doc_id` with a `<category>_score` and a `<category>` flag for each category.

    A category is flagged if its probability is strictly above `threshold`. Every input row
    produces one output row, including duplicates and rows with a null id. Null text is treated as
    empty and long text is not truncated. Empty input returns no rows. Other columns are ignored.
    """

    def predict(batch: pa.RecordBatch) -> Columns:
        return {
            "scores": list(
                predict_chain(model.links, extract_text_features(batch["text"]))
            )
        }

    texts = docs.select(frames.doc_id(), frames.sanitise_text())
    columns = []
    for index, name in enumerate(model.categories):
        score = F.col("scores")[index]
        columns += [score.alias(f"{name}_score"), (score > threshold).alias(name)]
    scored = frames.map_texts(texts, predict, "doc_id long, scores array<double>")
    return scored.select("doc_id", *columns)


def extract_text_features(texts: pa.Array) -> SparseRows:
    """Build a sparse matrix of hashed word, stem and style features, one row per text.

    Words and stems are weighted by the square root of their frequency per hundred words. A repeated
    term with a weight of at least 1 also emits a second feature, because a term that is harmless
    in isolation can signal toxicity when frequent. Style features are binary. Each combines a
    character class (a punctuation mark or upper case) with its frequency per word, rounded to the
    nearest power of 2.
    """
    words = tokenize_normalized(texts)
    lengths = words.counts + _PADDING_WORDS
    terms, counts = np.unique(_word_and_stem_features(words), return_counts=True)
    weights = np.sqrt(100 * counts / lengths[terms >> _FEATURE_BITS], dtype=np.float32)
    is_frequent = (counts > 1) & (weights >= 1)
    frequent_indices = _flat_feature_indices(
        terms[is_frequent] >> _FEATURE_BITS, mix64(terms[is_frequent] % _FEATURES)
    )
    style_indices = _style_features(texts, lengths)

    flat_indices, first_positions = np.unique(
        np.concatenate([terms, frequent_indices, style_indices]), return_index=True
    )
    values = np.concatenate(
        [weights, weights[is_frequent], np.ones(len(style_indices), np.float32)]
    )[first_positions]
    rows = flat_indices >> _FEATURE_BITS
    columns = (flat_indices % _FEATURES).astype(np.int32)
    return SparseRows(rows, columns, values, (len(texts), _FEATURES))


def _flat_feature_indices(text_indices: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Map (text index, hash) pairs to row-major indices into the feature matrix."""
    return text_indices << _FEATURE_BITS | (hashes % _FEATURES).astype(np.int64)


def _word_and_stem_features(words: Words) -> np.ndarray:
    flat_indices = [_flat_feature_indices(words.owners, words.hashes)]
    for size in _STEM_BYTES:
        long_words = np.flatnonzero(words.ends - words.starts > size)
        stems = hash_spans(
            words.spelling, words.starts[long_words], words.starts[long_words] + size
        )
        flat_indices.append(_flat_feature_indices(words.owners[long_words], ~stems))
    return np.concatenate(flat_indices)


def _style_features(texts: pa.Array, lengths: np.ndarray) -> np.ndarray:
    data, offsets = get_utf8_buffers(texts)
    positions = np.flatnonzero(
        is_any_of(data, string.punctuation + string.ascii_uppercase)
    )
    char_classes = np.where(
        is_any_of(data[positions], string.ascii_uppercase), ord("A"), data[positions]
    )
    text_indices = np.searchsorted(offsets, positions, "right") - 1
    keys, counts = np.unique(text_indices << 8 | char_classes, return_counts=True)
    buckets = np.log2(counts / lengths[keys >> 8]).round().astype(np.int64)
    return _flat_feature_indices(keys >> 8, hash_columns([keys & 0xFF, buckets]))


def _featurize_batch(batch: pa.RecordBatch) -> Columns:
    matrix = extract_text_features(batch["text"])
    offsets = np.searchsorted(matrix.rows, np.arange(len(batch) + 1))
    return {
        "columns": to_list_array(matrix.columns, offsets),
        "values": to_list_array(matrix.values, offsets),
    }


def _collect_examples(examples: DataFrame) -> tuple[SparseRows, np.ndarray, np.ndarray]:
    table = examples.toArrow()

    def flatten_column(name: str) -> np.ndarray:
        return pc.list_flatten(table[name]).to_numpy()

    rows = lengths_to_segment_ids(
        pc.list_value_length(table["columns"]).to_numpy()
    ).astype(np.int32)
    matrix = SparseRows(
        rows,
        flatten_column("columns"),
        flatten_column("values"),
        (len(table), _FEATURES),
    )
    return matrix, flatten_column("labels"), table["text_hash"].to_numpy().copy()
