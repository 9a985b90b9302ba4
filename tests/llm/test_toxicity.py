"""Tests for the toxicity classifier chain on held-out documents."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    with_conflicting_columns,
)
from tests.support import collect_sorted_tuples
from tourcube.llm.classifier_chain import SparseRows, fit_chain, predict_chain
from tourcube.llm.toxicity import (
    score_toxicity,
    extract_text_features,
    train_toxicity_model,
)

# Synthetic stand-ins for abusive words.
LABEL_KEYWORDS = {
    "insult": ["blorp", "snarf", "grumpk"],
    "threat": ["zapzap", "krunch"],
}
LABELS_SCHEMA = "doc_id long, insult boolean, threat int, toxic int"


def to_sparse_rows(dense: np.ndarray) -> SparseRows:
    rows, columns = np.nonzero(dense)
    return SparseRows(rows, columns, dense[rows, columns].astype(float), dense.shape)


def held_out_accuracy(texts: list[list[str]], toxic: np.ndarray) -> float:
    """Train on the first half of the texts and return the accuracy on the second half."""
    text_array = pa.array(map(" ".join, texts))
    train_size = len(texts) // 2
    labels = toxic[:train_size, None].astype(float)
    chain, _ = fit_chain(
        extract_text_features(text_array[:train_size]),
        labels,
        np.arange(train_size) % 5,
        0.03,
    )
    predictions = (
        predict_chain(chain, extract_text_features(text_array[train_size:]))[:, 0] > 0.5
    )
    return np.mean(predictions == toxic[train_size:])


@pytest.fixture(scope="module")
def labelled(spark):
    rng, texts, labels = random.Random(1), [], []
    for doc_id in range(900):
        words = generate_words(doc_id, rng.randint(20, 300))
        label_flags = [rng.random() < 0.15 for _ in LABEL_KEYWORDS]
        for keywords, has_label in zip(LABEL_KEYWORDS.values(), label_flags):
            words += rng.choices(keywords, k=has_label * (1 + len(words) // 50))
        texts.append(words)
        labels.append(
            (doc_id, label_flags[0], int(label_flags[1]), int(any(label_flags)))
        )
    return with_conflicting_columns(documents(spark, texts)), labels


@pytest.fixture(scope="module")
def model(spark, labelled):
    docs_df, labels = labelled
    edge_case_labels = [
        (None, True, 1, 1),
        (5000, True, 1, 1),
        (3, None, None, None),
        labels[4],
    ]
    labels_df = with_conflicting_columns(
        spark.createDataFrame(labels[:600] + edge_case_labels, LABELS_SCHEMA)
    )
    return train_toxicity_model(
        docs_df, labels_df, ["insult", "threat", "toxic"], max_examples=500
    )


def test_predicts_labels_for_held_out_documents(labelled, model):
    docs_df, labels = labelled
    predictions = collect_sorted_tuples(
        score_toxicity(docs_df, model), "doc_id", "insult", "threat", "toxic"
    )
    assert (
        np.mean([row == label for row, label in zip(predictions[600:], labels[600:])])
        >= 0.98
    )
    assert min(model.accuracies) >= 0.97


def test_uses_term_frequency_when_keyword_appears_in_every_text():
    toxic = np.arange(400) % 4 == 0
    texts = [
        generate_words(seed, 200) + ["blorp"] * (8 if is_toxic else 1)
        for seed, is_toxic in enumerate(toxic)
    ]
    assert held_out_accuracy(texts, toxic) >= 0.98


def test_generalizes_to_unseen_words_with_shared_prefix():
    rng = random.Random(2)
    toxic = np.arange(400) % 4 == 0
    texts = [
        generate_words(seed, 200)
        + [f"zapz{rng.getrandbits(32):x}" for _ in range(4 * is_toxic)]
        for seed, is_toxic in enumerate(toxic)
    ]
    assert held_out_accuracy(texts, toxic) >= 0.98


def test_scores_edge_case_duplicate_and_long_documents(spark, model):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_words(1, 100_000)], 10),
        *[(1, "BLORP! snarf")] * 2,
    ]
    rows.append((None, generate_words(2, 100_000) + ["krunch", "zapzap"] * 1000))
    scored_df = score_toxicity(documents(spark, rows), model)
    assert scored_df.count() == len(rows)
    assert collect_sorted_tuples(scored_df.filter("toxic"), "doc_id") == [
        (None,),
        (1,),
        (1,),
    ]
    assert score_toxicity(documents(spark, []), model).isEmpty()


def test_probability_equals_threshold_without_training_examples(spark):
    docs_df = documents(spark, ["anything"])
    model = train_toxicity_model(
        docs_df, spark.createDataFrame([], LABELS_SCHEMA), ["insult", "toxic"]
    )
    assert collect_sorted_tuples(score_toxicity(docs_df, model)) == [
        (0, 0.5, False, 0.5, False)
    ]


def test_later_classifier_uses_earlier_probability_as_feature():
    rng = np.random.default_rng(1)
    features = rng.random((4000, 200)) < 0.002
    first_label = features.any(axis=1)
    # The second label has too few examples for any individual feature to be selected.
    second_label = np.where(np.arange(4000) < 150, first_label, np.nan)
    chain, _ = fit_chain(
        to_sparse_rows(features),
        np.column_stack([first_label, second_label]),
        np.arange(4000) % 5,
        0.03,
    )
    assert len(chain[1].features) == 0
    assert (
        np.mean(
            (predict_chain(chain, to_sparse_rows(features))[:, 1] > 0.5) == first_label
        )
        > 0.95
    )


def test_out_of_fold_probabilities_have_no_label_leakage():
    rng = np.random.default_rng(2)
    matrix = to_sparse_rows(rng.random((300, 5)) < 0.5)
    folds = np.arange(300) % 3
    labels = matrix.times(np.array([1.0, 0, 0, 0, 0]))[:, None]
    flipped_labels = np.where(folds[:, None] == 0, 1 - labels, labels)
    before, after = (
        fit_chain(matrix, targets, folds, 1.0)[1]
        for targets in (labels, flipped_labels)
    )
    assert (before[folds == 0] == after[folds == 0]).all()
    assert (before[folds != 0] != after[folds != 0]).all()
