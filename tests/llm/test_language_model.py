"""Test the n-gram model against a pure-Python modified Kneser-Ney reference."""

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_words,
    with_conflicting_columns,
)
from tests.support import collect_sorted_tuples
from tourcube.llm.arrays import mix64
from tourcube.llm.hash_tables import HashTable, MappedTable, hashes_to_shards
from tourcube.llm.language_model import (
    load_language_model,
    score_texts,
    train_language_model,
)

START, END = " start", " end"


def tokenize_text(text: str | None) -> list[str]:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0d]+", lowercased), END]


class ReferenceLanguageModel:
    def __init__(self, texts: list[str | None], order: int) -> None:
        self.order = order
        self.words = Counter(token for text in texts for token in tokenize_text(text))
        self.smoothed_total = self.words.total() + len(self.words) + 1
        counts = Counter(ngram for text in texts for ngram in self.ngrams(text))
        self.followers = defaultdict(dict)
        self.discounts = {}
        for ngram_order in range(order, 0, -1):
            n = Counter(counts.values())
            self.discounts[ngram_order] = [0, 0.5, 1, 1.5]
            for c in (1, 2, 3) if n[1] and n[2] and n[3] and n[4] else ():
                estimate = c - (c + 1) * n[1] / (n[1] + 2 * n[2]) * n[c + 1] / n[c]
                self.discounts[ngram_order][c] = estimate if estimate > 0 else c / 2
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)
        self.masses = {}
        for context, successors in self.followers.items():
            backoff_mass = sum(
                self.discounts[len(context) + 1][min(c, 3)] for c in successors.values()
            )
            self.masses[context] = sum(successors.values()), backoff_mass

    def ngrams(self, text: str | None) -> list[tuple]:
        padded = [START] * (self.order - 1) + tokenize_text(text)
        return list(zip(*(padded[offset:] for offset in range(self.order))))

    def chance(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / (len(self.words) + 1)
        if ngram[:-1] not in self.masses:
            return self.chance(ngram[1:])
        total, backoff_mass = self.masses[ngram[:-1]]
        count = self.followers[ngram[:-1]].get(ngram[-1], 0)
        discounted_count = count - self.discounts[len(ngram)][min(count, 3)]
        return (discounted_count + backoff_mass * self.chance(ngram[1:])) / total

    def row(self, text: str | None) -> tuple:
        counts = [self.words[token] for token in tokenize_text(text)]
        unigram_log_prob = sum(
            math.log10((count + 1) / self.smoothed_total) for count in counts
        )
        log_prob = sum(math.log10(self.chance(ngram)) for ngram in self.ngrams(text))
        return (
            len(counts),
            sum(map(bool, counts)),
            unigram_log_prob,
            log_prob,
            10 ** (-log_prob / len(counts)),
        )


@pytest.mark.parametrize("order", [1, 2, 3, 5])
def test_scores_match_reference_model(spark, order):
    edited_texts = [
        " ".join(apply_random_edits(generate_words(n % 25, 120), 30, n))
        for n in range(90)
    ]
    training_texts = [
        *edited_texts,
        *EDGE_CASE_TEXTS,
        "The THE the É é",
        " ".join(generate_words(500, 40_000)),
    ]
    texts = [
        *training_texts,
        " ".join(generate_words(999, 200)),
        "wholly unknown words",
    ]
    docs_df = with_conflicting_columns(documents(spark, training_texts))
    model = train_language_model(docs_df, order, text_per_shard=40_000)
    actual = collect_sorted_tuples(
        score_texts(with_conflicting_columns(documents(spark, texts)), model)
    )
    reference = ReferenceLanguageModel(training_texts, order)
    np.testing.assert_allclose(
        [row[1:] for row in actual], list(map(reference.row, texts)), 1e-9
    )
    assert model.discounts(order)[1] != 0.5


def test_reference_probabilities_sum_to_one():
    reference = ReferenceLanguageModel(
        [" ".join(generate_words(i % 7, 40 + i)) for i in range(20)], 3
    )
    for context in [(START, START), tuple(generate_words(1, 2)), ("the", "unknown")]:
        probs = (
            reference.chance((*context, word)) for word in [*reference.words, "unknown"]
        )
        assert sum(probs) == pytest.approx(1)


def test_saved_model_handles_duplicates_and_prefers_seen_word_order(spark, root):
    rows = [(1, "the cat sat on the mat")] * 3 + [(None, "the dog sat on the rug")]
    model = train_language_model(documents(spark, rows), folder=root)
    assert load_language_model(spark, root) == model and model.tokens == 28
    assert score_texts(documents(spark, rows), model).count() == 4
    held_out_df = documents(spark, ["the cat sat on the rug", "rug the on sat cat the"])
    (_, fluent_ppl), (_, shuffled_ppl) = collect_sorted_tuples(
        score_texts(held_out_df, model), "doc_id", "perplexity"
    )
    assert 3 * fluent_ppl < shuffled_ppl


def test_handles_empty_input(spark):
    model = train_language_model(documents(spark, []))
    assert collect_sorted_tuples(score_texts(documents(spark, ["a b"]), model)) == [
        (0, 3, 0, 0.0, 0.0, 1.0)
    ]
    assert score_texts(documents(spark, []), model).isEmpty()


def test_fetches_tables_not_mounted_on_workers(spark, monkeypatch):
    docs_df = documents(spark, ["a b c", "a b d"])
    expected = collect_sorted_tuples(
        score_texts(docs_df, train_language_model(docs_df))
    )
    monkeypatch.setattr("tourcube.llm.language_model.is_mounted", lambda folder: False)
    assert (
        collect_sorted_tuples(score_texts(docs_df, train_language_model(docs_df)))
        == expected
    )


@pytest.mark.parametrize("exact", [False, True])
def test_hash_table_looks_up_rows_in_memory_mapped_files(tmp_path, exact):
    table = HashTable(f"file:{tmp_path}", True, "t", 7, exact)
    hashes = mix64(np.arange(40_000))
    rows = np.array([np.arange(30_000) % 300 + 1, np.full(30_000, 2**40)])
    shards = hashes_to_shards(hashes[:30_000], 7)
    for shard in range(7):
        table.write(shard, hashes[:30_000][shards == shard], rows[:, shards == shard])
    actual = MappedTable(table, 2).lookup(hashes)
    assert (actual[:30_000] == rows.T).all() and not actual[30_000:].any()
    assert not any(array.flags.owndata for array in table.read(0).values())
