"""Test text counts against pure Python, and MCD outlier detection against exact C-steps."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_input_columns,
    generate_words,
    with_conflicting_columns,
)
from tests.support import collect_sorted_tuples
from tourcube.llm import frames
from tourcube.llm.quality import drop_low_quality, score_quality
from tourcube.llm.robust_covariance import chi_square_quantile, fit_mcd
from tourcube.llm.text_statistics import compute_text_counts

BASE_COUNTS = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
FRAGMENTS = ["a ", "a a a ", "b c d e f", "é😀", "#|", "\r\n", *" \n\n\x0b\xa0\x1c"]


def base_counts(text: str | None) -> tuple[int, ...]:
    word_pattern, text = r"[^\x20\x09-\x0d]+", text or ""
    words = re.findall(word_pattern, text)
    lines = [line for line in text.split("\n") if re.search(word_pattern, line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    num_symbols = len(re.findall(r"[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join), min_size=1)
)
def test_text_counts_match_reference(texts):
    counts = compute_text_counts(pa.array(texts))
    assert list(zip(*(counts[name] for name in BASE_COUNTS))) == list(
        map(base_counts, texts)
    )


def test_chi_square_quantiles_match_tabulated_values():
    assert chi_square_quantile(0.95, 1) == pytest.approx(3.841, abs=1e-3)
    assert chi_square_quantile(0.999, 7) == pytest.approx(24.322, abs=1e-3)


def test_mcd_is_robust_to_one_third_outliers(spark):
    rng = np.random.default_rng(1)
    covariance = np.array([[4, 1.8], [1.8, 1]])
    inliers = rng.multivariate_normal([10, -5], covariance, 4000)
    points = np.vstack([inliers, rng.normal([8, 1], 1.5, (2000, 2))])
    table = pa.table(
        {"group": [1] * 6000 + [2] * 3, "vector": [*points, *[[1.0, 2.0]] * 3]}
    )
    with frames.working_tables(spark) as store:
        mixed_fit, constant_fit = collect_sorted_tuples(
            fit_mcd(spark.createDataFrame(table), [0.01, 0.01], 0.6, store)
        )
    assert constant_fit[1:] == (pytest.approx([1, 2]), pytest.approx([100, 0, 0, 100]))

    centre = np.array(mixed_fit[1])
    whitener = np.reshape(mixed_fit[2], (2, 2))
    np.testing.assert_allclose(centre, [10, -5], atol=0.1)
    support_points = points[
        np.argsort((((points - centre) @ whitener.T) ** 2).sum(axis=1))[:3600]
    ]
    np.testing.assert_allclose(centre, support_points.mean(axis=0), atol=0.01)
    whitened_cov = whitener @ covariance @ whitener.T
    np.testing.assert_allclose(whitened_cov / whitened_cov[0, 0], np.eye(2), atol=0.1)


def test_detects_outliers_per_language_and_source(spark):
    def generate_table_row(seed: int) -> str:
        return " | ".join(generate_words(seed, 150))

    rows = [(n, generate_words(n, 30 + 5 * n), "en", "news") for n in range(80)]
    rows += [(100 + n, generate_table_row(n), "de", "news") for n in range(60)]
    rows += [(200 + n, generate_table_row(n), "en", None) for n in range(50)]
    rows += [
        (300, generate_words(300, 99), "en", "rare"),
        (301, generate_table_row(301), "de", "rare"),
    ]
    # Synthetic low-quality documents, plus prose in a language that otherwise has only tables.
    outliers = [
        (400, generate_table_row(400), "en", "news"),
        (401, "!! ".join(generate_words(401, 150)).upper(), "en", "news"),
        (
            402,
            [word for word in generate_words(402, 30) for _ in range(3)],
            "en",
            "news",
        ),
        (403, generate_words(403, 300), "de", "rare"),
    ]
    scored_df = score_quality(documents(spark, rows + outliers))
    rejected = collect_sorted_tuples(
        scored_df.filter("NOT kept"), "doc_id", "base_failed"
    )
    assert rejected == [(row[0], False) for row in outliers]


def test_base_rules_handle_edge_cases_duplicates_and_long_texts(spark):
    repeated_ngram = [f"twice{i}" for i in range(5)]
    valid_rows = [
        (1, generate_words(1, 10)),
        (2, repeated_ngram + generate_words(2, 40) + repeated_ngram),
        (3, generate_words(3, 100_000)),
    ]
    valid_rows += [(4, generate_words(4, 80))] * 3 + [
        (None, generate_words(5, 80), None, None)
    ]
    valid_rows += [(10 + n, generate_words(10 + n, 60)) for n in range(10)]
    invalid_rows = [
        (4, generate_words(1, 9)),
        (None, repeated_ngram + generate_words(2, 39) + repeated_ngram),
    ]
    invalid_rows += enumerate(EDGE_CASE_TEXTS[:7], 50)
    docs_df = with_conflicting_columns(documents(spark, valid_rows + invalid_rows))
    scored_df = score_quality(docs_df).selectExpr(
        "base_failed", "kept", "isnull(distance)"
    )
    flag_counts = Counter(scored_df.collect())
    assert flag_counts == {
        (False, True, False): len(valid_rows),
        (True, False, True): len(invalid_rows),
    }

    filtered_df = drop_low_quality(docs_df)
    assert collect_sorted_tuples(
        filtered_df, "doc_id", "text"
    ) == collect_sorted_tuples(documents(spark, valid_rows), "doc_id", "text")
    assert preserves_input_columns(filtered_df, docs_df)
