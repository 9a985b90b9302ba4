"""Test token counts against the reference tokenizers, and token count caching."""

import json
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    with_conflicting_columns,
)
from tests.support import get_data_file_mtimes, collect_sorted_tuples
from tourcube.llm import queries
from tourcube.llm.token_counts import TokenizersCounter, count_tokens

BYTE_TOKENIZER = queries.resolve_tokenizer_path(queries.BYTE_TOKENIZER)
FRAGMENTS = ["The", "'s", "  ", "<|endoftext|>", *"a'7!é \n\xa0\x1f"]


def reference_token_counts(path: str, texts: list[str | None]) -> list[int]:
    texts = [text or "" for text in texts]
    if path.endswith(".model"):
        return list(map(len, SentencePieceProcessor(model_file=path).encode(texts)))
    return list(
        map(
            len, Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
        )
    )


@pytest.fixture(scope="module")
def counter_and_library():
    return TokenizersCounter(Path(BYTE_TOKENIZER).read_bytes()), Tokenizer.from_file(
        BYTE_TOKENIZER
    )


@settings(database=None, deadline=None, max_examples=300)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1))
def test_per_word_counting_matches_full_text_tokenization(counter_and_library, texts):
    counter, reference = counter_and_library
    expected = [len(reference.encode(text, add_special_tokens=False)) for text in texts]
    assert counter.count(pa.array(texts)).tolist() == expected


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_counts_match_reference_for_edge_cases_and_long_texts(spark, name):
    texts = [*EDGE_CASE_TEXTS, " ".join(generate_words(1, 60_000))]
    path = queries.resolve_tokenizer_path(name)
    counts_df = count_tokens(with_conflicting_columns(documents(spark, texts)), path)
    byte_counts = [len((text or "").encode()) for text in texts]
    expected = list(
        zip(range(len(texts)), byte_counts, reference_token_counts(path, texts))
    )
    assert collect_sorted_tuples(counts_df, "doc_id", "n_bytes", "n_tokens") == expected


def test_appends_only_distinct_cache_misses(spark, root):
    rows = [
        (1, "one two"),
        (1, "one two"),
        (1, "three"),
        (None, "one two"),
        (None, "a b c"),
    ]
    first_run_df = count_tokens(documents(spark, rows), BYTE_TOKENIZER, root)
    assert collect_sorted_tuples(first_run_df, "doc_id", "n_tokens") == [
        (None, 2),
        (None, 3),
        (1, 1),
        (1, 2),
        (1, 2),
    ]
    assert (
        spark.read.parquet(root).count() == 3
        and first_run_df.filter("cached").isEmpty()
    )

    second_run_df = count_tokens(
        documents(spark, ["three", "new text"]), BYTE_TOKENIZER, root
    )
    assert collect_sorted_tuples(second_run_df, "doc_id", "n_tokens", "cached") == [
        (0, 1, True),
        (1, 2, False),
    ]
    assert spark.read.parquet(root).count() == 4

    mtimes_before = get_data_file_mtimes(root)
    assert (
        count_tokens(documents(spark, rows), BYTE_TOKENIZER, root)
        .filter("cached")
        .count()
        == 5
    )
    assert get_data_file_mtimes(root) == mtimes_before


def test_new_tokenizer_version_misses_cache_and_ignores_truncation(
    spark, root, tmp_path
):
    docs_df = documents(spark, ["one two three four"])
    count_tokens(docs_df, BYTE_TOKENIZER, root)
    tokenizer_config = json.loads(Path(BYTE_TOKENIZER).read_text(encoding="utf-8"))
    tokenizer_config["truncation"] = {
        "max_length": 2,
        "strategy": "LongestFirst",
        "stride": 0,
    }
    (tmp_path / "short.json").write_text(json.dumps(tokenizer_config))
    counts_df = count_tokens(docs_df, str(tmp_path / "short.json"), root)
    assert collect_sorted_tuples(counts_df, "n_tokens", "cached") == [(4, False)]


def test_normalized_texts_share_cache_entry(spark, root):
    docs_df = documents(spark, ["word", "  word ", None, ""])
    counts_df = count_tokens(docs_df, BYTE_TOKENIZER, root, F.trim)
    assert collect_sorted_tuples(counts_df, "doc_id", "n_tokens") == [
        (0, 1),
        (1, 1),
        (2, 0),
        (3, 0),
    ]
    assert spark.read.parquet(root).count() == 2


def test_handles_empty_input_and_rejects_unknown_format(spark):
    assert count_tokens(documents(spark, []), BYTE_TOKENIZER).isEmpty()
    with pytest.raises(ValueError, match="neither"):
        count_tokens(documents(spark, []), "ranks.txt")
