"""Tests for vectorized tokenization, using regular expressions as the reference."""

import re
import string

import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given, settings
from hypothesis import strategies as st

from tourcube.llm.words import tokenize_normalized, tokenize_whitespace

TEXTS = st.lists(
    st.text("aAbé日😀İ \n\t\x0b\x1c\x00.,'¿\u00a0’。", max_size=40), min_size=1
)
PUNCTUATION_CHARS = re.escape(string.punctuation) + "\x80-\xbf\u2000-ⁿ\u3000-\u303f"


def assert_words(words, expected: list[list[str]]) -> None:
    assert words.counts.tolist() == [len(tokens) for tokens in expected]
    expected_tokens = [token for tokens in expected for token in tokens]
    assert [
        words.data[start:end].tobytes().decode()
        for start, end in zip(words.starts, words.ends)
    ] == expected_tokens
    assert (
        len(set(zip(expected_tokens, words.hashes)))
        == len(set(expected_tokens))
        == len(set(words.hashes))
    )


@settings(database=None, deadline=None)
@given(TEXTS)
def test_tokenize_whitespace_splits_only_on_ascii_whitespace(texts):
    expected = [re.findall(r"[^\x20\x09-\x0d]+", text) for text in texts]
    assert_words(tokenize_whitespace(pa.array(["skipped", *texts]).slice(1)), expected)


@settings(database=None, deadline=None)
@given(TEXTS)
def test_tokenize_normalized_lowercases_and_drops_punctuation(texts):
    lowercased = pc.utf8_lower(pa.array(texts)).to_pylist()
    matches_by_text = [
        list(re.finditer(rf"[^\x20\x09-\x0d{PUNCTUATION_CHARS}]+", text))
        for text in lowercased
    ]
    words = tokenize_normalized(pa.array(texts))
    assert_words(
        words, [[match[0] for match in matches] for matches in matches_by_text]
    )
    for index, matches in enumerate(matches_by_text):
        bounds = [0, *(match.start() for match in matches[1:]), len(texts[index])]
        assert words.character_bounds(index).tolist() == bounds


def test_tokenize_normalized_is_case_insensitive():
    text = "Straße οδός éclair"
    words = tokenize_normalized(pa.array([text, text.upper()]))
    assert words.of(0).tolist() == words.of(1).tolist()


def test_kmers_respect_text_boundaries_and_token_order():
    start_indices, kmers = tokenize_whitespace(pa.array(["a b c", "a", "b a b"])).kmers(
        2
    )
    assert start_indices.tolist() == [0, 1, 4, 5]
    assert kmers[0] == kmers[3] and len(set(kmers)) == 3


def test_long_token_hashes_depend_on_chunk_order():
    chunks = "aaaaaaaa", "bbbbbbbb", "cccccccc"
    text = " ".join(a + b + c for a in chunks for b in chunks for c in chunks)
    assert len(set(tokenize_whitespace(pa.array([text])).hashes)) == 27
