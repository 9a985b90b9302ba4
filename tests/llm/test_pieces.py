"""Test encoding and decoding against the reference SentencePiece library."""

from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from sentencepiece import SentencePieceProcessor

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, collect_sorted_tuples
from tourcube.llm import queries
from tourcube.llm.piece_merges import Merges
from tourcube.llm.pieces import Vocabulary, decode_ids, encode_texts

MODEL_PATH = queries.resolve_tokenizer_path(queries.PIECE_MODEL)
REFERENCE_TOKENIZER = SentencePieceProcessor(model_file=MODEL_PATH)


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary(Path(MODEL_PATH).read_bytes())


@settings(database=None, deadline=None, max_examples=200)
@given(
    st.lists(
        st.text() | st.text("aeinst \n=-") | st.text("aeht", min_size=60), min_size=1
    )
)
def test_encode_matches_reference(vocabulary, texts):
    ids, mismatches = vocabulary.encode(pa.array(texts))
    assert ids.to_pylist() == REFERENCE_TOKENIZER.encode(texts) and not mismatches.any()


def test_tied_scores_merge_leftmost_first_at_every_length(vocabulary):
    texts = [char * length + "x" for char in "a -" for length in range(1, 140)]
    ids, mismatches = vocabulary.encode(pa.array(texts))
    assert ids.to_pylist() == REFERENCE_TOKENIZER.encode(texts) and not mismatches.any()


@settings(database=None, deadline=None, max_examples=300)
@given(st.lists(st.integers(0, 300) | st.integers(0, 31_999), min_size=1))
def test_decode_matches_reference(vocabulary, ids):
    decoded = vocabulary.decode(pa.array([ids, [], ids], pa.list_(pa.int32())))
    assert decoded.to_pylist() == [
        REFERENCE_TOKENIZER.decode(ids),
        "",
        REFERENCE_TOKENIZER.decode(ids),
    ]


def test_byte_tokens_do_not_combine_across_control_tokens(vocabulary):
    id_sequences = [
        [197, 1, 131],
        [229, 133, 2, 175],
        [197, 131, 1, 197, 131],
        [131, 1],
    ]
    decoded = vocabulary.decode(pa.array(id_sequences, pa.list_(pa.int32())))
    assert decoded.to_pylist() == REFERENCE_TOKENIZER.decode(id_sequences)


def test_handles_edge_cases_duplicates_and_long_texts(spark):
    rows = [
        (None, "no id"),
        *enumerate(
            [*EDGE_CASE_TEXTS, " ".join(generate_words(1, 60_000)), "ab" * 40_000]
        ),
    ]
    rows += [(99, "twice"), (99, "twice")]
    encoded_df = encode_texts(
        with_conflicting_columns(documents(spark, rows)), MODEL_PATH
    )
    expected_ids = [REFERENCE_TOKENIZER.encode(text or "") for _, text in rows]
    expected = [
        (row[0], ids, REFERENCE_TOKENIZER.decode(ids) or "")
        for row, ids in zip(rows, expected_ids)
    ]
    assert collect_sorted_tuples(encoded_df) == expected


def test_encode_decode_round_trip(spark):
    texts = [text for text in EDGE_CASE_TEXTS if text is not None and "▁" not in text]
    decoded_df = decode_ids(
        encode_texts(documents(spark, texts), MODEL_PATH), MODEL_PATH
    )
    assert collect_sorted_tuples(decoded_df) == list(enumerate(texts))


def test_decode_ignores_nulls_and_rejects_out_of_range_ids(spark):
    def collect_decoded(ids):
        encoded_df = spark.createDataFrame([(1, ids)], "doc_id int, ids array<int>")
        return collect_sorted_tuples(decode_ids(encoded_df, MODEL_PATH))

    assert (
        collect_decoded(None)
        == collect_decoded([None, REFERENCE_TOKENIZER.bos_id()])
        == [(1, "")]
    )
    with pytest.raises(PythonException, match="Ids must be"):
        collect_decoded([32_000])


def test_reference_mismatch_fails_job(spark, monkeypatch):
    monkeypatch.setattr("tourcube.llm.pieces.Merges", lambda pieces: Merges({}))
    with pytest.raises(PythonException, match="encodes document 0 otherwise"):
        encode_texts(documents(spark, ["unmerged"]), MODEL_PATH).collect()


def test_detects_incorrect_merge_without_full_text_validation(spark, monkeypatch):
    def build_incomplete_merges(pieces):
        return Merges(
            {text: piece for text, piece in pieces.items() if text != "▁house"}
        )

    monkeypatch.setattr("tourcube.llm.pieces.Merges", build_incomplete_merges)
    docs_df = documents(
        spark, ["a tree", "", "a garden", "a house", "a wall"], partitions=1
    )
    with pytest.raises(PythonException, match="encodes document 3 otherwise"):
        encode_texts(docs_df.sortWithinPartitions("doc_id"), MODEL_PATH).collect()


def test_handles_empty_input_and_avoids_shuffle(spark, sample_dir):
    assert encode_texts(documents(spark, []), MODEL_PATH).isEmpty()
    assert "Exchange" not in get_physical_plan(queries.piece_digests(spark, sample_dir))
