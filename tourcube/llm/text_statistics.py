"""Per-text word, character, line and repetition counts."""

import string

import numpy as np
import pyarrow as pa

from tourcube.llm.arrays import covered, is_duplicated, cumcount
from tourcube.llm.words import (
    WHITE_SPACE,
    Words,
    hash_spans,
    is_any_of,
    tokenize_whitespace,
    is_code_point_start,
)

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 5

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_marks",
    "n_capitals",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_echo_words",
)


def compute_text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the `COUNT_COLUMNS` for each text, splitting words on ASCII whitespace.

    `word_chars` counts the code points in words. Of those, `n_symbols` counts `SYMBOLS`, `n_marks`
    ASCII punctuation and `n_capitals` A to Z. `n_lines` counts non-blank lines, and `n_dup_lines`
    those that duplicate an earlier line. `n_repeat_words` counts words in a repeated n-gram of
    length `REPEAT_WINDOW`, and `n_echo_words` counts words equal to the previous word.
    """
    words = tokenize_whitespace(texts)

    def count_bytes(mask: np.ndarray) -> np.ndarray:
        return np.add.reduceat(mask, words.text_offsets[:-1], dtype=np.int64)

    def count_per_text(text_indices: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, minlength=len(texts))

    line_text_indices, line_hashes = _hash_lines(words)
    ngram_starts, ngram_hashes = words.kmers(REPEAT_WINDOW)
    repeat_starts = ngram_starts[
        is_duplicated(ngram_hashes + words.owners[ngram_starts].astype(np.uint64))
    ]
    word_keys = words.hashes + words.owners.astype(np.uint64)
    is_space = is_any_of(words.data, WHITE_SPACE)
    return {
        "n_words": words.counts,
        "word_chars": count_bytes(is_code_point_start(words.data) & ~is_space),
        "n_symbols": count_bytes(is_any_of(words.data, SYMBOLS)),
        "n_marks": count_bytes(is_any_of(words.data, string.punctuation)),
        "n_capitals": count_bytes(is_any_of(words.data, string.ascii_uppercase)),
        "n_lines": count_per_text(line_text_indices),
        "n_dup_lines": count_per_text(line_text_indices[cumcount(line_hashes) > 0]),
        "n_repeat_words": count_per_text(
            words.owners[covered(repeat_starts, REPEAT_WINDOW, len(word_keys))]
        ),
        "n_echo_words": count_per_text(
            words.owners[1:][word_keys[1:] == word_keys[:-1]]
        ),
    }


def _hash_lines(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return each non-blank line's text index and its hash, salted with that index."""
    ends = np.flatnonzero(words.data == ord("\n"))
    starts = np.concatenate([[0], ends[:-1] + 1])
    has_word = np.diff(np.searchsorted(words.starts, ends), prepend=0) > 0
    starts, ends = starts[has_word], ends[has_word]
    text_indices = np.searchsorted(words.text_offsets, starts, "right") - 1
    return text_indices, hash_spans(words.data, starts, ends) + text_indices.astype(
        np.uint64
    )
