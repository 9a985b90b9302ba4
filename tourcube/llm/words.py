"""Vectorized tokenization and hashing of text batches, without a Python object per word."""

import string
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tourcube.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)

WHITE_SPACE = " \t\n\v\f\r"

# UTF-8 prefixes and sequence lengths of the Latin-1, general and CJK punctuation blocks.
_PUNCTUATION_BLOCKS = (
    (b"\xc2", 2),
    (b"\xe2\x80", 3),
    (b"\xe2\x81", 3),
    (b"\xe3\x80", 3),
)
# Letters that do not round-trip through upper case, mapped to forms of equal byte length that do.
_CASE_FOLD_MAP = {"ß": "ss", "ς": "σ"}
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts. Text `i` spans word indices `offsets[i]` to `offsets[i + 1]`.

    `data` holds the UTF-8 bytes of all texts, each newline-terminated and starting at its entry
    in `text_offsets`. `starts` and `ends` are the words' byte offsets into both `data` and
    `spelling`, which holds the bytes used to compare words.
    """

    data: np.ndarray
    spelling: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @cached_property
    def offsets(self) -> np.ndarray:
        return np.searchsorted(self.starts, self.text_offsets)

    @cached_property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return lengths_to_segment_ids(self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        return hash_spans(self.spelling, self.starts, self.ends)

    def of(self, text_index: int) -> np.ndarray:
        """Return the word hashes of one text."""
        return self.hashes[self.offsets[text_index] : self.offsets[text_index + 1]]

    def kmers(self, ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and hash of every n-gram that lies within a single text."""
        start_indices = concat_ranges(
            self.offsets[:-1], np.maximum(self.counts - ngram_size + 1, 0)
        )
        return start_indices, hash_ngrams(self.hashes, ngram_size)[start_indices]

    def character_bounds(self, text_index: int) -> np.ndarray:
        """Return the code point offsets that split a text into words with trailing separators."""
        begin = self.text_offsets[text_index]
        end = self.text_offsets[text_index + 1] - 1
        continuation_bytes = np.flatnonzero(~is_code_point_start(self.data[begin:end]))
        inner_starts = self.starts[
            self.offsets[text_index] + 1 : self.offsets[text_index + 1]
        ]
        byte_offsets = np.concatenate([[begin], inner_starts, [end]]) - begin
        return byte_offsets - continuation_bytes.searchsorted(byte_offsets)


def tokenize_whitespace(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace, without normalization."""
    data, offsets = _newline_terminated_utf8(texts)
    return Words(data, data, offsets, *_find_runs(~is_any_of(data, WHITE_SPACE)))


def tokenize_normalized(texts: pa.Array) -> Words:
    """Lowercase texts and split them on whitespace and punctuation."""
    data, offsets = _newline_terminated_utf8(pc.utf8_lower(texts))
    is_word_byte = ~is_any_of(data, WHITE_SPACE + string.punctuation)
    lead_positions = np.flatnonzero(data >= 0xC2)
    for prefix, length in _PUNCTUATION_BLOCKS:
        is_word_byte[
            _find_prefix_positions(prefix, data, lead_positions)[:, None]
            + np.arange(length)
        ] = False
    normalized = data.copy()
    for letter, folded in _CASE_FOLD_MAP.items():
        positions = _find_prefix_positions(letter.encode(), data, lead_positions)
        for offset, byte in enumerate(folded.encode()):
            normalized[positions + offset] = byte
    return Words(data, normalized, offsets, *_find_runs(is_word_byte))


def get_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and each text's offset into them."""
    binary = texts.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def deduplicate_chunks(
    data: np.ndarray, text_offsets: np.ndarray, split_offsets: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split texts at the given byte offsets and deduplicate the chunks so each is processed once.

    Returns the distinct chunks, the dictionary index of every chunk, and each text's offset
    into those indices.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[split_offsets] = is_boundary[text_offsets] = True
    bounds = np.flatnonzero(is_boundary)
    chunks = pa.LargeStringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data)
    ).dictionary_encode()
    return (
        chunks.dictionary,
        chunks.indices.to_numpy(),
        np.searchsorted(bounds, text_offsets),
    )


def is_any_of(data: np.ndarray, characters: str) -> np.ndarray:
    """Return a mask of the bytes that match any of the ASCII `characters`."""
    table = bytes(chr(byte) in characters for byte in range(256))
    return np.frombuffer(data.tobytes().translate(table), bool)


def is_code_point_start(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 bytes that start a code point."""
    return (data & 0xC0) != 0x80


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = ends - starts
    heads = uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(heads + lengths.astype(np.uint64) * GOLDEN_GAMMA)

    long_spans = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, tail_counts)
    offsets = 8 * concat_ranges(1, tail_counts)
    tails = (
        uint64_view[starts[span_ids] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_ids] - offsets, 8)]
    )
    tails = mix64(mix64(tails) + offsets.astype(np.uint64))
    hashes[long_spans] = mix64(
        hashes[long_spans]
        + np.add.reduceat(tails, lengths_to_offsets(tail_counts)[:-1])
    )
    return hashes


def hash_ngrams(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash each sliding window of `ngram_size` consecutive word hashes."""
    count = max(len(hashes) - ngram_size + 1, 0)
    combined = hashes[:count].copy()
    for offset in range(1, ngram_size):
        combined *= GOLDEN_GAMMA
        combined += hashes[offset : offset + count]
    return mix64(combined)


def _find_prefix_positions(
    prefix: bytes, data: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Return the `positions` at which `prefix` occurs in `data`."""
    for offset, byte in enumerate(prefix):
        positions = positions[data[positions + offset] == byte]
    return positions


def _newline_terminated_utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    empty = pa.scalar("", texts.type)
    newline = pa.scalar("\n", texts.type)
    return get_utf8_buffers(pc.binary_join_element_wise(texts, empty, newline))


def _find_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.flatnonzero(np.diff(mask, prepend=False))
    return edges[::2].copy(), edges[1::2].copy()
