"""SentencePiece encoding and decoding of full texts, validated against the library at runtime."""

import re
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tourcube.llm import frames
from tourcube.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)
from tourcube.llm.batches import SLICE_BYTES, Columns
from tourcube.llm.piece_merges import PIECE_ID_OFFSET, TOMBSTONE, Merges
from tourcube.llm.words import deduplicate_chunks, get_utf8_buffers

_SPACE = "\N{LOWER ONE EIGHTH BLOCK}"
# An out-of-vocabulary character. A word prefixed with it is encoded as if it appeared mid-text.
_PREFIX_SENTINEL = "\U0010fffd"
_INVALID_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


def encode_texts(docs: DataFrame, model_file: str, check_every: int = 32) -> DataFrame:
    """Encode each row's text and return its `doc_id`, token `ids` and round-trip `decoded` text.

    `model_file` is a driver-local path to a BPE model with byte fallback. No BOS or EOS ids are
    added and sampling is disabled. In each Arrow batch, the merges of every distinct word are
    validated against the sentencepiece library, which covers every returned id. The library also
    encodes and decodes every `check_every`th text in full, starting with the first, to validate
    word splitting. Any mismatch fails the job.

    Returns one row per input row, including duplicates and rows with a null id. Null or empty
    texts produce no ids, long texts are not truncated, empty input produces no rows, and other
    columns are ignored.
    """
    vocabulary = Vocabulary(Path(model_file).read_bytes())

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        ids, has_mismatch = vocabulary.encode(batch["text"])
        decoded = vocabulary.decode(ids)
        for row in range(0, len(batch), check_every):
            has_mismatch[row] |= not vocabulary.agrees(
                batch["text"][row], ids[row], decoded[row]
            )
        if has_mismatch.any():
            doc_id = batch["doc_id"][has_mismatch.argmax()]
            raise ValueError(f"sentencepiece encodes document {doc_id} otherwise")
        return {"ids": ids, "decoded": decoded}

    texts = docs.select(frames.doc_id(), frames.sanitise_text())
    schema = "doc_id long, ids array<int>, decoded string"
    return frames.map_texts(texts, encode_batch, schema, 2 * SLICE_BYTES)


def decode_ids(encoded: DataFrame, model_file: str) -> DataFrame:
    """Decode each row's `ids` as sentencepiece would and return its `doc_id` and `text`.

    Null arrays, null ids and control ids produce no text. Each invalid UTF-8 byte becomes U+FFFD,
    and an id outside the vocabulary fails the job. Other columns are ignored.
    """
    vocabulary = Vocabulary(Path(model_file).read_bytes())

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            ends = batch["ids"].offsets.to_numpy()[1:]
            for start, end in pairwise(run_offsets(ends // SLICE_BYTES)):
                rows = batch.slice(start, end - start)
                yield {"doc_id": rows["doc_id"], "text": vocabulary.decode(rows["ids"])}

    ids = F.array_compact(F.coalesce(F.col("ids").cast("array<int>"), F.array()))
    id_lists = encoded.select(frames.doc_id(), ids.alias("ids"))
    return frames.map_batches(id_lists, decode_batches, "doc_id long, text string")


class Vocabulary:
    """Lookup tables for one model. The sentencepiece library parses it and normalises text."""

    def __init__(self, model: bytes) -> None:
        self._library = sp = SentencePieceProcessor(model_proto=model)
        ids = range(sp.get_piece_size())
        self._byte_ids = np.array(
            [sp.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        self._is_control = np.array([sp.is_control(piece_id) for piece_id in ids])
        special_ids = {sp.unk_id(), *self._byte_ids, *np.flatnonzero(self._is_control)}
        pieces = {
            sp.id_to_piece(piece_id): (piece_id, sp.get_score(piece_id))
            for piece_id in ids
            if piece_id not in special_ids
        }
        if sp.unk_id() in self._byte_ids:
            raise ValueError("The model has no byte fallback")
        if any(_SPACE in text.lstrip(_SPACE) for text in pieces):
            raise ValueError(
                "The model has pieces that reach from one word into the next"
            )
        self._merges = Merges(pieces)
        characters = sorted(
            (ord(text), pieces[text][0]) for text in pieces if len(text) == 1
        )
        self._characters, self._character_ids = np.array(characters).T

        # Each id has two surface forms: one used mid-text and one used at the start of a text.
        mid_forms = [
            sp.id_to_piece(piece_id).replace(_SPACE, " ").encode() for piece_id in ids
        ]
        start_forms = [sp.decode([piece_id]).encode() for piece_id in ids]
        mid_forms[sp.unk_id()] = start_forms[sp.unk_id()]
        for byte, piece_id in enumerate(self._byte_ids):
            mid_forms[piece_id] = start_forms[piece_id] = bytes([byte])
        replacement = "\N{REPLACEMENT CHARACTER}".encode()
        self._surfaces = pa.array(
            [*mid_forms, *start_forms, replacement], pa.large_binary()
        )

    def encode(self, texts: pa.Array) -> tuple[pa.ListArray, np.ndarray]:
        """Return each text's token ids and whether any word's merges differ from the library's.

        Each distinct word in the batch is encoded and validated only once.
        """
        normalised = [self._library.normalize(text) for text in texts.to_pylist()]
        data, text_offsets = get_utf8_buffers(pa.array(normalised, pa.large_string()))
        words, indices, offsets = deduplicate_chunks(
            data, text_offsets, _find_word_starts(data)
        )
        ids, word_offsets = self._encode_words(words)
        lengths = np.diff(word_offsets)[indices]
        id_lists = to_list_array(
            ids[concat_ranges(word_offsets[indices], lengths)],
            lengths_to_offsets(lengths)[offsets],
        )
        has_mismatch = self._disputed(words, to_list_array(ids, word_offsets))
        return id_lists, np.diff(lengths_to_offsets(has_mismatch[indices])[offsets]) > 0

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        ids = id_lists.flatten().to_numpy()
        vocab_size = len(self._is_control)
        if len(ids) and not 0 <= ids.min() <= ids.max() < vocab_size:
            raise ValueError(f"Ids must be from 0 to {vocab_size - 1}")
        is_emitted = ~self._is_control[ids]
        offsets = lengths_to_offsets(is_emitted)[
            lengths_to_offsets(id_lists.value_lengths().to_numpy())
        ]
        # A UTF-8 sequence cannot span a control id, so a continuation byte after one is invalid.
        is_invalid = np.roll(~is_emitted, 1)
        is_invalid[is_invalid] = np.isin(ids[is_invalid], self._byte_ids[0x80:0xC0])
        ids = ids[is_emitted]
        ids[offsets[:-1][np.diff(offsets) > 0]] += vocab_size
        ids[is_invalid[is_emitted]] = 2 * vocab_size
        data, bounds = get_utf8_buffers(self._surfaces.take(ids))
        texts = [
            _decode_utf8(data[start:end].tobytes())
            for start, end in pairwise(bounds[offsets])
        ]
        return pa.array(texts, pa.string())

    def agrees(self, text: pa.Scalar, ids: pa.ListScalar, decoded: pa.Scalar) -> bool:
        """Return whether the library encodes `text` to `ids` and decodes them to `decoded`."""
        expected = self._library.encode(text.as_py())
        ids_match = np.array_equal(ids.values.to_numpy(), expected)
        return ids_match and (self._library.decode(expected) or "") == decoded.as_py()

    def _disputed(self, words: pa.Array, ids: pa.ListArray) -> np.ndarray:
        sp = self._library
        texts = [_PREFIX_SENTINEL + word for word in words.to_pylist()]
        expected_ids = pa.array(sp.encode(texts, num_threads=1), ids.type)
        expected_ids = pc.list_slice(expected_ids, len(sp.encode(_PREFIX_SENTINEL)))
        if expected_ids.equals(ids):
            return np.zeros(len(words), bool)
        # A word cannot be validated in isolation if normalising it again would change it.
        is_comparable = np.array([sp.normalize(text).endswith(text) for text in texts])
        return is_comparable & [
            actual != expected for actual, expected in zip(ids, expected_ids)
        ]

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        text = get_utf8_buffers(words)[0].tobytes().decode()
        offsets = lengths_to_offsets(pc.utf8_length(words).to_numpy())
        symbols = self._merges.apply(
            np.frombuffer(text.encode("utf-32-le"), "<u4"), offsets
        )
        offsets = lengths_to_offsets(symbols != TOMBSTONE)[offsets]
        symbols = symbols[symbols != TOMBSTONE]

        ids = (symbols - PIECE_ID_OFFSET).astype(np.int32)
        unmerged = np.flatnonzero(ids < 0)
        char_indices = np.searchsorted(self._characters[:-1], symbols[unmerged])
        ids[unmerged] = self._character_ids[char_indices]
        unknown = unmerged[self._characters[char_indices] != symbols[unmerged]]

        fallback_bytes, bounds = get_utf8_buffers(
            pa.array(map(chr, symbols[unknown].tolist()), pa.string())
        )
        lengths = np.ones(len(ids), np.int64)
        lengths[unknown] = np.diff(bounds)
        ids = np.repeat(ids, lengths)
        id_offsets = lengths_to_offsets(lengths)
        ids[concat_ranges(id_offsets[unknown], lengths[unknown])] = self._byte_ids[
            fallback_bytes
        ]
        return ids, id_offsets[offsets]


def _find_word_starts(data: np.ndarray) -> np.ndarray:
    """Return the starting byte offset of each run of space markers in normalised text."""
    first, second, third = _SPACE.encode()
    markers = np.flatnonzero(data == first)
    markers = markers[(data[markers + 1] == second) & (data[markers + 2] == third)]
    return markers[np.diff(markers, prepend=-4) != 3]


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _INVALID_BYTE_PATTERN.sub(
            "\N{REPLACEMENT CHARACTER}", data.decode(errors="surrogateescape")
        )
