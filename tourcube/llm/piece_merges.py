"""Byte-pair encoding (BPE) merges for a SentencePiece vocabulary.

A word's merge candidates are its adjacent symbol pairs that form a piece. The highest-scoring pair
is merged, with ties going to the leftmost, and the two resulting pairs become new candidates.

A symbol is either a code point or `PIECE_ID_OFFSET` plus the id of a multi-character piece.
"""

import heapq
from collections.abc import Mapping

import numpy as np
import pandas as pd

from tourcube.llm.arrays import concat_ranges

PIECE_ID_OFFSET = 0x110000
TOMBSTONE = -1

# Maximum word length of each bucket for vectorised merging, which uses one table row per word.
_TABLE_WIDTHS = (8, 12, 16, 32, 64)


class Merges:
    """BPE merge rules, built from a mapping of piece text to (id, score)."""

    def __init__(self, pieces: Mapping[str, tuple[int, float]]) -> None:
        def to_symbol(text: str) -> int | None:
            if len(text) == 1:
                return ord(text)
            return PIECE_ID_OFFSET + pieces[text][0] if text in pieces else None

        pairs, merged, scores = [], [], []
        for text, (piece_id, score) in pieces.items():
            for split in range(1, len(text)):
                left = to_symbol(text[:split])
                right = to_symbol(text[split:])
                if left is not None and right is not None:
                    pairs.append(left << 32 | right)
                    merged.append(PIECE_ID_OFFSET + piece_id)
                    scores.append(score)
        self._pairs = pd.Index(pairs, dtype=np.int64)
        # A pair with no merge rule gets index -1, which selects the trailing sentinel values.
        self._merged = np.array([*merged, TOMBSTONE])
        self._scores = np.array([*scores, -np.inf], np.float32)

    def apply(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Merge within each word. A piece replaces its first symbol; the rest become `TOMBSTONE`."""
        symbols = symbols.astype(np.int64)
        starts, lengths = offsets[:-1], np.diff(offsets)
        buckets = np.searchsorted(_TABLE_WIDTHS, lengths)
        for bucket, width in enumerate(_TABLE_WIDTHS):
            mask = buckets == bucket
            positions = concat_ranges(starts[mask], lengths[mask])
            symbols[positions] = self._merge_side_by_side(
                symbols[positions], lengths[mask], width
            )
        for word in np.flatnonzero(buckets == len(_TABLE_WIDTHS)):
            positions = slice(offsets[word], offsets[word + 1])
            symbols[positions] = self._merge_with_heap(symbols[positions].tolist())
        return symbols

    def _merge_side_by_side(
        self, symbols: np.ndarray, lengths: np.ndarray, width: int
    ) -> np.ndarray:
        # A padding cell at the end of each row prevents merges across word boundaries.
        stride, words = width + 1, np.arange(len(lengths))
        positions = concat_ranges(words * stride, lengths)
        cells = np.full(len(words) * stride, TOMBSTONE)
        cells[positions] = symbols
        next_pos, prev_pos = (
            np.roll(np.arange(len(cells)), shift) for shift in (-1, 1)
        )
        scores = np.full(len(cells), -np.inf, np.float32)
        merged = np.empty_like(cells)

        def update_candidates(left: np.ndarray) -> None:
            pair_ids = self._pairs.get_indexer(
                cells[left] << 32 | cells[next_pos[left]]
            )
            scores[left], merged[left] = self._scores[pair_ids], self._merged[pair_ids]

        update_candidates(positions)
        while len(words):
            left = words * stride + scores.reshape(-1, stride)[words].argmax(axis=1)
            can_merge = scores[left] > -np.inf
            words, left = words[can_merge], left[can_merge]
            right = next_pos[left]
            cells[left], cells[right], scores[right] = merged[left], TOMBSTONE, -np.inf
            next_pos[left] = next_pos[right]
            prev_pos[next_pos[left]] = left
            update_candidates(np.concatenate([prev_pos[left], left]))
        return cells[positions]

    def _merge_with_heap(self, symbols: list[int]) -> list[int]:
        cells = [*symbols, TOMBSTONE]
        next_pos = list(range(1, len(cells) + 1))
        prev_pos = list(range(-1, len(cells) - 1))
        heap: list[tuple[float, int, int, int]] = []

        def pair_at(left: int) -> int:
            return cells[left] << 32 | cells[next_pos[left]]

        def push_candidate(left: int) -> None:
            if left >= 0 and (pair := pair_at(left)) in self._pairs:
                pair_id = self._pairs.get_loc(pair)
                heapq.heappush(heap, (-self._scores.item(pair_id), left, pair, pair_id))

        for left in range(len(symbols)):
            push_candidate(left)
        while heap:
            _, left, pair, pair_id = heapq.heappop(heap)
            if pair_at(left) == pair:
                right = next_pos[left]
                cells[left], cells[right] = self._merged.item(pair_id), TOMBSTONE
                next_pos[left] = next_pos[right]
                prev_pos[next_pos[left]] = left
                push_candidate(prev_pos[left])
                push_candidate(left)
        return cells[:-1]
