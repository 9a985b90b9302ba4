"""Vectorised banded alignment of pairs of hash sequences.

For each edit count 0, 1, 2..., the algorithm finds the furthest reachable row on each diagonal of
the band (Ukkonen, 1985). Its cost therefore depends more on edit distance than on sequence length.
"""

from collections.abc import Sequence
from itertools import count

import numpy as np

from tourcube.llm.arrays import lengths_to_offsets

NO_ALIGNMENT = -1

_INITIAL_BAND_WIDTH = 32
_UNREACHED = -(1 << 40)
_COMPARISON_BATCH_SIZE = 1 << 18


def banded_edit_distances(
    left_seqs: Sequence[np.ndarray],
    right_seqs: Sequence[np.ndarray],
    max_edits: np.ndarray,
) -> np.ndarray:
    """Return each pair's banded edit distance (insertions, deletions and substitutions).

    The band is widened until it contains an alignment within the pair's `max_edits`, and the best
    alignment in that band is used. A pair gets `NO_ALIGNMENT` if and only if its true edit distance
    exceeds `max_edits`.
    """
    distances = np.full(len(left_seqs), NO_ALIGNMENT)
    if not len(left_seqs):
        return distances
    sequences = [*left_seqs, *right_seqs]
    symbols = np.concatenate(sequences)
    lengths = np.array([len(seq) for seq in sequences])
    starts = lengths_to_offsets(lengths)[:-1].reshape(2, -1)
    lengths = lengths.reshape(2, -1)
    length_diffs = np.abs(lengths[0] - lengths[1])

    pending = np.flatnonzero(length_diffs <= max_edits)
    width = _INITIAL_BAND_WIDTH
    while len(pending):
        pairs = pending[length_diffs[pending] < width]
        distances[pairs] = _align_within_band(
            symbols, starts[:, pairs], lengths[:, pairs], max_edits[pairs], width
        )
        pending = pending[
            (distances[pending] == NO_ALIGNMENT) & (max_edits[pending] >= width)
        ]
        width *= 4
    return distances


def unmatched_symbols(first: np.ndarray, second: np.ndarray) -> int:
    """Return the bag distance, a lower bound on edit distance that ignores symbol order."""
    first, second = np.sort(first), np.sort(second)
    occurrence_idx = np.arange(len(first)) - np.searchsorted(first, first)
    counts_in_second = np.searchsorted(second, first, "right") - np.searchsorted(
        second, first
    )
    return max(len(first), len(second)) - int(
        np.count_nonzero(occurrence_idx < counts_in_second)
    )


def _align_within_band(
    symbols: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    max_edits: np.ndarray,
    width: int,
) -> np.ndarray:
    """Return the minimum edits within `width` diagonals centred between the start and end cells."""
    distances = np.full(len(max_edits), NO_ALIGNMENT)
    pairs = np.arange(len(max_edits))
    (n_rows, n_cols), end_diagonals = lengths, lengths[1] - lengths[0]
    min_diagonals = (
        np.minimum(end_diagonals, 0) - (width - 1 - np.abs(end_diagonals)) // 2
    )
    diagonals = min_diagonals[:, None] + np.arange(width)

    # Rows are stored as indices into `symbols`, and diagonals as offsets to the column's symbol.
    furthest = np.where(diagonals == 0, starts[0, :, None], _UNREACHED)
    ends = starts[0, :, None] + np.minimum(n_rows[:, None], n_cols[:, None] - diagonals)
    ends[diagonals > n_cols[:, None]] = _UNREACHED
    offsets = (starts[1] - starts[0])[:, None] + diagonals
    for n_edits in count():
        _extend_matches(symbols, furthest.ravel(), offsets.ravel(), ends.ravel())
        end_diagonal_pos = furthest[
            np.arange(len(pairs)), end_diagonals[pairs] - min_diagonals[pairs]
        ]
        is_aligned = end_diagonal_pos == starts[0, pairs] + n_rows[pairs]
        distances[pairs[is_aligned]] = n_edits
        is_active = ~is_aligned & (max_edits[pairs] > n_edits)
        if not is_active.any():
            return distances
        if not is_active.all():
            pairs = pairs[is_active]
            furthest = furthest[is_active]
            ends = ends[is_active]
            offsets = offsets[is_active]
        reached = furthest + 1
        reached[:, :-1] = np.maximum(reached[:, :-1], reached[:, 1:])
        reached[:, 1:] = np.maximum(reached[:, 1:], furthest[:, :-1])
        furthest = np.minimum(reached, ends)


def _extend_matches(
    symbols: np.ndarray, positions: np.ndarray, offsets: np.ndarray, ends: np.ndarray
) -> None:
    """Advance `positions` in place along their diagonals while the symbols match."""
    active = np.flatnonzero((positions >= 0) & (positions < ends))
    active = active[
        symbols[positions[active]] == symbols[positions[active] + offsets[active]]
    ]
    stride = 16
    while len(active):
        stride = max(min(4 * stride, _COMPARISON_BATCH_SIZE // len(active)), 4)
        lookahead = positions[active, None] + np.arange(stride)
        right_symbols = symbols.take(lookahead + offsets[active, None], mode="clip")
        matches = (symbols.take(lookahead, mode="clip") == right_symbols) & (
            lookahead < ends[active, None]
        )
        all_match = matches.all(axis=1)
        positions[active] += np.where(all_match, stride, matches.argmin(axis=1))
        active = active[all_match]
