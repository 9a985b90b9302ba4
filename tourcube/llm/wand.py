"""An inverted index with fixed-threshold block-max WAND search (Ding and Suel, 2011)."""

import numpy as np
import pandas as pd

from tourcube.llm.arrays import lengths_to_segment_ids, concat_ranges, run_offsets

# Upper bounds and scores are summed in different orders, so allow for floating-point error.
_ROUNDING_TOLERANCE = 1e-7


class BlockMaxIndex:
    """Per-term posting lists of zero-based item ids, with the maximum weight per list and block.

    A posting's address is `list_id * _stride + item_id`. Each list ends with a zero-weight
    sentinel posting whose item id, `_end`, is greater than all others.
    """

    def __init__(
        self,
        terms: np.ndarray,
        item_ids: np.ndarray,
        weights: np.ndarray,
        block_size: int = 32,
    ) -> None:
        list_ids, self._terms = pd.Index(terms).factorize()
        self._end = int(item_ids.max(initial=0)) + 1
        self._stride = self._end + 1
        sentinels = np.arange(len(self._terms)) * self._stride + self._end
        addresses = np.concatenate([list_ids * self._stride + item_ids, sentinels])
        order = np.argsort(addresses)
        self._addresses = addresses[order]
        self._weights = np.concatenate([weights, np.zeros(len(sentinels))])[order]

        offsets = run_offsets(self._addresses // self._stride)
        self._list_starts = offsets[:-1]
        self._list_maxima = np.maximum.reduceat(self._weights, self._list_starts)
        block_starts = np.flatnonzero(
            concat_ranges(0, np.diff(offsets)) % block_size == 0
        )
        self._block_maxima = np.maximum.reduceat(self._weights, block_starts)
        self._block_ends = np.maximum.reduceat(self._addresses, block_starts)

    def lists_of(self, terms: np.ndarray) -> np.ndarray:
        """Return the posting list id of each term, or -1 if the term is not indexed."""
        return self._terms.get_indexer(terms)

    def score(self, terms: np.ndarray, item_id: int) -> float:
        """Sum an item's weights over the distinct `terms`."""
        list_ids = self.lists_of(np.unique(terms))
        targets = list_ids[list_ids >= 0] * self._stride + item_id
        postings = np.searchsorted(self._addresses, targets)
        return self._weights[postings] @ (self._addresses[postings] == targets)

    def search(
        self, query_ids: np.ndarray, list_ids: np.ndarray, threshold: float
    ) -> list[tuple[int, int, float]]:
        """Return every (query id, item id, score) whose score reaches a positive `threshold`.

        Queries are given as distinct (query id, posting list id) pairs, with one cursor per
        pair. The search is vectorized, so all queries advance in lockstep.
        """
        matches, cursors = [], self._list_starts[list_ids]
        while len(query_ids):
            item_ids = self._addresses[cursors] % self._stride
            order = np.argsort(query_ids * self._stride + item_ids)
            query_ids, list_ids, cursors, item_ids = (
                a[order] for a in (query_ids, list_ids, cursors, item_ids)
            )
            offsets = run_offsets(query_ids)
            starts, segment_ids = offsets[:-1], lengths_to_segment_ids(np.diff(offsets))

            # The pivot is the first item at which the cumulative list maxima reach the threshold.
            maxima = self._list_maxima[list_ids]
            cumulative = np.cumsum(maxima)
            meets_threshold = (
                cumulative - (cumulative - maxima)[starts][segment_ids]
                >= threshold - _ROUNDING_TOLERANCE
            )
            pivots = np.minimum.reduceat(
                np.where(meets_threshold, item_ids, self._end), starts
            )
            is_active = pivots[segment_ids] < self._end
            is_leading = is_active & (item_ids <= pivots[segment_ids])
            leading_segments = segment_ids[is_leading]
            base_addresses = list_ids[is_leading] * self._stride

            # Score the pivot only if its block-max upper bound also reaches the threshold.
            targets = base_addresses + pivots[leading_segments]
            blocks = np.searchsorted(self._block_ends, targets)
            upper_bounds = np.bincount(
                leading_segments, self._block_maxima[blocks], len(starts)
            )
            is_candidate = upper_bounds >= threshold - _ROUNDING_TOLERANCE
            should_score = is_candidate[leading_segments]
            postings = np.searchsorted(self._addresses, targets[should_score])
            weights = self._weights[postings] * (
                self._addresses[postings] == targets[should_score]
            )
            scores = np.bincount(leading_segments[should_score], weights, len(starts))
            hits = np.flatnonzero(scores >= threshold - _ROUNDING_TOLERANCE)
            matches += zip(
                *(
                    values[hits].tolist()
                    for values in (query_ids[starts], pivots, scores)
                )
            )

            # Otherwise skip ahead: no item can match until a block ends or another list contributes.
            item_ids[is_leading] = self._block_ends[blocks] % self._stride + 1
            next_item_ids = np.where(
                is_candidate, pivots + 1, np.minimum.reduceat(item_ids, starts)
            )
            next_item_ids = np.minimum(next_item_ids, self._end)
            cursors[is_leading] = np.searchsorted(
                self._addresses, base_addresses + next_item_ids[leading_segments]
            )
            query_ids, list_ids, cursors = (
                query_ids[is_active],
                list_ids[is_active],
                cursors[is_active],
            )
        return matches
