"""An inverted index that uses block-max WAND, vectorized across queries, to find entries reaching a score threshold."""

from dataclasses import dataclass

import numpy as np

from gatewind.llm.arrays import expand_run_lengths, find_in_sorted, is_run_start

POSTINGS_PER_BLOCK = 16

# Upper bounds and scores are summed in different orders, so rounding must not push a bound below its score.
_SCORE_TOLERANCE = 1e-6


@dataclass(frozen=True)
class BlockMaxIndex:
    """Posting lists with the maximum weight of each list and each block.

    The lists of the sorted ``terms`` are concatenated. A posting's key is ``list_id * stride + entry_id``, so one binary
    search can advance cursors across lists. Each list ends with a zero-weight sentinel posting for entry ``stride - 1``.
    """

    terms: np.ndarray
    stride: int
    keys: np.ndarray
    weights: np.ndarray
    list_maxima: np.ndarray
    block_last_keys: np.ndarray
    block_maxima: np.ndarray

    @classmethod
    def build(
        cls,
        terms: np.ndarray,
        entry_ids: np.ndarray,
        weights: np.ndarray,
        block_size: int = POSTINGS_PER_BLOCK,
    ) -> "BlockMaxIndex":
        """Build an index from distinct (term, entry id, weight) postings. Weights must be non-negative."""
        terms, list_ids = np.unique(terms, return_inverse=True)
        stride = int(entry_ids.max(initial=0)) + 2
        keys = np.append(
            list_ids * stride + entry_ids, np.arange(1, len(terms) + 1) * stride - 1
        )
        order = np.argsort(keys)
        keys = keys[order]
        weights = np.append(weights, np.zeros(len(terms)))[order]
        _, positions = expand_run_lengths(np.bincount(list_ids) + 1)
        is_block_start = positions % block_size == 0
        list_maxima = np.maximum.reduceat(weights, np.flatnonzero(positions == 0))
        block_maxima = np.maximum.reduceat(weights, np.flatnonzero(is_block_start))
        return cls(
            terms,
            stride,
            keys,
            weights,
            list_maxima,
            keys[np.roll(is_block_start, -1)],
            block_maxima,
        )

    def search(
        self, query_ids: np.ndarray, terms: np.ndarray, threshold: float
    ) -> list[tuple[int, int, float]]:
        """Return every (query id, entry id, score) whose score reaches ``threshold``, which must be positive.

        A score sums the weights of the query's distinct terms, each of which has a cursor in its posting list. With
        cursors sorted by entry id, the *pivot* is the first entry at which the cumulative list maxima reach the
        threshold; no earlier entry can qualify. The pivot is scored only if the maxima of the blocks that could contain
        it also reach the threshold. Otherwise the cursors skip to the end of the nearest block.
        """
        is_indexed, list_ids = find_in_sorted(self.terms, terms)
        cursors = np.sort(query_ids[is_indexed] * len(self.terms) + list_ids)
        query_ids, list_ids = np.divmod(
            cursors[is_run_start(cursors)], max(len(self.terms), 1)
        )
        entry_ids = self.keys[self._seek(list_ids, 0)] % self.stride
        sentinel = self.stride - 1
        hits = []
        while len(query_ids):
            order = np.argsort(query_ids * self.stride + entry_ids, kind="stable")
            query_ids = query_ids[order]
            list_ids = list_ids[order]
            entry_ids = entry_ids[order]
            group_starts, groups = _find_runs(query_ids)
            upper_bounds = np.cumsum(maxima := self.list_maxima[list_ids])
            upper_bounds -= (upper_bounds - maxima)[group_starts][groups]
            pivots = np.minimum.reduceat(
                np.where(
                    upper_bounds >= threshold - _SCORE_TOLERANCE, entry_ids, sentinel
                ),
                group_starts,
            )

            is_active = (pivots[groups] < sentinel) & (entry_ids < sentinel)
            query_ids = query_ids[is_active]
            list_ids = list_ids[is_active]
            entry_ids = entry_ids[is_active]
            pivots = pivots[pivots < sentinel]
            group_starts, groups = _find_runs(query_ids)
            is_up_to_pivot = entry_ids <= pivots[groups]
            skip_targets = np.minimum.reduceat(
                np.where(is_up_to_pivot, sentinel, entry_ids), group_starts
            )
            pivot_lists = list_ids[is_up_to_pivot]
            groups = groups[is_up_to_pivot]
            blocks = np.searchsorted(
                self.block_last_keys, pivot_lists * self.stride + pivots[groups]
            )
            np.minimum.at(
                skip_targets, groups, self.block_last_keys[blocks] % self.stride + 1
            )
            is_candidate = (
                np.bincount(groups, self.block_maxima[blocks], len(pivots))
                >= threshold - _SCORE_TOLERANCE
            )

            is_scored = is_candidate[groups]
            scores = np.bincount(
                groups[is_scored],
                self._weights(pivot_lists[is_scored], pivots[groups[is_scored]]),
                len(pivots),
            )
            matches = np.flatnonzero(scores >= threshold)
            hits += zip(
                query_ids[group_starts[matches]].tolist(),
                pivots[matches].tolist(),
                scores[matches].tolist(),
            )
            targets = np.where(is_candidate, pivots + 1, skip_targets)
            entry_ids[is_up_to_pivot] = (
                self.keys[self._seek(pivot_lists, targets[groups])] % self.stride
            )
        return hits

    def _seek(self, list_ids: np.ndarray, entry_ids: np.ndarray | int) -> np.ndarray:
        """Return the index of the first posting at or after the given entry id in each list."""
        return np.searchsorted(self.keys, list_ids * self.stride + entry_ids)

    def _weights(self, list_ids: np.ndarray, entry_ids: np.ndarray) -> np.ndarray:
        postings = self._seek(list_ids, entry_ids)
        return np.where(
            self.keys[postings] % self.stride == entry_ids, self.weights[postings], 0
        )


def _find_runs(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index of each run of equal values, and the run index of each value."""
    is_first = is_run_start(sorted_values)
    return np.flatnonzero(is_first), np.cumsum(is_first) - 1
