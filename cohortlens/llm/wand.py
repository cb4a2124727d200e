"""Block-max WAND, based on Ding and Suel, "Faster top-k document retrieval using block-max indexes" (2011).

The threshold is fixed, so a search returns every entry that meets it. All queries in a batch advance their cursors in
lockstep, so each step of the algorithm is a few vectorised array operations.
"""

import numpy as np

from cohortlens.llm.ragged import Ragged, find_sorted_indices, run_start_mask

BLOCK_POSTINGS = 32

# Weights are normalised by their entry's threshold. The tolerance allows for rounding error.
_THRESHOLD_FACTOR = 1 - 1e-6


class BlockMaxIndex:
    """An inverted index built from each entry's distinct terms, term weights and score threshold."""

    def __init__(
        self,
        terms: Ragged,
        weights: np.ndarray,
        thresholds: np.ndarray,
        block: int = BLOCK_POSTINGS,
    ):
        order = np.argsort(terms.values, kind="stable")
        self.vocabulary, list_ids = np.unique(terms.values[order], return_inverse=True)
        self._count = len(terms)
        self._thresholds = thresholds
        self._entries = terms.rows[order]
        self._keys = list_ids * self._count + self._entries
        self._impacts = weights[order] / thresholds[self._entries]
        self._list_starts = np.flatnonzero(run_start_mask(list_ids))
        self._list_ends = np.append(self._list_starts[1:], len(list_ids))
        self._list_max = np.maximum.reduceat(self._impacts, self._list_starts)
        is_block_start = (
            np.arange(len(list_ids)) - self._list_starts[list_ids]
        ) % block == 0
        self._block_of = np.cumsum(is_block_start) - 1
        self._block_max = np.maximum.reduceat(
            self._impacts, np.flatnonzero(is_block_start)
        )
        self._block_last = np.maximum.reduceat(
            self._entries, np.flatnonzero(is_block_start)
        )

    def lists_of(self, terms: np.ndarray) -> np.ndarray:
        """Return each term's posting list id, or -1 if the term is not indexed."""
        return find_sorted_indices(self.vocabulary, terms)

    def search(self, queries: Ragged) -> list[tuple[int, int, float]]:
        """Return every (query, entry, score) that meets the entry's threshold.

        Each query is a row of distinct posting list ids.
        """
        hits = []
        qids, list_ids = queries.rows, queries.values
        cursors = self._list_starts[list_ids]
        while len(cursors):
            pivots = self._pivots(qids, list_ids, cursors, len(queries))
            active = pivots[qids] < self._count
            qids = qids[active]
            list_ids = list_ids[active]
            cursors = cursors[active]
            leading = self._entries[cursors] <= pivots[qids]
            cursors, active = self._advance(list_ids, cursors, pivots[qids])
            qids = qids[active]
            list_ids = list_ids[active]
            cursors = cursors[active]
            leading = leading[active]

            entries = self._entries[cursors]
            blocks = self._block_of[cursors]
            can_match = (
                np.bincount(
                    qids[leading], self._block_max[blocks[leading]], len(queries)
                )
                >= _THRESHOLD_FACTOR
            )
            to_score = can_match[qids] & (entries == pivots[qids])
            scores = np.bincount(
                qids[to_score], self._impacts[cursors[to_score]], len(queries)
            )
            matched = np.flatnonzero(scores >= _THRESHOLD_FACTOR)
            hits += zip(
                matched.tolist(),
                pivots[matched].tolist(),
                scores[matched] * self._thresholds[pivots[matched]],
            )

            # If the block-max bound is below the threshold, nothing can match until a block ends or another list's
            # cursor is reached, so skip ahead.
            targets = np.full(len(queries), self._count)
            np.minimum.at(
                targets, qids, np.where(leading, self._block_last[blocks] + 1, entries)
            )
            cursors, active = self._advance(
                list_ids, cursors, np.where(can_match, pivots + 1, targets)[qids]
            )
            qids = qids[active]
            list_ids = list_ids[active]
            cursors = cursors[active]
        return hits

    def _pivots(
        self,
        qids: np.ndarray,
        list_ids: np.ndarray,
        cursors: np.ndarray,
        n_queries: int,
    ) -> np.ndarray:
        """Find each query's pivot: the first entry at which the lists' cumulative upper bound meets the threshold."""
        bounds = np.minimum(self._list_max[list_ids], 1)
        totals = np.bincount(qids, bounds, n_queries)
        order = np.argsort(qids * self._count + self._entries[cursors], kind="stable")
        meets_threshold = (
            np.cumsum(bounds[order]) - (np.cumsum(totals) - totals)[qids]
            >= _THRESHOLD_FACTOR
        )
        pivots = np.full(n_queries, self._count)
        np.minimum.at(
            pivots,
            qids[meets_threshold],
            self._entries[cursors[order[meets_threshold]]],
        )
        return pivots

    def _advance(
        self, list_ids: np.ndarray, cursors: np.ndarray, targets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each cursor to the first entry at or after its target, and flag the lists that are not exhausted."""
        behind = self._entries[cursors] < targets
        cursors[behind] = np.searchsorted(
            self._keys, list_ids[behind] * self._count + targets[behind]
        )
        return cursors, cursors < self._list_ends[list_ids]
