"""Adaptive prefix filtering within one task, based on Wang, Li and Feng, "Can we beat the prefix filtering?" (2012).

Tokens are sorted in a global order, rarest first. If up to `m` of a set's tokens may be missing from a matching set,
its first `m + k` tokens contain the first `k` that the two share. A longer prefix needs more index entries, but lets
the join require more shared prefix tokens before verifying a pair. Each set has its own `k`, stored as `matches`, and
a pair's prefix overlap must reach the smaller of the two. No choice of `k` causes false negatives.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa

from cohortlens.llm.ragged import Ragged

MAX_MATCHES = 16

LINK_SCHEMA = "left_id long, right_id long, similarity double"


def min_overlap(sizes: np.ndarray, ratio: Fraction) -> np.ndarray:
    """Compute `ceil(sizes * ratio)` using integer arithmetic."""
    return -(-sizes * ratio.numerator // ratio.denominator)


def compute_prefix_lengths(
    sizes: np.ndarray, frequencies: Ragged, threshold: Fraction
) -> dict[str, np.ndarray]:
    """Compute each set's required prefix overlap (`matches`) and its `probed` and `indexed` prefix lengths.

    `frequencies` holds the ascending document frequencies of the tokens that a set shares with any other set, and the
    returned lengths count only these tokens. Unique tokens sort first, so they take up prefix positions without adding
    index entries. The estimated cost of `k` matches is the number of entries read, plus one verification per `k`
    entries. A set is only retrieved by sets at least as large, which require a greater overlap, so its indexed prefix
    is the shorter of the two.
    """
    n_shared = frequencies.lengths
    required_overlap = min_overlap(sizes, threshold)
    k_values = np.arange(1, MAX_MATCHES + 1)
    prefix_lengths = (n_shared - required_overlap)[:, None] + k_values
    cumulative_entries = np.concatenate([[0], np.cumsum(frequencies.values - 1.0)])
    starts = frequencies.offsets[:-1, None]
    n_entries = (
        cumulative_entries[starts + prefix_lengths.clip(0, n_shared[:, None])]
        - cumulative_entries[starts]
    )
    costs = np.where(
        k_values <= required_overlap[:, None],
        n_entries + n_entries / k_values * n_shared[:, None],
        np.inf,
    )
    best_k = k_values[costs.argmin(axis=1)]
    index_slack = n_shared - min_overlap(sizes, 2 * threshold / (1 + threshold))
    return {
        "matches": best_k,
        "probed": (n_shared - required_overlap + best_k).clip(0, n_shared),
        "indexed": np.where(
            index_slack >= 0, np.minimum(index_slack + best_k, n_shared), 0
        ),
    }


class PrefixIndex:
    """An inverted index over the prefixes of `indexed_sets`, queried with `probe_sets`.

    Both tables have `doc_id`, `label`, `n_shingles`, `tokens` and the columns from `compute_prefix_lengths`.
    """

    def __init__(
        self, indexed_sets: pa.Table, probe_sets: pa.Table, threshold: Fraction
    ):
        all_sets = pa.concat_tables(
            [indexed_sets, probe_sets], promote_options="default"
        )
        self._threshold = threshold
        self._visitors = range(len(indexed_sets), len(all_sets))
        (
            self._ids,
            self._labels,
            self._sizes,
            self._matches,
            self._probed,
            indexed_lengths,
        ) = (
            all_sets[name].to_numpy().copy()
            for name in (
                "doc_id",
                "label",
                "n_shingles",
                "matches",
                "probed",
                "indexed",
            )
        )
        tokens = Ragged.from_arrow(all_sets["tokens"])
        vocabulary, token_ids = np.unique(tokens.values, return_inverse=True)
        self._tokens = tokens.holding(token_ids)
        self._shared = tokens.lengths
        self._marks = np.zeros(len(vocabulary), bool)
        indexed_lengths[len(indexed_sets) :] = 0
        prefixes = self._tokens.heads(indexed_lengths)
        order = np.argsort(prefixes.values)
        self._postings = Ragged.from_rows(
            prefixes.rows[order], prefixes.values[order], len(vocabulary)
        )

    def all_links(self) -> pa.Table:
        """Return all links between a probe set and a smaller indexed set, breaking size ties by id."""
        return self._as_table(
            link
            for probe in self._visitors
            for link in self._verify(probe, self.candidates(probe))
        )

    def joining_links(self) -> pa.Table:
        """Return a spanning forest of `all_links`, treating sets with the same label as already connected."""
        return self._as_table(
            link for probe in self._visitors for link in self._join(probe)
        )

    def candidates(self, probe: int) -> np.ndarray:
        """Return the indexed sets that share enough prefix tokens with the probe set, by descending overlap."""
        prefix = self._tokens[probe][: self._probed[probe]]
        hits, prefix_overlaps = np.unique(
            self._postings.take(prefix).values, return_counts=True
        )
        probe_size = self._sizes[probe]
        hit_sizes = self._sizes[hits]
        is_candidate = (
            (prefix_overlaps >= np.minimum(self._matches[probe], self._matches[hits]))
            & (
                (hit_sizes < probe_size)
                | (hit_sizes == probe_size) & (self._ids[hits] < self._ids[probe])
            )
            & (
                np.minimum(self._shared[probe], self._shared[hits])
                >= self._needed(probe_size + hit_sizes)
            )
        )
        return hits[is_candidate][np.argsort(-prefix_overlaps[is_candidate])]

    def _needed(self, size_sums: np.ndarray) -> np.ndarray:
        return min_overlap(size_sums, self._threshold / (1 + self._threshold))

    def _verify(
        self, probe: int, candidates: np.ndarray
    ) -> list[tuple[int, int, float]]:
        self._marks[self._tokens[probe]] = True
        candidate_tokens = self._tokens.take(candidates)
        overlaps = candidate_tokens.holding(self._marks[candidate_tokens.values]).sums()
        self._marks[self._tokens[probe]] = False
        size_sums = self._sizes[probe] + self._sizes[candidates]
        is_match = overlaps >= self._needed(size_sums)
        return [
            (probe, *link)
            for link in zip(
                candidates[is_match], (overlaps / (size_sums - overlaps))[is_match]
            )
        ]

    def _join(self, probe: int) -> Iterator[tuple[int, int, float]]:
        """Verify candidates in growing batches, skipping those already in the probe set's connected component."""
        labels = self._labels
        pending = self.candidates(probe)
        batch_size = 2
        while len(pending := pending[labels[pending] != labels[probe]]):
            for link in self._verify(probe, pending[:batch_size]):
                if labels[link[1]] != labels[probe]:
                    labels[labels == labels[link[1]]] = labels[probe]
                    yield link
            pending = pending[batch_size:]
            batch_size = 4 * batch_size

    def _as_table(self, links: Iterator[tuple[int, int, float]]) -> pa.Table:
        records = np.fromiter(
            links,
            [("probe", np.int64), ("other", np.int64), ("similarity", np.float64)],
        )
        ids = np.sort(
            [self._ids[records["probe"]], self._ids[records["other"]]], axis=0
        )
        return pa.table(
            {
                "left_id": ids[0],
                "right_id": ids[1],
                "similarity": records["similarity"].copy(),
            }
        )
