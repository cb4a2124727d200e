"""Per-task memoization of batch function results."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MAX_CACHE_ENTRIES = 1 << 19

# Longer keys are unlikely to recur, so their results are not cached across calls.
_MAX_KEY_LENGTH = 128


class BatchMemoizer:
    """Wraps a function over string arrays, computing each distinct key once and caching the most frequently used."""

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], entries: int = MAX_CACHE_ENTRIES
    ):
        self._compute, self._entries = compute, entries
        self._keys: list[pa.Array] = []
        self._results: list[pa.Array] = []
        self._uses = np.zeros(0, np.int64)

    def __call__(self, keys: pa.Array) -> pa.Array:
        num_cached = len(self._uses)
        encoded = pa.concat_arrays([*self._keys, keys]).dictionary_encode()
        results = pa.concat_arrays(
            [*self._results, self._compute(encoded.dictionary[num_cached:])]
        )
        indices = encoded.indices[num_cached:].to_numpy()
        counts = np.bincount(indices, minlength=len(results))
        counts[:num_cached] += self._uses
        retained = np.flatnonzero(
            pc.binary_length(encoded.dictionary).to_numpy() <= _MAX_KEY_LENGTH
        )
        if len(retained) > self._entries:
            retained = np.sort(
                retained[
                    np.argpartition(-counts[retained], self._entries)[: self._entries]
                ]
            )
        self._keys, self._results, self._uses = (
            [encoded.dictionary.take(retained)],
            [results.take(retained)],
            counts[retained],
        )
        return results.take(indices)
