"""Ragged arrays: variable-length rows stored in one NumPy array for vectorised batch processing."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first position and wherever any column differs from its previous value."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def find_sorted_indices(sorted_keys: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each target in `sorted_keys`, or -1 if it is missing."""
    if not len(sorted_keys):
        return np.full(len(targets), -1)
    indices = np.minimum(np.searchsorted(sorted_keys, targets), len(sorted_keys) - 1)
    return np.where(sorted_keys[indices] == targets, indices, -1)


@dataclass(frozen=True)
class Ragged:
    """A ragged array in which row `i` is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> "Ragged":
        """Split the values into rows of the given lengths."""
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def from_rows(
        cls, values: np.ndarray, row_indices: np.ndarray, n_rows: int
    ) -> "Ragged":
        """Group values into `n_rows` rows by `row_indices`, which must be in ascending order."""
        return cls.from_lengths(values, np.bincount(row_indices, minlength=n_rows))

    @classmethod
    def from_arrow(cls, list_array: pa.Array | pa.ChunkedArray) -> "Ragged":
        """Build a ragged array from an Arrow list column. Null lists become empty rows."""
        lengths = pc.list_value_length(list_array).fill_null(0).to_numpy()
        return cls.from_lengths(pc.list_flatten(list_array).to_numpy(), lengths)

    def to_arrow(self) -> pa.ListArray:
        """Convert the rows to an Arrow list column."""
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def holding(self, values: np.ndarray) -> "Ragged":
        """Return a ragged array with the same row lengths and the given values."""
        return Ragged(values, self.offsets)

    def take(self, row_indices: np.ndarray) -> "Ragged":
        """Select rows by index, in the given order."""
        lengths = self.offsets[row_indices + 1] - self.offsets[row_indices]
        return Ragged.from_lengths(
            self.values[concat_ranges(self.offsets[row_indices], lengths)], lengths
        )

    def heads(self, lengths: np.ndarray) -> "Ragged":
        """Return the first `lengths[i]` values of each row `i`."""
        return Ragged.from_lengths(
            self.values[concat_ranges(self.offsets[:-1], lengths)], lengths
        )

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter the values by a boolean mask, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def sums(self) -> np.ndarray:
        """Return the sum of each row as floats."""
        totals = np.zeros((len(self), *self.values.shape[1:]))
        non_empty = self.lengths > 0
        totals[non_empty] = np.add.reduceat(
            self.values, self.offsets[:-1][non_empty], dtype=np.float64
        )
        return totals

    def distinct(self, upper_bound: int) -> "Ragged":
        """Deduplicate each row and sort it in ascending order. All values must be integers in `[0, upper_bound)`."""
        keys = np.sort(self.rows * upper_bound + self.values)
        row_indices, values = np.divmod(keys[run_start_mask(keys)], max(upper_bound, 1))
        return Ragged.from_rows(values, row_indices, len(self))
