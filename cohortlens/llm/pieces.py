"""Split texts at boundaries that no token can span, so that the pieces can be encoded independently."""

from collections.abc import Iterator
from dataclasses import dataclass, field
from string import ascii_letters, digits

import numpy as np
import pyarrow as pa

from cohortlens.llm.ragged import Ragged, concat_ranges, run_start_mask

STRETCH_BYTES = 1 << 22
LONG_RUN_BYTES = 1 << 12

# Non-ASCII whitespace: current and former Unicode whitespace characters, plus the SentencePiece space marker.
_UNICODE_SPACES = (
    0x85,
    0xA0,
    0x1680,
    0x180E,
    *range(0x2000, 0x200C),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x2581,
    0x3000,
)
_CONTINUATION_BYTES = slice(0x80, 0xC0)
_NOT_BLANK, _LETTER_OR_DIGIT = 1, 2


def to_byte_arrays(strings: pa.Array) -> Ragged:
    """Convert strings to a ragged array of bytes. Nulls become empty rows."""
    binary = strings.cast(pa.large_binary()).fill_null(b"")
    if not len(binary):
        return Ragged(np.zeros(0, np.uint8), np.zeros(1, np.int64))
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
    return Ragged(
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(rows: Ragged) -> pa.LargeBinaryArray:
    """Convert each row to a single binary value that Arrow can hash and compare."""
    buffers = [
        None,
        pa.py_buffer(rows.offsets * rows.values.itemsize),
        pa.py_buffer(rows.values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(rows), buffers)


def find_unmergeable_byte_pairs(vocabulary: pa.Array) -> np.ndarray | None:
    """Return a 256x256 mask of byte pairs that occur in no token and whose second byte starts a character.

    No merge can cross such a pair. Returns None if the vocabulary is missing any single-byte token, because the
    tokenizer may then drop or fuse input that it cannot encode.
    """
    token_bytes = to_byte_arrays(vocabulary)
    unmergeable = np.ones((256, 256), bool)
    if (
        len(
            np.unique(
                token_bytes.values[token_bytes.offsets[:-1][token_bytes.lengths == 1]]
            )
        )
        < 256
    ):
        return None
    pair_ends = np.flatnonzero(~run_start_mask(token_bytes.rows))
    unmergeable[token_bytes.values[pair_ends - 1], token_bytes.values[pair_ends]] = (
        unmergeable[:, _CONTINUATION_BYTES]
    ) = False
    return unmergeable


@dataclass(frozen=True)
class TokenBoundaries:
    """Rules for where a tokenizer is guaranteed to end a token. The default defines no boundaries.

    A boundary occurs before any of the ASCII `blanks` that follows a non-whitespace character, and before any of the
    `stops` that follows an ASCII letter or digit. Neither splits a word. `seams` marks unmergeable byte pairs, which
    are also boundaries after a non-whitespace character. They are used for long runs without word delimiters, such as
    Chinese prose or encoded data.
    """

    blanks: str = ""
    stops: str = ""
    seams: np.ndarray | None = field(default=None, compare=False)

    def marks(self, data: np.ndarray, start: int, stop: int) -> np.ndarray:
        """Return a mask of the UTF-8 bytes in `data[start:stop]` that are `blanks` or `stops` and can start a piece."""
        required_flags = np.zeros(256, np.uint8)
        (
            required_flags[list(self.blanks.encode())],
            required_flags[list(self.stops.encode())],
        ) = (_NOT_BLANK, _LETTER_OR_DIGIT)
        flags = required_flags[data[start:stop]]
        positions = np.flatnonzero(flags) + start
        flags[positions - start] &= _preceding_char_flags(data, positions)
        return flags > 0

    def seams_within(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, window_bytes: int
    ) -> np.ndarray:
        """Return the first unmergeable-pair boundary in each window of `window_bytes` within the given ranges."""
        positions = concat_ranges(starts, ends - starts)
        positions = positions[
            self.seams[data[positions - 1], data[positions]]
            & (_preceding_char_flags(data, positions) > 0)
        ]
        return positions[run_start_mask(positions // window_bytes)]


def _preceding_char_flags(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the class flags of the character before each position. Its last two bytes are enough to classify it."""
    flag_table = np.full((256, 256), _NOT_BLANK, np.uint8)
    flag_table[:, : ord(" ") + 1] = 0
    flag_table[:, list(f"{ascii_letters}{digits}".encode())] |= _LETTER_OR_DIGIT
    for code_point in _UNICODE_SPACES:
        flag_table[*chr(code_point).encode()[-2:]] = 0
    return flag_table[data[np.maximum(positions - 2, 0)], data[positions - 1]]


def split(
    texts: Ragged, boundaries: TokenBoundaries, chunk_bytes: int = STRETCH_BYTES
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Split texts in chunks of about `chunk_bytes`, yielding each chunk's pieces in order and the piece count per text.

    A chunk can hold many short texts, and a long text can span several chunks. A long run without delimiters is split
    at unmergeable byte pairs. It stays in one piece only if it has none, such as a single repeated letter.
    """
    consumed_bytes = 0
    total_bytes = len(texts.values)
    max_run_bytes = min(chunk_bytes, LONG_RUN_BYTES)
    for start in range(1, total_bytes + 1, chunk_bytes):
        stop = min(start + chunk_bytes, total_bytes + 1)
        is_boundary = np.resize(
            boundaries.marks(texts.values, start, stop), stop - start
        )
        is_boundary[
            texts.offsets[(texts.offsets >= start) & (texts.offsets < stop)] - start
        ] = True
        piece_ends = np.flatnonzero(is_boundary) + start
        run_offsets = np.concatenate(
            [[consumed_bytes], piece_ends, [min(stop, total_bytes)]]
        )
        if boundaries.seams is not None and len(
            long_runs := np.flatnonzero(np.diff(run_offsets) > max_run_bytes)
        ):
            run_bounds = (
                np.maximum(run_offsets[long_runs] + 1, start),
                run_offsets[long_runs + 1],
            )
            is_boundary[
                boundaries.seams_within(texts.values, *run_bounds, max_run_bytes)
                - start
            ] = True
            piece_ends = np.flatnonzero(is_boundary) + start
        if len(piece_ends):
            pieces = to_binary_array(
                Ragged(texts.values, np.append(consumed_bytes, piece_ends))
            ).view(pa.large_string())
            yield pieces, np.diff(
                np.searchsorted(piece_ends, texts.offsets, side="right")
            )
            consumed_bytes = piece_ends[-1]
