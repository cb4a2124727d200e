"""Bit-packed counters and bitset helpers."""

from collections.abc import Mapping
from typing import NamedTuple

_USABLE_BITS = 62


class PackedCounters(NamedTuple):
    """Expressions for each packed column's per-row increment, and for unpacking each count from the column sums."""

    amounts: dict[str, str]
    counts: dict[str, str]


def pack_counters(conditions: Mapping[str, str], max_count: int) -> PackedCounters:
    """Pack one counter per named condition into bit fields of 64-bit columns.

    The cost of an aggregate or window grows with its column count, and most bits of a count are zero. No count
    may exceed `max_count`; the larger it is, the fewer counters fit in a column, down to one. Sums may
    subtract rows as well as add them, as long as every unpacked value is a valid count.
    """
    bit_width = max(max_count.bit_length(), 1)
    increments: dict[str, list[str]] = {}
    counts = {}
    for index, (name, condition) in enumerate(conditions.items()):
        column, slot = divmod(index, _USABLE_BITS // bit_width)
        increments.setdefault(f"counters_{column}", []).append(
            f"if({condition}, {1 << slot * bit_width}L, 0L)"
        )
        counts[name] = (
            f"shiftright(counters_{column}, {slot * bit_width}) & {(1 << bit_width) - 1}L"
        )
    return PackedCounters(
        {column: " | ".join(terms) for column, terms in increments.items()}, counts
    )


def bitset_word_index(bit_index: str) -> str:
    """Return the index of the 64-bit bitset word that contains the given bit."""
    return f"shiftright({bit_index}, 6)"


def bitset_mask(bit_index: str) -> str:
    """Return the mask for the given bit within the word at its `bitset_word_index`."""
    return f"shiftleft(1L, ({bit_index}) & 63)"
