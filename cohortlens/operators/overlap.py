"""Pairwise set intersection counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cohortlens.operators.frames import summarise

_WORD_BITS = 64


def count_shared_items(
    memberships: DataFrame,
    group_cols: Sequence[str],
    item_cols: Sequence[str],
    set_count: int,
) -> DataFrame:
    """Return (`first_set`, `second_set`, `shared`) per group for each pair of intersecting sets, with first <= second.

    `memberships` assigns items to sets by `set_number`, from 0 to `set_count` - 1; duplicates are ignored.
    A set paired with itself gives its own size.

    To avoid generating pairs per item, each item's memberships are encoded as a bitmap. Identical bitmaps are
    counted together, and each set then sums the bits of the bitmaps that include it, weighted by those counts.
    """
    bits = range(min(max(set_count, 1), _WORD_BITS))
    word_exprs = ", ".join(
        f"bit_or(if(set_number div {_WORD_BITS} = {word_index}, shiftleft(1L, set_number % {_WORD_BITS}), 0L))"
        for word_index in range(max(set_count - 1, 0) // _WORD_BITS + 1)
    )
    item_bitmaps = summarise(
        memberships, [*group_cols, *item_cols], pattern=f"array({word_exprs})"
    )
    bitmap_counts = summarise(item_bitmaps, [*group_cols, "pattern"], items="count(*)")
    set_bitmaps = bitmap_counts.selectExpr(
        "*", f"explode(sequence(0, {max(set_count - 1, 0)})) AS first_set"
    ).where(
        f"getbit(pattern[first_set div {_WORD_BITS}], first_set % {_WORD_BITS}) = 1"
    )
    overlap_counts = summarise(
        set_bitmaps.selectExpr(
            *group_cols,
            "first_set",
            "items",
            "posexplode(pattern) AS (word_number, word)",
        ).where("word != 0"),
        [*group_cols, "first_set", "word_number"],
        sums=f"array({', '.join(f'sum(items * getbit(word, {bit}))' for bit in bits)})",
    )
    return (
        overlap_counts.selectExpr("*", "posexplode(sums) AS (bit, shared)")
        .selectExpr(
            *group_cols,
            "first_set",
            f"word_number * {_WORD_BITS} + bit AS second_set",
            "shared",
        )
        .where("shared > 0 AND first_set <= second_set")
    )
