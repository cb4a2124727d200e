"""Semi joins and anti joins between a set of keys and a much larger table."""

from bisect import bisect_right
from collections.abc import Callable, Sequence
from datetime import date
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from cohortlens.functions.expressions import literal, is_in
from cohortlens.operators.frames import summarise
from cohortlens.operators.placement import (
    as_lookup,
    get_broadcast_threshold,
    materialise,
    row_bytes,
)

# Maximum number of keys to push down as a scan filter. With more keys, little data would be skipped.
MAX_PUSHED_KEYS = 1000


def only(keys: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that semi-joins a DataFrame to `keys` on all of the key columns.

    Small key sets are also pushed down, so scans of sorted Parquet files can skip data by statistics and Bloom filters.
    """
    keys = as_lookup(keys.dropna().distinct())
    key_sample = keys.take(MAX_PUSHED_KEYS + 1)
    predicates = (
        is_in(name, sorted({key[name] for key in key_sample})) for name in keys.columns
    )
    pushdown_filter = (
        " AND ".join(predicates) if len(key_sample) <= MAX_PUSHED_KEYS else "true"
    )
    return (
        lambda df: df.where(pushdown_filter)
        .join(keys, keys.columns, "left_semi")
        .select(*df.columns)
    )


def filter_new_rows(
    batch: DataFrame,
    existing: DataFrame | Callable[[list[date]], DataFrame],
    key_cols: Sequence[str],
    day_col: str,
) -> DataFrame:
    """Return the batch rows whose key is not in `existing`. `key_cols` must include the date column `day_col`.

    A plain anti join would shuffle the whole table for every batch. Most of a batch falls on a few recent days, with
    a sparse tail of late-arriving rows, so the keys of the sparsest days are broadcast, up to the broadcast threshold,
    and matched against the history with only a scan. Only the existing rows for the remaining days are shuffled.

    `existing` may be a function that reads only the part of a table that can contain the given dates.
    """
    batch = materialise(batch)
    keys = batch.select(*key_cols)
    # Safe to collect: there is only one row per day.
    sizes = sorted(
        summarise(keys, [day_col], bytes=f"sum({row_bytes(keys)})").collect(),
        key=lambda row: row.bytes,
    )
    cutoff = bisect_right(
        list(accumulate(row.bytes for row in sizes)),
        get_broadcast_threshold(batch.sparkSession),
    )
    sparse_days = [row[day_col] for row in sizes[:cutoff]]
    is_dense = is_in(day_col, [row[day_col] for row in sizes[cutoff:]])
    if not isinstance(existing, DataFrame):
        existing = existing([row[day_col] for row in sizes])
    known_keys = existing.select(*key_cols).where(is_dense)
    if sparse_days:
        history = existing.select(*key_cols).where(
            f"{day_col} >= {literal(min(sparse_days))} AND {day_col} <= {literal(max(sparse_days))}"
        )
        known_keys = known_keys.union(
            history.join(
                broadcast(keys.where(f"NOT {is_dense}")), list(key_cols), "left_semi"
            )
        )
    return batch.join(known_keys, list(key_cols), "left_anti")
