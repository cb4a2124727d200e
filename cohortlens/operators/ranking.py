"""Distributed ranking within groups that may be too large for one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cohortlens.functions.expressions import literal
from cohortlens.operators.frames import extend, over, so_far, summarise
from cohortlens.operators.placement import as_lookup, materialise
from cohortlens.session import get_partition_count


def number_rows(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add `position`, the 1-based row number within each group (ascending, nulls first), and `group_size`.

    A `row_number` window would sort a whole group in one task. Instead, range partitioning distributes a large
    group across tasks; rows are numbered per partition and offset by the group's counts in earlier partitions.
    Group columns must not be null.
    """
    sort_key = [*group_cols, *order_by]
    sorted_df = df.repartitionByRange(
        get_partition_count(df.sparkSession), *sort_key
    ).sortWithinPartitions(*sort_key)
    # Checkpoint so that both reads below see the same sampled range boundaries, even if executors are lost.
    indexed_df = materialise(
        extend(
            sorted_df,
            slice="spark_partition_id()",
            serial="monotonically_increasing_id()",
        )
    )
    offsets = summarise(
        indexed_df, [*group_cols, "slice"], first_serial="min(serial)", size="count(*)"
    ).selectExpr(
        *group_cols,
        "slice",
        f"sum(size) {so_far(group_cols, 'slice')} - size - first_serial + 1 AS shift",
        f"sum(size) {over(group_cols)} AS group_size",
    )
    return indexed_df.join(as_lookup(offsets), [*group_cols, "slice"]).selectExpr(
        *df.columns, "serial + shift AS position", "group_size"
    )


def quantile(value: str, probability: float) -> str:
    """Build an aggregate for the exact, interpolated quantile of a group that `number_rows` has ranked by `value`.

    The result is a weighted mean of the one or two values less than one position from the quantile's fractional rank.
    """
    return f"sum({value} * greatest(0, 1 - abs(position - 1 - {literal(probability)} * (group_size - 1))))"
