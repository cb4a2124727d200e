"""Partitioning helpers that bound the amount of data each task processes."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast
from pyspark.sql.types import StructType

from cohortlens.operators.frames import extend, summarise
from cohortlens.operators.placement import (
    as_lookup,
    materialise,
    repartition_for_fanout,
)

# Join key that avoids shuffling the text itself. Null text is treated as empty.
TEXT_DIGEST = "unhex(left(sha2(coalesce(text, ''), 256), 32))"


def with_position(
    df: DataFrame, order_by: Sequence[str], counted: str = "true"
) -> DataFrame:
    """Add `position`: the number of preceding rows, sorted by `order_by`, that satisfy the `counted` predicate.

    Rows are range-partitioned and numbered within their partition. Only one count per partition is collected.
    """

    def number_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        running_count = 0
        for batch in batches:
            counts = batch["counted"].to_numpy()
            yield batch.append_column(
                "position", pa.array(running_count + np.cumsum(counts) - counts)
            )
            running_count += counts.sum()

    partitioned = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    partitioned = extend(
        partitioned, part="spark_partition_id()", counted=f"bigint({counted})"
    )
    numbered = materialise(
        partitioned.mapInArrow(
            number_rows, StructType(list(partitioned.schema)).add("position", "long")
        )
    )
    sizes = summarise(numbered, ["part"], size="sum(counted)").toArrow().sort_by("part")
    counts = sizes["size"].to_numpy()
    offsets = df.sparkSession.createDataFrame(
        pa.table({"part": sizes["part"], "earlier": counts.cumsum() - counts})
    )
    with_offsets = numbered.join(broadcast(offsets), "part")
    return with_offsets.selectExpr(*df.columns, "position + earlier AS position")


def cogroup_blocks(
    build_df: DataFrame,
    probe_df: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    *,
    visitor_id: str,
    weight: str,
    capacity: int,
) -> DataFrame:
    """Cogroup `build_df` and `probe_df` by `block` and apply `func` to each block that has probe rows.

    The caller must bound the build rows per block. If the total `weight` of a block's probe rows exceeds `capacity`,
    they are salted by `visitor_id`, and each salt bucket is processed separately with a copy of the build rows.
    """
    salt_counts = as_lookup(
        summarise(probe_df, ["block"], parties=f"ceil(sum({weight}) / {capacity})")
    )
    replicated_build = extend(
        build_df.join(salt_counts, "block"), party="explode(sequence(0, parties - 1))"
    )
    salted_probe = extend(
        probe_df.join(salt_counts, "block"),
        party=f"pmod(xxhash64({visitor_id}), parties)",
    )

    def group_by_salted_key(df: DataFrame, columns: Sequence[str]):
        # Re-alias the columns to avoid ambiguous references when both sides derive from the same DataFrame.
        aliased = df.selectExpr(*(f"{name} AS {name}" for name in (*columns, "party")))
        return repartition_for_fanout(aliased, "block", "party").groupBy(
            "block", "party"
        )

    return (
        group_by_salted_key(replicated_build, build_df.columns)
        .cogroup(group_by_salted_key(salted_probe, probe_df.columns))
        .applyInArrow(func, schema)
    )
