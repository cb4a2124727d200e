"""Checkpointing, size-checked broadcasting and repartitioning of intermediate results."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructType

from cohortlens.operators.frames import extend, scalar
from cohortlens.session import get_shared_folder, get_partition_count, unique_name

BROADCAST_SETTING = "spark.cohortlens.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 128 * 1024 * 1024
STREAM_SALTS = 32


def materialise(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the cluster's shared directory so that it survives executor loss."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(rows.sparkSession))
    return rows.checkpoint()


def as_table(rows: DataFrame) -> DataFrame:
    """Materialise the DataFrame as Parquet and read it back, giving the optimiser accurate size statistics.

    A checkpoint inherits its plan's size estimate, which a loop of self-joins would square on every iteration.
    """
    spark = rows.sparkSession
    path = f"{get_shared_folder(spark)}/{unique_name('cohortlens-step')}"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def row_bytes(rows: DataFrame) -> str:
    """Build an expression that estimates a row's in-memory size in bytes when broadcast."""
    size_exprs = [f"{16 + 8 * len(rows.columns)}L"]
    for field in rows.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            size_exprs.append(f"coalesce(octet_length({field.name}), 0)")
        elif isinstance(field.dataType, ArrayType):
            size_exprs.append(
                f"coalesce(octet_length(string({field.name})) + 16 * size({field.name}), 0)"
            )
        elif isinstance(field.dataType, StructType):
            size_exprs.append(
                f"coalesce(octet_length(string({field.name})) + {8 * len(field.dataType)}, 0)"
            )
    return " + ".join(size_exprs)


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's maximum size for a single broadcast, in bytes."""
    return int(spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def fits_broadcast(rows: DataFrame) -> bool:
    """Scan the DataFrame and return whether its estimated size is within the session's broadcast threshold."""
    return scalar(
        rows, f"coalesce(sum({row_bytes(rows)}), 0)"
    ) <= get_broadcast_threshold(rows.sparkSession)


def as_lookup(rows: DataFrame) -> DataFrame:
    """Prepare the smaller side of a join, adding a broadcast hint if it is within the broadcast threshold.

    The DataFrame is materialised either way. A shuffle join then reads it through a plain exchange,
    which adaptive query execution (AQE) needs in order to split skewed partitions on the other side.
    """
    rows = materialise(rows)
    return broadcast(rows) if fits_broadcast(rows) else rows


def join_lookup(
    rows: DataFrame, lookup: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a batch or streaming DataFrame to a lookup table from `as_lookup`.

    Stateful streaming queries cannot use AQE to handle skew. If the lookup is too large to broadcast, the
    stream is salted and the lookup is replicated for each salt value.
    """
    if not rows.isStreaming:
        return rows.join(lookup, list(join_keys), how)
    if fits_broadcast(lookup):
        return rows.join(broadcast(lookup), list(join_keys), how)
    salted_stream = extend(
        rows, salt=f"int(pmod(xxhash64({', '.join(rows.columns)}), {STREAM_SALTS}))"
    )
    replicated_lookup = extend(lookup, salt=f"explode(sequence(0, {STREAM_SALTS - 1}))")
    return salted_stream.join(replicated_lookup, [*join_keys, "salt"], how).drop("salt")


def repartition_for_fanout(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by the keys before a step that multiplies the row count.

    AQE sizes partitions by their input and would give such a step too few tasks.
    """
    return rows.repartition(get_partition_count(rows.sparkSession), *keys)
