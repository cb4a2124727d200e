"""Helpers for DataFrame operations that take SQL expression strings."""

from collections.abc import Iterable, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def summarise(rows: DataFrame, keys: Sequence[str], /, **aggregates: str) -> DataFrame:
    """Group by the keys and compute each named aggregate."""
    return rows.groupBy(*keys).agg(
        *(F.expr(f"{expr} AS {name}") for name, expr in aggregates.items())
    )


def extend(rows: DataFrame, /, **columns: str) -> DataFrame:
    """Add or replace the named columns."""
    return rows.withColumns({name: F.expr(expr) for name, expr in columns.items()})


def union(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame with the given schema that the optimiser can prune from query plans."""
    columns = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in StructType.fromDDL(schema)
    )
    return spark.sql(f"SELECT {', '.join(columns)} LIMIT 0")


def symmetric_difference(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the rows present in exactly one input, with an `in_left` flag. Neither input may contain duplicates."""
    combined = union([extend(left, in_left="true"), right.select(*left.columns)])
    row_counts = summarise(
        combined, left.columns, sides="count(*)", in_left="count(in_left) > 0"
    )
    return row_counts.where("sides = 1").drop("sides")


def fingerprints(**tables: DataFrame) -> dict[str, str]:
    """Compute a digest of each table's contents, independent of row order and file layout."""
    digest_expr = "CAST(xxhash64(to_json(struct(*))) AS decimal(19)) AS digest"
    row_digests = union(
        df.selectExpr(f"'{name}' AS name", digest_expr) for name, df in tables.items()
    )
    table_digests = dict(
        summarise(
            row_digests, ["name"], digest="concat(count(*), ':', sum(digest))"
        ).collect()
    )
    return {name: table_digests.get(name, "") for name in tables}


def conform_to_schema(rows: DataFrame, schema: str) -> DataFrame:
    """Select the schema's columns by name and cast them to its types. A missing column raises an error."""
    target_schema = StructType.fromDDL(schema)
    return rows.selectExpr(*target_schema.names).to(target_schema)


def scalar(rows: DataFrame, aggregate: str) -> Any:
    """Run one aggregate over all rows and return its value."""
    return rows.selectExpr(aggregate).first()[0]


def over(partition_by: Sequence[str], order_by: str = "", frame: str = "") -> str:
    """Build an OVER clause for a window function."""
    order_clause = f"ORDER BY {order_by}" if order_by else ""
    return f"OVER (PARTITION BY {', '.join(partition_by)} {order_clause} {frame})"


def so_far(partition_by: Sequence[str], order_by: str) -> str:
    """Build an OVER clause for a cumulative window, up to and including the current row."""
    return over(partition_by, order_by, "ROWS UNBOUNDED PRECEDING")


def within(partition_by: Sequence[str], order_by: str, start: int, end: int) -> str:
    """Build an OVER clause for a range frame between offsets `start` and `end` from the current `order_by` value."""
    lower, upper = (
        f"{abs(offset)} {'PRECEDING' if offset < 0 else 'FOLLOWING'}"
        for offset in (start, end)
    )
    return over(partition_by, order_by, f"RANGE BETWEEN {lower} AND {upper}")
