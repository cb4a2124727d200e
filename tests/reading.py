"""Test helpers for verifying which data a job reads and shuffles."""

import os
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from cohortlens.session import temporary_settings
from cohortlens.sources.inputs import SCHEMAS, table_path
from tests.records import make_arrow_table


def add_file(input_dir: str, table: str, rows: Iterable[tuple]) -> Path:
    """Add a Parquet file to an input table, first converting a single-file table to a directory."""
    path = Path(table_path(input_dir, table))
    if path.is_file():
        content = path.read_bytes()
        path.unlink()
        path.mkdir()
        (path / "0.parquet").write_bytes(content)
    file = path / f"{len(list(path.iterdir()))} it's.parquet"
    pq.write_table(make_arrow_table(rows, SCHEMAS[table]), file)
    return file


@contextmanager
def unreadable(*paths: Path | str) -> Iterator[None]:
    """Temporarily zero out the Parquet files at these paths so reads fail, preserving file sizes and mtimes."""
    parquet_files = [
        file
        for path in map(Path, paths)
        for file in (path, *path.rglob("*.parquet"))
        if file.is_file()
    ]
    originals = {
        file: (file.read_bytes(), file.stat().st_mtime_ns) for file in parquet_files
    }
    assert originals

    def rewrite_files(transform):
        for file, (content, mtime_ns) in originals.items():
            file.write_bytes(transform(content))
            os.utime(file, ns=(mtime_ns, mtime_ns))

    rewrite_files(lambda content: bytes(len(content)))
    try:
        yield
    finally:
        rewrite_files(lambda content: content)


def scanned(df: DataFrame, metric: str) -> int:
    """Execute the query and sum a metric across the plan's Parquet scans."""
    return _sum_plan_metric(df, "Scan parquet", metric)


def shuffled(df: DataFrame) -> int:
    """Execute the query and return the total number of shuffle records written."""
    return _sum_plan_metric(df, "Exchange", "shuffleRecordsWritten")


def _sum_plan_metric(df: DataFrame, node_prefix: str, metric: str) -> int:
    def sum_subtree(node) -> int:
        node_value = (
            node.metrics().apply(metric).value()
            if node.nodeName().startswith(node_prefix)
            else 0
        )
        return node_value + sum(
            sum_subtree(node.children().apply(i)) for i in range(node.children().size())
        )

    with temporary_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df = df.select("*")
        df.collect()
        return sum_subtree(df._jdf.queryExecution().executedPlan())
