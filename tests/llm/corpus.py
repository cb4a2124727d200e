"""Helpers for building small synthetic test corpora."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
LABELS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "toxic": pa.int32(), "quality": pa.int32()}
)
BENCHMARK_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})
EMBEDDINGS_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
)
PAGES_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)
SCHEMAS = {
    "documents": DOCUMENTS_SCHEMA,
    "labels": LABELS_SCHEMA,
    "benchmark": BENCHMARK_SCHEMA,
    "embeddings": EMBEDDINGS_SCHEMA,
    "pages": PAGES_SCHEMA,
}

# Names that the operators use for output columns, intermediate columns and lambda variables.
CONFLICTING_COLUMNS = """
    answer blanked block blocks bytes chance component_id copies copy detections digest digits draw failed found good
    groups hash held_out item label lang_pred licenses link_a n_a n_bytes n_links n_shingles n_tokens n_words numbers
    over_limit part place position predicted question rows rule salt salts score size slot span spans start stratum
    target text_hash tokens trigram value weight whole words""".split()


def words(
    rng: random.Random, count: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> list[str]:
    """Generate `count` random words. Duplicates are possible but unlikely."""
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(count)]


def table(rows: Iterable[tuple], schema: pa.Schema) -> pa.Table:
    """Build an Arrow table from tuples, filling omitted trailing columns with nulls."""
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def add_conflicting_columns(rows: pa.Table) -> pa.Table:
    """Append a string column for each name in `CONFLICTING_COLUMNS`."""
    for name in CONFLICTING_COLUMNS:
        rows = rows.append_column(
            name, pa.array([f"own {name}"] * len(rows), pa.string())
        )
    return rows


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from tuples that start with `doc_id` and `text`."""
    return spark.createDataFrame(table(rows, DOCUMENTS_SCHEMA))


def write_corpus(
    corpus_dir: Path, clashing: bool = False, **rows: Iterable[tuple]
) -> str:
    """Write the given rows as Parquet tables in `corpus_dir` and return its path. Unspecified tables are empty."""
    corpus_dir.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        arrow_table = table(rows.get(name, ()), schema)
        pq.write_table(
            add_conflicting_columns(arrow_table) if clashing else arrow_table,
            corpus_dir / f"{name}.parquet",
        )
    return str(corpus_dir)


def index_by_id(rows: DataFrame) -> dict:
    """Collect the rows into a dict keyed by the first column."""
    return {row[0]: row for row in rows.collect()}


def get_physical_plan(rows: DataFrame) -> str:
    """Return the physical plan as a string."""
    return rows._jdf.queryExecution().executedPlan().toString()
