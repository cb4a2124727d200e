"""Helpers for applying Arrow batch functions to text, to compute per-row values or corpus-wide feature counts."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8

from cohortlens.llm.ragged import Ragged
from cohortlens.llm.words import CHUNK_BYTES, iter_chunks
from cohortlens.operators.frames import summarise


def sanitize_utf8(column_name: str = "text") -> Column:
    """Replace invalid UTF-8 sequences in a text column, since Arrow's Unicode functions reject them."""
    return make_valid_utf8(col(column_name).cast("string"))


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply `func` to the `text` column as an Arrow UDF, in size-bounded chunks that never split a text."""

    @arrow_udf(return_type)
    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[chunk]) for chunk in iter_chunks(texts, chunk_bytes)]
        )

    return apply(sanitize_utf8())


def document_frequencies(
    documents: DataFrame,
    extract_features: Callable[[pa.Array], Ragged],
    n_features: int,
    chunk_bytes: int = CHUNK_BYTES,
) -> tuple[np.ndarray, int]:
    """Return the document frequency of each of the `n_features` feature ids, and the total document count.

    `extract_features` returns each text's distinct feature ids. Counts are pre-aggregated per partition, so each task
    shuffles at most one row per feature, plus one for the document count.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_features + 1, np.int64)
        for batch in batches:
            counts[n_features] += len(batch)
            for chunk in iter_chunks(batch["text"], chunk_bytes):
                counts[:n_features] += np.bincount(
                    extract_features(batch["text"][chunk]).values, minlength=n_features
                )
        feature_ids = np.flatnonzero(counts)
        yield pa.record_batch({"feature": feature_ids, "texts": counts[feature_ids]})

    partial_counts = documents.select(sanitize_utf8().alias("text")).mapInArrow(
        count_partition, "feature long, texts long"
    )
    feature_counts = summarise(
        partial_counts, ["feature"], texts="sum(texts)"
    ).toArrow()
    totals = np.zeros(n_features + 1, np.int64)
    totals[feature_counts["feature"].to_numpy()] = feature_counts["texts"].to_numpy()
    return totals[:n_features], int(totals[n_features])
