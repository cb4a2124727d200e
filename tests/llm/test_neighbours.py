"""Test Hilbert keys and compare the nearest-neighbour search with brute force."""

import logging

import numpy as np
import pyarrow.parquet as pq
import pytest

from cohortlens.llm.hilbert import hilbert_keys
from cohortlens.llm.neighbours import nearest_neighbours
from cohortlens.llm.queries import embedding_neighbours
from tests.llm.corpus import EMBEDDINGS_SCHEMA, table, write_corpus


def validate_and_compute_recall(neighbours_df, vectors):
    """Validate ranks and scores and return recall@5, assuming every 50th vector was used as a query."""
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    rows, hits = sorted(neighbours_df.collect()), 0
    assert [row[:2] for row in rows] == [
        (query, rank) for query in range(0, len(normalized), 50) for rank in range(1, 6)
    ]
    for start in range(0, len(rows), 5):
        query_ids, _, neighbour_ids, scores = map(list, zip(*rows[start : start + 5]))
        similarities = normalized @ normalized[query_ids[0]]
        similarities[query_ids[0]] = -2
        assert (
            scores
            == sorted(scores, reverse=True)
            == pytest.approx(similarities[neighbour_ids], abs=1e-14)
        )
        hits += len(set(neighbour_ids) & set(np.argsort(-similarities)[:5]))
    return hits / len(rows)


@pytest.mark.parametrize(("axes", "bits"), [(1, 4), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(axes, bits):
    cells = np.indices([2**bits] * axes, np.uint8).reshape(axes, -1)
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(2 ** (axes * bits)))
    assert set(np.abs(np.diff(cells[:, np.argsort(keys)].astype(int))).sum(axis=0)) == {
        1
    }


def test_recall_on_sample_embeddings(spark, data_dir):
    embeddings = pq.read_table(data_dir / "sf0.1" / "embeddings.parquet").sort_by(
        "vec_id"
    )
    neighbours_df = embedding_neighbours(spark, str(data_dir / "sf0.1"))
    assert (
        validate_and_compute_recall(
            neighbours_df, np.array(embeddings["embedding"].to_pylist())
        )
        >= 0.9
    )


def test_narrow_windows_meet_recall_on_clustered_vectors_including_unsampled_queries(
    spark, caplog
):
    rng = np.random.default_rng(0)
    centroids = rng.normal(3, size=(400, 32))
    vectors = rng.normal(centroids[rng.integers(400, size=8000)], 0.3).astype(
        np.float32
    )
    embeddings_df = spark.createDataFrame(table(enumerate(vectors), EMBEDDINGS_SCHEMA))
    with caplog.at_level(logging.INFO, "cohortlens"):
        neighbours_df = nearest_neighbours(
            embeddings_df.where("vec_id % 50 = 0"), embeddings_df, sample_rows=60
        )
    assert validate_and_compute_recall(neighbours_df, vectors.astype(float)) >= 0.9
    assert caplog.records[-1].args[-1] <= 64


def test_duplicate_vectors_break_ties_by_lowest_id(spark, tmp_path):
    rows = [(n, [0.1, 0.7, 0.3] if n % 2 == 0 else [1, n, -n]) for n in range(3000)]
    actual = sorted(
        embedding_neighbours(spark, write_corpus(tmp_path, embeddings=rows)).collect()
    )
    assert [row.vec_id for row in actual] == [2, 4, 6, 8, 10] + [0, 2, 4, 6, 8] * 59


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(
    spark, tmp_path
):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, float("nan")],
        [float("-inf"), 1],
    ]
    rows = [
        (0, [1, 0]),
        (1, [3e38, 3e38]),
        (1, [3e38, 3e38]),
        (2, [-1e-40]),
        (3, [0, 1]),
        (3, [2, 0]),
        (None, [1, 0]),
    ]
    rows += [(50 * (n + 1), vector) for n, vector in enumerate(invalid_vectors)]
    actual = sorted(
        embedding_neighbours(spark, write_corpus(tmp_path, embeddings=rows)).collect()
    )
    assert actual == [
        (0, 1, 3, 1.0),
        (0, 2, 1, pytest.approx(0.5**0.5)),
        (0, 3, 2, -1.0),
    ]
