"""Approximate nearest neighbour search by cosine similarity, using shifted space-filling curves.

Every vector gets a key on each of several Hilbert curves. The keys are range-partitioned and numbered, and a query's
candidates are the vectors within a window around its position on any curve. Windows are scored in blocks of consecutive
positions, and the top results from each block are merged and ranked.

The required window width depends on the data: a few dozen positions for clustered vectors, or a large fraction of the
table for unstructured ones. It is therefore calibrated against a brute-force search on a bounded sample of queries.
"""

import logging
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from cohortlens.llm.blocks import cogroup_blocks, with_position
from cohortlens.llm.hilbert import Curves
from cohortlens.llm.ragged import Ragged
from cohortlens.llm.sampling import bounded_sample
from cohortlens.operators.frames import extend, over, summarise, union
from cohortlens.operators.placement import materialise

logger = logging.getLogger(__name__)

BLOCK_VECTORS = 1024
MIN_SEARCH_RADIUS = 32

_NEIGHBOUR_SCHEMA = "query_id long, vec_id long, score double"
_IS_VALID_VECTOR = """
    vec_id IS NOT NULL AND exists(embedding, x -> x != 0)
    AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"""


def nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 5,
    num_curves: int = 16,
    recall: float = 0.96,
    sample_rows: int = 512,
    seed: int = 0,
) -> DataFrame:
    """Return each query's approximate top `k`: `query_id`, 1-based `rank`, `vec_id` and the exact cosine as `score`.

    Only `vec_id` and `embedding` are read from either table, and a query never matches its own id. Up to `sample_rows`
    vectors are used to fit the curves, and up to `sample_rows` queries to calibrate the window for the target `recall`.

    Ties are broken by the smaller id. Rows are dropped if the id is null, or the vector is null, empty, all zeros or
    has a null or non-finite component. Shorter vectors are zero-padded. Rows that share an id are deduplicated, keeping
    the highest score. Returns an empty DataFrame if there are no valid queries or no valid vectors.
    """
    queries = materialise(_filter_valid_vectors(queries))
    vectors = materialise(_cap_duplicate_vectors(_filter_valid_vectors(vectors), k))
    points_df = union([extend(queries, stored="false"), extend(vectors, stored="true")])
    num_queries, num_vectors, dimensions = points_df.selectExpr(
        "count_if(!stored)", "count_if(stored)", "max(size(embedding))"
    ).first()
    if not num_queries or not num_vectors:
        return _rank_top_k(
            points_df.limit(0).selectExpr(
                "vec_id AS query_id", "vec_id", "0D AS score"
            ),
            k,
        )
    sample = _unit_vectors(bounded_sample(vectors, sample_rows).toArrow(), dimensions)
    positions_df = _compute_curve_positions(
        points_df, Curves.fit(sample, num_curves, seed), num_vectors
    )
    ground_truth_df = _brute_force_search(
        bounded_sample(queries, sample_rows).toArrow(), vectors, k, dimensions
    )
    radius = max(
        MIN_SEARCH_RADIUS,
        k + 1,
        _estimate_search_radius(positions_df, ground_truth_df, recall),
    )
    return _rank_top_k(
        _search_windows(
            queries, vectors, positions_df, radius, k, num_vectors, dimensions
        ),
        k,
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    return (
        df.selectExpr("bigint(vec_id) AS vec_id", "embedding")
        .where(_IS_VALID_VECTOR)
        .distinct()
    )


def _cap_duplicate_vectors(vectors: DataFrame, k: int) -> DataFrame:
    """Keep only the `k + 1` smallest ids per distinct embedding, since ties are broken by the smaller id."""
    return (
        extend(vectors, copy=f"row_number() {over(['embedding'], 'vec_id')}")
        .where(f"copy <= {k + 1}")
        .drop("copy")
    )


def _compute_curve_positions(
    points_df: DataFrame, curves: Curves, num_vectors: int
) -> DataFrame:
    """Compute each point's `position` on each `curve`, defined as the number of stored vectors before it."""

    def compute_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches):
            keys = curves.keys(_unit_vectors(batch, len(curves.directions)))
            row_indices, curve_indices = np.indices(keys.shape).reshape(2, -1)
            id_batch = batch.select(["vec_id", "stored"]).take(row_indices)
            yield id_batch.append_column(
                "curve", pa.array(curve_indices)
            ).append_column("key", pa.array(keys.ravel()))

    keys_df = points_df.mapInArrow(
        compute_keys, "vec_id long, stored boolean, curve long, key long"
    )
    indexed_df = with_position(
        keys_df, ["curve", "key", "stored", "vec_id"], counted="stored"
    )
    return indexed_df.selectExpr(
        "vec_id", "stored", "curve", f"position - curve * {num_vectors} AS position"
    )


def _brute_force_search(
    queries: pa.Table, vectors: DataFrame, k: int, dimensions: int
) -> DataFrame:
    """Find the exact nearest neighbours of a bounded sample of queries in a single scan of all vectors."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_k = []
        for batch in _slice_batches(batches):
            top_k = [
                _take_top_k(
                    pa.concat_tables([*top_k, _rerank(queries, batch, k, dimensions)]),
                    k,
                )
            ]
        yield from (batch for table in top_k for batch in table.to_batches())

    return _rank_top_k(vectors.mapInArrow(search_partition, _NEIGHBOUR_SCHEMA), k)


def _estimate_search_radius(
    positions_df: DataFrame, ground_truth_df: DataFrame, recall: float
) -> int:
    """Return the smallest radius that covers a `recall` fraction of the sampled true neighbours on at least one curve."""
    query_positions_df = positions_df.where("NOT stored").selectExpr(
        "vec_id AS query_id", "curve", "position AS start"
    )
    pairs_df = positions_df.where("stored").join(
        broadcast(query_positions_df.join(broadcast(ground_truth_df), "query_id")),
        ["vec_id", "curve"],
    )
    min_gaps_df = summarise(
        pairs_df,
        ["query_id", "vec_id"],
        gap="min(greatest(start - position, position - start + 1))",
    )
    gaps = np.sort(min_gaps_df.toArrow()["gap"].to_numpy())
    radius = int(gaps[ceil(recall * len(gaps)) - 1]) if len(gaps) else 0
    logger.info(
        "%d of %d sampled true neighbours lie within %d places",
        (gaps <= radius).sum(),
        len(gaps),
        radius,
    )
    return radius


def _search_windows(
    queries: DataFrame,
    vectors: DataFrame,
    positions_df: DataFrame,
    radius: int,
    k: int,
    num_vectors: int,
    dimensions: int,
) -> DataFrame:
    """Return each query's top `k` candidates from every block that overlaps one of its search windows."""

    def block_id_expr(position: str) -> str:
        return f"curve * {ceil(num_vectors / BLOCK_VECTORS)} + greatest(0, least({position}, {num_vectors - 1})) div {BLOCK_VECTORS}"

    def search_block(block_vectors: pa.Table, block_queries: pa.Table) -> pa.Table:
        offsets = (
            block_vectors["position"].to_numpy()
            - block_queries["position"].to_numpy()[:, None]
        )
        return _rerank(
            block_queries,
            block_vectors,
            k,
            dimensions,
            allowed=(-radius <= offsets) & (offsets < radius),
        )

    columns = ("vec_id", "embedding", "position")
    window_blocks_expr = f"explode(sequence({block_id_expr(f'position - {radius}')}, {block_id_expr(f'position + {radius - 1}')}))"
    vector_blocks_df = (
        positions_df.where("stored")
        .join(vectors, "vec_id")
        .selectExpr(*columns, f"{block_id_expr('position')} AS block")
    )
    query_blocks_df = (
        positions_df.where("NOT stored")
        .join(queries, "vec_id")
        .selectExpr(*columns, f"{window_blocks_expr} AS block")
    )
    return cogroup_blocks(
        vector_blocks_df,
        query_blocks_df,
        search_block,
        _NEIGHBOUR_SCHEMA,
        visitor_id="vec_id",
        weight="1",
        capacity=BLOCK_VECTORS,
    )


def _rank_top_k(candidates_df: DataFrame, k: int) -> DataFrame:
    deduplicated_df = summarise(
        candidates_df, ["query_id", "vec_id"], score="max(score)"
    )
    ranked_df = extend(
        deduplicated_df, rank=f"row_number() {over(['query_id'], 'score DESC, vec_id')}"
    )
    return ranked_df.where(f"rank <= {k}").select("query_id", "rank", "vec_id", "score")


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(start, BLOCK_VECTORS)
        for batch in batches
        for start in range(0, len(batch), BLOCK_VECTORS)
    )


def _unit_vectors(batch: pa.Table | pa.RecordBatch, dimensions: int) -> np.ndarray:
    """Return L2-normalised embeddings in double precision. Scaling by a power of two first prevents overflow."""
    embeddings = Ragged.from_arrow(batch["embedding"])
    matrix = np.zeros((len(embeddings), dimensions))
    matrix[np.arange(dimensions) < embeddings.lengths[:, None]] = embeddings.values
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _rerank(
    queries: pa.Table,
    vectors: pa.Table | pa.RecordBatch,
    k: int,
    dimensions: int,
    allowed: np.ndarray | bool = True,
) -> pa.Table:
    """Return each query's top `k` matches among the allowed pairs.

    Floating-point rounding in a matrix product varies between blocks, so the product is only used to select candidates.
    These are then rescored pairwise so that identical vectors get identical scores.
    """
    query_ids = queries["vec_id"].to_numpy()
    vector_ids = vectors["vec_id"].to_numpy()
    query_matrix = _unit_vectors(queries, dimensions)
    vector_matrix = _unit_vectors(vectors, dimensions)
    allowed = allowed & (query_ids[:, None] != vector_ids)
    approx_scores = np.where(allowed, query_matrix @ vector_matrix.T, -np.inf)
    num_candidates = min(
        k + len(vector_ids) - len(np.unique(vector_ids)), len(vector_ids)
    )
    rows, columns = np.nonzero(
        allowed
        & (
            approx_scores
            >= np.partition(approx_scores, -num_candidates, axis=1)[
                :, [-num_candidates]
            ]
            - 1e-12
        )
    )
    scores = sum(
        query_matrix[rows, dim] * vector_matrix[columns, dim]
        for dim in range(dimensions)
    )
    return _take_top_k(
        pa.table(
            {
                "query_id": query_ids[rows],
                "vec_id": vector_ids[columns],
                "score": scores,
            }
        ),
        k,
    )


def _take_top_k(candidates: pa.Table, k: int) -> pa.Table:
    candidates = candidates.group_by(
        ["query_id", "vec_id"], use_threads=False
    ).aggregate([("score", "max")])
    candidates = candidates.rename_columns({"score_max": "score"})
    candidates = candidates.sort_by(
        [("query_id", "ascending"), ("score", "descending"), ("vec_id", "ascending")]
    )
    query_ids = candidates["query_id"].to_numpy()
    return candidates.filter(
        np.arange(len(candidates)) - np.searchsorted(query_ids, query_ids) < k
    )
