"""Reachability in a directed graph that may have cycles and multiple paths between two nodes."""

from collections.abc import Sequence
from functools import partial
from itertools import count, pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from cohortlens.operators.frames import extend, scalar, summarise, union
from cohortlens.operators.placement import (
    as_lookup,
    as_table,
    get_broadcast_threshold,
    fits_broadcast,
    materialise,
    row_bytes,
)

# Maximum hops over broadcast edges within one stage before paths are deduplicated. Fewer hops are used if the
# expected fan-out per edge would exceed the path limit.
_MAX_HOPS_PER_SHUFFLE = 4
_MAX_PATHS_PER_EDGE = 16

# Each pass trims one edge from every dangling chain. Label propagation breaks up longer chains faster.
_TRIMMING_PASSES = 12


def find_reachable_nodes(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return every `node` reachable from each group of seeds in one or more hops, with no depth limit.

    `edges` has the columns `source` and `target`. `seeds` has `source`; its other columns are grouping keys
    and are returned with `node` and `distance`, the shortest path length. A seed on a cycle reaches itself.

    Uses breadth-first search: each iteration expands the frontier (the deepest nodes not previously visited) and
    checkpoints only its own results. The results of all iterations are merged once, at the end.
    """
    groups = [name for name in seeds.columns if name != "source"]
    keys = [*groups, "node"]
    broadcast_threshold = get_broadcast_threshold(edges.sparkSession)
    if fits_broadcast(edges):
        stride = hops_per_shuffle(edges.distinct())
        edges = broadcast(edges.distinct())
        expand = partial(_expand_frontier_broadcast, stride=stride)
        hops = 2 * stride
    else:
        edges = materialise(edges.distinct())
        expand = _expand_frontier_shuffle
        hops = 1
    frontier = seeds.join(edges, "source").selectExpr(
        *groups, "target AS node", "1 AS distance"
    )
    results = []
    for depth in count(1, hops):
        reached = materialise(expand(frontier, edges, groups, depth))
        frontier = reached.where(f"distance = {depth + hops}")
        frontier_bytes = scalar(frontier, f"sum({row_bytes(frontier)})")
        if frontier_bytes is None:
            return summarise(union([*results, reached]), keys, distance="min(distance)")
        if results:
            visited = union(results).select(*keys)
            if frontier_bytes <= broadcast_threshold:
                visited = visited.join(broadcast(frontier), keys, "left_semi")
            frontier = frontier.join(visited, keys, "left_anti")
        results.append(reached)


def find_cycles(edges: DataFrame) -> DataFrame:
    """Return each integer `node` on a cycle, with the lowest node in its strongly connected component as `cycle_id`.

    Each node is labelled with its lowest-hash ancestor and descendant. Nodes on the same cycle share both labels, so
    edges between differently labelled nodes are dropped. Where both labels are the same node, that node's component
    is complete, and the remaining graph is relabelled. No step holds more than two rows per node and edge.
    """
    members = edges.selectExpr("source AS node", "source AS above").limit(0)
    while not (edges := _trim_edges(edges)).isEmpty():
        labels = _propagate_min_labels(edges)
        labelled = edges.join(labels.withColumnRenamed("node", "source"), "source")
        matched = labelled.join(
            labels.withColumnRenamed("node", "target"),
            ["target", "above", "below"],
            "left_semi",
        )
        matched = as_table(matched)
        members = members.union(
            matched.where("above = below").select("source", "above").distinct()
        )
        edges = matched.where("above != below").select("source", "target")
    return members.join(
        summarise(members, ["above"], cycle_id="min(node)"), "above"
    ).select("node", "cycle_id")


def hops_per_shuffle(edges: DataFrame) -> int:
    """Choose how many hops to traverse before deduplicating paths, based on the average branching factor per edge."""
    endpoints = edges.selectExpr(
        "stack(2, source, true, target, false) AS (node, leaves)"
    )
    degrees = summarise(
        endpoints, ["node"], outward="count_if(leaves)", inward="count_if(NOT leaves)"
    )
    branching = scalar(
        degrees, "coalesce(try_divide(sum(inward * outward), sum(inward)), 0)"
    )
    return max(
        hops
        for hops in range(1, _MAX_HOPS_PER_SHUFFLE + 1)
        if branching ** (hops - 1) <= _MAX_PATHS_PER_EDGE
    )


def _trim_edges(edges: DataFrame) -> DataFrame:
    """Drop edges that lack a predecessor or a successor, for a bounded number of passes."""
    edges = materialise(edges.dropna().distinct())
    previous_count = None
    for _ in range(_TRIMMING_PASSES):
        if (edge_count := edges.count()) in (0, previous_count):
            break
        with_predecessor = edges.join(
            edges.selectExpr("target AS source").distinct(), "source", "left_semi"
        )
        trimmed = with_predecessor.join(
            edges.selectExpr("source AS target").distinct(), "target", "left_semi"
        )
        edges = materialise(trimmed)
        previous_count = edge_count
    return edges


def _propagate_min_labels(edges: DataFrame) -> DataFrame:
    """Label each `node` with its lowest-hash ancestor (`above`) and descendant (`below`), itself included.

    Each iteration propagates changed labels one hop, then replaces each label with that label's own label (pointer
    jumping), so the number of iterations is logarithmic in the path length.
    """
    arcs = edges.selectExpr(
        "stack(2, true, source, target, false, target, source) AS (forward, node, neighbour)"
    )
    nodes = arcs.select("node").distinct()
    labels = nodes.selectExpr(
        "node",
        "node AS label",
        "true AS changed",
        "explode(array(true, false)) AS forward",
    )
    arcs, keys = as_lookup(arcs), ["forward", "node"]
    while not labels.where("changed").isEmpty():
        messages = (
            labels.where("changed")
            .join(arcs, keys)
            .selectExpr("forward", "neighbour AS node", "label")
        )
        candidates = union([extend(labels, held="label"), messages])
        min_labels = summarise(
            candidates, keys, via="min_by(label, xxhash64(label))", held="max(held)"
        )
        updated = min_labels.join(
            min_labels.selectExpr("forward", "node AS via", "via AS label"),
            ["forward", "via"],
        )
        labels = as_table(
            updated.selectExpr(*keys, "label", "label != held AS changed")
        )
    return summarise(
        labels, ["node"], above="max_by(label, forward)", below="min_by(label, forward)"
    )


def _expand_frontier_broadcast(
    reached: DataFrame, edges: DataFrame, groups: Sequence[str], depth: int, stride: int
) -> DataFrame:
    """Expand the frontier at `depth` by two stages of `stride` hops, keeping all intermediate nodes."""
    hop_cols = [f"stop_{hop}" for hop in range(stride + 1)]
    explode_expr = f"posexplode(array(node, {', '.join(hop_cols[1:])})) AS (hops, node)"
    for frontier_depth in (depth, depth + stride):
        paths = reached.selectExpr(
            "*", f"if(distance = {frontier_depth}, node, NULL) AS {hop_cols[0]}"
        )
        for src_col, dst_col in pairwise(hop_cols):
            paths = paths.join(
                edges.selectExpr(f"source AS {src_col}", f"target AS {dst_col}"),
                src_col,
                "left",
            )
        visits = paths.selectExpr(*groups, "distance", explode_expr)
        reached = summarise(
            visits.where("node IS NOT NULL"),
            [*groups, "node"],
            distance="min(distance + hops)",
        )
    return reached


def _expand_frontier_shuffle(
    reached: DataFrame, edges: DataFrame, groups: Sequence[str], depth: int
) -> DataFrame:
    """Expand the frontier at `depth` by one hop."""
    frontier = reached.where(f"distance = {depth}").selectExpr(
        *groups, "node AS source"
    )
    neighbours = frontier.join(edges, "source").selectExpr(
        *groups, "target AS node", f"{depth + 1} AS distance"
    )
    return summarise(
        reached.unionByName(neighbours), [*groups, "node"], distance="min(distance)"
    )
