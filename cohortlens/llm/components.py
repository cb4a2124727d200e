"""Distributed connected components for graphs that may not fit on a single machine."""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cohortlens.operators.frames import extend, summarise
from cohortlens.operators.placement import materialise

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its component. Roots themselves are omitted.

    `edges` has two integer columns; duplicates, self-loops and edges with a null endpoint are ignored. Each iteration
    contracts bounded groups of edges into stars, then points every node at its grandparent (pointer jumping). Edges are
    grouped by their larger endpoint, which has at most one parent per group from the previous iteration, so a very
    large component does not cause skew.
    """
    endpoints = ", ".join(edges.columns)
    current_edges = edges.selectExpr(
        f"bigint(greatest({endpoints})) AS node", f"bigint(least({endpoints})) AS root"
    )
    current_edges = materialise(current_edges.where("node != root"))
    partition_keys = "node, root"
    while True:
        n_groups = max(1, ceil(current_edges.count() / edges_per_task))
        grouped = extend(
            current_edges, part=f"pmod(xxhash64({partition_keys}), {n_groups})"
        ).groupBy("part")
        stars = materialise(
            grouped.applyInArrow(_contract_edges, "node long, root long")
        )
        if n_groups == 1:
            return stars
        parents = materialise(
            summarise(
                stars, ["node"], above="min(root)", parents="count(DISTINCT root)"
            )
        )
        grandparents = stars.join(
            parents.selectExpr("node AS root", "above"), "root", "left"
        )
        if (
            parents.where("parents > 1").isEmpty()
            and grandparents.where("above IS NOT NULL").isEmpty()
        ):
            return parents.selectExpr("node", "above AS root")
        current_edges = materialise(
            grandparents.selectExpr("node", "coalesce(above, root) AS root").distinct()
        )
        partition_keys = "node"


def _contract_edges(edges: pa.Table) -> pa.Table:
    """Map each non-root node to the smallest node reachable through the given edges."""
    nodes, endpoints = np.unique(
        np.stack([edges["node"].to_numpy(), edges["root"].to_numpy()]),
        return_inverse=True,
    )
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    non_root_mask = roots != np.arange(len(nodes))
    return pa.table({"node": nodes[non_root_mask], "root": nodes[roots[non_root_mask]]})
