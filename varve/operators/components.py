"""Connected components of a graph of any size and diameter.

Uses randomised contraction, as in Bögeholz, Brand and Todor, "In-database connected component
analysis" (ICDE 2020): every node is replaced by the node of lowest random rank in its neighbourhood, so the graph
shrinks by a constant factor per iteration, even for a path graph. Here the neighbourhood is the node's local
component within one partition of the edges, which includes at least its neighbours and often many more nodes.
"""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varve.operators.joins import lookup_join
from varve.storage import StagingPath, materialize, get_shared_folder


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for every node in ``edges``, which has bigint columns ``a`` and ``b``.

    A component's id is one of its node ids. Each iteration is checkpointed to the shared folder, so that losing
    an executor requires recomputing only part of one iteration.
    """
    with StagingPath(get_shared_folder(edges.sparkSession), "graph-") as staging:
        labels_by_iteration = []
        for seed in itertools.count():
            local_roots = staging.hold(_contract_within_tasks(edges, seed))
            labels = local_roots.groupBy("node").agg(
                F.expr(f"min_by(root, xxhash64(root, {seed})) AS component")
            )
            edges = staging.hold(_relabel_edges(local_roots, labels))
            labels_by_iteration.append(labels)
            if edges.isEmpty():
                break

        components = labels_by_iteration.pop()
        for labels in reversed(labels_by_iteration):
            resolved_labels = staging.hold(
                components.withColumnRenamed("component", "merged_into")
            )
            merged = lookup_join(labels, resolved_labels, "component", "node")
            components = merged.selectExpr(
                "node", "coalesce(merged_into, component) AS component"
            )
        return materialize(components, "components")


def _relabel_edges(local_roots: DataFrame, labels: DataFrame) -> DataFrame:
    edges = lookup_join(
        local_roots, labels.withColumnRenamed("component", "a"), "node", how="inner"
    )
    edges = lookup_join(
        edges, labels.withColumnRenamed("component", "b"), "root", "node", "inner"
    )
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _contract_within_tasks(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to a ``root``: the lowest-ranked node of its local component within a partition.

    Rebalancing co-locates a node's edges and bounds the partition size: the edges of a high-degree node are split.
    """

    # Nested so that it is pickled by value; the executors do not need this package installed.
    def find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        non_empty_batches = [batch for batch in batches if batch.num_rows]
        if not non_empty_batches:
            return
        a, b, rank_a, rank_b = (
            column.to_numpy()
            for column in pa.Table.from_batches(non_empty_batches).columns
        )
        nodes, first_idx, endpoints = np.unique(
            np.concatenate([a, b]), return_index=True, return_inverse=True
        )
        rank_order = np.argsort(
            np.concatenate([rank_a, rank_b])[first_idx], kind="stable"
        )
        nodes = nodes[rank_order]
        endpoints = np.argsort(rank_order)[endpoints].reshape(2, -1)

        parent = np.arange(len(nodes))
        while endpoints.size:
            np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
            while not np.array_equal(parent, parent[parent]):
                parent = parent[parent]
            endpoints = parent[endpoints]
            endpoints = endpoints[:, endpoints[0] != endpoints[1]]
        yield pa.RecordBatch.from_pydict({"node": nodes, "root": nodes[parent]})

    symmetric_edges = edges.selectExpr(
        "inline(array(struct(a, b), struct(b AS a, a AS b)))"
    ).hint("rebalance", "a")
    ranked = symmetric_edges.selectExpr(
        "a", "b", f"xxhash64(a, {seed}) AS rank_a", f"xxhash64(b, {seed}) AS rank_b"
    )
    return ranked.mapInArrow(find_local_roots, "node bigint, root bigint")
