"""Connected components for graphs that may contain high-degree nodes and long chains."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylift.llm.tasks import Batches
from skylift.operators.joins import join_lookup
from skylift.session import materialize

LINKS_PER_TASK = 500_000


def _contract_to_stars(batches: Batches) -> Batches:
    """Contract a partition's edges to stars, each rooted at its local component's minimum id."""
    pairs = [np.column_stack([batch["node"], batch["root"]]) for batch in batches]
    if not pairs:
        return
    nodes, edges = np.unique(np.concatenate(pairs).ravel(), return_inverse=True)
    edges = edges.reshape(-1, 2)
    roots = np.arange(len(nodes))
    while len(edges):
        np.minimum.at(roots, edges.max(axis=1), edges.min(axis=1))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        edges = roots[edges]
        edges = edges[edges[:, 0] != edges[:, 1]]
    is_leaf = roots != np.arange(len(nodes))
    yield pa.record_batch({"node": nodes[is_leaf], "root": nodes[roots[is_leaf]]})


def connected_components(
    edges: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the minimum node id in its component.

    ``edges`` must have two columns of non-null ids. Following Kiveris et al., "Connected components
    in MapReduce and beyond" (2014), two steps alternate: each partition contracts its edges to
    stars, then pointer jumping links every node to its root's root. Edges are partitioned by leaf
    node, which has at most one edge per task, so the centre of a large star never causes skew.
    """
    edges = materialize(edges.toDF("node", "root"))
    num_partitions = edges.count() // links_per_task + 1

    def hash_partition(df: DataFrame, *keys: str) -> DataFrame:
        return df.repartitionById(num_partitions, F.pmod(F.hash(*keys), num_partitions))

    edges = hash_partition(edges, "node", "root")
    while True:
        stars = materialize(
            edges.mapInArrow(_contract_to_stars, "node long, root long")
        )
        by_node = stars.groupBy("node")
        parents = by_node.agg(
            F.min("root").alias("higher"), F.count("*").alias("roots")
        )
        joined = join_lookup(
            stars, parents.selectExpr("node AS root", "higher"), ["root"]
        )
        unconverged = joined.filter("higher IS NOT NULL").select("node")
        if not unconverged.union(parents.filter("roots > 1").select("node")).count():
            return stars
        edges = hash_partition(
            joined.selectExpr("node", "coalesce(higher, root) AS root"), "node"
        )
