"""Distributed connected components for graphs of any size.

Two steps alternate, as in Kiveris et al. (2014), until every component is a star rooted at its
smallest node. First, each task contracts its local edges into stars, which does the work of many
rounds at once (Park et al., 2016). Second, pointer jumping links every node to its grandparent.
Edges are partitioned by their larger endpoint, so the root of a large star is not a hot key.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.llm.workers import ship_library
from daybook.sources.scratch import ScratchDir

EDGE_SCHEMA = "node long, parent long"


def connected_components(
    edges_df: DataFrame, scratch: ScratchDir, task_edges: int = 500_000
) -> DataFrame:
    """Return one row per node, with `parent` set to the smallest node in its component.

    Input edges must satisfy `parent` < `node`. The root nodes themselves have no output row.
    """

    def contract_partition(partition: pa.Table) -> pa.Table:
        node, parent = compute_star_edges(
            partition["node"].to_numpy(), partition["parent"].to_numpy()
        )
        return pa.table({"node": node, "parent": parent})

    ship_library(edges_df.sparkSession)
    edges_df = scratch.store(edges_df)
    while True:
        partition_key = F.pmod(F.xxhash64("node"), edges_df.count() // task_edges + 1)
        edges_df = scratch.store(
            edges_df.groupBy(partition_key).applyInArrow(
                contract_partition, EDGE_SCHEMA
            )
        )
        if _is_star_forest(edges_df):
            return edges_df
        grandparents_df = edges_df.groupBy(F.col("node").alias("parent")).agg(
            F.min("parent").alias("above")
        )
        joined_df = edges_df.join(scratch.store(grandparents_df), "parent", "left")
        edges_df = scratch.store(
            joined_df.select("node", F.coalesce("above", "parent").alias("parent"))
        )


def compute_star_edges(src_nodes: np.ndarray, dst_nodes: np.ndarray) -> np.ndarray:
    """Reduce an edge list to a minimal star forest with the same connected components.

    Returns a two-row array: the non-root nodes, and the smallest node in each one's component.
    """
    nodes, node_indices = np.unique(
        np.concatenate([src_nodes, dst_nodes]), return_inverse=True
    )
    src, dst = node_indices.reshape(2, -1)
    parent = np.arange(len(nodes))
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        roots_differ = parent[src] != parent[dst]
        src = parent[src[roots_differ]]
        dst = parent[dst[roots_differ]]
    children = np.flatnonzero(parent != np.arange(len(nodes)))
    return np.stack([nodes[children], nodes[parent[children]]])


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return True if no node has multiple parents or both a parent and a child."""
    roles_df = edges_df.selectExpr(
        "stack(2, node, 1, 0, parent, 0, 1) AS (node, is_child, is_parent)"
    )
    counts_df = roles_df.groupBy("node").agg(
        (F.sum("is_child") + F.max("is_parent")).alias("n")
    )
    return counts_df.filter("n > 1").count() == 0
