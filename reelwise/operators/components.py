"""Connected components via randomised contraction (Bögeholz, Brand and Todor, 2020).

Each iteration merges every node into its lowest-hash neighbour. This shrinks the graph by a
constant factor regardless of topology, so even a long chain converges in O(log n) iterations.
"""

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from reelwise.operators.skew import skew_join
from reelwise.sources.scratch import materialize

# Once the contracted graph has at most this many edges, label it in a single task.
_LOCAL_EDGE_THRESHOLD = 50_000


def connected_groups(
    links: DataFrame, few_links: int = _LOCAL_EDGE_THRESHOLD
) -> DataFrame:
    """Return (movie_id, group_id, group_size) for each movie in the (movie_id, film_id) ``links``.

    Edge direction, duplicate edges and self-loops are ignored. The group id is the minimum movie
    id in the group.
    """
    components = connected_components(links, "movie_id", "film_id", few_links)
    return components.toDF("movie_id", "group_id", "group_size")


def connected_components(
    links: DataFrame, src_col: str, dst_col: str, few_links: int = _LOCAL_EDGE_THRESHOLD
) -> DataFrame:
    """Return (node, component_id, component_size) for an edge list of two integer columns.

    The component id is its minimum node id. Nodes that only have self-loops are excluded.
    """
    edges = _normalize_edges(links, src_col, dst_col)
    leader_mappings = []
    for iteration in count():
        leader_mappings.append(_select_leaders(edges, iteration))
        edges = _contract_edges(edges, leader_mappings[-1])
        if edges.count() <= few_links:
            break
    labels = materialize(
        edges.groupBy().applyInArrow(
            _label_components_locally, "node bigint, label bigint"
        )
    )
    for leaders in reversed(leader_mappings):
        leader_labels = labels.toDF("leader", "label")
        joined = skew_join(leaders, leader_labels, ["leader"], "left", like=leaders)
        labels = materialize(
            joined.select("node", coalesce("label", "leader").alias("label"))
        )
    components = labels.groupBy("label").agg(
        F.min("node").alias("component_id"), F.count("*").alias("component_size")
    )
    return skew_join(labels, components, ["label"], like=labels).select(
        "node", "component_id", "component_size"
    )


def _normalize_edges(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    endpoints = [
        least(src_col, dst_col).cast("bigint"),
        greatest(src_col, dst_col).cast("bigint"),
    ]
    edges = (
        df.filter(col(src_col) != col(dst_col)).select(*endpoints).toDF("low", "high")
    )
    return materialize(edges.distinct())


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Return (node, leader). Edges of high-degree nodes are pre-aggregated before the shuffle."""

    def node_hash(col_name: str) -> Column:
        return xxhash64(lit(seed), col_name)

    min_hash_node = when(node_hash("low") <= node_hash("high"), col("low")).otherwise(
        col("high")
    )
    candidates = edges.select(explode(array("low", "high")), min_hash_node).toDF(
        "node", "offer"
    )
    return materialize(
        candidates.groupBy("node").agg(
            min_by("offer", node_hash("offer")).alias("leader")
        )
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    joined = edges
    for endpoint in edges.columns:
        joined = skew_join(
            joined, leaders.toDF(endpoint, f"{endpoint}_leader"), [endpoint], like=edges
        )
    return _normalize_edges(joined, "low_leader", "high_leader")


def _label_components_locally(edges: pa.Table) -> pa.Table:
    """Label a small graph by linking each root to its lowest adjacent root and compressing paths."""
    endpoints = np.array([edges["low"].to_numpy(), edges["high"].to_numpy()])
    nodes, endpoints = np.unique(endpoints, return_inverse=True)
    root = np.arange(len(nodes))
    while True:
        src_roots, dst_roots = root[endpoints.reshape(2, -1)]
        if np.array_equal(src_roots, dst_roots):
            return pa.table({"node": nodes, "label": nodes[root]})
        np.minimum.at(
            root, np.maximum(src_roots, dst_roots), np.minimum(src_roots, dst_roots)
        )
        while not np.array_equal(root, root[root]):
            root = root[root]
