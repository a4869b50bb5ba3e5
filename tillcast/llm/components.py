"""Connected components of a document graph, each labelled with its smallest node id."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, min_by, xxhash64

from tillcast.joins import null_safe_join
from tillcast.llm.tasks import Batches, map_batches
from tillcast.sources.workspace import materialize

EDGES_PER_TASK = 1_000_000


def find_connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` in the edge list (``node``, ``other``) to its ``component``, the smallest reachable node.

    Each round of distributed graph contraction groups every node under the lowest-hash node among itself and its
    neighbours, then relabels the edges by group. This shrinks the graph by a constant factor on average, regardless
    of topology. Once at most ``links_per_task`` edges remain, a single task resolves them, which avoids the final,
    least productive rounds.
    """
    edges, rounds = materialize(edges, "links"), []
    while edges.count() > links_per_task:
        rounds.append(_compute_contraction_groups(edges, seed=len(rounds)))
        contracted = relabel_nodes(
            relabel_nodes(edges, "node", rounds[-1]), "other", rounds[-1]
        ).filter("node <> other")
        canonical = contracted.selectExpr(
            "greatest(node, other) AS node", "least(node, other) AS other"
        )
        edges = materialize(canonical.distinct(), "links")

    labels = materialize(
        map_batches(
            edges.coalesce(1), _find_local_components, "node long, component long"
        ),
        "components",
    )
    for groups in reversed(rounds):
        labels = materialize(relabel_nodes(groups, "component", labels), "components")
    return labels


def relabel_nodes(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its component id, leaving unmatched nodes unchanged."""
    mapping = components.select(
        col("node").alias(column), col("component").alias("replacement")
    )
    joined = null_safe_join(df, mapping, [column], "left")
    return joined.withColumn(column, coalesce("replacement", column)).drop(
        "replacement"
    )


def _compute_contraction_groups(edges: DataFrame, seed: int) -> DataFrame:
    candidates = edges.selectExpr(
        "stack(4, node, node, node, other, other, node, other, other) AS (node, choice)"
    )
    leader = min_by("choice", xxhash64(lit(seed), "choice"))
    leaders = materialize(
        candidates.groupBy("node").agg(leader.alias("leader")), "leaders"
    )
    labels = leaders.groupBy("leader").agg(F.min("node").alias("component"))
    return materialize(
        null_safe_join(leaders, labels, ["leader"]).drop("leader"), "groups"
    )


def _find_local_components(batches: Batches) -> Batches:
    endpoints = [
        np.stack([batch["node"].to_numpy(), batch["other"].to_numpy()])
        for batch in batches
    ]
    if not endpoints:
        return
    nodes, node_indices = np.unique(
        np.concatenate(endpoints, axis=1), return_inverse=True
    )
    src, dst = node_indices.reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root != root[root]).any():
            root = root[root]
    yield pa.record_batch({"node": nodes, "component": nodes[root]})
