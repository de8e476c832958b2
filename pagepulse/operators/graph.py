"""Find tree roots and connected components in a logarithmic number of passes.

Each pass is checkpointed to shared storage, so losing an executor recomputes at most one pass.
The checkpoints are cleaned up once the result has been materialized.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct

from pagepulse.functions.frames import union_all
from pagepulse.operators.joins import join_lookup
from pagepulse.runtime import materialize, scratch_tables

_JUMPS_PER_PASS = 3


def find_roots(links: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Resolve each node's root using pointer jumping.

    Args:
        links: One row per non-root node: ``node``, ``parent`` and the distance between them in
            ``steps``. The graph must be acyclic.
        scope: Columns within which node IDs are unique.

    Returns:
        One row per non-root node, with its ``root`` and the distance to it in ``steps``.
    """
    with scratch_tables(links.sparkSession) as checkpoint:
        return materialize(_resolve_roots(checkpoint(links), scope, checkpoint))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node in the undirected edges (``a``, ``b``) with its component's minimum node ID.

    Each pass links every node to its smallest neighbour with a lower ID and contracts the
    resulting trees. This at least halves the number of unresolved nodes every two passes.

    Returns:
        ``node`` and ``component`` for every node except the minimum of each component.
    """
    with scratch_tables(edges.sparkSession) as checkpoint:
        edges = checkpoint(_orient_edges_descending(edges).distinct())
        contractions = []
        while not edges.isEmpty():
            parent_links = edges.groupBy(col("a").alias("node")).agg(
                F.min("b").alias("parent")
            )
            roots = _resolve_roots(
                checkpoint(parent_links.withColumn("steps", lit(0))), (), checkpoint
            )
            contractions.append(roots.drop("steps"))
            contracted = _relabel(_relabel(edges, "a", roots), "b", roots)
            edges = checkpoint(_orient_edges_descending(contracted).distinct())

        labels = union_all(contractions or [edges]).toDF("node", "component")
        for roots in contractions[1:]:
            labels = _relabel(labels, "component", roots)
        return materialize(labels)


def _resolve_roots(
    links: DataFrame, scope: Sequence[str], checkpoint: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    resolved: list[DataFrame] = []
    unresolved = links.withColumn("at_root", lit(False))
    while True:
        pointers = union_all([*resolved, unresolved])
        for _ in range(_JUMPS_PER_PASS):
            unresolved = _jump_pointers(unresolved, pointers, scope)
        updated_pointers = checkpoint(unresolved)
        resolved.append(updated_pointers.filter("at_root"))
        unresolved = updated_pointers.filter(~col("at_root"))
        if unresolved.isEmpty():
            return union_all(resolved).select(
                *scope, "node", col("parent").alias("root"), "steps"
            )


def _jump_pointers(
    unresolved: DataFrame, pointers: DataFrame, scope: Sequence[str]
) -> DataFrame:
    """Replace each node's pointer with its parent's pointer. A parent with no pointer is a root."""
    parent_pointers = pointers.select(
        *scope,
        col("node").alias("parent"),
        struct("parent", "steps", "at_root").alias("onward"),
    )
    return join_lookup(
        unresolved, parent_pointers, [*scope, "parent"], "left"
    ).selectExpr(
        *scope,
        "node",
        "coalesce(onward.parent, parent) AS parent",
        "steps + coalesce(onward.steps, 0) AS steps",
        "coalesce(onward.at_root, true) AS at_root",
    )


def _orient_edges_descending(edges: DataFrame) -> DataFrame:
    """Drop self-loops and orient each edge so that ``a`` is greater than ``b``."""
    endpoints = greatest("a", "b").alias("a"), least("a", "b").alias("b")
    return edges.filter(col("a") != col("b")).select(*endpoints)


def _relabel(edges: DataFrame, node_col: str, roots: DataFrame) -> DataFrame:
    root_lookup = roots.select(col("node").alias(node_col), "root")
    joined = join_lookup(edges, root_lookup, [node_col], "left")
    return joined.withColumn(node_col, coalesce("root", node_col)).drop("root")
