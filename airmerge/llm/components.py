"""Distributed connected components for graphs of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame

from airmerge.functions.sql import aliased_columns
from airmerge.llm.corpus import checkpoint_to_parquet


def _pointing_down(links: DataFrame, one: str, other: str, moved: str) -> DataFrame:
    edges = links.filter(f"{one} != {other}").groupBy(
        *aliased_columns(
            node=f"greatest({one}, {other})", parent=f"least({one}, {other})"
        )
    )
    return checkpoint_to_parquet(edges.agg(*aliased_columns(moved=f"bool_or({moved})")))


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for every non-root node in the edge list ``(node, other)``.

    The root is the smallest node in a component. Each iteration hooks every node to its smallest
    neighbour, applies pointer jumping, and moves all other edges to the hooks of their endpoints,
    so paths shrink geometrically and the edge count never grows. Both sides of each join are
    checkpointed, which lets adaptive query execution split partitions skewed by high-degree nodes.
    """
    edges = _pointing_down(links, "node", "other", "true")
    while not edges.filter("moved").isEmpty():
        hooks = checkpoint_to_parquet(
            edges.groupBy("node").agg(*aliased_columns(hook="min(parent)"))
        )
        edges = _pointing_down(
            edges.join(hooks, "node").join(
                hooks.toDF("parent", "above"), "parent", "left"
            ),
            "IF(parent = hook, node, hook)",
            "coalesce(above, parent)",
            "parent != hook OR above IS NOT NULL",
        )
    return edges.selectExpr("node", "parent AS root")


def with_roots(df: DataFrame, roots: DataFrame) -> DataFrame:
    """Add each row's ``root`` from ``roots``, defaulting to its own ``node``."""
    return df.join(roots, "node", "left").selectExpr(
        "* EXCEPT (root)", "coalesce(root, node) AS root"
    )


def with_representatives(nodes: DataFrame, roots: DataFrame, rank: str) -> DataFrame:
    """Add ``leader``, the minimum value of ``rank`` in each node's component."""
    components = with_roots(nodes, roots)
    leaders = checkpoint_to_parquet(
        components.groupBy("root").agg(*aliased_columns(leader=f"min({rank})"))
    )
    return components.join(leaders, "root").drop("root")
