"""Connected components by hooking and shortcutting.

The algorithm belongs to the family described in Liu and Tarjan, "Simple concurrent labeling
algorithms for connected components" (SOSA 2019). Each node takes its smallest neighbor as its
parent. Each iteration rewires the remaining edges to those parents and halves the path to the root,
so even long chains converge quickly. The result is a set of stars, each rooted at its smallest node.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavemart.sources.scratch import materialise


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges (``a``, ``b``) with its ``component``, ignoring self-loops.

    The component ID is the smallest reachable node. Each iteration is materialized in the shared
    scratch directory. Both sides of each join are materialized, so Spark can split the edges of a
    high-degree node across tasks.
    """
    edges_df = materialise(_canonicalize_edges(edges_df), "edges")
    while True:
        parents_df = materialise(
            edges_df.groupBy("a").agg(F.min("b").alias("parent")), "parents"
        )
        edges_df, changed = _step(edges_df, parents_df)
        if not changed:
            roots_df = parents_df.selectExpr(
                "parent AS node", "parent AS component"
            ).distinct()
            return parents_df.selectExpr("a AS node", "parent AS component").union(
                roots_df
            )


def _canonicalize_edges(edges_df: DataFrame) -> DataFrame:
    """Drop self-loops, orient each edge so that ``a > b``, and deduplicate."""
    return (
        edges_df.filter("a <> b")
        .selectExpr("greatest(a, b) AS a", "least(a, b) AS b")
        .distinct()
    )


def _step(edges_df: DataFrame, parents_df: DataFrame) -> tuple[DataFrame, bool]:
    """Run one iteration and return the updated edges and whether any of them changed."""
    dst_parents_df = parents_df.selectExpr("a AS b", "parent AS beyond")
    joined_df = edges_df.join(parents_df, "a").join(dst_parents_df, "b", "left")
    hooked_df = joined_df.selectExpr(
        "IF(b = parent, a, parent) AS a",
        "coalesce(beyond, b) AS b",
        "b <> parent OR beyond IS NOT NULL AS moved",
    )
    grouped_edges = hooked_df.groupBy(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    )
    next_edges_df = materialise(
        grouped_edges.agg(F.bool_or("moved").alias("moved")), "edges"
    )
    return (
        next_edges_df.filter("a <> b").drop("moved"),
        not next_edges_df.filter("moved").isEmpty(),
    )
