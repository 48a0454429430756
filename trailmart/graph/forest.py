"""Find the root of every node in a forest, and the connected components of a graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmart.plans.combine import union_all
from trailmart.plans.snapshots import self_contained, snapshot


def find_roots(nodes: DataFrame) -> DataFrame:
    """Return `node`, `root` and `hops` for a forest of `node` and `parent` (null for roots).

    Uses pointer jumping: each iteration replaces a node's ancestor with that ancestor's ancestor,
    so a chain of n nodes takes log n iterations. An iteration writes only the unresolved nodes.
    Nodes whose ancestors lead to a cycle or a missing node have no root and are dropped.
    """
    parent = F.col("parent")
    current = snapshot(
        nodes.select(
            "node",
            F.coalesce(parent, "node").alias("root"),
            parent.isNotNull().cast("int").alias("hops"),
            parent.isNull().alias("finished"),
        )
    )
    resolved: list[DataFrame] = []
    while _needs_another_pass(current):
        unresolved = current.filter("NOT finished")
        ancestors = union_all([*resolved, current]).toDF(
            "root", "next_root", "next_hops", "arrived"
        )
        resolved.append(current.filter("finished"))
        current = snapshot(
            unresolved.join(ancestors, "root").selectExpr(
                "node",
                "next_root AS root",
                "hops + next_hops AS hops",
                "arrived AS finished",
            )
        )
    return union_all([*resolved, current.filter("finished")]).drop("finished")


def _needs_another_pass(current: DataFrame) -> bool:
    """Check whether the last iteration resolved some, but not all, of its nodes.

    If an iteration resolves no nodes, no later iteration will either.
    """
    return not (
        current.filter("NOT finished").isEmpty() or current.filter("finished").isEmpty()
    )


@self_contained
def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of a two-column edge list with the smallest node in its `component`.

    Each iteration attaches every node to its smallest neighbour and contracts the resulting trees
    to their roots. The graph at least halves every two iterations, and fully contracted components
    are removed from it.
    """
    edges = snapshot(edges.toDF("one", "other"))
    labels = None
    while True:
        adjacency = edges.selectExpr(
            "stack(2, one, other, other, one) AS (node, neighbour)"
        )
        smaller_neighbour = F.when(
            F.col("neighbour") < F.col("node"), F.col("neighbour")
        )
        roots = find_roots(
            adjacency.groupBy("node").agg(F.min(smaller_neighbour).alias("parent"))
        ).drop("hops")
        labels = roots if labels is None else _relabel(labels, "root", roots)
        contracted_edges = _relabel(_relabel(edges, "one", roots), "other", roots)
        edges = snapshot(contracted_edges.filter("one != other").distinct())
        if edges.isEmpty():
            return labels.toDF("node", "component")


def _relabel(df: DataFrame, col_name: str, roots: DataFrame) -> DataFrame:
    joined = df.join(roots.toDF(col_name, "_root"), col_name, "left")
    return joined.withColumn(col_name, F.coalesce("_root", col_name)).select(
        *df.columns
    )
