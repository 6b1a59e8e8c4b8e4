"""Connected components of a graph of document ids, using hooking and pointer jumping."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorelake.llm.frames import ScratchSpace
from scorelake.operators.rows import lookup_join


def connected_components(pairs: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return (doc_id, component_id) for every linked document except each component's root, which is its smallest id.

    ``pairs`` is an edge list with two id columns, and ``component_id`` is the root's id. In each iteration, a node
    keeps only the edge to its smallest neighbour and reattaches its other smaller neighbours to that one. Every edge
    is then redirected to its target's parent. This repeats until every component is a star.
    """
    input_edges = pairs.toDF("one", "other").filter("one != other")
    edges = scratch.stage(
        input_edges.selectExpr(
            "greatest(one, other) AS node", "least(one, other) AS target"
        ).distinct()
    )
    while True:
        parents = scratch.stage(
            edges.groupBy("node").agg(F.min("target").alias("parent"))
        )
        hooked_edges = lookup_join(
            edges.select("node", "target"), parents, ["node"]
        ).selectExpr(
            "if(target = parent, node, target) AS node",
            "parent AS target",
            "target != parent AS moved",
        )
        shortcut_edges = lookup_join(
            hooked_edges, parents.toDF("target", "parent"), ["target"], "left"
        ).selectExpr(
            "node",
            "coalesce(parent, target) AS target",
            "moved OR parent IS NOT NULL AS moved",
        )
        edges = scratch.stage(
            shortcut_edges.groupBy("node", "target").agg(
                F.bool_or("moved").alias("moved")
            )
        )
        if edges.filter("moved").isEmpty():
            return edges.selectExpr("node AS doc_id", "target AS component_id")
