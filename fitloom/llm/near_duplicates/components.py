"""Connected components by alternating star operations (Kiveris et al., SoCC 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fitloom.llm.frames import stored


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Find the minimum id in each component, given edges from a ``high`` id to a ``low`` id.

    Returns ``id`` and ``root`` for every non-root node. Each iteration is materialized to the
    shared directory. Its only join reads two plain scans, so Spark can split the skewed partition
    of a high-degree root.
    """
    edges = _with_parents(input_edges)
    while True:
        parents = edges.filter("low = parent").selectExpr(
            "high AS parent", "low AS grandparent"
        )
        with_grandparents = edges.join(parents, "parent", "left")
        if with_grandparents.filter(
            "low != parent OR grandparent IS NOT NULL"
        ).isEmpty():
            return edges.selectExpr("high AS id", "low AS root")
        # Attach each node and its other neighbours to its parent (the minimum neighbour), or to
        # its grandparent if it has one.
        edges = _with_parents(
            with_grandparents.selectExpr(
                "if(low = parent, high, low) AS high",
                "coalesce(grandparent, parent) AS low",
            )
        )


def relabel(df: DataFrame, roots: DataFrame, id_col: str) -> DataFrame:
    """Replace each id in ``id_col`` with the root of its component."""
    joined = df.join(roots.withColumnRenamed("id", id_col), id_col, "left")
    return joined.withColumn(id_col, F.coalesce("root", id_col)).drop("root")


def _with_parents(edges: DataFrame) -> DataFrame:
    parent = F.min("low").over(Window.partitionBy("high"))
    return stored(edges.select("high", "low").distinct().withColumn("parent", parent))
