"""Connected components of a graph given as an edge table.

Each round points every node at its smallest neighbour, follows the pointers
to their ends and merges each pointer tree into one node. At least half of the
nodes that still have edges vanish per round and following doubles its reach
with every step, so the number of jobs grows with the logarithm of the longest
chain. The loop ends when no edge is left; nothing limits the rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraglens.session import stored


def _double(pointers: DataFrame) -> DataFrame:
    """Every pointer moved on by as many steps as pointers reach now; ``on`` tells whether it moved."""
    onward = pointers.select(F.col("node").alias("mid"), F.col("to").alias("end"))
    return (pointers.join(onward, F.col("to") == F.col("mid"), "left")
            .select("node", F.coalesce("end", "to").alias("to"), F.col("end").isNotNull().alias("on")))


def _follow(pointers: DataFrame) -> DataFrame:
    """(node, to) with every pointer moved on to the end of its chain."""
    while True:
        moved = stored(_double(_double(pointers)))
        pointers = moved.select("node", "to")
        if moved.filter("on").isEmpty():
            return pointers


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges``, whose first two columns are its ends.

    A component is named by its smallest node. Edges with a null end are
    ignored; a node whose only edge is to itself is a component of its own.
    """
    a, b = (F.col(f"`{name}`") for name in edges.columns[:2])
    edges = stored(edges.filter(a.isNotNull() & b.isNotNull())
                 .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).distinct())
    nodes = edges.select("node").union(edges.select("other")).distinct()
    edges = edges.filter("node <> other")
    names = None
    while not edges.isEmpty():
        ends = _follow(stored(edges.groupBy("node").agg(F.min("other").alias("to"))))
        if names is None:
            names = ends
        else:
            later = ends.select(F.col("node").alias("mid"), F.col("to").alias("end"))
            names = stored(names.join(later, F.col("to") == F.col("mid"), "left")
                         .select("node", F.coalesce("end", "to").alias("to")).unionByName(ends))
        first = ends.select(F.col("node").alias("n1"), F.col("to").alias("t1"))
        second = ends.select(F.col("node").alias("n2"), F.col("to").alias("t2"))
        x, y = F.coalesce("t1", "node"), F.coalesce("t2", "other")
        edges = stored(edges.join(first, F.col("node") == F.col("n1"), "left")
                     .join(second, F.col("other") == F.col("n2"), "left")
                     .select(F.greatest(x, y).alias("node"), F.least(x, y).alias("other"))
                     .filter("node <> other").distinct())
    if names is None:
        return nodes.select("node", F.col("node").alias("component"))
    return (nodes.join(names.withColumnRenamed("node", "named"), F.col("node") == F.col("named"), "left")
            .select("node", F.coalesce("to", "node").alias("component")))
