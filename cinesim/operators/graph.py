"""Connected components of a graph of numbered nodes.

Alternating large-star and small-star steps (Kiveris and others, 2014).  A
large-star step links every node's larger neighbours to the smallest node that
it knows; a small-star step does so for its smaller neighbours and itself.
Both keep the components, and repeated they turn each component into a star
around its smallest node, in a number of rounds that grows with the square of
the logarithm of the number of nodes even for long paths.

The only joins are of edges to one row per node, so a node with very many edges
can be split among tasks.  Every round's edges are written to the work folder
and read back, so a lost executor recomputes at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinesim.sources.store import write_table


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m"))
    return both.join(least, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.least("m", "u").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Edges run from the larger node ``u`` to the smaller ``v``, as the large-star step leaves them."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    lower = edges.join(least, "u").where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return lower.unionByName(least.select("u", F.col("m").alias("v"))).distinct()


def component_roots(edges: DataFrame, work_dir: str) -> DataFrame:
    """``node, root`` for every node that has an edge to another and isn't the smallest of its component.

    ``edges`` has two columns of node numbers; direction, repeats, loops and nulls don't matter.
    """
    a, b = edges.columns
    linked = edges.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct()
    current, before, turn = write_table(linked, f"{work_dir}/edges-0"), None, 0
    while True:
        seen = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if tuple(seen) == before or seen[0] == 0:
            return current.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before, turn = tuple(seen), turn + 1
        current = write_table(_small_star(_large_star(current)), f"{work_dir}/edges-{turn}")


def connected_components(nodes: DataFrame, edges: DataFrame, work_dir: str) -> DataFrame:
    """``pos, component, size`` for every node; ``component`` is the smallest position in it.

    ``nodes`` has a ``pos`` column; ``edges`` has ``src, dst`` (either direction).
    """
    roots = component_roots(edges.select("src", "dst"), work_dir)
    labels = nodes.select("pos").join(roots.withColumnRenamed("node", "pos"), "pos", "left").select("pos", F.coalesce("root", "pos").alias("component"))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).cast("long").alias("size"))
    return labels.join(sizes, "component").select("pos", "component", "size")
