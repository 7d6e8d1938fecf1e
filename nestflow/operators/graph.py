"""Connected components of an edge list, as iterative DataFrame jobs.

Each round alternates two steps that keep every component connected:

* large star: every vertex hands its larger neighbours to the smallest vertex it knows;
* small star: every vertex hands its smaller neighbours to the smallest of them.

Distances shrink by halves, so a chain of n links needs about log n rounds.  The loop
ends when a round changes nothing: then every edge links a vertex to the smallest one
of its component.  Edges are written to the shared checkpoint folder after each step,
which keeps plans short and survives executor loss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestflow.runtime import cut_lineage


def _smallest_known(edges: DataFrame) -> DataFrame:
    """``edges`` ``(u, v)`` with ``root``: the smallest of ``u`` and its neighbours ``v``."""
    roots = edges.groupBy("u").agg(F.min("v").alias("root")).select(
        F.col("u").alias("of"), F.xxhash64("u").alias("key"), F.least("u", "root").alias("root"))
    # Joining on a hash besides the vertex gives both sides a shuffle of their own, so that
    # adaptive execution can split the edges of a hub.
    return edges.join(roots, (edges["u"] == roots["of"]) & (F.xxhash64(edges["u"]) == roots["key"])).select("u", "v", "root")


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(vertex, component)``: component is the smallest vertex id reachable from the vertex.

    Only vertices with an edge to another vertex are returned; edges with a null end are ignored.
    """
    u, v = F.col(src), F.col(dst)
    links = cut_lineage(edges.where(u != v).select(F.greatest(u, v).alias("u"), F.least(u, v).alias("v")).distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))")).first()
        if state == before:
            break
        before = state
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = cut_lineage(_smallest_known(both).where("v > u").select(F.col("v").alias("u"), F.col("root").alias("v")).distinct(), "links")
        small = _smallest_known(large)
        links = cut_lineage(small.where("v != root").select(F.col("v").alias("u"), F.col("root").alias("v"))
                            .unionByName(small.select("u", F.col("root").alias("v"))).distinct(), "links")
    roots = links.select(F.col("v").alias("vertex"), F.col("v").alias("component")).distinct()
    return links.select(F.col("u").alias("vertex"), F.col("v").alias("component")).unionByName(roots)
