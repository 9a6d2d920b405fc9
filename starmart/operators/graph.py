"""Connected components of a graph held as DataFrames of vertices and edges.

Rounds alternate between two steps that replace edges without changing what is
connected: every vertex sends its larger neighbours, then its smaller ones, to
the smallest vertex next to it.  Chains halve with each round, and the rounds
end when nothing changes: each component is then a star around its smallest
vertex.  Both steps are groupings and joins, so a vertex with very many
neighbours is never gathered in one task.  Every round is written to the shared
folder, which keeps lineage short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import store


def group_edges(members: DataFrame, group: str, vertex: str) -> DataFrame:
    """Link all vertices of each group through its smallest vertex: one edge per member.

    Star-shaped edges keep the components of "same group" links without
    emitting every pair within a group.
    """
    firsts = members.groupBy(group).agg(F.min(vertex).alias("__root"))
    return (
        members.join(firsts, group)
        .where(F.col(vertex) != F.col("__root"))
        .select(F.col(vertex).alias("src"), F.col("__root").alias("dst"))
        .distinct()
    )


def connected_components(vertices: DataFrame, edges: DataFrame, vertex: str = "id") -> DataFrame:
    """``vertex`` and ``component``: the smallest vertex reachable from it.

    ``edges`` has columns ``src`` and ``dst`` (undirected).  Vertices without
    edges are their own component.
    """
    stars = component_stars(edges)
    return (
        vertices.select(vertex)
        .distinct()
        .join(stars.withColumnRenamed("src", vertex), vertex, "left")
        .select(vertex, F.coalesce("dst", vertex).alias("component"))
    )


def component_stars(edges: DataFrame) -> DataFrame:
    """One edge from every linked vertex ``src`` to the smallest vertex ``dst`` of its component.

    The smallest vertices themselves have no row.  Edges that are NULL at an
    end, or join a vertex to itself, are ignored.
    """
    src, dst = F.col("src"), F.col("dst")
    links = store(
        edges.where(src != dst).select(F.greatest(src, dst).alias("src"), F.least(src, dst).alias("dst")).distinct(),
        "component-links",
    )
    before = None
    while True:
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return links
        before = now
        # Larger neighbours move to the smallest vertex around.
        both = links.union(links.select("dst", "src"))
        least = both.groupBy("src").agg(F.least(F.min("dst"), "src").alias("low"))
        links = both.join(least, "src").where(dst > src).select(dst.alias("src"), F.col("low").alias("dst")).distinct()
        # Then so do the vertex itself and its smaller neighbours.
        least = links.groupBy("src").agg(F.min("dst").alias("low"))
        moved = links.join(least, "src").where(dst != F.col("low")).select(dst.alias("src"), F.col("low").alias("dst"))
        links = store(moved.union(least.select("src", "low")).distinct(), "component-links")
