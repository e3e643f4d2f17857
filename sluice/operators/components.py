"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.session import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (columns ``a`` and ``b``, one orderable type) with the
    smallest node of its component: columns ``node`` and ``component``.

    Alternates two steps until the edges no longer change (Kiveris et al., "Connected Components
    in MapReduce and Beyond"). The first links the larger neighbours of every node to its
    smallest neighbour, the second links every node and its smaller neighbours to the smallest of
    them. Path lengths shrink by about half each time, so a long chain takes few rounds. Every
    step is an aggregation and a join; both sides of the join are stored tables, so that adaptive
    execution can split the rows of a node with very many neighbours.

    Edges with a null end and loops link nothing and are left out.
    """
    links = edges.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
    links = stored(links.where("a IS NOT NULL AND b IS NOT NULL AND a <> b").distinct(), "links")
    state = _state(links)
    while state[0]:
        links = _link_to_smallest(links, links.union(links.select("low", "high")))
        links = _link_to_smallest(links.select(F.col("high").alias("low"), F.col("low").alias("high")), links)
        before, state = state, _state(links)
        if state == before:
            break
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        links.select("low", "low").distinct()
    )


def _link_to_smallest(links: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Link the ``high`` end of each link to the smallest neighbour of its ``low`` end, and that
    end itself too. ``neighbours`` lists each node (``high``) with a neighbour (``low``)."""
    smallest = neighbours.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("smallest"))
    smallest = stored(smallest.select("node", F.least("node", "smallest").alias("smallest")), "smallest")
    moved = links.join(smallest, links["low"] == smallest["node"]).select(F.col("high"), F.col("smallest").alias("low"))
    moved = moved.union(smallest.select(F.col("node").alias("high"), F.col("smallest").alias("low")))
    return stored(moved.where("high <> low").distinct(), "links")


def _state(links: DataFrame) -> tuple:
    """A number of links and a sum over them that tells one set of links from another."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())
