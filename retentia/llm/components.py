"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentia.llm import text as T

ROWS_PER_FILE = 200_000


def components(edges: DataFrame) -> DataFrame:
    """Rows (node, component) for the nodes of ``edges`` (a, b); a component is named by its smallest node.

    Alternates two steps until every component is a star around its smallest
    node: every node sends its larger neighbours to its smallest one, then its
    smaller neighbours. That takes a number of steps that grows with the
    logarithm of the graph, and none for links that are stars already. Each
    node's smallest neighbour is stored before it is joined back, so Spark can
    split the join at nodes with very many links. No edges give no rows; loops
    and repeated edges do no harm.
    """
    ends = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    links = T.stored(edges.where("a <> b").select(*ends).distinct())
    while not _stars(links):
        # The links never grow in number, so their count tells how many tasks and files a step is worth.
        files = 1 + links.count() // ROWS_PER_FILE
        links = links.coalesce(files)
        both = _both(links)
        least = T.stored(both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least")).coalesce(files))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = T.stored(large.where("a <> b").distinct().coalesce(files))
        least = T.stored(large.groupBy("a").agg(F.min("b").alias("least")).coalesce(files))
        small = large.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = T.stored(small.union(least.select("a", "least")).where("a <> b").distinct().coalesce(files))
    nodes = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.union(links.select("b", "b").distinct())


def _stars(links: DataFrame) -> bool:
    """Whether each node of the links (a larger than b) is either a centre, or a leaf with one link."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("up")).union(links.select("b", F.lit(0)))
    nodes = ends.groupBy("node").agg(F.sum("up").alias("ups"), F.count("*").alias("all"))
    return nodes.where("ups > 1 or ups = 1 and all > 1").isEmpty()


def _both(links: DataFrame) -> DataFrame:
    return links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
