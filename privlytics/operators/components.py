"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from privlytics.session import fresh_path


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` of every node in ``links`` (``a``, ``b``, of one type).

    In each round every node moves to the neighbour that comes first in a random
    order, or stays if it is first itself, and nodes that meet become one.  That
    removes a fixed share of the nodes whatever the graph looks like, so the number
    of rounds grows with the logarithm of its size.  Links of a node to itself only
    name it.  Each round is written to the shared work folder.
    """
    spark = links.sparkSession
    folder = fresh_path(spark, "components")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    nodes = stored(links.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("component", F.col("node")), "nodes-0")
    links = stored(links.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links-0")
    step = 0
    while not links.isEmpty():
        step += 1
        turn = F.xxhash64("other", F.lit(step))
        both = links.select(F.explode(F.array(F.struct("a", F.col("b").alias("other")), F.struct(F.col("b").alias("a"), F.col("a").alias("other")),
                                              F.struct("a", F.col("a").alias("other")), F.struct(F.col("b").alias("a"), F.col("b").alias("other")))).alias("x")).select("x.*")
        moves = stored(both.groupBy(F.col("a").alias("at")).agg(F.min(F.struct(turn.alias("turn"), "other"))["other"].alias("to")), f"moves-{step}")
        nodes = stored(nodes.join(moves, nodes["component"] == moves["at"], "left").select(
            "node", F.coalesce("to", "component").alias("component")), f"nodes-{step}")
        one = links.join(moves, links["a"] == moves["at"]).select(F.col("to").alias("c"), "b")
        two = one.join(moves, one["b"] == moves["at"]).select("c", F.col("to").alias("d"))
        links = stored(two.where("c != d").select(F.least("c", "d").alias("a"), F.greatest("c", "d").alias("b")).distinct(), f"links-{step}")
    return nodes
