"""Connected components of a graph of links, kept distributed throughout."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flockscope.operators.skew import skew_split_join
from flockscope.session import work_root


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``(node, component)`` for every node that has a link; a component is named by its smallest node.

    ``left`` and ``right`` are columns of one type that sorts, such as numbers or text; null ends
    and links of a node to itself are ignored. Each round links every node's neighbours to the
    smallest of them, first the larger ones, then the smaller ones, until every
    component is a star around its smallest node: the number of rounds grows with the logarithm of the longest
    chain, and the number of links never grows. Every round is checkpointed in
    the folder that all executors share. A node with many neighbours, as the smallest of a large
    component is in the end, has them spread over many tasks.
    """
    work_root(links.sparkSession)
    pairs = (
        links.select(F.greatest(left, right).alias("node"), F.least(left, right).alias("to"))
        .where("node > to")
        .distinct()
        .checkpoint()
    )
    partitions = int(links.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    while True:
        count, most, unsettled = _shape(pairs)
        if not unsettled:
            break
        share = max(1000, count // partitions)
        # No round gives a node more smaller neighbours than it has neighbours now, so one look serves both steps.
        hot_over = share if most > share else None
        pairs = _link_smaller(_link_larger(pairs, hot_over), hot_over).checkpoint()
    roots = pairs.select(F.col("to").alias("node"), F.col("to").alias("component")).distinct()
    return pairs.select("node", F.col("to").alias("component")).unionByName(roots)


def _both_ways(pairs: DataFrame) -> DataFrame:
    ends = pairs.select(F.posexplode(F.array("node", "to")).alias("end", "node"), F.array("to", "node").alias("others"))
    return ends.select("node", F.get("others", "end").alias("to"))


def _shape(pairs: DataFrame) -> tuple[int, int, int]:
    """Number of links, the most neighbours of a node, and how many nodes keep their component from being a star."""
    nodes = _both_ways(pairs).groupBy("node").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("to") < F.col("node")).alias("smaller"))
    # Around the smallest node of a star, all others have no neighbour but that one.
    row = nodes.agg(F.sum("smaller"), F.max("n"), F.count_if((F.col("smaller") > 0) & (F.col("n") > 1))).first()
    return row[0] or 0, row[1] or 0, row[2]


def _with_least(links: DataFrame, hot_over: int | None) -> DataFrame:
    """``links`` with the smallest ``to`` of their node as ``low``; nodes with more than ``hot_over`` links are spread over tasks."""
    if hot_over is None:
        return links.withColumn("low", F.min("to").over(Window.partitionBy("node")))
    least = links.groupBy("node").agg(F.min("to").alias("low"), F.count(F.lit(1)).alias("n"))
    hot = least.where(F.col("n") > hot_over).select(F.col("node").alias("hot_key"), F.ceil(F.col("n") / hot_over).cast("int").alias("splits"))
    return skew_split_join(links, least.select(F.col("node").alias("_node"), "low"), "node", "_node", hot)


def _link_larger(pairs: DataFrame, hot_over: int | None) -> DataFrame:
    """Link each node's larger neighbours to the smallest node among the node and its neighbours."""
    larger = _with_least(_both_ways(pairs), hot_over).where("to > node")
    return larger.select(F.col("to").alias("node"), F.least("node", "low").alias("to")).distinct()


def _link_smaller(pairs: DataFrame, hot_over: int | None) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    ends = _with_least(pairs, hot_over).select(F.explode(F.array("node", "to")).alias("node"), F.col("low").alias("to"))
    return ends.where("node > to").distinct()
