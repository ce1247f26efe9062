"""Iterative graph algorithms on edge tables: connected components and the shares of a long random walk."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.session import written


def _smallest_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy(F.col("a").alias("hub")).agg(F.min("b").alias("low"))


def connected_components(edges: DataFrame, max_rounds: int = 60) -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)``; a component is named by its smallest node.

    Each round links every node's larger neighbours, then its smaller ones, to
    the smallest node next to it. Only pairs of ids move, a round's result is
    written to shared storage, and long chains shrink in logarithmically many
    rounds. Running out of rounds raises an error instead of a partial answer.
    """
    links = written(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    before = None
    for _ in range(max_rounds):
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = _smallest_neighbour(both).select("hub", F.least("hub", "low").alias("low"))
        large = both.join(low, both.a == low.hub).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.distinct()
        low = _smallest_neighbour(large)
        small = large.join(low, large.a == low.hub).select(
            F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e")
        )
        links = written(small.select("e.a", "e.b").where("a <> b").distinct(), "links")
        after = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == before:
            stars = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            return stars.unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = after
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")


def walk_shares(moves: DataFrame, damping: float = 0.85, tolerance: float = 1e-10, steps_at_once: int = 2, max_rounds: int = 100) -> DataFrame:
    """``(node, share)``: how much of an endless random walk each node of ``moves(a, b, n)`` gets.

    At each step the walk follows one of the ``n`` ways from ``a`` to ``b``, all
    equally likely, with probability ``damping``. Otherwise, and wherever no way
    leads on, it jumps to any node. Only one row per node and pair of nodes takes
    part. A round is one Spark job of a few steps, during which the share of jumps
    is held; rounds go on until the shares change by less than ``tolerance`` in total.
    """
    out = moves.groupBy("a").agg(F.sum("n").alias("ways"))
    pairs = moves.groupBy("a", "b").agg(F.sum("n").alias("n"))
    ways = written(pairs.join(out, "a").select("a", "b", (F.col("n") / F.col("ways") * damping).alias("p")), "ways")
    starts = ways.select(F.col("a").alias("node"), F.lit(True).alias("leads_on"))
    nodes = starts.unionByName(ways.select(F.col("b").alias("node"), F.lit(False).alias("leads_on")))
    nodes = written(nodes.groupBy("node").agg(F.max("leads_on").alias("leads_on")), "nodes")
    count, leading = nodes.agg(F.count("*"), F.count_if("leads_on")).first()
    shares, going = nodes.withColumn("share", F.lit(1 / max(count, 1))), leading / max(count, 1)
    for _ in range(max_rounds):
        after, jump = shares.withColumnRenamed("share", "before").withColumn("share", F.col("before")), F.lit((1 - damping * going) / max(count, 1))
        for _ in range(steps_at_once):
            came = ways.join(after.select("node", "share"), F.col("a") == F.col("node")).groupBy("b").agg(F.sum(F.col("p") * F.col("share")).alias("came"))
            after = after.join(came, F.col("node") == F.col("b"), "left").select(
                "node", "leads_on", "before", (F.coalesce("came", F.lit(0.0)) + jump).alias("share")
            )
        after = written(after, "shares")
        change, going = after.agg(F.sum(F.abs(F.col("share") - F.col("before"))), F.sum(F.when(F.col("leads_on"), F.col("share")))).first()
        shares, going = after.drop("before"), going or 0.0
        if (change or 0.0) < tolerance:
            return shares.select("node", "share")
    raise RuntimeError(f"shares did not settle in {max_rounds} rounds")
