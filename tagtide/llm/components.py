"""Connected components of a link table, with every step a grouped minimum and a join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from each linked id: (id, component), for links (a, b) of bigint ids.

    Alternates two steps until nothing changes: each node hands its larger neighbours to its smallest one,
    then its smaller neighbours. Both shrink every component towards a star around its smallest id, in a
    number of rounds that grows with the logarithm of its size. Links to oneself and repeated links are
    allowed; an id without a link to another one does not appear. No table of ids is copied to the driver.
    """
    edges = materialize(links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
                        .filter("high <> low").distinct())
    before = None
    while True:
        both = edges.select(F.col("high").alias("node"), F.col("low").alias("other")).union(
            edges.select(F.col("low").alias("node"), F.col("high").alias("other")))
        least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
        edges = (both.filter("other > node").join(least.hint("merge"), "node")
                 .select(F.col("other").alias("high"), F.col("least").alias("low")).distinct())
        least = edges.groupBy("high").agg(F.min("low").alias("least"))
        edges = edges.join(least.hint("merge"), "high").select(
            F.explode(F.array(F.struct("high", F.col("least").alias("low")),
                              F.struct(F.col("low").alias("high"), F.col("least").alias("low")))).alias("e")
        ).select("e.high", "e.low").filter("high <> low").distinct()
        edges = materialize(edges)
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("high").alias("id"), F.col("low").alias("component")).union(
                edges.select(F.col("low").alias("id"), F.col("low").alias("component"))).distinct()
        before = now
