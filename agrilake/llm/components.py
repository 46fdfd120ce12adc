"""Connected components of links between rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agrilake.sources.storage import written


def _summary(links: DataFrame) -> tuple:
    row = links.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(high, low))")).first()
    return tuple(row)


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node, component`` for every linked node, the component being its smallest node.

    Links turn into stars in rounds: first every node's larger neighbours, then its smaller
    ones, are tied to the smallest node beside it, until nothing changes. Each round costs two
    joins on the nodes, and the number of rounds grows with the logarithm of the longest chain.
    A node with very many neighbours is only ever the many side of a join. Spark splits such a
    side when both sides come straight from a shuffle, so the smallest nodes are written first.
    """
    low, high = F.least(a, b).alias("low"), F.greatest(a, b).alias("high")
    links = written(links.where(F.col(a) != F.col(b)).select(high, low).distinct())
    before = None
    while (now := _summary(links)) != before and now[0]:
        before = now
        both = links.select(F.col("high").alias("node"), F.col("low").alias("other")).union(
            links.select(F.col("low"), F.col("high"))
        )
        least = written(both.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("least")))
        larger = both.where("other > node").join(least, "node")
        links = written(larger.select(F.col("other").alias("high"), F.col("least").alias("low")).distinct())
        least = written(links.groupBy("high").agg(F.min("low").alias("least")))
        tied = links.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        links = written(tied.union(least.select("high", F.col("least").alias("low"))).distinct())
    roots = links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).union(roots)
