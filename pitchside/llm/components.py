"""Connected components of a large graph by alternating large-star and small-star steps.

Both steps only ever look at a node's smallest neighbour, which a partial
aggregate finds before the shuffle, so a node with very many neighbours never
gathers them in one task. The links of each round are stored in the session's
shared checkpoint folder: a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.llm.stored import stored


def _large_star(links: DataFrame) -> DataFrame:
    """Ties every larger neighbour of a node to the smallest one of node and neighbours."""
    both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    smallest = both.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least"))
    smallest = smallest.withColumn("least", F.least("node", "least"))
    return (links.join(smallest, links.low == smallest.node)
            .select("high", F.col("least").alias("low")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Ties a node and its smaller neighbours to the smallest of them."""
    smallest = links.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least"))
    moved = (links.join(smallest, links.high == smallest.node)
             .where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low")))
    return moved.unionByName(smallest.select(F.col("node").alias("high"), F.col("least").alias("low"))).distinct()


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every linked node.

    ``a`` and ``b`` name the two ends; direction, repeats and self-links make no
    difference, and a node that is linked with nothing but itself has no row.
    Links with a null end are ignored. No links give an empty result.
    """
    links = stored(links.where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
                   .select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct(), "links")
    state = None
    while True:
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if now == state or not now[0]:
            break
        state, links = now, stored(_small_star(_large_star(links)), "links")
    return (links.select(F.col("high").alias("node"), F.col("low").alias("component"))
            .unionByName(links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()))
