"""Connected components of a link table, by star contraction.

Alternates two steps until nothing changes: every node hands its larger
neighbours, then its smaller ones, to its smallest neighbour. Trees flatten to stars
in a few rounds. Smallest neighbours come from partial aggregation and are written before
they are joined back, so a node with very many links is split between tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetra.llm.stored import stored


def components(links: DataFrame) -> DataFrame:
    """Per node with links (`a`, `b`, longs): `node` and `root`, the smallest node it is connected to."""
    stars = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    state = None
    while True:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("m")), "least-neighbours")
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        stars = stored(larger.distinct(), "links")
        least = stored(stars.groupBy("a").agg(F.min("b").alias("m")), "least-neighbours")
        smaller = stars.join(least, "a").select(F.explode(F.array(
            F.struct(F.col("a"), F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b"))))
            .alias("s")).select("s.*")
        stars = stored(smaller.where("a != b").distinct(), "links")
        now = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now
