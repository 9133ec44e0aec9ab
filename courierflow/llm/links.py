"""Groups of linked ids, found without gathering links in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courierflow.session import checkpoint_root


def linked_groups(links: DataFrame) -> DataFrame:
    """Every id that occurs in ``links(a, b)`` with the smallest id that it reaches: ``(id, component)``.

    Alternates two steps until nothing changes: each id hands its larger
    neighbours to its smallest one, then each id joins its smaller neighbours
    to the smallest of them.  Chains shrink to stars in a number of steps that
    grows with the logarithm of their length.  Links are only ever grouped by
    minimum, so an id with very many neighbours is no burden to one task.
    Links to null or from an id to itself say nothing and are passed over.
    """
    checkpoint_root(links.sparkSession)
    stars = (links.where("a <> b")
             .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    before = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        both = stars.union(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low"))
        larger = (both.join(lowest, "a").where("b > a")
                  .select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct())
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        stars = (larger.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .union(lowest).distinct().checkpoint())
    roots = stars.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return stars.select(F.col("a").alias("id"), F.col("b").alias("component")).union(roots)
