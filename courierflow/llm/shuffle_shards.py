"""Reproducible shuffle of a table into shards, with a place for every row that can be computed.

The rows are numbered in the order of their ids.  A Feistel network permutes the
numbers: it is one-to-one by construction, needs no shuffle of its own, and runs
backwards as well.  A number that leaves the range is permuted again until it is
back in it (cycle walking).  Everything is plain column expressions.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courierflow.operators.keys import assign_dense_keys

ROUNDS = 6


def _sides(rows: int) -> tuple[int, int]:
    """Two factors whose product is at least ``rows``, and less than that plus its square root."""
    left = max(1, isqrt(max(rows - 1, 0)) + 1)
    return left, max(1, -(-rows // left))


def permute_once(number: Column, rows: int, seed: int) -> Column:
    """One pass of the network over ``0 .. left * right - 1``."""
    left, right = _sides(rows)

    def mixed(value: Column, round_number: Column, size: int) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), round_number, value), F.lit(size))

    def step(pair: Column, i: Column) -> Column:
        high = F.when(i % 2 == 0, F.pmod(pair["high"] + mixed(pair["low"], i, left), F.lit(left))).otherwise(pair["high"])
        low = F.when(i % 2 == 1, F.pmod(pair["low"] + mixed(pair["high"], i, right), F.lit(right))).otherwise(pair["low"])
        return F.struct(high.cast("bigint").alias("high"), low.cast("bigint").alias("low"))

    start = F.struct(F.floor(number / right).cast("bigint").alias("high"), F.pmod(number, F.lit(right)).cast("bigint").alias("low"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, step, lambda p: p["high"] * right + p["low"])


def longest_walk(spark: SparkSession, rows: int, seed: int) -> int:
    """How often a number can leave ``0 .. rows - 1`` in a row.

    A walk only passes numbers outside the range, of which there are fewer than
    the square root of ``rows``; they are walked here until all are back.
    """
    if not rows:
        return 0
    left, right = _sides(rows)
    outside, steps = spark.range(rows, left * right).select(F.col("id").alias("number")), 0
    while outside.count():
        outside = outside.select(permute_once(F.col("number"), rows, seed).alias("number")).where(f"number >= {rows}")
        steps += 1
    return steps


def assign_shards(table: DataFrame, order_by: list[str], shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` (0 to ``shards - 1``) and ``slot`` (0, 1, ... in each shard) to every row.

    Shards differ by one row at most.  The same rows, seed and number of shards
    give the same places in any partitioning; rows that are equal in ``order_by``
    may swap theirs.  Nulls come first in the order.  An empty table stays empty.
    Columns named ``shard`` or ``slot`` are replaced.
    """
    table = table.drop("shard", "slot")
    numbered = assign_dense_keys(table, order_by, "_number", start=0)
    rows = table.count()
    place = permute_once(F.col("_number"), rows, seed)
    for _ in range(longest_walk(table.sparkSession, rows, seed)):
        numbered = numbered.withColumn("_number", place)
        place = F.when(F.col("_number") < rows, F.col("_number")).otherwise(permute_once(F.col("_number"), rows, seed))
    return (numbered.withColumn("_number", place)
            .withColumn("shard", F.pmod("_number", F.lit(shards)).cast("int"))
            .withColumn("slot", F.floor(F.col("_number") / shards).cast("bigint")).drop("_number"))
