"""Dense surrogate keys without a single-task global sort.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead the members are range-partitioned on the natural key and sorted within
each partition, so partition ``p`` holds a contiguous, ordered slice of keys.
A member's key is then ``start + rows in partitions before p + its position
in p``.  The per-partition row counts form a table with one row per partition,
which is the only thing broadcast.  The positioned rows are checkpointed to the
shared checkpoint folder first: that fixes the range boundaries (which come
from sampling) so both uses of the rows agree, and it survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_POSITION_BITS = 33  # monotonically_increasing_id = partition index << 33 | row index


def assign_dense_keys(members: DataFrame, order_by: list[str], key_col: str,
                      start: int | Column = 1, num_partitions: int | None = None) -> DataFrame:
    """Add ``key_col`` numbering the rows start, start+1, ... in ascending ``order_by`` order.

    ``members`` must be unique on ``order_by``.  Strings order by code point,
    nulls first.  ``start`` may be a literal or a one-value Column such as
    ``max(existing key) + 1`` supplied through a join.
    """
    spark = members.sparkSession
    from courierflow.session import checkpoint_root

    checkpoint_root(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordering = [F.col(c).asc_nulls_first() for c in order_by]
    positioned = (members
                  .repartitionByRange(n, *ordering)
                  .sortWithinPartitions(*ordering)
                  .withColumn("_pos", F.monotonically_increasing_id())
                  .checkpoint(eager=True))
    located = positioned.select(
        "*",
        F.shiftright("_pos", _POSITION_BITS).alias("_part"),
        F.col("_pos").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1)).alias("_idx"),
    ).drop("_pos")
    sizes = located.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    start_col = start if isinstance(start, Column) else F.lit(start)
    # One row per partition: a bounded broadcast.
    return (located.join(F.broadcast(offsets), "_part")
            .withColumn(key_col, (start_col + F.col("_offset") + F.col("_idx")).cast("bigint"))
            .drop("_part", "_idx", "_offset"))
