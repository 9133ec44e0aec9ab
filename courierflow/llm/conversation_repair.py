"""Find broken turns in conversations and repair them at the least cost.

A sound conversation is empty, or an optional system message followed by pairs of a
user's and an assistant's message.  Spark finds each message's fault and puts the
messages of a conversation side by side; only a string with one letter per message
goes to Python, where ``turn_repair`` chooses the edits.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courierflow.llm.turn_repair import Repairs, edited_turns
from courierflow.llm.workers import prepare_workers

BLANKS = " \t\n\v\f\r"
_REPAIR = T.StructType([
    T.StructField("cost", T.LongType()), T.StructField("audit", T.StringType()),
    T.StructField("sources", T.ArrayType(T.IntegerType())), T.StructField("roles", T.ArrayType(T.StringType()))])


@F.pandas_udf(_REPAIR)
def _cheapest_repair(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    repairs = Repairs()
    for kinds in batches:
        found = repairs.cheapest(kinds)
        rows = [(*found[k], *edited_turns(k, found[k][1])) for k in kinds]
        yield pd.DataFrame(rows, columns=["cost", "audit", "sources", "roles"])


def _fault(text: Column, times_seen: Column) -> Column:
    said = F.rtrim(text, F.lit(BLANKS))
    return (F.when(said == "", "blank").when(times_seen > 1, "duplicate")
            .when(~F.right(said, F.lit(1)).isin(".", "!", "?"), "truncated"))


def repair_conversations(messages: DataFrame) -> DataFrame:
    """Audit and repair every conversation of ``messages(conv_id, turn, role, text)``.

    Messages are taken by turn, null first, and equal turns by role and text; a
    null role or text is an empty one.  A message has one fault at most: ``blank``
    (nothing but white space), ``duplicate`` (the same role and text came before)
    or ``truncated`` (no full stop, exclamation or question mark at its end).

    Returns per conversation the number of each fault; ``gaps``, turn numbers
    missing between the first and the last; ``illegal``, neighbours whose roles
    can't follow each other; ``cost`` and ``audit`` of the cheapest edits; and
    ``repaired``, the resulting list of ``(role, text)``.  The audit has a letter
    per edit: K keeps a message, R gives it the role of user or assistant (3), D
    deletes it (4), I inserts an empty one (3).  Blank and duplicate messages must
    go, and each truncated one that stays costs 3.  Roles count by their first
    letter.  All messages without a ``conv_id`` are one conversation.  A
    conversation is held in memory as a whole.
    """
    prepare_workers(messages.sparkSession)
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first()))
    kind = F.when(F.left("role", F.lit(1)).isin("s", "u", "a"), F.left("role", F.lit(1))).otherwise("o")
    rows = (messages.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                            F.coalesce("text", F.lit("")).alias("text"))
            .repartition("conv_id")
            .withColumn("seen", seen).withColumn("fault", _fault(F.col("text"), F.col("seen")))
            .withColumn("kind", F.when(F.col("fault").isin("blank", "duplicate"), "x")
                        .when(F.col("fault") == "truncated", F.upper(kind)).otherwise(kind)))
    place = F.struct(F.col("turn").isNotNull().alias("numbered"), "turn", "role", "text", "seen", "fault", "kind")
    gathered = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(place)).alias("m"))
    repaired = gathered.withColumn("repair", _cheapest_repair(F.array_join("m.kind", "")))

    def faults(name: str) -> Column:
        return F.size(F.filter("m", lambda m: m["fault"] == name)).cast("bigint").alias(name)

    turns = F.filter("m.turn", lambda turn: turn.isNotNull())
    gaps = F.array_max(turns) - F.array_min(turns) + 1 - F.size(F.array_distinct(turns))
    speakers = F.transform("m.role", lambda role: F.left(role, F.lit(1)))
    following = F.slice(speakers, F.lit(2), F.size(speakers))
    neighbours = F.zip_with(F.slice(speakers, F.lit(1), F.size(speakers) - 1), following, lambda a, b: F.concat(a, b))
    edited = F.zip_with("repair.sources", "repair.roles", lambda source, role: F.struct(
        F.coalesce(role, F.get("m.role", source)).alias("role"),
        F.coalesce(F.get("m.text", source), F.lit("")).alias("text")))
    return repaired.select(
        "conv_id", F.coalesce(gaps, F.lit(0)).cast("bigint").alias("gaps"), *map(faults, ("blank", "duplicate", "truncated")),
        F.size(F.filter(neighbours, lambda pair: ~pair.isin("su", "ua", "au"))).cast("bigint").alias("illegal"),
        "repair.cost", "repair.audit", edited.alias("repaired"))
