"""How many orders a courier carries at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courierflow.operators.cleanse import CURATED_ORDERS_SQL

HOUR_US = 3_600_000_000


def stacked_deliveries(curated: DataFrame) -> DataFrame:
    """Per order: the courier's other orders under way at its pickup, and at some moment while it is under way.

    An order is under way from its pickup up to, but not including, its delivery.
    Nothing is paired: the orders under way at a moment are those picked up by then
    less those delivered by then, and both are running counts.  Counts run within a
    courier's hour and start from the totals of the hours before, so a courier with
    very many orders is spread over many tasks.
    """
    orders = curated.select("order_id", "driver_id", "delivery_time_min", "is_late",
                            F.unix_micros("time_picked").alias("_from"), F.unix_micros("time_delivered").alias("_to"))
    moving = F.col("_to") > F.col("_from")
    mark = [F.struct(F.col(at).alias("at"), F.lit(at == "_from").alias("pickup"),
                     (moving & F.lit(at == "_from")).cast("int").alias("start"),
                     (moving & F.lit(at == "_to")).cast("int").alias("end")) for at in ("_from", "_to")]
    marks = (orders.withColumn("_moving", moving).withColumn("m", F.explode(F.array(*mark)))
             .select("order_id", "driver_id", "delivery_time_min", "is_late", "_moving", "m.*")
             .withColumn("hour", F.floor(F.col("at") / HOUR_US)))

    earlier = Window.partitionBy("driver_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = (marks.groupBy("driver_id", "hour").agg(F.sum("start").alias("starts"), F.sum("end").alias("ends"))
             .select("driver_id", "hour", F.coalesce(F.sum("starts").over(earlier), F.lit(0)).alias("starts"),
                     F.coalesce(F.sum("ends").over(earlier), F.lit(0)).alias("ends")))
    in_hour = Window.partitionBy("driver_id", "hour").orderBy("at")
    up_to_now, before_now = (in_hour.rangeBetween(Window.unboundedPreceding, last) for last in (0, -1))
    counted = (marks.withColumns({"_started": F.sum("start").over(up_to_now), "_ended": F.sum("end").over(up_to_now),
                                  "_started_before": F.coalesce(F.sum("start").over(before_now), F.lit(0))})
               .join(hours, ["driver_id", "hour"])
               .select("order_id", "driver_id", "delivery_time_min", "is_late", "_moving", "pickup",
                       (F.col("starts") + F.col("_started")).alias("started"), (F.col("ends") + F.col("_ended")).alias("ended"),
                       (F.col("starts") + F.col("_started_before")).alias("started_before")))

    def at(pickup: bool, column: str):
        return F.max(F.when(F.col("pickup") == pickup, F.col(column)))

    def others(count):  # the order itself is among those counted
        return F.when(F.first("_moving"), count - 1).otherwise(0).cast("bigint")

    return counted.groupBy("order_id").agg(
        F.first("driver_id").alias("driver_id"),
        others(at(True, "started") - at(True, "ended")).alias("carried_at_pickup"),
        others(at(False, "started_before") - at(True, "ended")).alias("overlapping_orders"),
        F.first("delivery_time_min").alias("delivery_time_min"), F.first("is_late").alias("is_late"))


# DuckDB statement over ``raw_orders``: the same counts from pairs of a courier's orders.
STACKED_DELIVERIES_SQL = f"""
WITH o AS (SELECT * FROM ({CURATED_ORDERS_SQL})),
moving AS (SELECT * FROM o WHERE time_delivered > time_picked)
SELECT o.order_id, o.driver_id,
       count(p.order_id) FILTER (WHERE p.time_picked <= o.time_picked) AS carried_at_pickup,
       count(p.order_id) AS overlapping_orders, o.delivery_time_min, o.is_late
FROM o LEFT JOIN moving p ON o.driver_id = p.driver_id AND o.order_id <> p.order_id AND o.time_delivered > o.time_picked
  AND p.time_picked < o.time_delivered AND p.time_delivered > o.time_picked
GROUP BY ALL
"""
