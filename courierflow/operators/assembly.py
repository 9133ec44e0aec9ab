"""Assembly of completed orders from status events, as a batch fold.

Per order the records are folded in arrival order (broker_time,
topic_partition, msg_offset).  The open state holds, per status among placed,
picked and delivered, the record with the greatest event time so far (a later
arrival wins ties).  As soon as all three are held one completion is emitted
and the state is emptied, so a full replay completes again and a lone repeat
after completion only opens a new state.  Ids, city and coordinates come from
the held ``placed`` record.

The fold runs JVM-side with the ``aggregate`` higher-order function over each
order's records, which are few (an order's lifecycle); the streaming job in
:mod:`courierflow.streaming.assembly` keeps the same state between
micro-batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courierflow.functions.timing import delivery_metrics
from courierflow.operators.events import ARRIVAL, decode_events
from courierflow.schemas import COMPLETED_ORDER_COLUMNS

ASSEMBLY_STATUSES = ["placed", "picked", "delivered"]
PLACED_ATTRS = ["restaurant_id", "driver_id", "city", "restaurant_lat", "restaurant_lon",
                "delivery_lat", "delivery_lon"]
_ATTR_TYPES = {"restaurant_lat": "double", "restaurant_lon": "double", "delivery_lat": "double",
               "delivery_lon": "double"}

COMPLETION_TYPE = T.StructType(
    [T.StructField(a, T.DoubleType() if a in _ATTR_TYPES else T.StringType()) for a in PLACED_ATTRS]
    + [T.StructField("time_ordered", T.TimestampType()), T.StructField("time_picked", T.TimestampType()),
       T.StructField("time_delivered", T.TimestampType())])


def assembly_input(decoded: DataFrame) -> DataFrame:
    """Records the fold uses: known order id and event time, status placed, picked or delivered."""
    return decoded.filter(F.col("order_id").isNotNull() & F.col("event_time").isNotNull()
                          & F.col("status").isin(*ASSEMBLY_STATUSES))


def _initial_state():
    ts = F.lit(None).cast("timestamp")
    return F.struct(
        *[F.lit(None).cast(_ATTR_TYPES.get(a, "string")).alias(a) for a in PLACED_ATTRS],
        ts.alias("t_placed"), ts.alias("t_picked"), ts.alias("t_delivered"),
        F.lit(0).cast("bigint").alias("held"),
        F.array().cast(T.ArrayType(COMPLETION_TYPE)).alias("done"),
    )


def _step(acc, r):
    """One record folded into the state."""
    t = r["event_time"]

    def newer(slot):
        return acc[slot].isNull() | (t >= acc[slot])

    take_p = (r["status"] == "placed") & newer("t_placed")
    take_k = (r["status"] == "picked") & newer("t_picked")
    take_d = (r["status"] == "delivered") & newer("t_delivered")
    attrs = {a: F.when(take_p, r[a]).otherwise(acc[a]) for a in PLACED_ATTRS}
    tp = F.when(take_p, t).otherwise(acc["t_placed"])
    tk = F.when(take_k, t).otherwise(acc["t_picked"])
    td = F.when(take_d, t).otherwise(acc["t_delivered"])
    complete = tp.isNotNull() & tk.isNotNull() & td.isNotNull()
    completion = F.struct(*[attrs[a].alias(a) for a in PLACED_ATTRS],
                          tp.alias("time_ordered"), tk.alias("time_picked"), td.alias("time_delivered"))

    def keep(v, dtype):
        return F.when(complete, F.lit(None).cast(dtype)).otherwise(v)

    return F.struct(
        *[keep(attrs[a], _ATTR_TYPES.get(a, "string")).alias(a) for a in PLACED_ATTRS],
        keep(tp, "timestamp").alias("t_placed"), keep(tk, "timestamp").alias("t_picked"),
        keep(td, "timestamp").alias("t_delivered"),
        F.when(complete, F.lit(0).cast("bigint")).otherwise(acc["held"] + 1).alias("held"),
        F.when(complete, F.concat(acc["done"], F.array(completion))).otherwise(acc["done"]).alias("done"),
    )


def records_by_order(decoded: DataFrame, *marks: str) -> DataFrame:
    """Per order_id: the records that the fold uses (``records``) in arrival order, with the columns named in ``marks``."""
    record = F.struct(*ARRIVAL, "status", "event_time", *PLACED_ATTRS, *marks)
    return assembly_input(decoded).groupBy("order_id").agg(F.array_sort(F.collect_list(record)).alias("records"))


def folded(records: Column) -> Column:
    """The fold's final state after an order's records, including its completions."""
    return F.aggregate(records, _initial_state(), _step)


def fold_orders(decoded: DataFrame) -> DataFrame:
    """Per order_id: the fold's final state (``state``) including its completions."""
    return records_by_order(decoded).select("order_id", folded(F.col("records")).alias("state"))


def completed_orders(decoded: DataFrame) -> DataFrame:
    """One row per completion with completion_no, times, distance, durations and late flag."""
    done = (fold_orders(decoded)
            .select("order_id", F.posexplode("state.done").alias("_pos", "c"))
            .select("order_id", (F.col("_pos") + 1).cast("int").alias("completion_no"), "c.*"))
    return done.withColumns(delivery_metrics()).select(*COMPLETED_ORDER_COLUMNS)


def open_orders(decoded: DataFrame) -> DataFrame:
    """Orders whose state is not empty after all records: which statuses it holds, last time, records held."""
    s = F.col("state")
    return (fold_orders(decoded)
            .filter(s["held"] > 0)
            .select("order_id",
                    s["t_placed"].isNotNull().alias("has_placed"),
                    s["t_picked"].isNotNull().alias("has_picked"),
                    s["t_delivered"].isNotNull().alias("has_delivered"),
                    F.greatest(s["t_placed"], s["t_picked"], s["t_delivered"]).alias("last_event_time"),
                    s["held"].alias("events_held")))


def assemble_from_topic(topic: DataFrame) -> DataFrame:
    """Completed orders from raw broker records."""
    return completed_orders(decode_events(topic))


def reconcile_with_lake(completions: DataFrame, curated: DataFrame) -> DataFrame:
    """First completion per order vs the curated lake: metric differences and late-flag agreement."""
    s = completions.filter(F.col("completion_no") == 1).select(
        "order_id", *[F.col(c).alias(f"s_{c}") for c in ("distance_km", "prep_time_min", "delivery_time_min", "is_late")])
    b = curated.select("order_id", "distance_km", "prep_time_min", "delivery_time_min", "is_late")
    j = s.join(b, "order_id")
    return j.select(
        "order_id",
        F.round(F.col("s_distance_km") - F.col("distance_km"), 6).alias("distance_diff_km"),
        F.round(F.col("s_prep_time_min") - F.col("prep_time_min"), 6).alias("prep_diff_min"),
        F.round(F.col("s_delivery_time_min") - F.col("delivery_time_min"), 6).alias("delivery_diff_min"),
        (F.col("s_is_late") == F.col("is_late")).alias("late_matches"),
    )


# ---------------------------------------------------------------- DuckDB statements over ``order_events``

def _fold_sql(select: str, decoded_sql: str | None = None) -> str:
    """Recursive statement of the fold: one step per record of an order, in arrival order.

    ``decoded_sql`` defaults to the decoded records of the view ``order_events``.
    """
    from courierflow.operators.events import DECODE_EVENTS_SQL

    attrs = ", ".join(PLACED_ATTRS)
    keep = ",\n      ".join(
        f"CASE WHEN emit THEN NULL ELSE {a} END AS {a}" for a in PLACED_ATTRS)
    take = ",\n        ".join(f"CASE WHEN take_p THEN e_{a} ELSE f_{a} END AS {a}" for a in PLACED_ATTRS)
    e_attrs = ", ".join(f"e.{a} AS e_{a}" for a in PLACED_ATTRS)
    f_attrs = ", ".join(f"f.{a} AS f_{a}" for a in PLACED_ATTRS)
    null_attrs = ", ".join(
        f"CAST(NULL AS {'DOUBLE' if a.endswith(('_lat', '_lon')) else 'VARCHAR'}) AS {a}" for a in PLACED_ATTRS)
    return f"""
WITH RECURSIVE ev AS (
  SELECT order_id, status, event_time, {attrs},
         row_number() OVER (PARTITION BY order_id ORDER BY broker_time, topic_partition, msg_offset) AS rn
  FROM ({decoded_sql or DECODE_EVENTS_SQL})
  WHERE order_id IS NOT NULL AND event_time IS NOT NULL AND status IN ('placed', 'picked', 'delivered')
),
fold AS (
  SELECT order_id, CAST(0 AS BIGINT) AS rn, {null_attrs},
         CAST(NULL AS TIMESTAMP) AS t_placed, CAST(NULL AS TIMESTAMP) AS t_picked,
         CAST(NULL AS TIMESTAMP) AS t_delivered, CAST(0 AS BIGINT) AS held, FALSE AS emitted,
         {", ".join(f"CAST(NULL AS {'DOUBLE' if a.endswith(('_lat', '_lon')) else 'VARCHAR'}) AS c_{a}" for a in PLACED_ATTRS)},
         CAST(NULL AS TIMESTAMP) AS c_ordered, CAST(NULL AS TIMESTAMP) AS c_picked, CAST(NULL AS TIMESTAMP) AS c_delivered
  FROM (SELECT DISTINCT order_id FROM ev)
  UNION ALL
  SELECT order_id, rn,
      {keep},
      CASE WHEN emit THEN NULL ELSE tp END, CASE WHEN emit THEN NULL ELSE tk END,
      CASE WHEN emit THEN NULL ELSE td END,
      CASE WHEN emit THEN 0 ELSE held + 1 END, emit,
      {", ".join(f"CASE WHEN emit THEN {a} END" for a in PLACED_ATTRS)},
      CASE WHEN emit THEN tp END, CASE WHEN emit THEN tk END, CASE WHEN emit THEN td END
  FROM (
    SELECT *, tp IS NOT NULL AND tk IS NOT NULL AND td IS NOT NULL AS emit FROM (
      SELECT order_id, rn, held,
        {take},
        CASE WHEN take_p THEN e_t ELSE f_tp END AS tp,
        CASE WHEN status = 'picked' AND (f_tk IS NULL OR e_t >= f_tk) THEN e_t ELSE f_tk END AS tk,
        CASE WHEN status = 'delivered' AND (f_td IS NULL OR e_t >= f_td) THEN e_t ELSE f_td END AS td
      FROM (
        SELECT f.order_id, e.rn, f.held, e.status, e.event_time AS e_t, {e_attrs}, {f_attrs},
               f.t_placed AS f_tp, f.t_picked AS f_tk, f.t_delivered AS f_td,
               e.status = 'placed' AND (f.t_placed IS NULL OR e.event_time >= f.t_placed) AS take_p
        FROM fold f JOIN ev e ON e.order_id = f.order_id AND e.rn = f.rn + 1
      )
    )
  )
),
completions AS (
  SELECT order_id, CAST(row_number() OVER (PARTITION BY order_id ORDER BY rn) AS INTEGER) AS completion_no,
         {", ".join(f"c_{a} AS {a}" for a in PLACED_ATTRS)},
         c_ordered AS time_ordered, c_picked AS time_picked, c_delivered AS time_delivered
  FROM fold WHERE emitted
),
final_state AS (
  SELECT * FROM fold WHERE (order_id, rn) IN (SELECT (order_id, max(rn)) FROM fold GROUP BY order_id)
)
{select}
"""


def _metrics_sql() -> str:
    from courierflow.operators.cleanse import enriched_sql

    return enriched_sql("SELECT * FROM completions").replace("FROM (SELECT * FROM completions)", "FROM completions")


def completed_orders_sql(decoded_sql: str | None = None) -> str:
    """DuckDB statement of the completions that decoded records give."""
    return _fold_sql(_metrics_sql(), decoded_sql)


COMPLETED_ORDERS_SQL = completed_orders_sql()

OPEN_ORDERS_SQL = _fold_sql("""
SELECT order_id, t_placed IS NOT NULL AS has_placed, t_picked IS NOT NULL AS has_picked,
       t_delivered IS NOT NULL AS has_delivered, greatest(t_placed, t_picked, t_delivered) AS last_event_time,
       held AS events_held
FROM final_state WHERE held > 0
""")

# Completed orders with order_date, as the streaming job writes them to the lake.
LAKE_COMPLETIONS_SQL = _fold_sql(
    f"SELECT *, CAST(time_ordered AS DATE) AS order_date FROM ({_metrics_sql()})")


def _reconciliation_sql() -> str:
    from courierflow.operators.cleanse import CURATED_ORDERS_SQL

    return _fold_sql(f"""
SELECT s.order_id,
       round(s.distance_km - b.distance_km, 6) AS distance_diff_km,
       round(s.prep_time_min - b.prep_time_min, 6) AS prep_diff_min,
       round(s.delivery_time_min - b.delivery_time_min, 6) AS delivery_diff_min,
       s.is_late = b.is_late AS late_matches
FROM ({_metrics_sql()}) s JOIN ({CURATED_ORDERS_SQL}) b ON s.order_id = b.order_id
WHERE s.completion_no = 1
""")


# First completion per order against the curated lake.
RECONCILIATION_SQL = _reconciliation_sql()

# Completions per UTC hour of delivery and city.
HOURLY_COMPLETIONS_SQL = _fold_sql(f"""
SELECT date_trunc('hour', time_delivered) AS window_start, city,
       CAST(count(*) AS BIGINT) AS completed_orders,
       CAST(count(*) FILTER (WHERE is_late) AS BIGINT) AS late_orders,
       avg(delivery_time_min) AS avg_delivery_time_min
FROM ({_metrics_sql()}) GROUP BY 1, 2
""")
