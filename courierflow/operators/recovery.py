"""Delivered orders that never complete because one of their records is slightly broken."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courierflow.functions import events as ev
from courierflow.functions.timing import delivery_metrics
from courierflow.operators import assembly
from courierflow.operators.events import ARRIVAL, DECODE_EVENTS_SQL, typed_events
from courierflow.schemas import COMPLETED_ORDER_COLUMNS


def repaired_events(topic: DataFrame) -> DataFrame:
    """Decoded records with two repairs: a status in other case or between blanks, and an order id that only the key holds.

    ``repaired`` marks the records that assembly would ignore without them.
    """
    event = F.col("event")
    bare = F.regexp_replace(event["status"], r"^[ \t\r\n]+|[ \t\r\n]+$", "")
    status = F.translate(bare, string.ascii_uppercase, string.ascii_lowercase)
    others = F.map_filter(event, lambda key, _: ~key.isin("order_id", "status"))
    mended = F.map_concat(others, F.create_map(F.lit("order_id"), F.coalesce(event["order_id"], F.col("msg_key")),
                                               F.lit("status"), status))
    known = event["order_id"].isNotNull() & F.coalesce(event["status"].isin(*assembly.ASSEMBLY_STATUSES), F.lit(False))
    parsed = topic.select(*ARRIVAL, "msg_key", ev.parsed_object(F.col("payload")).alias("event"))
    return typed_events(parsed.select(*ARRIVAL, mended.alias("event"), (~known).alias("repaired")), "repaired")


def recovered_orders(topic: DataFrame) -> DataFrame:
    """First completion of each order that completes with repaired records and never without, with their number.

    The topic is read once.  Orders with such a record are assembled twice, with and without them.
    """
    orders = (assembly.records_by_order(repaired_events(topic), "repaired")
              .withColumn("repaired_records", F.size(F.filter("records", lambda r: r["repaired"])).cast("bigint"))
              .where("repaired_records > 0"))
    plain = F.filter("records", lambda r: ~r["repaired"])
    stalled = (orders.where(F.size(assembly.folded(plain)["done"]) == 0)
               .select("order_id", "repaired_records", assembly.folded(F.col("records"))["done"].alias("done"))
               .where(F.size("done") > 0))
    return (stalled.select("order_id", F.col("done")[0].alias("c"), "repaired_records")
            .select("order_id", "c.*", "repaired_records").withColumns(delivery_metrics())
            .select(*[c for c in COMPLETED_ORDER_COLUMNS if c != "completion_no"], "repaired_records"))


def _recovered_sql() -> str:
    letters = f"'{string.ascii_uppercase}', '{string.ascii_lowercase}'"
    plain_id, plain_status = "json_extract_string(j, '$.order_id')", "json_extract_string(j, '$.status')"
    repaired = (DECODE_EVENTS_SQL
                .replace(f"{plain_id} AS order_id", f"coalesce({plain_id}, CASE WHEN j IS NOT NULL THEN msg_key END) AS order_id, "
                                                    f"{plain_id} AS plain_id, {plain_status} AS plain_status")
                .replace(f"  {plain_status} AS status",
                         f"  translate(trim({plain_status}, ' ' || chr(9) || chr(10) || chr(13)), {letters}) AS status"))
    kept = ", ".join(c for c in COMPLETED_ORDER_COLUMNS if c != "completion_no")
    return f"""
SELECT {kept}, repaired_records FROM ({assembly.completed_orders_sql(repaired)})
JOIN (SELECT order_id, count(*) AS repaired_records FROM ({repaired})
      WHERE order_id IS NOT NULL AND event_time IS NOT NULL AND status IN ('placed', 'picked', 'delivered')
        AND (plain_id IS NULL OR plain_status IS DISTINCT FROM status)
      GROUP BY order_id) USING (order_id)
WHERE completion_no = 1 AND order_id NOT IN (SELECT order_id FROM ({assembly.COMPLETED_ORDERS_SQL}))
"""


# DuckDB statement over ``order_events``: orders that complete only with repaired records.
RECOVERED_ORDERS_SQL = _recovered_sql()
