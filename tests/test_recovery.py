"""Orders that only the topic can tell: recovered from broken records, and loaded beside the batch lake."""

import datetime as dt
import json

from pyspark.sql import functions as F

from courierflow.operators import both_lakes, recovery, star
from courierflow.operators.assembly import assemble_from_topic
from courierflow.operators.cleanse import curate_orders
from courierflow.plans import events, lake, warehouse
from courierflow.schemas import TOPIC_SCHEMA
from tests.compare import assert_same_rows
from tests.test_cleansing import frame, order


def topic(spark, records):
    """Records made up for the tests: (order id or None to leave it out, key, status), one a minute."""
    rows = []
    for i, (order_id, key, status) in enumerate(records):
        event = {"status": status, "timestamp": f"2024-01-01T10:{i:02d}:00", "restaurant_id": "R9", "driver_id": "DEL1",
                 "city": "Hue", "restaurant_lat": 10.0, "restaurant_lon": 106.0, "delivery_lat": 10.1, "delivery_lon": 106.0}
        event |= {} if order_id is None else {"order_id": order_id}
        rows.append((0, i, dt.datetime(2024, 1, 1, 10, i, 5, tzinfo=dt.timezone.utc), key, json.dumps(event).encode()))
    return spark.createDataFrame(rows, TOPIC_SCHEMA)


def test_against_duckdb(spark, odd_dir):
    assert_same_rows(events.stalled_order_recovery(spark, odd_dir), recovery.RECOVERED_ORDERS_SQL, odd_dir)
    assert_same_rows(warehouse.lake_and_stream_warehouse_load(spark, odd_dir), both_lakes.COMBINED_FACT_SQL, odd_dir)


def test_only_stalled_orders_are_recovered_and_once(spark, tmp_path):
    records = topic(spark, [
        ("A", "A", "placed"), (None, "A", "picked"), ("A", "A", "\tDelivered \n"),   # two repairs
        ("B", "B", "placed"), ("B", "B", "picked"), ("B", "B", "delivered"), ("B", "B", "PLACED"),  # completes anyway
        ("C", "C", "placed"), ("C", "C", "PICKED"),                                  # never delivered
        ("D", "D", "placed"), ("D", "D", "pick ed"), ("D", "D", "delivered"),        # beyond these repairs
        (None, None, "placed")])
    for _ in range(2):
        found = events.recover_orders(spark, records, str(tmp_path / "recovered"))
        assert [(r.order_id, r.repaired_records, r.prep_time_min) for r in found.collect()] == [("A", 2, 1.0)]


def test_members_take_their_attributes_from_batch_orders(spark):
    completed = assemble_from_topic(topic(spark, [(i, i, s) for i in ("A", "Z") for s in ("placed", "picked", "delivered")]))
    curated = curate_orders(frame(spark, [order(order_id="M", driver_id="DEL1", age=41), order(order_id="Z", driver_id="DEL1", age=41)]))
    tables = both_lakes.build_combined_star(curated, completed)
    assert {(r.order_id, r.source, r.order_amount) for r in tables["fact_order"].collect()} == {
        ("A", "stream", None), ("M", "batch", 100000.0), ("Z", "batch", 100000.0)}
    assert [(r.driver_key, r.driver_age) for r in tables["dim_driver"].collect()] == [(1, 41)]
    for name, (key, _, _) in star.DIMENSIONS.items():
        assert tables["fact_order"].join(tables[name], key).count() == 3


def test_recovery_reads_the_topic_once(spark):
    found = recovery.recovered_orders(topic(spark, [("A", "A", "placed")]))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("LogicalRDD") + plan.count("LocalRelation") == 1


def test_combined_load_deals_orders_out_evenly(spark, small_dir, monkeypatch):
    lookup, held = star.lookup_keys, []

    def counted(orders, dims):
        held.extend(r["count"] for r in orders.groupBy(F.spark_partition_id()).count().collect())
        return lookup(orders, dims)

    monkeypatch.setattr(star, "lookup_keys", counted)
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    try:
        both_lakes.build_combined_star(lake.curated_orders(spark, small_dir).coalesce(1),
                                       events.order_assembly_backfill(spark, small_dir))
    finally:
        spark.conf.set(name, before)
    assert max(held) < sum(held) / 4
