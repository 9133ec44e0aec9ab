"""Topic decoding, format audit, sequence audit and the order assembly fold."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from courierflow.operators import assembly, events
from courierflow.schemas import TOPIC_SCHEMA

UTC = dt.timezone.utc
BASE = dt.datetime(2026, 10, 1, 8, 0, tzinfo=UTC)


def payload(order_id="O1", status="placed", minute=0, **overrides):
    # Made-up order-status messages for the tests.
    body = {"order_id": order_id, "status": status,
            "timestamp": (BASE + dt.timedelta(minutes=minute)).strftime("%Y-%m-%dT%H:%M:%S"),
            "restaurant_id": "REST_10p70_106p70", "driver_id": "DEL1", "city": "Ha Noi",
            "restaurant_lat": 10.7, "restaurant_lon": 106.7, "delivery_lat": 10.8, "delivery_lon": 106.8}
    for k, v in overrides.items():
        if v is ...:
            body.pop(k)
        else:
            body[k] = v
    return json.dumps(body).encode()


def topic(spark, payloads):
    rows = [(0, i, BASE + dt.timedelta(seconds=i), None, p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, TOPIC_SCHEMA)


def test_format_rules(spark):
    t = topic(spark, [payload(), payload(city=...), payload(city=None), payload(status="lost"),
                      b"{\"order_id\": \"O1\", \"sta", None, b"ping", payload(status="Picked")])
    errs = {r.msg_offset: (r.error, r.missing_keys) for r in events.format_errors(t).collect()}
    assert errs == {1: ("missing_keys", ["city"]), 3: ("unknown_status", []), 4: ("not_json", []),
                    5: ("not_json", []), 6: ("not_json", []), 7: ("unknown_status", [])}


def test_only_one_object_is_a_message(spark):
    bad = [payload() + b" trailing", payload() + payload(), payload() + b"]", payload() + b"}", b"[" + payload() + b"]"]
    t = topic(spark, [*bad, b" " + payload() + b"\n"])
    assert {r.msg_offset: r.error for r in events.format_errors(t).collect()} == dict.fromkeys(range(5), "not_json")
    assert [r.order_id for r in events.decode_events(t).orderBy("msg_offset").collect()] == [None] * 5 + ["O1"]


def test_audit_flags_equal_the_sequences(spark):
    orders = [["placed", "cooking", "picked", "delivered"], ["placed", "cooking"], ["cooking", "placed"],
              ["placed", "placed"], ["placed", "picked"], ["delivered"], ["placed", "cooking", "picked", "delivered", "placed"]]
    t = topic(spark, [payload(str(i), s) for i, statuses in enumerate(orders) for s in statuses] + [payload(None), payload(None)])
    columns = ["order_id", "is_complete", "wrong_order", "first_arrival"]
    both = [sorted(map(repr, f(t).select(columns).collect())) for f in (events.sequence_flags, events.status_sequences)]
    assert both[0] == both[1]


def test_decode_keeps_every_record(spark):
    t = topic(spark, [payload(), b"ping", payload(timestamp="2026-02-30T10:00:00"), payload(timestamp="yesterday")])
    rows = events.decode_events(t).orderBy("msg_offset").collect()
    assert len(rows) == 4
    assert rows[0].event_time == dt.datetime(2026, 10, 1, 8, 0) and rows[0].city == "Ha Noi"
    assert rows[1].order_id is None and rows[2].event_time is None and rows[3].event_time is None


def test_sequences(spark):
    t = topic(spark, [payload("A", "placed"), payload("A", "cooking"),
                      payload("B", "placed"), payload("B", "picked"),
                      *[payload("C", s) for s in ("placed", "cooking", "picked", "delivered", "delivered")],
                      *[payload("D", s) for s in ("placed", "cooking", "picked", "delivered")]])
    seq = {r.order_id: (r.is_complete, r.wrong_order) for r in events.status_sequences(t).collect()}
    assert seq == {"A": (False, False), "B": (False, True), "C": (False, True), "D": (True, False)}
    audit = events.event_audit(t).first()
    assert (audit.total_messages, audit.distinct_orders, audit.complete_orders, audit.incomplete_orders,
            audit.wrong_order_orders, audit.wrong_order_sample) == (13, 4, 1, 3, 2, ["B", "C"])


def brute_force_fold(records):
    """Plain-Python statement of the assembly fold, for comparison."""
    out, open_state = [], {}
    by_order = {}
    for r in sorted(records, key=lambda r: (r["broker_time"], r["topic_partition"], r["msg_offset"])):
        by_order.setdefault(r["order_id"], []).append(r)
    for oid, recs in by_order.items():
        s, n = {}, 0
        for r in recs:
            if r["status"] not in s or r["event_time"] >= s[r["status"]]["event_time"]:
                s[r["status"]] = r
            if len(s) == 3:
                n += 1
                out.append((oid, n, s["placed"]["city"], s["placed"]["event_time"], s["picked"]["event_time"],
                            s["delivered"]["event_time"]))
                s = {}
        if s:
            open_state[oid] = tuple(sorted(s))
    return sorted(out), open_state


def test_fold_matches_brute_force(spark, small_dir):
    from courierflow.sources.topic import read_topic_archive

    t = read_topic_archive(spark, f"{small_dir}/order_events.parquet")
    decoded = events.decode_events(t)
    recs = [r.asDict() for r in assembly.assembly_input(decoded).collect()]
    want, want_open = brute_force_fold(recs)
    got = sorted((r.order_id, r.completion_no, r.city, r.time_ordered, r.time_picked, r.time_delivered)
                 for r in assembly.completed_orders(decoded).collect())
    assert got == want
    got_open = {r.order_id: tuple(s for s, f in (("delivered", r.has_delivered), ("picked", r.has_picked),
                                                 ("placed", r.has_placed)) if f)
                for r in assembly.open_orders(decoded).collect()}
    assert got_open == {k: tuple(sorted(v)) for k, v in want_open.items()}


def test_fold_edges(spark):
    t = topic(spark, [
        payload("A", "delivered", 40), payload("A", "picked", 20), payload("A", "placed", 0),   # any order
        payload("B", "placed", 0), payload("B", "delivered", 30),                               # no picked
        payload("C", "placed", 0), payload("C", "picked", 5), payload("C", "delivered", 9),
        payload("C", "cooking", 10),                                                           # lone cooking after
        *[payload("D", s, m) for s, m in (("placed", 0), ("picked", 5), ("delivered", 9))] * 2,  # full replay
    ])
    rows = {(r.order_id, r.completion_no) for r in assembly.completed_orders(events.decode_events(t)).collect()}
    assert rows == {("A", 1), ("C", 1), ("D", 1), ("D", 2)}


def test_replay_events_reassemble_to_lake_metrics(spark, small_dir):
    from courierflow.plans.lake import curated_orders

    curated = curated_orders(spark, small_dir)
    replay = events.replay_events(curated)
    assert replay.groupBy("order_id").count().filter("count != 4").count() == 0
    t = replay.select(F.lit(0).alias("topic_partition"),
                      F.row_number().over(__import__("pyspark.sql", fromlist=["Window"]).Window
                                          .orderBy("event_time", "order_id", "status")).cast("bigint").alias("msg_offset"),
                      F.col("event_time").alias("broker_time"), F.col("order_id").alias("msg_key"),
                      F.col("payload").cast("binary").alias("payload"))
    back = assembly.assemble_from_topic(t)
    diffs = assembly.reconcile_with_lake(back, curated)
    assert diffs.count() == curated.filter(F.col("order_id").isNotNull()).count()
    bad = diffs.filter((F.col("distance_diff_km") != 0) | (F.col("prep_diff_min") != 0)
                       | (F.col("delivery_diff_min") != 0) | ~F.col("late_matches"))
    assert bad.count() == 0


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_topic_queries_against_duckdb(spark, folder, request):
    from courierflow.plans import events as jobs
    from tests.compare import assert_same_rows

    d = request.getfixturevalue(folder)
    for fn, sql in [(jobs.decode_events, events.DECODE_EVENTS_SQL),
                    (jobs.event_format_errors, events.EVENT_FORMAT_ERRORS_SQL),
                    (jobs.order_status_sequences, events.ORDER_STATUS_SEQUENCES_SQL),
                    (jobs.event_audit, events.EVENT_AUDIT_SQL),
                    (jobs.event_replay_export, events.REPLAY_EVENTS_SQL)]:
        assert_same_rows(fn(spark, d), sql, d)


def test_fold_against_recursive_sql(spark, odd_dir):
    from courierflow.plans import events as jobs
    from tests.compare import assert_same_rows

    assert_same_rows(jobs.order_assembly_backfill(spark, odd_dir), assembly.COMPLETED_ORDERS_SQL, odd_dir)
    assert_same_rows(jobs.open_orders_at_end(spark, odd_dir), assembly.OPEN_ORDERS_SQL, odd_dir)
    assert_same_rows(jobs.stream_batch_reconciliation(spark, odd_dir), assembly.RECONCILIATION_SQL, odd_dir)
