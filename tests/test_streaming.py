"""The streaming assembly agrees with the batch fold, whatever its batches, and forgets idle orders."""

import json
import time

import pandas as pd
import pytest

from courierflow.operators import assembly
from courierflow.session import ship_package
from courierflow.sources import landing as landing_zone
from courierflow.sources.landing import land_in_broker_order
from courierflow.sources.topic import read_topic_archive
from courierflow.streaming import assembly as live
from courierflow.streaming import replay
from courierflow.streaming.jobs import (
    bounded_run, read_lake_completions, read_topic_stream, run_until_read, start_update_log,
)
from courierflow.streaming.replay import replay_topic
from tests.test_events import payload, topic


def rows(df):
    return sorted(map(repr, df.select(sorted(df.columns)).collect()))


@pytest.mark.parametrize("options", [{"slices": 1}, {"slices": 12}, {"stop_part_way": True, "idle_restarts": 1}])
def test_stream_equals_batch_fold(spark, small_dir, tmp_path, options):
    path = f"{small_dir}/order_events.parquet"
    paths = replay_topic(spark, path, str(tmp_path / "stream"), **options)
    lake = read_lake_completions(spark, paths["lake"])
    assert rows(lake.drop("order_date")) == rows(assembly.assemble_from_topic(read_topic_archive(spark, path)))
    assert rows(spark.read.parquet(paths["monitor"])) == rows(lake)


def test_slices_are_read_in_broker_order(spark, tmp_path):
    landing = str(tmp_path / "landing")
    land_in_broker_order(topic(spark, [payload(str(i), "placed", 99 - i) for i in range(100)]).repartition(7), landing, 5)
    files = sorted((tmp_path / "landing").glob("*.parquet"), key=lambda file: file.stat().st_mtime_ns)
    offsets = [[r.msg_offset for r in spark.read.parquet(str(file)).collect()] for file in files]
    assert len(files) == 5 and sum(offsets, []) == list(range(100))


def test_idle_orders_are_forgotten_but_completions_are_counted_on(spark, tmp_path):
    ship_package(spark)
    landing, log = str(tmp_path / "landing"), str(tmp_path / "log")

    def run(*payloads):
        land_in_broker_order(topic(spark, list(payloads)), landing, 1)
        updates = live.assembly_updates(read_topic_stream(spark, "files", landing), "2 seconds")
        run_until_read([start_update_log(updates, log, str(tmp_path / "checkpoint"), available_now=True)])

    def all_of(order):
        return [payload(order, status, minute) for minute, status in enumerate(["placed", "picked", "delivered"])]

    with bounded_run(spark):
        run(payload("A", "placed", 0), *all_of("B"))
        time.sleep(4)
        run(payload("C", "placed", 1))  # a batch without A, in which it expires
        run(payload("A", "picked", 5), payload("A", "delivered", 9), *all_of("B"))
    told = spark.read.parquet(log)
    assert sorted((r.order_id, r.completion_no) for r in told.where("kind = 'completed'").collect()) == [("B", 1), ("B", 2)]
    expired = {r.order_id: r for r in live.evictions(told).collect()}
    assert "A" in expired and "B" not in expired  # C may expire too once the last run starts
    assert (expired["A"].has_placed, expired["A"].has_picked, expired["A"].events_held) == (True, False, 1)


def test_eviction_lands_a_large_topic_in_several_files(spark, small_dir, monkeypatch):
    monkeypatch.setattr(landing_zone, "SLICE_RECORDS", 500)
    root = replay.job_dir(spark, "several-files")
    monkeypatch.setattr(replay, "job_dir", lambda spark, name: root)
    replay.orphan_timeout_eviction(spark, small_dir, pause_s=0)
    half = spark.read.parquet(f"{small_dir}/order_events.parquet").count() / 2
    assert len(spark.read.parquet(f"{root}/landing").inputFiles()) > half / 500


class _State:
    """What the stateful function needs of a group's state, kept in memory."""

    def __init__(self):
        self.now, self.value, self.hasTimedOut = 1_000, None, False

    exists = property(lambda self: self.value is not None)
    get = property(lambda self: self.value)

    def getCurrentProcessingTimeMs(self):
        return self.now

    def update(self, value):
        self.value = value

    def setTimeoutDuration(self, milliseconds):
        self.wake = self.now + milliseconds

    def remove(self):
        self.value = None


def test_orders_of_a_group_are_told_apart():
    state, track = _State(), live.order_tracker("2 seconds", "10 seconds")

    def call(now, *records):
        state.now, state.hasTimedOut = now, not records
        rows = [(order, json.dumps({"arrival": [i], "status": status, "time": i})) for i, (order, status) in enumerate(records)]
        told = [json.loads(text) | {"order": order}
                for frame in track((0,), iter([pd.DataFrame(rows, columns=["order_id", "record"])]), state)
                for order, text in zip(frame["order_id"], frame["update"])]
        return [(u["kind"], u["order"], u["number"], u["records"]) for u in told]

    stages = ["placed", "picked", "delivered"]
    assert call(1_000, ("A", "placed"), *[("B", s) for s in stages], ("B", "placed")) == [("completed", "B", 1, 3)]
    assert call(2_000, ("A", "picked")) == [] and state.wake == 3_000
    assert call(3_500) == [("expired", "B", 1, 1)] and state.wake == 4_000
    assert call(5_000, *[("B", s) for s in stages]) == [("completed", "B", 2, 3), ("expired", "A", 0, 2)]
    assert call(15_000) == [] and not state.exists


def test_a_batch_adds_few_files_to_a_folder_of_the_lake(spark, tmp_path):
    records = [payload(str(order), status, minute) for order in range(200)
               for minute, status in enumerate(["placed", "picked", "delivered"])]
    topic(spark, records).write.parquet(str(tmp_path / "topic"))
    paths = replay_topic(spark, str(tmp_path / "topic"), str(tmp_path / "stream"), slices=1)
    lake = read_lake_completions(spark, paths["lake"])
    assert lake.count() == 200 and len(lake.inputFiles()) <= 4


def test_a_replayed_batch_is_spread_over_several_files(spark, tmp_path):
    topic(spark, [payload(str(i), "placed", 1) for i in range(500)]).write.parquet(str(tmp_path / "topic"))
    paths = replay_topic(spark, str(tmp_path / "topic"), str(tmp_path / "stream"), slices=1)
    assert len(spark.read.parquet(paths["landing"]).inputFiles()) > 8
    assert len(list((tmp_path / "stream" / "checkpoints" / "lake" / "commits").glob("[0-9]*"))) == 1
