"""Streaming order assembly with per-order state (``applyInPandasWithState``).

The job folds an order's status records as the batch job in
:mod:`courierflow.operators.assembly` does, but remembers between micro-batches
where each order stands: the latest record of each stage that counts, how many
records came, and how often the order was completed.  A call of a stateful function
costs far more than folding an order's few records, so orders are spread by a hash
over ``ORDER_GROUPS`` groups, and one call serves all orders of a group.  Records
travel to Python and back as JSON text, one column instead of a dozen.

An order without news for the idle timeout loses its open records, and an
``expired`` update says what they were; the lake takes ``completed`` ones only.
The number of completions is remembered longer, so that a replay hours later is
still counted as the second.  No watermark is used, so no record is dropped for
lateness.  Distance, durations and the late flag are column expressions shared
with the batch jobs.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from courierflow.functions.timing import delivery_metrics, utc_date
from courierflow.operators.assembly import ASSEMBLY_STATUSES, COMPLETION_TYPE, PLACED_ATTRS, assembly_input
from courierflow.operators.events import ARRIVAL, decode_events
from courierflow.schemas import COMPLETED_ORDER_COLUMNS

DEFAULT_TIMEOUT = "2 hours"
#: How long completions are counted on after an order's last record.
REMEMBERED = "7 days"
#: Groups of orders that share a call and a row of state; a checkpoint goes on with the number that it began with.
ORDER_GROUPS = 16_384

_ORDER = ", ".join(f"{field.name}: {field.dataType.simpleString()}" for field in COMPLETION_TYPE if field.name in PLACED_ATTRS)
#: What a stateful call returns: times are microseconds since 1970.
_UPDATE = (f"kind string, number int, records bigint, stages struct<placed: struct<time: bigint, order: struct<{_ORDER}>>, "
           "picked: struct<time: bigint>, delivered: struct<time: bigint>>")


def _milliseconds(text: str) -> int:
    amount, unit = text.split()
    return int(float(amount) * {"second": 1_000, "minute": 60_000, "hour": 3_600_000, "day": 86_400_000}[unit.rstrip("s")])


def order_tracker(timeout: str | None = DEFAULT_TIMEOUT, remembered: str = REMEMBERED) -> Callable:
    """The stateful function: a group's records of one micro-batch in, the updates of its orders out.

    Without a ``timeout`` nothing is ever forgotten.
    """
    idle_ms = _milliseconds(timeout) if timeout else 0
    remembered_ms = max(idle_ms, _milliseconds(remembered))

    def track(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        # Per order: completions so far, when it is next forgotten, records held and the latest one per stage.
        standing = json.loads(state.get[0]) if state.exists else {}
        now = state.getCurrentProcessingTimeMs() if idle_ms else 0
        updates = []

        def tell(order_id: str, kind: str, number: int, held: int, stages: dict) -> None:
            updates.append((order_id, json.dumps({"kind": kind, "number": number, "records": held, "stages": stages})))

        arrived = defaultdict(list)
        if not state.hasTimedOut:
            for batch in batches:
                for order_id, text in zip(batch["order_id"], batch["record"]):
                    arrived[order_id].append(json.loads(text))
        for order_id, records in arrived.items():
            number, _, held, stages = standing.get(order_id, (0, 0, 0, {}))
            for record in sorted(records, key=lambda record: record["arrival"]):
                latest = stages.get(record["status"])
                if latest is None or record["time"] >= latest["time"]:
                    stages[record["status"]] = {name: record[name] for name in ("time", "order") if name in record}
                held += 1
                if len(stages) == len(ASSEMBLY_STATUSES):
                    number += 1
                    tell(order_id, "completed", number, held, stages)
                    held, stages = 0, {}
            standing[order_id] = (number, now + (idle_ms if held else remembered_ms) if idle_ms else 0, held, stages)
        if idle_ms:
            for order_id, (number, until, held, stages) in list(standing.items()):
                if until > now:
                    continue
                if held:
                    tell(order_id, "expired", number, held, stages)
                if held and number:
                    standing[order_id] = (number, now + remembered_ms, 0, {})
                else:
                    del standing[order_id]
        if standing:
            state.update((json.dumps(standing, separators=(",", ":")),))
            if idle_ms:
                state.setTimeoutDuration(min(until for _, until, _, _ in standing.values()) - now)
        else:
            state.remove()
        if updates:
            yield pd.DataFrame(updates, columns=["order_id", "update"])

    return track


def assembly_updates(topic_stream: DataFrame, timeout: str | None = DEFAULT_TIMEOUT,
                     remembered: str = REMEMBERED) -> DataFrame:
    """Completed and expired orders from a (streaming) DataFrame of broker records.

    Columns: ``kind``, ``order_id``, ``completion_no``, the placed record's
    attributes, the three times and ``events_held``.  Without a ``timeout`` no state
    expires: a backlog can take longer to read than live orders may stay idle.
    """
    placed = F.when(F.col("status") == "placed", F.struct(*PLACED_ATTRS))
    record = F.struct(F.array(F.unix_micros(ARRIVAL[0]), *(F.col(c).cast("bigint") for c in ARRIVAL[1:])).alias("arrival"),
                      "status", F.unix_micros("event_time").alias("time"), placed.alias("order"))
    group = F.pmod(F.xxhash64("order_id"), F.lit(ORDER_GROUPS)).alias("order_group")
    records = assembly_input(decode_events(topic_stream)).select(group, "order_id", F.to_json(record).alias("record"))
    told = records.groupBy("order_group").applyInPandasWithState(
        order_tracker(timeout, remembered), "order_id string, update string", "standing string", "append",
        GroupStateTimeout.ProcessingTimeTimeout if timeout else GroupStateTimeout.NoTimeout)
    update = told.select("order_id", F.from_json("update", _UPDATE).alias("u"))
    return update.select(
        "u.kind", "order_id", F.col("u.number").alias("completion_no"),
        *(F.col(f"u.stages.placed.order.{name}").alias(name) for name in PLACED_ATTRS),
        *(F.timestamp_micros(F.col(f"u.stages.{stage}.time")).alias(name)
          for stage, name in zip(ASSEMBLY_STATUSES, ("time_ordered", "time_picked", "time_delivered"))),
        F.col("u.records").alias("events_held"))


def completions(updates: DataFrame) -> DataFrame:
    """Completed orders with measures and order_date, as written to the lake."""
    done = updates.filter(F.col("kind") == "completed")
    return (done.withColumns(delivery_metrics())
            .select(*COMPLETED_ORDER_COLUMNS, utc_date("time_ordered").alias("order_date")))


def evictions(updates: DataFrame) -> DataFrame:
    """Orders whose open records expired: which stages they had reached and how many records came."""
    return (updates.filter(F.col("kind") == "expired")
            .select("order_id", F.col("time_ordered").isNotNull().alias("has_placed"),
                    F.col("time_picked").isNotNull().alias("has_picked"),
                    F.col("time_delivered").isNotNull().alias("has_delivered"),
                    F.greatest("time_ordered", "time_picked", "time_delivered").alias("last_event_time"),
                    "events_held"))
