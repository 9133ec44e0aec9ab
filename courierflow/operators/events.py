"""Order-status topic: decoding, format validation, sequence audit and replay events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courierflow.functions import events as ev
from courierflow.schemas import EVENT_KEYS, EVENT_PAYLOAD_SCHEMA, STATUS_SEQUENCE
from courierflow.session import checkpoint_root

ARRIVAL = ["broker_time", "topic_partition", "msg_offset"]


def parse_events(topic: DataFrame) -> DataFrame:
    """Broker positions with ``event``, the payload's keys and values; null if it is no JSON object."""
    return topic.select(*ARRIVAL, ev.parsed_object(F.col("payload")).alias("event"))


def typed_events(parsed: DataFrame, *extra: str) -> DataFrame:
    """The typed columns of parsed events; ``extra`` names columns to keep beside them."""
    def value(key: str) -> Column:
        return F.col("event")[key].try_cast(EVENT_PAYLOAD_SCHEMA[key].dataType)

    return parsed.select(
        "topic_partition", "msg_offset", "broker_time", value("order_id").alias("order_id"), value("status").alias("status"),
        ev.event_time(value("timestamp")).alias("event_time"),
        *[value(k).alias(k) for k in EVENT_KEYS if k not in ("order_id", "status", "timestamp")], *extra)


def decode_events(topic: DataFrame) -> DataFrame:
    """One typed row per broker record; undecodable payloads give null fields."""
    return typed_events(parse_events(topic))


def format_errors(topic: DataFrame) -> DataFrame:
    """Records failing the message format, with the first failed check."""
    checked = parse_events(topic).withColumn("error", ev.format_error(F.col("event")))
    missing = F.when(F.col("error") == "missing_keys", ev.missing_keys(F.col("event")))
    return (checked.filter(F.col("error").isNotNull())
            .select("topic_partition", "msg_offset", "error",
                    F.coalesce(missing, F.array().cast("array<string>")).alias("missing_keys")))


def lag_profile(topic: DataFrame, idle_timeout_s: int = 7200, accuracy: int = 10_000) -> DataFrame:
    """Seconds from an event to its arrival at the broker, per topic partition and status.

    Shows how many records come later than the stream waits for an idle order.  The
    quantiles are values that occur, at most ``1 / accuracy`` of the group's ranks off.
    """
    lag_us = F.unix_micros("broker_time") - F.unix_micros("event_time")
    lags = decode_events(topic).where("event_time is not null").select("topic_partition", "status", lag_us.alias("lag_us"))
    quantiles = F.percentile_approx("lag_us", [0.5, 0.95, 0.99], accuracy)
    profile = lags.groupBy("topic_partition", "status").agg(
        F.count(F.lit(1)).alias("record_count"), F.min("lag_us").alias("least"), F.avg("lag_us").alias("mean"),
        quantiles.alias("q"), F.max("lag_us").alias("most"),
        F.count_if(F.col("lag_us") > idle_timeout_s * 1_000_000).alias("over_two_hours"))
    seconds = {"min_lag_s": "least", "mean_lag_s": "mean", "p50_lag_s": "q[0]", "p95_lag_s": "q[1]", "p99_lag_s": "q[2]",
               "max_lag_s": "most"}
    return profile.select("topic_partition", "status", "record_count",
                          *[(F.expr(us) / 1e6).alias(name) for name, us in seconds.items()], "over_two_hours")


def valid_events(topic: DataFrame) -> DataFrame:
    """Decoded records that pass the message format."""
    return typed_events(parse_events(topic).filter(ev.format_error(F.col("event")).isNull()))


def status_sequences(topic: DataFrame) -> DataFrame:
    """Per order (null ids form one group): statuses in arrival order, complete, wrong order.

    Also returns ``first_arrival`` (struct of the first valid record's
    arrival position) for sampling.
    """
    expected = F.array(*[F.lit(s) for s in STATUS_SEQUENCE])
    seq = (valid_events(topic)
           .groupBy("order_id")
           .agg(F.array_sort(F.collect_list(F.struct(*ARRIVAL, "status"))).alias("_recs")))
    statuses = F.transform("_recs", lambda r: r["status"])
    n = F.size("_recs")
    return seq.select(
        "order_id",
        statuses.alias("statuses"),
        (statuses == expected).alias("is_complete"),
        (~((n <= len(STATUS_SEQUENCE)) & (statuses == F.slice(expected, 1, n)))).alias("wrong_order"),
        F.col("_recs")[0].alias("first_arrival"),
    )


def sequence_flags(topic: DataFrame) -> DataFrame:
    """Per order (null ids form one group): records, complete, wrong order and first arrival, as in ``status_sequences``.

    How often each status came, and when first, decides both.  These merge before
    the shuffle, so very many records without an order id are no burden to one task.
    Records that fail the message format are one more group, with ``valid`` false.
    """
    arrival, status = F.struct(*ARRIVAL), F.col("event")["status"]
    valid = ev.format_error(F.col("event")).isNull()
    flags = (parse_events(topic)
             .select(*ARRIVAL, valid.alias("valid"), F.when(valid, status).alias("status"),
                     F.when(valid, F.col("event")["order_id"]).alias("order_id"))
             .groupBy("valid", "order_id").agg(
                 F.count(F.lit(1)).alias("records"), F.min(F.struct(*ARRIVAL, "status")).alias("first_arrival"),
                 *[F.count_if(F.col("status") == s).alias(f"_count_{s}") for s in STATUS_SEQUENCE],
                 *[F.min(F.when(F.col("status") == s, arrival)).alias(f"_first_{s}") for s in STATUS_SEQUENCE]))

    def starts_with(length: int):
        """Whether the records are exactly the first ``length`` statuses, once each and in order."""
        found = F.col("records") == length
        for i, status in enumerate(STATUS_SEQUENCE[:length]):
            found &= F.col(f"_count_{status}") == 1
            if i:
                found &= F.col(f"_first_{STATUS_SEQUENCE[i - 1]}") < F.col(f"_first_{status}")
        return F.coalesce(found, F.lit(False))

    in_order = F.lit(False)
    for length in range(1, len(STATUS_SEQUENCE) + 1):
        in_order |= starts_with(length)
    return flags.select("valid", "order_id", "records", starts_with(len(STATUS_SEQUENCE)).alias("is_complete"),
                        (F.col("valid") & ~in_order).alias("wrong_order"), "first_arrival")


def event_audit(topic: DataFrame, sample_size: int = 5) -> DataFrame:
    """One-row audit: messages, format errors, orders, complete, incomplete, wrong order, sample.

    The topic is read once, into a row per order that is kept in the checkpoint folder.
    """
    checkpoint_root(topic.sparkSession)
    flags = sequence_flags(topic).checkpoint()
    counts = flags.agg(
        F.coalesce(F.sum("records"), F.lit(0)).alias("total_messages"),
        F.coalesce(F.sum(F.when(~F.col("valid"), F.col("records"))), F.lit(0)).alias("format_errors"),
        F.count_if("valid").alias("distinct_orders"), F.count_if("is_complete").alias("complete_orders"),
        F.count_if(F.col("valid") & ~F.col("is_complete")).alias("incomplete_orders"),
        F.count_if("wrong_order").alias("wrong_order_orders"))
    # Bounded sample: a top-k of at most sample_size rows, then collected into an array.
    sample = (flags.filter("wrong_order").orderBy("first_arrival").limit(sample_size)
              .agg(F.array_sort(F.collect_list(F.struct("first_arrival", "order_id"))).alias("_s"))
              .select(F.transform("_s", lambda s: s["order_id"]).alias("wrong_order_sample")))
    one = F.lit(1).alias("_row")
    return counts.select(one, "*").join(sample.select(one, "*"), "_row").drop("_row")


def replay_events(curated: DataFrame) -> DataFrame:
    """Four status events per curated order (placed, cooking, picked, delivered) as JSON payloads.

    Times are truncated to whole seconds; cooking falls halfway (rounded down)
    between order and pickup.
    """
    ordered = F.unix_seconds("time_ordered")
    picked = F.unix_seconds("time_picked")
    cooking = F.timestamp_seconds(ordered + F.floor((picked - ordered) / 2))
    events = F.array(
        F.struct(F.lit("placed").alias("status"), F.timestamp_seconds(ordered).alias("event_time")),
        F.struct(F.lit("cooking").alias("status"), cooking.alias("event_time")),
        F.struct(F.lit("picked").alias("status"), F.timestamp_seconds(picked).alias("event_time")),
        F.struct(F.lit("delivered").alias("status"),
                 F.timestamp_seconds(F.unix_seconds("time_delivered")).alias("event_time")),
    )
    exploded = curated.select("*", F.inline(events))
    return exploded.select("order_id", "status", "event_time",
                           ev.encode_event(F.col("status"), F.col("event_time")).alias("payload"))


# ---------------------------------------------------------------- DuckDB statements over ``order_events``

_STATUS_LIST = "['placed', 'cooking', 'picked', 'delivered']"
_KEY_LIST = "[" + ", ".join(f"'{k}'" for k in EVENT_KEYS) + "]"

# Checked records: the payload as a JSON object (or null), its missing keys and the first failed check.
# Functions that reject bad JSON only ever see the guarded object text ``j``.
_CHECKED_SQL = f"""
SELECT *,
  CASE WHEN j IS NULL THEN 'not_json'
       WHEN len(missing) > 0 THEN 'missing_keys'
       WHEN json_extract_string(j, '$.status') IS NULL
         OR json_extract_string(j, '$.status') NOT IN ('placed', 'cooking', 'picked', 'delivered')
         THEN 'unknown_status' END AS error
FROM (
  SELECT *, list_sort(list_filter({_KEY_LIST}, lambda k: NOT list_contains(json_keys(j), k))) AS missing
  FROM (
    SELECT *, CASE WHEN json_valid(t) THEN CASE WHEN json_type(t) = 'OBJECT' THEN t END END AS j
    FROM (SELECT *, try(decode(payload)) AS t FROM order_events)
  )
)
"""

EVENT_FORMAT_ERRORS_SQL = f"""
SELECT topic_partition, msg_offset, error,
       CASE WHEN error = 'missing_keys' THEN missing ELSE CAST([] AS VARCHAR[]) END AS missing_keys
FROM ({_CHECKED_SQL}) WHERE error IS NOT NULL
"""

DECODE_EVENTS_SQL = f"""
SELECT topic_partition, msg_offset, broker_time,
  json_extract_string(j, '$.order_id') AS order_id,
  json_extract_string(j, '$.status') AS status,
  try_strptime(json_extract_string(j, '$.timestamp'), '%Y-%m-%dT%H:%M:%S') AS event_time,
  json_extract_string(j, '$.restaurant_id') AS restaurant_id,
  json_extract_string(j, '$.driver_id') AS driver_id,
  json_extract_string(j, '$.city') AS city,
  TRY_CAST(json_extract_string(j, '$.restaurant_lat') AS DOUBLE) AS restaurant_lat,
  TRY_CAST(json_extract_string(j, '$.restaurant_lon') AS DOUBLE) AS restaurant_lon,
  TRY_CAST(json_extract_string(j, '$.delivery_lat') AS DOUBLE) AS delivery_lat,
  TRY_CAST(json_extract_string(j, '$.delivery_lon') AS DOUBLE) AS delivery_lon
FROM ({_CHECKED_SQL})
"""

EVENT_LAG_SQL = f"""
WITH lags AS (
  SELECT *, epoch_us(broker_time) - epoch_us(event_time) AS lag FROM ({DECODE_EVENTS_SQL}) WHERE event_time IS NOT NULL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY topic_partition, status ORDER BY lag) AS nth,
         count(*) OVER (PARTITION BY topic_partition, status) AS n FROM lags)
SELECT topic_partition, status, count(*) AS record_count, min(lag) / 1e6 AS min_lag_s, avg(lag) / 1e6 AS mean_lag_s,
       max(lag) FILTER (WHERE nth = ceil(0.5 * n)) / 1e6 AS p50_lag_s, max(lag) FILTER (WHERE nth = ceil(0.95 * n)) / 1e6 AS p95_lag_s,
       max(lag) FILTER (WHERE nth = ceil(0.99 * n)) / 1e6 AS p99_lag_s, max(lag) / 1e6 AS max_lag_s,
       count(*) FILTER (WHERE lag > 7200 * 1e6) AS over_two_hours
FROM ranked GROUP BY topic_partition, status
"""

_SEQUENCES_SQL = f"""
SELECT order_id, statuses,
       statuses = {_STATUS_LIST} AS is_complete,
       NOT (len(statuses) <= 4 AND statuses = list_slice({_STATUS_LIST}, 1, len(statuses))) AS wrong_order,
       fb, fp, fo
FROM (
  SELECT json_extract_string(j, '$.order_id') AS order_id,
         list(json_extract_string(j, '$.status') ORDER BY broker_time, topic_partition, msg_offset) AS statuses,
         arg_min(broker_time, (broker_time, topic_partition, msg_offset)) AS fb,
         arg_min(topic_partition, (broker_time, topic_partition, msg_offset)) AS fp,
         arg_min(msg_offset, (broker_time, topic_partition, msg_offset)) AS fo
  FROM ({_CHECKED_SQL}) WHERE error IS NULL
  GROUP BY 1
)
"""

ORDER_STATUS_SEQUENCES_SQL = f"SELECT order_id, statuses, is_complete, wrong_order FROM ({_SEQUENCES_SQL})"

EVENT_AUDIT_SQL = f"""
SELECT
  (SELECT CAST(count(*) AS BIGINT) FROM order_events) AS total_messages,
  (SELECT CAST(count(*) AS BIGINT) FROM ({_CHECKED_SQL}) WHERE error IS NOT NULL) AS format_errors,
  CAST(count(*) AS BIGINT) AS distinct_orders,
  CAST(count(*) FILTER (WHERE is_complete) AS BIGINT) AS complete_orders,
  CAST(count(*) - count(*) FILTER (WHERE is_complete) AS BIGINT) AS incomplete_orders,
  CAST(count(*) FILTER (WHERE wrong_order) AS BIGINT) AS wrong_order_orders,
  (SELECT coalesce(list(order_id ORDER BY fb, fp, fo), CAST([] AS VARCHAR[]))
     FROM (SELECT * FROM ({_SEQUENCES_SQL}) WHERE wrong_order ORDER BY fb, fp, fo LIMIT 5)) AS wrong_order_sample
FROM ({_SEQUENCES_SQL})
"""


def _replay_events_sql() -> str:
    from courierflow.operators.cleanse import CURATED_ORDERS_SQL

    fields = ", ".join(f"'{k}': {k}" for k in EVENT_KEYS if k not in ("status", "timestamp"))
    return f"""
WITH c AS (
  SELECT *, CAST(floor(epoch_us(time_ordered) / 1000000) AS BIGINT) AS so,
         CAST(floor(epoch_us(time_picked) / 1000000) AS BIGINT) AS sp,
         CAST(floor(epoch_us(time_delivered) / 1000000) AS BIGINT) AS sd
  FROM ({CURATED_ORDERS_SQL})
),
ev AS (
  SELECT *, make_timestamp(secs * 1000000) AS event_time FROM (
    SELECT *, 'placed' AS status, so AS secs FROM c
    UNION ALL SELECT *, 'cooking', so + CAST(floor((sp - so) / 2) AS BIGINT) FROM c
    UNION ALL SELECT *, 'picked', sp FROM c
    UNION ALL SELECT *, 'delivered', sd FROM c)
)
SELECT order_id, status, event_time,
       CAST(to_json({{'order_id': order_id, 'status': status,
                      'timestamp': strftime(event_time, '%Y-%m-%dT%H:%M:%S'),
                      {fields.replace("'order_id': order_id, ", "")}}}) AS VARCHAR) AS payload
FROM ev
"""


# DuckDB statement over ``raw_orders``: four status events per curated order with their JSON payloads.
REPLAY_EVENTS_SQL = _replay_events_sql()
