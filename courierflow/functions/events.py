"""Order-status event expressions: decode topic payloads, validate them, encode new ones."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from courierflow.schemas import EVENT_KEYS, STATUS_SEQUENCE

# Event times are zone-less ISO-8601 text with whole seconds, meant as UTC.
EVENT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"


def parsed_object(payload: Column) -> Column:
    """One row per record with the payload's keys and values as text; null unless it is one JSON object alone.

    The parser stops at the end of the first value, so the text is set between marks
    of its own: anything behind the object shows up as another element or key.  As a
    row generator, the parser runs once, whatever is selected or filtered later.
    """
    text = F.concat(F.lit('{"event":['), payload.cast("string"), F.lit('],"end":[]}'))
    marked = F.from_json(text, "map<string, array<map<string, string>>>")
    return F.explode(F.transform(F.array(marked), lambda m: F.when(
        (F.size(m) == 2) & (F.size(m["event"]) == 1), m["event"][0])))


def event_time(text_col: Column) -> Column:
    """Parse the event's timestamp text as UTC; impossible dates or other text give null."""
    return F.try_to_timestamp(F.concat(text_col, F.lit("Z")), F.lit(EVENT_TIME_FORMAT + "X"))


def format_error(event: Column) -> Column:
    """First failed format check of a parsed object: 'not_json', 'missing_keys', 'unknown_status', or null."""
    known = F.coalesce(event["status"].isin(*STATUS_SEQUENCE), F.lit(False))
    return (F.when(event.isNull(), F.lit("not_json"))
             .when(F.size(missing_keys(event)) > 0, F.lit("missing_keys"))
             .when(~known, F.lit("unknown_status")))


def missing_keys(event: Column) -> Column:
    """Required keys absent from a parsed object, in ascending order (a key holding null is present)."""
    return F.array_except(F.array(*[F.lit(k) for k in sorted(EVENT_KEYS)]), F.map_keys(event))


def encode_event(status: Column, ts: Column) -> Column:
    """JSON text of one event: the ten keys, nulls written as JSON null."""
    fields = [
        F.col("order_id").alias("order_id"),
        status.alias("status"),
        # Rendered in UTC whatever the session time zone.
        F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), EVENT_TIME_FORMAT).alias("timestamp"),
        F.col("restaurant_id").alias("restaurant_id"),
        F.col("driver_id").alias("driver_id"),
        F.col("city").alias("city"),
        F.col("restaurant_lat").alias("restaurant_lat"),
        F.col("restaurant_lon").alias("restaurant_lon"),
        F.col("delivery_lat").alias("delivery_lat"),
        F.col("delivery_lon").alias("delivery_lon"),
    ]
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
