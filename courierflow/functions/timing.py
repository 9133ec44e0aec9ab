"""Time expressions: durations in minutes, the late flag and UTC calendar parts.

All calendar parts are computed from epoch seconds, so they do not depend on
the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# An order is late when its delivery leg takes strictly longer than this.
LATE_AFTER_MIN = 45.0


def _c(c):
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds(ts) -> Column:
    """Whole epoch seconds of a timestamp (fractions truncated)."""
    return F.unix_seconds(_c(ts))


def minutes_between(start, end) -> Column:
    """(end - start) in minutes, each time truncated to whole seconds first; may be negative."""
    return (epoch_seconds(end) - epoch_seconds(start)) / F.lit(60.0)


def utc_hour(ts) -> Column:
    """Hour of day, 0 to 23, of a timestamp in UTC."""
    return F.floor(F.pmod(epoch_seconds(ts), F.lit(86400)) / 3600).cast("int")


def utc_date(ts) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(epoch_seconds(ts) / 86400).cast("int"))


def weekday_name(date_col) -> Column:
    """Full English weekday name of a date, e.g. 'Monday'."""
    return F.date_format(_c(date_col), "EEEE")


def delivery_metrics(late_after_min: float = LATE_AFTER_MIN) -> dict[str, Column]:
    """The four curated measures, as a mapping for ``withColumns``."""
    from courierflow.functions.geo import haversine_km

    delivery = minutes_between("time_picked", "time_delivered")
    return {
        "distance_km": haversine_km("restaurant_lat", "restaurant_lon", "delivery_lat", "delivery_lon"),
        "prep_time_min": minutes_between("time_ordered", "time_picked"),
        "delivery_time_min": delivery,
        "is_late": delivery > F.lit(late_after_min),
    }
