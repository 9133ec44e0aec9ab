"""Column expressions shared by batch and streaming jobs (all JVM-side, no UDFs)."""

from courierflow.functions.geo import EARTH_RADIUS_KM, haversine_km, restaurant_id_from_position
from courierflow.functions.timing import (
    LATE_AFTER_MIN, delivery_metrics, epoch_seconds, minutes_between, utc_date, utc_hour,
    weekday_name,
)
from courierflow.functions.numbers import lenient_decimal, round_half_away, whole_int

__all__ = [
    "EARTH_RADIUS_KM", "haversine_km", "restaurant_id_from_position", "LATE_AFTER_MIN",
    "delivery_metrics", "epoch_seconds", "minutes_between", "utc_date", "utc_hour",
    "weekday_name", "lenient_decimal", "round_half_away", "whole_int",
]
