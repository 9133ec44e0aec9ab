"""Fixed schemas of the lake zones, the order-status topic and the star schema."""

from pyspark.sql import types as T

# The ten partner-feed columns and the names they get in the lake.
FEED_RENAMES = {
    "id": "order_id",
    "delivery_person_id": "driver_id",
    "delivery_person_age": "driver_age",
    "delivery_person_ratings": "driver_rating",
    "restaurant_latitude": "restaurant_lat",
    "restaurant_longitude": "restaurant_lon",
    "delivery_location_latitude": "delivery_lat",
    "delivery_location_longitude": "delivery_lon",
    "type_of_order": "order_type",
    "type_of_vehicle": "vehicle_type",
}
FEED_NUMERIC_COLUMNS = [
    "delivery_person_age", "delivery_person_ratings", "restaurant_latitude",
    "restaurant_longitude", "delivery_location_latitude", "delivery_location_longitude",
]

RAW_ORDERS_SCHEMA = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("driver_id", T.StringType()),
    T.StructField("driver_age", T.IntegerType()),
    T.StructField("driver_rating", T.DoubleType()),
    T.StructField("restaurant_lat", T.DoubleType()),
    T.StructField("restaurant_lon", T.DoubleType()),
    T.StructField("delivery_lat", T.DoubleType()),
    T.StructField("delivery_lon", T.DoubleType()),
    T.StructField("order_type", T.StringType()),
    T.StructField("vehicle_type", T.StringType()),
    T.StructField("restaurant_id", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("time_ordered", T.TimestampType()),
    T.StructField("time_picked", T.TimestampType()),
    T.StructField("time_delivered", T.TimestampType()),
    T.StructField("order_amount", T.DoubleType()),
    T.StructField("ingested_at", T.TimestampType()),
])
RAW_ORDER_COLUMNS = [f.name for f in RAW_ORDERS_SCHEMA.fields]

CURATED_EXTRA_FIELDS = [
    T.StructField("distance_km", T.DoubleType()),
    T.StructField("prep_time_min", T.DoubleType()),
    T.StructField("delivery_time_min", T.DoubleType()),
    T.StructField("is_late", T.BooleanType()),
]
CURATED_ORDERS_SCHEMA = T.StructType(RAW_ORDERS_SCHEMA.fields + CURATED_EXTRA_FIELDS)
CURATED_COLUMNS = [f.name for f in CURATED_ORDERS_SCHEMA.fields]

# Broker records of the order-status topic as archived from the broker.
TOPIC_SCHEMA = T.StructType([
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("broker_time", T.TimestampType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("payload", T.BinaryType()),
])

# JSON fields of one order-status event.
EVENT_PAYLOAD_SCHEMA = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("restaurant_id", T.StringType()),
    T.StructField("driver_id", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("restaurant_lat", T.DoubleType()),
    T.StructField("restaurant_lon", T.DoubleType()),
    T.StructField("delivery_lat", T.DoubleType()),
    T.StructField("delivery_lon", T.DoubleType()),
])
EVENT_KEYS = [f.name for f in EVENT_PAYLOAD_SCHEMA.fields]

# Order lifecycle statuses in the order they happen.
STATUS_SEQUENCE = ["placed", "cooking", "picked", "delivered"]

FACT_COLUMNS = [
    "order_id", "restaurant_key", "driver_key", "zone_key", "date_key", "distance_km",
    "prep_time_min", "delivery_time_min", "order_amount", "is_late",
]

COMPLETED_ORDER_COLUMNS = [
    "order_id", "completion_no", "restaurant_id", "driver_id", "city", "restaurant_lat",
    "restaurant_lon", "delivery_lat", "delivery_lon", "time_ordered", "time_picked",
    "time_delivered", "distance_km", "prep_time_min", "delivery_time_min", "is_late",
]
