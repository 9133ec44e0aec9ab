"""Cleansing of the raw order zone.

Rules, checked in this order, give the reason a record is rejected:

1. ``missing_required``      order_id, driver_id, the four coordinates, order_date or
                             one of the three times is null (or NaN)
2. ``coordinate_out_of_range`` a latitude outside [-90, 90] or a longitude outside
                             [-180, 180]; (0, 0) and sign-flipped points pass
3. ``rating_out_of_range``   driver_rating is NaN or outside [0, 5] (null passes)
4. ``duplicate_order``       a valid record whose order_id kept another record

Of the valid records of one order the kept one has the latest ``ingested_at``,
then the earliest ``time_ordered``, then the smallest values comparing columns
in table order with nulls first.  The choice is made with a grouped ``min`` over
a struct, which Spark pre-aggregates before the shuffle, so an order id with
very many records never lands whole in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courierflow.schemas import RAW_ORDER_COLUMNS

REQUIRED_COLUMNS = [
    "order_id", "driver_id", "restaurant_lat", "restaurant_lon", "delivery_lat",
    "delivery_lon", "order_date", "time_ordered", "time_picked", "time_delivered",
]
DOUBLE_REQUIRED = ["restaurant_lat", "restaurant_lon", "delivery_lat", "delivery_lon"]

LAT_RANGE = (-90.0, 90.0)
LON_RANGE = (-180.0, 180.0)
RATING_RANGE = (0.0, 5.0)

REASONS = ["missing_required", "coordinate_out_of_range", "rating_out_of_range", "duplicate_order"]


def _any(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conds)


def missing_required() -> Column:
    """True when a required field is null or NaN."""
    conds = [F.col(c).isNull() for c in REQUIRED_COLUMNS] + [F.isnan(c) for c in DOUBLE_REQUIRED]
    return _any(conds)


def coordinates_in_range() -> Column:
    """Both points lie on the globe, ends included."""
    return (F.col("restaurant_lat").between(*LAT_RANGE) & F.col("delivery_lat").between(*LAT_RANGE)
            & F.col("restaurant_lon").between(*LON_RANGE) & F.col("delivery_lon").between(*LON_RANGE))


def rating_ok() -> Column:
    """Null rating, or a rating within [0, 5]; NaN fails."""
    r = F.col("driver_rating")
    return r.isNull() | (~F.isnan(r) & r.between(*RATING_RANGE))


def rule_violation() -> Column:
    """Name of the first validity rule a record breaks, or null for a valid record."""
    return (F.when(missing_required(), F.lit("missing_required"))
             .when(~coordinates_in_range(), F.lit("coordinate_out_of_range"))
             .when(~rating_ok(), F.lit("rating_out_of_range")))


def keep_preference(columns: list[str]) -> Column:
    """Struct whose minimum is the record to keep among one order's valid records."""
    return F.struct(
        (-F.unix_micros("ingested_at")).alias("_newest_first"),
        F.col("time_ordered").alias("_earliest_order"),
        *[F.col(c).alias(c) for c in columns],
    )


def valid_records(raw: DataFrame) -> DataFrame:
    """Records that break none of the validity rules."""
    return raw.filter(rule_violation().isNull())


def clean_orders(raw: DataFrame) -> DataFrame:
    """One valid record per order_id, chosen by the keep preference; columns unchanged."""
    columns = list(raw.columns)
    kept = (valid_records(raw)
            .groupBy("order_id")
            .agg(F.min(keep_preference(columns)).alias("_kept")))
    return kept.select(*[F.col(f"_kept.{c}").alias(c) for c in columns])


def rejected_orders(raw: DataFrame) -> DataFrame:
    """Every raw record that cleansing removes, with the first rule it breaks.

    Together with :func:`clean_orders` it partitions the raw rows, repeats
    counted.  Valid records are first collapsed to distinct rows with their
    multiplicity (a pre-aggregated shuffle), the kept row of each order is
    found among those, and each distinct valid row is emitted as many times as
    it has copies that were not kept.
    """
    columns = list(raw.columns)
    reason = rule_violation()
    invalid = raw.withColumn("reason", reason).filter(F.col("reason").isNotNull())

    distinct_valid = (valid_records(raw)
                      .groupBy(*columns)
                      .agg(F.count(F.lit(1)).alias("_copies")))
    kept = (distinct_valid
            .groupBy("order_id")
            .agg(F.min(keep_preference(columns)).alias("_kept")))
    is_kept = reduce(lambda a, b: a & b,
                     [F.col(c).eqNullSafe(F.col(f"_kept.{c}")) for c in columns])
    duplicates = (distinct_valid.join(kept, "order_id", "left")
                  .withColumn("_extra", F.col("_copies") - F.when(is_kept, 1).otherwise(0))
                  .filter(F.col("_extra") > 0)
                  .withColumn("_n", F.explode(F.array_repeat(F.lit(1), F.col("_extra").cast("int"))))
                  .select(*columns, F.lit("duplicate_order").alias("reason")))
    return invalid.select(*columns, "reason").unionByName(duplicates)


def enrich_orders(cleansed: DataFrame) -> DataFrame:
    """Curated orders: cleansed columns plus distance_km, prep_time_min, delivery_time_min, is_late."""
    from courierflow.functions.timing import delivery_metrics

    return cleansed.withColumns(delivery_metrics())


def curate_orders(raw: DataFrame) -> DataFrame:
    """Cleanse and enrich in one plan (the curated zone's rows)."""
    return enrich_orders(clean_orders(raw))


# DuckDB statement over a view ``raw_orders`` computing the cleansed orders; used
# as an independent statement of the rules in tests.  NaN tests go through text
# because DuckDB folds isnan() on Parquet columns using min/max statistics,
# which leave NaN out.
CLEAN_ORDERS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
      PARTITION BY order_id
      ORDER BY ingested_at DESC, time_ordered ASC,
               order_id ASC NULLS FIRST, driver_id ASC NULLS FIRST, driver_age ASC NULLS FIRST,
               driver_rating ASC NULLS FIRST, restaurant_lat ASC NULLS FIRST,
               restaurant_lon ASC NULLS FIRST, delivery_lat ASC NULLS FIRST,
               delivery_lon ASC NULLS FIRST, order_type ASC NULLS FIRST,
               vehicle_type ASC NULLS FIRST, restaurant_id ASC NULLS FIRST, city ASC NULLS FIRST,
               order_date ASC NULLS FIRST, time_ordered ASC NULLS FIRST,
               time_picked ASC NULLS FIRST, time_delivered ASC NULLS FIRST,
               order_amount ASC NULLS FIRST, ingested_at ASC NULLS FIRST) AS rn
  FROM raw_orders
  WHERE order_id IS NOT NULL AND driver_id IS NOT NULL
    AND restaurant_lat IS NOT NULL AND restaurant_lon IS NOT NULL
    AND delivery_lat IS NOT NULL AND delivery_lon IS NOT NULL
    AND NOT isnan(CAST(restaurant_lat AS VARCHAR)::DOUBLE) AND NOT isnan(CAST(restaurant_lon AS VARCHAR)::DOUBLE)
    AND NOT isnan(CAST(delivery_lat AS VARCHAR)::DOUBLE) AND NOT isnan(CAST(delivery_lon AS VARCHAR)::DOUBLE)
    AND order_date IS NOT NULL AND time_ordered IS NOT NULL
    AND time_picked IS NOT NULL AND time_delivered IS NOT NULL
    AND restaurant_lat BETWEEN -90 AND 90 AND delivery_lat BETWEEN -90 AND 90
    AND restaurant_lon BETWEEN -180 AND 180 AND delivery_lon BETWEEN -180 AND 180
    AND (driver_rating IS NULL OR (NOT isnan(CAST(driver_rating AS VARCHAR)::DOUBLE) AND driver_rating BETWEEN 0 AND 5))
) WHERE rn = 1
"""

# DuckDB statement over ``raw_orders``: the rejected records with their reason.
REJECTED_ORDERS_SQL = """
WITH tagged AS (
  SELECT *, CASE
      WHEN order_id IS NULL OR driver_id IS NULL OR restaurant_lat IS NULL OR restaurant_lon IS NULL
        OR delivery_lat IS NULL OR delivery_lon IS NULL OR isnan(CAST(restaurant_lat AS VARCHAR)::DOUBLE)
        OR isnan(CAST(restaurant_lon AS VARCHAR)::DOUBLE) OR isnan(CAST(delivery_lat AS VARCHAR)::DOUBLE) OR isnan(CAST(delivery_lon AS VARCHAR)::DOUBLE)
        OR order_date IS NULL OR time_ordered IS NULL OR time_picked IS NULL
        OR time_delivered IS NULL THEN 'missing_required'
      WHEN NOT (restaurant_lat BETWEEN -90 AND 90 AND delivery_lat BETWEEN -90 AND 90
        AND restaurant_lon BETWEEN -180 AND 180 AND delivery_lon BETWEEN -180 AND 180)
        THEN 'coordinate_out_of_range'
      WHEN NOT (driver_rating IS NULL OR (NOT isnan(CAST(driver_rating AS VARCHAR)::DOUBLE) AND driver_rating BETWEEN 0 AND 5))
        THEN 'rating_out_of_range'
    END AS reason
  FROM raw_orders
), ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY order_id
      ORDER BY ingested_at DESC, time_ordered ASC,
               order_id ASC NULLS FIRST, driver_id ASC NULLS FIRST, driver_age ASC NULLS FIRST,
               driver_rating ASC NULLS FIRST, restaurant_lat ASC NULLS FIRST,
               restaurant_lon ASC NULLS FIRST, delivery_lat ASC NULLS FIRST,
               delivery_lon ASC NULLS FIRST, order_type ASC NULLS FIRST,
               vehicle_type ASC NULLS FIRST, restaurant_id ASC NULLS FIRST, city ASC NULLS FIRST,
               order_date ASC NULLS FIRST, time_ordered ASC NULLS FIRST,
               time_picked ASC NULLS FIRST, time_delivered ASC NULLS FIRST,
               order_amount ASC NULLS FIRST, ingested_at ASC NULLS FIRST) AS rn
  FROM tagged WHERE reason IS NULL
)
SELECT * FROM tagged WHERE reason IS NOT NULL
UNION ALL
SELECT * EXCLUDE (rn, reason), 'duplicate_order' AS reason FROM ranked WHERE rn > 1
"""

VALID_SQL_PREDICATE = """
    order_id IS NOT NULL AND driver_id IS NOT NULL
    AND restaurant_lat IS NOT NULL AND restaurant_lon IS NOT NULL
    AND delivery_lat IS NOT NULL AND delivery_lon IS NOT NULL
    AND NOT isnan(CAST(restaurant_lat AS VARCHAR)::DOUBLE) AND NOT isnan(CAST(restaurant_lon AS VARCHAR)::DOUBLE)
    AND NOT isnan(CAST(delivery_lat AS VARCHAR)::DOUBLE) AND NOT isnan(CAST(delivery_lon AS VARCHAR)::DOUBLE)
    AND order_date IS NOT NULL AND time_ordered IS NOT NULL
    AND time_picked IS NOT NULL AND time_delivered IS NOT NULL
    AND restaurant_lat BETWEEN -90 AND 90 AND delivery_lat BETWEEN -90 AND 90
    AND restaurant_lon BETWEEN -180 AND 180 AND delivery_lon BETWEEN -180 AND 180
    AND (driver_rating IS NULL OR (NOT isnan(CAST(driver_rating AS VARCHAR)::DOUBLE) AND driver_rating BETWEEN 0 AND 5))
"""

KEEP_ORDER_SQL = """
      ingested_at DESC, time_ordered ASC,
      order_id ASC NULLS FIRST, driver_id ASC NULLS FIRST, driver_age ASC NULLS FIRST,
      driver_rating ASC NULLS FIRST, restaurant_lat ASC NULLS FIRST,
      restaurant_lon ASC NULLS FIRST, delivery_lat ASC NULLS FIRST,
      delivery_lon ASC NULLS FIRST, order_type ASC NULLS FIRST,
      vehicle_type ASC NULLS FIRST, restaurant_id ASC NULLS FIRST, city ASC NULLS FIRST,
      order_date ASC NULLS FIRST, time_ordered ASC NULLS FIRST,
      time_picked ASC NULLS FIRST, time_delivered ASC NULLS FIRST,
      order_amount ASC NULLS FIRST, ingested_at ASC NULLS FIRST
"""


def enriched_sql(source: str) -> str:
    """DuckDB statement adding distance, durations and the late flag to the rows of ``source``."""
    return f"""
SELECT c.* EXCLUDE (hav, least_a, epoch_s_ordered, epoch_s_picked, epoch_s_delivered),
  2 * 6371.0 * atan2(sqrt(least_a), sqrt(1 - least_a)) AS distance_km,
  (epoch_s_picked - epoch_s_ordered) / 60.0 AS prep_time_min,
  (epoch_s_delivered - epoch_s_picked) / 60.0 AS delivery_time_min,
  (epoch_s_delivered - epoch_s_picked) / 60.0 > 45 AS is_late
FROM (
  SELECT *,
    CASE WHEN hav > 1 THEN 1.0 ELSE hav END AS least_a,
    floor(epoch_us(time_ordered) / 1000000) AS epoch_s_ordered,
    floor(epoch_us(time_picked) / 1000000) AS epoch_s_picked,
    floor(epoch_us(time_delivered) / 1000000) AS epoch_s_delivered
  FROM (
    SELECT *,
      pow(sin(radians(delivery_lat - restaurant_lat) / 2), 2)
        + cos(radians(restaurant_lat)) * cos(radians(delivery_lat))
          * pow(sin(radians(delivery_lon - restaurant_lon) / 2), 2) AS hav
    FROM ({source})
  )
) c
"""


# DuckDB statement over ``raw_orders``: curated orders (cleansed plus measures).
CURATED_ORDERS_SQL = enriched_sql(CLEAN_ORDERS_SQL)
