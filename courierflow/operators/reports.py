"""Marts and dashboard reports over the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courierflow.functions.numbers import round_half_away


def stg_orders(fact: DataFrame) -> DataFrame:
    """Staging view of the fact: its ten columns, unchanged."""
    from courierflow.schemas import FACT_COLUMNS

    return fact.select(*FACT_COLUMNS)


def mart_delivery_summary(fact: DataFrame, dim_zone: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Orders, mean delivery time, mean distance and late orders per zone city and hour of day."""
    return (fact.join(dim_zone, "zone_key").join(dim_date.select("date_key", "hour"), "date_key")
            .groupBy("city", "hour")
            .agg(F.count(F.lit(1)).alias("total_orders"),
                 F.avg("delivery_time_min").alias("avg_delivery_time"),
                 F.avg("distance_km").alias("avg_distance_km"),
                 F.count_if(F.col("is_late")).alias("late_orders")))


def mart_distance_vs_time(fact: DataFrame) -> DataFrame:
    """Distance, delivery time and late flag of every fact row (scatter source)."""
    return fact.select("distance_km", "delivery_time_min", "is_late")


def orders_by_hour_city(fact: DataFrame, dim_zone: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Order counts by hour of day and zone city, sorted by hour then city."""
    return (fact.join(dim_date.select("date_key", "hour"), "date_key").join(dim_zone, "zone_key")
            .groupBy("hour", "city").agg(F.count(F.lit(1)).alias("order_count"))
            .orderBy(F.col("hour").asc_nulls_last(), F.col("city").asc_nulls_last()))


def daily_delivery_time(fact: DataFrame, dim_zone: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Mean delivery time per order date and zone city, one decimal, with order counts."""
    return (fact.join(dim_date.select("date_key", "order_date"), "date_key").join(dim_zone, "zone_key")
            .groupBy("order_date", "city")
            .agg(round_half_away(F.avg("delivery_time_min"), 1).alias("avg_delivery_time_min"),
                 F.count(F.lit(1)).alias("order_count"))
            .orderBy(F.col("order_date").asc_nulls_last(), F.col("city").asc_nulls_last()))


def top_late_restaurants(fact: DataFrame, dim_restaurant: DataFrame, k: int = 10) -> DataFrame:
    """The k restaurants with most late orders (ties by restaurant_id), with totals and late rate.

    City is the restaurant's own, from the dimension.  The per-restaurant
    aggregate is partial before its shuffle, and the top-k is a bounded
    ``TakeOrderedAndProject``.
    """
    per_restaurant = (fact.groupBy("restaurant_key")
                      .agg(F.count_if(F.col("is_late")).alias("late_orders"),
                           F.count(F.lit(1)).alias("total_orders"))
                      .filter(F.col("late_orders") > 0))
    return (per_restaurant.join(dim_restaurant.select("restaurant_key", "restaurant_id", "city"), "restaurant_key")
            .withColumn("late_rate_pct",
                        round_half_away(F.lit(100.0) * F.col("late_orders") / F.col("total_orders"), 1))
            .orderBy(F.col("late_orders").desc(), F.col("restaurant_id").asc())
            .limit(k)
            .select("restaurant_id", "city", F.col("late_orders").cast("bigint"),
                    F.col("total_orders").cast("bigint"), "late_rate_pct"))


def delivery_time_percentiles(fact: DataFrame, dim_zone: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile delivery time per zone city.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, so a
    city with a third of all orders is summarised map-side before the shuffle;
    with accuracy 10000 the rank error is at most 0.01 % of the group's count.
    """
    q = F.percentile_approx("delivery_time_min", [0.5, 0.9], accuracy)
    return (fact.filter(F.col("delivery_time_min").isNotNull())
            .join(dim_zone, "zone_key")
            .groupBy("city")
            .agg(F.count(F.lit(1)).alias("order_count"), q.alias("_q"))
            .select("city", "order_count",
                    F.col("_q")[0].alias("p50_delivery_time_min"),
                    F.col("_q")[1].alias("p90_delivery_time_min")))


def distance_outliers(fact: DataFrame, dim_restaurant: DataFrame) -> DataFrame:
    """One-row profile of implausible distances before the model's 20 km filter."""
    d = F.col("distance_km")
    return (fact.join(dim_restaurant.select("restaurant_key", "restaurant_id"), "restaurant_key")
            .agg(F.count(d).alias("rows_with_distance"),
                 F.max(d).alias("max_distance_km"),
                 F.count_if(d > 20).alias("rows_over_20km"),
                 F.count_if(d > 500).alias("rows_over_500km"),
                 F.count_distinct(F.when(d > 500, F.col("restaurant_id"))).alias("restaurants_over_500km")))


# ---------------------------------------------------------------- DuckDB statements over ``raw_orders``

def _sql(select: str) -> str:
    from courierflow.operators.star import _star_sql

    return _star_sql(select)


MART_DELIVERY_SUMMARY_SQL = _sql("""
SELECT z.city, t.hour, CAST(count(*) AS BIGINT) AS total_orders,
       avg(f.delivery_time_min) AS avg_delivery_time, avg(f.distance_km) AS avg_distance_km,
       CAST(count(*) FILTER (WHERE f.is_late) AS BIGINT) AS late_orders
FROM fact_order f JOIN dim_zone z USING (zone_key) JOIN dim_date t USING (date_key)
GROUP BY z.city, t.hour
""")

MART_DISTANCE_VS_TIME_SQL = _sql("SELECT distance_km, delivery_time_min, is_late FROM fact_order")

ORDERS_BY_HOUR_CITY_SQL = _sql("""
SELECT t.hour, z.city, CAST(count(*) AS BIGINT) AS order_count
FROM fact_order f JOIN dim_date t USING (date_key) JOIN dim_zone z USING (zone_key)
GROUP BY t.hour, z.city ORDER BY t.hour, z.city
""")

DAILY_DELIVERY_TIME_SQL = _sql("""
SELECT t.order_date, z.city,
       CAST(round(CAST(avg(f.delivery_time_min) AS DECIMAL(38, 12)), 1) AS DOUBLE) AS avg_delivery_time_min,
       CAST(count(*) AS BIGINT) AS order_count
FROM fact_order f JOIN dim_date t USING (date_key) JOIN dim_zone z USING (zone_key)
GROUP BY t.order_date, z.city ORDER BY t.order_date, z.city
""")

TOP_LATE_RESTAURANTS_SQL = _sql("""
SELECT r.restaurant_id, r.city,
       CAST(count(*) FILTER (WHERE f.is_late) AS BIGINT) AS late_orders,
       CAST(count(*) AS BIGINT) AS total_orders,
       CAST(round(CAST(100.0 * count(*) FILTER (WHERE f.is_late) / count(*) AS DECIMAL(38, 12)), 1) AS DOUBLE)
         AS late_rate_pct
FROM fact_order f JOIN dim_restaurant r USING (restaurant_key)
GROUP BY r.restaurant_id, r.city
HAVING count(*) FILTER (WHERE f.is_late) > 0
ORDER BY late_orders DESC, r.restaurant_id
LIMIT 10
""")

DISTANCE_OUTLIERS_SQL = _sql("""
SELECT CAST(count(f.distance_km) AS BIGINT) AS rows_with_distance,
       max(f.distance_km) AS max_distance_km,
       CAST(count(*) FILTER (WHERE f.distance_km > 20) AS BIGINT) AS rows_over_20km,
       CAST(count(*) FILTER (WHERE f.distance_km > 500) AS BIGINT) AS rows_over_500km,
       CAST(count(DISTINCT r.restaurant_id) FILTER (WHERE f.distance_km > 500) AS BIGINT)
         AS restaurants_over_500km
FROM fact_order f JOIN dim_restaurant r USING (restaurant_key)
""")


def courier_daily_load(fact: DataFrame, dim_driver: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Orders, mean delivery time and late share per courier and order date (workload report)."""
    return (fact.join(dim_date.select("date_key", "order_date"), "date_key")
            .groupBy("driver_key", "order_date")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.avg("delivery_time_min").alias("avg_delivery_time_min"),
                 (F.count_if(F.col("is_late")) / F.count(F.lit(1))).alias("late_share"))
            .join(dim_driver.select("driver_key", "driver_id"), "driver_key")
            .select("driver_id", "order_date", "orders", "avg_delivery_time_min", "late_share"))


COURIER_DAILY_LOAD_SQL = _sql("""
SELECT d.driver_id, t.order_date, CAST(count(*) AS BIGINT) AS orders,
       avg(f.delivery_time_min) AS avg_delivery_time_min,
       count(*) FILTER (WHERE f.is_late) / count(*) AS late_share
FROM fact_order f JOIN dim_date t USING (date_key) JOIN dim_driver d USING (driver_key)
GROUP BY d.driver_id, t.order_date
""")


def late_rate_by_distance_band(fact: DataFrame, dim_driver: DataFrame, band_km: float = 1.0) -> DataFrame:
    """Orders, late orders, late share and mean delivery time per distance band and courier vehicle.

    Bands are ``floor(distance_km / band_km)``; rows without a distance are left out.  The companion
    of the distance scatter: it shows where the 45-minute promise starts to break.
    """
    band = F.floor(F.col("distance_km") / band_km).cast("bigint")
    return (fact.filter(F.col("distance_km").isNotNull())
            .join(dim_driver.select("driver_key", "vehicle_type"), "driver_key")
            .groupBy(band.alias("distance_band"), "vehicle_type")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.count_if(F.col("is_late")).alias("late_orders"),
                 F.avg("delivery_time_min").alias("avg_delivery_time_min"))
            .withColumn("late_share", F.col("late_orders") / F.col("orders"))
            .select("distance_band", "vehicle_type", "orders", "late_orders", "late_share", "avg_delivery_time_min"))


LATE_RATE_BY_DISTANCE_BAND_SQL = _sql("""
SELECT CAST(floor(f.distance_km / 1.0) AS BIGINT) AS distance_band, d.vehicle_type,
       CAST(count(*) AS BIGINT) AS orders,
       CAST(count(*) FILTER (WHERE f.is_late) AS BIGINT) AS late_orders,
       count(*) FILTER (WHERE f.is_late) / count(*) AS late_share,
       avg(f.delivery_time_min) AS avg_delivery_time_min
FROM fact_order f JOIN dim_driver d USING (driver_key)
WHERE f.distance_km IS NOT NULL
GROUP BY 1, 2
""")

# DuckDB statement over ``raw_orders``: the exact values at ranks ceil(0.5 n) and ceil(0.9 n) per city.
# The Spark sketch (accuracy 10000) returns exactly these while a city has fewer than 10,000 values;
# beyond that it may sit within 1/10000 of n ranks of them.
DELIVERY_TIME_PERCENTILES_SQL = _sql("""
SELECT city, CAST(max(n) AS BIGINT) AS order_count,
       max(v) FILTER (WHERE rn = CAST(ceil(0.5 * n) AS BIGINT)) AS p50_delivery_time_min,
       max(v) FILTER (WHERE rn = CAST(ceil(0.9 * n) AS BIGINT)) AS p90_delivery_time_min
FROM (
  SELECT z.city, f.delivery_time_min AS v,
         row_number() OVER (PARTITION BY z.city ORDER BY f.delivery_time_min) AS rn,
         count(*) OVER (PARTITION BY z.city) AS n
  FROM fact_order f JOIN dim_zone z USING (zone_key)
  WHERE f.delivery_time_min IS NOT NULL
)
GROUP BY city
""")
