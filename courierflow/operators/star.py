"""Star schema: four dimensions and the order fact, full rebuild or run-by-run merge.

The star holds the curated orders whose restaurant_id and city are both known.
Dimension attributes come from the member's order with the lowest order_id
(``min`` over a struct led by order_id, pre-aggregated before the shuffle).
Surrogate keys are dense, numbered in ascending natural-key order.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courierflow.functions.timing import utc_date, utc_hour, weekday_name
from courierflow.operators.keys import assign_dense_keys
from courierflow.schemas import FACT_COLUMNS
from courierflow.session import checkpoint_root

DIMENSIONS = {
    # name: (surrogate key, natural key columns, attribute columns)
    "dim_restaurant": ("restaurant_key", ["restaurant_id"], ["restaurant_lat", "restaurant_lon", "city"]),
    "dim_driver": ("driver_key", ["driver_id"], ["driver_age", "driver_rating", "vehicle_type"]),
    "dim_zone": ("zone_key", ["city"], []),
    "dim_date": ("date_key", ["order_date", "hour"], ["day_of_week"]),
}
FACT_MEASURES = ["distance_km", "prep_time_min", "delivery_time_min", "order_amount"]


def star_orders(curated: DataFrame) -> DataFrame:
    """Curated orders that can enter the star: restaurant_id and city both non-null.

    Adds the calendar columns the date dimension is keyed on.
    """
    return (curated
            .filter(F.col("restaurant_id").isNotNull() & F.col("city").isNotNull())
            .withColumn("hour", utc_hour("time_ordered"))
            .withColumn("day_of_week", weekday_name(utc_date("time_ordered"))))


def dimension_members(star: DataFrame, name: str, prefer: Iterable[str] = ()) -> DataFrame:
    """Distinct natural keys of one dimension with attributes from the lowest order_id.

    Columns named in ``prefer`` go before the order_id: their lowest values win.
    """
    _, natural, attrs = DIMENSIONS[name]
    if not attrs:
        return star.select(*natural).distinct()
    first = F.min(F.struct(*prefer, F.col("order_id"), *[F.col(a) for a in attrs])).alias("_first")
    return (star.groupBy(*natural).agg(first)
            .select(*natural, *[F.col(f"_first.{a}").alias(a) for a in attrs]))


def build_dimension(star: DataFrame, name: str, prefer: Iterable[str] = ()) -> DataFrame:
    """A full dimension: members keyed 1, 2, 3, ... in natural-key order."""
    key, natural, attrs = DIMENSIONS[name]
    keyed = assign_dense_keys(dimension_members(star, name, prefer), natural, key)
    return keyed.select(key, *natural, *attrs)


def build_dimensions(star: DataFrame) -> dict[str, DataFrame]:
    return {name: build_dimension(star, name) for name in DIMENSIONS}


def lookup_keys(orders: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Attach the surrogate keys of ``dims`` to orders by natural key (null when there is no member).

    Plain equi-joins: adaptive execution turns a join with a small measured
    dimension into a broadcast and splits skewed keys (a hot restaurant) of a
    sort-merge join.
    """
    out = orders
    for name, (key, natural, _) in DIMENSIONS.items():
        if name in dims:
            out = out.join(dims[name].select(key, *natural), natural, "left")
    return out


def build_fact(star: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """fact_order: one row per star order with its keys in ``dims``; NaN measures become null."""
    keyed = lookup_keys(star, dims)
    keys = [DIMENSIONS[name][0] for name in dims]
    return keyed.select(
        "order_id", *keys,
        *[F.nanvl(F.col(m), F.lit(None).cast("double")).alias(m) for m in FACT_MEASURES],
        "is_late",
    ).select(*(c for c in FACT_COLUMNS if c in keys or not c.endswith("_key")))


def build_star(curated: DataFrame, dimensions: Iterable[str] = tuple(DIMENSIONS)) -> dict[str, DataFrame]:
    """The named dimensions, and the order fact with their keys, from curated orders.

    With dimensions to build, the star orders are computed once, into the shared
    checkpoint folder: they survive lost executors, and each call reads its input anew.
    """
    star = star_orders(curated)
    dimensions = list(dimensions)
    if dimensions:
        checkpoint_root(curated.sparkSession)
        star = star.checkpoint()
    dims = {name: build_dimension(star, name) for name in dimensions}
    return {**dims, "fact_order": build_fact(star, dims)}


# ---------------------------------------------------------------- run-by-run load

def merge_dimension(existing: DataFrame | None, incoming_star: DataFrame, name: str,
                    new_member_columns: dict | None = None) -> DataFrame:
    """Insert-only merge: unseen natural keys get keys max+1, max+2, ... in natural-key order.

    Existing members and their keys never change.  Natural keys match as exact
    values (null-safe).  ``new_member_columns`` (name -> Column) are stamped on
    the members this merge adds, e.g. the run that brought them.
    """
    key, natural, attrs = DIMENSIONS[name]
    extra = new_member_columns or {}
    members = dimension_members(incoming_star, name).withColumns(extra)
    attrs = attrs + list(extra)
    if existing is None:
        return assign_dense_keys(members, natural, key).select(key, *natural, *attrs)
    cond = [members[c].eqNullSafe(existing[c]) for c in natural]
    unseen = members.join(existing.select(*natural), cond, "left_anti")
    # One scalar to the driver: the current largest key.
    current_max = existing.agg(F.max(key)).first()[0] or 0
    added = assign_dense_keys(unseen, natural, key, start=current_max + 1)
    return existing.unionByName(added.select(key, *natural, *attrs))


def upsert_fact(existing: DataFrame | None, incoming: DataFrame, key: str = "order_id") -> DataFrame:
    """Replace rows whose ``key`` reappears in ``incoming`` and insert the new ones."""
    if existing is None:
        return incoming
    return existing.join(incoming.select(key), key, "left_anti").unionByName(incoming)


# ---------------------------------------------------------------- DuckDB statements

def _star_sql(select: str, curated_sql: str | None = None) -> str:
    """Wrap ``select`` with CTEs ``curated``, ``star``, the four dimensions and ``fact_order``.

    ``curated_sql`` defaults to the curated orders of the view ``raw_orders``.
    """
    from courierflow.operators.cleanse import CURATED_ORDERS_SQL

    return f"""
WITH curated AS ({curated_sql or CURATED_ORDERS_SQL}),
star AS (
  SELECT *, CAST(hour(time_ordered AT TIME ZONE 'UTC') AS INTEGER) AS hour,
         dayname(CAST(time_ordered AT TIME ZONE 'UTC' AS DATE)) AS day_of_week
  FROM curated WHERE restaurant_id IS NOT NULL AND city IS NOT NULL
),
dim_zone AS (
  SELECT CAST(row_number() OVER (ORDER BY city) AS BIGINT) AS zone_key, city
  FROM (SELECT DISTINCT city FROM star)
),
dim_date AS (
  SELECT CAST(row_number() OVER (ORDER BY order_date, hour) AS BIGINT) AS date_key,
         order_date, hour, day_of_week
  FROM (SELECT order_date, hour, day_of_week,
               row_number() OVER (PARTITION BY order_date, hour ORDER BY order_id) AS rn FROM star)
  WHERE rn = 1
),
dim_driver AS (
  SELECT CAST(row_number() OVER (ORDER BY driver_id) AS BIGINT) AS driver_key,
         driver_id, driver_age, driver_rating, vehicle_type
  FROM (SELECT driver_id, driver_age, driver_rating, vehicle_type,
               row_number() OVER (PARTITION BY driver_id ORDER BY order_id) AS rn FROM star)
  WHERE rn = 1
),
dim_restaurant AS (
  SELECT CAST(row_number() OVER (ORDER BY restaurant_id) AS BIGINT) AS restaurant_key,
         restaurant_id, restaurant_lat, restaurant_lon, city
  FROM (SELECT restaurant_id, restaurant_lat, restaurant_lon, city,
               row_number() OVER (PARTITION BY restaurant_id ORDER BY order_id) AS rn FROM star)
  WHERE rn = 1
),
fact_order AS (
  SELECT s.order_id, r.restaurant_key, d.driver_key, z.zone_key, t.date_key,
         CASE WHEN isnan(s.distance_km) THEN NULL ELSE s.distance_km END AS distance_km,
         s.prep_time_min, s.delivery_time_min,
         CASE WHEN isnan(CAST(s.order_amount AS VARCHAR)::DOUBLE) THEN NULL ELSE s.order_amount END AS order_amount,
         s.is_late
  FROM star s
  JOIN dim_restaurant r ON s.restaurant_id = r.restaurant_id
  JOIN dim_driver d ON s.driver_id = d.driver_id
  JOIN dim_zone z ON s.city = z.city
  JOIN dim_date t ON s.order_date = t.order_date AND s.hour = t.hour
)
{select}
"""


# DuckDB statements over ``raw_orders`` for each star table.
DIM_ZONE_SQL = _star_sql("SELECT * FROM dim_zone")
DIM_DATE_SQL = _star_sql("SELECT * FROM dim_date")
DIM_DRIVER_SQL = _star_sql("SELECT * FROM dim_driver")
DIM_RESTAURANT_SQL = _star_sql("SELECT * FROM dim_restaurant")
FACT_ORDER_SQL = _star_sql("SELECT * FROM fact_order")
