"""One star from two lakes: curated batch orders, and completed orders known only from the status topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courierflow.functions.timing import utc_date
from courierflow.operators import cleanse, star
from courierflow.operators.assembly import COMPLETED_ORDERS_SQL
from courierflow.session import checkpoint_root


def combined_orders(curated: DataFrame, completed: DataFrame) -> DataFrame:
    """Star orders of both lakes with their ``source``, one per order: the batch row, or else the last completion.

    Completions pass the same rules for nulls and coordinates as batch orders.
    """
    batch = star.star_orders(curated).withColumn("source", F.lit("batch"))
    last = (star.star_orders(completed.withColumn("order_date", utc_date("time_ordered")))
            .where(~cleanse.missing_required() & cleanse.coordinates_in_range()))
    last = last.groupBy("order_id").agg(F.max_by(F.struct(*last.columns), "completion_no").alias("o")).select("o.*")
    only_streamed = last.join(batch.select("order_id"), "order_id", "left_anti").withColumn("source", F.lit("stream"))
    return batch.unionByName(only_streamed.drop("completion_no"), allowMissingColumns=True)


def build_combined_star(curated: DataFrame, completed: DataFrame) -> dict[str, DataFrame]:
    """The four dimensions and the fact, which also carries natural keys and ``source``.

    Attributes of a member come from its batch orders, and from streamed ones only if it has no others.
    """
    checkpoint_root(curated.sparkSession)
    # Files of the lake hold a day of a city each, so the tasks that read them get very different shares.
    orders = combined_orders(curated, completed).repartition("order_id").checkpoint()
    dims = {name: star.build_dimension(orders, name, prefer=["source"]) for name in star.DIMENSIONS}
    fact = star.lookup_keys(orders, dims).select(
        "order_id", "source", "restaurant_id", "driver_id", "city", "order_date", "hour",
        *[key for key, _, _ in star.DIMENSIONS.values()],
        *[F.nanvl(F.col(m), F.lit(None).cast("double")).alias(m) for m in star.FACT_MEASURES], "is_late")
    return {**dims, "fact_order": fact}


_BOTH_SQL = f"""
WITH batch AS (SELECT *, 'batch' AS source FROM ({cleanse.CURATED_ORDERS_SQL}) WHERE restaurant_id IS NOT NULL AND city IS NOT NULL),
streamed AS (
  SELECT * EXCLUDE (completion_no), CAST(time_ordered AS DATE) AS order_date, 'stream' AS source FROM ({COMPLETED_ORDERS_SQL})
  WHERE restaurant_id IS NOT NULL AND city IS NOT NULL AND driver_id IS NOT NULL
    AND restaurant_lat BETWEEN -90 AND 90 AND delivery_lat BETWEEN -90 AND 90
    AND restaurant_lon BETWEEN -180 AND 180 AND delivery_lon BETWEEN -180 AND 180
    AND order_id NOT IN (SELECT order_id FROM batch)
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY completion_no DESC) = 1)
SELECT * FROM batch UNION ALL BY NAME SELECT * FROM streamed
"""

# DuckDB statement over ``raw_orders`` and ``order_events``: the fact of both lakes.
COMBINED_FACT_SQL = f"""
SELECT order_id, source, restaurant_id, driver_id, city, order_date, hour,
       dense_rank() OVER (ORDER BY restaurant_id) AS restaurant_key, dense_rank() OVER (ORDER BY driver_id) AS driver_key,
       dense_rank() OVER (ORDER BY city) AS zone_key, dense_rank() OVER (ORDER BY order_date, hour) AS date_key,
       distance_km, prep_time_min, delivery_time_min,
       CASE WHEN isnan(CAST(order_amount AS VARCHAR)::DOUBLE) THEN NULL ELSE order_amount END AS order_amount, is_late
FROM (SELECT *, CAST(hour(time_ordered AT TIME ZONE 'UTC') AS INTEGER) AS hour FROM ({_BOTH_SQL}))
"""
