"""The daily lake job and the reports computed on raw and cleansed orders."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from datetime import date, datetime, timedelta, timezone
from datetime import time as dtime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from courierflow.functions.geo import restaurant_id_from_position
from courierflow.functions.timing import utc_date
from courierflow.operators import cleanse, conformance, stacking
from courierflow.operators.intake import accepted_orders, rejected_values, type_raw_orders
from courierflow.session import job_dir, table_path
from courierflow.sources import lake

log = logging.getLogger(__name__)


def run_lake_job(spark: SparkSession, raw_path: str, lake_root: str,
                 raw: DataFrame | None = None) -> dict:
    """Raw zone -> cleansed zone (replaced) -> curated zone (dynamic partition overwrite).

    The cleansed zone is written once and the curated zone is built from the
    written files, so the raw zone is scanned once.  Row counts are gathered
    with observations on the writes instead of extra count jobs.
    Returns the zone paths and the counts.
    """
    raw_df = raw if raw is not None else lake.read_raw_orders(spark, raw_path)
    raw_obs, clean_obs = Observation("raw"), Observation("cleansed")
    raw_df = raw_df.observe(raw_obs, F.count(F.lit(1)).alias("rows"))
    cleansed_path, curated_path = f"{lake_root}/cleansed", f"{lake_root}/curated"
    cleansed = cleanse.clean_orders(raw_df).observe(clean_obs, F.count(F.lit(1)).alias("rows"))
    lake.write_cleansed(cleansed, cleansed_path)
    counts = {"raw": raw_obs.get["rows"], "cleansed": clean_obs.get["rows"]}
    log.info("lake job row counts: %s", counts)
    written = spark.read.schema(cleansed.schema).parquet(cleansed_path)
    lake.write_curated(cleanse.enrich_orders(written), curated_path)
    return {"cleansed": cleansed_path, "curated": curated_path, "counts": counts}


def run_csv_lake_job(spark: SparkSession, csv_path: str, lake_root: str) -> dict:
    """The lake job on raw orders delivered as an untyped CSV file.

    The file is parsed once, into typed records that keep each value that could not
    be read.  Those values are stored in a ``rejected_values`` zone of their own, one
    row each, and their records are curated with null in their place.
    """
    intake, rejected = f"{lake_root}/intake", f"{lake_root}/rejected_values"
    type_raw_orders(lake.read_raw_csv(spark, csv_path)).write.mode("overwrite").parquet(intake)
    typed = spark.read.parquet(intake)
    rejected_values(typed).write.mode("overwrite").parquet(rejected)
    return run_lake_job(spark, intake, lake_root, raw=accepted_orders(typed)) | {"rejected_values": rejected}


# ---------------------------------------------------------------- reports on (data_dir)

def raw_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return lake.read_raw_orders(spark, table_path(data_dir, "raw_orders"))


def cleansed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """One valid record per order of the raw zone."""
    return cleanse.clean_orders(raw_orders(spark, data_dir))


def rejected_order_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine: raw records removed by cleansing, with the first rule broken."""
    return cleanse.rejected_orders(raw_orders(spark, data_dir))


def curated_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated orders as a lazy plan (no writes)."""
    return cleanse.curate_orders(raw_orders(spark, data_dir))


def lake_curation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the lake job into a fresh lake folder and return the curated zone read back."""
    root = job_dir(spark, "lake")
    run_lake_job(spark, table_path(data_dir, "raw_orders"), root)
    return lake.read_curated(spark, f"{root}/curated")


def duplicate_order_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order ids with several raw records: copies, distinct versions, ingest runs, first/last ingest.

    Distinct versions are counted by grouping on the full row first (NaN equals
    NaN and null equals null in grouping), a pre-aggregated shuffle.
    """
    raw = raw_orders(spark, data_dir).filter(F.col("order_id").isNotNull())
    cols = raw.columns
    versions = raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    return (versions.groupBy("order_id")
            .agg(F.sum("_copies").alias("copies"),
                 F.count(F.lit(1)).alias("versions"),
                 F.count_distinct(utc_date("ingested_at")).alias("ingest_runs"),
                 F.min("ingested_at").alias("first_ingested_at"),
                 F.max("ingested_at").alias("last_ingested_at"))
            .filter(F.col("copies") > 1)
            .select("order_id", F.col("copies").cast("bigint"), F.col("versions").cast("bigint"),
                    F.col("ingest_runs").cast("bigint"), "first_ingested_at", "last_ingested_at"))


def restaurant_id_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restaurant ids derived from positions vs the ids stored on cleansed orders."""
    cleansed = cleansed_orders(spark, data_dir)
    derived = restaurant_id_from_position("restaurant_lat", "restaurant_lon")
    return (cleansed.groupBy("restaurant_lat", "restaurant_lon")
            .agg(F.count(F.lit(1)).alias("order_rows"),
                 F.count_if(F.col("restaurant_id").isNull() | (F.col("restaurant_id") != derived))
                 .alias("mismatched_rows"))
            .select("restaurant_lat", "restaurant_lon", derived.alias("restaurant_id"),
                    "order_rows", "mismatched_rows"))


def day_end_utc(day: date) -> datetime:
    """Midnight UTC after ``day``."""
    return datetime.combine(day + timedelta(days=1), dtime(), tzinfo=timezone.utc)


def ingest_runs(raw: DataFrame) -> list:
    """Distinct UTC dates of ingested_at in ascending order (one small value per run)."""
    return [r[0] for r in raw.select(utc_date("ingested_at").alias("run")).distinct().orderBy("run").collect()]


def records_by_run(raw: DataFrame) -> Iterator[tuple[date, DataFrame]]:
    """The ingest runs in order, each with its own records, read by a range that the scan can use."""
    for run in ingest_runs(raw):
        yield run, raw.where((F.col("ingested_at") >= F.lit(day_end_utc(run - timedelta(days=1))))
                             & (F.col("ingested_at") < F.lit(day_end_utc(run))))


def replay_ingest_runs(spark: SparkSession, raw_path: str, lake_root: str) -> str:
    """Rebuild the curated zone run by run, as the daily job saw the raw zone after each run.

    Run k cleanses every raw record ingested on or before day k and replaces
    only the (order_date, city) partitions its curated rows touch; older
    partitions stay.  Returns the curated zone path.
    """
    raw = lake.read_raw_orders(spark, raw_path)
    for run in ingest_runs(raw):
        # ingested_at < next midnight UTC: a plain range predicate the Parquet scan can push down.
        batch = raw.filter(F.col("ingested_at") < F.lit(day_end_utc(run)))
        run_lake_job(spark, raw_path, lake_root, raw=batch)
    return f"{lake_root}/curated"


def curated_dynamic_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """The curated zone as replaying every ingest run with dynamic partition overwrite leaves it.

    Computed in one pass from each order's per-run versions (see
    :mod:`courierflow.operators.replay`); :func:`replay_ingest_runs` is the
    literal run-by-run job and gives the same rows.
    """
    from courierflow.operators.replay import replayed_curated_lake

    return replayed_curated_lake(raw_orders(spark, data_dir))


def stacked_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per curated order: how many others its courier carried at pickup and on the way."""
    return stacking.stacked_deliveries(curated_orders(spark, data_dir))


def coordinate_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the curated zone with repaired restaurant positions and return it with the distances before."""
    path = f"{job_dir(spark, 'lake-repaired')}/curated"
    counts = Observation("repair")
    repaired = conformance.repair_positions(curated_orders(spark, data_dir)).observe(
        counts, F.count_if("repaired").alias("repaired"),
        F.count_if(F.col("distance_km") > conformance.PLAUSIBLE_KM).alias("still_implausible"))
    lake.write_curated(repaired, path)
    log.info("restaurant positions: %s", counts.get)
    return lake.read_curated(spark, path, extra="original_distance_km double, repaired boolean")


def city_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the mapping from every spelling of a city to the one that reports use, and return it."""
    path = f"{job_dir(spark, 'cities')}/city_names"
    conformance.city_spellings(curated_orders(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


# DuckDB statement over ``raw_orders``: profile of order ids with several raw records.
DUPLICATE_ORDER_REPORT_SQL = """
WITH versions AS (
  SELECT *, count(*) AS n FROM raw_orders WHERE order_id IS NOT NULL GROUP BY ALL
)
SELECT order_id, CAST(sum(n) AS BIGINT) AS copies, CAST(count(*) AS BIGINT) AS versions,
       CAST(count(DISTINCT CAST(ingested_at AT TIME ZONE 'UTC' AS DATE)) AS BIGINT) AS ingest_runs,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM versions GROUP BY order_id HAVING sum(n) > 1
"""


def _restaurant_id_sql() -> str:
    def grid(c):
        return f"replace(replace(printf('%.2f', {c}), '.', 'p'), '-', 'm')"

    return f"""
SELECT restaurant_lat, restaurant_lon, derived AS restaurant_id, CAST(count(*) AS BIGINT) AS order_rows,
       CAST(count(*) FILTER (WHERE restaurant_id IS NULL OR restaurant_id <> derived) AS BIGINT) AS mismatched_rows
FROM (SELECT *, 'REST_' || {grid('restaurant_lat')} || '_' || {grid('restaurant_lon')} AS derived
      FROM ({cleanse.CLEAN_ORDERS_SQL}))
GROUP BY restaurant_lat, restaurant_lon, derived
"""


# DuckDB statement over ``raw_orders``: derived restaurant ids per position on cleansed orders.
RESTAURANT_ID_CHECK_SQL = _restaurant_id_sql()
