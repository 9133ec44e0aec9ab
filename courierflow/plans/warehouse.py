"""Warehouse jobs: full refresh, run-by-run load, database export, and the star reports."""

from __future__ import annotations

import logging
import uuid
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courierflow.functions.timing import utc_date, utc_hour
from courierflow.operators import both_lakes, quality, reports, star
from courierflow.operators.cleanse import enrich_orders
from courierflow.plans.events import order_assembly_backfill
from courierflow.plans.lake import curated_orders, day_end_utc, ingest_runs, run_lake_job
from courierflow.schemas import RAW_ORDERS_SCHEMA
from courierflow.session import checkpoint_root, job_dir, table_path
from courierflow.sources import lake

log = logging.getLogger(__name__)

STAR_TABLES = ["dim_restaurant", "dim_driver", "dim_zone", "dim_date", "fact_order"]
PUBLISHED_TABLES = [*STAR_TABLES, "stg_orders", "mart_delivery_summary", "mart_distance_vs_time"]


def star_schema(spark: SparkSession, data_dir: str, *dimensions: str) -> dict[str, DataFrame]:
    """The named dimensions and the fact with their keys, built from the raw zone."""
    return star.build_star(curated_orders(spark, data_dir), dimensions)


# ---------------------------------------------------------------- full refresh job

def publish(spark: SparkSession, snapshot: str, warehouse_root: str) -> None:
    """Make a finished snapshot folder the published one.

    Each publication adds a line with its time to the ``published`` folder, and
    readers take the latest.  Nothing is deleted or overwritten, so a crash at any
    point leaves the tables published before readable.
    """
    line = F.concat_ws(" ", F.lpad(F.unix_micros(F.current_timestamp()).cast("string"), 20, "0"), F.lit(snapshot))
    spark.range(1).coalesce(1).select(line.alias("value")).write.mode("append").text(f"{warehouse_root}/published")


def published_snapshot(spark: SparkSession, warehouse_root: str) -> str:
    """The folder of the snapshot published last."""
    return spark.read.text(f"{warehouse_root}/published").agg(F.max("value")).first()[0].split(" ", 1)[1]


def published_tables(spark: SparkSession, warehouse_root: str, names=None, database: str | None = None) -> dict[str, DataFrame]:
    """The tables of the published snapshot, also registered as temporary views under their names.

    With ``database``, they become views of that database in the session's
    catalog; in a persistent catalog every later session can query them by name.
    """
    snapshot = published_snapshot(spark, warehouse_root)
    out = {}
    for name in names or PUBLISHED_TABLES:
        out[name] = spark.read.parquet(f"{snapshot}/{name}")
        out[name].createOrReplaceTempView(name)
        if database:
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{warehouse_root}/database'")
            spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS SELECT * FROM parquet.`{snapshot}/{name}`")
    return out


def refresh_warehouse(spark: SparkSession, raw_path: str, lake_root: str, warehouse_root: str,
                      database: str | None = None) -> dict[str, DataFrame]:
    """Daily job: curate, rebuild the star from scratch, test it, then publish star, staging model and marts.

    One entry point a scheduler can call and retry: every output goes to a new
    snapshot that is published only after the ten data tests pass, so a failed
    or repeated run never leaves a half-published warehouse.  The star is built
    from the cleansed zone of this run: the curated zone also keeps partitions
    of earlier days, which may hold an order under its former city.
    """
    zones = run_lake_job(spark, raw_path, lake_root)
    cleansed = spark.read.schema(RAW_ORDERS_SCHEMA).parquet(zones["cleansed"])
    tables = star.build_star(enrich_orders(cleansed))
    snapshot = f"{warehouse_root}/snapshots/{uuid.uuid4().hex}"

    def stored(name: str, table: DataFrame) -> DataFrame:
        table.write.parquet(f"{snapshot}/{name}")
        return spark.read.parquet(f"{snapshot}/{name}")

    written = {name: stored(name, tables[name]) for name in STAR_TABLES}
    fact = written["fact_order"]
    quality.assert_passed(quality.data_test_results(fact, {n: t for n, t in written.items() if n != "fact_order"}))
    stored("stg_orders", reports.stg_orders(fact))
    stored("mart_delivery_summary", reports.mart_delivery_summary(fact, written["dim_zone"], written["dim_date"]))
    stored("mart_distance_vs_time", reports.mart_distance_vs_time(fact))
    publish(spark, snapshot, warehouse_root)
    return published_tables(spark, warehouse_root, database=database)


def warehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the refresh job into fresh folders and return the published fact."""
    root = job_dir(spark, "warehouse")
    tables = refresh_warehouse(spark, table_path(data_dir, "raw_orders"), f"{root}/lake", f"{root}/warehouse")
    return tables["fact_order"]


def published_relations(spark: SparkSession, database: str) -> DataFrame:
    """Every published table as a session finds it by name: its columns and its number of rows."""
    counts = []
    for name in PUBLISHED_TABLES:
        table = spark.table(f"{database}.{name}")
        columns = F.array(*map(F.lit, table.columns))
        counts.append(table.agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(name).alias("relation_name"), columns.alias("column_names"), "row_count"))
    return reduce(DataFrame.union, counts)


def warehouse_sql_tables(spark: SparkSession, data_dir: str, database: str = "courierflow") -> DataFrame:
    """Run the refresh job with its tables published in a database, then look them up by name in a new session.

    The names last as long as the catalog: for other applications, build the session
    with a persistent one.
    """
    root = job_dir(spark, "warehouse-named")
    refresh_warehouse(spark, table_path(data_dir, "raw_orders"), f"{root}/lake", f"{root}/warehouse", database)
    return published_relations(spark.newSession(), database)


def load_both_lakes(spark: SparkSession, curated: DataFrame, completed: DataFrame, warehouse_root: str) -> dict[str, DataFrame]:
    """Publish a star that also holds the orders known only from the status topic."""
    snapshot = f"{warehouse_root}/snapshots/{uuid.uuid4().hex}"
    for name, table in both_lakes.build_combined_star(curated, completed).items():
        table.write.parquet(f"{snapshot}/{name}")
    publish(spark, snapshot, warehouse_root)
    return published_tables(spark, warehouse_root, STAR_TABLES)


def lake_and_stream_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the batch lake and the completed orders of the topic, load both and return the published fact."""
    root = job_dir(spark, "both-lakes")
    zones = run_lake_job(spark, table_path(data_dir, "raw_orders"), f"{root}/lake")
    order_assembly_backfill(spark, data_dir).write.parquet(f"{root}/completed")
    tables = load_both_lakes(spark, lake.read_curated(spark, zones["curated"]), spark.read.parquet(f"{root}/completed"),
                             f"{root}/warehouse")
    return tables["fact_order"]


# ---------------------------------------------------------------- run-by-run load

def load_run(spark: SparkSession, run_raw: DataFrame, warehouse: dict[str, DataFrame] | None,
             snapshot_dir: str, run=None) -> dict[str, DataFrame]:
    """Load one ingest run into the warehouse: insert-only dimension merges, fact upsert.

    The run's records are curated on their own; its star orders extend each
    dimension with unseen members and replace or insert fact rows by order_id.
    The new state is written as one snapshot (dimensions and fact together) and
    returned read from there, which also cuts the lineage between runs.
    """
    star_rows = star.star_orders(curated_from(run_raw)).cache()
    dims = {}
    for name in star.DIMENSIONS:
        stamp = {"first_run": F.lit(run).cast("date")} if name == "dim_driver" else None
        dims[name] = star.merge_dimension(warehouse[name] if warehouse else None, star_rows, name, stamp)
    fact_rows = star_facts_with_natural_keys(star_rows, dims)
    fact = star.upsert_fact(warehouse["fact_order"] if warehouse else None, fact_rows)
    out = {}
    for name, df in {**dims, "fact_order": fact}.items():
        df.write.mode("overwrite").parquet(f"{snapshot_dir}/{name}")
        out[name] = spark.read.parquet(f"{snapshot_dir}/{name}")
    star_rows.unpersist()
    return out


def curated_from(raw: DataFrame) -> DataFrame:
    """Curated rows of one run's raw records."""
    from courierflow.operators.cleanse import curate_orders

    return curate_orders(raw)


def star_facts_with_natural_keys(star_rows: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Fact rows carrying natural and surrogate keys (the run-by-run load's fact layout)."""
    keyed = star.lookup_keys(star_rows, dims)
    return keyed.select(
        "order_id", "restaurant_id", "driver_id", "city", "order_date", "hour",
        "restaurant_key", "driver_key", "zone_key", "date_key",
        *[F.nanvl(F.col(m), F.lit(None).cast("double")).alias(m) for m in star.FACT_MEASURES],
        "is_late")


def load_runs_incrementally(spark: SparkSession, raw_path: str, warehouse_root: str) -> dict[str, DataFrame]:
    """Load the raw zone run by run (UTC ingest dates, ascending) into an initially empty warehouse."""
    raw = lake.read_raw_orders(spark, raw_path)
    warehouse = None
    for run in ingest_runs(raw):
        run_raw = raw.filter((F.col("ingested_at") < F.lit(day_end_utc(run)))
                             & (F.col("ingested_at") >= F.lit(day_end_utc(run - timedelta(days=1)))))
        warehouse = load_run(spark, run_raw, warehouse, f"{warehouse_root}/run={run.isoformat()}", run)
    return warehouse


def incremental_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final fact (with natural keys) after loading every ingest run in order.

    Computed in one pass (:func:`courierflow.operators.replay.incremental_warehouse`);
    :func:`load_runs_incrementally` is the literal run-by-run load and agrees.
    """
    from courierflow.operators.replay import incremental_warehouse

    return incremental_warehouse(lake.read_raw_orders(spark, table_path(data_dir, "raw_orders")))["fact_order"]


def driver_dimension_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Driver dimension after the run-by-run load, with the run that first brought each courier."""
    from courierflow.operators.replay import incremental_dimension, per_run_star_orders

    raw = lake.read_raw_orders(spark, table_path(data_dir, "raw_orders"))
    dim = incremental_dimension(per_run_star_orders(raw), "dim_driver")
    return dim.select("driver_key", "driver_id", "driver_age", "driver_rating", "vehicle_type", "first_run")


# ---------------------------------------------------------------- star reports on (data_dir)

def dim_zone(spark, data_dir):
    """Zone dimension: one member per city of the star orders, keyed in code-point order."""
    return star_schema(spark, data_dir, "dim_zone")["dim_zone"]


def dim_date(spark, data_dir):
    """Hourly date dimension: observed (order_date, hour) pairs with weekday names."""
    return star_schema(spark, data_dir, "dim_date")["dim_date"]


def dim_driver(spark, data_dir):
    """Driver dimension: attributes from each courier's lowest order_id."""
    return star_schema(spark, data_dir, "dim_driver")["dim_driver"]


def dim_restaurant(spark, data_dir):
    """Restaurant dimension: position and city from each restaurant's lowest order_id."""
    return star_schema(spark, data_dir, "dim_restaurant")["dim_restaurant"]


def fact_order(spark, data_dir):
    """Order fact: surrogate keys and delivery measures per star order."""
    return star_schema(spark, data_dir, *star.DIMENSIONS)["fact_order"]


def mart_delivery_summary(spark, data_dir):
    """Orders, mean delivery time, mean distance and late orders per city and hour."""
    t = star_schema(spark, data_dir, "dim_zone", "dim_date")
    return reports.mart_delivery_summary(t["fact_order"], t["dim_zone"], t["dim_date"])


def mart_distance_vs_time(spark, data_dir):
    """Distance, delivery time and late flag of every fact row."""
    return reports.mart_distance_vs_time(star_schema(spark, data_dir)["fact_order"])


def orders_by_hour_city(spark, data_dir):
    """Order counts by hour of day and zone city, sorted."""
    t = star_schema(spark, data_dir, "dim_zone", "dim_date")
    return reports.orders_by_hour_city(t["fact_order"], t["dim_zone"], t["dim_date"])


def daily_delivery_time(spark, data_dir):
    """Mean delivery time (one decimal) and orders per day and zone city, sorted."""
    t = star_schema(spark, data_dir, "dim_zone", "dim_date")
    return reports.daily_delivery_time(t["fact_order"], t["dim_zone"], t["dim_date"])


def top_late_restaurants(spark, data_dir):
    """The ten restaurants with the most late orders, with totals and late rate."""
    t = star_schema(spark, data_dir, "dim_restaurant")
    return reports.top_late_restaurants(t["fact_order"], t["dim_restaurant"])


def delivery_time_percentiles(spark, data_dir):
    """Approximate median and 90th percentile delivery time per zone city."""
    t = star_schema(spark, data_dir, "dim_zone")
    return reports.delivery_time_percentiles(t["fact_order"], t["dim_zone"])


def distance_outliers(spark, data_dir):
    """One-row profile of implausible distances before the model's 20 km filter."""
    t = star_schema(spark, data_dir, "dim_restaurant")
    return reports.distance_outliers(t["fact_order"], t["dim_restaurant"])


def check_fk_relationships(spark, data_dir):
    """Fact foreign keys without a dimension member (empty when consistent)."""
    t = star_schema(spark, data_dir, *star.DIMENSIONS)
    return quality.orphan_foreign_keys(t["fact_order"], t)


def check_load_constraints(spark, data_dir):
    """The eight load constraints checked on curated orders."""
    return quality.load_constraint_violations(curated_orders(spark, data_dir))


# ---------------------------------------------------------------- checks on the replayed lake

def lake_fact(curated_lake: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Fact over every lake row (duplicates kept) with keys from dimensions built from the lake.

    A key is null where the natural key is null or has no member.
    """
    star_rows = star.star_orders(curated_lake)
    dims = star.build_dimensions(star_rows)
    rows = curated_lake.withColumn("hour", utc_hour("time_ordered"))
    fact = star.lookup_keys(rows, dims).select("order_id", "restaurant_key", "driver_key", "zone_key", "date_key")
    return fact, dims


def _replayed_lake(spark, data_dir):
    """The replayed curated lake, computed once and kept in the checkpoint folder, as the checks read it many times."""
    from courierflow.plans.lake import curated_dynamic_overwrite

    checkpoint_root(spark)
    return curated_dynamic_overwrite(spark, data_dir).checkpoint()


def check_unique_order_id(spark, data_dir):
    """Order ids stored more than once in the replayed curated lake."""
    return quality.duplicate_keys(_replayed_lake(spark, data_dir))


def check_not_null_keys(spark, data_dir):
    """Null order ids and foreign keys in the fact loaded from the replayed lake."""
    fact, _ = lake_fact(_replayed_lake(spark, data_dir))
    return quality.null_key_counts(fact)


def data_test_suite(spark, data_dir):
    """The ten data tests on the fact loaded from the replayed lake."""
    fact, dims = lake_fact(_replayed_lake(spark, data_dir))
    return quality.data_test_results(fact.checkpoint(), dims)


# ---------------------------------------------------------------- database export

FACT_EXTRACT_SQL = (
    'SELECT "order_id", "restaurant_key", "driver_key", "zone_key", "date_key", "distance_km", '
    '"prep_time_min", "delivery_time_min", "order_amount", "is_late" FROM fact_order')


def export_warehouse(spark: SparkSession, tables: dict[str, DataFrame], url: str, read_partitions: int = 8) -> DataFrame:
    """Replace the star tables in a database, then read the fact back through a query."""
    from courierflow.sources.jdbc import export_star, read_query

    export_star(spark, tables, url)
    return read_query(spark, url, FACT_EXTRACT_SQL, partition_column='"date_key"', num_partitions=read_partitions)


def database_url(spark: SparkSession, root: str) -> str:
    """The database that the session setting ``spark.courierflow.jdbc.url`` names.

    A local session without it uses an embedded one, which only its own process can
    open; a cluster session must set it.
    """
    url = spark.conf.get("spark.courierflow.jdbc.url", None)
    if not url:
        if not spark.sparkContext.master.startswith("local[") and spark.sparkContext.master != "local":
            raise RuntimeError("no database: set spark.courierflow.jdbc.url")
        url = f"jdbc:derby:{root.removeprefix('file:')}/derby/warehouse;create=true"
    return url


def jdbc_warehouse_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the warehouse, export it to a database and read the fact back."""
    root = job_dir(spark, "warehouse-jdbc")
    tables = refresh_warehouse(spark, table_path(data_dir, "raw_orders"), f"{root}/lake", f"{root}/warehouse")
    return export_warehouse(spark, tables, database_url(spark, root))


def upsert_runs(spark: SparkSession, raw: DataFrame, url: str) -> DataFrame:
    """Load ingest runs into the database one after the other and report what each changed per table.

    All runs are staged at once; each is then merged in a transaction of its own, so a
    failed run leaves the tables as the run before left them.
    """
    from courierflow.operators.replay import run_loads
    from courierflow.sources.jdbc import merge_run, stage_runs

    stage_runs(spark, run_loads(raw), url)
    report = [row for run in ingest_runs(raw) for row in merge_run(spark, url, run)]
    return spark.createDataFrame(report, "run_date date, table_name string, incoming_rows bigint, inserted_rows bigint, "
                                         "updated_rows bigint, unchanged_rows bigint, table_rows bigint")


def jdbc_warehouse_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the star schema into a database after every ingest run; one row per run and table."""
    raw = lake.read_raw_orders(spark, table_path(data_dir, "raw_orders"))
    return upsert_runs(spark, raw, database_url(spark, job_dir(spark, "warehouse-upsert")))


# ---------------------------------------------------------------- stage counts

def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts from raw records to the model's training rows, one row per stage."""
    from courierflow.operators import cleanse, eta

    raw = lake.read_raw_orders(spark, table_path(data_dir, "raw_orders"))
    cleansed = cleanse.clean_orders(raw)
    curated = cleanse.enrich_orders(cleansed)
    tables = star.build_star(curated)
    joined = eta.joined_training_rows(tables["fact_order"], tables["dim_driver"])
    complete = eta.complete_features(joined)
    kept = complete.filter(F.col("distance_km") <= eta.MAX_DISTANCE_KM)
    stages = [("raw", raw), ("cleansed", cleansed), ("curated", curated),
              *[(n, tables[n]) for n in ("dim_restaurant", "dim_driver", "dim_zone", "dim_date", "fact_order")],
              ("training_joined", joined), ("training_complete", complete), ("training_kept", kept)]
    counts = [df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(F.lit(name).alias("stage"), "row_count")
              for name, df in stages]
    return reduce(lambda a, b: a.unionByName(b), counts)


def courier_daily_load(spark, data_dir):
    """Per courier and day: orders, mean delivery time and late share."""
    t = star_schema(spark, data_dir, "dim_driver", "dim_date")
    return reports.courier_daily_load(t["fact_order"], t["dim_driver"], t["dim_date"])


def late_rate_by_distance_band(spark, data_dir):
    """Late share and mean delivery time per 1 km distance band and courier vehicle."""
    t = star_schema(spark, data_dir, "dim_driver")
    return reports.late_rate_by_distance_band(t["fact_order"], t["dim_driver"])
