"""Cleansing, rejection and enrichment on hand-built rows, and against DuckDB statements."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from courierflow.operators import cleanse
from courierflow.schemas import RAW_ORDERS_SCHEMA
from tests.compare import assert_same_rows

UTC = dt.timezone.utc


def ts(h, m=0, s=0, us=0, day=1):
    return dt.datetime(2024, 1, day, h, m, s, us, tzinfo=UTC)


def order(order_id="ORD1", driver_id="DEL1", rating=4.5, lat=10.7, lon=106.7, dlat=10.8, dlon=106.8,
          city="Ha Noi", ordered=None, picked=None, delivered=None, ingested=None, amount=100000.0,
          restaurant_id="REST_10p70_106p70", age=30):
    ordered = ordered or ts(10)
    return (order_id, driver_id, age, rating, lat, lon, dlat, dlon, "Meal", "scooter", restaurant_id, city,
            ordered.date(), ordered, picked or ts(10, 20), delivered or ts(10, 50), amount, ingested or ts(23))


def frame(spark, rows):
    return spark.createDataFrame(rows, RAW_ORDERS_SCHEMA)


def test_rules_and_reasons(spark):
    rows = [
        order("A"),                                   # valid
        order("B", driver_id=None),                   # missing driver
        order("C", lat=float("nan")),                 # NaN coordinate
        order("D", dlat=90.0001),                     # out of range
        order("E", lat=90.0, lon=-180.0),             # bounds inclusive
        order("F", lat=0.0, lon=0.0),                 # (0, 0) passes
        order("G", rating=None),                      # null rating passes
        order("H", rating=5.1),                       # rating out of range
        order("I", rating=float("nan")),              # NaN rating fails
        order("J", rating=-0.1),
        order("K", rating=0.0),
    ]
    df = frame(spark, rows)
    kept = {r.order_id for r in cleanse.clean_orders(df).collect()}
    assert kept == {"A", "E", "F", "G", "K"}
    reasons = {r.order_id: r.reason for r in cleanse.rejected_orders(df).collect()}
    assert reasons == {"B": "missing_required", "C": "missing_required", "D": "coordinate_out_of_range",
                       "H": "rating_out_of_range", "I": "rating_out_of_range", "J": "rating_out_of_range"}


def test_keep_preference_and_duplicates(spark):
    rows = [
        order("A", ingested=ts(1, day=2), amount=1.0),
        order("A", ingested=ts(1, day=3), amount=2.0),           # latest ingest wins
        order("A", ingested=ts(1, day=4), rating=7.5),          # latest but invalid: never kept
        order("B", ordered=ts(9), amount=1.0),
        order("B", ordered=ts(8), amount=2.0),                   # same ingest: earliest order time
        order("C"), order("C"), order("C"),                      # exact repeats collapse
    ]
    df = frame(spark, rows)
    kept = {r.order_id: r.order_amount for r in cleanse.clean_orders(df).collect()}
    assert kept == {"A": 2.0, "B": 2.0, "C": 100000.0}
    rejected = cleanse.rejected_orders(df).groupBy("reason").count().collect()
    assert {r.reason: r["count"] for r in rejected} == {"duplicate_order": 4, "rating_out_of_range": 1}
    # cleansed plus rejected rows are exactly the raw rows
    assert cleanse.clean_orders(df).count() + cleanse.rejected_orders(df).count() == len(rows)


def test_enrichment_edges(spark):
    rows = [
        order("same", lat=1.0, lon=1.0, dlat=1.0, dlon=1.0),
        order("deg", lat=0.0, lon=0.0, dlat=0.0, dlon=1.0),
        order("anti", lat=0.0, lon=0.0, dlat=0.0, dlon=180.0),
        order("on_time", picked=ts(10, 0, 0), delivered=ts(10, 45, 0)),
        order("on_time_fraction", picked=ts(10, 0, 0), delivered=ts(10, 45, 0, 900000)),
        order("late", picked=ts(10, 0, 0), delivered=ts(10, 45, 1)),
        order("negative", ordered=ts(10), picked=ts(10, 30), delivered=ts(10, 10)),
    ]
    out = {r.order_id: r for r in cleanse.curate_orders(frame(spark, rows)).collect()}
    assert out["same"].distance_km == 0.0
    assert out["deg"].distance_km == pytest.approx(111.194927, abs=1e-6)
    assert out["anti"].distance_km == pytest.approx(20015.086796, abs=1e-6)
    assert out["on_time"].is_late is False and out["on_time_fraction"].is_late is False
    assert out["late"].is_late is True
    assert out["negative"].delivery_time_min == -20.0 and out["negative"].is_late is False
    assert out["negative"].prep_time_min == 30.0
    assert not any(math.isnan(r.distance_km) for r in out.values())


def test_against_duckdb(spark, medium_dir):
    from courierflow.plans import lake

    assert_same_rows(lake.cleansed_orders(spark, medium_dir), cleanse.CLEAN_ORDERS_SQL, medium_dir)
    assert_same_rows(lake.rejected_order_records(spark, medium_dir), cleanse.REJECTED_ORDERS_SQL, medium_dir)
    assert_same_rows(lake.curated_orders(spark, medium_dir), cleanse.CURATED_ORDERS_SQL, medium_dir)


def test_odd_rows_against_duckdb(spark, odd_dir):
    from courierflow.plans import lake

    assert_same_rows(lake.cleansed_orders(spark, odd_dir), cleanse.CLEAN_ORDERS_SQL, odd_dir)
    assert_same_rows(lake.rejected_order_records(spark, odd_dir), cleanse.REJECTED_ORDERS_SQL, odd_dir)
    assert_same_rows(lake.duplicate_order_report(spark, odd_dir), lake.DUPLICATE_ORDER_REPORT_SQL, odd_dir)
    assert_same_rows(lake.restaurant_id_check(spark, odd_dir), lake.RESTAURANT_ID_CHECK_SQL, odd_dir)


def test_restaurant_grid_ids(spark):
    from courierflow.functions.geo import restaurant_id_from_position

    df = spark.createDataFrame([(10.125, -2.675), (-0.001, 106.7), (10.7766, 106.7012)], "lat double, lon double")
    got = [r[0] for r in df.select(restaurant_id_from_position("lat", "lon")).collect()]
    assert got == ["REST_10p12_m2p67", "REST_m0p00_106p70", "REST_10p78_106p70"]
