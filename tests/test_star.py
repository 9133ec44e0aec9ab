"""Star schema, marts and reports against DuckDB; keys, merges and run replays."""

import datetime as dt

from pyspark.sql import functions as F

from courierflow.operators import keys, reports, star
from courierflow.plans import warehouse
from tests.compare import assert_same_rows
from tests.test_cleansing import frame, order, ts

STAR_CASES = [
    ("dim_zone", star.DIM_ZONE_SQL), ("dim_date", star.DIM_DATE_SQL), ("dim_driver", star.DIM_DRIVER_SQL),
    ("dim_restaurant", star.DIM_RESTAURANT_SQL), ("fact_order", star.FACT_ORDER_SQL),
]


def test_star_tables_against_duckdb(spark, medium_dir):
    tables = warehouse.star_schema(spark, medium_dir, *star.DIMENSIONS)
    for name, sql in STAR_CASES:
        assert_same_rows(tables[name], sql, medium_dir)


def test_reports_against_duckdb(spark, medium_dir):
    for fn, sql, ordered in [
        (warehouse.mart_delivery_summary, reports.MART_DELIVERY_SUMMARY_SQL, False),
        (warehouse.mart_distance_vs_time, reports.MART_DISTANCE_VS_TIME_SQL, False),
        (warehouse.orders_by_hour_city, reports.ORDERS_BY_HOUR_CITY_SQL, True),
        (warehouse.daily_delivery_time, reports.DAILY_DELIVERY_TIME_SQL, True),
        (warehouse.top_late_restaurants, reports.TOP_LATE_RESTAURANTS_SQL, True),
        (warehouse.distance_outliers, reports.DISTANCE_OUTLIERS_SQL, False),
        (warehouse.courier_daily_load, reports.COURIER_DAILY_LOAD_SQL, False),
        (warehouse.late_rate_by_distance_band, reports.LATE_RATE_BY_DISTANCE_BAND_SQL, False),
        (warehouse.delivery_time_percentiles, reports.DELIVERY_TIME_PERCENTILES_SQL, False),
    ]:
        assert_same_rows(fn(spark, medium_dir), sql, medium_dir, ordered=ordered)


def test_star_on_odd_rows(spark, odd_dir):
    tables = warehouse.star_schema(spark, odd_dir, *star.DIMENSIONS)
    for name, sql in STAR_CASES:
        assert_same_rows(tables[name], sql, odd_dir)


def test_dense_keys_match_global_order(spark):
    words = [f"k{i:05d}" for i in range(0, 5000, 7)] + ["Z", "a", "é", "é"]
    df = spark.createDataFrame([(w,) for w in words], "w string")
    got = {r.w: r.key for r in keys.assign_dense_keys(df, ["w"], "key", num_partitions=5).collect()}
    want = {w: i + 1 for i, w in enumerate(sorted(words))}
    assert got == want


def test_mart_counts_sum_to_fact(spark, small_dir):
    t = warehouse.star_schema(spark, small_dir, *star.DIMENSIONS)
    mart = reports.mart_delivery_summary(t["fact_order"], t["dim_zone"], t["dim_date"])
    assert mart.agg(F.sum("total_orders")).first()[0] == t["fact_order"].count()


def test_top_late_ordering(spark):
    # A late on 3 of 100, B on 1 of 1, C on 0 of 5.
    rows = []
    for i in range(100):
        rows.append(order(f"A{i:03d}", restaurant_id="REST_A", delivered=ts(11, 10) if i < 3 else None))
    rows.append(order("B000", restaurant_id="REST_B", delivered=ts(11, 10)))
    rows += [order(f"C{i}", restaurant_id="REST_C") for i in range(5)]
    t = star.build_star(__import__("courierflow.operators.cleanse", fromlist=["x"]).curate_orders(frame(spark, rows)))
    top = reports.top_late_restaurants(t["fact_order"], t["dim_restaurant"]).collect()
    assert [(r.restaurant_id, r.late_orders, r.total_orders, r.late_rate_pct) for r in top] == [
        ("REST_A", 3, 100, 3.0), ("REST_B", 1, 1, 100.0)]


def test_merge_is_insert_only(spark):
    from courierflow.operators.cleanse import curate_orders

    first = star.star_orders(curate_orders(frame(spark, [order("O1", driver_id="D1", rating=4.0)])))
    dim = star.merge_dimension(None, first, "dim_driver")
    second = star.star_orders(curate_orders(frame(spark, [
        order("O2", driver_id="D1", rating=1.0), order("O3", driver_id="D0", rating=2.0)])))
    merged = {r.driver_id: (r.driver_key, r.driver_rating) for r in star.merge_dimension(dim, second, "dim_driver").collect()}
    assert merged == {"D1": (1, 4.0), "D0": (2, 2.0)}
    again = star.merge_dimension(star.merge_dimension(dim, second, "dim_driver"), second, "dim_driver")
    assert again.count() == 2


def _runs_table(spark):
    # Three ingest runs with a correction, a city move and an invalid resend.
    rows = [
        order("O1", city="Can Tho", ingested=ts(2, day=2), amount=1.0),
        order("O2", city="Da Nang", ingested=ts(2, day=2), driver_id="D2"),
        order("O3", city="Ha Noi", ingested=ts(3, day=2), driver_id="D3", restaurant_id=None),
        order("O1", city="Hue", ingested=ts(2, day=3), amount=2.0),            # moves partition
        order("O2", city="Da Nang", ingested=ts(2, day=3), rating=9.0),        # invalid resend
        order("O4", city="Ha Noi", ingested=ts(2, day=4), driver_id="D0"),
        order("O3", city="Ha Noi", ingested=ts(2, day=4), driver_id="D3"),
    ]
    return frame(spark, rows)
