"""The refresh job publishes only after the data tests pass, and reruns give the same tables."""

import pytest
from courierflow.operators.cleanse import curate_orders
from courierflow.plans import warehouse
from courierflow.sources import lake
from tests.test_cleansing import frame, order, ts


def test_refresh_publishes_and_is_repeatable(spark, small_dir, tmp_path):
    raw = f"{small_dir}/raw_orders.parquet"
    first = warehouse.refresh_warehouse(spark, raw, str(tmp_path / "lake"), str(tmp_path / "wh"))
    pointer = warehouse.published_snapshot(spark, str(tmp_path / "wh"))
    second = warehouse.refresh_warehouse(spark, raw, str(tmp_path / "lake"), str(tmp_path / "wh"))
    for name in warehouse.STAR_TABLES:
        a = sorted(map(repr, first[name].collect()))
        b = sorted(map(repr, second[name].collect()))
        assert a == b, name
    assert warehouse.published_snapshot(spark, str(tmp_path / "wh")) != pointer


def test_refresh_after_an_order_changed_city(spark, tmp_path):
    raw, lake_root, root = (str(tmp_path / n) for n in ("raw", "lake", "wh"))
    frame(spark, [order(order_id="A", city="Hanoi"), order(order_id="B", city="Hue")]).write.parquet(raw)
    warehouse.refresh_warehouse(spark, raw, lake_root, root)
    frame(spark, [order(order_id="A", city="Hue", ingested=ts(23, day=2))]).write.mode("append").parquet(raw)
    tables = warehouse.refresh_warehouse(spark, raw, lake_root, root)
    assert sorted(r.order_id for r in tables["fact_order"].collect()) == ["A", "B"]
    assert [r.city for r in tables["dim_zone"].collect()] == ["Hue"]


def test_fact_sees_files_added_between_calls(spark, tmp_path):
    raw = str(tmp_path / "raw_orders.parquet")
    frame(spark, [order(order_id="A")]).write.parquet(raw)
    assert warehouse.fact_order(spark, str(tmp_path)).count() == 1
    frame(spark, [order(order_id="B")]).write.mode("append").parquet(raw)
    assert warehouse.fact_order(spark, str(tmp_path)).count() == 2


def test_cities_survive_the_curated_zone(spark, tmp_path):
    cities = [None, "", "007", " Hue ", "~", "~Hue", "a/b=c"]
    rows = [order(order_id=str(i), city=c) for i, c in enumerate(cities)]
    curated = curate_orders(frame(spark, rows))
    path = str(tmp_path / "curated")
    lake.write_curated(curated, path)
    lake.write_curated(curated.where("city = ''"), path)
    got = {r.order_id: r.city for r in lake.read_curated(spark, path).collect()}
    assert got == {str(i): c for i, c in enumerate(cities)}


def test_mart_without_keys_needs_no_join(spark, small_dir):
    plan = warehouse.mart_distance_vs_time(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan
