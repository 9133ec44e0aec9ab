"""Upserts into a database, one transaction per run, and published tables found by name."""

import datetime as dt

import pytest
from courierflow.plans import warehouse


@pytest.fixture
def url(tmp_path):
    return f"jdbc:derby:{tmp_path}/database;create=true"


def test_published_tables_are_found_by_name(spark, small_dir):
    found = {r.relation_name: r for r in warehouse.warehouse_sql_tables(spark, small_dir, "sales").collect()}
    assert sorted(found) == sorted(warehouse.PUBLISHED_TABLES)
    assert found["fact_order"].row_count == found["stg_orders"].row_count == found["mart_distance_vs_time"].row_count > 0
    assert found["dim_zone"].column_names == ["zone_key", "city"]
    again = {r.relation_name: r for r in warehouse.warehouse_sql_tables(spark, small_dir, "sales").collect()}
    assert again == found
