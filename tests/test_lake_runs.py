"""Run-by-run jobs on stored state: the versioned lake, the order history, and repairs of curated orders."""

from datetime import date

import duckdb
import pytest

from courierflow.operators import history
from courierflow.operators.cleanse import CURATED_ORDERS_SQL, curate_orders
from courierflow.plans import history as history_jobs
from courierflow.plans import lake
from courierflow.plans.lake import raw_orders, records_by_run
from courierflow.session import filtered_joins
from tests.test_cleansing import frame, order, ts


@pytest.fixture(scope="module")
def few_runs(odd_dir, tmp_path_factory):
    """A data folder with the records of every fifth ingest run."""
    folder = str(tmp_path_factory.mktemp("runs"))
    duckdb.sql(f"""
        SET TimeZone = 'UTC';
        COPY (SELECT * FROM '{odd_dir}/raw_orders.parquet' WHERE day(ingested_at) % 5 = 0)
        TO '{folder}/raw_orders.parquet' (FORMAT parquet)""")
    return folder


def data_files(tmp_path):
    return {str(p) for p in tmp_path.rglob("*.parquet") if "/data/" in str(p)}


def test_history_keeps_what_was_true(spark, tmp_path):
    path = str(tmp_path / "history")
    history_jobs.create_history(spark, path)
    for day, amount in ((1, 5.0), (2, 5.0), (3, float("nan")), (4, None), (5, 5.0), (5, 5.0)):
        records = frame(spark, [order(order_id="A", amount=amount, ingested=ts(1, day=day))])
        history_jobs.append_run(spark, records, path, date(2024, 3, day))
    stored = spark.read.parquet(path)
    found = sorted((r.valid_from.day, r.valid_to and r.valid_to.day, r.order_amount) for r in history.with_end(stored).collect())
    assert found == [(1, 3, 5.0), (3, 5, None), (5, None, 5.0)]
    assert [r.order_amount for r in history.facts_as_of(stored, date(2024, 3, 4)).collect()] == [None]


@pytest.fixture
def no_small_tables(spark):
    """Joins are planned as if both sides were large."""
    key = "spark.sql.autoBroadcastJoinThreshold"
    old = spark.conf.get(key)
    spark.conf.set(key, "-1")
    yield
    spark.conf.set(key, old)


def test_a_run_shuffles_only_the_stored_versions_of_its_own_orders(spark, small_dir, tmp_path, no_small_tables):
    path = str(tmp_path / "history")
    history_jobs.create_history(spark, path)
    run, records = next(records_by_run(raw_orders(spark, small_dir)))
    with filtered_joins(spark):
        new = history.new_versions(spark.read.schema(history_jobs.HISTORY_SCHEMA).parquet(path), records, run)
        assert "might_contain" in new._jdf.queryExecution().optimizedPlan().toString()
