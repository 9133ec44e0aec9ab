"""Partner feed required columns and lenient typing."""

import pytest

from courierflow.operators import feed
from courierflow.plans import feed as feed_jobs
from tests.compare import assert_same_rows

COLUMNS = list(feed.FEED_RENAMES)


def test_missing_columns_named_together(spark):
    cols = [c for c in COLUMNS if c not in ("id", "type_of_order")]
    df = spark.createDataFrame([tuple("x" for _ in cols)], ", ".join(f"{c} string" for c in cols))
    with pytest.raises(feed.MissingColumnsError) as err:
        feed.conform_feed(df)
    assert "id" in str(err.value) and "type_of_order" in str(err.value)


def test_lenient_casts(spark):
    values = [("abc", "NaN ", " 31 "), ("25.0", "4,5", "10.5"), ("25.5", "", "-0.5"), (None, "6", "n/a")]
    rows = []
    for age, rating, lat in values:
        row = dict.fromkeys(COLUMNS, "1")
        row.update(delivery_person_age=age, delivery_person_ratings=rating, restaurant_latitude=lat,
                   type_of_order="Meal ", delivery_person_id="nan")
        rows.append(tuple(row[c] for c in COLUMNS) + ("extra",))
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in COLUMNS + ["weather"]))
    out = feed.conform_feed(df).collect()
    assert [(r.driver_age, r.driver_rating, r.restaurant_lat) for r in out] == [
        (None, None, 31.0), (25, None, 10.5), (None, None, -0.5), (None, 6.0, None)]
    assert out[0].order_type == "Meal " and out[0].driver_id == "nan"
    assert len(out[0]) == 10


def test_feed_against_duckdb(spark, odd_dir):
    assert_same_rows(feed_jobs.feed_cast_failures(spark, odd_dir), feed.FEED_CAST_FAILURES_SQL, odd_dir)
    assert_same_rows(feed_jobs.csv_ingest(spark, odd_dir), feed.CONFORMED_FEED_SQL, odd_dir)
