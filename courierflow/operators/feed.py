"""Partner CSV feed: required columns, renaming and lenient typing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courierflow.functions.numbers import lenient_decimal, trimmed, whole_int
from courierflow.schemas import FEED_NUMERIC_COLUMNS, FEED_RENAMES


class MissingColumnsError(ValueError):
    """The feed lacks source columns the ingest needs."""


def check_feed_columns(df: DataFrame) -> None:
    """Fail with one error naming every missing source column (case-insensitive match)."""
    present = {c.lower() for c in df.columns}
    missing = [c for c in FEED_RENAMES if c not in present]
    if missing:
        raise MissingColumnsError(f"feed is missing source columns: {', '.join(missing)}")


def conform_feed(df: DataFrame) -> DataFrame:
    """Keep the ten source columns, rename them and type them leniently.

    Text stays exactly as sent.  Numbers are read after trimming white space;
    anything that is not a plain decimal with a point becomes null, and the
    age must be a whole number.
    """
    check_feed_columns(df)
    by_lower = {c.lower(): c for c in df.columns}
    src = {name: F.col(f"`{by_lower[name]}`") for name in FEED_RENAMES}
    return df.select(
        src["id"].cast("string").alias("order_id"),
        src["delivery_person_id"].cast("string").alias("driver_id"),
        whole_int(src["delivery_person_age"]).alias("driver_age"),
        lenient_decimal(src["delivery_person_ratings"]).alias("driver_rating"),
        lenient_decimal(src["restaurant_latitude"]).alias("restaurant_lat"),
        lenient_decimal(src["restaurant_longitude"]).alias("restaurant_lon"),
        lenient_decimal(src["delivery_location_latitude"]).alias("delivery_lat"),
        lenient_decimal(src["delivery_location_longitude"]).alias("delivery_lon"),
        src["type_of_order"].cast("string").alias("order_type"),
        src["type_of_vehicle"].cast("string").alias("vehicle_type"),
    )


def cast_failures(df: DataFrame) -> DataFrame:
    """Per numeric source column: total rows, missing values and values that do not parse.

    One aggregate pass over the feed, then the six counters are unpivoted.
    """
    aggs = [F.count(F.lit(1)).alias("total_rows")]
    for c in FEED_NUMERIC_COLUMNS:
        value = F.col(c)
        missing = value.isNull() | (trimmed(value) == "")
        parsed = whole_int(value) if c == "delivery_person_age" else lenient_decimal(value)
        aggs.append(F.count_if(missing).alias(f"{c}__missing"))
        aggs.append(F.count_if(~missing & parsed.isNull()).alias(f"{c}__bad"))
    counts = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"),
                              F.col(f"{c}__missing").alias("missing_values"),
                              F.col(f"{c}__bad").alias("bad_values")) for c in FEED_NUMERIC_COLUMNS])
    return (counts.select("total_rows", F.explode(rows).alias("r"))
            .select("r.column_name", F.col("total_rows").cast("bigint").alias("total_rows"),
                    F.col("r.missing_values").cast("bigint").alias("missing_values"),
                    F.col("r.bad_values").cast("bigint").alias("bad_values")))


_NUM = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"


def _sql_decimal(c: str) -> str:
    t = f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
    return f"CASE WHEN regexp_full_match({t}, '{_NUM[1:-1]}') THEN TRY_CAST({t} AS DOUBLE) END"


def _sql_age(c: str) -> str:
    d = _sql_decimal(c)
    return f"CASE WHEN ({d}) = floor({d}) THEN TRY_CAST({d} AS INTEGER) END"


# DuckDB statement over ``delivery_feed``: the conformed rows of the ingest.
CONFORMED_FEED_SQL = f"""
SELECT id AS order_id, delivery_person_id AS driver_id,
       {_sql_age('delivery_person_age')} AS driver_age,
       {_sql_decimal('delivery_person_ratings')} AS driver_rating,
       {_sql_decimal('restaurant_latitude')} AS restaurant_lat,
       {_sql_decimal('restaurant_longitude')} AS restaurant_lon,
       {_sql_decimal('delivery_location_latitude')} AS delivery_lat,
       {_sql_decimal('delivery_location_longitude')} AS delivery_lon,
       type_of_order AS order_type, type_of_vehicle AS vehicle_type
FROM delivery_feed
"""

# DuckDB statement over ``delivery_feed``: missing and unreadable numeric values per column.
FEED_CAST_FAILURES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, CAST(count(*) AS BIGINT) AS total_rows,
       CAST(count(*) FILTER (WHERE {c} IS NULL OR trim({c}, ' \t\n\r') = '') AS BIGINT) AS missing_values,
       CAST(count(*) FILTER (WHERE NOT ({c} IS NULL OR trim({c}, ' \t\n\r') = '')
                             AND ({_sql_age(c) if c == 'delivery_person_age' else _sql_decimal(c)}) IS NULL)
            AS BIGINT) AS bad_values
FROM delivery_feed""" for c in FEED_NUMERIC_COLUMNS)
