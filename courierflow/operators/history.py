"""Every version of each order's fact, so that a report can be repeated as of any past run.

The stored history is a log: a run appends a row for each order that it inserts or
changes.  When a version ended follows from the order's next one, so no stored row
is ever rewritten.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courierflow.operators import star
from courierflow.operators.cleanse import curate_orders, valid_records
from courierflow.operators.replay import _incremental_sql

#: What makes a new version if it changes.
VERSIONED_COLUMNS = ["restaurant_id", "driver_id", "city", "order_date", "hour", *star.FACT_MEASURES, "is_late"]


def new_versions(history: DataFrame, records: DataFrame, run: date) -> DataFrame:
    """Rows that one run's raw records add to the log; none if the run was loaded before."""
    measures = {m: F.nanvl(F.col(m), F.lit(None).cast("double")) for m in star.FACT_MEASURES}
    facts = (star.star_orders(curate_orders(records)).withColumns(measures)
             .select("order_id", F.lit(run).alias("valid_from"), *VERSIONED_COLUMNS))
    latest = (history.join(valid_records(records).select("order_id"), "order_id", "left_semi").groupBy("order_id")
              .agg(F.max_by(F.struct(*VERSIONED_COLUMNS), "valid_from").alias("_latest")))
    return (facts.join(latest, "order_id", "left")
            .where(F.col("_latest").isNull() | ~F.struct(*VERSIONED_COLUMNS).eqNullSafe(F.col("_latest"))).drop("_latest"))


def with_end(history: DataFrame) -> DataFrame:
    """The log with ``valid_to``, the run that brought the order's next version; null for the current one."""
    end = F.lead("valid_from").over(Window.partitionBy("order_id").orderBy("valid_from"))
    return history.select("order_id", "valid_from", end.alias("valid_to"), *VERSIONED_COLUMNS)


def facts_as_of(history: DataFrame, day: date) -> DataFrame:
    """The fact as it stood after the last run up to ``day``."""
    return (history.where(F.col("valid_from") <= F.lit(day)).groupBy("order_id")
            .agg(F.max_by(F.struct(*VERSIONED_COLUMNS), "valid_from").alias("v")).select("order_id", "v.*"))


def _history_sql() -> str:
    plain = [c for c in VERSIONED_COLUMNS if c not in star.FACT_MEASURES]
    measures = ", ".join(f"CASE WHEN isnan(CAST({m} AS VARCHAR)::DOUBLE) THEN NULL ELSE {m} END AS {m}" for m in star.FACT_MEASURES)
    row = ", ".join(f"'{c}': {c}" for c in VERSIONED_COLUMNS)
    return _incremental_sql(f"""
SELECT order_id, run AS valid_from, lead(run) OVER (PARTITION BY order_id ORDER BY run) AS valid_to, {", ".join(VERSIONED_COLUMNS)}
FROM (SELECT *, lag(v) OVER w AS before, row_number() OVER w AS nth
      FROM (SELECT *, {{{row}}} AS v FROM (SELECT order_id, run, {", ".join(plain)}, {measures} FROM star))
      WINDOW w AS (PARTITION BY order_id ORDER BY run))
WHERE nth = 1 OR v IS DISTINCT FROM before
""")


# DuckDB statement over ``raw_orders``: versions of each order through the run-by-run load.
FACT_HISTORY_SQL = _history_sql()
