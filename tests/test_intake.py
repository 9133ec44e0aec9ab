"""Raw orders from CSV: exact texts, typed values, and every unreadable value on record."""

import datetime as dt

from courierflow.plans.lake import run_csv_lake_job
from courierflow.sources.lake import read_curated

HEADER = ("time_ordered,order_id,driver_id,driver_age,driver_rating,restaurant_lat,restaurant_lon,delivery_lat,delivery_lon,"
          "order_type,vehicle_type,restaurant_id,city,order_date,time_picked,time_delivered,order_amount,ingested_at,note\n")


def line(order_id, driver="DEL1", age="25.0", rating="4.5", city="Hue", day="2026-10-01", picked="2026-10-01 08:10:00.000000",
         amount="1e5"):
    return (f"2026-10-01 08:00:00.000000,{order_id},{driver},{age},{rating},10.7,106.7,10.8,106.8,Meal,bicycle,R1,{city},{day},"
            f"{picked},2026-10-01 08:40:00.250000,{amount},2026-10-02 01:00:00,x\n")


def test_lake_job_on_csv_keeps_records_and_lists_rejects(spark, tmp_path):
    odd_city = '"Da ""Nang"",\\ \r\nold town "'
    (tmp_path / "orders.csv").write_text(
        HEADER + line("A", city=odd_city) + line("B", driver='""', city="") + line("C", age="25.5", day="01/10/2026")
        + line("D", age="n/a", rating="25d", amount="free") + line("E", rating="NaN", amount="") + line("F", picked="2026-10-32 08:10:00"),
        newline="")
    zones = run_csv_lake_job(spark, str(tmp_path / "orders.csv"), str(tmp_path / "lake"))
    raw = {r.order_id: r for r in spark.read.parquet(str(tmp_path / "lake" / "intake")).collect()}
    assert raw["A"].city == 'Da "Nang",\\ \r\nold town ' and raw["A"].driver_age == 25 and raw["A"].order_amount == 100_000
    assert (raw["B"].driver_id, raw["B"].city) == ("", None)
    assert raw["A"].time_delivered == dt.datetime(2026, 10, 1, 8, 40, 0, 250_000) and raw["A"].order_date == dt.date(2026, 10, 1)
    rejects = {(r.order_id, r.column_name, r.raw_value, r.reason) for r in spark.read.parquet(zones["rejected_values"]).collect()}
    assert rejects == {
        ("C", "driver_age", "25.5", "not_whole"), ("C", "order_date", "01/10/2026", "not_a_date"),
        ("D", "driver_age", "n/a", "not_a_number"), ("D", "driver_rating", "25d", "not_a_number"),
        ("D", "order_amount", "free", "not_a_number"), ("F", "time_picked", "2026-10-32 08:10:00", "not_a_time")}
    curated = {r.order_id: r for r in read_curated(spark, zones["curated"]).collect()}
    assert curated["A"].city == raw["A"].city and curated["D"].order_amount is None
