"""Reading delivered files, landing them, the calendar, and audit records."""

import datetime as dt
import json

import pytest

from martwright.operators import dimensions as dims
from martwright.session import fresh_folder
from martwright.sources import landing
from martwright.sources.feeds import ORDERS, STORES
from martwright.sources.files import read_csv, read_delivered_file, read_json


def test_json_array_and_csv_with_doubled_quotes(spark, tmp_path):
    # Made-up order and store records for the test.
    orders = [{"order_id": "ORD1", "customer_id": "C1", "store_id": "S1", "order_date": "2026-05-01",
               "order_status": "PLACED", "currency": "USD", "total_amount": 10.5,
               "created_at": "2026-05-01T10:00:00", "updated_at": "2026-05-01T10:00:00"},
              {"order_id": "ORD2", "customer_id": "", "updated_at": "2026-05-01T11:00:00.123456"}]
    jpath = tmp_path / "orders_20260501.json"
    jpath.write_text(json.dumps(orders, indent=2))
    df = read_json(spark, str(jpath), ORDERS.fields)
    rows = {r["order_id"]: r for r in df.collect()}
    assert rows["ORD1"]["total_amount"] == "10.5" and rows["ORD2"]["store_id"] is None
    delivered = read_delivered_file(spark, ORDERS, str(jpath), "b1", dt.datetime(2026, 5, 1, 1))
    landed = {r["order_id"]: r for r in landing.land(delivered, ORDERS).collect()}
    assert landed["ORD2"]["customer_id"] is None and landed["ORD1"]["source_file"] == "orders_20260501.json"
    cpath = tmp_path / "stores.csv"
    cpath.write_text('region,store_id,store_name\n"North","S1","The ""Big"" Store"\n,S2,"Line one\nline two"\n')
    got = {r["store_id"]: r for r in read_csv(spark, str(cpath), STORES.fields).collect()}
    assert got["S1"]["store_name"] == 'The "Big" Store' and got["S1"]["region"] == "North"
    assert got["S2"]["store_name"] == "Line one\nline two" and got["S2"]["opening_date"] is None


def test_calendar_attributes(spark):
    cal = {r["full_date"]: r for r in dims.calendar(spark, dt.date(2020, 12, 31), dt.date(2021, 1, 4)).collect()}
    d = cal[dt.date(2021, 1, 3)]
    assert (d["date_key"], d["day_name"], d["week_number"], d["year_number"], d["is_weekend"], d["month_name"]) == \
        (20210103, "SUNDAY", 53, 2021, "Y", "JANUARY")
    assert cal[dt.date(2021, 1, 4)]["is_weekend"] == "N" and len(cal) == 5
    assert dims.calendar(spark).count() == 3652


def test_run_log_and_watermarks(spark, tiny):
    from martwright.plans.pipeline import DailyPipeline
    p = DailyPipeline(spark, tiny, fresh_folder(spark, "test-audit"))
    p.run(through=p.days()[1])
    runs = p.run_log().collect()
    assert [r["status"] for r in runs] == ["SUCCESS", "SUCCESS"] and all(r["rows_rejected"] == 0 for r in runs)
    marks = {r["source_name"]: r["last_successful_timestamp"] for r in p.watermarks().collect()}
    assert set(marks) == {"customers_json", "products_csv", "orders_api"}
    # The pipeline's marks equal the one-pass landing's marks over the same deliveries.
    from pyspark.sql import functions as F
    from martwright.sources.feeds import FEEDS
    from martwright.sources.files import read_deliveries
    end = dt.datetime.fromisoformat(p.days()[1]) + dt.timedelta(days=1)
    for name in ("customers", "products", "orders"):
        f = FEEDS[name]
        rows = read_deliveries(spark, tiny, f).where(F.col("ingestion_timestamp") < F.lit(end).cast("timestamp_ntz"))
        want = landing.delivery_report(rows, f).agg(F.max("watermark_after")).first()[0]
        assert marks[f.source_system] == want


def test_land_delivered_files_once_behind_the_watermark(spark, tmp_path):
    from martwright.plans.pipeline import DailyPipeline
    from martwright.sources.feeds import CUSTOMERS
    # Made-up customer records for the test.
    first = [{"customer_id": "C1", "email": "a@b.co", "updated_at": "2026-05-01T10:00:00"},
             {"customer_id": "C2", "email": "c@d.co", "updated_at": "2026-05-01T11:00:00.5"}]
    second = [{"customer_id": "C1", "email": "a@b.co", "updated_at": "2026-05-01T11:00:00"},
              {"customer_id": "C3", "email": "e@f.co", "updated_at": "2026-05-02T09:00:00"}]
    f1, f2 = tmp_path / "customers_20260501.json", tmp_path / "customers_20260502.json"
    f1.write_text(json.dumps(first))
    f2.write_text(json.dumps(second))
    p = DailyPipeline(spark, str(tmp_path), fresh_folder(spark, "test-files"))
    assert p.land_file(CUSTOMERS, str(f1), "b1", dt.datetime(2026, 5, 1, 1)).rows == 2
    rec = p.land_file(CUSTOMERS, str(f2), "b2", dt.datetime(2026, 5, 2, 1))
    assert rec.rows == 1 and rec.mark == "2026-05-02T09:00:00"
    assert p.land_file(CUSTOMERS, str(f2), "b2", dt.datetime(2026, 5, 2, 1)) is None
    landed = sorted(r["customer_id"] for r in p.raw_tables("2026-05-02")["raw_customers"].collect())
    assert landed == ["C1", "C2", "C3"]


def test_command_line_query_writes_parquet(spark, tiny):
    from martwright.__main__ import main
    out = fresh_folder(spark, "test-cli") + "/kpis"
    main(["query", "kpis", "--feeds", tiny, "--out", out])
    assert spark.read.parquet(out).count() == 1


def test_json_lines_and_broken_files(spark, tmp_path):
    """Made-up deliveries: one row a line, and an array that breaks off."""
    lines, broken = tmp_path / "lines.json", tmp_path / "broken.json"
    lines.write_text("".join(json.dumps({"order_id": f"ORD{k}"}) + "\n" for k in range(5)))
    broken.write_text('[{"order_id": "ORD1"}, {"order_id": "OR')
    assert read_json(spark, str(lines), ORDERS.fields).count() == 5
    with pytest.raises(Exception):
        read_json(spark, str(broken), ORDERS.fields).collect()


def test_a_csv_file_that_breaks_off_fails(spark, tmp_path):
    """Made-up stores; the second file ends inside a row."""
    head, row = ",".join(STORES.fields), 'S1,"Shop, one",OUTLET,Rome,Italy,South,2020-01-01'
    (tmp_path / "whole.csv").write_text(f"{head}\n{row}\n")
    (tmp_path / "cut.csv").write_text(f"{head}\n{row}\nS2,Shop two,OUTL")
    assert read_csv(spark, str(tmp_path / "whole.csv"), STORES.fields).select("store_id").count() == 1
    with pytest.raises(Exception, match="(?i)malformed"):
        read_csv(spark, str(tmp_path / "cut.csv"), STORES.fields).collect()
