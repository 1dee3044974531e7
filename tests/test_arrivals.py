"""Deliveries that come late, twice a day or in several files land once and reach the warehouse."""

import datetime as dt
import json

from pyspark.sql import functions as F
from martwright.operators.scd2 import exact_values_hash, scd2
from martwright.plans.pipeline import DailyPipeline
from martwright.session import fresh_folder
from martwright.sources.feeds import CUSTOMERS
from martwright.sources.files import read_deliveries

COLUMNS = ", ".join(f"{c} string" for c in (*CUSTOMERS.fields, "source_file")) + ", ingestion_timestamp timestamp_ntz, batch_id string"


def customer(key, updated_at, batch, came, file="a.json"):
    return (key, "Ann", "Lee", "ann@example.com", "1", "Oslo", "NO", "2026-01-01", "VIP", updated_at, file, came, batch)


def landing_of(spark, root, rows, **options):
    return DailyPipeline(spark, "", root, feeds=(CUSTOMERS,), source=lambda feed: spark.createDataFrame(rows, COLUMNS), **options)


def landed(p):
    return sorted(r["customer_id"] for r in p.store.read([x for r in p.store.records("delivery") for x in r.paths]).collect())


def test_a_second_delivery_of_a_landed_day_lands_once(spark):
    root = fresh_folder(spark, "test-arrivals")
    rows = [customer("C1", "2026-05-01T10:00:00", "b1", dt.datetime(2026, 5, 1, 11)),
            customer("C2", "2026-05-03T10:00:00", "b3", dt.datetime(2026, 5, 3, 11))]
    landing_of(spark, root, rows).catch_up("2026-05-03")
    more = rows + [customer("C3", "2026-05-04T10:00:00", "b3-second", dt.datetime(2026, 5, 3, 12)),
                   customer("C4", "2026-05-02T10:00:00", "b2", dt.datetime(2026, 5, 2, 11))]  # older than the mark it meets
    for _ in range(2):
        p = landing_of(spark, root, more)
        p.catch_up("2026-05-03")
        assert landed(p) == ["C1", "C2", "C3"]
    marks = [r.mark for r in p.store.records("delivery")]
    assert marks == sorted(marks)


def test_unreadable_rows_are_set_aside_and_move_no_mark(spark):
    bad = [None, "", " 2026-05-01T10:00:00", "2026-05-01T10:00:00Z", "2026-02-30T10:00:00", "2026-05-01 10:00:00"]
    rows = [customer("C1", "2026-05-01T10:00:00", "b1", dt.datetime(2026, 5, 1, 11)),
            *[customer("", text, "b2", dt.datetime(2026, 5, 2, 11)) for text in bad],
            customer("C2", "2026-05-02T10:00:00.25", "b3", dt.datetime(2026, 5, 3, 11)),
            customer("C3", "soon", "b4", dt.datetime(2026, 5, 4, 11))]
    p = landing_of(spark, fresh_folder(spark, "test-quarantine"), rows, quarantine=True)
    for _ in range(2):
        p.catch_up("2026-05-04")
        assert landed(p) == ["C1", "C2"]
        kept = p.quarantined().collect()
        assert sorted(map(str, (r["updated_at"] for r in kept))) == sorted(map(str, [*bad, "soon"]))
    assert {(r["batch_id"], r["watermark"]) for r in kept} == {("b2", dt.datetime(2026, 5, 1, 10)), ("b4", dt.datetime(2026, 5, 2, 10))}
    assert {r["record_id"] for r in kept} == {None, "C3"}
    assert all(set(json.loads(r["record_payload"])) == set(CUSTOMERS.fields) for r in kept)


def test_later_files_of_a_delivery_meet_the_mark_of_its_first(spark, tmp_path):
    p = DailyPipeline(spark, str(tmp_path), fresh_folder(spark, "test-parts"))
    for name, key, updated in (("a.json", "C1", "2026-05-01T12:00:00"), ("b.json", "C2", "2026-05-01T09:00:00")):
        (tmp_path / name).write_text(json.dumps([{"customer_id": key, "updated_at": updated}]))
        assert p.land_file(CUSTOMERS, str(tmp_path / name), "b1", dt.datetime(2026, 5, 1, 13)).rows == 1
        assert p.land_file(CUSTOMERS, str(tmp_path / name), "b1", dt.datetime(2026, 5, 1, 13)) is None
    assert landed(p) == ["C1", "C2"]


def test_a_late_delivery_reaches_the_warehouse_and_a_build_is_continued(spark, tiny):
    """After one build over two days, a held back customer delivery makes one further run, then daily runs go on."""
    root, held = fresh_folder(spark, "test-late"), []

    def source(feed):
        rows = read_deliveries(spark, tiny, feed)
        return rows.where(~F.col("batch_id").isin(held)) if feed is CUSTOMERS and held else rows

    days = DailyPipeline(spark, tiny, root).days()
    batch = next(b for b, _ in DailyPipeline(spark, tiny, root).schedule()["raw_customers"][days[1]])
    held.append(batch)
    DailyPipeline(spark, tiny, root, source=source).run_single(dt.date.fromisoformat(days[1]))
    held.clear()
    p = DailyPipeline(spark, tiny, root, source=source).run(through=days[1])
    p.run(through=days[2])
    assert [r.day for r in p.store.records("run")] == [days[1], f"{days[1]}.001", days[2]]
    batches = [b for r in p.store.records("delivery", "raw_customers") for b in r.batches]
    assert sorted(batches) == sorted(b for d in days[:3] for b, _ in p.schedule()["raw_customers"].get(d, []))
    whole = DailyPipeline(spark, tiny, fresh_folder(spark, "test-whole")).run(through=days[2])
    for name in ("customers_clean", "orders_clean", "order_items_clean", "fact_sales"):
        assert p.store.latest(name).rows == whole.store.latest(name).rows, name
    assert p.table("dim_customer").where("effective_to < effective_from").count() == 0


def test_a_second_run_of_a_day_renews_its_versions(spark):
    def load(dim, name, day):
        staged = spark.createDataFrame([("C1", name)], "id string, name string")
        return scd2(dim, staged, "id", "key", ["name"], exact_values_hash(["name"]), dt.date(2026, 5, day))

    dim = load(load(load(None, "a", 1), "b", 2), "c", 2)
    rows = sorted((r["key"], r["name"], r["is_current"], r["effective_from"].day) for r in dim.collect())
    assert rows == [(1, "a", 0, 1), (2, "c", 1, 2)]


def test_deliveries_that_land_on_one_day_are_written_where_they_are_read(spark):
    rows = [customer(f"C{i}", "2026-05-01T00:00:00", f"b{i % 2}", dt.datetime(2026, 5, 1 + i % 2)) for i in range(40)]
    rows = [r for r in rows if r[-1] == "b0"] + [(*r[:9], "2026-05-02T00:00:00", *r[10:]) for r in rows if r[-1] == "b1"]
    p = DailyPipeline(spark, "", fresh_folder(spark, "one-landing-day"), feeds=(CUSTOMERS,),
                      source=lambda feed: spark.createDataFrame(rows, COLUMNS).repartition(4))
    p.catch_up("2026-05-02", "2026-05-03")
    record, = p.store.records("delivery")
    stored = p.store.read(record.paths)
    assert record.day == "2026-05-03" and stored.count() == 40 == record.rows
    assert len(stored.inputFiles()) == 4  # one for each task that read; a single task would have to sort the whole feed
