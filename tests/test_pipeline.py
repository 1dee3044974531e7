"""The durable daily pipeline: resume after a stop, reruns, laws of keys and rejects."""

import pytest
from pyspark.sql import functions as F

from martwright.plans import queries
from martwright.plans import warehouse as wh
from martwright.plans.pipeline import DailyPipeline, StopRequested
from martwright.session import fresh_folder
from martwright.sources.feeds import ALL_FEEDS
from martwright.sources.files import read_deliveries

DAYS = 4


def _contents(p, name):
    df = p.table(name)
    drop = [c for c in ("batch_id", "loaded_at", "rejected_at", "refreshed_at") if c in df.columns]
    return sorted((tuple(r) for r in df.drop(*drop).collect()),
                  key=lambda t: tuple("" if v is None else str(v) for v in t))


@pytest.fixture(scope="module")
def uninterrupted(spark, tiny):
    p = DailyPipeline(spark, tiny, fresh_folder(spark, "test-daily"))
    return p.run(through=p.days()[DAYS - 1])


def test_resume_reaches_the_uninterrupted_state(spark, tiny, uninterrupted):
    root = fresh_folder(spark, "test-resume")
    stop_day = uninterrupted.days()[2]

    def stop(rec):
        if rec.kind == "table" and rec.name == "order_items_clean" and rec.day == stop_day:
            raise StopRequested("stop")

    with pytest.raises(StopRequested):
        DailyPipeline(spark, tiny, root, stop_hook=stop).run(through=uninterrupted.days()[DAYS - 1])
    resumed = DailyPipeline(spark, tiny, root).run(through=uninterrupted.days()[DAYS - 1])
    for name in wh.BUILD_TABLES + wh.MART_TABLES:
        assert _contents(resumed, name) == _contents(uninterrupted, name), name
    # No delivery landed twice.
    batches = [b for r in resumed.store.records("delivery") for b in r.batches]
    assert len(batches) == len(set(batches))


def test_rerun_changes_nothing(spark, tiny, uninterrupted):
    before = len(uninterrupted.store.log)
    again = DailyPipeline(spark, tiny, uninterrupted.store.root).run(through=uninterrupted.days()[DAYS - 1])
    assert len(again.store.log) == before


def test_laws_after_daily_runs(uninterrupted):
    dim = uninterrupted.table("dim_customer")
    assert dim.where("is_current = 1").groupBy("customer_id").count().where("count > 1").count() == 0
    assert dim.select("customer_key").distinct().count() == dim.count()
    # Keys grow with the day a version was created.
    per_day = dim.groupBy("effective_from").agg(F.min("customer_key").alias("lo"), F.max("customer_key").alias("hi"))
    spans = sorted((r["effective_from"], r["lo"], r["hi"]) for r in per_day.collect())
    assert all(a[2] < b[1] for a, b in zip(spans, spans[1:]))
    # No reject is logged twice for the same batch, table, key and reason.
    # Every reject key is logged by one run only (exact duplicate raw rows may share a key).
    rej = uninterrupted.rejects_by_day()
    key = ["batch_id", "source_table", "record_key", "rejection_reason"]
    assert rej.groupBy(*key).agg(F.countDistinct("run_date").alias("runs")).where("runs > 1").count() == 0
    # Staging never shrinks from one day to the next.
    for name in wh.STAGING_TABLES:
        sizes = [r.rows for r in uninterrupted.store.records("table", name)]
        assert sizes == sorted(sizes), name


def test_a_failed_step_is_logged_and_not_committed(spark, tiny):
    p = DailyPipeline(spark, tiny, fresh_folder(spark, "test-fail"))
    w = p.warehouse(p.days()[0])
    with pytest.raises(Exception):
        w.sink.table("broken", w.spark.range(3).selectExpr("raise_error('boom') AS x"))
    failed = [r for r in p.store.log if r.status == "FAILED"]
    assert [r.name for r in failed] == ["broken"] and "boom" in failed[0].error
    assert p.store.latest("broken") is None


def test_rejects_from_new_rows_equal_a_full_rescan(spark, tiny, uninterrupted):
    full = DailyPipeline(spark, tiny, fresh_folder(spark, "test-full-rescan"), rescan=True)
    whole = full.raw_tables
    full.raw_tables = lambda through, only=False: None if only else whole(through)
    full.run(through=uninterrupted.days()[DAYS - 1])

    def rows(p):
        return sorted(tuple("" if v is None else str(v) for v in r)
                      for r in p.rejects_by_day().drop("rejected_at").collect())

    assert rows(full) == rows(uninterrupted)


@pytest.fixture(scope="module")
def two_days(spark, tiny, uninterrupted, tmp_path_factory):
    """The deliveries of the first two days."""
    folder = tmp_path_factory.mktemp("two-days")
    for f in ALL_FEEDS:
        rows = read_deliveries(spark, tiny, f)
        rows.where(F.to_date("ingestion_timestamp") <= uninterrupted.days()[1]).write.parquet(f"{folder}/{f.table}.parquet")
    return str(folder)


def test_run_log_has_every_daily_run(spark, two_days, uninterrupted):
    log = queries.etl_run_log(spark, two_days).collect()
    assert [r["batch_id"] for r in log] == [f"run_{d}" for d in uninterrupted.days()[:2]]
    assert all(r["status"] == "SUCCESS" and r["rows_extracted"] == r["rows_loaded"] > 0 for r in log)


def test_ingest_lands_each_delivery_once(spark, tiny):
    for _ in range(2):
        report = queries.ingest_sources(spark, tiny).collect()
        p = queries.ingested(spark, tiny)
        raw = p.raw_tables(p.days()[-1])
        for f in ALL_FEEDS:
            of_feed = [r for r in report if r["source_system"] == f.source_system]
            assert sum(r["rows_delivered"] for r in of_feed) == read_deliveries(spark, tiny, f).count()
            assert sum(r["rows_landed"] for r in of_feed) == raw[f.table].count() > 0
        log = p.run_log().collect()
        assert [r["batch_id"] for r in log] == [f"ingest_{d}" for d in p.days()]
        assert sum(r["rows_loaded"] for r in log) == sum(r["rows_landed"] for r in report)
        assert p.watermarks().count() == 3


def test_watermarks_need_no_warehouse(spark, tiny, monkeypatch):
    monkeypatch.setattr(queries, "single_run", None)
    latest = {}
    for r in queries.ingest_sources(spark, tiny).where("watermark_after IS NOT NULL").collect():
        latest[r["source_system"]] = max(r["watermark_after"], latest.get(r["source_system"], r["watermark_after"]))
    marks = queries.feed_watermarks(spark, tiny).collect()
    assert len(marks) == 3 and {r["source_name"]: r["last_successful_timestamp"] for r in marks} == latest
