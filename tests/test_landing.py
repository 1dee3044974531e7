"""Landing: record hash, cutting to the second, and watermarks over several deliveries."""

import datetime as dt
import itertools

import pytest

from martwright.functions import parse
from martwright.sources import landing
from martwright.sources.feeds import CUSTOMERS, STORES

TS = dt.datetime


def _customers(spark, rows):
    cols = ", ".join(f"{c} string" for c in CUSTOMERS.fields)
    return spark.createDataFrame(rows, f"{cols}, source_file string, ingestion_timestamp timestamp_ntz, batch_id string")


def _row(cid, updated, batch, ts, city="X"):
    return (cid, "Ann", "Lee", "a@b.co", None, city, "NL", "2020-01-01", "Regular", updated,
            f"customers_{batch}.json", ts, batch)


def test_record_hash_equal_rows_and_key_order(spark):
    df = spark.createDataFrame([("1", "a", None), ("1", "a", None), ("2", "a", None), ("1", "a", "null")],
                               "x string, y string, z string")
    h1 = [r[0] for r in df.select(landing.record_hash(["x", "y", "z"])).collect()]
    h2 = [r[0] for r in df.select(landing.record_hash(["z", "x", "y"])).collect()]
    assert h1 == h2
    assert h1[0] == h1[1] and h1[0] != h1[2] and h1[0] != h1[3]
    assert all(len(h) == 64 and h == h.lower() for h in h1)


def test_cut_to_second(spark):
    df = spark.createDataFrame([("2026-01-01T10:30:00.123456",), ("2026-01-01T10:30:00.999999",),
                                ("2026-01-01T10:30:00",)], "s string")
    got = [r[0] for r in df.select(parse.to_second(parse.timestamp("s"))).collect()]
    assert got == [TS(2026, 1, 1, 10, 30)] * 3


def test_newer_than(spark):
    df = spark.createDataFrame([("2026-01-01T00:00:00",), ("2026-06-01T00:00:00",), ("2026-03-01T00:00:00",)],
                               "updated_at string")
    assert landing.newer_than(df, None).count() == 3
    kept = [r[0] for r in landing.newer_than(df, TS(2026, 3, 1)).collect()]
    assert kept == ["2026-06-01T00:00:00"]
    # A fraction does not make a row newer than a mark in the same second.
    late = spark.createDataFrame([("2026-03-01T00:00:00.9",)], "updated_at string")
    assert landing.newer_than(late, TS(2026, 3, 1)).count() == 0


def _sequential(deliveries):
    """Brute force: land deliveries one at a time against the running mark."""
    mark, landed = None, []
    for batch in sorted(deliveries, key=lambda b: b[0][11]):
        seconds = [TS.fromisoformat(r[9]).replace(microsecond=0) for r in batch]
        keep = [r for r, s in zip(batch, seconds) if mark is None or s > mark]
        landed += keep
        got = [TS.fromisoformat(r[9]).replace(microsecond=0) for r in keep]
        mark = max([m for m in [mark] + got if m is not None], default=None)
    return landed


def test_watermark_over_deliveries_matches_one_at_a_time(spark):
    d1 = [_row("C1", "2026-05-01T10:00:00", "b1", TS(2026, 5, 1, 1)),
          _row("C2", "2026-05-01T12:00:00.5", "b1", TS(2026, 5, 1, 1)),
          _row(None, "2026-04-01T00:00:00", "b1", TS(2026, 5, 1, 1))]
    d2 = [_row("C1", "2026-05-01T12:00:00", "b2", TS(2026, 5, 2, 1)),      # same second as the mark: skipped
          _row("C3", "2026-05-02T08:00:00", "b2", TS(2026, 5, 2, 1)),
          _row("C4", "2026-04-30T08:00:00", "b2", TS(2026, 5, 2, 1))]      # late: skipped for good
    d3 = [_row("C5", "2026-05-02T07:00:00", "b3", TS(2026, 5, 3, 1)),      # older than b2's newest row
          _row("C5", "2026-05-03T07:00:00", "b3", TS(2026, 5, 3, 1), "Y"),
          _row("C5", "2026-05-03T07:00:00", "b3", TS(2026, 5, 3, 1), "Y")]  # exact copy lands twice
    df = _customers(spark, d1 + d2 + d3)
    got = sorted((r["customer_id"] or "", r["updated_at"], r["batch_id"]) for r in landing.land(df, CUSTOMERS).collect())
    want = sorted((r[0] or "", r[9], r[12]) for r in _sequential([d1, d2, d3]))
    assert got == want
    skipped = landing.skipped_rows(df, CUSTOMERS).collect()
    assert sorted(r["record_id"] for r in skipped) == ["C1", "C4", "C5"]
    assert all(TS.fromisoformat(r["updated_at"]).replace(microsecond=0) <= r["watermark"] for r in skipped)
    report = {r["batch_id"]: r for r in landing.delivery_report(df, CUSTOMERS).collect()}
    assert [report[b]["rows_landed"] for b in ("b1", "b2", "b3")] == [3, 1, 2]
    assert report["b3"]["watermark_after"] == TS(2026, 5, 3, 7)


def test_every_order_of_arrival_within_a_run_gives_the_same_landing(spark):
    batches = [[_row("C1", f"2026-05-0{d}T0{h}:00:00", f"b{d}", TS(2026, 5, d, 1)) for h in (1, 5)]
               for d in (1, 2, 3)]
    want = sorted(r[12] + r[9] for r in _sequential(batches))
    for perm in itertools.permutations(batches):
        df = _customers(spark, [r for b in perm for r in b])
        assert sorted(r["batch_id"] + r["updated_at"] for r in landing.land(df, CUSTOMERS).collect()) == want


def test_empty_text_becomes_null_and_full_feeds_land_everything(spark):
    cols = ", ".join(f"{c} string" for c in STORES.fields)
    df = spark.createDataFrame(
        [("S1", "", "STANDARD", "A", "B", "", "2020-01-01", "f.csv", TS(2026, 5, 1), "b1")] * 2,
        f"{cols}, source_file string, ingestion_timestamp timestamp_ntz, batch_id string")
    rows = landing.land(df, STORES).collect()
    assert len(rows) == 2 and rows[0]["store_name"] is None and rows[0]["region"] is None
    assert rows[0]["source_system"] == "stores_csv"


def test_null_updated_at_fails(spark):
    df = _customers(spark, [_row("C1", None, "b1", TS(2026, 5, 1))])
    with pytest.raises(Exception, match="updated_at is NULL"):
        landing.land(df, CUSTOMERS).collect()


@pytest.mark.parametrize("text", ["2026", "2026-5-1", " 2026-05-01T10:00:00", "2026-05-01T10:00:00Z", "2026-05-01T10:00:00+02:00"])
def test_updated_at_of_another_shape_fails(spark, text):
    with pytest.raises(Exception, match="not an ISO timestamp"):
        spark.createDataFrame([(text,)], "updated_at string").select(landing.updated_second()).collect()
