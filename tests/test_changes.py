"""Daily runs that work on what changed leave what runs over all landed rows leave."""

import pytest
from pyspark.sql import functions as F
from martwright.plans.pipeline import DailyPipeline
from martwright.session import fresh_folder

DAYS = 5


@pytest.fixture(scope="module")
def runs(spark, tiny):
    """The first days twice, once by changes and once by staging everything again."""
    out = []
    for rescan in (False, True):
        p = DailyPipeline(spark, tiny, fresh_folder(spark, "changes"), rescan=rescan)
        out.append(p.run(p.days()[DAYS - 1]))
    return out


def test_rejects_agree(runs):
    by_change, again = (p.table("rejected_records").drop("rejected_at") for p in runs)
    known = F.when(~F.col("record_key").startswith("NULL_ID"), F.col("record_key"))
    rows = [sorted(map(str, t.withColumn("record_key", known).collect())) for t in (by_change, again)]
    assert rows[0] == rows[1] and len(rows[0]) > 1000


def test_keys_stay_and_grow(runs):
    p = runs[0]
    for name, key, rows in (("fact_sales", "order_item_id", "sales_key"), ("dim_customer", "customer_key", "customer_key")):
        versions = [t.select(key, rows).collect() for _, t in p.versions(name)]
        for before, after in zip(versions, versions[1:]):
            old, new = dict(map(tuple, before)), dict(map(tuple, after))
            assert old.items() <= new.items() and min([k for i, k in new.items() if i not in old], default=10**9) > max(old.values())
            assert len(set(new.values())) == len(after)


def test_a_run_reads_new_and_waiting_rows_only(runs):
    """Few rows pass through a day's staging, and those that wait are handed on."""
    p = runs[0]
    last = p.table("order_items_clean_changes")
    assert last.where("waits").count() > 0 and last.count() < p.table("order_items_clean").count()
    assert last.where("counts AND waits").count() == 0
