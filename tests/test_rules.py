"""Which landed rows staging accepts, field by field. All rows are made up."""

import pytest
from pyspark.sql import functions as F

from martwright.functions import rules
from martwright.operators import staging


@pytest.mark.parametrize("rule,accepted,refused", [
    (rules.accepted_email, ["a.b+c@shop.example.org", "X_1@a-b.co"], [None, "", "a@b", "a b@c.de", "a@b.co ", "a@b.co\n", "a_at_b.co"]),
    (rules.accepted_currency, ["EUR", "GBP", "USD"], [None, "", "eur", "EUR ", "CHF"]),
])
def test_accepted_texts(spark, rule, accepted, refused):
    df = spark.createDataFrame([(v,) for v in accepted + refused], "v string")
    assert [r[0] for r in df.select(rule("v")).collect()] == [True] * len(accepted) + [False] * len(refused)


def test_lines_by_quantity_and_price(spark):
    lines = [("3", "0"), ("0", "1.50"), ("-2", "1.50"), (None, "1.50"), ("1", "-0.01"), ("1", None)]
    raw = spark.createDataFrame(
        [(f"I{k}", "O", "P", q, p, "0", "0", f"h{k}", "b") for k, (q, p) in enumerate(lines)],
        "order_item_id string, order_id string, product_id string, quantity string, unit_price string, discount_amount string, "
        "tax_amount string, record_hash string, batch_id string").withColumn("ingestion_timestamp", F.expr("timestamp_ntz'2026-05-01 01:00:00'"))
    parent = spark.createDataFrame([("O", "P")], "order_id string, product_id string")
    clean, rejects = staging.stage_order_items(raw, parent, parent)
    assert [r["order_item_id"] for r in clean.collect()] == ["I0"]
    assert sorted((r["record_key"], r["rejection_reason"]) for r in rejects.collect()) == [
        ("I1", staging.R_QUANTITY), ("I2", staging.R_QUANTITY), ("I4", staging.R_UNIT_PRICE)]
