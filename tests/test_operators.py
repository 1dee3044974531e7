"""Hand-made cases for staging, measures, type 2 history, keys and marts."""

import datetime as dt
from decimal import Decimal as D

from martwright.operators import dimensions as dims
from martwright.operators import facts, marts, scd2, staging
from martwright.operators.keys import assign_keys, keys_with_gaps
from martwright.operators.latest import keep_latest
from martwright.operators.upsert import upsert
from martwright.sources import landing
from martwright.sources.feeds import CUSTOMERS, ORDERS, PRODUCTS

TS = dt.datetime
RUN = dt.date(2001, 7, 10)


def _landed(spark, feed, rows):
    cols = ", ".join(f"{c} string" for c in feed.fields)
    df = spark.createDataFrame(rows, f"{cols}, source_file string, ingestion_timestamp timestamp_ntz, batch_id string")
    return landing.land(df, feed)


def _cust(cid, email, updated, batch="b1", ts=TS(2026, 5, 1), city="Delft", phone="1"):
    return (cid, "Ann", "Lee", email, phone, city, "NL", "2020-01-01", "VIP", updated, "c.json", ts, batch)


def test_newer_rejected_row_never_displaces_older_accepted_one(spark):
    raw = _landed(spark, CUSTOMERS, [_cust("C1", "ann@lee.nl", "2026-01-01T00:00:00"),
                                     _cust("C1", "ann_at_lee.nl", "2026-02-01T00:00:00", "b2", TS(2026, 5, 2))])
    clean, rej = staging.stage_customers(raw)
    assert [r["email"] for r in clean.collect()] == ["ann@lee.nl"]
    r = rej.collect()
    assert [(x["rejection_reason"], x["record_key"]) for x in r] == [("invalid email format", "C1")]
    assert r[0]["record_payload"] == '{"customer_id":"C1","email":"ann_at_lee.nl"}'


def test_null_customer_id_keys_are_unique_per_raw_row(spark):
    row = _cust(None, "x@y.zz", "2026-01-01T00:00:00")
    raw = _landed(spark, CUSTOMERS, [row, row])
    _, rej = staging.stage_customers(raw)
    keys = [r["record_key"] for r in rej.collect()]
    assert len(keys) == 2 and len(set(keys)) == 2 and all(k.startswith("NULL_ID_ROWID_") for k in keys)


def _order(oid, cid, currency, date="2001-01-01"):
    return (oid, cid, "S1", date, "PLACED", currency, "10.00", "2001-01-01T00:00:00", "2001-01-01T00:00:00",
            "o.json", TS(2026, 5, 1), "b1")


def test_order_breaking_two_rules_gives_two_rejects(spark):
    customers = spark.createDataFrame([("C1",)], "customer_id string")
    raw = _landed(spark, ORDERS, [_order("O1", None, "XXX"), _order("O2", "C1", "USD"), _order("O3", "C9", "USD"),
                                  _order("O4", "C1", None), _order("O5", "C1", "EUR", "2001-08-01")])
    clean, rej = staging.stage_orders(raw, customers, RUN)
    assert sorted((r["record_key"], r["rejection_reason"]) for r in rej.collect()) == [
        ("O1", "customer_id is NULL"), ("O1", "unknown currency"),
        ("O3", "customer_id not found in CUSTOMERS_CLEAN"), ("O5", "order_date is in the future")]
    # A NULL currency is neither accepted nor rejected.
    assert [r["order_id"] for r in clean.collect()] == ["O2"]


def test_null_price_is_neither_accepted_nor_rejected(spark):
    rows = [("P1", "Lamp", "Home", "Light", "B", "S", None, "5.00", "Y", "2026-01-01T00:00:00", "p.csv", TS(2026, 5, 1), "b1"),
            ("P2", "Desk", "Home", "Office", "B", "S", "-0.004", "5", "y", "2026-01-01T00:00:00", "p.csv", TS(2026, 5, 1), "b1")]
    clean, rej = staging.stage_products(_landed(spark, PRODUCTS, rows))
    got = clean.collect()
    # The sign is judged before rounding: -0.004 is negative and rejected.
    assert got == [] and [r["rejection_reason"] for r in rej.collect()] == ["unit_cost is negative"]


def test_line_measures_include_tax(spark):
    df = spark.createDataFrame([(3, D("10.00"), D("2.00"), D("1.00"), D("4.00")), (1, D("1.00"), None, D("0.10"), D("0.50"))],
                               "quantity bigint, unit_price decimal(12,2), discount_amount decimal(12,2), "
                               "tax_amount decimal(12,2), unit_cost decimal(12,2)")
    rows = facts.line_measures(df).collect()
    assert (rows[0]["gross_amount"], rows[0]["net_amount"], rows[0]["cost_amount"], rows[0]["profit_amount"]) == \
        (D("30.00"), D("29.00"), D("12.00"), D("17.00"))
    assert rows[1]["net_amount"] is None and rows[1]["profit_amount"] is None


def _clean_customers(spark, rows):
    return spark.createDataFrame(rows, "customer_id string, first_name string, last_name string, email string, "
                                       "phone string, city string, country string, registration_date date, "
                                       "customer_segment string, updated_at timestamp_ntz")


def _c(cid, city, phone="1", first="Ann"):
    return (cid, first, "Lee", "a@b.co", phone, city, "NL", dt.date(2020, 1, 1), "VIP", TS(2026, 1, 1))


def test_scd2_closes_changed_versions_and_ignores_untracked(spark):
    d1, d2, d3 = dt.date(2001, 7, 9), dt.date(2001, 7, 10), dt.date(2001, 7, 11)
    v1 = dims.load_customers(_clean_customers(spark, [_c("C1", "Delft"), _c("C2", "Gouda")]), None, d1)
    v2 = dims.load_customers(_clean_customers(spark, [_c("C1", "Leiden"), _c("C2", "Gouda", phone="2")]), v1, d2)
    v3 = dims.load_customers(_clean_customers(spark, [_c("C3", "Ede", first=None)]), v2, d3)
    rows = {(r["customer_id"], r["effective_from"]): r for r in v3.collect()}
    assert rows[("C1", d1)]["effective_to"] == dt.date(2001, 7, 9) and rows[("C1", d1)]["is_current"] == 0
    assert rows[("C1", d2)]["city"] == "Leiden" and rows[("C1", d2)]["is_current"] == 1
    assert rows[("C2", d1)]["is_current"] == 1 and rows[("C2", d1)]["phone"] == "1"   # phone alone: no version
    assert rows[("C3", d3)]["is_current"] == 1                                          # absent keys stay current
    keys = [r["customer_key"] for r in v3.collect()]
    assert len(set(keys)) == len(keys) == 4
    assert rows[("C1", d2)]["customer_key"] > max(rows[("C1", d1)]["customer_key"], rows[("C2", d1)]["customer_key"])
    # Keys given on earlier days never change.
    before = {(r["customer_id"], r["effective_from"]): r["customer_key"] for r in v1.collect()}
    assert all(rows[k]["customer_key"] == v for k, v in before.items())


def test_scd2_null_and_empty_swap_is_a_change(spark):
    d1, d2 = dt.date(2001, 7, 9), dt.date(2001, 7, 10)
    a = _clean_customers(spark, [("C1", "a", None, "a@b.co", "1", "X", "NL", dt.date(2020, 1, 1), "VIP", TS(2026, 1, 1))])
    b = _clean_customers(spark, [("C1", None, "a", "a@b.co", "1", "X", "NL", dt.date(2020, 1, 1), "VIP", TS(2026, 1, 1))])
    v = dims.load_customers(b, dims.load_customers(a, None, d1), d2)
    assert v.where("is_current = 1").count() == 1 and v.count() == 2


def test_assign_keys_are_dense_per_day_and_grow_with_day(spark):
    df = spark.createDataFrame([(f"K{i}", i % 3) for i in range(200)], "k string, d int")
    rows = assign_keys(df, "key", ["k"], 100, day="d").collect()
    keys = sorted(r["key"] for r in rows)
    assert keys == list(range(101, 301))
    by_day = {}
    for r in rows:
        by_day.setdefault(r["d"], []).append(r["key"])
    assert max(by_day[0]) < min(by_day[1]) and max(by_day[1]) < min(by_day[2])


def test_keep_latest_and_upsert(spark):
    df = spark.createDataFrame([("a", 1, "x"), ("a", 3, "y"), ("b", 2, "z"), ("a", 2, "w")], "k string, t int, v string")
    assert sorted(tuple(r) for r in keep_latest(df, "k", ["t"]).collect()) == [("a", 3, "y"), ("b", 2, "z")]
    target = spark.createDataFrame([("a", "old", 10), ("c", "keep", 11)], "k string, v string, key int")
    source = spark.createDataFrame([("a", "new", 99), ("d", "add", 12)], "k string, v string, key int")
    got = sorted(tuple(r) for r in upsert(target, source, "k", keep=("key",)).collect())
    assert got == [("a", "new", 10), ("c", "keep", 11), ("d", "add", 12)]


def _sales(spark, rows):
    return spark.createDataFrame(rows, "order_item_id string, order_id string, date_key int, customer_key bigint, "
                                       "customer_id string, product_id string, store_id string, channel_code string, "
                                       "quantity bigint, gross_amount decimal(14,2), net_amount decimal(14,2), "
                                       "profit_amount decimal(14,2)")


def test_average_order_value_rounds_half_away_from_zero(spark):
    s = _sales(spark, [("I1", "O1", 20210101, 1, "C1", "P1", "S1", "WEB", 1, D("0.10"), D("0.10"), D("0.05")),
                       ("I2", "O2", 20210102, 1, "C1", "P1", "S1", "WEB", 1, D("0.15"), D("0.15"), D("0.05"))])
    returns = spark.createDataFrame([], "customer_id string, product_id string, return_date_key int, return_quantity bigint")
    products = spark.createDataFrame([("P1", "Lamp", "Home", 1)], "product_id string, product_name string, category string, is_current int")
    row = marts.customer_360(s, returns, products).collect()[0]
    assert row["average_order_value"] == D("0.13") and row["return_rate"] == D("0.00")


def test_returns_count_in_the_month_returned(spark):
    s = _sales(spark, [("I1", "O1", 20210115, 1, "C1", "P1", "S1", "WEB", 2, D("1.00"), D("1.00"), D("0.50"))])
    returns = spark.createDataFrame([("C1", "P1", 20210203, 1)],
                                    "customer_id string, product_id string, return_date_key int, return_quantity bigint")
    products = spark.createDataFrame([("P1", "Lamp", "Home", 1)], "product_id string, product_name string, category string, is_current int")
    rows = marts.monthly_product_performance(s, returns, products).collect()
    assert [(r["month"], r["units_returned"], r["return_rate"]) for r in rows] == [(1, 0, D("0.00"))]


def test_zero_target_gives_null_percentage_and_missing_sales_give_zero(spark):
    s = _sales(spark, [("I1", "O1", 20210115, 1, "C1", "P1", "S1", "WEB", 2, D("1.00"), D("50.00"), D("0.50"))])
    t = spark.createDataFrame([("S1", 20210101, D("0.00")), ("S1", 20210201, D("100.00"))],
                              "store_id string, month_date_key int, sales_target decimal(14,2)")
    rows = {r["month"]: r for r in marts.store_target_performance(t, s).collect()}
    assert rows[1]["target_achievement_percentage"] is None and rows[1]["actual_sales"] == D("50.00")
    assert rows[2]["actual_sales"] == D("0.00") and rows[2]["target_achievement_percentage"] == D("0.00")


def test_stores_extracted_twice_keep_one_row_and_their_keys(spark):
    from martwright.sources.feeds import STORES

    def extract(batch, ts, name):
        return [("S1", name, "STANDARD", "A", "NL", "R", "2020-01-01", "s.csv", ts, batch),
                ("S2", "Two", "OUTLET", "B", "NL", None, "2021-01-01", "s.csv", ts, batch)]

    first = _landed(spark, STORES, extract("b1", TS(2026, 5, 1), "One"))
    d1 = dims.load_stores(first, None)
    both = _landed(spark, STORES, extract("b1", TS(2026, 5, 1), "One") + extract("b2", TS(2026, 5, 21), "One!")
                   + [("S3", "Three", "ONLINE", None, "NL", "R", "2022-01-01", "s.csv", TS(2026, 5, 21), "b2")])
    d2 = dims.load_stores(both, d1)
    k1 = {r["store_id"]: r["store_key"] for r in d1.collect()}
    rows = {r["store_id"]: r for r in d2.collect()}
    assert len(rows) == 3 and rows["S1"]["store_name"] == "One!"
    assert all(rows[s]["store_key"] == k for s, k in k1.items())
    assert rows["S3"]["store_key"] > max(k1.values())


def test_line_arriving_before_its_order_is_accepted_on_the_next_run(spark):
    from martwright.sources.feeds import ORDER_ITEMS
    products = spark.createDataFrame([("P1",)], "product_id string")
    item = [("I1", "O9", "P1", "1", "2.00", "0.00", "0.10", "i.csv", TS(2026, 5, 1), "b1")]
    raw = _landed(spark, ORDER_ITEMS, item)
    no_orders = spark.createDataFrame([], "order_id string")
    clean, rej = staging.stage_order_items(raw, no_orders, products)
    assert clean.count() == 0 and [r["rejection_reason"] for r in rej.collect()] == ["order_id not found in ORDERS_CLEAN"]
    orders = spark.createDataFrame([("O9",)], "order_id string")
    clean, rej = staging.stage_order_items(raw, orders, products)
    assert [r["order_item_id"] for r in clean.collect()] == ["I1"] and rej.count() == 0


def test_fact_keys_need_no_shuffle(spark):
    keyed = keys_with_gaps(spark.range(0, 1000, 1, 7), "key", 41)
    assert "Exchange" not in keyed._jdf.queryExecution().executedPlan().toString()
    keys = [r["key"] for r in keyed.collect()]
    assert len(set(keys)) == 1000 and min(keys) == 42


def test_lines_are_screened_without_their_record_hash(spark):
    lines = spark.createDataFrame(
        [("L1", "O1", "P1", "2", "5.00", "0", "0"), ("L2", None, "P1", "1", "5.00", "0", "0"), ("L3", "O1", "P9", "1", "5.00", "0", "0")],
        ", ".join(f"{c} string" for c in staging.ITEM_COLUMNS)).selectExpr("*", "TIMESTAMP_NTZ'2026-05-01 00:00:00' AS ingestion_timestamp", "'b1' AS batch_id")
    clean, rejected = staging.stage_order_items(lines, spark.sql("SELECT 'O1' AS order_id"), spark.sql("SELECT 'P1' AS product_id"))
    assert [r["order_item_id"] for r in clean.collect()] == ["L1"]
    assert sorted((r["record_key"], r["rejection_reason"]) for r in rejected.collect()) == [
        ("L2", staging.R_NO_ORDER), ("L3", staging.R_NO_PRODUCT)]


def _text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_sales_keep_the_keys_of_their_lines(spark):
    lines = spark.sql("""SELECT * FROM VALUES ('L1', 'O1', 'P1', 2L, 5.00, 0.00, 0.00, 7L), ('L2', 'O2', 'P1', 1L, 5.00, 0.00, 0.00, 8L)
                         AS t(order_item_id, order_id, product_id, quantity, unit_price, discount_amount, tax_amount, sales_key)""")
    orders = spark.sql("""SELECT * FROM VALUES ('O1', 'C1', 'S1', DATE'2026-05-01', 'PLACED'), ('O2', 'C9', 'S1', DATE'2026-05-01', 'PLACED')
                          AS t(order_id, customer_id, store_id, order_date, order_status)""")
    sales = facts.sales_fact(lines, orders, spark.sql("SELECT 'C1' AS customer_id, 1L AS customer_key, 1 AS is_current"),
                             spark.sql("SELECT 'P1' AS product_id, 1L AS product_key, 3.00 AS unit_cost, 1 AS is_current"),
                             spark.sql("SELECT 'S1' AS store_id, 1L AS store_key"), dims.order_statuses(spark), dims.channels(spark))
    assert [(r["order_item_id"], r["sales_key"], r["customer_key"]) for r in sales.collect()] == [("L1", 7, 1)]


def test_a_first_dimension_is_hashed_after_its_rows_moved(spark):
    clean = spark.createDataFrame([("C1", *"abcdefgh")], ", ".join(f"{c} string" for c in ("customer_id", *dims.CUSTOMER_ATTRIBUTES)))
    versions = dims.load_customers(clean, None, dt.date(2026, 5, 1))
    plan = _text(versions)
    assert 0 < plan.index("sha2(") < plan.index("Exchange")
    expected = clean.select(scd2.joined_text_hash(dims.CUSTOMER_TRACKED).alias("h")).first()["h"]
    assert versions.first()["record_hash"] == expected
