"""Physical plans: no Python in the hot path, pruning and pushdown reach the scan."""

from martwright.operators import facts, layout, marts, staging
from martwright.plans import queries
from martwright.plans.materialize import Scratch
from martwright.plans.pipeline import DailyPipeline
from martwright.plans.store import TableStore
from martwright.session import fresh_folder
from martwright.sources import landing
from martwright.sources.feeds import ORDER_ITEMS
from martwright.sources.files import read_deliveries


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _joined(df):
    """The columns on the left side of every join of a plan."""
    def walk(node):
        inputs = [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName() == "Join":
            yield {inputs[0].output().apply(i).name() for i in range(inputs[0].output().size())}
        for one in inputs:
            yield from walk(one)
    return list(walk(df._jdf.queryExecution().optimizedPlan()))


def test_marts_run_without_python(spark, tiny):
    for name in ("daily_sales", "customer_360_summary", "monthly_product_performance", "kpis"):
        plan = _plan(getattr(queries, name)(spark, tiny))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_single_store_lookup_prunes_and_pushes_down(spark, tiny):
    sales = queries.first_build(spark, tiny)["fact_sales"]
    path = fresh_folder(spark, "test-layout")
    layout.write_by_year(sales, path, 4)
    facts = layout.read_by_year(spark, path, years=[2024])
    df = marts.sales_totals(facts, "STORE0005")
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(store_id), EqualTo(store_id,STORE0005)]" in text
    assert "PartitionFilters: [isnotnull(year" in text
    # The layout round-trips every fact exactly once.
    back = layout.read_by_year(spark, path)
    assert back.count() == sales.count() == back.select("order_item_id").distinct().count()


def test_sales_fact_build_has_no_nested_loop_join(spark, tiny):
    w = queries.first_build(spark, tiny)
    df = facts.sales_fact(w["order_items_clean"], w["orders_clean"], w["dim_customer"], w["dim_product"],
                          w["dim_store"], w["dim_order_status"], w["dim_sales_channel"])
    df.count()
    plan = _plan(df)
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_hashes_are_stored_as_bytes_and_read_as_text(spark):
    store = TableStore(spark, fresh_folder(spark, "test-store"))
    rows = spark.sql("SELECT 'a' AS id, sha2('a', 256) AS record_hash UNION ALL SELECT 'b', NULL")
    path, _ = store.write("raw_orders", "2026-05-01", rows)
    assert dict(spark.read.parquet(path).dtypes)["record_hash"] == "binary"
    older = store.new_path("raw_orders", "2026-04-30")  # a folder that holds the text
    rows.write.parquet(older)
    store.describe(older, rows.schema)
    expected = sorted(map(tuple, rows.collect()))
    for paths in ([path], [older], [older, path]):
        assert sorted(map(tuple, store.read(paths, store.schema_of(paths[0])).collect())) == sorted(expected * len(paths))
    scratch = Scratch(spark, "test-scratch")
    assert sorted(map(tuple, scratch("orders", rows).collect())) == expected
    assert dict(spark.read.parquet(f"{scratch.root}/orders").dtypes)["record_hash"] == "binary"


def test_a_build_works_out_record_hashes_only_where_they_are_read(spark, tiny):
    landed = queries.first_build(spark, tiny)["raw_order_items"]
    hashed = landing.land(read_deliveries(spark, tiny, ORDER_ITEMS), ORDER_ITEMS)
    assert landed.columns == hashed.columns
    assert landed.exceptAll(hashed).count() == 0 and hashed.exceptAll(landed).count() == 0
    assert "record_hash" not in spark.read.parquet(*landed.inputFiles()).columns
    assert "sha2" in _plan(landed) and "sha2" not in _plan(landed.drop("record_hash"))


def test_rows_meet_a_parent_without_a_second_copy_of_its_key(spark, tiny):
    w = queries.first_build(spark, tiny)
    clean, _ = staging.stage_order_items(w["raw_order_items"], w["orders_clean"], w["products_clean"])
    lines = [columns for columns in _joined(clean) if "order_item_id" in columns]
    assert len(lines) == 2 and not any("_jk" in columns for columns in lines)


def test_rejects_meet_a_parent_with_its_own_fields_only(spark, tiny):
    w = queries.first_build(spark, tiny)
    _, rejects = staging.stage_order_items(w["raw_order_items"], w["orders_clean"], w["products_clean"])
    lines = [columns for columns in _joined(rejects) if "order_item_id" in columns]
    assert len(lines) == 2 and not any({"order_id", "product_id"} <= columns or "quantity" in columns for columns in lines)


def test_landed_feeds_store_no_record_hash(spark, tiny):
    p = DailyPipeline(spark, tiny, fresh_folder(spark, "test-landed"), feeds=(ORDER_ITEMS,))
    p.catch_up(p.days()[-1])
    paths = [path for r in p.store.records("delivery") for path in r.paths]
    assert "record_hash" not in spark.read.parquet(*paths).columns
    landed, hashed = p.raw_tables(p.days()[-1])["raw_order_items"], landing.land(read_deliveries(spark, tiny, ORDER_ITEMS), ORDER_ITEMS)
    assert landed.columns == hashed.columns
    assert landed.exceptAll(hashed).count() == 0 and hashed.exceptAll(landed).count() == 0
    older, _ = p.store.write("raw_order_items", "2026-04-30", hashed)  # a folder that holds the hashes
    assert p.store.read([older, *paths], p.store.schema_of(older), without=("record_hash",)).count() == 2 * hashed.count()


def test_stored_tables_are_compressed_with_zstandard(spark):
    store = TableStore(spark, fresh_folder(spark, "test-store"))
    path, _ = store.write("orders_clean", "2026-05-01", spark.range(3))
    assert all(name.endswith(".zstd.parquet") for name in spark.read.parquet(path).inputFiles())
