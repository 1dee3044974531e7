"""Distinct-count estimates stay within the stated error of the exact daily counts."""

from pyspark.sql import functions as F

from martwright.operators import marts
from martwright.plans import queries


def test_estimates_within_bound(spark, small):
    est = queries.approx_daily_customers(spark, small)
    exact = queries.daily_sales(spark, small)
    j = exact.join(est, ["sales_date", "store_id", "channel_code"], "full_outer")
    assert j.where(F.col("customers_estimate").isNull() | F.col("customer_count").isNull()).count() == 0

    def bound(c):
        return F.greatest(F.lit(2.0), F.col(c) * 0.05)

    bad = j.where((F.abs(F.col("customers_estimate") - F.col("customer_count")) > bound("customer_count"))
                  | (F.abs(F.col("orders_estimate") - F.col("order_count")) > bound("order_count"))
                  | (F.col("customers_estimate") < 0) | (F.col("orders_estimate") < 0))
    assert bad.count() == 0


def test_small_groups_take_small_sketches(spark):
    """Many groups of a few sales each don't fill a table of full-size sketches in memory."""
    sales = spark.range(4000).selectExpr("20260101 + CAST(id % 28 AS int) AS date_key", "concat('S', id % 50) AS store_id", "'WEB' AS channel_code",
                                         "concat('C', id % 2000) AS customer_id", "concat('O', id) AS order_id")
    found = marts.approx_daily_customers(sales)
    exact = sales.groupBy("date_key", "store_id").agg(F.countDistinct("order_id").alias("n"))
    assert found.agg(F.sum("orders_estimate")).first()[0] == 4000 and found.count() == exact.count()
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "ObjectHashAggregate" in plan and " HashAggregate" not in plan
