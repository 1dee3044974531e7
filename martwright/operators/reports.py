"""Dashboard figures computed from the facts and marts.

Ranked reports sort by a total and a tie-breaking id and keep the first ``n``:
the limit is the report itself. Spark plans ``orderBy().limit()`` as a
per-partition top-n followed by a final merge, so only n rows per partition move.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions.ratios import percentage, rounded_ratio
from martwright.operators.dimensions import current_versions

SUM = "decimal(18,2)"


def _sum(c: str, alias: str):
    return F.sum(c).cast(SUM).alias(alias)


def kpis(sales: DataFrame) -> DataFrame:
    """Headline figures over all sales, computed directly on the fact."""
    agg = sales.agg(_sum("net_amount", "revenue"), _sum("profit_amount", "profit"),
                    F.countDistinct("order_id").alias("orders"),
                    F.countDistinct("customer_id").alias("customers"),
                    F.sum("quantity").cast("bigint").alias("units"))
    return agg.select(
        "revenue", "profit", percentage(F.col("profit"), F.col("revenue")).alias("margin_pct"),
        F.col("orders").cast("bigint"), F.col("customers").cast("bigint"), "units",
        rounded_ratio(F.col("revenue"), F.col("orders")).alias("average_order_value"))


def revenue_trend(daily: DataFrame) -> DataFrame:
    return (daily.groupBy(F.year("sales_date").alias("year"), F.month("sales_date").alias("month"))
            .agg(_sum("net_sales", "revenue")))


def revenue_vs_target(store_targets: DataFrame) -> DataFrame:
    agg = store_targets.groupBy("year", "month").agg(_sum("actual_sales", "actual"),
                                                      _sum("sales_target", "target"))
    return agg.withColumn("variance", (F.col("actual") - F.col("target")).cast(SUM))


def revenue_by_category(products: DataFrame) -> DataFrame:
    return products.groupBy("category").agg(_sum("revenue", "revenue"), _sum("profit", "profit"),
                                            F.sum("units_sold").cast("bigint").alias("units_sold"))


def discount_impact(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Per current product category, discounted sales beside undiscounted ones.

    Sales are summed per product before the category is looked up, so only one row per product is joined.
    """
    money = {"gross_sales": "gross_amount", "discount_total": "discount_amount", "net_sales": "net_amount", "profit": "profit_amount"}
    per_product = (sales.groupBy("product_id", F.coalesce(F.col("discount_amount") > 0, F.lit(False)).alias("discounted"))
                   .agg(F.count(F.lit(1)).alias("line_count"), F.sum("quantity").alias("units_sold"),
                        *[F.sum(c).alias(name) for name, c in money.items()]))
    agg = (per_product.join(current_versions(products).select("product_id", "category"), "product_id", "left")
           .groupBy("category", "discounted")
           .agg(F.sum("line_count").alias("line_count"), F.sum("units_sold").cast("bigint").alias("units_sold"),
                *[_sum(name, name) for name in money]))
    return agg.withColumns({"discount_pct": percentage(F.col("discount_total"), F.col("gross_sales")),
                            "margin_pct": percentage(F.col("profit"), F.col("net_sales"))})


def ranked_products(products: DataFrame, n: int = 10, bottom: bool = False) -> DataFrame:
    """Top (or bottom) ``n`` products by total revenue; ties by smaller product_id."""
    totals = (products.groupBy("product_id")
              .agg(F.sum("revenue").cast(SUM).alias("revenue"), F.max("product_name").alias("product_name"))
              .where(F.col("revenue").isNotNull()))
    order = [F.col("revenue").asc() if bottom else F.col("revenue").desc(), F.col("product_id").asc()]
    top = totals.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "product_id", "product_name", "revenue")


def product_return_rate(products: DataFrame) -> DataFrame:
    agg = products.agg(F.sum("return_rate").alias("_rates"), F.count("return_rate").alias("_n"),
                       F.sum("units_returned").alias("_ret"), F.sum("units_sold").alias("_sold"))
    return agg.select(rounded_ratio(F.col("_rates"), F.col("_n")).alias("mean_monthly_rate"),
                      percentage(F.col("_ret"), F.col("_sold")).alias("pooled_rate"))


def lifetime_value_summary(c360: DataFrame) -> DataFrame:
    return c360.agg(F.count(F.lit(1)).cast("bigint").alias("customers"),
                    _sum("lifetime_value", "total_value"),
                    rounded_ratio(F.sum("lifetime_value"), F.count("lifetime_value"), 2, 18).alias("mean_value"),
                    F.min("lifetime_value").cast(SUM).alias("min_value"),
                    F.max("lifetime_value").cast(SUM).alias("max_value"))


def top_customers(c360: DataFrame, n: int = 10) -> DataFrame:
    order = [F.col("lifetime_value").desc(), F.col("customer_id").asc()]
    top = c360.where(F.col("lifetime_value").isNotNull()).orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "customer_id", "lifetime_value", "total_orders")


def revenue_by_segment(c360: DataFrame, customers: DataFrame) -> DataFrame:
    seg = current_versions(customers).select("customer_id", "customer_segment")
    return (c360.join(seg, "customer_id", "left").groupBy("customer_segment")
            .agg(F.count(F.lit(1)).cast("bigint").alias("customers"), _sum("lifetime_value", "revenue")))


def new_vs_returning(c360: DataFrame) -> DataFrame:
    kind = (F.when(F.col("total_orders") == 1, "one_order")
            .when(F.col("total_orders") > 1, "repeat"))
    return (c360.where(kind.isNotNull()).groupBy(kind.alias("customer_type"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("customers"), _sum("lifetime_value", "revenue")))


def revenue_by_store(daily: DataFrame) -> DataFrame:
    return daily.groupBy("store_id").agg(F.max("store_name").alias("store_name"),
                                         _sum("net_sales", "revenue"))


def regional_performance(daily: DataFrame, stores: DataFrame) -> DataFrame:
    per_store = daily.groupBy("store_id").agg(F.sum("net_sales").alias("_net"),
                                              F.sum("profit").alias("_profit"))
    return (per_store.join(stores.select("store_id", "region"), "store_id", "left")
            .groupBy("region").agg(_sum("_net", "revenue"), _sum("_profit", "profit")))


def target_achievement(store_targets: DataFrame) -> DataFrame:
    agg = store_targets.groupBy("store_id").agg(_sum("actual_sales", "actual"),
                                                 _sum("sales_target", "target"))
    return agg.withColumn("achievement_pct", percentage(F.col("actual"), F.col("target")))


def store_profitability(daily: DataFrame) -> DataFrame:
    agg = daily.groupBy("store_id").agg(_sum("net_sales", "revenue"), _sum("profit", "profit"))
    return agg.withColumn("margin_pct", percentage(F.col("profit"), F.col("revenue")))
