"""Where order lines and money go missing between the layers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def total_mismatches(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Clean orders whose stated total isn't the sum of quantity times price over their clean lines."""
    lines = items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum(F.col("quantity").cast("decimal(18,0)") * F.col("unit_price")).cast("decimal(18,2)").alias("line_total"))
    both = orders.select("order_id", "total_amount").join(lines, "order_id", "left").withColumns({
        "line_count": F.coalesce("line_count", F.lit(0)),
        "line_total": F.coalesce("line_total", F.lit(0).cast("decimal(18,2)"))})
    return both.withColumn("difference", (F.col("total_amount") - F.col("line_total")).cast("decimal(18,2)")).where(
        "difference is null or difference <> 0")


def lines_not_sold(landed: DataFrame, items: DataFrame, orders: DataFrame, stores: DataFrame, sales: DataFrame,
                   rejects: DataFrame) -> DataFrame:
    """Landed order lines that the sales fact lacks, and why.

    A clean line is missing for its order's store or else for its status, as the fact needs nothing else.
    """
    known = stores.select("store_id", F.lit(True).alias("in_store"))
    clean = items.select("order_item_id", "order_id").join(orders.select("order_id", "store_id"), "order_id").join(
        known, "store_id", "left").select("order_item_id", F.when(F.col("in_store"), "unknown status").otherwise("unknown store").alias("lost"))
    rejected = rejects.where("source_table = 'RAW.ORDER_ITEMS'").select(F.col("record_key").alias("order_item_id")).distinct().withColumn(
        "refused", F.lit("rejected"))
    return (landed.groupBy("order_item_id").agg(F.count(F.lit(1)).alias("landed_rows"))
            .join(sales.select("order_item_id"), "order_item_id", "left_anti")
            .join(clean, "order_item_id", "left").join(rejected, "order_item_id", "left")
            .select("order_item_id", "landed_rows", F.coalesce("lost", "refused", F.lit("undecided")).alias("outcome")))
