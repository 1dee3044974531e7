"""The seven source feeds of the warehouse and how each one lands.

Every payload field is text as delivered; typing happens in staging. Three
feeds (customers, products, orders) land incrementally behind a watermark on
``updated_at``; the other four land every delivery in full.
"""

from __future__ import annotations

from dataclasses import dataclass

LINEAGE = ("source_file", "ingestion_timestamp", "batch_id")


@dataclass(frozen=True)
class Feed:
    name: str               # short name, e.g. "customers"
    table: str              # landed raw table, e.g. "raw_customers"
    source_system: str      # value stamped on landed rows
    fields: tuple[str, ...]  # source fields, all text
    file_format: str        # "json" or "csv" for delivered files
    watermarked: bool       # lands only rows newer than the feed's watermark
    hashed: bool            # carries a record hash of its source fields

    @property
    def key(self) -> str:
        return self.fields[0]

    @property
    def landed_columns(self) -> tuple[str, ...]:
        cols = self.fields + ("source_file", "source_system", "ingestion_timestamp", "batch_id")
        return cols + ("record_hash",) if self.hashed else cols


CUSTOMERS = Feed(
    "customers", "raw_customers", "customers_json",
    ("customer_id", "first_name", "last_name", "email", "phone", "city", "country",
     "registration_date", "customer_segment", "updated_at"),
    "json", watermarked=True, hashed=True)

PRODUCTS = Feed(
    "products", "raw_products", "products_csv",
    ("product_id", "product_name", "category", "subcategory", "brand", "supplier_id",
     "unit_cost", "list_price", "active_flag", "updated_at"),
    "csv", watermarked=True, hashed=True)

STORES = Feed(
    "stores", "raw_stores", "stores_csv",
    ("store_id", "store_name", "store_type", "city", "country", "region", "opening_date"),
    "csv", watermarked=False, hashed=False)

SALES_TARGETS = Feed(
    "sales_targets", "raw_sales_targets", "sales_targets_csv",
    ("store_id", "year", "month", "sales_target", "profit_target"),
    "csv", watermarked=False, hashed=False)

ORDERS = Feed(
    "orders", "raw_orders", "orders_api",
    ("order_id", "customer_id", "store_id", "order_date", "order_status", "currency",
     "total_amount", "created_at", "updated_at"),
    "json", watermarked=True, hashed=True)

ORDER_ITEMS = Feed(
    "order_items", "raw_order_items", "order_items_csv",
    ("order_item_id", "order_id", "product_id", "quantity", "unit_price", "discount_amount",
     "tax_amount"),
    "csv", watermarked=False, hashed=True)

RETURNS = Feed(
    "returns", "raw_returns", "returns_csv",
    ("return_id", "order_item_id", "return_date", "return_reason", "return_quantity",
     "refund_amount"),
    "csv", watermarked=False, hashed=True)

# Landing order of one delivery day.
ALL_FEEDS = (CUSTOMERS, PRODUCTS, STORES, SALES_TARGETS, ORDERS, ORDER_ITEMS, RETURNS)
FEEDS = {f.name: f for f in ALL_FEEDS}
