"""Declared schemas of the shop's tables.

Times are wall-clock ``TIMESTAMP_NTZ`` values; ids are 64-bit integers that rise with
the time of the event but are sparse, so they are compared and never subtracted.
"""

from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(12, 2)

WEBSITE_SESSIONS = StructType([
    StructField("website_session_id", LongType()),
    StructField("created_at", TimestampNTZType()),
    StructField("utm_source", StringType()),
    StructField("utm_campaign", StringType()),
    StructField("http_referer", StringType()),
    StructField("device_type", StringType()),
])

WEBSITE_PAGEVIEWS = StructType([
    StructField("website_pageview_id", LongType()),
    StructField("created_at", TimestampNTZType()),
    StructField("website_session_id", LongType()),
    StructField("pageview_url", StringType()),
])

WEB_ORDERS = StructType([
    StructField("order_id", LongType()),
    StructField("created_at", TimestampNTZType()),
    StructField("website_session_id", LongType()),
    StructField("primary_product_id", LongType()),
    StructField("price_usd", MONEY),
    StructField("cogs_usd", MONEY),
])

ORDER_ITEMS = StructType([
    StructField("order_item_id", LongType()),
    StructField("created_at", TimestampNTZType()),
    StructField("order_id", LongType()),
    StructField("product_id", LongType()),
    StructField("is_primary_item", IntegerType()),
    StructField("price_usd", MONEY),
    StructField("cogs_usd", MONEY),
])

PRODUCTS = StructType([
    StructField("product_id", LongType()),
    StructField("created_at", TimestampNTZType()),
    StructField("product_name", StringType()),
])

SESSION_USERS = StructType([
    StructField("website_session_id", LongType()),
    StructField("user_id", LongType()),
])

ORDER_ITEM_REFUNDS = StructType([
    StructField("order_item_refund_id", LongType()),
    StructField("created_at", TimestampNTZType()),
    StructField("order_item_id", LongType()),
    StructField("refund_amount_usd", MONEY),
])

SCHEMAS = {
    "website_sessions": WEBSITE_SESSIONS,
    "website_pageviews": WEBSITE_PAGEVIEWS,
    "web_orders": WEB_ORDERS,
    "order_items": ORDER_ITEMS,
    "products": PRODUCTS,
    "session_users": SESSION_USERS,
    "order_item_refunds": ORDER_ITEM_REFUNDS,
}

# The key of each table: its first column.
KEYS = {name: schema.fields[0].name for name, schema in SCHEMAS.items()}

# Columns a clean row must fill; a row missing one of them is quarantined on load.
REQUIRED = {
    "website_sessions": ["website_session_id", "created_at"],
    "website_pageviews": ["website_pageview_id", "website_session_id", "pageview_url"],
    "web_orders": ["order_id", "created_at", "website_session_id", "primary_product_id",
                   "price_usd"],
    "order_items": [f.name for f in ORDER_ITEMS.fields],
    "products": ["product_id", "created_at", "product_name"],
    "session_users": ["website_session_id"],
    "order_item_refunds": [f.name for f in ORDER_ITEM_REFUNDS.fields],
}
