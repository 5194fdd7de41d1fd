"""Column names of the shop's tables, used throughout the operators."""

SID = "website_session_id"
PVID = "website_pageview_id"
URL = "pageview_url"
TS = "created_at"
ORDER = "order_id"
LEAD_PRODUCT = "primary_product_id"
PRICE = "price_usd"
COGS = "cogs_usd"
USER = "user_id"
ITEM = "order_item_id"
REFUND = "refund_amount_usd"
