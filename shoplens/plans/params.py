"""Pages, segments, labels and dates of the shop's standard analysis.

Page paths are compared exactly as stored. Dates are wall-clock bounds: a bare date
means midnight, and upper bounds are exclusive.
"""

# Paid search segment: exact utm_source and utm_campaign values.
PAID_NONBRAND = {"utm_source": "gsearch", "utm_campaign": "nonbrand"}

# Page paths of the shop.
HOME = "/home"
LANDER_1 = "/lander-1"
PRODUCTS = "/products"
MR_FUZZY = "/the-original-mr-fuzzy"
LOVE_BEAR = "/the-forever-love-bear"
VELVET_OTTER = "/the-velvet-otter"
POCKET_DRAGON = "/the-pocket-dragon"
CART = "/cart"
SHIPPING = "/shipping"
BILLING = "/billing"
BILLING_2 = "/billing-2"
THANK_YOU = "/thank-you-for-your-order"

PRODUCT_PAGES = (MR_FUZZY, LOVE_BEAR, VELVET_OTTER, POCKET_DRAGON)
BILLING_PAGES = (BILLING, BILLING_2)

# Period labels of the second product's launch, and product page labels.
PRE_LAUNCH = "A.Pre_Product_2"
POST_LAUNCH = "B.Post_Product_2"
PRODUCT_LABELS = {MR_FUZZY: "mrfuzzy", LOVE_BEAR: "lovebear"}

# Product ids: the cross-sell columns and the two lead products of the launch trend.
CROSS_SELL_PRODUCTS = (1, 2, 3, 4)
ALL_PRODUCTS = (1, 2, 3, 4, 5)
LAUNCH_PRODUCTS = (1, 2)

# Cutoffs and windows of the standard analysis.
TRAFFIC_SOURCES_END = "2012-04-12"
SOURCE_CONVERSION_END = "2012-04-14"
WEEKLY_PAID_END = "2012-05-10"
DEVICE_CONVERSION_END = "2012-05-11"
WEEKLY_DEVICE_END = "2012-06-09"
TOP_PAGES_END = "2012-06-09"
ENTRY_END = "2012-06-12"
EXPERIMENT_END = "2012-07-28"
TREND_START, TREND_END = "2012-06-01", "2012-08-31"
FUNNEL_START, FUNNEL_END = "2012-08-05", "2012-09-05"
MONTHLY_SALES_END = "2013-01-04"
LAUNCH_START, LAUNCH_END = "2012-04-01", "2013-04-05"
PATHS_START, PATHS_CUTOVER, PATHS_END = "2012-10-06", "2013-01-06", "2013-04-06"
PRODUCT_FUNNEL_START, PRODUCT_FUNNEL_END = "2013-01-06", "2013-04-10"
PROPENSITY_CUTOVER = "2014-01-01"
