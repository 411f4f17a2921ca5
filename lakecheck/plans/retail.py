"""Business vocabulary of the retail order flow.

Every operator takes names and value lists as parameters; the retail values
live here and nowhere else.
"""

from __future__ import annotations

# Order statuses accepted by routing, compared exactly (case matters).
VALID_ORDER_STATUSES = ["Shipped", "Processing", "Cancelled"]

# Allowed values of the dimension attributes, compared after trimming spaces.
VALID_REGIONS = ["East", "North", "South", "West"]
VALID_CUSTOMER_TYPES = ["Enterprise", "SMB"]
VALID_ACTIVE_FLAGS = ["Y", "N"]
VALID_CATEGORIES = ["Accessories", "Apparel", "Bikes", "Components"]

# Rejection reasons of the full load, tested in this order.
MISSING_CUSTOMER = "Missing CustomerID"
UNKNOWN_CUSTOMER = "Unknown CustomerID"
UNKNOWN_PRODUCT = "Unknown ProductID"
INVALID_STATUS = "Invalid OrderStatus"
DUPLICATE_ORDER = "Duplicate OrderID"
FULL_LOAD_REASONS = [MISSING_CUSTOMER, UNKNOWN_CUSTOMER, UNKNOWN_PRODUCT, INVALID_STATUS, DUPLICATE_ORDER]

# Rejection reasons of an incremental batch, tested in this order.
DUPLICATE_REPLAY = "Duplicate replay"
BATCH_REASONS = [UNKNOWN_CUSTOMER, UNKNOWN_PRODUCT, DUPLICATE_REPLAY, INVALID_STATUS]

# Change-set tags that the merge acts on, compared exactly.
UPDATE_TAG = "UPDATE"
INSERT_TAG = "INSERT"

# Names of the tables the layered load writes.
BRONZE_CUSTOMERS = "bronze_customers"
BRONZE_PRODUCTS = "bronze_products"
BRONZE_ORDERS = "bronze_orders"
SILVER_CUSTOMERS = "silver_customers"
SILVER_PRODUCTS = "silver_products"
SILVER_ORDERS = "silver_orders"
SILVER_REJECTIONS = "silver_order_rejections"
GOLD_REGION_SUMMARY = "gold_region_sales_summary"
ROW_COUNTS = "table_row_counts"
LAYERED_TABLES = [
    BRONZE_CUSTOMERS,
    BRONZE_PRODUCTS,
    BRONZE_ORDERS,
    SILVER_CUSTOMERS,
    SILVER_PRODUCTS,
    SILVER_ORDERS,
    SILVER_REJECTIONS,
    GOLD_REGION_SUMMARY,
]

# Typed order columns shared by silver orders, rejections and the warehouse store.
ORDER_COLUMNS = [
    "order_id",
    "order_date",
    "customer_id",
    "product_id",
    "quantity",
    "unit_price",
    "order_amount",
    "order_status",
]
