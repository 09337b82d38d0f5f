"""Declared schemas and rules of the shop tables, kept as data.

The six stored tables, the four request tables and the two warehouse records are described once here; scans,
integrity checks, ingest and the store setup all read their rules from this module.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CUSTOMER = _struct(
    ("customer_id", T.LongType()),
    ("first_name", T.StringType()),
    ("last_name", T.StringType()),
    ("email", T.StringType()),
    ("phone", T.StringType()),
    ("address", T.StringType()),
    ("city", T.StringType()),
    ("state", T.StringType()),
    ("zip_code", T.StringType()),
    ("registration_date", T.TimestampNTZType()),
)

CARD = _struct(
    ("card_id", T.LongType()),
    ("customer_id", T.LongType()),
    ("card_number", T.StringType()),
    ("cardholder_name", T.StringType()),
    ("expiry_month", T.IntegerType()),
    ("expiry_year", T.IntegerType()),
    ("card_type", T.StringType()),
)

STAFF = _struct(
    ("staff_id", T.LongType()),
    ("first_name", T.StringType()),
    ("last_name", T.StringType()),
    ("email", T.StringType()),
    ("role", T.StringType()),
    ("hire_date", T.DateType()),
    ("salary", MONEY),
)

PRODUCT = _struct(
    ("product_id", T.LongType()),
    ("product_name", T.StringType()),
    ("description", T.StringType()),
    ("price", MONEY),
    ("stock_quantity", T.IntegerType()),
    ("category", T.StringType()),
    ("date_added", T.TimestampNTZType()),
)

PURCHASE = _struct(
    ("purchase_id", T.LongType()),
    ("customer_id", T.LongType()),
    ("card_id", T.LongType()),
    ("purchase_date", T.TimestampNTZType()),
    ("total_amount", MONEY),
    ("status", T.StringType()),
)

PURCHASE_ITEM = _struct(
    ("purchase_item_id", T.LongType()),
    ("purchase_id", T.LongType()),
    ("product_id", T.LongType()),
    ("quantity", T.IntegerType()),
    ("unit_price", MONEY),
    ("subtotal", MONEY),
)

PRODUCT_SUBMISSIONS = _struct(
    ("src_row", T.LongType()),
    ("product_name", T.StringType()),
    ("description", T.StringType()),
    ("price", T.StringType()),
    ("stock_quantity", T.StringType()),
    ("category", T.StringType()),
)

CUSTOMER_SIGNUPS = _struct(
    ("src_row", T.LongType()),
    ("first_name", T.StringType()),
    ("last_name", T.StringType()),
    ("email", T.StringType()),
    ("phone", T.StringType()),
    ("address", T.StringType()),
    ("city", T.StringType()),
    ("state", T.StringType()),
    ("zip_code", T.StringType()),
)

STOCK_REQUESTS = _struct(
    ("src_row", T.LongType()),
    ("product_id", T.StringType()),
    ("new_stock", T.StringType()),
)

STOCK_DELTAS = _struct(
    ("src_row", T.LongType()),
    ("product_id", T.LongType()),
    ("quantity", T.IntegerType()),
)

LINE_DISPATCHES = _struct(
    ("dispatch_id", T.LongType()),
    ("purchase_item_id", T.LongType()),
    ("quantity", T.IntegerType()),
    ("dispatched_at", T.TimestampNTZType()),
    ("delivered_at", T.TimestampNTZType()),
)

STOCK_RECEIPTS = _struct(
    ("receipt_id", T.LongType()),
    ("product_id", T.LongType()),
    ("quantity", T.IntegerType()),
    ("received_at", T.TimestampNTZType()),
)

# Table name -> declared schema, for the stored tables, the request batches and the warehouse records.
SCHEMAS: dict[str, T.StructType] = {
    "shop_customer": CUSTOMER,
    "shop_card": CARD,
    "shop_staff": STAFF,
    "shop_product": PRODUCT,
    "shop_purchase": PURCHASE,
    "shop_purchase_item": PURCHASE_ITEM,
    "product_submissions": PRODUCT_SUBMISSIONS,
    "customer_signups": CUSTOMER_SIGNUPS,
    "stock_requests": STOCK_REQUESTS,
    "stock_deltas": STOCK_DELTAS,
    "line_dispatches": LINE_DISPATCHES,
    "stock_receipts": STOCK_RECEIPTS,
}

# The six stored tables, parents before children.
STORED_TABLES = (
    "shop_customer",
    "shop_card",
    "shop_staff",
    "shop_product",
    "shop_purchase",
    "shop_purchase_item",
)

# Primary key of each stored table.
PRIMARY_KEYS = {
    "shop_customer": "customer_id",
    "shop_card": "card_id",
    "shop_staff": "staff_id",
    "shop_product": "product_id",
    "shop_purchase": "purchase_id",
    "shop_purchase_item": "purchase_item_id",
}

# Columns declared NOT NULL, besides the primary key.
REQUIRED_COLUMNS = {
    "shop_customer": ("first_name", "last_name", "email"),
    "shop_card": ("customer_id", "card_number", "cardholder_name", "expiry_month", "expiry_year", "card_type"),
    "shop_staff": ("first_name", "last_name", "email", "role", "hire_date"),
    "shop_product": ("product_name", "price", "stock_quantity"),
    "shop_purchase": ("customer_id", "card_id", "total_amount"),
    "shop_purchase_item": ("purchase_id", "product_id", "quantity", "unit_price", "subtotal"),
}

# Declared CHECK ranges: (table, column, low, low_inclusive, high).  ``None`` means unbounded.
# expiry month 1..12; salary > 0; price >= 0; stock >= 0; order total > 0;
# line quantity > 0; unit price >= 0; subtotal >= 0.
RANGE_RULES = (
    ("shop_card", "expiry_month", 1, True, 12),
    ("shop_staff", "salary", 0, False, None),
    ("shop_product", "price", 0, True, None),
    ("shop_product", "stock_quantity", 0, True, None),
    ("shop_purchase", "total_amount", 0, False, None),
    ("shop_purchase_item", "quantity", 0, False, None),
    ("shop_purchase_item", "unit_price", 0, True, None),
    ("shop_purchase_item", "subtotal", 0, True, None),
)

# Declared VARCHAR(n) limits in characters.
TEXT_LIMITS = {
    "shop_customer": {
        "first_name": 50, "last_name": 50, "email": 100, "phone": 15,
        "address": 255, "city": 50, "state": 50, "zip_code": 10,
    },
    "shop_card": {"card_number": 20, "cardholder_name": 100, "card_type": 20},
    "shop_staff": {"first_name": 50, "last_name": 50, "email": 100, "role": 50},
    "shop_product": {"product_name": 100, "category": 50},
    "shop_purchase": {"status": 20},
}

# TEXT columns are limited in bytes (UTF-8), not characters.
BYTE_LIMITS = {"shop_product": {"description": 65535}}

# Unique text columns, compared ignoring case and accents.
UNIQUE_EMAILS = {"shop_customer": "email", "shop_staff": "email"}

# Foreign keys: (child table, child column, parent table, parent key, on parent delete).
FOREIGN_KEYS = (
    ("shop_card", "customer_id", "shop_customer", "customer_id", "cascade"),
    ("shop_purchase", "customer_id", "shop_customer", "customer_id", "restrict"),
    ("shop_purchase", "card_id", "shop_card", "card_id", "restrict"),
    ("shop_purchase_item", "purchase_id", "shop_purchase", "purchase_id", "cascade"),
    ("shop_purchase_item", "product_id", "shop_product", "product_id", "restrict"),
)

# Column defaults applied when an insert omits the column.
DEFAULT_STATUS = "completed"
DEFAULT_STOCK = 0
NOW_DEFAULTS = {
    "shop_customer": "registration_date",
    "shop_product": "date_added",
    "shop_purchase": "purchase_date",
}

INT_MAX = 2147483647
# DECIMAL(10,2) holds values below 10**8.
MONEY_LIMIT = 100000000
