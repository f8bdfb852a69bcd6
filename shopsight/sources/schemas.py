"""Declared schemas of the seven raw shop tables.

Tables are always read with these schemas, never inferred. Money is ``decimal(10,2)``, ids are
``bigint`` and times are UTC timestamps.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)

CUSTOMERS = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("email", T.StringType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("registration_date", T.DateType()),
    T.StructField("birth_date", T.DateType()),
    T.StructField("gender", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("customer_lifetime_value", MONEY),
    T.StructField("created_at", T.TimestampType()),
])

PRODUCTS = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("subcategory", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("cost_price", MONEY),
    T.StructField("list_price", MONEY),
    T.StructField("created_at", T.TimestampType()),
])

ORDER_HEADERS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("ship_date", T.DateType()),
    T.StructField("order_status", T.StringType()),
    T.StructField("shipping_cost", MONEY),
    T.StructField("payment_method", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

ORDER_ITEMS = T.StructType([
    T.StructField("order_item_id", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("unit_price", MONEY),
    T.StructField("discount_amount", MONEY),
    T.StructField("created_at", T.TimestampType()),
])

ORDER_STATUS_LOG = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("order_status", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("ingested_at", T.TimestampType()),
    T.StructField("source_system", T.StringType()),
])

MARKETING_CAMPAIGNS = T.StructType([
    T.StructField("campaign_id", T.LongType()),
    T.StructField("campaign_name", T.StringType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
    T.StructField("budget", MONEY),
    T.StructField("channel", T.StringType()),
])

CUSTOMER_ACQUISITION = T.StructType([
    T.StructField("acquisition_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("campaign_id", T.LongType()),
    T.StructField("acquisition_date", T.DateType()),
    T.StructField("acquisition_cost", MONEY),
])

SCHEMAS: dict[str, T.StructType] = {
    "customers": CUSTOMERS,
    "products": PRODUCTS,
    "order_headers": ORDER_HEADERS,
    "order_items": ORDER_ITEMS,
    "order_status_log": ORDER_STATUS_LOG,
    "marketing_campaigns": MARKETING_CAMPAIGNS,
    "customer_acquisition": CUSTOMER_ACQUISITION,
}

# Tables about people that only some jobs read.
PEOPLE_SCHEMAS: dict[str, T.StructType] = {
    "customer_moves": T.StructType([
        T.StructField("move_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("moved_on", T.DateType()),
        T.StructField("reported_at", T.TimestampType()),
        T.StructField("old_city", T.StringType()),
        T.StructField("old_state", T.StringType()),
        T.StructField("new_city", T.StringType()),
        T.StructField("new_state", T.StringType()),
    ]),
    "partner_customers": T.StructType([
        T.StructField("partner_customer_id", T.LongType()),
        T.StructField("email", T.StringType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("birth_date", T.DateType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("registered_at", T.TimestampType()),
    ]),
}

TABLE_NAMES: tuple[str, ...] = tuple(SCHEMAS)

# The key column of each table (its first column).
KEYS: dict[str, str] = {name: schema.fields[0].name for name, schema in SCHEMAS.items()}

# Columns that the shop schema declares NOT NULL, besides the keys.
NOT_NULL: dict[str, tuple[str, ...]] = {
    "customers": ("email",),
    "products": ("product_name",),
}

# Maximum length in characters of the text columns the shop schema bounds.
MAX_LENGTHS: dict[str, dict[str, int]] = {
    "customers": {
        "email": 255, "first_name": 100, "last_name": 100, "gender": 10,
        "city": 100, "state": 50, "country": 50,
    },
    "products": {"product_name": 255, "category": 100, "subcategory": 100, "brand": 100},
    "order_headers": {"order_status": 50, "payment_method": 50},
    "marketing_campaigns": {"campaign_name": 255, "channel": 100},
}

# Values a load fills in when a source file omits the column entirely.
DEFAULTS: dict[str, dict[str, str]] = {
    "order_items": {"discount_amount": "zero", "created_at": "load_time"},
    "customers": {"created_at": "load_time"},
    "products": {"created_at": "load_time"},
    "order_headers": {"created_at": "load_time"},
}

# Foreign keys: (child table, column, parent table, parent column).
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("order_headers", "customer_id", "customers", "customer_id"),
    ("order_items", "order_id", "order_headers", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("customer_acquisition", "customer_id", "customers", "customer_id"),
    ("customer_acquisition", "campaign_id", "marketing_campaigns", "campaign_id"),
)
