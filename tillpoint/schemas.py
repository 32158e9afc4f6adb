"""Declared schemas of the store tables and the raw request feeds."""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_TS = T.TimestampType()
_I = T.IntegerType()
_L = T.LongType()
_B = T.BooleanType()
PRICE = T.DecimalType(10, 2)
AMOUNT = T.DecimalType(12, 2)
RATE_PERCENT = T.DecimalType(5, 2)
TAX_FRACTION = T.DecimalType(6, 4)
SUM_AMOUNT = T.DecimalType(22, 2)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


USERS = _struct(("id", _S), ("name", _S), ("username", _S), ("role", _S), ("created_at", _TS))

CUSTOMERS = _struct(
    ("id", _S), ("name", _S), ("phone", _S), ("email", _S), ("address", _S),
    ("loyalty_points", _I), ("is_default", _B), ("created_at", _TS),
)

PRODUCTS = _struct(
    ("id", _S), ("name", _S), ("category", _S), ("supplier", _S), ("price", PRICE),
    ("barcode", _S), ("description", _S), ("created_at", _TS),
)

STOCK_LEVELS = _struct(
    ("product_id", _S), ("quantity", _I), ("low_stock_threshold", _I), ("updated_at", _TS),
)

POS_SALES = _struct(
    ("id", _S), ("sale_code", _S), ("cashier_id", _S), ("customer_id", _S),
    ("subtotal", AMOUNT), ("discount_rate", RATE_PERCENT), ("discount_amount", AMOUNT),
    ("tax_rate", TAX_FRACTION), ("tax_amount", AMOUNT), ("total_amount", AMOUNT),
    ("payment_method", _S), ("amount_tendered", AMOUNT), ("change_due", AMOUNT),
    ("created_at", _TS),
)

SALE_ITEMS = _struct(
    ("id", _S), ("sale_id", _S), ("product_id", _S), ("product_name", _S), ("barcode", _S),
    ("quantity", _I), ("unit_price", PRICE), ("line_total", AMOUNT),
)

PAYMENT_BASE = (
    ("id", _S), ("sale_id", _S), ("method", _S), ("amount", AMOUNT),
    ("amount_tendered", AMOUNT), ("change_due", AMOUNT),
)
PAYMENT_PROVIDER = (
    ("provider", _S), ("provider_reference", _S), ("provider_status", _S),
    ("provider_channel", _S), ("provider_paid_at", _TS), ("provider_payload", _S),
)
PAYMENTS = _struct(*PAYMENT_BASE, *PAYMENT_PROVIDER, ("created_at", _TS))
# Payments as written before the provider columns existed.
PAYMENTS_LEGACY = _struct(*PAYMENT_BASE, ("created_at", _TS))

STOCK_LEDGER = _struct(
    ("id", _S), ("product_id", _S), ("user_id", _S), ("action_type", _S),
    ("quantity_change", _I), ("note", _S), ("created_at", _TS),
)

USER_SESSIONS = _struct(("id", _S), ("user_id", _S), ("expires_at", _TS), ("created_at", _TS))

CHECKOUT_ITEM = _struct(("product_id", _S), ("quantity", _S))
CHECKOUT_REQUESTS = _struct(
    ("request_id", _S), ("seq", _L), ("actor_id", _S), ("ts", _TS),
    ("customer_id", _S), ("discount_rate", _S), ("payment_method", _S),
    ("amount_tendered", _S), ("payment_reference", _S),
    ("items", T.ArrayType(CHECKOUT_ITEM, True)),
)

GATEWAY_FEED = _struct(("requested_reference", _S), ("payload", _S), ("received_at", _TS))

ADMIN_REQUESTS = _struct(
    ("request_id", _S), ("seq", _L), ("actor_id", _S), ("ts", _TS), ("route", _S),
    ("target_id", _S), ("body", _S),
)

# The nine store tables, by name.
STORE_TABLES: dict[str, T.StructType] = {
    "users": USERS,
    "customers": CUSTOMERS,
    "products": PRODUCTS,
    "stock_levels": STOCK_LEVELS,
    "pos_sales": POS_SALES,
    "sale_items": SALE_ITEMS,
    "payments": PAYMENTS,
    "stock_ledger": STOCK_LEDGER,
    "user_sessions": USER_SESSIONS,
}

# Raw feeds consumed by the write jobs.
FEED_TABLES: dict[str, T.StructType] = {
    "checkout_requests": CHECKOUT_REQUESTS,
    "gateway_feed": GATEWAY_FEED,
    "admin_requests": ADMIN_REQUESTS,
}

ALL_TABLES: dict[str, T.StructType] = {**STORE_TABLES, **FEED_TABLES}

# Key column of each table; fact tables may hold delivered-twice copies under one key.
TABLE_KEYS: dict[str, str] = {
    "users": "id",
    "customers": "id",
    "products": "id",
    "stock_levels": "product_id",
    "pos_sales": "id",
    "sale_items": "id",
    "payments": "id",
    "stock_ledger": "id",
    "user_sessions": "id",
    "checkout_requests": "request_id",
    "admin_requests": "request_id",
}
