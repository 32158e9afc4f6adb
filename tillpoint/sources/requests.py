"""Raw request feeds: checkout requests, gateway verifications and back-office bodies.

Requests arrive as text exactly as typed or sent; these readers take each one once and
turn its fields into typed columns with the store's lenient rules, keeping rows that
cannot be processed apart (quarantine) instead of failing the batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillpoint.functions.numbers import parse_integer, parse_number
from tillpoint.functions.text import clean_text
from tillpoint.sources.tables import once_per_key

RAW_CHECKOUT_FIELDS = ("customer_id", "discount_rate", "payment_method", "amount_tendered", "payment_reference")


# Keys read from back-office request bodies, across all routes.
BODY_KEYS = ("productId", "mode", "quantity", "note", "id", "name", "category", "supplier", "price", "stock",
             "barcode", "description", "phone", "email", "address", "loyaltyPoints", "username", "role",
             "raw_user_meta_data")

# Keys read from provider verification payloads.
PAYLOAD_KEYS = ("status", "reference", "transaction_reference", "amount", "currency", "channel", "paid_at", "paidAt")

_CORRUPT = "_corrupt"


def parse_object(c: str, keys) -> Column:
    """One parse of a JSON text into a struct of its top-level `keys` as text.

    Numbers and nested values come back as their JSON text; a text that is not a JSON
    object sets the `_corrupt` field instead.
    """
    schema = ", ".join(f"`{k}` string" for k in (*keys, _CORRUPT))
    return F.from_json(F.col(c), schema, {"columnNameOfCorruptRecord": _CORRUPT})


def parsed_ok(parsed: Column) -> Column:
    """True when the parsed text was a well-formed JSON object."""
    return F.coalesce(parsed.isNotNull() & parsed[_CORRUPT].isNull(), F.lit(False))


def json_object_ok(c: str) -> Column:
    """True when the text is a well-formed JSON object."""
    return parsed_ok(parse_object(c, ()))


def json_field(c: str, key: str) -> Column:
    """Text of a top-level JSON key; null when absent, JSON null, or the text is not an object."""
    parsed = parse_object(c, (key,))
    return F.when(parsed_ok(parsed), parsed[key])


def with_parsed_body(requests: DataFrame) -> DataFrame:
    """Adds `_body`, the request body parsed once, unless already present."""
    if "_body" in requests.columns:
        return requests
    return requests.withColumn("_body", parse_object("body", BODY_KEYS))


def body_field(key: str) -> Column:
    """A body key of a frame prepared by `with_parsed_body`; null for bodies that are not JSON objects."""
    return F.when(parsed_ok(F.col("_body")), F.col("_body")[key])


def trimmed_or_null(c: Column) -> Column:
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(clean_text(c))


def ingest_checkout_requests(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Each checkout request once, with its line count and a quarantine flag.

    A request is quarantined when it has no items or its actor is not a staff account.
    The raw fields are passed through unchanged; `seq` gives the processing order.
    """
    once = once_per_key(requests, "request_id")
    staff = users.select(F.col("id").alias("actor_id"), F.lit(True).alias("_known_actor"))
    joined = once.join(staff, "actor_id", "left")
    line_count = F.coalesce(F.size("items"), F.lit(0)).cast("int")
    quarantined = (line_count == 0) | F.col("_known_actor").isNull()
    return joined.select("request_id", "seq", line_count.alias("line_count"), quarantined.alias("quarantined"),
                         *RAW_CHECKOUT_FIELDS, "actor_id", "ts", "items")


def ingest_gateway_feed(feed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Provider verifications parsed into typed fields, alternative key names resolved.

    `parsed` is false for payloads that are not JSON objects; their fields are null. Columns
    of the feed named in `keep` are passed on as well.
    """
    once = feed.dropDuplicates().withColumn("_p", parse_object("payload", PAYLOAD_KEYS))
    ok = parsed_ok(F.col("_p"))

    def field(key):
        return F.when(ok, F.col("_p")[key])

    ref = field("reference")
    alt = field("transaction_reference")
    reference = F.when(ref.isNull() | (ref == ""), F.coalesce(alt, ref)).otherwise(ref)
    return once.select(
        "requested_reference",
        ok.alias("parsed"),
        trimmed_or_null(field("status")).alias("status"),
        trimmed_or_null(reference).alias("reference"),
        field("amount").try_cast("double").alias("amount"),
        F.upper(trimmed_or_null(field("currency"))).alias("currency"),
        field("channel").alias("channel"),
        F.coalesce(field("paid_at"), field("paidAt")).alias("paid_at"),
        "received_at", *keep,
    )


def admin_requests_for(requests: DataFrame, route: str) -> DataFrame:
    """Back-office requests of one route, each request id once, with the body parsed (`_body`)."""
    return with_parsed_body(once_per_key(requests.filter(F.col("route") == route), "request_id"))


def coerce_admin_requests(requests: DataFrame) -> DataFrame:
    """Back-office bodies as typed fields with the store's text and number rules.

    Bodies that are not JSON give null fields. Numbers: '' or null read as 0, junk or
    infinite values are null; stock and quantity round half up.
    """
    once = with_parsed_body(once_per_key(requests, "request_id"))
    ok = parsed_ok(F.col("_body"))

    def field(key):
        return body_field(key)

    def number(key):
        return F.when(ok, parse_number(field(key), None))

    def whole(key):
        return F.when(ok, parse_integer(field(key), None))

    mode = F.when(F.col("route") == "stock_adjust",
                  F.when(field("mode") == "set", F.lit("set")).otherwise(F.lit("restock")))
    return once.select(
        "request_id", "route",
        F.when(ok, trimmed_or_null(field("id"))).alias("id"),
        F.when(ok, clean_text(field("name"))).alias("name"),
        number("price").alias("price"),
        whole("stock").alias("stock"),
        whole("quantity").alias("quantity"),
        F.when(ok, mode).alias("mode"),
        F.when(ok, trimmed_or_null(field("role"))).alias("role"),
    )
