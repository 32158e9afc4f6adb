"""Back-office write rules applied to whole batches of requests.

Each operator takes the batch (one row per request, with `seq` giving arrival order)
and the starting snapshot, and returns per-request outcomes plus the next snapshot of
the tables it changes. Checks run against the starting snapshot; where the store would
see an earlier request's effect (stock movements, last-admin guards, repeated ids), the
batch is ordered by `seq` with window and running computations instead of a loop.

Barcodes and usernames go to requests in `seq` order, and one that an earlier request freed can
be taken again. The last valid update to an id wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillpoint.config import DEFAULT_CONFIG, ROLE_LABELS, StoreConfig
from tillpoint.functions.money import round_money
from tillpoint.functions.numbers import is_number, parse_integer, parse_number
from tillpoint.functions.text import clean_text, has_inner_whitespace, normalize_key
from tillpoint.operators.checkout import first_failure
from tillpoint.operators.ordered import last_accepted, settle_in_order, with_key_holders
from tillpoint.operators.scans import running_values
from tillpoint.sources.requests import body_field, with_parsed_body

LARGEST_INT = 2 ** 31 - 1
DEFAULT_ADJUST_NOTE = "Manual inventory update"
PRODUCT_CREATED_NOTE = "Product created"
PRODUCT_EDITED_NOTE = "Stock changed with the product"


def body(key: str) -> Column:
    """A field of the request body; the frame must carry `_body` (see `with_parsed_body`)."""
    return body_field(key)


def derived_id(kind: str, *cols: str) -> Column:
    """A stable UUID-shaped id from md5(kind, cols), so re-running a batch repeats its ids."""
    h = F.md5(F.concat_ws(":", F.lit(kind), *[F.col(c) for c in cols]))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def _with_target(requests: DataFrame) -> DataFrame:
    """Adds `_target`, the record a request changes: its id, or a name of its own for a creation."""
    return requests.withColumn("_target", F.when(F.col("_id") != "", F.col("_id")).otherwise(
        F.concat(F.lit("new:"), F.col("request_id"))))


def _keys_at_start(requests: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The (_target, key) rows of `keys` that can matter to the requests, stored."""
    asked = requests.select(F.col(key).alias("_k")).distinct()
    changed = requests.select("_target").distinct().withColumn("_changed", F.lit(True))
    near = keys.join(asked, F.col(key) == F.col("_k"), "left").join(changed, "_target", "left")
    return near.filter("_k IS NOT NULL OR _changed").select("_target", key).checkpoint()


def _starting_stock(stock_levels: DataFrame) -> DataFrame:
    return stock_levels.select("product_id", F.col("quantity").cast("long").alias("start"))


def _stock_moves(accepted: DataFrame) -> DataFrame:
    """Stock before and after each accepted adjustment."""
    is_set = F.col("mode") == "set"
    restock_qty = F.when(is_set, F.lit(0).cast("long")).otherwise(F.col("quantity"))
    set_seq = F.when(is_set, F.col("seq"))
    after = running_values(accepted, ["product_id"], "seq", {
        "_restocked": (restock_qty, "sum"), "_last_set": (set_seq, "max")}, inclusive=True)
    after = running_values(after, ["product_id"], "seq", {
        "_restocked_before": (restock_qty, "sum"), "_last_set_before": (set_seq, "max")}, inclusive=False)
    set_base = after.filter(is_set).select("product_id", F.col("seq").alias("_set_seq"),
                                           F.col("quantity").alias("_set_qty"), F.col("_restocked").alias("_r_at"))

    def level(last_set: str, prefix: str) -> DataFrame:
        return set_base.select("product_id", F.col("_set_seq").alias(last_set),
                               F.col("_set_qty").alias(f"{prefix}_qty"), F.col("_r_at").alias(f"{prefix}_r"))

    after = after.join(level("_last_set", "_a"), ["product_id", "_last_set"], "left")
    after = after.join(level("_last_set_before", "_b"), ["product_id", "_last_set_before"], "left")
    next_stock = F.when(F.col("_last_set").isNull(), F.col("start") + F.col("_restocked")).otherwise(
        F.col("_a_qty") + F.col("_restocked") - F.col("_a_r"))
    prev_stock = F.when(F.col("_last_set_before").isNull(), F.col("start") + F.col("_restocked_before")).otherwise(
        F.col("_b_qty") + F.col("_restocked_before") - F.col("_b_r"))
    return after.select("request_id", "product_id", "seq", prev_stock.alias("previous_stock"), next_stock.alias("next_stock"))


def adjust_inventory(requests: DataFrame, products: DataFrame, stock_levels: DataFrame,
                     config: StoreConfig = DEFAULT_CONFIG) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Applies stock adjustments in seq order.

    `requests` are stock_adjust requests, one row per request. One that would take the stock
    beyond the largest int is refused as 'stock_too_large'. Returns (outcomes, next
    stock_levels, ledger rows). A 'set' replaces the stock, anything else restocks. Each
    accepted request sees the earlier accepted ones for its product: the stock after a
    request is the last 'set' at or before it (or the starting stock) plus the restocks
    since, computed with bucketed running sums and maxima per product.
    """
    requests = with_parsed_body(requests)
    raw_qty = body("quantity")
    reqs = requests.select(
        "request_id", "seq", "actor_id", "ts",
        clean_text(body("productId")).alias("product_id"),
        F.when(body("mode") == "set", F.lit("set")).otherwise(F.lit("restock")).alias("mode"),
        F.greatest(parse_integer(raw_qty, None), F.lit(0).cast("long")).alias("quantity"),
        (is_number(raw_qty) & F.coalesce(parse_integer(raw_qty, None) <= LARGEST_INT, F.lit(False))).alias("_qty_ok"),
        clean_text(body("note")).alias("_note"))
    known = products.select(F.col("id").alias("product_id"), F.lit(True).alias("_known"))
    reqs = reqs.join(known, "product_id", "left")
    status = F.coalesce(first_failure(
        (F.col("product_id") == "", "missing_product"),
        (~F.col("_qty_ok"), "bad_quantity"),
        (F.col("_known").isNull(), "not_found"),
        ((F.col("mode") == "restock") & (F.col("quantity") == 0), "zero_restock"),
    ), F.lit("accepted"))
    reqs = reqs.withColumn("status", status)
    reqs = reqs.join(_starting_stock(stock_levels), "product_id", "left").withColumn(
        "start", F.coalesce("start", F.lit(0).cast("long"))).checkpoint()
    while True:
        moved = _stock_moves(reqs.filter(F.col("status") == "accepted")).checkpoint()
        # Refusing the first restock that does not fit can make room for later ones.
        over = moved.filter(F.col("next_stock") > LARGEST_INT).groupBy("product_id").agg(F.min("seq").alias("_over"))
        if over.isEmpty():
            break
        reqs = reqs.join(over, "product_id", "left").withColumn(
            "status", F.when(F.col("seq") == F.col("_over"), "stock_too_large").otherwise(F.col("status"))).drop("_over").checkpoint()
    moved = moved.select("request_id", F.col("previous_stock").cast("int"), F.col("next_stock").cast("int"))
    note = F.when(F.col("_note") == "", F.lit(DEFAULT_ADJUST_NOTE)).otherwise(F.col("_note"))
    outcomes = reqs.join(moved, "request_id", "left").select(
        "request_id", "seq", "product_id", "status", "previous_stock", "next_stock",
        (F.col("next_stock") - F.col("previous_stock")).cast("int").alias("quantity_change"),
        F.when(F.col("mode") == "set", "adjustment").otherwise("restock").alias("action_type"),
        note.alias("note"), "actor_id", "ts")
    done = outcomes.filter(F.col("status") == "accepted")
    ledger = done.select(derived_id("ledger", "request_id").alias("id"), "product_id",
                         F.col("actor_id").alias("user_id"), "action_type", "quantity_change", "note",
                         F.col("ts").alias("created_at"))
    final = done.groupBy("product_id").agg(F.max_by(F.struct("next_stock", "ts"), "seq").alias("_f"))
    final = final.select("product_id", F.col("_f.next_stock").alias("_next"), F.col("_f.ts").alias("_ts"))
    next_levels = (stock_levels.join(final, "product_id", "full")
                   .select("product_id", F.coalesce("_next", "quantity").cast("int").alias("quantity"),
                           F.coalesce("low_stock_threshold", F.lit(config.low_stock_threshold)).cast("int")
                           .alias("low_stock_threshold"),
                           F.coalesce("_ts", "updated_at").alias("updated_at")))
    return outcomes.drop("actor_id", "ts"), next_levels, ledger


def upsert_customers(requests: DataFrame, customers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Creates or updates customers; returns (outcomes, next customers).

    Checks against the starting table: name given, an id names an existing customer,
    and not the walk-in. Points are read as numbers (junk 0), rounded half up and floored
    at 0. When several accepted requests update one id, the highest seq wins.
    """
    requests = with_parsed_body(requests)
    reqs = requests.select(
        "request_id", "seq", "ts", clean_text(body("id")).alias("_id"), clean_text(body("name")).alias("name"),
        clean_text(body("phone")).alias("phone"), normalize_key(body("email")).alias("email"),
        clean_text(body("address")).alias("address"),
        F.greatest(parse_integer(body("loyaltyPoints"), 0), F.lit(0).cast("long")).try_cast("int").alias("_points"))
    known = customers.select(F.col("id").alias("_id"), F.coalesce("is_default", F.lit(False)).alias("_default"))
    reqs = reqs.join(known, "_id", "left")
    status = F.coalesce(first_failure(
        (F.col("name") == "", "missing_name"),
        ((F.col("_id") != "") & F.col("_default").isNull(), "not_found"),
        (F.coalesce(F.col("_default"), F.lit(False)), "walk_in"),
        (F.col("_points").isNull(), "bad_points"),
    ), F.lit("accepted"))
    reqs = reqs.withColumn("status", status)
    outcomes = reqs.select(
        "request_id", "seq", F.when(F.col("_id") != "", F.col("_id")).alias("customer_id"), "status", "name",
        "email", F.when(F.col("status") == "accepted", F.col("_points")).alias("loyalty_points"))
    ok = reqs.filter(F.col("status") == "accepted")
    updates = ok.filter(F.col("_id") != "").groupBy(F.col("_id").alias("id")).agg(
        F.max_by(F.struct("name", "phone", "email", "address", "_points"), "seq").alias("_u"))
    created = ok.filter(F.col("_id") == "").select(
        derived_id("customer", "request_id").alias("id"), "name", "phone", "email", "address",
        F.col("_points").alias("loyalty_points"), F.lit(False).alias("is_default"), F.col("ts").alias("created_at"))
    merged = customers.join(updates, "id", "left").select(
        "id", F.coalesce("_u.name", "name").alias("name"), F.coalesce("_u.phone", "phone").alias("phone"),
        F.coalesce("_u.email", "email").alias("email"), F.coalesce("_u.address", "address").alias("address"),
        F.coalesce("_u._points", "loyalty_points").alias("loyalty_points"), "is_default", "created_at")
    return outcomes, merged.unionByName(created)


def upsert_products(requests: DataFrame, products: DataFrame, stock_levels: DataFrame,
                    config: StoreConfig = DEFAULT_CONFIG) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Creates or updates products with validated fields; returns (outcomes, products, stock_levels, ledger).

    Checks, first failure wins: name, category, supplier and barcode given
    ('missing_fields'); price a number > 0 ('bad_price'); stock a number ('bad_stock');
    barcode not held by another product when the request's turn comes ('barcode_taken'); an
    id names an existing product ('not_found'). An update to another barcode frees the old one. Stock is rounded half up and floored at 0. A creation sets the
    stock and logs a 'create' movement; an update sets the stock and logs an 'adjustment'
    of the difference only when it changed, each update seeing the previous accepted one.
    """
    requests = with_parsed_body(requests)
    price_raw = body("price")
    stock_raw = body("stock")
    reqs = requests.select(
        "request_id", "seq", "actor_id", "ts", clean_text(body("id")).alias("_id"),
        *[clean_text(body(c)).alias(c) for c in ("name", "category", "supplier", "barcode", "description")],
        round_money(parse_number(price_raw, None)).alias("_price"),
        F.greatest(parse_integer(stock_raw, None), F.lit(0).cast("long")).alias("_stock"))
    reqs = _with_target(reqs)
    known = products.select(F.col("id").alias("_id"), F.lit(True).alias("_known"))
    reqs = reqs.join(known, "_id", "left").checkpoint()
    starting = _keys_at_start(reqs, products.select(F.col("id").alias("_target"), "barcode"), "barcode")
    valid_fields = ((F.col("name") != "") & (F.col("category") != "") & (F.col("supplier") != "")
                    & (F.col("barcode") != ""))
    reason = first_failure(
        (~valid_fields, "missing_fields"),
        (~F.coalesce((F.col("_price") > 0) & (F.col("_price") < 10 ** 8), F.lit(False)), "bad_price"),
        (~F.coalesce(F.col("_stock") <= LARGEST_INT, F.lit(False)), "bad_stock"),
        (F.col("_taken"), "barcode_taken"),
        ((F.col("_id") != "") & F.col("_known").isNull(), "not_found"),
    )
    reqs = settle_in_order(reqs, lambda r: with_key_holders(r, starting, "barcode").withColumn("_reason", reason))
    reqs = reqs.withColumn("status", F.coalesce("reason", F.lit("accepted")))
    outcomes = reqs.select("request_id", "seq", F.when(F.col("_id") != "", F.col("_id")).alias("product_id"),
                           "status", "name", "barcode", F.col("_price").try_cast("decimal(10,2)").alias("price"),
                           F.col("_stock").try_cast("int").alias("stock"))
    ok = reqs.filter(F.col("status") == "accepted")
    created = ok.filter(F.col("_id") == "").withColumn("id", derived_id("product", "request_id"))
    updates = ok.filter(F.col("_id") != "").withColumnRenamed("_id", "id")
    start = stock_levels.select(F.col("product_id").alias("id"), F.col("quantity").cast("long").alias("_start"))
    upd = updates.join(start, "id", "left")
    prev = F.lag("_stock").over(Window.partitionBy("id").orderBy("seq"))
    upd = upd.withColumn("_prev", F.coalesce(prev, F.col("_start"), F.lit(0).cast("long")))
    edits = upd.filter(F.col("_stock") != F.col("_prev")).select(
        derived_id("ledger", "request_id").alias("id"), F.col("id").alias("product_id"),
        F.col("actor_id").alias("user_id"), F.lit("adjustment").alias("action_type"),
        (F.col("_stock") - F.col("_prev")).cast("int").alias("quantity_change"),
        F.lit(PRODUCT_EDITED_NOTE).alias("note"), F.col("ts").alias("created_at"))
    creations = created.select(
        derived_id("ledger", "request_id").alias("id"), F.col("id").alias("product_id"),
        F.col("actor_id").alias("user_id"), F.lit("create").alias("action_type"),
        F.col("_stock").cast("int").alias("quantity_change"), F.lit(PRODUCT_CREATED_NOTE).alias("note"),
        F.col("ts").alias("created_at"))
    last = updates.groupBy("id").agg(F.max_by(
        F.struct("name", "category", "supplier", "_price", "barcode", "description", "_stock", "ts"), "seq").alias("_u"))
    cols = ("name", "category", "supplier", "barcode", "description")
    next_products = products.join(last, "id", "left").select(
        "id", *[F.coalesce(f"_u.{c}", c).alias(c) for c in cols[:3]],
        F.coalesce(F.col("_u._price").cast("decimal(10,2)"), F.col("price")).alias("price"),
        *[F.coalesce(f"_u.{c}", c).alias(c) for c in cols[3:]], "created_at")
    next_products = next_products.unionByName(created.select(
        "id", "name", "category", "supplier", F.col("_price").try_cast("decimal(10,2)").alias("price"), "barcode",
        "description", F.col("ts").alias("created_at")))
    stock_updates = last.select(F.col("id").alias("product_id"), F.col("_u._stock").alias("_q"), F.col("_u.ts").alias("_t"))
    next_levels = stock_levels.join(stock_updates, "product_id", "full").select(
        "product_id", F.coalesce("_q", "quantity").cast("int").alias("quantity"),
        F.coalesce("low_stock_threshold", F.lit(config.low_stock_threshold)).cast("int").alias("low_stock_threshold"),
        F.coalesce("_t", "updated_at").alias("updated_at"))
    next_levels = next_levels.unionByName(created.select(
        F.col("id").alias("product_id"), F.col("_stock").cast("int").alias("quantity"),
        F.lit(config.low_stock_threshold).alias("low_stock_threshold"), F.col("ts").alias("updated_at")))
    return outcomes, next_products, next_levels, edits.unionByName(creations)


def upsert_users(requests: DataFrame, users: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Creates or updates staff accounts; returns (outcomes, next users).

    Checks, first failure wins: name given ('missing_name'); username given
    ('missing_username'); no white space in it ('bad_username'); role admin, manager or
    cashier after trimming and lower-casing ('bad_role'); an id names an existing user
    ('not_found'); the username, ignoring case, is not another user's when the request's turn
    comes ('username_taken'); demoting an admin leaves at least one admin ('last_admin'),
    counting the promotions and demotions accepted before. Usernames are stored lower-cased.
    """
    requests = with_parsed_body(requests)
    reqs = requests.select(
        "request_id", "seq", "ts", clean_text(body("id")).alias("_id"), clean_text(body("name")).alias("name"),
        normalize_key(body("username")).alias("username"), normalize_key(body("role")).alias("role"))
    reqs = _with_target(reqs)
    known = users.select(F.col("id").alias("_id"), F.col("role").alias("_old_role"))
    reqs = reqs.join(known, "_id", "left").checkpoint()
    starting = _keys_at_start(reqs, users.select(F.col("id").alias("_target"), F.lower("username").alias("username")), "username")
    admins = users.filter(F.col("role") == "admin").count()
    admin = lambda role: F.coalesce((role == "admin").cast("long"), F.lit(0).cast("long"))
    was_admin = admin(F.coalesce("_last_role", "_old_role"))
    change = F.when(F.col("_ok"), admin(F.col("role")) - was_admin).otherwise(F.lit(0).cast("long"))
    reason = first_failure(
        (F.col("name") == "", "missing_name"),
        (F.col("username") == "", "missing_username"),
        (has_inner_whitespace("username"), "bad_username"),
        (~F.col("role").isin(*ROLE_LABELS), "bad_role"),
        ((F.col("_id") != "") & F.col("_old_role").isNull(), "not_found"),
        (F.col("_taken"), "username_taken"),
        ((was_admin == 1) & (F.col("role") != "admin") & (F.col("_change") + admins <= 1), "last_admin"),
    )

    def decide(rows: DataFrame) -> DataFrame:
        rows = with_key_holders(rows, starting, "username").withColumn("_last_role", last_accepted(F.col("role"), "_target"))
        return running_values(rows.withColumn("_all", F.lit(0)), ["_all"], "seq", {"_change": (change, "sum")}).withColumn("_reason", reason)

    reqs = settle_in_order(reqs, decide)
    reqs = reqs.withColumn("status", F.coalesce("reason", F.lit("accepted")))
    outcomes = reqs.select("request_id", "seq", F.when(F.col("_id") != "", F.col("_id")).alias("user_id"),
                           "status", "name", "username", "role")
    ok = reqs.filter(F.col("status") == "accepted")
    last = ok.filter(F.col("_id") != "").groupBy(F.col("_id").alias("id")).agg(
        F.max_by(F.struct("name", "username", "role"), "seq").alias("_u"))
    merged = users.join(last, "id", "left").select(
        "id", F.coalesce("_u.name", "name").alias("name"), F.coalesce("_u.username", "username").alias("username"),
        F.coalesce("_u.role", "role").alias("role"), "created_at")
    created = ok.filter(F.col("_id") == "").select(
        derived_id("user", "request_id").alias("id"), "name", "username", "role", F.col("ts").alias("created_at"))
    return outcomes, merged.unionByName(created)


def delete_products(requests: DataFrame, products: DataFrame, items: DataFrame, stock_levels: DataFrame,
                    ledger: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Deletes products without sale lines; returns (outcomes, products, stock_levels, ledger).

    Checks against the starting tables, first failure wins: the product has sale lines
    ('has_sales'); it does not exist ('not_found'). Deletes cascade to stock and ledger.
    """
    requests = with_parsed_body(requests)
    reqs = requests.select("request_id", "seq", clean_text(body("id")).alias("product_id"))
    sold = items.filter(F.col("product_id").isNotNull()).select("product_id").distinct().withColumn("_sold", F.lit(True))
    known = products.select(F.col("id").alias("product_id"), F.lit(True).alias("_known"))
    reqs = reqs.join(sold, "product_id", "left").join(known, "product_id", "left")
    status = F.coalesce(first_failure(
        (F.col("_sold").isNotNull(), "has_sales"),
        (F.col("_known").isNull(), "not_found"),
    ), F.lit("deleted"))
    outcomes = reqs.select("request_id", "seq", "product_id", status.alias("status"))
    gone = outcomes.filter(F.col("status") == "deleted").select("product_id").distinct()
    return (outcomes,
            products.join(gone.withColumnRenamed("product_id", "id"), "id", "left_anti"),
            stock_levels.join(gone, "product_id", "left_anti"),
            ledger.join(gone, "product_id", "left_anti"))


def delete_customers(requests: DataFrame, customers: DataFrame, sales: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Deletes customers; returns (outcomes, next customers).

    Checks against the starting tables, first failure wins: not a customer
    ('not_found'); the walk-in ('walk_in'); has sales ('has_sales').
    """
    requests = with_parsed_body(requests)
    reqs = requests.select("request_id", "seq", clean_text(body("id")).alias("customer_id"))
    known = customers.select(F.col("id").alias("customer_id"), F.coalesce("is_default", F.lit(False)).alias("_default"))
    buyers = sales.filter(F.col("customer_id").isNotNull()).select("customer_id").distinct().withColumn(
        "_buyer", F.lit(True))
    reqs = reqs.join(known, "customer_id", "left").join(buyers, "customer_id", "left")
    status = F.coalesce(first_failure(
        (F.col("_default").isNull(), "not_found"),
        (F.col("_default"), "walk_in"),
        (F.col("_buyer").isNotNull(), "has_sales"),
    ), F.lit("deleted"))
    outcomes = reqs.select("request_id", "seq", "customer_id", status.alias("status"))
    gone = outcomes.filter(F.col("status") == "deleted").select(F.col("customer_id").alias("id")).distinct()
    return outcomes, customers.join(gone, "id", "left_anti")


def delete_users(requests: DataFrame, users: DataFrame, sales: DataFrame, ledger: DataFrame,
                 sessions: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Deletes staff accounts in seq order; returns (outcomes, next users, next sessions).

    First failure wins: not a user, or deleted by an earlier request ('not_found'); the actor
    themself ('self'); an admin while no other is left ('last_admin'); the user has sales or
    stock movements ('has_activity').
    """
    requests = with_parsed_body(requests)
    reqs = requests.select("request_id", "seq", "actor_id", clean_text(body("id")).alias("user_id"))
    known = users.select(F.col("id").alias("user_id"), F.col("role").alias("_role"))
    active = (sales.select(F.col("cashier_id").alias("user_id"))
              .unionByName(ledger.select("user_id")).distinct().withColumn("_active", F.lit(True)))
    reqs = reqs.join(known, "user_id", "left").join(active, "user_id", "left")
    admins = users.filter(F.col("role") == "admin").count()
    free = (F.col("user_id") != F.col("actor_id")) & F.col("_role").isNotNull() & F.col("_active").isNull()
    firsts = reqs.filter(F.coalesce(free, F.lit(False))).groupBy("user_id", "_role").agg(F.min("seq").alias("_first"))
    # All admins but one can go; from then on, every request about the remaining one fails for that.
    going = firsts.filter(F.col("_role") == "admin").orderBy("_first").limit(max(admins - 1, 0)).select("user_id", "_first")
    leaves = going.agg(F.when(F.count("_first") == admins - 1, F.coalesce(F.max("_first"), F.lit(-1))).alias("_one_left"))
    gone_at = firsts.filter(F.coalesce(F.col("_role") != "admin", F.lit(True))).select("user_id", "_first").unionByName(going)
    reqs = reqs.join(gone_at, "user_id", "left").join(F.broadcast(leaves), how="left")
    status = F.coalesce(first_failure(
        (F.col("_role").isNull() | F.coalesce(F.col("seq") > F.col("_first"), F.lit(False)), "not_found"),
        (F.col("user_id") == F.col("actor_id"), "self"),
        ((F.col("_role") == "admin") & F.coalesce(F.col("seq") > F.col("_one_left"), F.lit(False)), "last_admin"),
        (F.col("_active").isNotNull(), "has_activity"),
    ), F.lit("deleted"))
    outcomes = reqs.select("request_id", "seq", "user_id", status.alias("status"))
    gone = outcomes.filter(F.col("status") == "deleted").select("user_id").distinct()
    return (outcomes, users.join(gone.withColumnRenamed("user_id", "id"), "id", "left_anti"),
            sessions.join(gone, "user_id", "left_anti"))


def sync_identities(requests: DataFrame, users: DataFrame, mode: str = "upsert") -> DataFrame:
    """Staff accounts after syncing identity records.

    Per identity id the highest seq wins. name = full_name from the record's metadata
    when present and not blank, else the e-mail; username = the e-mail. New ids become
    cashiers created at the request time. In `upsert` mode known ids get the new name and
    username and keep role and created_at; in `backfill` mode known ids stay as they are.
    """
    if mode not in ("upsert", "backfill"):
        raise ValueError(f"unknown identity sync mode {mode!r}")
    requests = with_parsed_body(requests)
    meta = body("raw_user_meta_data")
    full_name = F.get_json_object(meta, "$.full_name")
    reqs = requests.select("seq", "ts", body("id").alias("id"), body("email").alias("email"),
                           F.when(clean_text(full_name) != "", full_name).alias("_full"))
    latest = reqs.filter(F.col("id").isNotNull()).groupBy("id").agg(
        F.max_by(F.struct("email", "_full", "ts"), "seq").alias("_r"))
    latest = latest.select("id", F.coalesce("_r._full", "_r.email").alias("_name"),
                           F.col("_r.email").alias("_username"), F.col("_r.ts").alias("_ts"))
    if mode == "backfill":
        latest = latest.join(users.select("id"), "id", "left_anti")
    merged = users.join(latest, "id", "full")
    return merged.select(
        "id", F.when(F.col("_ts").isNotNull(), F.col("_name")).otherwise(F.col("name")).alias("name"),
        F.when(F.col("_ts").isNotNull(), F.col("_username")).otherwise(F.col("username")).alias("username"),
        F.coalesce("role", F.lit("cashier")).alias("role"),
        F.coalesce("created_at", "_ts").alias("created_at"))
