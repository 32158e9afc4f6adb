"""Sales as staff see them: recent lists, receipts, purchase histories and printable text.

The walk-in customer receives about a third of all sales, so joins from sales to
customers split that key off: its single customer row is broadcast to the walk-in sales,
and only the remaining sales take part in the shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillpoint.config import DEFAULT_CONFIG, StoreConfig
from tillpoint.functions.labels import payment_label
from tillpoint.functions.text import clean_text
from tillpoint.functions.times import utc_format
from tillpoint.operators.access import default_customer, is_cashier
from tillpoint.operators.scans import rank_within_groups
from tillpoint.sources.tables import once_per_key

SALE_COLUMNS = ("id", "sale_code", "cashier_id", "customer_id", "subtotal", "discount_amount",
                "tax_amount", "total_amount", "payment_method", "created_at")

ITEM_TYPE = "array<struct<product_name:string,quantity:int,unit_price:decimal(10,2),line_total:decimal(12,2)>>"


def with_customer_name(sales: DataFrame, customers: DataFrame, out_col: str = "customer_name",
                       salt_buckets: int = 64) -> DataFrame:
    """Adds the name of each sale's customer (null when the id is null or unknown).

    The walk-in customer's sales are spread over `salt_buckets` join keys by a hash of the
    sale id, and its one customer row is repeated once per key, so the hot key never
    lands in a single task; sales without a customer are spread the same way (they match
    nothing). The walk-in is found by a broadcast of its one-row frame. `sales` must have
    `id` and `customer_id`.
    """
    hot = F.broadcast(default_customer(customers).select(F.col("id").alias("_hot_id")))
    spread = F.col("_hot_id").isNotNull() | F.col("customer_id").isNull()
    tagged = sales.join(hot, F.col("customer_id") == F.col("_hot_id"), "left").withColumn(
        "_salt", F.when(spread, F.pmod(F.xxhash64("id"), F.lit(salt_buckets))).otherwise(F.lit(0).cast("long")))
    salts = F.when(F.col("_hot_id").isNotNull(), F.sequence(F.lit(0).cast("long"), F.lit(salt_buckets - 1).cast("long"))
                   ).otherwise(F.array(F.lit(0).cast("long")))
    names = (customers.select(F.col("id").alias("_cust_id"), F.col("name").alias(out_col))
             .join(hot, F.col("_cust_id") == F.col("_hot_id"), "left")
             .select("_cust_id", out_col, F.explode(salts).alias("_cust_salt")))
    joined = tagged.join(names, (F.col("customer_id") == F.col("_cust_id")) & (F.col("_salt") == F.col("_cust_salt")),
                         "left")
    return joined.drop("_hot_id", "_salt", "_cust_id", "_cust_salt")


def with_cashier_name(sales: DataFrame, users: DataFrame, out_col: str = "cashier_name") -> DataFrame:
    names = users.select(F.col("id").alias("_user_id"), F.col("name").alias(out_col))
    return sales.join(names, F.col("cashier_id") == F.col("_user_id"), "left").drop("_user_id")


def recent_sales(sales: DataFrame, users: DataFrame, customers: DataFrame, k: int = 12,
                 config: StoreConfig = DEFAULT_CONFIG, viewers: DataFrame | None = None) -> DataFrame:
    """The k newest sales each staff member may see, with names and method label.

    All non-cashiers see the same list, so it is computed once as a top-k and attached to
    each of them (k rows per viewer). Cashiers get a per-seller top-k; the row-number
    filter lets Spark cut each group to k rows before the shuffle. `viewers` (default:
    every user) limits whose lists are built.
    """
    once = once_per_key(sales.select(*SALE_COLUMNS))
    order = [F.col("created_at").desc(), F.col("id").desc()]
    store_top = once.orderBy(*order).limit(k).withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    viewers = (users if viewers is None else viewers).select(F.col("id").alias("viewer_id"), "role")
    store_lists = viewers.filter(~is_cashier()).drop("role").join(F.broadcast(store_top), how="inner")
    per_seller = Window.partitionBy("cashier_id").orderBy(*order)
    seller_top = once.withColumn("rank", F.row_number().over(per_seller)).filter(F.col("rank") <= k)
    cashier_lists = (viewers.filter(is_cashier()).drop("role")
                     .join(seller_top, F.col("viewer_id") == F.col("cashier_id"), "inner"))
    lists = store_lists.unionByName(cashier_lists)
    named = with_customer_name(with_cashier_name(lists, users), customers, "_customer_name")
    customer_name = F.when(F.col("_customer_name").isNull() | (clean_text("_customer_name") == ""),
                           F.lit(config.walk_in_name)).otherwise(F.col("_customer_name"))
    return named.select("viewer_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("sale_id"),
                        "sale_code", "cashier_name", customer_name.alias("customer_name"),
                        payment_label("payment_method").alias("method_label"), "total_amount")


def latest_receipt(sales: DataFrame, users: DataFrame) -> DataFrame:
    """Per staff member, the newest sale they may open (ties to the larger id)."""
    once = once_per_key(sales.select("id", "cashier_id", "created_at"))
    newest = F.max(F.struct("created_at", "id"))
    store = once.agg(newest.alias("_m")).select(F.col("_m.id").alias("sale_id")).filter(F.col("sale_id").isNotNull())
    viewers = users.select(F.col("id").alias("viewer_id"), "role")
    store_rows = viewers.filter(~is_cashier()).drop("role").join(F.broadcast(store), how="inner")
    by_seller = once.groupBy("cashier_id").agg(newest.alias("_m")).select(
        F.col("cashier_id").alias("viewer_id"), F.col("_m.id").alias("sale_id"))
    seller_rows = viewers.filter(is_cashier()).drop("role").join(by_seller, "viewer_id", "inner")
    return store_rows.unionByName(seller_rows)


def sale_lines(items: DataFrame) -> DataFrame:
    """Per sale: its lines as an array sorted by product name then line id, item count and units."""
    once = once_per_key(items.select("id", "sale_id", "product_name", "quantity", "unit_price", "line_total"))
    grouped = once.groupBy("sale_id").agg(
        F.array_sort(F.collect_list(F.struct("product_name", "id", "quantity", "unit_price", "line_total")))
        .alias("_lines"),
        F.count(F.lit(1)).cast("long").alias("item_count"),
        F.sum("quantity").cast("long").alias("units"))
    items_col = F.transform("_lines", lambda x: F.struct(
        x["product_name"].alias("product_name"), x["quantity"].alias("quantity"),
        x["unit_price"].alias("unit_price"), x["line_total"].alias("line_total")))
    return grouped.select("sale_id", items_col.alias("items"), "item_count", "units")


def latest_payment_reference(payments: DataFrame) -> DataFrame:
    """Per sale, the provider reference of its latest payment."""
    once = once_per_key(payments.select("id", "sale_id", "provider_reference", "created_at"))
    return once.groupBy("sale_id").agg(
        F.max_by("provider_reference", F.struct("created_at", "id")).alias("provider_reference"))


def receipts(sales: DataFrame, items: DataFrame, customers: DataFrame, users: DataFrame,
             payments: DataFrame) -> DataFrame:
    """One receipt document per sale: totals, method label, payment reference, names and sorted lines.

    Sales, lines and payments are all keyed by the sale id, so their de-duplication and
    grouping shuffles line up and the joins between them need no further exchange.
    """
    once = once_per_key(sales.select(*SALE_COLUMNS))
    docs = (once.join(sale_lines(items).select(F.col("sale_id").alias("id"), "items"), "id", "left")
            .join(latest_payment_reference(payments).withColumnRenamed("sale_id", "id"), "id", "left"))
    docs = with_customer_name(with_cashier_name(docs, users), customers)
    empty = F.array().cast(ITEM_TYPE)
    return docs.select(
        F.col("id").alias("sale_id"), "sale_code", "created_at", "cashier_name", "customer_name",
        payment_label("payment_method").alias("method_label"), "subtotal", "discount_amount",
        "tax_amount", "total_amount", "provider_reference",
        F.coalesce(F.col("items"), empty).alias("items"))


def customer_history(sales: DataFrame, items: DataFrame, users: DataFrame,
                     customer_ids: DataFrame | None = None) -> DataFrame:
    """Every sale of a known customer with cashier name, line count, units and recency rank.

    Recency (1 = newest) is ranked per customer with the bucketed exact ranking, so the
    walk-in customer's large history is never sorted in a single task. `customer_ids`
    (a frame with `customer_id`) limits the history to those customers by a semi join.
    """
    once = once_per_key(sales.select(*SALE_COLUMNS).filter(F.col("customer_id").isNotNull()))
    if customer_ids is not None:
        once = once.join(customer_ids.select("customer_id").distinct(), "customer_id", "left_semi")
    keys = once.select("id", "customer_id", "created_at")
    ranked = rank_within_groups(keys, ["customer_id"], "created_at", "id", out_col="recency").select("id", "recency")
    counts = sale_lines(items).select(F.col("sale_id").alias("id"), "item_count", "units")
    rows = with_cashier_name(once.join(ranked, "id", "inner").join(counts, "id", "left"), users)
    return rows.select(
        "customer_id", F.col("id").alias("sale_id"), "sale_code", "created_at", "cashier_name",
        "subtotal", "discount_amount", "tax_amount", "total_amount",
        F.coalesce("item_count", F.lit(0)).cast("long").alias("item_count"),
        F.coalesce("units", F.lit(0)).cast("long").alias("units"), "recency")


def merge_recent_sales(recent: DataFrame, new_sales: DataFrame, length: int) -> DataFrame:
    """New sales (newest first) ahead of a recent list, same-id entries replaced, cut to `length` (at least 1).

    `recent` has (position, sale_id, total_amount); `new_sales` has (sale_id, total_amount,
    created_at). Only the first `length` rows are ever sorted together.
    """
    n = max(int(length), 1)
    fresh = new_sales.select("sale_id", "total_amount", F.lit(0).alias("_group"),
                             F.col("created_at").alias("_ts"), F.lit(None).cast("long").alias("_pos"))
    kept = (recent.join(new_sales.select("sale_id"), "sale_id", "left_anti")
            .select("sale_id", "total_amount", F.lit(1).alias("_group"), F.lit(None).cast("timestamp").alias("_ts"),
                    F.col("position").cast("long").alias("_pos")))
    order = [F.col("_group").asc(), F.col("_ts").desc(), F.col("_pos").asc(), F.col("sale_id").desc()]
    top = fresh.unionByName(kept).orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
                      "sale_id", "total_amount")


def render_receipts(receipt_docs: DataFrame, config: StoreConfig = DEFAULT_CONFIG) -> DataFrame:
    """Printable text per receipt: store, code, date, method, 'name × qty  amount' lines, four totals.

    Money shows two decimals; a missing date prints 'Not available'. Dates are printed in
    UTC whatever the session time zone.
    """
    def money(c):
        return F.concat(F.lit(config.currency + " "), F.format_number(F.col(c).cast("double"), 2))

    line = F.transform("items", lambda x: F.concat(
        x["product_name"], F.lit(" × "), x["quantity"].cast("string"), F.lit("  "),
        F.lit(config.currency + " "), F.format_number(x["line_total"].cast("double"), 2)))
    date = F.coalesce(utc_format("created_at", "dd MMM yyyy, HH:mm"), F.lit("Not available"))
    text = F.concat_ws(
        "\n",
        F.lit(config.profile.name), F.lit(config.profile.location), F.lit(config.profile.phone),
        F.concat(F.lit("Receipt: "), F.col("sale_code")),
        F.concat(F.lit("Date: "), date),
        F.concat(F.lit("Payment: "), F.col("method_label")),
        F.concat(F.lit("Cashier: "), F.coalesce(F.col("cashier_name"), F.lit(""))),
        F.concat(F.lit("Customer: "), F.coalesce(F.col("customer_name"), F.lit(config.walk_in_name))),
        F.array_join(line, "\n"),
        F.concat(F.lit("Subtotal: "), money("subtotal")),
        F.concat(F.lit("Discount: "), money("discount_amount")),
        F.concat(F.lit("Tax: "), money("tax_amount")),
        F.concat(F.lit("Total: "), money("total_amount")),
    )
    return receipt_docs.select("sale_id", "sale_code", text.alias("text"))
