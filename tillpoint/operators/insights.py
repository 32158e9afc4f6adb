"""Questions about customers, baskets, discounts and stock over the whole history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillpoint.config import DEFAULT_CONFIG, StoreConfig
from tillpoint.functions.labels import role_label
from tillpoint.functions.text import normalize_key
from tillpoint.functions.times import days_before, utc_day, utc_timestamp
from tillpoint.operators.graphs import connected_components
from tillpoint.operators.scans import running_values
from tillpoint.schemas import SUM_AMOUNT
from tillpoint.sources.tables import once_per_key

_PHONE_DIGITS = 9
_BASKET_PART = 1000
_HALF_LIFE_DAYS = 182.0
_MICROS_PER_HOUR = 3_600_000_000


def duplicate_customers(accounts: DataFrame) -> DataFrame:
    """Groups of accounts (account_id, email, phone) that seem to belong to one person.

    Accounts are linked by the same e-mail, trimmed and lower-cased, or the same last nine digits
    of the phone number, and grouped through any chain of links. A key that many accounts share
    links each of them to the smallest one, so its links grow with the accounts, not their pairs.
    """
    digits = F.regexp_replace(F.coalesce("phone", F.lit("")), "[^0-9]", "")
    phone = F.when(F.length(digits) >= _PHONE_DIGITS, F.concat(F.lit("phone:"), F.substring(digits, -_PHONE_DIGITS, _PHONE_DIGITS)))
    email = normalize_key("email")
    keys = accounts.select("account_id", F.explode(F.array(phone, F.when(email != "", F.concat(F.lit("email:"), email)))).alias("key"))
    keys = keys.filter("key IS NOT NULL")
    first = keys.groupBy("key").agg(F.min("account_id").alias("b"))
    groups = connected_components(keys.join(first, "key").select(F.col("account_id").alias("a"), "b"))
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("accounts"))
    return groups.join(sizes, "component").select(F.col("id").alias("account_id"), F.col("component").alias("group_id"), "accounts")


def bought_together(items: DataFrame) -> DataFrame:
    """How often two products are in the same sale, and their lift over chance.

    The pairs of a large basket are formed in parts: each part pairs a thousand or so of its
    products with all of them, so no basket is one task's work.
    """
    lines = once_per_key(items.filter("product_id IS NOT NULL").select("id", "sale_id", "product_id"))
    baskets = lines.select("sale_id", "product_id").distinct()
    sizes = baskets.groupBy("sale_id").agg(F.ceil(F.count(F.lit(1)) / _BASKET_PART).cast("int").alias("parts"))
    baskets = baskets.join(sizes, "sale_id")
    left = baskets.select("sale_id", F.col("product_id").alias("product_a"), F.pmod(F.hash("product_id"), "parts").alias("part"))
    right = baskets.select("sale_id", F.col("product_id").alias("product_b"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    pairs = left.join(right, ["sale_id", "part"]).filter("product_a < product_b")
    pairs = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("sales_together"))
    each = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    total = sizes.agg(F.count(F.lit(1)).alias("_sales"))
    for side in ("a", "b"):
        pairs = pairs.join(each.select(F.col("product_id").alias(f"product_{side}"), F.col("n").alias(f"sales_{side}")), f"product_{side}")
    lift = F.col("sales_together") * F.col("_sales") / (F.col("sales_a").cast("double") * F.col("sales_b"))
    return pairs.join(F.broadcast(total), how="inner").select(
        "product_a", "product_b", "sales_together", "sales_a", "sales_b", lift.alias("lift"))


def month_end_stock(products: DataFrame, stock_levels: DataFrame, ledger: DataFrame,
                    config: StoreConfig = DEFAULT_CONFIG) -> DataFrame:
    """Stock and value of every product at the end of each month with the ledger's movements.

    The known stock holds at its `updated_at`. Its difference from all movements up to then is the
    stock before the first one; adding the movements month by month gives every month's end. A
    product without a stock row starts from 0.
    """
    moves = once_per_key(ledger.select("id", "product_id", "quantity_change", "created_at"))
    month = F.trunc(utc_day("created_at"), "month")
    span = moves.agg(F.min(month).alias("first"), F.max(month).alias("last"))
    months = span.filter("first IS NOT NULL").select(F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("month"))
    known = stock_levels.select("product_id", F.col("quantity").cast("long").alias("_known"), "updated_at")
    monthly = (moves.join(known.select("product_id", "updated_at"), "product_id", "left").groupBy("product_id", month.alias("month"))
               .agg(F.sum("quantity_change").alias("_change"),
                    F.sum(F.when(F.col("created_at") <= F.col("updated_at"), F.col("quantity_change"))).alias("_seen")))
    rows = (products.select(F.col("id").alias("product_id"), "price").join(F.broadcast(months), how="inner")
            .join(monthly, ["product_id", "month"], "left").join(known.drop("updated_at"), "product_id", "left"))
    product = Window.partitionBy("product_id")
    to_date = product.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    sum_of = lambda c, w: F.coalesce(F.sum(c).over(w), F.lit(0).cast("long"))
    units = F.coalesce("_known", F.lit(0).cast("long")) - sum_of("_seen", product) + sum_of("_change", to_date)
    return rows.withColumn("units", units).select(
        "product_id", "month", "units", (F.col("units") * F.col("price")).cast(SUM_AMOUNT).alias("value"),
        F.when(F.col("units") <= config.low_stock_threshold, "Low").otherwise("OK").alias("stock_label"))


def customer_segments(customers: DataFrame, sales: DataFrame, as_of) -> DataFrame:
    """Recency, frequency and monetary scores from 1 to 5 for customers who bought.

    A score counts the customers with a strictly lower value. Values are counted once each and
    summed up in buckets, so no task ranks all customers.
    """
    members = customers.filter(~F.coalesce("is_default", F.lit(False))).select(F.col("id").alias("customer_id"))
    once = once_per_key(sales.filter(F.col("created_at") <= utc_timestamp(as_of)).select("id", "customer_id", "created_at", "total_amount"))
    totals = once.groupBy("customer_id").agg(F.max("created_at").alias("last"), F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("total"))
    # Whole numbers in the order of the values, scaled so that a bucket of 2^32 holds few of them.
    values = {"recency": F.unix_micros("last"), "frequency": F.col("n") * (1 << 24), "monetary": (F.col("total") * 100).cast("long") * (1 << 16)}
    rows = totals.join(members, "customer_id", "left_semi").select("customer_id", F.explode(F.array(*[
        F.struct(F.lit(k).alias("score"), v.alias("value")) for k, v in values.items()])).alias("v")).select("customer_id", "v.*")
    counts = rows.groupBy("score", "value").agg(F.count(F.lit(1)).alias("n"))
    lower = running_values(counts, ["score"], "value", {"lower": (F.col("n"), "sum")}, bucket_width=1 << 32)
    scored = rows.join(lower.drop("n"), ["score", "value"]).join(counts.groupBy("score").agg(F.sum("n").alias("n")), "score")
    fifth = (1 + F.floor(5 * F.col("lower") / F.col("n"))).cast("int")
    return scored.groupBy("customer_id").agg(*[F.max(F.when(F.col("score") == k, fifth)).alias(k) for k in values])


def customer_retention(customers: DataFrame, sales: DataFrame) -> DataFrame:
    """How many customers of each first month came back, and what they spent, month by month.

    Everything after the first grouping has one row per customer and month at most.
    """
    members = customers.filter(~F.coalesce("is_default", F.lit(False))).select(F.col("id").alias("customer_id"))
    once = once_per_key(sales.select("id", "customer_id", "created_at", "total_amount"))
    active = (once.groupBy("customer_id", F.trunc(utc_day("created_at"), "month").alias("month"))
              .agg(F.sum("total_amount").alias("revenue")).join(members, "customer_id", "left_semi"))
    first = active.groupBy("customer_id").agg(F.min("month").alias("cohort"))
    months = active.join(first, "customer_id").groupBy("cohort", "month").agg(
        F.count(F.lit(1)).alias("returned"), F.sum("revenue").alias("revenue"))
    last = months.agg(F.max("month").alias("_last"))
    grid = (months.filter("cohort = month").select("cohort", F.col("returned").alias("customers"))
            .join(F.broadcast(last), how="inner")
            .select("cohort", "customers", F.explode(F.expr("sequence(cohort, _last, interval 1 month)")).alias("month")))
    return grid.join(months, ["cohort", "month"], "left").select(
        "cohort", F.months_between("month", "cohort").cast("int").alias("months_after"), "customers",
        F.coalesce("returned", F.lit(0).cast("long")).alias("returned"),
        F.coalesce("revenue", F.lit(0)).cast(SUM_AMOUNT).alias("revenue"))


def stockout_losses(products: DataFrame, stock_levels: DataFrame, ledger: DataFrame) -> DataFrame:
    """How often and how long each product was out of stock, and the sales that this cost.

    Each moment with movements closes the interval since the moment before it, through which the
    stock stayed the same. Two added moments without movements open and close the product's
    period. Missed units assume that the product would have sold at the pace it had in stock.
    """
    moves = once_per_key(ledger.select("id", "product_id", "action_type", "quantity_change", "created_at"))
    span = ledger.agg(F.min("created_at").alias("_first"), F.max("created_at").alias("_last"))
    periods = products.select(F.col("id").alias("product_id"), "price", "created_at").join(F.broadcast(span), how="inner").select(
        "product_id", "price", F.unix_micros(F.greatest("_first", "created_at")).alias("start"),
        F.unix_micros("_last").alias("end")).filter("start < end")
    known = stock_levels.select("product_id", F.col("quantity").cast("long").alias("_known"), F.unix_micros("updated_at").alias("_at"))
    at = F.unix_micros("created_at").alias("at")
    sold = F.when(F.col("action_type") == "sale", -F.col("quantity_change")).otherwise(0)
    moments = moves.groupBy("product_id", at).agg(F.sum("quantity_change").alias("change"), F.sum(sold).alias("sold"))
    before = (known.join(moments, "product_id", "left").groupBy("product_id", "_known")
              .agg(F.sum(F.when(F.col("at") <= F.col("_at"), F.col("change"))).alias("_seen"))
              .select("product_id", (F.coalesce("_known", F.lit(0)) - F.coalesce("_seen", F.lit(0))).alias("_initial")))
    borders = periods.select("product_id", F.explode(F.array("start", "end")).alias("at"), F.lit(0).cast("long").alias("change"),
                             F.lit(0).cast("long").alias("sold"))
    events = moments.unionByName(borders).groupBy("product_id", "at").agg(F.sum("change").alias("change"), F.sum("sold").alias("sold"))
    events = running_values(events, ["product_id"], "at", {"_moved": (F.col("change"), "sum"), "since": (F.col("at"), "max")},
                            bucket_width=24 * _MICROS_PER_HOUR)
    events = events.join(periods, "product_id").join(before, "product_id", "left").filter("at >= start")
    stock = F.coalesce("_initial", F.lit(0)) + F.col("_moved")
    length = F.when(F.col("at") > F.col("start"), F.col("at") - F.col("since")).otherwise(0)
    ends = (F.col("at") == F.col("end")) | (stock + F.col("change") > 0)
    totals = events.groupBy("product_id", "price").agg(
        F.count(F.when((length > 0) & (stock <= 0) & ends, 1)).alias("outages"),
        (F.sum(F.when(stock <= 0, length).otherwise(0)) / _MICROS_PER_HOUR).alias("hours_out"),
        (F.sum(F.when(stock > 0, length).otherwise(0)) / _MICROS_PER_HOUR).alias("_hours_in"),
        F.sum(F.when(stock > 0, F.col("sold")).otherwise(0)).alias("units_sold"))
    missed = F.when(F.col("_hours_in") > 0, F.col("hours_out") * F.col("units_sold") / F.col("_hours_in"))
    return totals.select("product_id", "outages", "hours_out", "units_sold", missed.alias("missed_units"),
                         (missed * F.col("price").cast("double")).alias("missed_value"))


def discount_review(sales: DataFrame, users: DataFrame) -> DataFrame:
    """Discounts that each staff member granted per month, beside those of everyone else that month."""
    once = once_per_key(sales.select("id", "cashier_id", "created_at", "subtotal", "discount_amount"))
    own = once.groupBy("cashier_id", F.trunc(utc_day("created_at"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("sales"), F.count(F.when(F.col("discount_amount") > 0, 1)).alias("discounted_sales"),
        F.sum("discount_amount").cast(SUM_AMOUNT).alias("_discount"), F.sum("subtotal").cast(SUM_AMOUNT).alias("_subtotal"))
    store = own.groupBy("month").agg(F.sum("_discount").alias("_all_discount"), F.sum("_subtotal").alias("_all_subtotal"))

    def share(discount: Column, subtotal: Column) -> Column:
        return F.when(subtotal != 0, discount.cast("double") / subtotal.cast("double"))

    staff = users.select(F.col("id").alias("cashier_id"), "name", role_label("role").alias("role_label"))
    return own.join(store, "month").join(staff, "cashier_id").select(
        F.col("cashier_id").alias("user_id"), "month", "name", "role_label", "sales", "discounted_sales",
        share(F.col("_discount"), F.col("_subtotal")).alias("discount_share"),
        share(F.col("_all_discount") - F.col("_discount"), F.col("_all_subtotal") - F.col("_subtotal")).alias("others_share"))


def demand_forecast(sales: DataFrame, items: DataFrame, products: DataFrame, as_of, weeks: int = 4) -> DataFrame:
    """Units that each product will sell in each of the weeks after `as_of`.

    Products keep their share of the store's sales far longer than the store keeps its level. So a
    product's share is smoothed over its whole history, with half the weight after half a year, and
    multiplied by the store's weekly sales of the last 28 days. A product counts from its creation,
    or its first sale if earlier. A week of average sales stands in for missing evidence, which
    keeps new products from extreme forecasts. Only sales before `as_of` are read.
    """
    now = utc_timestamp(as_of)
    sold = once_per_key(sales.filter(F.col("created_at") < now).select("id", "created_at")).withColumnRenamed("id", "sale_id")
    lines = once_per_key(items.filter("product_id IS NOT NULL").select("id", "sale_id", "product_id", "quantity")).join(sold, "sale_id")
    age = (F.unix_micros(now) - F.unix_micros("created_at")) / F.lit(86_400_000_000.0)
    daily = lines.groupBy("product_id", utc_day("created_at").alias("day")).agg(
        F.sum(F.col("quantity") * F.pow(F.lit(0.5), age / _HALF_LIFE_DAYS)).alias("weighted"),
        F.sum(F.when(F.col("created_at") >= days_before(now, 28), F.col("quantity"))).alias("recent")).checkpoint()
    own = daily.groupBy("product_id").agg(F.sum("weighted").alias("weighted"), F.min("day").alias("first"))
    by_day = daily.groupBy("day").agg(F.sum("weighted").alias("w"), F.sum("recent").alias("r"))
    # One row: the store's weighted sales by day. It grows with the days of history only.
    store = by_day.agg(F.collect_list(F.struct("day", "w")).alias("_days"), (F.coalesce(F.sum("r"), F.lit(0)) / 4.0).alias("_level"))
    count = products.agg(F.count(F.lit(1)).alias("_products"))
    rows = (products.select(F.col("id").alias("product_id"), utc_day("created_at").alias("_created")).join(own, "product_id", "left")
            .join(F.broadcast(store), how="inner").join(F.broadcast(count), how="inner"))
    start = F.least("_created", "first")
    base = F.aggregate("_days", F.lit(0.0), lambda total, d: total + F.when((d["day"] >= start) | start.isNull(), d["w"]).otherwise(0.0))
    share = (F.coalesce("weighted", F.lit(0.0)) + F.col("_level") / F.col("_products")) / (base + F.col("_level"))
    units = F.when(F.col("_level") > 0, F.greatest(F.col("_level") * share, F.lit(0.0))).otherwise(0.0)
    return rows.select("product_id", F.explode(F.sequence(F.lit(1), F.lit(weeks))).alias("week"), units.alias("units"))
