"""Store reports: revenue periods, stock figures and rankings of products and staff.

Every rollup is aggregated on the fact table before it meets a dimension, so the
partial (map-side) aggregation absorbs hot keys such as the walk-in customer or the
best-selling product, and only one row per key crosses the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillpoint.config import DEFAULT_CONFIG, StoreConfig
from tillpoint.functions.labels import role_sort_group
from tillpoint.functions.times import days_before, utc_day, utc_midnight, utc_timestamp
from tillpoint.schemas import AMOUNT, SUM_AMOUNT
from tillpoint.sources.tables import once_per_key


def zero_sum() -> F.Column:
    return F.lit(0).cast(SUM_AMOUNT)


def _sum_amount(c) -> F.Column:
    return F.coalesce(F.sum(c), zero_sum()).cast(SUM_AMOUNT)


def period_figures(sales: DataFrame, as_of) -> DataFrame:
    """Today's and the rolling week's revenue and counts at `as_of`, as one row.

    Today starts at UTC midnight of `as_of`; the week is the seven days before `as_of`,
    bound included. Only sales up to `as_of` count, each sale id once. One scan and one
    conditional aggregate serve all five figures.
    """
    t = utc_timestamp(as_of) if not isinstance(as_of, F.Column) else as_of
    midnight = utc_midnight(t)
    week_start = days_before(t, 7)
    window_start = F.least(midnight, week_start)
    recent = (sales.select("id", "created_at", "total_amount")
              .filter((F.col("created_at") <= t) & (F.col("created_at") >= window_start)))
    recent = once_per_key(recent)
    today = F.col("created_at") >= midnight
    week = F.col("created_at") >= week_start
    agg = recent.agg(
        _sum_amount(F.when(today, F.col("total_amount"))).alias("daily_revenue"),
        F.count_if(today).cast("long").alias("transactions_today"),
        _sum_amount(F.when(week, F.col("total_amount"))).alias("weekly_revenue"),
        F.count_if(week).cast("long").alias("weekly_count"),
    )
    average = F.when(F.col("weekly_count") > 0,
                     F.round(F.col("weekly_revenue") / F.col("weekly_count"), 2)).otherwise(F.lit(0))
    return agg.withColumn("average_basket", average.cast(AMOUNT))


def daily_revenue(sales: DataFrame, as_of) -> DataFrame:
    """Revenue since UTC midnight of `as_of`'s day (0 when none)."""
    return period_figures(sales, as_of).select("daily_revenue")


def weekly_revenue(sales: DataFrame, as_of) -> DataFrame:
    """Revenue over the rolling seven days before `as_of` (0 when none)."""
    return period_figures(sales, as_of).select("weekly_revenue")


def transactions_today(sales: DataFrame, as_of) -> DataFrame:
    """Number of sales since UTC midnight of `as_of`'s day."""
    return period_figures(sales, as_of).select("transactions_today")


def average_basket(sales: DataFrame, as_of) -> DataFrame:
    """Mean sale total over the rolling week, rounded to cents half up (0 when none)."""
    return period_figures(sales, as_of).select("average_basket")


def low_stock_count(stock_levels: DataFrame) -> DataFrame:
    """Stock rows at or below their own threshold; products without a row do not count."""
    return stock_levels.agg(
        F.count_if(F.col("quantity") <= F.col("low_stock_threshold")).cast("long").alias("low_stock_count"))


def inventory_value(stock_levels: DataFrame, products: DataFrame) -> DataFrame:
    """Sum of current price times quantity over stock rows whose product exists."""
    priced = stock_levels.select("product_id", "quantity").join(
        products.select(F.col("id").alias("product_id"), "price"), "product_id", "inner")
    return priced.agg(_sum_amount(F.col("price") * F.col("quantity")).alias("inventory_value"))


def product_key(product_id="product_id", product_name="product_name") -> F.Column:
    """Grouping key of a sale line: the product id, or the md5 of the name when unknown."""
    return F.coalesce(F.col(product_id), F.md5(F.col(product_name)))


def product_sales(items: DataFrame) -> DataFrame:
    """All-time units and line revenue per (product key, product name as sold)."""
    lines = once_per_key(items.select("id", "product_id", "product_name", "quantity", "line_total"))
    return (lines.groupBy(product_key().alias("product_key"), "product_name")
            .agg(F.sum("quantity").cast("long").alias("units"),
                 _sum_amount(F.col("line_total")).alias("revenue")))


def product_performance(items: DataFrame, k: int = 8) -> DataFrame:
    """The k products with the highest all-time line revenue (before discount and tax).

    A renamed product yields one row per name it was sold under. Ties go to the smaller
    key, then name. Ranking is a top-k (no global sort of all products).
    """
    order = [F.col("revenue").desc(), F.col("product_key").asc(), F.col("product_name").asc()]
    top = product_sales(items).orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "product_key", "product_name", "units", "revenue")


def seller_totals(sales: DataFrame) -> DataFrame:
    once = once_per_key(sales.select("id", "cashier_id", "total_amount"))
    return once.groupBy("cashier_id").agg(
        F.count(F.lit(1)).cast("long").alias("transactions"),
        _sum_amount(F.col("total_amount")).alias("total"))


def cashier_performance(sales: DataFrame, users: DataFrame) -> DataFrame:
    """All-time sales count and total per seller (any role) that exists in users."""
    staff = users.select(F.col("id").alias("cashier_id"), "name", "role")
    return (seller_totals(sales).join(staff, "cashier_id", "inner")
            .select("cashier_id", "name", "role", "transactions", "total"))


def customer_summary(customers: DataFrame, sales: DataFrame) -> DataFrame:
    """Visits, total spent and last purchase for every customer, buyers or not."""
    once = once_per_key(sales.select("id", "customer_id", "total_amount", "created_at")
                        .filter(F.col("customer_id").isNotNull()))
    per_customer = once.groupBy(F.col("customer_id").alias("id")).agg(
        F.count(F.lit(1)).cast("long").alias("visits"),
        F.sum("total_amount").cast(SUM_AMOUNT).alias("total_spent"),
        F.max("created_at").alias("last_purchase"))
    out = customers.select("id", "name", "is_default", "loyalty_points").join(per_customer, "id", "left")
    return out.select(
        "id", "name", "is_default",
        F.coalesce("visits", F.lit(0)).cast("long").alias("visits"),
        F.coalesce("total_spent", zero_sum()).cast(SUM_AMOUNT).alias("total_spent"),
        "last_purchase", "loyalty_points")


def user_activity(users: DataFrame, sales: DataFrame, ledger: DataFrame) -> DataFrame:
    """Sales made and stock movements recorded per staff member, and whether either exists."""
    sold = once_per_key(sales.select("id", "cashier_id")).groupBy(F.col("cashier_id").alias("id")).agg(
        F.count(F.lit(1)).alias("sales_count"))
    moved = once_per_key(ledger.select("id", "user_id")).groupBy(F.col("user_id").alias("id")).agg(
        F.count(F.lit(1)).alias("ledger_count"))
    out = users.select("id", "name", "role").join(sold, "id", "left").join(moved, "id", "left")
    sales_count = F.coalesce("sales_count", F.lit(0)).cast("long")
    ledger_count = F.coalesce("ledger_count", F.lit(0)).cast("long")
    return out.select(
        "id", "name", "role", sales_count.alias("sales_count"), ledger_count.alias("ledger_count"),
        ((sales_count > 0) | (ledger_count > 0)).alias("has_activity"),
        role_sort_group("role").alias("sort_group"))


def stock_of_products(products: DataFrame, stock_levels: DataFrame, config: StoreConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every product with its stock (0 without a stock row) and threshold (default without one)."""
    levels = stock_levels.select(F.col("product_id").alias("id"), "quantity", "low_stock_threshold")
    joined = products.join(levels, "id", "left")
    return joined.withColumns({
        "stock": F.coalesce("quantity", F.lit(0)).cast("int"),
        "threshold": F.coalesce("low_stock_threshold", F.lit(config.low_stock_threshold)).cast("int"),
    }).drop("quantity", "low_stock_threshold")


def inventory_status(products: DataFrame, stock_levels: DataFrame, items: DataFrame,
                     config: StoreConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per product: stock, units ever sold, stock value and low-stock flag (own threshold)."""
    sold = (once_per_key(items.select("id", "product_id", "quantity").filter(F.col("product_id").isNotNull()))
            .groupBy(F.col("product_id").alias("id")).agg(F.sum("quantity").alias("units_sold")))
    base = stock_of_products(products.select("id", "name", "price"), stock_levels, config)
    out = base.join(sold, "id", "left")
    return out.select(
        "id", "name", "stock", "threshold",
        F.coalesce("units_sold", F.lit(0)).cast("long").alias("units_sold"),
        (F.col("price") * F.col("stock")).cast(SUM_AMOUNT).alias("stock_value"),
        (F.col("stock") <= F.col("threshold")).alias("low_stock"))


def stock_summary(products: DataFrame, stock_levels: DataFrame, config: StoreConfig = DEFAULT_CONFIG) -> DataFrame:
    """Catalog-wide product count, low-stock count (global threshold), units and value."""
    base = stock_of_products(products.select("id", "price"), stock_levels, config)
    return base.agg(
        F.count(F.lit(1)).cast("long").alias("products"),
        F.count_if(F.col("stock") <= config.low_stock_threshold).cast("long").alias("low_stock"),
        F.coalesce(F.sum("stock"), F.lit(0)).cast("long").alias("units"),
        _sum_amount(F.col("price") * F.col("stock")).alias("value"))


def role_counts(users: DataFrame) -> DataFrame:
    """Total staff accounts and the number holding each role."""
    return users.agg(
        F.count(F.lit(1)).cast("long").alias("total"),
        F.count_if(F.col("role") == "admin").cast("long").alias("admins"),
        F.count_if(F.col("role") == "manager").cast("long").alias("managers"),
        F.count_if(F.col("role") == "cashier").cast("long").alias("cashiers"))


def daily_sales_history(sales: DataFrame) -> DataFrame:
    """Revenue, discounts, tax and sale count per UTC day and payment method."""
    once = once_per_key(sales.select("id", "created_at", "payment_method", "total_amount",
                                     "discount_amount", "tax_amount"))
    return once.groupBy(utc_day("created_at").alias("day"), "payment_method").agg(
        F.count(F.lit(1)).cast("long").alias("transactions"),
        _sum_amount(F.col("total_amount")).alias("revenue"),
        _sum_amount(F.col("discount_amount")).alias("discounts"),
        _sum_amount(F.col("tax_amount")).alias("tax"))


def accrue_loyalty(sales: DataFrame, customers: DataFrame, config: StoreConfig = DEFAULT_CONFIG) -> DataFrame:
    """Points earned per customer: floor(total / 10) per sale, summed; walk-in excluded.

    Sales are reduced to one row per customer before meeting the customers table.
    """
    once = once_per_key(sales.select("id", "customer_id", "total_amount").filter(F.col("customer_id").isNotNull()))
    points = F.floor(F.col("total_amount") / F.lit(10)).cast("long") * F.lit(config.points_per_ten)
    earned = once.groupBy("customer_id").agg(
        F.count(F.lit(1)).cast("long").alias("sales"),
        F.sum(points).cast("long").alias("points_earned"))
    members = customers.filter(~F.coalesce(F.col("is_default"), F.lit(False))).select(
        F.col("id").alias("customer_id"), "loyalty_points")
    out = earned.join(members, "customer_id", "inner")
    return out.select("customer_id", "sales", "points_earned",
                      (F.col("loyalty_points").cast("long") + F.col("points_earned")).alias("new_balance"))


def hourly_sales_profile(sales: DataFrame) -> DataFrame:
    """Sales count and revenue per UTC weekday (1 = Sunday) and hour, for staffing plans."""
    once = once_per_key(sales.select("id", "created_at", "total_amount"))
    utc = F.to_utc_timestamp("created_at", F.current_timezone())
    return once.groupBy(F.dayofweek(utc).alias("weekday"), F.hour(utc).alias("hour")).agg(
        F.count(F.lit(1)).cast("long").alias("transactions"), _sum_amount(F.col("total_amount")).alias("revenue"))


def category_key(c="category") -> F.Column:
    """Category text folded to one key: trimmed, inner blanks collapsed, lower case."""
    return F.lower(F.trim(F.regexp_replace(F.col(c), "\\s+", " ")))


def category_sales(items: DataFrame, products: DataFrame) -> DataFrame:
    """Units and line revenue per product category (current catalog category, folded case and blanks).

    Lines are aggregated per product first, so only one row per product meets the catalog;
    lines without a product or with an unknown product fall under category 'unknown'.
    """
    lines = once_per_key(items.select("id", "product_id", "quantity", "line_total"))
    per_product = lines.groupBy("product_id").agg(F.sum("quantity").alias("_units"), F.sum("line_total").alias("_rev"))
    cats = products.select(F.col("id").alias("product_id"), category_key().alias("category"))
    joined = per_product.join(cats, "product_id", "left").withColumn(
        "category", F.coalesce("category", F.lit("unknown")))
    return joined.groupBy("category").agg(
        F.count("product_id").cast("long").alias("products"),
        F.sum("_units").cast("long").alias("units"), _sum_amount(F.col("_rev")).alias("revenue"))


def stock_cover(products: DataFrame, stock_levels: DataFrame, sales: DataFrame, items: DataFrame, as_of,
                days: int = 28, cover_days: int = 7, config: StoreConfig = DEFAULT_CONFIG) -> DataFrame:
    """Days of stock left at the recent selling rate, and whether to reorder.

    units_sold: units in sales of the `days` before `as_of` (bound excluded, `as_of`
    included). days_of_cover = stock / (units_sold / days), null without recent sales.
    reorder when stock is at or below the product's threshold or cover is under
    `cover_days` days.
    """
    t = utc_timestamp(as_of)
    recent = once_per_key(sales.select("id", "created_at").filter(
        (F.col("created_at") <= t) & (F.col("created_at") > days_before(t, days)))).select(F.col("id").alias("sale_id"))
    lines = once_per_key(items.select("id", "sale_id", "product_id", "quantity").filter(F.col("product_id").isNotNull()))
    sold = lines.join(recent, "sale_id", "left_semi").groupBy(F.col("product_id").alias("id")).agg(
        F.sum("quantity").cast("long").alias("units_sold"))
    base = stock_of_products(products.select("id", "name"), stock_levels, config).join(sold, "id", "left")
    units = F.coalesce("units_sold", F.lit(0)).cast("long")
    cover = F.when(units > 0, F.round(F.col("stock") / (units / F.lit(float(days))), 1))
    return base.select("id", "name", "stock", "threshold", units.alias("units_sold"), cover.alias("days_of_cover"),
                       ((F.col("stock") <= F.col("threshold")) | F.coalesce(cover < cover_days, F.lit(False)))
                       .alias("reorder"))
