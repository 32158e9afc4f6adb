"""Access rules and sessions: who may see which sales and screens, and which logins are valid."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.config import DEFAULT_CONFIG, ROLE_VIEWS, StoreConfig
from tillpoint.functions.text import normalize_key
from tillpoint.functions.times import hours_after, utc_timestamp
from tillpoint.operators.scans import broadcast_if_small
from tillpoint.sources.tables import once_per_key

def is_cashier(role="role") -> F.Column:
    """Cashiers see only their own sales; every other role sees the whole store."""
    return F.coalesce(F.col(role) == "cashier", F.lit(False))


def is_privileged(role="role") -> F.Column:
    return ~is_cashier(role)


def sales_for_viewer(sales: DataFrame, users: DataFrame) -> DataFrame:
    """(viewer_id, sale_id) for every sale each staff member may see.

    Cashiers see their own sales (an equi-join on the seller). Admins and managers see
    every sale, so their part of the output is one row per (privileged viewer, sale) by
    definition; the privileged staff list is broadcast after its size is checked.
    """
    once = once_per_key(sales.select("id", "cashier_id")).select(F.col("id").alias("sale_id"), "cashier_id")
    cashiers = users.filter(is_cashier()).select(F.col("id").alias("cashier_id"))
    own = once.join(cashiers, "cashier_id", "inner").select(F.col("cashier_id").alias("viewer_id"), "sale_id")
    privileged = users.filter(is_privileged()).select(F.col("id").alias("viewer_id"))
    every = once.join(broadcast_if_small(privileged), how="inner").select("viewer_id", "sale_id")
    return own.unionByName(every)


def default_customer(customers: DataFrame) -> DataFrame:
    """The walk-in customer: the earliest-created `is_default` row, then smallest id. At most one row."""
    return (customers.filter(F.coalesce(F.col("is_default"), F.lit(False)))
            .orderBy(F.col("created_at").asc_nulls_last(), F.col("id").asc())
            .limit(1).select("id", "name"))


def role_views(users: DataFrame) -> DataFrame:
    """One row per (user, screen) with the screen's place in the role's menu."""
    menus = F.create_map(*[x for role, views in ROLE_VIEWS.items()
                           for x in (F.lit(role), F.array(*[F.lit(v) for v in views]))])
    fallback = F.array(*[F.lit(v) for v in ROLE_VIEWS["cashier"]])
    views = F.coalesce(F.try_element_at(menus, F.col("role")), fallback)
    exploded = users.select(F.col("id").alias("user_id"), F.posexplode(views).alias("position", "view"))
    return exploded.select("user_id", "view", F.col("position").cast("int").alias("position"))


def purge_sessions(sessions: DataFrame, as_of, logouts: DataFrame | None = None) -> DataFrame:
    """Sessions still open at `as_of`: expired ones dropped, and those in `logouts` (by id)."""
    live = sessions.filter(F.col("expires_at") > utc_timestamp(as_of))
    if logouts is not None:
        live = live.join(logouts.select("id"), "id", "left_anti")
    return live.select("id", "user_id", "expires_at")


def active_sessions(sessions: DataFrame, users: DataFrame, as_of) -> DataFrame:
    """Sessions valid at `as_of` whose user exists, with the user's name and role."""
    live = sessions.filter(F.col("expires_at") > utc_timestamp(as_of))
    staff = users.select(F.col("id").alias("user_id"), "name", "role")
    return live.join(staff, "user_id", "inner").select(
        F.col("id").alias("session_id"), "user_id", "name", "role", "expires_at")


def open_sessions(logins: DataFrame, config: StoreConfig = DEFAULT_CONFIG) -> DataFrame:
    """One session per login event (user_id, created_at), expiring `session_hours` later."""
    return logins.select("user_id", "created_at",
                         hours_after("created_at", config.session_hours).alias("expires_at"))


def user_lookup(names: DataFrame, users: DataFrame) -> DataFrame:
    """Resolves requested usernames (request_id, username) to staff accounts ignoring case and outer blanks."""
    key = F.when(F.col("username").isNotNull(), normalize_key("username"))
    keyed = names.select("request_id", key.alias("key"))
    staff = users.select(F.lower(F.col("username")).alias("key"), F.col("id").alias("user_id"), "name", "role")
    return keyed.join(staff, "key", "left").select("request_id", "key", "user_id", "name", "role")


def receipt_access(pairs: DataFrame, sales: DataFrame, users: DataFrame) -> DataFrame:
    """HTTP-style status per (viewer_id, sale_id): 404 unknown sale, 403 another cashier's sale, else 200."""
    owners = once_per_key(sales.select("id", "cashier_id")).select(F.col("id").alias("sale_id"), "cashier_id")
    roles = users.select(F.col("id").alias("viewer_id"), "role")
    joined = pairs.select("viewer_id", "sale_id").join(owners, "sale_id", "left").join(roles, "viewer_id", "left")
    status = (F.when(F.col("cashier_id").isNull(), 404)
              .when(is_cashier() & (F.col("cashier_id") != F.col("viewer_id")), 403)
              .otherwise(200))
    return joined.select("viewer_id", "sale_id", status.cast("int").alias("status"))
