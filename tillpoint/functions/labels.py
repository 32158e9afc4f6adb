"""Code-to-label mappings used on receipts and screens."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillpoint.config import PAYMENT_LABELS, ROLE_LABELS
from tillpoint.functions.columns import ColumnOrName, to_col


def _literal_map(mapping: dict[str, str]) -> Column:
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])


def payment_label(c: ColumnOrName) -> Column:
    """Display label of a payment method; an unknown code passes through."""
    code = to_col(c)
    return F.coalesce(F.try_element_at(_literal_map(PAYMENT_LABELS), code), code)


def role_label(c: ColumnOrName) -> Column:
    """Display label of a staff role; an unknown role shows as a cashier."""
    return F.coalesce(F.try_element_at(_literal_map(ROLE_LABELS), to_col(c)), F.lit("Cashier"))


def stock_label(low: ColumnOrName) -> Column:
    return F.when(to_col(low), F.lit("Low")).otherwise(F.lit("OK"))


def role_sort_group(c: ColumnOrName) -> Column:
    """0 for admins, 1 for managers, 2 for everyone else; staff lists sort by it."""
    r = to_col(c)
    return F.when(r == "admin", 0).when(r == "manager", 1).otherwise(2).cast("int")


def is_known_payment_method(c: ColumnOrName) -> Column:
    return F.coalesce(to_col(c).isin(*PAYMENT_LABELS.keys()), F.lit(False))
