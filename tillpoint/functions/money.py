"""Money arithmetic that reproduces the store's cent rounding.

The store rounds every money step on binary doubles: add 2**-52, scale by 100, round
half up, scale back. This is not decimal half-up rounding (17.08 * 0.125 gives 2.13),
so the steps run on doubles and only the result is cast back to a decimal.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillpoint.config import MONEY_EPSILON
from tillpoint.functions.columns import ColumnOrName, to_col
from tillpoint.schemas import AMOUNT


def round_money(x: ColumnOrName) -> Column:
    """Cents rounding of a value, computed and returned as a double."""
    d = to_col(x).cast("double")
    return F.floor((d + F.lit(MONEY_EPSILON)) * F.lit(100.0) + F.lit(0.5)) / F.lit(100.0)


def as_amount(x: ColumnOrName, dtype=AMOUNT) -> Column:
    """A rounded double as a fixed-point amount column."""
    return to_col(x).cast(dtype)


def to_minor_units(x: ColumnOrName) -> Column:
    """Whole minor units (pesewas, cents) of an amount, rounded half up."""
    return F.floor(to_col(x).cast("double") * F.lit(100.0) + F.lit(0.5)).cast("long")


def sale_totals(subtotal: ColumnOrName, discount_rate: ColumnOrName, tax_rate: float) -> dict[str, Column]:
    """Discount, taxable amount, tax and total of a rounded subtotal, each step rounded.

    Returns double columns keyed by name; `discount_rate` is a percent, divided by 100 before it
    multiplies: on binary doubles, the other order can differ by a cent.
    """
    sub = round_money(subtotal)
    rate = to_col(discount_rate).cast("double")
    discount = round_money(sub * (rate / F.lit(100.0)))
    taxable = round_money(sub - discount)
    tax = round_money(taxable * F.lit(float(tax_rate)))
    total = round_money(taxable + tax)
    return {"subtotal": sub, "discount": discount, "taxable": taxable, "tax": tax, "total": total}
