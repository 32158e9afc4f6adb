"""Text clean-up rules applied to raw request fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillpoint.functions.columns import ColumnOrName, to_col

# White space that the store trims from both ends of any text field: ASCII white space,
# no-break spaces, the Unicode space separators, line and paragraph separators, and the BOM.
WHITESPACE_CLASS = (
    "[\\s\\u00a0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000\\ufeff]"
)
_OUTER_BLANKS = f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"


def clean_text(c: ColumnOrName) -> Column:
    """Null becomes '', then white space is stripped from both ends."""
    return F.regexp_replace(F.coalesce(to_col(c).cast("string"), F.lit("")), _OUTER_BLANKS, "")


def normalize_key(c: ColumnOrName) -> Column:
    """Trimmed and lower-cased, as used for usernames and e-mail addresses."""
    return F.lower(clean_text(c))


def normalize_currency(c: ColumnOrName, default: str = "GHS") -> Column:
    """Trimmed and upper-cased currency code, or the store currency when blank."""
    t = F.upper(clean_text(c))
    return F.when(t == "", F.lit(default)).otherwise(t)


def is_blank(c: ColumnOrName) -> Column:
    return clean_text(c) == ""


def has_inner_whitespace(c: ColumnOrName) -> Column:
    return to_col(c).rlike(WHITESPACE_CLASS)


def slug(c: ColumnOrName) -> Column:
    """Lower-case text with every run of other characters turned into one '-' and no
    leading or trailing '-'."""
    s = F.regexp_replace(F.lower(clean_text(c)), "[^a-z0-9]+", "-")
    return F.regexp_replace(s, "^-+|-+$", "")
