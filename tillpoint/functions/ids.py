"""Derived identifiers: sale codes and gateway payment references.

Both derive their random-looking part from a key (such as the request id), so running a
batch again reproduces the same values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillpoint.functions.columns import ColumnOrName, to_col
from tillpoint.functions.times import utc_format


def sale_code(ts: ColumnOrName, key: ColumnOrName, hex_digits: int = 12) -> Column:
    """SALE-<UTC yyyyMMddHHmmss>-<upper-case hex digits derived from the key>."""
    suffix = F.upper(F.substring(F.md5(F.concat(F.lit("code:"), to_col(key).cast("string"))), 1, hex_digits))
    return F.concat(F.lit("SALE-"), utc_format(ts, "yyyyMMddHHmmss"), F.lit("-"), suffix)


def payment_reference(ts: ColumnOrName, key: ColumnOrName) -> Column:
    """PS-<epoch milliseconds>-<6 hex digits derived from the key>, upper case."""
    suffix = F.substring(F.md5(F.concat(F.lit("payment:"), to_col(key).cast("string"))), 1, 6)
    return F.upper(F.concat(F.lit("PS-"), F.unix_millis(to_col(ts)).cast("string"), F.lit("-"), suffix))


def http_url(c: ColumnOrName) -> Column:
    """The trimmed URL when it parses and uses http or https; null otherwise."""
    text = F.trim(to_col(c))
    proto = F.lower(F.try_parse_url(text, F.lit("PROTOCOL")))
    host = F.try_parse_url(text, F.lit("HOST"))
    return F.when(proto.isin("http", "https") & host.isNotNull() & (host != ""), text)
