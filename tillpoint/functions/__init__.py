"""Column functions: text and number coercion, money rounding, labels and UTC time."""

from tillpoint.functions.ids import http_url, payment_reference, sale_code
from tillpoint.functions.labels import payment_label, role_label, role_sort_group, stock_label
from tillpoint.functions.money import as_amount, round_money, sale_totals, to_minor_units
from tillpoint.functions.numbers import clamp, is_number, parse_integer, parse_number, round_half_up
from tillpoint.functions.text import clean_text, is_blank, normalize_currency, normalize_key, slug
from tillpoint.functions.times import days_before, hours_after, utc_day, utc_midnight, utc_timestamp

__all__ = [
    "as_amount", "clamp", "http_url", "payment_reference", "sale_code", "clean_text", "days_before", "hours_after", "is_blank", "is_number",
    "normalize_currency", "normalize_key", "parse_integer", "parse_number", "payment_label",
    "role_label", "role_sort_group", "round_half_up", "round_money", "sale_totals", "slug",
    "stock_label", "to_minor_units", "utc_day", "utc_midnight", "utc_timestamp",
]
