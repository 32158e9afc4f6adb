"""Column functions on made-up values, including the awkward ones."""


from pyspark.sql import functions as F

from tillpoint.functions import (clamp, clean_text, is_number, normalize_currency, normalize_key, parse_integer,
                                 parse_number, payment_label, role_label, round_money, slug, to_minor_units,
                                 utc_day, utc_midnight)


def _one(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_number_parsing_follows_the_store_rules(spark):
    raw = ["", None, " 3 ", "2.5", "-2.5", "1e1", ".5", "5.", "abc", "Infinity", "1e400", "0x10", "5%", "+4"]
    assert _one(spark, raw, lambda c: parse_number(c, -1.0)) == \
        [0.0, 0.0, 3.0, 2.5, -2.5, 10.0, 0.5, 5.0, -1.0, -1.0, -1.0, -1.0, -1.0, 4.0]
    assert _one(spark, raw, lambda c: parse_integer(c, None)) == \
        [0, 0, 3, 3, -2, 10, 1, 5, None, None, None, None, None, 4]
    assert _one(spark, raw, is_number) == \
        [True, True, True, True, True, True, True, True, False, False, False, False, False, True]


def test_cent_rounding_on_binary_doubles(spark):
    # 17.08 * 0.125 = 2.135 exactly in decimal, but 2.1349999... as a double: the store gets 2.13.
    assert _one(spark, [17.08], lambda c: round_money(c * F.lit(0.125)), "double") == [2.13]
    assert _one(spark, [1.005, 2.675, 0.125], round_money, "double") == [1.01, 2.68, 0.13]
    assert _one(spark, [58.51, 0.01], to_minor_units, "double") == [5851, 1]


def test_text_rules(spark):
    # Made-up values with a no-break space, tabs and mixed case.
    raw = ["  Ama Mensah \t", None, "ADMIN@Store.EXAMPLE "]
    assert _one(spark, raw, clean_text) == ["Ama Mensah", "", "ADMIN@Store.EXAMPLE"]
    assert _one(spark, raw, normalize_key) == ["ama mensah", "", "admin@store.example"]
    assert _one(spark, [" ghs ", "", None], normalize_currency) == ["GHS", "GHS", "GHS"]
    assert _one(spark, ["PS-17-ABC", "--x--", ""], slug) == ["ps-17-abc", "x", ""]


def test_labels_and_clamp(spark):
    assert _one(spark, ["cash", "mobile_money", "card", "split", None], payment_label) == \
        ["Cash", "Mobile Money", "Card", "split", None]
    assert _one(spark, ["admin", "manager", "cashier", "owner"], role_label) == \
        ["Admin", "Manager", "Cashier", "Cashier"]
    assert _one(spark, [-5.0, 12.5, 75.0, None], lambda c: clamp(c, 0.0, 50.0), "double") == [0.0, 12.5, 50.0, None]


def test_utc_days_ignore_the_session_zone(spark):
    df = spark.createDataFrame([("2026-03-31T23:30:00+00:00",)], "t string").select(F.col("t").cast("timestamp").alias("t"))
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
        row = df.select(utc_day("t").alias("d"), F.unix_seconds(utc_midnight("t")).alias("m")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert str(row.d) == "2026-03-31"
    assert row.m == 1774915200


def test_number_rule_property(spark):
    import math
    import re

    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    literal = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")

    def model(text):
        t = (text or "").strip(" \t\n\r\f\v")
        if t == "":
            return 0.0
        if not literal.match(t):
            return -1.0
        v = float(t)
        return v if math.isfinite(v) else -1.0

    texts = st.lists(st.text(alphabet=" 0123456789+-.eEx%a\t", max_size=8), min_size=1, max_size=40)

    @settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
    @given(texts)
    def check(values):
        got = _one(spark, values, lambda c: parse_number(c, -1.0))
        assert got == [model(v) for v in values]

    check()


def test_cent_rounding_property(spark):
    import math

    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    def model(x):
        return math.floor((x + 2.220446049250313e-16) * 100 + 0.5) / 100

    cents = st.lists(st.integers(min_value=1, max_value=100_000), min_size=1, max_size=50)

    @settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
    @given(cents)
    def check(values):
        amounts = [v / 100 for v in values]
        got = _one(spark, amounts, lambda c: round_money(c * F.lit(0.125)), "double")
        assert got == [model(a * 0.125) for a in amounts]

    check()
