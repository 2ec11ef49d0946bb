"""Property tests: Spark parsing agrees with a plain-Python statement of the
same rules on generated texts, including near misses."""

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelcart.functions import parsing as P

DIGITS = "0123456789"
field = st.text(alphabet=DIGITS, min_size=0, max_size=3)
sep = st.sampled_from(["/", "/", "/", "-", " "])
date_like = st.builds(
    lambda m, s1, d, s2, y, h, mi: f"{m}{s1}{d}{s2}{y} {h}:{mi}",
    field, sep, field, sep, field, field, field,
)
texts = st.one_of(date_like, st.text(alphabet=DIGITS + "/: .-+a", max_size=16))


def _valid(y, m, d, h, mi):
    try:
        return dt.datetime(y, m, d, h, mi)
    except ValueError:
        return None


def strict_time(text):
    m = re.fullmatch(r"([0-9]{2})/([0-9]{2})/([0-9]{2}) ([0-9]{2}):([0-9]{2})", text)
    if not m:
        return None
    mo, d, y, h, mi = map(int, m.groups())
    return _valid(2000 + y, mo, d, h, mi)


def loose_time(text):
    m = re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})", text)
    if not m:
        return None
    mo, d, y, h, mi = map(int, m.groups())
    return _valid((1900 if y >= 69 else 2000) + y, mo, d, h, mi)


def int_text(text):
    if not re.fullmatch(r"[+-]?[0-9]+", text):
        return None
    v = int(text)
    return v if -(2**31) <= v < 2**31 else None


def decimal_text(text):
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", text):
        return None
    return float(text)


def _spark_values(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


@settings(max_examples=8, deadline=None)
@given(st.lists(texts, min_size=50, max_size=200))
def test_time_parsers_agree_with_rules(spark, values):
    assert _spark_values(spark, values, P.parse_retail_time) == [strict_time(v) for v in values]
    assert _spark_values(spark, values, P.parse_loose_retail_time) == [loose_time(v) for v in values]


number_texts = st.one_of(
    st.from_regex(r"[+-]?[0-9]{0,12}(\.[0-9]{0,3})?", fullmatch=True),
    st.text(alphabet=DIGITS + "+-., $e", max_size=8),
)


@settings(max_examples=8, deadline=None)
@given(st.lists(number_texts, min_size=50, max_size=200))
def test_number_parsers_agree_with_rules(spark, values):
    assert _spark_values(spark, values, P.int_or_null) == [int_text(v) for v in values]
    assert _spark_values(spark, values, P.decimal_text_to_double) == [decimal_text(v) for v in values]


ADDRESS_RE = re.compile(r",\s([^,]+),\s([A-Z]{2}) \d{5}$", re.ASCII)


def address_regex_rule(text):
    m = ADDRESS_RE.search(text)
    return (m.group(1), m.group(2)) if m else ("", "")


def address_split_rule(text):
    fields = text.split(",")
    city = fields[1].strip(" ") if len(fields) > 1 else None
    state = fields[2].strip(" ").split(" ")[0] if len(fields) > 2 else None
    return city, state


address_parts = st.lists(
    st.one_of(st.sampled_from(["1 Oak St", " Albany", "  NY 12207", " NY 12207", " CA 9000", "Apt 2",
                               " NY 12207-1234", "", " ", "\tTX 73301", " ny 12207", " San José"]),
              st.text(alphabet="aZ ,0129\t", max_size=6)),
    min_size=1, max_size=5,
)
addresses = address_parts.map(",".join)


@settings(max_examples=8, deadline=None)
@given(st.lists(addresses, min_size=50, max_size=200))
def test_address_parsers_agree_with_rules(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "a string")
    city, state = P.address_city_state_regex("a")
    assert [tuple(r) for r in df.select(city, state).collect()] == [address_regex_rule(v) for v in values]
    city, state = P.address_city_state_split("a")
    assert [tuple(r) for r in df.select(city, state).collect()] == [address_split_rule(v) for v in values]
