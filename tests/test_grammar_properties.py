"""Random text against plain-Python models of the option-symbol and premium rules."""

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tradebook.functions.symbols import decode_occ
from tradebook.functions.text import premium_of

WS = " \t\n\r\x0b\x0c"
OCC = re.compile(r"([A-Z][A-Z0-9]{0,5}) *([0-9]{6})([CP])([0-9]{8})")
NUMBER = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?")


def occ_model(text):
    t = text.strip(WS)
    m = OCC.fullmatch(t)
    if not m:
        return None
    ymd = m.group(2)
    try:
        dt.date(2000 + int(ymd[:2]), int(ymd[2:4]), int(ymd[4:]))
    except ValueError:
        return None
    return m.group(1) + ymd + m.group(3) + m.group(4)


def premium_model(text):
    tokens = [t for t in re.split(f"[{re.escape(WS)}]+", text or "") if NUMBER.fullmatch(t)]
    if not tokens:
        return Decimal("0.0000")
    try:
        value = Decimal(tokens[-1]).quantize(Decimal("0.0001"), ROUND_HALF_UP)
    except InvalidOperation:
        return Decimal("0.0000")
    return value if abs(value) < Decimal(10) ** 14 else Decimal("0.0000")


def _occ_like(parts):
    lead, root, pad, ymd, cp, strike, trail = parts
    return f"{lead}{root}{pad}{ymd}{cp}{strike}{trail}"


roots = st.one_of(st.from_regex(r"[A-Z][A-Z0-9]{0,5}", fullmatch=True),
                  st.sampled_from(["", "aapl", "TOOLONG1", "1ABC", "AB-C"]))
dates = st.one_of(st.dates(dt.date(2000, 1, 1), dt.date(2099, 12, 31)).map(lambda d: d.strftime("%y%m%d")),
                  st.sampled_from(["260230", "261301", "000000", "26111", "2611200"]))
strikes = st.one_of(st.from_regex(r"[0-9]{8}", fullmatch=True),
                    st.sampled_from(["0015000", "001500000", "0015000X"]))
occ_text = st.one_of(
    st.tuples(st.text(WS, max_size=2), roots, st.sampled_from(["", " ", "  ", "\t"]), dates,
              st.sampled_from(["C", "P", "C", "P", "X", "c"]), strikes,
              st.text(WS, max_size=2)).map(_occ_like),
    st.text("AC P019 \t\n-_.", max_size=25))

premium_text = st.lists(
    st.one_of(st.from_regex(r"[+-]?[0-9]{1,3}(\.[0-9]{0,6})?", fullmatch=True),
              st.sampled_from(["STO", "@", "N/A", "$1.50", "nan", "inf", "1_000", "2f", "Jun-26",
                               ".5", "5.", "C", ""]),
              st.text("0123456789.+-eE", min_size=1, max_size=4)),
    max_size=8).flatmap(lambda toks: st.lists(st.text(WS, min_size=1, max_size=2),
                                              min_size=len(toks) + 1, max_size=len(toks) + 1)
                        .map(lambda seps: seps[0] + "".join(t + s for t, s in zip(toks, seps[1:]))))


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=st.lists(occ_text, min_size=1, max_size=150))
def test_option_symbols_match_the_model(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r.occ for r in df.select(decode_occ("s")["occ"].alias("occ")).collect()]
    assert got == [occ_model(t) for t in texts]


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=st.lists(premium_text, min_size=1, max_size=150))
def test_premiums_match_the_model(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.p for r in df.select(premium_of("t").alias("p")).collect()]
    assert got == [premium_model(t) for t in texts]
