"""The price and vote parsers agree with a plain statement of their rules on
generated text (digits, separators, signs, markup, words and whitespace)."""

from __future__ import annotations

import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from reviewforge.functions.text import parse_price, parse_votes

PLAIN = re.compile(r"([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
SIGNED = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
SPACE = " \t\n\r\x0b\x0c"


def expected_price(text, thousands):
    if text is None:
        return None
    t = text.replace("$", "")
    if thousands:
        t = t.replace(",", "")
    t = t.split("-")[0].strip(SPACE)
    if t.startswith("<") or not PLAIN.fullmatch(t):
        return None
    return float(t) if math.isfinite(float(t)) else None


def expected_votes(text):
    if text is None:
        return None
    t = text.replace(",", "").strip(SPACE)
    if not SIGNED.fullmatch(t):
        return None
    value = float(t)
    if not math.isfinite(value) or abs(value) >= 9.2e18:
        return None
    return int(value)


texts = st.lists(st.one_of(st.none(), st.text(alphabet="0123456789.,-+$eE <>fnai\t\n", max_size=12)),
                 min_size=1, max_size=80)


@settings(max_examples=6, deadline=None)
@given(texts)
def test_parsers_match_their_rules(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    rows = df.select("t", parse_price("t").alias("p"), parse_price("t", thousands=True).alias("pt"),
                     parse_votes("t").alias("v")).collect()
    for r in rows:
        assert r.p == expected_price(r.t, False), r
        assert r.pt == expected_price(r.t, True), r
        assert r.v == expected_votes(r.t), r
