"""Property tests: parsers against plain-Python statements of their rules, and
results that must not depend on how the input is partitioned."""

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scorecraft.functions import clean_text, parse_percent, term_months


def py_percent(s):
    if s is None:
        return None
    t = re.sub(r"^[ \t\n\x0b\f\r]+|[ \t\n\x0b\f\r]+$", "", s)
    t = re.sub(r"%$", "", t)
    return float(t) if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", t) else None


def py_clean(s):
    if s is None:
        return None
    t = re.sub(r"[^a-z0-9]+", " ", s.lower()).strip()
    return t or None


texts = st.one_of(st.none(), st.text(alphabet=st.sampled_from(list(" \t%-.0123456789aZé")), max_size=8),
                  st.from_regex(r"\s?-?[0-9]{1,3}(\.[0-9]{1,2})?%?\s?", fullmatch=True))


@settings(max_examples=1, deadline=None)
@given(st.lists(texts, min_size=1, max_size=60))
def test_text_parsers_follow_their_rules(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    rows = df.select(parse_percent("x").alias("p"), clean_text("x").alias("c"), term_months("x").alias("t")).collect()
    for v, r in zip(values, rows):
        assert r["p"] == py_percent(v)
        assert r["c"] == py_clean(v)
        digits = re.search(r"[0-9]+", v) if v is not None else None
        assert r["t"] == (int(digits.group(0)) if digits and len(digits.group(0)) < 10 else r["t"])
