"""Random inputs checked against plain-Python statements of the same rules."""

from __future__ import annotations

import re
from decimal import Decimal, InvalidOperation

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from kassa.functions.amounts import amount_cents, normalize_amount, parse_amount
from kassa.operators.rules import Rule, RuleSet

ALPHABET = "aAbB%_ .,-\\xX"
text = st.text(alphabet=ALPHABET, max_size=8)


def like_ignoring_case(value: str | None, pattern: str) -> bool | None:
    """Whole-value match: '%' any run, '_' one character, everything else literal."""
    if value is None:
        return None
    body = "".join(".*" if c == "%" else "." if c == "_" else re.escape(c) for c in pattern)
    return re.fullmatch(body, value, flags=re.DOTALL | re.IGNORECASE) is not None


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(patterns=st.lists(text, min_size=1, max_size=4), values=st.lists(st.one_of(st.none(), text), min_size=1, max_size=12))
def test_pattern_cascade_matches_brute_force(spark, patterns, values):
    rules = RuleSet(Rule(10 * (i + 1), "description", "ilike", p, f"c{i}") for i, p in enumerate(patterns))
    df = spark.createDataFrame([(None, None, v, None) for v in values],
                               "raw_category string, sender_or_recipient string, description string, amount decimal(18,3)")
    got = [r.category for r in rules.apply(df, fallback=None).collect()]
    expected = []
    for v in values:
        hit = next((f"c{i}" for i, p in enumerate(patterns) if like_ignoring_case(v, p)), None)
        expected.append(hit)
    assert got == expected


amount_text = st.one_of(
    st.none(),
    st.just(""),
    st.from_regex(r"-?[0-9]{1,3}(\.[0-9]{3}){0,3},[0-9]{2}", fullmatch=True),
    st.from_regex(r"-?[0-9]{1,6}\.[0-9]{2}", fullmatch=True),
    st.from_regex(r"-?[0-9]{1,4},[0-9]{3}", fullmatch=True),
)


def cents_by_hand(text: str | None):
    if text is None or text == "":
        return None
    normalized = text.replace(".", "").replace(",", ".")
    try:
        value = Decimal(normalized).quantize(Decimal("0.001"))
    except InvalidOperation:
        return "error"
    hundred = value * 100
    return int(hundred.quantize(Decimal("1"), rounding="ROUND_HALF_UP"))


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(amount_text, min_size=1, max_size=15))
def test_amounts_match_brute_force(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "amount string")
    rows = df.select(
        normalize_amount("amount").alias("n"), amount_cents(parse_amount(normalize_amount("amount"))).alias("c")
    ).collect()
    for v, r in zip(values, rows):
        assert r.n == (None if v is None else v.replace(".", "").replace(",", "."))
        assert r.c == cents_by_hand(v)
