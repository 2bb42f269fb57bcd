"""The number parser against a brute-force Python statement of the same rule, on generated text."""

import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orderstar.functions.numbers import parse_decimal, parse_whole

PLAIN = re.compile(r"^[ \t\n\x0b\f\r]*([+-]?[0-9]+(?:\.[0-9]+)?)[ \t\n\x0b\f\r]*$")


def expected_decimal(text, precision=10, scale=2):
    m = PLAIN.match(text)
    if not m:
        return None
    try:
        value = Decimal(m.group(1)).quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return value if abs(value) < Decimal(10) ** (precision - scale) else None


def expected_whole(text):
    m = PLAIN.match(text)
    if not m:
        return None
    value = int(Decimal(m.group(1)).quantize(Decimal(1), rounding=ROUND_HALF_UP))
    return value if -(2**63) <= value < 2**63 and len(m.group(1).split(".")[0].lstrip("+-")) <= 38 else None


number_like = st.text(alphabet="0123456789+-.,e $\t−", min_size=0, max_size=14)
plain_numbers = st.builds(
    lambda sign, whole, frac, pad: f"{pad}{sign}{whole}{('.' + frac) if frac else ''}{pad}",
    st.sampled_from(["", "+", "-"]),
    st.text(alphabet="0123456789", min_size=1, max_size=10),
    st.text(alphabet="0123456789", max_size=4),
    st.sampled_from(["", " ", "  "]),
)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.one_of(number_like, plain_numbers), min_size=200, max_size=200))
def test_parser_matches_the_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    rows = df.select("s", parse_decimal(F.col("s"), 10, 2).alias("d"), parse_whole(F.col("s")).alias("q")).collect()
    for r in rows:
        assert r.d == expected_decimal(r.s), r.s
        assert r.q == expected_whole(r.s), r.s
