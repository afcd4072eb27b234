"""The amount reader against Python's decimal module on generated text."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal, InvalidOperation, localcontext

from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerflow.functions import decimal_from_text

LIMIT = Decimal(10) ** 16


def reference(text: str) -> Decimal | None:
    """Every comma a point, spaces ignored, a finite number under 10^16, half away from zero."""
    candidate = text.replace(",", ".").strip(" ")
    if not candidate or candidate != candidate.strip():
        return None
    try:
        value = Decimal(candidate)
    except InvalidOperation:
        return None
    if not value.is_finite():
        return None
    if value.copy_abs() >= LIMIT:
        return None
    with localcontext() as ctx:
        ctx.prec = 200
        rounded = value.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return rounded if abs(rounded) < LIMIT else None


texts = st.text(alphabet="0123456789,.eE+- ", max_size=14) | st.from_regex(r"\A ?-?[0-9]{1,18}(,[0-9]{1,4})?(e-?[0-9])? ?\Z")


@settings(max_examples=4, deadline=None)
@given(st.lists(texts, min_size=300, max_size=300))
def test_amount_reader_matches_reference(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = {r.t: r.a for r in df.select("t", decimal_from_text("t").alias("a")).collect()}
    for v in values:
        assert got[v] == reference(v), v
