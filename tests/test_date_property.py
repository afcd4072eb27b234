"""The period reader against Python's calendar on generated near-dates."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerflow.functions import date_from_text


def reference(text: str) -> dt.date | None:
    """Exactly four ASCII digits, '-', two digits, '-', two digits, naming a real day."""
    if len(text) != 10 or text[4] != "-" or text[7] != "-":
        return None
    digits = text[:4] + text[5:7] + text[8:]
    if not all("0" <= ch <= "9" for ch in digits):
        return None
    try:
        return dt.date(int(text[:4]), int(text[5:7]), int(text[8:]))
    except ValueError:
        return None


dates = st.builds(
    lambda y, m, d: f"{y:04d}-{m:02d}-{d:02d}",
    st.integers(1000, 9999),
    st.integers(0, 13),
    st.integers(0, 32),
)
noise = st.text(alphabet="0123456789-/ T:١", max_size=12)
texts = dates | noise | dates.map(lambda s: " " + s) | dates.map(lambda s: s.replace("-", "/", 1)) | dates.map(lambda s: s[:-1])


@settings(max_examples=4, deadline=None)
@given(st.lists(texts, min_size=300, max_size=300))
def test_date_reader_matches_reference(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = {r.t: r.d for r in df.select("t", date_from_text("t").alias("d")).collect()}
    for v in values:
        assert got[v] == reference(v), v
