"""Round trip: rows written in the publishers' dialect read back field for field."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerflow.sources.delimited import parse_files

COLUMNS = ["A", "B", "C"]

# Text fields that may hold separators, quotes, blanks and accented letters.
fields = st.one_of(
    st.none(),
    st.text(alphabet='ab ;"çãé0-,', min_size=1, max_size=8),
)


def encode(value: str | None, quote_all: bool) -> str:
    if value is None:
        return ""
    if quote_all or any(ch in value for ch in ';"') or value != value.strip() or value == "":
        return '"' + value.replace('"', '""') + '"'
    return value


@settings(max_examples=12, deadline=None)
@given(
    st.lists(st.tuples(fields, fields, fields), min_size=1, max_size=60),
    st.booleans(),
    st.sampled_from(["\n", "\r\n"]),
)
def test_round_trip(spark, rows, quote_all, newline):
    header = ";".join(encode(c, quote_all) for c in COLUMNS)
    lines = [header] + [";".join(encode(v, quote_all) for v in row) for row in rows]
    # a line of only empty fields would still be a record; blank lines are skipped
    content = (newline.join(lines) + newline).encode("iso-8859-1")
    df = spark.createDataFrame([("/t/x.csv", bytearray(content))], "path string, content binary")
    got = sorted(
        (r.line_no, r.A, r.B, r.C) for r in parse_files(df, keep=["path"], line_no="line_no").collect()
    )
    expected = [(i + 1, *row) for i, row in enumerate(rows)]
    assert got == expected
