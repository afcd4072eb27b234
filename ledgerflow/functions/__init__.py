"""Column expressions: every function returns a native Spark ``Column``."""

from ledgerflow.functions.text import (
    all_ascii_digits,
    date_from_text,
    decimal_from_text,
    only_digits,
)
from ledgerflow.functions.periods import (
    archive_location,
    period_label,
    period_problem,
    quarter_index,
)
from ledgerflow.functions.arithmetic import margin_pct
from ledgerflow.functions.encoding import (
    latin1_bytes_as_utf8,
    multibyte_chars,
    utc_date,
)

__all__ = [
    "all_ascii_digits",
    "date_from_text",
    "decimal_from_text",
    "only_digits",
    "archive_location",
    "period_label",
    "period_problem",
    "quarter_index",
    "margin_pct",
    "latin1_bytes_as_utf8",
    "multibyte_chars",
    "utc_date",
]
