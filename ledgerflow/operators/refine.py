"""Bronze to silver: type, keep the first arrival per key, apply the rules.

Rules apply to the deduplicated rows: an invalid first arrival takes its key
and is dropped, and a later valid row for that key is not admitted. A caller
who wants the opposite applies ``keep_valid`` before ``first_arrivals``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from ledgerflow import ledger
from ledgerflow.operators.conform import conform
from ledgerflow.operators.dedup import first_by_key
from ledgerflow.operators.quality import with_flags


def first_arrivals(bronze: DataFrame, count_as: str | None = None, extra: dict[str, str] | None = None) -> DataFrame:
    """Typed survivors: one row per business key, first by the arrival order."""
    typed = conform(bronze, extra=extra)
    return first_by_key(typed, ledger.BUSINESS_KEY, ledger.ARRIVAL_ORDER, count_as=count_as)


def flagged_survivors(
    bronze: DataFrame, as_of: dt.date | str | None = None, extra: dict[str, str] | None = None
) -> DataFrame:
    """Survivors with one boolean column per rule."""
    return with_flags(first_arrivals(bronze, extra=extra), ledger.rules(as_of))
