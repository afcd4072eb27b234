"""Indicator arithmetic on exact decimals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow.functions._col import as_col


def margin_pct(net: Column | str, revenue: Column | str, result_type: str = "decimal(35,2)") -> Column:
    """Net result as a percentage of revenue, NULL when revenue is zero.

    The magnitude is rounded in three stages, each half away from zero: the
    ratio to 9 places, the percentage to 6, then the result to 2; the sign is
    that of net times revenue. Both operands are held as ``decimal(29,2)`` so
    that Spark's decimal division keeps exactly 9 places whatever the input
    precision; a value needing more than 27 integer digits gives NULL.
    """
    n = as_col(net).try_cast("decimal(29,2)")
    r = as_col(revenue).try_cast("decimal(29,2)")
    ratio = F.round(F.abs(n) / F.abs(r), 9)
    pct = F.round(F.round(ratio * F.lit(100), 6), 2)
    signed = F.when((n < 0) != (r < 0), -pct).otherwise(pct)
    return F.when(r != 0, signed).cast(result_type)
