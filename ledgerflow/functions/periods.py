"""Reporting periods: a year and a quarter, labelled like ``1T2024``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow.functions._col import as_col

# Quarterly statements are published from this year on.
FIRST_YEAR = 2010


def period_problem(year: Column | str, quarter: Column | str, first_year: int = FIRST_YEAR) -> Column:
    """Why a requested period is rejected, or NULL when it is valid.

    The first that applies of ``missing`` (year or quarter NULL),
    ``bad_quarter`` (quarter outside 1..4) and ``too_early`` (year before the
    first published year). There is no upper bound on the year.
    """
    y, q = as_col(year), as_col(quarter)
    return (
        F.when(y.isNull() | q.isNull(), F.lit("missing"))
        .when(~q.between(1, 4), F.lit("bad_quarter"))
        .when(y < first_year, F.lit("too_early"))
    )


def period_label(year: Column | str, quarter: Column | str) -> Column:
    """``<quarter>T<year>`` without padding, e.g. ``1T2024``."""
    return F.format_string("%dT%d", as_col(quarter), as_col(year))


def archive_location(base: str, year: Column | str, quarter: Column | str) -> Column:
    """Where a period's archive is published: ``<base>/<year>/<label>.zip``."""
    return F.concat(
        F.lit(base.rstrip("/") + "/"),
        as_col(year).cast("string"),
        F.lit("/"),
        period_label(year, quarter),
        F.lit(".zip"),
    )


def quarter_index(date: Column | str) -> Column:
    """Quarters since year 0 of a date: consecutive quarters differ by one."""
    d = as_col(date)
    return F.year(d) * 4 + F.quarter(d) - 1
