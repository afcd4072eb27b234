"""The accounting-statement ledger: column spec, business key, rules and classes.

This module is configuration only. The generic operators in
``ledgerflow.operators`` take these values as parameters, so another feed with
other columns or rules reuses them unchanged.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow.functions import all_ascii_digits, date_from_text, decimal_from_text
from ledgerflow.functions._col import as_col
from ledgerflow.operators.quality import Rule

# Columns of the delimited files as published, in their usual order.
BRONZE_COLUMNS = [
    "REG_ANS",
    "DATA",
    "CD_CONTA_CONTABIL",
    "DESCRICAO",
    "VL_SALDO_INICIAL",
    "VL_SALDO_FINAL",
]
LINEAGE_COLUMNS = ["_source_file", "_ingested_at"]

# Silver columns and how each is read from a bronze column.
SILVER_SPEC: list[tuple[str, str, str]] = [
    # (silver name, bronze column, reader)
    ("entity_id", "REG_ANS", "text"),
    ("period_date", "DATA", "date"),
    ("account_code", "CD_CONTA_CONTABIL", "text"),
    ("account_name", "DESCRICAO", "text"),
    ("closing_balance", "VL_SALDO_FINAL", "amount"),
]
SILVER_COLUMNS = [name for name, _, _ in SILVER_SPEC] + LINEAGE_COLUMNS

# One silver row per operator, account and period.
BUSINESS_KEY = ["entity_id", "period_date", "account_code"]

# First arrival wins; ties go to the smallest file, balance and name, NULLs last.
ARRIVAL_ORDER = ["_ingested_at", "_source_file", "closing_balance", "account_name"]

# Account classes: the first character of the account code.
REVENUE_CLASS = "3"
EXPENSE_CLASS = "4"
INDICATOR_CLASSES = {"revenue": REVENUE_CLASS, "expense": EXPENSE_CLASS}

# Earliest plausible reporting period.
FIRST_PERIOD = dt.date(2010, 1, 1)

GOLD_KEY = ["entity_id", "period_date"]


def readers() -> dict[str, object]:
    return {
        "text": lambda c: as_col(c).cast("string"),
        "date": date_from_text,
        "amount": decimal_from_text,
    }


def as_of_column(as_of: dt.date | str | None) -> Column:
    """The last plausible period date: a given date, or today's date."""
    if as_of is None:
        return F.current_date()
    return F.lit(as_of).cast("date") if isinstance(as_of, str) else F.lit(as_of)


def rules(as_of: dt.date | str | None = None) -> list[Rule]:
    """The four silver rules: three drop rules and one fail rule."""
    return [
        Rule("entity_id_valid", "drop", all_ascii_digits("entity_id")),
        Rule("account_present", "drop", F.col("account_code").isNotNull()),
        Rule("balance_numeric", "drop", F.col("closing_balance").isNotNull()),
        Rule(
            "period_plausible",
            "fail",
            F.col("period_date").between(F.lit(FIRST_PERIOD), as_of_column(as_of)),
        ),
    ]


def drop_rule_names() -> list[str]:
    return [r.name for r in rules() if r.action == "drop"]
