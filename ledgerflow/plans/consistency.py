"""Checks of statements against themselves: account trees, opening balances, and amounts in the wrong unit."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow import ledger
from ledgerflow.functions import decimal_from_text, quarter_index
from ledgerflow.operators.indicators import account_class
from ledgerflow.plans.refining import bronze_rows, checked_silver, silver_rows


def account_tree_check(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Each parent account's balance against the sum of the accounts directly below it."""
    return parent_totals(silver_rows(spark, tables_dir, as_of))


def parent_totals(silver: DataFrame) -> DataFrame:
    """One row for each account of a statement that has accounts below it.

    An account's parent is the one with the longest code that begins its own. Every account looks for
    the few beginnings of its code among those of its statement, so no pairs of accounts are formed.
    """
    code, place = F.col("account_code"), [*ledger.GOLD_KEY, "account_code"]
    lengths = F.when(F.length(code) > 1, F.sequence(F.lit(1), F.length(code) - 1))
    starts = silver.select(*ledger.GOLD_KEY, code.alias("child"), F.col("closing_balance").alias("amount"), F.explode(lengths).alias("length"))
    starts = starts.withColumn("account_code", F.substring("child", F.lit(1), F.col("length")))
    found = starts.join(silver.select(*place), place, "left_semi")
    nearest = found.groupBy(*ledger.GOLD_KEY, "child").agg(F.max_by(F.struct("account_code", "amount"), "length").alias("parent"))
    totals = nearest.groupBy(*ledger.GOLD_KEY, F.col("parent.account_code").alias("account_code")).agg(
        F.count(F.lit(1)).alias("children"), F.sum("parent.amount").cast("decimal(28,2)").alias("children_total")
    )
    return silver.select(*place, "closing_balance").join(totals, place).withColumn(
        "difference", (F.col("closing_balance") - F.col("children_total")).cast("decimal(29,2)")
    )


def opening_balance_check(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """How often accounts open a quarter with another balance than they closed the quarter before."""
    bronze = bronze_rows(spark, tables_dir).withColumn("_opening", decimal_from_text("VL_SALDO_INICIAL"))
    return opening_breaks(checked_silver(bronze, as_of, {"opening_balance": "_opening"}))


def opening_breaks(silver: DataFrame) -> DataFrame:
    """Compared rows and breaks per operator, quarter and account class; ``silver`` also has ``opening_balance``.

    The balance before is the latest one in the calendar quarter just before; a missing quarter isn't bridged.
    """
    account = Window.partitionBy("entity_id", "account_code").orderBy(quarter_index("period_date"))
    before = F.max_by("closing_balance", "period_date").over(account.rangeBetween(-1, -1))
    gap = F.col("opening_balance") - F.col("before")
    compared = silver.withColumn("before", before).where("opening_balance is not null and before is not null")
    return compared.groupBy(*ledger.GOLD_KEY, account_class().alias("account_class")).agg(
        F.count(F.lit(1)).alias("compared"),
        F.count_if(gap != 0).alias("breaks"),
        F.sum(gap).cast("decimal(29,2)").alias("difference"),
    )


def suspect_balances(
    spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None, factor: float = 100
) -> DataFrame:
    """Balances probably filed in the wrong unit: ``factor`` times what the operator usually reports for the account, or a fraction of it."""
    return unusual_balances(silver_rows(spark, tables_dir, as_of), factor)


def unusual_balances(silver: DataFrame, factor: float = 100) -> DataFrame:
    """Rows whose absolute balance is at least ``factor`` times the account's median, or at most the median divided by it.

    Zero balances don't count, nor do accounts with fewer than three others.
    """
    account = Window.partitionBy("entity_id", "account_code")
    size = F.abs("closing_balance").cast("double")
    rows = silver.where("closing_balance <> 0").withColumns(
        {"typical": F.median(size).over(account), "reported": F.count(F.lit(1)).over(account)}
    )
    typical = F.col("typical")
    odd = (size >= factor * typical) | (size <= typical / factor)
    return rows.where((F.col("reported") >= 3) & odd).select(
        *ledger.GOLD_KEY, "account_code", "closing_balance", "_source_file", "typical", (size / typical).alias("ratio")
    )
