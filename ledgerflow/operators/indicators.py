"""Revenue, expense, net result and margin per operator and period."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow import ledger
from ledgerflow.functions import margin_pct


def account_class(code: str = "account_code"):
    """The account class: the code's first character."""
    return F.substring(F.col(code), 1, 1)


def class_sums(
    silver: DataFrame,
    keys: list[str] | None = None,
    classes: dict[str, str] | None = None,
    code: str = "account_code",
    amount: str = "closing_balance",
    count_as: str | None = None,
) -> DataFrame:
    """One row per key with a row in any of the classes; one sum per class, and their number as ``count_as``.

    A class with no rows sums to 0, not NULL. Parent and child accounts are
    both added. The filter uses ``startswith``, which Parquet can push down.
    """
    keys = keys or ledger.GOLD_KEY
    classes = classes or ledger.INDICATOR_CLASSES
    in_classes = F.lit(False)
    for prefix in classes.values():
        in_classes = in_classes | F.col(code).startswith(prefix)
    sums = [
        F.sum(F.when(account_class(code) == prefix, F.col(amount)).otherwise(F.lit(0)))
        .cast("decimal(28,2)")
        .alias(name)
        for name, prefix in classes.items()
    ]
    if count_as:
        sums.append(F.count(F.lit(1)).alias(count_as))
    return silver.where(in_classes).groupBy(*keys).agg(*sums)


def with_result_and_margin(df: DataFrame, revenue: str = "revenue", expense: str = "expense") -> DataFrame:
    return df.withColumn("net_result", (F.col(revenue) - F.col(expense)).cast("decimal(29,2)")).withColumn(
        "margin_pct", margin_pct("net_result", revenue)
    )


def gold_indicators(silver: DataFrame) -> DataFrame:
    """The gold table: entity_id, period_date, revenue, expense, net_result, margin_pct."""
    return with_result_and_margin(class_sums(silver)).select(
        *ledger.GOLD_KEY, "revenue", "expense", "net_result", "margin_pct"
    )
