"""Tracing bad, late and repeated deliveries back to bronze rows and files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow import ledger
from ledgerflow.functions import (
    all_ascii_digits,
    date_from_text,
    latin1_bytes_as_utf8,
    multibyte_chars,
    only_digits,
    utc_date,
)
from ledgerflow.operators.conform import conform
from ledgerflow.operators.dedup import grouped_by_key
from ledgerflow.operators.quality import failed_drop_rules, keep_valid, passes_drop_rules, with_flags
from ledgerflow.operators.refine import first_arrivals, flagged_survivors
from ledgerflow.plans.refining import bronze_rows

KEY = ledger.BUSINESS_KEY


def conflicting_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys delivered with two or more balances: the balance kept and the latest one ignored.

    One aggregate per key yields the count, the distinct balances, the first
    arrival (minimum of the arrival order, NULLs last) and the latest delivery
    (maximum, NULLs lowest).
    """
    typed = conform(bronze_rows(spark, tables_dir))
    nulls_last = [x for c in ledger.ARRIVAL_ORDER for x in (F.col(c).isNull(), F.col(c))]
    first = F.min(F.struct(*nulls_last, F.col("closing_balance").alias("bal")))
    latest = F.max(F.struct("_ingested_at", "_source_file", F.col("closing_balance").alias("bal")))
    per_key = grouped_by_key(typed, KEY).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("closing_balance").alias("balances"),
        first.getField("bal").alias("kept_balance"),
        latest.getField("bal").alias("latest_balance"),
    )
    return per_key.where(F.col("balances") >= 2)


def exact_duplicate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source file, rows that repeat an earlier row exactly (all columns, NULLs equal)."""
    bronze = bronze_rows(spark, tables_dir)
    per_row = grouped_by_key(bronze, bronze.columns).agg(F.count(F.lit(1)).alias("n"))
    per_file = per_row.groupBy("_source_file").agg(
        F.sum("n").alias("rows"), (F.sum("n") - F.count(F.lit(1))).alias("repeated_rows")
    )
    return per_file.where(F.col("repeated_rows") > 0)


def dropped_rows_with_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Survivors removed by the drop rules, with the rules failed and the raw balance text."""
    rules = ledger.rules()
    flagged = flagged_survivors(bronze_rows(spark, tables_dir), extra={"raw_balance": "VL_SALDO_FINAL"})
    return flagged.where(~passes_drop_rules(rules)).select(
        *KEY,
        "account_name",
        "raw_balance",
        "_source_file",
        "_ingested_at",
        failed_drop_rules(rules).alias("failed_rules"),
    )


def rule_failures_by_file(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Per source file of the survivors and rule: survivors and failures (failures only)."""
    rules = ledger.rules(as_of)
    flagged = flagged_survivors(bronze_rows(spark, tables_dir), as_of)
    per_file = flagged.groupBy("_source_file").agg(
        F.count(F.lit(1)).alias("survivors"),
        *[F.count_if(~F.col(r.name)).alias(r.name) for r in rules],
    )
    long = per_file.select(
        "_source_file",
        "survivors",
        F.inline(F.array(*[F.struct(F.lit(r.name).alias("rule"), F.col(r.name).alias("failed")) for r in rules])),
    )
    return long.where(F.col("failed") > 0).select("_source_file", "rule", "survivors", "failed")


def blocked_valid_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys whose invalid first arrival blocked a later clean delivery from silver."""
    rules = [r for r in ledger.rules() if r.action == "drop"]
    typed = with_flags(conform(bronze_rows(spark, tables_dir)), rules)
    clean = passes_drop_rules(rules)
    nulls_last = [x for c in ledger.ARRIVAL_ORDER for x in (F.col(c).isNull(), F.col(c))]
    first = F.min(F.struct(*nulls_last, F.struct(*[F.col(r.name) for r in rules]).alias("flags")))
    per_key = grouped_by_key(typed, KEY).agg(
        first.getField("flags").alias("flags"),
        F.count_if(clean).alias("clean_rows"),
        F.min(F.when(clean, F.col("_ingested_at"))).alias("first_clean_at"),
    )
    survivor_clean = F.lit(True)
    for r in rules:
        survivor_clean = survivor_clean & F.col(f"flags.{r.name}")
    names = [F.when(~F.col(f"flags.{r.name}"), F.lit(r.name)) for r in rules]
    return per_key.where(~survivor_clean & (F.col("clean_rows") > 0)).select(
        *KEY,
        F.filter(F.array(*names), lambda x: x.isNotNull()).alias("failed_rules"),
        "clean_rows",
        "first_clean_at",
    )


def bronze_silver_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source file: bronze rows, survivors, dropped survivors and silver rows."""
    bronze = bronze_rows(spark, tables_dir)
    rules = ledger.rules()
    survivors = with_flags(first_arrivals(bronze), rules)
    per_survivor_file = survivors.groupBy("_source_file").agg(
        F.count(F.lit(1)).alias("survivors"), F.count_if(~passes_drop_rules(rules)).alias("dropped")
    )
    per_file = bronze.groupBy("_source_file").agg(F.count(F.lit(1)).alias("bronze_rows"))
    joined = per_file.join(per_survivor_file, "_source_file", "left")
    return joined.select(
        "_source_file",
        "bronze_rows",
        F.coalesce("survivors", F.lit(0)).cast("bigint").alias("survivors"),
        F.coalesce("dropped", F.lit(0)).cast("bigint").alias("dropped"),
        (F.coalesce("survivors", F.lit(0)) - F.coalesce("dropped", F.lit(0))).cast("bigint").alias("silver_rows"),
    )


def intake_lag_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source file: intake time, periods reported and whole days from the latest period to intake."""
    bronze = bronze_rows(spark, tables_dir).select(
        "_source_file", "_ingested_at", date_from_text("DATA").alias("period_date")
    )
    per_file = bronze.groupBy("_source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("_ingested_at").alias("ingested_at"),
        F.min("period_date").alias("earliest_period"),
        F.max("period_date").alias("latest_period"),
    )
    return per_file.withColumn(
        "lag_days", F.datediff(utc_date("ingested_at"), F.col("latest_period")).cast("int")
    )


def misdecoded_account_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account names that are UTF-8 text read as Latin-1, with their repair and row count."""
    names = (
        bronze_rows(spark, tables_dir)
        .where(F.col("DESCRICAO").isNotNull())
        .groupBy(F.col("DESCRICAO").alias("account_name"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    repaired = names.withColumn("repaired", latin1_bytes_as_utf8("account_name"))
    return repaired.where(F.col("repaired").isNotNull() & (multibyte_chars("repaired") > 0)).select(
        "account_name", "repaired", "rows"
    )


def invalid_operator_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Operator codes failing the digits rule, their row counts and the digits they hold.

    ``entities_with_digits`` tells whether the digits alone are a code that
    occurs; it is a join between two aggregates (distinct bad codes and
    distinct codes), never a scan per code.
    """
    codes = (
        bronze_rows(spark, tables_dir)
        .where(F.col("REG_ANS").isNotNull())
        .groupBy(F.col("REG_ANS").alias("code"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    bad = codes.where(~all_ascii_digits("code")).withColumn("digits", only_digits("code"))
    known = codes.select(F.col("code").alias("digits"), F.lit(1).alias("entities_with_digits"))
    return bad.join(known, "digits", "left").select(
        "code", "rows", "digits", F.coalesce("entities_with_digits", F.lit(0)).cast("int").alias("entities_with_digits")
    )


def restatement_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct balance delivered for keys delivered with more than one balance.

    One row per key and balance: how often and when it arrived, and whether it
    is the balance silver kept (the first arrival, if it passes the drop rules). Built from two aggregates
    joined on the key, so a key's deliveries are never paired with each other.
    """
    typed = conform(bronze_rows(spark, tables_dir))
    per_balance = typed.where(F.col("closing_balance").isNotNull()).groupBy(*KEY, "closing_balance").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min("_ingested_at").alias("first_at"),
        F.max("_ingested_at").alias("last_at"),
    )
    restated = per_balance.groupBy(*KEY).agg(F.count(F.lit(1)).alias("_balances")).where(F.col("_balances") >= 2)
    silver = keep_valid(flagged_survivors(bronze_rows(spark, tables_dir)), ledger.rules())
    kept = silver.select(*KEY, F.col("closing_balance").alias("_kept"))
    joined = per_balance.join(restated, [per_balance[k].eqNullSafe(restated[k]) for k in KEY], "left_semi")
    with_kept = joined.join(kept, [joined[k].eqNullSafe(kept[k]) for k in KEY], "left").select(
        *[joined[k] for k in KEY],
        joined["closing_balance"],
        "deliveries",
        "first_at",
        "last_at",
        F.coalesce(joined["closing_balance"] == F.col("_kept"), F.lit(False)).alias("kept"),
    )
    return with_kept


def late_restatements(spark: SparkSession, tables_dir: str, days: int = 365) -> DataFrame:
    """Per operator, re-deliveries of already-filed keys arriving more than ``days`` after their period.

    A row counts when its key had a row in an earlier intake run and its own
    intake is more than ``days`` days (UTC calendar) after its period. Equal
    deliveries are counted before the shuffle; each is then compared with its
    key's first intake and kept balance through a window over the key.
    """
    typed = conform(bronze_rows(spark, tables_dir)).where(F.col("period_date").isNotNull())
    by_key = Window.partitionBy(*KEY)
    nulls_last = [x for c in ledger.ARRIVAL_ORDER for x in (F.col(c).isNull(), F.col(c))]
    deliveries = typed.groupBy(*KEY, "_ingested_at", "closing_balance").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.min(F.struct(*nulls_last, F.col("closing_balance").alias("bal"))).alias("_arrival"),
    )
    rows = deliveries.withColumns(
        {
            "_first_at": F.min("_ingested_at").over(by_key),
            "_kept": F.min("_arrival").over(by_key).getField("bal"),
        }
    )
    late = rows.where(
        (F.col("_ingested_at") > F.col("_first_at"))
        & (F.datediff(utc_date("_ingested_at"), F.col("period_date")) > days)
    )
    return late.groupBy("entity_id").agg(
        F.sum("_rows").alias("late_rows"),
        F.count_distinct(F.struct("period_date", "account_code")).alias("keys"),
        F.sum(F.when(F.col("closing_balance").eqNullSafe(F.col("_kept")), 0).otherwise(F.col("_rows"))).alias(
            "changed_rows"
        ),
        F.max("_ingested_at").alias("last_at"),
    )
