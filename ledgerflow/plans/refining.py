"""Typing, deduplication, quality gates and indicators over the bronze ledger."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow import ledger
from ledgerflow.errors import QualityGateError
from ledgerflow.functions import date_from_text, decimal_from_text
from ledgerflow.operators.conform import conform
from ledgerflow.operators.indicators import gold_indicators
from ledgerflow.operators.quality import keep_valid, metrics_payload, rule_totals, totals_by_rule
from ledgerflow.operators.refine import first_arrivals, flagged_survivors
from ledgerflow.sources.tables import read_table
from ledgerflow.streaming.layers import SILVER_TABLE, Layers
from ledgerflow.streaming.refresh import refresh_gold
from ledgerflow.streaming.silver import refine_batch
from ledgerflow.workspace import new_workspace


def bronze_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ledger_rows")


def conform_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every bronze row typed: text kept as is, period as date, balance as decimal(18,2)."""
    return conform(bronze_rows(spark, tables_dir))


def balance_text_decimal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct balance text with the amount it reads as and its row count.

    The text is grouped first, so the parse runs once per distinct value.
    """
    texts = (
        bronze_rows(spark, tables_dir)
        .where(F.col("VL_SALDO_FINAL").isNotNull())
        .groupBy(F.col("VL_SALDO_FINAL").alias("text"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return texts.select("text", decimal_from_text("text").alias("amount"), "rows")


def period_text_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct period text with the date it reads as (strict yyyy-MM-dd)."""
    texts = (
        bronze_rows(spark, tables_dir)
        .where(F.col("DATA").isNotNull())
        .groupBy(F.col("DATA").alias("text"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return texts.select("text", date_from_text("text").alias("period_date"), "rows")


def dedup_business_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed row per business key, the first arrival, with the key's row count."""
    return first_arrivals(bronze_rows(spark, tables_dir), count_as="rows")


def quality_rule_flags(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """The four rule flags of every surviving row."""
    flagged = flagged_survivors(bronze_rows(spark, tables_dir), as_of)
    return flagged.select(*ledger.BUSINESS_KEY, *[r.name for r in ledger.rules(as_of)])


def quality_drop_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Survivors passing every drop rule; the fail rule is not checked here."""
    rules = ledger.rules()
    return keep_valid(flagged_survivors(bronze_rows(spark, tables_dir)), rules).select(*ledger.SILVER_COLUMNS)


def fail_gate_summary(flagged: DataFrame, rule: str = "period_plausible") -> DataFrame:
    """checked, violations, earliest and latest violating period, aborts."""
    bad = ~F.col(rule)
    return flagged.agg(
        F.count(F.lit(1)).alias("checked"),
        F.count_if(bad).alias("violations"),
        F.min(F.when(bad, F.col("period_date"))).alias("earliest"),
        F.max(F.when(bad, F.col("period_date"))).alias("latest"),
    ).withColumn("aborts", F.col("violations") > 0)


def quality_fail_gate(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Whether a refresh must abort: survivors with a missing or implausible period."""
    return fail_gate_summary(flagged_survivors(bronze_rows(spark, tables_dir), as_of))


def quality_rule_metrics(
    spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None, root: str | None = None
) -> DataFrame:
    """Passed and failed counts per rule over the survivors, from one aggregate.

    The counts are also appended as one event to the log of the deployment in
    ``root``, or of a new one.
    """
    rules = ledger.rules(as_of)
    counted = rule_totals(flagged_survivors(bronze_rows(spark, tables_dir), as_of), rules)
    totals = spark.createDataFrame([counted.first()], counted.schema)
    now = dt.datetime.now(dt.timezone.utc)
    batch_id = int(now.timestamp() * 1_000_000)
    event = totals.select(
        F.lit(now).cast("timestamp").alias("timestamp"),
        F.lit(batch_id).cast("bigint").alias("batch_id"),
        metrics_payload(rules).alias("details"),
    )
    Layers(spark, root or new_workspace(spark, "metrics")).write_events(event, SILVER_TABLE, batch_id)
    return totals_by_rule(totals, rules)


def checked_silver(
    bronze: DataFrame, as_of: dt.date | str | None = None, extra: dict[str, str] | None = None
) -> DataFrame:
    """The rows that silver has for ``bronze``, for readers: nothing is written.

    ``extra`` adds further columns of ``bronze`` under new names; of rows that are tied as the first
    arrival, the one with the least values there counts, NULLs last. Raises ``QualityGateError`` when a survivor fails the fail rule, as the
    refinement does.
    """
    rules = ledger.rules(as_of)
    flagged = flagged_survivors(bronze, as_of, extra)
    totals = rule_totals(flagged, rules).first()
    for rule in rules:
        if rule.action == "fail" and totals[f"failed_{rule.name}"]:
            raise QualityGateError(rule.name, totals[f"failed_{rule.name}"], totals["input_rows"])
    return keep_valid(flagged, rules).select(*ledger.SILVER_COLUMNS, *(extra or {}))


def silver_rows(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Silver's rows for the whole bronze ledger, computed without writing tables."""
    return checked_silver(bronze_rows(spark, tables_dir), as_of)


def gold_rows(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Gold's rows for the whole bronze ledger, computed without writing tables."""
    return gold_indicators(silver_rows(spark, tables_dir, as_of))


def refine_into(layers: Layers, bronze: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Refine a whole bronze table as one batch into ``layers``; return silver.

    Raises ``QualityGateError`` without writing silver when a survivor fails
    the fail rule.
    """
    refine_batch(layers, bronze, as_of=as_of, per_run=False, batch_id=0)
    return layers.silver()


def silver_of(spark: SparkSession, bronze: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Silver for a bronze DataFrame, written to a fresh workspace."""
    return refine_into(Layers(spark, new_workspace(spark, "silver")), bronze, as_of)


def silver_refine(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Silver from the whole bronze ledger: typed, first arrivals, drop rules, fail gate."""
    return silver_of(spark, bronze_rows(spark, tables_dir), as_of)


def indicators_from(spark: SparkSession, bronze: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Write silver, then overwrite gold with the indicators; return gold."""
    layers = Layers(spark, new_workspace(spark, "gold"))
    refine_into(layers, bronze, as_of)
    return refresh_gold(layers)


def ledger_indicators(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Revenue, expense, net result and margin per operator and quarter (the gold table)."""
    return indicators_from(spark, bronze_rows(spark, tables_dir), as_of)


def gold_as_of(
    spark: SparkSession,
    tables_dir: str,
    at: dt.datetime | str | None = None,
    as_of: dt.date | str | None = None,
) -> DataFrame:
    """Gold as it stood at ``at``: only bronze rows taken in by then count.

    Without ``at`` every row counts, which is the current gold.
    """
    bronze = bronze_rows(spark, tables_dir)
    if at is not None:
        bronze = bronze.where(F.col("_ingested_at") <= F.lit(at).cast("timestamp"))
    return gold_indicators(checked_silver(bronze, as_of))


def silver_change_feed(
    spark: SparkSession,
    tables_dir: str,
    since: dt.datetime | str | None = None,
    as_of: dt.date | str | None = None,
) -> DataFrame:
    """Silver rows admitted after ``since``; silver only appends, so changes are inserts.

    Without ``since`` the feed starts at the beginning.
    """
    silver = silver_rows(spark, tables_dir, as_of)
    if since is None:
        return silver
    return silver.where(F.col("_ingested_at") > F.lit(since).cast("timestamp"))
