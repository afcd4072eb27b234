"""Loading and auditing history from the publisher's archives."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow import ledger
from ledgerflow.functions import is_delimited_name
from ledgerflow.operators.conform import conform
from ledgerflow.operators.dedup import first_by_key
from ledgerflow.operators.indicators import class_sums
from ledgerflow.operators.quality import keep_valid, with_flags
from ledgerflow.plans.acquisition import (
    as_intake_runs,
    matched_archives,
    member_lines,
    number_runs,
    report_problems,
    run_time,
    stored_entries,
    valid_periods,
)
from ledgerflow.plans.refining import silver_rows
from ledgerflow.sources.tables import read_table
from ledgerflow.streaming.layers import Layers
from ledgerflow.streaming.refresh import refresh_gold
from ledgerflow.streaming.silver import refine_batch
from ledgerflow.workspace import new_workspace

QUARTER = ["year", "quarter", "label"]


def backfill(
    layers: Layers, requests: DataFrame, archives: DataFrame, workspace: str, as_of: dt.date | str | None = None
) -> DataFrame:
    """Load the archives of all valid requested quarters into ``layers``, and report each quarter.

    A quarter that can't be acquired, or with a line that fails the fail rule, is set aside whole and
    doesn't stop the others. Its status says why: ``missing`` (no archive), ``unreadable`` (an archive doesn't
    open, or a delimited member can't be read whole), ``no_csv`` (an archive without a delimited member) or ``aborted``
    (an implausible period); the first that applies counts. Such quarters are also logged as problems under
    ``workspace``. The archives are expanded once. Loaded quarters enter silver in order of time, archive and member.

    Returns year, quarter, label, status, lines, and what the quarter added to silver: silver_rows, revenue and expense.
    """
    spark = layers.spark
    periods = valid_periods(requests).drop("suffix")
    found = matched_archives(valid_periods(requests), archives.select("path")).distinct()
    wanted = archives.join(found.select(F.col("archive_path").alias("path")), "path", "left_semi")
    entries = stored_entries(wanted, workspace)

    delimited = F.coalesce(is_delimited_name("member"), F.lit(False))
    per_archive = entries.groupBy("archive_path").agg(
        F.bool_or(~F.col("opened") | (delimited & F.col("content").isNull())).alias("unreadable"),
        (F.count_if(delimited) == 0).alias("no_csv"),
    )
    acquired = periods.join(found.join(per_archive, "archive_path"), QUARTER, "left").groupBy(*QUARTER).agg(
        F.when(F.count("archive_path") == 0, "missing")
        .when(F.bool_or("unreadable"), "unreadable")
        .when(F.bool_or("no_csv"), "no_csv")
        .alias("problem")
    )

    readable = found.join(acquired.where("problem is null"), QUARTER, "left_semi")
    lines = member_lines(entries.join(readable, "archive_path", "left_semi")).join(readable, "archive_path")
    lines.write.parquet(f"{workspace}/lines")
    lines = spark.read.parquet(f"{workspace}/lines")
    fail_rules = [rule for rule in ledger.rules(as_of) if rule.action == "fail"]
    flagged = with_flags(conform(lines, keep=QUARTER), fail_rules)
    bad = ~F.forall(F.array(*(F.col(rule.name) for rule in fail_rules)), lambda passed: passed)
    checked = flagged.groupBy(*QUARTER).agg(F.count("*").alias("lines"), F.count_if(bad).alias("bad"))
    status = F.coalesce("problem", F.when(F.col("bad") > 0, "aborted"), F.lit("loaded"))
    acquired.join(checked, QUARTER, "left").select(
        *QUARTER,
        status.alias("status"),
        F.when(F.col("problem").isNull(), F.coalesce("lines", F.lit(0))).cast("bigint").alias("lines"),
    ).write.parquet(f"{workspace}/quarters")
    quarters = spark.read.parquet(f"{workspace}/quarters")
    aside = quarters.where("status <> 'loaded'").select(F.col("label").alias("what"), F.col("status").alias("reason"))
    report_problems(aside, workspace)

    loaded = readable.join(quarters.where("status = 'loaded'"), QUARTER, "left_semi")
    runs = number_runs(loaded, ["year", "quarter", "archive_path"], workspace)
    start = dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    layers.stage_bronze(as_intake_runs(lines.drop(*QUARTER), runs, start))
    refine_batch(layers, layers.bronze().drop("load_id"), as_of=as_of, per_run=False, batch_id=0)
    refresh_gold(layers)
    # Each archive has an intake time of its own, which leads from silver's rows to their quarter.
    times = loaded.join(runs, "archive_path").select(*QUARTER, run_time(start).alias("_ingested_at"))
    silver = layers.silver().join(times, "_ingested_at")
    counts = silver.groupBy(*QUARTER).agg(F.count("*").alias("silver_rows"))
    sums = class_sums(silver, QUARTER)

    def or_zero(column: str, kind: str) -> Column:
        return F.coalesce(column, F.lit(0)).cast(kind).alias(column)

    return quarters.join(counts, QUARTER, "left").join(sums, QUARTER, "left").select(
        *QUARTER,
        "status",
        "lines",
        or_zero("silver_rows", "bigint"),
        or_zero("revenue", "decimal(28,2)"),
        or_zero("expense", "decimal(28,2)"),
    )


def quarter_backfill(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Requested quarters loaded from their archives; those that can't be are set aside and reported."""
    workspace = new_workspace(spark, "backfill")
    requests, archives = (read_table(spark, tables_dir, name) for name in ("quarter_requests", "archives"))
    return backfill(Layers(spark, f"{workspace}/pipeline"), requests, archives, workspace, as_of)


def published_balances(lines: DataFrame) -> DataFrame:
    """The first published balance of each business key among the ``lines`` of archive members.

    Dates may also be written day first. Keys whose first line fails a drop rule, or has no
    readable period, are left out.
    """
    day_first = F.regexp_replace("DATA", r"\A([0-9]{2})/([0-9]{2})/([0-9]{4})\z", "$3-$2-$1")
    place = ["archive_path", "member"]
    typed = conform(lines.withColumn("DATA", day_first), keep=place)
    first = first_by_key(typed, ledger.BUSINESS_KEY, [*place, "closing_balance", "account_name"])
    rules = [rule for rule in ledger.rules() if rule.action == "drop"]
    return keep_valid(with_flags(first, rules), rules).where("period_date is not null")


def compare_balances(published: DataFrame, silver: DataFrame) -> DataFrame:
    """Per quarter with published keys: how many balances ``silver`` holds unchanged, holds with another value, or lacks.

    Both sides are put together and grouped by key, so each row is shuffled once and no key needs a join.
    """
    key, amount = ledger.BUSINESS_KEY, F.col("closing_balance")
    both = published.select(*key, amount.alias("theirs"), F.lit(None).cast("decimal(18,2)").alias("ours")).unionByName(
        silver.select(*key, F.lit(None).cast("decimal(18,2)").alias("theirs"), amount.alias("ours"))
    )
    # A key occurs at most once on either side, and never without a balance.
    keys = both.groupBy(*key).agg(F.max("theirs").alias("theirs"), F.max("ours").alias("ours"))
    theirs, ours = F.col("theirs"), F.col("ours")
    return (
        keys.groupBy("period_date")
        .agg(
            F.count("theirs").alias("published"),
            F.count_if(theirs == ours).alias("equal"),
            F.count_if(theirs != ours).alias("different"),
            F.count_if(theirs.isNotNull() & ours.isNull()).alias("absent"),
            F.count_if(theirs.isNull()).alias("unpublished"),
            F.coalesce(F.sum(F.when(theirs != ours, ours - theirs)), F.lit(0)).cast("decimal(38,2)").alias("difference"),
        )
        .where("published > 0")
    )


def published_vs_silver(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Silver audited against the publisher's archives, quarter by quarter."""
    entries = stored_entries(read_table(spark, tables_dir, "archives"), new_workspace(spark, "audit"))
    return compare_balances(published_balances(member_lines(entries)), silver_rows(spark, tables_dir, as_of))
