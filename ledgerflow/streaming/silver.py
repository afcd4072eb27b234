"""Silver refinement of new bronze rows, for triggered and streaming updates.

A key is admitted once, at its first arrival, and never again. Each batch of
bronze rows is reduced to one candidate per key (the first by arrival order),
then anti-joined with the keys admitted by earlier updates, which are kept in
a key index partitioned by period. Because candidates carry the intake time
of their first row, a batch holding several intake runs gives the same result
as feeding the runs one by one: per-run metrics and the fail rule are
evaluated per run, in order, in a single pass.

Order of side effects for a batch (so that a failure never leaves partial
data): stage the flagged candidates, count all rules in one aggregate, raise on
a fail-rule violation, and only then write the metrics events, survivors, key
index and silver partitions of the update.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow import ledger
from ledgerflow.errors import QualityGateError
from ledgerflow.operators.quality import keep_valid, metrics_payload, rule_totals
from ledgerflow.operators.refine import flagged_survivors
from ledgerflow.streaming.layers import SILVER_TABLE, Layers, run_id


def _null_safe_keys(left: DataFrame, right: DataFrame, keys: list[str]):
    return [left[k].eqNullSafe(right[k]) for k in keys]


def refine_batch(
    layers: Layers,
    bronze_batch: DataFrame,
    as_of: dt.date | str | None = None,
    per_run: bool = True,
    batch_id: int = 0,
    event_time: dt.datetime | None = None,
    enforce_fail_rules: bool = True,
    report_failures: bool = False,
) -> DataFrame:
    """Refine one batch of bronze rows into silver; return the per-batch rule totals.

    ``per_run`` evaluates runs (rows sharing an intake time) in order: each run
    gets its own metrics event. Otherwise the whole batch is one unit with one
    event. A fail-rule violation in any run stops the update before anything is
    written; with ``report_failures``, the metrics of the runs up to the failing
    one are still written. ``batch_id``
    numbers the update (the micro-batch); a replay of it replaces its output.
    With ``enforce_fail_rules`` off, fail rules are only counted.
    """
    spark = layers.spark
    rules = ledger.rules(as_of)
    fail_rules = [r.name for r in rules if r.action == "fail"]
    batch = bronze_batch.withColumn("run_id", run_id("_ingested_at"))

    staging = layers.path(f"_state/staging/{int(batch_id)}-{uuid.uuid4().hex[:8]}")
    try:
        # Candidates are written once: their periods pick the key-index
        # partitions to read, and the anti-join then reads them back.
        first = flagged_survivors(batch.drop("run_id"), as_of).withColumn("run_id", run_id("_ingested_at"))
        first.write.mode("overwrite").parquet(staging + "/first")
        staged = spark.read.parquet(staging + "/first")
        staged.groupBy("period_date").agg(F.count("*").alias("candidates")).write.parquet(staging + "/periods")
        seen = layers.admitted_keys(batch_id, spark.read.parquet(staging + "/periods"))
        if seen is not None:
            fresh = staged.join(seen, _null_safe_keys(staged, seen, ledger.BUSINESS_KEY), "left_anti")
            fresh.write.mode("overwrite").parquet(staging + "/new")
            staged = spark.read.parquet(staging + "/new")

        group = "run_id" if per_run else "_batch"
        unit = F.col("run_id") if per_run else F.lit(batch_id)
        if per_run:
            units = batch.select(unit.alias(group)).distinct()
        else:
            units = spark.range(1).select(unit.alias(group))
        totals = rule_totals(staged.withColumn(group, unit), rules, by=[group])
        zero = {c: F.coalesce(F.col(c), F.lit(0)).alias(c) for c in totals.columns if c != group}
        per_unit = units.join(totals, group, "left").select(group, *zero.values()).orderBy(group).collect()
        if not per_unit:
            return spark.createDataFrame([], "run_id bigint")

        failing = None
        if enforce_fail_rules:
            failing = next((row for row in per_unit if any(row[f"failed_{n}"] > 0 for n in fail_rules)), None)
        reported = [row for row in per_unit if failing is None or row[group] <= failing[group]]
        stamp = event_time or dt.datetime.now(dt.timezone.utc)
        events = spark.createDataFrame(reported).select(
            F.lit(stamp).cast("timestamp").alias("timestamp"),
            F.col(group).cast("bigint").alias("batch_id"),
            metrics_payload(rules).alias("details"),
        )
        if failing is None or report_failures:
            layers.write_events(events, SILVER_TABLE, batch_id)
        if failing is not None:
            name = next(n for n in fail_rules if failing[f"failed_{n}"] > 0)
            raise QualityGateError(name, failing[f"failed_{name}"], failing["input_rows"])
        layers.write_update(staged, "survivors", batch_id)
        layers.write_keys(spark.read.parquet(layers.path(f"survivors/update_id={int(batch_id)}")), batch_id)
        layers.write_update(keep_valid(staged, rules).select(*ledger.SILVER_COLUMNS, "run_id"), "silver", batch_id)
    finally:
        layers.remove_own(staging)
    return spark.createDataFrame(per_unit)
