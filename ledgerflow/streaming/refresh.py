"""Triggered updates: process what has arrived, in stage order, then stop.

``refresh`` runs the three stages one after the other, each as an
``availableNow`` stream with its own checkpoint, so a stopped update resumes
where it stopped and a second update with nothing new changes no table. A
stage starts only after the previous one succeeded: if the silver fail rule
fires, bronze keeps its new rows while silver and gold stay as they were.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow import ledger
from ledgerflow.operators.indicators import class_sums, gold_indicators
from ledgerflow.streaming.bronze import await_stream, run_intake
from ledgerflow.streaming.layers import Layers, bronze_schema
from ledgerflow.streaming.silver import refine_batch
from ledgerflow.streaming.sources import parquet_stream


def run_refinement(
    layers: Layers,
    as_of: dt.date | str | None = None,
    per_run: bool = True,
    enforce_fail_rules: bool = True,
    bronze_path: str | None = None,
    report_failures: bool = False,
) -> None:
    """Refine all bronze rows not yet seen by the silver stream, then stop.

    ``bronze_path`` reads another bronze table (never written to) instead of
    this deployment's own, which is how a rebuild starts from retained data.
    """
    spark = layers.spark
    if bronze_path is None and not layers.folders("bronze", "load_id"):
        return
    if bronze_path is None:
        columns = layers.bronze_columns()
        source = parquet_stream(spark, layers.path("bronze"), bronze_schema(columns))
    else:
        schema = spark.read.option("mergeSchema", "true").parquet(bronze_path).schema
        source = parquet_stream(spark, bronze_path, schema)
    errors: list[BaseException] = []
    reloaded = layers.reloaded_loads() if bronze_path is None else []

    def each(batch: DataFrame, batch_id: int) -> None:
        try:
            if reloaded:
                batch = batch.where(~F.col("load_id").isin(reloaded))
            refine_batch(
                layers,
                batch,
                as_of=as_of,
                per_run=per_run,
                batch_id=batch_id,
                enforce_fail_rules=enforce_fail_rules,
                report_failures=report_failures,
            )
        except BaseException as exc:
            errors.append(exc)
            raise

    query = (
        source.writeStream.foreachBatch(each)
        .option("checkpointLocation", f"{layers.checkpoints}/silver")
        .trigger(availableNow=True)
        .start()
    )
    await_stream(query, errors)


def in_periods(rows: DataFrame, periods: list[dt.date | None]) -> DataFrame:
    """The ``rows`` of these quarters; the list is as short as the number of quarters."""
    known = [p for p in periods if p is not None]
    wanted = F.col("period_date").isin(known)
    return rows.where(wanted | F.col("period_date").isNull() if None in periods else wanted)


def indicator_rows(layers: Layers, after_update: int | None = None) -> DataFrame:
    """Silver's revenue and expense rows, or only those that updates after this one added."""
    silver = layers.silver() if after_update is None else layers.silver_changes(after_update)
    return silver.where(F.substring("account_code", 1, 1).isin(*ledger.INDICATOR_CLASSES.values()))


def refresh_gold(layers: Layers, also: list[dt.date] | None = None) -> DataFrame:
    """Bring gold up to date with silver and return it.

    Silver only appends, so gold can differ only in quarters in which silver gained
    revenue or expense rows since gold was last written. Those are recomputed and replaced;
    the stored data of other quarters stays as it is. Quarters in ``also`` are recomputed in any case.
    """
    last, through = layers.last_update(), layers.gold_through()
    if through is None:
        return layers.replace_gold(gold_indicators(layers.silver()), last)
    if not also and (last is None or last <= through):
        return layers.gold()
    touched = {row.period_date for row in indicator_rows(layers, through).select("period_date").distinct().collect()}
    touched = sorted(touched.union(also or []), key=str)
    return layers.replace_gold(gold_indicators(in_periods(layers.silver(), touched)), last, only_periods=True)


def gold_changes(layers: Layers, since: int | None) -> DataFrame:
    """What the updates of silver after ``since`` changed in each quarter of gold.

    period_date, touched (whether silver gained revenue or expense rows of it), new_rows
    (their number), operators, changed_operators (those that are new, or whose revenue or
    expense changed), and the quarter's revenue and expense. Read from silver, so that an update that
    was stopped and resumed reports the same as one that wasn't.
    """
    key = ledger.GOLD_KEY
    first = -(2**63) if since is None else since
    added = class_sums(indicator_rows(layers, first), count_as="new_rows")
    earlier = layers.read("silver")
    periods = [row.period_date for row in added.select("period_date").distinct().collect()]
    if earlier is None or since is None:
        before = layers.gold().limit(0).select(*key)
    else:
        before = class_sums(in_periods(earlier.where(F.col("update_id") <= since), periods)).select(*key)
    same = [added[c].eqNullSafe(before[c]) for c in key]
    changed = added.where("revenue <> 0 or expense <> 0").select(*key).unionByName(added.join(before, same, "left_anti").select(*key))
    counts = added.groupBy("period_date").agg(F.sum("new_rows").alias("new_rows"))
    changes = changed.distinct().groupBy("period_date").agg(F.count("*").alias("changed_operators"))
    quarters = layers.gold().groupBy("period_date").agg(
        F.count("*").alias("operators"),
        *(F.sum(c).cast("decimal(38,2)").alias(c) for c in ("revenue", "expense")),
    )
    return quarters.join(counts, "period_date", "left").join(changes, "period_date", "left").select(
        "period_date",
        F.col("new_rows").isNotNull().alias("touched"),
        F.coalesce("new_rows", F.lit(0)).cast("bigint").alias("new_rows"),
        "operators",
        F.coalesce("changed_operators", F.lit(0)).cast("bigint").alias("changed_operators"),
        "revenue",
        "expense",
    )


def refresh(
    layers: Layers,
    landed: DataFrame,
    as_of: dt.date | str | None = None,
    run_at: dt.datetime | None = None,
) -> DataFrame:
    """One triggered update: landed files to bronze, new bronze to silver, then gold brought up to date."""
    run_intake(layers, landed, run_at)
    run_refinement(layers, as_of)
    return refresh_gold(layers)


def rebuild(layers: Layers, bronze_path: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Silver and gold rebuilt into ``layers`` (a new location) from retained bronze.

    Bronze is only read. The rebuild is one batch, so its result does not
    depend on how bronze was split into runs or files.
    """
    run_refinement(layers, as_of, per_run=False, bronze_path=bronze_path)
    return refresh_gold(layers)
