"""The incremental pipeline run end to end over given tables.

Each job feeds a pipeline through the same streaming stages a production
deployment uses, and returns the resulting table. Jobs that take a ``root``
keep their tables and progress there, and a later call goes on from them;
without one, the pipeline is a fresh one under the shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow import ledger
from ledgerflow.errors import QualityGateError
from ledgerflow.operators.events import with_quality
from ledgerflow.operators.indicators import class_sums
from ledgerflow.operators.quality import keep_valid
from ledgerflow.operators.refine import flagged_survivors
from ledgerflow.sources.tables import read_table
from ledgerflow.streaming.bronze import run_intake
from ledgerflow.streaming.corrections import reload_corrected
from ledgerflow.streaming.layers import SILVER_TABLE, Layers
from ledgerflow.streaming.recovery import recover_dropped
from ledgerflow.streaming.refresh import gold_changes, rebuild, refresh, refresh_gold, run_refinement
from ledgerflow.streaming.sources import file_writes_stream
from ledgerflow.streaming.updates import run_weekly_updates
from ledgerflow.workspace import new_workspace


def _table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def deploy(spark: SparkSession, purpose: str, root: str | None = None) -> Layers:
    return Layers(spark, root or new_workspace(spark, purpose))


def bronze_ingest(
    spark: SparkSession, tables_dir: str, run_at: dt.datetime | None = None, root: str | None = None
) -> DataFrame:
    """Landed files taken into bronze by one intake run, aligned by header name."""
    layers = deploy(spark, "bronze", root)
    run_intake(layers, file_writes_stream(spark, _table_path(tables_dir, "landed_files")), run_at)
    columns = [c for c in layers.bronze_columns() if c not in ledger.LINEAGE_COLUMNS]
    bronze = layers.bronze()
    if bronze is None:
        return spark.createDataFrame([], ", ".join(f"`{c}` string" for c in columns) + ", _source_file string, _ingested_at timestamp")
    return bronze.select(*columns, *ledger.LINEAGE_COLUMNS)


def landed_indicators(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.date | str | None = None,
    run_at: dt.datetime | None = None,
    root: str | None = None,
) -> DataFrame:
    """Gold published by a fresh deployment's first update over the landing zone alone."""
    layers = deploy(spark, "landed", root)
    return refresh(layers, file_writes_stream(spark, _table_path(tables_dir, "landed_files")), as_of, run_at)


def take_ledger(layers: Layers, bronze: DataFrame, as_of: dt.date | str | None = None) -> dt.datetime:
    """Take new rows of an existing bronze ledger into the deployment and refine them.

    Returns a time for the next intake run: now, or later than every row of the ledger.
    """
    if layers.take_rows(bronze):
        run_refinement(layers, as_of)
    now = dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    last = bronze.agg(F.max(F.unix_micros("_ingested_at"))).first()[0]
    return now if last is None else max(now, dt.datetime.fromtimestamp(last // 1_000_000 + 1, dt.timezone.utc))


def triggered_refresh(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.date | str | None = None,
    run_at: dt.datetime | None = None,
    root: str | None = None,
) -> DataFrame:
    """One update over everything arrived, on top of the existing bronze ledger.

    Rows that the ledger gained since the last call are loaded and refined first (as
    earlier updates did), then the landed files are taken in as a new run later than every
    ledger row, the new bronze rows are refined, and gold is brought up to date.
    """
    layers = deploy(spark, "refresh", root)
    after_ledger = take_ledger(layers, read_table(spark, tables_dir, "ledger_rows"), as_of)
    landed = file_writes_stream(spark, _table_path(tables_dir, "landed_files"))
    return refresh(layers, landed, as_of, run_at or after_ledger)


def incremental_gold(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.date | str | None = None,
    run_at: dt.datetime | None = None,
    root: str | None = None,
) -> DataFrame:
    """What one update with the landed files changed in each quarter of gold.

    Gold first stands as the existing ledger gives it. Then the update recomputes and rewrites only
    the quarters for which it added revenue or expense rows to silver.
    """
    layers = deploy(spark, "incremental-gold", root)
    after_ledger = take_ledger(layers, read_table(spark, tables_dir, "ledger_rows"), as_of)
    refresh_gold(layers)
    before = layers.gold_through()
    refresh(layers, file_writes_stream(spark, _table_path(tables_dir, "landed_files")), as_of, run_at or after_ledger)
    return gold_changes(layers, before)


def weekly_updates(
    spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None, root: str | None = None
) -> DataFrame:
    """One deployment brought through all its weekly updates: what each took in, added and left in gold."""
    return run_weekly_updates(deploy(spark, "weekly", root), read_table(spark, tables_dir, "landed_files"), as_of)


def corrected_files_reload(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.date | str | None = None,
    run_at: dt.datetime | None = None,
    root: str | None = None,
) -> DataFrame:
    """Indicators after landed files were reloaded in their latest version, beside those of the versions first taken in.

    The previous sums are NULL where the first versions give an operator no indicators for the quarter.
    """
    layers = deploy(spark, "reload", root)
    run_intake(layers, file_writes_stream(spark, _table_path(tables_dir, "landed_files")), run_at)
    layers = reload_corrected(layers, read_table(spark, tables_dir, "landed_files"), as_of)
    run_refinement(layers, as_of)
    gold, first = refresh_gold(layers), layers.rows_as_taken()
    if first is None:
        previous = class_sums(layers.silver())
    else:
        previous = class_sums(keep_valid(flagged_survivors(first, as_of), ledger.rules(as_of)))
    previous = previous.withColumnsRenamed({c: f"previous_{c}" for c in ledger.INDICATOR_CLASSES})
    return gold.join(previous, ledger.GOLD_KEY, "left")


def dropped_rows_recovery(
    spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None, root: str | None = None
) -> DataFrame:
    """Every row that silver dropped from the ledger, with its repaired values and whether it joined silver."""
    layers = deploy(spark, "recovery", root)
    take_ledger(layers, read_table(spark, tables_dir, "ledger_rows"), as_of)
    return recover_dropped(layers, as_of).select(*ledger.BUSINESS_KEY, "repaired_entity_id", "repaired_balance", "status")


def stream_first_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming deduplication over all history: each key admitted once, at its first run.

    The bronze ledger is read as a stream by the silver stage; keys are
    admitted at their earliest intake run and recorded in the key index, so
    later updates (and restarts from the checkpoint) never admit them again.
    """
    layers = deploy(spark, "first-arrival")
    run_refinement(layers, enforce_fail_rules=False, bronze_path=_table_path(tables_dir, "ledger_rows"))
    admitted = layers.read("survivors")
    return admitted.select(*ledger.SILVER_COLUMNS)


def stream_quality_metrics(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Per intake run and rule: counts over the keys first admitted by that run.

    Runs are processed in order; a run violating the fail rule is still
    reported, and the stream stops there.
    """
    layers = deploy(spark, "stream-metrics")
    try:
        run_refinement(layers, as_of, report_failures=True, bronze_path=_table_path(tables_dir, "ledger_rows"))
    except QualityGateError:
        pass
    events = with_quality(layers.events().where(F.col("table_name") == SILVER_TABLE))
    return events.select(
        F.timestamp_micros("batch_id").alias("run_at"),
        F.col("quality.input_rows").alias("input_rows"),
        F.explode("quality.rules").alias("r"),
    ).select(
        "run_at",
        F.col("r.name").alias("rule"),
        F.col("r.action").alias("action"),
        F.col("r.passed").alias("passed"),
        F.col("r.failed").alias("failed"),
        "input_rows",
    )


def rebuild_from_bronze(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Silver and gold rebuilt into a new location from the retained bronze ledger."""
    layers = deploy(spark, "rebuild")
    return rebuild(layers, _table_path(tables_dir, "ledger_rows"), as_of)

