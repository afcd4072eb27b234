"""Bronze intake: newly landed delimited files appended as raw text with lineage.

Each micro-batch is one intake run. Within it, every path is taken in its
first-written version, and paths taken by earlier runs are skipped, so a
rewritten file is never read twice. Columns are aligned by header name; the
bronze column list is stored beside the table and only grows. The run's start
time becomes ``_ingested_at``; it is recorded before any write, so a replayed
run reuses it and overwrites its own partition instead of adding rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ledgerflow import ledger
from ledgerflow.sources.delimited import Layouts, earliest_versions, header_layouts, records, with_lines
from ledgerflow.sources.native import read_by_layout
from ledgerflow.streaming.layers import BRONZE_TABLE, Layers


def intake_time(layers: Layers, batch_id: int, run_at: dt.datetime | None = None) -> dt.datetime:
    """The intake time of a micro-batch, fixed at its first attempt."""
    recorded = layers.read_state(f"bronze_runs/{batch_id}")
    if recorded is not None:
        return dt.datetime.fromisoformat(recorded)
    when = run_at or dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    if when.tzinfo is None:
        when = when.replace(tzinfo=dt.timezone.utc)
    layers.write_state(f"bronze_runs/{batch_id}", when.isoformat())
    return when


def read_files(layers: Layers, files: DataFrame) -> DataFrame:
    """The lines of ``files`` with their path, aligned to all bronze columns; new header names are added to those."""
    if "content" in files.columns:
        found = header_layouts(files, preferred=ledger.BRONZE_COLUMNS)
        columns = [c for c in layers.add_bronze_columns(found.columns) if c not in ledger.LINEAGE_COLUMNS]
        return records(with_lines(files), Layouts(columns, found.width), keep=["path"])
    known = [c for c in layers.bronze_columns() if c not in ledger.LINEAGE_COLUMNS]
    parsed = read_by_layout(layers.spark, files.select("path"), preferred=ledger.BRONZE_COLUMNS, known=known)
    columns = [c for c in layers.add_bronze_columns([c for c in parsed.columns if c != "path"]) if c not in ledger.LINEAGE_COLUMNS]
    return parsed.select("path", *columns)


def ingest_files(
    layers: Layers,
    files: DataFrame,
    batch_id: int = 0,
    run_at: dt.datetime | None = None,
) -> DataFrame:
    """Append the rows of not-yet-taken files to bronze as one intake run.

    ``files`` has path and modification_time, and content when the bytes
    travel with the stream; without content the files are read from storage
    by Spark's CSV reader, one scan per header layout. Returns the run's rows.
    A run that is already whole is not repeated.
    """
    if layers.is_whole(f"bronze_taken/load_id={batch_id}"):
        return layers.bronze().where(F.col("load_id") == batch_id).drop("load_id")
    when = intake_time(layers, batch_id, run_at)
    stamp = F.lit(when).cast("timestamp")
    in_rows = "content" in files.columns
    first = earliest_versions(files.select("path", "modification_time", *(["content"] if in_rows else [])))
    taken = layers.read("bronze_taken")
    if taken is not None:
        earlier = taken.where(F.col("load_id") != batch_id).select("path")
        first = first.join(earlier, "path", "left_anti")
    parsed = read_files(layers, first)
    rows = parsed.select(
        *[c for c in parsed.columns if c != "path"],
        F.col("path").alias("_source_file"),
        stamp.alias("_ingested_at"),
    )
    written = Observation()
    layers.write_load(rows.observe(written, F.count(F.lit(1)).alias("rows")), "bronze", batch_id)
    details = {"status": "COMPLETED", "output_rows": written.get["rows"]}
    layers.log_event(BRONZE_TABLE, when, int(when.timestamp()) * 1_000_000 + when.microsecond, details, batch_id)
    # Last of all: from now on, the run counts as done.
    layers.write_load(first.select("path", "modification_time"), "bronze_taken", batch_id)
    return rows


def run_intake(layers: Layers, source: DataFrame, run_at: dt.datetime | None = None) -> None:
    """Take everything the streaming ``source`` has now, as intake runs, then stop."""
    errors: list[BaseException] = []

    def each(batch: DataFrame, batch_id: int) -> None:
        try:
            ingest_files(layers, batch, batch_id, run_at)
        except BaseException as exc:
            errors.append(exc)
            raise

    query = (
        source.writeStream.foreachBatch(each)
        .option("checkpointLocation", f"{layers.checkpoints}/bronze")
        .trigger(availableNow=True)
        .start()
    )
    await_stream(query, errors)


def await_stream(query, errors: list[BaseException]) -> None:
    """Wait for a stream; re-raise the batch function's own error, not its JVM wrapper."""
    try:
        query.awaitTermination()
    except Exception:
        if errors:
            raise errors[-1] from None
        raise
