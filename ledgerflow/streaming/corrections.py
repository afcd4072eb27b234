"""Reloads of landed files that were written again with corrected values.

Intake reads a path once, so a later version of a file never arrives by itself. A reload
reads the latest version of every such file and puts its rows in the place of the old ones, under
the old file name and intake time: the file keeps its place in the order of arrival. Because a
key may now have another first arrival, or none, silver and gold are rebuilt from all of bronze.

Nothing is changed in place. The new rows and the rebuilt tables are written beside
the old ones, and a single renamed state file makes them all count at once. A reload that is stopped, or whose
rows violate the fail rule, leaves the deployment as it was.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.indicators import gold_indicators
from ledgerflow.sources.delimited import earliest_versions
from ledgerflow.streaming.bronze import intake_time, read_files
from ledgerflow.streaming.layers import Layers
from ledgerflow.streaming.silver import refine_batch


def newer_versions(layers: Layers, files: DataFrame) -> DataFrame:
    """path, modification_time and load_id of files whose latest version is newer than the one in bronze."""
    held = layers.read("bronze_taken").select("path", "load_id", "modification_time")
    corrected = layers.corrected_files()
    if corrected is not None:
        held = held.unionByName(corrected.select(held.columns))
    held = held.groupBy("path", "load_id").agg(F.max("modification_time").alias("held_at"))
    latest = files.groupBy("path").agg(F.max("modification_time").alias("modification_time"))
    return latest.join(held, "path").where("modification_time > held_at").drop("held_at")


def reload_corrected(layers: Layers, files: DataFrame, as_of: dt.date | str | None = None) -> Layers:
    """Replace the bronze rows of files with a newer version and rebuild silver and gold.

    ``files`` has path and modification_time, with content if there can be several versions of
    a path; without, the files are read from storage as they are now. Returns the deployment as it is after the
    reload, or ``layers`` itself if no file has a newer version. Raises QualityGateError if the
    fail rule fires on the corrected rows.
    """
    if layers.read("bronze_taken") is None:
        return layers
    newer = newer_versions(layers, files)
    if newer.isEmpty():
        return layers
    after = Layers(layers.spark, layers.root, layers.reload + 1)
    newer.write.mode("overwrite").parquet(layers.path(f"corrected_files/reload={after.reload}"))
    newer = layers.spark.read.parquet(layers.path(f"corrected_files/reload={after.reload}"))

    loads = [row.load_id for row in newer.select("load_id").distinct().collect()]
    times = F.create_map(*[F.lit(v) for load in loads for v in (load, intake_time(layers, load))])
    parsed = read_files(layers, earliest_versions(files.join(newer, ["path", "modification_time"], "left_semi")))
    rows = parsed.join(newer.select("path", F.col("load_id").cast("bigint")), "path").select(
        *[c for c in parsed.columns if c != "path"],
        F.col("path").alias("_source_file"),
        times[F.col("load_id").cast("int")].cast("timestamp").alias("_ingested_at"),
        "load_id",
    )
    rows.write.mode("overwrite").parquet(layers.path(f"corrected_rows/reload={after.reload}"))

    covered = [int(load) for load in layers.folders("bronze", "load_id")]
    refine_batch(after, after.bronze().drop("load_id"), as_of, per_run=False, batch_id=-after.reload)
    after.replace_gold(gold_indicators(after.silver()), -after.reload)
    layers.write_state(f"reloads/{after.reload}", json.dumps(covered))
    return after
