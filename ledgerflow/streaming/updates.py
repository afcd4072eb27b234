"""Updates of one deployment at regular times, each with a stored report.

An update takes the files that arrived by its time, refines them and brings gold up
to date. Its report is written last, so an update without one is run again: every
stage goes on from what it had already stored, and the report is the same as without the
stop. Updates with a report are never repeated.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.errors import QualityGateError
from ledgerflow.sources.delimited import earliest_versions
from ledgerflow.streaming.bronze import ingest_files
from ledgerflow.streaming.layers import Layers
from ledgerflow.streaming.refresh import refresh_gold, run_refinement

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("week", T.DateType()),
        T.StructField("files", T.LongType()),
        T.StructField("bronze_rows", T.LongType()),
        T.StructField("silver_rows", T.LongType()),
        T.StructField("gold_rows", T.LongType()),
        T.StructField("revenue", T.DecimalType(38, 2)),
        T.StructField("expense", T.DecimalType(38, 2)),
        T.StructField("failed", T.BooleanType()),
    ]
)
EPOCH = dt.date(1970, 1, 1)


def week_of(time: str) -> Column:
    """The Monday of the UTC week that holds a timestamp, as days since 1970-01-01, which was a Thursday."""
    day = F.floor(F.unix_seconds(time) / 86400)
    return day - F.pmod(day + 3, F.lit(7))


def run_weekly_updates(layers: Layers, landed: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """One update for each UTC week in which a file was written, in order; returns all reports.

    ``landed`` has a row (path, modification_time, length, content) for each write of a
    file. A path is taken once, in its first version. Weeks that have a report are skipped; a
    file that turns up late, in such a week, goes with the next update. A report has the files and rows that
    the update took into bronze, the rows it added to silver, and gold's rows and sums after it.

    If a survivor fails the fail rule, the update fails: silver and gold stay as they were, and the rows
    wait in bronze for the next update to try again.
    """
    spark = layers.spark
    writes = landed.select("path", "modification_time", week_of("modification_time").alias("week"))
    weeks = sorted(row.week for row in writes.select("week").distinct().collect())
    reported = {int(n) for n in layers.folders("reports", "update_id") if layers.is_whole(f"reports/update_id={n}")}
    open_ = [week for week in weeks if week not in reported]
    if open_:
        staging = layers.path(f"_state/first_versions/{open_[0]}-{open_[-1]}")
        earliest_versions(writes).write.mode("overwrite").parquet(staging)
        first = spark.read.parquet(staging)
        for week in open_:
            _run_update(layers, landed, first.where(F.col("week") <= week), week, as_of)
    return layers.read("reports", REPORT_SCHEMA).select(REPORT_SCHEMA.names) if weeks else spark.createDataFrame([], REPORT_SCHEMA)


def _run_update(layers: Layers, landed: DataFrame, first: DataFrame, week: int, as_of: dt.date | str | None) -> None:
    """Run the update of one ``week`` over those of the files ``first`` that no earlier one took, and store its report."""
    taken = layers.read("bronze_taken")
    if taken is not None:
        first = first.join(taken.where(F.col("load_id") < week).select("path"), "path", "left_anti")
    files, since, until = first.agg(F.count("*"), F.min("modification_time"), F.max("modification_time")).first()
    if files:
        # The range of times lets the scan skip the content of other weeks.
        some = landed.where(F.col("modification_time").between(since, until))
        ingest_files(layers, some.join(first, ["path", "modification_time"], "left_semi"), week, _run_time(layers))
    before = layers.read_state(f"updates/{week}")
    if before is None:
        before = str(layers.last_update())
        layers.write_state(f"updates/{week}", before)
    try:
        run_refinement(layers, as_of, report_failures=bool(files))
        failed = False
        refresh_gold(layers)
    except QualityGateError:
        failed = True
    silver = layers.silver() if before == "None" else layers.silver_changes(int(before))
    load = layers.bronze()
    sums = [F.coalesce(F.sum(c), F.lit(0)).cast("decimal(38,2)") for c in ("revenue", "expense")]
    report = (
        EPOCH + dt.timedelta(days=week),
        files,
        load.where(F.col("load_id") == week).count() if files else 0,
        silver.count(),
        *layers.gold().agg(F.count("*"), *sums).first(),
        failed,
    )
    layers.write_update(layers.spark.createDataFrame([report], REPORT_SCHEMA).coalesce(1), "reports", week)


def _run_time(layers: Layers) -> dt.datetime:
    """Now, or a second after the last intake run, so that runs keep their order."""
    now = dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    runs = layers.folders("bronze_taken", "load_id")
    if not runs:
        return now
    last = layers.read_state(f"bronze_runs/{max(map(int, runs))}")
    return now if last is None else max(now, dt.datetime.fromisoformat(last) + dt.timedelta(seconds=1))
