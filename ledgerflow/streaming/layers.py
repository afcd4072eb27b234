"""Storage layout of one pipeline deployment.

::

    <root>/bronze/load_id=<n>/          raw rows of load n: one intake run, or a backfill (append only)
    <root>/bronze_taken/load_id=<n>/    paths taken by intake run n (intake progress)
    <root>/backfilled/load_id=<n>/      files whose rows came with backfill n, with counts and checksums
    <root>/survivors/update_id=<u>/     keys first admitted by silver update u, with rule flags
    <root>/keys/updates=<u>~<v>/period_date=<d>/   the same keys only, by period (the dedup state)
    <root>/silver/update_id=<u>/        survivors of update u that pass the drop rules
    <root>/events/table_name=<t>/update_id=<u>/   metrics events of update u
    <root>/gold/period_date=<d>/        indicators of a quarter, rewritten when silver gains rows of it
    <root>/quarantine/update_id=<u>/    survivors up to update u that the drop rules removed, and what repairs gave
    <root>/corrected_files/reload=<n>/  files whose rows reload n replaced, with the version it read
    <root>/corrected_rows/reload=<n>/   their new bronze rows
    <root>/reloads/<n>/                 the tables made from bronze, as rebuilt by reload n
    <root>/_state/                      stream checkpoints and the bronze column list

Every update writes only its own partition and replaces it whole, so a
replayed update replaces its output instead of doubling it. A load of bronze that
is whole is never written again. An intake run's
``load_id`` is its intake time in microseconds since the epoch, rising with
time. ``run_id``, the same number computed from each row's ``_ingested_at``,
is a column of silver: an update of silver may cover several intake runs.

Rows that didn't come from an update of the stream have negative update numbers: -n for the
rebuild of reload n, and u - 2^32 for rows repaired after update u.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow import ledger
from ledgerflow.sources.delimited import add_names
from ledgerflow.streaming.keys import admitted_keys, write_keys

EVENT_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("details", T.StringType()),
    ]
)

BRONZE_TABLE = "bronze_statements"
SILVER_TABLE = "silver_statements"
GOLD_TABLE = "gold_indicators"

# Catalog descriptions: (folder, table name, comment, layer tag).
TABLES = [
    ("bronze", BRONZE_TABLE, "Every line taken in from landed files, as text, with its file and intake time.", "bronze"),
    ("silver", SILVER_TABLE, "First delivered balance of each operator, account and quarter that passes the drop rules.", "silver"),
    ("gold", GOLD_TABLE, "What each operator earned and spent in each quarter, summed from silver.", "gold"),
    ("events", "quality_events", "Refresh events with per-rule quality metrics.", "monitoring"),
]

# Tables made from bronze. A reload writes them anew elsewhere and takes effect once they are whole.
DERIVED = {"survivors", "keys", "silver", "gold", "quarantine"}


def run_id(ts) -> F.Column:
    return F.unix_micros(ts)


class Layers:
    def __init__(self, spark: SparkSession, root: str, reload: int | None = None):
        """``reload`` picks the tables of one reload of corrected files; by default, those of the last that is whole."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.reload = max(self.reloads(), default=0) if reload is None else reload

    def path(self, name: str) -> str:
        if self.reload and name.split("/")[0] in DERIVED:
            return f"{self.root}/reloads/{self.reload}/{name}"
        return f"{self.root}/{name}"

    @property
    def checkpoints(self) -> str:
        return self.path("_state/checkpoints")

    # ---- reading -------------------------------------------------------

    def _exists(self, name: str) -> bool:
        jvm = self.spark._jvm
        p = jvm.org.apache.hadoop.fs.Path(self.path(name))
        fs = p.getFileSystem(self.spark._jsc.hadoopConfiguration())
        if not fs.exists(p):
            return False
        return any(not s.getPath().getName().startswith(("_", ".")) for s in fs.listStatus(p))

    def is_whole(self, folder: str) -> bool:
        """Whether what was written to this folder of the deployment is there as a whole."""
        done, fs = self.filesystem(self.path(f"{folder}/_SUCCESS"))
        return fs.exists(done)

    def folders(self, name: str, column: str) -> list[str]:
        """The values of a table's partition ``column`` by folder name, whole or not."""
        table, fs = self.filesystem(self.path(name))
        found = [s.getPath().getName() for s in fs.listStatus(table)] if fs.exists(table) else []
        return sorted(f.partition("=")[2] for f in found if f.startswith(f"{column}="))

    def last_update(self) -> int | None:
        """The number of silver's last update that is whole."""
        updates = sorted(map(int, self.folders("silver", "update_id")), reverse=True)
        return next((u for u in updates if self.is_whole(f"silver/update_id={u}")), None)

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame | None:
        if not self._exists(name):
            return None
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.path(name))

    def bronze(self) -> DataFrame | None:
        """Bronze with the union of all columns ever seen (files of older layouts lack some).

        Rows of files that were reloaded are those of the version read last.
        """
        taken = self.rows_as_taken()
        files = self.corrected_files()
        if taken is None or files is None:
            return taken
        replaced = [taken["_source_file"] == files["path"], taken["load_id"] == files["load_id"]]
        schema = bronze_schema(self.bronze_columns()).add("reload", T.IntegerType())
        corrected = self.read("corrected_rows", schema)
        current = [corrected["_source_file"] == files["path"], *(corrected[c] == files[c] for c in ("load_id", "reload"))]
        return taken.join(files, replaced, "left_anti").unionByName(
            corrected.join(files, current, "left_semi").select(taken.columns)
        )

    def rows_as_taken(self) -> DataFrame | None:
        """Bronze as intake first took it in, without later corrections."""
        return self.read("bronze", bronze_schema(self.bronze_columns()))

    def corrected_files(self) -> DataFrame | None:
        """path, load_id, modification_time and reload of each file's last correction, or None if there is none."""
        if not self.reload:
            return None
        files = self.read("corrected_files").where(F.col("reload") <= self.reload)
        last = F.max_by(F.struct("modification_time", "reload"), "reload").alias("last")
        return files.groupBy("path", "load_id").agg(last).select("path", "load_id", "last.*")

    def silver(self) -> DataFrame:
        df = self.read("silver")
        if df is None:
            return self.spark.createDataFrame([], silver_schema())
        return df.select(*ledger.SILVER_COLUMNS)

    def gold(self) -> DataFrame:
        if not self._exists("gold"):
            return self.spark.createDataFrame([], gold_schema())
        return self.read("gold", gold_schema()).select(gold_schema().names)

    def events(self) -> DataFrame:
        df = self.read("events")
        if df is None:
            return self.spark.createDataFrame([], EVENT_SCHEMA)
        return df.select("timestamp", "table_name", "batch_id", "details")

    # ---- writing -------------------------------------------------------

    def write_load(self, df: DataFrame, name: str, load_id: int) -> None:
        """Replace the partition of one bronze load with ``df``."""
        df.write.mode("overwrite").parquet(self.path(f"{name}/load_id={int(load_id)}"))

    def write_update(self, df: DataFrame, name: str, update_id: int) -> None:
        """Replace the partition of one update with ``df``."""
        df.write.mode("overwrite").parquet(self.path(f"{name}/update_id={int(update_id)}"))

    def write_keys(self, survivors: DataFrame, update_id: int) -> None:
        """Add the keys admitted by one update to the key index; a replay replaces them."""
        write_keys(self, survivors, update_id)

    def admitted_keys(self, before_update: int, periods: DataFrame) -> DataFrame | None:
        """Keys admitted by earlier updates, for ``periods`` (period_date, candidates)."""
        keys, quarantine = admitted_keys(self, before_update, periods), self.read("quarantine")
        if keys is None or quarantine is None:
            return keys
        repaired = quarantine.where("status = 'recovered'").withColumn("entity_id", F.col("repaired_entity_id"))
        return keys.unionByName(repaired.select(keys.columns))

    def write_events(self, events: DataFrame, table: str, update_id: int) -> None:
        """Metrics events of one update of ``table``; a replay replaces them."""
        (
            events.select("timestamp", "batch_id", "details")
            .coalesce(1)
            .write.mode("overwrite")
            .parquet(self.path(f"events/table_name={table}/update_id={int(update_id)}"))
        )

    def replace_gold(self, gold: DataFrame, through_update: int | None = None, only_periods: bool = False) -> DataFrame:
        """Write gold and log one event with the number of rows written; return the whole table.

        With ``only_periods``, just the quarters that occur in ``gold`` are replaced, and the
        stored data of all others stays as it is. ``through_update`` is the last update of silver
        that gold now includes. Rows are gathered by quarter before the write, so that each has few files.
        """
        written = Observation()
        (
            gold.hint("rebalance", "period_date")
            .observe(written, F.count(F.lit(1)).alias("rows"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic" if only_periods else "static")
            .partitionBy("period_date")
            .parquet(self.path("gold"))
        )
        now = dt.datetime.now(dt.timezone.utc)
        details = {"status": "COMPLETED", "output_rows": written.get["rows"], "through_update": through_update}
        self.log_event(GOLD_TABLE, now, int(now.timestamp() * 1_000_000), details)
        return self.gold()

    def gold_through(self) -> int | None:
        """The last update of silver that gold includes, or None if gold was never written."""
        events = self.events().where(F.col("table_name") == GOLD_TABLE)
        through = F.get_json_object("details", "$.through_update").cast("bigint")
        return events.agg(F.max(through)).first()[0]

    def log_event(self, table: str, at: dt.datetime, batch_id: int, details: dict, update_id: int | None = None) -> None:
        """Log one event of ``table`` under ``update_id``, or under ``batch_id``."""
        values = (F.lit(at).cast("timestamp"), F.lit(int(batch_id)).cast("bigint"), F.lit(json.dumps(details)))
        event = self.spark.range(0, 1, 1, 1).select(*(v.alias(n) for v, n in zip(values, ("timestamp", "batch_id", "details"))))
        self.write_events(event, table, batch_id if update_id is None else update_id)

    def silver_changes(self, after_update: int) -> DataFrame:
        """Silver rows written by updates after ``after_update``.

        Silver only appends, so its changes are inserts; the filter prunes whole
        update partitions.
        """
        df = self.read("silver")
        if df is None:
            return self.spark.createDataFrame([], silver_schema())
        return df.where(F.col("update_id") > after_update).select(*ledger.SILVER_COLUMNS)

    def register(self, database: str) -> list[str]:
        """Register the layer tables in the session catalog with comments and layer tags.

        Existing registrations are kept, unless a reload has moved the table; partitions
        written since are recovered, so call it after each refresh. The bronze table shows rows as
        they were taken in; ``bronze`` gives them with corrections.
        """
        names = []
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
        for folder, name, comment, layer in TABLES:
            if not self._exists(folder):
                continue
            qualified = f"`{database}`.`{name}`"
            location = self.path(folder).replace("'", "\\'")
            if self.reload and folder in DERIVED and self.spark.catalog.tableExists(qualified):
                # The tables are external: this drops the catalog's entry, not the data.
                self.spark.sql(f"DROP TABLE {qualified}")
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {qualified} USING parquet LOCATION '{location}' "
                f"COMMENT '{comment}' TBLPROPERTIES ('quality' = '{layer}')"
            )
            self.spark.sql(f"ALTER TABLE {qualified} RECOVER PARTITIONS")
            self.spark.catalog.refreshTable(f"{database}.{name}")
            names.append(f"{database}.{name}")
        return names

    def stage_bronze(self, rows: DataFrame, load_id: int | None = None) -> None:
        """Load existing bronze rows (with their own ``_ingested_at``) as one backfill.

        Unless numbered by the caller, the load is numbered by its content: loading the same
        rows again changes nothing, and other rows never replace it.
        Intake runs have the small numbers of their micro-batches.
        """
        self.add_bronze_columns([c for c in rows.columns if c not in ledger.LINEAGE_COLUMNS])
        if load_id is None:
            load_id = _load_number(rows.agg(*content_of(rows.columns)).first())
        if not self.is_whole(f"bronze/load_id={load_id}"):
            self.write_load(rows, "bronze", load_id)

    def take_rows(self, rows: DataFrame) -> bool:
        """Take in those of ``rows`` that no earlier backfill brought, as one load; whether there were any.

        ``rows`` is a bronze table that grows elsewhere. Its files, told apart by name and
        intake time, are compared by count and checksum with those taken before. Only new files
        are loaded, and of files that gained rows, only the additional ones.
        """
        unit = ["_source_file", "_ingested_at"]
        staging = self.path(f"_state/staging/rows-{uuid.uuid4().hex[:8]}")
        try:
            rows.groupBy(*unit).agg(*content_of(rows.columns)).write.parquet(staging)
            files = self.spark.read.parquet(staging)
            taken = self.read("backfilled")
            grown = None
            if taken is not None:
                whole = [files[c].eqNullSafe(taken[c]) for c in files.columns]
                files = files.join(taken, whole, "left_anti")
                grown = files.join(taken, [files[c].eqNullSafe(taken[c]) for c in unit], "left_semi").select(*unit)
            number = files.agg(*content_of(files.columns)).first()
            if not number["rows"]:
                return False
            load_id = _load_number(number)

            def of(table: DataFrame, some: DataFrame) -> DataFrame:
                return table.join(some, [table[c].eqNullSafe(some[c]) for c in unit], "left_semi")

            new = rows if taken is None else of(rows, files)
            if grown is not None and not grown.isEmpty():
                known = self.bronze()
                known = of(known.where(F.col("load_id").isin(*map(int, self.folders("backfilled", "load_id")))), grown)
                absent = [F.lit(None).cast("string").alias(c) for c in rows.columns if c not in known.columns]
                new = new.exceptAll(known.select("*", *absent).select(rows.columns))
            self.stage_bronze(new, load_id)
            self.write_load(files, "backfilled", load_id)
            return True
        finally:
            self.remove_own(staging)

    def remove_own(self, path: str) -> None:
        """Delete a staging folder that the caller has just created itself."""
        folder, fs = self.filesystem(path)
        if fs.exists(folder):
            fs.delete(folder, True)

    # ---- accumulated bronze columns -----------------------------------

    def filesystem(self, path: str):
        """The Hadoop path and file system for ``path`` (local, HDFS, object stores)."""
        jvm = self.spark._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def bronze_columns(self) -> list[str]:
        """Columns ever seen in bronze; the list only grows."""
        folder, fs = self.filesystem(self.path("_state/bronze_columns"))
        if not fs.exists(folder):
            return []
        columns: list[str] = []
        for name in sorted(s.getPath().getName() for s in fs.listStatus(folder)):
            if name.startswith("."):
                continue
            columns = add_names(columns, json.loads(self.read_state(f"bronze_columns/{name}")))
        return columns

    def add_bronze_columns(self, columns: list[str]) -> list[str]:
        """Add new names to the stored column list.

        Each addition is a file of its own, numbered by the names before it and
        renamed once it is whole; earlier files are never touched, so a stop
        at any point loses no name.
        """
        known = self.bronze_columns()
        merged = add_names(known, columns)
        if merged != known:
            self.write_state(f"bronze_columns/{len(known):08d}.json", json.dumps(merged[len(known):]))
        return merged

    # ---- reloads of corrected files -------------------------------------

    def reloads(self) -> list[int]:
        """Numbers of the reloads that are whole."""
        folder, fs = self.filesystem(f"{self.root}/_state/reloads")
        names = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
        return sorted(int(name) for name in names if not name.startswith("."))

    def reloaded_loads(self) -> list[int]:
        """Loads of bronze that the last reload refined, so that no later update does."""
        return json.loads(self.read_state(f"reloads/{self.reload}")) if self.reload else []

    # ---- small state files ---------------------------------------------

    def write_state(self, name: str, text: str) -> None:
        """Write a small file of state under a hidden name and rename it: it is there whole or not at all."""
        final, fs = self.filesystem(self.path(f"_state/{name}"))
        hidden = self.spark._jvm.org.apache.hadoop.fs.Path(final.getParent(), f".{final.getName()}.tmp")
        out = fs.create(hidden, True)
        out.write(bytearray(text.encode("utf-8")))
        out.close()
        fs.rename(hidden, final)

    def read_state(self, name: str) -> str | None:
        """What ``write_state`` wrote under this name, or None."""
        file, fs = self.filesystem(self.path(f"_state/{name}"))
        if not fs.exists(file):
            return None
        stream = fs.open(file)
        try:
            return self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()


def content_of(columns: list[str]) -> list[F.Column]:
    """Aggregates ``rows`` and ``checksum``: equal for the same rows in any order, repeated ones counted as often as they occur.

    Checksums are summed, so rows that occur an even number of times don't cancel out, and
    tell a missing value from the same value in the next column.
    """
    columns = sorted(columns)
    row = F.xxhash64(*columns, *[F.col(c).isNull() for c in columns])
    return [F.count(F.lit(1)).alias("rows"), F.sum(row.cast("decimal(38,0)")).alias("checksum")]


def _load_number(content) -> int:
    """A number for a backfill with this content, far above those of intake runs."""
    digest = hashlib.sha256(f"{content['rows']}:{content['checksum']}".encode()).digest()
    return 2**61 | int.from_bytes(digest[:8], "big") % 2**61


def gold_schema() -> T.StructType:
    return T.StructType(
        [
            T.StructField("entity_id", T.StringType()),
            T.StructField("period_date", T.DateType()),
            T.StructField("revenue", T.DecimalType(28, 2)),
            T.StructField("expense", T.DecimalType(28, 2)),
            T.StructField("net_result", T.DecimalType(29, 2)),
            T.StructField("margin_pct", T.DecimalType(35, 2)),
        ]
    )


def silver_schema() -> T.StructType:
    return T.StructType(
        [
            T.StructField("entity_id", T.StringType()),
            T.StructField("period_date", T.DateType()),
            T.StructField("account_code", T.StringType()),
            T.StructField("account_name", T.StringType()),
            T.StructField("closing_balance", T.DecimalType(18, 2)),
            T.StructField("_source_file", T.StringType()),
            T.StructField("_ingested_at", T.TimestampType()),
        ]
    )


def bronze_schema(columns: list[str], with_load_id: bool = True) -> T.StructType:
    fields = [T.StructField(c, T.StringType()) for c in columns if c not in (*ledger.LINEAGE_COLUMNS, "load_id")]
    fields += [
        T.StructField("_source_file", T.StringType()),
        T.StructField("_ingested_at", T.TimestampType()),
    ]
    if with_load_id:
        fields.append(T.StructField("load_id", T.LongType()))
    return T.StructType(fields)
