"""Quarantine of the rows that silver drops, and repair of those whose values can be read after all.

Two faults are repaired: operator codes padded with spaces, and balances with thousands dots. A row that
then passes the drop rules joins silver, unless silver has its key already or an earlier
repaired row takes it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow import ledger
from ledgerflow.functions import decimal_from_text
from ledgerflow.operators.conform import conform
from ledgerflow.operators.quality import failed_drop_rules, passes_drop_rules, with_flags
from ledgerflow.streaming.layers import Layers, run_id
from ledgerflow.streaming.refresh import refresh_gold

# Groups of three digits set off by dots, such as -1.234,56.
WITH_THOUSANDS = r"^-?[0-9]{1,3}(\.[0-9]{3})+(,[0-9]+)?\z"

QUARANTINE_SCHEMA = (
    "entity_id string, period_date date, account_code string, account_name string, balance_text string, "
    "_source_file string, _ingested_at timestamp, failed_rules array<string>, "
    "repaired_entity_id string, repaired_balance decimal(18,2), status string"
)
QUARANTINE_COLUMNS = [field.split()[0] for field in QUARANTINE_SCHEMA.split(", ")]


def balance_with_thousands(text: str) -> Column:
    """A balance written with thousands dots as an amount; NULL for any other text."""
    trimmed = F.trim(F.col(text))
    return F.when(trimmed.rlike(WITH_THOUSANDS), decimal_from_text(trimmed, thousands_separator="."))


def with_balance_text(dropped: DataFrame, bronze: DataFrame) -> DataFrame:
    """Add the unreadable balance as it was written; of rows tied as first arrival, the least text counts."""
    row = [*ledger.BUSINESS_KEY, "account_name", *ledger.LINEAGE_COLUMNS]
    unread = conform(bronze, extra={"balance_text": "VL_SALDO_FINAL"}).where("closing_balance is null")
    texts = unread.groupBy(*row).agg(F.min("balance_text").alias("balance_text"))
    same = [dropped[c].eqNullSafe(texts[c]) for c in row] + [dropped["closing_balance"].isNull()]
    return dropped.join(texts, same, "left").select(dropped["*"], texts["balance_text"])


def repaired(dropped: DataFrame, silver: DataFrame) -> DataFrame:
    """Quarantine rows: each dropped row with its repaired values and whether it can join ``silver``.

    Status: ``rejected`` if the repaired row still fails a drop rule, ``duplicate`` if its key is taken, else ``recovered``.
    """
    rules = [r for r in ledger.rules() if r.action == "drop"]
    key = ledger.BUSINESS_KEY
    tried = with_flags(
        dropped.select(
            F.col("entity_id").alias("_written_id"),
            F.trim("entity_id").alias("entity_id"),
            F.coalesce("closing_balance", balance_with_thousands("balance_text")).alias("closing_balance"),
            *[c for c in dropped.columns if c not in ("entity_id", "closing_balance", *(r.name for r in rules))],
        ),
        rules,
    )
    valid = tried.where(passes_drop_rules(rules))
    taken = silver.select(*key).join(valid.select(*key), key, "left_semi").withColumn("_taken", F.lit(True))
    # A key has one row for each way its operator code was padded.
    arrival = Window.partitionBy(*key).orderBy("_ingested_at", "_source_file", "_written_id")
    placed = valid.withColumn("_place", F.row_number().over(arrival)).join(taken, key, "left")
    free = F.col("_taken").isNull() & (F.col("_place") == 1)
    judged = placed.withColumn("status", F.when(free, "recovered").otherwise("duplicate")).unionByName(
        tried.where(~passes_drop_rules(rules)).withColumn("status", F.lit("rejected")), allowMissingColumns=True
    )
    return judged.withColumnsRenamed({"entity_id": "repaired_entity_id", "closing_balance": "repaired_balance"}).withColumnRenamed(
        "_written_id", "entity_id"
    ).select(*QUARANTINE_COLUMNS)


def recover_dropped(layers: Layers, as_of: dt.date | str | None = None) -> DataFrame:
    """Quarantine what silver dropped since the last recovery, add repaired rows to silver, and update gold.

    Returns the whole quarantine. Its decisions are written first, then silver, gold and a mark that all
    is done; a recovery that was stopped goes on from what is written, and a repeated one adds nothing.
    """
    rules = ledger.rules(as_of)
    last = layers.last_update()
    written = [int(u) for u in layers.folders("quarantine", "update_id") if layers.is_whole(f"quarantine/update_id={u}")]
    if last is not None and last not in written:
        survivors = layers.read("survivors").where(F.col("update_id") <= last)
        if written:
            survivors = survivors.where(F.col("update_id") > max(written))
        dropped = survivors.where(~passes_drop_rules(rules)).withColumn("failed_rules", failed_drop_rules(rules))
        dropped = dropped.select(*ledger.SILVER_COLUMNS, "failed_rules")
        layers.write_update(repaired(with_balance_text(dropped, layers.bronze()), layers.silver()), "quarantine", last)
        written.append(last)
    for update in written:
        mark = f"recovered/{layers.reload}/{update}"
        if layers.read_state(mark) is not None:
            continue
        rows = layers.spark.read.parquet(layers.path(f"quarantine/update_id={update}")).where("status = 'recovered'")
        rows = rows.withColumn("entity_id", F.col("repaired_entity_id")).withColumn("closing_balance", F.col("repaired_balance"))
        layers.write_update(rows.select(*ledger.SILVER_COLUMNS, run_id("_ingested_at").alias("run_id")), "silver", update - 2**32)
        refresh_gold(layers, also=[row.period_date for row in rows.select("period_date").distinct().collect()])
        layers.write_state(mark, "")
    quarantine = layers.read("quarantine")
    if quarantine is None:
        return layers.spark.createDataFrame([], QUARANTINE_SCHEMA)
    return quarantine.select(*QUARANTINE_COLUMNS)
