"""Reloads of corrected files and repairs of dropped rows, against plain recomputation."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from ledgerflow import ledger
from ledgerflow.errors import QualityGateError
from ledgerflow.functions import date_from_text, decimal_from_text
from ledgerflow.operators.indicators import class_sums, gold_indicators
from ledgerflow.operators.quality import keep_valid
from ledgerflow.operators.refine import flagged_survivors
from ledgerflow.plans import pipeline
from ledgerflow.sources.delimited import parse_files
from ledgerflow.sources.tables import read_table
from ledgerflow.streaming import recovery, refresh
from ledgerflow.streaming.corrections import reload_corrected
from ledgerflow.streaming.layers import Layers
from tests.conftest import rows_of
from tests.test_updates import AS_OF, HEADER, UTC, files_of, row, write_ledger

FILES = "path string, modification_time timestamp, length bigint, content binary"


def write_landed(spark, folder, *versions):
    """Made-up versions of files: (path, day written, lines)."""
    rows = [(path, dt.datetime(2024, 6, day, tzinfo=UTC), 0, bytearray((HEADER + lines).encode())) for path, day, lines in versions]
    spark.createDataFrame(rows, FILES).coalesce(1).write.mode("append").parquet(f"{folder}/landed_files.parquet")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_reloaded_gold_is_that_of_the_latest_versions(spark, data_dir, scale):
    tables = f"{data_dir}/{scale}"
    got = pipeline.corrected_files_reload(spark, tables, dt.date(2026, 12, 31))
    parsed = parse_files(
        read_table(spark, tables, "landed_files").select("path", "modification_time", "content").distinct(), ["path", "modification_time"]
    )

    def gold(pick):
        chosen = read_table(spark, tables, "landed_files").groupBy("path").agg(pick("modification_time").alias("modification_time"))
        bronze = parsed.join(chosen, ["path", "modification_time"]).withColumnRenamed("path", "_source_file")
        survivors = flagged_survivors(bronze.withColumn("_ingested_at", F.lit(dt.datetime(2026, 12, 1))), dt.date(2026, 12, 31))
        return keep_valid(survivors, ledger.rules())

    assert rows_of(got.select("entity_id", "period_date", "revenue", "expense", "net_result", "margin_pct")) == rows_of(gold_indicators(gold(F.max)))
    before = {(r.entity_id, r.period_date): (r.revenue, r.expense) for r in class_sums(gold(F.min)).collect()}
    rows = got.collect()
    assert rows
    for r in rows:
        assert (r.previous_revenue, r.previous_expense) == before.get((r.entity_id, r.period_date), (None, None))


def test_a_deployment_goes_on_after_reloads(spark, tmp_path):
    """Made-up files: one corrected twice, losing an account that another file then delivers, and one left alone."""
    root, tables = str(tmp_path / "root"), tmp_path / "tables"
    write_landed(spark, tables, ("/a", 3, "1;2024-03-31;3;x;1,00\n1;2024-03-31;4;x;5,00\n"), ("/b", 3, "2;2024-03-31;3;x;7,00\n"))
    write_landed(spark, tables, ("/a", 4, "1;2024-03-31;3;x;2,00\n"))

    def run():
        return {r.entity_id: (r.revenue, r.expense, r.previous_revenue) for r in pipeline.corrected_files_reload(spark, str(tables), AS_OF, root=root).collect()}

    assert run() == {"1": (2, 0, 1), "2": (7, 0, 7)}
    before = files_of(tmp_path / "root")
    assert run() == {"1": (2, 0, 1), "2": (7, 0, 7)}
    assert files_of(tmp_path / "root") == before

    write_landed(spark, tables, ("/a", 5, "1;2024-03-31;3;x;3,00\n"), ("/c", 5, "1;2024-03-31;4;x;9,00\n2;2024-03-31;3;x;8,00\n"))
    assert run() == {"1": (3, 9, 1), "2": (7, 0, 7)}
    layers = Layers(spark, root)
    assert layers.reload == 2
    assert rows_of(layers.bronze().select("_source_file", "VL_SALDO_FINAL")) == [("/a", "3,00"), ("/b", "7,00"), ("/c", "8,00"), ("/c", "9,00")]
    assert rows_of(layers.gold()) == rows_of(gold_indicators(layers.silver()))
    for reload in (0, 2):
        Layers(spark, root, reload).register("reload_test")
    assert [r.expense for r in spark.table("reload_test.gold_indicators").where("entity_id = '1'").collect()] == [9]


def test_a_bad_correction_changes_nothing(spark, tmp_path):
    """A made-up correction with a period far in the future."""
    root, tables = str(tmp_path / "root"), tmp_path / "tables"
    write_landed(spark, tables, ("/a", 3, "1;2024-03-31;3;x;1,00\n"))
    pipeline.landed_indicators(spark, str(tables), AS_OF, root=root)
    write_landed(spark, tables, ("/a", 4, "1;2094-03-31;3;x;2,00\n"))
    layers = Layers(spark, root)
    gold = rows_of(layers.gold())
    with pytest.raises(QualityGateError):
        reload_corrected(layers, read_table(spark, str(tables), "landed_files"), AS_OF)
    layers = Layers(spark, root)
    assert layers.reload == 0 and rows_of(layers.gold()) == gold
    assert [r.VL_SALDO_FINAL for r in layers.bronze().collect()] == ["1,00"]
    write_landed(spark, tables, ("/a", 5, "1;2024-03-31;3;x;4,00\n"))
    after = reload_corrected(layers, read_table(spark, str(tables), "landed_files"), AS_OF)
    assert [r.revenue for r in after.gold().collect()] == [4]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_repairs_equal_a_plain_loop(spark, data_dir, tmp_path, scale):
    plausible = date_from_text("DATA").between(dt.date(2010, 1, 1), dt.date(2026, 12, 31))
    read_table(spark, f"{data_dir}/{scale}", "ledger_rows").where(plausible).write.parquet(f"{tmp_path}/ledger_rows.parquet")
    got = pipeline.dropped_rows_recovery(spark, str(tmp_path), dt.date(2026, 12, 31))
    bronze = read_table(spark, str(tmp_path), "ledger_rows")
    flagged = flagged_survivors(bronze, extra={"text": "VL_SALDO_FINAL"}).withColumn(
        "undotted", decimal_from_text("text", thousands_separator=".")
    )
    silver, dropped = set(), []
    for r in flagged.collect():
        if r.entity_id_valid and r.account_present and r.balance_numeric:
            silver.add((r.entity_id, r.account_code, r.period_date))
        else:
            dropped.append(r)
    expected = []
    for r in sorted(dropped, key=lambda r: (r._ingested_at, r._source_file, r.entity_id or "")):
        entity = None if r.entity_id is None else r.entity_id.strip(" ")
        balance = r.closing_balance
        if balance is None and re.fullmatch(r"-?[0-9]{1,3}(\.[0-9]{3})+(,[0-9]+)?", (r.text or "").strip(" ")):
            balance = r.undotted
        key = (entity, r.account_code, r.period_date)
        if not re.fullmatch("[0-9]+", entity or "") or r.account_code is None or balance is None:
            status = "rejected"
        else:
            status = "duplicate" if key in silver else "recovered"
            silver.add(key)
        expected.append((r.entity_id, r.period_date, r.account_code, entity, balance, status))
    assert rows_of(got) == sorted(expected, key=repr)
    assert scale == "odd" or {e[-1] for e in expected} == {"rejected", "duplicate", "recovered"}


def test_recovered_rows_join_silver_once(spark, tmp_path, monkeypatch):
    """A made-up ledger with padded codes and a dotted balance; the first recovery stops before gold."""
    root, tables = str(tmp_path / "root"), tmp_path / "tables"
    rows = [
        row("1", "2024-03-31", "3", "10,00"),
        row(" 1", "2024-03-31", "3", "11,00"),
        row(" 2", "2024-03-31", "3", "-1.234,56"),
        row("2 ", "2024-03-31", "3", "6,00", 2),
        row("3", "2024-03-31", "3", "1.23,00"),
    ]
    write_ledger(spark, tables, rows)

    def run():
        return {r.entity_id: r.status for r in pipeline.dropped_rows_recovery(spark, str(tables), AS_OF, root=root).collect()}

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    monkeypatch.setattr(recovery, "refresh_gold", stop)
    with pytest.raises(RuntimeError):
        run()
    monkeypatch.setattr(recovery, "refresh_gold", refresh.refresh_gold)
    outcome = {" 1": "duplicate", " 2": "recovered", "2 ": "duplicate", "3": "rejected"}
    assert run() == outcome
    before = files_of(tmp_path / "root")
    assert run() == outcome
    assert files_of(tmp_path / "root") == before

    # A later delivery of the recovered key is not admitted again; a further dropped row is judged by itself.
    write_ledger(spark, tables, [*rows, row("2", "2024-03-31", "3", "99,00", 5, "g"), row("4 ", "2023-12-31", "4", "3,00", 5, "g")])
    assert run() == {**outcome, "4 ": "recovered"}
    layers = Layers(spark, root)
    assert sorted((r.entity_id, float(r.revenue), float(r.expense)) for r in layers.gold().collect()) == [("1", 10, 0), ("2", -1234.56, 0), ("4", 0, 3)]
    assert layers.silver().count() == 3
    reasons = {r.entity_id: r.failed_rules for r in layers.read("quarantine").collect()}
    assert reasons[" 2"] == ["entity_id_valid", "balance_numeric"] and reasons["3"] == ["balance_numeric"]
