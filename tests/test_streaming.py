"""Triggered updates over a landing folder, step by step, with state carried across runs."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerflow.errors import QualityGateError
from ledgerflow.streaming.layers import Layers
from ledgerflow.streaming.refresh import rebuild, refresh
from ledgerflow.streaming.sources import landing_zone_stream
from tests.test_golden_ledger import GOLDEN

AS_OF = dt.date(2025, 1, 1)


def run(n: int) -> dt.datetime:
    return dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=7 * n)


def land(root, name: str, text: str, encoding: str = "iso-8859-1") -> str:
    path = os.path.join(root, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(text.encode(encoding))
    return path


def gold_map(layers):
    return {(r.entity_id, r.period_date): (r.revenue, r.expense, r.margin_pct) for r in layers.gold().collect()}


@pytest.mark.parametrize("with_content", [True, False], ids=["bytes-in-stream", "csv-reader-by-layout"])
def test_update_sequence(spark, tmp_path, with_content):
    # Every file landed below is made up for the test.
    landing = str(tmp_path / "landing")
    layers = Layers(spark, str(tmp_path / "pipeline"))

    def update(n):
        return refresh(layers, landing_zone_stream(spark, landing, with_content=with_content), AS_OF, run(n))

    land(landing, "1T2024/golden.csv", GOLDEN)
    update(1)
    gold = gold_map(layers)
    assert gold[("100", dt.date(2024, 3, 31))] == (Decimal("1250.50"), Decimal("800.25"), Decimal("36.01"))
    assert layers.silver().count() == 12
    bronze_rows = layers.bronze().count()
    assert bronze_rows == 17

    # nothing new: no table changes
    update(2)
    assert layers.bronze().count() == bronze_rows
    assert layers.silver().count() == 12

    # a restatement of an admitted key, and a valid amount for a key whose first arrival was dropped
    land(landing, "1T2024/resend.csv", "REG_ANS;DATA;CD_CONTA_CONTABIL;DESCRICAO;VL_SALDO_FINAL\n100;2024-03-31;31;Contraprestações;999,00\n100;2024-03-31;42;Milhar;1234,56\n")
    update(3)
    assert layers.bronze().count() == bronze_rows + 2
    assert layers.silver().count() == 12
    assert gold_map(layers) == gold
    assert layers.silver().where((F.col("entity_id") == "100") & (F.col("account_code") == "42")).count() == 0

    # the earliest accepted period, in a reordered layout with an extra column
    land(landing, "1T2010/drift.csv", "DATA;REG_ANS;CD_CONTA_CONTABIL;DESCRICAO;VL_SALDO_INICIAL;VL_SALDO_FINAL\n2010-01-01;700;31;Receita;1,00;50,00\n")
    update(4)
    bronze = layers.bronze()
    assert "VL_SALDO_INICIAL" in bronze.columns
    assert bronze.where(F.col("VL_SALDO_INICIAL").isNotNull()).count() == 1
    assert bronze.where(F.col("REG_ANS") == "700").first().DATA == "2010-01-01"
    assert gold_map(layers)[("700", dt.date(2010, 1, 1))][0] == Decimal("50.00")

    # rewriting a taken path is not read again
    land(landing, "1T2024/golden.csv", GOLDEN.replace("1000,00", "1,00"))
    update(5)
    assert layers.bronze().count() == bronze_rows + 3

    # the change feed after the first update holds the rows admitted since
    changes = layers.silver_changes(0)
    assert {r.entity_id for r in changes.collect()} == {"700"}

    # tables registered with comments and layer tags
    assert {r._source_file.rsplit("/", 1)[-1] for r in layers.bronze().select("_source_file").distinct().collect()} == {
        "golden.csv",
        "resend.csv",
        "drift.csv",
    }
    assert all(r._source_file.startswith("file:/") for r in layers.bronze().select("_source_file").collect())
    names = layers.register("statements_test")
    assert "statements_test.silver_statements" in names
    assert spark.table("statements_test.silver_statements").count() == layers.silver().count()
    props = {r.col_name: r.data_type for r in spark.sql("DESCRIBE TABLE EXTENDED statements_test.gold_indicators").collect()}
    assert "quality=gold" in props["Table Properties"]

    # events: one per silver batch, none doubled
    events = layers.events().where(F.col("table_name") == "silver_statements")
    assert events.count() == events.select("batch_id").distinct().count()

    # rebuild into a new location reproduces silver and gold; bronze is untouched
    rebuilt = Layers(spark, str(tmp_path / "rebuilt"))
    rebuild(rebuilt, layers.path("bronze"), AS_OF)
    assert sorted(map(tuple, rebuilt.silver().drop("_ingested_at").collect())) == sorted(
        map(tuple, layers.silver().drop("_ingested_at").collect())
    )
    assert gold_map(rebuilt) == gold_map(layers)
    assert layers.bronze().count() == bronze_rows + 3

    # an implausible period aborts: bronze keeps the row, silver and gold stay
    events_before = layers.events().where("table_name <> 'bronze_statements'").count()
    update(5)  # nothing new: no table changes
    assert layers.events().where("table_name <> 'bronze_statements'").count() == events_before
    silver_before = layers.silver().count()
    gold_before = gold_map(layers)
    land(landing, "4T2009/old.csv", "REG_ANS;DATA;CD_CONTA_CONTABIL;DESCRICAO;VL_SALDO_FINAL\n800;2009-12-31;31;Receita;1,00\n")
    with pytest.raises(QualityGateError):
        update(6)
    assert layers.bronze().count() == bronze_rows + 4
    assert layers.silver().count() == silver_before
    assert gold_map(layers) == gold_before
    assert layers.events().where("table_name <> 'bronze_statements'").count() == events_before


def test_two_deliveries_equal_one(spark, data_dir, tmp_path):
    """Splitting bronze into two updates admits the same keys at the same runs as one update."""
    bronze = spark.read.parquet(f"{data_dir}/sf0.001/ledger_rows.parquet")
    micros = F.unix_micros("_ingested_at")
    lo, hi = bronze.agg(F.min(micros), F.max(micros)).first()
    cut = micros <= F.lit((lo + hi) // 2)

    from ledgerflow.streaming.refresh import run_refinement

    once = Layers(spark, str(tmp_path / "once"))
    once.stage_bronze(bronze)
    run_refinement(once, AS_OF, enforce_fail_rules=False)

    twice = Layers(spark, str(tmp_path / "twice"))
    twice.stage_bronze(bronze.where(cut))
    run_refinement(twice, AS_OF, enforce_fail_rules=False)
    twice.stage_bronze(bronze.where(~cut))
    run_refinement(twice, AS_OF, enforce_fail_rules=False)

    def admitted(layers):
        return sorted(
            (tuple(r) for r in layers.read("survivors").select("entity_id", "period_date", "account_code", "_ingested_at").collect()),
            key=repr,
        )

    assert admitted(twice) == admitted(once)
    assert twice.read("survivors").select("update_id").distinct().count() == 2


def test_intake_paths_agree(spark, tmp_path):
    """Bytes parsed in rows and files scanned by layout give the same bronze rows."""
    from tests.test_delimited import HAND_MADE

    from ledgerflow.streaming.bronze import run_intake

    landing = tmp_path / "landing"
    for path, content in HAND_MADE:
        target = landing / path.lstrip("/")
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_bytes(content)
    results = []
    for with_content in (True, False):
        layers = Layers(spark, str(tmp_path / f"p{with_content}"))
        run_intake(layers, landing_zone_stream(spark, str(landing), with_content=with_content), run(1))
        bronze = layers.bronze().drop("load_id")
        results.append(sorted((tuple(r) for r in bronze.collect()), key=repr))
        assert bronze.count() == 5
    assert results[0] == results[1]


def test_replays_do_not_double(spark, data_dir, tmp_path):
    """Loading the same bronze rows again, or replaying an intake run, replaces instead of adding."""
    from ledgerflow.streaming.bronze import ingest_files

    layers = Layers(spark, str(tmp_path / "p"))
    bronze = spark.read.parquet(f"{data_dir}/sf0.001/ledger_rows.parquet")
    layers.stage_bronze(bronze)
    layers.stage_bronze(bronze)
    assert layers.bronze().count() == bronze.count()

    files = spark.read.parquet(f"{data_dir}/sf0.001/landed_files.parquet")
    first = ingest_files(layers, files, batch_id=0, run_at=run(1)).count()
    ingest_files(layers, files, batch_id=0)  # a replay of the same run reuses its recorded time
    assert layers.bronze().count() == bronze.count() + first
    events = layers.events().where(F.col("table_name") == "bronze_statements")
    assert events.count() == 1


def test_loads_never_replace_each_other(spark, tmp_path):
    """Intakes at the same time and backfills that end at the same time all stay; upper-case suffixes are taken."""
    layers, landing = Layers(spark, str(tmp_path / "tables")), tmp_path / "landing"
    landing.mkdir()
    for k, name in enumerate(("a.csv", "b.CSV")):
        (landing / name).write_text(f"REG_ANS;DATA;CD_CONTA_CONTABIL;DESCRICAO;VL_SALDO_FINAL\n{k};2020-03-31;31;x;1,00\n")
        refresh(layers, landing_zone_stream(spark, str(landing)), AS_OF, run(1))
    assert layers.bronze().count() == 2
    rows = layers.bronze().drop("load_id")
    for k in (0, 1, 1):
        layers.stage_bronze(rows.where(F.col("REG_ANS") == str(k)))
    assert layers.bronze().count() == 4
