"""A 17-line ledger with known indicators, run through the whole file-to-gold chain."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators.indicators import gold_indicators
from ledgerflow.operators.quality import rule_totals
from ledgerflow.operators.refine import flagged_survivors
from ledgerflow import ledger
from ledgerflow.sources.delimited import parse_files
from ledgerflow.streaming.layers import Layers
from ledgerflow.streaming.silver import refine_batch

# Made up for the test: an operator ledger with a duplicate line, another
# account class, a zero-revenue operator, parent and child accounts, a negative
# revenue, a leading-zero code, and rows failing each drop rule.
GOLDEN = """REG_ANS;DATA;CD_CONTA_CONTABIL;DESCRICAO;VL_SALDO_FINAL
100;2024-03-31;31;Contraprestações;1000,00
100;2024-03-31;31;Contraprestações;1000,00
100;2024-03-31;32;Outras receitas;250,50
100;2024-03-31;41;Eventos;800,25
100;2024-03-31;11;Caixa;99,00
200;2024-03-31;41;Eventos;300,00
300;2024-03-31;21;Provisões;10,00
400;2024-03-31;3;Receitas;100,00
400;2024-03-31;31;Contraprestações;100,00
500;2024-03-31;31;Estorno;-100,00
500;2024-03-31;41;Eventos;50,00
0600;2024-03-31;31;Contraprestações;10000000,00
0600;2024-03-31;41;Eventos;8765500,01
AB1;2024-03-31;31;Registro inválido;5,00
;2024-03-31;31;Sem registro;abc
100;2024-03-31;;Sem conta;5,00
100;2024-03-31;42;Milhar;1.234,56
"""

EXPECTED_GOLD = {
    "100": ("1250.50", "800.25", "450.25", "36.01"),
    "200": ("0.00", "300.00", "-300.00", None),
    "400": ("200.00", "0.00", "200.00", "100.00"),
    "500": ("-100.00", "50.00", "-150.00", "150.00"),
    "0600": ("10000000.00", "8765500.01", "1234499.99", "12.35"),
}


@pytest.fixture()
def golden_bronze(spark):
    files = spark.createDataFrame(
        [("/landing/1T2024/golden.csv", bytearray(GOLDEN.encode("iso-8859-1")))], "path string, content binary"
    )
    rows = parse_files(files, keep=["path"], preferred=ledger.BRONZE_COLUMNS)
    return rows.select(
        *[c for c in rows.columns if c != "path"],
        F.col("path").alias("_source_file"),
        F.lit(dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)).alias("_ingested_at"),
    )


def test_parse_keeps_latin1_text(golden_bronze):
    names = {r.DESCRICAO for r in golden_bronze.collect()}
    assert "Contraprestações" in names and "Provisões" in names
    assert golden_bronze.count() == 17


def test_rule_counts(golden_bronze):
    flagged = flagged_survivors(golden_bronze, as_of=dt.date(2025, 1, 1))
    totals = rule_totals(flagged, ledger.rules(dt.date(2025, 1, 1))).first()
    assert totals["input_rows"] == 16
    assert totals["failed_entity_id_valid"] == 2
    assert totals["failed_account_present"] == 1
    assert totals["failed_balance_numeric"] == 2
    assert totals["failed_period_plausible"] == 0
    assert totals["dropped_rows"] == 4


def test_gold_values(spark, golden_bronze, tmp_path):
    layers = Layers(spark, str(tmp_path / "pipeline"))
    refine_batch(layers, golden_bronze, as_of=dt.date(2025, 1, 1), per_run=False, batch_id=0)
    silver = layers.silver()
    assert silver.count() == 12
    gold = {r.entity_id: r for r in gold_indicators(silver).collect()}
    assert set(gold) == set(EXPECTED_GOLD)
    for entity, (rev, exp, net, margin) in EXPECTED_GOLD.items():
        row = gold[entity]
        assert row.revenue == Decimal(rev)
        assert row.expense == Decimal(exp)
        assert row.net_result == Decimal(net)
        assert row.margin_pct == (None if margin is None else Decimal(margin))
        assert row.period_date == dt.date(2024, 3, 31)
