"""Plan shape: native expressions in the hot path, one aggregate for all rules, pruned scans."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerflow import ledger
from ledgerflow.operators.indicators import gold_indicators
from ledgerflow.operators.quality import rule_totals
from ledgerflow.operators.refine import flagged_survivors
from ledgerflow.plans import consistency, diagnostics, landing, pipeline, refining
from ledgerflow.streaming import silver


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInArrow", "MapInPandas")


def test_refinement_and_gold_stay_in_the_jvm(spark, data_dir):
    bronze = refining.bronze_rows(spark, f"{data_dir}/sf0.001")
    flagged = flagged_survivors(bronze)
    for df in (flagged, gold_indicators(flagged.where("entity_id_valid")), landing.csv_dialect_parse(spark, f"{data_dir}/sf0.001")):
        text = plan(df)
        assert not any(node in text for node in PYTHON_NODES), text


def test_one_aggregate_counts_every_rule(spark, data_dir):
    bronze = refining.bronze_rows(spark, f"{data_dir}/sf0.001")
    totals = rule_totals(flagged_survivors(bronze), ledger.rules())
    text = totals._jdf.queryExecution().optimizedPlan().toString()
    # the dedup aggregate plus exactly one aggregate for the four rules
    assert text.count("Aggregate [") == 2, text


def test_dedup_combines_before_the_shuffle(spark, data_dir):
    text = plan(refining.dedup_business_key(spark, f"{data_dir}/sf0.001"))
    assert "partial_min" in text and "partial_count" in text


def test_scan_reads_only_needed_columns(spark, data_dir):
    text = plan(refining.conform_types(spark, f"{data_dir}/sf0.001"))
    assert "VL_SALDO_INICIAL" not in text


@pytest.mark.parametrize(
    "query",
    [
        refining.dedup_business_key,
        diagnostics.dropped_rows_with_reasons,
        diagnostics.exact_duplicate_lines,
        diagnostics.blocked_valid_restatements,
        diagnostics.conflicting_restatements,
        consistency.opening_balance_check,
        diagnostics.bronze_silver_reconciliation,
        consistency.suspect_balances,
        refining.gold_as_of,
    ],
)
def test_no_task_sorts_or_hashes_its_part_of_the_input(spark, tmp_path, query):
    write_ledger_of_one_row(spark, tmp_path)
    assert_rows_go_straight_to_the_first_shuffle(plan(query(spark, str(tmp_path))))


@pytest.mark.parametrize("query", [pipeline.stream_quality_metrics, refining.ledger_indicators])
def test_no_task_of_an_update_sorts_or_hashes_its_part_of_the_input(spark, tmp_path, monkeypatch, query):
    plans = []

    def noted(*args):
        survivors = flagged_survivors(*args)
        plans.append(plan(survivors))
        return survivors

    monkeypatch.setattr(silver, "flagged_survivors", noted)
    write_ledger_of_one_row(spark, tmp_path)
    query(spark, str(tmp_path))
    assert plans
    for text in plans:
        assert_rows_go_straight_to_the_first_shuffle(text)


def write_ledger_of_one_row(spark, folder):
    row = ("1", "2020-03-31", "31", "Receita", None, "1,00", "a.csv", dt.datetime(2020, 5, 1))
    names = [f"{c} string" for c in [*ledger.BRONZE_COLUMNS, "_source_file"]]
    spark.createDataFrame([row], ", ".join([*names, "_ingested_at timestamp"])).write.parquet(f"{folder}/ledger_rows.parquet")


def assert_rows_go_straight_to_the_first_shuffle(text):
    steps = text.splitlines()
    before_shuffle = steps[max(i for i, step in enumerate(steps) if "Exchange" in step) + 1 :]
    assert before_shuffle and not any("Sort" in step or "Aggregate" in step for step in before_shuffle), steps
