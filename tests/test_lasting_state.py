"""Jobs that go on from the tables and files of an earlier call."""

from __future__ import annotations

import datetime as dt
from ledgerflow.plans.pipeline import bronze_ingest, triggered_refresh
from ledgerflow.streaming.layers import Layers
from tests.conftest import rows_of


def test_intake_goes_on_from_its_root(spark, data_dir, tmp_path):
    first, again = (rows_of(bronze_ingest(spark, f"{data_dir}/sf0.001", root=str(tmp_path))) for _ in range(2))
    assert first and again == first


def test_idle_refresh_changes_nothing(spark, data_dir, tmp_path):
    first = rows_of(triggered_refresh(spark, f"{data_dir}/sf0.001", root=str(tmp_path)))
    files = {p: p.stat().st_mtime_ns for layer in ("bronze", "silver", "gold", "events", "keys") for p in (tmp_path / layer).rglob("*.parquet")}
    assert first and rows_of(triggered_refresh(spark, f"{data_dir}/sf0.001", root=str(tmp_path))) == first
    assert files == {p: p.stat().st_mtime_ns for p in files}
    assert len(files) == sum(1 for layer in ("bronze", "silver", "gold", "events", "keys") for _ in (tmp_path / layer).rglob("*.parquet"))


def test_key_index_reads_only_periods_of_the_update(spark, tmp_path):
    layers = Layers(spark, str(tmp_path))
    days = [dt.date(2020, 3, 31), dt.date(2020, 6, 30), None]
    keys = spark.createDataFrame([("1", "3", day) for day in days], "entity_id string, account_code string, period_date date")
    layers.write_keys(keys, 0)
    spark.createDataFrame([(days[0], 1)], "period_date date, candidates long").write.parquet(f"{tmp_path}/periods")
    seen = layers.admitted_keys(1, spark.read.parquet(f"{tmp_path}/periods"))
    assert {r.period_date for r in seen.collect()} == {days[0], None}
    assert "dynamicpruning" in seen._jdf.queryExecution().executedPlan().toString()
    assert layers.admitted_keys(0, spark.read.parquet(f"{tmp_path}/periods")).isEmpty()
