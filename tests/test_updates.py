"""Updates of a lasting deployment: nothing is lost, repeated or blocked, whenever they stop."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from ledgerflow.errors import QualityGateError
from ledgerflow.operators.indicators import gold_indicators
from ledgerflow.plans import pipeline
from ledgerflow.streaming import keys, refresh, updates
from ledgerflow.streaming.bronze import ingest_files
from ledgerflow.streaming.layers import Layers
from tests.conftest import rows_of

AS_OF = dt.date(2025, 12, 31)
UTC = dt.timezone.utc
HEADER = "REG_ANS;DATA;CD_CONTA_CONTABIL;DESCRICAO;VL_SALDO_FINAL\n"
BRONZE = "REG_ANS string, DATA string, CD_CONTA_CONTABIL string, DESCRICAO string, VL_SALDO_FINAL string, _source_file string, _ingested_at timestamp"


def row(entity: str, period: str, code: str, amount: str, day: int = 1, file: str = "f"):
    """A made-up bronze row."""
    return (entity, period, code, "x", amount, file, dt.datetime(2024, 5, day, tzinfo=UTC))


def files_of(root) -> dict:
    return {p: p.stat().st_mtime_ns for p in root.rglob("*.parquet") if "_state" not in p.parts}


def test_backfills_of_rows_in_pairs_both_stay(spark, tmp_path):
    """Made-up loads in which every row occurs twice, and one where a value moves to the next column."""
    layers = Layers(spark, str(tmp_path))
    a, b = row("1", "2024-03-31", "3", "1,00"), row("2", "2024-03-31", "3", "1,00")
    moved = [("7", None, *a[2:]), (None, "7", *a[2:])]
    for rows in ([a, a], [b, b], [b, b], moved[:1], moved[1:]):
        layers.stage_bronze(spark.createDataFrame(rows, BRONZE))
    assert layers.bronze().count() == 6


def test_a_stop_while_an_intake_time_is_written_blocks_nothing(spark, tmp_path):
    """A made-up file; the hidden file is what a stopped run leaves behind."""
    layers = Layers(spark, str(tmp_path))
    (tmp_path / "_state" / "bronze_runs").mkdir(parents=True)
    (tmp_path / "_state" / "bronze_runs" / ".0.tmp").write_text("")
    content = bytearray((HEADER + "1;2024-03-31;3;x;1,00\n").encode())
    landed = spark.createDataFrame([("/a.csv", dt.datetime(2024, 5, 1, tzinfo=UTC), content)], "path string, modification_time timestamp, content binary")
    ingest_files(layers, landed, 0)
    assert layers.bronze().count() == 1 and layers.read_state("bronze_runs/0")


def write_ledger(spark, folder, rows):
    spark.createDataFrame(rows, BRONZE).write.mode("overwrite").parquet(f"{folder}/ledger_rows.parquet")


@pytest.fixture()
def tables(spark, tmp_path):
    """Made-up tables: a ledger of two operators and one landed file."""
    folder = tmp_path / "tables"
    write_ledger(spark, folder, [row("1", "2024-03-31", "3", "10,00"), row("2", "2023-12-31", "4", "5,00")])
    landed = [("/a.csv", dt.datetime(2024, 6, 3, tzinfo=UTC), 0, bytearray((HEADER + "3;2024-03-31;3;x;7,00\n").encode()))]
    schema = "path string, modification_time timestamp, length bigint, content binary"
    spark.createDataFrame(landed, schema).write.parquet(f"{folder}/landed_files.parquet")
    return folder


def test_rows_that_the_ledger_gains_reach_gold_and_bronze(spark, tables, tmp_path):
    """Made-up additions: a new file, and a further row (equal to an earlier one) of a file that was taken before."""
    root = str(tmp_path / "root")
    assert pipeline.triggered_refresh(spark, str(tables), AS_OF, root=root).count() == 3
    old = [row("1", "2024-03-31", "3", "10,00"), row("2", "2023-12-31", "4", "5,00")]
    write_ledger(spark, tables, [*old, old[0], row("1", "2024-03-31", "31", "2,00"), row("9", "2024-03-31", "3", "1,00", 2, "g")])
    gold = {r.entity_id: r.revenue for r in pipeline.triggered_refresh(spark, str(tables), AS_OF, root=root).collect()}
    assert gold == {"1": 12, "2": 0, "3": 7, "9": 1}
    layers = Layers(spark, root)
    assert layers.bronze().count() == 6
    rebuilt = refresh.rebuild(Layers(spark, str(tmp_path / "again")), layers.path("bronze"), AS_OF)
    assert rows_of(rebuilt) == rows_of(layers.gold())


def test_only_touched_quarters_of_gold_are_rewritten(spark, tables, tmp_path):
    root = tmp_path / "root"
    changes = {r.period_date: r for r in pipeline.incremental_gold(spark, str(tables), AS_OF, root=str(root)).collect()}
    first, second = changes[dt.date(2023, 12, 31)], changes[dt.date(2024, 3, 31)]
    assert (first.touched, first.new_rows, first.operators, first.changed_operators) == (False, 0, 1, 0)
    assert (second.touched, second.new_rows, second.operators, second.changed_operators, second.revenue) == (True, 1, 2, 1, 17)
    before = files_of(root)
    again = pipeline.incremental_gold(spark, str(tables), AS_OF, root=str(root))
    assert again.where("touched or new_rows + changed_operators > 0").count() == 0 and files_of(root) == before


def test_gold_equals_a_full_recompute_after_random_updates(spark, tmp_path):
    """Made-up updates that repeat keys, cancel amounts out, or add accounts of other classes only."""
    draw, layers = random.Random(6), Layers(spark, str(tmp_path))
    periods = ["2023-12-31", "2024-03-31", "2024-06-30", "2024-09-30"]
    for number in range(4):
        some = draw.sample(periods, 2)
        rows = [
            row(str(draw.randint(1, 4)), draw.choice(some), draw.choice(["3", "31", "4", "41", "5", "6"]), str(draw.randint(-2, 2)), number + 1, f"f{number}")
            for _ in range(12)
        ]
        layers.stage_bronze(spark.createDataFrame(rows, BRONZE))
        before, since = {r: (tmp_path / "gold" / f"period_date={r}") for r in periods}, layers.gold_through()
        times = {r: files_of(folder) for r, folder in before.items() if folder.exists()}
        old = {(r.entity_id, r.period_date): (r.revenue, r.expense) for r in layers.gold().collect()}
        refresh.run_refinement(layers, AS_OF)
        refresh.refresh_gold(layers)
        assert rows_of(layers.gold()) == rows_of(gold_indicators(layers.silver()))
        new = {(r.entity_id, r.period_date): (r.revenue, r.expense) for r in layers.gold().collect()}
        for change in refresh.gold_changes(layers, since).collect():
            changed = sum(old.get(k) != v for k, v in new.items() if k[1] == change.period_date)
            assert change.changed_operators == changed and (change.touched or not changed)
            if not change.touched:
                assert files_of(before[str(change.period_date)]) == times[str(change.period_date)]


def landed_weeks(spark, *weeks):
    """Made-up file writes: (path, days after Monday 2024-05-06, lines)."""
    rows = [
        (path, dt.datetime(2024, 5, 6, tzinfo=UTC) + dt.timedelta(days=day), 0, bytearray((HEADER + lines).encode()))
        for path, day, lines in weeks
    ]
    return spark.createDataFrame(rows, "path string, modification_time timestamp, length bigint, content binary")


WRITES = [
    ("/a.csv", 0, "1;2024-03-31;3;x;10,00\n1;2024-03-31;4;x;4,00\n"),
    ("/b.csv", 6.99, "1;2024-03-31;3;x;99,00\n2;2024-03-31;3;x;1,00\n"),
    ("/a.csv", 9, "1;2024-03-31;3;x;55,00\n"),
    ("/c.csv", 30, "2;2024-03-31;4;x;n/d\n3;2023-12-31;3;x;5,00\n"),
]


def report(layers, landed):
    return [tuple(r)[:8] for r in updates.run_weekly_updates(layers, landed, AS_OF).orderBy("week").collect()]


def test_weekly_updates_report_what_each_added(spark, tmp_path, monkeypatch):
    landed = landed_weeks(spark, *WRITES)
    expected = [
        (dt.date(2024, 5, 6), 2, 4, 3, 2, 11, 4, False),
        (dt.date(2024, 5, 13), 0, 0, 0, 2, 11, 4, False),  # only a path written again
        (dt.date(2024, 6, 3), 1, 2, 1, 3, 16, 4, False),
    ]
    whole = Layers(spark, str(tmp_path / "whole"))
    assert report(whole, landed) == expected
    before = files_of(tmp_path / "whole")
    assert report(whole, landed) == expected and files_of(tmp_path / "whole") == before
    metrics = whole.events().where("table_name = 'silver_statements'")
    assert metrics.count() == 2

    # Stopped in the second stage, between two updates, and before a report: the same reports.
    stopped = Layers(spark, str(tmp_path / "stopped"))
    for stage in ("run_refinement", "refresh_gold"):
        with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
            patch.setattr(updates, stage, lambda *a, **k: (_ for _ in ()).throw(KeyboardInterrupt()))
            report(stopped, landed)
    assert report(stopped, landed_weeks(spark, *WRITES[:3])) == expected[:2]
    assert report(stopped, landed) == expected


def test_an_update_that_fails_makes_later_ones_fail(spark, tmp_path):
    """Made-up files; the second one has a period before 2010."""
    landed = landed_weeks(spark, WRITES[0], ("/old.csv", 8, "1;2009-12-31;3;x;1,00\n"), WRITES[3])
    layers = Layers(spark, str(tmp_path))
    found = report(layers, landed)
    assert [r[1:] for r in found] == [(1, 2, 2, 1, 10, 4, False), (1, 1, 0, 1, 10, 4, True), (1, 2, 0, 1, 10, 4, True)]
    with pytest.raises(QualityGateError):
        refresh.run_refinement(layers, AS_OF)
    assert layers.bronze().count() == 5
    assert updates.run_weekly_updates(Layers(spark, str(tmp_path / "none")), landed.limit(0)).count() == 0


def test_the_key_index_stays_small(spark, tmp_path, monkeypatch):
    """Made-up keys of eighteen updates, merged by threes; a merge that was stopped is repeated."""
    monkeypatch.setattr(keys, "MERGED", 3)
    layers = Layers(spark, str(tmp_path))
    day = F.lit(dt.date(2024, 3, 31))
    periods = spark.range(1).select(day.alias("period_date"), F.lit(1).alias("candidates"))
    for update in range(18):
        layers.write_keys(spark.range(update, update + 1).selectExpr("cast(id as string) entity_id", "'3' account_code").withColumn("period_date", day), update)
        if update == 8:
            (tmp_path / "keys" / "updates=0~8").mkdir()
        if update % 3 == 2:
            seen = layers.admitted_keys(update + 1, periods)
            assert sorted(int(r.entity_id) for r in seen.collect()) == list(range(update + 1))
            assert len(keys.current_folders(layers, update + 1)) <= 6
    # A replayed update doesn't see its own keys.
    assert layers.admitted_keys(17, periods).count() == 17
