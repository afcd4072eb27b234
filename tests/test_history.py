"""Published versions of the indicators, comparisons between operators, and history from archives."""

from __future__ import annotations

import collections
import datetime as dt
import io
import random
import zipfile
from decimal import Decimal

import pytest
from ledgerflow.plans import history
from ledgerflow.streaming.layers import Layers

D = Decimal
MARCH = dt.date(2024, 3, 31)


def archive(*members: tuple[str, str]) -> bytearray:
    file = io.BytesIO()
    with zipfile.ZipFile(file, "w", zipfile.ZIP_DEFLATED) as z:
        for name, text in members:
            z.writestr(name, text)
    return bytearray(file.getvalue())


HEADER = "REG_ANS;DATA;CD_CONTA_CONTABIL;DESCRICAO;VL_SALDO_FINAL\n"


def line(entity: str, period: str, code: str, amount: str) -> str:
    return f"{entity};{period};{code};x;{amount}\n"


def test_a_bad_quarter_is_set_aside_whole(spark, tmp_path):
    """Made-up archives, at least one for each status."""
    damaged = archive(("1T2021.csv", HEADER + line("1", "2021-03-31", "3", "7,00") * 50))
    damaged[45:50] = b"#####"  # within the compressed member: the archive opens, but the member can't be read
    contents = {
        "a/2020/1T2020.zip": archive(("z.csv", HEADER + line("1", "2020-03-31", "3", "10,00")), ("a.csv", HEADER + line("1", "2020-03-31", "3", "11,00"))),
        "b/2020/1T2020.zip": archive(("x/m.CSV", HEADER + line("1", "2020-03-31", "4", "2,00") + line("1", "2020-03-31", "3", "12,00"))),
        "a/2020/2T2020.zip": archive(("m.csv", HEADER + line("2", "2020-06-30", "3", "1,00") + line("2", "30/06/2020", "31", "1,00"))),
        "a/2020/3T2020.zip": archive(("notes.txt", "x")),
        "b/2020/3T2020.zip": archive(("m.csv", HEADER + line("3", "2020-09-30", "3", "1,00"))),
        "a/2020/4T2020.zip": archive(("m.csv", HEADER))[:40],
        "a/2021/1T2021.zip": damaged,
        "a/2021/2T2021.zip": archive(("m.csv", HEADER)),
        "a/2021/3T2021.zip": archive(("m.csv", HEADER + line("1", "2020-03-31", "3", "99,00") + line("1", "2021-09-30", "6", "3,00") + line("x", "2021-09-30", "3", "3,00"))),
        "a/2022/1T2022.zip": archive(("m.csv", HEADER + line("8", "2022-03-31", "3", "1,00"))),  # not requested
    }
    archives = spark.createDataFrame(list(contents.items()), "path string, content binary").selectExpr("concat('/', path) path", "content")
    asked = [(2020, q) for q in (1, 2, 3, 4, 1, 5)] + [(2021, q) for q in (1, 2, 3, 4)] + [(2009, 1), (None, 1)]
    requests = spark.createDataFrame([(i, *quarter) for i, quarter in enumerate(asked)], "request_id long, year int, quarter int")
    layers = Layers(spark, str(tmp_path / "tables"))
    found = {r.label: tuple(r)[3:] for r in history.backfill(layers, requests, archives, str(tmp_path / "work"), dt.date(2024, 1, 1)).collect()}
    assert found == {
        "1T2020": ("loaded", 4, 2, D(11), D(2)),
        "2T2020": ("aborted", 2, 0, D(0), D(0)),
        "3T2020": ("no_csv", None, 0, D(0), D(0)),
        "4T2020": ("unreadable", None, 0, D(0), D(0)),
        "1T2021": ("unreadable", None, 0, D(0), D(0)),
        "2T2021": ("loaded", 0, 0, D(0), D(0)),
        "3T2021": ("loaded", 3, 1, D(0), D(0)),
        "4T2021": ("missing", None, 0, D(0), D(0)),
    }
    assert {r.entity_id for r in layers.silver().collect()} == {"1"} and layers.bronze().count() == 7
    assert [(r.revenue, r.expense) for r in layers.gold().collect()] == [(11, 2)]
    problems = {tuple(r) for r in spark.read.parquet(str(tmp_path / "work" / "problems")).collect()}
    assert problems == {(label, r[0]) for label, r in found.items() if r[0] != "loaded"}
    nothing = history.backfill(Layers(spark, str(tmp_path / "t2")), requests, archives.limit(0), str(tmp_path / "w2"))
    assert {r.status for r in nothing.collect()} == {"missing"}
