"""The delimited-file reader against Python's csv module, on real and hand-made files."""

from __future__ import annotations

import csv
import io

import pytest

from ledgerflow import ledger
from ledgerflow.plans import landing
from ledgerflow.sources.delimited import parse_files
from ledgerflow.sources.native import read_by_layout
from ledgerflow.streaming.layers import Layers


def brute_force(files: list[tuple[str, bytes]]) -> list[tuple]:
    """Parse with the csv module: Latin-1, ';', double quotes, CR dropped, empty field NULL."""
    parsed = []
    names: list[str] = []
    for path, content in files:
        lines = content.decode("iso-8859-1").split("\n")
        lines = [line[:-1] if line.endswith("\r") else line for line in lines]
        header = next(csv.reader([lines[0]], delimiter=";", quotechar='"'))
        for n in header:
            if n not in names:
                names.append(n)
        records = [line for line in lines[1:] if line != ""]
        for i, line in enumerate(records, start=1):
            values = next(csv.reader(io.StringIO(line), delimiter=";", quotechar='"'))
            row = {}
            for pos, n in enumerate(header):
                if n not in row:
                    v = values[pos] if pos < len(values) else None
                    row[n] = None if v == "" else v
            parsed.append((path, i, row))
    return [(p, i, tuple(r.get(n) for n in sorted(names))) for p, i, r in parsed]


# Made up for the test: two layouts, quoted fields with ';' and doubled quotes,
# CRLF endings, a header-only file, an empty line and a UTF-8 file.
HAND_MADE = [
    ("/l/1T2012/a.csv", "REG_ANS;DATA;CD_CONTA_CONTABIL;DESCRICAO;VL_SALDO_FINAL\n000701;2012-03-31;31;Receita;10,00\n\n 12 ;2012-03-31;4;  Despesa ;5\n".encode("iso-8859-1")),
    ("/l/1T2024/b.csv", '"DATA";"REG_ANS";"CD_CONTA_CONTABIL";"DESCRICAO";"VL_SALDO_INICIAL";"VL_SALDO_FINAL"\r\n"2024-03-31";"300001";"31";"Nome; com ""aspas""";"1,00";"2,00"\r\n"2024-03-31";"300001";"41";"";;"3,00"\r\n'.encode("iso-8859-1")),
    ("/l/1T2024/c.csv", b"DATA;REG_ANS;CD_CONTA_CONTABIL;DESCRICAO;VL_SALDO_INICIAL;VL_SALDO_FINAL\n"),
    ("/l/1T2024/d.csv", "DATA;REG_ANS;CD_CONTA_CONTABIL;DESCRICAO;VL_SALDO_INICIAL;VL_SALDO_FINAL\n2024-03-31;300002;31;Internações;1,00;2,00".encode("utf-8")),
]


def spark_rows(spark, files):
    df = spark.createDataFrame([(p, bytearray(c)) for p, c in files], "path string, content binary")
    out = parse_files(df, keep=["path"], preferred=ledger.BRONZE_COLUMNS, line_no="line_no")
    names = sorted(c for c in out.columns if c not in ("path", "line_no"))
    return sorted((r.path, r.line_no, tuple(r[n] for n in names)) for r in out.collect())


def test_hand_made_files(spark):
    assert spark_rows(spark, HAND_MADE) == sorted(brute_force(HAND_MADE))


def test_hand_made_values(spark):
    rows = {(r[0], r[1]): r[2] for r in spark_rows(spark, HAND_MADE)}
    # sorted names: CD_CONTA_CONTABIL, DATA, DESCRICAO, REG_ANS, VL_SALDO_FINAL, VL_SALDO_INICIAL
    assert rows[("/l/1T2024/b.csv", 1)][2] == 'Nome; com "aspas"'
    assert rows[("/l/1T2024/b.csv", 2)][2] is None
    assert rows[("/l/1T2012/a.csv", 2)][3] == " 12 "
    assert rows[("/l/1T2012/a.csv", 1)][5] is None
    assert rows[("/l/1T2024/d.csv", 1)][2] == "Internações".encode("utf-8").decode("iso-8859-1")
    assert len(rows) == 5


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_landed_files_match_brute_force(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    files = [(r.path, bytes(r.content), r.modification_time) for r in spark.read.parquet(f"{folder}/landed_files.parquet").collect()]
    expected = brute_force([(f"{p}@{t.isoformat()}", c) for p, c, t in files])
    got_df = landing.csv_dialect_parse(spark, folder)
    names = sorted(c for c in got_df.columns if c not in ("path", "modification_time", "line_no"))
    got = sorted((f"{r.path}@{r.modification_time.isoformat()}", r.line_no, tuple(r[n] for n in names)) for r in got_df.collect())
    assert got == sorted(expected)


# Made up for the test: a header longer than 64 KiB, a column without a name, and a name in other letters.
ODD_HEADERS = {
    "long.csv": f"REG_ANS;{'x' * 70000};DATA\n1;2;3\n",
    "unnamed.csv": "REG_ANS;;DATA\n4;5;6\n",
    "case.csv": "Data;REG_ANS\n9;8\n",
}
ODD_VALUES = [("1", "3"), ("4", "6"), ("8", "9")]


def test_odd_headers_keep_values_in_their_columns(spark):
    files = spark.createDataFrame([(k, bytearray(v.encode())) for k, v in ODD_HEADERS.items()], "path string, content binary")
    out = parse_files(files, keep=["path"], preferred=ledger.BRONZE_COLUMNS)
    assert sorted((r.REG_ANS, r.DATA) for r in out.collect()) == ODD_VALUES


def test_odd_headers_of_files_in_storage(spark, tmp_path):
    for name, text in ODD_HEADERS.items():
        (tmp_path / name).write_text(text)
    paths = spark.createDataFrame([(f"file:{tmp_path}/{name}",) for name in ODD_HEADERS], "path string")
    out = read_by_layout(spark, paths, preferred=ledger.BRONZE_COLUMNS)
    assert sorted((r.REG_ANS, r.DATA) for r in out.collect()) == ODD_VALUES


def test_column_list_survives_a_stop_while_it_grows(spark, tmp_path):
    layers = Layers(spark, str(tmp_path))
    assert layers.add_bronze_columns(["B", "A"]) == ["B", "A"]
    # what a stop in the middle of the next addition leaves
    (tmp_path / "_state/bronze_columns/.00000002.tmp").write_text('["C')
    assert layers.bronze_columns() == ["B", "A"]
    assert layers.add_bronze_columns(["a", "C"]) == layers.bronze_columns() == ["B", "A", "C"]


def test_files_in_rows_and_in_storage_give_the_same_rows(spark, tmp_path):
    # Made up for the test: lone carriage returns, lines of blanks, a repeated header line, no last line feed, only a header.
    texts = {
        "a.csv": 'REG_ANS;DATA\r\n1;x\ry\r\n   \r\n\r\n"2;3";"a""b"\r\nREG_ANS;DATA\r\n4;5',
        "b.csv": "REG_ANS;DATA\n\n6;\n",
        "c.csv": "REG_ANS;DATA\n",
    }
    for name, text in texts.items():
        (tmp_path / name).write_bytes(text.encode())
    files = spark.createDataFrame([(f"file:{tmp_path}/{k}", bytearray(v.encode())) for k, v in texts.items()], "path string, content binary")
    from_rows = sorted((r.REG_ANS or "", r.DATA or "") for r in parse_files(files, keep=["path"]).collect())
    # Small parts, so that files are read by several tasks.
    default = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16")
    try:
        from_storage = sorted((r.REG_ANS or "", r.DATA or "") for r in read_by_layout(spark, files.select("path")).collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", default)
    assert from_storage == from_rows
    assert from_rows == sorted([("1", "x\ry"), ("   ", ""), ("2;3", 'a"b'), ("REG_ANS", "DATA"), ("4", "5"), ("6", "")])
