"""Reading landed delimited files from storage, grouped by layout.

For a landing zone of real files this path never holds a whole file in one
row: the first line of each file is read on the executors to learn its
header, files are grouped by header layout, and the lines of each group come
from Spark's splittable text reader (a large file is split across tasks) and are
parsed like lines of files whose bytes travel in rows. Spark's CSV reader would
also end lines at lone carriage returns and skip lines of blanks. The groups are
then unioned by column name, so layouts that reorder, add or drop columns
line up, exactly as the in-memory parser aligns them.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.sources.delimited import ENCODING, add_names, header_names, line_fields, preferred_first

# Executors run this module's functions; ship them by value so workers need
# not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _open_path(path: str):
    """A pyarrow filesystem and the path within it, for a local path or a URI."""
    from pyarrow import fs as pafs

    if path.startswith("file:") or "://" not in path:
        local = path[len("file:"):] if path.startswith("file:") else path
        return pafs.LocalFileSystem(), "/" + local.lstrip("/")
    return pafs.FileSystem.from_uri(path)


def _first_line(stream) -> bytes:
    parts = []
    while chunk := stream.read(65536):
        parts.append(chunk.partition(b"\n")[0])
        if len(parts[-1]) < len(chunk):
            break
    return b"".join(parts)


def _first_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        heads = []
        for path in batch.column("path").to_pylist():
            filesystem, local = _open_path(path)
            with filesystem.open_input_stream(local) as stream:
                heads.append(_first_line(stream))
        yield pa.RecordBatch.from_pydict(
            {"path": batch.column("path"), "head": pa.array(heads, pa.binary())},
        )


def _without_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop the first line of each file. A task reads the parts of files in order, each from its start."""
    last = None
    for batch in batches:
        if batch.num_rows:
            part = batch.column("part")
            before = pa.concat_arrays([pa.array([last], part.type), part.slice(0, len(part) - 1)])
            opens = pc.fill_null(pc.not_equal(part, before), True)
            last = part[-1].as_py()
            yield batch.filter(pc.invert(pc.and_(opens, pc.equal(batch.column("start"), 0)))).select(["path", "line"])


def data_lines(spark: SparkSession, files: list[str]) -> DataFrame:
    """path and text of each line of ``files`` but the first ones and empty ones."""
    path, start = F.col("_metadata.file_path"), F.col("_metadata.file_block_start")
    lines = spark.read.option("lineSep", "\n").text(files).select(
        path.alias("path"), start.alias("start"), F.concat_ws(":", start, path).alias("part"), F.col("value").cast("binary").alias("line")
    )
    lines = lines.mapInArrow(_without_headers, "path string, line binary")
    return lines.select("path", F.regexp_replace(F.decode("line", ENCODING), "\r$", "").alias("line")).where("line <> ''")


def file_heads(paths: DataFrame) -> DataFrame:
    """path and the header line of each file, reading no further."""
    heads = paths.select(F.col("path")).mapInArrow(_first_lines, "path string, head binary")
    return heads.select("path", F.regexp_replace(F.decode("head", ENCODING), "\r$", "").alias("_header"))


def read_by_layout(
    spark: SparkSession, paths: DataFrame, preferred: list[str] | None = None, known: list[str] | None = None
) -> DataFrame:
    """All data rows of the files in ``paths``, one STRING column per header name, plus ``path``.

    Only the distinct header lines and the file paths reach the driver; the
    data is read by one scan per layout.
    """
    heads = file_heads(paths).collect()
    if not heads:
        names = known or []
        return spark.createDataFrame([], ", ".join([f"`{n}` string" for n in names] + ["path string"]))
    by_header: dict[str, list[str]] = {}
    for row in heads:
        by_header.setdefault(row["_header"], []).append(row["path"])
    width = max(len(h.split(";")) for h in by_header)
    parsed = {
        r["_header"]: list(r["names"])
        for r in spark.createDataFrame([(h,) for h in by_header], "_header string")
        .select("_header", header_names(F.col("_header"), width).alias("names"))
        .collect()
    }
    columns: list[str] = list(known or [])
    for header in sorted(by_header, key=lambda h: parsed[h]):
        columns = add_names(columns, parsed[header])
    columns = preferred_first(columns, preferred or [])
    parts = []
    for header, files in by_header.items():
        names = parsed[header]
        scan = data_lines(spark, files).select("path", line_fields(F.col("line"), max(len(names), 1)).alias("fields"))
        first_position = {name.lower(): i for i, name in reversed(list(enumerate(names)))}
        parts.append(
            scan.select(
                *[
                    (F.col("fields")[first_position[c.lower()]] if c.lower() in first_position else F.lit(None).cast("string")).alias(c)
                    for c in columns
                ],
                "path",
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
