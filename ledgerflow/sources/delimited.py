"""The publishers' delimited-text dialect, parsed by Spark's own CSV reader.

Files arrive as rows of (path, ..., content bytes): from a ``binaryFile`` scan
of a landing zone, a table of file writes, or archive members. Each file is
decoded as ISO-8859-1, split into lines, and every line is parsed with
``from_csv`` (semicolons, double-quote enclosing, doubled quotes inside).
Values are then taken by header name, never by position, so layouts that
reorder, add or drop columns line up. As everywhere in Spark, names that differ
only in case mean the same column, spelled as it was first seen; of two such
names in one file, the first counts. All of it is JVM-side; only the distinct
header layouts (a handful of short strings) reach the driver, to fix the
output schema.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ENCODING = "ISO-8859-1"
CSV_OPTIONS = {"sep": ";", "quote": '"', "escape": '"', "mode": "PERMISSIVE"}


@dataclass(frozen=True)
class Layouts:
    """Header layouts found in a set of files: their union and the parse width."""

    columns: list[str]
    width: int


def _lines(content: str, encoding: str) -> Column:
    # A carriage return before the line feed is not data.
    return F.transform(
        F.split(F.decode(F.col(content), encoding), "\n"),
        lambda line: F.regexp_replace(line, "\r$", ""),
    )


def with_lines(files: DataFrame, content: str = "content", encoding: str = ENCODING) -> DataFrame:
    """Add ``_header`` (first line) and ``_records`` (non-empty later lines)."""
    lines = _lines(content, encoding)
    return files.withColumn("_lines", lines).select(
        *[c for c in files.columns if c != content],
        F.element_at("_lines", 1).alias("_header"),
        F.filter(F.slice("_lines", F.lit(2), F.size("_lines")), lambda line: line != "").alias("_records"),
    )


def line_fields(line: Column, width: int) -> Column:
    """The first ``width`` fields of a line; NULL where empty or missing."""
    schema = ", ".join(f"c{i} STRING" for i in range(width))
    parsed = F.from_csv(line, schema, CSV_OPTIONS)
    return F.array(*[parsed.getField(f"c{i}") for i in range(width)])


def header_names(header: Column, width: int) -> Column:
    """Header names in file order, enclosing quotes removed.

    A column without a name keeps its place as an empty name; after the last
    name, such places are dropped.
    """
    names = line_fields(header, width)
    last = F.array_max(F.transform(names, lambda name, i: F.when(name.isNotNull(), i + 1)))
    return F.slice(F.transform(names, lambda name: F.coalesce(name, F.lit(""))), 1, F.coalesce(last, F.lit(0)))


def add_names(known: list[str], names: list[str]) -> list[str]:
    """``known`` and, after them, those of ``names`` that are new in any case of letters."""
    merged = {name.lower(): name for name in reversed(known)}
    new = {}
    for name in names:
        if name and name.lower() not in merged:
            new.setdefault(name.lower(), name)
    return known + list(new.values())


def header_line(content: str = "content", encoding: str = ENCODING) -> Column:
    """The first line of a file; only its bytes are decoded."""
    head = F.substring_index(F.col(content).cast("string"), "\n", 1).cast("binary")
    return F.regexp_replace(F.decode(head, encoding), "\r$", "")


def find_layouts(lined: DataFrame, preferred: list[str] | None = None) -> Layouts:
    """Union of header names over all files, in a stable order.

    Only the distinct header lines (a handful of short strings) are collected;
    they are parsed with the same CSV reader in a second, tiny job. Names in
    ``preferred`` come first in that order, the others by first appearance in
    the sorted distinct layouts.
    """
    spark = lined.sparkSession
    lines = [r[0] for r in lined.select("_header").where(F.col("_header").isNotNull()).distinct().collect()]
    width = max([len(line.split(";")) for line in lines] + [1])
    seen: list[str] = []
    if lines:
        parsed = (
            spark.createDataFrame([(line,) for line in lines], "_header string")
            .select(header_names(F.col("_header"), width).alias("names"))
            .collect()
        )
        for row in sorted(parsed, key=lambda r: list(r["names"])):
            seen = add_names(seen, row["names"])
    return Layouts(preferred_first(seen, preferred or []), width)


def preferred_first(names: list[str], preferred: list[str]) -> list[str]:
    """``names`` with the ``preferred`` ones in front, in their order and spelling."""
    present = {name.lower() for name in names}
    return add_names([c for c in preferred if c.lower() in present], names)


def header_layouts(files: DataFrame, content: str = "content", preferred: list[str] | None = None) -> Layouts:
    """Layouts of a set of files, decoding only the first line of each."""
    return find_layouts(files.select(header_line(content).alias("_header")), preferred)


def records(lined: DataFrame, layouts: Layouts, keep: list[str], line_no: str | None = None) -> DataFrame:
    """One row per non-empty data line: ``keep`` columns, then one per header name.

    A value is NULL where the file has no such column or the field is empty;
    other text is kept exactly, blanks included.
    """
    w = layouts.width
    # Headers are parsed before the lines are spread out: once for each file, not for each line.
    named = lined.select(*keep, F.transform(header_names(F.col("_header"), w), F.lower).alias("_names"), "_records")
    exploded = named.select(*keep, "_names", F.posexplode("_records").alias("_pos", "_line")).select(
        *keep, "_names", "_pos", line_fields(F.col("_line"), w).alias("_values")
    )
    out = [F.col(c) for c in keep]
    if line_no:
        out.append((F.col("_pos") + 1).cast("bigint").alias(line_no))
    for name in layouts.columns:
        pos = F.array_position("_names", F.lit(name.lower()))
        out.append(F.when(pos > 0, F.try_element_at("_values", pos.cast("int"))).alias(name))
    return exploded.select(*out)


def parse_files(
    files: DataFrame,
    keep: list[str],
    content: str = "content",
    preferred: list[str] | None = None,
    line_no: str | None = None,
) -> DataFrame:
    """Parse every file row into data rows aligned by header name."""
    layouts = header_layouts(files, content, preferred)
    return records(with_lines(files, content), layouts, keep, line_no)


def earliest_versions(files: DataFrame, path: str = "path", written: str = "modification_time") -> DataFrame:
    """The first-written version of each path; later rewrites are ignored.

    The choice is made on metadata alone: an aggregate of (path, time) finds
    each path's first write, and a semi-join keeps those rows, so file bytes
    are not shuffled by the choice itself (adaptive execution broadcasts the
    small metadata side when its measured size allows). Only when some
    (path, time) is written more than once, which is a copy, are the copies
    collapsed, with a shuffle by path.
    """
    per_write = files.groupBy(path, written).agg(F.count(F.lit(1)).alias("_copies"))
    first = per_write.groupBy(path).agg(
        F.min(F.struct(F.col(written).alias(written), F.col("_copies").alias("_copies"))).alias("_f")
    ).select(path, F.col(f"_f.{written}").alias(written), F.col("_f._copies").alias("_copies"))
    kept = files.join(first.select(path, written), [path, written], "left_semi")
    has_copies = first.where(F.col("_copies") > 1).limit(1).count() > 0
    return kept.dropDuplicates([path, written]) if has_copies else kept
