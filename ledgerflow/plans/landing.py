"""The landing zone: file versions, header layouts, encodings and waiting lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow import ledger
from ledgerflow.functions import multibyte_chars, parent_folder
from ledgerflow.sources.delimited import earliest_versions, header_layouts, header_names, parse_files, with_lines
from ledgerflow.sources.tables import read_table


def landed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landed_files")


def csv_dialect_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed file version parsed in the publishers' dialect, columns matched by name."""
    return parse_files(
        landed_files(spark, tables_dir).select("path", "modification_time", "content"),
        keep=["path", "modification_time"],
        preferred=ledger.BRONZE_COLUMNS,
        line_no="line_no",
    )


def csv_header_layouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct header layouts of the files intake reads, with files, lines and time span."""
    first = earliest_versions(landed_files(spark, tables_dir).select("path", "modification_time", "content"))
    width = header_layouts(first).width
    lined = with_lines(first)
    return (
        lined.select(
            header_names(F.col("_header"), width).alias("columns"),
            F.size("_records").alias("_lines"),
            "modification_time",
        )
        .groupBy("columns")
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.sum("_lines").cast("bigint").alias("lines"),
            F.min("modification_time").alias("first_modified"),
            F.max("modification_time").alias("last_modified"),
        )
    )


def overwritten_landing_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paths written more than once: versions, times, lengths and whether content changed."""
    files = landed_files(spark, tables_dir)
    digest = F.sha2(F.col("content"), 256)
    per_path = files.groupBy("path").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("modification_time").alias("first_modified"),
        F.max("modification_time").alias("last_modified"),
        F.min(F.struct("modification_time", "length")).getField("length").alias("taken_length"),
        F.max(F.struct("modification_time", "length")).getField("length").alias("latest_length"),
        (F.min(digest) == F.max(digest)).alias("same_content"),
    )
    return per_path.where(F.col("versions") > 1)


def landing_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per quarter folder: files, versions, bytes, and data lines waiting for intake."""
    files = landed_files(spark, tables_dir)
    per_folder = files.groupBy(parent_folder("path").alias("folder")).agg(
        F.count_distinct("path").alias("files"),
        F.count(F.lit(1)).alias("versions"),
        F.sum("length").cast("bigint").alias("bytes"),
    )
    lines = (
        with_lines(earliest_versions(files.select("path", "modification_time", "content")))
        .groupBy(parent_folder("path").alias("folder"))
        .agg(F.sum(F.size("_records")).cast("bigint").alias("lines"))
    )
    return per_folder.join(lines, "folder", "left").select(
        "folder", "files", "versions", "bytes", F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines")
    )


def utf8_encoded_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File versions that are valid UTF-8 with non-ASCII text, which Latin-1 reading garbles."""
    files = landed_files(spark, tables_dir)
    text = F.col("content").cast("string")
    checked = files.select("path", "modification_time", "length", F.is_valid_utf8(text).alias("_valid"), text.alias("_text"))
    counted = checked.where("_valid").withColumn("multibyte_chars", multibyte_chars("_text").cast("bigint"))
    return counted.where(F.col("multibyte_chars") > 0).select("path", "modification_time", "length", "multibyte_chars")
