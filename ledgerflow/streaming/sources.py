"""Streaming sources: a landing zone of files, or a table of file writes."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FILE_WRITE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modification_time", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def parquet_stream(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A streaming read of a Parquet table stored as a folder or as one file."""
    reader = spark.readStream.schema(schema)
    if _is_file(spark, path):
        folder, name = posixpath.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def landing_zone_stream(
    spark: SparkSession, landing_dir: str, pattern: str = "*.[cC][sS][vV]", with_content: bool = False
) -> DataFrame:
    """New files under a landing folder (all depths) as (path, modification_time, length, content).

    The file source remembers the paths it has taken, so a path rewritten
    later is not read again. By default the suffix counts in any letter case.
    Only file metadata is streamed, and intake reads the files in parts, so they
    may be large. ``with_content`` adds the column content, which suits many small files.
    """
    schema = T.StructType(
        [
            T.StructField("path", T.StringType()),
            T.StructField("modificationTime", T.TimestampType()),
            T.StructField("length", T.LongType()),
            T.StructField("content", T.BinaryType()),
        ]
    )
    return (
        spark.readStream.format("binaryFile")
        .schema(schema)
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", pattern)
        .load(landing_dir)
        .select("path", F.col("modificationTime").alias("modification_time"), "length", *(["content"] if with_content else []))
    )


def file_writes_stream(spark: SparkSession, table_path: str) -> DataFrame:
    """A table of recorded file writes (path, modification_time, length, content) as a stream."""
    return parquet_stream(spark, table_path, FILE_WRITE_SCHEMA)
