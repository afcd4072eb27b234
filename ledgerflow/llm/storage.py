"""Intermediate tables on storage that every executor can read."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerflow.workspace import new_workspace


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as Parquet in the shared checkpoint folder and read again.

    Later steps read files instead of repeating the work, also after a lost
    executor, and adaptive execution sees the table's true size.
    """
    path = f"{new_workspace(df.sparkSession, purpose)}/table"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
