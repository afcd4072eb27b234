"""One row per business key, chosen deterministically.

Both helpers are a single grouped aggregate: the chosen row is the minimum (or
maximum) of a struct whose leading fields are the ordering columns, so no window
is needed. Keys with NULL parts group together, as in ``dropDuplicates``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F


def grouped_by_key(df: DataFrame, keys: list[str]) -> GroupedData:
    """``df.groupBy(*keys)`` for keys that seldom repeat.

    The rows of a key are brought together before they are aggregated. Otherwise each task would first
    sort or hash its whole part of the input in memory, where a small Parquet file can hold many rows,
    and hardly any of them would combine.
    """
    return df.repartition(*keys).groupBy(*keys)


def _payload(df: DataFrame, keys: list[str]) -> list[str]:
    return [c for c in df.columns if c not in keys]


def first_by_key(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    count_as: str | None = None,
) -> DataFrame:
    """The first row of each key by ``order`` ascending, NULLs last.

    Rows still tied after ``order`` are broken by the remaining columns, so the
    result never depends on partitioning. ``count_as`` adds the number of
    input rows of the key.
    """
    return _pick(df, keys, order, count_as, first=True)


def last_by_key(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    count_as: str | None = None,
) -> DataFrame:
    """The last row of each key by ``order`` descending, NULLs lowest."""
    return _pick(df, keys, order, count_as, first=False)


def _pick(df: DataFrame, keys: list[str], order: list[str], count_as: str | None, first: bool) -> DataFrame:
    payload = _payload(df, keys)
    rest = [c for c in payload if c not in order]
    fields = []
    for i, c in enumerate(order + rest):
        if first:
            # struct ordering puts NULL first; a leading null flag moves it last
            fields.append(F.col(c).isNull().alias(f"_n{i}"))
        fields.append(F.col(c).alias(c))
    chosen = F.struct(*fields)
    aggs = [(F.min(chosen) if first else F.max(chosen)).alias("_chosen")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = grouped_by_key(df, keys).agg(*aggs)
    cols = [F.col(k) for k in keys] + [F.col(f"_chosen.{c}").alias(c) for c in payload]
    if count_as:
        cols.append(F.col(count_as))
    return out.select(*cols)
