"""The key index: every business key that silver ever admitted, by period.

Each update adds a folder with its keys. So that a long history doesn't mean a long
list of folders, every MERGED folders are merged into one, and every MERGED of those
into a larger one; a key is thus rewritten once for each level. Readers take
the largest folders that are whole and the smaller ones after them. A merge that was
stopped is not whole, and the next update repeats it. Folders that were merged stay
on storage but are never read again.
"""

from __future__ import annotations

from typing import TYPE_CHECKING

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

if TYPE_CHECKING:
    from ledgerflow.streaming.layers import Layers

#: Folders that are merged into one.
MERGED = 16

_SCHEMA = "entity_id string, account_code string, period_date date"


def _write(keys: DataFrame, path: str) -> None:
    """Keys by period. Rows are gathered by period first, so that each has few files; adaptive execution splits large ones."""
    keys = keys.select("entity_id", "account_code", "period_date").hint("rebalance", "period_date")
    keys.write.mode("overwrite").partitionBy("period_date").parquet(path)


def write_keys(layers: Layers, survivors: DataFrame, update_id: int) -> None:
    """Add the keys of one update; a replay replaces them."""
    _write(survivors, layers.path(f"keys/updates={int(update_id)}~{int(update_id)}"))


def _spans(layers: Layers) -> list[tuple[int, int]]:
    """(first, last) update of each folder, whole or not."""
    return [tuple(map(int, name.split("~"))) for name in layers.folders("keys", "updates")]


def current_folders(layers: Layers, before_update: int) -> list[tuple[int, int]]:
    """(first, last) update of the folders that together hold the keys of all updates before this one."""
    chosen: list[tuple[int, int]] = []
    for first, last in sorted((s for s in _spans(layers) if s[1] < before_update), key=lambda s: (s[0], -s[1])):
        if (not chosen or first > chosen[-1][1]) and layers.is_whole(f"keys/updates={first}~{last}"):
            chosen.append((first, last))
    return chosen


def _read(layers: Layers, folders: list[tuple[int, int]]) -> DataFrame:
    reader = layers.spark.read.schema(_SCHEMA).option("basePath", layers.path("keys"))
    return reader.parquet(*[layers.path(f"keys/updates={first}~{last}") for first, last in folders])


def merge_keys(layers: Layers, before_update: int) -> list[tuple[int, int]]:
    """Merge the last MERGED folders of updates before this one while they are of one level; return what is current."""
    current = current_folders(layers, before_update)
    single = [first for first, last in _spans(layers) if first == last]
    level = []
    for first, last in current:
        held = sum(first <= u <= last for u in single)
        level.append(next(k for k in range(64) if held < MERGED ** (k + 1)))
    while len(level) >= MERGED and len(set(level[-MERGED:])) == 1:
        some = current[-MERGED:]
        first, last = some[0][0], some[-1][1]
        _write(_read(layers, some), layers.path(f"keys/updates={first}~{last}"))
        current, level = [*current[:-MERGED], (first, last)], [*level[:-MERGED], level[-1] + 1]
    return current


def admitted_keys(layers: Layers, before_update: int, periods: DataFrame) -> DataFrame | None:
    """Keys admitted by earlier updates, for ``periods`` (period_date, candidates).

    An update normally touches a few quarters. The join makes Spark read only their
    partitions, so the work of an update follows the quarters it touches, not the
    length of history.
    """
    if not layers.folders("keys", "updates"):
        return None
    folders = merge_keys(layers, before_update)
    if not folders:
        return layers.spark.createDataFrame([], "entity_id string, period_date date, account_code string")
    keys = _read(layers, folders)
    # Spark prunes partitions at run time only by a side that has a filter of its own.
    dated = keys.join(periods.where("candidates > 0"), "period_date", "left_semi")
    undated = keys.where("period_date is null")
    return dated.unionByName(undated).select("entity_id", "period_date", "account_code")
