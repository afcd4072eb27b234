"""Typed projection: pick, read and rename columns from all-string rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow import ledger


def conform(
    bronze: DataFrame,
    spec: list[tuple[str, str, str]] | None = None,
    keep: list[str] | None = None,
    extra: dict[str, str] | None = None,
) -> DataFrame:
    """One typed row per input row; unreadable values become NULL, never errors.

    ``spec`` lists (target, source column, reader) with readers ``text``,
    ``date`` and ``amount``; a source column absent from the input reads as
    NULL, so layouts without it still conform. ``keep`` columns are copied as
    they are, and ``extra`` copies further source columns under new names.
    """
    spec = spec or ledger.SILVER_SPEC
    keep = ledger.LINEAGE_COLUMNS if keep is None else keep
    read = ledger.readers()
    present = set(bronze.columns)
    cols = []
    for target, source, reader in spec:
        if source in present:
            cols.append(read[reader](source).alias(target))
        else:
            cols.append(read[reader](F.lit(None).cast("string")).alias(target))
    cols += [F.col(c) for c in keep]
    cols += [F.col(src).alias(name) for name, src in (extra or {}).items()]
    return bronze.select(*cols)
