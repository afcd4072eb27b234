"""Exact deduplication: equal texts share one 128-bit hash, and their bytes are compared.

Texts are equal when they match after every run of white space (space and
U+0009 to U+000D) became one space; a null text counts as empty. Everything is
DataFrame code on built-in functions.

The texts are first grouped by hash *and* text: the aggregation compares bytes,
copies within a partition collapse before the shuffle, and a group with a third
of all rows arrives as one row per partition. Only groups of several rows are
joined back, by hash. Should different texts ever share a hash, their rows are
joined by text instead.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.storage import stored


def normalized(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def exact_groups(
    documents: DataFrame,
    text: str = "text",
    doc_id: str = "doc_id",
    hash_of: Callable[[Column], Column] = F.md5,
) -> DataFrame:
    """One row per row of ``documents``: doc_id, keep_id, group_size, kept, text_sha256.

    ``keep_id`` is the smallest id among the equal texts. Rows with a null id
    stay only if no equal text has an id. Repeated rows with the id that stays
    are all marked as kept; ``drop_exact_copies`` leaves one of them. ``hash_of``
    maps the normalised text to the key of the grouping.
    """
    rows = documents.select(F.col(doc_id).alias("doc_id"), normalized(F.col(text)).alias("_text"))
    rows = rows.withColumn("_hash", hash_of(F.col("_text")))
    texts = (
        rows.groupBy("_hash", "_text")
        .agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .select("_hash", F.sha2("_text", 256).alias("_sha"), "keep_id", "group_size")
    )
    groups = stored(
        texts.groupBy("_hash")
        .agg(F.count("*").alias("_texts"), F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
        .filter("group_size > 1"),
        "exact-groups",
    )
    slim = rows.select("doc_id", "_hash", F.sha2("_text", 256).alias("text_sha256"))
    found = slim.join(groups.filter("_texts = 1").drop("_texts"), "_hash", "left")

    collided = groups.filter("_texts > 1").select("_hash")
    if not collided.isEmpty():
        apart = rows.join(collided, "_hash", "left_semi")
        by_text = apart.groupBy("_text").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        apart = apart.join(by_text, "_text").select(
            "_hash", "doc_id", F.sha2("_text", 256).alias("text_sha256"), "keep_id", "group_size"
        )
        found = found.join(collided, "_hash", "left_anti").unionByName(apart)

    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return found.select(
        "doc_id",
        keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        F.col("doc_id").eqNullSafe(keep).alias("kept"),
        "text_sha256",
    )


def drop_exact_copies(documents: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``documents`` with one row for each distinct text, all columns unchanged.

    The row with the smallest id stays; rows with a null id stay only if no equal text has
    an id. Of repeated rows with the same id and an equal text, one stays.

    One aggregation compares the texts and returns the rows that stay, so texts are shuffled once
    and copies within a partition not at all.
    """
    same = normalized(F.col(text))
    first = F.struct(F.col(doc_id).isNull(), F.col(doc_id))
    # Texts are compared within groups of an equal hash, which is what sorting looks at first.
    groups = documents.groupBy(F.md5(same).alias("__hash"), same.alias("__text"))
    return groups.agg(F.min_by(F.struct("*"), first).alias("__row")).select("__row.*")
