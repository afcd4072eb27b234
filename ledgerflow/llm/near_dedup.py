"""Near-duplicate documents by weighted MinHash (ProbMinHash), banding and verification.

A document is its set of five-word shingles. A shingle that occurs n times
weighs 1 + ln n, so repeated lines count more without drowning the rest. Each
shingle arrives at random signature registers as a Poisson process with its
weight as rate; a register keeps the first arrival. Two documents agree on a
register with the probability Jaccard similarity of their weighted shingles. A
process ends as soon as its next arrival is later than every register's.

Links are judged by plain similarity, which is far higher than the weighted one
where two documents repeat the same lines unequally often. A document with
repeated shingles therefore has a second signature, in which each weighs 1. For
documents without any, both signatures are the same.

Documents that agree on all registers of a band are candidates. A bucket of a
band doesn't form all its pairs: its members are first compared with one leader,
the document that shares the most buckets. Where some are not in its class by
then, buckets of their rarest shingles replace the bands: similar documents share
one for certain. In these, a document is compared with more and more of the
others, until all are in one class or nobody is left. A pair is linked if its plain Jaccard similarity, computed from the whole
shingle sets, reaches the threshold. The classes are the connected components of
the links; documents already in one class are never compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.components import connected_components
from ledgerflow.llm.storage import stored
from ledgerflow.llm.words import Words, blocks, mix

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: A pair of similarity 0.8 shares at least one of 28 bands of 6 registers with probability 0.9998, a pair of
#: similarity 0.4 one with probability 0.11: documents that merely share a passage rarely meet.
BANDS, BAND_REGISTERS = 28, 6
#: Each round has this many times the leaders of the last, so that few rounds settle a bucket.
MORE_LEADERS = 64

# A row of a block (13 bits at most) and 50 bits of a shingle's hash fit one sortable number.
_HASH_BITS = np.uint64(50)
_HASH_MASK = np.uint64(2**50 - 1)


def shingle_counts(texts: pa.Array, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, shingle, count) of the distinct shingles of each text, sorted by row and shingle."""
    doc, shingle = Words(texts).shingles(size)
    keys, counts = np.unique((doc.astype(np.uint64) << _HASH_BITS) | (shingle & _HASH_MASK), return_counts=True)
    return (keys >> _HASH_BITS).astype(np.int64), keys & _HASH_MASK, counts


def prob_min_hash(
    doc: np.ndarray, element: np.ndarray, weight: np.ndarray, docs: int, registers: int
) -> np.ndarray:
    """Signatures (docs x registers): the element that arrives first at each register.

    Every document needs at least one element; rows without any stay 0.
    """
    first = np.full(docs * registers, np.inf)
    held = np.zeros(docs * registers, np.uint64)
    time, seed = np.zeros(len(doc)), mix(element + np.uint64(1))
    step = np.uint64(0x9E3779B97F4A7C15)
    while len(doc):
        seed = seed + step
        draw = mix(seed)
        time = time - np.log1p(-((draw >> np.uint64(11)) * 2.0**-53)) / weight
        slot = doc * registers + (mix(draw) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(first, slot, time)
        won = first[slot] == time
        held[slot[won]] = element[won]
        going = time < first.reshape(docs, registers).max(axis=1)[doc]
        doc, element, weight, time, seed = (x[going] for x in (doc, element, weight, time, seed))
    return held.reshape(docs, registers)


def band_keys(
    documents: DataFrame, bands: int = BANDS, rows: int = BAND_REGISTERS, size: int = SHINGLE_WORDS
) -> DataFrame:
    """(doc_id, bucket) for each band of each document with words, by weighted and by plain shingles."""

    def buckets(doc: np.ndarray, shingle: np.ndarray, weight: np.ndarray, docs: int) -> np.ndarray:
        signature = prob_min_hash(doc, shingle, weight, docs, bands * rows)
        bucket = np.repeat(np.arange(bands, dtype=np.uint64)[None, :], docs, axis=0)
        for k in range(rows):
            bucket = mix(bucket + signature[:, k::rows])
        return bucket

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            doc, shingle, count = shingle_counts(block["text"], size)
            present, at = np.unique(doc, return_inverse=True)
            weighted = buckets(at, shingle, 1 + np.log(count), len(present))
            repeats = np.bincount(at, count > 1, len(present)) > 0
            mine = repeats[at]
            plain = buckets((np.cumsum(repeats) - 1)[at[mine]], shingle[mine], np.ones(mine.sum()), repeats.sum())
            other = plain != weighted[repeats]
            row = np.concatenate([np.repeat(present, bands), np.repeat(present[repeats], bands)[other.ravel()]])
            bucket = np.concatenate([weighted.ravel(), plain[other]]).view(np.int64)
            yield pa.record_batch([block["doc_id"].take(pa.array(row)), pa.array(bucket)], ["doc_id", "bucket"])

    return documents.select("doc_id", "text").mapInArrow(sign, "doc_id long, bucket long")


def shingle_sets(documents: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, shingles): the distinct shingles of each document with words."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            doc, shingle, _ = shingle_counts(block["text"], size)
            ends = np.searchsorted(doc, np.arange(block.num_rows + 1)).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(shingle.view(np.int64)))
            yield pa.record_batch([block["doc_id"], lists], ["doc_id", "shingles"])

    return documents.select("doc_id", "text").mapInArrow(collect, "doc_id long, shingles array<long>")


def _judge(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """``pairs`` (a, b) with whether the Jaccard similarity of their ``sets`` reaches the threshold."""
    of_a = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("shingles_a"))
    of_b = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("shingles_b"))
    both = F.size(F.array_intersect("shingles_a", "shingles_b"))
    union = F.size("shingles_a") + F.size("shingles_b") - F.col("both")
    judged = pairs.join(of_a, "a").join(of_b, "b").withColumn("both", both)
    return judged.select("a", "b", (F.col("both") >= similarity * union).alias("similar"))


def rare_shingles(sets: DataFrame, similarity: float) -> DataFrame:
    """(bucket, doc_id, n, place, size): the rarest shingles of each document that others have too.

    Of s shingles, two similar documents share at least ``similarity * s``. So each
    pair shares one of the s - ceil(similarity * s) + 1 that are rarest among ``sets``.
    """
    size = F.size("shingles")
    needed = (size - F.ceil(size * similarity - 1e-9) + 1).alias("needed")
    each = sets.select("doc_id", needed, size.alias("size"), F.explode("shingles").alias("bucket"))
    n = each.groupBy("bucket").agg(F.count("*").alias("n"))
    place = F.row_number().over(Window.partitionBy("doc_id").orderBy("n", "bucket"))
    rare = each.join(n, "bucket").withColumn("place", place).filter("place <= needed and n > 1")
    return rare.select("bucket", "doc_id", "n", "place", "size")


def similar_classes(
    documents: DataFrame, similarity: float = SIMILARITY, bands: int = BANDS, rows: int = BAND_REGISTERS
) -> tuple[DataFrame, DataFrame]:
    """Verified links (a, b), and the classes (doc_id, class_id) of the documents that have any."""
    keys = stored(band_keys(documents, bands, rows).filter("doc_id is not null"), "near-keys")
    shared = keys.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1")
    members = stored(keys.join(shared, "bucket"), "near-members")
    # The document that shares the most buckets is likely the one that the others were copied from.
    central = stored(members.groupBy("doc_id").agg(F.sum("n").alias("central")), "near-central")
    whole = (F.lit(0).alias("place"), F.lit(0).alias("size"))
    everyone = stored(members.join(central, "doc_id").select("*", *whole), "near-members")
    sets = stored(shingle_sets(documents.join(central.select("doc_id"), "doc_id", "left_semi")), "near-shingles")

    rank = F.row_number().over(Window.partitionBy("bucket").orderBy(F.desc("central"), "doc_id"))
    own = F.col("doc_id").alias("class_id")
    # If the rarest shingle that two documents share comes late in one, what follows is too little.
    follow = F.least(F.col("size") - F.col("place"), F.col("leader_size") - F.col("leader_place")) + 1
    enough = follow >= (F.col("size") + F.col("leader_size")) * (similarity / (1 + similarity)) - 1e-9
    columns = ("bucket", "doc_id", "n", "place", "size")
    asking, number, compared, classes = everyone.select(*columns, own), 1, None, None
    while compared is None or not asking.isEmpty():
        led = everyone if compared is None else everyone.join(asking.select("bucket").distinct(), "bucket", "left_semi")
        leaders = led.withColumn("rank", rank).filter(F.col("rank") <= number)
        names = {"doc_id": "leader", "place": "leader_place", "size": "leader_size"}
        leaders = stored(leaders.select("bucket", "rank", *names).withColumnsRenamed(names), "near-leaders")
        theirs = _with_class(leaders, classes, "leader", "leader_class")
        pairs = asking.join(theirs, "bucket").filter((F.col("class_id") != F.col("leader_class")) & enough)
        new = pairs.select(F.least("doc_id", "leader").alias("a"), F.greatest("doc_id", "leader").alias("b")).distinct()
        if compared is not None:
            new = new.join(compared, ["a", "b"], "left_anti")
        judged = stored(_judge(new, sets, similarity), "near-judged")
        compared = judged if compared is None else compared.unionByName(judged)
        classes = connected_components(compared.filter("similar").select("a", "b"))
        # Who is in the class of the bucket's first leader, or was compared with all members, has asked enough.
        heads = _with_class(leaders.filter("rank = 1"), classes, "leader", "head_class").select("bucket", "head_class")
        asking = _with_class(asking.filter(F.col("n") > number).drop("class_id"), classes, "doc_id", "class_id")
        asking = stored(asking.join(heads, "bucket").filter("class_id <> head_class").drop("head_class"), "near-asking")
        if number == 1 and not asking.isEmpty():
            # Documents that share a passage fill whole bands, but not each other's rarest shingles.
            left = everyone.join(asking.select("bucket").distinct(), "bucket", "left_semi").select("doc_id").distinct()
            rare = rare_shingles(sets.join(left, "doc_id", "left_semi"), similarity)
            everyone = stored(rare.join(central, "doc_id"), "near-members")
            asking = stored(
                _with_class(everyone.select(*columns), classes, "doc_id", "class_id"), "near-asking"
            )
        number *= MORE_LEADERS
    return compared.filter("similar").select("a", "b"), classes


def _with_class(rows: DataFrame, classes: DataFrame | None, doc_id: str, into: str) -> DataFrame:
    """``rows`` with the class of each ``doc_id``, which is its own id as long as it has no links."""
    if classes is None:
        return rows.withColumn(into, F.col(doc_id))
    named = classes.select(F.col("doc_id").alias(doc_id), F.col("class_id").alias(into))
    return rows.join(named, doc_id, "left").withColumn(into, F.coalesce(into, doc_id))


def near_classes(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """(doc_id, class_id, n_links) for every row of ``documents`` (doc_id, text).

    ``class_id`` is the smallest id of the class, ``n_links`` the number of links
    that were verified to find it. Documents without words are
    classes of their own. Rows that share an id share the class, whichever of
    their texts is similar to others; rows without an id have a null class.
    """
    links, classes = similar_classes(documents, similarity)
    ends = links.select(F.explode(F.array("a", "b")).alias("doc_id"))
    degree = ends.groupBy("doc_id").agg(F.count("*").alias("n_links"))
    found = stored(classes.join(degree, "doc_id"), "near-classes")
    return documents.select("doc_id").join(found, "doc_id", "left").select(
        "doc_id",
        F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
    )


def drop_near_copies(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``documents`` with the row of the smallest id of each class, all columns unchanged."""
    gone = near_classes(documents.select("doc_id", "text"), similarity).filter("class_id <> doc_id")
    gone = stored(gone.select("doc_id").distinct(), "near-copies")
    return documents.join(gone, "doc_id", "left_anti").select(documents.columns)
