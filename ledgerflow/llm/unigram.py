"""Word-frequency baseline for language-model scores.

A text's probability is the product of its words' smoothed frequencies in the
training texts, and that of its end. Most words of a large corpus are rare, so a
table of all words fits nowhere. Texts are therefore taken in blocks, and each block
asks for the counts of its distinct words only: its sorted word hashes are cut
into parts by their leading bits, each part is counted over all blocks by one
task, and the counts return to the block in the same order. A frequent word is
asked for once per block, however often it occurs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.storage import stored
from ledgerflow.llm.text_blocks import (
    BLOCK_BYTES,
    distinct_values,
    packed,
    packed_sorted,
    rows_of_block,
    text_blocks,
    unpacked,
    unpacked_sorted,
)
from ledgerflow.llm.words import IS_SOLID, Words, blocks

#: Bytes of text whose distinct words one counting task holds.
PART_BYTES = 2**27

_SCORED = "doc_id long, carried double, n_tokens long, n_known long, log10_counts double"


def _words(texts: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each word of a block, and how many words each text has."""
    found = [Words(some["text"], IS_SOLID) for some in blocks(iter(texts.to_batches()), "text")]
    return np.concatenate([w.hashes() for w in found]), np.concatenate([w.count for w in found])


def word_frequency_scores(documents: DataFrame) -> DataFrame:
    """Scores of ``documents`` (doc_id, text, learn, carried) by the words of those where ``learn`` is true.

    Returns doc_id, carried, n_tokens (words and the end), n_known (of those,
    seen in training), train_tokens and base_score, the sum of
    log10((count + 1) / (train_tokens + vocabulary + 1)). Words are what white
    space separates, with ASCII letters in lower case; they are told apart by
    64-bit hashes. A null text has no words, only its end.
    """
    return score_blocks(text_blocks(documents.select("doc_id", "text", "learn", "carried")))


def score_blocks(whole: DataFrame, carried: DataFrame | None = None) -> DataFrame:
    """The same for the rows of ``text_blocks``; ``carried`` (block, scores) may hold that column, in their order."""
    bits = max(3, (whole.count() * BLOCK_BYTES // PART_BYTES).bit_length())

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, texts in zip(batch["block"].to_pylist(), batch["texts"]):
                block = rows_of_block(texts)
                words, count = _words(block)
                distinct, codes = distinct_values(words)
                learn = block["learn"].fill_null(False).to_numpy()
                seen = np.bincount(codes, np.repeat(learn, count), len(distinct)).astype(np.int64)
                part = (distinct >> np.uint64(64 - bits)).astype(np.int64)
                bounds = np.searchsorted(part, np.arange(2**bits + 1))
                # The first part also hears of the block's ends of texts.
                rows = [
                    (name, p, packed_sorted(distinct[a:b]), packed(seen[a:b]), int(learn.sum()) if p == 0 else 0)
                    for p, (a, b) in enumerate(zip(bounds, bounds[1:]))
                    if a < b or p == 0
                ]
                kinds = (pa.string(), pa.int32(), pa.binary(), pa.binary(), pa.int64())
                yield pa.record_batch([pa.array(x, k) for x, k in zip(zip(*rows), kinds)], ["block", "part", "words", "seen", "ends"])

    def count(table: pa.Table) -> pa.Table:
        """The counts of one part of the words, over all blocks."""
        words, seen = unpacked_sorted(table["words"], np.uint64), unpacked(table["seen"], np.int64)
        distinct, at = distinct_values(np.concatenate(words))
        totals = np.bincount(at, np.concatenate(seen), len(distinct)).astype(np.int64)
        counts = np.split(totals[at], np.cumsum([len(w) for w in words])[:-1])
        first = np.arange(len(words)) == 0
        return pa.table(
            {
                "block": table["block"],
                "part": table["part"],
                "counts": pa.array([packed(c) for c in counts], pa.binary()),
                "vocabulary": pa.array(np.where(first, np.count_nonzero(totals), 0)),
                "total": pa.array(np.where(first, totals.sum(), 0)),
                "ends": table["ends"],
            }
        )

    def look_up(texts: pa.Table, counted: pa.Table) -> pa.Table:
        """The texts of one block with the counts of its words."""
        block = rows_of_block(texts["texts"][0])
        words, n_words = _words(block)
        _, codes = distinct_values(words)
        mine = np.concatenate(unpacked(counted.sort_by("part")["counts"], np.int64))[codes]
        doc = np.repeat(np.arange(len(n_words)), n_words)
        given = pa.array(unpacked(texts["scores"], np.float64)[0]) if "scores" in texts.column_names else block["carried"]
        return pa.table(
            {
                "doc_id": block["doc_id"],
                "carried": given,
                "n_tokens": pa.array(n_words),
                "n_known": pa.array(np.bincount(doc, mine > 0, len(n_words)).astype(np.int64)),
                "log10_counts": pa.array(np.bincount(doc, np.log10(mine + 1.0), len(n_words)).astype(float)),
            }
        )

    asked = whole.mapInArrow(ask, "block string, part int, words binary, seen binary, ends long")
    schema = "block string, part int, counts binary, vocabulary long, total long, ends long"
    counted = stored(asked.groupBy("part").applyInArrow(count, schema), "word-counts")
    known = counted.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in ("vocabulary", "total", "ends"))).first()
    ends = known[2]
    vocabulary, total = known[0] + (ends > 0), known[1] + ends

    texts = whole.select("block", "texts")
    if carried is not None:
        texts = texts.join(carried, "block")
    scored = texts.groupBy("block").cogroup(counted.select("block", "part", "counts").groupBy("block"))
    per_token = float(np.log10(total + vocabulary + 1))
    return scored.applyInArrow(look_up, _SCORED).select(
        "doc_id",
        "carried",
        (F.col("n_tokens") + 1).alias("n_tokens"),
        (F.col("n_known") + int(ends > 0)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("log10_counts") + float(np.log10(ends + 1.0)) - (F.col("n_tokens") + 1) * per_token).alias("base_score"),
    )
