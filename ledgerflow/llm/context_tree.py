"""Language-model scores by context-tree weighting over bytes.

A byte is eight binary decisions, each made in the context of the bytes before
it. Every context, from none to the last DEPTH bytes, has an estimate for each
decision, and the tree mixes them: a context's weight is how well it alone
explains what followed it in the corpus, against how well its longer contexts
do. Where the corpus never made a decision after a longer context, the longest
context after which it did has the last word.

The tree has every context that occurs, so it grows with the corpus and is never
in one place. Texts are taken in blocks. Each block says which bytes follow which
contexts in it and how often in texts to learn from, once for each distinct
context and byte. These are dealt to parts by the last bytes of the context: all longer
contexts of a context of TOP + 1 bytes are in one part. A part weighs its
contexts; their sums make the top of the tree, whose size only the number of
contexts of TOP bytes bounds. With the top, each part answers its blocks.

Every block asks about the commonest contexts. Their parts are therefore shared out by
blocks: counts are added up for some blocks at a time before they come together, and
answered for some blocks at a time.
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
from ledgerflow.llm.words import mix

DEPTH, TOP = 5, 2
#: Bytes of text whose distinct contexts one task weighs.
PART_BYTES = 2**23
#: Blocks whose questions about one part a task takes at once.
SHARED_BLOCKS = 256
#: Never a byte of UTF-8: stands before a text and ends it.
EDGE = 255


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(gram, text) for each byte and end: a number of the DEPTH bytes before it, the latest first, and itself."""
    texts = texts.fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    size = np.diff(offsets)
    # All texts in a row, each after DEPTH edges and before one more.
    end = np.cumsum(size + DEPTH + 1) - 1
    data = np.full(size.sum() + (DEPTH + 1) * len(texts), EDGE, np.uint8)
    asked = np.ones(len(data), bool)
    asked[((end - size - DEPTH)[:, None] + np.arange(DEPTH)).ravel()] = False
    inner = asked.copy()
    inner[end] = False
    data[inner] = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    gram = np.zeros(len(data), np.int64)
    for k in range(1, DEPTH + 1):
        gram <<= 8
        gram[k:] |= data[:-k]
    gram <<= 8
    gram |= data
    return gram[asked], np.repeat(np.arange(len(texts), dtype=np.int32), size + 1)


def _part_of(gram: np.ndarray, parts: int) -> np.ndarray:
    return (mix((gram >> 8 * (DEPTH - TOP)).astype(np.uint64)) % np.uint64(parts)).astype(np.int64)


def _decision(gram: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k``-th decision of each gram, and whether it is a one.

    A decision is a number: a leading 1, the bits decided before, and the context.
    """
    return (1 << k | (gram & 255) >> (8 - k)) << 8 * DEPTH | gram >> 8, gram >> (7 - k) & 1


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series, after shifting the argument by 6."""
    shift = np.log(x * (x + 1) * (x + 2)) + np.log((x + 3) * (x + 4) * (x + 5))
    y = x + 6
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) - shift


class Contexts:
    """Decisions after contexts of ``shortest`` to ``longest`` bytes; each list has one entry for each length.

    ``below`` has the weights of what follows the longest ones, if the tree goes on there.
    """

    def __init__(self, keys, zeros, ones, longest: int, shortest: int, below: np.ndarray | None = None):
        """``keys``: sorted decisions after the longest contexts, repeated or not."""
        self.shortest, self.keys, self.zeros, self.ones, self.first, self.parent = shortest, [], [], [], [], []
        for _ in range(longest - shortest + 1):
            new = np.ones(len(keys), bool)
            new[1:] = keys[1:] != keys[:-1]
            first = np.flatnonzero(new)
            if len(first):
                zeros, ones = np.add.reduceat(zeros, first), np.add.reduceat(ones, first)
            for to, x in zip(
                (self.keys, self.zeros, self.ones, self.first, self.parent),
                (keys[first], zeros, ones, first, np.cumsum(new) - 1),
            ):
                to.insert(0, x)
            keys = keys[first] >> 8
        self.one, self.alone, self.share = [], [], []
        for i, (zeros, ones) in enumerate(zip(self.zeros, self.ones)):
            # Krichevsky-Trofimov: half a zero and half a one before anything was seen.
            self.one.append((ones + 0.5) / (zeros + ones + 1))
            self.alone.append(_log_gamma(ones + 0.5) + _log_gamma(zeros + 0.5) - _log_gamma(zeros + ones + 1) - np.log(np.pi))
        for i in reversed(range(len(self.keys))):
            if below is None:
                weighted, share = self.alone[i], np.ones(len(self.alone[i]))
            else:
                weighted = np.logaddexp(self.alone[i], below) - np.log(2)
                share = np.exp(self.alone[i] - weighted - np.log(2))
            self.share.insert(0, share)
            if i:
                below = np.add.reduceat(weighted, self.first[i - 1]) if len(weighted) else weighted
            if i == 1:
                self.below = below  # of the shortest contexts

    def mix(self, sure: np.ndarray, left: np.ndarray, skip: int = 0) -> None:
        """Going down, each context claims its share of what the shorter ones left.

        ``sure`` and ``left`` are those before the first length that isn't skipped.
        """
        self.skip, self.final = skip, []
        for i in range(skip, len(self.keys)):
            if i > skip:
                sure, left = sure[self.parent[i - 1]], left[self.parent[i - 1]]
            sure = sure + left * self.share[i] * self.one[i]
            left = left * (1 - self.share[i])
            self.final.append(sure + left * self.one[i])
        self.sure, self.left = sure, left

    def look_up(self, keys: np.ndarray, found: np.ndarray) -> None:
        """Put the probability of a one into ``found`` (NaN so far) for decisions after DEPTH bytes."""
        for i in reversed(range(self.skip, len(self.keys))):
            open_ = np.flatnonzero(np.isnan(found))
            if len(open_) and len(self.keys[i]):
                asked = keys[open_] >> 8 * (DEPTH - self.shortest - i)
                at = np.minimum(np.searchsorted(self.keys[i], asked), len(self.keys[i]) - 1)
                found[open_] = np.where(self.keys[i][at] == asked, self.final[i - self.skip][at], np.nan)


def _part(grams: np.ndarray, seen: np.ndarray, k: int) -> Contexts:
    """The contexts of one part for the ``k``-th decisions."""
    keys, one = _decision(grams, k)
    order = np.argsort(keys, kind="stable")
    one, seen = one[order], seen[order].astype(float)
    return Contexts(keys[order], seen * (1 - one), seen * one, DEPTH, TOP)


def top_rows(grams: np.ndarray, seen: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """(decision, zeros, ones, below) after contexts of TOP bytes, from distinct grams of one part."""
    for k in range(8):
        part = _part(grams, seen, k)
        yield part.keys[0], part.zeros[0], part.ones[0], part.below


def top_of(keys: np.ndarray, zeros: np.ndarray, ones: np.ndarray, below: np.ndarray) -> Contexts:
    """The top of the tree from the sums of all parts."""
    order = np.argsort(keys)
    top = Contexts(keys[order], zeros[order], ones[order], TOP, 0, below[order])
    top.mix(np.zeros(len(top.keys[0])), np.ones(len(top.keys[0])))
    return top


def log10_probabilities(asked: np.ndarray, grams: np.ndarray, seen: np.ndarray, top: Contexts) -> np.ndarray:
    """log10 of the probability of each of the ``asked`` grams' last bytes; ``grams`` are the distinct ones of its part."""
    total = np.zeros(len(asked))
    for k in range(8):
        part = _part(grams, seen, k)
        above = np.searchsorted(top.keys[TOP], part.keys[1] >> 8)
        part.mix(top.sure[above], top.left[above], skip=1)
        keys, one = _decision(asked, k)
        sure = np.full(len(asked), np.nan)
        part.look_up(keys, sure)
        top.look_up(keys, sure)
        sure[np.isnan(sure)] = 0.5
        total += np.log10(np.where(one, sure, 1 - sure))
    return total


def _added_up(grams: list[np.ndarray], seen: list[np.ndarray]) -> pa.Table:
    """The distinct grams that were seen in texts to learn from, and how often."""
    distinct, at = distinct_values(np.concatenate(grams))
    total = np.bincount(at, np.concatenate(seen), len(distinct)).astype(np.int64)
    return pa.table({"grams": [packed_sorted(distinct[total > 0])], "seen": [packed(total[total > 0])]})


def score_texts(documents: DataFrame, into: str = "log10_probability") -> DataFrame:
    """``documents`` with a column ``into``: log10 of the probability of the column text and its end.

    The texts of the rows whose column learn is true are learned from; without
    any, every byte is equally likely. A null text counts as empty: only its end is
    scored. The code length per byte is ``-into * log2(10) / octet_length(text)``.
    A column of the documents that is already called ``into`` is replaced.
    """
    documents = documents.drop(into)

    def rows(block: pa.Table, scores: pa.Table) -> pa.Table:
        return rows_of_block(block["texts"][0]).append_column(into, pa.array(unpacked(scores["scores"], np.float64)[0]))

    whole = text_blocks(documents)
    scored = whole.select("block", "texts").groupBy("block").cogroup(score_blocks(whole).groupBy("block"))
    return stored(scored.applyInArrow(rows, documents.withColumn(into, F.lit(None).cast("double")).schema), "context-scores")


def score_blocks(whole: DataFrame) -> DataFrame:
    """(block, scores): log10 of the probability of each text, in the order of the ``text_blocks`` with the columns text and learn."""
    size = whole.count() * BLOCK_BYTES
    parts = max(8, -(-size // PART_BYTES))
    shares = -(-size // (BLOCK_BYTES * SHARED_BLOCKS)) or 1

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """What each block asks each part: its distinct grams, and how often to learn them."""
        for batch in batches:
            for name, number, texts in zip(batch["block"].to_pylist(), batch["number"].to_pylist(), batch["texts"]):
                block = rows_of_block(texts)
                gram, text = _grams(block["text"].combine_chunks())
                distinct, at = distinct_values(gram)
                learn = block["learn"].fill_null(False).to_numpy()
                seen = np.bincount(at, learn[text], len(distinct)).astype(np.int64)
                del gram, text, at
                part = _part_of(distinct, parts)
                order = np.argsort(part, kind="stable")
                present, first = np.unique(part[order], return_index=True)
                grams, seen, bounds = distinct[order], seen[order], [*first.tolist(), len(order)]
                rows = [
                    (name, number % shares, p, packed_sorted(grams[a:b]), packed(seen[a:b]))
                    for p, a, b in zip(present.tolist(), bounds, bounds[1:])
                ]
                kinds = (pa.string(), pa.int32(), pa.int32(), pa.binary(), pa.binary())
                yield pa.record_batch([pa.array(x, k) for x, k in zip(zip(*rows), kinds)], ["block", "share", "part", "grams", "seen"])

    def add_up(table: pa.Table) -> pa.Table:
        """What some blocks have to learn for one part."""
        both = _added_up(unpacked_sorted(table["grams"], np.int64), unpacked(table["seen"], np.int64))
        return both.add_column(0, "part", table["part"][:1])

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for grams, seen in zip(unpacked_sorted(batch["grams"], np.int64), unpacked(batch["seen"], np.int64)):
                for rows in top_rows(grams, seen):
                    yield pa.record_batch([pa.array(x) for x in rows], ["decision", "zeros", "ones", "below"])

    def answer(questions: pa.Table, learned: pa.Table) -> pa.Table:
        """log10 of the probability of each gram that some blocks ask one part about."""
        asked = unpacked_sorted(questions["grams"], np.int64)
        found = []
        if asked:
            distinct, at = distinct_values(np.concatenate(asked))
            known = unpacked_sorted(learned["grams"], np.int64)[0], unpacked(learned["seen"], np.int64)[0]
            every = log10_probabilities(distinct, *known, shared.value).astype(np.float32)[at]
            found = [packed(f) for f in np.split(every, np.cumsum([len(a) for a in asked])[:-1])]
        return pa.table({"block": questions["block"], "part": questions["part"], "log10": pa.array(found, pa.binary())})

    def look_up(block: pa.Table, answers: pa.Table) -> pa.Table:
        texts = rows_of_block(block["texts"][0])
        gram, text = _grams(texts["text"].combine_chunks())
        distinct, at = distinct_values(gram)
        del gram
        found = np.empty(len(distinct))
        order = np.argsort(_part_of(distinct, parts), kind="stable")
        found[order] = np.concatenate(unpacked(answers.sort_by("part")["log10"], np.float32))
        return pa.table({"block": block["block"], "scores": [packed(np.bincount(text, found[at], texts.num_rows))]})

    questions = stored(whole.mapInArrow(ask, "block string, share int, part int, grams binary, seen binary"), "context-questions")
    counted = "part int, grams binary, seen binary"
    learned = questions.select("share", *(c.split()[0] for c in counted.split(", "))).groupBy("part", "share").applyInArrow(add_up, counted)
    if shares > 1:
        learned = learned.groupBy("part").applyInArrow(add_up, counted)
    learned = stored(learned, "contexts")
    weighed = learned.mapInArrow(weigh, "decision long, zeros double, ones double, below double")
    sums = weighed.groupBy("decision").agg(*(F.sum(c).alias(c) for c in ("zeros", "ones", "below"))).toPandas()
    top = top_of(*(sums[c].to_numpy() for c in ("decision", "zeros", "ones", "below")))
    shared = whole.sparkSession.sparkContext.broadcast(top)
    each = learned.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(shares - 1))))
    some = questions.select("block", "share", "part", "grams").groupBy("part", "share").cogroup(each.groupBy("part", "share"))
    answers = some.applyInArrow(answer, "block string, part int, log10 binary")
    scored = whole.select("block", "texts").groupBy("block").cogroup(answers.groupBy("block"))
    return stored(scored.applyInArrow(look_up, "block string, scores binary"), "context-scores")
