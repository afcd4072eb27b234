"""Document fingerprints that stay close when a text is edited.

A *walk* goes over a text in steps. At each step it stays on its character or moves
to the next one, as a random table shared by all texts says for that step and
character. What the walk sees is a string in which edits became substitutions: after an
insertion or deletion, the walks over both texts soon stand on the same character
again and stay together. Edit distance has become Hamming distance.

A fingerprint samples that string at 128 steps, one hexadecimal digit each. Each
sample takes the step that comes first in its own random order of all steps, as far
as the text goes; so texts of different lengths still share most steps. The share of
equal digits, corrected for chance, estimates how much of the longer text the two have in
common at the same place.

Now and then, a walk stays a character behind for long. The samples are therefore
dealt to several walks with random tables of their own. Walks start anew after every SEGMENT
characters, which bounds their number of steps: the walks of many texts advance
together, and only those that a sample looks at.

Similar texts are found by bands of sampled digits and verified by all digits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.components import connected_components
from ledgerflow.llm.storage import stored
from ledgerflow.llm.words import blocks, mix

SAMPLES = 128
#: Walks over each text; sample k looks at walk k modulo this.
WALKS = 8
SEGMENT = 2**13
#: A walk moves at every second step on average.
STEPS = 2 * SEGMENT
#: A sample is made of so many characters from where the walk stands.
GRAM = 4

#: Two texts of likeness 0.8 agree on one of 40 bands of 9 digits with probability 0.999.
BANDS, BAND_DIGITS = 40, 9
SIMILARITY = 0.8
#: Each round compares with this many times the leaders of the last.
MORE_LEADERS = 64

#: Documents and bytes that are put in order together, at least.
RANGE_ROWS, RANGE_BYTES, RANGES = 64, 2**26, 1024

_DIGITS = np.frombuffer(b"0123456789abcdef", np.uint8)


@cache
def _moves() -> np.ndarray:
    """Whether a walk moves on, for each step, walk and class of characters."""
    return np.random.default_rng(11).integers(0, 2, (STEPS, WALKS * 256), np.uint8)


@cache
def _sampled_steps() -> np.ndarray:
    """For each sample, the steps that come before all earlier ones in its random order, ascending."""
    random = np.random.default_rng(12)
    rows = np.zeros((SAMPLES, 100), np.int64)
    for k in range(1, rows.shape[1]):
        # After step p, the next such step is later than m with probability (p + 1) / (m + 1).
        rows[:, k] = np.minimum((rows[:, k - 1] + 1) / (1 - random.random(SAMPLES)), 2.0**60)
    return rows


def fingerprints(texts: list[str]) -> np.ndarray:
    """The samples (0 to 15) of each text, one row of 128 for each; all 0 for an empty text."""
    steps = 2 * np.array([len(t) for t in texts], np.int64)
    at = np.stack([row[np.searchsorted(row, steps) - 1] for row in _sampled_steps()], axis=1)
    at[steps == 0] = 0
    text = np.repeat(np.arange(len(texts)), SAMPLES)
    segment, step = at.ravel() // STEPS, at.ravel() % STEPS
    _, opens, part = np.unique(text * 2**40 + segment, return_index=True, return_inverse=True)
    _, first, walk = np.unique(part * WALKS + np.tile(np.arange(SAMPLES) % WALKS, len(texts)), return_index=True, return_inverse=True)
    length = np.zeros(len(first), np.int64)
    np.maximum.at(length, walk, step)
    longest = np.argsort(-length, kind="stable")
    walk, length, first = np.argsort(longest)[walk], length[longest], first[longest]

    # The characters of each segment that its walks can reach, zeros where the text has ended.
    room = np.zeros(len(opens), np.int64)
    np.maximum.at(room, part, step + GRAM)
    start = np.cumsum(room) - room
    data = np.zeros(int(room.sum()), np.uint32)
    for begin, size, t, s in zip(start.tolist(), room.tolist(), text[opens].tolist(), segment[opens].tolist()):
        some = texts[t][s * SEGMENT : s * SEGMENT + size].encode("utf-32-le", "surrogatepass")
        data[begin : begin + len(some) // 4] = np.frombuffer(some, "<u4")
    kind = (data * np.uint32(0x9E3779B1)) >> np.uint32(24)
    kind, table = kind.astype(np.uint16), (first % SAMPLES % WALKS * 256).astype(np.uint16)

    order = np.argsort(step, kind="stable")
    due = np.searchsorted(step[order], np.arange(length[0] + 2 if len(length) else 1)).tolist()
    walking = np.searchsorted(-length, -np.arange(len(due)), side="left").tolist()  # walks longer than each step
    walker, seen, place, moves = walk[order], np.empty(len(order), np.int64), start[part[first]], _moves()
    for k in range(len(due) - 1):
        if due[k] < due[k + 1]:
            seen[due[k] : due[k + 1]] = place[walker[due[k] : due[k + 1]]]
        on = place[: walking[k]]
        on += moves[k].take(kind.take(on) + table[: walking[k]])
    found = np.zeros(len(order), np.uint64)
    for k in range(GRAM):
        found = mix(found + data[seen + k] + np.uint64(1))
    samples = np.empty(len(order), np.uint8)
    samples[order] = mix(found + (order % SAMPLES).astype(np.uint64)) >> np.uint64(60)
    samples = samples.reshape(len(texts), SAMPLES)
    samples[steps == 0] = 0
    return samples


def _written(samples: np.ndarray) -> pa.Array:
    """Samples as hexadecimal digits."""
    return pa.array([row.tobytes().decode() for row in _DIGITS[samples]], pa.string())


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The share of equal samples beyond the sixteenth that is equal by chance, from 0 to 1."""
    return np.maximum(0, (16 * (a == b).mean(axis=1) - 1) / 15)


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """(doc_id, fingerprint) for every row of ``documents`` (doc_id, text); a null text counts as empty."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            texts = block["text"].fill_null("").to_pylist()
            yield pa.record_batch([block["doc_id"], _written(fingerprints(texts))], ["doc_id", "fingerprint"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(sign, "doc_id long, fingerprint string")


def in_order(documents: DataFrame) -> DataFrame:
    """(part, doc_id, text, ahead): ``documents`` in order of doc_id within each part, and the next one after its last.

    That next document, marked as ``ahead``, is in the part after this one too. After
    the last document comes the first. Rows without an id come first, and rows with
    the same id in order of a hash of their texts.
    """
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63)))
    size = documents.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    parts = max(1, min(size[0] // RANGE_ROWS, RANGES), size[1] // RANGE_BYTES)
    ids = documents.select(key.alias("key")).repartitionByRange(parts, "key")
    firsts = ids.groupBy(F.spark_partition_id()).agg(F.min("key").alias("key")).toArrow()["key"].to_numpy()
    firsts = np.unique(firsts)  # where each part begins

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch["key"].to_numpy()
            part = np.searchsorted(firsts, keys, side="right") - 1
            yield pa.record_batch([pa.array(part), *batch.columns, pa.array(np.zeros(len(part), bool))], ["part", *batch.schema.names, "ahead"])
            opens = np.flatnonzero(firsts[part] == keys)
            if len(opens):
                more = batch.take(pa.array(opens))
                before = pa.array((part[opens] - 1) % len(firsts))
                yield pa.record_batch([before, *more.columns, pa.array(np.ones(len(opens), bool))], ["part", *batch.schema.names, "ahead"])

    rows = documents.select(key.alias("key"), F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    dealt = rows.mapInArrow(deal, "part long, key long, doc_id long, text string, ahead boolean")
    order = ("part", "ahead", "key", F.xxhash64("text"), "text")
    return dealt.repartition("part").sortWithinPartitions(*order).select("part", "doc_id", "text", "ahead")


def edited_fingerprints(documents: DataFrame) -> DataFrame:
    """How fingerprints follow edits: each of ``documents`` (doc_id, text) against an edited text and the next document.

    The edited text has its second half replaced by the beginning of the next
    document, in order of doc_id. Returns doc_id, n_chars, edited_sha256,
    fingerprint, edited_fingerprint, near_edited and near_next, the likeness of the
    document's fingerprint to those of the edited text and of the next document. A null text
    counts as empty; rows that share an id follow each other.
    """
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []  # the last row of the block before, which has yet to meet its next one
        for block in blocks(batches, "text"):
            rows = held + list(zip(*(block[c].to_pylist() for c in ("part", "doc_id", "text", "ahead"))))
            held = [rows[-1]]
            texts = [row[2] for row in rows]
            mine = [i for i in range(len(rows) - 1) if not rows[i][3]]
            if not mine:
                continue
            edited = [texts[i][: len(texts[i]) - len(texts[i]) // 2] + texts[i + 1][: len(texts[i]) // 2] for i in mine]
            samples = fingerprints(texts + edited)
            own, changed = samples[: len(texts)], samples[len(texts) :]
            at = np.array(mine)
            columns = [
                pa.array([rows[i][1] for i in mine], pa.int64()),
                pa.array([len(texts[i]) for i in mine], pa.int64()),
                pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited]),
                _written(own[at]),
                _written(changed),
                pa.array(likeness(own[at], changed)),
                pa.array(likeness(own[at], own[at + 1])),
            ]
            yield pa.record_batch(columns, names)

    schema = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return in_order(documents).mapInArrow(compare, schema)


def _bands(prints: DataFrame) -> DataFrame:
    """(bucket, doc_id) for each band of digits of each fingerprint."""
    random = np.random.default_rng(13)
    chosen = np.array([random.choice(SAMPLES, BAND_DIGITS, replace=False) for _ in range(BANDS)])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                digits = np.frombuffer("".join(batch["fingerprint"].to_pylist()).encode(), np.uint8).reshape(-1, SAMPLES)
                bucket = np.repeat(np.arange(BANDS, dtype=np.uint64)[None, :], len(digits), axis=0)
                for k in range(BAND_DIGITS):
                    bucket = mix(bucket + digits[:, chosen[:, k]])
                ids = batch["doc_id"].take(pa.array(np.repeat(np.arange(len(digits)), BANDS)))
                yield pa.record_batch([pa.array(bucket.ravel().view(np.int64)), ids], ["bucket", "doc_id"])

    return prints.mapInArrow(cut, "bucket long, doc_id long")


def _alike(a: str, b: str, similarity: float):
    """Whether the fingerprints in two columns have at least this likeness."""
    equal = F.size(F.filter(F.arrays_zip(F.split(a, "").alias("a"), F.split(b, "").alias("b")), lambda d: d["a"] == d["b"]))
    return equal >= (1 + 15 * similarity) / 16 * SAMPLES - 1e-9


def similar_classes(prints: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """(doc_id, class_id) for every row of ``prints`` (doc_id, fingerprint).

    Documents are linked if they share a band and their fingerprints have at least the
    given likeness; classes are the connected components, named by their smallest id.
    Equal fingerprints count once. In a bucket, documents are compared with one
    leader, then with more and more of them, until all are in one class or all have been compared.
    """
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")).where("doc_id is not null"), "prints")
    keys = stored(_bands(distinct.select("doc_id", "fingerprint")), "print-bands")
    shared = keys.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    everyone = stored(keys.join(shared, "bucket"), "print-members")
    classes, compared = distinct.select("doc_id", F.col("doc_id").alias("class_id")), None
    asking, number = everyone.withColumn("class_id", F.col("doc_id")), 1
    rank = F.row_number().over(Window.partitionBy("bucket").orderBy("doc_id"))
    while not asking.isEmpty():
        of_leader = classes.select(F.col("doc_id").alias("leader"), F.col("class_id").alias("leader_class"))
        open_ = everyone.join(asking.select("bucket").distinct(), "bucket", "left_semi")
        leaders = open_.withColumn("rank", rank).where(F.col("rank") <= number).select("bucket", "rank", F.col("doc_id").alias("leader"))
        leaders = stored(leaders.join(of_leader, "leader"), "print-leaders")
        pairs = asking.join(leaders, "bucket").where("class_id <> leader_class")
        pairs = pairs.select(F.least("doc_id", "leader").alias("a"), F.greatest("doc_id", "leader").alias("b")).distinct()
        if compared is not None:
            pairs = pairs.join(compared, ["a", "b"], "left_anti")
        of_a, of_b = (distinct.select(F.col("doc_id").alias(x), F.col("fingerprint").alias(f"print_{x}")) for x in "ab")
        judged = pairs.join(of_a, "a").join(of_b, "b").select("a", "b", _alike("print_a", "print_b", similarity).alias("alike"))
        judged = stored(judged, "print-pairs")
        compared = judged if compared is None else compared.unionByName(judged)
        linked = connected_components(compared.where("alike").select("a", "b")).withColumnRenamed("class_id", "linked")
        classes = distinct.select("doc_id").join(linked, "doc_id", "left").select("doc_id", F.coalesce("linked", "doc_id").alias("class_id"))
        classes = stored(classes, "print-classes")
        heads = leaders.where("rank = 1").join(classes.withColumnRenamed("doc_id", "leader"), "leader").select("bucket", F.col("class_id").alias("head"))
        asking = asking.drop("class_id").where(F.col("n") > number).join(classes, "doc_id").join(heads, "bucket")
        asking = stored(asking.where("class_id <> head").drop("head"), "print-asking")
        number *= MORE_LEADERS
    of_print = distinct.join(classes, "doc_id").select("fingerprint", "class_id")
    return prints.join(of_print, "fingerprint", "left").select("doc_id", "class_id")
