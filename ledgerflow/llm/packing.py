"""Best-fit packing of documents into sequences of a fixed number of tokens.

Only the number of pieces of each length matters for a packing, so it is planned
from a histogram with at most as many bins as a sequence has tokens:

1. *Linear grouping.* The large pieces, sorted by length, are split into groups
   of equal cardinality, and each length is rounded up to its group's largest.
2. *Configurations.* With so few sizes, a sequence is one of few combinations.
   Each step takes the largest size left, fills the sequence with it as well as
   the sizes left allow, and uses that combination as often as they last.
3. *Substitution.* The actual, slightly shorter pieces take the places.
4. *Best fit.* The small pieces go where the least room stays, longest first.

The plan says for each length which ranks go where. Each task numbers its pieces of
each length while it tokenises; with the numbers of all tasks before it, that is their rank, so
pieces find their places without being sorted or gathered.
"""

from __future__ import annotations

import base64
import os
import re
from collections import deque
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.storage import stored
from ledgerflow.llm.words import blocks

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
#: Pieces up to this share of a sequence are small.
SMALL = 1 / 8
#: Numbers of groups to plan with; the plan with the fewest sequences is used.
GROUPS = (256, 512, 1024)

#: How this vocabulary cuts a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}
#: White space of this length is left to the slower library: the other one's stack overflows on some longer runs.
LONG_SPACE = 100_000
_LONG_SPACE = re.compile(rf"(?<!\s)\s{{{LONG_SPACE}}}")


class Tokenizer:
    """The byte-level vocabulary of 50k tokens, through the faster of its two libraries wherever that one can."""

    def __init__(self, folder: str):
        import tiktoken

        lines = Path(folder, "byte_bpe_50k.tiktoken").read_bytes().splitlines()
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._fast = tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=SPECIAL)
        self._folder = folder

    @cached_property
    def _steady(self):
        import tokenizers

        return tokenizers.Tokenizer.from_file(str(Path(self._folder, "byte_bpe_50k.json")))

    def encode(self, text: str) -> list[int]:
        """The token ids; a special token's name in the text is that token."""
        if len(text) >= LONG_SPACE and _LONG_SPACE.search(text):
            return self._steady.encode(text, add_special_tokens=False).ids
        return self._fast.encode(text, allowed_special="all")

    def decode(self, ids: list[int]) -> str:
        return self._fast.decode(ids)


def _widened(ids: pa.Array) -> pa.Array:
    """Binary values of 16-bit numbers as 32-bit numbers."""
    offsets = np.frombuffer(ids.buffers()[1], np.int32)[ids.offset : ids.offset + len(ids) + 1]
    numbers = np.frombuffer(ids.buffers()[2], "<u2", (offsets[-1] - offsets[0]) // 2, offsets[0]).astype("<u4")
    ends = pa.py_buffer(((offsets - offsets[0]) * 2).astype(np.int32))
    return pa.Array.from_buffers(pa.binary(), len(ids), [None, ends, pa.py_buffer(numbers)])


class Plan:
    """Where the pieces of each length go: runs of consecutive ranks in consecutive sequences."""

    def __init__(self, capacity: int):
        self.capacity, self.sequences = capacity, 0
        self.runs: list[tuple[int, int, int, int]] = []  # length, first rank, first sequence, offset
        self.room: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]  # by room: first sequence, number

    def open(self, number: int) -> int:
        self.sequences += number
        return self.sequences - number

    def place(self, length: int, rank: int, sequence: int, number: int, offset: int) -> None:
        self.runs.append((length, rank, sequence, offset))


def _configuration(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> dict[int, int]:
    """Groups and how often each is used: the largest size left, and what fills its sequence best."""
    largest = int(np.flatnonzero(demand)[0])
    used = {largest: 1}
    rest = capacity - int(sizes[largest])
    # reached[c]: the group added last to fill exactly c tokens, largest sizes first.
    reached = np.full(rest + 1, -1)
    reached[0] = len(sizes)
    left = demand.copy()
    left[largest] -= 1
    for group in np.flatnonzero(left):
        size = int(sizes[group])
        for _ in range(min(int(left[group]), rest // size if size else 0)):
            new = np.flatnonzero((reached[:-size] >= 0) & (reached[size:] < 0)) + size
            if not len(new):
                break
            reached[new] = group
    at = int(np.flatnonzero(reached >= 0)[-1])
    while at:
        group = int(reached[at])
        used[group] = used.get(group, 0) + 1
        at -= int(sizes[group])
    return used


def plan_packing(counts: dict[int, int], capacity: int, groups: int) -> Plan:
    """A packing of ``counts[length]`` pieces of each length from 1 to ``capacity``."""
    plan = Plan(capacity)
    small = int(capacity * SMALL)
    lengths = sorted((n for n, c in counts.items() if n > small and c), reverse=True)
    total = sum(counts[n] for n in lengths)
    quota = max(1, -(-total // groups))

    # Queues of (length, first rank, number), one for each group of equal cardinality.
    queues: list[deque] = []
    room = 0
    for length in lengths:
        rank = 0
        while rank < counts[length]:
            if not room:
                queues.append(deque())
                room = quota
            take = min(room, counts[length] - rank)
            queues[-1].append((length, rank, take))
            rank, room = rank + take, room - take
    sizes = np.array([q[0][0] for q in queues], dtype=np.int64)
    demand = np.array([sum(x[2] for x in q) for q in queues], dtype=np.int64)

    def take(group: int, number: int) -> deque:
        out: deque = deque()
        while number:
            length, rank, there = queues[group].popleft()
            if there > number:
                queues[group].appendleft((length, rank + number, there - number))
                there = number
            out.append((length, rank, there))
            number -= there
        return out

    while demand.any():
        used = _configuration(sizes, demand, capacity)
        times = min(int(demand[g]) // n for g, n in used.items())
        places = [take(g, times) for g, n in used.items() for _ in range(n)]
        for g, n in used.items():
            demand[g] -= n * times
        while places[0]:
            number = min(p[0][2] for p in places)
            first, offset = plan.open(number), 0
            for p in places:
                length, rank, there = p.popleft()
                plan.place(length, rank, first, number, offset)
                offset += length
                if there > number:
                    p.appendleft((length, rank + number, there - number))
            plan.room[capacity - offset].append((first, number))

    for length in sorted((n for n, c in counts.items() if n <= small and c), reverse=True):
        rank, fit = 0, length
        while rank < counts[length]:
            while fit <= capacity and not plan.room[fit]:
                fit += 1
            if fit > capacity:
                number = -(-(counts[length] - rank) // (capacity // length))
                fit = capacity
                plan.room[fit].append((plan.open(number), number))
            first, there = plan.room[fit].pop()
            number = min(there, counts[length] - rank)
            plan.place(length, rank, first, number, capacity - fit)
            if there > number:
                plan.room[fit].append((first + number, there - number))
            plan.room[fit - length].append((first, number))
            rank += number
            if fit - length >= length:  # the room just left is the smallest that fits
                fit -= length
    return plan


def token_pieces(documents: DataFrame, tokenizer_dir: str, capacity: int) -> DataFrame:
    """(doc_id, piece, start, length, ids, part, place): the documents' tokens, cut only where longer than ``capacity``.

    ``ids`` holds the token ids as little-endian unsigned 16-bit numbers. Only
    the first piece of a document may be shorter than ``capacity``. ``place`` numbers the
    pieces of each length from 0 within a ``part``, which is what one task wrote.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer(tokenizer_dir)
        part, seen = TaskContext.get().partitionId(), [0] * (capacity + 1)
        for block in blocks(batches, "text"):
            rows: list[tuple] = []
            for doc_id, text in zip(block["doc_id"].to_pylist(), block["text"].to_pylist()):
                ids = np.array([*tokenizer.encode(text or ""), END_OF_DOCUMENT], "<u2")
                bounds = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                for piece, (a, b) in enumerate(zip(bounds, bounds[1:])):
                    rows.append((doc_id, piece, a, b - a, ids[a:b].tobytes(), part, seen[b - a]))
                    seen[b - a] += 1
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64())
            arrays = [pa.array(x, k) for x, k in zip(zip(*rows), kinds)]
            yield pa.record_batch(arrays, ["doc_id", "piece", "start", "length", "ids", "part", "place"])

    schema = "doc_id long, piece int, start long, length long, ids binary, part int, place long"
    return documents.select("doc_id", "text").mapInArrow(cut, schema)


def pack_documents(
    documents: DataFrame, tokenizer_dir: str | None = None, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """(doc_id, piece, start, length, ids, sequence_id, offset) for every piece of every document.

    ``ids`` holds the token ids as little-endian unsigned 32-bit numbers.
    A null text counts as empty: it has only its end token. Repeated rows are
    packed as often as they occur.
    """
    pieces = stored(token_pieces(documents, tokenizer_dir or os.environ["TOKENIZER_DIR"], capacity), "packing-pieces")
    per_part = stored(pieces.groupBy("length", "part").agg(F.count("*").alias("n")), "packing-counts")
    counts = {row.length: row.n for row in per_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = min((plan_packing(counts, capacity, g) for g in GROUPS), key=lambda p: p.sequences)

    # The rank of a part's first piece of each length. Spark sends this table to the pieces as long as it is small.
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    first = per_part.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    ranked = pieces.join(stored(first, "packing-ranks"), ["length", "part"])

    runs = np.array(sorted(plan.runs), dtype=np.int64).reshape(-1, 4)
    of_length = np.searchsorted(runs[:, 0], np.arange(capacity + 2))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = batch["length"].to_numpy(), batch["rank"].to_numpy()
            run = np.empty(len(length), np.int64)
            for n in np.unique(length):
                mine = length == n
                starts = runs[of_length[n] : of_length[n + 1], 1]
                run[mine] = of_length[n] + np.searchsorted(starts, rank[mine], side="right") - 1
            sequence = runs[run, 2] + rank - runs[run, 1]
            arrays = [*(batch[c] for c in ("doc_id", "piece", "start", "length")), _widened(batch["ids"])]
            names = ["doc_id", "piece", "start", "length", "ids", "sequence_id", "offset"]
            yield pa.record_batch([*arrays, pa.array(sequence), pa.array(runs[run, 3])], names)

    ranked = ranked.select("doc_id", "piece", "start", "length", "ids", (F.col("first") + F.col("place")).alias("rank"))
    return ranked.mapInArrow(
        look_up, "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long"
    )
