"""Benchmark decontamination: passages of test items in training documents.

The items' words form a generalised suffix automaton, which recognises every run
of words of every item. A document streams through it word by word; the
automaton always knows the longest run that ends at the current word. A run of
13 words or more, or a whole item of fewer words, is a hit.

The automaton lives in the memory of each task, so a large benchmark is split
into parts of bounded size. The documents pass through one part after the other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.llm.storage import stored
from ledgerflow.llm.words import Words, blocks

WINDOW_WORDS = 13
#: A document is contaminated if at least this share of its words is hit.
COVERAGE = 0.05
#: Bytes of benchmark text in one automaton; it needs some 100 times as much memory.
PART_BYTES = 2**21

FOUND = T.StructType(
    [
        T.StructField("n_words", T.LongType()),
        T.StructField("n_hit", T.LongType()),
        T.StructField("items", T.ArrayType(T.LongType())),
        # Hit passages: first word, word after the last, and the same in bytes of the UTF-8 text.
        T.StructField(
            "spans",
            T.ArrayType(
                T.StructType([T.StructField(n, T.IntegerType()) for n in ("word", "word_end", "start", "end")])
            ),
        ),
    ]
)


class ItemAutomaton:
    """Suffix automaton of several word sequences, with the items that each window belongs to."""

    def __init__(self, items: list[tuple[int, list[bytes]]], window: int = WINDOW_WORDS):
        self.window = window
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        items = [(item, words) for item, words in items if words]
        for _, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
        self.shortest = min((min(len(words), window) for _, words in items), default=0)
        #: State and run length of each window -> its items.
        self.windows: dict[int, dict[int, set[int]]] = {}
        for item, words in items:
            size = min(window, len(words))
            for _, state, length in self.stream(words, size):
                if length == size:
                    self.windows.setdefault(state, {}).setdefault(size, set()).add(item)

    def _new(self, length: int, link: int, following: dict[bytes, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.next.append(following)
        return len(self.next) - 1

    def _split(self, state: int, word: bytes, target: int) -> int:
        """A state for just the runs of ``target`` that end a run of ``state`` with ``word``."""
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._new(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.next[last]:
            return self._split(last, word, self.next[last][word])
        state = self._new(self.length[last] + 1, 0, {})
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = state
            last = self.link[last]
        if last >= 0:
            self.link[state] = self._split(last, word, self.next[last][word])
        return state

    def stream(self, words: list[bytes], longest: int) -> Iterator[tuple[int, int, int]]:
        """(position, state, length of the longest item run that ends there) for each word.

        Runs count up to ``longest`` words. That suffices to find windows, and keeps the chain of shorter
        runs short, even where an item repeats one word thousands of times.
        """
        state = length = 0
        for at, word in enumerate(words):
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            if length > longest:
                length = longest
                while self.length[self.link[state]] >= longest:
                    state = self.link[state]
            yield at, state, length

    def hits(self, words: list[bytes]) -> Iterator[tuple[int, int, set[int]]]:
        """(first word, word after the last, items) of each window that occurs in ``words``."""
        for at, state, length in self.stream(words, self.window):
            while length >= self.shortest and state:
                for size, items in self.windows.get(state, {}).items():
                    if size <= length:
                        yield at + 1 - size, at + 1, items
                state = self.link[state]
                length = self.length[state]


def _merged(hit: np.ndarray) -> list[tuple[int, int]]:
    edges = np.flatnonzero(np.diff(np.concatenate(([0], hit, [0]))))
    return list(zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True))


def _scan(batch: pa.RecordBatch, automaton: ItemAutomaton, known: np.ndarray) -> list[dict]:
    """What the automaton finds in each text; ``known`` has the sorted hashes of the items' words."""
    words = Words(batch["text"])
    found = [{"n_words": n, "items": set(), "hit": None} for n in words.count.tolist()]
    first = np.cumsum(words.count) - words.count
    if len(known) and len(words.start):
        hashes = words.hashes()
        familiar = known[np.minimum(np.searchsorted(known, hashes), len(known) - 1)] == hashes
        # Only runs of familiar words, within a document, can hold a window.
        new = np.concatenate(([True], (familiar[1:] != familiar[:-1]) | (words.doc[1:] != words.doc[:-1])))
        begins = np.flatnonzero(new)
        ends = np.append(begins[1:], len(familiar))
        for begin, end in zip(*(x[familiar[begins] & (ends - begins >= automaton.shortest)] for x in (begins, ends))):
            run = [words.data[a:b].tobytes() for a, b in zip(words.start[begin:end], words.end[begin:end])]
            doc = int(words.doc[begin])
            for a, b, items in automaton.hits(run):
                if found[doc]["hit"] is None:
                    found[doc]["hit"] = np.zeros(words.count[doc], np.int8)
                found[doc]["hit"][begin - first[doc] + a : begin - first[doc] + b] = 1
                found[doc]["items"] |= items
    for doc, x in enumerate(found):
        x["bytes"] = lambda a, b, doc=doc: (
            int(words.start[first[doc] + a] - words.offsets[doc]),
            int(words.end[first[doc] + b - 1] - words.offsets[doc]),
        )
    return found


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, into: str = "contamination"
) -> DataFrame:
    """``documents`` with a column ``into`` (see ``FOUND``) that tells which passages occur in the benchmark.

    ``documents`` has a column text, ``benchmark`` item_id and text. A null text
    has no words. An item without an id is looked for, but not listed. A column
    of the documents that is already called ``into`` is replaced.
    """
    documents = documents.drop(into)
    size = benchmark.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    parts = 1 + size // PART_BYTES
    kind = T.StructType([*documents.schema.fields, T.StructField(into, FOUND)])
    arrow = pa.struct(
        [
            ("n_words", pa.int64()),
            ("n_hit", pa.int64()),
            ("items", pa.list_(pa.int64())),
            ("spans", pa.list_(pa.struct([(n, pa.int32()) for n in ("word", "word_end", "start", "end")]))),
        ]
    )

    def scan(items: list[tuple[int, str]]):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            texts = Words(pa.array([text for _, text in items], pa.string()))
            runs = [[] for _ in items]
            for doc, a, b in zip(texts.doc.tolist(), texts.start.tolist(), texts.end.tolist()):
                runs[doc].append(texts.data[a:b].tobytes())
            automaton = ItemAutomaton([(item, words) for (item, _), words in zip(items, runs)], window)
            known = np.unique(texts.hashes())
            for batch in blocks(batches, "text"):
                earlier = batch[into].to_pylist() if into in batch.schema.names else [None] * batch.num_rows
                rows = []
                for x, before in zip(_scan(batch, automaton, known), earlier):
                    hit = x["hit"] if x["hit"] is not None else np.zeros(x["n_words"] if before else 0, np.int8)
                    for span in before["spans"] if before else []:
                        hit[span["word"] : span["word_end"]] = 1
                    spans = _merged(hit)
                    rows.append(
                        {
                            "n_words": x["n_words"],
                            "n_hit": int(hit.sum()),
                            "items": sorted({i for i in x["items"] if i is not None}.union(before["items"] if before else ())),
                            "spans": [dict(zip(("word", "word_end", "start", "end"), (a, b, *x["bytes"](a, b)))) for a, b in spans],
                        }
                    )
                columns = [batch[c] for c in documents_columns] + [pa.array(rows, arrow)]
                yield pa.RecordBatch.from_arrays(columns, [*documents_columns, into])

        return run

    documents_columns = documents.columns
    found = documents
    for part in range(parts):
        mine = benchmark.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part)
        items = [(row.item_id, row.text) for row in mine.select("item_id", "text").collect()]
        found = found.mapInArrow(scan(items), kind)
        if part + 1 < parts:
            found = stored(found, "decontamination")
    return found


def is_contaminated(found: Column, coverage: float = COVERAGE) -> Column:
    """Whether the hit words make up at least ``coverage`` of the document's."""
    return (found["n_hit"] > 0) & (found["n_hit"] >= coverage * found["n_words"])


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """``documents`` without the contaminated ones; the others stay as they are."""
    column = "__contamination"
    found = find_contamination(documents, benchmark, into=column)
    return found.filter(~is_contaminated(F.col(column), coverage)).drop(column)


def cut_contaminated(
    documents: DataFrame, benchmark: DataFrame, min_words: int = WINDOW_WORDS, coverage: float = COVERAGE
) -> DataFrame:
    """``documents`` with the hit passages cut out of their texts.

    Passages of at least ``min_words`` words go, and all of them if together they
    reach ``coverage``.
    """
    column = "__contamination"
    found = find_contamination(documents, benchmark, into=column)
    gone = F.filter(
        F.col(column)["spans"],
        lambda s: is_contaminated(F.col(column), coverage) | (s["word_end"] - s["word"] >= min_words),
    )
    # What stays: the bytes between the end of one passage and the start of the next.
    raw = F.encode("text", "UTF-8")
    starts = F.concat(F.array(F.lit(0)), F.transform(gone, lambda s: s["end"]))
    ends = F.concat(F.transform(gone, lambda s: s["start"]), F.array(F.octet_length("text")))
    pieces = F.zip_with(starts, ends, lambda a, b: F.decode(F.substring(raw, a + 1, b - a), "UTF-8"))
    cut = F.when(F.size(gone) > 0, F.concat_ws("", pieces)).otherwise(F.col("text"))
    return found.withColumn("text", cut).drop(column)
