"""Ranked lexical search of many queries at once, with their common terms evaluated once.

A document's score for an item is the sum of what each of the item's terms is worth
in it. Items share many terms, so sums of shared terms are mined before any document
is read: with each item's terms in order of how many items have them, two neighbours
that several items have side by side become one node, and so on with the nodes, until
no two items share a pair. The nodes form a graph from terms to items.

For each block of documents, one accumulator for each node is filled once, from
terms to larger and larger sets, and every item adds up its few last nodes. Blocks keep
only the best documents of each item so far. Scores are integers, so the grouping of
sums changes nothing.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.llm.words import Words, blocks

#: Results for each item.
BEST = 50
#: Terms of all items that are broadcast at once (some 16 bytes each); more items take further passes over the documents.
PASS_TERMS = 2**21
#: Terms of items that share one graph.
GRAPH_TERMS = 2**14
#: Accumulator cells of a block of documents.
CELLS = 2**22
#: Results of one item that are ranked in one task, but for the last step, are those of one in so many parts.
PARTS = 64

#: Stands for a missing id, so that it sorts first.
NO_ID = -(2**63)


@dataclass
class Graph:
    """Nodes 0, 1, ... are ``terms``; later ones add up two earlier nodes each, level by level."""

    items: pa.Array
    terms: np.ndarray  # sorted hashes
    levels: list[tuple[np.ndarray, np.ndarray]] = field(default_factory=list)
    last: list[np.ndarray] = field(default_factory=list)  # the nodes that each item adds up

    @property
    def nodes(self) -> int:
        return len(self.terms) + sum(len(a) for a, _ in self.levels)


def share_terms(items: pa.Array, owner: np.ndarray, term: np.ndarray) -> Graph:
    """The graph of ``items``, where item ``owner[i]`` has the term ``term[i]``, each once."""
    terms, node = np.unique(term, return_inverse=True)
    graph = Graph(items, terms)
    order = np.lexsort((node, -np.bincount(node)[node], owner))
    owner, node = owner[order], node[order].astype(np.int64)
    while len(node) > 1:
        pair = node[:-1] * graph.nodes + node[1:]
        pair[owner[:-1] != owner[1:]] = -1
        _, same, often = np.unique(pair, return_inverse=True, return_counts=True)
        shared = (often[same] > 1) & (pair >= 0)
        # Pairs that overlap exclude each other: of those in a row, every second one is taken.
        before = np.where(shared, -1, np.arange(len(shared)))
        taken = np.flatnonzero(shared & ((np.arange(len(shared)) - np.maximum.accumulate(before)) % 2 == 1))
        sets, new, often = np.unique(pair[taken], return_inverse=True, return_counts=True)
        useful = often > 1
        taken, new = taken[useful[new]], (np.cumsum(useful) - 1)[new[useful[new]]]
        if not len(taken):
            break
        first = graph.nodes
        graph.levels.append((sets[useful] // first, sets[useful] % first))
        node[taken] = first + new
        left = np.ones(len(node), bool)
        left[taken + 1] = False
        owner, node = owner[left], node[left]
    graph.last = np.split(node, np.searchsorted(owner, np.arange(1, len(items))))
    return graph


def item_terms(items: DataFrame) -> DataFrame:
    """(item_id, term): the distinct terms of each item, as 64-bit hashes."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            words = Words(block["text"])
            yield pa.record_batch([block["item_id"].take(pa.array(words.doc)), pa.array(words.hashes().view(np.int64))], ["item_id", "term"])

    kind = T.StructType([items.schema["item_id"], T.StructField("term", T.LongType())])
    return items.select("item_id", "text").mapInArrow(split, kind).distinct()


def _occurrences(texts: pa.Array, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(document, term, occurrences) of the ``terms`` in each text, and the number of all terms of each text."""
    words = Words(texts)
    found = words.hashes()
    at = np.minimum(np.searchsorted(terms, found), len(terms) - 1)
    mine = terms[at] == found
    pairs, often = np.unique(words.doc[mine] * len(terms) + at[mine], return_counts=True)
    return pairs // len(terms), pairs % len(terms), often, words.count


def _statistics(documents: DataFrame, terms: np.ndarray) -> tuple[int, int, np.ndarray]:
    """Documents with terms, all their terms with repeats, and in how many documents each of ``terms`` occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        within, sizes = np.zeros(len(terms), np.int64), np.zeros(2, np.int64)
        for block in blocks(batches, "text"):
            _, term, _, length = _occurrences(block["text"], terms)
            within += np.bincount(term, minlength=len(terms))
            sizes += (np.count_nonzero(length), length.sum())
        present = np.flatnonzero(within)
        keys = np.concatenate([[-2, -1], present])
        yield pa.record_batch([pa.array(keys), pa.array(np.concatenate([sizes, within[present]]))], ["key", "n"])

    counts = documents.select("text").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    found = counts.toArrow()
    key, n = found["key"].to_numpy(), found["n"].to_numpy()
    frequency = np.zeros(len(terms), np.int64)
    frequency[key[key >= 0]] = n[key >= 0]
    return int(n[key == -2].sum()), int(n[key == -1].sum()), frequency


class _Best:
    """The best documents of each item so far."""

    def __init__(self, items: int, number: int):
        self.number, self.least = number, np.ones(items, np.int64)
        self.item, self.score, self.doc = (np.empty(0, np.int64) for _ in range(3))

    def offer(self, item: np.ndarray, score: np.ndarray, doc: np.ndarray) -> None:
        self.item, self.score, self.doc = (
            np.concatenate(x) for x in ((self.item, item), (self.score, score), (self.doc, doc))
        )
        if len(self.item) > 4 * self.number * len(self.least):
            self.prune()

    def prune(self) -> None:
        order = np.lexsort((self.doc, -self.score, self.item))
        item = self.item[order]
        place = np.arange(len(item)) - np.searchsorted(item, item)
        last = order[place == self.number - 1]
        self.least[self.item[last]] = self.score[last]
        order = order[place < self.number]
        self.item, self.score, self.doc = self.item[order], self.score[order], self.doc[order]


def _search(documents: DataFrame, graphs: list[Graph], kind: T.StructField, number: int) -> DataFrame:
    """(item_id, doc_id, score) with the best documents of each task for each item of ``graphs``."""
    terms = np.unique(np.concatenate([g.terms for g in graphs]))
    with_terms, all_terms, frequency = _statistics(documents, terms)
    ratio = (2 * with_terms + 2) / (2 * frequency + 1)
    weight = np.array([math.floor(1000 * math.log(r)) for r in ratio], np.int64)
    shared = documents.sparkSession.sparkContext.broadcast((graphs, terms, weight))

    def worth(texts: pa.Array, terms: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(document, term, worth), sorted by document."""
        doc, term, often, length = _occurrences(texts, terms)
        # Python's integers: the product leaves 64 bits in a very large corpus.
        longer = np.array([50 + 50 * n * with_terms // max(1, all_terms) for n in length.tolist()], np.int64)
        return doc, term, weight[term] * (1_000_000_000 * often // (1000 * often + 20 * longer[doc]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        graphs, terms, weight = shared.value
        best = [_Best(len(g.items), number) for g in graphs]
        places = [np.searchsorted(terms, g.terms) for g in graphs]
        for block in blocks(batches, "text"):
            ids = block["doc_id"].fill_null(NO_ID).to_numpy()
            doc, term, value = worth(block["text"], terms, weight)
            for graph, top, place in zip(graphs, best, places):
                node = np.full(len(terms), -1)
                node[place] = np.arange(len(place))
                mine = node[term] >= 0
                rows = doc[mine], node[term[mine]], value[mine]
                step = max(1, CELLS // graph.nodes)
                for start in range(0, len(ids), step):
                    a, b = np.searchsorted(rows[0], (start, start + step))
                    some = ids[start : start + step]
                    sums = np.zeros((graph.nodes, len(some)), np.int64)
                    sums[rows[1][a:b], rows[0][a:b] - start] = rows[2][a:b]
                    first = len(graph.terms)
                    for one, other in graph.levels:
                        np.add(sums[one], sums[other], out=sums[first : first + len(one)])
                        first += len(one)
                    score = np.array([sums[last].sum(axis=0) for last in graph.last])
                    item, at = np.nonzero(score >= top.least[:, None])
                    top.offer(item, score[item, at], some[at])
        for graph, top in zip(graphs, best):
            top.prune()
            doc = pa.array(top.doc, mask=top.doc == NO_ID)
            yield pa.record_batch([graph.items.take(pa.array(top.item)), doc, pa.array(top.score)], ["item_id", "doc_id", "score"])

    schema = T.StructType([kind, T.StructField("doc_id", T.LongType()), T.StructField("score", T.LongType())])
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(search, schema)


def rank_documents(documents: DataFrame, items: DataFrame, number: int = BEST) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``number`` best of ``documents`` (doc_id, text) for each of ``items`` (item_id, text).

    Only documents with a score above 0 count; of equal scores, the smaller id comes
    first, and rows without an id before all others. Rows of ``items`` with the same
    id are one item. Null texts have no terms, and items without terms no results.
    Every row of ``documents`` is a document, repeated ones too.
    """
    pairs = item_terms(items)
    spark, kind = documents.sparkSession, items.schema["item_id"]
    passes = -(-pairs.count() // PASS_TERMS)
    schema = T.StructType([kind, T.StructField("doc_id", T.LongType()), T.StructField("score", T.LongType())])
    found = spark.createDataFrame([], schema)
    for k in range(passes):
        chosen = pairs.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == k).orderBy("item_id").toArrow()
        chosen = chosen.combine_chunks()
        ids, term = chosen["item_id"].combine_chunks(), chosen["term"].combine_chunks().to_numpy().view(np.uint64)
        codes = ids.dictionary_encode(null_encoding="encode")
        owner = codes.indices.to_numpy().astype(np.int64)
        # Whole items, in graphs of a bounded size; an item larger than that has a graph of its own.
        graph = np.flatnonzero(np.diff(owner, prepend=-1)) // GRAPH_TERMS
        graphs = []
        for g in np.unique(graph):
            members = np.flatnonzero(graph == g)
            a, b = np.searchsorted(owner, (members[0], members[-1] + 1))
            graphs.append(share_terms(codes.dictionary.slice(members[0], len(members)), owner[a:b] - members[0], term[a:b]))
        if graphs:
            found = found.unionByName(_search(documents, graphs, kind, number))
    order = (F.desc("score"), F.asc_nulls_first("doc_id"))
    part = F.pmod(F.xxhash64("doc_id"), F.lit(PARTS))
    some = F.row_number().over(Window.partitionBy("item_id", "part").orderBy(*order))
    few = found.withColumn("part", part).withColumn("rank", some).where(F.col("rank") <= number).drop("part")
    ranked = few.withColumn("rank", F.row_number().over(Window.partitionBy("item_id").orderBy(*order)))
    return ranked.where(F.col("rank") <= number).select("item_id", "rank", "doc_id", "score")
