"""Fingerprints, clusters and ranked search against plain versions of the same computation."""

from __future__ import annotations

import collections
import hashlib
import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from ledgerflow.llm import centroids, edit_fingerprints, ranked_search

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def letters(draw: random.Random, n: int) -> str:
    return "".join(draw.choices("abcdefgh ijklmnop é一😀", k=n))


def test_fingerprints_follow_edits():
    """Made-up texts of one and of several segments, with letters put in, taken out and changed."""
    draw = random.Random(5)
    for size, edits in ((300, 1), (3_000, 3), (30_000, 3)):
        text = letters(draw, size)
        edited = list(text)
        for _ in range(edits):
            edited[draw.randrange(len(edited))] = "X"
            edited.insert(draw.randrange(len(edited)), "Y")
            del edited[draw.randrange(len(edited))]
        half = text[: size // 2] + letters(draw, size - size // 2)
        found = edit_fingerprints.fingerprints([text, text, "".join(edited), half, letters(draw, size), text[: size // 4]])
        same, near, middle, other, start = (float(edit_fingerprints.likeness(found[:1], found[i : i + 1])[0]) for i in range(1, 6))
        assert same == 1 and near > 0.7 and 0.3 < middle < 0.7 and other < 0.15 and 0.1 < start < 0.4
    empty = edit_fingerprints.fingerprints(["", "", "a"])
    assert (empty[0] == empty[1]).all() and edit_fingerprints.fingerprints([]).shape == (0, 128)


@pytest.mark.parametrize("n", [0, 1, 2, 700])
def test_every_document_meets_its_next_one(spark, n):
    """Made-up documents in many partitions, with nulls and sparse ids."""
    draw = random.Random(n)
    ids = sorted(draw.sample(range(-5_000, 5_000), n))
    texts = [draw.choice([None, "", letters(draw, draw.randint(1, 40))]) for _ in ids]
    rows = list(zip(ids, texts))
    expected = {}
    for (doc_id, text), (_, after) in zip(rows, rows[1:] + rows[:1]):
        text, after = text or "", after or ""
        half = len(text) // 2
        expected[doc_id] = (len(text), hashlib.sha256((text[: len(text) - half] + after[:half]).encode()).hexdigest())
    draw.shuffle(rows)
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(7).selectExpr("*", "1 part", "2 key")
    found = edit_fingerprints.edited_fingerprints(table).collect()
    assert len(found) == n and {r.doc_id: (r.n_chars, r.edited_sha256) for r in found} == expected


def test_rows_that_share_an_id_or_have_none_stay(spark):
    """Made-up rows: repeated, without an id, and without a text."""
    rows = [(1, "abc"), (1, "abc"), (1, "xyz"), (None, "q"), (None, None), (2, None)]
    found = edit_fingerprints.edited_fingerprints(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_chars) for r in found) == [(0, 0), (0, 1), (1, 3), (1, 3), (1, 3), (2, 0)]


def test_classes_of_similar_fingerprints(spark):
    """Made-up texts: ten families of lightly edited copies, and lone texts."""
    draw, rows = random.Random(8), []
    for family in range(10):
        base = letters(draw, 2_000)
        for k in range(8):
            at = draw.randrange(2_000)
            rows.append((100 * family + k, base[:at] + "Z" * (k % 3) + base[at + k % 2 :]))
    rows += [(5_000 + k, letters(draw, 900)) for k in range(30)]
    prints = edit_fingerprints.fingerprint_documents(spark.createDataFrame(rows, "doc_id long, text string"))
    found = {r.doc_id: r.class_id for r in edit_fingerprints.similar_classes(prints).collect()}
    assert found == {i: i - i % 100 if i < 5_000 else i for i, _ in rows}
    assert edit_fingerprints.similar_classes(prints.limit(0)).count() == 0


def plain_clusters(vectors: list[list[int]], centres: list[list[int]], rounds: int):
    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centres))

    for _ in range(rounds):
        groups = collections.defaultdict(list)
        for v in vectors:
            groups[nearest(v)[1]].append(v)
        centres = [[sum(x) // len(groups[k]) for x in zip(*groups[k])] if k in groups else c for k, c in enumerate(centres)]
    return [nearest(v)[::-1] for v in vectors], centres


@pytest.mark.parametrize("dimensions", [1, 5, 8])
def test_clusters_equal_plain_arithmetic(spark, dimensions):
    """Made-up vectors with many ties and repeats, and a centroid that no vector is near to."""
    draw = random.Random(dimensions)
    vectors = [[draw.randint(-4, 4) for _ in range(dimensions)] for _ in range(200)] + [[3] * dimensions] * 100
    centres = [*vectors[:5], vectors[0], [10_000] * dimensions]
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, vector array<long>").repartition(5)
    assigned, moved = centroids.cluster_vectors(table, centres, 3)
    expected, final = plain_clusters(vectors, centres, 3)
    assert moved == final
    found = centroids.with_inertia(assigned, moved).orderBy("vec_id").collect()
    assert [(r.cluster, r.distance) for r in found] == expected
    assert {r.inertia for r in found} == {sum(d for _, d in expected)}


def test_only_whole_vectors_are_clustered(spark):
    """Made-up rows, one for each reason to leave a vector out."""
    good = [0.5, -0.01]
    odd = [None, [], [1.0], [1.0, None], [1.0, float("nan")], [float("inf"), 0.0], [1.0, 2.0, 3.0]]
    rows = spark.createDataFrame(list(enumerate([good, *odd, good])), "vec_id long, embedding array<float>")
    vectors = centroids.integer_vectors(rows, dimensions=2)
    assert [(r.vec_id, r.vector) for r in vectors.collect()] == [(0, [32, -1]), (8, [32, -1])]
    for some in (vectors, vectors.limit(0)):
        found = centroids.with_inertia(*centroids.cluster_vectors(some, centroids.first_centroids(some)))
        assert [(r.cluster, r.distance, r.inertia) for r in found.collect()] == [(0, 0, 0)] * some.count()


def plain_ranking(rows, items, number):
    lower = {i: i + 32 for i in range(65, 91)}
    terms = [collections.Counter(WORD.findall((text or "").translate(lower))) for _, text in rows]
    sizes = [sum(t.values()) for t in terms]
    n, total = sum(s > 0 for s in sizes), sum(sizes)
    within = collections.Counter(t for each in terms for t in each)
    found, wanted = [], collections.defaultdict(set)
    for item, text in items:
        wanted[item] |= set(WORD.findall((text or "").translate(lower)))
    for item, asked in wanted.items():
        scores = []
        for (doc_id, _), has, size in zip(rows, terms, sizes):
            score = 0
            for t in asked & set(has):
                weight = math.floor(1000 * math.log((2 * n + 2) / (2 * within[t] + 1)))
                score += weight * (1_000_000_000 * has[t] // (1000 * has[t] + 20 * (50 + 50 * size * n // total)))
            if score:
                scores.append((-score, doc_id))
        found += [(item, k + 1, doc_id, -s) for k, (s, doc_id) in enumerate(sorted(scores)[:number])]
    return sorted(found)


@pytest.mark.parametrize("graph_terms", [ranked_search.GRAPH_TERMS, 20])
def test_ranking_equals_scoring_each_item_alone(spark, monkeypatch, graph_terms):
    """Made-up items that share most of their words; some documents are copies and tie."""
    monkeypatch.setattr(ranked_search, "GRAPH_TERMS", graph_terms)
    draw = random.Random(3)
    words = [f"w{i}" for i in range(60)] + ["É", "x9", "一"]
    rows = [(i, " ".join(draw.choices(words, k=draw.randint(1, 30)))) for i in range(300)]
    rows += [(300 + i, rows[0][1].upper()) for i in range(40)] + [(400, None), (401, ""), (402, "- !")]
    items = [(i, " ".join(draw.choices(words[:40], k=25))) for i in range(30)]
    items += [(3, "w59 x9"), (50, None), (51, "?"), (52, "unheard")]
    documents = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'a' score", "1 rank").repartition(6)
    table = spark.createDataFrame(items, "item_id long, text string")
    found = ranked_search.rank_documents(documents, table, 7)
    assert sorted(map(tuple, found.collect())) == plain_ranking(rows, items, 7)
    assert ranked_search.rank_documents(documents.limit(0), table).count() == 0
    assert ranked_search.rank_documents(documents, table.limit(0)).count() == 0


def test_shared_terms_are_summed_once():
    """Made-up items: one hundred with the same fifty terms, each with one of its own."""
    owner = np.repeat(np.arange(100), 51)
    term = np.tile(np.arange(51, dtype=np.uint64), 100)
    term[50::51] = np.arange(1000, 1100)
    graph = ranked_search.share_terms(pa.array(range(100)), owner, term)
    sums = [{int(t)} for t in graph.terms]
    for one, other in graph.levels:
        assert all(not sums[a] & sums[b] for a, b in zip(one, other))
        sums += [sums[a] | sums[b] for a, b in zip(one, other)]
    for item, last in enumerate(graph.last):
        assert set().union(*(sums[k] for k in last)) == {*range(50), 1000 + item}
        assert sum(len(sums[k]) for k in last) == 51
    assert sum(map(len, graph.last)) + graph.nodes - len(graph.terms) < 600  # additions, of 5,100 without sharing
