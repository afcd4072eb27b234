from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from ledgerflow.llm.components import connected_components
from ledgerflow.llm.exact_dedup import drop_exact_copies, exact_groups
from ledgerflow.llm.near_dedup import drop_near_copies, near_classes, prob_min_hash

SCHEMA = "doc_id long, text string, kept string"  # a column that clashes with a result's name
ROWS = [(3, "a b", "x"), (1, "a \t\nb", "x"), (2, "a b ", None), (4, None, "x"), (5, "", "x"), (None, "a b", "x")]


def test_exact_groups_compare_normalised_texts(spark):
    found = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_groups(spark.createDataFrame(ROWS, SCHEMA)).collect()}
    assert found == {
        1: (1, 3, True), 3: (1, 3, False), None: (1, 3, False), 2: (2, 1, True), 4: (4, 2, True), 5: (4, 2, False)
    }


def test_texts_that_share_a_hash_stay_apart(spark):
    rows = spark.createDataFrame(ROWS, SCHEMA)
    same = exact_groups(rows, hash_of=lambda text: F.lit("collision"))
    assert sorted(map(str, same.collect())) == sorted(map(str, exact_groups(rows).select(same.columns).collect()))


def test_dropping_copies_keeps_columns_and_one_repeated_row(spark):
    rows = spark.createDataFrame([*ROWS, (1, "a \t\nb", "x"), (2, "other", "y")], SCHEMA)
    left = drop_exact_copies(rows)
    assert left.columns == rows.columns
    assert sorted((r.doc_id, r.text) for r in left.collect()) == [(1, "a \t\nb"), (2, "a b "), (2, "other"), (4, None)]
    assert drop_exact_copies(rows.limit(0)).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(8, 40)] + [(5, 5)]
    found = {r.doc_id: r.class_id for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 100 for i in range(100, 141)}, **{i: 7 for i in range(7, 40)}}


def test_signatures_estimate_probability_jaccard():
    random = np.random.default_rng(1)
    a, b = random.uniform(0.5, 3, 60), random.uniform(0.5, 3, 60)
    a[:10], b[-10:] = 0, 0
    elements = np.arange(60, dtype=np.uint64) * np.uint64(977)
    exact = sum(
        1 / sum(max(a[j] / a[i], b[j] / b[i]) for j in range(60)) for i in range(60) if a[i] and b[i]
    )
    doc = np.repeat([0, 1], 60)
    weight = np.concatenate([a, b])
    there = weight > 0
    signature = prob_min_hash(doc[there], np.tile(elements, 2)[there], weight[there], 2, 4096)
    assert abs((signature[0] == signature[1]).mean() - exact) < 0.04


def shingles(text: str | None) -> set[tuple[str, ...]]:
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_classes_equal_all_pairs(spark):
    """Made-up texts: copies with edits, and many texts that share a passage but are not similar."""
    draw = random.Random(4)
    words = [f"w{i}" for i in range(500)]
    texts: list[str | None] = [None, "", "one two", "One two", "... !"]
    passage = draw.choices(words, k=60)
    texts += [" ".join(draw.choices(words, k=draw.randint(6, 30)) + passage) for _ in range(60)]
    for _ in range(15):
        base = draw.choices(words, k=draw.randint(40, 150))
        for _ in range(6):
            copy = list(base)
            for _ in range(draw.randint(0, 5)):
                copy[draw.randrange(len(copy))] = draw.choice(words)
            texts.append(" ".join(copy))
    sets = [shingles(t) if t != "... !" else set() for t in texts]
    label = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and sets[j] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.class_id for r in near_classes(rows).collect()} == dict(enumerate(label))
    assert sorted(r.doc_id for r in drop_near_copies(rows).collect()) == sorted(set(label))


def test_near_copies_that_repeat_a_block_unequally_often(spark):
    """Made-up pairs: one text repeats half of the other's shingles a thousand times."""
    rows = []
    for pair in range(20):
        block, rest = ([f"{name}{pair}x{i}" for i in range(60)] for name in "ab")
        rows += [(2 * pair, " ".join(block + rest)), (2 * pair + 1, " ".join(block * 1000 + rest))]
    found = near_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in found} == {i: i - i % 2 for i in range(40)}


def test_near_classes_of_nothing(spark):
    assert near_classes(spark.createDataFrame([], "doc_id long, text string")).count() == 0
