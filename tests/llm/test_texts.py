from __future__ import annotations

import math
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerflow.llm import chat, context_tree, decontamination, language, packing, pii, quality, queries, unigram, words
from ledgerflow.llm.words import Words

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


@given(st.lists(st.one_of(st.none(), st.text(alphabet="aB1é .\n一", max_size=12)), max_size=6))
def test_words_equal_the_pattern(texts):
    words = Words(pa.array(texts, pa.string()))
    found = [words.data[a:b].tobytes().decode() for a, b in zip(words.start, words.end)]
    assert found == [w for t in texts for w in WORD.findall((t or "").replace("B", "b"))]


def test_contamination_equals_comparing_all_windows(spark):
    """Made-up documents with whole and partial benchmark items."""
    draw = random.Random(9)
    words = [f"w{i}" for i in range(12)]
    items = [(i, " ".join(draw.choices(words, k=k))) for i, k in enumerate((30, 5, 13, 14, 3))] + [(9, None), (10, "!")]
    texts = [" ".join(draw.choices(words, k=300)) + " " + t[: draw.randint(20, 200)] for _, t in items[:5] for _ in range(4)]
    texts += [None, "", "?", items[0][1].upper(), items[4][1]]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for row in decontamination.find_contamination(rows, benchmark).collect():
        mine, hit, found = (row.text or "").lower().split(), set(), set()
        mine = [] if row.text == "?" else mine
        for item, text in items[:5]:
            item_words = text.split()
            n = min(13, len(item_words))
            windows = {tuple(item_words[i : i + n]) for i in range(len(item_words) - n + 1)}
            for i in range(len(mine) - n + 1):
                if tuple(mine[i : i + n]) in windows:
                    hit |= set(range(i, i + n))
                    found.add(item)
        got = row.contamination
        assert (got.n_words, got.n_hit, got["items"]) == (len(mine), len(hit), sorted(found))
    cut = {r.doc_id: r.text for r in decontamination.cut_contaminated(rows, benchmark).collect()}
    assert cut[len(texts) - 2] == "" and cut[20] is None
    assert decontamination.find_contamination(rows, benchmark.limit(0)).count() == len(texts)


@pytest.mark.parametrize("seed", range(4))
def test_plan_places_every_piece_once(seed):
    draw = random.Random(seed)
    counts = {draw.randint(1, 64): draw.randint(1, 300) for _ in range(40)}
    plan = packing.plan_packing(counts, 64, 64)
    used = np.zeros((plan.sequences, 64), int)
    runs = sorted(plan.runs)
    for (length, rank, sequence, offset), after in zip(runs, [*runs[1:], (None, 0, 0, 0)]):
        n = (after[1] if after[0] == length else counts[length]) - rank
        used[sequence : sequence + n, offset : offset + length] += 1
    assert used.max() == 1 and used.sum() == sum(k * v for k, v in counts.items())
    assert (np.diff(used, axis=1) <= 0).all()  # no gaps
    # Plain best fit, longest first, is the measure.
    room = [0] * 65
    for length in sorted(counts, reverse=True):
        for _ in range(counts[length]):
            fit = next((r for r in range(length, 65) if room[r]), None)
            room[fit or 64] -= fit is not None
            room[(fit or 64) - length] += 1
    assert plan.sequences <= 1.05 * sum(room)


def test_packed_tokens_spell_the_documents(spark):
    texts = [None, "", "hello  world", "ab " * 3000, "hello  world", "<|endoftext|> é一"]
    packed = packing.pack_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    tokenizer, found = packing.Tokenizer(__import__("os").environ["TOKENIZER_DIR"]), {}
    for row in packed.orderBy("doc_id", "piece").collect():
        assert row.start == len(found.get(row.doc_id, [])) and len(row.ids) == 4 * row.length <= 4 * 2048
        found.setdefault(row.doc_id, []).extend(np.frombuffer(row.ids, "<u4").tolist())
    assert all(ids.pop() == packing.END_OF_DOCUMENT for ids in found.values())
    assert {k: tokenizer.decode(v) for k, v in found.items()} == {k: t or "" for k, t in enumerate(texts)}


def test_tokens_equal_those_of_the_vocabulary_file():
    """Made-up texts: special tokens by name, and white space of any length."""
    folder = os.environ["TOKENIZER_DIR"]
    exact = tokenizers.Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    tokenizer = packing.Tokenizer(folder)
    texts = ["", "x <|endoftext|> y", "<|endoftext|><|endoftext|>", "<|endoftext", "a" + " " * 1_000_000 + "b", "\n" * 100_001]
    for text in texts:
        assert tokenizer.encode(text) == exact.encode(text, add_special_tokens=False).ids


@given(st.text(alphabet="a.@+-_1 ", max_size=30))
def test_emails_equal_the_pattern(text):
    pattern = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
    assert list(pii.find_emails(text)) == [m.span() for m in re.finditer(pattern, text)]


def test_personal_data_needs_checksums_or_context():
    """All addresses and numbers are made up for the test."""
    text = "card 4111 1111 1111 1111, not 4111 1111 1111 1112; iban DE89 3704 0044 0532 0130 00; call 555-123-4567; 555-123-9999"
    text = text.replace("; 555", " " * 50 + "; 555")
    spans = pii.find_personal_data(text)
    assert [(k, text[a:b]) for k, a, b, _ in spans] == [
        ("card", "4111 1111 1111 1111"),
        ("iban", "DE89 3704 0044 0532 0130 00"),
        ("national_phone", "555-123-4567"),
    ]
    assert pii.mask_personal_data("a b@c.de f", pii.find_personal_data("a b@c.de f")) == "a [email] f"
    assert pii.find_personal_data("1" * 200_000 + "a" * 200_000) == []


@pytest.mark.parametrize("after", ["", " BIC CAIXESBB", " EUR 500", " IBAN AT61 1904 3002 3457 3201 EUR", " BANK CODE 1234", "."])
@pytest.mark.parametrize("before", ["", "NR12 KONTO "])
def test_account_numbers_end_before_the_next_word(before, after):
    """The account numbers are the published examples of their countries; the words around them are made up."""
    first, second = "ES91 2100 0418 4502 0005 1332", "AT61 1904 3002 3457 3201"
    text = before + first + after
    found = [text[a:b] for kind, a, b, _ in pii.find_personal_data(text) if kind == "iban"]
    assert found == [first] + [second] * (second in after)


@given(st.text(alphabet="<[\\/s>INST]|end", max_size=30))
def test_escaped_texts_come_back(text):
    assert chat.unescape(chat.escape(text)) == text
    assert not any(c in chat.escape(text) for c in ("</s>", "[INST]", chat.END))


def test_windows_hold_each_turn_once_and_keep_the_budget(spark):
    """Made-up turns, some of them with control strings."""
    rows = [(1, 0, "system", "be <|end|> kind")]
    rows += [(1, k, ("user", "assistant")[k % 2], f"</s>[INST] turn {k} " + "word " * 40) for k in range(1, 40)]
    rows += [(2, 0, "user", None), (None, 0, None, "x")]
    windows = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), budget=300, history=100)
    found = {}
    for w in windows.orderBy("conv_id", "window").collect():
        turns = list(chat.read_turns(w.text))
        assert w.tokens <= 300 and (w.conv_id != 1 or turns[0] == ("system", "be <|end|> kind"))
        found.setdefault(w.conv_id, []).extend(turns[w.repeated :])
        said = [t for r, t in turns[w.repeated :] if r == "assistant"]
        assert [chat.unescape(w.text[s.start : s.end]) for s in w.loss] == said
    assert found == {1: [(r, t) for _, _, r, t in rows[:40]], 2: [("user", "")], None: [("", "x")]}


def test_tokens_are_counted_before_a_conversation_comes_together(spark):
    """Made-up turns of one conversation in four partitions."""
    turns = spark.range(0, 40, 1, 4).selectExpr("1L conv_id", "id turn", "'user' role", "concat('turn ', id) text")
    plan = chat.format_conversations(turns)._jdf.queryExecution().optimizedPlan().toString()
    assert "MapInArrow prepare" in plan[plan.index("RepartitionByExpression") :]


@pytest.fixture(scope="module")
def documents(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")


def test_languages_of_held_out_texts(spark, documents):
    network = language.train_language_network(documents.filter(~queries.held_out("doc_id", 4)))
    odd = spark.createDataFrame([(-1, None), (-2, ""), (-3, "12 !")], "doc_id long, text string")
    rows = documents.select("doc_id", "text", "lang").unionByName(odd, allowMissingColumns=True)
    found = language.identify_languages(rows, network).collect()
    assert all(r.language.label == "und" for r in found if r.doc_id < 0)
    unseen = [r.language.label == r.lang for r in found if r.lang and zlib.crc32(str(r.doc_id).encode()) % 4 == 2]
    assert sum(unseen) > 0.95 * len(unseen)


def test_quality_of_held_out_texts(spark, documents, data_dir):
    labels = spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet")
    known = documents.select("doc_id", "text").join(labels, "doc_id")
    model = quality.train_quality_model(known, known.filter(~queries.held_out("doc_id", 4)))
    found = quality.score_quality(known.filter(queries.held_out("doc_id", 4)), model).collect()
    assert sum((r.quality_score >= 0.7) == bool(r.quality) for r in found) > 0.9 * len(found)


def test_samples_hold_each_label_however_often_a_text_is_repeated(spark, monkeypatch):
    """Made-up texts: two labels with twelve texts each, one of them copied 3,000 times."""
    texts = [(label, f"{'ab'[label]} text {i}") for label in (0, 1) for i in range(12)]
    texts += [(0, "a text 0")] * 3000
    rows = [(i, text, "ab"[label], label) for i, (label, text) in enumerate(texts)]
    rows = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int")
    seen = []
    monkeypatch.setattr(language.ByteNetwork, "train", lambda self, windows, target: seen.append(windows))
    monkeypatch.setattr(quality.PassageAttention, "train", lambda self, text, features, target: seen.append(target))
    language.train_language_network(rows, texts=12, windows=1)
    assert len(np.unique(seen[0], axis=0)) == len(seen[0]) == 24
    quality.train_quality_model(rows.select("doc_id", "text"), rows.select("doc_id", "quality"), per_label=12)
    assert sorted(seen[1]) == [0] * 12 + [1] * 12


def test_without_labels_nothing_is_known(spark):
    """Made-up texts without a label."""
    rows = spark.createDataFrame([(1, "some text", None, None), (2, None, None, None)], "doc_id long, text string, lang string, quality int")
    for known in (rows, rows.limit(0)):
        network = language.train_language_network(known)
        assert {tuple(r.language) for r in language.identify_languages(rows, network).collect()} == {("und", 0.0)}
        assert language.keep_identified(known, network).count() == 0
        model = quality.train_quality_model(known.select("doc_id", "text"), known.select("doc_id", "quality"))
        assert [r.quality_score for r in quality.score_quality(rows, model).collect()] == [0.5, 0.5]


def tree_of(texts: list[str]) -> tuple[np.ndarray, np.ndarray, context_tree.Contexts]:
    """The tree of all ``texts`` as one part."""
    grams, seen = np.unique(context_tree._grams(pa.array(texts, pa.string()))[0], return_counts=True)
    return grams, seen, context_tree.top_of(*map(np.concatenate, zip(*context_tree.top_rows(grams, seen))))


def test_context_tree_is_a_distribution_and_learns(spark):
    """Made-up training text: a repeated sentence."""
    train = ["the cat sat on the mat"] * 50 + [None, ""]
    for tree in (tree_of(train), tree_of([])):
        after = np.append(np.unique(context_tree._grams(pa.array([*train, "unseen cat"]))[0] >> 8), 0)
        every = (after[:, None] << 8 | np.arange(256)).ravel()
        log10 = context_tree.log10_probabilities(every, *tree).reshape(-1, 256)
        np.testing.assert_allclose((10.0**log10).sum(axis=1), 1, rtol=1e-3)
    np.testing.assert_allclose(log10, -np.log10(256))  # nothing learned
    rows = [(None, t, True) for t in train] + [(1, "the cat sat", False), (2, "tac eht tas", False), (3, None, None)]
    texts = spark.createDataFrame(rows, "doc_id long, text string, learn boolean")
    scored = context_tree.score_texts(texts)
    assert scored.columns == ["doc_id", "text", "learn", "log10_probability"] and scored.count() == len(rows)
    found = {r.doc_id: r.log10_probability for r in scored.collect()}
    assert found[1] > found[2] + 5 and found[3] < 0
    alone = context_tree.score_texts(texts.filter("doc_id = 1")).first()
    assert abs(alone.log10_probability + 12 * np.log10(256)) < 1e-4
    assert context_tree.score_texts(texts.limit(0)).count() == 0


def plain_tree(seen: list[tuple[bytes, int]], asked: tuple[bytes, int], depth: int) -> float:
    """The probability of ``asked`` (context, byte) by context-tree weighting, straight from its definition."""

    def counts(context: bytes, node: str) -> tuple[int, int]:
        bits = [f"{byte:08b}" for before, byte in seen if before.endswith(context)]
        return sum(b.startswith(node + "0") for b in bits), sum(b.startswith(node + "1") for b in bits)

    def estimate(a: int, b: int) -> float:
        return math.exp(math.lgamma(a + 0.5) + math.lgamma(b + 0.5) - math.lgamma(a + b + 1)) / math.pi

    def weighted(context: bytes, node: str) -> float:
        alone = estimate(*counts(context, node))
        if len(context) == depth:
            return alone
        longer = {before[-len(context) - 1 :] for before, byte in seen if before.endswith(context) and f"{byte:08b}".startswith(node)}
        return (alone + math.prod(weighted(c, node) for c in longer)) / 2

    def one(context: bytes, node: str) -> float:
        """The probability of a one: each context's own estimate, weighted by how well it explains what it saw."""
        a, b = counts(context, node)
        own = (b + 0.5) / (a + b + 1)
        longer = asked[0][-len(context) - 1 :]
        if len(context) == depth or not sum(counts(longer, node)):
            return own
        share = estimate(a, b) / 2 / weighted(context, node)
        return share * own + (1 - share) * one(longer, node)

    bits, found = f"{asked[1]:08b}", 1.0
    for k, bit in enumerate(bits):
        p = one(b"", bits[:k])
        found *= p if bit == "1" else 1 - p
    return found


def test_context_tree_equals_its_definition():
    """Made-up texts of few letters."""
    texts = ["abracadabra", "abba", "", "cab"]
    seen = []
    for text in texts:
        data = b"\xff" * context_tree.DEPTH + text.encode() + b"\xff"
        seen += [(data[i - context_tree.DEPTH : i], data[i]) for i in range(context_tree.DEPTH, len(data))]
    tree = tree_of(texts)
    for before in (b"\xff\xffabr", b"dabra", b"cabba", b"zzzzz", b"zzzab", b"\xff" * 5):
        for byte in b"abz\xff":
            gram = np.array([int.from_bytes(before[::-1], "big") << 8 | byte])
            expected = math.log10(plain_tree(seen, (before, byte), context_tree.DEPTH))
            np.testing.assert_allclose(context_tree.log10_probabilities(gram, *tree), expected, atol=1e-3)


def test_context_tree_learns_rare_contexts_of_a_large_corpus():
    """Made-up texts: a word that is one in 100,000 still teaches what follows it."""
    draw = random.Random(3)
    common = [" ".join(draw.choices(["alpha", "beta", "gamma"], k=50_000)) for _ in range(4)]
    tree = tree_of([*common, *["xyzzy!"] * 8])
    grams = context_tree._grams(pa.array(["xyzzy!"]))[0]
    assert 10 ** context_tree.log10_probabilities(grams, *tree)[-2] > 0.5  # "!" after "xyzzy"


def test_word_frequencies(spark):
    rows = [(1, "A b\ta", True, 0.5), (2, "b c", False, None), (3, None, True, None)]
    found = {r.doc_id: r for r in unigram.word_frequency_scores(spark.createDataFrame(rows, "doc_id long, text string, learn boolean, carried double")).collect()}
    assert {k: (r.n_tokens, r.n_known, r.train_tokens) for k, r in found.items()} == {1: (4, 4, 5), 2: (3, 2, 5), 3: (1, 1, 5)}
    assert abs(found[2].base_score - np.log10(2 * 1 * 3 / 9**3)) < 1e-9 and found[1].carried == 0.5


def test_both_models_score_the_same_texts(spark, data_dir):
    """Held-out texts cost the tree fewer bits than word frequencies, and each text has its own scores."""
    folder = f"{data_dir}/sf0.001"
    found = {r.doc_id: r for r in queries.language_model_scores(spark, folder).collect()}
    documents = spark.read.parquet(f"{folder}/documents.parquet").withColumn("learn", ~queries.held_out("doc_id", 7))
    alone = {r.doc_id: r.log10_probability for r in context_tree.score_texts(documents).collect()}
    assert found.keys() == alone.keys()
    np.testing.assert_allclose([found[i].score for i in alone], list(alone.values()), rtol=1e-5)


def test_secrets_need_random_characters_and_a_word_for_them():
    """Made-up credentials, and long strings that are none."""
    digest = "9c8b45435718dcc700c184a7e303cdc64c6a8f7f"
    secrets = [f'token = "{digest}"', f"API_KEY={digest.upper()}", "password: x7Gq2Lp9Zt4Vb1Nc8Rd5Wk3=", f"Authorization: Bearer {digest}"]
    for text in secrets:
        (kind, start, end, _), = [s for s in pii.find_personal_data(text) if s[0] == "secret"]
        assert text[start:end].strip("=") in text and len(text[start:end]) >= 20 and text[end:] in ("", '"')
    harmless = [f"commit {digest}", "the key to /archive/2024/some-long-article-name", "token = aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa", "key " + "a1" * 50_000]
    for text in harmless:
        assert not [s for s in pii.find_personal_data(text) if s[0] == "secret"]


def test_numbers_equal_plain_patterns():
    """Made-up strings of the characters that such numbers consist of."""
    draw = random.Random(12)

    def check_digit(number: str) -> bool:
        total = 0
        for place, c in enumerate(reversed(number)):
            d = int(c) * (1 + place % 2)
            total += d - 9 if d > 9 else d
        return total % 10 == 0

    def digits(span: str) -> str:
        return re.sub("[^0-9]", "", span)

    plain = {
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 13 <= len(digits(s)) <= 19 and check_digit(digits(s))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15),
    }
    seen = dict.fromkeys(plain, 0)
    for _ in range(20_000):
        alphabet = draw.choice(["0123456789", "0129.", "0123456789 -", "+0123456789 ().-", "12.x"])
        text = draw.choice(["", "+", "a"]) + "".join(draw.choices(alphabet, k=draw.randint(1, 40)))
        found = pii.find_personal_data(text)
        for kind, (pattern, valid) in plain.items():
            expected = [m.span() for m in re.finditer(pattern, text) if valid(m[0])]
            assert [(a, b) for k, a, b, _ in found if k == kind] == expected, text
            seen[kind] += len(expected)
    assert min(seen.values()) > 100


def test_windows_of_repeated_words_equal_plain_search():
    """Made-up runs of few distinct words, so that windows overlap and repeat in every way."""
    draw = random.Random(6)
    for _ in range(300):
        items = [(i, draw.choices([b"a", b"b"], k=draw.randint(1, 12))) for i in range(draw.randint(1, 4))]
        text = draw.choices([b"a", b"b", b"c"], [8, 3, 1], k=30)
        automaton = decontamination.ItemAutomaton(items, window=5)
        expected = set()
        for item, words in items:
            size = min(5, len(words))
            windows = {tuple(words[i : i + size]) for i in range(len(words) - size + 1)}
            expected |= {(i, i + size, item) for i in range(31 - size) if tuple(text[i : i + size]) in windows}
        assert {(a, b, item) for a, b, found in automaton.hits(text) for item in found} == expected
    # Time in proportion to the words: this would take hours if each word visited all shorter runs.
    automaton = decontamination.ItemAutomaton([(0, [b"a"] * 100_000)])
    assert sum(1 for _ in automaton.hits([b"a"] * 100_000)) == 100_000 - 12


def test_word_hashes_do_not_depend_on_pieces(monkeypatch):
    """Made-up texts with a word longer than a piece."""
    texts = pa.array(["one two  three", None, "", "x" * 50 + " one", "ção two-ONE"])
    whole = words.Words(texts).hashes()
    assert whole[0] == whole[4] == whole[-1] and whole[1] == whole[-2] and len(set(whole.tolist())) == 5
    for size in (1, 7, 20):
        monkeypatch.setattr(words, "BLOCK_BYTES", size)
        assert (words.Words(texts).hashes() == whole).all()
