"""Document quality by attention-based multiple-instance learning.

Labels exist for documents, not for passages. Every passage of a text is
encoded; gated attention weighs the passages, and the weighted mean decides. The
encoder, the attention and the classifier are trained together with numpy, on a
bounded sample of labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.language import drawn, windows_of
from ledgerflow.llm.storage import stored
from ledgerflow.llm.words import IS_SOLID, Words, blocks

PASSAGE_BYTES = 512
#: The training sample: documents of each label, whatever their length, and passages of each document.
SAMPLE_DOCUMENTS, SAMPLE_PASSAGES = 1500, 40
GOOD = 0.7
#: Pairs of neighbouring bytes are told apart by so many values of a hash.
PAIRS = 256
FEATURES = 257 + PAIRS


def passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(text, features) of each passage: how frequent each byte is, how often a word repeats the one before, and how frequent
    each pair of neighbouring bytes is."""
    text, used, windows = windows_of(texts, PASSAGE_BYTES)
    at = np.arange(len(text))[:, None] * 256 + windows
    counts = np.bincount(at.ravel(), minlength=len(text) * 256).reshape(-1, 256).astype(np.float32)
    counts[:, 0] -= PASSAGE_BYTES - used  # padding
    features = np.empty((len(text), FEATURES), np.float32)
    features[:, :256] = np.sqrt(counts / np.maximum(used, 1)[:, None])

    words = Words(texts, IS_SOLID)
    hashes = words.hashes()
    again = np.zeros(len(hashes), bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (words.doc[1:] == words.doc[:-1])
    first = np.searchsorted(text, np.arange(words.rows))
    passage = first[words.doc] + (words.start - words.offsets[words.doc]) // PASSAGE_BYTES
    repeats = np.bincount(passage, weights=again, minlength=len(text))
    features[:, 256] = repeats / np.maximum(np.bincount(passage, minlength=len(text)), 1)

    pair = windows[:, 1:].astype(np.uint32) * np.uint32(251) + windows[:, :-1]
    pair = (pair * np.uint32(0x9E3779B1) >> np.uint32(20)) % np.uint32(PAIRS)
    at = (np.arange(len(text))[:, None] * PAIRS + pair)[np.arange(1, PASSAGE_BYTES) < used[:, None]]
    pairs = np.bincount(at, minlength=len(text) * PAIRS).reshape(-1, PAIRS)
    features[:, 257:] = np.sqrt(pairs / np.maximum(used, 1)[:, None])
    return text, features


class PassageAttention:
    """Encoder, gated attention and classifier over the passages of a document."""

    def __init__(self, hidden: int = 24, gates: int = 12):
        random = np.random.default_rng(3)

        def drawn(rows: int, columns: int) -> np.ndarray:
            return random.normal(0, rows**-0.5, (rows, columns))

        self.w = {
            "encode": drawn(FEATURES, hidden),
            "encode_bias": np.zeros(hidden),
            "tanh": drawn(hidden, gates),
            "gate": drawn(hidden, gates),
            "attend": drawn(gates, 1),
            "classify": drawn(hidden, 1),
            "classify_bias": np.zeros(1),
        }

    def _forward(self, x: np.ndarray, first: np.ndarray, doc: np.ndarray) -> dict[str, np.ndarray]:
        """``first``: where each document's passages start; ``doc``: the document of each passage."""
        w = self.w
        h = np.maximum(x @ w["encode"] + w["encode_bias"], 0)
        t, g = np.tanh(h @ w["tanh"]), 1 / (1 + np.exp(-h @ w["gate"]))
        e = ((t * g) @ w["attend"])[:, 0]
        e = np.exp(e - np.maximum.reduceat(e, first)[doc])
        a = e / np.add.reduceat(e, first)[doc]
        z = np.add.reduceat(a[:, None] * h, first)
        p = 1 / (1 + np.exp(-(z @ w["classify"])[:, 0] - w["classify_bias"]))
        return {"h": h, "t": t, "g": g, "a": a, "z": z, "p": p}

    def scores(self, text: np.ndarray, features: np.ndarray, rows: int) -> np.ndarray:
        """Probability of label 1 for each of ``rows`` texts; texts without passages get the bias's."""
        found = np.full(rows, 1 / (1 + np.exp(-self.w["classify_bias"][0])))
        if len(text):
            present, first, doc = np.unique(text, return_index=True, return_inverse=True)
            found[present] = self._forward(features, first, doc)["p"]
        return found

    def _gradients(self, x, first, doc, target) -> dict[str, np.ndarray]:
        w, f = self.w, self._forward(x, first, doc)
        h, t, g, a = f["h"], f["t"], f["g"], f["a"]
        error = (f["p"] - target)[:, None] / len(target)
        dz = (error @ w["classify"].T)[doc]
        da = (dz * h).sum(axis=1)
        de = (a * (da - np.add.reduceat(a * da, first)[doc]))[:, None]
        gated = de @ w["attend"].T
        dt, dg = gated * g * (1 - t * t), gated * t * g * (1 - g)
        dh = (a[:, None] * dz + dt @ w["tanh"].T + dg @ w["gate"].T) * (h > 0)
        return {
            "encode": x.T @ dh,
            "encode_bias": dh.sum(axis=0),
            "tanh": h.T @ dt,
            "gate": h.T @ dg,
            "attend": (t * g).T @ de,
            "classify": f["z"].T @ error,
            "classify_bias": error.sum(axis=0),
        }

    def train(self, text: np.ndarray, features: np.ndarray, target: np.ndarray, steps: int = 1500, batch: int = 64):
        """``target``: the label of each text; both labels are drawn equally often."""
        random = np.random.default_rng(5)
        bounds = np.searchsorted(text, np.arange(len(target) + 1))
        filled = bounds[1:] > bounds[:-1]
        classes = [c for c in (np.flatnonzero(filled & (target == k)) for k in (0, 1)) if len(c)]
        moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.w.items()}
        for step in range(1, steps + 1):
            chosen = np.concatenate([random.choice(c, batch // 2) for c in classes])
            size = bounds[chosen + 1] - bounds[chosen]
            first = np.cumsum(size) - size
            doc = np.repeat(np.arange(len(chosen)), size)
            rows = np.arange(size.sum()) - first[doc] + bounds[chosen][doc]
            for k, g in self._gradients(features[rows], first, doc, target[chosen]).items():
                m, v = moments[k]
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                pace = 0.01 * (1 - step / (steps + 1)) / (1 - 0.9**step) * (1 - 0.99**step) ** 0.5
                self.w[k] = self.w[k] * (1 - 1e-5) - pace * m / (np.sqrt(v) + 1e-8)
        return self


def sampled_passages(texts: DataFrame, most: int = SAMPLE_PASSAGES) -> DataFrame:
    """(quality, hash, passage, features) of up to ``most`` passages of each of the ``texts`` (text, quality, hash).

    Of longer texts, the passages are spread evenly from the first to the last. Features are those in the whole text.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            text, features = passage_features(block["text"])
            n = np.bincount(text, minlength=block.num_rows)
            place = np.arange(len(text)) - (np.cumsum(n) - n)[text]
            # Where the passage's share of the text begins a new one of ``most`` shares.
            kept = np.flatnonzero((n[text] <= most) | (place * most // n[text] != (place - 1) * most // n[text]))
            rows = pa.array(text[kept])
            values = pa.FixedSizeListArray.from_arrays(pa.array(features[kept].ravel()), FEATURES).cast(pa.list_(pa.float32()))
            columns = [block["quality"].take(rows), block["hash"].take(rows), pa.array(place[kept]), values]
            yield pa.record_batch(columns, ["quality", "hash", "passage", "features"])

    return texts.select("text", "quality", "hash").mapInArrow(encode, "quality int, hash long, passage long, features array<float>")


def train_quality_model(documents: DataFrame, labels: DataFrame, per_label: int = SAMPLE_DOCUMENTS) -> PassageAttention:
    """A model fitted to about ``per_label`` texts of each label, of any length.

    ``documents`` has doc_id and text, ``labels`` doc_id and quality. The sample is
    chosen by ids, so that only its own texts leave their place, and of those only the features of some
    passages. Copies of a text count as one. Without any labelled text, the model scores every text 0.5.
    """
    fitting = documents.filter(F.octet_length("text") > 0)
    fitting = fitting.select("doc_id", "text", F.xxhash64("text").alias("hash"))
    graded = labels.filter("quality in (0, 1)").select("doc_id", F.col("quality").cast("int").alias("quality"))
    known = fitting.select("doc_id", "hash").join(graded, "doc_id").groupBy("quality", "hash")
    known = stored(known.agg(F.min("doc_id").alias("doc_id")), "quality-labelled")
    counts = {row.quality: row["count"] for row in known.groupBy("quality").count().collect()}
    if not counts:
        neutral = PassageAttention()
        neutral.w["classify"][:] = 0
        return neutral
    share = F.create_map(*(F.lit(x) for label, n in counts.items() for x in (label, min(1.0, per_label / n))))
    chosen = stored(known.filter(drawn(F.col("hash")) <= share[F.col("quality")]), "quality-sample")
    passages = sampled_passages(fitting.join(chosen, ["doc_id", "hash"]))
    # Repeated rows of a document give each passage again.
    sample = passages.dropDuplicates(["quality", "hash", "passage"]).toArrow().sort_by([(c, "ascending") for c in ("quality", "hash", "passage")])
    quality, hashes = (sample[c].to_numpy() for c in ("quality", "hash"))
    opens = np.ones(len(hashes), bool)
    opens[1:] = (hashes[1:] != hashes[:-1]) | (quality[1:] != quality[:-1])
    features = sample["features"].combine_chunks().flatten().to_numpy().reshape(-1, FEATURES)
    return PassageAttention().train(np.cumsum(opens) - 1, features, quality[opens])


def score_quality(documents: DataFrame, model: PassageAttention, into: str = "quality_score") -> DataFrame:
    """``documents`` with a column ``into``: the probability (0 to 1) that the column text is good.

    Null and empty texts have no passages; only the classifier's bias scores them.
    A column of the documents that is already called ``into`` is replaced.
    """
    documents = documents.drop(into)
    columns = documents.columns
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            found = shared.value.scores(*passage_features(block["text"].fill_null("")), block.num_rows)
            yield pa.RecordBatch.from_arrays([*(block[c] for c in columns), pa.array(found)], [*columns, into])

    return documents.mapInArrow(score, documents.withColumn(into, F.lit(None).cast("double")).schema)
