"""Language identification with a small convolutional network over bytes.

The network reads fixed-length windows of UTF-8: each byte becomes a vector,
filters of several widths slide over the window, the maximum of each filter
feeds a softmax over the languages. It is trained with numpy on windows from a
bounded sample of labelled texts. Every window of a text is then scored, and the
mean of their probabilities, weighted by length, decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.words import blocks

UNDETERMINED = "und"
WINDOW_BYTES = 128
#: The training sample: texts of each language, windows of each text.
SAMPLE_TEXTS, SAMPLE_WINDOWS = 1500, 4
#: Texts whose best language is less probable than this are rejected.
MIN_SCORE = 0.5


class ByteNetwork:
    """Byte vectors, filters of several widths, max pooling, softmax."""

    def __init__(self, labels: list[str], vector: int = 8, filters: int = 16, widths: tuple[int, ...] = (2, 3, 4)):
        random = np.random.default_rng(7)
        self.labels, self.widths, self.filters = labels, widths, filters
        self.weights = {"vectors": random.normal(0, 0.5, (256, vector))}
        for w in widths:
            self.weights[f"filters{w}"] = random.normal(0, (w * vector) ** -0.5, (w * vector, filters))
            self.weights[f"bias{w}"] = np.zeros(filters)
        self.weights["out"] = random.normal(0, 0.1, (filters * len(widths), len(labels)))
        self.weights["out_bias"] = np.zeros(len(labels))
        self.weights = {k: v.astype(np.float32) for k, v in self.weights.items()}

    def _pooled(self, windows: np.ndarray, places: bool = False):
        """The largest response of each filter in each window, and where it was if asked for."""
        n, length = windows.shape
        x = self.weights["vectors"][windows]
        top, at = [], []
        for w in self.widths:
            runs = np.concatenate([x[:, k : length - w + 1 + k] for k in range(w)], axis=2)
            response = runs.reshape(-1, runs.shape[2]) @ self.weights[f"filters{w}"]
            response = response.reshape(n, length - w + 1, self.filters)
            if places:
                at.append(response.argmax(axis=1))
            top.append(response.max(axis=1) + self.weights[f"bias{w}"])
        pooled = np.maximum(np.concatenate(top, axis=1), 0)
        return (pooled, at) if places else pooled

    def _softmax(self, pooled: np.ndarray) -> np.ndarray:
        z = pooled @ self.weights["out"] + self.weights["out_bias"]
        z = np.exp(z - z.max(axis=1, keepdims=True))
        return z / z.sum(axis=1, keepdims=True)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Probability of each label for each window (rows of bytes)."""
        parts = [self._softmax(self._pooled(windows[i : i + 256])) for i in range(0, len(windows), 256)]
        return np.concatenate(parts) if parts else np.zeros((0, len(self.labels)), np.float32)

    def _gradients(self, windows: np.ndarray, target: np.ndarray) -> dict[str, np.ndarray]:
        pooled, at = self._pooled(windows, places=True)
        error = self._softmax(pooled)
        error[np.arange(len(target)), target] -= 1
        error /= len(target)
        found = {"out": pooled.T @ error, "out_bias": error.sum(axis=0), "vectors": np.zeros_like(self.weights["vectors"])}
        back = (error @ self.weights["out"].T) * (pooled > 0)
        rows = np.arange(len(windows))[:, None]
        for k, w in enumerate(self.widths):
            mine = back[:, k * self.filters : (k + 1) * self.filters]
            # Only the place with the largest response passes the gradient on.
            read = windows[rows[:, :, None], at[k][:, :, None] + np.arange(w)]
            seen = self.weights["vectors"][read].reshape(*mine.shape, -1)
            found[f"filters{w}"] = np.einsum("nf,nfd->df", mine, seen)
            found[f"bias{w}"] = mine.sum(axis=0)
            to_vectors = mine[:, :, None] * self.weights[f"filters{w}"].T[None]
            np.add.at(found["vectors"], read.ravel(), to_vectors.reshape(read.size, -1))
        return found

    def train(self, windows: np.ndarray, target: np.ndarray, steps: int = 1200, batch: int = 64, rate: float = 0.005):
        random = np.random.default_rng(11)
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, steps + 1):
            chosen = random.integers(0, len(windows), batch)
            pace = rate * (1 - step / (steps + 1))
            for k, g in self._gradients(windows[chosen], target[chosen]).items():
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.99 * second[k] + 0.01 * g * g
                step_size = first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-6)
                self.weights[k] -= (pace * step_size).astype(np.float32)
        return self


def windows_of(texts: pa.Array, length: int = WINDOW_BYTES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, bytes used, window) for every window of every text; the last one is padded with zeros."""
    texts = texts.fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    size = np.diff(offsets)
    number = -(-size // length)
    text = np.repeat(np.arange(len(texts)), number)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(number) - number, number)
    start = offsets[text] + nth * length
    used = np.minimum(offsets[text + 1] - start, length)
    place = np.arange(length)
    inside = place[None, :] < used[:, None]
    windows = np.where(inside, data[np.minimum(start[:, None] + place, max(0, len(data) - 1))] if len(data) else 0, 0)
    return text, used, windows.astype(np.uint8)


def drawn(text_hash: Column) -> Column:
    """A number from 0 to 1 for each 64-bit hash of a text."""
    return text_hash / 2.0**64 + 0.5


def train_language_network(
    labelled: DataFrame, texts: int = SAMPLE_TEXTS, windows: int = SAMPLE_WINDOWS, length: int = WINDOW_BYTES
) -> ByteNetwork:
    """A network fitted to windows from about ``texts`` texts of each language in ``labelled`` (text, lang).

    Copies of a text count as one, so a language's sample is bounded however often its texts are repeated.
    Where no text has a language, the network knows only ``und``.
    """
    labelled = labelled.filter("lang is not null and length(text) > 0")
    labelled = labelled.select("text", "lang", F.xxhash64("text").alias("hash"))
    counts = {row.lang: row["count"] for row in labelled.select("lang", "hash").distinct().groupBy("lang").count().collect()}
    if not counts:
        return ByteNetwork([UNDETERMINED])
    share = F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, texts / n))))
    place = F.pmod(F.xxhash64("text", "k"), F.greatest(F.lit(1), F.length("text") - length // 2)).cast("int")
    sample = (
        labelled.filter(drawn(F.col("hash")) <= share[F.col("lang")])
        .select("lang", "hash", "text", F.explode(F.array(*(F.lit(k) for k in range(windows)))).alias("k"))
        .select("lang", "hash", "k", F.substring("text", place + 1, F.lit(length)).alias("text"))
        .groupBy("lang", "hash", "k")
        .agg(F.min("text").alias("text"))
        .toPandas()
        .sort_values(["lang", "text"])
    )
    labels = sorted(counts)
    text, _, found = windows_of(pa.array(sample["text"], pa.string()), length)
    target = np.searchsorted(labels, sample["lang"].to_numpy(dtype=str))[text]
    # The rarer languages count as much as the others.
    each = [np.flatnonzero(target == k) for k in range(len(labels))]
    most = max(map(len, each))
    chosen = np.concatenate([np.resize(x, most) for x in each if len(x)])
    return ByteNetwork(labels).train(found[chosen], target[chosen])


def identify_languages(documents: DataFrame, network: ByteNetwork, into: str = "language") -> DataFrame:
    """``documents`` with a column ``into``: struct of the language (label) and its probability (score).

    Null texts and texts without a letter are ``und`` with score 0, and so is every
    text if the network was taught no language. A column of the documents that is
    already called ``into`` is replaced.
    """
    documents = documents.drop(into)
    columns = documents.columns
    lettered = "__has_letter"
    model = documents.sparkSession.sparkContext.broadcast(network)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labels = np.array(model.value.labels, dtype=object)
        taught = model.value.labels != [UNDETERMINED]
        for block in blocks(batches, "text"):
            text, used, windows = windows_of(block["text"])
            total = np.zeros((block.num_rows, len(labels)))
            np.add.at(total, text, model.value.probabilities(windows) * used[:, None])
            total /= np.maximum(total.sum(axis=1, keepdims=True), 1e-9)
            known = block[lettered].fill_null(False).to_numpy(zero_copy_only=False) & taught
            label = np.where(known, labels[total.argmax(axis=1)], UNDETERMINED)
            score = np.where(known, np.minimum(total.max(axis=1), 1.0), 0.0)
            found = pa.StructArray.from_arrays([pa.array(label, pa.string()), pa.array(score)], ["label", "score"])
            yield pa.RecordBatch.from_arrays([*(block[c] for c in columns), found], [*columns, into])

    schema = documents.withColumn(into, F.lit(None).cast("struct<label:string,score:double>")).schema
    return documents.withColumn(lettered, F.col("text").rlike(r"\p{L}")).mapInArrow(predict, schema)


def is_identified(language: Column, min_score: float = MIN_SCORE) -> Column:
    return (language["label"] != UNDETERMINED) & (language["score"] >= min_score)


def keep_identified(documents: DataFrame, network: ByteNetwork, min_score: float = MIN_SCORE) -> DataFrame:
    """``documents`` without those whose language can't be told, all columns unchanged."""
    column = "__language"
    return identify_languages(documents, network, column).filter(is_identified(F.col(column), min_score)).drop(column)
