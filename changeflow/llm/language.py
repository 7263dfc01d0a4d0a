"""Language identification by a small convolutional network over bytes.

Filters of two, three and four bytes slide over windows of a fixed length; the
highest value of each filter in a window feeds a softmax over the languages.
With bytes as one-hot input, a filter is a table of 256 numbers for each of its
places, so a convolution adds looked-up rows.  The network is trained with numpy
on the caller's machine, on a bounded sample, and applied to every window of
every text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changeflow.llm.batches import few_at_once, keyed_texts, text_slices

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 8
TEXTS_PER_LANGUAGE = 600
WINDOWS_PER_TEXT = 3
UNKNOWN = "und"
AT_ONCE = 512
PREDICTED = "doc_id bigint, lang_pred string, score double"


def windows(texts: list[str], size: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """All texts in lower case as rows of ``size`` bytes, and how many rows each has (one at least).

    The last window of a long text ends with the text; a short text is filled up with spaces.
    """
    rows, counts = [], []
    for text in texts:
        data = np.frombuffer(text.lower().encode(), np.uint8)
        count = max(1, -(-len(data) // size))
        block = np.full(count * size, 32, np.uint8)
        block[:len(data)] = data
        if count > 1:
            block[-size:] = data[-size:]
        rows.append(block)
        counts.append(count)
    return np.concatenate(rows).reshape(-1, size), np.array(counts)


@dataclass
class ByteNetwork:
    """Filter tables by width ([places, 256, filters]), and the softmax layer."""

    languages: list[str]
    tables: list[np.ndarray]
    bias: np.ndarray
    weights: np.ndarray
    offset: np.ndarray

    def peaks(self, data: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """The highest value of each filter in each window, and where it is."""
        best, at = [], []
        for table in self.tables:
            span = data.shape[1] - len(table) + 1
            values = table[0][data[:, :span]]
            for place in range(1, len(table)):
                values += table[place][data[:, place:place + span]]
            where = values.argmax(1)
            at.append(where)
            best.append(np.take_along_axis(values, where[:, None], 1)[:, 0])
        return np.concatenate(best, 1), at

    def probabilities(self, data: np.ndarray) -> np.ndarray:
        """Softmax over the languages, for each window."""
        return softmax(np.maximum(self.highest(data) + self.bias, 0) @ self.weights + self.offset)

    def highest(self, data: np.ndarray) -> np.ndarray:
        out = []
        for table in self.tables:
            span = data.shape[1] - len(table) + 1
            values = table[0][data[:, :span]]
            for place in range(1, len(table)):
                values += table[place][data[:, place:place + span]]
            out.append(values.max(1))
        return np.concatenate(out, 1)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def train(texts: list[str], languages: list[str], epochs: int = 12, seed: int = 1) -> ByteNetwork:
    """Fit the network by Adam on windows of the given texts."""
    rng = np.random.default_rng(seed)
    names = sorted(set(languages))
    data, counts = windows(texts)
    truth = np.repeat(np.searchsorted(names, languages), counts)
    inputs = FILTERS * len(WIDTHS)
    net = ByteNetwork(names, [rng.normal(0, 0.1, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS],
                      np.zeros(inputs, np.float32),
                      rng.normal(0, 0.3, (inputs, len(names))).astype(np.float32),
                      np.zeros(len(names), np.float32))
    values = [*net.tables, net.bias, net.weights, net.offset]
    means, squares = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(data))
        for at in range(0, len(order), 64):
            rows = order[at:at + 64]
            batch = data[rows]
            peak, where = net.peaks(batch)
            active = np.maximum(peak + net.bias, 0)
            error = softmax(active @ net.weights + net.offset)
            error[np.arange(len(rows)), truth[rows]] -= 1
            error /= len(rows)
            back = (error @ net.weights.T) * (active > 0)
            slopes = [np.zeros_like(t) for t in net.tables]
            for k, (slope, places) in enumerate(zip(slopes, where)):
                own = back[:, k * FILTERS:(k + 1) * FILTERS]
                for place in range(len(slope)):
                    seen = np.take_along_axis(batch, places + place, 1)
                    np.add.at(slope[place], (seen, np.arange(FILTERS)), own)
            slopes += [back.sum(0), active.T @ error, error.sum(0)]
            step += 1
            for value, mean, square, slope in zip(values, means, squares, slopes):
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope * slope - square)
                value -= 0.01 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return net


def learn_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                    texts_per_language: int = TEXTS_PER_LANGUAGE) -> ByteNetwork:
    """Train on a few windows each of at most ``texts_per_language`` texts per language.

    The sample follows from the texts' hashes, so it is the same on every run.
    Rows without a text or a language are passed over.  Without any other rows,
    the network knows no language and calls every text ``und``.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches):
            parts = []
            for text in rows["text"].to_pylist():
                starts = np.linspace(0, max(0, len(text) - WINDOW), WINDOWS_PER_TEXT).astype(int)
                parts.append([text[a:a + WINDOW * 3 // 4] for a in sorted(set(starts.tolist()))])
            yield pa.RecordBatch.from_arrays([rows["lang"], pa.array(parts, pa.list_(pa.string()))],
                                             ["lang", "parts"])

    texts = labelled.select(labelled[text_col].alias("text"), labelled[lang_col].alias("lang"))
    texts = texts.where(F.col("text").rlike(r"\p{L}") & F.col("lang").isNotNull())
    hashes = texts.select("lang", F.xxhash64("text").alias("hash")).distinct()
    # Of a frequent language, about three times as many texts as needed are ranked.
    share = hashes.groupBy("lang").agg((3.0 * texts_per_language / F.count("*")).alias("share"))
    some = hashes.join(share, "lang").where(F.pmod("hash", F.lit(1_000_003)) < F.col("share") * 1_000_003)
    chosen = some.withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang").orderBy("hash"))).where(
        F.col("rank") <= texts_per_language).select("lang", "hash")
    sample = (texts.withColumn("hash", F.xxhash64("text"))
              .join(F.broadcast(chosen), ["lang", "hash"]).select("lang", "text")
              .mapInArrow(cut, "lang string, parts array<string>").distinct()
              .select("lang", F.explode("parts").alias("part")).orderBy("lang", "part").toPandas())
    if sample.empty:
        return ByteNetwork([], [], np.zeros(0), np.zeros((0, 0)), np.zeros(0))
    return train(sample["part"].tolist(), sample["lang"].tolist())


def recognised(texts: list[str], network: ByteNetwork) -> tuple[list[str], np.ndarray]:
    """The language of each text and its mean probability over the text's windows."""
    import regex

    known = np.array([bool(network.languages and regex.search(r"\p{L}", t)) for t in texts])
    if not known.any():
        return [UNKNOWN] * len(texts), np.zeros(len(texts))
    data, counts = windows(texts)
    found = np.concatenate([network.probabilities(data[a:a + AT_ONCE]) for a in range(0, len(data), AT_ONCE)])
    mean = np.add.reduceat(found.astype(float), np.cumsum(counts) - counts) / counts[:, None]
    names = [network.languages[i] if k else UNKNOWN for i, k in zip(mean.argmax(1), known)]
    return names, np.clip(mean.max(1), 0, 1) * known


def predict_languages(docs: DataFrame, network: ByteNetwork, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """The language of every whole text: ``doc_id``, ``lang_pred`` and ``score``.

    A text that is null or has no letter is ``und`` with score 0.  One row per
    input row; other columns are left behind.
    """
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches, limit=1_000_000):
            names, scores = recognised(rows["text"].to_pylist(), network)
            yield pa.RecordBatch.from_arrays([rows["doc_id"], pa.array(names), pa.array(scores)],
                                             ["doc_id", "lang_pred", "score"])

    return keyed_texts(docs, id_col, text_col).mapInArrow(predict, PREDICTED)


def keep_recognised(docs: DataFrame, network: ByteNetwork, least: float, text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, with all their columns, whose language scores at least ``least``.

    A network that knows no language can't tell texts apart, so all with a letter stay.
    """
    if not network.languages:
        return docs.where(docs[text_col].rlike(r"\p{L}"))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches, text_col, 1_000_000):
            _, scores = recognised([t or "" for t in rows[text_col].to_pylist()], network)
            yield rows.filter(pa.array(scores >= least))

    return few_at_once(docs).mapInArrow(keep, docs.schema)
