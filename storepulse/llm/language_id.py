"""Language identification by sparse multinomial logistic regression on TF-IDF character n-grams.

Document frequencies are counted over all labelled texts. The weights are fitted with follow-the-regularised-
leader and elastic-net penalties, which keep most of them at zero, on a bounded sample that takes the same
number of texts from each language. A temperature fitted on texts left out of training makes the scores usable
as probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.column import Column

UNKNOWN = "und"
BUCKET_BITS = 14
LONGEST_GRAM = 3
_MIX = np.uint32(0x9E3779B1)


@cache
def _letters() -> np.ndarray:
    """For each code point its lower-case letter, or a space for what isn't a letter."""
    table = np.full(0x110000, 32, np.uint32)
    for i in range(0x110000):
        char = chr(i)
        if char.isalpha():
            low = char.lower()
            table[i] = ord(low) if len(low) == 1 else i
    return table


def count_grams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of the text's n-grams of one to three characters, and how often each occurs.

    Letters are lower-cased and each run of other characters counts as one space. A text without letters has none.
    """
    chars = _letters()[np.frombuffer((text or "").encode("utf-32-le"), np.uint32)]
    letter = chars != 32
    if not letter.any():
        return np.empty(0, np.int64), np.empty(0, np.int64)
    letter[1:] |= letter[:-1]  # keeps the first space of each run
    chars = np.concatenate((np.array([32], np.uint32), chars[letter], np.array([32], np.uint32)))
    grams, hashed = [], np.zeros(len(chars), np.uint32)
    for size in range(LONGEST_GRAM):
        hashed = (hashed[:len(chars) - size] + chars[size:] + np.uint32(size)) * _MIX
        hashed ^= hashed >> np.uint32(15)
        grams.append(hashed >> np.uint32(32 - BUCKET_BITS))
    counts = np.bincount(np.concatenate(grams), minlength=1 << BUCKET_BITS)
    buckets = np.flatnonzero(counts)
    return buckets, counts[buckets]


@dataclass
class LanguageModel:
    """Languages, inverse document frequencies, weights by bucket and language, and the temperature."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def vector(self, buckets: np.ndarray, counts: np.ndarray) -> np.ndarray:
        values = np.log1p(counts) * self.idf[buckets]
        return values / max(np.sqrt(values @ values), 1e-12)

    def logits(self, buckets: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return self.vector(buckets, counts) @ self.weights[buckets]

    def predict(self, text: str | None) -> tuple[str, float]:
        """The most likely language and its probability; ``und`` and 0 for a text without letters."""
        buckets, counts = count_grams(text)
        if not len(buckets) or not self.languages:
            return UNKNOWN, 0.0
        chances = _softmax(self.logits(buckets, counts) / self.temperature)
        best = int(chances.argmax())
        return self.languages[best], float(chances[best])


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def _document_frequencies(texts: DataFrame) -> tuple[np.ndarray, int]:
    """In how many texts each bucket occurs, and the number of texts; summed per task, then over tasks."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((1 << BUCKET_BITS) + 1, np.int64)
        for batch in batches:
            for text in batch.column("text"):
                found[count_grams(text.as_py())[0]] += 1
                found[-1] += 1
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(found))), pa.array(found)], ["bucket", "n"])

    totals = np.zeros((1 << BUCKET_BITS) + 1, np.int64)
    for row in texts.select("text").mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").sum("n").collect():
        totals[row[0]] = row[1]
    return totals[:-1], int(totals[-1])


def drawn(place: Column, wanted: int, n: int) -> Column:
    """Whether a row is among about ``wanted`` of ``n``, by its 64-bit hash ``place``."""
    return F.lit(True) if wanted >= n else place < F.lit((wanted << 64) // n - (1 << 63))


def _sample(texts: DataFrame, languages: dict[str, int], max_texts: int) -> list[tuple[str, np.ndarray, np.ndarray]]:
    """Gram counts of about ``max_texts`` texts at most, chosen by hash, in equal numbers from each language."""
    each = max(max_texts // max(len(languages), 1), 1)
    chosen = F.lit(False)
    for language, n in languages.items():
        chosen |= (F.col("lang") == language) & drawn(F.xxhash64("doc_id", "text"), each, n)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = [count_grams(x.as_py()) for x in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("lang"), batch.column("place"), pa.array([g[0].astype(np.int32) for g in grams], pa.list_(pa.int32())),
                 pa.array([g[1].astype(np.int32) for g in grams], pa.list_(pa.int32()))],
                ["lang", "place", "buckets", "counts"])

    rows = texts.where(chosen).select("lang", F.xxhash64(F.lit(1), "doc_id", "text").alias("place"), "text").mapInArrow(
        count, "lang string, place bigint, buckets array<int>, counts array<int>").limit(2 * max_texts).toArrow()
    rows = rows.sort_by([("place", "ascending"), ("lang", "ascending")])
    return [(lang, b.values.to_numpy(), c.values.to_numpy()) for lang, b, c in zip(
        rows.column("lang").to_pylist(), rows.column("buckets"), rows.column("counts")) if len(b.values)]


def fit_weights(vectors: list[tuple[np.ndarray, np.ndarray]], targets: np.ndarray, n_classes: int, l1: float = 1e-3,
                l2: float = 1e-4, rate: float = 1.0, epochs: int = 4) -> np.ndarray:
    """Follow-the-regularised-leader with per-weight learning rates, and soft thresholding by ``l1``.

    ``vectors`` holds the buckets and values of each text, ``targets`` its class.
    """
    pull = np.zeros((1 << BUCKET_BITS, n_classes))
    squares = np.zeros_like(pull)
    wanted = np.eye(n_classes)

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return -np.sign(z) * np.maximum(np.abs(z) - l1, 0) / ((1 + np.sqrt(n)) / rate + l2)

    order = np.random.default_rng(7)
    for _ in range(epochs):
        for i in order.permutation(len(vectors)):
            buckets, values = vectors[i]
            z, n = pull[buckets], squares[buckets]
            w = weights(z, n)
            slope = values[:, None] * (_softmax(values @ w) - wanted[targets[i]])
            grown = n + slope ** 2
            pull[buckets] = z + slope - (np.sqrt(grown) - np.sqrt(n)) / rate * w
            squares[buckets] = grown
    return weights(pull, squares)


def fit_temperature(logits: np.ndarray, targets: np.ndarray) -> float:
    """The divisor of the logits that makes the targets most likely."""
    if not len(targets):
        return 1.0
    choices = np.geomspace(0.02, 20, 121)
    losses = [-np.log(_softmax(logits / t)[np.arange(len(targets)), targets] + 1e-12).mean() for t in choices]
    return float(choices[int(np.argmin(losses))])


def fit_languages(docs: DataFrame, usable: Column | None = None, max_texts: int = 4000) -> LanguageModel:
    """Fit a model on ``text`` and ``lang`` of the documents for which ``usable`` holds.

    Rows without a language or a text aren't used. ``max_texts`` bounds the sample that the weights are fitted
    on; a fifth of it serves for the temperature. Without any labelled text the model answers ``und``.
    """
    texts = docs.where("lang IS NOT NULL AND text IS NOT NULL")
    texts = (texts if usable is None else texts.where(usable)).select("doc_id", "lang", "text")
    languages = {r["lang"]: r["count"] for r in texts.groupBy("lang").count().orderBy("lang").collect()}
    seen, n = _document_frequencies(texts)
    names = sorted(languages)
    model = LanguageModel(names, np.log((1 + n) / (1 + seen)) + 1, np.zeros((1 << BUCKET_BITS, len(names))))
    if len(names) < 2:
        return model
    rows = _sample(texts, languages, max_texts)
    targets = np.array([names.index(x[0]) for x in rows], np.int64)
    last = np.arange(len(rows)) % 5 == 4
    vectors = [(b, model.vector(b, c)) for _, b, c in rows]
    model.weights = fit_weights([v for v, x in zip(vectors, last) if not x], targets[~last], len(names))
    held = [v @ model.weights[b] for (b, v), x in zip(vectors, last) if x]
    model.temperature = fit_temperature(np.array(held).reshape(-1, len(names)), targets[last])
    return model


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the probability of that language, judged by ``text`` alone.

    A null text, or one without a letter, gets ``und`` and 0. Columns that bear the new names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.predict(x.as_py()) for x in batch.column("text")]
            yield pa.RecordBatch.from_pydict({c: batch.column(c) for c in batch.schema.names} | {
                "lang_pred": pa.array([x[0] for x in found], pa.string()),
                "score": pa.array([x[1] for x in found], pa.float64())})

    rows = docs.drop("lang_pred", "score")
    return rows.mapInArrow(predict, rows.withColumns(
        {"lang_pred": F.lit(None).cast("string"), "score": F.lit(None).cast("double")}).schema)
