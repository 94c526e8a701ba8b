"""A text quality classifier made of two zstandard dictionaries.

One dictionary is built from good texts, the other from bad ones. A text is cut into short pieces, since a
compressor that has seen much of a text learns more from it than from its dictionary. All pieces are compressed
with each dictionary, and the difference of the two total sizes, divided by their sum, tells which kind of text
it resembles. A logistic curve fitted on texts left out of the dictionaries turns it into a probability. The less
a text holds, the closer that comes to the share of good texts among all.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.column import Column

from storepulse.llm.language_id import drawn
from storepulse.llm.tables import land

PIECE_BYTES = 256
DICTIONARY_BYTES = 112_640
#: Pieces of one text that may go into a dictionary, taken at even distances from the whole text.
PIECES_PER_TEXT = 64
#: Compressed bytes, by both dictionaries, at which a text counts half for itself and half as any other.
ENOUGH_BYTES = 200


def pieces(text: str | None) -> list[bytes]:
    data = (text or "").encode()
    return [data[i:i + PIECE_BYTES] for i in range(0, len(data), PIECE_BYTES)]


def build_dictionary(samples: list[bytes]) -> bytes:
    """A dictionary of what occurs often in the samples; too few of them become the dictionary themselves."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-DICTIONARY_BYTES:]


@dataclass
class QualityModel:
    """Both dictionaries, the share of good texts, and slope and offset of the logistic curve."""

    good: bytes = b""
    bad: bytes = b""
    share: float = 0.5
    slope: float = 0.0
    offset: float = 0.0

    def sizes(self):
        """A function that gives the total size of a text's pieces with the good and with the bad dictionary."""
        compressors = []
        for data in (self.good, self.bad):
            dictionary = zstandard.ZstdCompressionDict(data)
            dictionary.precompute_compress(level=3)
            compressors.append(zstandard.ZstdCompressor(
                dict_data=dictionary, write_checksum=False, write_content_size=False, write_dict_id=False).compress)
        return lambda text: [sum(len(compress(piece)) for piece in pieces(text)) for compress in compressors]

    def probability(self, sizes: np.ndarray) -> np.ndarray:
        """The probability of a good text for each row of sizes."""
        return _logistic(evidence(sizes) @ np.array([self.slope, self.offset]) + _logit(self.share))


def evidence(sizes: np.ndarray) -> np.ndarray:
    """The normalised difference of each row's two sizes, and 1; both shrink towards 0 for texts of few bytes."""
    total = sizes.sum(axis=1)
    return np.stack((sizes[:, 1] - sizes[:, 0], total), axis=1) / (total + ENOUGH_BYTES)[:, None]


def _logit(share: float) -> float:
    return float(np.log(share / (1 - share)))


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def fit_curve(x: np.ndarray, good: np.ndarray, weights: np.ndarray, start: float, ridge: float = 1e-4) -> np.ndarray:
    """Factors of the columns of ``x`` that make the labels most likely, by Newton's method; ``start`` is added."""
    found = np.zeros(x.shape[1])
    for _ in range(100):
        p = _logistic(x @ found + start)
        slope = x.T @ (weights * (p - good)) + ridge * found
        curvature = (x * (weights * p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(found))
        step = np.clip(np.linalg.solve(curvature, slope), -20, 20)
        found -= step
        if np.abs(step).max() < 1e-8:
            break
    return found


def _sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for text in batch.column("text"):
            own = pieces(text.as_py())
            found.append(own[::-(-len(own) // PIECES_PER_TEXT) or 1])
        yield pa.RecordBatch.from_arrays([batch.column("quality"), pa.array(found, pa.list_(pa.binary()))], ["quality", "pieces"])


def fit_quality(docs: DataFrame, labels: DataFrame, usable: Column | None = None, max_texts: int = 8000) -> QualityModel:
    """Learn from the texts of ``docs`` whose ``quality`` in ``labels`` is 1 (good) or 0 (bad).

    ``usable`` is a condition on ``doc_id``. The model is fitted on at most about ``max_texts`` texts, the same number
    of each kind, chosen by hash; every fourth of them only serves for the curve. Documents with contradicting labels
    aren't used, and of several texts with one ``doc_id`` one is. Without texts of both kinds every text gets the share
    of good labels as its score, or 0.5 if there are none.
    """
    known = labels.where("doc_id IS NOT NULL AND quality IN (0, 1)")
    known = (known if usable is None else known.where(usable)).groupBy("doc_id").agg(
        F.min("quality").alias("quality"), F.max("quality").alias("other")).where("quality = other")
    known = land(known.select("doc_id", "quality"), "quality_labels")
    n = {r["quality"]: r["count"] for r in known.groupBy("quality").count().collect()}
    share = (n.get(1, 0) + 0.5) / (sum(n.values()) + 1)
    neutral = QualityModel(share=share)
    if len(n) < 2:
        return neutral
    place = F.xxhash64("doc_id")
    chosen = known.where(F.when(F.col("quality") == 1, drawn(place, max_texts // 2, n[1])).otherwise(drawn(place, max_texts // 2, n[0])))
    # About max_texts rows of two numbers, so every task can hold them.
    texts = docs.select("doc_id", "text").where("text IS NOT NULL").join(F.broadcast(chosen), "doc_id")
    texts = land(texts.groupBy("doc_id", "quality").agg(F.min("text").alias("text")), "quality_texts")
    for_curve = F.pmod(F.xxhash64(F.lit(1), "doc_id"), F.lit(4)) == 0
    rows = texts.where(~for_curve).orderBy("doc_id").mapInArrow(_sample, "quality int, pieces array<binary>").toArrow()
    samples = {q: [p for own, x in zip(rows.column("pieces").to_pylist(), rows.column("quality").to_pylist()) if x == q for p in own]
               for q in (0, 1)}
    if not all(samples.values()):
        return neutral
    model = QualityModel(build_dictionary(samples[1]), build_dictionary(samples[0]), share)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = shared.value.sizes()
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("quality"), pa.array([sizes(x.as_py()) for x in batch.column("text")],
                                                                                pa.list_(pa.int64()))], ["quality", "sizes"])

    seen = texts.where(for_curve).orderBy("doc_id").mapInArrow(measure, "quality int, sizes array<bigint>").toPandas()
    good = seen["quality"].to_numpy(float)
    if not 0 < good.sum() < len(good):
        return neutral
    # Weights restore the shares that the two kinds have among all labels.
    weights = np.where(good == 1, share / good.sum(), (1 - share) / (len(good) - good.sum())) * len(good)
    model.slope, model.offset = fit_curve(evidence(np.array(seen["sizes"].tolist())), good, weights, _logit(share)).tolist()
    return model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with ``score``, the probability that a text is good, judged by the whole ``text`` alone.

    A null text counts as empty, and an empty one gets the share of good texts. A column of ``docs`` that bears the
    new name is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = shared.value.sizes()
        for batch in batches:
            found = np.array([sizes(x.as_py()) for x in batch.column("text")], np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_pydict({c: batch.column(c) for c in batch.schema.names} | {
                "score": pa.array(shared.value.probability(found))})

    rows = docs.drop("score")
    return rows.mapInArrow(score, rows.withColumn("score", F.lit(None).cast("double")).schema)
