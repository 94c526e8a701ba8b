"""Mining hard negatives: rows of another label that score almost as high as an anchor's positives.

Vectors become whole numbers, so scores are exact. Inner products come from the method of Four Russians: for
every eight dimensions of an anchor, a table holds the sum of each of the 256 subsets of its components. The
candidates are cut into bit planes whose bytes, one for eight dimensions, look these sums up; shifting and adding
the planes' sums gives the full score of every anchor and candidate.

Anchors meet all rows in blocks of bounded size, once for the rows of their own label and once for all others.
Each block keeps only its best rows for each anchor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.column import Column

from storepulse.llm.tables import land

#: A component x counts as floor(SCALE * x).
SCALE = 256
#: Anchors and candidates that are scored at a time; their scores fit into a processor's cache.
_ANCHORS, _CANDIDATES = 128, 4096
_NONE = np.iinfo(np.int64).min
_FOUND = "anchor_id bigint, positive_id bigint, positive_score bigint, other_id bigint, score bigint"


def _whole_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors as 32-bit whole numbers; null for a vector with a null, infinite or undefined component."""
    for batch in batches:
        found = []
        for vector in batch.column("embedding"):
            # A null component arrives as "not a number".
            values = vector.values.to_numpy(zero_copy_only=False).astype(np.float64) if vector.is_valid else np.array([np.nan])
            if not np.isfinite(values).all():
                found.append(None)
                continue
            whole = np.floor(values * SCALE)
            if len(whole) and np.abs(whole).max() >= 2 ** 31:
                raise ValueError("a vector's component is too large for exact scores")
            found.append(whole.astype(np.int32).tobytes())
        yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), pa.array(found, pa.binary())],
                                         ["vec_id", "label", "whole"])


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows of ``width`` numbers; shorter ones end in zeros."""
    out = np.zeros((len(vectors), width), np.int32)
    for row, vector in zip(out, vectors):
        values = np.frombuffer(vector.as_py(), np.int32)
        row[:len(values)] = values
    return out


def subset_sums(anchors: np.ndarray, dtype: type) -> np.ndarray:
    """Sums of every subset of each eight dimensions, as (group of dimensions, subset, anchor)."""
    parts = anchors.T.reshape(-1, 8, len(anchors)).astype(dtype)
    sums = np.zeros((len(parts), 256, len(anchors)), dtype)
    for bit in range(8):
        sums[:, 1 << bit:2 << bit] = sums[:, :1 << bit] + parts[:, bit, None]
    return sums


def bit_planes(candidates: np.ndarray) -> np.ndarray:
    """The bits of two's complement, lowest first, packed as (plane, group of dimensions, candidate)."""
    largest = max(int(candidates.max(initial=0)), -int(candidates.min(initial=0)) - 1)
    return np.array([np.packbits(candidates >> bit & 1, axis=1, bitorder="little").T for bit in range(largest.bit_length() + 1)])


def scores(sums: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Inner products as (candidate, anchor)."""
    total = np.zeros((planes.shape[2], sums.shape[2]), sums.dtype)
    looked_up = np.empty_like(total)
    for i, plane in enumerate(reversed(planes)):
        total <<= 1
        for table, subsets in zip(sums, plane):
            np.take(table, subsets, axis=0, out=looked_up, mode="clip")
            total += looked_up
        if i == 0:  # the highest bit counts negatively
            np.negative(total, out=total)
    return total


def _highest(keys: np.ndarray, below: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` highest keys of each column under a limit of its own, in order."""
    found = []
    for _ in range(k):
        below = np.where(keys < below, keys, _NONE).max(axis=0, initial=_NONE)
        found.append(below)
    return np.array(found)


def _best_rows(rows: pa.Table, anchors: pa.Table, k: int, same_label: bool, most: int) -> pa.Table:
    """The ``k`` best rows of a block for each anchor, or for each of its positives, of the same or another label.

    With positives, only scores of at most ``most`` percent of the positive's count.
    """
    dims = max(len(x.as_py()) // 4 for t in (rows, anchors) for x in t.column("whole"))
    width = -(-max(dims, 1) // 8) * 8
    names, codes = np.unique(np.concatenate([t.column("label").to_numpy() for t in (rows, anchors)]), return_inverse=True)
    order = np.lexsort((rows.column("vec_id").to_numpy(), codes[:rows.num_rows]))
    ids, labels = rows.column("vec_id").to_numpy()[order], codes[:rows.num_rows][order]
    vectors = _matrix(rows.column("whole"), width)[order]
    n, by_id = len(ids), np.empty(len(ids), np.int64)
    by_id[np.argsort(ids, kind="stable")] = np.arange(n)
    tie = n - 1 - by_id  # of equal scores the smaller id comes first
    id_of = ids[np.argsort(tie, kind="stable")]
    asked, asked_labels = _matrix(anchors.column("whole"), width), codes[rows.num_rows:]
    bound = width * int(np.abs(vectors).max(initial=0)) * int(np.abs(asked).max(initial=0))
    if bound * 100 * n >= 2 ** 63:
        raise ValueError("the vectors' components are too large for exact scores")
    planes, dtype = bit_planes(vectors), np.int32 if bound < 2 ** 31 else np.int64
    anchor_ids, goals = anchors.column("vec_id").to_numpy(), anchors.column("positives").to_pylist()
    found = []
    for label in np.unique(asked_labels):
        own = np.flatnonzero(asked_labels == label)
        first, last = np.searchsorted(labels, [label, label + 1]).tolist()
        pools = [(first, last)] if same_label else [(0, first), (last, n)]
        for start in range(0, len(own), _ANCHORS):
            some = own[start:start + _ANCHORS]
            sums = subset_sums(asked[some], dtype)
            wanted = [goals[i] or [] for i in some]
            goal_score = np.array([[p["score"] for p in w] + [-1] * (max(map(len, wanted)) - len(w)) for w in wanted], np.int64).T
            limits = (goal_score * most // 100 + 1) * n if goal_score.size else np.full((1, len(some)), 2 ** 63 - 1)
            best = np.full((len(limits), k, len(some)), _NONE)
            for low, high in pools:
                for at in range(low, high, _CANDIDATES):
                    part = slice(at, min(at + _CANDIDATES, high))
                    keys = scores(sums, planes[:, :, part]).astype(np.int64) * n + tie[part, None]
                    for i, limit in enumerate(limits):
                        best[i] = _highest(np.concatenate((best[i], _highest(keys, limit, k))), limit, k)
            goal, _, anchor = places = np.nonzero(best != _NONE)
            keys = best[places]
            positives = [wanted[a][g] if g < len(wanted[a]) else None for g, a in zip(goal, anchor)]
            valid = np.array([same_label or p is not None for p in positives], bool)
            found.append(pa.table({
                "anchor_id": anchor_ids[some][anchor], "positive_id": pa.array([p and p["id"] for p in positives], pa.int64()),
                "positive_score": pa.array([p and p["score"] for p in positives], pa.int64()),
                "other_id": id_of[keys % n], "score": keys // n}).filter(pa.array(valid)))
    return pa.concat_tables(found)


def _search(rows: DataFrame, anchors: DataFrame, blocks: int, anchor_blocks: int, k: int, same_label: bool, most: int) -> DataFrame:
    """Bring every block of anchors together with every block of rows."""
    def dealt(df: DataFrame, name: str, n: int, other: str, m: int) -> DataFrame:
        # New aliases keep the two sides' columns apart, as both come from one table.
        return df.select(*(F.col(c).alias(c) for c in df.columns)).withColumns({name: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int"), other: F.explode(F.sequence(F.lit(0), F.lit(m - 1)))})

    def best(asked_rows: pa.Table, asked: pa.Table) -> pa.Table:
        if not asked_rows.num_rows or not asked.num_rows:
            return empty
        return _best_rows(asked_rows, asked, k, same_label, most)

    empty = pa.table({c.split()[0]: pa.array([], pa.int64()) for c in _FOUND.split(", ")})
    return dealt(rows, "block", blocks, "anchor_block", anchor_blocks).groupBy("block", "anchor_block").cogroup(
        dealt(anchors, "anchor_block", anchor_blocks, "block", blocks).groupBy("block", "anchor_block")).applyInArrow(best, _FOUND)


def _first(found: DataFrame, keys: list[str], k: int) -> DataFrame:
    """The ``k`` best rows of each key, numbered by ``rank``."""
    order = Window.partitionBy(*keys).orderBy(F.col("score").desc(), "other_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, least: int = 50,
                        most: int = 95, block_rows: int = 262_144, block_anchors: int = 65_536) -> DataFrame:
    """For each anchor and each of its positives, the highest-scoring rows of other labels.

    ``vectors`` has ``vec_id`` (whole number), ``embedding`` and ``label``; the anchors are its rows for which
    ``is_anchor``, a condition on ``vec_id``, holds. Positives are the anchor's ``positives`` best other rows of its
    label. A negative scores between ``least`` and ``most`` percent of the positive's score, and the best ``negatives``
    of them are returned as ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``. Equal scores
    rank by id.

    Rows with a null id, label, vector or component take no part, nor do those with an infinite or undefined
    component. Shorter vectors count as if they ended in zeros. Of several rows with one id the smallest by label and
    vector counts. Components so large that a score could leave 64 bits raise an error. Without anchors, or without
    suitable rows, nothing is returned. Blocks of ``block_rows`` rows and ``block_anchors`` anchors meet in one task.
    """
    spark = vectors.sparkSession
    label = vectors.schema["label"].dataType.simpleString()
    whole = vectors.where("vec_id IS NOT NULL AND label IS NOT NULL").select(F.col("vec_id").cast("bigint"), "label", "embedding").mapInArrow(
        _whole_vectors, f"vec_id bigint, label {label}, whole binary").where("whole IS NOT NULL")
    rows = land(whole.groupBy("vec_id").agg(F.min(F.struct("label", "whole")).alias("row")).select("vec_id", "row.*"), "whole_vectors")
    anchors = rows.where(is_anchor)
    n, n_anchors = rows.count(), anchors.count()
    blocks = max(-(-n // block_rows), min(spark.sparkContext.defaultParallelism, n), 1)
    sizes = blocks, max(-(-n_anchors // block_anchors), 1)
    plain = anchors.withColumn("positives", F.lit(None).cast("array<struct<id:bigint,score:bigint>>"))
    near = _search(rows, plain, *sizes, positives + 1, True, most).where("other_id != anchor_id")
    near = _first(near, ["anchor_id"], positives).groupBy("anchor_id").agg(
        F.collect_list(F.struct(F.col("other_id").alias("id"), "score")).alias("positives"))
    asked = land(anchors.join(near.withColumnRenamed("anchor_id", "vec_id"), "vec_id"), "anchors")
    hard = _search(rows, asked, *sizes, negatives, False, most).where(F.col("score") * 100 >= F.col("positive_score") * least)
    return _first(hard, ["anchor_id", "positive_id"], negatives).select(
        "anchor_id", "positive_id", "rank", F.col("other_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
