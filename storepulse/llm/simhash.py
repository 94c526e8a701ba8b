"""Near-duplicate documents by SimHash fingerprints, looked up through the binary Golay code.

A fingerprint of 64 bits is cut into three segments, each padded to the 23 bits of the Golay code. A segment
gets as keys the code words within four bits of it: one, or six when none is nearer than three. Two segments
that differ in at most two bits always share such a key.

If two fingerprints differ in at most four bits, then either every segment differs in at most two, and they
share a key in all three; or one segment differs in three or four, and the other two differ in one bit at
most, so that one of these is equal and the other shares a key. Joint keys of 33 to 36 bits cover both cases.
They stay selective with billions of fingerprints, and fingerprints that share one are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations, permutations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.llm.components import connected_components
from storepulse.llm.tables import free_name, land

SEED = 42
#: First bit and number of bits of each segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: The generator polynomial x^11 + x^9 + x^7 + x^6 + x^5 + x + 1 of the Golay code.
GENERATOR = 0b101011100011
MAX_BITS = 4
_LANES = np.uint64(0x0101010101010101)


def shingle_hashes(text: bytes, size: int) -> np.ndarray:
    """XXH64 of every run of ``size`` words; a shorter text is one run, a text without words has none."""
    words = text.lower().split()
    if len(words) < size:
        return np.array([xxhash.xxh64_intdigest(b" ".join(words), SEED)] if words else [], np.uint64)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    runs = map(slice, starts[:len(words) - size + 1].tolist(), ends[size - 1:].tolist())
    return np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join(words).__getitem__, runs), repeat(SEED)),
                       np.uint64, len(words) - size + 1)


def majority_bits(hashes: np.ndarray) -> int:
    """The bits set in over half of the hashes."""
    counts = np.zeros(64, np.int64)
    cuts = np.arange(0, len(hashes), 255)  # a lane of eight bits can't overflow within 255 hashes
    for bit in range(8 if len(hashes) else 0):
        lanes = np.add.reduceat((hashes >> np.uint64(bit)) & _LANES, cuts)
        counts[bit::8] = lanes.view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    return sum(1 << int(i) for i in np.flatnonzero(2 * counts > len(hashes)))


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """``doc_id`` and the 64-bit ``fingerprint`` of every text, as a signed long.

    Texts are lower-cased (A-Z) and parted at ASCII white space. A text without words, or null, gets zero.
    """
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [majority_bits(shingle_hashes(x.as_py() or b"", shingle_words))
                    for x in batch.column("text").cast(pa.binary())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.array(bits, np.uint64).view(np.int64))], ["doc_id", "fingerprint"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(measure, f"doc_id {id_type}, fingerprint bigint")


@cache
def _golay() -> tuple[np.ndarray, np.ndarray]:
    """Syndromes of all 23-bit words, and for each syndrome the up to six error patterns of at most four bits.

    Patterns of a word's syndrome lead to the code words near it. Rows with one pattern repeat it.
    """
    rest = np.zeros(23, np.int64)
    for bit in range(23):
        value = 1 << bit
        for high in range(bit, 10, -1):
            if value >> high & 1:
                value ^= GENERATOR << high - 11
        rest[bit] = value
    syndromes = np.zeros(1 << 23, np.int16)
    for bit in range(23):
        syndromes[1 << bit:2 << bit] = syndromes[:1 << bit] ^ rest[bit]
    near: dict[int, list[int]] = {}
    for weight in range(MAX_BITS + 1):
        for places in combinations(range(23), weight):
            pattern = sum(1 << p for p in places)
            near.setdefault(int(syndromes[pattern]), []).append(pattern)
    return syndromes, np.array([(near[s] * 6)[:6] if len(near[s]) == 1 else near[s] for s in range(1 << 11)])


def segment_keys(segment: np.ndarray) -> np.ndarray:
    """Six 12-bit numbers of code words within four bits of each segment; repeated where there is only one."""
    syndromes, patterns = _golay()
    return (segment[:, None] ^ patterns[syndromes[segment]]) >> 11


def joint_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Joint keys of fingerprints (unsigned), and for each the position of its fingerprint."""
    parts = [(prints >> np.uint64(at)).astype(np.int64) & (1 << size) - 1 for at, size in SEGMENTS]
    codes = [segment_keys(x) for x in parts]
    all_three = (codes[0][:, :, None, None] << 24 | codes[1][:, None, :, None] << 12 | codes[2][:, None, None, :])
    keys = [all_three.reshape(len(prints), -1)]
    for kind, (same, near) in enumerate(permutations(range(3), 2), 1):
        keys.append(kind << 40 | parts[same][:, None] << 12 | codes[near])
    table = np.sort(np.concatenate(keys, axis=1), axis=1)
    first = np.ones(table.shape, bool)
    first[:, 1:] = table[:, 1:] != table[:, :-1]
    return table[first], np.nonzero(first)[0]


def _emit_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = batch.column("fingerprint").to_numpy(zero_copy_only=False)
        for i in range(0, len(prints), 2000):
            keys, of = joint_keys(prints[i:i + 2000].view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(prints[i:i + 2000][of])], ["key", "fingerprint"])


def _near(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.bitwise_count((x ^ y).astype(np.uint64)) <= MAX_BITS  # of a negative number it counts another's bits


def link_group(prints: np.ndarray, others: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Links that connect whatever is connected by near pairs, with one link for each newly reached member.

    Reached members are compared with those not reached yet, so no list of all pairs arises. With ``others``,
    only pairs across the two groups count.
    """
    sides = [prints, prints if others is None else others]
    left = [np.ones(len(prints), bool)] * 2 if others is None else [np.ones(len(x), bool) for x in sides]
    links = []
    for first in range(len(prints)):
        if not left[0][first]:
            continue
        left[0][first], todo = False, [(0, first)]
        while todo:
            side, i = todo.pop()
            other = 1 - side
            open_ = np.flatnonzero(left[other])
            found = open_[_near(sides[other][open_], sides[side][i])]
            left[other][found] = False
            links += [(int(sides[side][i]), int(x)) for x in sides[other][found]]
            todo += [(other, int(x)) for x in found]
    return links


class _Forest:
    """Drops links between fingerprints that this task has connected already."""

    def __init__(self):
        self.above: dict[int, int] = {}

    def root(self, x: int) -> int:
        above = self.above
        while (up := above.get(x, x)) != x:
            above[x] = x = above.get(up, up)
        return x

    def new(self, links) -> list[tuple[int, int]]:
        kept = []
        for a, b in links:
            x, y = self.root(a), self.root(b)
            if x != y:
                self.above[max(x, y)] = min(x, y)
                kept.append((a, b))
        return kept


def _link_keys(chunk: int):
    """Link the fingerprints of each key, whose rows arrive together.

    A key with more than ``chunk`` rows is linked within chunks here; its rows are passed on with the number of
    their chunk, to be compared across chunks by other tasks.
    """
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forest = _Forest()
        held, held_key, chunks = np.empty(0, np.int64), None, 0
        for batch in batches:
            keys = batch.column("key").to_numpy(zero_copy_only=False)
            prints = batch.column("fingerprint").to_numpy(zero_copy_only=False)
            if held_key is not None:
                keys = np.concatenate((np.full(len(held), held_key), keys))
                prints = np.concatenate((held, prints))
            cuts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
            sizes = np.diff(np.append(cuts, len(keys)))
            links, spilled = [], []
            small = np.repeat((sizes > 1) & (sizes <= 8), sizes)
            if chunks:  # the first key goes on from an earlier batch
                small[:sizes[0]] = False
            last = int(sizes[-1])
            small[len(keys) - last:] = False  # the last key may go on in the next batch
            for step in range(1, 8):
                same = np.flatnonzero(small[step:] & small[:-step] & (keys[step:] == keys[:-step]))
                same = same[_near(prints[same], prints[same + step])]
                links.append(np.stack((prints[same], prints[same + step]), axis=1))
            pairs = [tuple(x) for x in np.unique(np.concatenate(links), axis=0).tolist()]
            for i in np.flatnonzero((sizes[:-1] > 8) | ((np.arange(len(sizes) - 1) == 0) & (chunks > 0))):
                group = prints[cuts[i]:cuts[i] + sizes[i]]
                for at in range(0, len(group), chunk):
                    pairs += link_group(group[at:at + chunk])
                    if chunks or len(group) > chunk:
                        spilled.append((int(keys[cuts[i]]), chunks, group[at:at + chunk]))
                        chunks += 1
                chunks = 0
            if len(sizes) > 1:
                chunks = 0
            held, held_key = prints[len(prints) - last:], int(keys[-1])
            while len(held) > chunk:
                pairs += link_group(held[:chunk])
                spilled.append((held_key, chunks, held[:chunk]))
                held, chunks = held[chunk:], chunks + 1
            yield from _linked(forest.new(pairs), spilled)
        if held_key is not None:
            yield from _linked(forest.new(link_group(held)), [(held_key, chunks, held)] if chunks else [])
    return link


def _linked(pairs: list[tuple[int, int]], spilled: list[tuple[int, int, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    a = np.array([x[0] for x in pairs], np.int64)
    b = np.array([x[1] for x in pairs], np.int64)
    names = ["a", "b", "key", "chunk"]
    if len(a):
        nothing = pa.nulls(len(a), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), nothing, nothing], names)
    for key, number, prints in spilled:
        yield pa.RecordBatch.from_arrays(
            [pa.array(prints), pa.nulls(len(prints), pa.int64()), pa.array(np.full(len(prints), key)),
             pa.array(np.full(len(prints), number, np.int64))], names)


def _across_chunks(spilled: DataFrame) -> DataFrame:
    """Links between the chunks of keys with very many fingerprints; each pair of chunks is one group."""
    last = spilled.groupBy("key").agg(F.max("chunk").alias("last"))
    dealt = spilled.join(last, "key").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("last")))).where(
        "other != chunk").select(
        "key", "a", "chunk", F.least("chunk", "other").alias("low"), F.greatest("chunk", "other").alias("high"))

    def link(group: pa.Table) -> pa.Table:
        chunk, prints = group.column("chunk").to_numpy(), group.column("a").to_numpy()
        low = chunk == group.column("low")[0].as_py()
        pairs = link_group(prints[low], prints[~low])
        return pa.table({"a": pa.array([x[0] for x in pairs], pa.int64()), "b": pa.array([x[1] for x in pairs], pa.int64())})

    return dealt.groupBy("key", "low", "high").applyInArrow(link, "a bigint, b bigint")


def near_fingerprints(prints: DataFrame, chunk: int = 4096) -> DataFrame:
    """Links ``a, b`` between distinct fingerprints that differ in at most four bits.

    Not every near pair is listed, but every two fingerprints joined by a chain of near pairs are joined by a
    chain of these links. ``prints`` has a column ``fingerprint``.
    """
    keys = prints.select("fingerprint").distinct().mapInArrow(_emit_keys, "key bigint, fingerprint bigint")
    found = land(keys.repartition("key").sortWithinPartitions("key").mapInArrow(
        _link_keys(chunk), "a bigint, b bigint, key bigint, chunk bigint"), "fingerprint_links")
    links, spilled = found.where("key IS NULL").select("a", "b"), found.where("key IS NOT NULL")
    return links if spilled.isEmpty() else links.union(_across_chunks(spilled))


def near_duplicates(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` for every document.

    Documents whose fingerprints differ in at most four bits are linked; the component id is the smallest
    ``doc_id`` reachable over links, the document's own included. Texts without words share the fingerprint
    zero and so are linked. Repeated rows are returned as often as they occur.
    """
    prints = land(fingerprints(docs, shingle_words), "fingerprints")
    smallest = land(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")), "distinct_fingerprints")
    groups = connected_components(near_fingerprints(smallest)).withColumnRenamed("node", "fingerprint")
    grouped = land(smallest.join(groups, "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")), "grouped_fingerprints")
    firsts = land(grouped.groupBy("component").agg(F.min("doc_id").alias("component_id")), "first_documents")
    owners = land(grouped.join(firsts, "component").select("fingerprint", "component_id"), "components")
    return prints.join(owners, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """One row of each group of near duplicates: the one with the smallest ``doc_id``.

    Of rows that share this ``doc_id`` one stays. A row without a ``doc_id`` stays only if its group has no other
    kind, and then as the only one.
    """
    row = free_name(docs, "_row")
    rows = land(docs.withColumn(row, F.monotonically_increasing_id()), "numbered_documents")
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.col(row).alias("row"))
    groups = near_duplicates(rows.select(place.alias("doc_id"), "text"), shingle_words)
    firsts = groups.where("doc_id.row = component_id.row").select(F.col("doc_id.row").alias(row))
    return rows.join(firsts, row, "left_semi").select(*docs.columns)
