"""Byte-level BPE over a corpus, encoding each distinct word once.

Texts are split into pre-tokens, each task numbers the words of a block of documents and keeps the documents
as positions in that numbering. The words go to tasks by their hash, so that every distinct word of the corpus
meets in one place and is encoded once, however often it occurs. The ids return to the blocks that asked for
them, where the documents are put together again by position. Words and positions travel compressed.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: The split pattern of the .tiktoken rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
_PARCEL = "route bigint, block bigint, bucket int, data binary"


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Token bytes and ids of a .tiktoken rank file; by default the one in the folder ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def _pack(*parts: bytes) -> bytes:
    """Several byte strings as one compressed one."""
    sizes = np.array([len(parts), *map(len, parts)], np.int64).tobytes()
    return zstandard.compress(sizes + b"".join(parts), 3)


def _unpack(data: bytes) -> list[bytes]:
    data = zstandard.decompress(data)
    n = int(np.frombuffer(data, np.int64, 1)[0])
    ends = np.cumsum(np.frombuffer(data, np.int64, n, 8)) + 8 * (n + 1)
    return [data[a:b] for a, b in zip([8 * (n + 1), *ends[:-1].tolist()], ends.tolist())]


def _lists(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The runs of ``values`` given by their starts and sizes, one after another."""
    before = np.cumsum(sizes) - sizes
    return values[np.repeat(starts - before, sizes) + np.arange(sizes.sum())]


def _ipc(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as out:
        out.write_table(table)
    return sink.getvalue().to_pybytes()


class _Block:
    """Documents as positions in a list of their distinct words."""

    def __init__(self):
        self.numbers: defaultdict[str, int] = defaultdict()
        self.numbers.default_factory = self.numbers.__len__
        self.ids, self.places, self.n_words = [], [], 0

    def add(self, doc_id: pa.Scalar, words: list[str]) -> None:
        self.ids.append(doc_id)
        self.places.append(np.fromiter(map(self.numbers.__getitem__, words), np.int32, len(words)))
        self.n_words += len(words)

    def parcels(self, number: int, buckets: int, id_type: pa.DataType) -> Iterator[tuple[int, int, int, bytes]]:
        """Route, block, bucket and content: words go to their bucket's route, documents (bucket -1) to their block's."""
        words: list[list[bytes]] = [[] for _ in range(buckets)]
        dealt = np.empty(len(self.numbers), np.int32)
        for i, word in enumerate(self.numbers):
            data = word.encode()
            dealt[i] = bucket = zlib.crc32(data) % buckets
            words[bucket].append(data)
        for bucket, own in enumerate(words):
            if own:
                yield -1 - bucket, number, bucket, _pack(np.fromiter(map(len, own), np.int32, len(own)).tobytes(), b"".join(own))
        ids = pa.table({"doc_id": pa.array([x.as_py() for x in self.ids], id_type)})
        sizes = np.fromiter(map(len, self.places), np.int64, len(self.places))
        yield number, number, -1, _pack(_ipc(ids), sizes.tobytes(), np.concatenate(self.places).tobytes(), dealt.tobytes())


def _split_texts(buckets: int, block_words: int):
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find, first = regex.compile(PATTERN).findall, TaskContext.get().partitionId() << 32
        block, id_type = _Block(), None
        for batch in batches:
            id_type = batch.schema.field("doc_id").type
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
                block.add(doc_id, find(text.as_py() or ""))
                if block.n_words >= block_words:
                    yield _parcels(block.parcels(first, buckets, id_type))
                    block, first = _Block(), first + 1
        if block.ids:
            yield _parcels(block.parcels(first, buckets, id_type))
    return split


def _parcels(rows) -> pa.RecordBatch:
    route, block, bucket, data = zip(*rows)
    return pa.RecordBatch.from_arrays(
        [pa.array(route, pa.int64()), pa.array(block, pa.int64()),
         pa.array(bucket, pa.int32()), pa.array(data, pa.binary())], ["route", "block", "bucket", "data"])


def _encode_words(shared):
    """Replace each bucket's words by their ids."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, known = encoding(shared.value), {}
        for batch in batches:
            for i in np.flatnonzero(batch.column("bucket").to_numpy() >= 0).tolist():
                route, block, bucket, data = (x[i].as_py() for x in batch.columns)
                sizes, text = _unpack(data)
                ends = np.cumsum(np.frombuffer(sizes, np.int32)).tolist()
                ids = []
                for start, end in zip([0, *ends], ends):
                    word = text[start:end]
                    if word not in known:
                        known[word] = np.array(encoder.encode_ordinary(word.decode()), np.uint32).tobytes()
                    ids.append(known[word])
                yield _parcels([(route, block, bucket, _pack(
                    np.fromiter(map(len, ids), np.int32, len(ids)).tobytes(), b"".join(ids)))])
    return encode


def _join_ids(key: tuple[pa.Scalar, ...], sent: pa.Table, encoded: pa.Table, schema: pa.Schema) -> pa.Table:
    """Put the documents of one block together from the ids of its words; the routes of words give nothing."""
    if key[0].as_py() < 0:
        return schema.empty_table()
    table, n_words, places, dealt = _unpack(sent.column("data")[0].as_py())
    by_bucket = dict(zip(encoded.column("bucket").to_pylist(), encoded.column("data").to_pylist()))
    n_words, places, dealt = (np.frombuffer(x, t) for x, t in ((n_words, np.int64), (places, np.int32), (dealt, np.int32)))
    found = [_unpack(by_bucket[x]) for x in sorted(by_bucket)]
    ids = np.frombuffer(b"".join(x[1] for x in found), np.uint32)
    in_buckets = np.frombuffer(b"".join(x[0] for x in found), np.int32) // 4
    order = np.argsort(dealt, kind="stable")
    sizes, starts = np.empty((2, len(dealt)), np.int64)
    sizes[order], starts[order] = in_buckets, np.cumsum(in_buckets) - in_buckets
    tokens, per_word = _lists(ids, starts[places], sizes[places]), np.concatenate(([0], np.cumsum(sizes[places])))
    ends = per_word[np.concatenate(([0], np.cumsum(n_words)))]
    offsets = pa.array((4 * ends).astype(np.int64))
    packed = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(n_words), [None, offsets.buffers()[1], pa.py_buffer(tokens.tobytes())])
    return pa.table({"doc_id": pa.ipc.open_stream(table).read_all().column("doc_id"),
                     "n_tokens": pa.array(np.diff(ends)), "token_ids": packed.cast(pa.binary())})


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], block_words: int = 2_000_000) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``token_ids`` of every text.

    Ids are little-endian unsigned 32-bit integers in one binary value, the usual form of training shards. No
    special tokens are used. A null or empty text has no tokens. Repeated rows are encoded one by one. A block of
    documents ends once it holds ``block_words`` words.
    """
    spark = docs.sparkSession
    buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    shared = spark.sparkContext.broadcast(ranks)
    result = StructType([docs.schema["doc_id"]]).add("n_tokens", "long").add("token_ids", "binary")
    schema = to_arrow_schema(result)
    parcels = docs.select("doc_id", "text").mapInArrow(_split_texts(buckets, block_words), _PARCEL)
    sent = parcels.repartition("route")  # written once and read by both sides below
    encoded = sent.mapInArrow(_encode_words(shared), _PARCEL)
    return sent.groupBy("route").cogroup(encoded.groupBy("block")).applyInArrow(
        lambda key, left, right: _join_ids(key, left, right, schema), result)


def decode_tokens(tokens: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``tokens`` with ``decoded``, the bytes that the ids in ``token_ids`` stand for.

    The vocabulary is a small table of bytes by id, held by every task.
    """
    shared = tokens.sparkSession.sparkContext.broadcast(ranks)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_id = {i: token for token, i in shared.value.items()}
        table = [by_id.get(i, b"") for i in range(max(by_id, default=0) + 1)]
        text = np.frombuffer(b"".join(table), np.uint8)
        sizes = np.fromiter(map(len, table), np.int64, len(table))
        starts = np.cumsum(sizes) - sizes
        for batch in batches:
            decoded = []
            for value in batch.column("token_ids"):
                ids = np.frombuffer(value.as_py() or b"", np.uint32)
                decoded.append(_lists(text, starts[ids], sizes[ids]).tobytes())
            yield pa.RecordBatch.from_pydict({c: batch.column(c) for c in batch.schema.names} | {
                "decoded": pa.array(decoded, pa.binary())})

    rows = tokens.drop("decoded")
    return rows.mapInArrow(decode, rows.withColumn("decoded", F.lit(None).cast("binary")).schema)
