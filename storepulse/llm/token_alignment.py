"""Aligning the tokens that two tokenizers make of the same text.

Both token sequences cover the same bytes, so two tokens belong together where their byte ranges overlap, and
the text falls into groups wherever both sequences end a token at the same byte. All documents of a batch are
merged in lockstep: one NumPy vector holds each document's place in both sequences, every step links the two
current tokens of each and moves on the one that ends first, and finished documents leave the vector.

How many documents link a pair of ids is counted over the whole corpus. Tasks send each pair once for a block of
documents, not once for a document, and get its total back, so a pair that every document holds stays cheap.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from storepulse.llm.byte_bpe import encoding
from storepulse.llm.tables import land

BYTE_LEVEL_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"
#: Texts are encoded and merged in batches of about so many characters.
_BATCH_CHARS = 500_000
#: A longer document takes part in the merge as several stretches of so many tokens.
_STRETCH = 512
_COUNTS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")


def byte_level_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a byte-level BPE vocabulary stored as JSON, without its special tokens.

    Such files write a byte that is no visible Latin-1 character as the next free character from U+0100 on.
    """
    with open(path, encoding="utf-8") as file:
        stored = json.load(file)
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(visible)]
    byte_of = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
    special = {x["content"] for x in stored["added_tokens"]}
    return {bytes(map(byte_of.__getitem__, token)): i for token, i in stored["model"]["vocab"].items() if token not in special}


def _piece_bytes(piece: str, is_byte: bool) -> bytes:
    return bytes([int(piece[3:5], 16)]) if is_byte else piece.replace("▁", " ").encode()


class Vocabulary:
    """The bytes of every token id in one array, with their sizes and decimal ids."""

    def __init__(self, tokens: list[bytes]):
        self.sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.text = np.frombuffer(b"".join(tokens), np.uint8)
        width = len(str(max(len(tokens) - 1, 0)))
        names = np.array([str(i).encode() for i in range(len(tokens))], f"S{width}")
        self.digits = names.view(np.uint8).reshape(-1, width)

    def joined(self, ids: np.ndarray) -> np.ndarray:
        """The bytes of all ``ids``, one after another."""
        sizes = self.sizes[ids]
        before = np.cumsum(sizes) - sizes
        return self.text[np.repeat(self.starts[ids] - before, sizes) + np.arange(sizes.sum())]


@dataclass
class TokenizerPair:
    """A byte-level BPE vocabulary (A) and a serialised piece model (B)."""

    ranks: dict[bytes, int]
    pieces: bytes

    def __getstate__(self) -> dict:
        return {"ranks": self.ranks, "pieces": self.pieces}

    @cached_property
    def encoder_a(self):
        return encoding(self.ranks)

    @cached_property
    def encoder_b(self):
        return sentencepiece.SentencePieceProcessor(model_proto=self.pieces)

    @cached_property
    def a(self) -> Vocabulary:
        by_id = {i: token for token, i in self.ranks.items()}
        return Vocabulary([by_id.get(i, b"") for i in range(max(by_id, default=0) + 1)])

    @cached_property
    def b(self) -> Vocabulary:
        model = self.encoder_b
        return Vocabulary([_piece_bytes(model.id_to_piece(i), model.is_byte(i)) for i in range(model.get_piece_size())])

    def encode(self, texts: list[str]) -> "Tokens":
        """Tokens of both kinds; a text has none if it is empty or if either kind doesn't give back its bytes."""
        spaced = [" " + x if x else "" for x in texts]
        found = []
        for vocabulary, ids in ((self.a, [self.encoder_a.encode_ordinary(x) for x in spaced]),
                                (self.b, self.encoder_b.encode(texts, num_threads=1) if texts else [])):
            n = np.fromiter(map(len, ids), np.int64, len(ids))
            found.append((vocabulary, np.fromiter(chain.from_iterable(ids), np.int64, n.sum()), n))
        data = [x.encode() for x in spaced]
        good = np.ones(len(texts), bool)
        for vocabulary, ids, n in found:
            good &= _gives_back(vocabulary, ids, n, data)
        (_, a, n_a), (_, b, n_b) = found
        return Tokens(a[np.repeat(good, n_a)], n_a * good, b[np.repeat(good, n_b)], n_b * good)


def _gives_back(vocabulary: Vocabulary, ids: np.ndarray, n: np.ndarray, data: list[bytes]) -> np.ndarray:
    """Which texts are equal to the joined bytes of their tokens."""
    ends = np.concatenate(([0], np.cumsum(vocabulary.sizes[ids])))[np.cumsum(n)].tolist()
    joined = vocabulary.joined(ids).tobytes()
    return np.fromiter((joined[i:j] == text for i, j, text in zip([0, *ends], ends, data)), bool, len(data))


class Tokens(NamedTuple):
    """Token ids of several documents by both tokenizers, with the number of ids per document."""

    a: np.ndarray
    n_a: np.ndarray
    b: np.ndarray
    n_b: np.ndarray

    def pack(self) -> bytes:
        sizes = np.array([len(self.n_a), len(self.a), len(self.b)], np.int64).tobytes()
        return zstandard.compress(sizes + b"".join(x.astype(np.uint32).tobytes() for x in (self.n_a, self.n_b, self.a, self.b)), 3)

    @classmethod
    def unpack(cls, data: bytes) -> "Tokens":
        data = zstandard.decompress(data)
        n, n_a, n_b = np.frombuffer(data, np.int64, 3).tolist()
        values = np.frombuffer(data, np.uint32, offset=24).astype(np.int64)
        sizes_a, sizes_b, a, b = np.split(values, np.cumsum([n, n, n_a]))
        return cls(a, sizes_a, b, sizes_b)


class Alignment(NamedTuple):
    """Positions of linked tokens in A and B, and of the last tokens of each group."""

    link_a: np.ndarray
    link_b: np.ndarray
    cut_a: np.ndarray
    cut_b: np.ndarray


def merge(tokens: Tokens, pair: TokenizerPair, stretch: int = _STRETCH) -> Alignment:
    """Link the overlapping tokens of all documents, one link a document and step."""
    end_a, end_b = np.cumsum(pair.a.sizes[tokens.a]), np.cumsum(pair.b.sizes[tokens.b])
    ends = np.cumsum(tokens.n_a)
    parts = -(-tokens.n_a // stretch)
    at = np.repeat(ends - tokens.n_a - stretch * (np.cumsum(parts) - parts), parts) + stretch * np.arange(parts.sum())
    stop = np.minimum(at + stretch, np.repeat(ends, parts))
    # The first token of B that reaches into the stretch may have begun before it.
    other = np.searchsorted(end_b, end_a[at] - pair.a.sizes[tokens.a[at]], side="right")
    links, cuts = [], []
    while len(at):
        a_ends, b_ends = end_a[at], end_b[other]
        links.append((at, other))
        both = a_ends == b_ends
        cuts.append((at[both], other[both]))
        at, other = at + (a_ends <= b_ends), other + (b_ends <= a_ends)
        going = at < stop
        if not going.all():
            at, other, stop = at[going], other[going], stop[going]
    found = [np.concatenate([x[i] for x in some]) if some else np.empty(0, np.int64) for some in (links, cuts) for i in (0, 1)]
    found[2:] = np.sort(found[2]), np.sort(found[3])
    return Alignment(*found)


def _documents_of(positions: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return np.repeat(np.arange(len(sizes)), sizes)[positions]


def write_groups(tokens: Tokens, cuts: Alignment, pair: TokenizerPair) -> list[bytes]:
    """Each document's groups as text, like ``1,2|7;3|8,9``: ids of A, a bar, ids of B; groups end at a semicolon."""
    n_a, n_b = len(tokens.a), len(tokens.b)
    last_a, last_b = np.zeros(n_a, bool), np.zeros(n_b, bool)
    last_a[cuts.cut_a] = last_b[cuts.cut_b] = True
    before_b = np.concatenate(([0], cuts.cut_b + 1))[np.cumsum(last_a) - last_a]  # tokens of B in earlier groups
    through_a = (cuts.cut_a + 1)[np.cumsum(last_b) - last_b]  # tokens of A up to the end of the own group
    width = max(pair.a.digits.shape[1], pair.b.digits.shape[1])
    out = np.zeros((n_a + n_b, width + 1), np.uint8)
    for places, vocabulary, ids, last, mark in ((np.arange(n_a) + before_b, pair.a, tokens.a, last_a, "|"),
                                                (np.arange(n_b) + through_a, pair.b, tokens.b, last_b, ";")):
        out[places, :vocabulary.digits.shape[1]] = vocabulary.digits[ids]
        out[places, -1] = np.where(last, ord(mark), ord(","))
    sizes = np.cumsum(np.concatenate(([0], np.count_nonzero(out, axis=1))))
    text, ends = out[out != 0].tobytes(), sizes[np.cumsum(tokens.n_a + tokens.n_b)].tolist()
    return [text[i:max(j - 1, i)] for i, j in zip([0, *ends], ends)]


def _distinct_links(tokens: Tokens, found: Alignment, pair: TokenizerPair) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, id pair and number of links of every pair that a document links."""
    n_pairs = len(pair.a.sizes) * len(pair.b.sizes)
    codes = tokens.a[found.link_a] * len(pair.b.sizes) + tokens.b[found.link_b]
    keys, times = np.unique(_documents_of(found.link_a, tokens.n_a) * n_pairs + codes, return_counts=True)
    return keys // n_pairs, keys % n_pairs, times


def _batches(column: pa.Array, ids: pa.Array) -> Iterator[tuple[list, list[str]]]:
    """Ids and texts in batches of about ``_BATCH_CHARS``."""
    keys, texts, held = [], [], 0
    for key, text in zip(ids, column):
        keys.append(key.as_py())
        texts.append(text.as_py() or "")
        held += len(texts[-1])
        if held >= _BATCH_CHARS:
            yield keys, texts
            keys, texts, held = [], [], 0
    if keys:
        yield keys, texts


_BLOCK = "block bigint, doc_ids binary, tokens array<binary>, pairs array<bigint>, held array<int>"


class _Block:
    """Documents encoded so far, and the pairs that each of them links."""

    def __init__(self, number: int, id_type: pa.DataType):
        self.number, self.id_type = number, id_type
        self.ids, self.tokens, self.pairs, self.n_tokens = [], [], [], 0

    def add(self, ids: list, tokens: Tokens, pairs: np.ndarray) -> None:
        self.ids += ids
        self.tokens.append(tokens.pack())
        self.pairs.append(pairs)
        self.n_tokens += len(tokens.a)

    def row(self) -> pa.RecordBatch:
        ids = pa.record_batch([pa.array(self.ids, self.id_type)], ["doc_id"])
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, ids.schema) as out:
            out.write_batch(ids)
        pairs, held = np.unique(np.concatenate(self.pairs), return_counts=True)
        return pa.RecordBatch.from_arrays(
            [pa.array([self.number]), pa.array([sink.getvalue().to_pybytes()], pa.binary()),
             pa.array([self.tokens], pa.list_(pa.binary())), pa.array([pairs], pa.list_(pa.int64())),
             pa.array([held.astype(np.int32)], pa.list_(pa.int32()))], ["block", "doc_ids", "tokens", "pairs", "held"])


def _encode(shared, block_tokens: int):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, number, block = shared.value, TaskContext.get().partitionId() << 32, None
        for batch in batches:
            for ids, texts in _batches(batch.column("text"), batch.column("doc_id")):
                block = block or _Block(number, batch.schema.field("doc_id").type)
                tokens = pair.encode(texts)
                block.add(ids, tokens, _distinct_links(tokens, merge(tokens, pair), pair)[1])
                if block.n_tokens >= block_tokens:
                    yield block.row()
                    block, number = None, number + 1
        if block:
            yield block.row()
    return encode


def _report(shared, schema: pa.Schema):
    """The rows of one block's documents, given the corpus-wide count of each of its pairs."""
    def report(sent: pa.Table, totals: pa.Table) -> pa.Table:
        pair, rows = shared.value, []
        codes = totals.column("pair").to_numpy()
        order = np.argsort(codes)
        codes, n, best = codes[order], totals.column("n").to_numpy()[order], totals.column("best").to_numpy()[order]
        for ids, tokens in zip(sent.column("doc_ids"), sent.column("tokens")):
            columns = []
            for packed in tokens:
                own = Tokens.unpack(packed.as_py())
                found = merge(own, pair)
                doc, code, times = _distinct_links(own, found, pair)
                at, docs = np.searchsorted(codes, code), len(own.n_a)
                sums = [np.zeros(docs, np.int64) for _ in range(3)]
                for total, weight in zip(sums, (1, best[at], n[at])):
                    np.add.at(total, doc, times * weight)
                groups = np.bincount(_documents_of(found.cut_a, own.n_a), minlength=docs)
                columns.append((own.n_a, own.n_b, groups, *sums, write_groups(own, found, pair)))
            values = [np.concatenate(x) for x in list(zip(*columns))[:-1]]
            texts = list(chain.from_iterable(x[-1] for x in columns))
            ids = pa.ipc.open_stream(ids.as_py()).read_all().column("doc_id")
            rows.append(pa.table([ids, *map(pa.array, values), pa.array(texts, pa.binary()).cast(pa.string())], schema=schema))
        return pa.concat_tables(rows) if rows else schema.empty_table()
    return report


def read_tokenizers(byte_level: str | None = None, pieces: str | None = None) -> TokenizerPair:
    """Read both tokenizers' files, by default from the folder ``TOKENIZER_DIR``."""
    with open(pieces or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_FILE), "rb") as model:
        return TokenizerPair(byte_level_ranks(byte_level or os.path.join(os.environ["TOKENIZER_DIR"], BYTE_LEVEL_FILE)), model.read())


def align_tokens(docs: DataFrame, tokenizers: TokenizerPair, block_tokens: int = 1_000_000) -> DataFrame:
    """How the tokens of both tokenizers lie over each other in every document.

    The byte-level tokenizer A reads a space and the text, as the piece model B puts a space before it. Returns for
    each row of ``docs`` its ``doc_id`` and

    * ``n_a``, ``n_b``, ``n_groups``, ``n_links``: tokens of A and B, groups, and pairs of overlapping tokens;
    * ``n_best``: links whose ids no other partner of the A id beats in the number of documents that link them;
    * ``count_sum``: that number, summed over the links;
    * ``groups``: the ids of each group as text, see ``write_groups``.

    A text that is null or empty, or that the tokens of A or B don't give back byte by byte, has no tokens: its
    numbers are zero and its groups empty. Repeated rows count as documents of their own. A task holds one block of
    documents at a time, which ends once they have ``block_tokens`` tokens of A.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(tokenizers)
    blocks = land(docs.select("doc_id", "text").mapInArrow(_encode(shared, block_tokens), _BLOCK), "aligned_blocks")
    asked = blocks.select("block", F.inline(F.arrays_zip("pairs", "held"))).withColumnRenamed("pairs", "pair")
    totals = asked.groupBy("pair").agg(F.sum("held").alias("n"))
    by_a = totals.withColumn("a", F.expr(f"pair div {len(tokenizers.b.sizes)}"))
    highest = F.broadcast(by_a.groupBy("a").agg(F.max("n").alias("highest")))  # at most one row for each id of A
    rated = by_a.join(highest, "a").select("pair", "n", (F.col("n") == F.col("highest")).cast("bigint").alias("best"))
    answered = asked.select(F.col("block").alias("asking"), "pair").join(rated, "pair")
    result = StructType([docs.schema["doc_id"]])
    for name in _COUNTS:
        result = result.add(name, "long")
    result = result.add("groups", "string")
    return blocks.select("block", "doc_ids", "tokens").groupBy("block").cogroup(answered.groupBy("asking")).applyInArrow(
        _report(shared, to_arrow_schema(result)), result)
