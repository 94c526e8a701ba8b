"""Token counts that follow edits without counting a document again.

A document is kept as the leaves of a segment tree. Each leaf holds a piece of text that starts and ends where
two pre-tokens meet, and every node above sums the characters and tokens below it. An edit finds its leaves by
walking down the tree, splits only them and the words next to them anew, and updates the sums above them. Between
runs a tree is two columns beside the text: the length and the token count of each pre-token.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StructType

from storepulse.llm.byte_bpe import PATTERN, encoding

LEAF_WORDS = 64
#: What a pre-token is can depend on the text up to the start of the second one after it.
CONTEXT_WORDS = 3
_COUNTS = (StructType().add("n_tokens_before", "long").add("n_tokens", "long").add("n_edits", "integer")
           .add("n_tokens_encoded", "long"))
_TREE = (StructType().add("text", "string").add("word_chars", ArrayType(IntegerType()))
         .add("word_tokens", ArrayType(IntegerType())))


class TokenTree:
    """A text with its token count, which edits keep up to date.

    ``count`` gives the number of tokens of a pre-token. ``encoded`` is how many tokens have been counted so far.
    ``stored`` holds the length and the token count of each pre-token, if they are known already.
    """

    def __init__(self, text: str, split: Callable[[str], list[str]], count: Callable[[str], int],
                 stored: tuple[Sequence[int], Sequence[int]] | None = None):
        self._split, self._count, self.encoded = split, count, 0
        if stored is None:
            words = split(text)
            self._build(words, self._encode(words))
        else:
            ends = list(accumulate(stored[0], initial=0))
            self._build([text[i:j] for i, j in zip(ends, ends[1:])], list(stored[1]))

    def _build(self, words: list[str], sizes: list[int]) -> None:
        """Make leaves of equal size and the sums above them."""
        starts = range(0, len(words), LEAF_WORDS)
        self.leaves, self.sizes = ([x[i:i + LEAF_WORDS] for i in starts] or [[]] for x in (words, sizes))
        self.width = 1 << (len(self.leaves) - 1).bit_length()
        for leaves in (self.leaves, self.sizes):
            leaves += [[] for _ in range(self.width - len(leaves))]
        self.chars = [0] * self.width + [sum(map(len, leaf)) for leaf in self.leaves]
        self.tokens = [0] * self.width + [sum(leaf) for leaf in self.sizes]
        for node in range(self.width - 1, 0, -1):
            self._sum(node)

    def _encode(self, words: list[str]) -> list[int]:
        sizes = [self._count(word) for word in words]
        self.encoded += sum(sizes)
        return sizes

    @property
    def stored(self) -> tuple[list[int], list[int]]:
        """What a later tree of this text needs so as not to count it again."""
        return [len(word) for leaf in self.leaves for word in leaf], [n for leaf in self.sizes for n in leaf]

    @property
    def n_tokens(self) -> int:
        return self.tokens[1]

    @property
    def text(self) -> str:
        return "".join(map("".join, self.leaves))

    def _sum(self, node: int) -> None:
        self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
        self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]

    def _set(self, i: int, words: list[str]) -> None:
        self.leaves[i], self.sizes[i] = words, self._encode(words)
        node = self.width + i
        self.chars[node], self.tokens[node] = sum(map(len, words)), sum(self.sizes[i])
        while node := node // 2:
            self._sum(node)

    def _find(self, place: int) -> tuple[int, int]:
        """The leaf that holds the character at ``place``, or the last one, and where the leaf starts."""
        node, start = 1, 0
        while node < self.width:
            node *= 2
            if place >= start + self.chars[node] and self.chars[node + 1]:
                start += self.chars[node]
                node += 1
        return node - self.width, start

    def edit(self, start: int, length: int, insert: str) -> None:
        """Replace ``length`` characters from ``start`` on by ``insert``. Places outside the text are moved into it."""
        start = min(max(start, 0), self.chars[1])
        end = min(start + max(length, 0), self.chars[1])
        first, at = self._find(start)
        last, _ = self._find(max(end - 1, start))
        while first and self._words_before(first, start - at) < CONTEXT_WORDS:
            first -= 1
            at -= self.chars[self.width + first]
        old = "".join(map("".join, self.leaves[first:last + 1]))
        text = old[:start - at] + insert + old[end - at:]
        words, last = self._resume(text, last)
        share = max(LEAF_WORDS, -(-len(words) // (last - first + 1)))
        for i in range(first, last + 1):
            new = words[(i - first) * share:(i - first + 1) * share]
            if new != self.leaves[i]:
                self._set(i, new)
        if share > 4 * LEAF_WORDS:
            self._build([word for leaf in self.leaves for word in leaf], [n for leaf in self.sizes for n in leaf])

    def _words_before(self, leaf: int, chars: int) -> int:
        """How many words of a leaf end within its first ``chars`` characters."""
        n = 0
        for word in self.leaves[leaf]:
            chars -= len(word)
            if chars < 0:
                break
            n += 1
        return n

    def _resume(self, text: str, last: int) -> tuple[list[str], int]:
        """Split ``text``, taking in further leaves until a word ends where one ended before the edit."""
        while True:
            follow, after = [], last + 1
            while after < self.width and len(follow) < CONTEXT_WORDS:
                follow += self.leaves[after]
                after += 1
            place, words = 0, []
            for word in self._split(text + "".join(follow)):
                if place >= len(text):
                    break
                words.append(word)
                place += len(word)
            if place == len(text):
                return words, last
            last += 1
            text += "".join(self.leaves[last])


def _edited(docs: DataFrame, ranks: dict[bytes, int], with_trees: bool) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    stored = [c for c in _TREE.names[1:] if c in docs.columns]
    rows = docs.select("doc_id", "text", "edits", *(stored if len(stored) == 2 else ()))
    schema = StructType([rows.schema["doc_id"], *(_TREE.fields if with_trees else ()), *_COUNTS.fields])
    numbers = pa.list_(pa.int32())
    types = [*((pa.string(), numbers, numbers) if with_trees else ()), pa.int64(), pa.int64(), pa.int32(), pa.int64()]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, split, known = encoding(shared.value), regex.compile(PATTERN).findall, {}

        def tokens(word: str) -> int:
            n = known.get(word)
            if n is None:
                if len(known) > 500_000:
                    known.clear()
                n = known[word] = len(encoder.encode_ordinary(word))
            return n

        def edited(text: pa.Scalar, edits: pa.Scalar, *tree: pa.Scalar) -> tuple:
            kept = tuple(x.values.to_pylist() for x in tree) if tree and all(x.is_valid for x in tree) else None
            now, wanted = TokenTree(text.as_py() or "", split, tokens, kept), [x for x in edits.as_py() or () if x]
            before = now.n_tokens
            if kept is None:
                now.encoded = 0
            for x in wanted:
                now.edit(x["start"] or 0, x["length"] or 0, x["insert"] or "")
            counts = before, now.n_tokens, len(wanted), now.encoded
            return (now.text, *(np.array(x, np.int32) for x in now.stored), *counts) if with_trees else counts

        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                made = [edited(*row) for row in zip(*part.columns[1:])]
                yield pa.RecordBatch.from_arrays([part.column(0), *map(pa.array, zip(*made), types)], schema.names)

    return rows.mapInArrow(count, schema)


def count_after_edits(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Token counts of every text before and after its edits.

    ``docs`` has ``doc_id``, ``text`` and ``edits``, an array of ``start, length, insert`` applied in order; each
    place refers to the text as the earlier edits left it. Returned are ``doc_id``, ``n_tokens_before``,
    ``n_tokens``, ``n_edits`` and ``n_tokens_encoded``, the tokens counted anew for the edits. A null text is empty;
    null edits, or null parts of one, change nothing. Rows with the columns of a stored tree, as :func:`update_trees`
    returns them, are not encoded as a whole.
    """
    return _edited(docs, ranks, with_trees=False)


def update_trees(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """As :func:`count_after_edits`, with the edited ``text`` and its tree: ``word_chars`` and ``word_tokens``.

    Write the result as a table, join later edits to it by ``doc_id`` and call this again: only what these edits touch
    is encoded. A row whose tree is null, such as a new document, gets one.
    """
    return _edited(docs, ranks, with_trees=True)
