"""Finding and removing benchmark passages in training text.

The words of the benchmark items go into one suffix automaton, which recognises every sequence of words that
occurs in an item. Each training text streams through it once, while the length of the longest match ending
at each word is tracked. Only the automaton is sent to the tasks, and it is built from a bounded number of
words: a larger benchmark is handled in several passes over the documents.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from storepulse.llm.tables import free_name, land

#: Word characters are 0-9, a-z after lower-casing, and everything outside ASCII; the rest parts words.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or 48 <= b <= 57 or 97 <= b <= 122 else 32
                    for b in range(256))
_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
_RESULT = (StructType().add("n_words", "long")
           .add("spans", ArrayType(StructType().add("start", "integer").add("end", "integer")))
           .add("items", ArrayType(StringType())))


def words_of(text: str | None) -> list[bytes]:
    """The normalised words of a text."""
    return (text or "").encode().translate(_WORD_BYTES).split()


class PassageAutomaton:
    """A suffix automaton over the words of many items, which also knows the items of each window.

    A window is ``width`` consecutive words of an item, or all words of an item that has fewer.
    """

    def __init__(self, width: int):
        self.width = width
        self.vocabulary: dict[bytes, int] = {}
        self.steps: list[dict[int, int]] = [{}]
        self.longest, self.link = [0], [-1]
        self.windows: dict[int, dict[int, set[str]]] = defaultdict(lambda: defaultdict(set))
        self.shortest = width
        #: For each state the nearest one along the suffix links, itself included, at which a window ends.
        self.near: list[int] = []
        self._items: list[tuple[str | None, list[int], bool]] = []

    def add(self, item: str | None, words: list[bytes], whole: bool = True) -> None:
        """Add an item's words; ``whole`` is false for a piece of a longer item. An item without words is ignored."""
        if not words:
            return
        ids = [self.vocabulary.setdefault(w, len(self.vocabulary)) for w in words]
        last = 0
        for word in ids:
            last = self._extend(last, word)
        self._items.append((item, ids, whole))

    def _state(self, length: int, steps: dict[int, int], link: int) -> int:
        self.longest.append(length)
        self.steps.append(steps)
        self.link.append(link)
        return len(self.longest) - 1

    def _split(self, state: int, word: int) -> int:
        """The state reached from ``state`` by ``word``, split off if it also stands for longer sequences."""
        target = self.steps[state][word]
        if self.longest[target] == self.longest[state] + 1:
            return target
        copy = self._state(self.longest[state] + 1, dict(self.steps[target]), self.link[target])
        self.link[target] = copy
        while state >= 0 and self.steps[state].get(word) == target:
            self.steps[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if word in self.steps[last]:
            return self._split(last, word)
        new, state = self._state(self.longest[last] + 1, {}, 0), last
        while state >= 0 and word not in self.steps[state]:
            self.steps[state][word] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._split(state, word)
        return new

    def finish(self) -> "PassageAutomaton":
        """Note, at the state of each window, which items contain it. Call once, after the last item."""
        for item, ids, whole in self._items:
            size = min(self.width, len(ids)) if whole else self.width
            self.shortest = min(self.shortest, size)
            state = 0
            for i, word in enumerate(ids):
                state = self.steps[state][word]
                if i + 1 >= size:
                    state = self._of_length(state, size)
                    found = self.windows[state][size]
                    if item is not None:
                        found.add(item)
        self.windows = {s: {n: frozenset(x) for n, x in sizes.items()} for s, sizes in self.windows.items()}
        self.near = [0] * len(self.longest)
        for state in sorted(range(1, len(self.longest)), key=self.longest.__getitem__):
            self.near[state] = state if state in self.windows else self.near[self.link[state]]
        self._items = []
        return self

    def _of_length(self, state: int, length: int) -> int:
        """The state of the last ``length`` words of what ``state`` stands for."""
        while self.longest[self.link[state]] >= length:
            state = self.link[state]
        return state

    def match(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Word ranges covered by windows, merged and in order, and the items these windows belong to."""
        ids = np.fromiter(map(self.vocabulary.get, words, repeat(-1)), np.int64, len(words))
        edges = np.flatnonzero(np.diff(np.concatenate(([0], ids >= 0, [0]))))
        spans: list[tuple[int, int]] = []
        items: set[str] = set()
        for start, end in edges.reshape(-1, 2):
            if end - start >= self.shortest:
                self._run(ids[start:end].tolist(), int(start), spans, items)
        return spans, items

    def _run(self, ids: list[int], at: int, spans: list[tuple[int, int]], items: set[str]) -> None:
        """Follow a run of known words, which starts at word ``at`` of the text."""
        steps, longest, link, windows, near = self.steps, self.longest, self.link, self.windows, self.near
        state = length = 0
        for end, word in enumerate(ids, at + 1):
            while state and word not in steps[state]:
                state = link[state]
                length = longest[state]
            if word in steps[state]:
                state = steps[state][word]
                length += 1
            suffix = near[state]
            while suffix > 0 and length >= self.shortest:
                for size, names in windows[suffix].items():
                    if size <= length:
                        items |= names
                        start = end - size
                        while spans and spans[-1][1] >= start:
                            start = min(start, spans.pop()[0])
                        spans.append((start, end))
                suffix = near[link[suffix]]


def _automata(benchmark: DataFrame, width: int, max_words: int) -> Iterator[PassageAutomaton]:
    """Automata over the benchmark, each of at most ``max_words`` words; long items are cut with an overlap."""
    automaton, held = PassageAutomaton(width), 0
    for row in benchmark.select(F.col("item_id").cast("string").alias("item"), "text").toLocalIterator():
        words = words_of(row["text"])
        for i in range(0, max(len(words) - width + 1, min(len(words), 1)), max_words):
            piece = words[i:i + max_words + width - 1]
            if held and held + len(piece) > max_words:
                yield automaton.finish()
                automaton, held = PassageAutomaton(width), 0
            automaton.add(row["item"], piece, whole=len(words) < width)
            held += len(piece)
    yield automaton.finish()


def _matched(docs: DataFrame, automaton: PassageAutomaton) -> DataFrame:
    """``docs`` with the words, spans and items that one automaton finds."""
    shared = docs.sparkSession.sparkContext.broadcast(automaton)

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = shared.value
        for batch in batches:
            counts, spans, items = [], [], []
            for text in batch.column("text"):
                words = words_of(text.as_py())
                ranges, names = automaton.match(words)
                counts.append(len(words))
                spans.append([{"start": a, "end": b} for a, b in ranges])
                items.append(sorted(names))
            new = {"n_words": pa.array(counts, pa.int64()), "spans": pa.array(spans, _SPANS),
                   "items": pa.array(items, pa.list_(pa.string()))}
            yield pa.RecordBatch.from_pydict({c: batch.column(c) for c in batch.schema.names} | new)

    return docs.mapInArrow(match, StructType([*docs.schema.fields, *_RESULT.fields]))


def find_passages(docs: DataFrame, benchmark: DataFrame, width: int = 10, max_words: int = 200_000) -> DataFrame:
    """``docs`` with ``n_words``, ``spans`` (word ranges found in the benchmark) and ``items`` (their item ids).

    ``benchmark`` has ``item_id`` and ``text``. A match is any run of ``width`` consecutive words of an item, or
    a whole item that has fewer. A null text has no words. Items without words match nothing; items without an
    id mark words but aren't listed. Columns of ``docs`` that bear the new names are replaced.
    """
    automata = _automata(benchmark, width, max_words)
    found = _matched(docs.drop(*_RESULT.names), next(automata))
    for automaton in automata:
        before = found.withColumnsRenamed({"spans": "_spans", "items": "_items"}).drop("n_words")
        found = _matched(land(before, "passages"), automaton).withColumns({
            "spans": _merged(F.concat("_spans", "spans")),
            "items": F.array_sort(F.array_union("_items", "items"))}).drop("_spans", "_items")
    return found


def _merged(spans):
    """Join word ranges that overlap or touch."""
    def add(done, span):
        last = F.element_at(done, -1)
        longer = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        return F.when((F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["end"] >= span["start"]),
                      F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer))).otherwise(
                          F.concat(done, F.array(span)))

    return F.aggregate(F.array_sort(spans), F.slice(spans, 1, 0), add)


def cut_words(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` without the characters from the first to the last word of each range."""
    data = text.encode()
    places = [m.span() for m in re.finditer(rb"[^ ]+", data.translate(_WORD_BYTES))]
    kept, at = [], 0
    for start, end in spans:
        kept.append(data[at:places[start][0]])
        at = places[end - 1][1]
    return b"".join([*kept, data[at:]]).decode()


@F.udf(StringType())
def _cut(text, spans):
    return cut_words(text, [(s["start"], s["end"]) for s in spans]) if spans else text


def remove_passages(docs: DataFrame, benchmark: DataFrame, width: int = 10, max_span: int = 9,
                    max_share: float = 0.5, min_item: int = 5) -> DataFrame:
    """``docs`` with benchmark passages cut out of ``text``.

    A passage goes when it has more than ``max_span`` words, when it is a whole item of at least ``min_item`` words, or
    when passages make up more than ``max_share`` of the document's words. Shorter items are phrases that any text may
    contain, no evidence of copying, so they go only by that share. Documents without passages are returned unchanged.
    """
    own = {c: free_name(docs, f"_own_{c}") for c in _RESULT.names}
    found = find_passages(docs.withColumnsRenamed(own), benchmark, width)
    # Only whole items give passages of fewer than ``width`` words.
    covered = F.aggregate("spans", F.lit(0), lambda n, s: n + s["end"] - s["start"])
    gone = F.when(covered > max_share * F.col("n_words"), F.col("spans")).otherwise(
        F.filter("spans", lambda s: (s["end"] - s["start"] > max_span) | (s["end"] - s["start"]).between(min_item, width - 1)))
    cut = free_name(found, "_gone")
    found = found.withColumn(cut, gone)
    return found.select(*(
        _cut("text", cut).alias("text") if c == "text" else F.col(own.get(c, c)).alias(c) for c in docs.columns))
