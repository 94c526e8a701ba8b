"""Slow, plain versions of the text operators, which the tests compare Spark's results with."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import xxhash

SPACE = " \t\n\v\f\r"


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def signals(text: str | None, width: int = 8) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines, words in repeated runs."""
    text, own = text or "", words(text)
    lines = [x for x in text.split("\n") if words(x)]
    runs = [tuple(own[i:i + width]) for i in range(len(own) - width + 1)]
    often = Counter(runs)
    covered = {j for i, x in enumerate(runs) if often[x] > 1 for j in range(i, i + width)}
    return (len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text)),
            sum(x in lines[:i] for i, x in enumerate(lines)), len(covered))


def dedup_lines(texts: dict[int, str | None], min_docs: int) -> dict[int, tuple[int, int, str]]:
    """Lines, dropped lines and the text that stays, by document."""
    def key(line: str) -> str:
        return lower(line.strip(SPACE))

    found = defaultdict(set)
    for doc, text in texts.items():
        for line in (text or "").split("\n"):
            found[key(line)].add(doc)
    out = {}
    for doc, text in texts.items():
        lines = (text or "").split("\n")
        kept = [x for x in lines if not key(x) or len(found[key(x)]) < min_docs]
        out[doc] = len(lines), len(lines) - len(kept), "\n".join(kept)
    return out


def fingerprint(text: str | None, size: int = 4) -> int:
    own = words(lower(text or ""))
    runs = [own[i:i + size] for i in range(max(len(own) - size + 1, 1))] if own else []
    hashes = [xxhash.xxh64_intdigest(" ".join(x).encode(), 42) for x in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(nodes: list, near) -> dict:
    """For each node the smallest one reachable over near pairs."""
    above = {x: x for x in nodes}

    def root(x):
        while above[x] != x:
            x = above[x]
        return x

    for i, a in enumerate(nodes):
        for b in nodes[:i]:
            if near(a, b):
                x, y = root(a), root(b)
                above[max(x, y)] = min(x, y)
    return {x: root(x) for x in nodes}


def overlap(text: str | None, items: dict[object, str | None], width: int = 10) -> tuple[int, set[int], set]:
    """Words, places of words inside benchmark windows, and the items whose windows occur."""
    def parts(value: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(value or ""))

    own, hit, found = parts(text), set(), set()
    for item, value in items.items():
        theirs = parts(value)
        size = min(width, len(theirs))
        windows = {tuple(theirs[i:i + size]) for i in range(len(theirs) - size + 1)} if theirs else set()
        for i in range(len(own) - size + 1 if windows else 0):
            if tuple(own[i:i + size]) in windows:
                hit |= set(range(i, i + size))
                found.add(item)
    return len(own), hit, found
