"""Quality rules, line dedup, near duplicates and decontamination against their plain versions.

The texts are made up for these tests.
"""

from __future__ import annotations

import random
import time

import numpy as np
import pytest

from storepulse.llm import components, decontaminate, host_quality, line_dedup, simhash
from tests.llm import plain

SCHEMA = "doc_id long, text string, source string, n_words string, items int"
COMMON = "Buy now;  all rights RESERVED"


def _text(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice("the of and 7 über naïve ĉe x1 Stone river İs a-b cloud # | walk".split()) + str(rng.randrange(40))
                    for _ in range(n)).replace("3 ", "3\n")


def _texts() -> dict[int, str | None]:
    rng = random.Random(5)
    texts: dict[int, str | None] = {i: _text(rng, rng.choice([1, 3, 4, 9, 60, 200])) for i in range(60)}
    for i in range(60, 75):  # copies with one word changed, all sharing a line
        words = texts[5 + i % 2].split(" ")
        words[i % len(words)] = f"other{i}"
        texts[i] = " ".join(words) + f"\n\t {COMMON.upper() if i % 3 else COMMON} \n" + "tail " * (i % 5)
    texts |= {80: None, 81: "", 82: "\n\n", 83: " \t\x0b", 84: "A", 85: "a", 86: "x y " * 40, 87: "word " * 20_000, 88: texts[7],
              89: texts[7], 90: "\x1c\x85   same\nsame\nSame\n", 91: "line\r\nline\r\nend"}
    return texts


@pytest.fixture(scope="module")
def texts():
    return _texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(k, v, f"host{k % 4}" if k % 5 else None, "own", 1) for k, v in texts.items()], SCHEMA)


def test_signals_equal_plain_counts(docs, texts):
    got = {r.doc_id: tuple(r)[2:7] for r in host_quality.text_signals(docs).collect()}
    assert got == {k: plain.signals(v) for k, v in texts.items()}


def test_quality_rules_drop_failing_documents_and_hosts(spark):
    good, bad = " ".join(f"w{i}" for i in range(30)), "too short"
    rows = [(i, bad if i < 90 else good, "bad.example") for i in range(100)]
    rows += [(200 + i, good, f"good{i % 7}.example") for i in range(300)] + [(900, good, None), (901, bad, "new.example"),
                                                                            (902, good, "new.example"), (903, None, None)]
    out = {r.doc_id: r for r in host_quality.quality_rules(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert len(out) == len(rows)
    assert not any(out[i].kept for i in range(100)) and not out[95].base_failed
    assert all(out[200 + i].kept for i in range(300)) and out[900].kept and not out[903].kept
    assert not out[901].kept and out[902].kept, "one failure in two documents is no verdict on the host"


def test_shared_lines_go_everywhere(docs, texts):
    out = line_dedup.drop_shared_lines(docs, min_docs=10)
    assert out.columns == [*docs.columns, "n_lines", "n_dropped"]
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in out.collect()} == plain.dedup_lines(texts, 10)
    assert out.where("n_dropped > 0").count() >= 15


def test_repeated_rows_count_as_one_document(spark):
    rows = [(1, "a\nsame", "x")] * 12 + [(2, "b\nsame", "y"), (None, "same", "z"), (None, "same", "z")]
    out = line_dedup.drop_shared_lines(spark.createDataFrame(rows, "doc_id long, text string, source string"), min_docs=4)
    assert out.count() == len(rows) and out.where("n_dropped > 0").isEmpty()


def test_near_duplicates_equal_all_pairs(docs, texts):
    prints = {k: plain.fingerprint(v) for k, v in texts.items()}
    expected = plain.components(sorted(texts), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    got = simhash.near_duplicates(docs).collect()
    assert {r.doc_id: r.fingerprint % 2**64 for r in got} == prints
    assert {r.doc_id: r.component_id for r in got} == expected
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(expected.values()))


def _flipped(rng: random.Random, value: int, n: int) -> int:
    for bit in rng.sample(range(64), n):
        value ^= 1 << bit
    return value


def test_close_fingerprints_share_a_key():
    rng = random.Random(1)
    first = [rng.getrandbits(64) for _ in range(4000)]
    second = [_flipped(rng, x, i % 5) for i, x in enumerate(first)]
    keys, of = simhash.joint_keys(np.array(first + second, np.uint64))
    sets = [set() for _ in range(8000)]
    for key, i in zip(keys.tolist(), of.tolist()):
        sets[i].add(key)
    assert all(sets[i] & sets[4000 + i] for i in range(4000))


@pytest.mark.parametrize("chunk", [4096, 5])
def test_links_join_what_near_pairs_join(spark, chunk):
    rng = random.Random(2)
    values = {rng.getrandbits(64) for _ in range(200)}
    for centre in list(values)[:4]:
        values |= {_flipped(rng, centre, rng.randrange(1, 5)) for _ in range(60)}
    signed = [x - 2**64 if x >= 2**63 else x for x in sorted(values)]
    links = simhash.near_fingerprints(spark.createDataFrame([(x,) for x in signed], "fingerprint long"), chunk).collect()
    assert all((a ^ b) % 2**64 == (a % 2**64) ^ (b % 2**64) and ((a ^ b) % 2**64).bit_count() <= 4 for a, b in links)
    linked = {frozenset(x) for x in links}
    near = plain.components(signed, lambda a, b: ((a ^ b) % 2**64).bit_count() <= 4)
    assert plain.components(signed, lambda a, b: frozenset((a, b)) in linked) == near


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(300, 400)] + [(5, 5), (None, 3), (3, None), (9, 8), (8, 9)]
    got = {r.node: r.component for r in components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 100 for i in range(100, 161)}, **{i: 7 for i in [7, *range(300, 400)]}, 5: 5, 8: 8, 9: 8}


def _items(texts) -> dict[int, str | None]:
    own = texts[2] if len(texts[2].split()) > 30 else max((x for x in texts.values() if x and len(x) < 5000), key=len)
    return {1: own.upper()[:300], 10: "stone, RIVER stone", 2: None, 3: "!!", 11: "x y " * 12, 4: own[100:700], 12: "Word", 5: own[100:700]}


@pytest.mark.parametrize("max_words", [200_000, 25])
def test_passages_equal_plain_search(spark, docs, texts, max_words):
    items = _items(texts)
    bench = spark.createDataFrame(list(items.items()), "item_id long, text string")
    got = decontaminate.find_passages(docs, bench, width=6, max_words=max_words).collect()
    hits = 0
    for r in got:
        n, places, found = plain.overlap(texts[r.doc_id], items, 6)
        assert (r.n_words, {i for s in r.spans for i in range(s.start, s.end)}) == (n, places)
        assert r["items"] == sorted(map(str, found)) and all(a.end < b.start for a, b in zip(r.spans, r.spans[1:]))
        hits += bool(found)
    assert len(got) == len(texts) and 1 < hits < len(texts)


def test_passages_are_cut_out(spark):
    passage = "One two three four five six seven eight nine ten eleven"
    rows = [(1, f"Éa before, {passage.upper()}! After", 3), (2, "clean text", 4), (3, None, 5), (4, "a b " + passage, 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, items int")
    bench = spark.createDataFrame([(1, passage), (2, "clean")], "item_id long, text string")
    out = {r.doc_id: r for r in decontaminate.remove_passages(docs, bench).collect()}
    assert [out[i].text for i in (1, 2, 3, 4)] == ["Éa before, ! After", "clean text", None, "a b "]
    assert [out[i]["items"] for i in (1, 2, 3, 4)] == [3, 4, 5, 6]


def test_short_items_found_whole_are_cut_out(spark):
    words = [f"w{i}" for i in range(200)]
    item = "What is seven times six? Answer"
    docs = spark.createDataFrame([(1, " ".join([*words[:90], item, *words[90:]])), (2, " ".join([*words, "What is seven"]))], "doc_id long, text string")
    bench = spark.createDataFrame([(1, item), (2, "w5")], "item_id long, text string")
    out = {r.doc_id: r.text.split() for r in decontaminate.remove_passages(docs, bench).collect()}
    assert out == {1: words, 2: [*words, "What", "is", "seven"]}


def test_common_phrases_stay(spark):
    """A benchmark item of two common words takes nothing out of an ordinary text."""
    docs = spark.createDataFrame([(1, "Yesterday the cat sat on a wall, and the cat slept there all day long.")], "doc_id long, text string")
    bench = spark.createDataFrame([(1, "the cat"), (2, "all day long")], "item_id long, text string")
    assert decontaminate.remove_passages(docs, bench).collect() == docs.collect()


def test_an_item_of_one_repeated_word_is_matched_fast():
    automaton = decontaminate.PassageAutomaton(10)
    automaton.add("long", [b"so"] * 20_000)
    automaton.add("short", [b"so"] * 4)
    start = time.perf_counter()
    spans, items = automaton.finish().match([b"so"] * 20_000 + [b"no"] + [b"so"] * 5)
    assert spans == [(0, 20_000), (20_001, 20_006)] and items == {"long", "short"}
    assert time.perf_counter() - start < 5


def test_inner_column_names_may_occur_in_the_input(spark):
    names = ["_kept", "_doc_key", "_shared_lines", "_row", "_gone", "_own_spans", "spans"]
    docs = spark.createDataFrame([(i, f"line {i}\nshared", *names) for i in range(12)], ["doc_id", "text", *names])
    bench = spark.createDataFrame([(1, "line 3 shared")], "item_id long, text string")
    for out in (line_dedup.drop_shared_lines(docs), simhash.drop_near_duplicates(docs), decontaminate.remove_passages(docs, bench)):
        assert out.select(names).distinct().collect() == [tuple(names)]


def test_one_row_of_each_group_stays(spark):
    rng = random.Random(3)
    a, b, c, d = (_text(rng, 80) for _ in range(4))
    rows = [(1, a), (1, a), (2, a), (3, b), (None, b), (None, c), (None, c), (None, d), (1, d)]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, kept.collect()), key=repr) == sorted([(1, a), (3, b), (None, c), (1, d)], key=repr)


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    bench = spark.createDataFrame([], "item_id long, text string")
    for out in (host_quality.quality_rules(none), line_dedup.drop_shared_lines(none), simhash.near_duplicates(none),
                decontaminate.find_passages(none, bench)):
        assert out.count() == 0
    assert decontaminate.find_passages(docs, bench).where("size(spans) > 0").isEmpty()
