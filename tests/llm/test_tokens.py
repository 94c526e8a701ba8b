"""Encoding, decoding and edit-aware counts against the tiktoken library on whole texts. The texts are made up."""

from __future__ import annotations

import random

import numpy as np
import pytest
import regex

from storepulse.llm import byte_bpe, token_counts

ODD = [None, "", " ", "\n\n\n  word", "it's we'LL they're '", "漢字かな交じり文 🎉🎉", "a b c\x85d\x1ce", "1234567890" * 30, "x" * 3000,
       "<|endoftext|>", "tab\t\t end  ", "\r\n\r\n'", "é ß İ ǆ"]


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks()


def _texts() -> list[str | None]:
    rng = random.Random(3)
    parts = ["the", " ", "  ", "\n", "'s", "é", "42", "!?", " über", "\t", "'", "日本", "rererer"]
    return ODD + ["".join(rng.choices(parts, k=rng.choice([5, 50, 900]))) for _ in range(60)]


def test_encoding_equals_library_and_decodes_to_the_text(spark, ranks):
    texts = [*_texts(), "the same", "the same"]
    docs = spark.createDataFrame([(i, x, 1) for i, x in enumerate(texts)], "doc_id long, text string, n_tokens int").repartition(3)
    tokens = byte_bpe.encode_texts(docs, ranks)
    out = {r.doc_id: r for r in byte_bpe.decode_tokens(tokens, ranks).collect()}
    library = byte_bpe.encoding(ranks)
    assert len(out) == len(texts)
    for i, text in enumerate(texts):
        expected = library.encode_ordinary(text or "")
        assert np.frombuffer(out[i].token_ids, "<u4").tolist() == expected, repr(text)
        assert out[i].n_tokens == len(expected) and out[i].decoded == (text or "").encode()


def test_small_blocks_and_empty_table(spark, ranks):
    texts = _texts()
    docs = spark.createDataFrame([(f"d{i}", x) for i, x in enumerate(texts)], "doc_id string, text string")
    assert byte_bpe.encode_texts(docs.limit(0), ranks).count() == 0
    library = byte_bpe.encoding(ranks)
    got = {r.doc_id: r.n_tokens for r in byte_bpe.encode_texts(docs, ranks, block_words=300).collect()}
    assert got == {f"d{i}": len(library.encode_ordinary(x or "")) for i, x in enumerate(texts)}


def test_trees_count_like_the_library_after_every_edit(ranks):
    split, library, rng = regex.compile(byte_bpe.PATTERN).findall, byte_bpe.encoding(ranks), random.Random(4)
    count = lambda word: len(library.encode_ordinary(word))
    for text in _texts():
        tree, now = token_counts.TokenTree(text or "", split, count), text or ""
        for _ in range(25):
            start, length = rng.randrange(len(now) + 1), rng.choice([0, 1, 2, 30, 2000])
            insert = rng.choice(["", " ", "\n \n", "'", "word", " a long insertion " * 40, "é"])
            tree.edit(start, length, insert)
            now = now[:start] + insert + now[start + length:]
            assert tree.text == now and tree.n_tokens == len(library.encode_ordinary(now))


def test_an_edit_counts_only_its_surroundings(ranks):
    library = byte_bpe.encoding(ranks)
    tree = token_counts.TokenTree("some words here " * 5000, regex.compile(byte_bpe.PATTERN).findall,
                                  lambda word: len(library.encode_ordinary(word)))
    tree.encoded = 0
    tree.edit(40_000, 3, "new")
    assert 0 < tree.encoded < 1000 < tree.n_tokens


def test_counts_after_edits(spark, ranks):
    edits = [{"start": 0, "length": 4, "insert": "Some more"}, None, {"start": None, "length": None, "insert": None}]
    rows = [(1, "text with words", edits), (2, None, edits), (3, "no edits", None), (3, "no edits", [])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, edits array<struct<start:int,length:int,insert:string>>")
    library = byte_bpe.encoding(ranks)
    size = lambda text: len(library.encode_ordinary(text))
    got = sorted(tuple(r)[:4] for r in token_counts.count_after_edits(docs, ranks).collect())
    assert got == [(1, size("text with words"), size("Some more with words"), 2), (2, 0, size("Some more"), 2),
                   (3, size("no edits"), size("no edits"), 0), (3, size("no edits"), size("no edits"), 0)]
    assert token_counts.count_after_edits(docs.limit(0), ranks).count() == 0


def test_stored_trees_are_not_encoded_again(spark, ranks):
    library, kind = byte_bpe.encoding(ranks), "array<struct<start:int,length:int,insert:string>>"
    texts = {i: x for i, x in enumerate([*_texts(), "some words here " * 3000])}
    docs = spark.createDataFrame([(i, x, None) for i, x in texts.items()], f"doc_id long, text string, edits {kind}")
    trees = token_counts.update_trees(docs, ranks).checkpoint()
    for insert in ("new, ", " more words" * 500):
        edits = spark.createDataFrame([(i, [(2, 3, insert)]) for i in texts] + [(-1, None)], f"doc_id long, edits {kind}")
        new = trees.select("doc_id", "text", "word_chars", "word_tokens").join(edits, "doc_id", "full")
        counts = {r.doc_id: r for r in token_counts.count_after_edits(new, ranks).collect()}
        trees = token_counts.update_trees(new, ranks).checkpoint()
        texts = {i: (x or "")[:2] + insert + (x or "")[5:] for i, x in texts.items()}
        for r in trees.where("doc_id >= 0").collect():
            assert r.text == texts[r.doc_id] and r.n_tokens == len(library.encode_ordinary(r.text)) == sum(r.word_tokens)
            assert counts[r.doc_id].n_tokens == r.n_tokens
        assert counts[len(texts) - 1].n_tokens_encoded < 3000 < counts[len(texts) - 1].n_tokens_before


def test_much_edited_leaves_are_divided(ranks):
    tree = token_counts.TokenTree("a start", regex.compile(byte_bpe.PATTERN).findall, len)
    for _ in range(40):
        tree.edit(3, 0, " word" * 50)
    assert max(map(len, tree.leaves)) <= 5 * token_counts.LEAF_WORDS and len(tree.leaves) > 4
