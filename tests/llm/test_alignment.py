"""Token alignment against a version that compares byte ranges, with both tokenizers' own libraries."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from storepulse.llm import token_alignment as TA

TEXTS = ["The river, the river.", "  two  spaces\n\n\tand a tab ", None, "", " ", "naïve café ĉe 東京 🙂", "a ▁ mark", "<s>x</s><|endoftext|>",
         "1234567 \x00 ½", "The river, the river.", "word " * 3000, "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa"]


def _expected(texts: dict) -> dict:
    """Numbers and groups of each document by the libraries' encodings and their byte ranges."""
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, TA.BYTE_LEVEL_FILE))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, TA.PIECE_FILE))
    token_of = {i: token for token, i in TA.byte_level_ranks(os.path.join(folder, TA.BYTE_LEVEL_FILE)).items()}

    def piece(i: int) -> bytes:
        name = second.id_to_piece(i)
        return bytes([int(name[3:5], 16)]) if second.is_byte(i) else name.replace("▁", " ").encode()

    linked, found = {}, {}
    for key, text in texts.items():
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        data = (" " + text).encode() if text else b""
        tokens = [[token_of[i] for i in a], [piece(i) for i in b]]
        if any(b"".join(x) != data for x in tokens):
            a, b, tokens = [], [], [[], []]
        ends = [np.cumsum([len(t) for t in x]).tolist() for x in tokens]
        ranges = [list(zip([0, *x], x)) for x in ends]
        links, low = [], 0
        for i, (start, end) in zip(a, ranges[0]):
            while ranges[1][low][1] <= start:
                low += 1
            for k in range(low, len(b)):
                if ranges[1][k][0] >= end:
                    break
                links.append((i, b[k]))
        groups, at = [], [0, 0]
        for cut in sorted(set(ends[0]) & set(ends[1])):
            to = [x.index(cut) + 1 for x in ends]
            groups.append("|".join(",".join(map(str, ids[i:j])) for ids, i, j in zip((a, b), at, to)))
            at = to
        linked[key], found[key] = links, (len(a), len(b), len(groups), len(links), ";".join(groups))
    counts = Counter(pair for links in linked.values() for pair in set(links))
    highest = defaultdict(int)
    for (i, _), n in counts.items():
        highest[i] = max(highest[i], n)
    return {key: (*found[key][:4], sum(counts[x] == highest[x[0]] for x in links), sum(counts[x] for x in links), found[key][4])
            for key, links in linked.items()}


def test_alignment_equals_byte_ranges(spark):
    """Also with blocks of few tokens, and with columns that bear the names of results."""
    texts = dict(enumerate(TEXTS))
    docs = spark.createDataFrame([(i, x, "own", 5) for i, x in texts.items()], "doc_id long, text string, groups string, block int")
    expected = _expected(texts)
    assert expected[6][0] == 0 and expected[5][0] > 0
    for block_tokens in (1_000_000, 10):
        found = TA.align_tokens(docs, TA.read_tokenizers(), block_tokens=block_tokens).collect()
        assert {r[0]: tuple(r[1:]) for r in found} == expected


def test_long_documents_are_merged_in_stretches():
    pair = TA.read_tokenizers()
    tokens = pair.encode(["some words, and more of them " * 50, "", "short"])
    whole, cut = TA.merge(tokens, pair, stretch=10 ** 6), TA.merge(tokens, pair, stretch=7)
    for a, b in ((whole.link_a, whole.link_b), (cut.link_a, cut.link_b)):
        assert len(a) == len(set(zip(a.tolist(), b.tolist())))
    assert set(zip(whole.link_a.tolist(), whole.link_b.tolist())) == set(zip(cut.link_a.tolist(), cut.link_b.tolist()))
    assert whole.cut_a.tolist() == cut.cut_a.tolist() and whole.cut_b.tolist() == cut.cut_b.tolist()


def test_no_documents(spark):
    assert TA.align_tokens(spark.createDataFrame([], "doc_id long, text string"), TA.read_tokenizers()).isEmpty()
