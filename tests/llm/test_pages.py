"""URL rules, main text and derived WARC records. The pages and addresses are made up."""

from __future__ import annotations

import base64
import gzip
import hashlib
import zlib

import pyarrow as pa
import pytest

from storepulse.llm import html_text, url_filter, warc

RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
URLS = [
    (1, "https://a.b.NET/x?y#z", None, ("a.b.net", "/x", "net/", "block")),
    (2, "http://www.example.net/en/1#top", "", ("www.example.net", "/en/1", "example.net/en/", "allow")),
    (3, "http://example.net/en", None, ("example.net", "/en", "net/", "block")),
    (4, "http://notexample.com/de/", None, ("notexample.com", "/de/", None, "allow")),
    (5, None, None, ("", "", None, "allow")),
    (6, "no scheme/de/", None, ("", "", None, "allow")),
    (7, "http://shop.com/", '<link href="http://example.com/de/9" rel="canonical">', ("shop.com", "/", None, "block")),
    (8, "http://moved.com/a", '<meta http-equiv=refresh content="0; url=/b">', ("moved.com", "/a", None, "block")),
    (9, "http://moved.com/b", '<link rel=canonical href=//x.net/>', ("moved.com", "/b", None, "block")),
    (10, "http://both.com/", '<link rel="canonical" href="http://y.org/fr/1">', ("both.com", "/", None, "allow")),
    (11, "http://c.org/fr/2", '<link rel="canonical" href="http://z.net/q">', ("c.org", "/fr/2", "org/fr/", "allow")),
    (12, "ftp://h.com?q=://x", None, ("h.com", "", None, "allow")),
    (12, "ftp://h.com?q=://x", None, ("h.com", "", None, "allow")),
]


def test_url_verdicts(spark):
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    pages = spark.createDataFrame([x[:3] for x in URLS], "page_id long, url string, html string")
    redirects = spark.createDataFrame([("http://both.com/", "http://w.net/")], "a string, b string")
    got = sorted((tuple(r) for r in url_filter.filter_urls(pages, rules, redirects).collect()), key=repr)
    assert got == sorted(((x[0], *x[3]) for x in URLS), key=repr)
    assert url_filter.filter_urls(pages.limit(0), rules).count() == 0


BEFORE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
<header><h2>Site</h2></header><nav><ul><li><a href=/a>Home</a></li></ul></nav><div class="ad">Buy &amp; win</div>"""
AFTER = """<aside>More</aside><div id="comments"><p>First!</p></div><footer>&copy; me</footer></body></html>"""
LONG = " ".join(["A long text with words, and more."] * 9)
PAGES = [
    (f"{BEFORE}<article><h1>Head &amp; tail</h1><p><b>One<br><p>T<i>w</i>o \n\t three.</p><p>x</p></article>{AFTER}",
     "Head & tail One Two three. x"),
    (f"{BEFORE}<div><div><p>{'Long text with words. ' * 9}</p><p>Then more text.</p></div></div>{AFTER}",
     " ".join(["Long text with words."] * 9 + ["Then more text."])),
    (f"{BEFORE}<article><p>Cut off in the mid<a hre", "Cut off in the mid"),
    ("<p>only a paragraph &lt;tag&gt;", "only a paragraph <tag>"),
    ("plain words", "plain words"), ("", ""), (None, ""), ("<html></html>", ""), ("<!-- none -->", ""),
    (f"{BEFORE}<article><form><input><p>Name</p></form><p>Body of it</p><div class='notice'>Cookies</div></article>{AFTER}", "Body of it"),
    (f"<html><head><title>T</title><meta name=a><body><nav>Menu</nav><p>{LONG}", LONG),
    (f"<html><head><title>T</title><div>{LONG}</div>", LONG),
    (f"<body><div><p class='notice'>Cookies<p>{LONG}<ul><li class='ad'>Buy<li>{LONG}</ul></div>", f"{LONG} {LONG}"),
    (f"<body><table><tr><td class='ad'>Buy<td>{LONG}</table>", LONG),
    (f"<body><div><section><div class='ad'>Buy</section><p>{LONG}</p></div>", LONG),
    (f"<body><form id='page'><input><nav>Menu</nav><div><p>{LONG}</p></div><footer>me</footer></form></body>", LONG),
    (f"<body><div class='site nav-open'><nav>Menu</nav><div class='content has-sidebar'><h1>T</h1><p>{LONG}</p><div class='sidebar'>"
     f"More</div></div></div><div id='comments'><p>{LONG * 3}</p></div></body>", f"T {LONG}"),
    (f"<body><article><p>Short one.</p></article><div id='comments'><p>{LONG}</p></div><footer>{LONG}</footer></body>", "Short one."),
    ("<div>" * 3000 + "deep" + "</div>" * 3000, "deep"),
]


def test_main_text(spark):
    pages = spark.createDataFrame([(i, None, x[0], "own") for i, x in enumerate(PAGES)], "page_id long, url string, html string, text string")
    got = {r.page_id: r for r in html_text.extract_text(pages).collect()}
    for i, (_, text) in enumerate(PAGES):
        assert (got[i].text, got[i].n_chars) == (text, len(text))
    assert html_text.extract_text(pages.limit(0)).count() == 0


def test_headings_and_formulas_of_an_article_stay():
    page = (f"<body><article><h1>T</h1><p>{LONG}</p><h2 id=market-share>Share</h2><section class=related-work><h2 id=notice>Work</h2>"
            "<p>So <math><mi>x</mi><mo>=</mo><mn>1</mn></math> holds.</p></section><div class=comments>First!</div></article></body>")
    assert html_text.main_text(page) == f"T {LONG} Share Work So x=1 holds."


@pytest.fixture(scope="module")
def records(spark):
    page = "<html><head><title>no</title></head><p>Café <b>no</b>ir &amp; more</p><script>x<y</script></html>".encode("latin-1")
    rows = [("<urn:uuid:1>", "http://a/", "2026-02-01T00:00:00Z", b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=latin-1\r\n\r\n" + page),
            (None, None, None, None), ("<urn:uuid:2>", "http://b/", None, b"just a body")]
    return warc.derive_records(spark.createDataFrame(rows, "record_id string, target_uri string, date string, block binary")).collect(), page


def test_derived_records_keep_links_and_digests(records):
    rows, page = records
    assert [r.warc_type for r in rows] == ["metadata", "conversion"] * 3
    about, text = rows[:2]
    assert text.block.decode() == "Café noir & more" and text.refers_to == about.refers_to == "<urn:uuid:1>"
    payload = "sha1:" + base64.b32encode(hashlib.sha1(page).digest()).decode()
    assert text.payload_digest == about.payload_digest == payload
    assert f"payload-digest: {payload}\r\n".encode() in about.block and b"http-header-content-type: text/html; charset=latin-1\r\n" in about.block
    assert len({r.record_id for r in rows}) == 6 and rows[5].block == b"just a body" and rows[3].block == b""


def test_records_carry_the_source_digest_and_ids_of_their_own():
    response = {"record_id": None, "target_uri": "http://a/", "date": None, "block": b"HTTP/1.1 200 OK\r\n\r\nWords"}
    made = [x for uri in ("http://a/", "http://b/") for x in warc.derive({**response, "target_uri": uri})]
    assert len({x["record_id"] for x in made}) == 4 and made[:2] == warc.derive(response)
    assert all(f"\r\nWARC-Refers-To-Payload-Digest: {warc.digest(b'Words')}\r\n".encode() in x["record"] for x in made)


@pytest.mark.parametrize("header, tag, charset", [
    ("", '<meta charset="iso-8859-1">', "latin-1"), ("", "<META http-equiv=Content-Type content='text/html; charset=cp1251'>", "cp1251"),
    ("; charset=utf-8", "<meta charset=cp1251>", "utf-8"), ("", "<meta charset=nonsense>", "utf-8"), ("", "<meta charset=utf-16>", "utf-8")])
def test_character_set_of_header_or_meta_tag(header, tag, charset):
    word = "Жук" if charset == "cp1251" else "Café"
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html{header}\r\n\r\n".encode() + f"<head>{tag}</head><p>{word}".encode(charset)
    assert warc.derive({"record_id": "a", "target_uri": None, "date": None, "block": block})[1]["block"].decode() == word


def test_text_of_a_page_without_head_end():
    assert warc.visible_text("<html><head><title>no</title><meta a=b><body><p>Words") == "Words"
    assert warc.visible_text("<head><title>no</title><style>p{}</style><p>Words</p>") == "Words"
    assert warc.visible_text("<head><title>no</head><body>Words") == "Words"


@pytest.mark.parametrize("codings", ["gzip", "deflate", "br", "zstd", "chunked", "gzip chunked"])
def test_coded_bodies_become_text(codings):
    page = b"<p>Some words</p>" * 50
    body = page
    if "gzip" in codings:
        body = gzip.compress(page[:300]) + gzip.compress(page[300:])
    elif codings == "deflate":
        body = zlib.compress(page)
    elif codings in ("br", "zstd"):
        body = pa.compress(page, {"br": "brotli"}.get(codings, codings), asbytes=True)
    head = b"" if codings == "chunked" else f"Content-Encoding: {codings.split()[0]}\r\n".encode()
    if "chunked" in codings:
        head += b"Transfer-Encoding: chunked\r\n"
        body = b"".join(b"%x\r\n%b\r\n" % (len(x), x) for x in (body[:40], body[40:])) + b"0\r\n\r\n"
    _, text = warc.derive({"record_id": "a", "target_uri": None, "date": None, "block": b"HTTP/1.1 200 OK\r\n" + head + b"\r\n" + body})
    assert text["block"].decode() == " ".join(["Some words"] * 50) and text["payload_digest"] == warc.digest(body)


def test_records_are_valid_warc(records):
    for r in records[0]:
        head, _, rest = r.record.partition(b"\r\n\r\n")
        version, *lines = head.decode().split("\r\n")
        fields = dict(x.split(": ", 1) for x in lines)
        assert version == "WARC/1.1" and rest == r.block + b"\r\n\r\n" and int(fields["Content-Length"]) == len(r.block)
        assert fields["WARC-Block-Digest"] == warc.digest(r.block) and fields.get("WARC-Refers-To") == r.refers_to
