"""Derived WARC records: metadata and plain text for each archived response.

Both records name the response they derive from, keep its target, date and payload digest, and carry digests of
their own blocks. Record ids are made from the response's id, or from its target, date and content where it has none,
so that a repeated run writes the same records.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from storepulse.llm.html_text import INLINE

#: What a head holds besides its title are scripts, styles and tags without text, so the head's end isn't needed.
_HIDDEN = re.compile(r"""(?isx)<(script|style|template|noscript)\b[^>]*>.*?(?:</\1\s*>|\Z)|<!--.*?(?:-->|\Z)
    |<title\b[^>]*>.*?(?:</title\s*>|(?=</head\b|<body\b)|\Z)""")
_INLINE_TAG = re.compile(rf"(?i)</?(?:{'|'.join(sorted(INLINE))})(?=[\s/>])[^<>]*>")
_TAG = re.compile(r"<[a-zA-Z/!?][^<>]*(?:>|\Z)")
_CHARSET = re.compile(r"(?i)charset\s*=\s*[\"']?\s*([\w-]+)")
_META_CHARSET = re.compile(rb"(?i)<meta\s[^>]*?charset\s*=\s*[\"']?\s*([\w-]+)")
_FIELDS = ("record_id", "refers_to", "warc_type", "target_uri", "date", "content_type", "block_digest",
           "payload_digest", "block", "record")


def digest(data: bytes) -> str:
    """SHA-1 in base 32, as WARC files write it."""
    return f"sha1:{base64.b32encode(hashlib.sha1(data).digest()).decode()}"


def visible_text(page: str) -> str:
    """All text of a page outside its titles, scripts and styles; each run of white space becomes one space."""
    bare = _TAG.sub(" ", _INLINE_TAG.sub("", _HIDDEN.sub(" ", page)))
    return " ".join(html.unescape(bare).split())


def parse_response(block: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """Status line, headers and body of an HTTP response; without an empty line all of it is body."""
    head, gap, body = block.partition(b"\r\n\r\n")
    if not gap:
        return "", [], block
    status, *lines = head.decode("utf-8", "replace").split("\r\n")
    return status, [(a.strip(), b.strip()) for a, colon, b in (x.partition(":") for x in lines) if colon], body


def _unchunked(data: bytes) -> bytes:
    """The content of a chunked body, as far as it goes; a body that doesn't start with a chunk is returned as it is."""
    parts, at = [], 0
    while size := re.compile(rb"[ \t]*([0-9a-fA-F]+)[ \t]*(?:;[^\r\n]*)?\r?\n").match(data, at):
        length = int(size[1], 16)
        if not length:
            return b"".join(parts)
        parts.append(data[size.end():size.end() + length])
        at = size.end() + length
        at += 2 if data[at:at + 2] == b"\r\n" else data[at:at + 1] == b"\n"
    return b"".join(parts) if parts else data


def _inflated(data: bytes, bits: int) -> bytes:
    """All members of compressed data, up to where it is cut off."""
    parts = []
    while data:
        member = zlib.decompressobj(bits)
        try:
            parts.append(member.decompress(data))
        except zlib.error:
            if not parts:
                raise
            break
        data = member.unused_data
    return b"".join(parts)


def _decompressed(data: bytes, coding: str) -> bytes:
    """The body before ``coding`` was applied; a body that isn't in this coding is returned as it is."""
    try:
        if coding in ("gzip", "x-gzip"):
            return _inflated(data, 31)
        if coding == "deflate":
            try:
                return _inflated(data, 15)
            except zlib.error:
                return _inflated(data, -15)
        if coding in ("br", "zstd") and data:
            return pa.CompressedInputStream(pa.BufferReader(data), {"br": "brotli"}.get(coding, coding)).read()
    except (zlib.error, OSError):
        pass
    return data


def decoded_body(headers: list[tuple[str, str]], body: bytes) -> bytes:
    """The body without the transfer and content codings that its headers name, last applied first undone."""
    for name in ("transfer-encoding", "content-encoding"):
        codings = [x.strip().lower() for k, v in headers if k.lower() == name for x in v.split(",")]
        for coding in reversed(codings):
            body = _unchunked(body) if coding == "chunked" else _decompressed(body, coding)
    return body


def _record(kind: str, response: dict, content_type: str, block: bytes, payload_digest: str) -> dict:
    source = response["record_id"] or ""
    name = source or f"{response['target_uri']} {response['date']} {digest(response['block'] or b'')}"
    record_id = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{name} {kind}')}>"
    fields = {"WARC-Type": kind, "WARC-Record-ID": record_id, "WARC-Refers-To": source,
              "WARC-Target-URI": response["target_uri"], "WARC-Date": response["date"],
              "WARC-Refers-To-Payload-Digest": payload_digest,
              "WARC-Block-Digest": digest(block), "Content-Type": content_type, "Content-Length": str(len(block))}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v)
    return dict(zip(_FIELDS, (
        record_id, response["record_id"], kind, response["target_uri"], response["date"], content_type,
        fields["WARC-Block-Digest"], payload_digest, block, b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (head.encode(), block))))


def _decode(content: bytes, content_type: str) -> str:
    """A page by the character set of its HTTP header, else that of a meta tag in its first 1024 bytes, else UTF-8."""
    named, tag = _CHARSET.search(content_type), _META_CHARSET.search(content, 0, 1024)
    charset = named[1] if named else tag[1].decode("ascii", "replace") if tag else "utf-8"
    if not named and charset.lower().startswith("utf-16"):
        charset = "utf-8"  # the tag could not be read if this were true
    try:
        return content.decode(charset, "replace")
    except LookupError:
        return content.decode("utf-8", "replace")


def derive(response: dict) -> list[dict]:
    """The metadata and the conversion record of one response."""
    status, headers, body = parse_response(response["block"] or b"")
    payload = digest(body)
    content = decoded_body(headers, body)
    page = _decode(content, dict((k.lower(), v) for k, v in headers).get("content-type", ""))
    text = visible_text(page).encode("utf-8", "replace")
    about = [("http-status", status), *((f"http-header-{k.lower()}", v) for k, v in headers),
             ("payload-digest", payload), ("payload-length", len(body)), ("text-length", len(text))]
    lines = "".join(f"{k}: {v}\r\n" for k, v in about).encode()
    return [_record("metadata", response, "application/warc-fields", lines, payload),
            _record("conversion", response, "text/plain", text, payload)]


def derive_records(responses: DataFrame) -> DataFrame:
    """Two rows per response: its metadata record and its conversion to plain text.

    ``responses`` has the strings ``record_id``, ``target_uri`` and ``date`` and the binary ``block`` with the HTTP
    headers and body. ``record`` holds the whole record as bytes: written one after another, they are a WARC file. A
    null block counts as empty, and null headers are left out. Chunked and compressed bodies are decoded for the text;
    the payload digest is that of the body as archived, in the records as WARC-Refers-To-Payload-Digest. Repeated responses give repeated records.
    """
    kinds = {"block": pa.binary(), "record": pa.binary()}
    schema = pa.schema([(x, kinds.get(x, pa.string())) for x in _FIELDS])

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = [x for row in batch.slice(at, 500).to_pylist() for x in derive(row)]
                yield pa.RecordBatch.from_pylist(rows, schema)

    return responses.select("record_id", "target_uri", "date", "block").mapInArrow(
        convert, ", ".join(f"{x} {'binary' if x in kinds else 'string'}" for x in _FIELDS))
