"""Derive metadata and plain-text records from archived web responses.

A WARC response record holds an HTTP response. From each follow two records
that refer to it: ``metadata``, with the response's own headers, digests,
title and links, and ``conversion``, with the page as plain text.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import html
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import DataFrame

_HIDDEN = re.compile(r"(?is)<!--.*?(?:-->|\Z)|<(script|style|noscript|template|title)\b.*?(?:</\1\s*>|\Z)")
_BREAK = re.compile(r"(?i)</?(?:address|article|aside|blockquote|br|dd|div|dl|dt|figure|footer|form|h[1-6]|header|hr|li|main|nav|ol|p|pre|section|table|td|th|tr|ul)\b[^<>]*>")
_TAG = re.compile(r"""<[a-zA-Z/!?](?:"[^"<]*"|'[^'<]*'|[^"'<>])*+>|<[a-zA-Z/!?][^<>]*>""")
_TITLE = re.compile(r"(?is)<title\b[^<>]*>(.*?)(?:</title|\Z)")
_LINK = re.compile(r"""(?i)<a\s[^<>]*?\bhref\s*=\s*(?:"([^"<>]*)"|'([^'<>]*)'|([^\s"'<>]+))""")
_CHARSET = re.compile(rb"""(?i)charset\s*=\s*["']?([\w-]+)""")


def split_headers(data: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """First line, named fields in order (folded lines joined), and what follows the blank line."""
    head, _, rest = data.partition(b"\r\n\r\n")
    first, *lines = re.sub(rb"\r\n[ \t]+", b" ", head).decode("utf-8", "replace").split("\r\n")
    fields = [(name.strip(), value.strip()) for name, colon, value in (line.partition(":") for line in lines) if colon]
    return first, fields, rest


def _field(fields: list[tuple[str, str]], name: str) -> str:
    return next((value for key, value in fields if key.lower() == name.lower()), "")


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _payload(fields: list[tuple[str, str]], body: bytes) -> bytes:
    """The body without transfer and content encoding; as it is where that is damaged."""
    if "chunked" in _field(fields, "Transfer-Encoding").lower():
        parts, at = [], 0
        while (line := re.compile(rb"([0-9a-fA-F]+)[^\n]*\n").match(body, at)) and int(line[1], 16):
            at = line.end() + int(line[1], 16) + 2
            parts.append(body[line.end() : at - 2])
        body = b"".join(parts) or body
    try:
        match _field(fields, "Content-Encoding").lower():
            case "gzip" | "x-gzip":
                return gzip.decompress(body)
            case "deflate":
                return zlib.decompress(body)
    except (OSError, EOFError, zlib.error):
        pass
    return body


def decoded(content_type: str, payload: bytes) -> str:
    """Text by the charset of the header or of the page's first bytes, else UTF-8."""
    charset = _CHARSET.search(content_type.encode()) or _CHARSET.search(payload[:2048])
    try:
        return payload.decode(charset[1].decode() if charset else "utf-8", "replace")
    except LookupError:
        return payload.decode("utf-8", "replace")


def page_text(page: str) -> str:
    """Visible text of an HTML page: one line for each block, single spaces within."""
    visible = _TAG.sub("", _BREAK.sub("\n", _HIDDEN.sub(" ", re.sub(r"\s+", " ", page))))
    lines = (" ".join(line.split()) for line in html.unescape(visible).split("\n"))
    return "\n".join(line for line in lines if line)


def _record(kind: str, fields: list[tuple[str, str]], block: bytes) -> bytes:
    fields = [("WARC-Type", kind), *fields, ("WARC-Block-Digest", digest(block)), ("Content-Length", str(len(block)))]
    head = "".join(f"{name}: {value}\r\n" for name, value in fields if value)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def derivatives(record: bytes) -> list[tuple[str, str, str, str, bytes]]:
    """Type, id, source id, address and bytes of both records derived from a response.

    Anything but a response record with an id gives none.
    """
    version, fields, rest = split_headers(record)
    source, address = _field(fields, "WARC-Record-ID"), _field(fields, "WARC-Target-URI").strip("<>")
    if not version.startswith("WARC/") or _field(fields, "WARC-Type").lower() != "response" or not source:
        return []
    length = _field(fields, "Content-Length")
    status, http, body = split_headers(rest[: int(length)] if length.isdecimal() else rest)
    payload, kind = _payload(http, body), _field(http, "Content-Type")
    text, title, links = "", "", []
    if not kind or re.match(r"(?i)text/|application/xhtml", kind):
        page = decoded(kind, payload)
        text = page
        if not re.match(r"(?i)text/plain", kind):
            text = page_text(page)
            found = _TITLE.search(page)
            title = " ".join(html.unescape(found[1]).split()) if found else ""
            for parts in _LINK.findall(page):
                try:
                    links.append(urljoin(address, html.unescape("".join(parts)).strip()))
                except ValueError:  # not an address
                    continue
    own = {name: f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{source} {name}')}>" for name in ("metadata", "conversion")}
    shared = [("WARC-Refers-To", source), ("WARC-Target-URI", address), ("WARC-Date", _field(fields, "WARC-Date"))]
    kept = [(f"source-{name}", _field(fields, name)) for name in ("WARC-Payload-Digest", "WARC-Block-Digest", "WARC-IP-Address")]
    about = [("conversion", own["conversion"]), *kept, ("http-status", status), *((f"http-{n}", v) for n, v in http), ("title", title)]
    about += [("outlink", " ".join(link.split())) for link in dict.fromkeys(links)]
    block = "".join(f"{name}: {value}\r\n" for name, value in about if value).encode("utf-8", "replace")
    made = {
        "metadata": _record("metadata", [("WARC-Record-ID", own["metadata"]), *shared, ("Content-Type", "application/warc-fields")], block),
        "conversion": _record("conversion", [("WARC-Record-ID", own["conversion"]), *shared, ("Content-Type", "text/plain; charset=utf-8")], text.encode("utf-8", "replace")),
    }
    return [(name, own[name], source, address, data) for name, data in made.items()]


def derive_records(responses: DataFrame) -> DataFrame:
    """Two rows for each response: warc_type, record_id, refers_to, target_uri and the whole ``record``.

    ``responses`` has a binary column ``record`` with one uncompressed WARC
    record. Null, damaged and other records give no rows; an empty page
    gives an empty conversion. Ids follow from the source's id, so that a
    repeated run makes the same records.
    """

    def derive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["warc_type", "record_id", "refers_to", "target_uri", "record"]
        types = [pa.string()] * 4 + [pa.binary()]
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows = [row for record in batch.column("record")[at : at + 256] for row in derivatives(record.as_py() or b"")]
                columns = zip(*rows) if rows else [[]] * 5
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    schema = "warc_type string, record_id string, refers_to string, target_uri string, record binary"
    return responses.select("record").mapInArrow(derive, schema)
