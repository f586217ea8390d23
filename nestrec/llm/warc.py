"""Metadata and plain-text conversion records derived from WARC response records."""

from __future__ import annotations

import html
import re
import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterator
from hashlib import sha1

import pandas as pd
from pyspark.sql import DataFrame

from nestrec.llm.page_blocks import BLOCK, pieces

COLUMNS = ("record_id string, refers_to string, record_type string, target_uri string, warc_date string, "
           "block_digest string, record binary, problem string")
HREF = re.compile(r"""(?i)(?<![\w:-])href\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']\S*))""")
#: Media types other than ``text/...`` that hold text.
TEXT_TYPES = re.compile(r"(?i)text/|application/(?:[\w.-]+\+)?(?:xml|json)\b|application/(?:x-)?javascript\b")
PAGE_TYPES = re.compile(r"(?i)(?:text|application)/(?:[\w.-]+\+)?(?:html|xml)\b")
CHARSET = re.compile(rb"""(?i)charset\s*=\s*["']?([\w.:-]+)""")


def parse_headers(block: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """First line, header fields (continuation lines joined) and the rest of a record or an HTTP message."""
    cut = re.search(rb"\r?\n\r?\n", block)
    if not cut:
        raise ValueError("no end of headers")
    first, *lines = re.split(r"\r?\n(?![ \t])", block[:cut.start()].decode("utf-8", "replace"))
    fields = [(name.strip(), re.sub(r"\r?\n[ \t]+", " ", value).strip()) for name, _, value in (x.partition(":") for x in lines)]
    return first, fields, block[cut.end():]


def field(fields: list[tuple[str, str]], name: str) -> str | None:
    return next((value for key, value in fields if key.lower() == name.lower()), None)


def inflated(body: bytes) -> bytes:
    """A gzip, zlib or bare deflate stream unpacked; of one that was cut short, what is left of it."""
    out = []
    while body:
        stream = zlib.decompressobj(zlib.MAX_WBITS | 32)
        try:
            out.append(stream.decompress(body))
        except zlib.error:
            if out:     # padding after the last member
                break
            stream = zlib.decompressobj(-zlib.MAX_WBITS)
            out.append(stream.decompress(body))
        body = stream.unused_data
    return b"".join(out)


def payload(fields: list[tuple[str, str]], body: bytes) -> bytes:
    """An HTTP body without its transfer and content encodings; ``ValueError`` if one cannot be undone.

    Crawlers often store a body unpacked below its first headers, so one that is named gzip but does not start like it stays as it is.
    """
    if "chunked" in (field(fields, "Transfer-Encoding") or "").lower():
        out, at = [], 0
        while size := re.compile(rb"([0-9a-fA-F]+)[^\r\n]*\r\n").match(body, at):
            length = int(size[1], 16)
            out.append(body[size.end():size.end() + length])
            at = size.end() + length + 2
            if not length:
                break
        body = b"".join(out) if out else body
    for coding in reversed((field(fields, "Content-Encoding") or "").lower().replace(",", " ").split()):
        if coding in ("gzip", "x-gzip", "deflate"):
            try:
                body = inflated(body) if coding == "deflate" or body.startswith(b"\x1f\x8b") else body
            except zlib.error as error:
                raise ValueError(f"content encoding {coding}: {error}") from error
        elif coding != "identity":
            raise ValueError(f"content encoding {coding} is not supported")
    return body


def decoded(fields: list[tuple[str, str]], body: bytes) -> str:
    """Text of a payload in the character set that its headers or its first kilobyte name, else UTF-8."""
    named = CHARSET.search((field(fields, "Content-Type") or "").encode()) or CHARSET.search(body[:1024])
    try:
        return body.decode(named[1].decode() if named else "utf-8", "replace")
    except LookupError:
        return body.decode("utf-8", "replace")


def read_page(page: str) -> tuple[str, str | None, list[str]]:
    """All visible text of a page, one line per block, white space within a line made single spaces; its title; its links."""
    lines, title, links = [[]], None, []
    for text, tag in pieces(page):
        lines[-1].append(text)
        if not tag:
            break
        if (tag["raw"] or "").lower() == "title" and title is None:
            title = " ".join(html.unescape(tag["inside"]).split())
        elif not tag["name"]:
            continue
        elif tag["name"].lower() in BLOCK or tag["name"].lower() == "br":
            lines.append([])
        elif tag["name"].lower() == "a" and not tag["end"] and (link := HREF.search(tag["attributes"])):
            links.append(" ".join(html.unescape("".join(x or "" for x in link.groups())).split()))
    shown = (" ".join(html.unescape("".join(line)).split()) for line in lines)
    return "\n".join(line for line in shown if line), title, links


def build_record(kind: str, refers_to: str, source: list[tuple[str, str]], content_type: str, block: bytes, alone: bool = False) -> tuple:
    """A serialised record derived from a response, with an id that only depends on its source and kind."""
    def derived(name: str) -> str:
        return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{refers_to} {name}')}>"
    digest = "sha1:" + b32encode(sha1(block).digest()).decode()
    uri, date = field(source, "WARC-Target-URI"), field(source, "WARC-Date")
    other = "conversion" if kind == "metadata" else "metadata"
    fields = [("WARC-Type", kind), ("WARC-Record-ID", derived(kind)), ("WARC-Refers-To", refers_to), ("WARC-Target-URI", uri),
              ("WARC-Date", date), ("WARC-Concurrent-To", None if alone else derived(other)), ("WARC-Block-Digest", digest),
              ("Content-Type", content_type), ("Content-Length", str(len(block)))]
    head = "WARC/1.0\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields if v is not None) + "\r\n"
    return derived(kind), refers_to, kind, uri, date, digest, head.encode() + block + b"\r\n\r\n", None


def derive(record: bytes | None) -> list[tuple]:
    """The records and problems that follow from one record, as rows of ``COLUMNS``."""
    try:
        version, source, block = parse_headers(record or b"")
        refers_to = field(source, "WARC-Record-ID")
        if not version.startswith("WARC/") or not refers_to:
            raise ValueError("not a WARC record")
        if (field(source, "WARC-Type") or "").lower() != "response":
            return []
        length = field(source, "Content-Length")
        block = block[:int(length)] if length and length.isdigit() else block.removesuffix(b"\r\n\r\n")
        status, headers, body = parse_headers(block)
    except ValueError as error:
        return [(None, None, "problem", None, None, None, None, str(error))]
    media, text, title, links, problem = field(headers, "Content-Type") or "", None, None, [], None
    if TEXT_TYPES.match(media) or not media:
        try:
            body = payload(headers, body)
            if media or b"\0" not in body[:1024]:
                text = decoded(headers, body)
        except ValueError as error:
            problem = str(error)
    if text is not None and (PAGE_TYPES.match(media) or not media):
        text, title, links = read_page(text)
    notes = [("source-status", status)]
    notes += [(f"source-{k.lower()}", v) for k, v in source if k.lower() in ("warc-block-digest", "warc-payload-digest", "warc-ip-address")]
    notes += [(f"source-http-{k.lower()}", v) for k, v in headers]
    notes += [("title", title)] if title is not None else []
    notes += [("outlink", link) for link in links]
    facts = "".join(f"{k}: {v}\r\n" for k, v in notes).encode("utf-8", "replace")
    rows = [build_record("metadata", refers_to, source, "application/warc-fields", facts, alone=text is None)]
    if text is not None:
        rows.append(build_record("conversion", refers_to, source, "text/plain; charset=UTF-8", text.encode("utf-8", "replace")))
    if problem:
        rows.append((None, refers_to, "problem", field(source, "WARC-Target-URI"), field(source, "WARC-Date"), None, None, problem))
    return rows


def derivatives(records: DataFrame, record: str = "record") -> DataFrame:
    """Derive two linked records from each WARC response record in the binary column ``record``.

    The ``metadata`` record lists the response's status, its HTTP headers, its digests, the page's
    title and its links. The ``conversion`` record holds all visible text of a page, and other text as it is; images and
    other media have none. Both name the response in
    WARC-Refers-To and each other in WARC-Concurrent-To, and repeat its address and date. Ids
    follow from the response's id, so a repeated run gives the same records.

    Returns one row per new record: ``record_id``, ``refers_to``, ``record_type``, ``target_uri``, ``warc_date``,
    ``block_digest``, the serialised ``record`` and ``problem``. Records of other types give no row. A null or
    unreadable record gives one row of type ``problem`` that says why, and so does a text in an encoding that cannot
    be undone, beside its metadata. An empty body gives an empty conversion. Repeated rows are converted again; other columns are not read.
    """
    def convert(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [c.split()[0] for c in COLUMNS.split(", ")]
        for batch in batches:
            for start in range(0, len(batch), 500):
                yield pd.DataFrame([row for r in batch.iloc[start:start + 500, 0] for row in derive(r)], columns=names)
    return records.select(record).mapInPandas(convert, COLUMNS)
