"""Records derived from made-up WARC responses are read back."""

from __future__ import annotations

import gzip
import zlib
from base64 import b32encode
from hashlib import sha1

from nestrec.llm import warc


def response(name, body, http="Content-Type: text/html; charset=utf-8\r\n", kind="response"):
    block = f"HTTP/1.1 200 OK\r\n{http}\r\n".encode() + body
    return (f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:uuid:{name}>\r\nWARC-Target-URI: http://a.example/{name}\r\n"
            f"WARC-Date: 2024-03-01T00:00:00Z\r\nWARC-Payload-Digest: sha1:MADEUP\r\nContent-Length: {len(block)}\r\n\r\n").encode() + block + b"\r\n\r\n"


PAGE = ('<html><head><title>T &amp; U</title><style>p{}</style></head><body><script>x="</p>"</script><p>Café  <b>one</b>two<br>three'
        '<div>&lt;four&gt;</div><!-- no --><a href="/x?a=1&amp;b=2">link</a></body></html>')


def test_derived_records(spark):
    chunked = b"".join(b"%x\r\n%s\r\n" % (len(c), c) for c in (gzip.compress(PAGE.encode())[:50], gzip.compress(PAGE.encode())[50:])) + b"0\r\n\r\n"
    rows = [(response("a", PAGE.encode()),), (response("b", PAGE.encode("latin-1"), "Content-Type: text/html;\r\n charset=latin-1\r\n"),),
            (response("c", chunked, "Content-Encoding: gzip\r\nTransfer-Encoding: chunked\r\n"),), (response("d", b""),),
            (response("e", b"x", kind="request"),), (None,), (b"junk",), (response("a", PAGE.encode()),)]
    table = spark.createDataFrame([(r[0], "other") for r in rows], "record binary, record_id string")
    got = warc.derivatives(table).collect()
    assert sorted(r.record_type for r in got) == ["conversion"] * 5 + ["metadata"] * 5 + ["problem"] * 2
    texts, ids = {}, {}
    for r in got:
        if r.record_type == "problem":
            assert r.problem and r.record is None
            continue
        version, fields, rest = warc.parse_headers(bytes(r.record))
        block = rest[:int(warc.field(fields, "Content-Length"))]
        assert version == "WARC/1.0" and rest[len(block):] == b"\r\n\r\n"
        assert warc.field(fields, "WARC-Block-Digest") == r.block_digest == "sha1:" + b32encode(sha1(block).digest()).decode()
        assert warc.field(fields, "WARC-Refers-To") == r.refers_to and r.target_uri.endswith(r.refers_to[10:-1])
        texts[r.refers_to[10:-1], r.record_type] = block.decode()
        ids[r.refers_to, r.record_type] = (r.record_id, warc.field(fields, "WARC-Concurrent-To"))
    assert all(texts[x, "conversion"] == "Café onetwo\nthree\n<four>\nlink" for x in "abc") and texts["d", "conversion"] == ""
    for part in ("source-status: HTTP/1.1 200 OK", "source-warc-payload-digest: sha1:MADEUP", "title: T & U", "outlink: /x?a=1&b=2"):
        assert part in texts["a", "metadata"]
    assert all(ids[s, "metadata"] == ids[s, "conversion"][::-1] for s, _ in ids)
    assert warc.derivatives(table.limit(0)).count() == 0


def test_pages_without_the_end_of_their_head_keep_their_text():
    head = '<html><head><meta charset="utf-8"><title>T</title><style>p{}</style>'
    for start in (f"{head}<body>", head, f"{head}</head>", "<title>T</title>", "<head><title>T</head>", "<head><title>T<body>"):
        assert warc.read_page(f"{start}<p>one</p><header>two</header>")[0] == "one\ntwo"
    assert warc.read_page(f"{head}one<p>two<script>x")[0] == "one\ntwo"


def test_markup_that_looks_like_other_markup():
    page = ('<title>T</title><title-card>a</title-card><p title="x > y">b</p><p data-x=it\'s>c</p><svg-icon></svg-icon>'
            '<a data-href=no title=\'>\' href="/l?a&amp;b">d</a><!-- <a href=no> --><p>e')
    assert warc.read_page(page) == ("a\nb\nc\nd\ne", "T", ["/l?a&b"])


def test_only_text_that_can_be_decoded_is_converted():
    raw = zlib.compressobj(wbits=-15)
    bare = raw.compress(PAGE.encode()) + raw.flush()

    def made(body, http):
        return {r[2]: r for r in warc.derive(response("a", body, http))}
    html_type = "Content-Type: text/html\r\n"
    image = made(b"\x89PNG <p>x", "Content-Type: image/png\r\n")
    assert set(image) == {"metadata"} and b"WARC-Concurrent-To" not in image["metadata"][6]
    unknown = made(b"\x0b\x02", html_type + "Content-Encoding: br\r\n")
    assert set(unknown) == {"metadata", "problem"} and "br" in unknown["problem"][7] and unknown["problem"][1] == "<urn:uuid:a>"
    assert set(made(b"\xff\xff\xff", html_type + "Content-Encoding: deflate\r\n")) == {"metadata", "problem"}
    for body, coding in ((bare, "deflate"), (zlib.compress(PAGE.encode()), "deflate"), (gzip.compress(PAGE.encode()), "gzip"), (PAGE.encode(), "gzip")):
        assert "onetwo\nthree".encode() in made(body, f"{html_type}Content-Encoding: {coding}\r\n")["conversion"][6]
    assert made(b"a <b> c", "Content-Type: text/plain\r\n")["conversion"][6].endswith(b"\r\n\r\na <b> c\r\n\r\n")
