"""Secret spans against Python's regular expressions; randomness tests on drawn and written strings.

All credentials here are made up for the tests.
"""

from __future__ import annotations

import random
import re
import string

from pyspark.sql import functions as F

from nestrec.llm import secret_scan

ASSIGN = re.compile(r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)


def known(text):
    spans = [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    spans += [(m.start(), m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if m.end() - m.start() >= 18]
    spans += [(m.start(), m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if m.end() - m.start() >= 16]
    return sorted(spans, key=lambda s: (s[0], secret_scan.KINDS.index(s[2])))


def test_known_formats_match_python(spark):
    rng = random.Random(4)
    bits = ["password=", "Secret: '", "TOKEN = ", "api_key\":\"", "apikey=", "AKIA", "AKIAABCDEFGHIJKLMN", "0123456789abcdef",
            "deadbeefdeadbeef00", "é", "😀", " ", "\n", "token=secret:", "abcdefghijkl", "x" * 11, "=", "AKIAAKIA12", "Z9", "İ", "ſecret=aaaaaaaaaaaaaaa"]
    texts = ["".join(rng.choice(bits) for _ in range(rng.randrange(12))) for _ in range(400)] + ["", None]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "id long, text string, secrets string")
    out = secret_scan.scan(docs)
    assert out.columns == docs.columns
    for r in out.collect():
        assert [tuple(s) for s in r.secrets if s.kind != "random"] == known(texts[r.id] or ""), texts[r.id]
    assert secret_scan.scan(docs.limit(0)).count() == 0


def test_random_strings_are_told_from_written_ones(spark):
    rng = random.Random(8)
    drawn = ["".join(rng.choices(string.ascii_letters + string.digits, k=rng.choice([24, 32, 40, 64]))) for _ in range(300)]
    drawn = [d for d in drawn if re.search(r"\d", d)]
    parts = ["release", "notes", "chapter", "section", "page", "the", "annual", "report", "summary"]
    written = ["-".join(rng.choices(parts, k=5)) + f"-{rng.randrange(2000, 2030)}" for _ in range(300)]
    rows = [(i, f"see {t} there", i < len(drawn)) for i, t in enumerate(drawn + written)]
    out = secret_scan.scan(spark.createDataFrame(rows, "id long, text string, drawn boolean"))
    hits = {r.drawn: r.share for r in out.groupBy("drawn").agg(
        F.avg((F.size("secrets") > 0).cast("int")).alias("share")).collect()}
    assert hits[True] > 0.9 and hits[False] < 0.1, hits


def test_masking_merges_overlaps(spark):
    text = "a é password=0123456789abcdef0 b AKIAABCDEFGHIJKLMN"
    row = secret_scan.scan(spark.createDataFrame([(text,), ("clean",), (None,)], "text string")).select(
        secret_scan.masked(F.col("text"), F.col("secrets")).alias("t")).collect()
    assert [r.t for r in row] == ["a é [secret] b [secret]", "clean", None]


def test_names_put_together_are_not_secrets(spark):
    names = ["MarkTwain1876ReadingClubMembers", "AnnualReport2023FinalVersionTwo", "summer2024holidayphotosfromitaly", "Chapter12TheLongWayHomeFromSea"]
    docs = spark.createDataFrame([(f"see {t} there",) for t in names], "text string")
    assert [r.secrets for r in secret_scan.scan(docs).collect()] == [[]] * len(names)


def test_many_matches_in_one_text(spark, monkeypatch):
    monkeypatch.setattr(secret_scan, "MATCHES_AT_ONCE", 7)
    texts = [" é".join(f"{i:016x}" for i in range(n)) for n in (1, 7, 8, 14, 100)]
    out = secret_scan.scan(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    assert all([tuple(s) for s in r.secrets if s.kind != "random"] == known(r.text) for r in out)
