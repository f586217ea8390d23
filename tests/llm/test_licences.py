"""Licence statements hidden in made-up documents are found and named."""

from __future__ import annotations

import random

from nestrec.llm import licences

HELD_OUT = {
    "Licensed under the Apache License, Version 2.0.": "apache", "Released under the MIT License.": "mit",
    "This work is licensed under the GNU General Public License, version 3.": "gpl", "Licensed under CC BY-NC 4.0.": "cc-by-nc",
    "The code is licensed under the Apache License, Version 2.0, see the file": "apache",
    "Photos are licensed under CC BY 4.0": "cc-by", "All of it is released under the BSD License": "bsd",
}


def test_statements_are_found_in_documents(spark):
    rng = random.Random(3)
    words = [f"{a}{b}" for a in ("riv", "ston", "walk", "morn", "qui") for b in ("er", "ing", "et", "s", "e")] + ["the", "under", "a", "of", "this", "is"] * 4
    rows, want = [], set()
    for i in range(600):
        lines = [" ".join(rng.choices(words, k=rng.randrange(1, 30))) for _ in range(rng.randrange(1, 8))]
        if i % 5 == 0:
            at, (line, family) = rng.randrange(len(lines) + 1), rng.choice(list(HELD_OUT.items()))
            lines.insert(at, line)
            want.add((i, at, family))
        rows.append((i, "\n".join(lines), 0.5))
    rows += [(700, None, 0.5), (701, "", 0.5), (702, "\n\n12 34\n", 0.5), (None, "Released under the MIT License.", 0.5)]
    want.add((None, 0, "mit"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, probability double")
    got = {(r.doc_id, r.paragraph, r.licence) for r in licences.find_licences(docs).collect()}
    assert len(got ^ want) <= len(want) * 0.03, sorted(got ^ want, key=str)[:9]
    assert licences.find_licences(docs.limit(0)).count() == 0


def test_wording_of_few_documents_is_learnt_too(spark):
    rng = random.Random(4)
    words = [f"{a}{b}" for a in ("riv", "ston", "walk", "morn", "qui") for b in ("er", "ing", "et", "s", "e")]
    # Made-up lines that sound like a licence but state none, in eight documents of 6,000.
    few = {1, 3, 29, 35, 58, 71, 97, 99}
    rows = [(i, "dogs are licensed under the version of the town" if i in few else " ".join(rng.choices(words, k=9))) for i in range(6000)]
    rows.append((6000, "Released under the MIT License."))
    found = licences.find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [(r.doc_id, r.licence) for r in found] == [(6000, "mit")]
