"""License finds in made-up documents and properties of the alignment."""

import random

from voltline.llm.license_scan import align, find_licenses
from voltline.llm.license_texts import MIT, TEMPLATES


def test_alignment_is_ordered_and_finds_edits():
    rng = random.Random(1)
    for _ in range(300):
        a, b = (rng.choices("abcdefghijkl", k=rng.randrange(15)) for _ in range(2))
        pairs = align(a, b)
        assert all(a[i] == b[j] for i, j in pairs)
        assert all(p[0] < q[0] and p[1] < q[1] for p, q in zip(pairs, pairs[1:]))
        assert len(align(a, a)) == len(a)
    text = [f"w{i}" for i in range(100)]
    assert len(align(text[:40] + ["x"] * 3 + text[42:], text)) == 98


def test_finds_notices_and_edited_texts(spark):
    edited = MIT.replace("free of charge", "at no charge").replace("Software", "Program", 2)
    notice = "Licensed under the Apache License, Version 2.0."
    texts = [f"the start\n{notice}\nsome prose. {notice} the end", "words " * 500 + edited + " more words" * 500, "This license of ours permits nothing.", None, "", "license " * 20_000, f"{notice}\n" * 3]
    docs = spark.createDataFrame([(i, t, "MIT") for i, t in enumerate(texts)], "doc_id bigint, text string, licenses string")
    got = {r.doc_id: [f.license for f in r.licenses] for r in find_licenses(docs).collect()}
    assert got == {0: ["Apache-2.0"] * 2, 1: ["MIT"], 2: [], 3: [], 4: [], 5: [], 6: ["Apache-2.0"] * 3}
    first = find_licenses(docs).where("doc_id = 0").first().licenses[0]
    assert texts[0][first.b : first.e] == notice[:-1]
    assert find_licenses(docs.limit(0)).count() == 0


def test_tells_licenses_apart(spark):
    """Every template is found as its own license; notices of unknown licenses and versions are not taken for known ones."""
    others = {
        "Copyright 2020 Someone. All rights reserved.": ["All-rights-reserved"],
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": ["CC-BY-SA-4.0"],
        "Licensed under CC BY-SA 4.0.": ["CC-BY-SA-4.0"],
        "Licensed under CC BY 4.0.": ["CC-BY-4.0"],
        "Licensed under CC BY 1.0.": [],
        "Released under the Example License.": [],
        "All rights were reserved for others.": [],
    }
    texts = [(f"Some prose. {text} More prose.", [name]) for name, text in TEMPLATES] + list(others.items())
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(texts)], "doc_id int, text string")
    got = {r.doc_id: [f.license for f in r.licenses] for r in find_licenses(docs).collect()}
    assert [(t, got[i]) for i, (t, _) in enumerate(texts)] == texts
