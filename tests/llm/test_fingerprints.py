"""Fingerprints, edited texts and the radius search against plain computations."""

import hashlib
import random

from voltline.llm.fingerprints import document_fingerprints, near_pairs


def test_edits_and_likeness(spark, tmp_path):
    """Made-up texts under dense, sparse and negative ids."""
    rng = random.Random(6)
    some = lambda: " ".join("".join(rng.choices("abcdeé漢", k=rng.randrange(1, 9))) for _ in range(rng.randrange(80, 200)))
    ids = [*range(-3, 200), 10**6, 10**6 + 1, 10**12, 2**62]
    texts = dict(zip(ids, [some() for _ in ids], strict=True)) | {5: None, 6: "", 7: "x", 8: "two words", 9: " \n", 11: "y " * 100_000}
    texts[50] = texts[20]
    spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id bigint, text string, next_id int").repartition(4).write.parquet(str(tmp_path / "documents.parquet"))
    rows = {r.doc_id: r for r in document_fingerprints(spark, str(tmp_path)).collect()}
    assert rows.keys() == texts.keys()
    order = sorted(ids)
    for i, after in zip(order, [*order[1:], order[0]], strict=True):
        text, donor = texts[i] or "", texts[after] or ""
        half = len(text) // 2
        assert rows[i].edited_sha256 == hashlib.sha256((text[: len(text) - half] + donor[:half]).encode()).hexdigest()
        assert rows[i].n_chars == len(text) and len(rows[i].fingerprint) == 32
        assert 0 <= rows[i].near_next <= 1
    assert rows[50].fingerprint == rows[20].fingerprint
    full = [r for i, r in rows.items() if i not in range(4, 12) and i not in (19, 49)]
    assert sum(r.near_edited > r.near_next for r in full) > 0.95 * len(full)


def test_radius_search_equals_all_pairs(spark):
    rng = random.Random(2)
    prints = {rng.getrandbits(128) for _ in range(60)}
    for p in list(prints):
        for flips in range(1, 6):
            for bit in rng.sample(range(128), flips):
                p ^= 1 << bit
            prints.add(p)
    text = [f"{p:032x}" for p in prints]
    want = {(a, b) for a in text for b in text if a < b and (int(a, 16) ^ int(b, 16)).bit_count() <= 3}
    found = near_pairs(spark.createDataFrame([(t,) for t in text * 2] + [(None,)], "fingerprint string"))
    assert want and {(r.a, r.b) for r in found.collect()} == want
