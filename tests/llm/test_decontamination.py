"""Benchmark passages found by the positional index against a plain search."""

import hashlib
import random
import re

from voltline.llm.decontamination import benchmark_contamination, build_index, contamination, find_phrases, phrases

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def _words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))


def _plain(text, items):
    w, hit, names = _words(text), set(), set()
    for name, item in items:
        q = _words(item)
        n = min(10, len(q))
        for s in range(len(q) - n + 1 if n else 0):
            for a in range(len(w) - n + 1):
                if w[a : a + n] == q[s : s + n]:
                    hit.update(range(a, a + n))
                    names.add(str(name))
    return len(w), len(hit), len(names), hashlib.sha256(",".join(sorted(names)).encode()).hexdigest(), bool(hit)


def test_equals_plain_search(spark):
    """Made-up texts over few words, so that phrases overlap, repeat and touch document ends."""
    rng = random.Random(5)
    some = lambda n: " ".join(rng.choice(["a", "B", "c9", "é"]) for _ in range(n))
    items = [(i, some(rng.choice([1, 3, 11, 14]))) for i in range(30)] + [(30, None), (31, "--"), (9, "zz zz")]
    texts = [some(rng.randrange(60)) + ", " + (rng.choice(items)[1] or "") for _ in range(60)] + [None, "", "zz ZZ zz", "x" * 200_000 + " zz zz"]
    docs = spark.createDataFrame([(i, t, "extra") for i, t in enumerate(texts)], "doc_id bigint, text string, item string")
    bench = spark.createDataFrame(items, "item_id bigint, text string")
    got = {r.doc_id: tuple(r)[1:] for r in contamination(docs.repartition(3), bench).collect()}
    assert got == {i: _plain(t, items) for i, t in enumerate(texts)}


def test_proximity_allows_an_inserted_word(spark):
    docs = spark.createDataFrame([(1, "one two three four five"), (2, "one two big three four five"), (3, "five four three two one")], "doc_id int, text string")
    bench = spark.createDataFrame([("q", "two three four")], "item_id string, text string")
    near = find_phrases(build_index(docs), phrases(bench), slop=1)
    assert {r.id for r in near.where("size(items) > 0").collect()} == {"1", "2"}


def test_inserted_word_is_reported_beside_exact_matches(spark, tmp_path):
    """Made-up words: an item with a word inserted after its eighth, and one cut by the border of two documents."""
    item = [f"w{i}" for i in range(15)]
    texts = [" ".join(item), " ".join(["x", *item[:8], "new", *item[8:], "y"]), "a b w0", "z " + " ".join(item[1:10]), " ".join(item[::-1]), None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").coalesce(1).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([("q", " ".join(item))], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = {r.doc_id: r for r in benchmark_contamination(spark, str(tmp_path)).collect()}
    assert [rows[i].contaminated for i in range(6)] == [True, False, False, False, False, False]
    assert [(rows[i].near_contaminated, rows[i].n_near_items) for i in range(6)] == [(True, 1), (True, 1), *[(False, 0)] * 4]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    some = spark.createDataFrame([(1, "a b")], "doc_id bigint, text string")
    bench = spark.createDataFrame([], "item_id int, text string")
    assert contamination(docs, bench).count() == 0
    assert contamination(some, bench).first().contaminated is False
