"""Spelling groups against a comparison of all words."""

import random

from voltline.llm.spelling import frequent_words, letter_runs, spelling_groups


def one_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_groups_equal_a_comparison_of_all_words(spark):
    draw = random.Random(3)
    words = {"".join(draw.choices("abé", k=draw.randint(1, 6))): draw.randint(1, 400) for _ in range(250)} | {"$": 3, "aaaa": 7, "aaaaa": 40, "aaaaaa": 900}
    rows = spelling_groups(spark.createDataFrame(list(words.items()), "word string, n bigint")).collect()
    near = {w: [u for u in words if one_apart(w, u)] for w in words}
    form = {w: min(near[w], key=lambda u: (-words[u], u), default=None) for w in words}
    form = {w: f if f and words[f] >= 5 * words[w] else None for w, f in form.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    assert {tuple(r) for r in rows} == {(w, form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}
    assert len(rows) == len(words)


def test_words_of_odd_texts(spark):
    texts = ["Straße STRASSE straße", None, "", "abc abcdefg1ABCDEFG", "ÄÖÜäöü ÄÖÜäöü", "überall " * 50_000]
    docs = spark.createDataFrame([(None if i == 0 else i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, word string")
    found = {r.word: r.n for r in frequent_words(letter_runs(docs), least_count=2).collect()}
    assert found == {"straße": 2, "abcdefg": 2, "ÄÖÜäöü": 2, "überall": 50_000}
    assert spelling_groups(frequent_words(letter_runs(docs.limit(0)))).collect() == []
