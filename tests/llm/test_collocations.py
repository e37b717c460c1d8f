"""Phrases, counts and scores against plain counting of all runs of words."""

import collections
import random
import re

import pytest

from voltline.llm.collocations import collocations

LOWER = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})


def plain(rows, least, top):
    counts = collections.defaultdict(collections.Counter)
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = [w for w in re.split("[ \t]+", piece) if w]
            for n in range(1, 5):
                counts[lang or "und"].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    out = set()
    for lang, f in counts.items():
        phrases = {g: a for g, a in f.items() if len(g) > 1 and a >= least}
        inside = {g[i:j] for g, a in phrases.items() for i in range(len(g)) for j in range(i + 2, len(g) + 1) if j - i < len(g) and 100 * a >= 80 * f[g[i:j]]}
        scored = []
        for g, a in phrases.items():
            if g not in inside:
                score, _, left, right = min((2_000_000 * a // (f[g[:k]] + f[g[k:]]), k, f[g[:k]], f[g[k:]]) for k in range(1, len(g)))
                scored.append((-score, -a, " ".join(g).encode(), left, right))
        n = sum(a for g, a in f.items() if len(g) == 1)
        out |= {(lang, i + 1, p.decode(), -a, left, right, n, -s) for i, (s, a, p, left, right) in enumerate(sorted(scored)[:top])}
    return out


@pytest.mark.parametrize("per_group", [2_000_000, 60])
def test_phrases_equal_plain_counts(spark, per_group):
    """With few suffixes to a group, frequent pairs are split over groups."""
    draw = random.Random(5)
    common = ["Über", "x", "naïve", "dog", "A", "zz", "1%", " "]
    rows = [("de", None), (None, ""), ("fr", "..,;\n \t"), (None, "so it goes " * 40), ("en", "x x x x x x. x\tx x"), ("en", "New York, new york! " * 30)]
    rows += [(draw.choice(["en", "de", None, ""]), "".join(w + draw.choice([" ", " ", " ", "  ", ", ", "\n"]) for w in draw.choices(common, range(1, 9), k=draw.randint(0, 60)))) for _ in range(150)]
    docs = spark.createDataFrame([(lang, text, 1, "x") for lang, text in rows], "lang string, text string, f int, word string")
    found = collocations(docs, least=10, top=40, per_group=per_group).collect()
    # An empty language is one of its own; plain() takes it under another name.
    want = {("" if r[0] == "-" else r[0], *r[1:]) for r in plain([("-" if lang == "" else lang, text) for lang, text in rows], 10, 40)}
    assert {tuple(r) for r in found} == want and len(found) == len(want)


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], "doc_id bigint, lang string, text string")).collect() == []
