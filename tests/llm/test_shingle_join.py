"""Groups of similar documents against a comparison of all pairs."""

import random

import numpy as np

from voltline.llm.components import components
from voltline.llm.shingle_join import PERCENT, signatures, similar_groups


def _sets(text):
    w = (text or "").lower().split()
    return {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))} if w else set()


def _plain(texts):
    sets, root = [_sets(t) for t in texts], list(range(len(texts)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                x, y = sorted((top(i), top(j)))
                root[y] = x
    return {i: (len(s), top(i)) for i, s in enumerate(sets)}


def test_groups_equal_all_pairs(spark):
    """Made-up texts: edited copies of all degrees, short texts, a shared passage and odd rows."""
    rng = random.Random(8)
    some = lambda n: [f"w{rng.randrange(3000)}" for _ in range(n)]
    passage, texts = some(60), []
    for n in [5, 6, 7, 8, 9, 10, 12, 15, 20, 40, 120, 500]:
        base = some(n)
        for _ in range(25):
            copy = list(base)
            for _ in range(rng.randrange(max(2, n // 15))):
                copy[rng.choice([0, -1, rng.randrange(n)])] = some(1)[0]
            texts.append(" ".join(copy[: rng.choice([n, n, n - 1])]))
    texts += [" ".join(some(50) + passage + some(rng.randrange(40))) for _ in range(40)]
    texts += [None, "", " \t\n", "one", "ONE", "one two", "x " * 50_000, "x " * 9, " ".join(some(30_000))]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id bigint, text string, key int").repartition(5)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_groups(docs).collect()}
    assert got == _plain(texts)
    assert similar_groups(docs.limit(0)).count() == 0


def test_similar_sets_share_a_signature():
    """Pairs exactly at the threshold, over all small sizes."""
    rng = np.random.default_rng(0)
    none = np.empty(0, np.uint64)
    for n in [*range(3, 60), 100, 137, 400]:
        for extra in range(n // 3 + 1):
            pool = rng.integers(0, 1 << 63, n + extra + n, dtype=np.uint64)
            out = 0
            while 100 * (n - out - 1) >= PERCENT * (n + extra):
                out += 1
            a, b = np.sort(pool[:n]), np.sort(np.concatenate([pool[out:n], pool[n : n + extra]]))
            if 100 * (n - out) >= PERCENT * (n + extra):
                assert len(np.intersect1d(signatures(a, none), signatures(b, none))), (n, extra)


def test_long_chains_are_one_component(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(300)] + [(1000, 1001)], "a bigint, b bigint")
    roots = {r.node: r.root for r in components(chain).collect()}
    assert roots == dict.fromkeys(range(301), 0) | {1000: 1000, 1001: 1000}
