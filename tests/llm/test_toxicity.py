"""Nearest examples against brute force, held-out accuracy and odd rows."""

import random
import zlib

import numpy as np

from voltline.llm.labelled import fold
from voltline.llm.toxicity import FOLDS, HELD_OUT, ExampleIndex, build_examples, score_toxicity


def test_block_max_search_equals_brute_force():
    rng = np.random.default_rng(4)
    n, m = 700, 40
    dense = rng.integers(1, 4, (n, m)) * (rng.random((n, m)) < 0.08)
    y = (rng.random(n) < 0.5).astype(float)
    dense[:, :20] *= (rng.random((n, 20)) < 0.1 + 0.9 * y[:, None]).astype(int)
    dense[:, 20:] *= (rng.random((n, 20)) < 1 - 0.9 * y[:, None]).astype(int)
    rows, terms = np.nonzero(dense)
    index = ExampleIndex([str(i) for i in range(n)], y, rows, terms.astype(np.uint64), dense[rows, terms], 0.5)
    v = index.vocabulary.astype(int)
    weights = np.where(dense[:, v] > 0, (1 + np.log(np.maximum(dense[:, v], 1))) * index.idf, 0)
    weights /= np.maximum(np.sqrt((weights**2).sum(axis=1)), 1e-9)[:, None]
    for i in range(0, n, 7):
        t = np.flatnonzero(dense[i, v])
        if len(t):
            _, found = index.nearest(t, dense[i, v][t])
            best = np.sort(weights @ weights[i])[::-1][: len(found)]
            assert len(found) == min(15, int((weights @ weights[i] > 0).sum()))
            assert np.allclose(found, best)


def test_held_out_accuracy_and_odd_rows(spark):
    """Made-up texts: label 1 holds one or two of six mild stand-ins for insults."""
    rng = random.Random(1)
    plain = lambda: [rng.choice("abcdefgh") + rng.choice("aeiou") + rng.choice("lmnrst") for _ in range(60)]
    bad = ["Blockhead", "ninny,", "twerp", "dimwit", "oaf!", "nitwit"]
    rows = []
    for i in range(1200):
        text = plain()
        for _ in range(rng.randrange(1, 3) if i % 5 == 0 else 0):
            text[rng.randrange(60)] = rng.choice(bad)
        rows.append((i, " ".join(text), int(i % 5 == 0)))
    docs = spark.createDataFrame([(i, t, 0.0) for i, t, _ in rows] + [(-1, None, None), (-2, "", 1.0)], "doc_id bigint, text string, score double")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows], "doc_id bigint, toxic int")
    scored = score_toxicity(docs, build_examples(docs, labels))
    held = {r.doc_id: r for r in scored.where(fold("doc_id", FOLDS) == HELD_OUT).collect()}
    assert np.mean([held[i].predicted == y for i, _, y in rows if i in held]) > 0.98
    assert scored.where("doc_id < 0 and score < 0.5 and size(evidence) = 0").count() == 2
    assert score_toxicity(docs, build_examples(docs, labels.limit(0))).where("score = 0.5").count() == 1202


def test_rare_insults_are_found(spark):
    """Made-up texts: each of 80 invented insults stands in a few texts of label 1 only."""
    rng = random.Random(2)
    plain = lambda: [rng.choice("abcdefgh") + rng.choice("aeiou") + rng.choice("lmnrst") for _ in range(60)]
    rows = []
    for i in range(1500):
        text = plain()
        for _ in range(2 if i % 5 == 0 else 0):
            text[rng.randrange(60)] = f"dolt{rng.randrange(80)}"
        rows.append((i, " ".join(text), int(i % 5 == 0)))
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows], "doc_id bigint, toxic int")
    scored = score_toxicity(docs, build_examples(docs, labels)).where(fold("doc_id", FOLDS) == HELD_OUT).collect()
    assert np.mean([r.predicted for r in scored if r.doc_id % 5 == 0]) > 0.9
    assert np.mean([r.predicted for r in scored if r.doc_id % 5]) < 0.05


def test_an_example_has_no_vote_on_its_own_score(spark):
    """Made-up texts; one harmless text is wrongly labelled toxic."""
    texts = {i: f"calm river {i % 7} green meadow" for i in range(40)} | {i: f"vile insult {i % 7} rotten fool" for i in range(40, 80)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    wrong = next(i for i in range(40) if zlib.crc32(str(i).encode()) % 5)
    labels = spark.createDataFrame([(i, int(i >= 40 or i == wrong)) for i in texts], "doc_id bigint, toxic int")
    row = score_toxicity(docs, build_examples(docs, labels)).where(f"doc_id = {wrong}").first()
    assert row.predicted == 0 and row.evidence and all(e.doc_id != str(wrong) for e in row.evidence)
