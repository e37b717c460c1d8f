"""The factorisation machine: pair identity, held-out accuracy and odd rows."""

import itertools
import random

import numpy as np

from voltline.llm.labelled import fold
from voltline.llm.quality import FOLDS, HELD_OUT, FactorisationMachine, fit_quality, score_quality


def test_score_sums_all_pairs():
    model = FactorisationMachine(6)
    model.linear[:] = np.arange(6) / 10
    f, x = np.array([0, 2, 5]), np.array([1.0, 0.5, 2.0], np.float32)
    raw = (model.linear[f] * x).sum() + sum(model.pairs[f[i]] @ model.pairs[f[j]] * x[i] * x[j] for i, j in itertools.combinations(range(3), 2))
    assert np.isclose(model.score(np.array([0, 3]), f, x)[0], 1 / (1 + np.exp(-raw)), atol=1e-6)


def test_held_out_accuracy_and_odd_rows(spark):
    """Made-up texts: label 0 repeats words or shouts."""
    rng = random.Random(1)
    good = lambda: " ".join("".join(rng.choices("abcdeilnorst", k=rng.randrange(2, 9))) for _ in range(60)) + "."
    bad = lambda: rng.choice([lambda: good().upper().replace(" ", "!! "), lambda: "spam eggs " * 40])()
    rows = [(i, good() if i % 3 else bad(), int(bool(i % 3)), None) for i in range(900)]
    docs = spark.createDataFrame([(i, t, n) for i, t, _, n in rows] + [(-1, None, 5), (-2, "", None)], "doc_id bigint, text string, score int")
    labels = spark.createDataFrame([(i, y) for i, _, y, _ in rows], "doc_id bigint, quality int")
    scored = score_quality(docs, fit_quality(docs, labels))
    held = {r.doc_id: r for r in scored.where(fold("doc_id", FOLDS) == HELD_OUT).collect()}
    right = [held[i].predicted == y for i, _, y, _ in rows if i in held]
    assert len(right) > 200 and np.mean(right) > 0.97
    assert scored.where("doc_id < 0 and score between 0 and 1").count() == 2
    for kind in (0, 1):  # with labels of one kind, nothing else is predicted
        only = score_quality(docs.withColumn("y", fold("doc_id", 9)), fit_quality(docs.withColumn("y", fold("doc_id", 9)), labels.where(f"quality = {kind}")))
        assert [tuple(r) for r in only.select("predicted").distinct().collect()] == [(kind,)]
    assert score_quality(docs.limit(0), fit_quality(docs.limit(0), labels)).count() == 0
