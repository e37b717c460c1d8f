"""Personal data: patterns against plain regular expressions, likelihood slopes and learned secrets."""

import random
import re

import numpy as np
import pytest

from voltline.llm.personal_data import (
    FEATURES,
    KINDS,
    OUTSIDE,
    TOKEN,
    SegmentModel,
    all_spans,
    base_spans,
    cue,
    document_personal_data,
    find_personal_data,
    fit_segments,
    impossible,
    in_order,
    joined,
    luhn,
    redact,
    regions,
    span_features,
)

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _plain(text):
    out = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m.group())
            fits = {"email": True, "ip": all(int(p) <= 255 for p in m.group().split(".")) if kind == "ip" else 0, "card": 14 <= len(digits) <= 19 and luhn(digits), "phone": 10 <= len(digits) <= 15}
            if fits[kind]:
                out.append((*m.span(), kind))
    return in_order(out)


def test_patterns_equal_plain_expressions():
    """Made-up snippets: none of the addresses, cards or numbers is real."""
    rng = random.Random(9)
    parts = ["a@b.co", "@", ".", "x_y", "4111 1111 1111 1111", "1.2.3.4", "256.1.1.1", "0.0.0.00255", "+1 (555) 010-9999", "-", " ", "é", "12", "+", "a@b", "%", "4111111111111111", "\n"]
    for _ in range(4000):
        text = "".join(rng.choices(parts, k=rng.randrange(1, 12)))
        assert base_spans(text) == _plain(text), text


def test_secrets_are_learned_and_redacted(spark):
    """Made-up secrets, cards and addresses in made-up prose."""
    rng = random.Random(4)
    code = lambda n: "".join(rng.choices("0123456789abcdef", k=n))
    forms = [lambda: f"password={code(18)}", lambda: f'token = "{code(32)}"', lambda: "AKIA" + "".join(rng.choices("ABCDEFGH234567", k=16)), lambda: "call +1 (555) 010-2345", lambda: "room 12 of 40", lambda: f"mail ab.{rng.randrange(99)}@mail.example.com"]
    text = lambda f: f"the thing was there {f()} and then it went on. "
    docs = spark.createDataFrame([(i, text(forms[i % 6]) * 2, 1) for i in range(240)] + [(900, None, 1), (901, "", None), (902, "9" * 300_000, 1), (903, "é a@b.co", 1)], "doc_id bigint, text string, found int")
    model = fit_segments(docs)
    rows = {r.doc_id: r for r in find_personal_data(docs, model).collect()}
    kinds = lambda i: {s.kind for s in rows[i].found}
    assert all(kinds(i) == ({"secret"} if i % 6 < 3 else {"phone"} if i % 6 == 3 else set() if i % 6 == 4 else {"email"}) for i in range(240))
    assert [rows[i].found for i in (900, 901, 902)] == [[], [], []]
    assert joined([(s.b, s.e, s.kind) for s in rows[903].found]) == "email:2:8"
    clean = {r.doc_id: r.text for r in redact(docs, model).collect()}
    assert clean[903] == "é <email>" and clean[900] is None and "password=<secret>" in clean[0]
    assert redact(docs.limit(0), fit_segments(docs.limit(0))).count() == 0


def _every_segmentation(text, tokens):
    """All ways to cut the tokens into typed segments, as lists of (first, end, type)."""
    def cut(at):
        if at == len(tokens):
            yield []
        for end in range(at + 1, len(tokens) + 1):
            barred = impossible(text[tokens[at][0] : tokens[end - 1][1]])
            for kind in range(OUTSIDE + 1):
                if (kind != OUTSIDE or end == at + 1) and kind not in barred:
                    for rest in cut(end):
                        yield [(at, end, kind), *rest]
    return cut(0)


def _counts(text, tokens, path):
    held, after = np.zeros((FEATURES, len(KINDS) + 1)), np.zeros((len(KINDS) + 1,) * 2)
    for (a, b, kind), before in zip(path, [OUTSIDE, *(k for _, _, k in path)]):
        held[span_features(text, tokens, a, b, cue(text, tokens[a][0])), kind] += 1
        after[before, kind] += 1
    return held, after


def test_decoder_and_slopes_equal_all_segmentations():
    """Made-up text; one step of fitting shows the slope, as its size is known from the step."""
    text = "key=abc123 1.2.3.4"
    tokens = [t.span() for t in TOKEN.finditer(text)]
    paths = [(p, *_counts(text, tokens, p)) for p in _every_segmentation(text, tokens)]
    rng = np.random.default_rng(5)
    for _ in range(5):
        model = SegmentModel()
        model.weights, model.after = rng.normal(size=model.weights.shape), rng.normal(size=model.after.shape)
        best = max(paths, key=lambda p: (p[1] * model.weights).sum() + (p[2] * model.after).sum())[0]
        assert model.best(text, tokens) == [s for s in best if s[2] != OUTSIDE]
    truth = [(2, 3, KINDS.index("secret"))]
    wanted = next((h, a) for p, h, a in paths if [s for s in p if s[2] != OUTSIDE] == truth)
    model = SegmentModel()
    model.fit([(text, tokens, truth)], epochs=1, rate=1.0)
    for step, own, which in ((model.weights, wanted[0], 1), (model.after, wanted[1], 2)):
        slope = own - sum(p[which] for p in paths) / len(paths)
        assert step == pytest.approx(slope / np.sqrt(1e-2 + slope**2), abs=1e-6)


def test_forms_that_no_example_had(spark):
    """Made-up secrets and numbers; the model saw only ``password=`` secrets and numbers with a country code."""
    rng = random.Random(6)
    code = lambda: "".join(rng.choices("0123456789abcdef", k=18))
    forms = [lambda: f"password={code()}", lambda: f"+1 ({rng.randrange(200, 999)}) 555-{rng.randrange(1000, 9999)}", lambda: f"room {rng.randrange(99)} of {rng.randrange(99)}", lambda: f"at {rng.randrange(10, 23)}:30 on 2025-11-{rng.randrange(10, 30)}"]
    model = fit_segments(spark.createDataFrame([(i, f"there it was {forms[i % 4]()} and then it went on") for i in range(400)], "doc_id int, text string"))
    found = lambda text: [(text[a:b], k) for a, b, k in all_spans(text, model)]
    assert found("we set secret=9f8e7d6c5b4a39281706 there") == [("9f8e7d6c5b4a39281706", "secret")]
    assert found("the api_key: sk_live_51Hx82kd9s0aQ was lost") == [("sk_live_51Hx82kd9s0aQ", "secret")]
    assert found("he wrote password=correcthorse again") == [("correcthorse", "secret")]
    assert found("call me at (555) 010-2345 today") == [("(555) 010-2345", "phone")]
    for clean in ("the time: noon, as he said", "room 12 of 40 in 1999", "at 12:30 on 2025-11-10", "in 1999 2005", "12 34 56 78", "v 10.20.30", "pi 3.14 at 12:30:45 on 2026-01-10", "result = total of it", "no digits here"):
        assert found(clean) == []


def test_long_words_take_linear_time():
    assert regions("a" * 2_000_000 + " 1") and not regions("a b" * 1000) and regions("=" * 300_000 + "a" * 300_000)


def test_rare_secrets_among_many_numbers(spark):
    """Made-up secrets in 5 of 6,000 made-up texts full of plain numbers."""
    rng = random.Random(8)
    code = lambda n: "".join(rng.choices("0123456789abcdef", k=n))
    number = lambda: rng.choice([str(rng.randrange(10**6)), f"{rng.randrange(100)}.{rng.randrange(100)}", f"{rng.randrange(1900, 2030)}-{rng.randrange(10, 13)}"])
    rows = [(i, f"there were {number()} of them in the end and {number()} more") for i in range(6000)]
    for i in range(5):
        rows[i * 1000] = (i * 1000, f"it was password={code(18)} that day")
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    found = find_personal_data(docs, fit_segments(docs)).where("exists(found, s -> s.kind = 'secret')")
    assert {r.doc_id for r in found.collect()} == {0, 1000, 2000, 3000, 4000}


def test_whole_folder(spark, tmp_path):
    spark.createDataFrame([(1, "a@b.co 1.2.3.4"), (2, None)], "doc_id bigint, text string").write.parquet(str(tmp_path / "documents.parquet"))
    row = document_personal_data(spark, str(tmp_path)).orderBy("doc_id").first()
    assert (row.n_email, row.n_ip, row.n_card, row.spans) == (1, 1, 0, "email:0:6,ip:7:14")
