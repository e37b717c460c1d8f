"""The whole pipeline on a small made-up corpus."""

import random

import corpus_pipeline


def test_stages_take_effect(spark, tmp_path):
    """Made-up prose, one shouting text, copies, a benchmark passage and an invented address."""
    rng = random.Random(3)
    some = lambda n=80: " ".join("".join(rng.choices("abdeilnorst", k=rng.randrange(2, 9))) for _ in range(n))
    passage = some(12)
    texts = {i: some() for i in range(300)} | {i: some().upper().replace(" ", "!! ") for i in range(300, 400)}
    texts |= {401: texts[2], 402: texts[2] + " end", 403: f"{some(40)} {passage} {some(40)}", 404: f"{some()} a.b@mail.example.com {some()}", 405: None}
    rows = [(i, t, "en", "s", len(t or ""), "y", 7, "p", "f") for i, t in texts.items()]
    clashing = "y string, score int, predicted string, Quality_Score string"
    spark.createDataFrame([*rows, rows[5], rows[5]], f"doc_id bigint, text string, lang string, source string, n_chars bigint, {clashing}").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, int(i < 300)) for i in range(400)], "doc_id bigint, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([("q", passage)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == columns, name
    assert docs.count() == docs.select("doc_id").distinct().count()
    assert [tuple(r) for r in docs.select("y", "score", "predicted", "Quality_Score").distinct().collect()] == [("y", 7, "p", "f")]
    kept = {r.doc_id: r.text for r in docs.collect()}
    assert set(range(300)) | {404} <= kept.keys() and not kept.keys() & {*range(300, 400), 401, 402, 403}
    assert " <email> " in kept[404]
    encoded = {r.doc_id: r.n_tokens for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert encoded.keys() == kept.keys() and encoded[0] > 0
