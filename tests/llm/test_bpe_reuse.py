"""Encoding with reuse must equal the tokenizer on whole texts, and decoding must too."""

import os
import random

import numpy as np
from tokenizers import Tokenizer

from voltline.llm.bpe_reuse import ReusingEncoder, decode_documents, encode_documents


def test_equals_whole_text_encoding(spark):
    """Made-up texts with shared passages, odd white space, marks after spaces and special tokens."""
    rng = random.Random(2)
    words = ["The", "don't", "'s", "é", "é", "́x", "<|endoftext|>", "a<|startoftext|>b", "12,5", "\t", " ", "漢字", "ΟΔΟΣ", "\r\n", "...", "İ", "\x1c"]
    passage = " ".join(rng.choices(words, k=300))
    texts = [" ".join(rng.choices(words, k=rng.randrange(400))) + rng.choice(["", "\n", "  "]) + passage for _ in range(60)] + ["", None, " ", "\n\n", "a" * 50_000, "x y " * 30_000]
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id bigint, text string, ids string")
    rows = {r.doc_id: r for r in decode_documents(encode_documents(docs.repartition(2), path), path).collect()}
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(rows[i].ids, "<u4").tolist() == ids
        assert rows[i].n_tokens == len(ids)
        assert rows[i].decoded == tokenizer.decode(ids, skip_special_tokens=False)


def test_disagreeing_joins_are_encoded_as_one():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        encoder = ReusingEncoder(f.read(), mean_words=1)
    encoder.joins = {("beta", "gamma"): False}
    text = "alphabet beta gamma delta"
    assert encoder.encode([text]) == encoder._plain([text])


def test_vocabulary_with_spaces_in_its_tokens(spark):
    """A byte-level vocabulary has tokens that begin with a space, so words can't be encoded alone."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    texts = ["one two  three\nfour " * 200, None, "x"]
    rows = decode_documents(encode_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"), path), path).collect()
    for row in rows:
        assert np.frombuffer(row.ids, "<u4").tolist() == tokenizer.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.decoded == (texts[row.doc_id] or "")


def test_repeated_rows_and_empty_table(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.createDataFrame([(1, "same text")] * 3, "doc_id bigint, text string")
    assert encode_documents(docs, path).count() == 3 and encode_documents(docs.limit(0), path).count() == 0
