"""Tokens of sections against offsets that the encoder itself reports."""

import base64
import os

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from voltline.llm.byte_bpe import PATTERN
from voltline.llm.token_counts import attribute, section_tokens


def test_counts_follow_token_offsets(spark):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(ranks, "rb") as f:
        table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    encoder = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})
    texts = ["one two\n\n\n  three\nfour", "é漢字\n漢", "\n", "x", "", None, "tail\n", "long words " * 5_000 + "\nend", "<|endoftext|>"]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id bigint, text string, n_tokens int")
    for rule in ("start", "end", "share"):
        for row in section_tokens(docs, ranks, rule).collect():
            text = texts[row.doc_id] or ""
            tokens = [encoder.decode_single_token_bytes(t) for t in encoder.encode_ordinary(text)]
            lines = text.encode().splitlines(keepends=True) if text else []
            owner = [i for i, line in enumerate(lines) for _ in line]
            want, at = [0.0] * len(lines), 0
            for t in tokens:
                held = owner[at : at + len(t)]
                for i in {"start": held[:1], "end": held[-1:], "share": held}[rule]:
                    want[i] += 1 / len(held) if rule == "share" else 1
                at += len(t)
            assert row.n_tokens == len(tokens)
            assert np.allclose(row.section_tokens, want)


def test_crossing_tokens_are_counted():
    counts, crossing = attribute(np.array([2, 4, 1]), np.array([0, 3, 5]), "share")
    assert counts.tolist() == [1.25, 0.5, 1.25] and crossing == 1


def test_very_long_white_space(spark):
    """A run of white space is one piece but for its last character, however long it is."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    texts = ["a" + " " * 2_000_000 + "b", " " * 60_000, "\n" * 60_000 + "x", "\u2003" * 55_000 + "."]
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = section_tokens(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"), ranks).collect()
    assert [r.n_tokens for r in sorted(rows)] == [len(whole.encode(t, add_special_tokens=False).ids) for t in texts]
