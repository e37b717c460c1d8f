"""Packing: slots against a simulation piece by piece, pieces against the whole text's ids."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from voltline.llm.packing import document_pieces, pack, plan_slots


def check_packed(rows, capacity):
    """Every sequence is filled from 0 without gaps and holds at most ``capacity``."""
    filled = {}
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == filled.get(row.sequence_id, 0)
        filled[row.sequence_id] = row.offset + row.length
        assert filled[row.sequence_id] <= capacity
    return len(filled)


@pytest.mark.parametrize("seed", range(20))
def test_plan_equals_best_fit_piece_by_piece(seed):
    draw = random.Random(seed)
    capacity = draw.choice([7, 50, 200])
    lengths = sorted((draw.randint(1, capacity) for _ in range(draw.randint(0, 400))), reverse=True)
    space = []
    for n in lengths:
        fits = [s for s in space if s >= n]
        if fits:
            space.remove(min(fits))
        space.append((min(fits) if fits else capacity) - n)
    slots = plan_slots({n: lengths.count(n) for n in lengths}, capacity)
    used, ranks = {}, {n: [] for n in lengths}
    for length, first, end, sequence, each, before in slots:
        for i in range(end - first):
            ranks[length].append(first + i)
            used.setdefault(sequence + i // each, []).append((before + i % each * length, length))
    assert all(sorted(r) == list(range(lengths.count(n))) for n, r in ranks.items())
    for parts in used.values():
        assert all(a + n == b for (a, n), (b, _) in zip(sorted(parts), sorted(parts)[1:]))
        assert min(parts)[0] == 0 and sum(n for _, n in parts) <= capacity
    assert len(used) == len(space)


def test_documents_are_cut_and_packed(spark):
    folder = os.environ["TOKENIZER_DIR"]
    texts = [None, "", "one two", "one two", "word " * 300, "x" * 40, "<|endoftext|> é漢", "a" + " " * 60_000 + "b", "\n" * 50_000, *["same text again"] * 30]
    docs = spark.createDataFrame([(i % 40, t, 1, 2) for i, t in enumerate(texts)], "doc_id bigint, text string, length int, rank int")
    pieces = document_pieces(docs, os.path.join(folder, "byte_bpe_50k.tiktoken"), capacity=64)
    rows = pack(pieces, 64).collect()
    whole = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    want = []
    for i, text in enumerate(texts):
        ids = np.array([*whole.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        cuts = [0, *range(len(ids) % 64 or 64, len(ids) + 1, 64)]
        want += [(i % 40, k, a, b - a, zlib.crc32(ids[a:b].tobytes())) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    assert sorted((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows) == sorted(want)
    assert check_packed(rows, 64) == -(-sum(r.length for r in rows) // 64)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert pack(document_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))).collect() == []
