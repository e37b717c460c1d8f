"""Byte-level BPE encoding of whole texts from a rank file, however long their white space is."""

from __future__ import annotations

import base64
import re

import numpy as np
import tiktoken
from pyspark.broadcast import Broadcast
from pyspark.sql import SparkSession

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The characters that \s stands for in PATTERN; Python's own \s knows four more.
LONG_WHITE_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{50000,}")
_LOADED: dict[int, ByteEncoder] = {}


class ByteEncoder:
    """Token ids of a text; ``special`` names tokens that are not made of bytes, such as an end mark."""

    def __init__(self, ranks: bytes, special: dict[str, int] | None = None) -> None:
        self.special = special or {}
        self.table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
        self.words = tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=self.table, special_tokens=self.special)
        self.whole = tiktoken.Encoding("whole", pat_str="(?s:.+)", mergeable_ranks=self.table, special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        """Token ids as unsigned 32-bit integers.

        A long run of white space is too much for the pattern, which would take all of it but the last
        character as one piece.  Such a run is cut out and encoded as that piece.
        """
        cuts = list(LONG_WHITE_SPACE.finditer(text)) if len(text) >= 50_000 else []
        if not cuts:
            return self.words.encode_to_numpy(text, allowed_special="all", disallowed_special=())
        out, at = [], 0
        for run in cuts:
            end = run.end() if run.end() == len(text) else run.end() - 1
            out.append(self.words.encode_to_numpy(text[at : run.start()], allowed_special="all", disallowed_special=()))
            out.append(self.whole.encode_to_numpy(text[run.start() : end], disallowed_special=()))
            at = end
        out.append(self.words.encode_to_numpy(text[at:], allowed_special="all", disallowed_special=()))
        return np.concatenate(out)


def shared_ranks(spark: SparkSession, ranks_file: str) -> Broadcast:
    """The content of a rank file that the calling process can read, for the executors."""
    with open(ranks_file, "rb") as f:
        return spark.sparkContext.broadcast(f.read())


def worker_encoder(ranks: bytes, special: dict[str, int] | None = None) -> ByteEncoder:
    """The encoder of these ranks, built once per Python worker."""
    key = hash((ranks, *sorted((special or {}).items())))
    if key not in _LOADED:
        _LOADED[key] = ByteEncoder(ranks, special)
    return _LOADED[key]
