"""BPE encoding that reuses the encodings of text chunks shared between documents, and decoding.

Texts are cut at white space where a rolling hash of the bytes before it hits a target value, so equal
passages give equal chunks wherever they stand.  A chunk is encoded once and looked up afterwards.
Where two chunks meet, the words around the join are encoded together; if that differs from the
separate encodings, the chunks are merged and encoded as one, until every join agrees.

Tables of known chunks live in the Python worker, within a size limit, and are kept between tasks.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from voltline.llm.batches import map_slices
from voltline.llm.wordhash import mix

MEAN_WORDS = 96
WINDOW = 8
MOST_CHUNKS, MOST_WORDS, MOST_JOINS = 20_000, 800_000, 100_000
MARK, MARKED_AT_ONCE = "|", 500
_LOADED: dict[int, ReusingEncoder] = {}


def cut_points(data: np.ndarray, mean_words: int = MEAN_WORDS) -> np.ndarray:
    """Positions of the spaces and line breaks at which a text's bytes are cut."""
    spaces = np.flatnonzero((data == 32) | (data == 10))
    spaces = spaces[spaces >= WINDOW]
    rolled = np.zeros(len(spaces), np.uint64)
    with np.errstate(over="ignore"):
        for k in range(WINDOW, 0, -1):
            rolled = rolled * np.uint64(0x100000001B3) + data[spaces - k]
        return spaces[mix(rolled) % np.uint64(mean_words) == 0]


class ReusingEncoder:
    """Encodes texts exactly as the tokenizer does on whole texts, without its special tokens."""

    def __init__(self, definition: str, mean_words: int = MEAN_WORDS) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.mean_words = mean_words
        # Some vocabularies have tokens with white space in them; then texts can't be put together from words.
        self.by_words = self._plain(["ab  ab\nab"])[0] == self._plain(["ab"])[0] * 3
        self.mark = self.tokenizer.encode(MARK, add_special_tokens=False).ids
        self.names: list[str] | None = None
        self.chunks: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}
        self.joins: dict[tuple[str, str], bool] = {}

    def _plain(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _pieces(self, texts: list[str]) -> list[bytes]:
        """Like ``_plain`` but faster for many short texts: they are encoded in one go, with marks between them.

        Texts that hold the mark, and groups in which the marks are not found again, are encoded singly.
        """
        if len(self.mark) != 1:
            return self._plain(texts)
        out: dict[str, bytes] = {}
        unmarked = [t for t in texts if MARK not in t]
        groups = [unmarked[i : i + MARKED_AT_ONCE] for i in range(0, len(unmarked), MARKED_AT_ONCE)]
        for group in groups:
            (packed,) = self._plain([f" {MARK} ".join(group)])
            marks = (np.flatnonzero(np.frombuffer(packed, "<u4") == self.mark[0]) * 4).tolist()
            if len(marks) == len(group) - 1:
                out.update((t, packed[a:b]) for t, a, b in zip(group, [0, *(m + 4 for m in marks)], [*marks, len(packed)], strict=True))
        single = [t for t in texts if t not in out]
        out.update(zip(single, self._plain(single), strict=True))
        return [out[t] for t in texts]

    def _learn(self, table: dict, wanted: set, most: int, encode) -> None:
        """Add what ``table`` lacks of ``wanted``; a full table keeps only what is wanted now."""
        new = [x for x in wanted if x not in table]
        if len(table) + len(new) > most:
            kept = {x: table[x] for x in wanted if x in table}
            table.clear()
            table.update(kept)
        table.update(zip(new, encode(new), strict=True))

    def _by_words(self, chunks: list[str]) -> list[bytes]:
        split = [c.replace("\n", " ").split(" ") for c in chunks]
        self._learn(self.words, {w for c in split for w in c}, MOST_WORDS, self._pieces)
        return [b"".join([self.words[w] for w in c]) for c in split]

    def _agree(self, joins: list[tuple[str, str]]) -> list[bool]:
        self._learn(self.words, {w for j in joins for w in j}, MOST_WORDS, self._pieces)
        return [whole == self.words[a] + self.words[b] for whole, (a, b) in zip(self._pieces([f"{a} {b}" for a, b in joins]), joins, strict=True)]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers."""
        if not self.by_words:
            return self._plain(texts)
        cut = []
        for text in texts:
            data = text.encode()
            at = [0, *cut_points(np.frombuffer(data, np.uint8), self.mean_words).tolist(), len(data)]
            cut.append([data[a:b].decode() for a, b in zip(at[:-1], at[1:], strict=True)])
        joins = [[(a.replace("\n", " ").rsplit(" ", 1)[-1], b[1:].replace("\n", " ").split(" ", 1)[0]) for a, b in zip(c[:-1], c[1:], strict=True)] for c in cut]
        self._learn(self.joins, {j for c in joins for j in c}, MOST_JOINS, self._agree)
        merged = []
        for parts, around in zip(cut, joins, strict=True):
            kept, broken = parts[:1], False
            for part, join in zip(parts[1:], around, strict=True):
                if self.joins[join]:
                    kept.append(part)
                else:
                    kept[-1] += part
                    broken = True
            merged.append((kept, broken))
        self._learn(self.chunks, {c for kept, _ in merged for c in kept}, MOST_CHUNKS, self._by_words)
        whole = iter(self._plain([t for t, (_, broken) in zip(texts, merged, strict=True) if broken]))
        return [next(whole) if broken else b"".join([self.chunks[c] for c in kept]) for kept, broken in merged]

    def decode(self, ids: bytes) -> str:
        """The tokenizer's text for packed ids, special tokens included."""
        numbers = np.frombuffer(ids, "<u4").tolist()
        if self.tokenizer.decoder is not None:
            return self.tokenizer.decode(numbers, skip_special_tokens=False)
        if self.names is None:  # without a decoder, the text is the tokens' names with spaces between them
            self.names = [self.tokenizer.id_to_token(i) for i in range(self.tokenizer.get_vocab_size())]
        return " ".join([self.names[i] for i in numbers])


def _encoder(definition: str) -> ReusingEncoder:
    key = hash(definition)
    if key not in _LOADED:
        _LOADED[key] = ReusingEncoder(definition)
    return _LOADED[key]


def _definition(df: DataFrame, tokenizer_file: str):
    with open(tokenizer_file, encoding="utf-8") as f:
        return df.sparkSession.sparkContext.broadcast(f.read())


def encode_documents(docs: DataFrame, tokenizer_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Columns id, ``n_tokens`` and ``ids``: the tokens as packed little-endian unsigned 32-bit integers.

    Null and empty texts have no tokens.  Rows with repeated ids stay separate.
    """
    definition = _definition(docs, tokenizer_file)

    def encode(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids = _encoder(definition.value).encode([t or "" for t in batch["text"].to_pylist()])
        return pa.RecordBatch.from_arrays([batch["id"], pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(ids, pa.binary())], names=["id", "n_tokens", "ids"])

    kind = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    return map_slices(rows, encode, f"id {kind}, n_tokens bigint, ids binary").withColumnRenamed("id", id_column)


def decode_documents(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``decoded``, the text that the tokenizer gives for packed ``ids``; null ids give an empty text."""
    definition = _definition(encoded, tokenizer_file)

    def decode(batch: pa.RecordBatch) -> pa.RecordBatch:
        encoder = _encoder(definition.value)
        texts = pa.array([encoder.decode(x or b"") for x in batch["ids"].to_pylist()], pa.string())
        return pa.RecordBatch.from_arrays([*batch.columns, texts], names=[*batch.schema.names, "decoded"])

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return map_slices(encoded, decode, f"{columns}, decoded string", text_column="ids")


def round_trip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every document of a corpus folder; digests tell ids and texts apart."""
    vocabulary = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoded = encode_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), vocabulary)
    return decode_documents(encoded, vocabulary).select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
