"""Count tokens per section of a document from one encoding of the whole text.

Each document is encoded once.  Its tokens' byte spans are then joined with the sections' byte spans;
both lists are sorted, so the join is a binary search.  A token that crosses a boundary belongs to
the section that holds its first byte (``rule="start"``), its last byte (``"end"``), or counts in each
section by the share of its bytes there (``"share"``).  Every rule keeps the document's total.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltline.llm.batches import map_slices
from voltline.llm.byte_bpe import ByteEncoder, shared_ranks, worker_encoder

SCHEMA = "id string, n_tokens bigint, n_sections bigint, section_starts array<int>, section_tokens array<double>, crossing_tokens bigint"
_LENGTHS: dict[int, np.ndarray] = {}


def _token_lengths(encoder: ByteEncoder) -> np.ndarray:
    """Each token's length in bytes, reckoned once per Python worker."""
    if id(encoder) not in _LENGTHS:
        lengths = np.zeros(max(encoder.table.values()) + 1, np.int64)
        lengths[list(encoder.table.values())] = [len(t) for t in encoder.table]
        _LENGTHS[id(encoder)] = lengths
    return _LENGTHS[id(encoder)]


def attribute(token_lengths: np.ndarray, section_starts: np.ndarray, rule: str) -> tuple[np.ndarray, int]:
    """Tokens of each section, and how many cross a boundary; spans are in bytes and start at 0."""
    ends = np.cumsum(token_lengths)
    starts = ends - token_lengths
    first = np.searchsorted(section_starts, starts, "right") - 1
    last = np.searchsorted(section_starts, ends - 1, "right") - 1
    crossing = first != last
    n = len(section_starts)
    if rule != "share":
        return np.bincount(first if rule == "start" else last, minlength=n).astype(float), int(crossing.sum())
    counts = np.bincount(first[~crossing], minlength=n).astype(float)
    limits = np.append(section_starts, ends[-1] if len(ends) else 0)
    for t in np.flatnonzero(crossing):
        cut = np.clip(limits[first[t] : last[t] + 2], starts[t], ends[t])
        counts[first[t] : last[t] + 1] += np.diff(cut) / token_lengths[t]
    return counts, int(crossing.sum())


def section_tokens(docs: DataFrame, ranks_file: str, rule: str = "start", id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Tokens per document and per line-delimited section.

    A section is a line with its line break; its start is given in bytes of the UTF-8 text.  Null and
    empty texts have no sections and no tokens.  ``ranks_file`` is a tiktoken rank file that the
    calling process can read; its content travels to the executors.
    """
    if rule not in ("start", "end", "share"):
        raise ValueError(f"unknown rule {rule!r}")
    ranks = shared_ranks(docs.sparkSession, ranks_file)

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        encoder = worker_encoder(ranks.value)
        lengths = _token_lengths(encoder)
        rows = []
        for doc, text in zip(batch["id"].to_pylist(), batch["text"].to_pylist(), strict=True):
            if not text:
                rows.append((doc, 0, 0, [], [], 0))
                continue
            data = np.frombuffer(text.encode(), np.uint8)
            starts = np.concatenate([[0], np.flatnonzero(data[:-1] == 10) + 1])
            spans = lengths[encoder.encode(text)]
            per_section, crossing = attribute(spans, starts, rule)
            rows.append((doc, len(spans), len(starts), starts.astype(np.int32), per_section, crossing))
        types = (pa.string(), pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.float64()), pa.int64())
        names = [c.split()[0] for c in SCHEMA.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)

    rows = docs.select(F.col(id_column).cast("string").alias("id"), F.col(text_column).cast("string").alias("text"))
    return map_slices(rows, count, SCHEMA).withColumn("id", F.col("id").cast(docs.schema[id_column].dataType)).withColumnRenamed("id", id_column)


def document_section_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of every document and its sections, by the byte-level vocabulary in ``tokenizer_dir``."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return section_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"), os.path.join(folder, "byte_bpe_50k.tiktoken"))
