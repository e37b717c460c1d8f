"""Pack tokenised documents into sequences of a fixed length with as few sequences as possible.

Best fit needs to know only how many pieces there are of each length.  So the lengths are counted, and
best fit runs over those counts, longest first: all sequences with the same space left are treated
alike, and one step places all pieces of a length that fit there.  The plan lists slots by length and
rank.  Its size depends on the sequence length, not on the number of documents.  Each piece then gets
its rank among the pieces of its length and takes the slot with that rank.
"""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltline.llm.batches import map_slices, stored
from voltline.llm.byte_bpe import shared_ranks, worker_encoder

CAPACITY = 2048
END_MARK = {"<|endoftext|>": 50256}
PIECES_PER_RANKING = 250_000
PIECES = "id string, piece int, start bigint, length bigint, ids_crc32 bigint"
SLOTS = "length bigint, first_rank bigint, end_rank bigint, first_sequence bigint, per_sequence bigint, used bigint"


def plan_slots(counts: dict[int, int], capacity: int) -> list[tuple[int, ...]]:
    """Best fit, longest first, over the number of pieces of each length; rows as in ``SLOTS``.

    A row places the pieces with ranks from ``first_rank`` to before ``end_rank`` in consecutive
    sequences, ``per_sequence`` in each, behind the ``used`` tokens that are already there.
    """
    groups: dict[int, list[tuple[int, int]]] = {}  # space left: runs of sequences (first, how many)
    slots, sequences = [], 0
    for length in sorted(counts, reverse=True):
        left, rank = counts[length], 0
        for space in [*sorted(s for s in groups if s >= length), capacity]:
            runs = groups.pop(space, []) if left else []
            while left:
                each = space // length
                if not runs:
                    if space < capacity:
                        break
                    runs = [(sequences, -(-left // each))]
                    sequences += runs[0][1]
                first, many = runs.pop()
                full = min(many, left // each)
                taken = [(full, each), (1, left - full * each)] if full < many else [(full, each)]
                for run, per_sequence in taken:
                    if run and per_sequence:
                        placed = min(run * per_sequence, left)
                        slots.append((length, rank, rank + placed, first, per_sequence, capacity - space))
                        groups.setdefault(space - per_sequence * length, []).append((first, run))
                        rank, left, first, many = rank + placed, left - placed, first + run, many - run
                if many:
                    runs.append((first, many))
            if runs:
                groups.setdefault(space, []).extend(runs)
    return slots


def document_pieces(docs: DataFrame, ranks_file: str, capacity: int = CAPACITY, end_id: int = 0, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode each text, append ``end_id`` and cut what is longer than ``capacity`` into full pieces.

    Of a cut document the first piece takes the remainder.  Null and empty texts are one piece that
    holds only ``end_id``.  ``start`` counts the document's tokens before the piece.
    """
    ranks = shared_ranks(docs.sparkSession, ranks_file)

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        encoder, rows = worker_encoder(ranks.value, END_MARK), []
        for doc, text in zip(batch["id"].to_pylist(), batch["text"].to_pylist(), strict=True):
            ids = np.append(encoder.encode(text or ""), end_id).astype("<u4")
            cuts = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
            rows += [(doc, k, a, b - a, zlib.crc32(ids[a:b].tobytes())) for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True))]
        types = (pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
        names = [c.split()[0] for c in PIECES.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)

    rows = docs.select(F.col(id_column).cast("string").alias("id"), F.col(text_column).cast("string").alias("text"))
    kind = docs.schema[id_column].dataType
    return map_slices(rows, cut, PIECES).select(F.col("id").cast(kind).alias(id_column), "piece", "start", "length", "ids_crc32")


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` from 1 to ``capacity``.

    Pieces of one length are ranked in groups of bounded size, so a length that most pieces share is
    spread over many tasks.  Repeated rows get places of their own.
    """
    spark = pieces.sparkSession
    pieces = stored(pieces.withColumn("row", F.monotonically_increasing_id()), "pieces")
    counts = dict(pieces.groupBy("length").count().collect())  # at most one row for each possible length
    slots = spark.createDataFrame(plan_slots(counts, capacity), SLOTS)
    parts = spark.createDataFrame([(n, 1 + c // PIECES_PER_RANKING) for n, c in counts.items()], "length bigint, parts bigint")
    dealt = pieces.join(F.broadcast(parts), "length").withColumn("part", F.pmod(F.xxhash64("row"), "parts"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = dealt.groupBy("length", "part").count().select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    ranked = dealt.withColumn("rank", F.row_number().over(Window.partitionBy("length", "part").orderBy("row")) - 1)
    ranked = ranked.join(sizes, ["length", "part"]).withColumn("rank", F.col("rank") + F.col("before"))
    place = F.col("rank") - F.col("first_rank")
    found = ranked.join(F.broadcast(slots), "length").where((F.col("rank") >= F.col("first_rank")) & (F.col("rank") < F.col("end_rank")))
    return found.select(
        *[c for c in pieces.columns if c != "row"],
        (F.col("first_sequence") + F.floor(place / F.col("per_sequence"))).alias("sequence_id"),
        (F.col("used") + place % F.col("per_sequence") * F.col("length")).alias("offset"),
    )


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents of a corpus folder into sequences of 2048 tokens."""
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack(document_pieces(spark.read.parquet(f"{data_dir}/documents.parquet"), ranks))
