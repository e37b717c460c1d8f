"""Picking rows by a list of ids without shuffling the texts of all other rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILTER_BITS = 1 << 25


def split_by_id(docs: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of ``docs`` whose ``doc_id`` is in ``ids``, and all others; null ids are never in it.

    A bitmap of fixed size, sent to all tasks, tells most rows that cannot be in the list.  Only the rest
    is shuffled for the join that decides.  ``ids`` is read more than once, so it should be stored."""
    ids = ids.select(F.col("doc_id").cast(docs.schema["doc_id"].dataType).alias("doc_id")).where("doc_id is not null")
    slot = F.xxhash64("doc_id").bitwiseAND(F.lit(FILTER_BITS - 1))
    place = [F.shiftright(slot, 6).alias("word"), slot.bitwiseAND(F.lit(63)).cast("int").alias("bit")]
    words = ids.select(*place).groupBy("word").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits"))
    rows = docs.select(F.struct("*").alias("row"), *place).join(F.broadcast(words), "word", "left")
    marked = F.expr("coalesce(shiftright(bits, bit) & 1, 0) = 1")
    possible, others = rows.where(marked).select("row.*"), rows.where(~marked).select("row.*")
    return possible.join(ids, "doc_id", "left_semi").select(*docs.columns), others.unionByName(possible.join(ids, "doc_id", "left_anti"))
