"""A bounded, repeatable sample of labelled documents for fitting models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(id_column: str, folds: int) -> Column:
    """The fold of a row: crc32 of its id as text, modulo ``folds``; a null id counts as empty text."""
    return F.crc32(F.coalesce(F.col(id_column).cast("string"), F.lit("")).cast("binary")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, folds: int, held_out: int, most: int) -> DataFrame:
    """At most ``most`` documents per label value, with columns doc_id, text and y (0 or 1).

    Rows are picked by a hash of their id from all folds but ``held_out``, so the choice does not
    depend on partitioning.  Only the picked ids, at most twice ``most``, are sent to the documents.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & (fold("doc_id", folds) != held_out))
    known = known.groupBy("doc_id").agg(F.max(label).cast("int").alias("y"))
    pick = lambda y: known.where(F.col("y") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    return docs.join(F.broadcast(pick(0).union(pick(1))), "doc_id")
