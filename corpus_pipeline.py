"""Prepare a text corpus for training: filter, deduplicate, decontaminate, redact and encode it.

``run(spark, folder)`` applies all stages to the folder's documents table.  Every stage takes the
documents that its predecessor kept and is written to the shared checkpoint folder before the next.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltline.llm.batches import stored
from voltline.llm.bpe_reuse import encode_documents
from voltline.llm.decontamination import NEAR_SLOP, contamination
from voltline.llm.id_filter import split_by_id
from voltline.llm.personal_data import fit_segments, redact
from voltline.llm.quality import fit_quality, score_quality
from voltline.llm.shingle_join import similar_groups


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality model, fitted on the folder's labels, rejects."""
    model = fit_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"), metadata=("n_chars",))
    names = ("quality_score", "quality_predicted")
    while {c.lower() for c in docs.columns} & set(names):
        names = tuple(f"{n}_" for n in names)
    return score_quality(docs, model, ("n_chars",), names).where(F.col(names[1]) == 1).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of similar documents, keep the one with the smallest id.

    Of several rows with the same id and text one stays.
    """
    groups = stored(similar_groups(docs), "groups")
    surplus = groups.where("component_id != doc_id").select("doc_id").distinct()
    _, kept = split_by_id(docs, surplus)
    repeated = groups.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    if not repeated.head(1):
        return kept
    several, single = split_by_id(kept, repeated)
    return single.unionByName(several.dropDuplicates(["doc_id", "text"]))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the folder's benchmark, also with a word inserted."""
    found = contamination(docs, spark.read.parquet(f"{folder}/benchmark.parquet"), near_slop=NEAR_SLOP)
    return split_by_id(docs, stored(found.where("contaminated or near_contaminated").select("doc_id").distinct(), "contaminated"))[1]


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data and secrets by marks and bring ``n_chars`` up to date."""
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return redact(docs, fit_segments(docs)).withColumn("n_chars", length).select(*docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every text, by the vocabulary in the folder that TOKENIZER_DIR names."""
    return encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality", keep_good_texts),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_passages),
    ("personal_data", redact_personal_data),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of a folder and return the encoded corpus."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
