"""Rows are picked by id exactly, and the others stay where they are."""

from pyspark.sql import functions as F

from voltline.llm import id_filter


def test_split_keeps_every_row_on_its_side(spark, monkeypatch):
    monkeypatch.setattr(id_filter, "FILTER_BITS", 128)  # so small that many other ids share a bit
    docs = spark.range(1000).select(F.when(F.col("id") > 2, F.col("id") % 500).alias("doc_id"), F.lit("a").alias("word"), F.col("id").alias("bits"))
    ids = spark.createDataFrame([(7,), (7,), (499,), (5000,), (None,)], "doc_id int")
    inside, outside = id_filter.split_by_id(docs, ids)
    assert inside.columns == outside.columns == docs.columns
    assert sorted(r.bits for r in inside.collect()) == [7, 499, 507, 999]
    assert sorted(r.bits for r in outside.collect()) == [i for i in range(1000) if i not in (7, 499, 507, 999)]


def test_other_rows_are_not_shuffled(spark, tmp_path):
    spark.range(20_000).select((20_000 - F.col("id")).alias("doc_id"), F.lit("a").alias("text")).coalesce(1).write.parquet(f"{tmp_path}/docs")
    ids = spark.createDataFrame([(i,) for i in range(1000, 20_001, 1000)], "doc_id bigint")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with a list too long to broadcast
    try:
        _, outside = id_filter.split_by_id(spark.read.parquet(f"{tmp_path}/docs"), ids)
        found = [r.doc_id for r in outside.collect()]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    in_place = [i for i in range(20_000, 0, -1) if i % 1000]
    assert len(found) == len(in_place)
    assert found[:19_900] == in_place[:19_900]  # a shuffle would have dealt them anew
