"""SimHash fingerprints of texts and a search for all fingerprints within a Hamming radius.

A text's terms are its runs of five words.  Every term's 128-bit hash votes on each bit, for it if the
hash has the bit set and against it if not, with the term's weight.  The votes are plain sums: two
bits share one 64-bit number, so 64 sums hold them all and combine before any shuffle.

The search cuts fingerprints into blocks.  Two that differ in at most ``r`` bits agree in all but ``r``
blocks, so a table for each choice of the remaining blocks finds every such pair.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltline.llm.batches import stored

SHINGLE, BITS = 5, 128
RADIUS, KEY_BLOCKS = 3, 2
NEIGHBOURS = 6
LANES = (1 << 32) | 1


def fingerprints(texts: DataFrame, *keys: str) -> DataFrame:
    """Columns ``keys`` and ``fingerprint``, 32 hexadecimal digits, for each distinct combination of keys.

    A term weighs more the longer it is, as long words tell more.  Texts of fewer than five words are
    one term; null, empty and blank texts have no term and all bits clear.
    """
    words = F.array_remove(F.split(F.lower(F.coalesce("text", F.lit(""))), r"[\x09-\x0D ]+"), "")
    split = texts.select(*keys, words.alias("w")).withColumn("n", F.size("w"))
    shifted = [F.col("w"), *(F.slice("w", k + 1, F.greatest(F.col("n") - k, F.lit(0))) for k in range(1, SHINGLE))]
    columns = [f"t{k}" for k in range(SHINGLE)]
    runs = split.select(*keys, "n", F.arrays_zip(*(c.alias(t) for c, t in zip(shifted, columns, strict=True))).alias("runs"))
    runs = runs.select(*keys, "n", F.posexplode_outer("runs").alias("at", "run"))
    runs = runs.where(F.col("at").isNull() | (F.col("at") <= F.greatest(F.col("n") - SHINGLE, F.lit(0))))
    term = [F.col("run").getField(c) for c in columns]
    length = reduce(lambda a, b: a + b, (F.coalesce(F.length(t), F.lit(0)) for t in term))
    weight = F.when(F.col("at").isNull(), 0).otherwise(F.least(F.greatest(F.floor(length / 8), F.lit(1)), F.lit(15))).cast("long")
    terms = runs.select(*keys, F.xxhash64(*term).alias("h0"), weight.alias("v")).withColumn("h1", F.xxhash64("h0"))
    votes = [F.sum(F.shiftrightunsigned(f"h{half}", bit).bitwiseAND(F.lit(LANES)) * F.col("v")).alias(f"s{half}_{bit}") for half in (0, 1) for bit in range(32)]
    summed = terms.groupBy(*keys).agg(F.sum("v").alias("v"), *votes)

    def half(number: int) -> Column:
        bits = []
        for bit in range(32):
            both = F.col(f"s{number}_{bit}")
            for lane, at in ((both.bitwiseAND(F.lit(0xFFFFFFFF)), bit), (F.shiftrightunsigned(both, 32), bit + 32)):
                bits.append(F.when(2 * lane > F.col("v"), F.lit((1 << at) - (1 << 64 if at == 63 else 0))).otherwise(F.lit(0).cast("long")))
        return F.lower(F.lpad(F.hex(reduce(lambda a, b: a.bitwiseOR(b), bits)), 16, "0"))

    return summed.select(*keys, F.concat(half(1), half(0)).alias("fingerprint"))


def _halves(name: str) -> list[Column]:
    return [F.conv(F.substring(name, at, 8), 16, 10).cast("long") for at in (1, 9, 17, 25)]


def distance(a: str, b: str) -> Column:
    """Number of bits in which two fingerprint columns differ."""
    return reduce(lambda x, y: x + y, (F.bit_count(p.bitwiseXOR(q)) for p, q in zip(_halves(a), _halves(b), strict=True)))


def likeness(a: str, b: str) -> Column:
    """Share of equal bits: 1 for equal fingerprints, about 0.5 for unrelated texts."""
    return 1 - distance(a, b) / BITS


def near_pairs(prints: DataFrame, radius: int = RADIUS, key_blocks: int = KEY_BLOCKS) -> DataFrame:
    """All pairs ``a < b`` of distinct fingerprints that differ in at most ``radius`` bits, and their distance.

    Blocks are whole hexadecimal digits.  Equal fingerprints count as one, so copies make no pairs.
    """
    blocks = radius + key_blocks
    edges = [32 * i // blocks for i in range(blocks + 1)]
    block = [F.substring("fingerprint", a + 1, b - a) for a, b in zip(edges[:-1], edges[1:], strict=True)]
    tables = F.array(*(F.xxhash64(F.lit(n), *(block[i] for i in chosen)) for n, chosen in enumerate(combinations(range(blocks), key_blocks))))
    packed = [F.shiftleft(high, 32).bitwiseOR(low) for high, low in (_halves("fingerprint")[:2], _halves("fingerprint")[2:])]
    rows = prints.select("fingerprint").where("fingerprint is not null").distinct().select(F.struct(*(p.alias(n) for p, n in zip(packed, "pq", strict=True))).alias("a"), F.explode(tables).alias("slot"))
    # Only slots with company are joined; the count and the join share one shuffle.
    rows = rows.withColumn("n", F.count("*").over(Window.partitionBy("slot"))).where("n > 1").select("slot", "a")
    pairs = rows.join(rows.withColumnRenamed("a", "b"), "slot").where("a < b")
    pairs = pairs.withColumn("distance", F.expr("bit_count(a.p ^ b.p) + bit_count(a.q ^ b.q)")).where(F.col("distance") <= radius)
    text = lambda c: F.lower(F.concat(*(F.lpad(F.hex(f"{c}.{half}"), 16, "0") for half in "pq")))
    pairs = pairs.select("a", "b", "distance").distinct().select(text("a").alias("a"), text("b").alias("b"), "distance")
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "distance")


def successors(ids: DataFrame) -> DataFrame:
    """For the last id of every run of 64 values, the next id in order (``doc_id``, ``next_id``); the last id's is the first.

    Ids are linked within ranges of growing width, so only the ends of at most four million ranges are
    ever ordered in one place.
    """
    ends = ids.where("doc_id is not null").groupBy(F.shiftright("doc_id", NEIGHBOURS).alias("g")).agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
    links = []
    for shift in (22, 42, None):
        group = F.lit(0) if shift is None else F.shiftright("low", shift)
        linked = ends.withColumn("g", group).withColumn("next_id", F.lead("low").over(Window.partitionBy("g").orderBy("low")))
        links.append(linked.where("next_id is not null").select(F.col("high").alias("doc_id"), "next_id"))
        ends = linked.groupBy("g").agg(F.min("low").alias("low"), F.max("high").alias("high"))
    return reduce(DataFrame.union, [*links, ends.select(F.col("high").alias("doc_id"), F.col("low").alias("next_id"))])


def with_next(docs: DataFrame) -> DataFrame:
    """Columns doc_id, text, next_id and next_text: each document beside its follower by id, in a circle.

    Of rows that repeat an id, the one whose text sorts first counts.  Null texts are empty.
    """
    if dict(docs.dtypes)["doc_id"] != "bigint":
        docs = docs.withColumn("doc_id", F.col("doc_id").cast("bigint"))
    # No cast or alias of the id here: with one, Spark would not see that the branches below can share a shuffle.
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("g", F.shiftright("doc_id", NEIGHBOURS))
    order = Window.partitionBy("g").orderBy("doc_id", "text")
    # A running count, unlike row_number(), lets all branches below share one shuffle of the texts.
    counted = F.count(F.lit(1)).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    single = rows.withColumn("before", F.lag("doc_id").over(order)).withColumn("at", counted).where("at = 1 or not before <=> doc_id")
    linked = single.withColumn("next_id", F.lead("doc_id").over(order)).withColumn("next_text", F.lead("text").over(order)).select("doc_id", "text", "next_id", "next_text", "at")
    firsts = linked.where("at = 1").select(F.col("doc_id").alias("next_id"), F.col("text").alias("next_text"))
    lasts = linked.where("next_id is null").select("doc_id", "text").join(successors(docs.select("doc_id")), "doc_id", "left").join(firsts, "next_id", "left")
    return linked.where("next_id is not null").drop("at").unionByName(lasts)


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and an edit of it, whose second half comes from the next document."""
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.expr("substring(text, 1, length(text) - cast(floor(length(text) / 2) as int))"), F.substring(F.coalesce("next_text", F.lit("")), F.lit(1), half))
    rows = with_next(docs).select("doc_id", "next_id", F.length("text").cast("long").alias("n_chars"), "text", edited.alias("edited"))
    rows = rows.withColumn("edited_sha256", F.sha2(F.col("edited").cast("binary"), 256))
    both = rows.select("doc_id", "next_id", "n_chars", "edited_sha256", F.posexplode(F.array("text", "edited")).alias("version", "text"))
    keys = ["doc_id", "next_id", "n_chars", "edited_sha256"]
    return fingerprints(both, *keys, "version").groupBy(*keys).agg(F.max(F.when(F.col("version") == 0, F.col("fingerprint"))).alias("fingerprint"), F.max(F.when(F.col("version") == 1, F.col("fingerprint"))).alias("edited_fingerprint"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document of a corpus folder and an edit of it, and compare the fingerprints.

    ``near_edited`` and ``near_next`` are the likeness to the edited text's and the next document's
    fingerprint; ``n_near_identical`` counts the other fingerprints of the corpus within the search radius.
    That radius holds nearly identical texts only: one changed word in a few hundred often exceeds it.
    """
    found = stored(edited_fingerprints(spark.read.parquet(f"{data_dir}/documents.parquet")), "fingerprints")
    following = found.select(F.col("doc_id").alias("next_id"), F.col("fingerprint").alias("next_fingerprint"))
    pairs = near_pairs(found)
    near = pairs.select("a").union(pairs.select("b")).groupBy(F.col("a").alias("fingerprint")).agg(F.count("*").alias("n_near_identical"))
    joined = found.join(following, "next_id", "left").join(near, "fingerprint", "left")
    next_print = F.coalesce("next_fingerprint", F.lit("0" * 32))
    return joined.withColumn("next_fingerprint", next_print).select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
        likeness("fingerprint", "next_fingerprint").alias("near_next"),
        F.coalesce("n_near_identical", F.lit(0)).cast("long").alias("n_near_identical"),
    )
