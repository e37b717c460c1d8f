"""Group spelling variants: words that differ by one character, found with permuterm rotations.

A word is marked with a terminator and rotated in every way.  Rotating it so that the edited character
comes last leaves the rest of the word, in the same order, as a prefix that does not hold that
character.  So all words that differ in this one place share the prefix and lie together among the
sorted rotations: ``colour`` and ``color`` meet at ``r$colo``, behind which the one has ``u`` and the
other nothing.  Such a group holds at most one word for each character of the alphabet.  One scan gives
each of its words the number of the others and the most frequent of them; pairs are never listed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltline.llm.batches import stored

LETTERS = "A-Za-z\u00c0-\u00ff"
LEAST_LENGTH, LEAST_COUNT = 6, 5
TIMES_MORE_FREQUENT = 5
END = "$"


def letter_runs(docs: DataFrame, least_length: int = LEAST_LENGTH, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row (id, ``word``) for each run of letters in a text, A-Z lower-cased.

    Runs below ``least_length`` are left out; null and empty texts have none.
    """
    runs = F.regexp_extract_all(F.col(text_column).cast("string"), F.lit(f"([{LETTERS}]{{{least_length},}})"), F.lit(1))
    rows = docs.select(F.col(id_column).alias(id_column), F.explode(runs).alias("word"))
    lower = F.translate("word", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return rows.select(id_column, F.when(F.col("word").rlike("[A-Z]"), lower).otherwise(F.col("word")).alias("word"))


def frequent_words(words: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT) -> DataFrame:
    """Distinct words with their number ``n``; short and rare words are left out."""
    return words.where(F.length("word") >= least_length).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_count)


def rotations(words: DataFrame) -> DataFrame:
    """All rotations of the marked words as ``prefix`` and ``last``, the character that may be edited.

    A rotation stands for the word without a character when it is taken whole, with an empty ``last``.
    In a run of equal characters any of them may be the one that another word lacks; ``first`` marks
    the one that counts.
    """
    at = F.col("at")
    turned = F.concat(F.expr("substring(word, at + 1)"), F.lit(END), F.expr("substring(word, 1, at)"))
    spun = words.withColumn("at", F.explode(F.sequence(F.lit(0), F.length("word")))).select("word", "n", "at", turned.alias("turned"))
    last = F.expr("substring(word, at, 1)")
    edited = F.struct(F.expr("substring(turned, 1, length(turned) - 1)").alias("prefix"), last.alias("last"), ((at == 1) | (last != F.expr("substring(word, at - 1, 1)"))).alias("first"))
    whole = F.struct(F.col("turned").alias("prefix"), F.lit("").alias("last"), F.lit(False).alias("first"))
    return spun.select("word", "n", F.explode(F.when(at > 0, F.array(whole, edited)).otherwise(F.array(whole))).alias("r")).select("word", "n", "r.*")


def near_words(words: DataFrame) -> DataFrame:
    """Per word with any: ``n_near``, how many words differ from it by one inserted, deleted or replaced
    character, and the most frequent of them (``near``, ``near_n``; ties: the smallest)."""
    group = Window.partitionBy("prefix")
    scan = group.orderBy("last")
    before, after = scan.rowsBetween(Window.unboundedPreceding, -1), scan.rowsBetween(1, Window.unboundedFollowing)
    edited = F.col("last") != ""
    other = F.struct((-F.col("n")).alias("m"), F.col("word").alias("word"))
    replaced = F.when(edited, other)

    def if_first(c: Column) -> Column:
        return F.when(F.col("first"), c)

    scanned = rotations(words).select(
        "word",
        "last",
        "first",
        F.count(F.lit(1)).over(group).alias("size"),
        F.count_if(edited).over(group).alias("n_edited"),
        F.count_if("first").over(group).alias("n_first"),
        F.min(replaced).over(before).alias("before"),
        F.min(replaced).over(after).alias("after"),
        F.min(F.when(~edited, other)).over(group).alias("shorter"),
        F.min(if_first(other)).over(group).alias("longer"),
    ).where("size > 1")
    is_edited = F.col("last") != ""
    count = F.when(is_edited, F.col("n_edited") - 1 + if_first(F.lit(1)).isNotNull().cast("long") * F.col("shorter").isNotNull().cast("long")).otherwise(F.col("n_first"))
    best = F.when(is_edited, F.least("before", "after", if_first(F.col("shorter")))).otherwise(F.col("longer"))
    found = scanned.select("word", count.alias("count"), best.alias("best")).groupBy("word").agg(F.sum("count").alias("n_near"), F.min("best").alias("best"))
    return found.where("n_near > 0").select("word", "n_near", F.col("best.word").alias("near"), (-F.col("best.m")).alias("near_n"))


def spelling_groups(words: DataFrame, times: int = TIMES_MORE_FREQUENT) -> DataFrame:
    """Per word: ``form``, the most frequent near word if it is ``times`` as frequent, and ``root``.

    ``words`` has distinct words with their number ``n``.  The root is reached by following forms; a
    word without a form is its own root.  ``form_n`` is the form's number, ``n_near`` that of near words.
    """
    words = stored(words.select("word", "n"), "words")
    near = words.join(near_words(words), "word", "left")
    has_form = F.col("near_n") >= times * F.col("n")
    forms = stored(near.select("word", F.when(has_form, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(has_form, F.col("near_n")).alias("form_n")), "forms")
    links = forms.where("form is not null").select("word", F.col("form").alias("root"))
    # Each step doubles the length of the chains that are followed.  Counts grow along a chain by the
    # given factor, so its length is at most the logarithm of the largest count.
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(links.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        links = moved.select("word", "root")
        if not moved.where("moved").head(1):
            break
    return forms.join(links, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spelling variants among the words of a corpus folder."""
    return spelling_groups(frequent_words(letter_runs(spark.read.parquet(f"{data_dir}/documents.parquet"))))
