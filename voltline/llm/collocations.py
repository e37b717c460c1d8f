"""Mine phrases whose words belong together, from exact counts of all phrases of up to four words.

A suffix tree over all texts, cut off below four words, holds the number of every phrase: it is the sum
of the leaves below the phrase's node.  Such a tree is too large for one machine, so it is partitioned
vertically, by prefix.  Each subtree is built on its own from the suffixes that start with its prefix.

* A first pass counts words, and pairs of neighbouring words by hash.  Suffixes end before a pair that
  is too rare to be part of any phrase that counts.  A bitmap of fixed size tells these pairs; if it is
  crowded, more suffixes are kept than needed, and the result is the same.
* The prefixes of two words are dealt to as many groups as the memory budget of a task requires.  The
  suffixes of a pair that would fill much of a group by itself are dealt by all their words instead;
  the counts of its nodes are then added up over the groups.

Words are compared by 64-bit hashes of language and word.  Should two words of a corpus ever share one,
the job stops with an error instead of mixing them up.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltline.llm.batches import map_slices, stored
from voltline.llm.wordhash import mix, text_buffer, word_spans, words

DEPTH = 4
LEAST_COUNT, DROP_PERCENT, TOP = 30, 80, 2000
SCALE = 2_000_000
UNKNOWN_LANGUAGE = "und"
SUFFIXES_PER_GROUP = 2_000_000
FILTER_BITS = 1 << 26

WORD_BYTES = np.ones(256, bool)
WORD_BYTES[[*b" \t", *b".,;:!?", *range(10, 14)]] = False
BREAKS = np.zeros(256, bool)
BREAKS[[*b".,;:!?", *range(10, 14)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
GRAM = [f"w{k}" for k in range(1, DEPTH + 1)]
PAIR_STEP = np.uint64(0x100000001B3)


def keyed_words(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A key for each word, equal for equal words of one language; the word's text and its piece.

    ``lang_key`` is a hash of the language.  Pieces are numbered through the batch.
    """
    data, offsets = text_buffer(batch["text"])
    cuts = np.union1d(offsets, np.flatnonzero(BREAKS[data]))
    hashes, by_piece = words(data, cuts, WORD_BYTES)
    piece = np.repeat(np.arange(len(cuts) - 1), np.diff(by_piece))
    text = np.searchsorted(offsets, cuts[:-1], "right")[piece] - 1 if len(piece) else piece
    language = mix(np.asarray(batch["lang_key"]).view(np.uint64))
    return mix(hashes ^ language[text]), text, piece


def _pair_keys(keys: np.ndarray) -> np.ndarray:
    return mix(keys[:-1] * PAIR_STEP + keys[1:])


def _texts(docs: DataFrame) -> DataFrame:
    lang = F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE))
    return docs.select(F.col("text").cast("string").alias("text"), lang.alias("lang"), F.xxhash64(lang).alias("lang_key"))


def count_words(texts: DataFrame) -> DataFrame:
    """Columns lang, word, ``key`` and ``f``, the word's number in the texts of its language."""

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        keys, text, _ = keyed_words(batch)
        data, offsets = text_buffer(batch["text"])
        begins, ends = word_spans(data, np.union1d(offsets, np.flatnonzero(BREAKS[data])), WORD_BYTES)
        found, at, times = np.unique(keys, return_index=True, return_counts=True)
        length = ends[at] - begins[at]
        own = np.concatenate([[0], np.cumsum(length)])
        letters = LOWER[data[np.repeat(begins[at] - own[:-1], length) + np.arange(own[-1])]]
        spelt = pa.LargeStringArray.from_buffers(len(at), pa.py_buffer(own.astype(np.int64)), pa.py_buffer(letters)).cast(pa.string())
        return pa.RecordBatch.from_arrays([batch["lang"].take(pa.array(text[at])), spelt, pa.array(found.view(np.int64)), pa.array(times, pa.int64())], names=["lang", "word", "key", "f"])

    counted = map_slices(texts, count, "lang string, word string, key bigint, f bigint")
    return counted.groupBy("key", "lang", "word").agg(F.sum("f").alias("f"))


def _blobs(part: np.ndarray, columns: list[np.ndarray], names: list[str]) -> pa.RecordBatch:
    """One row per part with that part's values of each column, packed."""
    order = np.argsort(part, kind="stable")
    used, starts = np.unique(part[order], return_index=True)
    cuts = [*starts.tolist(), len(part)]
    packed = [pa.array([c[order[a:b]].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)], pa.binary()) for c in columns]
    return pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), *packed], names=["part", *names])


def _unpacked(table: pa.Table, name: str, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(table[name].to_pylist()), kind)


def count_pairs(texts: DataFrame, parts: int, least: int) -> DataFrame:
    """Hashes of neighbouring words that occur ``least`` times or more, with their number ``f``.

    Pairs whose hashes agree in their part and 32 bits count as one, so numbers are never too small.
    """

    def index(batch: pa.RecordBatch) -> pa.RecordBatch | None:
        keys, _, piece = keyed_words(batch)
        pairs, times = np.unique(_pair_keys(keys)[piece[1:] == piece[:-1]] if len(keys) > 1 else keys[:0], return_counts=True)
        if not len(pairs):
            return None
        part = (pairs >> np.uint64(32)) % np.uint64(parts)
        return _blobs(part, [pairs.astype(np.uint32), times.astype(np.int32)], ["pairs", "times"])

    def total(key: tuple, table: pa.Table) -> pa.Table:
        pairs, place = np.unique(_unpacked(table, "pairs", "<u4"), return_inverse=True)
        f = np.bincount(place, _unpacked(table, "times", "<i4")).astype(np.int64)
        often = f >= least
        return pa.table({"part": pa.array(np.full(often.sum(), key[0].as_py()), pa.int32()), "pair": pairs[often].astype(np.int64), "f": f[often]})

    return map_slices(texts, index, "part int, pairs binary, times binary").groupBy("part").applyInArrow(total, "part int, pair bigint, f bigint")


def count_phrases(texts: DataFrame, n_words: int, least: int = LEAST_COUNT, per_group: int = SUFFIXES_PER_GROUP) -> DataFrame:
    """Columns ``w1`` to ``w4`` (keys of words, 0 beyond the phrase's end) and ``f`` of all phrases of two
    to four words that occur ``least`` times or more; repeats and overlaps all count.

    ``n_words`` is the number of all words, from which the number of groups follows."""
    spark = texts.sparkSession
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 2, n_words // (4 * per_group))
    frequent = stored(count_pairs(texts, parts, least), "pairs")
    slot = F.shiftleft(F.col("pair"), 20).bitwiseXOR(F.col("part") * F.lit(0x9E3779B1)).bitwiseXOR(F.col("pair")).bitwiseAND(F.lit(FILTER_BITS - 1))
    marked = frequent.select(slot.alias("slot")).groupBy(F.shiftright("slot", 6).alias("at")).agg(F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 as int))")).alias("bits")).toArrow()
    bits = np.zeros(FILTER_BITS // 64, np.int64)
    bits[np.asarray(marked["at"])] = np.asarray(marked["bits"])
    total = frequent.agg(F.coalesce(F.sum("f"), F.lit(0))).first()[0]
    groups = max(parts, -(-total // per_group))
    # At most eight pairs for each group can be this frequent.
    heavy = frequent.where(F.col("f") >= per_group // 8).select("part", "pair").collect()
    heavy = np.array([(p << 32) | q for p, q in heavy], np.uint64)
    shared = spark.sparkContext.broadcast((bits, np.sort(heavy)))

    def suffixes(batch: pa.RecordBatch) -> pa.RecordBatch | None:
        bits, heavy = shared.value
        keys, _, piece = keyed_words(batch)
        if len(keys) < 2:
            return None
        pairs = _pair_keys(keys)
        part, low = ((pairs >> np.uint64(32)) % np.uint64(parts)).astype(np.int64), (pairs & np.uint64(0xFFFFFFFF)).astype(np.int64)
        slot = ((low << 20) ^ (part * 0x9E3779B1) ^ low) & (FILTER_BITS - 1)
        goes_on = np.append((piece[1:] == piece[:-1]) & (bits[slot >> 6] >> (slot & 63) & 1).astype(bool), False)
        start = np.flatnonzero(goes_on)
        if not len(start):
            return None
        suffix, alive = np.zeros((len(start), DEPTH), np.uint64), np.ones(len(start), bool)
        suffix[:, 0] = keys[start]
        for k in range(1, DEPTH):
            alive &= goes_on[np.minimum(start + k - 1, len(keys) - 1)]
            suffix[alive, k] = keys[start[alive] + k]
        whole = pairs[start]
        for k in range(2, DEPTH):
            whole = mix(whole * PAIR_STEP + suffix[:, k])
        order = np.argsort(whole)
        whole, suffix = whole[order], suffix[order]
        first = np.flatnonzero(np.append(True, whole[1:] != whole[:-1]))
        times = np.diff(np.append(first, len(whole))).astype(np.int32)
        suffix, whole, at = suffix[first], whole[first], start[order[first]]
        is_heavy = np.isin((part[at].astype(np.uint64) << np.uint64(32)) | low[at].astype(np.uint64), heavy)
        group = (mix(np.where(is_heavy, whole, pairs[at]) + np.uint64(1)) % np.uint64(groups)).astype(np.int64)
        return _blobs(group * 2 + is_heavy, [*suffix.T, times], [*GRAM, "times"])

    def subtree(key: tuple, table: pa.Table) -> pa.Table:
        """Nodes of the subtrees of a group; those of heavy prefixes are partial and all kept."""
        leaf = [_unpacked(table, c, "<u8") for c in GRAM]
        order = np.lexsort(leaf[::-1])
        leaf, f = [c[order] for c in leaf], _unpacked(table, "times", "<i4")[order].astype(np.int64)
        new, out = np.zeros(len(f), bool), []
        new[:1] = True
        new[1:] = leaf[0][1:] != leaf[0][:-1]
        for depth in range(2, DEPTH + 1):
            new[1:] |= leaf[depth - 1][1:] != leaf[depth - 1][:-1]
            node = np.flatnonzero(new)
            count = np.add.reduceat(f, node)
            kept = (leaf[depth - 1][node] != 0) & ((count >= least) | bool(key[0].as_py() & 1))
            at = node[kept]
            gram = [(leaf[k][at] if k < depth else np.zeros(len(at), np.uint64)).view(np.int64) for k in range(DEPTH)]
            out.append(pa.table(dict(zip([*GRAM, "f"], [*gram, count[kept]], strict=True))))
        return pa.concat_tables(out)

    packed = ", ".join(f"{c} binary" for c in [*GRAM, "times"])
    nodes = map_slices(texts, suffixes, f"part int, {packed}").groupBy("part").applyInArrow(subtree, ", ".join(f"{c} bigint" for c in [*GRAM, "f"]))
    return nodes.groupBy(*GRAM).agg(F.sum("f").alias("f")).where(F.col("f") >= least)


def _part(first: int, upto: int) -> list[Column]:
    """The words from ``first`` to before ``upto`` of a phrase, moved to the front."""
    return [F.col(GRAM[first + k]).alias(GRAM[k]) if first + k < upto else F.lit(0).cast("bigint").alias(GRAM[k]) for k in range(DEPTH)]


def score_phrases(phrases: DataFrame, single: DataFrame, percent: int = DROP_PERCENT) -> DataFrame:
    """Phrases with ``a``, their number, ``l`` and ``r``, the numbers of the two parts of their weakest
    cut, and its ``score``; phrases that mostly occur within one longer phrase are dropped."""
    size = sum(F.when(F.col(c) != 0, 1).otherwise(0) for c in GRAM)
    sized = phrases.withColumn("size", size)
    every = phrases.unionByName(single.select(F.col("key").alias("w1"), *[F.lit(0).cast("bigint").alias(c) for c in GRAM[1:]], "f"))
    sides, inside = [], []
    for n in range(2, DEPTH + 1):
        for k in range(1, n):
            sides += [(n, k, 0, _part(0, k)), (n, k, 1, _part(k, n))]
        inside += [(n, F.struct(*_part(a, b))) for a in range(n) for b in range(a + 2, n + 1) if b - a < n]
    parts = F.array(*[F.when(F.col("size") == n, F.struct(F.lit(k).alias("k"), F.lit(s).alias("side"), F.struct(*p).alias("p"))) for n, k, s, p in sides])
    cuts = sized.select(F.struct(*GRAM).alias("phrase"), F.col("f").alias("a"), F.explode(F.filter(parts, lambda x: x.isNotNull())).alias("c"))
    cuts = cuts.select("phrase", "a", "c.k", "c.side", "c.p.*").join(every, GRAM)
    side = lambda s: F.max(F.when(F.col("side") == s, F.col("f")))
    cuts = cuts.groupBy("phrase", "a", "k").agg(side(0).alias("l"), side(1).alias("r"))
    score = F.expr(f"cast(a as decimal(38,0)) * {SCALE} div (l + r)")
    best = cuts.withColumn("score", score).groupBy("phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    held = F.array(*[F.when(F.col("size") == n, p) for n, p in inside])
    longer = sized.where("size > 2").select("f", F.explode(F.filter(held, lambda x: x.isNotNull())).alias("phrase")).groupBy("phrase").agg(F.max("f").alias("longer"))
    exact = lambda c: F.col(c).cast("decimal(30,0)")
    kept = best.join(longer, "phrase", "left").where(F.col("longer").isNull() | (exact("longer") * 100 < exact("a") * percent))
    return kept.select("phrase.*", "a", "cut.l", "cut.r", "cut.score")


def collocations(docs: DataFrame, least: int = LEAST_COUNT, top: int = TOP, per_group: int = SUFFIXES_PER_GROUP) -> DataFrame:
    """Each language's best phrases: lang, rank, phrase, a, l, r, n and score.

    ``n`` is the number of the language's words.  Texts are cut at punctuation and line ends; words are
    cut at spaces and tabs, A-Z lower-cased.  Null texts are empty; a null language is ``und``.
    """
    texts = _texts(docs)
    vocabulary = stored(count_words(texts), "vocabulary")
    single = vocabulary.where(F.col("f") >= least)
    clash = single.groupBy("key").count().where("count > 1").head(1)
    if clash:
        raise ValueError(f"two words share the hash {clash[0]['key']}")
    totals = vocabulary.groupBy("lang").agg(F.sum("f").alias("n"))
    n_words = totals.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    scored = score_phrases(stored(count_phrases(texts, n_words, least, per_group), "phrases"), single)
    named = scored.join(single.select(F.col("key").alias("w1"), "lang"), "w1")
    order = [F.col("score").desc(), F.col("a").desc()]
    # Phrases that tie with the last one all stay until their words are known.
    ahead = stored(named.withColumn("place", F.rank().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("place") <= top), "ranked")
    spelt = ahead.select("*", F.posexplode(F.array(*GRAM)).alias("at", "key")).where("key != 0").join(single.select("key", "word"), "key")
    phrase = F.concat_ws(" ", F.transform(F.sort_array(F.collect_list(F.struct("at", "word"))), lambda x: x["word"]))
    spelt = spelt.groupBy("lang", *GRAM, "a", "l", "r", "score").agg(phrase.alias("phrase"))
    ranked = spelt.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order, "phrase"))).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", F.col("score").cast("bigint").alias("score"))


def corpus_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best phrases of each language in a corpus folder."""
    return collocations(spark.read.parquet(f"{data_dir}/documents.parquet"))
