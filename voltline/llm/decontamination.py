"""Find benchmark passages in a corpus with a distributed positional inverted index.

The corpus is indexed in document blocks.  A block's index row holds its sorted terms and, for each
term, the ascending word positions at which it occurs, so a phrase is found by taking the postings
of its rarest term and intersecting them, shifted by the terms' offsets, with the lists of the
others from rare to common.  With ``slop`` above 0, a term may stand that many words away from its
place, which finds passages with small insertions (proximity matches).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltline.llm.batches import map_slices, stored
from voltline.llm.wordhash import LETTERS_AND_DIGITS, text_buffer, words

INDEX_SCHEMA = "ids array<string>, doc_starts binary, terms binary, starts binary, positions binary"
MATCH_SCHEMA = "block bigint, row int, id string, n_words bigint, items array<string>, spans array<struct<b:int,e:int>>, near array<string>"
PHRASES_AT_ONCE = 50_000
CANDIDATES_AT_ONCE = 1 << 20
PHRASE_WORDS, NEAR_SLOP = 10, 1


def build_index(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per block of documents with the postings of every word in them; null texts have no words."""

    def index(batch: pa.RecordBatch) -> pa.RecordBatch:
        hashes, offsets = words(*text_buffer(batch["text"]), LETTERS_AND_DIGITS)
        order = np.argsort(hashes, kind="stable")
        ranked = hashes[order]
        first = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]])) if len(ranked) else np.empty(0, np.int64)
        starts = np.append(first, len(ranked)).astype(np.int32)
        blobs = [offsets.astype(np.int32), ranked[first], starts, order.astype(np.int32)]
        arrays = [pa.array([batch["id"].to_pylist()], pa.list_(pa.string())), *(pa.array([b.tobytes()], pa.binary()) for b in blobs)]
        return pa.RecordBatch.from_arrays(arrays, names=["ids", "doc_starts", "terms", "starts", "positions"])

    rows = docs.select(F.col(id_column).cast("string").alias("id"), F.col(text_column).cast("string").alias("text"))
    return map_slices(rows, index, INDEX_SCHEMA)


def phrases(items: DataFrame, id_column: str = "item_id", text_column: str = "text", size: int = PHRASE_WORDS) -> DataFrame:
    """Every run of ``size`` words of each item; an item with fewer words is one phrase, without words none."""

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        hashes, offsets = words(*text_buffer(batch["text"]), LETTERS_AND_DIGITS)
        ids, found = [], []
        for item, begin, end in zip(batch["id"].to_pylist(), offsets[:-1], offsets[1:], strict=True):
            for at in range(begin, max(end - size, begin) + 1 if end > begin else begin):
                ids.append(item)
                found.append(hashes[at : min(at + size, end)].tobytes())
        return pa.RecordBatch.from_arrays([pa.array(ids, pa.string()), pa.array(found, pa.binary())], names=["item", "terms"])

    rows = items.select(F.col(id_column).cast("string").alias("id"), F.col(text_column).cast("string").alias("text"))
    return map_slices(rows, cut, "item string, terms binary").distinct()


def _locate(wanted: np.ndarray, lengths: np.ndarray, terms: np.ndarray, starts: np.ndarray, positions: np.ndarray, slop: int) -> tuple[np.ndarray, np.ndarray]:
    """Phrase numbers and word positions of all matches in one block, documents' ends not yet regarded."""
    place = np.searchsorted(terms, wanted)
    place[place == len(terms)] = 0
    slots = np.arange(wanted.shape[1])
    used = slots < lengths[:, None]
    counts = np.diff(starts).astype(np.int64)
    alive = np.flatnonzero(((terms[place] == wanted) | ~used).all(axis=1))
    total = int(positions.max(initial=0)) + 2 * slop + 2
    keys = np.repeat(np.arange(len(terms), dtype=np.int64), counts) * total + positions + slop
    frequency = np.where(used[alive], counts[place[alive]], np.iinfo(np.int64).max)
    by_rarity = np.argsort(frequency, axis=1, kind="stable")
    expected = np.take_along_axis(frequency, by_rarity[:, :1], axis=1)[:, 0]
    out_phrase, out_start = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    begin, sums = 0, np.cumsum(expected)
    while begin < len(alive):
        before = sums[begin - 1] if begin else 0
        end = max(int(np.searchsorted(sums, before + CANDIDATES_AT_ONCE, "right")), begin + 1)
        n = expected[begin:end]
        which = np.repeat(np.arange(begin, end), n)
        rarest = by_rarity[which, 0]
        nth = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        at = positions[starts[place[alive[which], rarest]] + nth].astype(np.int64) - rarest
        which, at = which[at >= 0], at[at >= 0]
        for k in range(1, wanted.shape[1]):
            slot = by_rarity[which, k]
            phrase = alive[which]
            low = place[phrase, slot] * total + at + slot
            found = np.searchsorted(keys, low)
            fits = (keys[np.minimum(found, len(keys) - 1)] <= low + 2 * slop) & (found < len(keys)) | (slot >= lengths[phrase])
            which, at = which[fits], at[fits]
        out_phrase.append(alive[which])
        out_start.append(at)
        begin = end
    return np.concatenate(out_phrase), np.concatenate(out_start)


def _matches(table: np.ndarray, lengths: np.ndarray, docs: np.ndarray, terms: np.ndarray, starts: np.ndarray, positions: np.ndarray, slop: int) -> list[tuple[int, int, int]]:
    """All matches in one block as (document, phrase, word position in the document), in order of place."""
    if not len(terms) or not len(table):
        return []
    # Documents are set apart by ``slop`` words, so that no match takes a word from a neighbour.
    positions = positions + slop * (np.searchsorted(docs, positions, "right") - 1)
    docs = docs + slop * np.arange(len(docs))
    phrase, at = _locate(table, lengths, terms, starts, positions, slop)
    doc = np.searchsorted(docs, at, "right") - 1
    inside = at + lengths[phrase] <= docs[np.minimum(doc + 1, len(docs) - 1)] - slop
    doc, phrase, at = doc[inside], phrase[inside], at[inside]
    order = np.lexsort((at, doc))
    return list(zip(doc[order].tolist(), phrase[order].tolist(), (at - docs[doc])[order].tolist(), strict=True))


def find_phrases(index: DataFrame, wanted: DataFrame, slop: int = 0, near_slop: int = 0) -> DataFrame:
    """For each indexed document: its words, the items found in it and the merged word spans they cover.

    ``wanted`` is taken in parts of about 50,000 phrases, each sent to all blocks in turn, so its size
    is free.  Documents are kept apart by block and row, so repeated ids stay separate rows.

    ``near`` lists the items found with ``near_slop``.  Only phrases of ten words or more count there, as
    the words of shorter ones also meet by chance; with 0 it is empty.
    """
    spark = index.sparkSession
    index = stored(index.withColumn("block", F.monotonically_increasing_id()), "postings")
    parts = max(1, -(-wanted.count() // PHRASES_AT_ONCE))
    results = []
    for part in range(parts):
        rows = wanted.where(F.pmod(F.xxhash64("terms"), F.lit(parts)) == part).toArrow()
        lists = [np.frombuffer(t, np.uint64) for t in rows["terms"].to_pylist()]
        lengths = np.array([len(x) for x in lists], np.int64)
        table = np.zeros((len(lists), max(lengths, default=1)), np.uint64)
        for i, x in enumerate(lists):
            table[i, : len(x)] = x
        query = spark.sparkContext.broadcast((table, lengths, rows["item"].to_pylist()))

        def probe(batches, query=query):
            table, lengths, items = query.value
            for batch in batches:
                for row in batch.to_pylist():
                    docs, terms, starts, positions = (np.frombuffer(row[c], t) for c, t in (("doc_starts", np.int32), ("terms", np.uint64), ("starts", np.int32), ("positions", np.int32)))
                    found: dict[int, tuple[set, list]] = {}
                    for d, p, a in _matches(table, lengths, docs, terms, starts, positions, slop):
                        names, spans = found.setdefault(d, (set(), []))
                        names.add(items[p])
                        if spans and a <= spans[-1]["e"]:
                            spans[-1]["e"] = max(spans[-1]["e"], a + int(lengths[p]))
                        else:
                            spans.append({"b": a, "e": a + int(lengths[p])})
                    near: dict[int, set] = {}
                    long = np.flatnonzero(lengths >= PHRASE_WORDS) if near_slop else []
                    for d, p, _ in _matches(table[long], lengths[long], docs, terms, starts, positions, near_slop) if len(long) else ():
                        near.setdefault(d, set()).add(items[long[p]])
                    n = len(row["ids"])
                    names, spans = zip(*(found.get(d, ((), ())) for d in range(n)), strict=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([row["block"]] * n, pa.int64()), pa.array(range(n), pa.int32()), pa.array(row["ids"], pa.string()), pa.array(np.diff(docs).astype(np.int64)), pa.array([list(x) for x in names], pa.list_(pa.string())), pa.array([list(x) for x in spans], pa.list_(pa.struct([("b", pa.int32()), ("e", pa.int32())]))), pa.array([list(near.get(d, ())) for d in range(n)], pa.list_(pa.string()))],
                        names=["block", "row", "id", "n_words", "items", "spans", "near"],
                    )

        results.append(index.mapInArrow(probe, MATCH_SCHEMA))
    out = results[0]
    for more in results[1:]:
        out = out.union(more)
    if parts > 1:
        out = out.groupBy("block", "row").agg(F.first("id").alias("id"), F.first("n_words").alias("n_words"), F.flatten(F.collect_list("items")).alias("items"), F.flatten(F.collect_list("spans")).alias("spans"), F.flatten(F.collect_list("near")).alias("near"))
    covered = "aggregate(array_sort(spans), named_struct('n', 0L, 'to', 0), (a, s) -> named_struct('n', a.n + greatest(s.e - greatest(s.b, a.to), 0), 'to', greatest(a.to, s.e)), a -> a.n)"
    return out.select("id", "n_words", F.array_distinct("items").alias("items"), "spans", F.expr(covered).alias("n_hit"), F.array_distinct("near").alias("near"))


def contamination(docs: DataFrame, benchmark: DataFrame, size: int = PHRASE_WORDS, slop: int = 0, near_slop: int = 0) -> DataFrame:
    """Per document: how many of its words lie in passages of benchmark items, and which items.

    Words are runs of letters and digits, lower-cased.  Null or empty texts have no words and are
    never contaminated.  Items with a null id mark words but are not counted or listed.

    With ``near_slop``, two more columns tell how many items are found when a word may stand that many
    words off its place (``n_near_items``), and whether any is (``near_contaminated``).
    """
    found = find_phrases(build_index(docs), phrases(benchmark, size=size), slop, near_slop)
    items = F.array_sort(F.array_compact("items"))
    near = [F.size(F.array_compact("near")).cast("long").alias("n_near_items"), (F.size("near") > 0).alias("near_contaminated")]
    return found.select(
        F.col("id").cast(docs.schema["doc_id"].dataType).alias("doc_id"),
        "n_words",
        "n_hit",
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", items).cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        *(near if near_slop else []),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document of a corpus folder against its benchmark table."""
    return contamination(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"), near_slop=NEAR_SLOP)
