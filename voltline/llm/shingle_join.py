"""Exact self-join of documents by the Jaccard similarity of their word shingles.

Two sets that are similar enough differ in few shingles, at most a seventh of their joint size for a
threshold of 0.75.  Hashing all shingles into more segments than that leaves at least one segment in
which both sets hold the same subset.  So every document is indexed by subsets of its segments:

* Sizes are cut into bands, each with its own number of segments.  A document is indexed in its own
  band and, if it can have a smaller partner there, in the band below.
* A document that may differ from its partners in ``h`` shingles needs ``h + 1`` of its non-empty
  segments.  It takes those that cost least: segments of widespread shingles come last.
* Where at most one shingle may differ, the whole set and its one-deletion neighbourhood are used.

Documents that share a subset are grouped around one of them.  Within a group, parity sketches give a
lower bound on the difference of two sets and rule out nearly all false pairs; the rest forms small
clusters, in which the sets themselves are compared.  Groups and clusters beyond a size are compared
in blocks.  Equal sets count as one throughout, and only a spanning tree of links is kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltline.llm.batches import map_slices, stored
from voltline.llm.components import components
from voltline.llm.wordhash import mix, shingles, text_buffer, words

SIZE, PERCENT = 5, 75
BANDS = [1, 6]
while BANDS[-1] < 1 << 40:
    BANDS.append(BANDS[-1] * 16 // 9 + 1)
BANDS = np.array(BANDS, np.int64)
WIDESPREAD = 0.005
ENTRIES_PER_PART = 2_000_000
FILTER_BITS = 1 << 26
SETS_PER_BLOCK, SHINGLES_PER_BLOCK = 2_000, 4_000_000

PROFILE = "doc_id bigint, n bigint, key bigint, sketch binary, widespread array<bigint>, times array<bigint>"


def shingle_sets(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each text, ascending, and their offsets by text."""
    found, offsets = shingles(*words(*text_buffer(batch["text"])), SIZE)
    row = np.repeat(np.arange(batch.num_rows), np.diff(offsets))
    order = np.lexsort((found, row))
    found, row = found[order], row[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (row[1:] != row[:-1])
    return found[new], np.searchsorted(row[new], np.arange(batch.num_rows + 1))


def set_keys(found: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A hash of each set; equal sets have equal keys.  Empty sets have key 0."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(found ^ np.uint64(0x5BD1E995)), dtype=np.uint64)])
    n = np.diff(offsets).astype(np.uint64)
    return np.where(n > 0, mix(sums[offsets[1:]] - sums[offsets[:-1]] + n * np.uint64(0x9E3779B97F4A7C15)), np.uint64(0))


def parity_sketch(found: np.ndarray) -> bytes:
    """One bit for each hash bucket with an odd number of shingles; two to four bits per shingle."""
    bits = max(64, 1 << int(2 * len(found) - 1).bit_length())
    odd = np.bincount((found >> np.uint64(7)) & np.uint64(bits - 1), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def _profile(batch: pa.RecordBatch) -> pa.RecordBatch:
    found, offsets = shingle_sets(batch)
    n = np.diff(offsets)
    every, times = np.unique(found, return_counts=True)
    many = times >= max(8, WIDESPREAD * batch.num_rows)
    none = [[] for _ in range(batch.num_rows - 1)]
    sketches = [parity_sketch(found[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
    lists = [pa.array([x[many].astype(np.uint64).view(np.int64), *none], pa.list_(pa.int64())) for x in (every, times)]
    return pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(n, pa.int64()), pa.array(set_keys(found, offsets).view(np.int64)), pa.array(sketches, pa.binary()), *lists], names=["doc_id", "n", "key", "sketch", "widespread", "times"])


def signatures(found: np.ndarray, widespread: np.ndarray) -> np.ndarray:
    """The index entries of one set: at least one is shared with every set that is similar enough."""
    n = len(found)
    band = int(np.searchsorted(BANDS, n, "right")) - 1
    out = []
    if n <= 6:
        whole = mix(found).sum(dtype=np.uint64)
        out.append(np.append(whole - mix(found), whole) if n >= 4 else np.array([whole]))
    for k, largest in ((band, 4 * n // 3), (band - 1, int(BANDS[band]) - 1)):
        if k < 1 or 4 * largest < 3 * n:
            continue
        needed = (n + largest) // 7 + 1
        segments = int(BANDS[k + 1]) * 3 // 5 + 2
        segment = (mix(found + np.uint64(k)) % np.uint64(segments)).astype(np.int64)
        subset = np.zeros(segments, np.uint64)
        np.add.at(subset, segment, mix(found))
        used, common = np.bincount(segment, minlength=segments) > 0, np.zeros(segments, bool)
        if len(widespread):
            place = np.minimum(np.searchsorted(widespread, found), len(widespread) - 1)
            common = np.bincount(segment, widespread[place] != found, segments) == 0
        numbered = mix(subset[used] + (np.flatnonzero(used) * 1_000_003 + k).astype(np.uint64))
        out.append(numbered[np.lexsort((numbered, common[used]))[:needed]])
        if len(numbered) < needed:  # too many shingles fell into the same segments: each gets its own
            alone = mix(found + np.uint64(0xABCDEF + k))
            out.append(np.sort(alone)[:needed])
    return np.concatenate(out)


def _bound(a: np.ndarray | int, b: np.ndarray | int) -> np.ndarray:
    """The largest symmetric difference that similar sets of these sizes can have."""
    return (100 - PERCENT) * (a + b) // (100 + PERCENT)


def _hubs(key: tuple, table: pa.Table) -> pa.Table:
    """Group the sets of one part of the index that share an entry; each group is named after its smallest key."""
    entry, owner = [], []
    for row in table.to_pylist():
        low = np.frombuffer(row["entries"], np.uint8).reshape(-1, 6)
        wide = np.zeros((len(low), 8), np.uint8)
        wide[:, :6] = low
        entry.append(wide.view(np.uint64).ravel())
        owner.append(np.repeat(np.frombuffer(row["keys"], np.int64), np.frombuffer(row["counts"], np.int32)))
    entry, owner = np.concatenate(entry), np.concatenate(owner)
    order = np.lexsort((owner, entry))
    entry, owner = entry[order], owner[order]
    first = np.ones(len(entry), bool)
    first[1:] = entry[1:] != entry[:-1]
    start = np.maximum.accumulate(np.where(first, np.arange(len(entry)), 0))
    shared = owner[start] != owner
    pairs = np.unique(np.stack([owner[start][shared], owner[shared]], axis=1), axis=0)
    return pa.table({"hub": pairs[:, 0], "key": pairs[:, 1]})


def _tree(n: np.ndarray, near) -> Iterator[tuple[int, int]]:
    """Edges of a spanning forest of the graph in which ``near(i, others)`` marks the neighbours of i."""
    left = np.argsort(-n, kind="stable")
    while len(left):
        waiting, left = [left[0]], left[1:]
        while waiting and len(left):
            i = waiting.pop()
            hit = near(i, left)
            yield from ((i, j) for j in left[hit])
            waiting += left[hit].tolist()
            left = left[~hit]


def _edges(keys: np.ndarray, pairs: list[tuple[int, int]]) -> pa.Table:
    a, b = (np.array([p[k] for p in pairs], np.int64) for k in (0, 1))
    return pa.table({"a": keys[a], "b": keys[b]})


def _possible(key: tuple, table: pa.Table) -> pa.Table:
    """Spanning trees of the pairs in a group whose sketches do not rule out that they are similar."""
    keys, n = np.asarray(table["key"]), np.asarray(table["n"])
    by_bits: dict[int, np.ndarray] = {}
    sketches = [np.frombuffer(s, np.uint64) for s in table["sketch"].to_pylist()]
    width = np.array([len(s) for s in sketches])
    place = np.zeros(len(keys), np.int64)
    for w in np.unique(width):
        own = np.flatnonzero(width == w)
        place[own] = np.arange(len(own))
        by_bits[w] = np.stack([sketches[i] for i in own])

    def near(i: int, others: np.ndarray) -> np.ndarray:
        out = np.zeros(len(others), bool)
        mine = sketches[i]
        sized = (100 * np.minimum(n[i], n[others]) >= PERCENT * np.maximum(n[i], n[others]))
        for w in {len(mine) // 2, len(mine), 2 * len(mine)} & by_bits.keys():
            at = np.flatnonzero(sized & (width[others] == w))
            theirs, own = by_bits[w][place[others[at]]], mine
            if w < len(own):
                own = own[:w] ^ own[w:]
            elif w > len(own):
                theirs = theirs[:, : len(own)] ^ theirs[:, len(own) :]
            out[at] = np.bitwise_count(theirs ^ own).sum(axis=1, dtype=np.int64) <= _bound(n[i], n[others[at]])
        return out

    return _edges(keys, list(_tree(n, near)))


def _links(key: tuple, table: pa.Table) -> pa.Table:
    """Spanning trees of the truly similar pairs in a cluster."""
    keys, sets = np.asarray(table["key"]), [np.frombuffer(s, np.uint64) for s in table["shingles"].to_pylist()]
    n = np.array([len(s) for s in sets])
    every, number = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.concatenate([[0], np.cumsum(n)])
    marked = np.zeros(len(every), np.int32)

    def near(i: int, others: np.ndarray) -> np.ndarray:
        at = np.flatnonzero(100 * np.minimum(n[i], n[others]) >= PERCENT * np.maximum(n[i], n[others]))
        out = np.zeros(len(others), bool)
        marked[number[starts[i] : starts[i + 1]]] = 1
        for low in range(0, len(at), 256):
            some = others[at[low : low + 256]]
            own = np.concatenate([[0], np.cumsum(n[some])])
            flat = np.repeat(starts[some] - own[:-1], n[some]) + np.arange(own[-1])
            both = np.add.reduceat(marked[number[flat]], own[:-1])
            out[at[low : low + 256]] = 100 * both >= PERCENT * (n[i] + n[some] - both)
        marked[number[starts[i] : starts[i + 1]]] = 0
        return out

    return _edges(keys, list(_tree(n, near)))


def _in_blocks(members: DataFrame, group: str, blocks) -> DataFrame:
    """Give large groups' members to blocks such that every pair of them meets in one; adds ``x`` and ``y``."""
    sizes = members.groupBy(group).agg(F.greatest(F.lit(1), F.ceil(blocks)).cast("int").alias("c"))
    own = members.join(sizes, group).withColumn("own", F.pmod(F.xxhash64("key"), "c"))
    return own.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("c") - 1))).select(*members.columns, F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"))


def similar_groups(docs: DataFrame) -> DataFrame:
    """Per row: doc_id, ``n_shingles`` and ``component_id``, the smallest doc_id reachable by links.

    Words are cut at ASCII white space and A-Z folded; shingles are five consecutive words, or all
    words of a shorter text.  Documents link if 100 * intersection >= 75 * union.  Null and blank texts
    have no shingles and are their own component.  Rows that share an id count as one document's
    versions and keep their own rows; ids must be integers, and a null id gives a null component.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    profile = stored(map_slices(docs, _profile, PROFILE), "profile")
    rows, total = profile.agg(F.count("*"), F.sum("n")).first()
    # At most 200 times the mean set size can be this widespread.
    counted = profile.select(F.explode(F.arrays_zip("widespread", "times")).alias("s")).groupBy("s.widespread").agg(F.sum("s.times").alias("times"))
    widespread = np.sort(np.array([r[0] for r in counted.where(F.col("times") >= WIDESPREAD * rows).select("widespread").collect()], np.int64).view(np.uint64))
    shared = spark.sparkContext.broadcast(widespread)
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), (total or 0) // 2 // ENTRIES_PER_PART)

    def index(batch: pa.RecordBatch) -> pa.RecordBatch | None:
        found, offsets = shingle_sets(batch)
        keys, first = np.unique(set_keys(found, offsets), return_index=True)
        first = first[keys != 0]
        if not len(first):
            return None
        keys = keys[keys != 0]
        entries = [np.unique(signatures(found[offsets[i] : offsets[i + 1]], shared.value)) for i in first]
        owner, entry = np.repeat(np.arange(len(keys)), [len(e) for e in entries]), np.concatenate(entries)
        part = (entry >> np.uint64(48)) * np.uint64(parts) >> np.uint64(16)
        order = np.lexsort((owner, part))
        owner, entry, part = owner[order], entry[order], part[order].astype(np.int32)
        used = np.unique(part)
        cuts = np.append(np.searchsorted(part, used), len(part))
        low = entry.view(np.uint8).reshape(-1, 8)[:, :6]
        blobs = []
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            who, times = np.unique(owner[a:b], return_counts=True)
            blobs.append((low[a:b].tobytes(), keys[who].tobytes(), times.astype(np.int32).tobytes()))
        return pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(c, pa.binary()) for c in zip(*blobs, strict=True))], names=["part", "entries", "keys", "counts"])

    entries = map_slices(docs, index, "part int, entries binary, keys binary, counts binary")
    hubs = entries.groupBy("part").applyInArrow(_hubs, "hub bigint, key bigint").distinct()
    sets = profile.where("n > 0").groupBy("key").agg(F.min("doc_id").alias("doc_id"), F.max("n").alias("n"), F.first("sketch").alias("sketch"))
    hubs = stored(hubs, "hubs")
    # Blocks are dealt by keys alone; sketches, and later the sets, join afterwards and are shuffled less often.
    members = hubs.union(hubs.select("hub", "hub").distinct())
    blocks = _in_blocks(members, "hub", F.count("*") / SETS_PER_BLOCK).join(sets.select("key", "n", "sketch"), "key")
    possible = components(blocks.groupBy("hub", "x", "y").applyInArrow(_possible, "a bigint, b bigint"))

    chosen = stored(possible.select(F.col("node").alias("key"), F.col("root").alias("cluster")).join(sets.select("key", "doc_id", "n"), "key"), "clusters")
    # A bitmap of fixed size keeps most other documents out of the next shuffle; the join is what decides.
    slot = F.col("key").bitwiseXOR(F.col("doc_id")).bitwiseAND(F.lit(FILTER_BITS - 1))
    bits = chosen.groupBy(F.shiftright(slot, 6).alias("at")).agg(F.bit_or(F.expr("shiftleft(1L, cast((key ^ doc_id) & 63 as int))")).alias("bits")).toArrow()
    filled = np.zeros(FILTER_BITS // 64, np.int64)
    filled[np.asarray(bits["at"])] = np.asarray(bits["bits"])
    filled = spark.sparkContext.broadcast(filled)

    def chosen_sets(batch: pa.RecordBatch) -> pa.RecordBatch | None:
        found, offsets = shingle_sets(batch)
        keys, ids = set_keys(found, offsets).view(np.int64), np.asarray(batch["doc_id"].fill_null(0))
        at = (keys ^ ids) & (FILTER_BITS - 1)
        hit = np.flatnonzero(filled.value[at >> 6] >> (at & 63) & 1)
        packed = pa.array([found[offsets[i] : offsets[i + 1]].tobytes() for i in hit], pa.binary())
        return pa.RecordBatch.from_arrays([pa.array(ids[hit]), pa.array(keys[hit]), packed], names=["doc_id", "key", "shingles"])

    places = _in_blocks(chosen, "cluster", F.sum("n") / SHINGLES_PER_BLOCK).select("doc_id", "key", "cluster", "x", "y")
    clustered = map_slices(docs, chosen_sets, "doc_id bigint, key bigint, shingles binary").join(places, ["doc_id", "key"])
    linked = components(clustered.groupBy("cluster", "x", "y").applyInArrow(_links, "a bigint, b bigint"))
    names = sets.select("key", "doc_id").join(linked.select(F.col("node").alias("key"), "root"), "key", "left").withColumn("root", F.coalesce("root", "key"))
    smallest = names.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    by_key = names.join(smallest, "root").select("key", "component_id")
    return profile.select("doc_id", F.col("n").alias("n_shingles"), "key").join(by_key, "key", "left").select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the similar documents of a corpus folder."""
    return similar_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
