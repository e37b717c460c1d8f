"""Toxicity scores by the nearest labelled examples under exact TF-IDF cosine similarity.

Every word of the examples is a term.  Its IDF is scaled by how much its frequency differs between the
labels, as otherwise the many neutral words of a text would drown the few that make it toxic.

Examples are kept in an inverted index: each term has its postings in example order, cut into blocks,
and the largest weight of every block.  For a query, the block maxima bound the similarity that any
example in a block can reach; only blocks that can hold a nearer example are read.  Terms that many
examples share have no postings but a row of a matrix, which is multiplied for many queries at once.
The neighbours vote with their similarity, and are returned as evidence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltline.llm.batches import map_slices
from voltline.llm.labelled import fold, labelled_sample
from voltline.llm.wordhash import LETTERS_AND_DIGITS, text_buffer, words

FOLDS, HELD_OUT = 5, 0
EXAMPLES_PER_LABEL = 4_000
NEIGHBOURS, BLOCK = 15, 64
FIRST_BLOCKS, QUERIES = 8, 64
COMMON_SHARE = 1 / 8
SLICE_BYTES = 1 << 20
PRIOR_EXAMPLES = 5
PRIOR_VOTES = 0.5
SCORED = "score double, predicted int, evidence array<struct<doc_id:string,similarity:double,toxic:int>>"


def term_counts(batch: pa.RecordBatch, vocabulary: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, term and count of each distinct word, A-Z folded; with a vocabulary, only its terms, by number."""
    hashes, starts = words(*text_buffer(batch["text"]), LETTERS_AND_DIGITS)
    row = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    if vocabulary is not None:
        place = np.minimum(np.searchsorted(vocabulary, hashes), max(len(vocabulary) - 1, 0))
        known = vocabulary[place] == hashes if len(vocabulary) else np.zeros(len(hashes), bool)
        row, hashes = row[known], place[known].astype(np.uint64)
    order = np.lexsort((hashes, row))
    row, hashes = row[order], hashes[order]
    first = np.flatnonzero(np.concatenate([[True], (row[1:] != row[:-1]) | (hashes[1:] != hashes[:-1])])) if len(row) else np.empty(0, np.int64)
    return row[first], hashes[first], np.diff(np.append(first, len(row)))


def _ranges(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The numbers of all ranges ``low`` to ``high`` (exclusive), one range after the other."""
    sizes = high - low
    return np.repeat(low - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


class ExampleIndex:
    """Block-max inverted index over labelled examples."""

    def __init__(self, ids: list[str], y: np.ndarray, rows: np.ndarray, terms: np.ndarray, counts: np.ndarray, share: float) -> None:
        """``share`` is the true share of label 1, to which the sample's votes are weighted back."""
        n, ones = max(len(y), 1), max(int(y.sum()), 1)
        zeros = max(len(y) - int(y.sum()), 1)
        self.share = share
        self.vocabulary, term = np.unique(terms, return_inverse=True)
        size = len(self.vocabulary)
        with_one = np.bincount(term, y[rows], size)
        seen = np.bincount(term, minlength=size)
        # Some examples without a difference are added, so that a word seen once or twice weighs little but not nothing.
        expected = PRIOR_EXAMPLES * ones / (ones + zeros)
        odds = np.log((with_one + expected) / (ones + PRIOR_EXAMPLES)) - np.log((seen - with_one + PRIOR_EXAMPLES - expected) / (zeros + PRIOR_EXAMPLES))
        self.idf = (np.log((1 + n) / (1 + seen)) + 1) * np.abs(odds)
        weight = (1 + np.log(counts)) * self.idf[term]
        norm = np.sqrt(np.bincount(rows, weight**2, len(y)))
        # Examples with the same strongest term stand together, which keeps the block maxima low.
        strongest = np.full(len(y), size)
        by_weight = np.argsort(weight, kind="stable")
        strongest[rows[by_weight]] = term[by_weight]
        order = np.argsort(strongest, kind="stable")
        order = order[norm[order] > 0]
        place = np.full(len(y), -1)
        place[order] = np.arange(len(order))
        held = norm[rows] > 0
        rows, term, weight = rows[held], term[held], weight[held]
        weight, at = weight / norm[rows], place[rows]
        self.blocks = -(-len(order) // BLOCK)
        common = np.flatnonzero(seen > COMMON_SHARE * n)
        self.row = np.full(size, -1)
        self.row[common] = np.arange(len(common))
        shared = self.row[term] >= 0
        self.common = np.zeros((len(common), self.blocks * BLOCK))
        self.common[self.row[term[shared]], at[shared]] = weight[shared]
        term, at, weight = term[~shared], at[~shared], weight[~shared]
        by = np.lexsort((at, term))
        term, self.at, self.weight = term[by], at[by], weight[by]
        # One entry for each term and block that has postings.
        slot = term * max(self.blocks, 1) + self.at // BLOCK
        first = np.flatnonzero(np.diff(slot, prepend=-1))
        self.starts = np.append(first, len(slot))
        self.block = self.at[first] // BLOCK
        self.most = np.maximum.reduceat(self.weight, first) if len(first) else np.empty(0)
        self.entries = np.searchsorted(term[first], np.arange(size + 1))
        self.ids, self.y = [ids[i] for i in order], y[order]
        vote = np.where(y == 1, share * n / ones, (1 - share) * n / zeros)
        self.vote = vote[order]
        silent = vote * (norm == 0)
        self.silent = float((silent @ y + share) / (silent.sum() + 1))

    def nearest(self, terms: np.ndarray, counts: np.ndarray, k: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` most similar examples and their cosines; of equals, those first in the index."""
        return next(self.nearest_of_each(np.array([0, len(terms)]), terms, counts, k))

    def nearest_of_each(self, starts: np.ndarray, terms: np.ndarray, counts: np.ndarray, k: int = NEIGHBOURS) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """``nearest`` for many queries; query ``i`` has the terms from ``starts[i]`` to ``starts[i + 1]``."""
        n = len(starts) - 1
        query = (1 + np.log(counts)) * self.idf[terms]
        of = np.repeat(np.arange(n), np.diff(starts))
        norm = np.sqrt(np.bincount(of, query**2, n))
        query = query / np.where(norm > 0, norm, 1)[of]
        row = self.row[terms]
        for low in range(0, n, QUERIES):
            high = min(low + QUERIES, n)
            part = slice(starts[low], starts[high])
            shared = row[part] >= 0
            left = np.zeros((high - low, len(self.common)))
            left[of[part][shared] - low, row[part][shared]] = query[part][shared]
            for i, similar in enumerate(left @ self.common, low):
                own = slice(starts[i], starts[i + 1])
                rare = row[own] < 0
                yield self._best(similar, terms[own][rare], query[own][rare], k)

    def _best(self, similar: np.ndarray, terms: np.ndarray, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Add the terms' postings to ``similar``, the sums over common terms, where that can matter, and pick the best."""
        sizes = self.entries[terms + 1] - self.entries[terms]
        entry, q = _ranges(self.entries[terms], self.entries[terms + 1]), np.repeat(query, sizes)
        block = self.block[entry]
        bounds = similar.reshape(self.blocks, BLOCK).max(axis=1) + np.bincount(block, q * self.most[entry], self.blocks)
        read, least = np.zeros(self.blocks, bool), 0.0
        first = np.zeros(self.blocks, bool)
        first[np.argsort(-bounds, kind="stable")[:FIRST_BLOCKS]] = True
        for wanted in (first, None):
            wanted = (bounds >= least - 1e-9) & ~read if wanted is None else wanted
            used = wanted[block]
            low, high = self.starts[entry[used]], self.starts[entry[used] + 1]
            posting = _ranges(low, high)
            similar = similar + np.bincount(self.at[posting], np.repeat(q[used], high - low) * self.weight[posting], len(similar))
            read |= wanted
            known = similar.reshape(self.blocks, BLOCK)[read].ravel()
            if len(known) > k:
                least = np.partition(known, len(known) - k)[len(known) - k]
        # Rounded, so that the order of the sums above does not show.
        similar = np.round(np.where(np.repeat(read, BLOCK), similar, 0), 12)
        hit = np.flatnonzero((similar > 0) & (similar >= least - 1e-9))
        hit = hit[np.argsort(-similar[hit], kind="stable")[:k]]
        return hit, similar[hit]

    def score(self, at: np.ndarray, similar: np.ndarray) -> tuple[float, list[dict]]:
        """Probability of label 1 by the given neighbours, and these as evidence."""
        if not len(at):
            return self.silent, []
        votes = similar * self.vote[at]
        score = (votes @ self.y[at] + PRIOR_VOTES * self.share) / (votes.sum() + PRIOR_VOTES)
        return float(score), [{"doc_id": self.ids[a], "similarity": float(s), "toxic": int(self.y[a])} for a, s in zip(at, similar, strict=True)]


def build_examples(docs: DataFrame, labels: DataFrame, label: str = "toxic", most: int = EXAMPLES_PER_LABEL) -> ExampleIndex:
    """Index at most ``most`` labelled documents per label value, none from the held-out fold."""

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        row, term, times = term_counts(batch)
        offsets = pa.array(np.searchsorted(row, np.arange(batch.num_rows + 1)), pa.int32())
        lists = [pa.ListArray.from_arrays(offsets, pa.array(a.astype(np.int64))) for a in (term.view(np.int64), times)]
        return pa.RecordBatch.from_arrays([batch["doc_id"].cast(pa.string()), batch["y"], *lists], names=["id", "y", "terms", "counts"])

    sample = labelled_sample(docs.select("doc_id", "text"), labels, label, FOLDS, HELD_OUT, most).select("doc_id", "text", "y")
    rows = map_slices(sample, count, "id string, y int, terms array<bigint>, counts array<bigint>").toArrow().combine_chunks().sort_by("id")
    share = labels.where(F.col(label).isin(0, 1) & (fold("doc_id", FOLDS) != HELD_OUT)).agg(F.avg(F.col(label).cast("double"))).first()[0]
    n = np.asarray(pc.list_value_length(rows["terms"])).astype(np.int64)
    terms, counts = (np.asarray(pc.list_flatten(rows[c])).astype(np.int64) for c in ("terms", "counts"))
    return ExampleIndex(rows["id"].to_pylist(), np.asarray(rows["y"]).astype(float), np.repeat(np.arange(len(n)), n), terms.view(np.uint64), counts, 0.5 if share is None else share)


def score_toxicity(docs: DataFrame, index: ExampleIndex) -> DataFrame:
    """Per row: doc_id, ``score`` (0 to 1), ``predicted`` and ``evidence``, the neighbours that voted.

    A document that is an example itself has no vote on its own score.  Texts without any word of the examples, null and empty ones included, get the share of label 1
    among examples without words and have no evidence.
    """
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def judge(batch: pa.RecordBatch) -> pa.RecordBatch:
        row, term, times = term_counts(batch, shared.value.vocabulary)
        at = np.searchsorted(row, np.arange(batch.num_rows + 1))
        index, found = shared.value, []
        for doc, (near, similar) in zip(batch["doc_id"].cast(pa.string()).to_pylist(), index.nearest_of_each(at, term.astype(np.int64), times, NEIGHBOURS + 1), strict=True):
            others = np.flatnonzero([index.ids[a] != doc for a in near])[:NEIGHBOURS]
            found.append(index.score(near[others], similar[others]))
        kind = pa.list_(pa.struct([("doc_id", pa.string()), ("similarity", pa.float64()), ("toxic", pa.int32())]))
        return pa.RecordBatch.from_arrays([batch["doc_id"], pa.array([s for s, _ in found], pa.float64()), pa.array([int(s >= 0.5) for s, _ in found], pa.int32()), pa.array([e for _, e in found], kind)], names=["doc_id", "score", "predicted", "evidence"])

    return map_slices(docs.select("doc_id", "text"), judge, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {SCORED}", most=SLICE_BYTES)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document of a corpus folder against its labelled examples."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    scored = score_toxicity(docs, build_examples(docs, spark.read.parquet(f"{data_dir}/labels.parquet")))
    return scored.select("doc_id", (fold("doc_id", FOLDS) == HELD_OUT).alias("held_out"), "score", "predicted", "evidence")
