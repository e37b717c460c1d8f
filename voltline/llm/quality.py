"""Text quality scores from a factorisation machine.

A document's features are its hashed words, binned statistics of its structure (repetition, capitals,
symbols, line and word lengths) and binned metadata numbers.  The machine adds, to a linear model, a
low-rank weight for every pair of features; the sum over all pairs is half the difference between
the square of the sum and the sum of squares, so scoring takes time linear in the features.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltline.llm.batches import map_slices
from voltline.llm.labelled import fold, labelled_sample
from voltline.llm.wordhash import text_buffer, words

WORD_BUCKETS, BINS, RANK = 1 << 15, 16, 8
STATISTICS = ("words", "distinct_words", "adjacent_repeats", "capitals", "digits", "symbols", "trailing_symbols", "single_bytes", "mean_word", "line_breaks")
FOLDS, HELD_OUT = 3, 1
SAMPLE_PER_LABEL = 4_000


def features(batch: pa.RecordBatch, metadata: tuple[str, ...] = ()) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sparse rows as (row offsets, feature numbers, values)."""
    data, offsets = text_buffer(batch["text"])
    hashes, starts = words(data, offsets)
    n, counts = len(offsets) - 1, np.diff(starts)
    row = np.repeat(np.arange(n, dtype=np.int64), counts)
    keys, times = np.unique(row * WORD_BUCKETS + (hashes % np.uint64(WORD_BUCKETS)).astype(np.int64), return_counts=True)
    word_row, word = np.divmod(keys, WORD_BUCKETS)
    value = 1 + np.log(times)
    norm = np.sqrt(np.bincount(word_row, value**2, n))
    value = value / norm[word_row]

    def share(mask: np.ndarray, of: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(mask)])
        return np.diff(sums[offsets]) / np.maximum(of, 1)

    size = np.diff(offsets)
    blank = (data == 32) | (data == 10)
    symbol = (data > 32) & (data < 127) & ~((data >= 48) & (data < 58) | (data >= 65) & (data < 91) | (data >= 97) & (data < 123) | (data == 44) | (data == 46))
    after = np.append(blank[1:], True) if len(data) else blank
    before = np.concatenate([[True], blank[:-1]]) if len(data) else blank
    same = np.concatenate([[False], (hashes[1:] == hashes[:-1]) & (row[1:] == row[:-1])]) if len(hashes) else np.empty(0, bool)
    pairs = np.unique(row.astype(np.uint64) << np.uint64(32) | hashes >> np.uint64(32)) if len(hashes) else np.empty(0, np.uint64)
    distinct = np.bincount((pairs >> np.uint64(32)).astype(np.int64), minlength=n)
    scaled = np.stack([
        np.log1p(counts) / 12,
        distinct / np.maximum(counts, 1),
        np.bincount(row, same, n) / np.maximum(counts, 1),
        share((data >= 65) & (data < 91), size),
        share((data >= 48) & (data < 58), size) * 4,
        share(symbol, size) * 3,
        share(symbol & after, counts),
        share(~blank & after & before, counts),
        size / np.maximum(counts, 1) / 24,
        share(data == 10, counts) * 4,
        *(np.log1p(np.maximum(np.nan_to_num(np.asarray(batch[c].cast(pa.float64()).fill_null(-1))), 0)) / 15 for c in metadata),
    ], axis=1)
    bins = np.minimum(np.sqrt(np.clip(scaled, 0, 1)) * BINS, BINS - 1).astype(np.int64)
    kinds = bins.shape[1]
    number = np.concatenate([word, (WORD_BUCKETS + np.arange(kinds) * BINS + bins).ravel()])
    order = np.argsort(np.concatenate([word_row, np.repeat(np.arange(n), kinds)]), kind="stable")
    values = np.concatenate([value, np.full(n * kinds, 1 / np.sqrt(kinds))])
    return np.concatenate([[0], np.cumsum(np.bincount(word_row, minlength=n) + kinds)]), number[order], values[order].astype(np.float32)


class FactorisationMachine:
    """Logistic model with weights per feature and low-rank weights per pair of features."""

    def __init__(self, size: int, seed: int = 1) -> None:
        self.bias = 0.0
        self.linear = np.zeros(size, np.float32)
        self.pairs = np.random.default_rng(seed).normal(0, 0.05, (size, RANK)).astype(np.float32)

    def _sums(self, offsets: np.ndarray, number: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        scaled = self.pairs[number] * values[:, None]
        total = np.add.reduceat(scaled, offsets[:-1], axis=0)
        squares = np.add.reduceat((scaled**2).sum(axis=1), offsets[:-1])
        raw = self.bias + np.add.reduceat(self.linear[number] * values, offsets[:-1]) + 0.5 * ((total**2).sum(axis=1) - squares)
        return raw, total, scaled

    def score(self, offsets: np.ndarray, number: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row; every row has its structure features, so none is empty."""
        return 1 / (1 + np.exp(-np.clip(self._sums(offsets, number, values)[0], -30, 30))) if len(offsets) > 1 else np.empty(0)

    def fit(self, offsets: np.ndarray, number: np.ndarray, values: np.ndarray, y: np.ndarray, weight: np.ndarray, epochs: int = 12, rate: float = 0.15, batch: int = 64, seed: int = 1) -> None:
        """Minimise weighted logistic loss with a small quadratic penalty by AdaGrad steps."""
        share = np.clip((y * weight).sum() / weight.sum(), 0.01, 0.99)
        self.bias = float(np.log(share / (1 - share)))
        seen, seen_pairs = np.full(len(self.linear), 1e-2, np.float32), np.full(self.pairs.shape, 1e-2, np.float32)
        rng = np.random.default_rng(seed)
        for _ in range(epochs):
            order = rng.permutation(len(y))
            for at in range(0, len(y), batch):
                rows = order[at : at + batch]
                n = offsets[rows + 1] - offsets[rows]
                own = np.concatenate([[0], np.cumsum(n)])
                flat = np.repeat(offsets[rows] - own[:-1], n) + np.arange(own[-1])
                f, x = number[flat], values[flat]
                raw, total, scaled = self._sums(own, f, x)
                slope = np.repeat((1 / (1 + np.exp(-np.clip(raw, -30, 30))) - y[rows]) * weight[rows], n).astype(np.float32)
                used, where = np.unique(f, return_inverse=True)
                g = np.bincount(where, slope * x, len(used)).astype(np.float32) + 1e-4 * self.linear[used]
                step = (slope * x)[:, None] * (np.repeat(total, n, axis=0) - scaled)
                gp = np.stack([np.bincount(where, step[:, k], len(used)) for k in range(RANK)], axis=1).astype(np.float32) + 1e-4 * self.pairs[used]
                seen[used] += g**2
                seen_pairs[used] += gp**2
                self.linear[used] -= rate * g / np.sqrt(seen[used])
                self.pairs[used] -= rate / 3 * gp / np.sqrt(seen_pairs[used])


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", metadata: tuple[str, ...] = (), most: int = SAMPLE_PER_LABEL) -> FactorisationMachine:
    """Fit on at most ``most`` labelled documents per label value, none of them from the held-out fold.

    Rows are weighted back to the labels' true shares, so scores are probabilities.  Without labels
    of both kinds every document gets the same score: that of the only kind, or 0.5 without any label.
    """
    sample = labelled_sample(docs.select("doc_id", "text", *metadata), labels, label, FOLDS, HELD_OUT, most)

    def sparse(batch: pa.RecordBatch) -> pa.RecordBatch:
        offsets, number, values = features(batch, metadata)
        lists = [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(a, t)) for a, t in ((number, pa.int32()), (values, pa.float32()))]
        return pa.RecordBatch.from_arrays([batch["doc_id"].cast(pa.string()), batch["y"], *lists], names=["id", "y", "f", "x"])

    rows = map_slices(sample.select("doc_id", "text", "y", *metadata), sparse, "id string, y int, f array<int>, x array<float>").toArrow().combine_chunks().sort_by("id")
    model = FactorisationMachine(WORD_BUCKETS + BINS * (len(STATISTICS) + len(metadata)))
    y = np.asarray(rows["y"]).astype(float)
    if 0 < y.sum() < len(y):
        known = labels.where(F.col(label).isin(0, 1) & (fold("doc_id", FOLDS) != HELD_OUT)).agg(F.avg(F.col(label).cast("double"))).first()[0]
        weight = np.where(y == 1, known / y.mean(), (1 - known) / (1 - y.mean()))
        n = np.asarray(pc.list_value_length(rows["f"]))
        flat = [np.asarray(pc.list_flatten(rows[c])) for c in ("f", "x")]
        model.fit(np.concatenate([[0], np.cumsum(n)]), *flat, y, weight)
    else:
        model.pairs[:] = 0
        model.bias = 30.0 * (2 * y.mean() - 1) if len(y) else 0.0
    return model


def score_quality(docs: DataFrame, model: FactorisationMachine, metadata: tuple[str, ...] = (), names: tuple[str, str] = ("score", "predicted")) -> DataFrame:
    """Add a score (0 to 1) and a prediction (score at least 0.5) to every row and keep its columns.

    Null texts are scored as empty ones, from their structure alone.  ``names`` are those of the new
    columns; columns that have these names already are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop(*names)

    def judge(batch: pa.RecordBatch) -> pa.RecordBatch:
        score = shared.value.score(*features(batch, metadata)).astype(float)
        return pa.RecordBatch.from_arrays([*batch.columns, pa.array(score), pa.array((score >= 0.5).astype(np.int32))], names=[*batch.schema.names, *names])

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return map_slices(docs, judge, f"{columns}, `{names[0]}` double, `{names[1]}` int")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document of a corpus folder with a model fitted on its labels table."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "n_chars")
    model = fit_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet"), metadata=("n_chars",))
    return score_quality(docs, model, ("n_chars",)).select("doc_id", (fold("doc_id", FOLDS) == HELD_OUT).alias("held_out"), "score", "predicted")
