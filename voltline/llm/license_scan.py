"""Find license texts in documents by patience alignment.

Text and template are aligned on words that occur once in both: the longest run of such anchors that
is in order in both stays, and the gaps between anchors are aligned in the same way.  The share of the
template's words that found a partner is its coverage.  The template's name and version must be among them.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltline.llm.batches import map_slices
from voltline.llm.license_texts import NAMES, TEMPLATES, VARIANTS

WORD = re.compile(r"\w+")
COVERAGE = 0.8
FOUND = "array<struct<license:string,coverage:double,b:int,e:int>>"


def _in_order(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest selection of pairs, sorted by the first member, whose second members ascend."""
    tails, last, before = [], [], [-1] * len(pairs)
    for i, (_, b) in enumerate(pairs):
        at = bisect_left(tails, b)
        before[i] = last[at - 1] if at else -1
        if at == len(tails):
            tails.append(b)
            last.append(i)
        else:
            tails[at], last[at] = b, i
    out, i = [], last[-1] if last else -1
    while i >= 0:
        out.append(pairs[i])
        i = before[i]
    return out[::-1]


def align(a: list[str], b: list[str]) -> list[tuple[int, int]]:
    """Pairs of positions of equal words, ascending in both lists."""
    out, waiting = [], [(0, len(a), 0, len(b))]
    while waiting:
        a0, a1, b0, b1 = waiting.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            out.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            out.append((a1, b1))
        once_a, once_b = Counter(a[a0:a1]), Counter(b[b0:b1])
        place = {w: j for j, w in enumerate(b[b0:b1], b0) if once_b[w] == 1}
        anchors = _in_order([(i, place[w]) for i, w in enumerate(a[a0:a1], a0) if once_a[w] == 1 and w in place])
        if anchors:
            out += anchors
            edges = [(a0 - 1, b0 - 1), *anchors, (a1, b1)]
            waiting += [(p + 1, r, q + 1, s) for (p, q), (r, s) in zip(edges[:-1], edges[1:], strict=True) if p + 1 < r and q + 1 < s]
    return sorted(out)


@dataclass(frozen=True)
class Template:
    """A license text in words.  A text that covers it holds one of its ``cues``, given with their places, at least."""

    name: str
    words: list[str]
    cues: dict[str, list[int]]
    naming: frozenset[str]
    spare: int


def prepare(name: str, text: str, least: float = COVERAGE) -> Template:
    """Split a template into words and choose as cues its longest words, one more than may be missing."""
    words = [w.lower() for w in WORD.findall(text)]
    spare = sum(k < len(words) and len(words) - k >= least * len(words) for k in range(1, len(words) + 1))
    chosen = sorted(set(words), key=lambda w: (-len(w), w))[: spare + 1]
    cues = {c: [k for k, w in enumerate(words) if w == c] for c in chosen}
    return Template(name, words, cues, frozenset(w for w in words if w.isdigit() or w in NAMES), spare)


def scan(text: str, templates: list[Template], least: float = COVERAGE) -> list[tuple[str, float, int, int]]:
    """Licenses in a text as (name, coverage, start, end); positions count code points.

    A template is tried wherever one of its cue words stands where the text has that word, so repeated
    notices are found one by one.  Of overlapping finds the one with more aligned words stays.
    """
    known = set(WORD.findall(text.lower()))
    templates = [t for t in templates if t.naming <= known and len(known.intersection(t.words)) >= len(set(t.words)) - t.spare]
    if not templates:
        return []
    spans = [m.span() for m in WORD.finditer(text)]
    words = [text[a:b].lower() for a, b in spans]
    wanted = {c for t in templates for c in t.cues}
    cues: dict[str, list[int]] = {}
    for i, w in enumerate(words):
        if w in wanted:
            cues.setdefault(w, []).append(i)
    found = []
    for t in templates:
        slack, distinct = len(t.words) // 8 + 1, set(t.words)
        last = None
        for start in sorted({i - k for c, places in t.cues.items() for k in places for i in cues.get(c, ())}):
            if last is not None and start - last < slack:
                continue
            low = max(start - slack, 0)
            part = words[low : max(start + len(t.words) + slack, 0)]
            if len(distinct.intersection(part)) < len(distinct) - t.spare:
                continue
            last = start
            pairs = align(part, t.words)
            if len(pairs) < least * len(t.words) or not t.naming <= {t.words[k] for _, k in pairs}:
                continue
            # A notice too short to lack a word must not be interrupted either.
            if not t.spare and pairs[-1][0] - pairs[0][0] >= len(t.words):
                continue
            if VARIANTS.isdisjoint(set(part[pairs[0][0] : pairs[-1][0] + 1]) - distinct):
                found.append((len(pairs), t.name, len(pairs) / len(t.words), spans[low + pairs[0][0]][0], spans[low + pairs[-1][0]][1]))
    out = []
    for _, name, coverage, a, b in sorted(found, key=lambda f: (-f[0], -f[2], f[3], f[1])):
        if all(b <= x or a >= y for _, _, x, y in out):
            out.append((name, coverage, a, b))
    return sorted(out, key=lambda f: f[2])


def find_licenses(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, least: float = COVERAGE) -> DataFrame:
    """Per row: doc_id and ``licenses``, what was found in text order; null and empty texts have none."""
    split = [prepare(name, text, least) for name, text in templates]
    kind = pa.list_(pa.struct([("license", pa.string()), ("coverage", pa.float64()), ("b", pa.int32()), ("e", pa.int32())]))

    def find(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [[dict(zip(("license", "coverage", "b", "e"), f, strict=True)) for f in scan(t or "", split, least)] for t in batch["text"].to_pylist()]
        return pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, kind)], names=["doc_id", "licenses"])

    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return map_slices(rows, find, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, licenses {FOUND}")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan every document of a corpus folder for known licenses."""
    found = find_licenses(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select("doc_id", F.size("licenses").cast("long").alias("n_licenses"), F.array_join(F.array_sort(F.array_distinct("licenses.license")), ",").alias("names"), "licenses")
