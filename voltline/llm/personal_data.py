"""Find personal data and secrets with patterns and a semi-Markov conditional random field.

Patterns find e-mail addresses, IP addresses, payment cards and phone numbers.  A semi-Markov model
then scores whole candidate segments, of bounded length, by features of the complete span, and dynamic
programming chooses boundaries and types together.  It adds spans of secrets (keys, tokens, passwords)
and of the other kinds in forms that the patterns do not know; what the patterns found always stays.
It reads every place that can hold an entity: around digits and @ signs, and after ``name=`` or ``name:``.
"""

from __future__ import annotations

import re
import zlib
from heapq import nsmallest

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltline.llm.batches import map_slices

KINDS = ("email", "ip", "card", "phone", "secret")
OUTSIDE = len(KINDS)
DOMAIN = re.compile(r"[A-Za-z0-9-]++(\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++){3}")
CARD = re.compile(r"[0-9]([ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
SEED = re.compile(r"(?<=password=)[0-9a-zA-Z]{8,}|(?<=token = \")[0-9a-f]{16,}|\bAKIA[0-9A-Z]{16}\b")
PLACE = re.compile(r"[0-9@]\S*+|[:=]\s{0,2}[\"']?\w\S*+")
CUE = re.compile(r"([A-Za-z_-]*)[\"']?\s{0,2}[:=]\s{0,2}[\"']?\Z")
SECRET_NAME = re.compile("pass|pwd|secret|token|key|credential|auth", re.IGNORECASE)
TOKEN = re.compile(r"\w+|[^\w\s]")
MOST_TOKENS, AROUND = 12, 4
TEXTS_PER_KIND = 100

Span = tuple[int, int, str]


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def _emails(text: str) -> list[Span]:
    """Addresses are sought at each @, so long runs of letters without one cost nothing."""
    out, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        found = DOMAIN.match(text, at + 1) if start < at else None
        if found:
            free = found.end()
            out.append((start, free, "email"))
        at = text.find("@", at + 1)
    return out


def base_spans(text: str) -> list[Span]:
    """Pattern matches: leftmost and non-overlapping within each kind; matches that fail their test are dropped."""
    out = _emails(text)
    out += [(*m.span(), "ip") for m in IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m.group().split("."))]
    for m in CARD.finditer(text):
        digits = re.sub("[ -]", "", m.group())
        if 14 <= len(digits) <= 19 and luhn(digits):
            out.append((*m.span(), "card"))
    out += [(*m.span(), "phone") for m in PHONE.finditer(text) if 10 <= sum("0" <= c <= "9" for c in m.group()) <= 15]
    return in_order(out)


def in_order(spans: list[Span]) -> list[Span]:
    return sorted(set(spans), key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def joined(spans: list[Span]) -> str:
    """Spans as ``kind:start:end``, comma-joined; positions count code points and ends are exclusive."""
    return ",".join(f"{k}:{a}:{b}" for a, b, k in spans)


def regions(text: str) -> list[list[tuple[int, int]]]:
    """Token spans of the stretches that may hold an entity: words from a digit or @ on, words after ``:`` or
    ``=``, and their neighbours.  Elsewhere there are only words that nothing marks as private."""
    out: list[list[int]] = []
    for m in PLACE.finditer(text):
        begin = max(m.start() - 60, 0)
        if out and begin <= out[-1][1]:
            out[-1][1] = m.end() + 20
        else:
            # A word that the stretch would cut is left out, unless it reaches the place itself.
            space = text.find(" ", begin, m.start()) if begin else -1
            out.append([max(begin, space + 1), m.end() + 20])
    return [[t.span() for t in TOKEN.finditer(text, a, min(b, len(text)))] for a, b in out]


def cue(text: str, start: int) -> int:
    """What stands before a segment: nothing special (0), any ``name=`` or ``name:`` (1), one that names a secret (2)."""
    found = CUE.search(text, max(start - 30, 0), start)
    return 0 if not found else 2 if SECRET_NAME.search(found.group(1)) else 1


FEATURES = 68


def impossible(span: str) -> list[int]:
    """Numbers of the kinds that a segment cannot be, as it lacks what all of that kind have."""
    digits = sum("0" <= c <= "9" for c in span)
    number = digits >= 4 and not any(c.isalpha() for c in span)
    fits = (
        "@" in span,
        number and span.count(".") == 3,
        number and 14 <= digits <= 19 and luhn(re.sub("[^0-9]", "", span)),
        number and 9 <= digits <= 15,
        len(span) >= 6,
    )
    return [k for k, fit in enumerate(fits) if not fit]


def span_features(text: str, tokens: list[tuple[int, int]], i: int, j: int, before: int) -> list[int]:
    """Numbers of the features that hold for the segment of tokens ``i`` to ``j`` (exclusive) after the cue ``before``."""
    a, b = tokens[i][0], tokens[j - 1][1]
    span = text[a:b]
    digits = sum("0" <= c <= "9" for c in span)
    letters = sum(c.isalpha() for c in span)
    switches = sum(p.isdigit() != q.isdigit() for p, q in zip(span, span[1:]))
    return [
        0,
        1 + min((b - a).bit_length(), 7),
        9 + min(j - i, 7),
        17 + min(4 * digits // max(b - a, 1), 4),
        22 + (letters > 0) + 2 * (digits > 0),
        26 + min(switches, 7),
        34 + before,
        38 + ("@" in span) + 2 * (" " in span),
        42 + min(span.count("."), 3),
        46 + (span.isupper()) + 2 * span.islower(),
        50 + (letters > 0 and digits > 0 and b - a >= 12 and j - i == 1),
        52 + min(digits // 4, 5),
        58 + (span[0] == "+") + 2 * (" " in span and letters > 0),
        62 + before + 3 * (j - i == 1 and b - a >= 8),
    ]


class SegmentModel:
    """Weights of span features by type; a type's segments have up to ``MOST_TOKENS`` tokens, outside ones have one."""

    def __init__(self) -> None:
        self.weights = np.zeros((FEATURES, len(KINDS) + 1))
        self.after = np.zeros((len(KINDS) + 1, len(KINDS) + 1))

    def scores(self, text: str, tokens: list[tuple[int, int]]) -> tuple[np.ndarray, list[list[list[int]]]]:
        """Scores by segment end, length and type, and the features they come from."""
        n = len(tokens)
        out = np.full((n + 1, MOST_TOKENS + 1, len(KINDS) + 1), -np.inf)
        held = [[[] for _ in range(MOST_TOKENS + 1)] for _ in range(n + 1)]
        before = [cue(text, a) for a, _ in tokens]
        for j in range(1, n + 1):
            for size in range(1, min(MOST_TOKENS, j) + 1):
                held[j][size] = f = span_features(text, tokens, j - size, j, before[j - size])
                out[j, size] = self.weights[f].sum(axis=0)
                if size > 1:
                    out[j, size, OUTSIDE] = -np.inf
                out[j, size, impossible(text[tokens[j - size][0] : tokens[j - 1][1]])] = -np.inf
        return out, held

    def best(self, text: str, tokens: list[tuple[int, int]]) -> list[tuple[int, int, int]]:
        """The best segmentation as (first token, end token, type), outside segments left out."""
        n = len(tokens)
        scores, _ = self.scores(text, tokens)
        top = np.full((n + 1, len(KINDS) + 1), -np.inf)
        top[0, OUTSIDE] = 0
        back = {}
        for j in range(1, n + 1):
            for size in range(1, min(MOST_TOKENS, j) + 1):
                via = top[j - size][:, None] + self.after + scores[j, size][None, :]
                origin = via.argmax(axis=0)
                value = via[origin, np.arange(len(KINDS) + 1)]
                for k in np.flatnonzero(value > top[j]):
                    top[j, k] = value[k]
                    back[j, k] = (size, int(origin[k]))
        out, j, k = [], n, int(top[n].argmax())
        while j:
            size, previous = back[j, k]
            if k != OUTSIDE:
                out.append((j - size, j, k))
            j, k = j - size, previous
        return out[::-1]

    def fit(self, examples: list[tuple[str, list[tuple[int, int]], list[tuple[int, int, int]]]], epochs: int = 6, rate: float = 0.3) -> None:
        """Raise the conditional likelihood of the given segmentations, by forward and backward sums."""
        seen, seen_after = np.full(self.weights.shape, 1e-2), np.full(self.after.shape, 1e-2)
        add = lambda x: np.logaddexp.reduce(x, axis=0)
        for _ in range(epochs):
            for text, tokens, truth in examples:
                n = len(tokens)
                scores, held = self.scores(text, tokens)
                ahead = np.full((n + 1, len(KINDS) + 1), -np.inf)
                behind = np.full_like(ahead, -np.inf)
                ahead[0, OUTSIDE], behind[n] = 0, 0
                for j in range(1, n + 1):
                    ahead[j] = add(np.stack([add(ahead[j - s][:, None] + self.after) + scores[j, s] for s in range(1, min(MOST_TOKENS, j) + 1)]))
                for j in range(n - 1, -1, -1):
                    behind[j] = add(np.stack([add((self.after + (scores[j + s, s] + behind[j + s])[None, :]).T) for s in range(1, min(MOST_TOKENS, n - j) + 1)]))
                total = add(ahead[n])
                slope, slope_after = np.zeros_like(self.weights), np.zeros_like(self.after)
                for j in range(1, n + 1):
                    for s in range(1, min(MOST_TOKENS, j) + 1):
                        chance = np.exp(ahead[j - s][:, None] + self.after + (scores[j, s] + behind[j])[None, :] - total)
                        slope_after -= chance
                        slope[held[j][s]] -= chance.sum(axis=0)
                inside = {t for a, b, _ in truth for t in range(a, b)}
                previous = OUTSIDE
                for a, b, k in sorted([*truth, *((t, t + 1, OUTSIDE) for t in range(n) if t not in inside)]):
                    slope[held[b][b - a], k] += 1
                    slope_after[previous, k] += 1
                    previous = k
                for w, g, h in ((self.weights, slope, seen), (self.after, slope_after, seen_after)):
                    g = g - 1e-3 * w
                    h += g**2
                    w += rate * g / np.sqrt(h)


def known_spans(part: str) -> list[Span]:
    """The pattern matches and the secrets in well-known forms."""
    return in_order(base_spans(part) + [(*m.span(), "secret") for m in SEED.finditer(part)])


def segments(text: str, tokens: list[tuple[int, int]], spans: list[Span]) -> list[tuple[int, int, int]]:
    """Spans as (first token, end token, type), without those that overlap an earlier one or that the model
    cannot have as a segment."""
    truth, free = [], 0
    for a, b, kind in spans:
        held = [i for i, (x, y) in enumerate(tokens) if x < b and y > a]
        if not held or held[0] < free or len(held) > MOST_TOKENS:
            continue
        if KINDS.index(kind) not in impossible(text[tokens[held[0]][0] : tokens[held[-1]][1]]):
            truth.append((held[0], held[-1] + 1, KINDS.index(kind)))
            free = held[-1] + 1
    return truth


LETTERS_FOR_DIGITS = str.maketrans("0123456789", "ghijklmnop")


def varied(part: str, spans: list[Span]) -> tuple[str, list[Span]]:
    """The example with entities in forms that no pattern finds: phone numbers without their country code
    and named secrets of letters alone."""
    out, moved, free = "", [], 0
    for a, b, kind in spans:
        if a < free:
            continue
        entity = part[a:b]
        if kind == "phone":
            national = re.sub(r"^\+[0-9]{1,3}[ .-]?(?=[(0-9])", "", entity)
            entity = national if sum("0" <= c <= "9" for c in national) >= 9 else entity
        elif kind == "secret" and cue(part, a) == 2:
            entity = entity.translate(LETTERS_FOR_DIGITS)
        out += part[free:a]
        moved.append((len(out), len(out) + len(entity), kind))
        out, free = out + entity, b
    return out + part[free:], moved


def fit_segments(docs: DataFrame, most: int = TEXTS_PER_KIND) -> SegmentModel:
    """Fit on at most ``most`` stretches with each kind of entity and as many without any, picked by a hash.

    The examples' segments are the pattern matches and secrets in well-known forms, and once more the same
    in other forms (:func:`varied`).  As every kind has its own share, one that is rare in the corpus is
    learned as well as a frequent one.
    """

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch | None:
        found: list[set[tuple[int, str]]] = [set() for _ in range(OUTSIDE + 1)]
        for text in batch["text"].to_pylist():
            for tokens in regions(text or ""):
                if 2 <= len(tokens) <= 80:
                    part = text[tokens[0][0] : tokens[-1][1]]
                    for kind in {KINDS.index(k) for _, _, k in known_spans(part)} or {OUTSIDE}:
                        found[kind].add((zlib.crc32(part.encode()), part))
        out = [(kind, h, part) for kind, parts in enumerate(found) for h, part in nsmallest(most, parts)]
        return pa.RecordBatch.from_arrays([pa.array([o[i] for o in out], t) for i, t in enumerate((pa.int32(), pa.int64(), pa.string()))], names=["kind", "h", "part"])

    rows = map_slices(docs.select(F.col("text").cast("string").alias("text")).where(F.col("text").rlike("[0-9@:=]")), cut, "kind int, h bigint, part string")
    picked = rows.distinct().withColumn("at", F.row_number().over(Window.partitionBy("kind").orderBy("h", "part"))).where(F.col("at") <= most)
    examples = []
    for _, part in sorted({(row.h, row.part) for row in picked.collect()}):
        spans = known_spans(part)
        for text, held in dict([(part, spans), varied(part, spans)]).items():
            tokens = [t.span() for t in TOKEN.finditer(text)]
            examples.append((text, tokens, segments(text, tokens, held)))
    model = SegmentModel()
    model.fit(examples)
    return model


def all_spans(text: str, model: SegmentModel) -> list[Span]:
    """Pattern matches and the model's segments that touch none of them."""
    base = base_spans(text)
    more = []
    for tokens in regions(text):
        # A very long stretch is read in pieces that overlap by the longest segment.
        for at in range(0, max(len(tokens) - MOST_TOKENS, 1), 400):
            piece = tokens[at : at + 400 + MOST_TOKENS]
            for i, j, k in model.best(text, piece) if piece else ():
                a, b = piece[i][0], piece[j - 1][1]
                if not any(x < b and y > a for x, y, _ in base + more):
                    more.append((a, b, KINDS[k]))
    return in_order(base + more)


def find_personal_data(docs: DataFrame, model: SegmentModel) -> DataFrame:
    """Per row: doc_id, ``base`` and ``found``, arrays of spans by start and kind.  Null texts have none."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = pa.list_(pa.struct([("b", pa.int32()), ("e", pa.int32()), ("kind", pa.string())]))

    def find(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [t or "" for t in batch["text"].to_pylist()]
        some = [bool(re.search("[0-9@:=]", t)) for t in texts]
        columns = [[f(t) if s else [] for t, s in zip(texts, some, strict=True)] for f in (base_spans, lambda t: all_spans(t, shared.value))]
        return pa.RecordBatch.from_arrays([batch["doc_id"], *(pa.array([[dict(zip("bek", s)) | {"kind": s[2]} for s in row] for row in c], kind) for c in columns)], names=["doc_id", "base", "found"])

    span = "array<struct<b:int,e:int,kind:string>>"
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return map_slices(rows, find, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, base {span}, found {span}")


def redact(docs: DataFrame, model: SegmentModel) -> DataFrame:
    """Replace every span by its kind in angle brackets, as in ``<email>``, and keep all columns.

    Overlapping spans become one mark, named after the first.  A null text stays null.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def clean(text: str | None) -> str | None:
        if not text or not re.search("[0-9@:=]", text):
            return text
        out, free = [], 0
        for a, b, kind in all_spans(text, shared.value):
            if a >= free:
                out += [text[free:a], f"<{kind}>"]
            free = max(free, b)
        return "".join([*out, text[free:]])

    def replace(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.set_column(batch.schema.get_field_index("text"), "text", pa.array([clean(t) for t in batch["text"].to_pylist()], pa.string()))

    return map_slices(docs, replace, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find personal data in every document of a corpus folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = find_personal_data(docs, fit_segments(docs))
    text = lambda c: F.array_join(F.transform(c, lambda s: F.concat_ws(":", s["kind"], s["b"].cast("string"), s["e"].cast("string"))), ",")
    counts = [F.expr(f"cast(size(filter(base, s -> s.kind = '{k}')) as bigint)").alias(f"n_{k}") for k in KINDS[:4]]
    return found.select("doc_id", *counts, F.sha2(text("base").cast("binary"), 256).alias("base_sha256"), text("found").alias("spans"))
