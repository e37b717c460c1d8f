"""Vectorised word and shingle hashes over whole Arrow batches of text.

A word's hash is a polynomial over random 64-bit values of its bytes, taken from running sums, so
a batch of any mix of short and very long texts costs a few array passes and no Python loop.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BLOCK = 1 << 16


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word (the finaliser of splitmix64)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int) -> np.ndarray:
    out = np.empty(_BLOCK, np.uint64)
    out[0] = 1
    with np.errstate(over="ignore"):
        done = 1
        while done < _BLOCK:
            step = np.uint64(pow(base, done, 1 << 64))
            out[done : 2 * done] = out[:done] * step
            done *= 2
    return out


_POWERS, _INVERSES = _powers(_BASE), _powers(_BASE_INVERSE)
_BYTES = mix(np.arange(1, 257, dtype=np.uint64))
_FOLDED = _BYTES.copy()
_FOLDED[65:91] = _BYTES[97:123]

WHITE_SPACE = np.ones(256, bool)
WHITE_SPACE[[32, *range(9, 14)]] = False
LETTERS_AND_DIGITS = np.zeros(256, bool)
LETTERS_AND_DIGITS[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x41, 0x5B), *range(0x80, 0x100)]] = True


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the ``len + 1`` offsets of its rows; a null has no bytes."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    found = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return (found[offsets[0] : offsets[-1]], offsets - offsets[0]) if len(offsets) else (found[:0], np.zeros(1, np.int64))


def word_spans(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of every word; ``inside`` says which byte values belong to a word.

    Words never span two texts.
    """
    is_word = inside[data]
    first = is_word.copy()
    first[1:] &= ~is_word[:-1]
    last = is_word.copy()
    last[:-1] &= ~is_word[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    first[edges] = is_word[edges]
    last[edges - 1] = is_word[edges - 1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def words(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, A-Z folded to a-z, and the ``len + 1`` offsets of each text's words."""
    hashes, starts = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    begins, ends = word_spans(data, offsets, inside)
    with np.errstate(over="ignore"):
        position = 0
        while position < len(begins):
            at = begins[position]
            upto = max(int(np.searchsorted(ends, at + _BLOCK, "right")), position + 1)
            b, e = begins[position:upto], ends[position:upto]
            if e[-1] - at > _BLOCK:  # a single word longer than a block
                value = np.uint64(0)
                for low in range(int(at), int(e[-1]), _BLOCK):
                    part = _FOLDED[data[low : min(low + _BLOCK, int(e[-1]))]]
                    value = mix(np.array([value + np.uint64(len(part))], np.uint64))[0] + (part * _POWERS[: len(part)]).sum(dtype=np.uint64)
                hashes.append(np.array([value], np.uint64))
            else:
                sums = np.zeros(int(e[-1] - at) + 1, np.uint64)
                np.cumsum(_FOLDED[data[at : e[-1]]] * _POWERS[: e[-1] - at], out=sums[1:])
                hashes.append((sums[e - at] - sums[b - at]) * _INVERSES[b - at])
            starts.append(b)
            position = upto
        found = mix(np.concatenate(hashes))
    return found, np.searchsorted(np.concatenate(starts), offsets)


def shingles(hashes: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words and their offsets by text.

    A text with fewer words, but at least one, has its whole word sequence as its only shingle.
    """
    counts = np.diff(offsets)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out_offsets = np.concatenate([[0], np.cumsum(runs)])
    with np.errstate(over="ignore"):
        total = max(len(hashes) - size + 1, 0)
        rolled = np.zeros(total, np.uint64)
        for k in range(size):
            rolled = rolled * np.uint64(_BASE) + hashes[k : k + total]
        rolled = mix(rolled)
        row = np.repeat(np.arange(len(counts)), runs)
        start = offsets[:-1][row] + np.arange(out_offsets[-1]) - out_offsets[:-1][row]
        out = np.zeros(len(start), np.uint64)
        whole = counts[row] >= size
        out[whole] = rolled[start[whole]]
        for i in np.flatnonzero(~whole):
            value = 0
            for h in hashes[offsets[row[i]] : offsets[row[i] + 1]]:
                value = (value * _BASE + int(h)) % (1 << 64)
            out[i] = mix(np.array([value ^ int(counts[row[i]])], np.uint64))[0]
    return out, out_offsets
