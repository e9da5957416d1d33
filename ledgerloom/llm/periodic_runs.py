"""Periodic runs: stretches of a text that repeat a phrase over and over, found exactly.

At each dyadic scale the text is cut into overlapping blocks, and a block is looked for in the
words that follow it: the sum of squared differences of word numbers, at all distances at once by
a number-theoretic transform, is zero where the block occurs again. The shortest such distance is
the period of any run around the block, and is followed to both sides to the run's ends.

A block can only occur again within its own length if each of its words does, so the others skip
the transform. Blocks are as long as the longest period of their scale and start every half length,
so every run holds a block and its repetition.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A run is at least this many words and this many periods long.
LEAST_WORDS, LEAST_PERIODS = 6, 4
_PRIME, _GENERATOR = 998_244_353, 3
_SLICE_BYTES, _VALUES_AT_ONCE, _WORDS_AT_ONCE = 1 << 20, 1 << 19, 1 << 16
_SPACE = re.compile(rb"[\x20\x09-\x0D]")


@lru_cache(maxsize=None)
def _roots(size: int, inverse: bool) -> np.ndarray:
    """Powers of a root of unity of order ``size``, the first half."""
    root = pow(_GENERATOR, (_PRIME - 1) // size, _PRIME)
    if inverse:
        root = pow(root, -1, _PRIME)
    out = np.ones(1, np.int64)
    while len(out) < size // 2:
        out = np.concatenate([out, out * pow(root, len(out), _PRIME) % _PRIME])
    return out


def _transform(rows: np.ndarray, inverse: bool = False) -> np.ndarray:
    """Transform of each row modulo the prime; the forward one leaves bits of the order reversed, the inverse takes it so."""
    n, size = rows.shape
    steps = [size >> i for i in range(size.bit_length() - 1)]
    for step in reversed(steps) if inverse else steps:
        parts = rows.reshape(n, size // step, 2, step // 2)
        a, b = parts[:, :, 0], parts[:, :, 1]
        if inverse:
            b = b * _roots(step, True) % _PRIME
            rows = np.stack([(a + b) % _PRIME, (a - b) % _PRIME], axis=2).reshape(n, size)
        else:
            rows = np.stack([(a + b) % _PRIME, (a - b) * _roots(step, False) % _PRIME], axis=2).reshape(n, size)
    return rows * pow(size, -1, _PRIME) % _PRIME if inverse else rows


def block_distances(ids: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """For blocks of ``size`` ids, the distance from 1 to ``size`` at which each occurs next, or 0. ``size`` is a power of two."""
    places = np.minimum(starts[:, None] + np.arange(2 * size), len(ids) - 1)
    window = ids[places].astype(np.int64)
    blocks = np.zeros_like(window)
    blocks[:, -np.arange(size)] = window[:, :size]  # backwards, for products at equal distance
    products = _transform(_transform(window) * _transform(blocks) % _PRIME, inverse=True)
    squares = np.zeros((len(window), 2 * size + 1), np.int64)
    np.cumsum(window * window % _PRIME, axis=1, out=squares[:, 1:])
    differences = (squares[:, size:-1] - squares[:, :size] + squares[:, size, None] - 2 * products[:, :size]) % _PRIME
    last = (squares[:, -1] - squares[:, size] + squares[:, size] - 2 * products[:, size]) % _PRIME
    zero = np.column_stack([differences[:, 1:] == 0, last == 0])
    out = np.zeros(len(starts), np.int64)
    left = np.flatnonzero(zero.any(axis=1))
    while len(left):  # a sum may also be a multiple of the prime, so the words decide
        at = zero[left].argmax(axis=1)
        same = (window[left[:, None], at[:, None] + 1 + np.arange(size)] == window[left, :size]).all(axis=1)
        out[left[same]] = at[same] + 1
        zero[left, at] = False
        left = left[~same]
        left = left[zero[left].any(axis=1)]
    return out


def _reach(ids: np.ndarray, at: int, period: int, back: bool) -> int:
    """Words from ``at`` on (before it, if ``back``) that equal the one a period later."""
    n, step = 0, 32
    while True:
        lo, hi = (max(0, at - n - step), at - n) if back else (at + n, min(len(ids) - period, at + n + step))
        differ = np.flatnonzero(ids[lo:hi] != ids[lo + period : hi + period])
        if len(differ):
            return n + int(hi - lo - 1 - differ[-1] if back else differ[0])
        n += hi - lo
        if hi - lo < step:
            return n
        step *= 2


def find_runs(ids: np.ndarray, longest: int) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs in ``ids``, sorted.

    ``ids`` holds texts of at most ``longest`` words, each followed by a number that occurs once.
    """
    n = len(ids)
    order = np.argsort(ids, kind="stable")
    gap = np.full(n, n, np.int32)
    again = ids[order[1:]] == ids[order[:-1]]
    gap[order[:-1][again]] = np.diff(order)[again]
    runs, size, widest = [], 2, gap
    while (size // 2 + 1 if size > 2 else 1) * LEAST_PERIODS <= longest:
        # From here on widest[i] is the largest gap among the ``size`` words from i on.
        widest = np.maximum(widest[: -(size // 2)], widest[size // 2 :])
        starts = np.flatnonzero(widest[:: size // 2] <= size) * (size // 2)
        chunk = max(1, _VALUES_AT_ONCE // (2 * size))
        seeds = []
        for i in range(0, len(starts), chunk):
            found = block_distances(ids, starts[i : i + chunk], size)
            # Shorter periods belong to the smaller blocks.
            own = found > (size // 2 if size > 2 else 0)
            seeds += zip(found[own].tolist(), starts[i : i + chunk][own].tolist())
        period, end = 0, 0
        for distance, at in sorted(seeds):
            if distance == period and at < end:
                continue
            start = at - _reach(ids, at, distance, back=True)
            period, end = distance, at + _reach(ids, at, distance, back=False)
            if end + period - start >= max(LEAST_WORDS, LEAST_PERIODS * period):
                runs.append((start, end + period - start, period))
        size *= 2
    return sorted(runs, key=lambda r: (r[0], r[2]))


def _word_ids(text: memoryview, known: dict[bytes, int]) -> Iterator[np.ndarray]:
    """Numbers of the words of a text, piece by piece; new words are added to ``known``."""
    start = 0
    while start < len(text):
        cut = _SPACE.search(text, min(len(text), start + _SLICE_BYTES))
        end = cut.start() if cut else len(text)
        words = bytes(text[start:end]).split()
        yield np.fromiter((known.setdefault(w, len(known)) for w in words), np.int32, len(words))
        start = end


def _joined(words: list[bytes], ids: np.ndarray) -> bytes:
    return b" ".join([b" ".join([words[i] for i in ids[at : at + _WORDS_AT_ONCE].tolist()]) for at in range(0, len(ids), _WORDS_AT_ONCE)])


def runs_of(texts: list[memoryview]) -> Iterator[tuple[list[tuple[int, int, int]], bytes]]:
    """The runs of each text and the text with every run collapsed to its first period."""
    known: dict[bytes, int] = {}
    pieces, sizes = [], []
    for i, text in enumerate(texts):
        own = list(_word_ids(text, known))
        sizes.append(sum(map(len, own)))
        pieces += [*own, np.array([-1 - i], np.int32)]
    ids, words = np.concatenate(pieces), list(known)
    del pieces
    found = find_runs(ids, max(sizes))
    dropped = np.zeros(len(ids), bool)
    for start, length, period in found:
        dropped[start + period : start + length] = True
    first, at = 0, 0
    for n in sizes:
        own = []
        while at < len(found) and found[at][0] < first + n:
            own.append((found[at][0] - first, *found[at][1:]))
            at += 1
        yield own, _joined(words, ids[first : first + n][~dropped[first : first + n]])
        first += n + 1


_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column(1).cast(pa.large_binary()).fill_null(b"")
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = memoryview(texts.buffers()[2] or b"")
        row = 0
        while row < len(texts):
            end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + _SLICE_BYTES, "right")) - 1)
            runs, short = zip(*runs_of([data[a:b] for a, b in zip(offsets[row:end], offsets[row + 1 : end + 1])]))
            listed = [[dict(zip(("start", "length", "period"), r)) for r in own] for own in runs]
            yield pa.record_batch([batch.column(0).slice(row, end - row), pa.array(listed, _RUNS), pa.array(short, pa.binary()).cast(pa.string())],
                                  ["doc_id", "runs", "collapsed"])
            row = end


def periodic_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, runs, collapsed) for every row of ``docs`` (doc_id, text; others are ignored).

    Words are split at ASCII white space and numbered from 0. A run is a stretch of words whose
    smallest period it holds at least ``LEAST_PERIODS`` times, with ``LEAST_WORDS`` words or more, and
    that no word next to it continues. ``runs`` is an array of (start, length, period) by start, then
    period. ``collapsed`` has the words that no run repeats, joined by spaces. Null and empty texts have
    no runs, and repeated rows each return a row.
    """
    narrow = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    kind = narrow.schema["doc_id"].dataType.simpleString()
    return narrow.mapInArrow(_collapse, f"doc_id {kind}, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string")


def summary(found: DataFrame) -> DataFrame:
    """Per row of ``periodic_runs``: the number of runs, the longest (of equals the first, then that of the
    shortest period), and digests of all runs and of the collapsed text."""
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("shorter"), r["start"].alias("start"), r["period"].alias("period"))))
    length = -F.col("longest.shorter")
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("longest.start").alias("start"), length.alias("length"),
        F.col("longest.period").alias("period"), F.floor(length * 1000 / F.col("longest.period")).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
