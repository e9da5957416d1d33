"""Quality of texts by attention-based multiple-instance learning.

A document is a bag of passages, of which only the whole has a label. Every passage is encoded from
which kinds of characters follow each other in it, how much it repeats the text before it, and how
long its words are. Gated attention, learnt together with the rest from document labels, weighs
the passages, and the weighted representation is scored; so a short stretch of junk in a long text
counts as much as it should. Nothing depends on the vocabulary or language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.labelled import held_out, learning_rows
from ledgerloom.llm.text import text_slices, words

PASSAGE_WORDS = 60
#: Score from which a text counts as good.
THRESHOLD = 0.5
#: Documents to learn from (those of the lowest id hashes), and passages that one of them may have.
TRAINING_ROWS, TRAINING_PASSAGES = 5000, 1000
_HIDDEN, _GATES, _EPOCHS, _BATCH, _RATE = 24, 12, 16, 128, 0.01

#: Kinds of characters, numbered in this order; kind 0 is every other one.
_KINDS = (b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" ", b"\n", b".", b",", b"!?", b"|",
          b"#$%&*@^~", b"\"'`", b"()[]{}<>", b":;=", b"-_/\\+", bytes(range(128, 256)))
_KIND = np.zeros(256, np.int64)
for _number, _bytes in enumerate(_KINDS, 1):
    _KIND[list(_bytes)] = _number
N_FEATURES = 16 * 16 + 4


@dataclass
class QualityModel:
    """Scale of the features and the weights of encoder, attention and score."""

    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]


def passages(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, last row + 1, first passage of each row, features of all passages) of a column, slice by slice.

    A passage is ``PASSAGE_WORDS`` words with what follows them; every text has one at least.
    """
    for a, b, data, offsets in text_slices(texts):
        w = words(data, offsets)
        before = np.cumsum(w.counts) - w.counts
        nth = np.arange(len(w.ids)) - before[w.text]
        opens = (nth % PASSAGE_WORDS == 0) & (nth > 0)
        first = np.arange(b - a) + np.r_[0, np.cumsum(np.bincount(w.text[opens], minlength=b - a))][:-1]
        passage = w.text + np.cumsum(opens)
        n = b - a + int(opens.sum())
        starts = np.empty(n, np.int64)
        starts[first] = offsets[:-1]
        starts[passage[opens]] = w.starts[opens]
        sizes = np.diff(np.r_[starts, len(data)])
        kind = _KIND[data]
        code = np.repeat(np.arange(n) * 256, sizes) + kind
        code[1:] += 16 * kind[:-1]
        x = np.zeros((n, N_FEATURES), np.float32)
        x[:, :256] = np.bincount(code, minlength=256 * n).reshape(n, 256)
        x[:, :256] = np.sqrt(x[:, :256] / np.maximum(sizes, 1)[:, None])
        own = w.ids ^ (w.text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        again = np.ones(len(own), bool)
        again[np.unique(own, return_index=True)[1]] = False
        count = np.maximum(np.bincount(passage, minlength=n), 1)
        x[:, 256] = np.bincount(passage, again, n) / count
        x[:, 257] = np.bincount(passage, w.ends - w.starts, n) / count / 10
        x[:, 258] = np.bincount(passage, minlength=n) / PASSAGE_WORDS
        x[:, 259] = np.log1p(sizes) / 10
        yield a, b, first, x


def _forward(w: dict[str, np.ndarray], x: np.ndarray, first: np.ndarray) -> tuple:
    """Score and what led to it, for bags of rows of ``x`` that begin at ``first``."""
    bag = np.repeat(np.arange(len(first)), np.diff(np.r_[first, len(x)]))
    h = np.tanh(x @ w["encode"] + w["shift"])
    seen, gate = np.tanh(h @ w["see"]), 1 / (1 + np.exp(-h @ w["gate"]))
    worth = (seen * gate) @ w["attend"]
    share = np.exp(worth - np.maximum.reduceat(worth, first)[bag])
    share /= np.add.reduceat(share, first)[bag]
    z = np.add.reduceat(share[:, None] * h, first)
    return 1 / (1 + np.exp(-np.clip(z @ w["score"] + w["bias"], -30, 30))), z, share, h, seen, gate, bag


def _slopes(w: dict[str, np.ndarray], x: np.ndarray, first: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
    """Gradient of the mean log loss."""
    p, z, share, h, seen, gate, bag = _forward(w, x, first)
    off = (p - y) / len(y)
    to_z = off[:, None] * w["score"]
    to_share = (to_z[bag] * h).sum(axis=1)
    to_worth = share * (to_share - np.add.reduceat(share * to_share, first)[bag])
    to_seen = to_worth[:, None] * w["attend"] * gate * (1 - seen**2)
    to_gate = to_worth[:, None] * w["attend"] * seen * gate * (1 - gate)
    to_h = (share[:, None] * to_z[bag] + to_seen @ w["see"].T + to_gate @ w["gate"].T) * (1 - h**2)
    return {"encode": x.T @ to_h, "shift": to_h.sum(axis=0), "see": h.T @ to_seen, "gate": h.T @ to_gate,
            "attend": (seen * gate).T @ to_worth, "score": z.T @ off, "bias": off.sum(keepdims=True)}


def fit(bags: list[np.ndarray], y: np.ndarray, seed: int = 0) -> QualityModel:
    """Learn from bags of passage features and their labels; without both labels every score is the share of ones."""
    rng = np.random.default_rng(seed)
    every = np.concatenate(bags) if bags else np.zeros((1, N_FEATURES), np.float32)
    mean, scale = every.mean(axis=0), every.std(axis=0) + 0.02
    shape = {"encode": (N_FEATURES, _HIDDEN), "shift": (_HIDDEN,), "see": (_HIDDEN, _GATES), "gate": (_HIDDEN, _GATES),
             "attend": (_GATES,), "score": (_HIDDEN,), "bias": (1,)}
    w = {k: rng.normal(0, 1 / np.sqrt(s[0]), s).astype(np.float32) if k not in ("shift", "bias") else np.zeros(s, np.float32) for k, s in shape.items()}
    share = (y.sum() + 0.5) / (len(y) + 1)
    w["bias"][:] = np.log(share / (1 - share))
    if not 0 < y.sum() < len(y):
        w["score"][:] = 0
        return QualityModel(mean, scale, w)
    bags = [((b - mean) / scale).astype(np.float32) for b in bags]
    speed, size, step = {k: 0 for k in w}, {k: 0 for k in w}, 0
    steps = _EPOCHS * -(-len(bags) // _BATCH)
    for _ in range(_EPOCHS):
        order = rng.permutation(len(bags))
        for i in range(0, len(order), _BATCH):
            chosen = [bags[j] for j in order[i : i + _BATCH]]
            first = np.cumsum([0, *map(len, chosen)])[:-1]
            slopes, step = _slopes(w, np.concatenate(chosen), first, y[order[i : i + _BATCH]]), step + 1
            for k, g in slopes.items():
                g = g + 1e-4 * w[k] * (k != "bias")
                speed[k], size[k] = 0.9 * speed[k] + 0.1 * g, 0.99 * size[k] + 0.01 * g * g
                move = speed[k] / (1 - 0.9**step) / (np.sqrt(size[k] / (1 - 0.99**step)) + 1e-8)
                w[k] = (w[k] - _RATE * (1 - step / (steps + 1)) * move).astype(np.float32)
    return QualityModel(mean, scale, w)


def train(labelled: DataFrame) -> QualityModel:
    """Fit the model to (doc_id, text, label), from at most ``TRAINING_ROWS`` documents.

    Only documents of more than ``TRAINING_PASSAGES`` passages are passed over here; scoring has no such bound.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, first, x in passages(batch.column(0)):
                bags = [f.astype(np.float16).tobytes() if len(f) <= TRAINING_PASSAGES else None for f in np.split(x, first[1:])]
                yield pa.record_batch([pa.array(bags, pa.binary()), batch.column(1)[a:b], batch.column(2)[a:b]], ["bag", "label", "draw"])

    drawn = labelled.select(F.xxhash64("doc_id").alias("draw"), "doc_id")
    last = drawn.orderBy("draw").limit(TRAINING_ROWS).agg(F.max("draw")).first()[0]
    chosen = labelled.select("text", "label", F.xxhash64("doc_id").alias("draw")).where(F.col("draw") <= F.lit(last))
    rows = chosen.mapInArrow(measure, "bag binary, label int, draw bigint").where("bag is not null").toArrow().sort_by("draw")
    bags = [np.frombuffer(b, np.float16).reshape(-1, N_FEATURES).astype(np.float32) for b in rows["bag"].to_pylist()]
    return fit(bags, rows["label"].to_numpy().astype(np.float32))


def quality(text: Column, model: QualityModel) -> Column:
    """Probability from 0 to 1 that a text is good; null texts count as empty."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        out = np.zeros(len(texts))
        for a, b, first, x in passages(texts):
            out[a:b] = _forward(model.weights, (x - model.mean) / model.scale, first)[0]
        return pa.array(out)

    return score(text.cast("string"))


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of every document, learnt from the labels of those that aren't held out."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    model = train(learning_rows(docs, spark.read.parquet(f"{source_dir}/labels.parquet"), "quality"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
