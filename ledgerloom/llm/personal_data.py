"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Fixed patterns find the well-formed ones. A semi-Markov conditional random field adds others, such
as addresses with a spelled-out "at" or phone numbers without a plus sign. It scores whole
candidate spans by what they look like; dynamic programming over the words of a stretch of text,
with entities of a few words at most, chooses boundaries and kinds together.

The field learns from the texts themselves: what the patterns find in a bounded number of
stretches, also disguised in the ways people write them, against the numbers that they reject.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
#: Words in an entity, and the log-odds that a span needs over being none.
MOST_WORDS, MARGIN = 5, 2.0
#: Stretches of text from which the field learns, and their greatest length; longer ones are only searched.
TRAINING_STRETCHES, TRAINING_CHARS = 1500, 200

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGITS = re.compile("[0-9]")
#: Stretches in which an entity may lie: runs of numbers, words with an at sign, spelled-out addresses.
_NUMBERS = re.compile(r"[+(]?[0-9](?:[0-9 ()./-]*[0-9])?")
_SPELLED = re.compile(
    r"[A-Za-z0-9._+-]{1,64} ?[(\[]?\bat\b[)\]]? ?[A-Za-z0-9-]{1,63}(?: ?(?:[(\[]?\bdot\b[)\]]?|\.) ?[A-Za-z0-9-]{1,63}){0,5}?"
    r" ?(?:[(\[]?\bdot\b[)\]]?|\.) ?(?:com|org|net|edu|gov|info|biz|io|co|uk|de|fr|es)\b", re.I)
#: How every match of ``_SPELLED`` goes on from its "at"; much cheaper to look for.
_SPELLED_AT = re.compile(r"\bat\b[)\]]? ?[A-Za-z0-9-]{1,63} ?(?:[(\[]?\bdot\b|\.)", re.I)
_WORD = re.compile(r"\S+")
_CONNECTOR = re.compile(r"^[^\w\s]*(?:at|dot)\b|\b(?:at|dot)\W*$", re.I)


def _luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Spans of addresses, from each at sign outwards, so that long words cost no more than short ones."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        match = _DOMAIN.match(text, at) if start < at else None
        if match:
            end = match.end()
            yield start, end
        else:
            end = max(end, at + 1)
        at = text.find("@", end)


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of what the fixed patterns find, by kind and start, in characters."""
    spans = [(0, *s) for s in _emails(text)]
    if _DIGITS.search(text):
        if "." in text:
            spans += [(1, *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
        for m in _CARD.finditer(text):
            if m.end() - m.start() >= 13:
                digits = m[0].replace(" ", "").replace("-", "")
                if 13 <= len(digits) <= 19 and _luhn(digits):
                    spans.append((2, *m.span()))
        if "+" in text:
            spans += [(3, *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_DIGITS.findall(m[0])) <= 15]
    return spans


def stretches(text: str) -> Iterator[tuple[int, int]]:
    """Where entities may lie, apart from one another; numbers of fewer than seven digits are none."""
    for m in _NUMBERS.finditer(text) if _DIGITS.search(text) else ():
        if m.end() - m.start() >= 7:
            yield m.span()
    if _SPELLED_AT.search(text):
        yield from (m.span() for m in _SPELLED.finditer(text))


def _features(span: str, words: int, before: str, after: str) -> list[int]:
    """Numbers of the features that hold for a whole span of so many words between two short texts."""
    digits = "".join(c for c in span if "0" <= c <= "9")
    n, dots, letters = len(digits), span.count("."), sum(c.isalpha() for c in span)
    parts = span.split(".")
    tests = (
        True, bool(_CONNECTOR.search(span)), n < 7, 7 <= n <= 8, 9 <= n <= 11, 12 <= n <= 15, n == 16, 17 <= n <= 19, n > 19,
        13 <= n <= 19 and _luhn(digits), "@" in span, span[:1] == "+", span[:1] == "(" or " (" in span, span[:2] == "00",
        dots == 3 and all(p.isdigit() and len(p) <= 3 for p in parts), dots == 3 and all(p.isdigit() and len(p) <= 3 and int(p) <= 255 for p in parts),
        letters == 0, 0 < letters <= n, letters > n, bool(re.search(r"\bat\b", span, re.I)), bool(re.search(r"\bdot\b", span, re.I)),
        "-" in span, "/" in span, dots > 3, words == 1, words == 2, words == 3, words >= 4, span.count("(") != span.count(")"),
        bool(before) and not before[-1].isspace(), len(set(digits)) < 3, bool(_CONNECTOR.search(after.lstrip())),
    )
    return [i for i, held in enumerate(tests) if held]


N_FEATURES = 32


def _candidates(text: str, start: int, end: int) -> tuple[int, list[tuple[int, int, int, int, list[int]]]]:
    """Number of words of a stretch, and (first word, last word + 1, start, end, features) of its spans."""
    words = [m.span() for m in _WORD.finditer(text, start, end)]
    spans = []
    spelled = text[start:end].upper() != text[start:end].lower()
    for i in range(len(words)):
        for j in range(i + 1, min(len(words), i + (2 * MOST_WORDS if spelled else MOST_WORDS)) + 1):
            a, b = words[i][0], words[j - 1][1]
            spans.append((i, j, a, b, _features(text[a:b], j - i, text[max(0, a - 1) : a], text[b : b + 5])))
    return len(words), spans


def _best(n: int, spans: list, weights: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """(kind, start, end) of the best-scoring division of a stretch into entities and other words."""
    score, back = [0.0] * (n + 1), [None] * (n + 1)
    by_end: dict[int, list] = {}
    for s in spans:
        by_end.setdefault(s[1], []).append(s)
    for j in range(1, n + 1):
        score[j] = score[j - 1]
        for i, _, a, b, features in by_end.get(j, ()):
            own = weights[:, features].sum(axis=1) - MARGIN
            kind = int(own.argmax())
            if score[i] + own[kind] > score[j]:
                score[j], back[j] = score[i] + own[kind], (i, kind, a, b)
    while n:
        if back[n]:
            n, kind, a, b = back[n]
            yield kind, a, b
        else:
            n -= 1


def _disguised(kind: int, value: str) -> list[str]:
    """Other ways in which people write a value."""
    if kind == 0:
        name, host = value.split("@")
        return [f"{name} at {host.replace('.', ' dot ')}", f"{name} (at) {host}", f"{name}[at]{host.replace('.', '[dot]')}"]
    return [value[1:], "00" + value[1:], re.sub(r"^\+[0-9]+ ", "", value)] if kind == 3 else []


def _examples(found: list[str]) -> list[tuple[int, list, dict]]:
    """(words, spans, {span number: kind}) of each stretch and its disguised forms."""
    out = []
    for text in found:
        own = pattern_spans(text)
        forms = [(text, own)]
        if len(own) == 1:
            (kind, a, b), = own
            forms += [(text[:a] + new + text[b:], [(kind, a, a + len(new))]) for new in _disguised(kind, text[a:b])]
        for form, true in forms:
            for start, end in {*stretches(form), *((a, b) for _, a, b in true)}:
                n, spans = _candidates(form, start, end)
                right = {k: kind for k, s in enumerate(spans) for kind, a, b in true if (a, b) == s[2:4]}
                inside = sum(a < end and b > start for _, a, b in true)
                if n <= 12 and len(right) == inside:
                    out.append((n, spans, right))
    return out


def fit(found: list[str], steps: int = 40) -> np.ndarray:
    """Weights (kind, feature) that make the true divisions of the stretches likeliest; zeros without any entity."""
    examples = _examples(found)
    weights = np.zeros((len(KINDS), N_FEATURES))
    if not any(right for _, _, right in examples):
        return weights
    prepared = []
    for n, spans, right in examples:
        held = np.zeros((len(spans), N_FEATURES))
        for k, s in enumerate(spans):
            held[k, s[4]] = 1
        truth = np.zeros((len(spans), len(KINDS)))
        for k, kind in right.items():
            truth[k, kind] = 1
        prepared.append((n, [s[0] for s in spans], [s[1] for s in spans], held, truth))
    squares = np.full_like(weights, 1e-6)
    for _ in range(steps):
        slope = -1e-3 * len(prepared) * weights
        for n, first, last, held, truth in prepared:
            odds = np.exp(np.clip(held @ weights.T, -30, 30))
            total = odds.sum(axis=1)
            ahead, behind = np.zeros(n + 1), np.zeros(n + 1)
            ahead[0] = behind[n] = 1
            for j in range(1, n + 1):
                ahead[j] = ahead[j - 1] + sum(ahead[i] * t for i, k, t in zip(first, last, total) if k == j)
            for i in range(n - 1, -1, -1):
                behind[i] = behind[i + 1] + sum(behind[k] * t for a, k, t in zip(first, last, total) if a == i)
            chance = odds * (ahead[first] * behind[last] / ahead[n])[:, None]
            slope += (truth - chance).T @ held
        squares += slope**2
        weights += slope / np.sqrt(squares)
    return weights


def train(docs: DataFrame) -> np.ndarray:
    """Fit the field to ``TRAINING_STRETCHES`` stretches of the texts, those of the lowest hashes."""

    @F.arrow_udf("array<string>")
    def cut(texts: pa.Array) -> pa.Array:
        out = []
        for t in texts.to_pylist():
            spans = [*stretches(t), *_emails(t)] if t else []
            out.append([t[max(0, a - 20) : b + 20] for a, b in spans if b - a <= TRAINING_CHARS])
        return pa.array(out, pa.list_(pa.string()))

    found = docs.select(F.explode(cut(F.col("text").cast("string"))).alias("stretch")).distinct()
    return fit([r[0] for r in found.orderBy(F.xxhash64("stretch"), "stretch").limit(TRAINING_STRETCHES).collect()])


def find(text: str | None, weights: np.ndarray) -> list[dict]:
    """All spans of a text by kind and start; ``base`` marks those of the fixed patterns, which always stay."""
    if not text:
        return []
    base = pattern_spans(text)
    taken = sorted((a, b) for _, a, b in base)
    starts = np.array([a for a, _ in taken])
    furthest = np.maximum.accumulate([b for _, b in taken]) if taken else taken
    spans = [(k, a, b, True) for k, a, b in base]
    if weights.any():
        for start, end in stretches(text):
            for kind, a, b in _best(*_candidates(text, start, end), weights):
                i = int(np.searchsorted(starts, b)) - 1
                if i < 0 or furthest[i] <= a:
                    spans.append((kind, a, b, False))
    return [dict(zip(("kind", "start", "end", "base"), s)) for s in sorted(set(spans))]


def personal_data(text: Column, weights: np.ndarray) -> Column:
    """Array of (kind, start, end, base) per text, in characters, end exclusive; empty for null texts."""

    @F.arrow_udf("array<struct<kind int, start int, end int, base boolean>>")
    def spans(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32()), ("base", pa.bool_())]))
        return pa.array([find(t.as_py(), weights) for t in texts], kind)

    return spans(text.cast("string"))


def redact(text: Column, weights: np.ndarray) -> Column:
    """The text with each span of personal data replaced by its kind in brackets; null stays null."""

    def clean(t: str | None) -> str | None:
        parts, end = [], 0
        for s in sorted(find(t, weights), key=lambda s: (s["start"], -s["end"])):
            if s["start"] >= end:
                parts += [t[end : s["start"]], f"[{KINDS[s['kind']].upper()}]"]
            end = max(end, s["end"])
        return "".join([*parts, t[end:]]) if parts else t

    @F.arrow_udf("string")
    def cleaned(texts: pa.Array) -> pa.Array:
        return pa.array([clean(t.as_py()) for t in texts], pa.string())

    return cleaned(text.cast("string"))


def personal_data_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data of every document: counts of the well-formed, their digest, and all spans."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    found = docs.select("doc_id", personal_data(F.col("text"), train(docs)).alias("found"))
    names = F.array(*[F.lit(k) for k in KINDS])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
    base = F.filter("found", lambda s: s["base"])
    count = lambda kind: F.size(F.filter("found", lambda s: s["base"] & (s["kind"] == kind))).cast("long")
    return found.select("doc_id", *[count(i).alias(f"n_{k}") for i, k in enumerate(KINDS)],
                        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))
