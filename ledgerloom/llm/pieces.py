"""SentencePiece encoding with merge-dropout, and decoding that restores every text.

A byte-pair model merges the two neighbouring symbols whose joint piece scores best, the leftmost
first, until no joint piece is in its vocabulary. Here a keyed hash of a candidate merge (seed,
word, place and extent) decides whether it is skipped, so every seed gives another segmentation,
the same one on every run and on any cluster. Without dropout the result is the model's own.

Every occurrence of a word in every document is varied by itself. Merges never cross a word's start,
so each distinct word of a slice of texts is merged once without dropout, and again only for the
occurrences in which dropout skips one of these merges, all words of like length together. Characters outside the vocabulary become byte pieces,
and so does the mark that stands for a space, should a text contain it.
"""

from __future__ import annotations

import heapq
import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.text import mix, text_slices

SPACE, MARK = 0x20, 0x2581
#: Share of candidate merges that are skipped.
DROPOUT = 0.1
MODEL_FILE = "piece_bpe_32k.model"
_LONG = 32  # symbols beyond which a word is merged by itself
_AT_ONCE = 1 << 15  # words merged together
_NEVER = np.iinfo(np.int32).max


@dataclass
class PieceModel:
    """Vocabulary as arrays. A symbol is a piece id, or the vocabulary size plus the code point of any other character."""

    pieces: list[bytes]
    first_byte: int
    symbols: np.ndarray
    pairs: np.ndarray
    joined: np.ndarray
    rank: np.ndarray


def load_model(path: str) -> PieceModel:
    """Read a SentencePiece byte-pair model with byte pieces."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    size = model.vocab_size()
    ids = {model.id_to_piece(i): i for i in range(size)
           if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))}
    if any("▁" in p.lstrip("▁") for p in ids):
        raise ValueError("pieces that hold a space after other characters are not supported")
    symbols = np.arange(0x110000, dtype=np.int32) + size
    for piece, i in ids.items():
        if len(piece) == 1:
            symbols[SPACE if piece == "▁" else ord(piece)] = i
    symbol_of = lambda p: ids[p] if p in ids else int(symbols[ord(p)]) if len(p) == 1 else None
    pairs = {}
    for piece, i in ids.items():
        for cut in range(1, len(piece)):
            left, right = symbol_of(piece[:cut]), symbol_of(piece[cut:])
            if left is not None and right is not None:
                pairs[left << 32 | right] = i
    keys = np.array(sorted(pairs), np.int64)
    scores = np.array([model.get_score(i) for i in range(size)])
    rank = np.empty(size, np.int32)
    rank[np.lexsort((np.arange(size), -scores))] = np.arange(size)
    pieces = [model.id_to_piece(i).replace("▁", " ").encode() if not model.is_control(i) and not model.is_unknown(i) else b"" for i in range(size)]
    for value in range(256):
        pieces[model.piece_to_id(f"<0x{value:02X}>")] = bytes([value])
    return PieceModel(pieces, model.piece_to_id("<0x00>"), symbols, keys, np.array([pairs[k] for k in keys.tolist()], np.int32), rank)


class Encoder:
    """Encodes slices of texts with one model, seed and dropout share."""

    def __init__(self, model: PieceModel, seed: int = 0, dropout: float = DROPOUT):
        self.model, self.limit = model, np.uint64(int(dropout * 2**64 * (1 - 2**-53)))
        self.seed = mix(np.array([seed % 2**64], np.uint64))[0]
        self.piece_at = np.argsort(model.rank).astype(np.int32)
        # Ranks of merges by pair in an open-addressed table: few comparisons each, and no search.
        self.mask = (1 << (max(16, len(model.pairs)).bit_length() + 2)) - 1
        self.keys, self.values = np.full(self.mask + 1, -1, np.int64), np.full(self.mask + 1, -1, np.int32)
        self.probes, left = 0, np.arange(len(model.pairs))
        while len(left):
            at = self._slot(model.pairs[left], self.probes)
            free = self.keys[at] < 0
            _, first = np.unique(np.where(free, at, -1 - np.arange(len(at))), return_index=True)
            put = first[free[first]]
            self.keys[at[put]], self.values[at[put]] = model.pairs[left[put]], model.rank[model.joined[left[put]]]
            left = np.delete(left, put)
            self.probes += 1

    def _slot(self, pairs: np.ndarray, probe: int) -> np.ndarray:
        h = pairs.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return ((h >> np.uint64(40)).astype(np.int64) + probe * 7919) & self.mask

    def _merge(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of the joint pieces of neighbouring symbols."""
        out = np.full(len(left), _NEVER, np.int32)
        open_ = np.flatnonzero((left >= 0) & (right >= 0))
        pairs = left[open_].astype(np.int64) << 32 | right[open_]
        for probe in range(self.probes):
            at = self._slot(pairs, probe)
            found = self.keys[at]
            hit = found == pairs
            out[open_[hit]] = self.values[at[hit]]
            more = np.flatnonzero(~hit & (found >= 0))
            if not len(more):
                break
            open_, pairs = open_[more], pairs[more]
        return out

    def _ranks(self, words, start, middle, end, left, right, whole: bool = False) -> np.ndarray:
        """Rank of each candidate merge; those that the keyed hash skips never come up, unless ``whole``."""
        rank = self._merge(left, right)
        if self.limit and not whole:
            known = np.flatnonzero(rank != _NEVER)
            skipped = mix(words[known] ^ mix(_place(start[known], middle[known], end[known]) + self.seed)) < self.limit
            rank[known[skipped]] = _NEVER
        return rank

    def merge_word(self, word: np.uint64, symbols: np.ndarray) -> list[int]:
        """Pieces of one word from a heap of candidate merges."""
        n = len(symbols)
        own, end = symbols.tolist(), list(range(1, n + 1))
        before, heap = list(range(-1, n - 1)), []

        def offer(lefts: list[int]) -> None:
            lefts = [i for i in lefts if i >= 0 and end[i] < n]
            if lefts:
                a, m = np.array(lefts), np.array([end[i] for i in lefts])
                e = np.array([end[i] for i in m.tolist()])
                ranks = self._ranks(np.full(len(a), word), a, m, e, np.array([own[i] for i in lefts]), np.array([own[i] for i in m.tolist()]))
                for r, i, j, k in zip(ranks.tolist(), lefts, m.tolist(), e.tolist()):
                    if r != _NEVER:
                        heapq.heappush(heap, (r, i, j, k))

        offer(list(range(n - 1)))
        while heap:
            r, i, j, k = heapq.heappop(heap)
            if own[i] >= 0 and own[j] >= 0 and end[i] == j and end[j] == k:
                own[i], own[j], end[i] = int(self.piece_at[r]), -1, k
                if k < n:
                    before[k] = i
                offer([before[i], i])
        return [s for s in own if s >= 0]

    def _merge_words(self, words: np.ndarray, symbols: np.ndarray, steps: list | None = None) -> np.ndarray:
        """Merge the rows of ``symbols`` (padded with -1), one best pair of every row at a time; ``steps`` as in ``_merge_each``.

        A piece stands where its first symbol was, with -1 in the other places.
        """
        whole, (count, width) = steps is not None, symbols.shape
        # A column on either side of a word ends it. Symbols know their neighbours' columns, so nothing moves when two merge.
        step = width + 2
        own, rank_at = np.full((count, step), -1, np.int32), np.full((count, step), _NEVER, np.int32)
        own[:, 1:-1] = symbols
        rank_at[:, 1:-2] = self._merge(symbols[:, :-1].ravel(), symbols[:, 1:].ravel()).reshape(count, width - 1)
        before, after = (np.tile(np.clip(np.arange(step) + by, 0, step - 1).astype(np.int16), count) for by in (-1, 1))
        if self.limit and not whole:
            known = np.flatnonzero(rank_at != _NEVER)
            row, column = np.divmod(known, step)
            places = np.arange(-1, width + 1)
            skipped = mix(words[row] ^ mix(_place(places, places + 1, places + 2) + self.seed)[column]) < self.limit
            rank_at.ravel()[known[skipped]] = _NEVER
        own, rows = own.ravel(), np.arange(count)
        while True:
            best = rank_at.argmin(axis=1)
            rank = rank_at.ravel()[np.arange(len(rows)) * step + best]
            left = np.flatnonzero(rank != _NEVER)
            if len(left) < len(rows):
                rows, words, best, rank, rank_at = (x.take(left, axis=0) for x in (rows, words, best, rank, rank_at))
            if not len(rows):
                return own.reshape(count, step)[:, 1:-1]
            base, flat, flat_base = rows * step, rank_at.ravel(), np.arange(len(rows)) * step
            middle = after[base + best]
            end = after[base + middle]
            if whole:
                steps.append((rows, _place(best - 1, middle - 1, end - 1)))
            piece = self.piece_at[rank]
            own[base + best], own[base + middle] = piece, -1
            after[base + best], before[base + end] = end, best
            flat[flat_base + middle] = _NEVER
            first, last = before[base + best], after[base + end]
            fresh = self._ranks(np.r_[words, words], np.r_[first, best] - 1, np.r_[best, end] - 1, np.r_[end, last] - 1,
                                np.r_[own[base + first], piece], np.r_[piece, own[base + end]], whole)
            flat[flat_base + first], flat[flat_base + best] = fresh[: len(rows)], fresh[len(rows) :]

    def encode(self, texts: pa.Array, keys: pa.Array | None = None) -> pa.Array:
        """Piece ids of every text; null texts are empty. Equal texts with other ``keys`` (longs) are varied otherwise."""
        keys = np.zeros(len(texts), np.uint64) if keys is None else keys.to_numpy(zero_copy_only=False).view(np.uint64)
        done = [self._encode_slice(data, offsets, keys[a:b]) for a, b, data, offsets in text_slices(texts, 1 << 20)]
        return pa.concat_arrays(done) if done else pa.array([], pa.list_(pa.int32()))

    def _encode_slice(self, data: np.ndarray, offsets: np.ndarray, keys: np.ndarray) -> pa.Array:
        heads = np.flatnonzero((data & 0xC0) != 0x80)
        first = np.searchsorted(heads, offsets)
        points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32).astype(np.int64)
        full = np.flatnonzero(np.diff(first))
        points = np.insert(points, first[full], SPACE)  # the model starts every text with a space
        first = first + np.searchsorted(full, np.arange(len(offsets)))
        n = len(points)
        if not n:
            return pa.array([[]] * (len(offsets) - 1), pa.list_(pa.int32()))
        space = points == SPACE
        opens = space & ~np.r_[False, space[:-1]]
        opens[first[:-1][full]] = True
        starts = np.flatnonzero(opens)
        sizes = np.diff(np.r_[starts, n])
        text = np.searchsorted(first[1:], starts, "right")
        begins = np.searchsorted(starts, first)
        nth = (np.arange(len(starts)) - begins[text]).astype(np.uint64)
        place = np.arange(n) - np.repeat(starts, sizes)
        spread = mix((points.astype(np.uint64) << np.uint64(32)) + place.astype(np.uint64))
        words = mix(np.add.reduceat(spread, starts) + sizes.astype(np.uint64))
        symbols = self.model.symbols[points]
        _, sample, which = np.unique(words, return_index=True, return_inverse=True)
        if not self.limit:
            out, at, counts = self._merge_each(words[sample], starts[sample], sizes[sample], symbols)
            at, counts = at[which], counts[which]
        else:
            # An occurrence is known by its word, its place in the text, the whole text and the document.
            sums = np.r_[np.uint64(0), np.cumsum(mix(words + mix(nth)), dtype=np.uint64)]
            documents = mix(sums[begins[1:]] - sums[begins[:-1]] + mix(keys))
            words = mix(words ^ mix(documents[text] + nth))
            out, at, counts = self._merge_varied(words, starts, sizes, symbols, sample, which)
        out = _ranges(out, at, counts)
        ends = np.r_[0, np.cumsum(counts)][begins]
        return self._as_bytes(out, ends)

    def _merge_varied(self, words, starts, sizes, symbols, sample, which) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """As ``_merge_each`` for every occurrence of a word; ``sample`` has one of each distinct word, ``which`` its number.

        Where dropout skips none of the merges that make up a word's own pieces, these are the result.
        Only the other occurrences are merged one by one.
        """
        short = np.flatnonzero(sizes[sample] <= _LONG)
        steps: list[tuple[np.ndarray, np.ndarray]] = []
        out, own_at, own_counts = self._merge_each(words[sample[short]], starts[sample[short]], sizes[sample[short]], symbols, steps)
        at, counts, merges = (np.zeros(len(sample), np.int64) for _ in range(3))
        at[short], counts[short] = own_at, own_counts
        of = np.concatenate([short[:0], *(w for w, _ in steps)])
        places = np.concatenate([np.empty(0, np.uint64), *(p for _, p in steps)])[np.argsort(of, kind="stable")]
        merges[short] = np.bincount(of, minlength=len(short))
        first = np.cumsum(merges) - merges
        at, counts, merges, first = at[which], counts[which], merges[which], first[which]
        skipped = mix(np.repeat(words, merges) ^ _ranges(mix(places + self.seed), first, merges)) < self.limit
        varied = sizes > _LONG
        varied[np.repeat(np.arange(len(words)), merges)[skipped]] = True
        again = np.flatnonzero(varied)
        more, more_at, counts[again] = self._merge_each(words[again], starts[again], sizes[again], symbols)
        at[again] = len(out) + more_at
        return np.concatenate([out, more]), at, counts

    def _merge_each(self, words, starts, sizes, symbols, steps: list | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pieces of the given words one after another, and for each word where they begin and how many they are.

        With ``steps`` nothing is skipped, and (word numbers, places) of all merges are added to it.
        """
        pieces, order, counts = [np.empty(0, np.int32)], [np.empty(0, np.int64)], np.zeros(len(words), np.int64)
        for low, high in ((0, 4), (4, 8), (8, 16), (16, _LONG)):
            every = np.flatnonzero((sizes > low) & (sizes <= high))
            for i in range(0, len(every), _AT_ONCE):
                group = every[i : i + _AT_ONCE]
                at = starts[group][:, None] + np.arange(high)
                inside = np.arange(high) < sizes[group][:, None]
                own = None if steps is None else []
                merged = self._merge_words(words[group], np.where(inside, symbols[np.minimum(at, len(symbols) - 1)], -1), own)
                if own:
                    steps += [(group[rows], places) for rows, places in own]
                counts[group] = (merged >= 0).sum(axis=1)
                pieces.append(merged[merged >= 0])
                order.append(group)
        for i in np.flatnonzero(sizes > _LONG):
            merged = np.array(self.merge_word(words[i], symbols[starts[i] : starts[i] + sizes[i]]), np.int32)
            counts[i] = len(merged)
            pieces.append(merged)
            order.append(np.array([i]))
        order = np.concatenate(order)
        begins = np.empty(len(words), np.int64)
        begins[order] = np.cumsum(counts[order]) - counts[order]
        return np.concatenate(pieces), begins, counts

    def _as_bytes(self, pieces: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Replace characters outside the vocabulary by the pieces of their UTF-8 bytes."""
        odd = np.flatnonzero(pieces >= len(self.model.pieces))
        if len(odd):
            encoded = [chr(c).encode("utf-8") for c in (pieces[odd] - len(self.model.pieces)).tolist()]
            sizes = np.ones(len(pieces), np.int64)
            sizes[odd] = [len(e) for e in encoded]
            at = np.r_[0, np.cumsum(sizes)]
            pieces, plain = np.repeat(pieces, sizes), pieces
            spots = _ranges(np.arange(len(pieces)), at[odd], sizes[odd])
            pieces[spots] = np.frombuffer(b"".join(encoded), np.uint8).astype(np.int32) + self.model.first_byte
            ends = at[ends]
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(pieces, pa.int32()))


def _place(start: np.ndarray, middle: np.ndarray, end: np.ndarray) -> np.ndarray:
    """One number for where in a word a merge lies."""
    return (start.astype(np.uint64) << np.uint64(42)) ^ (middle.astype(np.uint64) << np.uint64(21)) ^ end.astype(np.uint64)


def _ranges(values: np.ndarray, begins: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``values`` at ``counts`` places from each of ``begins``, one range after another."""
    shift = begins - (np.cumsum(counts) - counts)
    return values[np.arange(int(counts.sum())) + np.repeat(shift, counts)]


def decode_pieces(pieces: pa.Array, model: PieceModel) -> pa.Array:
    """Texts of lists of piece ids; bytes that form no character become U+FFFD. Null lists give empty texts."""
    sizes = np.array([len(p) for p in model.pieces])
    table, begins = np.frombuffer(b"".join(model.pieces), np.uint8), np.cumsum(sizes) - sizes
    texts = []
    for row in range(0, len(pieces), 256):
        part = pieces.slice(row, 256)
        ids = part.flatten().to_numpy(zero_copy_only=False)
        counts = part.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        data = _ranges(table, begins[ids], sizes[ids]).tobytes()
        at = np.r_[0, np.cumsum(sizes[ids])][np.r_[0, np.cumsum(counts)]].tolist()
        texts += [data[a + (data[a : a + 1] == b" ") : b].decode("utf-8", "replace") for a, b in zip(at, at[1:])]
    return pa.array(texts, pa.string())


def encode(text: Column, model: PieceModel, seed: int = 0, dropout: float = DROPOUT, key: Column | None = None) -> Column:
    """Piece ids of a text column. Another ``seed`` gives another segmentation; ``dropout`` 0 the model's own.

    ``key``, such as a document's id, gives equal texts segmentations of their own.
    """
    made: list[Encoder] = []

    @F.arrow_udf("array<int>")
    def pieces(texts: pa.Array, keys: pa.Array) -> pa.Array:
        if not made:
            made.append(Encoder(model, seed, dropout))
        return made[0].encode(texts, keys)

    return pieces(text, F.lit(0).cast("long") if key is None else F.xxhash64(key))


def decode(pieces: Column, model: PieceModel) -> Column:
    """Text of a column of piece ids."""

    @F.arrow_udf("string")
    def text(lists: pa.Array) -> pa.Array:
        return decode_pieces(lists, model)

    return text(pieces)


def default_model() -> PieceModel:
    """The 32,000-piece model in the folder that TOKENIZER_DIR names."""
    return load_model(os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))


def encoded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pieces of every document under merge-dropout, and whether decoding restores the text."""
    model, made = default_model(), []

    # One function encodes and decodes, so that no text is encoded twice.
    @F.arrow_udf("struct<pieces array<int>, restored boolean>")
    def coded(texts: pa.Array, keys: pa.Array) -> pa.Array:
        if not made:
            made.append(Encoder(model))
        pieces = made[0].encode(texts, keys)
        return pa.StructArray.from_arrays([pieces, pc.equal(decode_pieces(pieces, model), texts.fill_null(""))], ["pieces", "restored"])

    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", coded(F.col("text"), F.xxhash64("doc_id")).alias("coded"))
    return docs.select("doc_id", "coded.pieces", F.size("coded.pieces").cast("long").alias("n_pieces"), "coded.restored")
