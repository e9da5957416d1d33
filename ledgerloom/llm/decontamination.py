"""Find passages of benchmark items in documents with a positional inverted index.

Documents are tokenised once into index segments, stored in the shared work folder: for every
term that the items use, the positions where it occurs. A segment holds whole documents and is
searched by itself, so no postings are shuffled. Each window of consecutive item words starts
from its rarest term in the whole corpus; the position lists of its terms, shifted by their place
in the window, are intersected from rare to frequent until none is left. With ``slop`` above zero
terms may lie up to so many words off their place (a proximity match).

Items are searched in blocks of bounded size, so neither many nor long items exceed a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ledgerloom.llm.rows import drop_rows, with_row_keys
from ledgerloom.llm.text import text_slices, words
from ledgerloom.session import fresh_work_dir

#: Consecutive words that count as a passage.
WINDOW = 10
#: Windows that one pass over the index searches for, about 100 bytes each.
WINDOWS_AT_ONCE = 200_000
#: Distinct item terms up to which the index leaves out all other terms; beyond it every term is stored.
SELECTED_TERMS = 2_000_000
#: Text that goes into one segment, and the empty positions between its documents.
_SEGMENT_BYTES, _GAP = 2 << 20, 64


def item_windows(items: DataFrame, window: int = WINDOW) -> DataFrame:
    """(item_id string, terms): the runs of ``window`` words of every item; an item of fewer words is one run.

    Terms are 64-bit word ids, repeated runs of an item appear once, and items without words have
    none. A null item_id becomes an empty string.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, data, offsets in text_slices(batch.column(1)):
                w = words(data, offsets)
                for row, own in zip(range(a, b), np.split(w.ids.view(np.int64), np.cumsum(w.counts)[:-1])):
                    if len(own):
                        runs = np.unique(np.lib.stride_tricks.sliding_window_view(own, min(window, len(own))), axis=0)
                        yield pa.record_batch([pa.repeat(batch.column(0)[row], len(runs)), pa.array(list(runs))], ["item_id", "terms"])

    narrow = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), F.col("text").cast("string").alias("text"))
    return narrow.mapInArrow(cut, "item_id string, terms array<bigint>")


def write_index(docs: DataFrame, path: str, terms: np.ndarray | None = None) -> DataFrame:
    """Store where ``terms`` (all if None) occur in the texts of ``docs`` (doc_id, text), and read it back.

    A row is a segment: its documents with their word counts and the position of their first
    word, the terms in ascending order, and per term the end of its list in ``positions``.
    """
    known = docs.sparkSession.sparkContext.broadcast(None if terms is None else np.sort(terms))

    def lists(values: np.ndarray, kind: pa.DataType) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values, kind))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, data, offsets in text_slices(batch.column(0), _SEGMENT_BYTES):
                w = words(data, offsets)
                starts = np.cumsum(np.r_[0, w.counts + _GAP])[:-1]
                own = w.ids.view(np.int64)
                position = np.arange(len(own)) + w.text * _GAP
                if known.value is not None:
                    place = np.searchsorted(known.value, own)
                    place[place == len(known.value)] = 0
                    kept = np.flatnonzero(known.value[place] == own) if len(known.value) else np.empty(0, int)
                    own, position = own[kept], position[kept]
                order = np.argsort(own, kind="stable")
                found, sizes = np.unique(own[order], return_counts=True)
                ids = batch.column(1).slice(a, b - a)
                ids = pa.ListArray.from_arrays(pa.array([0, b - a], pa.int32()), pa.concat_arrays([ids]))
                yield pa.record_batch(
                    [ids, lists(w.counts, pa.int32()), lists(starts, pa.int64()), lists(found, pa.int64()),
                     lists(np.cumsum(sizes), pa.int64()), lists(position[order], pa.int64())],
                    ["doc_ids", "counts", "starts", "terms", "ends", "positions"])

    narrow = docs.select(F.col("text").cast("string").alias("text"), "doc_id")
    kind = narrow.schema["doc_id"].dataType.simpleString()
    narrow.mapInArrow(build, f"doc_ids array<{kind}>, counts array<int>, starts array<bigint>, terms array<bigint>, "
                             "ends array<bigint>, positions array<bigint>").write.parquet(path)
    stored = docs.sparkSession.read.parquet(path)
    return stored.withColumn("segment", F.xxhash64(F.col("_metadata.file_path"), F.col("_metadata.row_index")))


def _search(windows: list[tuple[str, np.ndarray]], counts: dict[int, int], slop: int):
    """Task that finds ``windows`` in segments; ``counts`` has the corpus count of every term."""
    vocabulary = np.array(sorted(counts), np.int64)
    windows = [(item, np.searchsorted(vocabulary, run)) for item, run in windows if all(int(t) in counts for t in run)]
    often = np.array([counts[t] for t in vocabulary.tolist()])
    longest = max((len(run) for _, run in windows), default=1)
    terms = np.full((len(windows), longest), len(vocabulary))  # one past the vocabulary: always there
    for i, (_, run) in enumerate(windows):
        terms[i, : len(run)] = run
    ranked = np.argsort(np.r_[often, np.iinfo(np.int64).max][terms], axis=1, kind="stable")
    items = [item for item, _ in windows]
    sizes = np.array([len(run) for _, run in windows], np.int64)

    def found_in(at: np.ndarray, ends: np.ndarray, positions: np.ndarray, window: int) -> np.ndarray:
        hits = None
        for place in ranked[window, : sizes[window]]:
            row = at[terms[window, place]]
            here = positions[ends[row - 1] if row else 0 : ends[row]] - place
            if hits is None:
                hits = here
                continue
            near = np.searchsorted(here, hits - slop)
            hits = hits[(near < len(here)) & (here[np.minimum(near, len(here) - 1)] <= hits + slop)]
            if not len(hits):
                break
        return hits

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows if len(windows) else 0):
                starts, own, ends, positions = (batch.column(c)[i].values.to_numpy() for c in range(1, 5))
                at = np.searchsorted(own, vocabulary)
                there = np.r_[own[np.minimum(at, len(own) - 1)] == vocabulary if len(own) else np.zeros(len(vocabulary), bool), True]
                rows = []
                for window in np.flatnonzero(there[terms].all(axis=1)):
                    for hit in found_in(at, ends, positions, window).tolist():
                        row = int(np.searchsorted(starts, hit + slop, "right")) - 1
                        first = max(0, hit - int(starts[row]))
                        rows.append((row, items[window], first, hit - int(starts[row]) + int(sizes[window])))
                merged = []
                for row, item, start, end in sorted(set(rows)):
                    if merged and merged[-1][:2] == [row, item] and start <= merged[-1][3]:
                        merged[-1][3] = max(end, merged[-1][3])
                    else:
                        merged.append([row, item, start, end])
                columns = list(zip(*merged)) or [[]] * 4
                kinds = [pa.int32(), pa.string(), pa.int64(), pa.int64()]
                yield pa.record_batch([pa.repeat(batch.column(0)[i], len(merged)), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                                      ["segment", "row", "item_id", "start", "end"])

    return run


def find_passages(index: DataFrame, windows: DataFrame, slop: int = 0) -> DataFrame:
    """(segment, row, item_id, start, end): word ranges of documents in which windows of an item occur.

    ``slop`` 0 finds exact phrases. Otherwise (up to 20) each term may lie so many words from the
    place that the window's rarest term gives it. Ranges of an item that touch are joined.
    """
    lists = index.select(F.explode(F.arrays_zip("terms", "ends", F.concat(F.array(F.lit(0).cast("long")), "ends").alias("begins"))).alias("t"))
    frequency = lists.where("t.terms is not null").groupBy(F.col("t.terms").alias("term")).agg(F.sum(F.expr("t.ends - t.begins")).alias("n"))
    blocks = max(1, -(-windows.count() // WINDOWS_AT_ONCE))
    found = []
    for block in range(blocks):
        own = windows.where(F.pmod(F.xxhash64("item_id", "terms"), F.lit(blocks)) == block)
        used = own.select(F.explode("terms").alias("term")).distinct().join(frequency, "term").select("term", "n").toArrow()
        rows = own.toArrow()
        search = _search(list(zip(rows["item_id"].to_pylist(), map(np.array, rows["terms"].to_pylist()))),
                         dict(zip(used["term"].to_pylist(), used["n"].to_pylist())), slop)
        found.append(index.select("segment", "starts", "terms", "ends", "positions").mapInArrow(
            search, "segment bigint, row int, item_id string, start bigint, end bigint"))
    return reduce(DataFrame.union, found)


def contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW, slop: int = 0) -> DataFrame:
    """(doc_id, n_words, n_hit, item_ids) for every row of ``docs`` (doc_id, text).

    ``n_hit`` counts the words inside any occurrence of a window of ``items`` (item_id, text);
    ``item_ids`` lists their items, sorted as strings. Words are runs of letters and digits with
    A-Z as a-z. Null and empty texts have no words. Repeated rows each return a row.
    """
    windows = item_windows(items, window)
    vocabulary = windows.select(F.explode("terms").alias("term")).distinct()
    terms = vocabulary.toArrow()["term"].to_numpy() if vocabulary.count() <= SELECTED_TERMS else None
    index = write_index(docs, fresh_work_dir(docs.sparkSession, "passages"), terms)
    ranges = find_passages(index, windows, slop)
    before = W.partitionBy("segment", "row").orderBy("start", "end").rowsBetween(W.unboundedPreceding, -1)
    fresh = F.col("end") - F.greatest("start", F.coalesce(F.max("end").over(before), F.lit(0)))
    hits = ranges.withColumn("fresh", F.greatest(fresh, F.lit(0))).groupBy("segment", "row").agg(
        F.sum("fresh").alias("n_hit"), F.array_sort(F.collect_set("item_id")).alias("item_ids"))
    listed = index.select("segment", F.posexplode(F.arrays_zip("doc_ids", "counts")).alias("row", "doc"))
    return listed.join(hits, ["segment", "row"], "left").select(
        F.col("doc.doc_ids").alias("doc_id"), F.col("doc.counts").cast("long").alias("n_words"),
        F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"))


def drop_contaminated(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """The rows of ``docs`` that repeat no passage of ``items``, with all their columns."""
    return drop_rows(docs, contamination(with_row_keys(docs), items, window).where("n_hit > 0").select("doc_id"))


def benchmark_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: words and items of the ``benchmark`` table that it repeats, word for word."""
    read = lambda table: spark.read.parquet(f"{source_dir}/{table}.parquet")
    found = contamination(read("documents"), read("benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
