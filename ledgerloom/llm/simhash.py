"""SimHash near-duplicates: documents whose fingerprints differ in few bits, and their groups.

Two fingerprints that differ in at most ``k`` bits, cut into ``k // 2 + 1`` parts, agree but for
one bit at most in some part. So every fingerprint is indexed under each part with each of its
bits left out, equal keys bring candidates together, and the bit distance decides.

Copies share a fingerprint and are compared once. The members of a key are compared inside the
task that reads it and linked as stars, never as all pairs. A key with more members than a task
should compare is divided further, by the same rule with the bits cut another way: after ``d``
divisions only about ``64 / parts ** d + d`` bits are free, which bounds the members of a key.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.rows import keep_rows, with_row_keys
from ledgerloom.operators.graph import connected_components
from ledgerloom.session import checkpoint_root

BITS = 64
#: Words in a shingle, and the greatest number of differing bits between linked fingerprints.
SHINGLE_WORDS, MAX_BITS = 3, 3
#: Members of a key that one task compares with each other; beyond it the key is divided.
COMPARED_AT_ONCE = 1 << 14
_SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Majority bits of the XXH64 values (seed 42) of all word shingles, 0 for a text without words.

    ASCII letters count as lower case, words are split at ASCII white space, and repeated
    shingles count each time. A text of fewer words is one shingle.
    """
    found = text.lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    spaces = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts = [0, *(spaces + 1).tolist()]
    ends = [*spaces.tolist(), len(joined)][min(shingle_words, len(found)) - 1 :]
    votes = np.zeros(BITS, np.int64)
    digest = xxhash.xxh64_intdigest
    for i in range(0, len(ends), _SHINGLES_AT_ONCE):
        part = ends[i : i + _SHINGLES_AT_ONCE]
        hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts[i : i + len(part)], part)], np.uint64)
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(ends), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, bits) for every row of ``docs`` (doc_id, text); bits is the fingerprint as a signed long."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            bits = np.array([fingerprint(t.as_py() or b"", shingle_words) for t in texts], np.uint64)
            yield pa.record_batch([batch.column(0), pa.array(bits.view(np.int64))], ["doc_id", "bits"])

    narrow = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return narrow.mapInArrow(each, f"doc_id {narrow.schema['doc_id'].dataType.simpleString()}, bits bigint")


def _masks(parts: int, division: int) -> list[int]:
    """For every bit, the other bits of its part, as signed longs; each division cuts the parts another way."""
    part_of = [b * parts ** (division + 1) // BITS % parts for b in range(BITS)]
    masks = [sum(1 << c for c in range(BITS) if c != b and part_of[c] == part_of[b]) for b in range(BITS)]
    return [m - (m >> 63 << 64) for m in masks]


def _stars(members: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links from one member to all that steps of at most ``max_bits`` bits reach, for every such group of a key."""
    while len(members) > 1:
        centre, edge, members = members[0], members[:1], members[1:]
        while len(edge) and len(members):
            near = np.zeros(len(members), bool)
            for i in range(0, len(edge), 64):
                near |= (np.bitwise_count(edge[i : i + 64, None] ^ members[None, :]) <= max_bits).any(axis=0)
            edge, members = members[near], members[~near]
            if len(edge):
                yield np.full(len(edge), centre), edge


def _compare(max_bits: int, most: int):
    """Links among rows (key, bits) sorted by key; the members of a key beyond ``most`` are passed on."""

    def links(keys: np.ndarray, bits: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        sizes = np.diff(np.r_[first, len(keys)])
        two = first[sizes == 2]
        two = two[np.bitwise_count(bits[two] ^ bits[two + 1]) <= max_bits]
        yield bits[two], bits[two + 1]
        for a, n in zip(first[sizes > 2], sizes[sizes > 2]):
            yield from _stars(bits[a : a + n], max_bits)

    def rows(key: np.ndarray | None, a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
        keys = pa.nulls(len(a), pa.int64()) if key is None else pa.array(key)
        return pa.record_batch([keys, pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["key", "src", "dst"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, bits, passing = np.empty(0, np.int64), np.empty(0, np.uint64), None
        for batch in batches:
            keys = np.r_[keys, batch.column(0).to_numpy()]
            bits = np.r_[bits, batch.column(1).to_numpy().view(np.uint64)]
            if passing is not None:  # more members of a key that was passed on
                n = int(np.searchsorted(keys, passing, "right"))
                yield rows(keys[:n], bits[:n], bits[:n])
                keys, bits = keys[n:], bits[n:]
            if not len(keys):
                continue
            passing, last = None, int(np.searchsorted(keys, keys[-1]))
            yield from done(keys[:last], bits[:last])
            keys, bits = keys[last:], bits[last:]
            if len(keys) > most:
                yield rows(keys, bits, bits)
                passing, keys, bits = keys[0], keys[:0], bits[:0]
        yield from done(keys, bits)

    def done(keys: np.ndarray, bits: np.ndarray) -> Iterator[pa.RecordBatch]:
        if len(keys):
            found = list(links(keys, bits))
            yield rows(None, np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found]))

    return run


def near_links(bits: DataFrame, max_bits: int = MAX_BITS, most: int = COMPARED_AT_ONCE) -> DataFrame:
    """(src, dst) between distinct fingerprints: enough links to join all that ``max_bits`` joins.

    ``bits`` has one long column of that name. Any two fingerprints that differ in at most
    ``max_bits`` bits are joined by links; linked ones are joined by steps of at most so many bits.
    """
    checkpoint_root(bits.sparkSession)
    found, division = None, 0
    members = bits.select(F.lit(0).cast("long").alias("key"), "bits").distinct()
    while True:
        masks = F.array(*[F.lit(m).cast("long") for m in _masks(max_bits // 2 + 1, division)])
        keyed = members.select("key", "bits", F.explode(masks).alias("mask")).select(
            F.xxhash64("key", "mask", F.col("bits").bitwiseAND(F.col("mask"))).alias("key"), "bits")
        # Division ends when every bit is a part of its own; a key then has a handful of members.
        limit = most if (max_bits // 2 + 1) ** (division + 1) < BITS and max_bits > 1 else np.inf
        compared = keyed.repartition("key").sortWithinPartitions("key").mapInArrow(
            _compare(max_bits, limit), "key bigint, src bigint, dst bigint").distinct().checkpoint()
        links = compared.where(F.col("key").isNull()).select("src", "dst")
        found = links if found is None else found.union(links)
        members = compared.where(F.col("key").isNotNull()).select("key", F.col("src").alias("bits"))
        if members.isEmpty():
            return found.distinct()
        division += 1


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs`` (doc_id, text; others are ignored).

    ``fingerprint`` has 16 hexadecimal digits; ``component_id`` is the smallest doc_id among the
    documents that chains of links reach, itself included. Null and empty texts have fingerprint
    zero, which links like any other. A null doc_id counts as larger than all others. Repeated
    rows each return a row.
    """
    checkpoint_root(docs.sparkSession)
    marked = fingerprints(docs, shingle_words).checkpoint()
    groups = connected_components(near_links(marked.select("bits"), max_bits))
    distinct = marked.groupBy("bits").agg(F.min("doc_id").alias("first_id"))
    joined = distinct.join(groups, distinct["bits"] == groups["node"], "left").select(
        "bits", "first_id", F.coalesce("component", "bits").alias("component"))
    smallest = joined.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = joined.join(smallest, "component").select(F.col("bits").alias("own_bits"), "component_id")
    return marked.join(named, marked["bits"] == named["own_bits"]).select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row of ``docs`` per group, that of the smallest doc_id, with all its columns; groups may share an id or have none."""
    groups = near_duplicates(with_row_keys(docs), shingle_words, max_bits)
    return keep_rows(docs, groups.where(F.col("doc_id") == F.col("component_id")).select("doc_id"))


def document_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table: fingerprint and smallest linked doc_id per document."""
    return near_duplicates(spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text"))
