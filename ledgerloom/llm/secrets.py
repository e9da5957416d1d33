"""Secrets in texts, and weak traces of them that only count together.

Well-formed secrets (assigned values, access key ids, long hexadecimal strings) are always
reported. A login name, a random-looking word or an endpoint says little by itself; it is reported
when its complements lie within ``SCOPE`` characters: a secret for a login, an identifier for a
random word, both for an endpoint. This interval join runs as windows over the parts of a text in
order of position, so it costs no pairs.

A text's matches and the pieces between them give the positions: each match starts after all
pieces and matches before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

#: Characters between parts that count as lying together.
SCOPE = 120

ASSIGNED = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
LOGIN = r"""(?i:user|username|login|client_?id|account_?id)["']?\x20?[:=]\x20?["']?([A-Za-z0-9@._-]{3,})"""
RANDOM = r"(?<![A-Za-z0-9+/=_-])(?=[A-Za-z/+]*+[0-9])(?=[0-9A-Z/+]*+[a-z])(?=[0-9a-z/+]*+[A-Z])[A-Za-z0-9+/]{20,}={0,2}"
ENDPOINT = r"[a-z][a-z0-9+]{1,9}://[A-Za-z0-9._~:@/-]+"

#: Name, pattern, fewest characters of its group (0: any match counts), role, and whether a match counts by itself.
PARTS = (("assign", ASSIGNED, 12, "secret", True), ("access", ACCESS, 0, "identifier", True), ("hex", HEX, 0, "secret", True),
         ("login", LOGIN, 0, "identifier", False), ("random", RANDOM, 0, "secret", False), ("endpoint", ENDPOINT, 0, "endpoint", False))


def _matches(text: Column, number: int, pattern: str, least: int) -> Column:
    """Array of (part, nth, gap, size, counts) of the matches of one pattern; ``gap`` is the text since the match before."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    group = F.regexp_extract_all(text, F.lit(pattern), F.lit(1)) if least else found
    rows = F.arrays_zip(found.alias("found"), F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found)).alias("gap"), group.alias("group"))
    listed = F.transform(rows, lambda r, i: F.struct(
        F.lit(number).alias("part"), i.alias("nth"), F.length(r["gap"]).alias("gap"), F.length(r["found"]).alias("size"),
        (F.length(r["group"]) >= least).alias("counts")))
    return F.when(text.rlike(pattern), listed)


def find_secrets(docs: DataFrame) -> DataFrame:
    """(doc_id, spans) for the rows of ``docs`` (doc_id, text).

    ``spans`` is an array of (start, part, end, base) in characters, end exclusive, by start;
    ``part`` is a number of ``PARTS`` and ``base`` marks those that count by themselves. Null and
    empty texts have none. Repeated rows each return a row.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    narrow = docs.select("doc_id", text.alias("text")).select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    lists = [F.coalesce(_matches(F.col("text"), i, p, n), F.array().cast(
        "array<struct<part:int,nth:int,gap:int,size:int,counts:boolean>>")) for i, (_, p, n, _, _) in enumerate(PARTS)]
    rows = narrow.select("doc_id", "text_key", F.explode_outer(F.concat(*lists)).alias("m")).select("doc_id", "text_key", "m.*")
    key = ["doc_id", "text_key"]
    so_far = W.partitionBy(*key, "part").orderBy("nth").rowsBetween(W.unboundedPreceding, 0)
    # A repeated row has the same matches; they are counted once.
    once = rows.repartition(*key).groupBy(*key, "part", "nth").agg(*[F.first(c).alias(c) for c in ("gap", "size", "counts")], F.count(F.lit(1)).alias("times"))
    placed = once.withColumn("end", F.sum(F.col("gap") + F.col("size")).over(so_far).cast("int"))
    # Matches that don't count become empty rows, so that every document keeps one.
    known = lambda field: F.when(F.col("counts"), F.get(F.array(*[F.lit(p[field]) for p in PARTS]), F.col("part")))
    placed = placed.withColumns({"start": F.when(F.col("counts"), F.col("end") - F.col("size")), "end": F.when(F.col("counts"), F.col("end")),
                                 "role": known(3), "base": known(4)})
    before = W.partitionBy(*key).orderBy("start", "part").rowsBetween(W.unboundedPreceding, -1)
    after = W.partitionBy(*key).orderBy(F.desc("start"), F.desc("part")).rowsBetween(W.unboundedPreceding, -1)

    def near(role: str) -> Column:
        own = F.col("role") == role
        return F.coalesce(F.col("start") - F.max(F.when(own, F.col("end"))).over(before) <= SCOPE, F.lit(False)) | F.coalesce(
            F.min(F.when(own, F.col("start"))).over(after) - F.col("end") <= SCOPE, F.lit(False))

    apart = (F.coalesce(F.max(F.when(F.col("base"), F.col("end"))).over(before), F.lit(0)) <= F.col("start")) & F.coalesce(
        F.min(F.when(F.col("base"), F.col("start"))).over(after) >= F.col("end"), F.lit(True))
    marked = placed.withColumns({"by_identifier": near("identifier"), "by_secret": near("secret"), "apart": apart})
    linked = F.when(F.col("role") == "identifier", F.col("by_secret")).when(F.col("role") == "secret", F.col("by_identifier")).otherwise(
        F.col("by_secret") & F.col("by_identifier"))
    span = F.when(F.col("base") | (F.col("apart") & linked), F.struct("start", "part", "end", "base"))
    found = marked.groupBy(*key).agg(F.array_sort(F.collect_list(span)).alias("spans"), F.max("times").alias("times"))
    return found.withColumn("row", F.explode(F.sequence(F.lit(1), F.col("times").cast("int")))).select("doc_id", "spans")


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets of every document: counts of those that count by themselves, their digest, and all spans."""
    found = find_secrets(spark.read.parquet(f"{source_dir}/documents.parquet"))
    names = F.array(*[F.lit(p[0]) for p in PARTS])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["part"]), s["start"], s["end"])), ",")
    count = lambda part: F.size(F.filter("spans", lambda s: s["part"] == part)).cast("long")
    return found.select("doc_id", *[count(i).alias(f"n_{PARTS[i][0]}") for i in range(3)],
                        F.sha2(listed(F.filter("spans", lambda s: s["base"])), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
