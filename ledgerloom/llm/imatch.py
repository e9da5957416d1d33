"""I-Match fingerprints: hashes of the terms of a text that are neither common nor rare.

The lexicon holds the terms whose document frequency lies in a band; below it are slips and codes,
above it words that any text may have. Random parts of the lexicon each give one hash, over the sorted
distinct terms that a text has in them. An edit changes only the hashes of the parts it touches, so the
share of equal hashes tells how alike two texts are.

A long text has terms in every large part, and any edit changes them all; a short one has none in
small parts. So parts come in several sizes. The largest divide the whole lexicon, so every term of
a text counts. All of it runs as built-in Spark functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ledgerloom.session import checkpoint_root

#: Document frequencies of the lexicon's terms, as shares of all documents.
RAREST, COMMONEST = 0.0005, 0.01
#: Random parts of the lexicon of each size, sizes, and how many times smaller each size is than the one before.
PARTS, SIZES, SMALLER = 16, 5, 4
#: A lexicon is sent to every task up to this many terms (8 bytes each). A document of n distinct words adds
#: n shares of a term, so the lexicon has at most (mean distinct words) / RAREST terms whatever the corpus.
BROADCAST_TERMS = 2_000_000
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _terms(text: Column) -> Column:
    """Distinct lower-case words of a text."""
    return F.array_remove(F.array_distinct(F.split(F.lower(text), _SEPARATORS)), "")


def lexicon(docs: DataFrame, rarest: float = RAREST, commonest: float = COMMONEST) -> DataFrame:
    """(term): hashes of the words that a share of ``docs`` (text) between the two limits contains."""
    checkpoint_root(docs.sparkSession)
    n = docs.count()
    terms = docs.select(F.explode(_terms(F.coalesce("text", F.lit("")))).alias("term")).select(F.xxhash64("term").alias("term"))
    return terms.groupBy("term").count().where(F.col("count").between(rarest * n, max(1, commonest * n))).select("term").checkpoint()


def fingerprints(texts: DataFrame, key: list[str], terms: DataFrame, keep: list[str] = ()) -> DataFrame:
    """(*key, *keep, parts) for every value of ``key`` in ``texts`` (*key, *keep, text).

    ``parts`` has one string of four hexadecimal digits per part of the lexicon, or hyphens if the
    text has no terms in it. A text with no term of the lexicon at all is described by all its words.
    Equal texts have equal fingerprints; texts without words have hyphens only.
    """
    if terms.count() <= BROADCAST_TERMS:
        terms = F.broadcast(terms)
    found = texts.withColumn("found", _terms(F.coalesce("text", F.lit("")))).drop("text")
    rows = found.select(*key, *keep, F.explode_outer("found").alias("word"))
    rows = rows.withColumn("own", F.when(F.col("word").isNotNull(), F.xxhash64("word"))).drop("word")
    joined = rows.join(terms, rows["own"] == terms["term"], "left")
    sets = joined.groupBy(*key).agg(*[F.first(c).alias(c) for c in keep], F.collect_set("term").alias("within"), F.collect_set("own").alias("every"))
    used = sets.withColumn("term", F.explode_outer(F.when(F.size("within") > 0, F.col("within")).otherwise(F.col("every"))))

    def part(size: int) -> Column:
        drawn = F.pmod(F.xxhash64("term", F.lit(size)), F.lit(PARTS * SMALLER**size))
        return F.when(F.col("term").isNotNull() & (drawn < PARTS), (drawn + PARTS * size).cast("int"))

    # A term without any part stays as a null, so that every text keeps a row.
    held = used.select(*key, *keep, "term", F.explode_outer(F.array_compact(F.array(*[part(i) for i in range(SIZES)]))).alias("part"))
    hashes = held.groupBy(*key, "part").agg(*[F.first(c).alias(c) for c in keep], F.lower(F.lpad(F.hex(
        F.pmod(F.xxhash64(F.array_sort(F.collect_list("term"))), F.lit(65536))), 4, "0")).alias("hash"))
    listed = hashes.groupBy(*key).agg(*[F.first(c).alias(c) for c in keep], F.map_from_entries(
        F.collect_list(F.when(F.col("part").isNotNull(), F.struct("part", "hash")))).alias("hashes"))
    parts = F.transform(F.sequence(F.lit(0), F.lit(PARTS * SIZES - 1)), lambda i: F.coalesce(F.try_element_at("hashes", i), F.lit("----")))
    return listed.select(*key, *keep, parts.alias("parts"))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal hashes among the lexicon parts in which either text has terms; 1 for equal fingerprints."""
    pairs = F.arrays_zip(a.alias("a"), b.alias("b"))
    either = F.size(F.filter(pairs, lambda p: (p["a"] != "----") | (p["b"] != "----")))
    same = F.size(F.filter(pairs, lambda p: (p["a"] == p["b"]) & (p["a"] != "----")))
    return F.when(either == 0, 1.0).otherwise(same / either)


def following(ids: DataFrame) -> DataFrame:
    """(doc_id, next_id) in ascending order, the first id after the last. Ids are distinct and not null."""
    checkpoint_root(ids.sparkSession)
    # Ranges of ids are ordered each by itself; only the first id of every range is compared across them.
    ranged = ids.select("doc_id").repartitionByRange("doc_id").select("doc_id", F.spark_partition_id().alias("range")).checkpoint()
    firsts = ranged.groupBy("range").agg(F.min("doc_id").alias("first_id"))
    in_order = W.partitionBy(F.lit(0)).orderBy("range")
    every = in_order.rowsBetween(W.unboundedPreceding, W.unboundedFollowing)
    after = firsts.select("range", F.coalesce(F.lead("first_id").over(in_order), F.min("first_id").over(every)).alias("after"))
    within = ranged.withColumn("next_id", F.lead("doc_id").over(W.partitionBy("range").orderBy("doc_id")))
    return within.join(F.broadcast(after), "range").select("doc_id", F.coalesce("next_id", "after").alias("next_id"))


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edited copy, whose last quarter is the start of the next text.

    ``docs`` has (doc_id, text); null texts are empty. The likeness of a text to its edited copy against
    that to its neighbour shows how well fingerprints keep near-copies together. Texts that share an id
    follow each other, repeated rows each return a row, and rows without an id come last.
    """
    own = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    unclear = not own.groupBy("doc_id").count().where("count > 1 or doc_id is null").isEmpty()
    if unclear:
        own = own.withColumn("doc_id", F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", F.xxhash64("text").alias("text_key")))
        times = own.groupBy("doc_id").agg(F.count(F.lit(1)).alias("times"))
        own = own.dropDuplicates(["doc_id"])
    terms = lexicon(own)
    sizes = own.select("doc_id", F.length("text").cast("long").alias("n_chars"))
    wanted = following(own).join(sizes, "doc_id").select(F.col("doc_id").alias("to_id"), "next_id", (F.col("n_chars") / 4).cast("int").alias("taken"))
    starts = own.join(wanted, own["doc_id"] == wanted["next_id"]).select(
        "to_id", "next_id", "taken", F.expr("substring(text, 1, taken)").alias("start"))
    both = own.join(starts, own["doc_id"] == starts["to_id"]).select(
        "doc_id", "next_id", "text", F.concat(F.expr("substring(text, 1, length(text) - taken)"), F.col("start")).alias("edited"))
    versions = both.select("doc_id", F.explode(F.array(
        F.struct(F.lit(0).alias("version"), F.lit(None).cast("string").alias("edited_sha256"), "next_id", F.length("text").cast("long").alias("n_chars"), "text"),
        F.struct(F.lit(1).alias("version"), F.sha2("edited", 256).alias("edited_sha256"), "next_id", F.length("text").cast("long").alias("n_chars"),
                 F.col("edited").alias("text")))).alias("v")).select("doc_id", "v.*")
    made = fingerprints(versions, ["doc_id", "version"], terms, ["next_id", "n_chars", "edited_sha256"])
    rows = made.groupBy("doc_id").agg(
        F.first("next_id").alias("next_id"), F.first("n_chars").alias("n_chars"), F.max("edited_sha256").alias("edited_sha256"),
        F.max(F.when(F.col("version") == 0, F.col("parts"))).alias("parts"), F.max(F.when(F.col("version") == 1, F.col("parts"))).alias("edited")).checkpoint()
    after = rows.select(F.col("doc_id").alias("after_id"), F.col("parts").alias("after"))
    if unclear:
        rows = rows.join(times, "doc_id").withColumn("row", F.explode(F.sequence(F.lit(1), F.col("times").cast("int"))))
    return rows.join(after, rows["next_id"] == after["after_id"]).select(
        F.col("doc_id.doc_id" if unclear else "doc_id").alias("doc_id"), "n_chars", "edited_sha256", F.array_join("parts", "").alias("fingerprint"), F.array_join("edited", "").alias("edited_fingerprint"),
        likeness(F.col("parts"), F.col("edited")).alias("near_edited"), likeness(F.col("parts"), F.col("after")).alias("near_next"))


def document_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprints of the ``documents`` table and how they bear an edit of each text."""
    return edited_fingerprints(spark.read.parquet(f"{source_dir}/documents.parquet"))
