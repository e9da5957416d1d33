"""Judge web captures by URL lists as they stood when each capture was fetched.

A list is kept as dated changes: an entry is added to or removed from a category on a day. The
changes become validity intervals, which never overlap for one entry and category, and an as-of
join matches each capture with the entries that were active at its fetch time. So a capture meets
an entry once at most, however often the list changed.

An entry is a domain, which stands for its subdomains too, or a host with the start of a path
(``example.com/shop``), which stands for everything below it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

_URL = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]*)(?::[0-9]*)?([^?#]*)"


def validity_intervals(changes: DataFrame) -> DataFrame:
    """(entry, category, valid_from, valid_to) from ``changes`` (entry, category, changed_at, action).

    ``action`` is add or remove; others are ignored, as are changes without an entry or a time. Of
    several changes at one time a removal is the last. ``valid_to`` is exclusive, and null while
    the entry stands.
    """
    entry = F.regexp_replace(F.lower(F.trim(F.col("entry").cast("string"))), "/+$", "")
    known = changes.select(entry.alias("entry"), "category", F.col("changed_at").cast("timestamp").alias("valid_from"), "action").where(
        F.col("action").isin("add", "remove") & F.col("valid_from").isNotNull() & (F.col("entry") != ""))
    last = known.groupBy("entry", "category", "valid_from").agg(F.max("action").alias("action"))
    ordered = W.partitionBy("entry", "category").orderBy("valid_from")
    return last.withColumn("valid_to", F.lead("valid_from").over(ordered)).where("action = 'add'").drop("action")


def _keys(url: Column, labels: Column, segments: Column) -> Column:
    """The entries that would cover a URL: its domains of up to ``labels`` names, and paths of up to ``segments`` parts."""
    host = F.rtrim(F.lower(F.regexp_extract(url, _URL, 1)), F.lit("."))
    names = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.least(F.size(names), labels)), lambda n: F.array_join(F.slice(names, -n, n), "."))
    parts = F.filter(F.split(F.lower(F.regexp_extract(url, _URL, 2)), "/"), lambda p: p != "")
    depth = F.least(F.size(parts), segments)
    paths = F.when(depth > 0, F.transform(F.sequence(F.lit(1), depth), lambda n: F.concat(host, F.lit("/"), F.array_join(F.slice(parts, 1, n), "/"))))
    return F.when(host != "", F.concat(domains, F.coalesce(paths, F.array().cast("array<string>"))))


def judge_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """``captures`` (url, fetched_at and any others) with the column ``listed`` added, or replaced.

    ``listed`` is an array of (category, entry), sorted, of what was active at ``fetched_at``; it is
    empty where nothing was and where URL or time are missing. Every row returns once.
    """
    intervals = validity_intervals(changes)
    # How specific entries get bounds the keys of a capture, however long its URL.
    parts = F.size(F.split("entry", "/")) - 1
    deepest = intervals.agg(F.max(F.size(F.split(F.split_part("entry", F.lit("/"), F.lit(1)), r"\."))), F.max(parts)).first()
    labels, segments = (F.lit(n or 0) for n in deepest)
    own = captures.select(F.col("url").cast("string").alias("seen_url"), F.col("fetched_at").cast("timestamp").alias("seen_at")).dropna().distinct()
    keyed = own.select("seen_url", "seen_at", F.explode(F.array_distinct(_keys(F.col("seen_url"), F.greatest(labels, F.lit(1)), segments))).alias("key"))
    active = (keyed["key"] == intervals["entry"]) & (keyed["seen_at"] >= intervals["valid_from"]) & (
        intervals["valid_to"].isNull() | (keyed["seen_at"] < intervals["valid_to"]))
    verdicts = keyed.join(intervals, active).groupBy("seen_url", "seen_at").agg(
        F.array_sort(F.collect_set(F.struct(F.col("category").cast("string").alias("category"), "entry"))).alias("found"))
    joined = captures.join(verdicts, (captures["url"].cast("string") == verdicts["seen_url"]) & (captures["fetched_at"].cast("timestamp") == verdicts["seen_at"]), "left")
    return joined.select(*[captures[c] for c in captures.columns if c != "listed"], F.coalesce(verdicts["found"], F.array().cast("array<struct<category:string,entry:string>>")).alias("listed"))
