"""Main text of web pages, told from the site's frame by comparing pages with close URLs.

Pages of a host are put in order of URL path. Each is aligned, line by line, with the nearest pages
that share a line with it; the longest common subsequence of lines is frame, and the page's own copies of
those lines are deleted. As menus vary from page to page, further partners are taken until every line
that occurs elsewhere was compared. Copies of a page are no partners: they share its rare lines, while a
frame consists of lines that many of the host's pages have.

Elements that say what they are settle the rest: forms, scripts, menus, comments, notices and the like are none
of the text even if unique. Lines in an article or main element are compared in the same way, but texts may share
a sentence: there only lines that most of the host's pages have are frame, such as an unnamed appeal to subscribe.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.operators.busy_keys import PIECE, BusyKeys

#: Pages before and after a page, in URL order, among which partners are sought.
NEAREST = 200
#: Share of a window's pages that makes a line common, and share of a page's other text that makes another page its copy.
COMMON, COPY = 1 / 3, 0.6
#: Share of a window's pages, and how many at least, that must have a line of an article for it to be frame.
MOST, MOST_AT_LEAST = 1 / 2, 5
#: Pages of a host that stay together, however busy it is.
PAGES_TOGETHER = 500

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:"[^"]*"|'[^']*'|[^'">])*+)>|<[!?][^>]*>""", re.S)
_HIDDEN = {"script", "style", "noscript", "template", "head", "svg", "iframe", "object", "select", "button", "textarea", "canvas"}
_HIDDEN_END = {t: re.compile(rf"</{t}\s*>", re.I) for t in ("script", "style", "textarea")}
_ELEMENTS = {"article", "main", "section", "div", "nav", "aside", "header", "footer", "form", "ul", "ol", "dl", "table", "figure", "dialog", "body"} | _HIDDEN
_INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
_OTHER = {"nav", "aside", "footer", "form", "dialog"} | _HIDDEN
_NAMES = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: A name tells what an element is by its last word, as in user-comments, or by the first of a box, as in ad-slot.
_OTHER_NAMES = re.compile(
    r"(?:^|\s)(?!(?:no|not|has|with|without|hide|show)[_-])(?:[^\s_-]+[_-]+)*?(?:ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|replies|cookies?|consent|notice|"
    r"popup|modal|promo|promotion|sponsored|sidebar|menu|nav|navbar|navigation|newsletter|subscribe|share|sharing|related|footer|masthead|login|search)"
    r"(?:[_-]+(?:bar|box|slot|area|wrapper|container|section|list|links|block|unit|form|[0-9]+))*(?=$|\s)", re.I)
_SPACE = re.compile(r"\s+")


def blocks(page: str) -> Iterator[tuple[str, bool, bool, bool]]:
    """(text, main, other, named) of the blocks of text of a page, in order.

    ``main`` marks blocks in an article or main element, ``other`` those in elements that hold no main
    text, and ``named`` those in elements whose class, id or role says so.
    """
    stack: list[tuple[str, bool, bool, bool]] = [("", False, False, False)]
    parts: list[str] = []

    def flush():
        text = _SPACE.sub(" ", html.unescape("".join(parts))).strip()
        parts.clear()
        if text:
            yield text, *stack[-1][1:]

    at = 0
    while True:
        m = _TAG.search(page, at)
        if not stack[-1][0] in _HIDDEN:
            parts.append(page[at : m.start() if m else len(page)])
        if not m:
            break
        at, tag = m.end(), (m[2] or "").lower()
        if not tag:
            continue
        if tag in _INLINE:
            if tag == "br":
                parts.append(" ")
            continue
        yield from flush()
        if m[1]:
            if any(s[0] == tag for s in stack):
                while stack.pop()[0] != tag:
                    pass
        elif tag in _ELEMENTS and not m[3].endswith("/"):
            if tag in _HIDDEN_END:  # its content is no markup
                end = _HIDDEN_END[tag].search(page, at)
                at = end.end() if end else len(page)
                continue
            if tag == "body":
                stack = stack[:1]
            names = " ".join("".join(n) for n in _NAMES.findall(m[3]))
            _, main, other, named = stack[-1]
            # The header of an article has its title; that of the page is frame.
            stack.append((tag, main or tag in ("article", "main"), other or tag in _OTHER or (tag == "header" and not main),
                          named or (tag != "body" and bool(_OTHER_NAMES.search(names)))))
    yield from flush()


def text_blocks(page: str | None) -> tuple[list[str], bool]:
    """Blocks that may be main text, and whether the page marks them as such.

    Where a page marks its article, what lies around it is no part of it. Names never empty a page: if they
    leave nothing, its article counts in spite of them.
    """
    found = [b for b in blocks(page or "") if not b[2]]
    for kept, marked in (([b for b in found if b[1] and not b[3]], True), ([b for b in found if not b[3]], False),
                         ([b for b in found if b[1]], True), (found, False)):
        if kept:
            return [b[0] for b in kept], marked
    return [], False


def _hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode("utf-8", "replace")) - 2**63


def _common(a: list[int], b: list[int]) -> set[int]:
    """Places in ``a`` of a longest common subsequence of both lists."""
    start = 0
    while start < min(len(a), len(b)) and a[start] == b[start]:
        start += 1
    found, seen = set(range(start)), set(b[start:])
    rows = [i for i in range(start, len(a)) if a[i] in seen]
    own = set(a[start:])
    other = np.array([x for x in b[start:] if x in own], np.int64)
    if not rows:
        return found
    # One row of lengths per line that both have; the steps back are read from where lengths rise.
    lengths = [np.zeros(len(other) + 1, np.int32)]
    for i in rows:
        last = lengths[-1]
        lengths.append(np.maximum.accumulate(np.r_[0, np.maximum(last[1:], (last[:-1] + 1) * (other == a[i]))]).astype(np.int32))
    j = len(other)
    for k in range(len(rows), 0, -1):
        if lengths[k][j] > lengths[k - 1][j]:
            while lengths[k][j - 1] == lengths[k][j]:
                j -= 1
            found.add(rows[k - 1])
            j -= 1
    return found


def frame_lines(pages: list[tuple[list[int], list[int], bool]], wanted: range) -> list[set[int]]:
    """Places of the frame's lines in each of the ``wanted`` pages, among neighbours (line hashes, line sizes, marked) in URL order."""
    first: dict[tuple[int, ...], int] = {}
    own = [first.setdefault(tuple(lines), i) == i for i, (lines, _, _) in enumerate(pages)]  # equal pages count once
    distinct = [set(lines) for lines, _, _ in pages]
    holders = Counter(h for i, there in enumerate(distinct) if own[i] for h in there)
    least, most = max(3, COMMON * sum(own)), max(MOST_AT_LEAST, MOST * sum(own))
    out = []
    for i in wanted:
        lines, sizes, marked = pages[i]
        shared: set[int] = set()
        out.append(shared)
        own_page = first[tuple(lines)]
        # An article has little frame, so all of it tells whether another page is its copy.
        rare = {k: n for k, n in zip(lines, sizes) if marked or holders[k] < least}
        suspect = {h for h in lines if holders[h] >= (most if marked else 2)}
        left = set(suspect)
        # The nearest page that has a line which was not compared yet is the next partner.
        for partner in (j for away in range(1, len(pages)) for j in (i - away, i + away) if 0 <= j < len(pages)):
            if not left:
                break
            there = distinct[partner]
            if not own[partner] or partner == own_page or left.isdisjoint(there):
                continue
            if rare and sum(n for h, n in rare.items() if h in there) > COPY * sum(rare.values()):
                continue
            shared |= {k for k in _common(lines, pages[partner][0]) if lines[k] in suspect}
            left -= there
    return out


def _main_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(page, main_text) from (page, host, lines, marked), where a host's pages follow each other in URL order."""
    host, waiting, known, done = None, [], [], 0

    def finish(last: bool) -> Iterator[pa.RecordBatch]:
        """Decide the pages that have all their neighbours, or all that are left of a host."""
        nonlocal waiting, known, done
        end = len(known) if last else len(known) - NEAREST
        texts = []
        for (lines, _), frame in zip(waiting[: end - done], frame_lines(known, range(done, end))):
            texts.append("\n\n".join(t for k, t in enumerate(lines) if k not in frame))
        if texts:
            yield pa.record_batch([pa.concat_arrays([page for _, page in waiting[: end - done]]), pa.array(texts, pa.string())], ["page", "main_text"])
        waiting = waiting[end - done :]
        drop = max(0, end - NEAREST)
        known, done = known[drop:], end - drop

    for batch in batches:
        pages = batch.column(0)
        for k, (name, lines, marked) in enumerate(zip(*(c.to_pylist() for c in batch.columns[1:]))):
            if name != host:
                yield from finish(True)
                host, waiting, known, done = name, [], [], 0
            waiting.append((lines, pages.slice(k, 1)))
            known.append(([_hash(t) for t in lines], [len(t) for t in lines], marked))
            if len(known) - done >= 3 * NEAREST:
                yield from finish(False)
    yield from finish(True)


def extract_text(pages: DataFrame) -> DataFrame:
    """``pages`` (url, html and any others) with html replaced by the columns host and main_text; texts are never null.

    Null and empty pages have an empty text; pages without a URL count as one host. Columns that are called
    host or main_text already are replaced, and repeated rows each return a row.
    """

    @F.arrow_udf("struct<lines array<string>, marked boolean>")
    def outline(texts: pa.Array) -> pa.Array:
        rows = [dict(zip(("lines", "marked"), text_blocks(t.as_py()))) for t in texts]
        return pa.array(rows, pa.struct([("lines", pa.list_(pa.string())), ("marked", pa.bool_())]))

    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    host = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))
    path = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)", 1)
    others = [F.col(c) for c in pages.columns if c not in ("html", "host", "main_text")]
    keyed = pages.select(F.struct(*others, host.alias("host")).alias("page"), host.alias("host"), path.alias("path"), F.col("html").cast("string").alias("html"))
    # A busy host's pages are dealt over several groups, each of them in URL order.
    dealt = BusyKeys(keyed.select("host"), "host", least=PAGES_TOGETHER).deal(keyed, F.col("host"))
    outlined = dealt.select("page", "host", PIECE, "path", outline("html").alias("o"))
    order = ["host", PIECE, "path", F.xxhash64("o")]
    ordered = outlined.repartition("host", PIECE).sortWithinPartitions(*order)
    made = ordered.select("page", F.concat_ws("/", "host", PIECE).alias("group"), "o.lines", "o.marked").mapInArrow(
        _main_texts, T.StructType([outlined.schema["page"], T.StructField("main_text", T.StringType())]))
    return made.select("page.*", "main_text")


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every row of the ``pages`` table."""
    pages = spark.read.parquet(f"{source_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_text(pages).select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))
