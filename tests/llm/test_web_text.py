"""Main text of pages: made-up sites whose frame only shows by comparison, odd markup, and the alignment of lines."""

import os
import random
import re
from html import unescape

import pytest

from ledgerloom.llm import web_text
from ledgerloom.llm.web_text import _common, extract_text, page_texts, text_blocks


def test_alignment_is_a_longest_common_subsequence():
    rng = random.Random(1)
    for _ in range(300):
        a, b = ([rng.randrange(5) for _ in range(rng.randrange(12))] for _ in range(2))
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
        found = [a[i] for i in sorted(_common(a, b))]
        rest = iter(b)
        assert len(found) == best[-1][-1] and all(x in rest for x in found)


def _words(rng, n):
    return " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))


@pytest.mark.parametrize("together", [20, 500])
def test_shared_lines_are_deleted(spark, monkeypatch, together):
    monkeypatch.setattr(web_text, "PAGES_TOGETHER", together)
    monkeypatch.setattr(web_text, "NEAREST", 40)
    rng = random.Random(2)
    frames = [[f"menu {k} {i}" for i in range(4)] for k in range(3)]
    rows, texts = [], {}
    for i in range(300):
        own = [_words(rng, 12) for _ in range(3)]
        texts[i] = "\n\n".join(own)
        top = "".join(f"<p>{t}</p>" for t in rng.choice(frames))
        rows.append((i, f"http://h{i % 2}.example/{rng.randrange(999)}?x", f"<body><div class=t1>{top}</div><div class=t2>" + "".join(f"<p>{t}" for t in own) + "</div>", "x"))
    rows += [(900, None, None, "x"), (901, "not a url", "", "x"), (902, "http://h2.example/", "plain &lt;b&gt; text", "x"), rows[5]]
    got = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string, host string")).collect()
    assert len(got) == len(rows)
    assert {r.page_id: r.main_text for r in got} == {**texts, 900: "", 901: "", 902: "plain <b> text"}
    assert {r.host for r in got} == {"", "h0.example", "h1.example", "h2.example"}
    assert extract_text(spark.createDataFrame([], "page_id long, url string, html string, main_text string")).count() == 0


@pytest.mark.parametrize("menu, own", [(6, 3), (2, 4), (12, 1)])
def test_menu_and_text_side_by_side(spark, menu, own):
    rng = random.Random(menu)
    texts = {i: [_words(rng, 9) for _ in range(own)] for i in range(60)}
    lines = {i: [f"menu line {k}" for k in range(menu)] + t + ["all rights reserved"] for i, t in texts.items()}
    rows = [(i, f"https://site.example/{i}", "<body>" + "".join(f"<p>{x}</p>" for x in ls)) for i, ls in lines.items()]
    # A copy of a page that differs in its last line is no reason to delete what both have.
    rows.append((99, "https://site.example/5b", rows[5][2] + "<p>one more line"))
    got = {r.page_id: r.main_text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: "\n\n".join(t) for i, t in texts.items()} | {99: "\n\n".join([*texts[5], "one more line"])}


def test_frame_inside_articles(spark):
    rng = random.Random(4)
    texts = {i: [_words(rng, 12) for _ in range(3)] for i in range(40)}
    for i in range(0, 40, 5):
        texts[i][1] = "a sentence that several articles have"
    # Copies of an article stay whole, however many there are.
    texts |= {i: [*texts[1], _words(rng, 2)] for i in range(40, 100)}
    rows = [(i, f"https://news.example/{i:03}", "<nav>menu</nav><article>" + "".join(f"<p>{x}</p>" for x in [*t, "Tell a friend"]) + "</article>") for i, t in texts.items()]
    got = {r.page_id: r.main_text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: "\n\n".join(t) for i, t in texts.items()}


def _text(page):
    return "\n\n".join(text_blocks(page)[0])


def test_markup():
    page = """<html><head><title>no</title></head><body><header><h1>Site</h1></header><article><h1>A &amp; B</h1><p>One<br>two <b>th</b>ree
      <script>var t = "</p>";</script><!-- x > y --><ul><li>item</li></ul><div class="user-comments"><p>first!</p></div><form>mail</form></article><p>after"""
    assert _text(page) == "A & B\n\nOne two three\n\nitem"
    assert _text("<p title='a>b'>x<p>y < z") == "x\n\ny < z"
    assert _text("<" * 50_000 + "<div>" * 3000 + "x").endswith("x")


def test_names_never_empty_an_article():
    for page in ('<body class="home no-sidebar"><article>text</article>', '<article id="social-history">text</article>', '<div class="with-menu"><main>text</main></div>',
                 '<div id="sidebar"><article>text</article></div>', '<article class="post related"><header><p>text</p></header></article>'):
        assert _text(page) == "text"
    assert _text('<header>Site</header><p>text<div class="ad-slot-3">buy</div><div id="cookie-notice">ok?</div><div class="comments"><article>first!</article></div>') == "text"


def test_articles_of_the_pages_table(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    rows = page_texts(spark, folder).collect()
    assert len(rows) == len(pages)
    for r in rows:
        inner = re.search("<article>(.*)</article>", pages[r.page_id], re.S)[1]
        cut = [unescape(re.sub("<[^>]*>", " ", b)) for b in re.split("</?(?:p|h1)>", inner)]
        assert r.text == "\n\n".join(t for t in (" ".join(b.split()) for b in cut) if t) and r.n_chars == len(r.text)
