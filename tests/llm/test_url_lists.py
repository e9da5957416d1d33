"""Captures against dated URL lists, compared with replaying the list for every capture. Lists and captures are made up for the tests."""

import random
from datetime import datetime, timedelta
from urllib.parse import urlsplit

from ledgerloom.llm.url_lists import judge_captures

START = datetime(2024, 1, 1)


def replay(url, at, changes):
    """Entries standing at a time, by applying all changes up to it in order."""
    if not url or at is None:
        return []
    standing = set()
    for entry, category, when, action in sorted((c for c in changes if c[0] and c[2]), key=lambda c: (c[2], c[3])):
        if when <= at:
            (standing.add if action == "add" else standing.discard)((category, entry.lower().rstrip("/")))
    parts = urlsplit(url)
    host, path = (parts.hostname or "").rstrip("."), [p for p in parts.path.lower().split("/") if p]
    covers = lambda e: (host == e.split("/")[0] and path[: e.count("/")] == e.split("/")[1:]) if "/" in e else host == e or host.endswith("." + e)
    return sorted((c, e) for c, e in standing if covers(e))


def test_captures_meet_the_list_of_their_day(spark):
    rng = random.Random(6)
    entries = ["bad.example", "Shop.bad.example", "ok.example/ads", "ok.example/ads/old/", "example", "www.ok.example"]
    day = lambda: START + timedelta(days=rng.randrange(40))
    changes = [(rng.choice(entries), rng.choice("xy"), day(), rng.choice(["add", "add", "remove"])) for _ in range(90)]
    changes += [(None, "x", START, "add"), ("bad.example", "x", None, "add"), changes[0]]
    urls = ["http://bad.example/", "https://u:p@a.shop.bad.example:80/x?y", "http://ok.example/ads/old/1#z", "http://ok.example/adsense", "HTTP://WWW.OK.EXAMPLE/Ads",
            "http://other.test/ok.example/ads", "no url", "", None, "http://ok.example/" + "a/" * 20_000]
    rows = [(i, rng.choice(urls), rng.choice([day(), day() + timedelta(hours=5), None]), "e") for i in range(400)]
    rows.append(rows[0])
    captures = spark.createDataFrame(rows, "page_id long, url string, fetched_at timestamp, listed string")
    lists = spark.createDataFrame(changes, "entry string, category string, changed_at timestamp, action string")
    got = judge_captures(captures, lists).collect()
    assert sorted((r.page_id, [tuple(x) for x in r.listed]) for r in got) == sorted((i, replay(u, at, changes)) for i, u, at, _ in rows)
    assert all(r.listed == [] for r in judge_captures(captures, lists.limit(0)).collect())
    assert judge_captures(captures.limit(0), lists).count() == 0
