"""Pattern spans against plain regular expressions; learnt spans on disguised values. All values are made up for the tests."""

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerloom.llm.personal_data import KINDS, N_FEATURES, find, fit, pattern_spans, personal_data, redact, train

PLAIN = (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]")


def valid(kind, value):
    digits = re.sub("[^0-9]", "", value)
    if kind == 1:
        return all(int(p) <= 255 for p in value.split("."))
    if kind == 2:
        total = sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(digits[::-1]))
        return 13 <= len(digits) <= 19 and total % 10 == 0
    return kind == 0 or 9 <= len(digits) <= 15


def plain_spans(text):
    return [(k, *m.span()) for k, p in enumerate(PLAIN) for m in re.finditer(p, text) if valid(k, m[0])]


@settings(max_examples=600, deadline=None)
@given(st.lists(st.sampled_from([
    "a", ".", "@", "b.c", "_", "-", " ", "+", "(", ")", "1", "23", "256", "0007", "é", "\n", "4111111111111111", "4111 1111 1111 1111",
    "555-0100", "x@y.zz", "10.0.0.1", "%"]), max_size=14).map("".join))
def test_patterns(text):
    assert pattern_spans(text) == plain_spans(text)


@pytest.mark.parametrize("text", ["a" * 300_000, "1" * 300_000, "+1" * 50_000, "@" * 100_000, "1." * 50_000, "a@" * 50_000, "1 " * 20_000])
def test_long_odd_texts_end(text):
    find(text, np.full((4, N_FEATURES), -1.0))


def rows():
    out = []
    for i in range(120):
        out += [f"call +1 ({200 + i}) 555-{1000 + i} today", f"write to ann.{i}@mail{i % 9}.example.com now", f"host 10.{i}.3.{i + 7} is up",
                f"order {7000000000000000 + 7919 * i} was sent", f"in {1900 + i} there were {i}{i} of them, 12345{i}", f"pay 4111 1111 1111 1111 or {i}"]
    return out


def test_learnt_spans_add_to_the_patterns():
    weights = fit(rows())
    for text, kind, value in (("ring (212) 555-0199 please", 3, "(212) 555-0199"), ("ask joe at mail dot example dot com ok", 0, "joe at mail dot example dot com")):
        assert [(s["kind"], text[s["start"] : s["end"]], s["base"]) for s in find(text, weights)] == [(kind, value, False)]
    for text in ("order 7000000000000001 was sent", "look at that dot over there", "from 1914 to 1918"):
        assert find(text, weights) == []


def test_columns(spark):
    texts = [*rows(), None, "", "é +1 (200) 555-1000, ann@x.yy"]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, kind string")
    weights = train(df)
    got = df.select("text", personal_data(df.text, weights).alias("s"), redact(df.text, weights).alias("r")).collect()
    for r in got:
        assert [(s.kind, s.start, s.end) for s in r.s if s.base] == plain_spans(r.text or "")
    assert [r.r for r in got[-3:]] == [None, "", "é [PHONE], [EMAIL]"]
    assert KINDS[0] == "email" and not train(df.limit(0)).any()


@pytest.mark.parametrize("value", ["jane (AT) example.com", "jane at example.com", "jane [At] mail.example.org", "jane AT example DOT com"])
def test_spelled_out_addresses_need_no_other_word(value):
    text = f"write to {value} today"
    assert [(s["kind"], text[s["start"] : s["end"]]) for s in find(text, fit(rows()))] == [(0, value)]
