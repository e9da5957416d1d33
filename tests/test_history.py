"""Account history, statements, breaches, history features and shared identities."""

import datetime as dt

import pytest
from oracle import assert_same, duck

from ledgerloom.operators.earlier import with_earlier
from ledgerloom.plans import history, history_sql, identities


@pytest.mark.parametrize("data", ["sf001", "odd"])
@pytest.mark.parametrize("name", ["dim_account_history", "account_statements", "control_breaches", "transaction_history_features"])
def test_history_job_matches_reference_sql(spark, request, data, name):
    d = request.getfixturevalue(data)
    assert_same(getattr(history, name)(spark, d), duck(d), getattr(history_sql, name.upper() + "_SQL"))


def test_a_busy_key_is_cut_into_pieces_and_put_together(spark):
    rows = [("busy", i, i % 7) for i in range(3000)] + [(None, i, 1) for i in range(40)] + [("b", 5, None), ("c", 1, 9)]
    df = spark.createDataFrame(rows, "k string, at long, v long").repartition(6)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = {(r.k, r.at): (r.total, r.least) for r in with_earlier(df, ["k"], ["at"], {"total": ("sum", "v"), "least": ("min", "at")}).collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    want, totals = {}, {}
    for k, at, v in sorted(rows, key=lambda r: (r[0] or "", r[1])):
        want[k, at] = totals.get(k, (None, None))
        total, least = want[k, at]
        totals[k] = (v if total is None else total + (v or 0), at if least is None else least)
    assert got == want


def test_current_rows_of_the_history_equal_the_dimension(spark, odd):
    from ledgerloom.plans.model import build_dim_account

    current = history.dim_account_history(spark, odd).where("is_current").drop("valid_to", "is_current").withColumnRenamed("valid_from", "updated_at")
    dimension = build_dim_account(spark, odd).select(*current.columns)
    assert current.exceptAll(dimension).count() == dimension.exceptAll(current).count() == 0


def test_identities_link_over_chains(spark):
    born = dt.date(1990, 1, 2)
    rows = [  # made-up people
        ("C5", " Ann@Mail.example ", "1", born), ("C2", "ann@mail.example", "+999 710 265 7506", born), ("C9", None, "07102657506", born),
        ("C9", "x@y.example", None, None), ("C1", "X@Y.EXAMPLE\t", "", born), ("C7", " ", "12345", born), ("C6", "", "12345", born),
        ("C8", None, "07102657506", dt.date(1991, 1, 2)), ("C7", " ", "12345", born)]
    df = spark.createDataFrame(rows, "customer_id string, email string, phone_number string, date_of_birth date")
    got = {r.customer_id: (r.person_id, r.group_size) for r in identities.identities_of(df).collect()}
    assert got == {**dict.fromkeys(["C1", "C2", "C5", "C9"], ("C1", 4)), "C6": ("C6", 1), "C7": ("C7", 1), "C8": ("C8", 1)}


def test_identities_of_all_customers(spark, odd):
    details, ids = {}, set()
    for c, email, phone, born in duck(odd).execute("SELECT customer_id, email, phone_number, date_of_birth FROM customers WHERE customer_id IS NOT NULL").fetchall():
        ids.add(c)
        digits = "".join(d for d in phone or "" if d in "0123456789")
        for detail in ((email or "").lower().strip(), (born, digits[-10:]) if born and len(digits) >= 10 else ""):
            if detail:
                details.setdefault(detail, set()).add(c)
    person, changed = {c: c for c in ids}, True
    while changed:
        changed = False
        for linked in details.values():
            low = min(person[c] for c in linked)
            for c in linked:
                changed |= person[c] != low
                person[c] = low
    sizes = list(person.values())
    got = {r.customer_id: (r.person_id, r.group_size) for r in identities.customer_identities(spark, odd).collect()}
    assert got == {c: (p, sizes.count(p)) for c, p in person.items()}
