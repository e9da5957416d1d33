"""Validation queries and audits against the expected-result SQL, on clean and odd data."""

import pytest
from oracle import assert_same, duck

from ledgerloom.plans import validation, validation_sql

NAMES = [
    "table_row_counts", "type_distribution", "missing_subtype_rows", "subtype_consistency",
    "fee_exceeds_amount", "expired_cards", "null_card_profile", "cardless_by_channel",
    "expired_card_share", "card_expiry_schedule", "value_domain_profile", "subtype_exclusivity",
    "validation_summary", "reconcile_expected",
]
ORDERED = {"table_row_counts", "type_distribution", "null_card_profile", "missing_subtype_rows",
           "subtype_consistency"}


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_validation_matches_reference_sql(spark, request, data, name):
    d = request.getfixturevalue(data)
    job = getattr(validation, name)
    sql = getattr(validation_sql, name.upper() + "_SQL")
    assert_same(job(spark, d), duck(d), sql, ordered=name in ORDERED)


def test_missing_subtype_rows_always_three_rows(spark):
    from ledgerloom.sources.tables import Sources
    from ledgerloom.schemas import SOURCE_SCHEMAS

    empty = {t: spark.createDataFrame([], SOURCE_SCHEMAS[t]) for t in ("transactions", "purchase", "cashout", "transfers")}
    src = Sources(spark, "/nonexistent").override(**empty)
    rows = validation.missing_subtype_rows_of(src).collect()
    assert [r.missing for r in rows] == [0, 0, 0]
    assert len(validation.subtype_consistency_of(src).collect()) == 3
    assert {r.problem: r["count"] for r in validation.subtype_exclusivity_of(src).collect()} == {
        "missing": 0, "wrong_type": 0, "multiple": 0, "orphan_detail": 0}
