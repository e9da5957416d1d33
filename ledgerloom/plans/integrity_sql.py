"""Expected-result SQL (DuckDB dialect) for the integrity checks and change audits.

The statements are assembled from the declared rule lists (widths, required columns,
enumerations, bounds, references); the SQL for each rule is written out independently of
the Spark jobs.
"""

from __future__ import annotations

from ledgerloom import schemas as C

_KEYS = C.PRIMARY_KEYS


def _u(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


def _types_parts() -> list[str]:
    parts = []
    for t in C.SOURCE_TABLES:
        for col, n in C.TEXT_WIDTHS.get(t, {}).items():
            parts.append(f"SELECT '{t}' AS table_name, '{col}' AS column_name, {_KEYS[t]} AS row_key, "
                         f"CAST({col} AS VARCHAR) AS value FROM {t} WHERE length({col}) > {n}")
        for col, n in C.FIXED_WIDTHS.get(t, {}).items():
            parts.append(f"SELECT '{t}', '{col}', {_KEYS[t]}, CAST({col} AS VARCHAR) FROM {t} "
                         f"WHERE length(rtrim({col}, ' ')) > {n}")
    return parts


CHECK_TYPES_SQL = _u(_types_parts())

CHECK_NOT_NULL_SQL = _u([
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count FROM {t}"
    for t in C.SOURCE_TABLES for c in C.required_columns(t)
])

CHECK_PRIMARY_KEY_SQL = _u([
    f"SELECT '{t}' AS table_name, CAST({_KEYS[t]} AS VARCHAR) AS key_value, count(*) AS occurrences FROM {t} "
    f"GROUP BY {_KEYS[t]} HAVING count(*) >= 2 OR {_KEYS[t]} IS NULL"
    for t in C.SOURCE_TABLES
])

CHECK_UNIQUE_SQL = _u([
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS value, count(*) AS occurrences FROM {t} "
    f"WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) >= 2"
    for t, c in C.UNIQUE_COLUMNS
])

CHECK_FOREIGN_KEY_SQL = _u([
    f"SELECT '{ct}' AS child_table, '{cc}' AS child_column, {cc} AS value, count(*) AS orphan_rows FROM {ct} "
    f"WHERE {cc} IS NOT NULL AND {cc} NOT IN (SELECT {pc} FROM {pt} WHERE {pc} IS NOT NULL) GROUP BY {cc}"
    for ct, cc, pt, pc in C.FOREIGN_KEYS
])


def _in(values) -> str:
    return ", ".join(f"'{v}'" for v in values)


CHECK_DOMAIN_SQL = _u([
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS value, count(*) AS rows FROM {t} "
    f"WHERE {c} IS NOT NULL AND {c} NOT IN ({_in(vals)}) GROUP BY {c}"
    for t, c, vals in C.DOMAINS
])

CHECK_RANGE_SQL = _u([
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE NOT ({p})) AS violations FROM {t}"
    for t, c, p in C.RANGES
])

CHECK_TIME_ORDER_SQL = _u([
    f"SELECT '{t}' AS table_name, count(*) FILTER (WHERE updated_at < {s}) AS violations FROM {t}"
    for t, s in C.TIME_ORDER
])

CHECK_SELF_TRANSFER_SQL = """
SELECT transfer_id, source_account_id AS account_id FROM transfers
WHERE source_account_id = destination_account_id
"""

_APPLICABLE = _u([
    f"SELECT '{t}' AS table_name, '{r}' AS rule"
    for r, ts in {
        "check_types": C.SOURCE_TABLES, "check_not_null": C.SOURCE_TABLES,
        "check_primary_key": C.SOURCE_TABLES,
        "check_unique": ("customers", "accounts", "cards", "transactions"),
        "check_foreign_key": ("accounts", "cards", "transactions", "purchase", "cashout", "transfers"),
        "check_domain": ("accounts", "cards", "transactions", "cashout", "transfers"),
        "check_range": ("customers", "accounts", "cards", "transactions", "cashout"),
        "check_time_order": ("customers", "accounts", "cards", "transactions"),
        "check_self_transfer": ("transfers",),
    }.items() for t in ts
])

RULE_VIOLATION_SUMMARY_SQL = f"""
WITH m AS (
  SELECT table_name, 'check_types' AS rule, count(*) AS v FROM ({CHECK_TYPES_SQL}) GROUP BY 1
  UNION ALL SELECT table_name, 'check_not_null', sum(null_count) FROM ({CHECK_NOT_NULL_SQL}) GROUP BY 1
  UNION ALL SELECT table_name, 'check_primary_key', sum(occurrences) FROM ({CHECK_PRIMARY_KEY_SQL}) GROUP BY 1
  UNION ALL SELECT table_name, 'check_unique', sum(occurrences) FROM ({CHECK_UNIQUE_SQL}) GROUP BY 1
  UNION ALL SELECT child_table, 'check_foreign_key', sum(orphan_rows) FROM ({CHECK_FOREIGN_KEY_SQL}) GROUP BY 1
  UNION ALL SELECT table_name, 'check_domain', sum(rows) FROM ({CHECK_DOMAIN_SQL}) GROUP BY 1
  UNION ALL SELECT table_name, 'check_range', sum(violations) FROM ({CHECK_RANGE_SQL}) GROUP BY 1
  UNION ALL SELECT table_name, 'check_time_order', sum(violations) FROM ({CHECK_TIME_ORDER_SQL}) GROUP BY 1
  UNION ALL SELECT 'transfers', 'check_self_transfer', count(*) FROM ({CHECK_SELF_TRANSFER_SQL}))
SELECT a.table_name, a.rule, CAST(coalesce(m.v, 0) AS BIGINT) AS violations, coalesce(m.v, 0) = 0 AS passed
FROM ({_APPLICABLE}) a LEFT JOIN m ON a.table_name = m.table_name AND a.rule = m.rule
"""


def reasons_expression(t: str) -> str:
    """List of the rules that a row of table ``t`` breaks."""
    conds = []
    for col, n in C.TEXT_WIDTHS.get(t, {}).items():
        conds.append(("check_types", f"length({col}) > {n}"))
    for col, n in C.FIXED_WIDTHS.get(t, {}).items():
        conds.append(("check_types", f"length(rtrim({col}, ' ')) > {n}"))
    for col in C.required_columns(t):
        conds.append(("check_not_null", f"{col} IS NULL"))
    for tt, col, vals in C.DOMAINS:
        if tt == t:
            conds.append(("check_domain", f"{col} IS NOT NULL AND {col} NOT IN ({_in(vals)})"))
    for tt, col, p in C.RANGES:
        if tt == t:
            conds.append(("check_range", f"NOT ({p})"))
    for tt, s in C.TIME_ORDER:
        if tt == t:
            conds.append(("check_time_order", f"updated_at < {s}"))
    if t == "transfers":
        conds.append(("check_self_transfer", "source_account_id = destination_account_id"))
    for ct, cc, pt, pc in C.FOREIGN_KEYS:
        if ct == t:
            conds.append(("check_foreign_key",
                          f"{cc} IS NOT NULL AND {cc} NOT IN (SELECT {pc} FROM {pt} WHERE {pc} IS NOT NULL)"))
    arr = ", ".join(f"CASE WHEN coalesce({c}, false) THEN '{n}' END" for n, c in conds)
    return f"list_sort(list_distinct(list_filter([{arr}], lambda x: x IS NOT NULL)))"


def _reasons_sql(t: str) -> str:
    return f"SELECT '{t}' AS table_name, {_KEYS[t]} AS row_key, {reasons_expression(t)} AS reasons FROM {t}"


QUARANTINE_BAD_ROWS_SQL = "SELECT * FROM (" + _u([_reasons_sql(t) for t in C.SOURCE_TABLES]) + ") WHERE len(reasons) > 0"


def _dedup_stats(t: str) -> str:
    k = _KEYS[t]
    return (f"SELECT '{t}' AS table_name, count(*) AS rows_in, count(DISTINCT {k}) AS rows_out, "
            f"count(*) FILTER (WHERE {k} IS NULL) AS null_keys FROM {t}")


SOURCE_DEDUPLICATE_SQL = _u([_dedup_stats(t) for t in C.SOURCE_TABLES])

FUTURE_DATED_CHANGE_AUDIT_SQL = _u([
    f"SELECT '{t}' AS table_name, {_KEYS[t]} AS row_key, updated_at FROM {t} "
    f"WHERE updated_at > TIMESTAMP '2026-03-01 00:00:00'"
    for t in ("customers", "accounts", "cards", "transactions")
])

STATUS_TRANSITION_HISTORY_SQL = """
WITH v AS (SELECT DISTINCT * FROM transactions WHERE transaction_id IS NOT NULL),
s AS (SELECT transaction_id, status,
             lag(status) OVER w AS from_status, row_number() OVER w AS n
      FROM v WINDOW w AS (PARTITION BY transaction_id ORDER BY updated_at ASC NULLS FIRST,
        account_id ASC NULLS FIRST, card_id ASC NULLS FIRST, reference_number ASC NULLS FIRST,
        transaction_type ASC NULLS FIRST, amount ASC NULLS FIRST, currency_code ASC NULLS FIRST,
        transaction_date ASC NULLS FIRST, status ASC NULLS FIRST, description ASC NULLS FIRST))
SELECT from_status, status AS to_status, count(*) AS steps, count(DISTINCT transaction_id) AS transactions
FROM s WHERE n > 1 GROUP BY ALL
"""

LATE_ARRIVAL_PROFILE_SQL = """
SELECT CAST(received_at AS DATE) AS received_day, count(*) AS received,
       count(*) FILTER (WHERE received_at > corrected_at + INTERVAL 24 HOUR) AS late,
       max(floor((epoch_us(received_at) - epoch_us(corrected_at)) / 1000000.0))::BIGINT AS max_delay_seconds
FROM (SELECT DISTINCT * FROM status_corrections) GROUP BY ALL
"""
