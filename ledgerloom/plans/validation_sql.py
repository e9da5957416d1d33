"""Expected-result SQL (DuckDB dialect) for the validation queries and audits."""

from __future__ import annotations

TABLE_ROW_COUNTS_SQL = """
SELECT * FROM (
  SELECT 'accounts' AS tbl, count(*) AS row_count FROM accounts UNION ALL
  SELECT 'cards', count(*) FROM cards UNION ALL
  SELECT 'cashout', count(*) FROM cashout UNION ALL
  SELECT 'customers', count(*) FROM customers UNION ALL
  SELECT 'purchase', count(*) FROM purchase UNION ALL
  SELECT 'transactions', count(*) FROM transactions UNION ALL
  SELECT 'transfers', count(*) FROM transfers) ORDER BY tbl
"""

TYPE_DISTRIBUTION_SQL = """
SELECT transaction_type, count(*) AS row_count FROM transactions GROUP BY 1 ORDER BY 1
"""

MISSING_SUBTYPE_ROWS_SQL = """
SELECT 'PURCHASE txn missing subtype row' AS check_name,
       count(*) FILTER (WHERE transaction_type = 'PURCHASE' AND NOT EXISTS
         (SELECT 1 FROM purchase p WHERE p.purchase_id = t.reference_number)) AS missing FROM transactions t
UNION ALL
SELECT 'CASHOUT txn missing subtype row',
       count(*) FILTER (WHERE transaction_type = 'CASHOUT' AND NOT EXISTS
         (SELECT 1 FROM cashout c WHERE c.cashout_id = t.reference_number)) FROM transactions t
UNION ALL
SELECT 'TRANSFER txn missing subtype row',
       count(*) FILTER (WHERE transaction_type = 'TRANSFER' AND NOT EXISTS
         (SELECT 1 FROM transfers x WHERE x.transfer_id = t.reference_number)) FROM transactions t
"""

# Each detail row carries the value it should share with its parent; all three kinds meet the parents in one join.
SUBTYPE_CONSISTENCY_SQL = """
WITH claims AS (
  SELECT 1 AS nr, 'purchase.card_id <> txn.card_id' AS check_name, purchase_id AS ref, card_id AS claimed FROM purchase UNION ALL
  SELECT 2, 'cashout.account_id <> txn.account_id', cashout_id, account_id FROM cashout UNION ALL
  SELECT 3, 'transfers.source <> txn.account_id', transfer_id, source_account_id FROM transfers)
SELECT check_name, count_if(transaction_type IS NOT NULL AND claimed IS DISTINCT FROM if(nr = 1, card_id, account_id)) AS mismatches
FROM claims LEFT JOIN transactions ON reference_number = ref GROUP BY nr, check_name ORDER BY nr
"""

FEE_EXCEEDS_AMOUNT_SQL = """
SELECT count(*) FILTER (WHERE fee_amount > cashout_amount) AS fee_exceeds_amount FROM cashout
"""

EXPIRED_CARDS_SQL = """
SELECT count(*) FILTER (WHERE expiry_year < 2026 OR (expiry_year = 2026 AND expiry_month < 7)) AS expired_cards
FROM cards
"""

NULL_CARD_PROFILE_SQL = """
SELECT transaction_type, count(*) FILTER (WHERE card_id IS NULL) AS null_card_id
FROM transactions GROUP BY 1 ORDER BY 1
"""

CARDLESS_BY_CHANNEL_SQL = """
SELECT t.transaction_type, c.cashout_channel, count(*) AS n,
       count(*) FILTER (WHERE t.card_id IS NULL) AS null_cards
FROM transactions t
LEFT JOIN (SELECT DISTINCT * FROM cashout) c ON c.cashout_id = t.reference_number
GROUP BY ALL
"""

_CARD_UNITS = """
(SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY card_id ORDER BY
   account_id DESC NULLS LAST, card_number DESC NULLS LAST, card_type DESC NULLS LAST,
   expiry_month DESC NULLS LAST, expiry_year DESC NULLS LAST, cvv_hash DESC NULLS LAST,
   status DESC NULLS LAST, issued_at DESC NULLS LAST, updated_at DESC NULLS LAST) AS rn
 FROM cards WHERE card_id IS NOT NULL) WHERE rn = 1)
"""

EXPIRED_CARD_SHARE_SQL = f"""
SELECT count(*) FILTER (WHERE expiry_year < 2026 OR (expiry_year = 2026 AND expiry_month < 7)) AS expired,
       count(*) AS total,
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE expiry_year < 2026 OR
            (expiry_year = 2026 AND expiry_month < 7)))::DOUBLE / count(*) END AS share
FROM {_CARD_UNITS}
"""

CARD_EXPIRY_SCHEDULE_SQL = f"""
SELECT expiry_year, expiry_month, count(*) AS cards,
       count(*) FILTER (WHERE status = 'ACTIVE') AS active_cards
FROM {_CARD_UNITS} GROUP BY ALL
"""

VALUE_DOMAIN_PROFILE_SQL = """
SELECT 'accounts' AS table_name, 'account_type' AS column_name, account_type AS value, count(*) AS n FROM accounts GROUP BY 3
UNION ALL SELECT 'accounts', 'status', status, count(*) FROM accounts GROUP BY 3
UNION ALL SELECT 'accounts', 'currency_code', currency_code, count(*) FROM accounts GROUP BY 3
UNION ALL SELECT 'cards', 'card_type', card_type, count(*) FROM cards GROUP BY 3
UNION ALL SELECT 'cards', 'status', status, count(*) FROM cards GROUP BY 3
UNION ALL SELECT 'transactions', 'transaction_type', transaction_type, count(*) FROM transactions GROUP BY 3
UNION ALL SELECT 'transactions', 'status', status, count(*) FROM transactions GROUP BY 3
UNION ALL SELECT 'transactions', 'currency_code', currency_code, count(*) FROM transactions GROUP BY 3
UNION ALL SELECT 'purchase', 'merchant_category', merchant_category, count(*) FROM purchase GROUP BY 3
UNION ALL SELECT 'purchase', 'merchant_country', merchant_country, count(*) FROM purchase GROUP BY 3
UNION ALL SELECT 'cashout', 'cashout_channel', cashout_channel, count(*) FROM cashout GROUP BY 3
UNION ALL SELECT 'cashout', 'fee_currency', fee_currency, count(*) FROM cashout GROUP BY 3
UNION ALL SELECT 'cashout', 'cashout_currency', cashout_currency, count(*) FROM cashout GROUP BY 3
"""

SUBTYPE_EXCLUSIVITY_SQL = """
WITH units AS (SELECT DISTINCT reference_number AS ref, transaction_type FROM transactions
               WHERE reference_number IS NOT NULL),
d AS (SELECT DISTINCT purchase_id AS ref, 'PURCHASE' AS dtype FROM purchase
      UNION SELECT DISTINCT cashout_id, 'CASHOUT' FROM cashout
      UNION SELECT DISTINCT transfer_id, 'TRANSFER' FROM transfers),
u AS (SELECT units.ref, units.transaction_type,
             (SELECT count(*) FROM d WHERE d.ref = units.ref) AS n_details,
             (SELECT count(*) FROM d WHERE d.ref = units.ref AND d.dtype = units.transaction_type) AS own
      FROM units)
SELECT 'missing' AS problem, count(*) FILTER (WHERE transaction_type IN ('PURCHASE','CASHOUT','TRANSFER') AND own = 0) AS count FROM u
UNION ALL SELECT 'wrong_type', count(*) FILTER (WHERE n_details - own > 0) FROM u
UNION ALL SELECT 'multiple', count(*) FILTER (WHERE n_details >= 2) FROM u
UNION ALL SELECT 'orphan_detail', count(*) FROM d WHERE d.ref IS NOT NULL AND d.ref NOT IN (SELECT ref FROM units)
"""

VALIDATION_SUMMARY_SQL = f"""
SELECT 'row_count' AS check_name, tbl AS item, row_count AS value FROM ({TABLE_ROW_COUNTS_SQL})
UNION ALL SELECT 'type_count', transaction_type, row_count FROM ({TYPE_DISTRIBUTION_SQL})
UNION ALL SELECT 'missing_subtype', check_name, missing FROM ({MISSING_SUBTYPE_ROWS_SQL})
UNION ALL SELECT 'subtype_mismatch', check_name, mismatches FROM ({SUBTYPE_CONSISTENCY_SQL})
UNION ALL SELECT 'fee_exceeds_amount', '', fee_exceeds_amount FROM ({FEE_EXCEEDS_AMOUNT_SQL})
UNION ALL SELECT 'expired_cards', '', expired_cards FROM ({EXPIRED_CARDS_SQL})
UNION ALL SELECT 'null_card_id', transaction_type, null_card_id FROM ({NULL_CARD_PROFILE_SQL})
"""

RECONCILE_EXPECTED_SQL = f"""
WITH e(check_name, item, expected) AS (VALUES
  ('row_count', 'customers', 10000), ('row_count', 'accounts', 11000), ('row_count', 'cards', 16000),
  ('row_count', 'transactions', 225000), ('row_count', 'purchase', 75000),
  ('row_count', 'cashout', 75000), ('row_count', 'transfers', 75000),
  ('type_count', 'PURCHASE', 75000), ('type_count', 'CASHOUT', 75000), ('type_count', 'TRANSFER', 75000),
  ('fee_exceeds_amount', '', 51), ('expired_cards', '', 2648),
  ('missing_subtype', 'PURCHASE txn missing subtype row', 0),
  ('missing_subtype', 'CASHOUT txn missing subtype row', 0),
  ('missing_subtype', 'TRANSFER txn missing subtype row', 0),
  ('subtype_mismatch', 'purchase.card_id <> txn.card_id', 0),
  ('subtype_mismatch', 'cashout.account_id <> txn.account_id', 0),
  ('subtype_mismatch', 'transfers.source <> txn.account_id', 0)),
a AS ({VALIDATION_SUMMARY_SQL})
SELECT coalesce(e.check_name, a.check_name) AS check_name,
       CASE WHEN e.check_name IS NOT NULL THEN e.item ELSE a.item END AS item,
       CAST(e.expected AS BIGINT) AS expected, a.value AS actual,
       coalesce(e.expected IS NOT NULL AND a.value IS NOT NULL AND e.expected = a.value, false) AS ok
FROM e FULL OUTER JOIN a ON e.check_name IS NOT DISTINCT FROM a.check_name
                       AND e.item IS NOT DISTINCT FROM a.item
"""
