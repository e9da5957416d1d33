"""A copy of the warehouse for analysts, in which ids are pseudonyms and personal details are left out."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.plans.model import build_dim_account, build_dim_customer, build_fact_transactions
from ledgerloom.session import fresh_work_dir

#: Columns with ids, and the kind of id each holds; ids of one kind match across tables.
ID_KINDS = {
    "customer_id": "customer", "account_id": "account", "destination_account_id": "account",
    "card_id": "card", "transaction_id": "transaction", "reference_number": "reference",
}
#: Columns that name or describe a person or their account; the copy has none of them.
PERSONAL_COLUMNS = ("full_name", "email", "phone_number", "date_of_birth", "account_number")


def pseudonym(value: Column, kind: str, secret: bytes) -> Column:
    """HMAC-SHA-256 of an id and its kind, as 64 hex digits; null and empty ids stay.

    The secret stands in the query plan, so plans and event logs of the job are as secret as it is.
    """
    if len(secret) < 16:
        raise ValueError("the secret needs at least 16 bytes")
    # Longer secrets are hashed first, as the definition of HMAC asks.
    key = F.lit(secret) if len(secret) <= 64 else F.unhex(F.sha2(F.lit(secret), 256))
    key = F.rpad(F.hex(key), 128, "0")

    def padded(byte: int) -> Column:
        halves = [F.conv(F.substring(key, start, 8), 16, 10).cast("bigint").bitwiseXOR(F.lit(byte * 0x01010101)) for start in range(1, 129, 8)]
        return F.unhex(F.concat(*(F.lpad(F.hex(h), 8, "0") for h in halves)))

    message = F.concat(F.lit(f"{kind}:").cast("binary"), value.cast("binary"))
    inner = F.unhex(F.sha2(F.concat(padded(0x36), message), 256))
    return F.when(value == "", value).otherwise(F.sha2(F.concat(padded(0x5C), inner), 256))


def without_identities(table: DataFrame, secret: bytes) -> DataFrame:
    """A warehouse table with pseudonyms for ids, empty descriptions and no personal columns."""
    columns = []
    for c in table.columns:
        if c in ID_KINDS:
            columns.append(pseudonym(F.col(c), ID_KINDS[c], secret).alias(c))
        elif c == "description":
            columns.append(F.lit("").alias(c))
        elif c not in PERSONAL_COLUMNS:
            columns.append(F.col(c))
    return table.select(*columns)


def shareable_warehouse_copy(spark: SparkSession, source_dir: str, secret: bytes | None = None, out_dir: str | None = None) -> DataFrame:
    """Write both dimensions and the fact without identities to a new folder; returns the copied fact.

    The same secret gives the same pseudonyms in every run. Without one, a random secret is used and
    forgotten, so nobody can tell later which id a pseudonym stands for.
    """
    secret = secret or secrets.token_bytes(32)
    out = (out_dir or fresh_work_dir(spark, "shareable-warehouse")).rstrip("/")
    tables = {"dim_customer": build_dim_customer, "dim_account": build_dim_account, "fact_transactions": build_fact_transactions}
    for name, build in tables.items():
        without_identities(build(spark, source_dir), secret).write.parquet(f"{out}/{name}")
    return spark.read.parquet(f"{out}/fact_transactions")
