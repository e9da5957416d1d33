"""People who registered more than once, told by shared contact details."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.columns import unicode_strip
from ledgerloom.operators.graph import connected_components
from ledgerloom.sources.tables import Sources

PHONE_DIGITS = 10


def identities_of(customers: DataFrame) -> DataFrame:
    """(customer_id, person_id, group_size): customers linked by an email, or by a birth date and phone number.

    All stored versions count, and links carry over chains. Emails are compared in lower case and
    phone numbers by their last ten digits. Each customer is linked to the first one with the same
    detail, never to all of them.
    """
    known = customers.where(F.col("customer_id").isNotNull())
    email = unicode_strip(F.lower("email"))
    digits = F.regexp_replace("phone_number", "[^0-9]", "")
    phone = F.when(F.length(digits) >= PHONE_DIGITS, F.concat_ws(" ", F.lit("phone"), F.col("date_of_birth").cast("string"), F.right(digits, F.lit(PHONE_DIGITS))))
    details = known.select("customer_id", F.explode(F.filter(F.array(
        F.when(email != "", F.concat(F.lit("email "), email)), F.when(F.col("date_of_birth").isNotNull(), phone)),
        lambda d: d.isNotNull())).alias("detail")).distinct()
    first = details.groupBy("detail").agg(F.min("customer_id").alias("first_id"))
    links = details.join(first, "detail").where(F.col("customer_id") != F.col("first_id"))
    groups = connected_components(links.select(F.col("customer_id").alias("src"), F.col("first_id").alias("dst")))
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    people = groups.join(sizes, "component").select(F.col("node").alias("customer_id"), F.col("component").alias("person_id"), "size")
    return known.select("customer_id").distinct().join(people, "customer_id", "left").select(
        "customer_id", F.coalesce("person_id", "customer_id").alias("person_id"), F.coalesce("size", F.lit(1)).cast("bigint").alias("group_size"))


def customer_identities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of customer ids that share contact details, directly or through others."""
    return identities_of(Sources(spark, source_dir).customers)
