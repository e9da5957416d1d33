"""Compare the amounts in each batch with all earlier ones, and raise an alarm when they have shifted.

With every batch a small quantile sketch of its amounts is stored per transaction type and currency.
Sketches of earlier batches merge into one, so a new batch is judged without reading theirs again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Size of a sketch; ranks read from it are off by less than 0.002.
SKETCH_SIZE = 2048
#: Amounts that stand for those of a batch when two are compared.
RANKS = 1000
#: Distance that never raises an alarm, and what chance adds to it in small batches.
TOLERATED, CHANCE = 0.1, 1.95

_GROUP = ("transaction_type", "currency_code")


def summarise_batches(fact: DataFrame) -> DataFrame:
    """(batch, transaction_type, currency_code, n, amounts) of fact rows with a ``batch``; amounts is their sketch."""
    return fact.groupBy("batch", *_GROUP).agg(
        F.count("amount").alias("n"), F.kll_sketch_agg_double(F.col("amount").cast("double"), SKETCH_SIZE).alias("amounts")).where("n > 0")


def judge_batches(summaries: DataFrame) -> DataFrame:
    """Each batch against all before it, from the stored ``summaries`` (rows of ``summarise_batches``).

    Returns (batch, transaction_type, currency_code, batch_rows, earlier_rows, distance, shifted) where an earlier
    batch has rows of the same type and currency. ``distance`` is off by less than 0.01. Later batches
    never change a batch's row.
    """
    earlier = Window.partitionBy(*_GROUP).orderBy("batch").rowsBetween(Window.unboundedPreceding, -1)
    compared = summaries.withColumns({
        "earlier_rows": F.sum("n").over(earlier), "earlier": F.kll_merge_agg_double("amounts", SKETCH_SIZE).over(earlier)}).where("earlier_rows > 0")
    # Each amount at an evenly spaced rank stands for as many of its batch's rows, so the shares up to an
    # amount follow from how many of either side lie below it.
    ranks = F.lit([(i + 0.5) / RANKS for i in range(RANKS)])
    side = lambda sketch, sign: F.transform(F.kll_sketch_get_quantile_double(sketch, ranks), lambda x: F.struct(x.alias("amount"), F.lit(sign).alias("sign")))
    keys = ["batch", *_GROUP, "n", "earlier_rows"]
    points = compared.select(*keys, F.explode(F.concat(side("amounts", 1), side("earlier", -1))).alias("p")).groupBy(*keys, "p.amount").agg(F.sum("p.sign").alias("more"))
    up_to = Window.partitionBy(*keys).orderBy("amount").rowsBetween(Window.unboundedPreceding, 0)
    apart = points.withColumn("apart", F.abs(F.sum("more").over(up_to)) / RANKS).groupBy(*keys).agg(F.max("apart").alias("distance"))
    limit = TOLERATED + CHANCE * F.sqrt(1 / F.col("batch_rows") + 1 / F.col("earlier_rows"))
    return apart.select("batch", *_GROUP, F.col("n").alias("batch_rows"), "earlier_rows", "distance").withColumn("shifted", F.col("distance") > limit)
