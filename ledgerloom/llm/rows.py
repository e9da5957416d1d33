"""Tell rows of documents apart by id and text, as ids may repeat or be missing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _text_key(docs: DataFrame) -> Column:
    return F.xxhash64(docs["text"].cast("string"))


def with_row_keys(docs: DataFrame) -> DataFrame:
    """(doc_id, text) of ``docs``, where doc_id is a struct of the id and a hash of the text; missing ids order last."""
    key = F.struct(docs["doc_id"].isNull().alias("missing"), docs["doc_id"].alias("id"), _text_key(docs).alias("text_key"))
    return docs.select(key.alias("doc_id"), docs["text"])


def _same(docs: DataFrame, keys: DataFrame) -> Column:
    return docs["doc_id"].eqNullSafe(keys["__key_id"]) & (_text_key(docs) == keys["__key_text"])


def _counted(keys: DataFrame) -> DataFrame:
    return keys.groupBy(F.col("doc_id.id").alias("__key_id"), F.col("doc_id.text_key").alias("__key_text")).agg(F.count(F.lit(1)).alias("__key_times"))


def keep_rows(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """One row of ``docs`` per value of ``keys`` (doc_id as in ``with_row_keys``, may repeat), with the columns of ``docs``.

    Only rows that repeat both id and text are brought together; of those an arbitrary one stays.
    """
    wanted = _counted(keys)
    joined = docs.join(wanted, _same(docs, wanted))
    once = joined.where("__key_times = 1").select(docs["*"])
    again = joined.where("__key_times > 1").select(docs["*"], "__key_text").dropDuplicates(["doc_id", "__key_text"])
    return once.union(again.drop("__key_text"))


def drop_rows(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose key is not in ``keys`` (doc_id as in ``with_row_keys``), with all their columns."""
    unwanted = _counted(keys)
    return docs.join(unwanted, _same(docs, unwanted), "left_anti")
