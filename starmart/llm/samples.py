"""Bounded samples of labelled documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.storage import stored

#: Expected rows of one label in a bucket. Spark cuts rows before a shuffle for limits of up to 1000.
PER_BUCKET, MOST_PER_BUCKET = 500, 1000


def labelled_sample(texts: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """doc_id, text and the label of at most ``most`` documents of each label, chosen by a hash of doc_id.

    ``texts`` has doc_id and text, ``labels`` has doc_id and the label; null
    labels are ignored. Ids are ranked first within hash buckets of their
    label, so no task ranks a whole label, and every task passes on a bounded
    number. The chosen ids, ``most`` for each label, are broadcast to fetch
    their texts. The sample is stored, so later steps don't draw it again.
    """
    by_hash = [F.xxhash64("doc_id"), F.col("doc_id")]
    ids = labels.select("doc_id", label).where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
    ids = ids.withColumn("__bucket", F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(-(-most // PER_BUCKET))))
    few = ids.withColumn("__rank", F.row_number().over(Window.partitionBy(label, "__bucket").orderBy(*by_hash)))
    few = few.where(F.col("__rank") <= MOST_PER_BUCKET).select("doc_id", label)
    chosen = few.withColumn("__rank", F.row_number().over(Window.partitionBy(label).orderBy(*by_hash)))
    chosen = chosen.where(F.col("__rank") <= most).select("doc_id", label).distinct()
    return stored(texts.select("doc_id", F.col("text").cast("string")).join(F.broadcast(chosen), "doc_id"), "labelled")
