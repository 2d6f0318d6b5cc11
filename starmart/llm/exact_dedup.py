"""Exact deduplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest. A delivery of documents
is reduced to one row per distinct digest, compared with the index by a
sort-merge anti-join that reads the index without shuffling it, and what is
new is appended.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.storage import new_folder, stored

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def text_digest(text: Column) -> Column:
    """SHA-256 of the text with each run of ASCII white space as one space; null is empty."""
    one_spaced = F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), WHITE_SPACE, " ")
    return F.unhex(F.sha2(one_spaced, 256))


class DigestIndex:
    """Digests of all texts seen so far, each with the doc_id that was kept.

    ``path`` and ``buckets`` reopen an index in a later session; a new path
    starts an empty one. One writer at a time.
    """

    def __init__(self, spark: SparkSession, path: str | None = None, buckets: int = 64) -> None:
        self.spark = spark
        self.path = path or new_folder(spark, "digests")
        self.buckets = buckets
        self.table = f"digest_index_{uuid.uuid4().hex}"
        location = self.path.replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE {self.table} (digest BINARY, keep_id BIGINT, delivery STRING) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {int(buckets)} BUCKETS LOCATION '{location}'"
        )

    def rows(self) -> DataFrame:
        self.spark.catalog.refreshTable(self.table)
        return self.spark.table(self.table)

    def add(self, docs: DataFrame) -> DataFrame:
        """Deduplicate ``docs`` against the index and among themselves; append new texts.

        Returns one row per row of ``docs``: doc_id, keep_id (the document
        that stays for this text: the one indexed earlier, else the smallest
        doc_id here), group_size (rows of ``docs`` with this text), kept,
        and digest. Null and empty texts are equal. Rows without a doc_id
        are kept only if no other row has their text. Rows that repeat both
        doc_id and text are marked alike. Other columns are ignored.
        """
        marked = stored(docs.select(F.col("doc_id").cast("long"), text_digest(F.col("text")).alias("digest")), "marked")
        groups = stored(marked.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("group_size")), "groups")
        new = groups.hint("merge").join(self.rows(), "digest", "left_anti")
        delivery = uuid.uuid4().hex
        (
            new.select("digest", F.col("first_id").alias("keep_id"), F.lit(delivery).alias("delivery"))
            .repartition(self.buckets, "digest")
            .write.mode("append").format("parquet").bucketBy(self.buckets, "digest").sortBy("digest").saveAsTable(self.table)
        )
        kept = groups.select("digest", "group_size").hint("merge").join(self.rows(), "digest")
        first_here = (F.col("delivery") == delivery) & F.col("doc_id").eqNullSafe(F.col("keep_id"))
        return marked.join(kept, "digest").select("doc_id", "keep_id", "group_size", first_here.alias("kept"), "digest")


def drop_copies(docs: DataFrame, index: DigestIndex | None = None) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text is new to the index.

    Of equal texts the smallest doc_id stays, and of rows that repeat both
    doc_id and text, one. Without ``index``, an empty one is used.
    """
    found = (index or DigestIndex(docs.sparkSession)).add(docs).where("kept")

    def key(digest: Column) -> Column:
        return F.concat(F.hex(digest), F.lit(":"), F.coalesce(F.col("doc_id").cast("long").cast("string"), F.lit("")))

    kept = found.select(key(F.col("digest")).alias("__copy_key")).distinct()
    rows = docs.withColumn("__copy_key", key(text_digest(F.col("text"))))
    return rows.join(kept, "__copy_key").dropDuplicates(["__copy_key"]).select(*docs.columns)
