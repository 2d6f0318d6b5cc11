"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import gc
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from starmart.sources.warehouse import storage_root


def new_folder(spark: SparkSession, label: str) -> str:
    """A path under ``spark.checkpoint.dir`` that no other run uses."""
    return f"{storage_root(spark)}/starmart-llm/{label}-{uuid.uuid4().hex}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet and return the written rows.

    This cuts the lineage: after losing an executor, Spark reads the table
    again instead of repeating the work before it.
    """
    path = new_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def documents(spark: SparkSession, directory: str) -> DataFrame:
    return spark.read.parquet(f"{directory.rstrip('/')}/documents.parquet")


def free_shuffle_files(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished jobs now.

    It deletes them once the JVM finds that nothing refers to the shuffle any
    more, which may otherwise be long after a large job's result was stored.
    """
    for _ in range(2):  # what the first round lets go of may hold more
        gc.collect()
        spark.sparkContext._jvm.System.gc()
        time.sleep(0.5)
