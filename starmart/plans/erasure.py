"""Show users what a warehouse run has stored about them, or erase it.

Erased rows go from the files themselves, not only from what readers see. All other
rows stay as they are, ids included, and partitions without a requested user
aren't written again. Marts published as views show the remaining rows at once;
stored marts need ``StoredMarts.refresh(anew=True)``. Reports that list faulty ids
in other columns (``pk_violations``, ``fk_violations``) must be written anew.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions import integer_id
from starmart.sources.warehouse import Warehouse
from starmart.streaming.event_days import DAY, EVENTS_BY_DAY, SCHEMA

REPORT = "table_name string, rows_before long, erased_rows long, rows_after long"
#: Table of the remaining rows while a table's files are replaced.
REMAINING = "_remaining"
NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"


def erase_users(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Erase the users in ``requests`` (column user_id) from all tables of this run.

    A table takes part if it has a column user_id. Ids match as integers, so a
    request for '123' also erases '0123'; one that is null or no integer
    requests nothing, and rows with such an id stay. Returns a row per table:
    table_name, rows_before, erased_rows, rows_after.

    Run it between batches of a stream, and read DataFrames handed out earlier
    again. If it stops halfway, run it again before anything else writes: it
    first finishes the table that it was replacing.
    """
    ids, report = _ids(requests), []
    for name, partition in _tables_of_users(warehouse).items():
        schema = warehouse.spark.table(warehouse.qualified(name)).schema
        current = warehouse.location(name)
        for folder in _folders(warehouse, name, current):
            counts = _erase(warehouse, folder, schema, partition, ids)
            if folder == current:
                report.append((name, *counts))
        warehouse.spark.catalog.refreshTable(warehouse.qualified(name))
    if _stored(warehouse, warehouse.path(EVENTS_BY_DAY)):
        report.append((EVENTS_BY_DAY, *_erase(warehouse, warehouse.path(EVENTS_BY_DAY), SCHEMA, DAY, ids)))
    return warehouse.spark.createDataFrame(report, REPORT)


def stored_about_users(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Every row that the tables of this run hold on the users in ``requests`` (column user_id).

    Ids match as for ``erase_users``. Returns table_name, user_id and
    stored_row, the row as JSON with its nulls.
    """
    ids, spark = _ids(requests), warehouse.spark
    parts = [spark.createDataFrame([], "table_name string, user_id long, stored_row string")]
    for name in _tables_of_users(warehouse):
        rows = warehouse.current(name)
        row = F.to_json(F.struct(*rows.columns), {"ignoreNullFields": "false"})
        found = rows.join(ids, _user() == F.col("__gone"), "left_semi")
        parts.append(found.select(F.lit(name).alias("table_name"), _user().alias("user_id"), row.alias("stored_row")))
    return reduce(DataFrame.unionByName, parts)


def _user() -> Column:
    return integer_id(F.col("user_id").cast("string"))


def _ids(requests: DataFrame) -> DataFrame:
    return requests.select(_user().alias("__gone")).where("__gone is not null").distinct()


def _tables_of_users(warehouse: Warehouse) -> dict[str, str | None]:
    """Tables of this run that have a user_id, each with the column that it is partitioned by."""
    catalog, found = warehouse.spark.catalog, {}
    for table in catalog.listTables(warehouse.database):
        if table.isTemporary or table.tableType == "VIEW" or table.name.endswith(REMAINING) or not warehouse.owns(table.name):
            continue
        columns = catalog.listColumns(warehouse.qualified(table.name))
        if any(c.name == "user_id" for c in columns):
            found[table.name] = next((c.name for c in columns if c.isPartition), None)
    return found


def _stored(warehouse: Warehouse, path: str) -> set[str]:
    """Files with rows under ``path``, which may be a pattern."""
    try:
        files = warehouse.spark.read.schema("user_id string").parquet(path).select("_metadata.file_path").distinct()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return set()
    return {r[0] for r in files.collect()}


def _folders(warehouse: Warehouse, name: str, current: str) -> list[str]:
    """The folder that holds a table now, and those of its earlier versions."""
    first = warehouse.path(name)
    earlier = {file.rsplit("/", 1)[0].removeprefix("file://") for file in _stored(warehouse, f"{first}-*")}
    if current != first and _stored(warehouse, first):
        earlier.add(first)
    return [current, *sorted(earlier - {current})]


def _erase(warehouse: Warehouse, folder: str, schema: T.StructType, partition: str | None, ids: DataFrame) -> tuple[int, int, int]:
    """Erase the users from one folder; returns its rows before, those erased and those after."""
    spark, remaining = warehouse.spark, folder.rsplit("/", 1)[1].replace("-", "_") + REMAINING
    part = F.col(partition) if partition else F.lit(None)

    def replace(rows: DataFrame) -> None:
        writer = rows.write.mode("overwrite")
        if partition:
            writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(partition)
        writer.parquet(folder)
        warehouse.write(spark.createDataFrame([], schema), remaining)
        spark.sql(f"DROP TABLE {warehouse.qualified(remaining)}")

    if warehouse.owns(remaining) and not warehouse.read(remaining).isEmpty():
        replace(warehouse.read(remaining))
    rows = spark.read.schema(schema).parquet(folder)
    marked = rows.join(ids, _user() == F.col("__gone"), "left")
    counts = marked.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n"), F.count("__gone").alias("gone")).collect()
    before, erased = sum(r.n for r in counts), sum(r.gone for r in counts)
    if not erased:
        return before, 0, before
    changed = [r.part for r in counts if r.gone]
    if partition:
        same = part.isin([p for p in changed if p is not None])
        marked = marked.where(same | part.isNull() if None in changed else same)
    replace(warehouse.write(marked.where("__gone is null").select(*schema.names), remaining))
    for row in counts:
        if partition and row.gone == row.n:  # no row is left to replace this partition's files
            nothing = spark.createDataFrame([], T.StructType([f for f in schema if f.name != partition]))
            nothing.write.mode("overwrite").parquet(f"{folder}/{partition}={NULL_FOLDER if row.part is None else row.part}")
    return before, erased, spark.read.schema(schema).parquet(folder).count()
