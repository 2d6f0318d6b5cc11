"""Named warehouse tables and views in one Spark catalog database.

Each ``Warehouse`` writes its tables as Parquet under its own run folder in
shared storage and registers them by name, so a rebuild replaces what readers
see by name while DataFrames already handed out keep reading the files they
were built on. Writing a table also cuts the lineage of everything built on
it: downstream stages read the stored copy instead of recomputing it.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

DEFAULT_DATABASE = "starmart"


def storage_root(spark: SparkSession) -> str:
    """Shared folder for warehouse files: the session's ``spark.checkpoint.dir``.

    When the setting is absent and Spark runs in local mode, a fresh private
    folder is created and set as the checkpoint directory; on a cluster the
    setting is required, because a machine-local folder is not shared.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    existing = spark.sparkContext.getCheckpointDir()
    if existing:
        return existing.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="starmart-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _escape(path: str) -> str:
    return path.replace("\\", "\\\\").replace("'", "\\'")


class Warehouse:
    """A catalog database plus a run folder holding its tables' files."""

    def __init__(
        self,
        spark: SparkSession,
        database: str = DEFAULT_DATABASE,
        root: str | None = None,
    ) -> None:
        self.spark = spark
        self.database = database
        base = root.rstrip("/") if root else storage_root(spark) + "/starmart-warehouse"
        self.run_dir = f"{base}/{database}/run-{uuid.uuid4().hex}"
        location = f"{base}/{database}/catalog.db".replace("'", "\\'")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(database)} LOCATION '{location}'")

    def _drop(self, name: str) -> None:
        """Drop whatever object holds ``name`` (a table or a view) in the database."""
        q = self.qualified(name)
        if not self.spark.catalog.tableExists(q):
            return
        kind = self.spark.catalog.getTable(f"{self.database}.{name}").tableType
        self.spark.sql(f"DROP {'VIEW' if kind == 'VIEW' else 'TABLE'} IF EXISTS {q}")

    def qualified(self, name: str) -> str:
        return f"{_quote(self.database)}.{_quote(name)}"

    def path(self, name: str) -> str:
        return f"{self.run_dir}/{name}"

    def write(
        self,
        df: DataFrame,
        name: str,
        mode: str = "overwrite",
        partition_by: list[str] | None = None,
    ) -> DataFrame:
        """Store ``df`` as table ``name`` and return the stored rows.

        ``overwrite`` replaces the table's content, ``append`` adds rows. The
        returned DataFrame reads the stored files, not the input plan.
        """
        writer = df.write.mode(mode).format("parquet").option("path", self.path(name)).option("compression", "zstd")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        if mode == "append" and self.spark.catalog.tableExists(self.qualified(name)):
            writer.saveAsTable(self.qualified(name))
        else:
            if mode == "overwrite":
                self._drop(name)
            writer.saveAsTable(self.qualified(name))
        return self.read(name)

    def read(self, name: str) -> DataFrame:
        """Read a stored table of this run by its files.

        The rows stay the same when a later build takes over the name.
        """
        self.spark.catalog.refreshTable(self.qualified(name))
        schema = self.spark.table(self.qualified(name)).schema
        return self.spark.read.schema(schema).parquet(self.path(name))

    def write_version(self, df: DataFrame, name: str, version: int) -> DataFrame:
        """Replace table ``name`` by ``df`` in one step and return the stored rows.

        The rows go to a new folder before the name points there: readers see
        the old rows or the new ones, and a stop in between changes nothing.
        ``version`` is kept with the table (see ``version``).
        """
        folder = f"{self.path(name)}-{uuid.uuid4().hex[:12]}-v{version}"
        df.write.parquet(folder)
        if self.owns(name):
            self.spark.sql(f"ALTER TABLE {self.qualified(name)} SET LOCATION '{_escape(folder)}'")
        else:
            self._drop(name)
            self.spark.catalog.createTable(self.qualified(name), path=folder, source="parquet", schema=df.schema)
        self.spark.catalog.refreshTable(self.qualified(name))
        return self.current(name)

    def location(self, name: str) -> str:
        """Folder that table ``name`` points to; empty for a view or no table."""
        if not self.spark.catalog.tableExists(self.qualified(name)):
            return ""
        found = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(name)}").where("col_name = 'Location'").first()
        return found["data_type"].removeprefix("file:") if found else ""

    def owns(self, name: str) -> bool:
        """Whether table ``name`` lies in this run's folder."""
        return self.location(name).startswith(self.run_dir.removeprefix("file:") + "/")

    def version(self, name: str) -> int | None:
        """Version that ``write_version`` last gave this run's table; None if it has none."""
        found = re.search(r"-v(-?[0-9]+)$", self.location(name))
        return int(found[1]) if found and self.owns(name) else None

    def current(self, name: str) -> DataFrame:
        """The rows that table ``name`` has now; later versions don't change them."""
        return self.spark.read.schema(self.spark.table(self.qualified(name)).schema).parquet(self.location(name))

    def create_partitioned(self, df: DataFrame, name: str, partition_column: str) -> DataFrame:
        """Create (or replace) table ``name`` partitioned by ``partition_column``."""
        self._drop(name)
        (
            df.write.mode("overwrite")
            .format("parquet")
            .option("path", self.path(name))
            .option("compression", "zstd")
            .partitionBy(partition_column)
            .saveAsTable(self.qualified(name))
        )
        return self.read(name)

    def overwrite_partition(self, df: DataFrame, name: str, partition_column: str, value: int) -> None:
        """Replace exactly one partition of a partitioned table with ``df``'s rows.

        A static partition overwrite: running it again with the same rows leaves
        the same content, which makes replayed stream batches harmless. ``df``
        holds the table's other columns; an empty ``df`` empties the partition.
        """
        session = df.sparkSession
        view = f"__starmart_part_{uuid.uuid4().hex}"
        columns = [c for c in session.table(self.qualified(name)).columns if c != partition_column]
        df.select(*columns).createOrReplaceTempView(view)
        try:
            session.sql(
                f"INSERT OVERWRITE TABLE {self.qualified(name)} "
                f"PARTITION ({_quote(partition_column)} = {int(value)}) "
                f"SELECT {', '.join(_quote(c) for c in columns)} FROM {_quote(view)}"
            )
        finally:
            session.catalog.dropTempView(view)

    def read_partitions(self, name: str, partition_column: str, session: SparkSession | None = None) -> DataFrame:
        """Read a partitioned table through its partition folders.

        Unlike a read by name, this may feed a write that overwrites another
        partition of the same table. A table without any partition is empty.
        """
        root = self.path(name)
        session = session or self.spark
        schema = session.table(self.qualified(name)).schema
        try:
            return session.read.schema(schema).option("basePath", root).parquet(f"{root}/{partition_column}=*")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return session.createDataFrame([], schema)

    def publish_view(self, name: str, select_sql: str) -> DataFrame:
        """Register a view whose SQL is re-evaluated on every read."""
        q = self.qualified(name)
        if self.spark.catalog.tableExists(q) and self.spark.catalog.getTable(f"{self.database}.{name}").tableType != "VIEW":
            self._drop(name)
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(name)} AS {select_sql}")
        return self.spark.table(self.qualified(name))
