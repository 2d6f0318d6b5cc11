"""Raw source tables, read as Parquet with declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from starmart import schemas

SOURCE_SCHEMAS = {
    "site_events": schemas.SITE_EVENTS,
    "catalog_items": schemas.CATALOG_ITEMS,
    "site_users": schemas.SITE_USERS,
    "event_feed": schemas.EVENT_FEED,
}


def read_source(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """Read ``<directory>/<name>.parquet`` with the source's declared schema."""
    schema = SOURCE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(f"{directory.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class RawSources:
    """The three raw inputs of the batch build.

    ``events`` carries ``load_seq`` (file order) and the seven event columns;
    ``items`` and ``users`` are the catalog and user list as delivered.
    """

    events: DataFrame
    items: DataFrame
    users: DataFrame

    @classmethod
    def from_dir(cls, spark: SparkSession, directory: str) -> "RawSources":
        return cls(
            events=read_source(spark, directory, "site_events"),
            items=read_source(spark, directory, "catalog_items"),
            users=read_source(spark, directory, "site_users"),
        )
