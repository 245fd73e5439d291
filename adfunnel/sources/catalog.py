"""The warehouse as named tables in a database of the session's catalog.

Everything that works on a warehouse folder works here too. Tables are made on their first
write, partitioned by landing day, and filled with `insertInto`, which matches columns by
position and replaces whole tables unless the session says otherwise; so columns are put in the
table's order, and the session setting is changed for the time of the write only.
"""

from __future__ import annotations

import threading
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from adfunnel.schema import DAY
from adfunnel.sources.days import DayRange, restrict
from adfunnel.sources.warehouse import Warehouse

_OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"
_lock = threading.Lock()
_writers = {"now": 0, "before": None}


@contextmanager
def _only_written_days(spark: SparkSession) -> Iterator[None]:
    """Overwrites replace only the partitions they write. Tables may be written at the same time: the first
    writer changes the session setting and the last one restores it."""
    with _lock:
        if not _writers["now"]:
            _writers["before"] = spark.conf.get(_OVERWRITE_MODE)
            spark.conf.set(_OVERWRITE_MODE, "dynamic")
        _writers["now"] += 1
    try:
        yield
    finally:
        with _lock:
            _writers["now"] -= 1
            if not _writers["now"]:
                spark.conf.set(_OVERWRITE_MODE, _writers["before"])


class CatalogWarehouse(Warehouse):
    """Tables named `database.table`. The ledger of finished steps lies in the database's folder."""

    def __init__(self, spark: SparkSession, database: str):
        super().__init__(spark, spark.catalog.getDatabase(database).locationUri)
        self.database = database

    @classmethod
    def create(cls, spark: SparkSession, database: str, location: str | None = None) -> "CatalogWarehouse":
        """Open a database, which is made if it is missing; at `location`, or else where the catalog puts it."""
        at = f" LOCATION '{location}'" if location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{at}")
        return cls(spark, database)

    def name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.name(table))

    def _replace_days(self, rows: DataFrame, table: str, schema: T.StructType) -> None:
        if not self.exists(table):
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
            self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name(table)} ({columns}) USING parquet PARTITIONED BY (`{DAY}`)")
        stored = self.spark.read.table(self.name(table)).columns
        with _only_written_days(self.spark):
            rows.select(*stored).write.mode("overwrite").insertInto(self.name(table))

    def clear_days(self, table: str, days: Iterable[str]) -> None:
        """Drop the given day partitions, and with them their rows."""
        if self.exists(table):
            for day in days:
                self.spark.sql(f"ALTER TABLE {self.name(table)} DROP IF EXISTS PARTITION (`{DAY}` = '{day}')")

    def read(self, table: str, days: DayRange | None = None, schema: T.StructType | None = None) -> DataFrame:
        """Read a table by name; a table never written reads as empty."""
        schema = schema or self.schema(table)
        if not self.exists(table):
            return self.spark.createDataFrame([], schema)
        return restrict(self.spark.read.table(self.name(table)).select(*schema.fieldNames()), days)
