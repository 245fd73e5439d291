"""The warehouse: a folder of day-partitioned Parquet tables, written by dynamic partition overwrite.

Writing a table replaces exactly the landing days present in the written rows and keeps
every other day; columns are matched by name, never by position. Spark stages each
write and moves the day folders into place only when the job commits, so a stopped
run leaves no partial day visible, and rerunning a day is idempotent.
"""

from __future__ import annotations

import tempfile
import time
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adfunnel.schema import DAY, TABLE_SCHEMAS
from adfunnel.sources.days import DayRange, restrict

#: Codec of the data files. They take about a third less room than with Spark's default.
COMPRESSION = "zstd"

_LEDGER = "_ledger"
_LEDGER_SCHEMA = T.StructType([T.StructField("step", T.StringType()), T.StructField("at_ns", T.LongType())])


def shared_scratch_dir(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir`.

    On a cluster it must be set (it has to be visible to every executor). Only in local
    mode, where it is unset, a private folder is made and registered as checkpoint dir.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    ctx_dir = spark.sparkContext.getCheckpointDir()
    if ctx_dir:
        return ctx_dir.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        local = tempfile.mkdtemp(prefix="adfunnel-")
        spark.sparkContext.setCheckpointDir(local)
        return local
    raise RuntimeError("spark.checkpoint.dir must name a shared folder for checkpoints and scratch tables")


def _path_exists(spark: SparkSession, path: str) -> bool:
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jpath)


def _target_schema(table: str, df: DataFrame, schema: T.StructType | None) -> T.StructType:
    if schema is not None:
        return schema
    if table in TABLE_SCHEMAS:
        return TABLE_SCHEMAS[table]
    fields = [f for f in df.schema.fields if f.name != DAY] + [T.StructField(DAY, T.StringType())]
    return T.StructType(fields)


class Warehouse:
    """Day-partitioned tables under one root folder, plus a ledger of finished steps."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._schemas: dict[str, T.StructType] = {}

    @classmethod
    def fresh(cls, spark: SparkSession, label: str = "warehouse") -> "Warehouse":
        """A new, empty warehouse under the shared scratch folder."""
        stamp = time.strftime("%Y%m%d-%H%M%S")
        return cls(spark, f"{shared_scratch_dir(spark)}/adfunnel/{label}-{stamp}-{uuid.uuid4().hex[:8]}")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def exists(self, table: str) -> bool:
        return _path_exists(self.spark, self.path(table))

    def schema(self, table: str) -> T.StructType:
        return self._schemas.get(table) or TABLE_SCHEMAS[table]

    # ------------------------------------------------------------------ writes
    def write(self, df: DataFrame, table: str, days: DayRange | None = None, *,
              files_per_day: int | None = None, clear_empty_days: bool = False,
              schema: T.StructType | None = None, rebalance: bool = True) -> None:
        """Replace the days present in `df` (restricted to `days`) and keep every other day.

        `files_per_day` bounds the data files of each day: rows are spread over that many
        writers per day by a deterministic hash, so a retried task rewrites the same rows.
        Without it, adaptive execution rebalances rows into files of the advisory size. That moves every
        row once; without `rebalance` each task writes its rows where they are, in a file for each of its
        days, which suits rows read straight from a table that is stored by days.
        `clear_empty_days` (needs `days`) also empties requested days that have no rows now.
        """
        target = _target_schema(table, df, schema)
        self._schemas[table] = target
        out = restrict(df.select(*target.fieldNames()), days)
        if files_per_day is not None:
            n_days = len(days.days()) if days is not None else out.select(DAY).distinct().count()
            salt = F.pmod(F.xxhash64(*[F.col(c) for c in target.fieldNames()]), F.lit(files_per_day))
            out = out.repartition(max(1, n_days * files_per_day), F.col(DAY), salt)
        elif rebalance:
            out = out.hint("rebalance", DAY)
        if not clear_empty_days:
            return self._replace_days(out, table, target)
        if days is None:
            raise ValueError("clearing empty days needs an explicit day range")
        # The days are noted during the write, so that the rows aren't computed again.
        written = Observation()
        self._replace_days(out.observe(written, F.collect_set(DAY).alias("days")), table, target)
        self.clear_days(table, set(days.days()) - set(written.get["days"]))

    def _replace_days(self, rows: DataFrame, table: str, schema: T.StructType) -> None:
        (rows.write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic")
             .option("compression", COMPRESSION)
             .partitionBy(DAY)
             .parquet(self.path(table)))

    def clear_days(self, table: str, days: Iterable[str]) -> None:
        """Empty the given day partitions with a static-partition INSERT OVERWRITE of no rows."""
        days = list(days)
        if not days or not self.exists(table):
            return
        schema = self.schema(table)
        name = f"adfunnel_{table}_{uuid.uuid4().hex[:8]}"
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        data_cols = [f for f in schema.fields if f.name != DAY]
        empty = f"adfunnel_empty_{uuid.uuid4().hex[:8]}"
        self.spark.createDataFrame([], T.StructType(data_cols)).createOrReplaceTempView(empty)
        self.spark.sql(f"CREATE TABLE {name} ({cols}) USING parquet PARTITIONED BY ({DAY}) "
                       f"LOCATION '{self.path(table)}'")
        try:
            self.spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
            select = ", ".join(f"`{f.name}`" for f in data_cols)
            for day in days:
                self.spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION ({DAY} = '{day}') "
                               f"SELECT {select} FROM {empty}")
        finally:
            # An external table: dropping it forgets the name and keeps the data.
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")
            self.spark.catalog.dropTempView(empty)

    # ------------------------------------------------------------------- reads
    def read(self, table: str, days: DayRange | None = None, schema: T.StructType | None = None) -> DataFrame:
        """Read a table back with its declared schema; a table never written reads as empty."""
        schema = schema or self.schema(table)
        if not self.exists(table):
            return self.spark.createDataFrame([], schema)
        return restrict(self.spark.read.schema(schema).parquet(self.path(table)), days)

    def register_views(self, tables: Iterable[str]) -> None:
        """Expose tables to SQL under their own names, as session temporary views."""
        for t in tables:
            self.read(t).createOrReplaceTempView(t)

    # ------------------------------------------------------------------ ledger
    def ledger_rows(self) -> list[tuple[str, int]]:
        """(step, epoch ns) entries of the ledger, a handful of rows per run."""
        path = f"{self.root}/{_LEDGER}"
        if not _path_exists(self.spark, path):
            return []
        entries = self.spark.read.schema(_LEDGER_SCHEMA).option("recursiveFileLookup", "true").json(path)
        return [(r.step, r.at_ns) for r in entries.collect()]

    def done_steps(self) -> set[str]:
        return {step for step, _at in self.ledger_rows()}

    def mark_done(self, step: str) -> None:
        """Record a finished step. Each entry is its own folder, so concurrent steps never share a commit."""
        row = self.spark.createDataFrame([(step, time.time_ns())], _LEDGER_SCHEMA)
        row.coalesce(1).write.json(f"{self.root}/{_LEDGER}/{time.time_ns()}-{uuid.uuid4().hex[:8]}")
