"""All six marts kept current while the log streams in.

Each batch adds its rows to the detail tables, rebuilds the marts of the days it touches, and publishes one list that
names, for every mart and day, the batch that built it last. That list is the version: readers take all marts from one
list, and it appears in one step.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from adfunnel.plans.layers import DETAIL_TABLES, MART_TABLES, detail_rows_of, mart_rows, run_concurrently
from adfunnel.schema import DAY
from adfunnel.sources.days import DayRange, DaySet, restrict
from adfunnel.sources.inputs import Database
from adfunnel.sources.warehouse import Warehouse
from adfunnel.streaming.jobs import read_log_stream
from adfunnel.streaming.versions import latest_version, read_latest, write_version

_PARTS = f"mart string, {DAY} string, batch long"


class _Batches(Warehouse):
    """Tables whose rows lie in one folder for each batch, so that a batch that runs again replaces its own rows."""

    def add(self, rows: DataFrame, table: str, batch: int) -> None:
        names = self.schema(table).fieldNames()
        rows = rows.select(*names)
        if table in MART_TABLES:  # detail rows come straight from the log, and stay where they are
            rows = rows.hint("rebalance", DAY)
        (rows.write.mode("overwrite").partitionBy(DAY)
             .parquet(f"{self.path(table)}/batch={batch}"))


class PublishedMarts(Warehouse):
    """The marts of one version, by default the last one published; later versions don't change what it reads."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, f"{root}/marts")
        self.version = latest_version(spark, f"{root}/published")
        self.parts = [tuple(r) for r in read_latest(spark, f"{root}/published", _PARTS).collect()]  # a row for each mart and day

    def read(self, table: str, days: DayRange | None = None, schema: StructType | None = None) -> DataFrame:
        schema = schema or self.schema(table)
        paths = [f"{self.path(table)}/batch={batch}/{DAY}={day}" for mart, day, batch in self.parts if mart == table]
        if not paths:
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(StructType([*schema.fields])).option("basePath", self.path(table)).parquet(*paths)
        return restrict(rows.select(*schema.fieldNames()), days)


def mart_versions_stream(spark: SparkSession, source_dir: str, tables: str | Database, root: str, checkpoint_dir: str,
                         files_per_batch: int | None = None, as_of_year: int | None = None) -> DataStreamWriter:
    """Stream the log in `source_dir` into marts below `root`; accounts are read whole from `tables`.

    After every batch `PublishedMarts(spark, root)` reads the marts of all rows so far. If a batch fails, the version
    before it stays, and a restart on the same checkpoint runs the batch again without losing or doubling rows.
    """
    details, marts = _Batches(spark, f"{root}/detail"), _Batches(spark, f"{root}/marts")

    def refresh(log: DataFrame, batch: int) -> None:
        log.persist()
        try:
            days = DaySet.of(r[0] for r in log.select(DAY).distinct().collect())
            run_concurrently(lambda t: details.add(detail_rows_of(log, t, as_of_year), t, batch), DETAIL_TABLES)
        finally:
            log.unpersist()
        run_concurrently(lambda t: marts.add(mart_rows(spark, tables, details, t, days), t, batch), MART_TABLES)
        built = reduce(DataFrame.unionByName, (
            spark.read.schema(marts.schema(t)).parquet(f"{marts.path(t)}/batch={batch}").select(F.lit(t).alias("mart"), DAY).distinct()
            for t in MART_TABLES)).withColumn("batch", F.lit(batch).cast("long"))
        earlier = read_latest(spark, f"{root}/published", _PARTS).join(built, ["mart", DAY], "left_anti")
        write_version(earlier.select("mart", DAY, "batch").unionByName(built).coalesce(1), f"{root}/published", batch)

    return (read_log_stream(spark, source_dir, files_per_batch).writeStream
            .option("checkpointLocation", checkpoint_dir).foreachBatch(refresh))
