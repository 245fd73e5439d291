"""Results that are replaced as a whole: each version is written beside the ones before it, and counts once it is
complete, so that readers always find a whole table.

A version is a folder named by its number. Spark marks a folder as complete in one step, after all its files are there;
an unfinished or crashed version has no mark and is written again under the same number. Old versions stay until someone
removes them, as readers may still use them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_COMPLETE = "_SUCCESS"


def write_version(rows: DataFrame, folder: str, number: int) -> None:
    """Write `rows` as one version of the table in `folder`."""
    (rows.write.mode("overwrite").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
         .parquet(f"{folder}/version={number}"))


def latest_version(spark: SparkSession, folder: str) -> int | None:
    """Number of the last complete version, or None."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/version=*/{_COMPLETE}")
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path) or []
    return max((int(f.getPath().getParent().getName().partition("=")[2]) for f in found), default=None)


def read_latest(spark: SparkSession, folder: str, schema: StructType | str) -> DataFrame:
    """The last complete version; no rows before the first one."""
    number = latest_version(spark, folder)
    if number is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{folder}/version={number}")
