"""Small DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: ASCII white space, as a Java and Python pattern.
SPACES = r"[\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fresh_names(df: DataFrame, *names: str) -> list[str]:
    """Names for helper columns that no column of `df` has, whatever the input is called."""
    taken = {c.lower() for c in df.columns}
    found = []
    for name in names:
        while name.lower() in taken:
            name = f"_{name}"
        taken.add(name.lower())
        found.append(name)
    return found


def spread_join(rows: DataFrame, groups: DataFrame, key: str, spread_by: Column, how: str = "left",
                splits: int = 8) -> DataFrame:
    """Join `rows` to `groups`, which has one row for each `key`, in `splits` tasks per key.

    A key that holds a large share of all rows is dealt over several tasks by `spread_by`; the group
    rows are small and are repeated once for each split.
    """
    split, = fresh_names(rows.join(groups.limit(0), key), "split")
    dealt = rows.withColumn(split, F.pmod(F.xxhash64(spread_by), F.lit(splits)).cast("int"))
    repeated = groups.withColumn(split, F.explode(F.sequence(F.lit(0), F.lit(splits - 1))))
    return dealt.join(repeated, [key, split], how).drop(split)


def shared_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder below the one in spark.checkpoint.dir, which driver and executors share.

    Only a local session may go without the setting; it gets a private folder.
    """
    top = spark.conf.get("spark.checkpoint.dir", None)
    if not top:
        top = spark.sparkContext.getCheckpointDir()
    if not top:
        if not spark.sparkContext.master.startswith("local[") and spark.sparkContext.master != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
        top = tempfile.mkdtemp(prefix="corpus-")
    return f"{top.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def written(df: DataFrame, purpose: str) -> DataFrame:
    """`df` written as Parquet to a shared folder and read back, so that later steps neither compute
    it again nor depend on any one executor."""
    path = shared_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
