"""Readers of the input tables with their declared schemas.

Inputs lie in a folder of Parquet tables, named by its path, or in a database of the
session's catalog, named by a `Database`. Every reader declares its schema instead of inferring
it, so `bdp_day` stays a `yyyy-MM-dd` string and `ct` a bigint, and only declared columns
are ever read.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from adfunnel.schema import AGE_RANGE_CODES_SCHEMA, LOG_SCHEMA, STATUS_CODES_SCHEMA, USERS_SCHEMA
from adfunnel.sources.days import DayRange, restrict

SESSION_LOG = "ods_release_session"
USERS = "ods_release_users"
STATUS_CODES = "release_status_codes"
AGE_RANGE_CODES = "age_range_codes"


@dataclass(frozen=True)
class Database:
    """Input tables that are read by name from a database of the catalog."""

    name: str


def input_path(tables_dir: str, name: str) -> str:
    """Location of input table `name` inside a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def _read(spark: SparkSession, tables: str | Database, name: str, schema: StructType) -> DataFrame:
    if isinstance(tables, Database):
        return spark.read.table(f"`{tables.name}`.`{name}`").select(
            *(F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields))
    return spark.read.schema(schema).parquet(input_path(tables, name))


def read_session_log(spark: SparkSession, tables: str | Database, days: DayRange | None = None) -> DataFrame:
    """The raw delivery log; the day predicate reaches the Parquet scan (row-group or partition pruning)."""
    return restrict(_read(spark, tables, SESSION_LOG, LOG_SCHEMA), days)


def read_users(spark: SparkSession, tables: str | Database) -> DataFrame:
    """Accounts as (user_id, ctime). The password column is never part of the read schema."""
    return _read(spark, tables, USERS, USERS_SCHEMA)


def read_status_codes(spark: SparkSession, tables: str | Database) -> DataFrame:
    return _read(spark, tables, STATUS_CODES, STATUS_CODES_SCHEMA)


def read_age_range_codes(spark: SparkSession, tables: str | Database) -> DataFrame:
    return _read(spark, tables, AGE_RANGE_CODES, AGE_RANGE_CODES_SCHEMA)
