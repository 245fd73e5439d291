"""The device-key pairings between funnel stages, and registrations to accounts.

Exposures and clicks pair with every same-day target-customer row that has the same
source, channel, device type and device (the delivery session is not compared), so
m stage rows and n customer rows of one key give m x n pairs. These are not raw
impression or click counts: rows without a same-day customer row vanish.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adfunnel.schema import DAY, DEVICE_KEY

_CUSTOMER_FIELDS = ["idcard", "age", "age_range", "gender", "aid", "area_code", "ct"]

#: Stage rows of one device key that a task pairs with customer rows.
ROWS_PER_TASK = 2_000

#: Pairing tasks for each core, so that cores with quick tasks take over from slow ones.
TASKS_PER_CORE = 4


def keyed(df: DataFrame) -> DataFrame:
    """Rows whose device key is complete; a NULL key column never pairs."""
    cond = None
    for c in DEVICE_KEY:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df.where(cond)


def _paired(stages: DataFrame, customers: DataFrame, spread_by: str) -> DataFrame:
    """All pairs of one device key. Stage rows of a frequent key are dealt over several tasks by
    `spread_by`, and the key's customer rows go to each of them.

    There is at most one frequent key for every `ROWS_PER_TASK` stage rows, so these are broadcast and
    each row is shuffled once. The number of tasks is fixed: pairs far outnumber the rows they are made
    of, and adaptive execution, which sees only those rows, would join the tasks into a few long ones.
    """
    frequent = F.broadcast(
        stages.groupBy(DEVICE_KEY).agg(F.ceil(F.count(F.lit(1)) / ROWS_PER_TASK).cast("int").alias("splits"))
        .where("splits > 1"))
    splits = F.coalesce("splits", F.lit(1))
    dealt = (stages.join(frequent, DEVICE_KEY, "left")
             .withColumn("split", F.pmod(F.xxhash64(spread_by), splits).cast("int")).drop("splits"))
    repeated = (customers.join(frequent, DEVICE_KEY, "left")
                .withColumn("split", F.explode(F.sequence(F.lit(0), splits - 1))).drop("splits"))
    spark = stages.sparkSession
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")),
                TASKS_PER_CORE * spark.sparkContext.defaultParallelism)
    key = [*DEVICE_KEY, "split"]
    return dealt.repartition(tasks, *key).join(repeated.repartition(tasks, *key), key)


def join_exposure_customer(exposure: DataFrame, profile: DataFrame) -> DataFrame:
    """Every (exposure, customer row) pair of a device key, many to many."""
    left = keyed(exposure).select(*DEVICE_KEY, "release_session", "release_status")
    right = keyed(profile).select(*DEVICE_KEY, *_CUSTOMER_FIELDS)
    return _paired(left, right, "release_session").select(
        *DEVICE_KEY, "release_session", "release_status", *_CUSTOMER_FIELDS)


def join_click_customer(click: DataFrame, profile: DataFrame) -> DataFrame:
    """Every (click, customer row) pair of a device key; the click contributes only its key."""
    left = keyed(click).select(*DEVICE_KEY, "release_session")
    right = keyed(profile).select(*DEVICE_KEY, *_CUSTOMER_FIELDS)
    return _paired(left, right, "release_session").select(*DEVICE_KEY, *_CUSTOMER_FIELDS)


def join_register_user(register: DataFrame, users: DataFrame) -> DataFrame:
    """Each registration paired with each account row of exactly the same user_id, adding ctime."""
    left = register.where(F.col("user_id").isNotNull()).select(
        "user_id", "device_num", "device_type", "sources", "channels", DAY)
    right = users.where(F.col("user_id").isNotNull()).select("user_id", "ctime")
    return left.join(right, "user_id", "inner").select(
        "user_id", "device_num", "device_type", "sources", "channels", DAY, "ctime")
