"""Per-stage detail rows (the DW layer) and the shared customer profile.

Stage codes compare as exact text: ' 03', '3' or NULL never match '03'. Repeated
log rows stay repeated; nothing here de-duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adfunnel.functions.identity import age_band, age_from_idcard, gender_from_idcard
from adfunnel.functions.payload import payload_columns
from adfunnel.schema import (
    BASE, CUSTOMER_PAYLOAD_KEYS, DAY, REGISTER_PAYLOAD_KEY, STAGE_CLICK, STAGE_CUSTOMER,
    STAGE_EXPOSURE, STAGE_REGISTER,
)

PROFILE_COLUMNS = [
    "device_num", "device_type", "sources", "channels", "idcard", "age", "age_range", "gender",
    "aid", "area_code", "ct", DAY,
]


def stage_rows(log: DataFrame, code: str) -> DataFrame:
    """Log rows of one funnel stage (exact text match, pushed down to the scan)."""
    return log.where(F.col("release_status") == F.lit(code))


def dw_customer(log: DataFrame, as_of_year: int | None = None) -> DataFrame:
    """Target-customer rows with the payload flattened and age and gender derived (18 columns)."""
    rows = payload_columns(stage_rows(log, STAGE_CUSTOMER).select(*BASE, "exts", "ct", DAY),
                           CUSTOMER_PAYLOAD_KEYS)
    return rows.select(
        *BASE, "idcard",
        age_from_idcard("idcard", as_of_year).alias("age"),
        gender_from_idcard("idcard").alias("gender"),
        "area_code", "longitude", "latitude", "matter_id", "model_code", "model_version", "aid",
        "ct", DAY,
    )


def dw_exposure(log: DataFrame) -> DataFrame:
    """Exposure rows without the payload (8 columns)."""
    return stage_rows(log, STAGE_EXPOSURE).select(*BASE, "ct", DAY)


def dw_click(log: DataFrame) -> DataFrame:
    """Click rows without the payload (8 columns)."""
    return stage_rows(log, STAGE_CLICK).select(*BASE, "ct", DAY)


def dw_register(log: DataFrame) -> DataFrame:
    """Registration rows led by the account id from payload key `user_register`; NULL ids are kept."""
    rows = payload_columns(stage_rows(log, STAGE_REGISTER).select(*BASE, "exts", "ct", DAY),
                           [REGISTER_PAYLOAD_KEY], names={REGISTER_PAYLOAD_KEY: "user_id"})
    return rows.select("user_id", *BASE, "ct", DAY)


def customer_profile(customer: DataFrame) -> DataFrame:
    """The view of customer detail rows that the marts share: device key, identity fields, ad, area."""
    return customer.select(
        "device_num", "device_type", "sources", "channels", "idcard", "age",
        age_band("age").alias("age_range"), "gender", "aid", "area_code", "ct", DAY,
    )
