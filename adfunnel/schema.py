"""Column lists, Spark schemas and the fixed code lists of the warehouse."""

from __future__ import annotations

from pyspark.sql import types as T

DAY = "bdp_day"

# The six columns every detail row starts with.
BASE = ["release_session", "release_status", "device_num", "device_type", "sources", "channels"]

# Columns that pair a stage row with a target-customer row of the same device on the same day.
# The delivery session is deliberately not part of it.
DEVICE_KEY = ["sources", "channels", "device_type", "device_num", DAY]

# Payload keys the jobs read from the JSON column `exts`.
CUSTOMER_PAYLOAD_KEYS = [
    "idcard", "area_code", "longitude", "latitude", "matter_id", "model_code", "model_version", "aid",
]
REGISTER_PAYLOAD_KEY = "user_register"

# Funnel stage codes and their names.
STAGE_NAMES = {
    "00": "non-target customer",
    "01": "target customer",
    "02": "bid",
    "03": "exposure",
    "04": "click",
    "05": "arrival",
    "06": "registration",
}
VALID_STAGES = list(STAGE_NAMES)
STAGE_CUSTOMER = "01"
STAGE_BID = "02"
STAGE_EXPOSURE = "03"
STAGE_CLICK = "04"
STAGE_REGISTER = "06"

# Age bands: (code, first age, last age, label); bounds are inclusive. Other ages get ''.
AGE_BANDS = [
    ("1", 1, 17, "under 18"),
    ("2", 18, 25, "18-25"),
    ("3", 26, 35, "26-35"),
    ("4", 36, 45, "36-45"),
    ("5", 46, 100, "over 45"),
]
UNKNOWN_AGE_BAND = ""


def _strings(names):
    return [T.StructField(n, T.StringType()) for n in names]


LOG_SCHEMA = T.StructType(
    _strings(BASE + ["exts"]) + [T.StructField("ct", T.LongType()), T.StructField(DAY, T.StringType())]
)
LOG_COLUMNS = LOG_SCHEMA.fieldNames()

# The account table; user_pass exists in storage but no job ever reads it.
USERS_SCHEMA = T.StructType([T.StructField("user_id", T.StringType()), T.StructField("ctime", T.LongType())])

STATUS_CODES_SCHEMA = T.StructType(_strings(["status_code", "status_label"]))
AGE_RANGE_CODES_SCHEMA = T.StructType(
    _strings(["range_code", "range_label"])
    + [T.StructField("begin_age", T.IntegerType()), T.StructField("end_age", T.IntegerType())]
)

# Detail tables.
DW_CUSTOMER_SCHEMA = T.StructType(
    _strings(BASE + ["idcard"])
    + [T.StructField("age", T.IntegerType()), T.StructField("gender", T.IntegerType())]
    + _strings(["area_code", "longitude", "latitude", "matter_id", "model_code", "model_version", "aid"])
    + [T.StructField("ct", T.LongType()), T.StructField(DAY, T.StringType())]
)
DW_STAGE_SCHEMA = T.StructType(
    _strings(BASE) + [T.StructField("ct", T.LongType()), T.StructField(DAY, T.StringType())]
)
DW_REGISTER_SCHEMA = T.StructType(
    _strings(["user_id"] + BASE) + [T.StructField("ct", T.LongType()), T.StructField(DAY, T.StringType())]
)

# Marts.
_L = T.LongType()
DM_CUSTOMER_SOURCES_SCHEMA = T.StructType(
    _strings(["sources", "channels", "device_type"])
    + [T.StructField("user_count", _L), T.StructField("total_count", _L), T.StructField(DAY, T.StringType())]
)
DM_CUSTOMER_CUBE_SCHEMA = T.StructType(
    _strings(["sources", "channels", "device_type", "age_range"])
    + [T.StructField("gender", T.IntegerType())]
    + _strings(["area_code"])
    + [T.StructField("user_count", _L), T.StructField("total_count", _L), T.StructField(DAY, T.StringType())]
)
DM_EXPOSURE_SOURCES_SCHEMA = T.StructType(
    _strings(["sources", "channels", "device_type"])
    + [T.StructField("exposure_count", _L), T.StructField("exposure_rates", T.DoubleType()),
       T.StructField(DAY, T.StringType())]
)
DM_EXPOSURE_CUBE_SCHEMA = T.StructType(
    _strings(["sources", "channels", "device_type", "age_range"])
    + [T.StructField("gender", T.IntegerType())]
    + _strings(["area_code"])
    + [T.StructField("exposure_count", _L), T.StructField("exposure_rates", T.DoubleType()),
       T.StructField(DAY, T.StringType())]
)
DM_CLICK_CUBE_SCHEMA = T.StructType(
    _strings(["sources", "channels", "age_range", "aid"])
    + [T.StructField("total_count", _L), T.StructField(DAY, T.StringType())]
)
DM_REGISTER_USERS_SCHEMA = T.StructType(
    _strings(["platform", "sources", "channels"])
    + [T.StructField("new_user_count", _L), T.StructField(DAY, T.StringType())]
)

DETAIL_SCHEMAS = {
    "dw_customer": DW_CUSTOMER_SCHEMA,
    "dw_exposure": DW_STAGE_SCHEMA,
    "dw_click": DW_STAGE_SCHEMA,
    "dw_register": DW_REGISTER_SCHEMA,
}
MART_SCHEMAS = {
    "dm_customer_sources": DM_CUSTOMER_SOURCES_SCHEMA,
    "dm_customer_cube": DM_CUSTOMER_CUBE_SCHEMA,
    "dm_exposure_sources": DM_EXPOSURE_SOURCES_SCHEMA,
    "dm_exposure_cube": DM_EXPOSURE_CUBE_SCHEMA,
    "dm_click_cube": DM_CLICK_CUBE_SCHEMA,
    "dm_register_users": DM_REGISTER_USERS_SCHEMA,
}
TABLE_SCHEMAS = {**DETAIL_SCHEMAS, **MART_SCHEMAS}
