"""Column expressions built from Spark's built-in functions (no Python UDFs)."""

from adfunnel.functions.payload import payload_columns, payload_is_object, parse_payload
from adfunnel.functions.identity import age_from_idcard, gender_from_idcard, age_band, idcard_shape
from adfunnel.functions.codes import is_valid_stage, stage_label
from adfunnel.functions.clock import utc_date, utc_hour, hour_start_ms

__all__ = [
    "payload_columns", "payload_is_object", "parse_payload",
    "age_from_idcard", "gender_from_idcard", "age_band", "idcard_shape",
    "is_valid_stage", "stage_label",
    "utc_date", "utc_hour", "hour_start_ms",
]
