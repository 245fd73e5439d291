"""Readers of the input tables and writers of the warehouse's day-partitioned tables."""

from adfunnel.sources.days import DayRange
from adfunnel.sources.inputs import (
    input_path, read_age_range_codes, read_session_log, read_status_codes, read_users,
)
from adfunnel.sources.warehouse import Warehouse, shared_scratch_dir

__all__ = [
    "DayRange", "input_path", "read_session_log", "read_users", "read_status_codes",
    "read_age_range_codes", "Warehouse", "shared_scratch_dir",
]
