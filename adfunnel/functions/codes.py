"""Funnel stage codes."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from adfunnel.schema import STAGE_NAMES, VALID_STAGES


def is_valid_stage(status: Column | str = "release_status") -> Column:
    """True only for the exact texts '00' to '06'; NULL status gives false."""
    col = F.col(status) if isinstance(status, str) else status
    return F.coalesce(col.isin(VALID_STAGES), F.lit(False))


def stage_label(status: Column | str = "release_status") -> Column:
    """The built-in English name of a stage code, or NULL for any other text."""
    col = F.col(status) if isinstance(status, str) else status
    names = F.create_map(*[F.lit(x) for x in chain.from_iterable(STAGE_NAMES.items())])
    return F.try_element_at(names, col)
