"""Labelling stage codes and age bands from their code lists.

Rows are counted per code before the join, so both of its sides are small; Spark chooses
the join from their sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def label_stages(log: DataFrame, codes: DataFrame) -> DataFrame:
    """Rows per raw release_status, with the label whose code equals it exactly (NULL otherwise)."""
    counts = log.groupBy("release_status").agg(F.count(F.lit(1)).alias("rows"))
    labels = codes.select(F.col("status_code").alias("release_status"), "status_label")
    return (counts.join(labels, "release_status", "left")
            .select("release_status", "status_label",
                    F.col("status_label").isNotNull().alias("valid"), "rows"))


def label_age_bands(profile: DataFrame, bands: DataFrame) -> DataFrame:
    """Devices and rows per age band, with the band's label and bounds (all NULL for '')."""
    counts = profile.groupBy("age_range").agg(
        F.count_distinct("device_num").alias("devices"), F.count(F.lit(1)).alias("rows"))
    labels = bands.select(F.col("range_code").alias("age_range"), "range_label",
                                     "begin_age", "end_age")
    return (counts.join(labels, "age_range", "left")
            .select("age_range", "range_label", "begin_age", "end_age", "devices", "rows"))
