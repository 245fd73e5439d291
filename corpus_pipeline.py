"""Turns raw documents into token sequences for training.

Each stage takes what the one before it kept: documents of poor quality go, then exact copies, near
copies and documents that hold benchmark items; the rest is encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adfunnel.llm.byte_bpe import decode_documents, encode_documents
from adfunnel.llm.decontamination import drop_contaminated
from adfunnel.llm.exact_dedup import drop_exact_copies
from adfunnel.llm.near_dedup import drop_near_duplicates
from adfunnel.llm.quality_rules import drop_low_quality
from adfunnel.llm.queries import quality_model
from adfunnel.llm.tables import read_table, written


#: Pieces of text that each encoding worker remembers. Executors still hold the memory of earlier stages by then.
REMEMBERED_PIECES = 100_000


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return drop_low_quality(docs, quality_model(docs, read_table(spark, folder, "labels")))


def keep_one_of_equal(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return drop_exact_copies(docs)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    # Written in between, so that executors run the workers of one step at a time.
    return decode_documents(written(encode_documents(docs, remembered=REMEMBERED_PIECES), "token-ids"), keep=("ids",))


STAGES = [
    ("quality", keep_good_quality),
    ("exact copies", keep_one_of_equal),
    ("near copies", keep_one_of_similar),
    ("benchmark passages", keep_uncontaminated),
    ("tokens", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the `documents` table of a folder, each written before the next one reads it."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
