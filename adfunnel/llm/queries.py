"""Reports of the corpus operators over a folder of tables.

Each reads `documents` (doc_id, text, lang, source) whole and returns its operator's full result, with
digests in place of long texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adfunnel.llm.byte_bpe import decode_documents, encode_documents
from adfunnel.llm.decontamination import find_benchmark_passages
from adfunnel.llm.exact_dedup import exact_copies
from adfunnel.llm.licenses import find_licenses, license_report
from adfunnel.llm.mixing import place_in_mix
from adfunnel.llm.near_dedup import near_duplicates
from adfunnel.llm.personal_data import find_personal_data, personal_data_report
from adfunnel.llm.quality_rules import RuleEnsemble, fit_quality_rules, with_quality
from adfunnel.llm.repeated_text import remove_repeated_phrases, remove_repeated_substrings
from adfunnel.llm.secrets import find_secrets, secret_report
from adfunnel.llm.tables import read_table


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """License wording in every document."""
    return license_report(find_licenses(read_table(spark, folder, "documents")))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Class of near-duplicates of every document."""
    return near_duplicates(read_table(spark, folder, "documents")).select("doc_id", "class_id", "class_size")


def held_out(doc_id: Column) -> Column:
    """Documents whose labels are kept for testing: a third, by the CRC-32 of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def quality_model(docs: DataFrame, labels: DataFrame) -> RuleEnsemble:
    """Rules learned from the labels that are not held out."""
    return fit_quality_rules(docs, labels.where(~held_out(F.col("doc_id"))))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document by the rule ensemble."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scored, score = with_quality(docs, quality_model(docs, read_table(spark, folder, "labels")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score,
                         (F.col(score) >= 0.5).cast("int").alias("predicted"))


def repeated_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that repeat earlier passages."""
    return remove_repeated_phrases(read_table(spark, folder, "documents")).drop("kept")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data_report(find_personal_data(read_table(spark, folder, "documents")))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal texts, and the document of each that stays."""
    return exact_copies(read_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, or an edited copy of one."""
    return find_benchmark_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded again."""
    return decode_documents(encode_documents(read_table(spark, folder, "documents")), keep=())


def repeated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes of every document that lie elsewhere in the corpus too."""
    return remove_repeated_substrings(read_table(spark, folder, "documents")).drop("kept")


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document. A source owns its documents, and has a repository for each language."""
    found = find_secrets(read_table(spark, folder, "documents"), owner_cols=["source"], repo_cols=["source", "lang"])
    return secret_report(found)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix takes of every document. Sources weigh 1, 2, 3, repeating, in order of their names."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weights = docs.select("source").distinct().select("source", ((place - 1) % 3 + 1).alias("weight"))
    return place_in_mix(docs, weights).select(
        "doc.doc_id", "size", "source_size", "target", (F.col("size") * F.size("shards")).alias("taken"), "shards")
