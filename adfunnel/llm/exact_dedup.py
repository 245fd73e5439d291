"""Exact de-duplication in two passes with a Bloom filter of repeated hashes.

The first pass counts how many texts fall on each cell of a Bloom filter and keeps the cells that
at least two share. A text whose cells are not all kept has no copy, and passes straight through the
second pass. Only the others are shuffled, by the SHA-256 of their text, which decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adfunnel.llm.tables import SPACES, fresh_names, spread_join

#: Cells that one Bloom filter row holds (4 KB), as in Spark's bitmap functions.
BLOCK_BITS = 32768
#: Cells for each text; each text uses three.
BITS_PER_TEXT = 16
#: The filter is broadcast and never has more than this many rows (128 MB). Beyond about 67 million
#: texts it fills up and lets more single texts be shuffled; results stay the same.
MAX_BLOCKS = 32768


def normalized(text: Column) -> Column:
    """Text with each run of ASCII white space made one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACES, " ")


def _cells(hashed: Column) -> list[Column]:
    return [F.shiftright(hashed, by).bitwiseAND(F.lit(BLOCK_BITS - 1)).cast("int") for by in (0, 15, 30)]


def repeated_hash_filter(hashes: DataFrame, blocks: int) -> DataFrame:
    """Bloom filter of the values in column `hash` that may occur more than once: `block, bits`."""
    cells = hashes.select(F.pmod(F.xxhash64("hash"), F.lit(blocks)).alias("block"),
                          F.explode(F.array_distinct(F.array(*_cells(F.col("hash"))))).alias("cell"))
    shared = cells.groupBy("block", "cell").agg(F.count("*").alias("n")).where("n > 1")
    return shared.groupBy("block").agg(F.bitmap_construct_agg(F.col("cell").cast("long")).alias("bits"))


def _has_bit(bits: Column, cell: Column) -> Column:
    byte = F.conv(F.hex(F.substring(bits, F.shiftright(cell, 3) + 1, F.lit(1))), 16, 10).cast("int")
    return F.getbit(byte, cell.bitwiseAND(F.lit(7))) == 1


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> tuple[DataFrame, list[str]]:
    """`docs` with four more columns, and their names: id of the row that stays, size of the group of
    equal texts, whether this row stays, and the SHA-256 of the normalised text.

    Of equal texts the row with the smallest id stays (a null id counts as larger than any). Where
    that id is repeated, one of its rows stays. The new columns get other names where `docs` has
    columns called keep_id, group_size, kept or text_sha256.
    """
    names = fresh_names(docs, "keep_id", "group_size", "kept", "text_sha256", "hash", "block", "bits", "turn")
    keep_id, size, kept, sha, hashed, block, bits, turn = names
    text = normalized(docs[text_col])
    blocks = min(MAX_BLOCKS, docs.count() * BITS_PER_TEXT // BLOCK_BITS + 1)
    repeated = repeated_hash_filter(docs.select(F.xxhash64(text).alias("hash")), blocks)
    repeated = repeated.select(F.col("block").alias(block), F.col("bits").alias(bits))

    tested = (docs.withColumn(hashed, F.xxhash64(text))
              .withColumn(block, F.pmod(F.xxhash64(hashed), F.lit(blocks)))
              .join(F.broadcast(repeated), block, "left"))
    maybe = F.col(bits).isNotNull()
    for cell in _cells(F.col(hashed)):
        maybe = maybe & _has_bit(F.col(bits), cell)
    maybe = F.coalesce(maybe, F.lit(False))
    digest = F.sha2(normalized(F.col(text_col)), 256)

    single = tested.where(~maybe).select(
        *docs.columns, F.col(id_col).alias(keep_id), F.lit(1).cast("long").alias(size),
        F.lit(True).alias(kept), digest.alias(sha))
    several = tested.where(maybe).select(*docs.columns, digest.alias(sha))
    groups = several.groupBy(sha).agg(F.min(id_col).alias(keep_id), F.count("*").alias(size))
    joined = spread_join(several, groups, sha, F.col(id_col))
    first = F.row_number().over(Window.partitionBy(sha, id_col).orderBy(F.col(id_col)))
    joined = joined.withColumn(turn, first)
    marked = joined.select(*docs.columns, keep_id, size,
                           (F.col(id_col).eqNullSafe(F.col(keep_id)) & (F.col(turn) == 1)).alias(kept), sha)
    return single.unionByName(marked), names[:4]


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every row: its id, `keep_id`, `group_size`, `kept` and `text_sha256`, as `mark_copies` has them."""
    marked, names = mark_copies(docs.select(docs[id_col].alias("id"), docs[text_col].alias("text")), "id")
    return marked.select(F.col("id").alias(id_col), *names)


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`docs` with one row for each text."""
    marked, (_, _, kept, _) = mark_copies(docs, id_col, text_col)
    return marked.where(kept).select(*docs.columns)
