"""Removal of passages that repeat, by words or by bytes."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from adfunnel.llm.repeats import WindowKind, covered_units, with_repeated_ranges
from adfunnel.llm.text_blocks import text_blocks

#: Twenty words that also start earlier; eight of them make a seed.
PHRASES = WindowKind(width=20, seed=8, words=True, later_only=True)
#: Two hundred bytes that lie anywhere else as well.
SUBSTRINGS = WindowKind(width=200, seed=32, words=False, later_only=False)


def remove_repeated_phrases(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                            kind: WindowKind = PHRASES) -> DataFrame:
    """For every row its id, `n_words`, `n_removed`, `kept_sha256` and `kept`, the words that stay joined by
    one space. Words are cut at ASCII white space and compared unchanged.

    A word goes if a window that covers it also starts earlier: in a text with a smaller id, or further
    ahead in the same text. Null texts have no words. Rows that repeat an id and text count as one text.
    Ids are whole numbers; null counts as the largest.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, kept = [], [], []
            for block in text_blocks(batch.column(1)):
                words = block.words()
                for i in range(len(block)):
                    a, b = words.first[i], words.first[i + 1]
                    gone = covered_units(b - a, batch.column(2)[block.first_row + i])
                    sizes.append(b - a)
                    removed.append(int(gone.sum()))
                    kept.append(b" ".join(block.data[s:e].tobytes() for s, e in
                                          zip(words.starts[a:b][~gone].tolist(), words.ends[a:b][~gone].tolist())))
            yield _result(batch, sizes, removed, kept, pa.string(), n_words=True)

    return _applied(docs, kind, id_col, text_col, cut, "n_words long, n_removed long, kept_sha256 string, kept string")


def remove_repeated_substrings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                               kind: WindowKind = SUBSTRINGS) -> DataFrame:
    """For every row its id, `n_bytes`, `n_removed`, `n_spans` (removed runs), `kept_sha256` and `kept`, the
    bytes that stay.

    A byte of the UTF-8 text goes if a window that covers it lies anywhere else too, in the same text or
    another row. Null counts as empty. Ids are whole numbers or null.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, spans, kept = [], [], [], []
            for block in text_blocks(batch.column(1)):
                for i, (a, b) in enumerate(zip(block.offsets, block.offsets[1:])):
                    gone = covered_units(b - a, batch.column(2)[block.first_row + i])
                    sizes.append(b - a)
                    removed.append(int(gone.sum()))
                    spans.append(int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()))
                    kept.append(block.data[a:b][~gone].tobytes())
            yield _result(batch, sizes, removed, kept, pa.binary(), spans=spans)

    return _applied(docs, kind, id_col, text_col, cut,
                    "n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")


def _result(batch: pa.RecordBatch, sizes: list, removed: list, kept: list[bytes], kind: pa.DataType,
            n_words: bool = False, spans: list | None = None) -> pa.RecordBatch:
    columns = {"id": batch.column(0), "n_words" if n_words else "n_bytes": pa.array(sizes, pa.int64()),
               "n_removed": pa.array(removed, pa.int64())}
    if spans is not None:
        columns["n_spans"] = pa.array(spans, pa.int64())
    columns["kept_sha256"] = pa.array([hashlib.sha256(k).hexdigest() for k in kept], pa.string())
    columns["kept"] = pa.array(kept, pa.binary()).cast(kind)
    return pa.RecordBatch.from_pydict(columns)


def _applied(docs: DataFrame, kind: WindowKind, id_col: str, text_col: str, cut, columns: str) -> DataFrame:
    id_kind = docs.schema[id_col].dataType.simpleString()
    return (with_repeated_ranges(docs, kind, id_col, text_col)
            .mapInArrow(cut, f"id {id_kind}, {columns}").withColumnRenamed("id", id_col))
