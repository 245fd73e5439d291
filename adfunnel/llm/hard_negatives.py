"""Hard negatives: vectors of another label that score nearly as high with an anchor as its own kind does.

Scores are inner products of vectors in whole numbers. To score few pairs in full, each vector is rotated and
written as a few one-bit codes: the signs of its components, the signs of what they leave over, and so on,
each with its alignment, the length of the vector along the code. Counting common bits of these codes
and an anchor's coarse components estimates a score, and by Cauchy-Schwarz the true one lies within the lengths
of what both leave over. Only pairs whose interval reaches into a range still open are scored in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adfunnel.llm.tables import shared_folder, written

#: One-bit codes for each vector, and bits for each component of an anchor.
_CODES, _PLANES = 4, 4
#: Bytes of anchor components that go to all tasks at once; more anchors take further passes.
ANCHOR_BYTES = 32 << 20
#: Whole numbers stop here, so that scores of up to 1024 components fit 64 bits.
_LARGEST = 1 << 26
#: Anchors and rows whose pairs are estimated at once.
_ANCHORS, _ROWS = 256, 2048
_ENCODED = "id long, label long, anchor boolean, units binary, codes binary, along binary, norm double, rest double"
_FOUND = "anchor_id long, positive_id long, positive_score long, id long, score long"


def _rotated(units: np.ndarray, width: int) -> np.ndarray:
    """Rows turned by random signs and Hadamard matrices, padded to `width`, a power of two."""
    turned = np.zeros((len(units), width))
    turned[:, :units.shape[1]] = units
    random = np.random.default_rng(width)
    for _ in range(3):
        turned *= random.choice([-1.0, 1.0], width)
        step = 1
        while step < width:
            pairs = turned.reshape(len(units), -1, 2, step)
            turned = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(len(units), width)
            step *= 2
        turned /= np.sqrt(width)
    return turned


def _bits(flags: np.ndarray) -> np.ndarray:
    """Flags of each row as 64-bit words."""
    return np.packbits(flags, axis=-1).view(np.uint64)


def _encode(batches: Iterator[pa.RecordBatch], dimensions: int, width: int, scale: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors, n = batch.column("vector"), len(batch)
        lengths = vectors.value_lengths().to_numpy()
        units = np.zeros((n, dimensions), np.int32)
        values = np.floor(scale * vectors.flatten().to_numpy().astype(np.float64))
        units[np.arange(dimensions) < lengths[:, None]] = np.clip(values, -_LARGEST, _LARGEST)
        rest = _rotated(units, width)
        norm, codes, along = np.linalg.norm(rest, axis=1), [], []
        for _ in range(_CODES):
            ahead = rest >= 0
            codes.append(_bits(ahead))
            along.append(np.abs(rest).mean(1))  # for each component, so that the code itself is -1 and 1
            rest = rest - np.where(ahead, 1, -1) * along[-1][:, None]
        rows = [np.ascontiguousarray(x) for x in (units, np.stack(codes, 1), np.stack(along, 1))]
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("label"), batch.column("anchor"), *(pa.array([r.tobytes() for r in x], pa.binary()) for x in rows),
             pa.array(norm), pa.array(np.linalg.norm(rest, axis=1))], [c.split()[0] for c in _ENCODED.split(", ")])


def _matrix(column: pa.Array, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype).reshape(len(column), -1)


@dataclass
class _Search:
    """Anchors, and for each of them groups of wanted rows: the best ones with a score from `least` to `most`,
    of the anchor's own label or of others. `first` and `count` say which groups an anchor has."""

    ids: np.ndarray
    labels: np.ndarray
    units: np.ndarray
    own_label: bool
    first: np.ndarray
    count: np.ndarray
    least: np.ndarray
    most: np.ndarray
    positive_id: np.ndarray
    positive_score: np.ndarray

    def coarse(self, width: int) -> None:
        """Components of the rotated anchors in a few bits, as planes of one bit each."""
        turned = _rotated(self.units, width)
        self.low = turned.min(1)
        self.step = np.maximum((turned.max(1) - self.low) / ((1 << _PLANES) - 1), 1e-9)
        levels = np.rint((turned - self.low[:, None]) / self.step[:, None]).astype(np.uint8)
        self.planes = np.stack([_bits(levels >> j & 1) for j in range(_PLANES)])
        near = self.low[:, None] + levels * self.step[:, None]
        self.total, self.norm, self.error = near.sum(1), np.linalg.norm(turned, axis=1), np.linalg.norm(turned - near, axis=1)


@dataclass
class _Rows:
    ids: np.ndarray
    labels: np.ndarray
    units: np.ndarray
    codes: np.ndarray
    along: np.ndarray
    norm: np.ndarray
    rest: np.ndarray

    @staticmethod
    def of(batch: pa.RecordBatch) -> _Rows:
        column = lambda name: batch.column(name)
        codes = _matrix(column("codes"), np.uint64)
        return _Rows(column("id").to_numpy(), column("label").to_numpy(), _matrix(column("units"), np.int32),
                     codes.reshape(len(codes), _CODES, -1), _matrix(column("along"), np.float64),
                     column("norm").to_numpy(), column("rest").to_numpy())


def _intervals(search: _Search, part: slice, rows: _Rows) -> tuple[np.ndarray, np.ndarray]:
    """Estimated scores of some anchors with all rows, and how far the true ones can lie from them."""
    n = (len(search.ids[part]), len(rows.ids))
    estimate = np.zeros(n, np.float32)
    for code in range(_CODES):
        common = np.zeros(n, np.int32)
        for bit, plane in enumerate(search.planes):
            for word in range(plane.shape[1]):
                both = np.bitwise_count(plane[part, word, None] & rows.codes[:, code, word])
                common += both.astype(np.int32) << bit
        estimate += common * (2 * rows.along[:, code]).astype(np.float32)
    ones = np.bitwise_count(rows.codes).sum(2)
    estimate *= search.step[part, None].astype(np.float32)
    estimate += (search.low[part, None] * (2 * rows.along * ones).sum(1) - search.total[part, None] * rows.along.sum(1)).astype(np.float32)
    seen = rows.norm + rows.rest  # no code vector is longer
    reach = search.norm[part, None] * rows.rest + search.error[part, None] * seen
    return estimate, (reach + 1e-4 * search.norm[part, None] * seen + 1).astype(np.float32)


def _scores(a: np.ndarray, b: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Whole inner products of rows `i` of `a` and `j` of `b`."""
    found = np.empty(len(i), np.int64)
    for at in range(0, len(i), 1 << 15):
        part = slice(at, at + (1 << 15))
        found[part] = np.einsum("ij,ij->i", a[i[part]], b[j[part]], dtype=np.int64)
    return found


def _best(group: np.ndarray, ids: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Places of the `k` highest scores of each group; ties go to smaller ids."""
    order = np.lexsort((ids, -score, group))
    ordered = group[order]
    starts = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])[:len(order)])
    rank = np.arange(len(order)) - np.repeat(starts, np.diff(np.append(starts, len(order))))
    return order[rank < k]


def _searched(search: _Search, k: int, width: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The best `k` of every group among the rows of one task."""
    search.coarse(width)
    found = [np.zeros(0, np.int64)] * 3  # group, id, score
    open_from = search.least.copy()
    for batch in batches:
        for at in range(0, len(batch), _ROWS):
            rows = _Rows.of(batch.slice(at, _ROWS))
            i, j = _candidates(search, rows, open_from)
            score = _scores(search.units, rows.units, i, j)
            group = np.arange(search.count[i].sum()) + np.repeat(search.first[i] - np.cumsum(search.count[i]) + search.count[i], search.count[i])
            j, score = np.repeat(j, search.count[i]), np.repeat(score, search.count[i])
            new = (score >= open_from[group]) & (score <= search.most[group])
            found = [np.concatenate(x) for x in zip(found, (group[new], rows.ids[j[new]], score[new]))]
            kept = _best(*found, k)
            found = [x[kept] for x in found]
            full = np.flatnonzero(np.bincount(found[0], minlength=len(open_from)) == k)
            last = np.searchsorted(found[0], full, "right") - 1
            open_from[full] = found[2][last]
    anchor = np.repeat(np.arange(len(search.ids)), search.count)
    group, ids, score = found
    yield pa.RecordBatch.from_arrays(
        [pa.array(x) for x in (search.ids[anchor][group], search.positive_id[group], search.positive_score[group], ids, score)],
        [c.split()[0] for c in _FOUND.split(", ")])


def _candidates(search: _Search, rows: _Rows, open_from: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of anchors and rows whose interval touches a range that is still open."""
    found = []
    some = np.flatnonzero(search.count)
    floor, top = np.full(len(search.ids), np.inf), np.full(len(search.ids), -np.inf)
    if len(some):
        floor[some] = np.minimum.reduceat(open_from, search.first[some])
        top[some] = np.maximum.reduceat(search.most, search.first[some])
    for at in range(0, len(search.ids), _ANCHORS):
        part = slice(at, at + _ANCHORS)
        estimate, reach = _intervals(search, part, rows)
        wanted = (search.labels[part, None] == rows.labels) == search.own_label
        wanted &= search.ids[part, None] != rows.ids
        wanted &= (estimate + reach >= floor[part, None]) & (estimate - reach <= top[part, None])
        i, j = np.nonzero(wanted)
        found.append((i + at, j))
    return tuple(np.concatenate(x) for x in zip(*found))


def _search(codes: DataFrame, search: _Search, k: int, width: int) -> DataFrame:
    shared: Broadcast = codes.sparkSession.sparkContext.broadcast(search)
    found = codes.mapInArrow(lambda batches: _searched(shared.value, k, width, batches), _FOUND)
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.col("score").desc(), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                        label_col: str = "label", scale: int = 256, positives: int = 5, negatives: int = 5,
                        least_percent: int = 80, most_percent: int = 100, anchor_bytes: int = ANCHOR_BYTES) -> DataFrame:
    """For every anchor and each of its best `positives` other rows of the same label, the best `negatives` rows
    of other labels that score from `least_percent` to `most_percent` of what the positive does:
    `anchor_id, positive_id, rank, negative_id, positive_score, negative_score`.

    A component x counts as floor(`scale` * x), cut to 26 bits; scores are inner products of these. Higher scores
    come first, ties by smaller id. Rows without id, label or vector, or with a component that is null or not finite, take no
    part. Shorter vectors are padded with zeros. Of rows that repeat an id, the one with the smallest label and
    vector counts. Every row is compared with every anchor, so time grows with the product of both;
    anchors go through the driver `anchor_bytes` at a time.
    """
    spark = vectors.sparkSession
    vector = vectors[vector_col]
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(vectors[id_col].isNotNull() & vectors[label_col].isNotNull() & vector.isNotNull() & finite).select(
        vectors[id_col].cast("long").alias("id"), F.struct(
            vectors[label_col].alias("label"), vector.alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("anchor")).alias("row"))
    rows = rows.groupBy("id").agg(F.min("row").alias("row")).select(
        "id", F.xxhash64("row.label").alias("label"), "row.anchor", "row.vector")
    dimensions = max(1, vectors.agg(F.max(F.size(vector))).first()[0] or 1)
    width = max(64, 1 << (dimensions - 1).bit_length())
    codes = written(rows.mapInArrow(lambda batches: _encode(batches, dimensions, width, scale), _ENCODED), "vector-codes")

    anchors = codes.where("anchor").select("id", "label", "units")
    passes = -(-anchors.count() * dimensions * 8 // anchor_bytes)
    results = shared_folder(spark, "hard-negatives")
    columns = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    spark.createDataFrame([], columns).write.parquet(results)
    for turn in range(passes):
        some = anchors.where(F.pmod(F.xxhash64("id"), F.lit(passes)) == turn).orderBy("id").toArrow().combine_chunks()
        if some.num_rows:
            found = _negatives(codes, some, width, positives, negatives, least_percent, most_percent)
            found.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
                         F.col("score").alias("negative_score")).write.mode("append").parquet(results)
    return spark.read.schema(columns).parquet(results)


def _negatives(codes: DataFrame, anchors: pa.Table, width: int, positives: int, negatives: int, least: int, most: int) -> DataFrame:
    ids, labels = (anchors.column(c).to_numpy() for c in ("id", "label"))
    units, n = _matrix(anchors.column("units"), np.int32), len(ids)
    whole = np.iinfo(np.int64)
    own = _search(codes, _Search(ids, labels, units, True, np.arange(n), np.ones(n, np.int64), np.full(n, whole.min), np.full(n, whole.max),
                                 np.zeros(n, np.int64), np.zeros(n, np.int64)), positives, width)
    own = own.select("anchor_id", "id", "score").orderBy("anchor_id", F.col("score").desc(), "id").toArrow()
    anchor, positive, score = (own.column(c).to_numpy() for c in ("anchor_id", "id", "score"))
    first = np.searchsorted(anchor, ids)
    return _search(codes, _Search(ids, labels, units, False, first, np.searchsorted(anchor, ids, "right") - first,
                                  -(-least * score // 100), most * score // 100, positive, score), negatives, width)
