"""Repeated passages: every window of a given width whose content also lies elsewhere in the corpus.

Windows are sequences of words or of bytes. Each is tied to a seed, the one of its short sub-sequences
with the smallest hash, so equal windows have equal seeds. A first pass over the texts finds the seeds that
recur and keeps them in a bit filter of bounded size. A second pass sends only what surrounds recurring seeds to
the task that owns the seed, where equal windows meet; those of words are located there by automata of the
recurring ones. Windows that repeat within one block of texts are
settled there and sent once, so a passage that fills the corpus costs a few rows per block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adfunnel.llm.phrase_automata import located, recurring
from adfunnel.llm.text_blocks import RollingHash, TextBlock, mix, ranges, text_blocks

#: Most bits of the filter of recurring seeds (128 MB); fuller filters let more windows be sent.
MAX_FILTER_BITS = 1 << 30
#: Bytes of text for each owner of seeds.
BYTES_PER_OWNER = 16 << 20
_BLOCK = 2 << 20
#: Windows of bytes and of words that an owner compares at once, unless more of them share a seed.
_PIECES = {False: 1 << 20, True: 1 << 13}
#: Bytes of a word's hash that are sent.
_WORD_BYTES = 6
#: Bits for the place of a seed in its block; the rest holds its hash. Arrow texts have at most 2 ** 31 bytes.
_PLACE_BITS = np.uint64(31)


@dataclass(frozen=True)
class WindowKind:
    """Windows of `width` words or bytes with seeds of `seed` such units. If `later_only`, only windows
    that also start earlier (smaller id, or same text and smaller start) are found; else all copies."""

    width: int
    seed: int
    words: bool
    later_only: bool

    def units(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        if not self.words:
            return block.data, block.offsets
        words = block.words()
        return words.hashes(block.data), words.first


@dataclass
class _Runs:
    """Neighbouring windows with one seed: their first start, how many they are, text and seed hash."""

    start: np.ndarray
    count: np.ndarray
    text: np.ndarray
    seed: np.ndarray

    def take(self, index: np.ndarray) -> _Runs:
        return _Runs(self.start[index], self.count[index], self.text[index], self.seed[index])

    def windows(self) -> tuple[np.ndarray, np.ndarray]:
        """Starts of all windows, and the run of each."""
        run = np.repeat(np.arange(len(self.start)), self.count)
        return ranges(self.start, self.count), run


def _runs(kind: WindowKind, rolling: RollingHash, first: np.ndarray) -> _Runs:
    seeds = rolling.windows(kind.seed)
    span = kind.width - kind.seed + 1
    n = len(seeds) - span + 1
    if n <= 0:
        return _Runs(*(np.zeros(0, np.int64),) * 3, np.zeros(0, np.uint64))
    place = (np.uint64(1) << _PLACE_BITS) - np.uint64(1)
    keys = np.full(-(-len(seeds) // span) * span, ~np.uint64(0))
    keys[:len(seeds)] = (seeds & ~place) | np.arange(len(seeds), dtype=np.uint64)
    grid = keys.reshape(-1, span)
    ahead = np.minimum.accumulate(grid, 1).ravel()
    back = np.minimum.accumulate(grid[:, ::-1], 1)[:, ::-1].ravel()
    chosen = (np.minimum(back[:n], ahead[span - 1:span - 1 + n]) & place).astype(np.int64)
    sizes = np.maximum(np.diff(first) - kind.width + 1, 0)
    text = np.repeat(np.arange(len(sizes)), sizes)
    starts = ranges(first[:-1], sizes)
    new = np.flatnonzero(np.append(True, (np.diff(chosen[starts]) != 0) | (np.diff(text) != 0))[:len(starts)])
    return _Runs(starts[new], np.diff(np.append(new, len(starts))), text[new], seeds[chosen[starts[new]]])


def _recurring_seeds(texts: DataFrame, kind: WindowKind, bits: int, owners: int) -> np.ndarray:
    """Filter with a byte for every 8 values of a seed's hash; set where at least two seeds have it."""
    share = -(-bits // 8 // owners) * 8

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(2), _BLOCK):
                units, first = kind.units(block)
                cells = np.sort((_runs(kind, RollingHash(units), first).seed % np.uint64(bits)).astype(np.int64))
                once = np.append(True, cells[1:] != cells[:-1])[:len(cells)]
                cells = np.sort(np.concatenate([cells[once], np.unique(cells[~once])]))  # two stand for several
                present, edges = _parts(cells // share)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(present, pa.int32()),
                     pa.array([(cells[a:b] - i * share).astype(np.uint32).tobytes() for i, a, b in
                               zip(present.tolist(), edges, edges[1:])], pa.binary())], ["owner", "cells"])

    def count(table: pa.Table) -> pa.Table:
        times = np.zeros(share, np.uint8)
        for cells in table.column("cells"):
            cells = np.frombuffer(cells.as_buffer(), np.uint32)
            times[cells] = np.minimum(times[cells] + 1, 2)
            times[cells[1:][cells[1:] == cells[:-1]]] = 2
        return pa.table({"owner": table.column("owner").slice(0, 1),
                         "bits": pa.array([np.packbits(times > 1).tobytes()], pa.binary())})

    parts = (texts.mapInArrow(gather, "owner int, cells binary")
             .groupBy("owner").applyInArrow(count, "owner int, bits binary").collect())
    found = np.zeros(share // 8 * owners, np.uint8)
    for r in parts:
        found[r["owner"] * share // 8:(r["owner"] + 1) * share // 8] = np.frombuffer(r["bits"], np.uint8)
    return found


def _parts(ordered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values of a sorted array, and where each begins, with the array's end behind them."""
    new = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])[:len(ordered)])
    return ordered[new], np.append(new, len(ordered))


def _flag(kind: WindowKind, hashes: np.ndarray, text: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which windows are covered by what is known here, and which one of each content comes first.
    `text` numbers texts in order of their ids."""
    place = text.astype(np.uint64) << np.uint64(36) | start.astype(np.uint64)
    if kind.later_only and len(place) and (place[1:] < place[:-1]).any():
        by_place = np.argsort(place, kind="stable")
        order = by_place[np.argsort(hashes[by_place], kind="stable")]
    else:
        order = np.argsort(hashes, kind="stable")
    ordered = hashes[order]
    new = np.append(True, ordered[1:] != ordered[:-1])[:len(ordered)]
    group = np.cumsum(new) - 1
    if kind.later_only:
        covered = place[order] > place[order][new][group] if len(group) else np.zeros(0, bool)
    else:
        covered = np.bincount(group)[group] > 1 if len(group) else np.zeros(0, bool)
    flags, first = np.zeros(len(order), bool), np.zeros(len(order), bool)
    flags[order], first[order] = covered, new
    return flags, first


def _joined(starts: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs of neighbouring starts in one group: index of the first of each, and their lengths."""
    new = np.flatnonzero(np.append(True, (np.diff(starts) != 1) | (np.diff(group) != 0))[:len(starts)])
    return new, np.diff(np.append(new, len(starts)))


_ASKED = "owner int, id binary, key binary, start binary, count binary, seed binary, units binary, found binary"
_FOUND = np.dtype([("id", np.int64), ("key", np.int64), ("start", np.int64), ("end", np.int64)])


def repeated_ranges(docs: DataFrame, kind: WindowKind, id_col: str, text_col: str) -> DataFrame:
    """Ranges of units covered by repeated windows: `id, key, start, end`, where `key` is the xxhash64 of
    the text. Ranges of one text may overlap. Null ids count as the largest."""
    texts = docs.select(F.coalesce(docs[id_col].cast("long"), F.lit((1 << 63) - 1)).alias("id"),
                        F.xxhash64(docs[text_col]).alias("key"), docs[text_col].alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    owners = size // BYTES_PER_OWNER + 1
    bits = min(MAX_FILTER_BITS, 1 << max(20, (size // 8).bit_length()))
    recurring = docs.sparkSession.sparkContext.broadcast(_recurring_seeds(texts, kind, bits, owners))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            for block in text_blocks(batch.column(2), _BLOCK):
                here = slice(block.first_row, block.first_row + len(block))
                yield _questions(kind, block, ids[here], keys[here], recurring.value, bits, owners)

    def answer(table: pa.Table) -> pa.Table:
        return _answers(kind, table)

    return (texts.mapInArrow(ask, _ASKED).groupBy("owner")
            .applyInArrow(answer, "id long, key long, start long, end long"))


def _questions(kind: WindowKind, block: TextBlock, ids: np.ndarray, keys: np.ndarray, recurring: np.ndarray,
               bits: int, owners: int) -> pa.RecordBatch:
    units, first = kind.units(block)
    rolling = RollingHash(units)
    runs = _runs(kind, rolling, first)
    cell = (runs.seed % np.uint64(bits)).astype(np.int64)
    runs = runs.take(np.flatnonzero(recurring[cell >> 3] >> (7 - (cell & 7)).astype(np.uint8) & 1))
    starts, run = runs.windows()
    hashes = rolling.ranges(starts, starts + kind.width)
    text = runs.text[run]
    covered, leads = _flag(kind, hashes, np.unique(ids, return_inverse=True)[1][text], starts - first[text])

    new, length = _joined(starts[covered], text[covered])
    found = np.zeros(len(new), _FOUND)
    at, of = starts[covered][new], text[covered][new]
    found["id"], found["key"], found["start"] = ids[of], keys[of], at - first[of]
    found["end"] = found["start"] + length + kind.width - 1

    starts, run, hashes = starts[leads], run[leads], hashes[leads]
    new, length = _joined(starts, run)
    owner = (mix(runs.seed[run[new]]) % np.uint64(owners)).astype(np.int64)
    order = np.argsort(owner, kind="stable")
    new, length, of = new[order], length[order], runs.text[run[new[order]]]
    seed = runs.seed[run[new]]
    present, edges = _parts(owner[order])
    columns = [[] for _ in range(7)]
    for a, b in zip(edges, edges[1:]):
        part = slice(a, b)
        sent = units[ranges(starts[new[part]], length[part] + kind.width - 1)]
        if kind.words:
            sent = sent.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :_WORD_BYTES]
        for column, values in zip(columns, (ids[of[part]], keys[of[part]], starts[new[part]] - first[of[part]],
                                            length[part].astype(np.uint32), seed[part], sent, found[:0])):
            column.append(values.tobytes())
    if len(found):  # settled here; any owner may hand it on
        present = np.append(present, int(keys[0]) % owners)
        for column in columns:
            column.append(b"")
        columns[-1][-1] = found.tobytes()
    return pa.RecordBatch.from_arrays([pa.array(present, pa.int32()), *(pa.array(c, pa.binary()) for c in columns)],
                                      [c.split()[0] for c in _ASKED.split(", ")])


def _answers(kind: WindowKind, table: pa.Table) -> pa.Table:
    """Repeated ranges among all runs that one owner received, taken seed by seed: equal windows share their seed."""
    read = lambda name, dtype: np.concatenate([np.frombuffer(x.as_buffer(), dtype) for x in table.column(name)])
    known = read("found", _FOUND)
    tables = [pa.table({name: known[name] for name in _FOUND.names})]
    ids, keys, start, seed = (read(n, t) for n, t in (("id", np.int64), ("key", np.int64), ("start", np.int64), ("seed", np.uint64)))
    count, units = read("count", np.uint32).astype(np.int64), read("units", np.uint8)
    if kind.words:
        units = np.pad(units.reshape(-1, _WORD_BYTES), ((0, 0), (0, 8 - _WORD_BYTES))).view("<u8").ravel()
    size = count + kind.width - 1
    at = np.cumsum(size) - size
    order = np.argsort(seed, kind="stable")
    _, edges = _parts(seed[order])
    before = np.append(0, np.cumsum(count[order]))[edges]  # windows ahead of each seed
    for part in np.split(order, edges[1:-1][np.diff(before[:-1] // _PIECES[kind.words]) > 0]):
        if len(part):
            tables.append(_compared(kind, ids[part], keys[part], start[part], count[part],
                                    units[ranges(at[part], size[part])]))
    return pa.concat_tables(tables)


def _flag_phrases(kind: WindowKind, hashes: np.ndarray, text: np.ndarray, start: np.ndarray, words: np.ndarray,
                  at: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """As `_flag`, with the occurrences of recurring phrases located by automata. Window i starts at word `at[i]`."""
    covered, phrases = np.zeros(len(at), bool), recurring(hashes)
    found, phrase = located(words, ends, at[phrases], kind.width)
    window = np.searchsorted(at, found)
    if kind.later_only:
        place = (text.astype(np.uint64) << np.uint64(36) | start.astype(np.uint64))[window]
        earliest = np.full(len(phrases), ~np.uint64(0))
        np.minimum.at(earliest, phrase, place)
        window = window[place > earliest[phrase]]
    covered[window] = True
    return covered


def _compared(kind: WindowKind, ids: np.ndarray, keys: np.ndarray, start: np.ndarray, count: np.ndarray,
              units: np.ndarray) -> pa.Table:
    run, size = np.repeat(np.arange(len(count)), count), count + kind.width - 1
    ends = np.cumsum(size)
    at, starts = ranges(ends - size, count), ranges(start, count)
    hashes, text = RollingHash(units).ranges(at, at + kind.width), np.unique(ids, return_inverse=True)[1][run]
    if kind.words:
        covered = _flag_phrases(kind, hashes, text, starts, units, at, ends)
    else:
        covered, _ = _flag(kind, hashes, text, starts)
    new, length = _joined(starts[covered], run[covered])
    of, begin = run[covered][new], starts[covered][new]
    return pa.table({"id": ids[of], "key": keys[of], "start": begin, "end": begin + length + kind.width - 1})


def with_repeated_ranges(docs: DataFrame, kind: WindowKind, id_col: str, text_col: str) -> DataFrame:
    """`id`, `text` and `ranges` (null if there are none) of every row."""
    ranges = repeated_ranges(docs, kind, id_col, text_col).groupBy("id", "key").agg(
        F.collect_list(F.struct("start", "end")).alias("ranges"))
    ranges = ranges.select(F.col("id").alias("own"), F.col("key").alias("own_key"), "ranges")
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    same = ((F.coalesce(rows["id"].cast("long"), F.lit((1 << 63) - 1)) == F.col("own"))
            & (F.xxhash64(rows["text"]) == F.col("own_key")))
    return rows.join(ranges, same, "left").select("id", "text", "ranges")


def covered_units(size: int, ranges: pa.Scalar) -> np.ndarray:
    """Whether each of `size` units lies in one of the ranges."""
    steps = np.zeros(size + 1, np.int64)
    if ranges.is_valid:
        values = ranges.values
        np.add.at(steps, values.field("start").to_numpy(), 1)
        np.add.at(steps, values.field("end").to_numpy(), -1)
    return np.cumsum(steps[:-1]) > 0
