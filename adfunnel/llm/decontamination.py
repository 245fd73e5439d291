"""Benchmark decontamination: seeds find candidate passages, alignment scores them.

Every sequence of a few words of a test item is a seed: a text that has one is compared with the item
around that place by Smith-Waterman alignment of words, so that copies with changed, added or missing
words are found as well. Common seeds count too, as edits may leave no others. With many items, most pairs share
nothing but such a seed: those with too few words in common for the least score are passed over, all pairs of a
block at once and then place by place, before any alignment.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adfunnel.llm.text_blocks import LOWER, PLAIN_WORD, RollingHash, TextBlock, mix, ranges, text_blocks

SEED_WORDS = 3
#: Least share of an item's best possible alignment score.
LEAST_SCORE = 0.5
MATCH, MISMATCH, GAP = 2, -1, -1
#: Items held by each task at once. More items are searched for in further passes over the corpus.
ITEMS_AT_ONCE = 100_000
#: Words of text that are aligned at once.
_CELLS = 1 << 16


@dataclass
class Items:
    """Test items by number: ids, word hashes, and their seeds in order of hash."""

    ids: list
    words: list[np.ndarray]
    seeds: np.ndarray
    seed_item: np.ndarray
    seed_at: np.ndarray

    @classmethod
    def of(cls, ids: list, texts: list[str | None]) -> Items:
        words = []
        for block in text_blocks(pa.array(texts, pa.string())):
            hashes, first = _word_hashes(block)
            words += [hashes[a:b] for a, b in zip(first, first[1:])]
        seeds = [RollingHash(w).windows(SEED_WORDS) for w in words]
        item = np.repeat(np.arange(len(words)), [len(s) for s in seeds])
        at = np.concatenate([np.arange(len(s)) for s in seeds] or [np.zeros(0, int)])
        seeds = np.concatenate(seeds or [np.zeros(0, np.uint64)])
        order = np.argsort(seeds, kind="stable")
        return cls(ids, words, seeds[order], item[order], at[order])


def _word_hashes(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    data = LOWER[block.data]
    words = TextBlock(block.first_row, data, block.offsets).words(PLAIN_WORD)
    return words.hashes(data), words.first


def _hits(seeds: np.ndarray, hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words that begin a seed: their text, their place in the block, and the seed's first index."""
    found = RollingHash(hashes).windows(SEED_WORDS)
    if not len(seeds) or not len(found):
        return (np.zeros(0, int),) * 3
    index = np.minimum(np.searchsorted(seeds, found), len(seeds) - 1)
    places = np.flatnonzero(seeds[index] == found)
    texts = np.searchsorted(first, places, "right") - 1
    inside = places + SEED_WORDS <= first[texts + 1]
    return texts[inside], places[inside], index[places[inside]]


def _padded(rows: list[np.ndarray], filler: int) -> np.ndarray:
    """Rows side by side; `filler` is no word's hash."""
    sizes = np.array([len(r) for r in rows])
    found = np.full((len(rows), sizes.max()), filler, np.uint64)
    found[np.arange(found.shape[1]) < sizes[:, None]] = np.concatenate(rows)
    return found


def align(items: list[np.ndarray], texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best local alignment of the words of each item with those of the text beside it: shares of the best possible
    score, and the ranges of the texts' words that they cover. All pairs advance together, word by word of the items."""
    words, text = _padded(items, 0), _padded(texts, 1)
    n, width = text.shape[0], text.shape[1] + 1
    places = np.arange(width, dtype=np.int32)
    steps, pairs = places * GAP, np.arange(n)
    row, start = np.zeros((n, width), np.int32), np.tile(places, (n, 1))
    best, begin, end = (np.zeros(n, np.int32) for _ in range(3))
    for word in words.T:
        cell, origin = row + GAP, start.copy()  # the item has a word more
        diagonal = row[:, :-1] + np.where(text == word[:, None], MATCH, MISMATCH)
        better = diagonal >= cell[:, 1:]
        cell[:, 1:], origin[:, 1:] = np.where(better, diagonal, cell[:, 1:]), np.where(better, start[:, :-1], origin[:, 1:])
        fresh = cell <= 0
        cell, origin = np.where(fresh, 0, cell), np.where(fresh, places, origin)
        level = cell - steps  # the text has words more: the best cell to the left, less its distance
        reached = np.maximum.accumulate(level, axis=1)
        source = np.maximum.accumulate(np.where(level == reached, places, 0), axis=1)
        row, start = reached + steps, np.take_along_axis(origin, source, 1)
        top = row.argmax(1)
        higher = row[pairs, top] > best
        best[higher] = row[pairs, top][higher]
        begin[higher], end[higher] = start[pairs, top][higher], top[higher]
    return best / (MATCH * np.array([len(i) for i in items])), begin, end


def _candidates(items: Items, hashes: np.ndarray, first: np.ndarray, least: float) -> Iterator[tuple[int, int, list[int]]]:
    """(text, item, begins) of texts and items that share a seed and enough words; the seeds say where the item begins."""
    texts, places, index = _hits(items.seeds, hashes, first)
    if not len(texts):
        return
    times = np.searchsorted(items.seeds, items.seeds[index], "right") - index
    hit, seed = np.repeat(np.arange(len(times)), times), ranges(index, times)
    pair, begin = texts[hit] * len(items.words) + items.seed_item[seed], places[hit] - items.seed_at[seed]
    order = np.lexsort((begin, pair))
    pair, begin = pair[order], begin[order]
    new = np.flatnonzero(np.append(True, pair[1:] != pair[:-1]))
    text, item = np.divmod(pair[new], len(items.words))

    sizes = np.array([len(w) for w in items.words])
    own = lambda words, texts: mix(words ^ mix(texts.astype(np.uint64)))
    present = np.unique(own(hashes, np.repeat(np.arange(len(first) - 1), np.diff(first))))
    wanted = own(np.concatenate(items.words)[ranges((np.cumsum(sizes) - sizes)[item], sizes[item])], np.repeat(text, sizes[item]))
    found = present[np.minimum(np.searchsorted(present, wanted), len(present) - 1)] == wanted
    common = np.add.reduceat(found.astype(int), np.cumsum(sizes[item]) - sizes[item])
    ends = np.append(new[1:], len(pair))
    for i in np.flatnonzero(common >= least * sizes[item]).tolist():
        yield int(text[i]), int(item[i]), np.unique(begin[new[i]:ends[i]]).tolist()


def _matches(items: Items, hashes: np.ndarray, first: np.ndarray, least: float) -> Iterator[tuple[int, int, int, int, float]]:
    """(text, item, start, end, score) of every item in every text of a block; the best place of each."""
    pairs, windows = [], []  # windows: number of the pair, first and last word
    for text, item, begins in _candidates(items, hashes, first, least):
        words, begin, end = items.words[item], int(first[text]), int(first[text + 1])
        size = len(words)
        reach = int((1 - least) * MATCH * size / -GAP) + 1  # with more words added, the score is too low
        near: list[list[int]] = []  # first and last begin of those that are aligned together
        for at in begins:
            if near and at - near[-1][0] <= size:
                near[-1][1] = at
            else:
                near.append([at, at])
        for low, high in near:
            low, high = max(begin, low - reach), min(end, high + size + reach)
            if np.isin(words, hashes[low:high]).mean() >= least:  # or else too few, even if all were in order
                windows.append((len(pairs), low, high))
        pairs.append((text, item))

    best: dict[int, tuple[float, int, int]] = {}
    windows.sort(key=lambda w: (w[2] - w[1], w))  # windows of like width are aligned together
    at = 0
    while at < len(windows):
        count = max(1, _CELLS // (windows[at][2] - windows[at][1]))
        group, at = windows[at:at + count], at + count
        aligned = align([items.words[pairs[pair][1]] for pair, _, _ in group], [hashes[low:high] for _, low, high in group])
        for (pair, low, _), score, a, b in zip(group, *(x.tolist() for x in aligned)):
            place = score, -(low + a), -(low + b)  # of equal scores the first place
            best[pair] = max(best.get(pair, place), place)
    for pair, (score, a, b) in sorted(best.items()):
        if score >= least:
            text, item = pairs[pair]
            yield text, item, -a - int(first[text]), -b - int(first[text]), score


def _item_parts(benchmark: DataFrame, item_id: str, item_text: str) -> Iterator[Items]:
    """The test items, in parts of bounded size. Items of fewer words than a seed are never found."""
    items = benchmark.select(benchmark[item_id].alias("id"), benchmark[item_text].alias("text")).distinct()
    parts = -(-items.count() // (ITEMS_AT_ONCE // 2)) or 1
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(parts)) == part).collect()
        yield Items.of([r["id"] for r in rows], [r["text"] for r in rows])


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                            item_id: str = "item_id", item_text: str = "text",
                            least_score: float = LEAST_SCORE) -> DataFrame:
    """One row for each text and test item that it holds: `id_col`, `item_id`, `start_word`, `end_word`
    (words of the text from 0, end exclusive) and `score`, 1 for an exact copy.

    Null and empty texts and items match nothing. A repeated document has its own rows. If both tables name their
    ids alike, that of the item is led by `item_`.
    """
    kinds = docs.schema[id_col].dataType.simpleString(), benchmark.schema[item_id].dataType.simpleString()
    schema = f"id {kinds[0]}, item {kinds[1]}, start_word long, end_word long, score double"
    texts = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    result = None
    for items in _item_parts(benchmark, item_id, item_text):
        shared = docs.sparkSession.sparkContext.broadcast(items)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block in text_blocks(batch.column(1)):
                    found = list(_matches(shared.value, *_word_hashes(block), least_score))
                    rows = pa.array([block.first_row + m[0] for m in found], pa.int64())
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(rows), pa.array([shared.value.ids[m[1]] for m in found], item_type),
                         *(pa.array([m[i] for m in found], t) for i, t in ((2, pa.int64()), (3, pa.int64()), (4, pa.float64())))],
                        ["id", "item", "start_word", "end_word", "score"])

        item_type = pa.array(items.ids).type if items.ids else pa.int64()
        part = texts.mapInArrow(search, schema)
        result = part if result is None else result.unionByName(part)
    return result.withColumnsRenamed({"id": id_col, "item": f"item_{item_id}" if item_id == id_col else item_id})


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_id: str = "item_id",
                      item_text: str = "text", least_score: float = LEAST_SCORE) -> DataFrame:
    """`docs` without the rows whose text holds a test item. Null and empty texts stay, and so do repeated rows."""
    place = docs.columns.index(text_col)
    clean = docs
    for items in _item_parts(benchmark, item_id, item_text):
        shared = docs.sparkSession.sparkContext.broadcast(items)

        def keep(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                kept = np.ones(batch.num_rows, bool)
                for block in text_blocks(batch.column(place)):
                    for match in _matches(shared.value, *_word_hashes(block), least_score):
                        kept[block.first_row + match[0]] = False
                yield batch.filter(pa.array(kept))

        clean = clean.mapInArrow(keep, docs.schema)
    return clean
