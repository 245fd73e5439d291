"""Near-duplicate classes by weighted MinHash with hashed darts.

A text is a weighted set of sequences of five words. Every element spans a region as wide as its weight,
into which darts fall at places that only its hash decides. Each dart belongs to one coordinate of the
signature, and the earliest dart of a coordinate stays. Two texts share it as often as their weighted
Jaccard similarity says, and the work hardly depends on the number of elements.

Signatures are cut into bands. In each group of texts with an equal band, all texts are compared with one
of them, the hub. Those that resemble it are in one class and need no comparison with one another; only
the others are compared with the rest of the group. Comparisons are exact, on the elements themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adfunnel.llm.tables import fresh_names, spread_join, written
from adfunnel.llm.text_blocks import LOWER, PLAIN_WORD, RollingHash, TextBlock, mix, text_blocks
from adfunnel.operators.identity_graph import connected_components

SHINGLE_WORDS = 5
LEAST_SIMILARITY = 0.8
BANDS = 32
BAND_ROWS = 8
#: Texts of one hub that a task handles. Larger groups are dealt over several tasks.
GROUP_ROWS = 1024
#: Bytes of text whose signatures are drawn at once.
BLOCK_BYTES = 1 << 17

_ODD = np.uint64(0xD1B54A32D192ED03)
_RANK_BITS = 40


def dart_signatures(elements: np.ndarray, weights: np.ndarray, first: np.ndarray, size: int) -> np.ndarray:
    """Signatures of weighted sets: [set, coordinate]. Set i has elements `first[i]` to `first[i + 1]`.

    Darts fall on cells of weight 1 and height 1 as a Poisson process of rate 1. A cell that an
    element's weight fills only in part keeps the darts within that part. Empty sets get all ones.
    """
    n = len(first) - 1
    found = np.full(n * size, ~np.uint64(0))
    columns = np.ceil(weights).astype(np.int64)
    owner = np.repeat(np.arange(len(elements)), columns)
    column = np.arange(len(owner)) - np.repeat(np.cumsum(columns) - columns, columns)
    seeds = mix(elements[owner] + column.astype(np.uint64) * _ODD)
    part = np.minimum(weights[owner] - column, 1.0)
    sets = np.searchsorted(first, owner, "right") - 1
    total = np.bincount(sets, part, n)
    # So many rows of cells fill all coordinates of most sets; the others take as many again.
    rows = np.maximum(1, np.ceil(size * (np.log(size) + 2) / np.maximum(total, 1e-9))).astype(np.int64)
    below = np.zeros(n, np.int64)
    while len(sets):
        times = rows[sets]
        cell = np.repeat(np.arange(len(sets)), times)
        height = np.arange(len(cell)) - np.repeat(np.cumsum(times) - times, times) + below[sets[cell]]
        place = mix(seeds[cell] + height.astype(np.uint64) * np.uint64(0x9FB21C651E98DF25))
        darts = np.searchsorted(_POISSON, place, "right")
        cell, height, place = (np.repeat(x, darts) for x in (cell, height, place))
        turn = np.arange(len(place)) - np.repeat(np.cumsum(darts) - darts, darts)
        place = mix(place ^ (turn.astype(np.uint64) * _ODD))
        inside = (mix(place) >> np.uint64(11)) * 2.0 ** -53 < part[cell]
        cell, height, place = cell[inside], height[inside], place[inside]
        rank = (height.astype(np.uint64) << np.uint64(_RANK_BITS)) | (place >> np.uint64(64 - _RANK_BITS))
        coordinate = sets[cell] * size + (place % np.uint64(size)).astype(np.int64)
        np.minimum.at(found, coordinate, rank)
        below += rows
        open_ = (found.reshape(n, size) == ~np.uint64(0)).any(1)
        more = open_[sets]
        sets, seeds, part = sets[more], seeds[more], part[more]
    return found.reshape(n, size)


def _poisson_steps() -> np.ndarray:
    steps, chance, total = [], np.exp(-1.0), 0.0
    for k in range(1, 18):
        total += chance
        steps.append(int(total * 2 ** 64) if total < 1 else 2 ** 64 - 1)
        chance /= k
    return np.array(steps, np.uint64)


_POISSON = _poisson_steps()


def shingles(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct sequences of five words of every text, their counts, where each text's begin, and a
    hash of all words of each text. A text of fewer words has one sequence, one without words none."""
    data = LOWER[block.data]
    words = TextBlock(block.first_row, data, block.offsets).words(PLAIN_WORD)
    rolling = RollingHash(words.hashes(data))
    whole = rolling.ranges(words.first[:-1], words.first[1:])
    text = words.text_of_word()
    starts = np.arange(len(text))
    full = starts + SHINGLE_WORDS <= words.first[text + 1] if len(text) else np.zeros(0, bool)
    short = np.flatnonzero((np.diff(words.first) > 0) & (np.diff(words.first) < SHINGLE_WORDS))
    owner = np.concatenate([text[full], short])
    hashes = np.concatenate([rolling.ranges(starts[full], starts[full] + SHINGLE_WORDS), whole[short]])
    order = np.lexsort((hashes, owner))
    owner, hashes = owner[order], hashes[order]
    new = np.flatnonzero(np.append(True, (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1]))[:len(owner)])
    counts = np.diff(np.append(new, len(owner)))
    return hashes[new], counts, np.searchsorted(owner[new], np.arange(len(block) + 1)), whole


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per text: its number of words' hash, the hashes of its bands, and its elements as 32-bit values,
    an element that occurs several times having as many."""
    for batch in batches:
        for block in text_blocks(batch.column(1), BLOCK_BYTES):
            hashes, counts, first, whole = shingles(block)
            signatures = dart_signatures(hashes, counts.astype(float), first, BANDS * BAND_ROWS)
            turns = np.arange(BANDS * BAND_ROWS, dtype=np.uint64)
            bands = mix(mix(signatures + turns * _ODD).reshape(len(block), BANDS, BAND_ROWS).sum(2))
            some = np.diff(first) > 0
            turn = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            elements = (mix(np.repeat(hashes, counts) + turn.astype(np.uint64) * _ODD) >> np.uint64(32)).astype(np.uint32)
            ends = np.append(0, np.cumsum(counts))[first]
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(block.first_row, len(block)), pa.array(whole.view(np.int64)),
                pa.array(mix(whole ^ np.diff(first).astype(np.uint64)).view(np.int64) ^ np.diff(ends)),
                pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(some * BANDS)).astype(np.int32)),
                                         pa.array(bands[some].ravel().view(np.int64))),
                pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(elements.view(np.int32)))],
                ["id", "text_key", "text_check", "bands", "elements"])


def _alike(size: Column, edits: Column, least: float) -> Column:
    """Whether two texts of `size` elements together, `edits` of them in one text only, are similar."""
    return size - edits >= least * (size + edits)


def _part(node: str, parts: Column) -> Column:
    return F.pmod(F.xxhash64(node), parts).cast("int")


def _all_parts(parts: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), parts - 1))


def _compared(pairs: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """Pairs (hub, node) with the elements that only one of the two has, and whether they are similar."""
    groups = pairs.groupBy("hub").agg(F.ceil(F.count("*") / GROUP_ROWS).cast("int").alias("parts"))
    dealt = pairs.join(groups.where("parts > 1"), "hub", "left").select("hub", "node", _part("node", F.coalesce("parts", F.lit(1))).alias("part"))
    hubs = texts.select(F.col("node").alias("hub"), F.col("elements").alias("b")).join(groups, "hub").select(
        "hub", "b", _all_parts(F.col("parts")).alias("part"))
    both = dealt.join(texts.select("node", F.col("elements").alias("a")), "node").join(hubs, ["hub", "part"])
    edited = both.select("hub", "node", F.size("a").alias("size"), (F.size("a") + F.size("b")).alias("total"),
                         F.concat(F.array_except("a", "b"), F.array_except("b", "a")).alias("edits"))
    return edited.select("hub", "node", "size", "edits",
                         _alike(F.col("total"), F.size("edits"), least).alias("similar"))


def _links_beside_hubs(compared: DataFrame, least: float) -> DataFrame:
    """Similar pairs of texts with the same hub, of which one at least does not resemble the hub.

    Two texts differ in just those elements in which one of them, but not both, differs from the hub. So
    their short lists of edits give the exact similarity. A group is cut into parts, and so are those of its
    texts that do not resemble the hub; each part of the one meets each part of the other. With few such
    texts, rows grow in proportion to the group.
    """
    groups = (compared.groupBy("hub").agg(F.count("*").alias("n"), F.count_if(~F.col("similar")).alias("others"))
              .where("n > 1 and others > 0")
              .select("hub", *(F.ceil(F.col(c) / GROUP_ROWS).cast("int").alias(f"{c}_parts") for c in ("n", "others"))))
    rows = compared.join(groups, "hub").withColumn("edited", F.size("edits"))
    others = (rows.where("not similar").withColumn("others_part", _part("node", F.col("others_parts")))
              .withColumn("part", _all_parts(F.col("n_parts")))
              .select(*(F.col(c).alias(f"other_{c}") for c in ("hub", "part", "others_part", "node", "size", "edited", "edits"))))
    rows = rows.withColumn("part", _part("node", F.col("n_parts"))).withColumn("others_part", _all_parts(F.col("others_parts")))
    size = F.col("size") + F.col("other_size")
    edits = F.col("edited") + F.col("other_edited") - 2 * F.size(F.array_intersect("edits", "other_edits"))
    pairs = others.join(rows, (F.col("other_hub") == F.col("hub")) & (F.col("other_part") == F.col("part"))
                        & (F.col("other_others_part") == F.col("others_part"))
                        & (F.col("similar") | (F.col("other_node") < F.col("node")))
                        & _alike(size, F.abs(F.col("edited") - F.col("other_edited")), least)
                        & _alike(size, edits, least))
    return pairs.select(F.col("other_node").alias("hub"), "node")


def _links(members: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """Pairs of similar texts that connect all similar texts within the groups (band, node)."""
    sizes = members.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    members = written(members.join(sizes, "band"), "near-groups")
    # The text that shares most groups is the likeliest original of its copies.
    weight = members.groupBy("node").agg(F.sum("n").alias("weight"))
    hubs = (members.join(weight, "node").groupBy("band")
            .agg(F.max(F.struct("weight", -F.col("node"))).alias("top"))
            .select("band", (-F.col("top.col2")).alias("hub")))
    pairs = written(members.join(hubs, "band").where("hub != node").select("hub", "node").distinct(), "near-hubs")
    compared = written(_compared(pairs, texts, least), "near-pairs")
    return compared.where("similar").select("hub", "node").unionByName(_links_beside_hubs(compared, least))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    least_similarity: float = LEAST_SIMILARITY) -> DataFrame:
    """For every row its id, `class_id` (smallest id of its class), `class_size` (rows of the class) and
    `text_key`, which equal wordings share.

    Texts are in one class if a chain of pairs leads from one to the other, each at least
    `least_similarity` alike in weighted sequences of five words. Case and punctuation don't count.
    Null, empty and wordless texts are alone, each with its own id. Null ids never name a class unless
    all its ids are null.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    found = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text")).mapInArrow(
        _described, f"id {kind}, text_key long, text_check long, bands array<long>, elements array<int>")
    rows = written(found.withColumn("row", F.monotonically_increasing_id()), "near-texts")
    key = F.struct("text_key", "text_check")
    worded = rows.where(F.size("bands") > 0)
    texts = worded.groupBy(key.alias("key")).agg(F.min("row").alias("node"), F.min("id").alias("id"), F.count("*").alias("n"))
    texts = written(texts, "near-wordings")
    known = rows.join(texts.select(F.col("node").alias("row")), "row").withColumnRenamed("row", "node")
    members = known.select(F.explode("bands").alias("band"), "node")
    links = _links(members, known.select("node", "elements"), least_similarity)
    edges = links.select(F.least("hub", "node").alias("src"), F.greatest("hub", "node").alias("dst")).distinct()
    groups = texts.join(connected_components(edges), "node", "left").withColumn("component", F.coalesce("component", "node"))
    named = groups.groupBy("component").agg(F.min("id").alias("class_id"), F.sum("n").alias("class_size"))
    classes = groups.join(named, "component").select("key", "class_id", "class_size")
    joined = spread_join(worded.select("id", "text_key", key.alias("key"), "row"), classes, "key", F.col("row"))
    alone = rows.where(F.size("bands") == 0).select(
        "id", F.col("id").alias("class_id"), F.lit(1).cast("long").alias("class_size"), "text_key")
    return joined.select("id", "class_id", "class_size", "text_key").unionByName(alone).withColumnRenamed("id", id_col)


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`docs` with one document of each class, the one with the smallest id.

    Expects ids that name one row each, as they do once exact copies are gone; rows without an id stay.
    """
    gone, = fresh_names(docs, "gone")
    found = near_duplicates(docs, id_col, text_col)
    lost = found.where(F.col(id_col) != F.col("class_id")).select(F.col(id_col).alias(gone))
    return docs.join(lost, docs[id_col] == F.col(gone), "left_anti")
