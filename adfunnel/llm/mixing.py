"""Mixing of sources to target weights, with whole sources repeated or thinned out to meet them.

Documents of a source lie in random order and are cut into blocks of about equal size. The mix takes every
block as often as the source's target asks for, which gives each source an exact quota of blocks. A tree then
divides the quotas among output shards: each node draws, without replacement, the blocks of every source that
go to its first half, so that shards are random samples of the whole mix although no block is moved to find
out. A shard takes its blocks from one run of each source's random order, and is shuffled by itself.

Everything is drawn by hashes of a seed, so a rerun over the same documents gives the same mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adfunnel.llm.tables import fresh_names, spread_join, written

#: Words and documents of one block, about.
BLOCK_SIZE = 1 << 16
#: Words of one output shard, about.
SHARD_SIZE = 1 << 24
#: Blocks summed up at once when a source's blocks are laid end to end.
_STRIDE = 4096


def word_count(text: Column) -> Column:
    """Stretches without ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("long")


def _source_key(source: Column) -> Column:
    """Text that tells null from every other source."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def _fraction(*values: Column) -> Column:
    """A number from 0 (included) to 1 (excluded), drawn by a hash."""
    return F.shiftrightunsigned(F.xxhash64(*values), 11) / F.lit(float(1 << 53))


def source_targets(sizes: DataFrame, max_repeats: int = 3) -> DataFrame:
    """Add `target` to rows of `size` and `weight`, one for each source.

    The sources share the sum of all sizes by weight. No target exceeds `max_repeats` times its source's
    size; what is cut off is shared again by weight. Sources with no weight (null, 0 or less) get nothing.
    """
    weight = F.greatest(F.coalesce(F.col("weight").cast("double"), F.lit(0.0)), F.lit(0.0))
    rows = sizes.withColumns({"weight": weight, "most": F.col("size") * F.lit(float(max_repeats))})
    level = F.when(F.col("weight") > 0, F.col("most") / F.col("weight"))
    # By rising size per weight: each source's share of what is left once all before it got their most.
    order = Window.orderBy(level.asc_nulls_last(), "number")
    before, everything = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = F.sum("size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    rows = rows.withColumns({"level": level, "share": F.when(
        F.col("weight") > 0, left / F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing)))})
    reached = F.max(F.when(F.col("level") > F.col("share"), F.col("share"))).over(everything)
    target = F.when(F.col("weight") == 0, 0.0).when(F.col("level") <= F.col("share"), F.col("most"))
    return rows.withColumn("target", target.otherwise(reached * F.col("weight"))).drop("level", "share", "most")


def _good_ones(good: Column, others: Column, drawn: Column, chance: Column) -> Column:
    """How many of `drawn` items, taken without replacement from `good` and `others`, are good ones: the
    value that the hypergeometric distribution reaches at `chance`. Values further than ten standard deviations
    from the mean have no share that a double could hold."""
    everything = good + others
    mean = drawn * good / everything
    reach = 10 * F.sqrt(mean * others / everything) + 30
    least = F.greatest(F.lit(0), drawn - others, F.floor(mean - reach))
    values = F.sequence(least, F.least(good, drawn, F.ceil(mean + reach)))

    def following(state: Column, x: Column) -> Column:
        return state["p"] * (good - x) * (drawn - x) / ((x + 1) * (others - drawn + x + 1))

    total = F.aggregate(values, F.struct(F.lit(1.0).alias("p"), F.lit(0.0).alias("sum")), lambda s, x: F.struct(
        following(s, x).alias("p"), (s["sum"] + s["p"]).alias("sum")))["sum"]
    start = F.struct(F.lit(1.0).alias("p"), (total * chance).alias("left"), F.lit(0).cast("long").alias("n"))
    below = F.aggregate(values, start, lambda s, x: F.struct(
        following(s, x).alias("p"), (s["left"] - s["p"]).alias("left"),
        (s["n"] + (s["left"] > s["p"]).cast("long")).alias("n")))["n"]
    return F.when((good > 0) & (drawn > 0), F.least(least + below, good, drawn)).otherwise(F.lit(0).cast("long"))


def _halves(nodes: DataFrame, blocks: int, shards: int, seed: int) -> DataFrame:
    """Divide every node of more than one shard: the first half of its shards and the rest."""
    def upto(shard: Column) -> Column:
        return F.floor(shard * F.lit(blocks) / F.lit(shards)).cast("long")

    first, count = F.col("first"), F.col("shards")
    half = F.floor(count / 2).cast("long")
    held = F.aggregate("quotas", F.lit(0).cast("long"), lambda total, q: total + q["count"])
    start = F.struct((upto(first + half) - upto(first)).alias("drawn"), held.alias("held"),
                     F.expr("cast(array() as array<bigint>)").alias("taken"))

    def draw(state: Column, quota: Column) -> Column:
        others = state["held"] - quota["count"]
        n = _good_ones(quota["count"], others, state["drawn"],
                       _fraction(F.lit(seed), first, count, quota["number"]))
        return F.struct((state["drawn"] - n).alias("drawn"), others.alias("held"),
                        F.concat(state["taken"], F.array(n)).alias("taken"))

    drawn = nodes.withColumn("taken", F.when(count > 1, F.aggregate("quotas", start, draw)["taken"]))

    def side(ahead: bool) -> Column:
        def cut(quota: Column, n: Column) -> Column:
            return F.struct(quota["number"].alias("number"), quota["cycle"].alias("cycle"),
                            (quota["start"] if ahead else quota["start"] + n).alias("start"),
                            (n if ahead else quota["count"] - n).alias("count"))
        quotas = F.filter(F.zip_with("quotas", "taken", cut), lambda q: q["count"] > 0)
        return F.struct((first if ahead else first + half).alias("first"),
                        (half if ahead else count - half).alias("shards"), quotas.alias("quotas"))

    same = F.array(F.struct("first", "shards", "quotas"))
    return drawn.select(F.explode(F.when(count > 1, F.array(side(True), side(False))).otherwise(same)).alias("n")).select("n.*")


def _divided(quotas: DataFrame, shards: int, seed: int) -> DataFrame:
    """`number, block, turn, shard` of every block that is taken, from `number, cycle, count` of every source."""
    quota = F.struct("number", "cycle", F.lit(0).cast("long").alias("start"), "count")
    nodes = quotas.where("count > 0").agg(F.sort_array(F.collect_list(quota)).alias("quotas"), F.sum("count").alias("all"))
    blocks = nodes.first()["all"] or 0
    nodes = nodes.select(F.lit(0).cast("long").alias("first"), F.lit(shards).cast("long").alias("shards"), "quotas")
    for level in range((shards - 1).bit_length()):
        if level % 8 == 7:
            nodes = nodes.repartition("first")
        nodes = _halves(nodes, blocks, shards, seed)
    runs = nodes.select(F.col("first").alias("shard"), F.explode("quotas").alias("q")).select("shard", "q.*")
    taken = runs.select("number", "cycle", "shard", F.explode(F.expr("sequence(start, start + count - 1)")).alias("at"))
    return taken.select("number", F.expr("at % cycle").alias("block"), F.expr("at div cycle").alias("turn"), "shard")


def place_in_mix(docs: DataFrame, weights: DataFrame, keep: Sequence[str] = ("doc_id",), id_col: str = "doc_id",
                 text_col: str = "text", source_col: str = "source", max_repeats: int = 3, seed: int = 0,
                 block_size: int = BLOCK_SIZE, shard_size: int = SHARD_SIZE) -> DataFrame:
    """For every row of `docs` the columns in `keep` as one struct `doc`, with its `size` in words,
    `source_size`, `target` (words the mix wants of its source) and `shards`, the output shard of each copy
    that the mix takes; an empty array if it takes none.

    `weights` has one `weight` for each `source`; null is a source of its own, and one without weight is left
    out. Sizes count words between ASCII white space, none in null or empty texts; such documents are taken
    along with their block. A source's words meet its target up to part of one document. Rows that repeat an
    id within a source are taken alike, and so are equal texts without id.
    """
    unnamed = F.when(docs[id_col].isNull(), docs[text_col])
    rows = docs.select(F.struct(*(docs[c] for c in keep)).alias("doc"), _source_key(docs[source_col]).alias("source"),
                       F.xxhash64(F.lit(seed), docs[id_col], unnamed).alias("key"), word_count(docs[text_col]).alias("size"))
    # Planned from sizes alone, so that texts are read only twice.
    sized = written(rows.select("source", "key", "size"), "mix-sizes")
    wanted = weights.select(_source_key(F.col("source")).alias("source"), "weight").dropDuplicates(["source"])
    sizes = (sized.groupBy("source").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("docs"))
             .join(wanted, "source", "left").withColumn("number", F.row_number().over(Window.orderBy("source"))))
    whole = F.when(F.col("size") > 0, F.floor(F.col("target") / F.col("size"))).otherwise(0).cast("long")
    sources = written(source_targets(sizes, max_repeats).withColumns({
        "cycle": F.ceil((F.col("size") + F.col("docs")) / F.lit(float(block_size))).cast("long"), "whole": whole,
    }).withColumn("rest", F.col("target") - F.col("whole") * F.col("size")).select(
        "source", "number", "cycle", "whole", "rest", "target", F.col("size").alias("source_size")), "mix-sources")

    def in_blocks(found: DataFrame) -> DataFrame:
        block = F.floor(_fraction(F.lit(seed), F.col("key")) * F.col("cycle")).cast("long")
        return spread_join(found, sources, "source", F.col("key"), "inner").withColumn("block", block)

    last = written(_last_blocks(in_blocks(sized)), "mix-last-blocks")
    quotas = sources.join(last, "number", "left").select(
        "number", "cycle", (F.col("whole") * F.col("cycle") + F.coalesce("last_block", F.lit(0))
                            + F.coalesce((F.size("chosen") > 0).cast("long"), F.lit(0))).alias("count"))
    mixed = sources.agg(F.sum("target")).first()[0] or 0
    taken = _divided(quotas, max(1, round(mixed / shard_size)), seed).groupBy("number", "block").agg(
        F.sort_array(F.collect_list(F.struct("turn", "shard"))).alias("turns"))
    taken = taken.join(last.select("number", F.col("last_block").alias("block"), "chosen"), ["number", "block"], "left")
    # The last block of the last turn gives only some of its documents.
    own = F.filter("turns", lambda t: (t["turn"] < F.col("whole")) | F.col("chosen").isNull()
                   | F.array_contains("chosen", F.col("key")))
    return in_blocks(rows).join(taken, ["number", "block"], "left").select(
        "doc", "size", "source_size", "target",
        F.coalesce(F.transform(own, lambda t: t["shard"]), F.expr("cast(array() as array<bigint>)")).alias("shards"))


def _last_blocks(placed: DataFrame) -> DataFrame:
    """`number, last_block, chosen` of every source whose last turn is a part of it: how many blocks that turn
    takes whole, and the keys of the documents that it takes of the next one."""
    stretch = F.expr(f"block div {_STRIDE}").alias("stretch")
    blocks = placed.where("rest > 0").groupBy("number", "rest", "block").agg(F.sum("size").alias("size"))
    ahead = Window.partitionBy("number").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    stretches = blocks.groupBy("number", stretch).agg(F.sum("size").alias("size")).select(
        "number", "stretch", F.coalesce(F.sum("size").over(ahead), F.lit(0)).alias("ahead"))
    within = Window.partitionBy("number", "stretch").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    last = (blocks.withColumn("stretch", stretch).join(stretches, ["number", "stretch"])
            .withColumn("left", F.col("rest") - F.col("ahead") - F.coalesce(F.sum("size").over(within), F.lit(0)))
            .where("left > 0 and left <= size").select("number", "block", "left"))
    docs = (placed.where("size > 0").join(last, ["number", "block"]).groupBy("number", "block", "left", "key")
            .agg(F.sum("size").alias("size")).groupBy("number", "block", "left")
            .agg(F.sort_array(F.collect_list(F.struct("size", "key")), asc=False).alias("docs")))
    # Long documents first, each if it still fits, so that little is missing in the end.
    start = F.struct(F.col("left"), F.expr("cast(array() as array<bigint>)").alias("chosen"))
    chosen = F.aggregate("docs", start, lambda s, d: F.when(d["size"] <= s["left"], F.struct(
        (s["left"] - d["size"]).alias("left"), F.concat(s["chosen"], F.array(d["key"])).alias("chosen"))).otherwise(s))
    return docs.select("number", F.col("block").alias("last_block"), chosen["chosen"].alias("chosen"))


def mix_sources(docs: DataFrame, weights: DataFrame, seed: int = 0, **options) -> DataFrame:
    """The mix itself: rows of `docs`, repeated as often as the mix takes them, with their `shard` (named
    otherwise if `docs` has such a column). Each shard lies in one partition, in random order. Options are
    those of `place_in_mix`."""
    shard, = fresh_names(docs, "shard")
    placed = place_in_mix(docs, weights, keep=docs.columns, seed=seed, **options)
    copies = placed.select("doc", F.posexplode("shards").alias("copy", "shard"))
    order = F.xxhash64(F.lit(seed), F.col("shard"), F.col("copy"), F.xxhash64("doc"))
    return (copies.withColumn("order", order).repartition("shard").sortWithinPartitions("shard", "order")
            .select("doc.*", F.col("shard").alias(shard)))
