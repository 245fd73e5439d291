"""Trie of conversation beginnings: every distinct sequence of first turns, with what shares it.

Conversations are dealt to shards by ranges of their turn sequences, so all that share a beginning lie side by
side. A shard sorts a padded matrix of turn ids; where a column, or one before it, changes from one row to the
next, a node starts. Nodes that reach over a shard's edge are seen in several shards. Each shard knows the last
sequence before it and the first one after it, so it counts only what is its own, and parts just add up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adfunnel.llm.mixing import word_count
from adfunnel.llm.tables import written

#: Turns of one shard, about. Small tables are dealt over as many shards as the session has shuffle partitions.
SHARD_TURNS = 1 << 18
#: Columns of turn ids that are sorted at once, so that a few long conversations don't widen every row.
_COLUMNS = 32
#: Ids in one piece of a list that goes on in other shards.
_PIECE = 500
#: Stands for "no turn"; sorts first, as a shorter sequence does.
_NONE = np.iinfo(np.int64).min
_NO_ENDS = hashlib.sha256(b"").hexdigest()
_NODES = ("shard int, node binary, parent binary, depth long, conv_id long, parent_conv_id long, n_convs long, "
          "n_children long, n_leaves long, saved_tokens long, ends_sha256 string, piece long, ids string")


def turn_lists(rows: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
               text_col: str = "text") -> DataFrame:
    """One row for each conversation: `conv_id` and `turns`, an array with `id` (a hash of role and text) and `words`.

    Turns are in order of their number, null first; ties are ordered by role, then by hash. Null roles and
    texts count as empty. Repeated rows are repeated turns. Rows without conversation id are left out.
    """
    role, text = (F.coalesce(rows[c].cast("string"), F.lit("")) for c in (role_col, text_col))
    mark = F.greatest(F.xxhash64(role, text), F.lit(_NONE + 1))
    turn = F.struct(rows[turn_col].alias("turn"), role.alias("role"), mark.alias("id"), word_count(text).alias("words"))
    return (rows.where(rows[id_col].isNotNull()).select(rows[id_col].cast("long").alias("conv_id"), turn.alias("turn"))
            .groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
            .select("conv_id", F.transform("turns", lambda t: F.struct(t["id"], t["words"])).alias("turns")))


def prefix_trie(conversations: DataFrame, shards: int | None = None) -> DataFrame:
    """Nodes of the trie of `conv_id, turns` (as `turn_lists` gives them), each a distinct sequence of first turns.

    For each node: `conv_id`, the smallest of its members; `depth`, the turns in its sequence; the `parent_conv_id`;
    `n_convs` members; `n_children`; `n_leaves`, childless nodes in its subtree; `saved_tokens`, the words that need
    not be read again if each node of the subtree is read once; `ends_sha256`, a digest of the ascending ids of the
    members that end here. Subtrees include their top. The root has depth 0 and also holds conversations without
    turns. An empty table has no nodes. Repeated ids count as conversations of their own.
    """
    spark = conversations.sparkSession
    if shards is None:
        turns = conversations.agg(F.sum(F.size("turns") + 1)).first()[0] or 0
        shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), turns // SHARD_TURNS)
    flat = conversations.select("conv_id", F.col("turns.id").alias("turns"), F.col("turns.words").alias("words"))
    sorted_out = written(flat.repartitionByRange(shards, "turns", "conv_id")
                         .withColumn("shard", F.spark_partition_id()), "conversation-ranges")
    edges = sorted_out.groupBy("shard").agg(F.min("turns").alias("first"), F.max("turns").alias("last"))
    order = Window.orderBy("shard")
    edges = edges.select("shard", F.lag("last").over(order).alias("before"), F.lead("first").over(order).alias("after"))
    parts = written(sorted_out.groupBy("shard").cogroup(edges.groupBy("shard")).applyInArrow(_shard_nodes, _NODES), "trie-parts")

    counts = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
    shared = parts.where("node is not null and ids is null")
    digests = (parts.where("ids is not null").select("node", "shard", "piece", "ids").repartition("node")
               .sortWithinPartitions("node", "shard", "piece").mapInArrow(_digests, "node binary, ends_sha256 string"))
    whole = (shared.groupBy("node").agg(F.min("shard").alias("shard"), F.first("parent").alias("parent"), F.first("depth").alias("depth"),
                                        F.min("conv_id").alias("conv_id"), *(F.sum(c).alias(c) for c in counts))
             .join(digests, "node", "left").fillna({"ends_sha256": _NO_ENDS}))
    # Looked up by shard, as nearly every conversation may lie below one node.
    names = shared.select("node", "shard").join(whole.select("node", F.col("conv_id").alias("name")), "node")
    columns = ["shard", "parent", "conv_id", "depth", "parent_conv_id", *counts, "ends_sha256"]
    nodes = parts.where("node is null").select(columns).unionByName(
        whole.withColumn("parent_conv_id", F.lit(None).cast("long")).select(columns))
    return nodes.join(names.withColumnRenamed("node", "parent"), ["shard", "parent"], "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "name").alias("parent_conv_id"), *counts, "ends_sha256")


def _common(a: pa.Scalar, b: np.ndarray) -> int:
    """Length of the shared beginning; -1 if there is no other sequence."""
    if not a.is_valid:
        return -1
    a = a.values.to_numpy()[:len(b)]
    differ = np.flatnonzero(a != b[:len(a)])
    return int(differ[0]) if len(differ) else len(a)


class _Sequences:
    """Turn ids and words of a shard's conversations in the order of their sequences."""

    def __init__(self, table: pa.Table):
        columns = table.select(["conv_id", "turns", "words"]).combine_chunks()
        turns, words = (columns.column(i).combine_chunks() for i in (1, 2))
        self.ids = columns.column(0).to_numpy()
        offsets = turns.offsets.to_numpy().astype(np.int64)
        self.first, self.length = offsets[:-1], np.diff(offsets)
        self.turns, self.words = turns.values.to_numpy(), words.values.to_numpy()
        self.order, self.starts = self._sort()

    def _matrix(self, rows: np.ndarray, column: int) -> np.ndarray:
        """`_COLUMNS` turn ids of each row from a column on, padded."""
        at = np.arange(column, column + _COLUMNS)
        inside = at < self.length[rows, None]
        found = np.full(inside.shape, _NONE)
        found[inside] = self.turns[(self.first[rows, None] + at)[inside]]
        return found

    def _sort(self) -> tuple[np.ndarray, list[np.ndarray]]:
        """Rows in order, and for each depth from 1 the places in that order where a node starts."""
        order = np.arange(len(self.ids))
        changed = np.zeros(len(order), bool)  # from the row before, in the columns so far
        changed[:1] = True
        starts, column = [], 0
        places = order.copy()  # rows that have all columns so far
        while len(places):
            rows = order[places]
            matrix = self._matrix(rows, column)
            sorted_rows = np.lexsort((self.ids[rows], *matrix.T[::-1], np.cumsum(changed[places])))
            order[places], matrix = rows[sorted_rows], matrix[sorted_rows]
            new = np.ones(matrix.shape, bool)
            new[1:] = matrix[1:] != matrix[:-1]
            new[:, 0] |= changed[places]
            new = np.logical_or.accumulate(new, axis=1)
            for depth in range(min(_COLUMNS, int(self.length[order[places]].max()) - column)):
                starts.append(places[new[:, depth] & (matrix[:, depth] != _NONE)])
            changed[places] = new[:, -1]
            places = places[matrix[:, -1] != _NONE]
            column += _COLUMNS
        return order, starts


def _shard_nodes(table: pa.Table, edge: pa.Table) -> pa.Table:
    """Nodes of one shard. Those that reach over its edges get a `node` digest of their sequence, and only the part
    that lies in this shard; a node counts as a child where it starts, and as a leaf where it ends."""
    rows = _Sequences(table)
    ids, length = rows.ids[rows.order], rows.length[rows.order]
    paths = [rows.turns[rows.first[r]:rows.first[r] + rows.length[r]] for r in (rows.order[0], rows.order[-1])]
    before, after = (_common(edge.column(c)[0], path) for c, path in zip(("before", "after"), paths))
    names = [_path_digests(path, upto) for path, upto in zip(paths, (before, after))]
    shard = table.column("shard")[0].as_py()

    levels = []
    for depth, start in enumerate([np.zeros(1, np.int64), *rows.starts]):
        deep = np.flatnonzero(length >= depth) if depth else np.arange(len(ids))
        at = np.searchsorted(deep, start)
        end = deep[np.append(at[1:], len(deep)) - 1]  # last member
        node = np.full(len(start), None, object)
        goes_on, went_on = np.zeros(len(start), bool), np.zeros(len(start), bool)
        if depth <= after:
            goes_on[-1], node[-1] = True, names[1][depth]
        if depth <= before:
            went_on[0], node[0] = True, names[0][depth]
        n = np.diff(np.append(at, len(deep)))
        words = rows.words[rows.first[rows.order[start]] + depth - 1] if depth else np.zeros(1, np.int64)
        levels.append({
            "start": start, "node": node, "conv_id": np.minimum.reduceat(ids[deep], at), "n_convs": n,
            "n_children": np.zeros(len(start), np.int64), "n_leaves": ((length[end] == depth) & ~goes_on).astype(np.int64),
            "saved_tokens": (n - ~went_on) * words, "new": ~went_on, "ends": np.add.reduceat((length[deep] == depth).astype(np.int64), at)})
    for upper, lower in zip(levels[-2::-1], levels[:0:-1]):
        above = np.searchsorted(upper["start"], lower["start"], "right") - 1
        lower["above"] = above
        np.add.at(upper["n_children"], above, lower["new"])
        for name in ("n_leaves", "saved_tokens"):
            np.add.at(upper[name], above, lower[name])
    return pa.concat_tables(_level_table(shard, depth, levels, ids) for depth in range(len(levels)))


def _path_digests(path: np.ndarray, upto: int) -> list[bytes]:
    """Digests of the first 0, 1, ... `upto` turns of a sequence."""
    digest, found = hashlib.sha256(), []
    for depth in range(upto + 1):
        if depth:
            digest.update(path[depth - 1].tobytes())
        found.append(digest.copy().digest()[:16])
    return found


def _level_table(shard: int, depth: int, levels: list[dict], ids: np.ndarray) -> pa.Table:
    level, n = levels[depth], len(levels[depth]["start"])
    parent, parent_id = np.full(n, None, object), None
    if depth:
        upper = levels[depth - 1]
        parent = upper["node"][level["above"]]
        elsewhere = np.array([p is not None for p in parent], bool)
        parent_id = pa.array(upper["conv_id"][level["above"]], pa.int64(), mask=elsewhere)
    ends = []
    pieces = {"node": [], "piece": [], "ids": []}
    for start, count, node in zip(level["start"].tolist(), level["ends"].tolist(), level["node"]):
        if node is None:
            ends.append(hashlib.sha256(",".join(map(str, ids[start:start + count].tolist())).encode()).hexdigest()
                        if count else _NO_ENDS)
            continue
        ends.append(None)
        for at in range(start, start + count, _PIECE):
            pieces["node"].append(node)
            pieces["piece"].append(at)
            pieces["ids"].append(",".join(map(str, ids[at:min(at + _PIECE, start + count)].tolist())))
    found = {"shard": pa.array([shard] * n, pa.int32()), "node": pa.array(level["node"], pa.binary()),
             "parent": pa.array(parent, pa.binary()), "depth": pa.array(np.full(n, depth), pa.int64()),
             "conv_id": pa.array(level["conv_id"]), "parent_conv_id": parent_id if depth else pa.nulls(n, pa.int64()),
             **{c: pa.array(level[c], pa.int64()) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")},
             "ends_sha256": pa.array(ends, pa.string()), "piece": pa.nulls(n, pa.int64()), "ids": pa.nulls(n, pa.string())}
    nodes, m = pa.table(found), len(pieces["node"])
    if not m:
        return nodes
    lists = {"shard": pa.array([shard] * m, pa.int32()), "node": pa.array(pieces["node"], pa.binary()),
             "piece": pa.array(pieces["piece"], pa.int64()), "ids": pa.array(pieces["ids"], pa.string())}
    return pa.concat_tables([nodes, pa.table({f.name: lists.get(f.name, pa.nulls(m, f.type)) for f in nodes.schema})])


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's pieces, joined by commas as they stream by in order."""
    node, digest = None, None
    for batch in batches:
        found = []
        for name, ids in zip(batch.column(0).to_pylist(), batch.column(3)):
            if name != node:
                if node is not None:
                    found.append((node, digest.hexdigest()))
                node, digest = name, hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(ids.as_buffer())
        yield _digest_batch(found)
    if node is not None:
        yield _digest_batch([(node, digest.hexdigest())])


def _digest_batch(found: list[tuple[bytes, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([n for n, _ in found], pa.binary()), pa.array([d for _, d in found], pa.string())],
                                      ["node", "ends_sha256"])
