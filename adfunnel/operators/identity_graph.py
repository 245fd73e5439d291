"""Connected identity groups of devices, identity cards and account ids.

Nodes are texts `d:<device>`, `i:<idcard>` and `u:<user id>`; an edge joins the device
of a log row with the identity card (stage 01) or account id (stage 06) of that row.
Devices made only of zeros are placeholders shared by unrelated people and give no node.

Components are found with the alternating large-star / small-star rounds of Kiveris
et al. (2014), which converge in O(log^2 n) rounds whatever the graph's diameter. Each
round is a few shuffles over the edge list; the edge list is checkpointed every round
to the shared checkpoint folder so lineage stays short and lost executors only
recompute one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adfunnel.functions.payload import payload_columns
from adfunnel.schema import REGISTER_PAYLOAD_KEY, STAGE_CUSTOMER, STAGE_REGISTER


def identity_edges(log: DataFrame) -> DataFrame:
    """Distinct undirected edges (src < dst) between device nodes and identity/account nodes."""
    rows = log.where(F.col("release_status").isin(STAGE_CUSTOMER, STAGE_REGISTER)
                     & F.col("device_num").isNotNull() & (F.col("device_num") != "")
                     & ~F.col("device_num").rlike(r"^0+\z"))
    rows = payload_columns(rows.select("release_status", "device_num", "exts"), ["idcard", REGISTER_PAYLOAD_KEY])
    other = (F.when(F.col("release_status") == STAGE_CUSTOMER, F.concat(F.lit("i:"), F.col("idcard")))
             .otherwise(F.concat(F.lit("u:"), F.col(REGISTER_PAYLOAD_KEY))))
    other_raw = F.when(F.col("release_status") == STAGE_CUSTOMER, F.col("idcard")).otherwise(F.col(REGISTER_PAYLOAD_KEY))
    pairs = (rows.where(other_raw.isNotNull() & (other_raw != ""))
             .select(F.concat(F.lit("d:"), F.col("device_num")).alias("a"), other.alias("b")))
    return pairs.select(F.least("a", "b").alias("src"), F.greatest("a", "b").alias("dst")).distinct()


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("src").alias("u"), F.col("dst").alias("v")).unionByName(
        edges.select(F.col("dst").alias("u"), F.col("src").alias("v")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every larger neighbour of u to the smallest node of u's closed neighbourhood."""
    adj = _both_ways(edges)
    low = adj.groupBy("u").agg(F.min("v").alias("mv")).select("u", F.least("u", "mv").alias("m"))
    out = adj.where(F.col("v") > F.col("u")).join(low, "u").select(F.col("v").alias("x"), F.col("m").alias("y"))
    return out.select(F.least("x", "y").alias("src"), F.greatest("x", "y").alias("dst")).where(
        F.col("src") != F.col("dst")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect u and its smaller neighbours to the smallest of them."""
    down = _both_ways(edges).where(F.col("v") < F.col("u"))
    low = down.groupBy("u").agg(F.min("v").alias("m"))
    spokes = down.join(low, "u").select(F.col("v").alias("x"), F.col("m").alias("y"))
    centre = low.select(F.col("u").alias("x"), F.col("m").alias("y"))
    out = spokes.unionByName(centre)
    return out.select(F.least("x", "y").alias("src"), F.greatest("x", "y").alias("dst")).where(
        F.col("src") != F.col("dst")).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    """Row count and sum of row hashes: equal for equal edge lists, and cheap to compare."""
    hashed = F.xxhash64("src", "dst").cast("decimal(20,0)")
    return tuple(edges.agg(F.count("*"), F.sum(hashed)).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of `edges`, which has distinct rows with src < dst; component is
    the smallest node of the group."""
    current = edges.checkpoint()
    known = _fingerprint(current)
    while True:
        current = _small_star(_large_star(current)).checkpoint()
        before, known = known, _fingerprint(current)
        if known == before:
            break
    # Every group is now a star around its smallest node.
    spokes = current.select(F.col("dst").alias("node"), F.col("src").alias("component"))
    centres = current.select(F.col("src").alias("node"), F.col("src").alias("component")).distinct()
    return spokes.unionByName(centres)
