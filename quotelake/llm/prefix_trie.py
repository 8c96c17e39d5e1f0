"""The trie of conversation prefixes, found by collapsing whole conversations first.

Conversations that share their first turns share the work of processing them, so a trie of turns
tells what a cache of prefixes saves. Copies of a whole conversation are the commonest case and
can be very many. They are grouped into one weighted sequence each before any prefix is built;
only one conversation per sequence is then spread out into its prefixes.

Turns and prefixes are named by 128-bit digests, so no text is shuffled. The digest of a prefix
is the XOR of its turns' digests, each salted with its position, which a window adds up in one
pass however long the conversation.

``saved_tokens`` of a subtree is found without walking the trie. Each node belongs to its smallest
member, whose other nodes below it then are its own too. A subtree's sum is that of all own nodes of
the sequences that pass through it, less what its owner has above it.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.session import cut_lineage

NODE = ["depth", "d1", "d2"]
#: Conversation ids are joined to texts of at most so many before they are hashed in order.
ID_BLOCK = 1 << 16


def _turns(conversations: DataFrame) -> DataFrame:
    """(conv_id, depth, t1, t2, size): numbered turns with their salted digests and the bytes of their text."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    hashed = conversations.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.xxhash64(F.lit(1), role, text).alias("a"),
        F.xxhash64(text, F.lit(2), role).alias("b"), F.octet_length(text).cast("long").alias("size"))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "a", "b")
    return hashed.withColumn("depth", F.row_number().over(order).cast("long")).select(
        "conv_id", "depth", F.xxhash64("depth", "a", "b").alias("t1"), F.xxhash64("b", "depth", "a").alias("t2"), "size")


def sequences(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """(conv_id, turns' digest, depth) of every conversation in ``ids``: equal digests are equal conversations."""
    whole = turns.groupBy("conv_id").agg(F.count("*").alias("depth"), F.bit_xor("t1").alias("d1"), F.bit_xor("t2").alias("d2"))
    return ids.select("conv_id").distinct().join(whole, "conv_id", "left").na.fill(0, NODE)


def ends_digest(ends: DataFrame) -> DataFrame:
    """(node, ends_sha256): SHA-256 of the ascending, comma-joined ids of the conversations that end there.

    A node may end any number of conversations. Their ids are joined in blocks of bounded size,
    which are then fed in order to one running hash.
    """
    blocks = ends.groupBy(*NODE, F.floor(F.col("conv_id") / ID_BLOCK).alias("block")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids"))

    def hashed(batches):
        node, sha = None, None
        for b in batches:
            done = []
            for *key, ids in b[[*NODE, "ids"]].itertuples(index=False, name=None):
                if key == node:
                    sha.update(b"," + ids.encode())
                    continue
                if node:
                    done.append((*node, sha.hexdigest()))
                node, sha = key, hashlib.sha256(ids.encode())
            yield pd.DataFrame(done, columns=[*NODE, "ends_sha256"])
        if node:
            yield pd.DataFrame([(*node, sha.hexdigest())], columns=[*NODE, "ends_sha256"])

    return blocks.repartition(*NODE).sortWithinPartitions(*NODE, "block").mapInPandas(
        hashed, "depth long, d1 long, d2 long, ends_sha256 string")


def prefix_trie(conversations: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns of (conv_id, turn, role, text), the empty one included.

    Columns: conv_id, the smallest conversation that starts so; depth, the number of turns;
    parent_conv_id, the conv_id of the prefix one turn shorter (null for the root); n_convs;
    n_children; n_leaves, childless nodes in the subtree, the node itself counted if childless;
    saved_tokens, over the subtree, the bytes of each node's last text times its conversations but
    one; ends_sha256, see ``ends_digest``.

    Turns go by ``turn``, null first; turns with equal numbers by a digest of their content, so repeated rows
    are repeated turns. Null roles and texts count as empty. ``ids`` (conv_id) names all
    conversations where some may have no turns; those belong to the root. Rows without conv_id take
    no part. Without conversations there are no rows.
    """
    turns = _turns(conversations)
    ids = turns if ids is None else ids.select(F.col("conv_id").cast("long")).where("conv_id IS NOT NULL")
    ends = cut_lineage(sequences(turns, ids))
    weighted = cut_lineage(ends.groupBy(*NODE).agg(F.count("*").alias("weight"), F.min("conv_id").alias("conv_id")))

    running = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    chosen = weighted.select("conv_id", "weight", F.col("depth").alias("turns"))
    spread = turns.join(chosen, "conv_id").select(
        "conv_id", "weight", "turns", "depth", F.bit_xor("t1").over(running).alias("d1"),
        F.bit_xor("t2").over(running).alias("d2"), "t1", "t2", "size")
    zero = F.lit(0).cast("long")
    root = chosen.select("conv_id", "weight", "turns", *[zero.alias(c) for c in ("depth", "d1", "d2", "t1", "t2", "size")])
    prefixes = cut_lineage(spread.unionByName(root))

    nodes = cut_lineage(prefixes.groupBy(*NODE).agg(
        F.sum("weight").alias("n_convs"), F.min("conv_id").alias("conv_id"), F.first("size").alias("size"),
        F.first(F.col("d1").bitwiseXOR(F.col("t1"))).alias("p1"), F.first(F.col("d2").bitwiseXOR(F.col("t2"))).alias("p2")))
    leaves = weighted.join(prefixes.where("depth < turns").select(*NODE).distinct(), NODE, "left_anti").select(
        "conv_id", F.lit(1).alias("leaf"))

    # What each sequence saves at its own nodes, and how much of it lies above each of them.
    saved = (F.col("n_convs") - 1) * F.col("size")
    above = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    own = nodes.withColumn("above", F.coalesce(F.sum(saved).over(above), F.lit(0)))
    totals = nodes.groupBy("conv_id").agg(F.sum(saved).alias("saved"))
    below = prefixes.select("conv_id", *NODE).join(totals, "conv_id", "left").join(leaves, "conv_id", "left").groupBy(*NODE).agg(
        F.coalesce(F.sum("leaf"), F.lit(0)).alias("n_leaves"), F.coalesce(F.sum("saved"), F.lit(0)).alias("saved"))

    children = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("p1").alias("d1"), F.col("p2").alias("d2")).agg(
        F.count("*").alias("n_children"))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("d1").alias("p1"), F.col("d2").alias("p2"),
                           F.col("conv_id").alias("parent_conv_id"))
    return (own.join(below, NODE).join(children, NODE, "left").join(ends_digest(ends), NODE, "left")
            .join(parents, ["depth", "p1", "p2"], "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
                    F.col("n_leaves").cast("long").alias("n_leaves"), (F.col("saved") - F.col("above")).alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
