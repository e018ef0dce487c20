"""The trie of conversation openings: which conversations share their first turns, and what sharing saves.

A node is a distinct sequence of first turns; the root is the empty one. Totals
over subtrees are rolled up in bands of eight levels. First every node adds its
own values to its ancestors within its band. The tops of all bands form a trie
an eighth as high, whose totals are found in the same way; each top then hands
its finished total to its ancestors in the band above. So a node is copied at
most sixteen times, and the rounds grow with the logarithm of the longest
conversation only.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arlake.llm.groups import join_hot
from arlake.session import stored

BAND = 8
WORD = r"[^\x20\x09-\x0D]+"
_IDS_A_PIECE = 1024


def conversation_paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The nodes that each conversation passes: conv_id, depth, node, parent, words and is_end.

    A node is named by 128 bits that stand for all its turns with their
    places; texts themselves are not moved. ``words`` counts those of the
    node's last text.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    start = conversations.where("conv_id is not null").select("conv_id").distinct().select(
        "conv_id", F.lit(0).alias("is_turn"), F.lit(None).cast("long").alias("turn"), F.lit(0).cast("long").alias("one"),
        F.lit(0).cast("long").alias("two"), F.lit(0).cast("long").alias("words"))
    said = turns.where("conv_id is not null").select(
        "conv_id", F.lit(1).alias("is_turn"), F.col("turn").cast("long").alias("turn"), F.xxhash64(role, text).alias("one"),
        F.xxhash64(F.lit("two"), text, role).alias("two"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))
    order = Window.partitionBy("conv_id").orderBy("is_turn", F.col("turn").asc_nulls_first(), "one", "two")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    return (start.unionByName(said).withColumn("depth", (F.row_number().over(order) - 1).cast("long"))
            .withColumn("node", F.struct(F.bit_xor(F.xxhash64("depth", "one", "two")).over(so_far).alias("one"),
                                         F.bit_xor(F.xxhash64("two", "one", "depth")).over(so_far).alias("two")))
            .select("conv_id", "depth", "node", F.lag("node").over(order).alias("parent"), "words", F.lead("node").over(order).isNull().alias("is_end")))


def subtree_totals(paths: DataFrame, own: DataFrame, values: list[str]) -> DataFrame:
    """For each node, the sums of ``values`` over itself and all nodes below it.

    ``paths`` holds conv_id, depth and node, ``own`` each node with its values.
    """
    upwards = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(-BAND, 0)
    near = paths.select("depth", "node", F.collect_list("node").over(upwards).alias("near"))
    lines = stored(near.groupBy("node").agg(F.first("depth").alias("depth"), F.first("near").alias("near")).join(own, "node"), "trie-lines")

    def summed(rows: DataFrame) -> DataFrame:
        return rows.groupBy("node").agg(*(F.sum(value).alias(value) for value in values))

    in_band = (F.col("depth") % BAND + 1).cast("int")
    partial = stored(summed(lines.select(F.explode(F.slice("near", -in_band, in_band)).alias("node"), *values)), "band-totals")
    tops = paths.where(F.col("depth") % BAND == 0).select("conv_id", (F.col("depth") / BAND).cast("long").alias("depth"), "node")
    if tops.where("depth > 0").isEmpty():
        return partial
    above = lines.where((F.col("depth") % BAND == 0) & (F.col("depth") > 0)).select("node", F.slice("near", 1, BAND).alias("above"))
    finished = subtree_totals(stored(tops, "band-tops"), partial, values)
    handed_up = above.join(finished, "node").select(F.explode("above").alias("node"), *values)
    return stored(summed(partial.select("node", *values).unionByName(handed_up)), "subtree-totals")


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    node, digest = None, hashlib.sha256()
    for batch in batches:
        names, digests = [], []
        for new, ids in zip(batch["node"].to_pylist(), batch["ids"].to_pylist(), strict=True):
            if new == node:
                digest.update(b",")
            else:
                if node:
                    names.append(node)
                    digests.append(digest.hexdigest())
                node, digest = new, hashlib.sha256()
            digest.update(ids.encode())
        yield pa.RecordBatch.from_arrays([pa.array(names, batch["node"].type), pa.array(digests, pa.string())], ["node", "ends_sha256"])
    if node:
        yield pa.RecordBatch.from_arrays([pa.array([node], batch["node"].type), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])


def _id_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of each node's conv_ids in order, joined by commas.

    Ids are first joined to pieces of at most a thousand; a digest then reads
    its pieces one after the other, so no list of ids is held whole.
    """
    piece = F.floor(F.col("conv_id") / _IDS_A_PIECE)
    pieces = ends.groupBy("node", piece.alias("piece")).agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    node = pieces.schema["node"].dataType.simpleString()
    return pieces.repartition("node").sortWithinPartitions("node", "piece").select("node", "ids").mapInArrow(_digest, f"node {node}, ends_sha256 string")


def _bigint(column: str) -> Column:
    return F.coalesce(column, F.lit(0)).cast("long").alias(column)


def prefix_trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per node of the trie of first turns.

    ``turns`` has conv_id, turn, role and text, and ``conversations`` the
    conv_id of each conversation, also of those without turns. A node has the
    smallest conv_id of its conversations, its depth, its parent's conv_id,
    the numbers of its conversations (``n_convs``), of its children and of
    childless nodes in its subtree, ``saved_tokens``, the words that need not
    be read again when shared turns are read once, summed over its subtree,
    and ``ends_sha256``, a digest of the conversations that end at it.

    Turns without number come first; turns of equal number follow in an order
    fixed by their content. NULL roles and texts count as empty. Repeated rows
    are turns of their own. Rows without conv_id are left out. An empty table
    gives an empty result. The turns of one conversation are put in order by
    one task, which spills them to disk if they are many; texts have left by
    then.
    """
    paths = stored(conversation_paths(turns, conversations), "trie-paths")
    nodes = stored(paths.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("parent").alias("parent"),
        F.first("words").alias("words"), F.count("*").alias("n_convs")), "trie-nodes")
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = stored(nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))), "trie-nodes")
    own = nodes.select("node", (F.col("n_children") == 0).cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"))
    totals = subtree_totals(paths.select("conv_id", "depth", "node"), own, ["n_leaves", "saved_tokens"])
    full = stored(nodes.join(totals, "node").join(_id_digests(paths.where("is_end")), "node", "left"), "trie-totals")
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return join_hot(full, parents, "parent").select(
        "conv_id", _bigint("depth"), "parent_conv_id", _bigint("n_convs"), _bigint("n_children"), _bigint("n_leaves"), _bigint("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
