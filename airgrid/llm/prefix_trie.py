"""Which conversations begin alike: a tree of all first turns, with totals at each node.

A node is a sequence of first turns; the conversations that start with it are its members.
The turns of a conversation become columns, ``t1`` to ``t8``, and one ROLLUP over them
aggregates all prefixes together; ``grouping_id`` tells how long each one is.  The ninth to
sixteenth turn form a further block of the same columns, keyed by the node that the first
block led to, and so on, so conversations may have any length.

A second ROLLUP, now over the nodes, adds up each subtree, from the last block to the
first.  Both sum partly before they shuffle, so a turn that opens a third of all
conversations is no heavier than others.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airgrid.llm.text import WORD
from airgrid.session import cut_lineage

BLOCK = 8
ROOT = "root"
#: A parent with more than this share of all nodes as children is sent to every task.
HEAVY_SHARE = 0.001
IDS_IN_A_CHUNK = 100_000


def _names(block: int) -> list[str]:
    return [f"t{k}" for k in range(1, block + 1)]


def _node_key(parts: list[Column]) -> Column:
    """A name for the node that the turns among ``parts`` lead to from the first part; nulls are skipped."""
    return F.when(F.coalesce(*parts[1:]).isNull(), parts[0]).otherwise(F.md5(F.concat_ws("/", *parts)))


def _blocks(turns: DataFrame, conversations: DataFrame, block: int) -> DataFrame:
    """One row per conversation and block of turns: ``conv_id, block, prior, t1 ..., reach``.

    ``prior`` is the node before the block.  ``reach`` counts the block's turns, and one more if
    others follow.  A turn is named by a digest of role and text, and its number of words.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    name = F.concat_ws(":", F.md5(F.concat_ws(":", F.length(role), role, text)), F.regexp_count(text, F.lit(WORD)))
    in_order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "name")
    placed = turns.select("conv_id", "turn", name.alias("name")).select(
        "conv_id", "name", (F.row_number().over(in_order) - 1).alias("place"),
        F.lead("name").over(in_order).isNotNull().alias("more"))
    columns = [F.max(F.when(F.col("place") % block == k, F.col("name"))).alias(t) for k, t in enumerate(_names(block))]
    rows = cut_lineage(placed.groupBy("conv_id", F.floor(F.col("place") / block).cast("int").alias("block")).agg(
        *columns, (F.count("*") + F.max(F.when(F.col("place") % block == block - 1, F.col("more").cast("int"))
                                        .otherwise(0))).cast("int").alias("reach")))
    empty = conversations.select("conv_id").distinct().join(rows.where("block = 0"), "conv_id", "left_anti").select(
        "conv_id", F.lit(0).alias("block"), *[F.lit(None).cast("string").alias(t) for t in _names(block)],
        F.lit(0).alias("reach"))
    last = rows.agg(F.max("block")).first()[0] or 0
    keyed = rows.where("block = 0").unionByName(empty).withColumn("prior", F.lit(ROOT))
    out = keyed
    for number in range(1, last + 1):
        node = _node_key([F.col("prior"), *map(F.col, _names(block))]).alias("prior")
        keyed = cut_lineage(rows.where(F.col("block") == number).join(
            keyed.where(F.col("reach") > block).select("conv_id", node), "conv_id"))
        out = out.unionByName(keyed)
    return out


def _nodes(blocks: DataFrame, block: int) -> DataFrame:
    """All nodes, with their smallest member, number of members, and what they save alone."""
    names = ", ".join(_names(block))
    prefixes = blocks.sparkSession.sql(f"""
        SELECT block, prior, {names}, {block} - bit_count(grouping_id()) AS level,
               min(conv_id) AS conv_id, count(*) AS n_convs, max(reach) AS reach
        FROM {{blocks}} GROUP BY block, prior, ROLLUP({names})""", blocks=blocks)
    turns = F.array_compact(F.array(*_names(block)))
    # A conversation that ends before the level has a null there and is counted further up.
    found = prefixes.where((F.size(turns) == F.col("level")) & ((F.col("level") > 0) | (F.col("block") == 0)))
    words = F.coalesce(F.substring_index(F.try_element_at(turns, F.lit(-1)), ":", -1).cast("long"), F.lit(0))
    return found.withColumn("saved", (F.col("n_convs") - 1) * words).withColumn(
        "leaf", (F.col("reach") == F.col("level")).cast("long"))


def _with_subtrees(nodes: DataFrame, block: int) -> DataFrame:
    """``nodes`` with ``n_children`` and the sums of their subtrees."""
    spark, names = nodes.sparkSession, _names(block)
    last = nodes.agg(F.max("block")).first()[0] or 0
    below, done = None, []
    for number in range(last, -1, -1):
        here = nodes.where(F.col("block") == number).withColumn("key", _node_key([F.col("prior"), *map(F.col, names)]))
        if below is None:
            here = here.withColumns(dict.fromkeys(("more_children", "more_leaves", "more_saved"), F.lit(0).cast("long")))
        else:
            here = here.join(below, "key", "left").fillna(0, ["more_children", "more_leaves", "more_saved"])
        columns, children = ", ".join(names), ", ".join(f"count_if(level = {k + 1})" for k in range(block))
        # Of the nodes below a prefix, the prefix itself is the one with the lowest level.
        summed = cut_lineage(spark.sql(f"""
            SELECT prior, {columns}, {block} - bit_count(grouping_id()) AS depth,
                   min_by(struct(level, key, conv_id, n_convs, more_children), level) AS own,
                   array({children}, 0) AS at_level, sum(leaf + more_leaves) AS n_leaves,
                   sum(saved + more_saved) AS saved_tokens
            FROM {{here}} GROUP BY prior, ROLLUP({columns})""", here=here).where(
                F.size(F.array_compact(F.array(*names))) == F.col("depth")))
        n_children = F.col("at_level")[F.col("depth")] + F.when(
            F.col("own.level") == F.col("depth"), F.col("own.more_children")).otherwise(0)
        below = summed.where("depth = 0").select(
            F.col("prior").alias("key"), n_children.alias("more_children"), F.col("n_leaves").alias("more_leaves"),
            F.col("saved_tokens").alias("more_saved"))
        parent = F.when(F.col("depth") > 0, _node_key([F.col("prior"), *[
            F.when(F.col("depth") > k + 1, F.col(t)) for k, t in enumerate(names)]]))
        done.append(summed.where(F.col("own.level") == F.col("depth")).select(
            "own.key", parent.alias("parent"), "own.conv_id", (F.col("depth") + number * block).cast("long").alias("depth"),
            "own.n_convs", n_children.alias("n_children"), "n_leaves", "saved_tokens"))
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    return out


def _with_parents(nodes: DataFrame) -> DataFrame:
    """``nodes`` with ``parent_conv_id``; parents of very many nodes are looked up in each task."""
    parents = nodes.where("n_children > 0").select(
        F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    heavy = F.broadcast(parents.where(F.col("n_children") > HEAVY_SHARE * nodes.count()).drop("n_children"))
    top = nodes.where("parent is null").withColumn("parent_conv_id", F.lit(None).cast(nodes.schema["conv_id"].dataType))
    light = nodes.where("parent is not null").join(heavy, "parent", "left_anti").join(
        parents.drop("n_children"), "parent")
    return top.unionByName(nodes.join(heavy, "parent")).unionByName(light)


def _ends(blocks: DataFrame, block: int) -> DataFrame:
    """``key, ends_sha256`` of the nodes at which conversations end.

    The ids are sorted and written out in chunks by all tasks; a digest must read those of one
    node in order, but reads few rows and keeps none.
    """
    kind = blocks.schema["conv_id"].dataType.simpleString()
    ended = blocks.where(F.col("reach") <= block).select(
        _node_key([F.col("prior"), *map(F.col, _names(block))]).alias("key"), "conv_id")

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, ids = (batch.column(c).to_pylist() for c in ("key", "conv_id"))
            starts = [i for i, key in enumerate(keys) if not i % IDS_IN_A_CHUNK or key != keys[i - 1]]
            texts = [",".join(map(str, ids[a:b])) for a, b in zip(starts, [*starts[1:], len(ids)], strict=True)]
            yield pa.RecordBatch.from_arrays([
                pa.array([keys[i] for i in starts], pa.string()), batch.column("conv_id").take(pa.array(starts, pa.int64())),
                pa.array(texts, pa.string())], ["key", "first", "ids"])

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch_of(rows: list[tuple[str, str]]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], pa.string()) for k in (0, 1)],
                                              ["key", "ends_sha256"])
        current, digest = None, hashlib.sha256()
        for batch in batches:
            rows = []
            for key, ids in zip(*(batch.column(c).to_pylist() for c in ("key", "ids")), strict=True):
                if key == current:
                    digest.update(b",")
                else:
                    if current is not None:
                        rows.append((current, digest.hexdigest()))
                    current, digest = key, hashlib.sha256()
                digest.update(ids.encode())
            yield batch_of(rows)
        if current is not None:
            yield batch_of([(current, digest.hexdigest())])

    written = ended.repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id").mapInArrow(
        chunks, f"key string, first {kind}, ids string")
    return written.repartition("key").sortWithinPartitions("key", "first").mapInArrow(
        digests, "key string, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, block: int = BLOCK) -> DataFrame:
    """One row per distinct sequence of first turns, the empty one included.

    ``turns`` has ``conv_id, turn, role, text``; ``conversations`` may name further ``conv_id``
    that have no turns.  Turns are equal if role and text are, null counting as empty.  Null turn
    numbers come first, and turns with one number in an order that reruns repeat.  Other columns
    are ignored, and an empty table gives an empty result.

    ``conv_id`` (smallest member) and ``depth`` (turns) name a node, ``parent_conv_id`` its parent.
    ``n_convs`` counts members, ``n_children`` the nodes one turn longer, ``n_leaves`` the nodes
    without children in the subtree.  ``saved_tokens`` is the number of words that need not be
    written again if the subtree's turns are written once.  ``ends_sha256`` is the digest of the
    ids, in order, of the conversations that have no further turn.
    """
    every = turns.select("conv_id") if conversations is None else conversations.select("conv_id")
    blocks = cut_lineage(_blocks(turns, every, block))
    nodes = cut_lineage(_with_subtrees(cut_lineage(_nodes(blocks, block)), block))
    none = F.lit(hashlib.sha256().hexdigest())
    return _with_parents(nodes).join(_ends(blocks, block), "key", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", none).alias("ends_sha256"))
