"""The trie of conversation beginnings: which conversations share their first turns.

Each node is a sequence of turns with which at least one conversation begins. It shows where
conversations part, and how many words need not be processed again when the work on a shared
beginning is kept.

Most beginnings belong to one conversation only. Every beginning has a digest, and a count-min
table of all digests tells the ones that come up once: the table never counts too low, so
these nodes are written as they are. Only beginnings that may be shared are shuffled and
grouped exactly. All sums over subtrees are sums over the conversations of a node: a
node's words are counted for the smallest conversation that has it, and that one has all
nodes below it that it stands for too.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwork.llm import levels
from tickwork.llm.frequent import look_up
from tickwork.session import materialize

#: Turn numbers in a block; the turns of a long conversation are numbered and hashed block by block.
BLOCK = 4096
NODE = ["_a", "_b"]


def beginnings(turns: DataFrame, silent: DataFrame | None = None) -> DataFrame:
    """One row for each conversation and ``depth``, from 0: the digest of its first ``depth`` turns (``_a``,
    ``_b``) and of one turn less (``_up_a``, ``_up_b``), the number of words before the last of
    them (``_before``), and the whole conversation's turns (``_size``) and words (``_words``)."""
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    rows = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.coalesce(F.floor(F.col("turn") / BLOCK), F.lit(-(2**62))).alias("_block"),
        F.xxhash64(role, text).alias("_x"), F.xxhash64(F.lit(1), role, text).alias("_y"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("_n"),
    )
    block = ["conv_id", "_block"]
    inside = Window.partitionBy(*block)
    whole = Window.partitionBy("conv_id")
    earlier = whole.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)

    sizes = rows.groupBy(*block).agg(F.count("*").alias("_rows"), F.sum("_n").alias("_w"))
    sizes = sizes.select(
        *block, F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_first"), F.coalesce(F.sum("_w").over(earlier), F.lit(0)).alias("_said"),
        F.sum("_rows").over(whole).alias("_size"), F.sum("_w").over(whole).alias("_words"),
    )
    placed = rows.withColumn("_at", F.row_number().over(inside.orderBy("turn", "_x", "_y"))).join(sizes, block)
    depth = F.col("_first") + F.col("_at")
    # A digest is the exclusive or of all turns, each hashed with its place.
    marked = placed.select(*block, depth.alias("depth"), F.xxhash64(depth, "_x").alias("_x"), F.xxhash64(depth, "_y").alias("_y"), "_n", "_said", "_size", "_words")
    upto = inside.orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    summed = marked.select("*", F.bit_xor("_x").over(upto).alias("_in_a"), F.bit_xor("_y").over(upto).alias("_in_b"), F.sum("_n").over(upto).alias("_in_n"))
    parts = marked.groupBy(*block).agg(F.bit_xor("_x").alias("_p"), F.bit_xor("_y").alias("_q"))
    parts = parts.select(*block, *(F.coalesce(F.bit_xor(c).over(earlier), F.lit(0)).alias(c) for c in ("_p", "_q")))
    xor = lambda *columns: F.expr(" ^ ".join(columns))
    told = summed.join(parts, block).select(
        "conv_id", "depth", xor("_in_a", "_p").alias("_a"), xor("_in_b", "_q").alias("_b"),
        xor("_in_a", "_p", "_x").alias("_up_a"), xor("_in_b", "_q", "_y").alias("_up_b"),
        (F.col("_said") + F.col("_in_n") - F.col("_n")).alias("_before"), "_size", "_words",
    )
    zero = F.lit(0).cast("long")
    root = lambda frame, size, said: frame.select(
        "conv_id", *(zero.alias(c) for c in ("depth", "_a", "_b", "_up_a", "_up_b", "_before")), size.alias("_size"), said.alias("_words")
    )
    roots = root(sizes.select("conv_id", "_size", "_words").distinct(), F.col("_size"), F.col("_words"))
    if silent is not None:
        roots = roots.union(root(silent.select("conv_id").where("conv_id is not null").distinct().join(turns, "conv_id", "left_anti"), zero, zero))
    return told.union(roots)


def digest_of_lists(rows: DataFrame, keys: list[str], value: str, name: str) -> DataFrame:
    """For each of ``keys`` the SHA-256 of its integer values in order, comma-joined.

    Rows are sorted over all tasks and written out in pieces; one task reads a key's pieces
    one after the other, so a key with very many values needs no more memory than others.
    """
    kinds = ", ".join(f"{k} long" for k in keys)

    def runs(batches):
        for batch in batches:
            if batch.num_rows:
                columns = [batch.column(k).to_numpy() for k in keys]
                start = np.flatnonzero(np.r_[True, np.any([c[1:] != c[:-1] for c in columns], axis=0)])
                told = pc.binary_join(pa.ListArray.from_arrays(pa.array(np.r_[start, batch.num_rows], pa.int32()), pc.cast(batch.column(value), pa.string())), ",")
                first = batch.column(value).take(pa.array(start))
                yield pa.RecordBatch.from_arrays([*(pa.array(c[start]) for c in columns), first, told], [*keys, "_first", "_told"])

    def digests(batches):
        open_key, digest = None, None
        for batch in batches:
            done = []
            for *key, told in zip(*(batch.column(k).to_pylist() for k in keys), batch.column("_told").to_pylist()):
                if key == open_key:
                    digest.update(b"," + told.encode())
                    continue
                if open_key:
                    done.append((*open_key, digest.hexdigest()))
                open_key, digest = key, hashlib.sha256(told.encode())
            yield from closed(done)
        yield from closed([(*open_key, digest.hexdigest())] if open_key else [])

    def closed(done):
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], [*keys, name])

    pieces = rows.select(*keys, value).repartitionByRange(*keys, value).sortWithinPartitions(*keys, value).mapInArrow(runs, f"{kinds}, _first long, _told string")
    return pieces.repartition(*keys).sortWithinPartitions(*keys, "_first").mapInArrow(digests, f"{kinds}, {name} string")


def trie(turns: DataFrame, silent: DataFrame | None = None) -> DataFrame:
    """The nodes of the trie over ``turns`` (``conv_id``, ``turn``, ``role``, ``text``), one row each.

    ``conv_id`` is the smallest of the node's conversations, ``depth`` its number of turns (0 for
    the root, with which all conversations begin) and ``parent_conv_id`` the parent's
    ``conv_id``. ``n_convs``, ``n_children`` and ``n_leaves`` (childless nodes at or below it) count.
    ``saved_tokens`` is the number of words at or below it that come up again: each node's last
    turn for every conversation but one. ``ends_sha256`` is the digest of the conversations that
    end here, in order.

    Turns are equal if role and text are; null ones count as empty. Turns without number come
    first; those with the same number are in one order in all conversations. Rows without
    ``conv_id`` are left out; ``silent`` may name conversations (``conv_id``) that count even if they
    have no turns. Other columns are ignored. Without conversations there is no node.
    """
    rows = materialize(beginnings(turns, silent))
    table = levels.count(rows, lambda c: c.to_numpy().view(np.uint64), levels.slots_for(rows.count()), "_a")

    def screened(batches):
        for batch in batches:
            once = [pa.array(table.value.of(batch.column(c).to_numpy().view(np.uint64)) == 0) for c in ("_a", "_up_a")]
            yield pa.RecordBatch.from_arrays([*batch.columns, *once], [*batch.schema.names, "_alone", "_up_alone"])

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
    rows = materialize(rows.mapInArrow(screened, f"{kinds}, _alone boolean, _up_alone boolean"))
    tails, shared = rows.where("_alone"), rows.where("not _alone")

    nodes = materialize(
        shared.groupBy(*NODE, "depth").agg(F.count("*").alias("n_convs"), F.min(F.struct("conv_id", "_before")).alias("_rep"), F.max("_size").alias("_longest"))
    )
    # From which depth on each conversation is the smallest of its nodes (behind its end if
    # nowhere), the words before that, and whether its last node is childless and counted for it.
    stands = lambda frame, c, depth, before, leaf: frame.select(F.col(c).alias("conv_id"), F.struct(depth, before).alias("_top"), leaf.alias("_leaf"))
    col = F.col
    own = (
        stands(nodes, "_rep.conv_id", col("depth").alias("depth"), col("_rep._before").alias("before"), col("_longest") == col("depth"))
        .union(stands(tails, "conv_id", col("depth"), col("_before"), col("_size") == col("depth")))
        .union(stands(rows.where("depth = 0"), "conv_id", col("_size") + 1, col("_words"), F.lit(False)))
        .groupBy("conv_id").agg(F.min("_top").alias("_top"), F.max("_leaf").alias("_leaf"))
    )
    held = shared.groupBy("conv_id").agg(F.count("*").alias("_held"))
    members = look_up(shared, materialize(held.join(own, "conv_id")), ["conv_id"], "_held")
    top = col("_top.depth")
    inner = members.groupBy(*NODE, "depth").agg(
        F.min(F.struct("conv_id", top.alias("top"), "_up_a", "_up_b")).alias("_rep"),
        F.count("*").alias("n_convs"),
        F.count_if((col("_size") > col("depth")) & (top <= col("depth") + 1)).alias("n_children"),
        F.count_if("_leaf").alias("n_leaves"),
        F.sum(F.when(top > col("depth"), col("_top.before") - col("_before")).otherwise(0)).alias("saved_tokens"),
    )
    ends = digest_of_lists(shared.where("depth = _size"), NODE, "conv_id", "ends_sha256")
    nothing = F.sha2(F.lit(""), 256)
    counts = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
    number = lambda x: F.lit(x).cast("long")
    tail_nodes = tails.select(
        "conv_id", "depth", "_up_a", "_up_b", (~col("_up_alone")).alias("_parts"), number(1).alias("n_convs"),
        (col("_size") > col("depth")).cast("long").alias("n_children"), number(1).alias("n_leaves"), number(0).alias("saved_tokens"),
        F.when(col("_size") == col("depth"), F.sha2(col("conv_id").cast("string"), 256)).otherwise(nothing).alias("ends_sha256"),
    )
    every = materialize(
        inner.join(ends, NODE, "left").select(
            "_rep.conv_id", "depth", "_rep._up_a", "_rep._up_b", (col("_rep.top") == col("depth")).alias("_parts"), *counts, F.coalesce("ends_sha256", nothing).alias("ends_sha256")
        ).union(tail_nodes)
    )
    # A node's parent has the same smallest conversation, but where that one parts from others.
    parents = nodes.select(col("_a").alias("_up_a"), col("_b").alias("_up_b"), col("_rep.conv_id").alias("parent_conv_id"), F.greatest("n_convs", F.lit(1)).alias("_held"))
    result = lambda frame, parent: frame.select("conv_id", "depth", parent.cast("long").alias("parent_conv_id"), *counts, "ends_sha256")
    parting = (col("depth") > 0) & col("_parts")
    return result(every.where(~parting), F.when(col("depth") > 0, col("conv_id"))).union(
        result(look_up(every.where(parting), parents, ["_up_a", "_up_b"], "_held"), col("parent_conv_id"))
    )
