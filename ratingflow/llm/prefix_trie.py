"""The trie of all conversations, whose nodes are the distinct beginnings that conversations share.

Totals over subtrees come from parallel tree contraction. Each round rakes the leaves, adding them to their parents,
and compresses chains: of nodes with one child, about every other one is cut out and its child is linked to its parent.
So a chain of any length is gone after a number of rounds that grows with its logarithm. Going back through the
rounds, each node that was cut out gets its total from that of the child it had. Every round is a few joins, and its
result is a table in the shared folder.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import fresh_state_path

#: Turn numbers of one conversation that are ordered in one task, and conversation ids that are joined in one row: 2**12.
BLOCK_BITS = 12


def _running(turns: DataFrame, name: str, value: Column, total: Callable, both: Callable) -> DataFrame:
    """Add ``total`` of ``value`` over all turns of the conversation up to this one.

    Turns are added up by blocks, and each gets what the blocks before have, so a very long conversation is
    spread over tasks.
    """
    within = Window.partitionBy("conv_id", "block").orderBy("turn", "hash_1", "hash_2").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    turns = turns.withColumn(name, value)
    blocks = turns.groupBy("conv_id", "block").agg(total(name).alias("_sum")).select(
        "conv_id", "block", F.coalesce(total("_sum").over(earlier), F.lit(0)).alias("_before"))
    return turns.join(blocks, ["conv_id", "block"]).withColumn(name, both(total(name).over(within), F.col("_before"))).drop("_before")


def _prefixes(turns: DataFrame) -> DataFrame:
    """(conv_id, depth, key, above, words): each beginning of each conversation by a 128-bit key, and the key without its last turn."""
    numbered = _running(turns, "depth", F.lit(1).cast("long"), F.sum, lambda a, b: a + b)
    for i, parts in enumerate((["depth", "hash_1", "hash_2"], ["hash_2", "hash_1", "depth"]), 1):
        # the place of a turn is part of what is combined, so their order counts
        numbered = numbered.withColumn(f"own_{i}", F.xxhash64(*parts))
        numbered = _running(numbered, f"key_{i}", F.col(f"own_{i}"), F.bit_xor, lambda a, b: a.bitwiseXOR(b))
    key = lambda *columns: F.struct(*[c.alias(f"k{i}") for i, c in enumerate(columns)])
    return numbered.select(
        "conv_id", "depth", key(F.col("key_1"), F.col("key_2")).alias("key"),
        key(*[F.col(f"key_{i}").bitwiseXOR(F.col(f"own_{i}")) for i in (1, 2)]).alias("above"), "words")


def _ends(last: DataFrame) -> DataFrame:
    """(depth, key, ends_sha256) from the (conv_id, depth, key) of whole conversations.

    Ids are sorted and joined in blocks; the blocks of a node then run through its checksum one after the other.
    """
    blocks = last.groupBy("depth", "key", F.shiftright("conv_id", BLOCK_BITS).alias("block")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest, done = None, None, []

        def hand_on() -> pa.RecordBatch:
            rows = [{"depth": n["depth"], "key": n["key"], "ends_sha256": d.hexdigest()} for n, d in done]
            done.clear()
            return pa.RecordBatch.from_pylist(rows, pa.schema([
                ("depth", pa.int64()), ("key", pa.struct([("k0", pa.int64()), ("k1", pa.int64())])), ("ends_sha256", pa.string())]))

        for batch in batches:
            for row in batch.to_pylist():
                ids = row.pop("ids").encode()
                if row == node:
                    digest.update(b"," + ids)
                else:
                    node, digest = row, hashlib.sha256(ids)
                    done.append((node, digest))
            last = done.pop() if done else None  # the next batch may go on with it
            if done:
                yield hand_on()
            done += [last] if last else []
        if done:
            yield hand_on()

    return (blocks.repartition("depth", "key").sortWithinPartitions("depth", "key", "block").select("depth", "key", "ids")
            .mapInArrow(add_up, "depth long, key struct<k0: long, k1: long>, ends_sha256 string"))


def subtree_sums(nodes: DataFrame, names: list[str], folder: str) -> DataFrame:
    """(node, *names): the sums of the columns ``names`` over each node's subtree, itself included.

    ``nodes`` has (node, parent, children, *names). A node is a struct with its depth; the root's parent is null.
    """
    spark = nodes.sparkSession
    bits = int(nodes.agg(F.max("node.depth")).first()[0] or 0).bit_length()

    def coin(node: str, step: int) -> Column:
        """Whether a node may be cut out in a round. Bits of the depth halve whole chains; later, chance does for the rest."""
        side = F.shiftright(F.col(f"{node}.depth"), step) if step < bits else F.xxhash64(node, F.lit(step))
        return side.bitwiseAND(F.lit(1)) == 1

    def kept(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    # passed_x: what the nodes that were cut out between a node and its parent have of x
    live = nodes.select("node", "parent", "children", *names, *[F.lit(0).cast("long").alias(f"passed_{n}") for n in names])
    rounds = []
    while live.where("parent is not null").limit(1).count():
        step = len(rounds)
        leaf = (F.col("children") == 0) & F.col("parent").isNotNull()
        raked = live.where(leaf)
        added = raked.groupBy(F.col("parent").alias("node")).agg(
            F.count("*").alias("_gone"), *[F.sum(F.col(n) + F.col(f"passed_{n}")).alias(f"_{n}") for n in names])
        rest = live.where(~leaf).join(added, "node", "left").select(
            "node", "parent", (F.col("children") - F.coalesce("_gone", F.lit(0))).alias("children"),
            *[(F.col(n) + F.coalesce(f"_{n}", F.lit(0))).alias(n) for n in names], *[f"passed_{n}" for n in names])
        # the parent of a node that is cut out stays, and so does its child
        cut = F.coalesce((F.col("children") == 1) & coin("node", step) & ~coin("parent", step), F.lit(False))
        gone = rest.where(cut).select(F.col("node").alias("parent"), F.col("parent").alias("_parent"),
                                      *[F.col(c).alias(f"_{c}") for n in names for c in (n, f"passed_{n}")])
        rest = rest.where(~cut)
        below = F.coalesce(coin("parent", step), F.lit(False))
        linked = rest.where(below).join(gone, "parent", "left")
        moved = F.col("_parent").isNotNull()
        linked = linked.select(
            "node", F.when(moved, F.col("_parent")).otherwise(F.col("parent")).alias("parent"), "children", *names,
            *[(F.col(f"passed_{n}") + F.coalesce(F.col(f"_{n}") + F.col(f"_passed_{n}"), F.lit(0))).alias(f"passed_{n}") for n in names],
            F.when(moved, F.struct(F.col("parent").alias("node"), *[
                (F.col(f"_{n}") + F.col(f"passed_{n}")).alias(n) for n in names])).alias("cut"))
        result = kept(raked.withColumn("raked", F.lit(True)).unionByName(
            rest.where(~below).unionByName(linked, allowMissingColumns=True).withColumn("raked", F.lit(False)),
            allowMissingColumns=True), f"round-{step}")
        rounds.append(result)
        live = result.where("not raked").select(live.columns)
    live.select("node", *names).write.parquet(f"{folder}/sums/round={len(rounds)}")
    for step, result in reversed([*enumerate(rounds)]):
        later = spark.read.parquet(f"{folder}/sums").drop("round")
        cut = result.where("cut is not null").select("node", F.col("cut").alias("_cut")).join(later, "node").select(
            "_cut.node", *[(F.col(f"_cut.{n}") + F.col(n)).alias(n) for n in names])
        result.where("raked").select("node", *names).union(cut).write.parquet(f"{folder}/sums/round={step}")
    return spark.read.parquet(f"{folder}/sums").drop("round")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """A row for each distinct beginning of the conversations in ``turns`` (conv_id, turn, role, text), the empty one included.

    A node is named by its smallest member and its depth in turns. n_convs counts its members, n_leaves the nodes
    without children in its subtree, itself included. saved_tokens is what a cache of the shared beginnings saves: over
    the subtree, the words of each node's last text times its members but one. ends_sha256 is the checksum of the ids
    of the conversations that end there, in ascending order with commas between.

    Turns come in the order of their numbers, null first, and those of one number in an order that depends on their
    role and text alone. A null role or text is an empty one. ``conversations`` (conv_id) may name some without turns,
    which end at the root. Rows without a conv_id take no part. Without conversations there are no nodes.
    """
    spark = turns.sparkSession
    folder = fresh_state_path(spark, "trie")

    def kept(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    hashed = kept(turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.coalesce(F.shiftright(F.col("turn").cast("long"), BLOCK_BITS), F.lit(-2**63)).alias("block"),
        F.xxhash64(F.lit(1), role, text).alias("hash_1"), F.xxhash64(F.lit(2), role, text).alias("hash_2"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words")), "turns")
    prefixes = kept(_prefixes(hashed), "prefixes")
    ids = prefixes.select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")))
    empty = F.struct(F.lit(0).cast("long").alias("k0"), F.lit(0).cast("long").alias("k1"))
    roots = ids.distinct().select("conv_id", F.lit(0).cast("long").alias("depth"), empty.alias("key"),
                                  F.lit(None).cast("struct<k0: long, k1: long>").alias("above"), F.lit(0).cast("long").alias("words"))
    members = prefixes.union(roots)
    nodes = members.groupBy("depth", "key").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.first("above").alias("above"), F.first("words").alias("words"))
    ends = _ends(members.groupBy("conv_id").agg(F.max(F.struct("depth", "key")).alias("last")).select("conv_id", "last.*"))
    nodes = kept(nodes.join(ends, ["depth", "key"], "left"), "nodes")

    node = F.struct("conv_id", "depth")
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("key").alias("above"), node.alias("parent"))
    linked = nodes.join(parents, ["depth", "above"], "left").select(
        node.alias("node"), "parent", "n_convs", ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"), "ends_sha256")
    counts = linked.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("children"))
    linked = kept(linked.join(counts, "node", "left").withColumn("children", F.coalesce("children", F.lit(0)))
                  .withColumn("n_leaves", (F.col("children") == 0).cast("long")), "linked")
    sums = subtree_sums(linked, ["n_leaves", "saved_tokens"], f"{folder}/sums")
    return linked.drop("n_leaves", "saved_tokens").join(sums, "node").select(
        "node.conv_id", "node.depth", F.col("parent.conv_id").alias("parent_conv_id"), "n_convs",
        F.col("children").alias("n_children"), "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))
