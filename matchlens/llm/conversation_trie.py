"""Prefix trie of conversations, with subtree totals by parallel tree contraction.

Conversations that begin with the same turns share the nodes of these turns,
so the trie tells how much text a prefix cache would save. Each prefix is known
by an order-free sum (exclusive or) of the hashes of its turns and their
places. Totals of all subtrees come from contraction, as no walk down the trie
would end soon on long conversations:

- rake: every leaf gives its totals to its parent and goes;
- compress: in chains of nodes with a single child, every other node gives its
  totals to its parent, hands its child over to it, and goes.

Each is one round that brings messages and nodes together by key. The number of
rounds grows with the logarithm of the trie's size. Nodes that went by rake know
their totals; the others wait for their child's, which doubling joins add up
when the trie is expanded again.

Hot keys are split: sums for a parent are formed before the shuffle, and long
conversations are dealt with page by page.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Turns of a conversation that are put in order together, and ids that are listed together.
PAGE, IDS_AT_ONCE = 512, 1000
# A node is the prefix of `depth` turns of conversation `conv`, the smallest that has it.
NODE = ["conv", "depth"]
PREFIX = ["depth", "a", "b"]


def running(rows: DataFrame, page: Column, order: list[Column], totals: dict[str, tuple]) -> DataFrame:
    """Running totals along each conversation, a page at a time.

    totals: by column, its aggregate function. What the pages before add up to
    joins each page as one more row, so no task needs a whole conversation.
    """
    paged = rows.withColumn("page", page)
    each = paged.groupBy("conv", "page").agg(*[f(c).alias(c) for c, f in totals.items()])
    earlier = Window.partitionBy("conv").orderBy(F.col("page").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    heads = each.select("conv", "page", *[f(c).over(earlier).alias(c) for c, f in totals.items()]).where(F.col([*totals][0]).isNotNull())
    along = Window.partitionBy("conv", "page").orderBy(F.col("head").desc(), *order).rowsBetween(Window.unboundedPreceding, 0)
    every = paged.withColumn("head", F.lit(False)).unionByName(heads.withColumn("head", F.lit(True)), allowMissingColumns=True)
    return every.select("*", *[f(c).over(along).alias(f"{c}_so_far") for c, f in totals.items()]).where(~F.col("head")).drop("head", "page")


def prefixes(turns: DataFrame) -> DataFrame:
    """turns: (conv, turn, role, text). One row for each turn: the prefix it ends, the one before, and the text's bytes.

    Texts stay where they are read; only their hashes move.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    hashed = turns.select("conv", "turn", F.lit(1).cast("bigint").alias("place"), F.xxhash64(F.lit(1), role, text).alias("h1"),
                          F.xxhash64(F.lit(2), role, text).alias("h2"), F.octet_length(text).cast("bigint").alias("bytes")).checkpoint()
    placed = running(hashed, F.floor(F.col("turn") / PAGE), [F.col("turn").asc_nulls_first(), F.col("h1"), F.col("h2")], {"place": F.sum})
    mixed = placed.select("conv", F.col("place_so_far").alias("depth"), "bytes",
                          F.xxhash64("place_so_far", "h1").alias("x"), F.xxhash64("place_so_far", "h2").alias("y"))
    ended = running(mixed, F.floor(F.col("depth") / PAGE), [F.col("depth")], {"x": F.bit_xor, "y": F.bit_xor})
    a, b = F.col("x_so_far"), F.col("y_so_far")
    return ended.select("conv", "depth", "bytes", a.alias("a"), b.alias("b"), a.bitwiseXOR(F.col("x")).alias("up_a"), b.bitwiseXOR(F.col("y")).alias("up_b"))


def gathered(messages: DataFrame) -> DataFrame:
    """Nodes with all that was sent to them: totals and children added up, the newest parent kept."""
    return messages.groupBy(*NODE).agg(F.max("up").alias("up"), F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"),
                                       F.sum("kids").alias("kids"), F.bit_xor("kid_conv").alias("kid_conv"), F.bit_xor("kid_depth").alias("kid_depth"))


def message(to: Column, up=None, leaves=0, saved=0, kids=0, kid_conv=0, kid_depth=0) -> Column:
    """What one node tells another. Children are known by the exclusive or of their keys: the key itself once a single one is left."""
    def number(x):
        return (x if isinstance(x, Column) else F.lit(x)).cast("bigint")

    parent = F.lit(None) if up is None else F.struct(F.lit(1).alias("newer"), up["conv"].alias("conv"), up["depth"].alias("depth"))
    return F.struct(to["conv"].alias("conv"), to["depth"].alias("depth"), parent.cast("struct<newer:int,conv:bigint,depth:bigint>").alias("up"),
                    number(leaves).alias("leaves"), number(saved).alias("saved"), number(kids).alias("kids"),
                    number(kid_conv).alias("kid_conv"), number(kid_depth).alias("kid_depth"))


def sent(nodes: DataFrame, *messages: Column) -> DataFrame:
    return nodes.select(F.inline(F.array(*messages)))


def subtree_totals(nodes: DataFrame) -> DataFrame:
    """nodes: (conv, depth, up, leaves, saved, kids, kid_conv, kid_depth) of a trie. Returns (conv, depth, leaves, saved) over each subtree.

    Two neighbours never go in the same compress round: a node goes only if a
    given bit of its depth is set and that of its parent's is not.
    """
    top = nodes.agg(F.max("depth")).first()[0]
    if top is None:
        return nodes.select(*NODE, "leaves", "saved")
    tree, gone, step = nodes, [], 0
    up, me, inner = F.col("up"), F.struct("conv", "depth"), F.col("up").isNotNull()
    kid = F.struct(F.col("kid_conv").alias("conv"), F.col("kid_depth").alias("depth"))
    while not tree.where(inner).isEmpty():
        leaf = inner & (F.col("kids") == 0)
        raked = tree.where(leaf)
        gone.append(raked.select(*NODE, "leaves", "saved", F.lit(None).cast("struct<conv:bigint,depth:bigint>").alias("next")))
        tree = gathered(tree.where(~leaf).unionByName(sent(raked, message(
            up, leaves=F.col("leaves"), saved=F.col("saved"), kids=-1, kid_conv=F.col("conv"), kid_depth=F.col("depth"))))).checkpoint()

        bit = 1 << step % max(1, top.bit_length())
        goes = inner & (F.col("kids") == 1) & (F.col("depth").bitwiseAND(F.lit(bit)) > 0) & (up["depth"].bitwiseAND(F.lit(bit)) == 0)
        spliced = tree.where(goes)
        if not spliced.isEmpty():
            gone.append(spliced.select(*NODE, "leaves", "saved", kid.alias("next")))
            stay = tree.where(~goes).withColumn("up", F.when(inner, up.withField("newer", F.lit(0))))
            tree = gathered(stay.unionByName(sent(
                spliced, message(kid, up=up),
                message(up, leaves=F.col("leaves"), saved=F.col("saved"), kid_conv=F.col("conv").bitwiseXOR(F.col("kid_conv")),
                        kid_depth=F.col("depth").bitwiseXOR(F.col("kid_depth")))))).checkpoint()
        step += 1
    gone.append(tree.select(*NODE, "leaves", "saved", F.lit(None).cast("struct<conv:bigint,depth:bigint>").alias("next")))
    return expanded(reduce(DataFrame.unionByName, gone))


def expanded(gone: DataFrame) -> DataFrame:
    """Totals of the nodes that still wait for those of `next`, by joins that double how far each looks."""
    known = gone.checkpoint()
    while not (waiting := known.where("next is not null")).isEmpty():
        other = known.select(F.struct(*NODE).alias("key"), F.col("leaves").alias("more_leaves"), F.col("saved").alias("more_saved"), F.col("next").alias("after"))
        moved = waiting.join(other, F.col("next") == F.col("key")).select(
            *NODE, (F.col("leaves") + F.col("more_leaves")).alias("leaves"), (F.col("saved") + F.col("more_saved")).alias("saved"), F.col("after").alias("next"))
        known = known.where("next is null").unionByName(moved).checkpoint()
    return known.drop("next")


def id_digests(ends: DataFrame) -> DataFrame:
    """ends: (conv, depth, a, b). SHA-256 of the ids that end at each prefix, ascending, comma-joined.

    Lists are formed in blocks of bounded size. Only the digest itself must
    read the blocks of one prefix one after another.
    """
    key, block = PREFIX, F.floor(F.col("conv") / IDS_AT_ONCE)
    blocks = ends.groupBy(*key, block.alias("block")).agg(F.array_join(F.array_sort(F.collect_list("conv")).cast("array<string>"), ",").alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, digest = None, None

        def result() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([dict(zip([*key, "ends_sha256"], [*last, digest.hexdigest()], strict=True))], schema)

        schema = pa.schema([(k, pa.int64()) for k in key] + [("ends_sha256", pa.string())])
        for batch in batches:
            done = []
            for *at, ids in zip(*(batch.column(c).to_pylist() for c in [*key, "ids"]), strict=True):
                if at == last:
                    digest.update(b"," + ids.encode())
                    continue
                if last is not None:
                    done.append(result())
                last, digest = at, hashlib.sha256(ids.encode())
            if done:
                yield pa.Table.from_batches(done).combine_chunks().to_batches()[0]
        if last is not None:
            yield result()

    return blocks.repartition(*key).sortWithinPartitions(*key, "block").select(*key, "ids").mapInArrow(
        run, "depth bigint, a bigint, b bigint, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie of all conversations in turns: (conv_id, turn, role, text).

    A node is a distinct sequence of first turns; the root is the empty one,
    with null for its parent. It is named by its depth and conv_id, the smallest
    conversation that begins with it. n_convs counts these conversations,
    n_children the nodes below it; n_leaves and saved_tokens are totals of its
    subtree: nodes without children, and bytes of text that conversations after
    the first need not send again. ends_sha256 digests the ids of those that end
    there.

    Turns are ordered by turn, nulls first, ties by a hash of role and text; a
    repeated row is a repeated turn. Null role and text are empty. Rows without
    conv_id belong to no conversation. conversations may name, by conv_id, more
    conversations, which have no turns. Without any conversation there is no row.
    """
    conv = F.col("conv_id").cast("bigint").alias("conv")
    known = prefixes(turns.where("conv_id is not null").select(conv, "turn", "role", "text")).checkpoint()
    ids = known.select("conv") if conversations is None else known.select("conv").union(conversations.select(conv).where("conv_id is not null"))
    nothing = F.lit(0).cast("bigint")
    last = known.select("conv", *PREFIX).unionByName(ids.distinct().select("conv", *[nothing.alias(c) for c in PREFIX]))
    ends = last.groupBy("conv").agg(F.max(F.struct(*PREFIX)).alias("end")).select("conv", "end.*").checkpoint()

    counted = known.groupBy(*PREFIX).agg(F.min("conv").alias("conv"), F.count("*").alias("n_convs"), F.max("bytes").alias("bytes"),
                                         F.max("up_a").alias("up_a"), F.max("up_b").alias("up_b"))
    root = ends.agg(F.min("conv").alias("conv"), F.count("*").alias("n_convs")).where("n_convs > 0").select(
        *[nothing.alias(c) for c in PREFIX], "conv", "n_convs", nothing.alias("bytes"), F.lit(None).cast("bigint").alias("up_a"), F.lit(None).cast("bigint").alias("up_b"))
    nodes = counted.unionByName(root).checkpoint()
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("conv").alias("up_conv"))
    linked = nodes.join(parents, ["depth", "up_a", "up_b"], "left").drop("up_a", "up_b").checkpoint()

    up = F.struct(F.col("up_conv").alias("conv"), (F.col("depth") - 1).alias("depth"))
    me = F.struct("conv", "depth")
    own = sent(linked, message(me, up=up, saved=(F.col("n_convs") - 1) * F.col("bytes"))).withColumn("up", F.when(F.col("up.conv").isNotNull(), F.col("up")))
    tree = gathered(own.unionByName(sent(linked.where("depth > 0"), message(up, kids=1, kid_conv=F.col("conv"), kid_depth=F.col("depth")))))
    tree = tree.withColumn("leaves", (F.col("kids") == 0).cast("bigint")).checkpoint()

    totals = subtree_totals(tree).join(tree.select(*NODE, F.col("kids").alias("n_children")), NODE)
    none = F.sha2(F.lit(""), 256)
    return linked.join(totals, NODE).join(id_digests(ends), PREFIX, "left").select(
        F.col("conv").alias("conv_id"), "depth", F.col("up_conv").alias("parent_conv_id"), "n_convs", "n_children",
        F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"), F.coalesce("ends_sha256", none).alias("ends_sha256"))
