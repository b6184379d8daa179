"""The prefix trie of conversations, with totals for every subtree.

Conversations that begin with the same turns share these turns' nodes. A node is
named by its depth and the smallest conversation that passes it. Two steps build
the trie and its totals:

* Every turn gets a running digest of its conversation up to that turn, as sums of
  hashes of each turn with its position. Equal depth and sums mean equal beginnings.
  Sums can be taken in pieces, so a very long conversation is no task of its own.
* ``subtree_totals`` contracts the tree in rounds of joins. A round first rakes all
  leaves, whose totals are then known, into their parents. It then compresses chains
  of nodes with one child: a part of them, no two adjacent, hand their value to the
  parent and leave. Once no node remains, the rounds are undone in reverse, and each
  node that left a chain adds the total of the child that it had to its own value.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.window import Window

from layerlake.session import stored

#: Turns of one conversation that are summed in one piece.
PIECE_TURNS = 4096
#: Neighbouring conversation ids that are written down in one piece.
PIECE_IDS = 4096
DIGEST = ["s0", "s1", "s2", "s3"]
WORD = r"[^\x20\x09-\x0D]+"


def ordered_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, pos, code0, code1, words): the turns numbered from 1 within each conversation.

    The order is by turn, a missing one first, then by role and a hash of the text. All turns are
    sorted together, so a conversation may lie in several partitions; each part is
    numbered on its own and moved on by the turns in the parts before it.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    content = F.sha2(F.concat_ws(":", F.length(role), role, text), 256)
    rows = stored(
        turns.filter("conv_id IS NOT NULL")
        .select(
            "conv_id",
            "turn",
            role.alias("role"),
            content.alias("content"),
            F.regexp_count(text, F.lit(WORD)).alias("words"),
        )
        .sort("conv_id", "turn", "role", "content")
        .select("conv_id", "content", "words", F.monotonically_increasing_id().alias("row"))
    ).withColumn("part", F.shiftright("row", 33))
    spans = rows.groupBy("conv_id", "part").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    return rows.join(spans.drop("n"), ["conv_id", "part"]).select(
        "conv_id", (F.col("row") - F.col("first") + F.col("before") + 1).alias("pos"), "content", "words"
    )


def with_digests(turns: DataFrame) -> DataFrame:
    """(conv_id, pos, words, digest, parent_digest): digests of all turns up to this one, and up to the one before."""
    halves: list[Column] = []
    for seed in (1, 2):
        code = F.xxhash64(F.lit(seed), "pos", "content")
        halves += [F.shiftrightunsigned(code, 32), code.bitwiseAND(0xFFFFFFFF)]
    piece = F.floor(F.col("pos") / PIECE_TURNS).alias("piece")
    rows = turns.select("*", *(h.alias(s) for h, s in zip(halves, DIGEST)), piece)
    earlier = Window.partitionBy("conv_id").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    long = rows.groupBy("conv_id", "piece").agg(*(F.sum(s).alias(s) for s in DIGEST))
    long = long.select("conv_id", "piece", *(F.sum(s).over(earlier).alias(f"{s}_before") for s in DIGEST)).filter("piece > 0")
    so_far = Window.partitionBy("conv_id", "piece").orderBy("pos")
    total = {s: F.sum(s).over(so_far) + F.coalesce(f"{s}_before", F.lit(0)) for s in DIGEST}
    joined = rows.join(stored(long), ["conv_id", "piece"], "left")
    return joined.select(
        "conv_id",
        "pos",
        "words",
        F.struct(*(total[s].alias(s) for s in DIGEST)).alias("digest"),
        F.struct(*((total[s] - F.col(s)).alias(s) for s in DIGEST)).alias("parent_digest"),
    )


def subtree_totals(tree: DataFrame, values: list[str]) -> DataFrame:
    """(node, *values): the sum of each value over the node and all below it.

    ``tree`` has the columns node, parent (NULL for a root), depth, which grows from
    parent to child, and ``values``. Nodes are unique and parents are nodes of the
    table. Chains are thinned by one bit of the depth at a time: of two neighbours
    in a chain, the lower one leaves at the latest when the highest bit in which
    their depths differ has its turn. An empty table gives an empty result.
    """
    sums = [F.sum(v).alias(f"{v}_added") for v in values]
    parent = F.col("parent").alias("node")
    added = [(F.col(v) + F.coalesce(f"{v}_added", F.lit(0))).alias(v) for v in values]
    children = tree.filter("parent IS NOT NULL").groupBy(parent).agg(F.count("*").alias("children"))
    active = stored(tree.join(children, "node", "left").fillna(0, ["children"]))
    bits = max(1, (tree.agg(F.max("depth")).first()[0] or 0).bit_length())
    raked, left_chain = [], []
    while not active.isEmpty():
        leaves = active.filter("children = 0")
        raked.append(leaves.select("node", *values))
        gains = leaves.filter("parent IS NOT NULL").groupBy(parent).agg(F.count("*").alias("gone"), *sums)
        remaining = F.col("children") - F.coalesce("gone", F.lit(0))
        active = stored(
            active.filter("children > 0")
            .join(gains, "node", "left")
            .select("node", "parent", "depth", remaining.alias("children"), *added)
        )
        bit = F.shiftright("depth", (len(raked) - 1) % bits).bitwiseAND(1) == 1
        ready = active.filter((F.col("children") == 1) & F.col("parent").isNotNull() & bit)
        leaving = stored(ready.join(ready.select(F.col("node").alias("parent")), "parent", "left_anti"))
        own = [F.col(v).alias(f"{v}_own") for v in values]
        moved = leaving.select(F.col("node").alias("parent"), F.col("parent").alias("upper"), *own)
        gains = leaving.groupBy(parent).agg(*sums)
        before = active
        active = stored(
            before.join(leaving.select("node"), "node", "left_anti")
            .join(gains, "node", "left")
            .select("node", "parent", "depth", "children", *added)
            .join(moved, "parent", "left")
            .select("node", F.coalesce("upper", "parent").alias("parent"), "depth", "children", *values)
        )
        left_chain.append(before.select(F.col("node").alias("child"), "parent").join(moved, "parent").drop("upper"))
    known = None
    for leaves, chain in zip(reversed(raked), reversed(left_chain)):
        if known is not None:
            below = known.withColumnRenamed("node", "child")
            whole = [(F.col(v) + F.col(f"{v}_own")).alias(v) for v in values]
            known = known.union(stored(chain.join(below, "child").select(parent, *whole)))
        known = leaves if known is None else known.union(leaves)
    return tree.select("node", *values) if known is None else known


def id_list_hashes(ends: DataFrame) -> DataFrame:
    """(node, ends_sha256): SHA-256 of each node's conv_ids in ascending order, joined by commas.

    Neighbouring ids are joined in pieces first; a task then feeds the pieces of
    a node to the hash one after the other.
    """
    ids = F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string"))
    piece = F.floor(F.col("conv_id") / PIECE_IDS).alias("piece")
    pieces = ends.groupBy("node", piece).agg(F.array_join(ids, ",").alias("ids"))

    schema = pa.schema([("depth", pa.int64()), ("conv_id", pa.int64()), ("ends_sha256", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None

        def rows(done: list[tuple]) -> pa.RecordBatch:
            columns = [pa.array([row[i] for row in done], f.type) for i, f in enumerate(schema)]
            return pa.RecordBatch.from_arrays(columns, schema=schema)

        for batch in batches:
            done = []
            for depth, conv_id, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if (depth, conv_id) != node:
                    if node is not None:
                        done.append((*node, state.hexdigest()))
                    node, state = (depth, conv_id), hashlib.sha256(ids.encode())
                else:
                    state.update(b"," + ids.encode())
            yield rows(done)
        if node is not None:
            yield rows([(*node, state.hexdigest())])

    ordered = pieces.repartition("node").sortWithinPartitions("node", "piece")
    hashed = ordered.select("node.depth", "node.conv_id", "ids").mapInArrow(run, from_arrow_schema(schema))
    return hashed.select(F.struct("depth", "conv_id").alias("node"), "ends_sha256")


def prefix_trie(conversations: DataFrame, turns: DataFrame) -> DataFrame:
    """One row per distinct beginning of a conversation, from the empty one at depth 0.

    ``conversations`` holds every conv_id once, also of those without turns;
    ``turns`` has conv_id, pos (from 1, without gaps), content and words. The result
    has conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens
    and ends_sha256. ``saved_tokens`` is what storing each shared turn once saves
    below the node. No conversations give an empty result.
    """
    passed = stored(with_digests(turns))
    nodes = passed.groupBy(F.col("pos").alias("depth"), "digest", "parent_digest").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("words").alias("words")
    )
    nothing = F.struct(*(F.lit(0).cast("long").alias(s) for s in DIGEST))
    root = conversations.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).filter("n_convs > 0")
    root = root.withColumns({"depth": F.lit(0).cast("long"), "digest": nothing, "words": F.lit(0)})
    nodes = nodes.unionByName(root, allowMissingColumns=True)
    nodes = stored(nodes.withColumn("node", F.struct("depth", "conv_id")))
    upper = nodes.select(
        (F.col("depth") + 1).alias("depth"), F.col("digest").alias("parent_digest"), F.col("node").alias("parent")
    )
    tree = nodes.join(upper, ["depth", "parent_digest"], "left").drop("parent_digest", "conv_id")

    children = tree.filter("parent IS NOT NULL").groupBy(F.col("parent").alias("node"))
    children = children.agg(F.count("*").alias("n_children"))
    tree = stored(tree.join(children, "node", "left").fillna(0, ["n_children"]))
    weighed = tree.select(
        "node",
        "parent",
        "depth",
        (F.col("n_children") == 0).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"),
    )
    totals = subtree_totals(weighed, ["n_leaves", "saved_tokens"])

    length = passed.groupBy("conv_id").agg(F.max(F.struct("pos", "digest")).alias("last"))
    depth, digest = F.coalesce("last.pos", F.lit(0)), F.coalesce("last.digest", nothing)
    last = (
        conversations.select("conv_id")
        .join(length, "conv_id", "left")
        .select("conv_id", depth.alias("depth"), digest.alias("digest"))
        .join(tree.select("node", "depth", "digest"), ["depth", "digest"])
    )
    ends = id_list_hashes(last.select("node", "conv_id"))
    return (
        tree.join(totals, "node")
        .join(ends, "node", "left")
        .select(
            "node.conv_id",
            "depth",
            F.col("parent.conv_id").alias("parent_conv_id"),
            "n_convs",
            "n_children",
            "n_leaves",
            "saved_tokens",
            F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
        )
    )


def branched(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Conversations that go on from a shared beginning, as (conversations, turns) for ``prefix_trie``.

    Of every 20 neighbouring ids, the first lends its first turns, up to three by a
    checksum of the other's id, to the others, in place of as many of their own.
    """
    shared = F.crc32(F.col("conv_id").cast("string")) % 4
    first = F.col("conv_id") - F.col("conv_id") % 20
    own = stored(ordered_turns(turns))
    heads = own.filter((F.col("pos") <= 3) & (F.col("conv_id") == first))
    lent = heads.groupBy(F.col("conv_id").alias("first")).agg(F.max("pos").alias("lent"))
    ids = own.select("conv_id").distinct().select("conv_id", first.alias("first"), shared.alias("shared"))
    taken = F.least("shared", F.coalesce("lent", F.lit(0)))
    conversations = stored(ids.join(lent, "first", "left").withColumn("lent", taken))
    begun = conversations.join(heads.withColumnRenamed("conv_id", "first"), "first").filter("pos <= shared")
    rest = own.join(conversations, "conv_id").filter("pos > shared")
    rest = rest.withColumn("pos", F.col("pos") - F.col("shared") + F.col("lent"))
    columns = ["conv_id", "pos", "content", "words"]
    return conversations, begun.select(columns).union(rest.select(columns))


def conversation_trie(spark, tables_dir: str) -> DataFrame:
    """The prefix trie of conversations that branch off from shared beginnings."""
    return prefix_trie(*branched(spark.read.parquet(f"{tables_dir}/conversations.parquet")))
