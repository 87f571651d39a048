"""The trie of shared beginnings of conversations, with what sharing each of them saves.

Conversations are cut into blocks of ``WIDTH`` turns, one column per turn. A ROLLUP over
these columns aggregates all prefixes of all conversations at once. A longer conversation
continues in further blocks, which are grouped by the node where the block before ended,
so the number of jobs doesn't depend on how long conversations are.

Sums over subtrees need no walk either. Each node belongs to its smallest member, and the
nodes of one conversation are the lower end of its path. What a conversation's own nodes
are worth, rolled up once more, gives every node the total of its subtree and of those
nodes of its smallest member that lie above it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockyard.llm.text_columns import whole_text
from stockyard.operators.ranking import number_rows

WIDTH = 8
_TURNS = [f"turn{i}" for i in range(1, WIDTH + 1)]


def _xor(columns: list[Column]) -> Column:
    return reduce(lambda x, y: x.bitwiseXOR(y), [F.coalesce(c, F.lit(0).cast("long")) for c in columns])


def _blocks(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per conversation and run of ``WIDTH`` turns: the turns, and hashes of all turns before them.

    A turn is its position, two 64-bit hashes of position, role and text, and its number of words. The
    hashes of a prefix are the XOR of those of its turns, so they can be combined in any order.
    """
    role, text = whole_text(F.col("role")), whole_text(F.col("text"))
    known = turns.filter("conv_id is not null").select(
        "conv_id", "turn", F.xxhash64(F.lit(0), role, text).alias("a"), F.xxhash64(F.lit(1), role, text).alias("b"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"))
    placed = number_rows(known, ["conv_id"], [F.col("turn").asc_nulls_first(), F.col("a"), F.col("b")], "position")
    turn = F.struct("position", F.xxhash64("position", "a").alias("a"), F.xxhash64("position", "b").alias("b"), "words")
    runs = placed.groupBy("conv_id", F.floor((F.col("position") - 1) / WIDTH).alias("block")).agg(
        F.array_sort(F.collect_list(turn)).alias("turns"))
    columns = [F.get("turns", F.lit(i)).alias(name) for i, name in enumerate(_TURNS)]
    ids = conversations.filter("conv_id is not null").select("conv_id").distinct()
    every = ids.join(runs, "conv_id", "left").select("conv_id", F.coalesce("block", F.lit(0)).alias("block"), *columns)
    before = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    own = every.withColumns({lane: _xor([F.col(t)[lane] for t in _TURNS]) for lane in ("a", "b")})
    return own.select("conv_id", "block", *_TURNS, *[
        F.coalesce(F.bit_xor(lane).over(before), F.lit(0).cast("long")).alias(f"prior_{lane}") for lane in ("a", "b")])


def _node(depth: Column, a: Column, b: Column) -> Column:
    return F.struct(depth.cast("long").alias("depth"), a.alias("a"), b.alias("b"))


def _prefixes(blocks: DataFrame, totals: str) -> DataFrame:
    """``totals`` over the conversations below every node, with the node, its parent and the words of its last turn."""
    turns = ", ".join(_TURNS)
    rolled = blocks.sparkSession.sql(
        f"SELECT block, prior_a, prior_b, {turns}, {WIDTH} - bit_count(grouping_id()) AS taken, {totals} "
        f"FROM {{blocks}} GROUP BY block, prior_a, prior_b, ROLLUP({turns})", blocks=blocks)
    last = F.coalesce(*reversed(_TURNS))
    # A grouping that takes more turns than a conversation has repeats its last node; one that takes none of a
    # further block repeats the node where the block before ended.
    real = rolled.withColumn("last", last).filter(
        "taken = 0 and block = 0 or taken > 0 and last.position = block * %d + taken" % WIDTH)
    a, b = [_xor([F.col(f"prior_{lane}"), *[F.col(t)[lane] for t in _TURNS]]) for lane in ("a", "b")]
    parent = _node(F.col("last.position") - 1, a.bitwiseXOR(F.col("last.a")), b.bitwiseXOR(F.col("last.b")))
    names = [c for c in rolled.columns if c not in {"block", "prior_a", "prior_b", "taken", *_TURNS}]
    return real.select(_node(F.coalesce("last.position", F.lit(0)), a, b).alias("node"),
                       F.when(F.col("last").isNotNull(), parent).alias("parent"),
                       F.coalesce("last.words", F.lit(0)).alias("words"), *names)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """All distinct beginnings of the conversations in ``turns`` (conv_id, turn, role, text), and where each one ends.

    Turns stand in the order of ``turn``, null first; equal ones in an order that their
    contents fix. A null role or text is empty. ``conversations`` (conv_id) may list
    further ones that have no turns. Rows without a conv_id are left out.

    The first table has one row per node: node (an id), conv_id (smallest member), depth,
    parent_conv_id (the parent's conv_id; null for the root), n_convs (members), n_children,
    n_leaves (childless nodes in the subtree) and saved_tokens: words of the subtree's turns
    that need no second processing, as each node's last turn serves all its members. The
    second has node and conv_id for the conversations that end at a node. Without
    conversations both are empty.
    """
    ids = turns.select("conv_id") if conversations is None else turns.select("conv_id").union(conversations.select("conv_id"))
    blocks = _blocks(turns, ids).checkpoint()
    nodes = _prefixes(blocks, "count(*) AS n_convs, min(conv_id) AS conv_id").withColumn(
        "saved", (F.col("n_convs") - 1) * F.col("words")).checkpoint()
    children = nodes.filter("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    family = nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("long")))
    worth = family.groupBy("conv_id").agg(
        F.sum("saved").alias("saved"), F.count_if(F.col("n_children") == 0).alias("leaves"))
    sums = _prefixes(blocks.join(worth, "conv_id", "left"),
                     "coalesce(sum(saved), 0) AS below, coalesce(sum(leaves), 0) AS n_leaves").select("node", "below", "n_leaves")
    above = Window.partitionBy("conv_id").orderBy("node.depth").rowsBetween(Window.unboundedPreceding, -1)
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    trie = family.join(sums, "node").withColumn("above", F.coalesce(F.sum("saved").over(above), F.lit(0))).join(
        parents, "parent", "left").select(
        "node", "conv_id", F.col("node.depth").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves",
        (F.col("below") - F.col("above")).alias("saved_tokens"))
    ends = blocks.groupBy("conv_id").agg(
        F.max(F.coalesce(*[F.col(t)["position"] for t in reversed(_TURNS)], F.lit(0))).alias("depth"),
        *[F.bit_xor(_xor([F.col(t)[lane] for t in _TURNS])).alias(lane) for lane in ("a", "b")])
    return trie, ends.select(_node(F.col("depth"), F.col("a"), F.col("b")).alias("node"), "conv_id")
