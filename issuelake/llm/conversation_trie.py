"""The prefix trie of conversations: which openings are shared, and what sharing them saves.

Every distinct sequence of first turns is a node. Two hashes of the turns so
far name it, so a node is found by grouping, whatever its depth. Subtree
totals come from an Euler tour: each node has an arc where the tour enters its
subtree and one where it leaves. Ranking the linked list of arcs gives their
positions, and the totals of a subtree are the difference of the running
totals at its two arcs. No step gathers a node's members or children in one
place, so openings that a large share of all conversations have cost no more
than others.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from issuelake.session import written

#: Siblings that meet their parent's row under one key.
SIBLINGS_AT_ONCE = 4_096
#: Length of the shortened list that one task walks from end to end.
WALKED_ARCS = 16_384
#: Rounds of ranks that one plan puts back.
ROUNDS_AT_ONCE = 12


@dataclass(frozen=True)
class Trie:
    """``nodes`` has one row per distinct opening, ``ends`` one row per conversation with the node it ends at."""

    nodes: DataFrame
    ends: DataFrame


def openings(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Every opening of every conversation: (conv, depth, a, b, from_a, from_b, chars, last).

    ``a`` and ``b`` name the opening, ``from_a`` and ``from_b`` the one that is a turn shorter.
    ``chars`` is the length of its last text, and ``last`` marks the whole conversation.
    """
    order = Window.partitionBy("conv").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    rows = turns.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("conv"),
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    placed = rows.select(
        "*", F.row_number().over(order).alias("depth"), F.lead(F.lit(False), 1, True).over(order).alias("last")
    )
    # Exclusive or joins the hashes of all turns so far; taking the newest out again names the shorter opening.
    hashed = placed.select(
        "*", *[F.xxhash64(F.lit(seed), "depth", "role", "text").alias(name) for seed, name in enumerate(("turn_a", "turn_b"))]
    )
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    named = hashed.select("*", *[F.bit_xor(f"turn_{name}").over(so_far).alias(name) for name in "ab"])
    return named.select(
        "conv",
        "depth",
        "a",
        "b",
        *[F.col(name).bitwiseXOR(F.col(f"turn_{name}")).alias(f"from_{name}") for name in "ab"],
        F.length("text").cast("long").alias("chars"),
        "last",
    )


def numbered(rows: DataFrame, order: list[Column]) -> DataFrame:
    """Number rows from 0 in the given order as ``number``, each range of the order in its own task."""
    placed = written(
        rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()), "numbered"
    )
    part = F.shiftright("place", 33)
    sizes = placed.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("size"))
    before = F.coalesce(F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # One row per task of the write above.
    starts = F.broadcast(sizes.select("part", before.alias("start")))
    within = F.col("place").bitwiseAND(F.lit((1 << 33) - 1))
    return placed.join(starts, part == F.col("part")).withColumn("number", F.col("start") + within).drop("place", "part", "start")


def _with_families(nodes: DataFrame) -> DataFrame:
    """Add each node's first child and number of children, its parent's number and conversation, and whether it is the last child.

    Siblings have neighbouring numbers. Long rows of siblings are cut, and
    each cut gets a copy of the parent, so that no key grows with a family.
    """
    children = nodes.where("number > 0").groupBy("from_a", "from_b").agg(
        F.min("number").alias("first_child"), F.max("number").alias("last_child")
    )
    parents = nodes.drop("from_a", "from_b").join(
        children.select(F.col("from_a").alias("a"), F.col("from_b").alias("b"), "first_child", "last_child"), ["a", "b"], "left"
    )
    parents = written(parents, "trie-parents")
    cuts = F.sequence(F.floor(F.col("first_child") / SIBLINGS_AT_ONCE), F.floor(F.col("last_child") / SIBLINGS_AT_ONCE))
    copies = parents.where(F.col("first_child").isNotNull()).select(
        F.col("a").alias("from_a"),
        F.col("b").alias("from_b"),
        F.col("number").alias("parent"),
        F.col("conv").alias("parent_conv"),
        F.col("last_child").alias("last_sibling"),
        F.explode(cuts).alias("cut"),
    )
    links = nodes.select("number", "from_a", "from_b", F.floor(F.col("number") / SIBLINGS_AT_ONCE).alias("cut"))
    above = links.join(copies, ["from_a", "from_b", "cut"]).select("number", "parent", "parent_conv", "last_sibling")
    return parents.join(above, "number", "left").select(
        "number",
        "a",
        "b",
        "conv",
        "depth",
        "n_convs",
        "chars",
        "parent",
        "parent_conv",
        "first_child",
        F.coalesce(F.col("last_child") - F.col("first_child") + 1, F.lit(0)).alias("n_children"),
        (F.col("number") == F.col("last_sibling")).alias("is_last"),
    )


def tour(nodes: DataFrame) -> DataFrame:
    """The Euler tour as a linked list (arc, next). Node n is entered by arc 2n and left by arc 2n + 1."""
    enter, leave = F.col("number") * 2, F.col("number") * 2 + 1
    inward = F.coalesce(F.col("first_child") * 2, leave)
    onward = F.when(F.col("is_last"), F.col("parent") * 2 + 1).when(F.col("parent").isNotNull(), enter + 2)
    arcs = F.array(F.struct(enter.alias("arc"), inward.alias("next")), F.struct(leave.alias("arc"), onward.alias("next")))
    return nodes.select(F.inline(arcs))


def _walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rank a whole short list from its head."""
    onward: dict[int, tuple[int | None, int]] = {}
    for batch in batches:
        arcs, following, steps = (batch.column(name).to_pylist() for name in ("arc", "next", "steps"))
        onward.update(zip(arcs, zip(following, steps, strict=True), strict=True))
    heads = onward.keys() - {following for following, _ in onward.values()}
    ranks, at = {}, 0
    for arc in heads:
        while arc is not None:
            ranks[arc] = at
            arc, step = onward[arc]
            at += step
    yield pa.RecordBatch.from_arrays([pa.array(list(ranks), pa.int64()), pa.array(list(ranks.values()), pa.int64())], ["arc", "position"])


def list_ranks(links: DataFrame, length: int, walked: int = WALKED_ARCS) -> DataFrame:
    """The position (from 0) of every arc in a linked list (arc, next) of ``length`` arcs, as (arc, position).

    Each round tosses a coin per arc and takes out those that show heads
    behind an arc that shows tails, about a quarter; the arc before notes how
    many steps its link now spans. Once about ``walked`` arcs are left, one task walks them.
    Then the rounds are undone: an arc stands as many steps behind the arc
    before it as was noted. All rounds together handle four times the list.
    """
    live = written(links.withColumn("steps", F.lit(1).cast("long")), "tour")
    rounds = max(0, math.ceil(math.log(max(length, 1) / walked, 4 / 3)))
    taken_out = []
    for toss in range(rounds):

        def heads(arc: str, toss: int = toss) -> Column:
            return F.xxhash64(F.lit(toss), arc).bitwiseAND(F.lit(1)) == 1

        none = F.lit(None).cast("long")
        own = F.struct(F.col("arc").alias("arc"), F.col("next").alias("next"), F.col("steps").alias("steps"), none.alias("before"), none.alias("apart"))
        told = F.struct(F.col("next").alias("arc"), none.alias("next"), none.alias("steps"), F.col("arc").alias("before"), F.col("steps").alias("apart"))
        met = (
            live.select(F.inline(F.array(own, told)))
            .where(F.col("arc").isNotNull())
            .groupBy("arc")
            .agg(*[F.max(name).alias(name) for name in ("next", "steps", "before", "apart")])
        )
        goes = F.coalesce(heads("arc") & ~heads("before"), F.lit(False)) & F.col("before").isNotNull()
        met = written(met.withColumn("goes", goes), "tour-round")
        taken_out.append(met.where("goes").select(F.col("arc").alias("gone"), "before", "apart"))
        # The link over an arc that goes is written from that arc's row, in place of the one before it.
        replaced = ~heads("arc") & F.col("next").isNotNull() & heads("next")
        live = met.where(F.col("goes") | ~replaced).select(
            F.when(F.col("goes"), F.col("before")).otherwise(F.col("arc")).alias("arc"),
            "next",
            F.when(F.col("goes"), F.col("apart") + F.col("steps")).otherwise(F.col("steps")).alias("steps"),
        )
    ranks = live.coalesce(1).mapInArrow(_walk, "arc long, position long")
    for done, gone in enumerate(reversed(taken_out), 1):
        behind = F.struct(F.col("gone").alias("arc"), (F.col("position") + F.col("apart")).alias("position"))
        ranks = (
            ranks.join(gone, F.col("arc") == F.col("before"), "left")
            .select(F.inline(F.array(F.struct("arc", "position"), behind)))
            .where(F.col("arc").isNotNull())
        )
        if done % ROUNDS_AT_ONCE == 0:
            ranks = written(ranks, "tour-ranks")
    return ranks


def subtree_totals(nodes: DataFrame, positions: DataFrame, length: int, values: list[str]) -> DataFrame:
    """Sum columns of ``nodes`` (never negative) over each node's subtree, itself included; returns ``number`` and the sums."""
    spark = nodes.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    entered = F.col("arc") % 2 == 0
    arcs = positions.withColumn("number", F.floor(F.col("arc") / 2)).join(nodes.select("number", *values), "number")
    arcs = arcs.select(
        "number",
        "position",
        F.floor(F.col("position") * ranges / length).alias("stretch"),
        *values,
        *[F.when(entered, F.col(v)).otherwise(0).alias(f"new_{v}") for v in values],
    )
    arcs = written(arcs, "tour-values")
    earlier = Window.orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    sums = arcs.groupBy("stretch").agg(*[F.sum(f"new_{v}").alias(f"new_{v}") for v in values])
    # At most one row per shuffle partition.
    starts = F.broadcast(sums.select("stretch", *[F.coalesce(F.sum(f"new_{v}").over(earlier), F.lit(0)).alias(f"start_{v}") for v in values]))
    so_far = Window.partitionBy("stretch").orderBy("position").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = arcs.select("*", *[F.sum(f"new_{v}").over(so_far).alias(f"sum_{v}") for v in values]).join(starts, "stretch")
    at_arc = {v: F.col(f"start_{v}") + F.col(f"sum_{v}") for v in values}
    return running.groupBy("number").agg(*[(F.max(at_arc[v]) - F.min(at_arc[v]) + F.max(v)).alias(v) for v in values])


def build_trie(turns: DataFrame, conversations: DataFrame | None = None, id_col: str = "conv_id") -> Trie:
    """The prefix trie of conversations given as rows (id, turn, role, text).

    ``nodes``: ``conv_id`` (the least conversation that starts with the
    opening) and ``depth`` (its number of turns) name a node; further
    ``parent_conv_id`` (null for the root, the empty opening), ``n_convs``,
    ``n_children``, ``n_leaves`` (childless nodes of the subtree),
    ``saved_chars`` (characters of text that storing each shared turn once
    saves in the subtree) and ``node``, which names it in ``ends`` too.

    Turns stand in order of turn (null first), role and text. Null roles and
    texts count as empty, rows without an id don't count, and a repeated row
    is one more turn. ``conversations`` lists ids that may have no turns: they
    belong to the root. Without any conversation there are no nodes. Other
    columns are not read, whatever their names.
    """
    prefixes = written(openings(turns, id_col), "openings")
    ids = prefixes.select("conv")
    if conversations is not None:
        ids = ids.union(conversations.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long")))
    ids = ids.distinct()
    no_key = F.lit(None).cast("long")
    zero = F.lit(0).cast("long")
    root = ids.agg(F.count(F.lit(1)).alias("n_convs"), F.min("conv").alias("conv")).where("n_convs > 0").select(
        zero.alias("a"), zero.alias("b"), F.lit(0).alias("depth"), "n_convs", "conv", zero.alias("chars"), no_key.alias("from_a"), no_key.alias("from_b")
    )
    found = prefixes.groupBy("a", "b", "depth").agg(
        F.count(F.lit(1)).alias("n_convs"), *[F.min(name).alias(name) for name in ("conv", "chars", "from_a", "from_b")]
    )
    order = [F.col("from_a").asc_nulls_first(), F.col("from_b"), F.col("conv")]
    nodes = written(_with_families(numbered(root.unionByName(found), order)), "trie-nodes")
    length = 2 * nodes.count()
    valued = nodes.select(
        "number",
        (F.col("n_children") == 0).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_chars"),
    )
    totals = subtree_totals(valued, list_ranks(tour(nodes), length), length, ["n_leaves", "saved_chars"])
    name = F.concat(F.hex("a"), F.lit("-"), F.hex("b")).alias("node")
    result = nodes.join(totals, "number").select(
        F.col("conv").alias("conv_id"),
        F.col("depth").cast("long").alias("depth"),
        F.col("parent_conv").alias("parent_conv_id"),
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_chars",
        name,
    )
    ended = prefixes.where("last").select("conv", name)
    turnless = ids.join(ended.select("conv"), "conv", "left_anti").select("conv", F.lit("0-0").alias("node"))
    return Trie(result, ended.union(turnless).withColumnRenamed("conv", "conv_id"))


def digest_ends(ends: DataFrame) -> DataFrame:
    """Per node, the SHA-256 of the ids that end there (decimal, ascending, joined by commas), as (node, ends_sha256).

    The ids of a node stream through a task in order; they are never held together.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            done = []
            for node, conv in zip(batch.column("node").to_pylist(), batch.column("conv_id").to_pylist(), strict=True):
                if node == current:
                    state.update(b",%d" % conv)
                    continue
                if state is not None:
                    done.append((current, state.hexdigest()))
                current, state = node, hashlib.sha256(b"%d" % conv)
            yield _digests(done)
        if state is not None:
            yield _digests([(current, state.hexdigest())])

    return ends.repartition("node").sortWithinPartitions("node", "conv_id").select("node", "conv_id").mapInArrow(
        digest, "node string, ends_sha256 string"
    )


def _digests(rows: list[tuple[str, str]]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else ([], [])
    return pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in columns], ["node", "ends_sha256"])
