"""Prefix tree of conversations: which openings they share, and what sharing saves.

Each conversation is laid out in blocks of ``WIDTH`` turn-id columns.  One SQL
ROLLUP over these columns aggregates all prefixes that end in a block together.
A block of a longer conversation is grouped by a key of everything before it, so
it continues at the node where the block before it ended.

Totals over subtrees need no walk through the tree.  A node is counted with its
smallest conversation, and a conversation that is a node's smallest is so for all
its further nodes.  A conversation thus repeats the turns above its own first node,
and sums over a node's members give what its subtree repeats.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskgraph.session import checkpoint_root

WIDTH = 8
# Turns or blocks that are numbered together; a longer conversation is numbered in parts.
PART = 4096
# Nodes with at least this share of all nodes as children are looked up apart from the others.
CROWDED = 1000
TURNS = [f"t{k}" for k in range(WIDTH)]


def _before(rows: DataFrame, part: Column, order: list, totals: dict[str, Column]) -> DataFrame:
    """Add each of ``totals``, an aggregate, over the rows of the conversation that come before.

    ``part`` must not decrease along ``order``; parts of a conversation are handled by
    separate tasks.
    """
    rows = rows.withColumn("__part", part)
    within = Window.partitionBy("conv_id", "__part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    parts = Window.partitionBy("conv_id").orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    of_parts = rows.groupBy("conv_id", "__part").agg(*[t.alias(f"__{n}") for n, t in totals.items()])
    combine = lambda name: (F.bit_xor if name.startswith("key") else F.sum)(f"__{name}")
    of_parts = of_parts.select("conv_id", "__part", *[
        F.coalesce(combine(n).over(parts), F.lit(0)).alias(f"__{n}") for n in totals])
    join = lambda n, here: F.col(f"__{n}").bitwiseXOR(here) if n.startswith("key") else F.col(f"__{n}") + here
    return (rows.withColumns({f"__here_{n}": F.coalesce(t.over(within), F.lit(0)) for n, t in totals.items()})
            .join(of_parts, ["conv_id", "__part"])
            .withColumns({n: join(n, F.col(f"__here_{n}")) for n in totals})
            .drop("__part", *[x for n in totals for x in (f"__{n}", f"__here_{n}")]))


def numbered(turns: DataFrame, ties: list[str]) -> DataFrame:
    """Add ``place``: 1 for a conversation's first turn and so on, by ``turn`` (null first), then ``ties``."""
    part = F.coalesce(F.floor(F.col("turn") / PART), F.lit(-2**63)).cast("long")
    order = [F.asc_nulls_first("turn"), *ties]
    return _before(turns, part, order, {"place": F.count(F.lit(1))}).withColumn("place", F.col("place") + 1)


def _key(salt: int, first_depth: Column, columns: list[str]) -> Column:
    """One half of the key of a sequence of turns: each adds a hash of its depth and contents."""
    each = [F.when(F.col(c).isNull(), F.lit(0)).otherwise(F.xxhash64(F.lit(salt), first_depth + k, F.col(c)["id"]))
            for k, c in enumerate(columns)]
    return reduce(lambda a, b: a.bitwiseXOR(b), each)


def _blocks(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """A row per conversation and block: its turns, and the key and characters of what comes before."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    own = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.struct(F.unhex(F.md5(F.concat(F.length(role), F.lit(":"), role, text))).alias("id"),
                                    F.length(text).cast("long").alias("chars")).alias("said"))
    placed = numbered(own, ["said"]).select(
        "conv_id", F.floor((F.col("place") - 1) / WIDTH).alias("block"), ((F.col("place") - 1) % WIDTH).alias("at"), "said")
    if conversations is not None:
        ids = conversations.where("conv_id is not null").select("conv_id", F.lit(0).cast("long").alias("block"))
        placed = placed.unionByName(ids.distinct(), allowMissingColumns=True)
    laid_out = placed.groupBy("conv_id", "block").agg(*[F.max(F.when(F.col("at") == k, F.col("said"))).alias(c)
                                                        for k, c in enumerate(TURNS)])
    chars = reduce(lambda a, b: a + b, [F.coalesce(F.col(c)["chars"], F.lit(0)) for c in TURNS])
    first = F.col("block") * WIDTH + 1
    keyed = laid_out.withColumns({"chars": chars, "own_a": _key(1, first, TURNS), "own_b": _key(2, first, TURNS)})
    return _before(keyed, F.floor(F.col("block") / PART), ["block"], {
        "key_a": F.bit_xor("own_a"), "key_b": F.bit_xor("own_b"), "chars_before": F.sum("chars")})


def _name(a: Column, b: Column) -> Column:
    return F.concat(*[F.lpad(F.hex(x), 16, "0") for x in (a, b)])


def _prefixes(blocks: DataFrame, totals: str) -> DataFrame:
    """``totals``, SQL aggregates, for every prefix of a conversation, with its place in the tree."""
    turns = ", ".join(TURNS)
    rolled = blocks.sparkSession.sql(
        f"SELECT block, key_a, key_b, {turns}, {WIDTH} - bit_count(grouping_id()) AS taken, {totals} "
        f"FROM {{blocks}} GROUP BY block, key_a, key_b, ROLLUP({turns})", blocks=blocks)
    # Shorter conversations have no turn in the last columns, and a block without a turn is the node before it.
    last = F.get(F.array(*TURNS), F.col("taken") - 1)
    real = rolled.withColumn("last", last).where("last IS NOT NULL OR (taken = 0 AND block = 0)")
    first, depth = F.col("block") * WIDTH + 1, F.col("block") * WIDTH + F.col("taken")
    keys = [F.col(f"key_{half}").bitwiseXOR(_key(salt, first, TURNS)) for salt, half in ((1, "a"), (2, "b"))]
    above = [k.bitwiseXOR(F.xxhash64(F.lit(salt), depth, F.col("last")["id"])) for k, salt in zip(keys, (1, 2))]
    chars = reduce(lambda a, b: a + b, [F.coalesce(F.col(c)["chars"], F.lit(0)) for c in TURNS])
    return real.select(_name(*keys).alias("node"), F.when(depth > 0, _name(*above)).alias("parent"),
                       depth.cast("long").alias("depth"),
                       (chars - F.coalesce(F.col("last")["chars"], F.lit(0))).alias("chars_in_block"),
                       *rolled.columns[WIDTH + 4:])


def _with_parents(nodes: DataFrame) -> DataFrame:
    """Add ``parent_conv_id``.  Parents with a large share of all nodes as children are few and are sent to all tasks."""
    parents = nodes.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"),
                                                   "n_children")
    crowded = F.col("n_children") * CROWDED >= nodes.count()
    few = F.broadcast(parents.where(crowded).drop("n_children"))  # at most CROWDED rows
    rest = nodes.join(few, "parent", "left_anti").join(parents.where(~crowded).drop("n_children"), "parent", "left")
    return nodes.join(few, "parent").unionByName(rest)


@dataclass
class PrefixTrie:
    """``nodes``: one row per different sequence of first turns; ``ends``: the ``node`` where each ``conv_id`` ends."""

    nodes: DataFrame
    ends: DataFrame


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> PrefixTrie:
    """The tree of all prefixes of the conversations in ``turns(conv_id, turn, role, text)``.

    Turns are taken by ``turn``, null first; ties come in an order fixed by what was
    said, and repeated rows are repeated turns.  A null role or text is empty, and
    turns without ``conv_id`` are left out.  ``conversations(conv_id)`` may list
    conversations without turns, which end at the root.  Without any conversation
    there are no nodes.  Other columns are ignored.

    A node has ``node``, ``parent`` (null for the root), ``depth``, its smallest
    ``conv_id`` (with the depth it names the node), ``parent_conv_id``, ``n_convs``,
    ``n_children``, and for its subtree, itself included, ``n_leaves`` and
    ``saved_tokens``: the characters of turns that need not be read again when
    conversations that share a prefix read it once.
    """
    spark = turns.sparkSession
    checkpoint_root(spark)
    blocks = _blocks(turns, conversations).checkpoint()
    found = _prefixes(blocks, "min(conv_id) AS conv_id, count(*) AS n_convs, min(chars_before) AS chars_before").select(
        "node", "parent", "depth", "conv_id", "n_convs", (F.col("chars_before") + F.col("chars_in_block")).alias("above"))
    found = found.checkpoint()
    children = found.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = found.join(children, "node", "left").fillna(0, ["n_children"]).checkpoint()

    members = blocks.groupBy("conv_id").agg(F.sum("chars").alias("chars"), F.bit_xor("own_a").alias("a"), F.bit_xor("own_b").alias("b"))
    firsts = nodes.groupBy("conv_id").agg(F.min_by("above", "depth").alias("above"),
                                          F.max_by("n_children", "depth").alias("n_children"))
    repeats = members.join(firsts, "conv_id", "left").select(
        "conv_id", F.coalesce("above", "chars").alias("repeated"),
        F.coalesce(F.col("n_children") == 0, F.lit(False)).cast("long").alias("leaf"))
    sums = _prefixes(blocks.join(repeats, "conv_id"),
                     "sum(repeated) - min_by(repeated, conv_id) AS repeated, sum(leaf) AS n_leaves")
    saved = F.col("repeated") - (F.col("n_convs") - 1) * F.col("above")
    whole = _with_parents(nodes).join(sums.select("node", "repeated", "n_leaves"), "node")
    return PrefixTrie(whole.select("node", "parent", "depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves",
                                   saved.alias("saved_tokens")),
                      members.select("conv_id", _name(F.col("a"), F.col("b")).alias("node")))


def end_digests(ends: DataFrame) -> DataFrame:
    """``(node, ends_sha256)``: a digest of the conversations that end at each node, ascending and joined by commas.

    Ids stream through the digest in order, so a node where very many end needs no more memory.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("node", pa.string()), ("ends_sha256", pa.string())])
        node, digest = None, None
        for batch in batches:
            names, ids = batch.column(0), batch.column(1).to_pylist()
            codes = names.dictionary_encode().indices.to_numpy()
            starts = np.flatnonzero(np.diff(codes, prepend=-1)).tolist()
            done = []
            for start, end in zip(starts, [*starts[1:], len(ids)]):
                joined = ",".join(map(str, ids[start:end])).encode()
                if names[start].as_py() == node:
                    digest.update(b"," + joined)
                    continue
                if node is not None:
                    done.append((node, digest.hexdigest()))
                node, digest = names[start].as_py(), hashlib.sha256(joined)
            yield pa.RecordBatch.from_arrays([pa.array([d[k] for d in done], pa.string()) for k in (0, 1)], schema=schema)
        if node is not None:
            yield pa.RecordBatch.from_arrays([pa.array([node]), pa.array([digest.hexdigest()])], schema=schema)

    return (ends.select("node", "conv_id").repartition("node").sortWithinPartitions("node", "conv_id")
            .mapInArrow(run, "node string, ends_sha256 string"))


def shared_openings(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of ``prefix_trie`` with a digest of the conversations that end at each."""
    trie = prefix_trie(turns, conversations)
    return (trie.nodes.join(end_digests(trie.ends), "node", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
