"""Near-copies by SimHash: texts whose fingerprints differ in few bits.

A fingerprint has 64 bits.  It is cut into ``BLOCKS`` blocks; two fingerprints
that differ in at most ``distance`` bits agree on all but ``distance`` blocks, so
they share the value of one choice of the others.  Fingerprints are joined on
those values and verified by their Hamming distance.  Work is done on distinct
fingerprints, so exact copies cost nothing however many there are.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskgraph.llm.arrow_batches import map_texts
from riskgraph.operators.graph import component_edges
from riskgraph.session import checkpoint_root

SHINGLE_WORDS = 3
DISTANCE = 3
BLOCKS = 6
# A value shared by more fingerprints than this is refined with smaller blocks.
CROWDED = 256
# Each refined part leaves this many bits open, so it holds 2^12 fingerprints at most.
OPEN_BITS = 12
# Shingles hashed at a time, so that long texts need no more memory than short ones.
HASHED_AT_ONCE = 50_000


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles, as a signed integer.

    Words are runs without ASCII white space, A-Z in lower case.  Repeated shingles
    count each time; a text with fewer words than a shingle is one shingle, and
    one without words has the fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    total = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, dtype=np.int64)
    hashed = xxhash.xxh64_intdigest
    for start in range(0, total, HASHED_AT_ONCE):
        part = words[start:start + HASHED_AT_ONCE + shingle_words - 1]
        if len(part) < shingle_words:
            shingles = [b" ".join(part)]
        else:
            shingles = map(b" ".join, zip(*(part[k:] for k in range(shingle_words))))
        hashes = np.array([hashed(s, 42) for s in shingles], dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > total, bitorder="little").view("<i8")[0])


def _masks(bits: list[int], blocks: int, apart: int) -> list[int]:
    """Signed masks of every choice of all but ``apart`` of the blocks into which ``bits`` are cut."""
    cuts = [len(bits) * k // blocks for k in range(blocks + 1)]
    parts = [sum(1 << b for b in bits[a:z]) for a, z in zip(cuts, cuts[1:])]
    masks = [sum(chosen) for chosen in combinations(parts, blocks - apart)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _under(fp: str, masks: list[int]) -> Column:
    """Generates ``(mask, bits)`` for each mask: its number, and the fingerprint's bits under it."""
    return F.posexplode(F.transform(F.array(*map(F.lit, masks)), lambda m: F.col(fp).bitwiseAND(m))).alias(
        "mask", "bits")


def close_pairs(prints: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Pairs ``(a, b)``, a < b, of distinct fingerprints ``fp`` that differ in 1 to ``distance`` bits.

    Complete: no pair is lost.  Crowded values are refined, so that a fingerprint
    never meets more than a fixed number of others under one value.
    """
    blocks = BLOCKS if distance < BLOCKS else distance + 3
    masks = _masks(list(range(64)), blocks, distance)
    keyed = prints.select("fp", _under("fp", masks))
    sharing = F.count(F.lit(1)).over(Window.partitionBy("mask", "bits"))
    shared = keyed.withColumn("sharing", sharing).where("sharing > 1")
    # The fine blocks cover all 64 bits: those that the coarse value fixes agree anyway.
    fine = _masks(list(range(64)), 64 * distance // OPEN_BITS, distance)
    crowded = (shared.where(F.col("sharing") > CROWDED).select("fp").distinct()
               .select("fp", _under("fp", fine)).withColumn("mask", F.col("mask") + len(masks)))
    groups = shared.where(F.col("sharing") <= CROWDED).select("fp", "mask", "bits").unionByName(crowded)
    a = groups.select("mask", "bits", F.col("fp").alias("a"))
    b = groups.select("mask", "bits", F.col("fp").alias("b"))
    return (a.join(b, ["mask", "bits"])
            .where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance))
            .select("a", "b").distinct())


def near_copy_groups(docs: DataFrame, key: str = "doc_id", text: str = "text",
                     shingle_words: int = SHINGLE_WORDS, distance: int = DISTANCE) -> DataFrame:
    """``(key, fingerprint, component_id)``: each text's fingerprint and its group.

    Groups are the connected components of fingerprints at ``distance`` bits or
    fewer; ``component_id`` is the smallest key in the group.  Texts without words
    (null and empty ones too) share the fingerprint 0 and are linked like any others.
    Repeated rows stay repeated; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    made = map_texts(docs, text, lambda: lambda value: (fingerprint(value, shingle_words),), "fp bigint", [key])
    # Hashing every text is the costly part: its small result is kept.
    made = made.select(F.col(key).alias("key"), "fp").checkpoint()
    prints = made.groupBy("fp").agg(F.min("key").alias("first")).checkpoint()
    pairs = close_pairs(prints, distance)
    first = prints.select(F.col("fp").alias("a"), F.col("first").alias("src"))
    other = prints.select(F.col("fp").alias("b"), F.col("first").alias("dst"))
    links = pairs.join(first, "a").join(other, "b").select("src", "dst")
    stars = component_edges(spark, links).select(F.col("x").alias("first"), F.col("y").alias("centre"))
    groups = (prints.join(stars, "first", "left")
              .select("fp", F.coalesce("centre", "first").alias("component_id")))
    return (made.join(groups, "fp", "left")
            .select(F.col("key").alias(key), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
                    "component_id"))
