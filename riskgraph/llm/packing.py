"""Best-fit packing of documents into sequences of one length.

A sequence never holds two documents of one source or two copies of one text.
Sequences are kept in order of the room left in them, each with a bitmap of its
sources and copies.  A document goes to the fullest sequence that has room for it
and no bit in common with it.
"""

from __future__ import annotations

from collections import Counter

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskgraph.session import checkpoint_root

CAPACITY = 8192
# Pieces packed together in one task; sequences are never shared between such lots.
LOT = 20_000


class OpenBins:
    """Bins by the room left in them, searchable for the tightest that is compatible.

    A binary tree over the values of room holds, at each node, the bits that all
    bins below it share; a piece with one of them can pass the whole node by.
    """

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.common = [-1] * (2 * self.leaves)  # all bits: no bin below
        self.bins: list[list[tuple[int, int]]] = [[] for _ in range(self.leaves)]

    def _renew(self, room: int) -> None:
        common = -1
        for _, bits in self.bins[room]:
            common &= bits
        node = room + self.leaves
        while node and self.common[node] != common:
            self.common[node] = common
            node >>= 1
            common = self.common[2 * node] & self.common[2 * node + 1] if node else 0

    def put(self, number: int, room: int, bits: int) -> None:
        self.bins[room].append((number, bits))
        self._renew(room)

    def take(self, length: int, bits: int) -> tuple[int, int, int] | None:
        """Remove and return ``(number, room, bits)`` of the tightest compatible bin."""
        node = length + self.leaves
        while True:
            if not self.common[node] & bits:
                if node < self.leaves:
                    node *= 2
                    continue
                room = node - self.leaves
                for at, (number, held) in enumerate(self.bins[room]):
                    if not held & bits:
                        del self.bins[room][at]
                        self._renew(room)
                        return number, room, held
            while node & 1:  # the next subtree to the right
                node >>= 1
            if not node:
                return None
            node += 1


def pack_lot(lengths: list[int], sources: list, clusters: list, capacity: int) -> list[int]:
    """The bin number of each piece; the longest pieces are placed first."""
    bit_of: dict = {}
    repeated = {c for c, n in Counter(clusters).items() if n > 1}
    bits = []
    for source, cluster in zip(sources, clusters):
        mask = 1 << bit_of.setdefault(("source", source), len(bit_of))
        if cluster in repeated:
            mask |= 1 << bit_of.setdefault(("cluster", cluster), len(bit_of))
        bits.append(mask)
    bins, placed, count = OpenBins(capacity), [0] * len(lengths), 0
    for k in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        number, room, held = bins.take(lengths[k], bits[k]) or (count, capacity, 0)
        count += number == count
        placed[k] = number
        if room > lengths[k]:
            bins.put(number, room - lengths[k], held | bits[k])
    return placed


def pack(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
         length: Column | None = None, cluster: Column | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Pack all documents into sequences of ``capacity`` and return one row per sequence.

    ``length`` is a document's length; by default its UTF-8 bytes, as for byte-level
    models.  One more is added for the end mark, so null and empty texts take 1.  A
    document longer than a sequence is cut: whole sequences of it stand alone, and
    its rest is packed.  Documents with equal ``cluster`` (default: equal texts) or
    equal ``source`` (nulls count as one source) never meet in a sequence.

    Returns ``sequence`` (an id), ``used`` (its filled length) and the lists
    ``doc_ids``, ``starts`` (where each piece starts in its document) and ``lengths``.
    """
    checkpoint_root(docs.sparkSession)
    size = (F.octet_length(F.coalesce(text, F.lit(""))) if length is None else length).cast("long") + 1
    same = F.xxhash64(F.coalesce(text, F.lit(""))) if cluster is None else F.xxhash64(cluster)
    thin = (docs.select(F.col(key).alias("id"), F.col(source).cast("string").alias("source"),
                        same.alias("cluster"), size.alias("size"))
            .withColumn("row", F.monotonically_increasing_id()).checkpoint())
    pieces = thin.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("size") - 1,
                                                   F.lit(capacity).cast("long"))).alias("start"))
    pieces = pieces.withColumn("length", F.least(F.lit(capacity), F.col("size") - F.col("start")).cast("int"))
    whole = pieces.where(F.col("length") == capacity)
    rest = pieces.where(F.col("length") < capacity)
    lots = max(1, -(-thin.count() // LOT))

    def place(lot: pd.DataFrame) -> pd.DataFrame:
        lot = lot.sort_values("row", ignore_index=True)
        numbers = pack_lot(lot["length"].tolist(), lot["source"].tolist(), lot["cluster"].tolist(), capacity)
        groups = lot.assign(number=numbers).groupby("number")
        out = groups[["id", "start", "length"]].agg(list)
        return pd.DataFrame({"sequence": f"{int(lot['lot'].iloc[0])}-" + out.index.astype(str),
                             "used": groups["length"].sum().astype("int64"), "doc_ids": out["id"],
                             "starts": out["start"], "lengths": out["length"]})

    kind = docs.schema[key].dataType.simpleString()
    schema = f"sequence string, used bigint, doc_ids array<{kind}>, starts array<bigint>, lengths array<int>"
    packed = (rest.withColumn("lot", F.pmod(F.xxhash64("row"), F.lit(lots)))
              .groupBy("lot").applyInPandas(place, schema))
    alone = whole.select(F.concat_ws("-", F.lit("whole"), "row", "start").alias("sequence"),
                         F.col("length").cast("long").alias("used"), F.array("id").alias("doc_ids"),
                         F.array("start").alias("starts"), F.array("length").alias("lengths"))
    return packed.unionByName(alone)
