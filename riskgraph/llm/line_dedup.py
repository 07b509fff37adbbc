"""Removal of lines that many documents share, reversible when documents go.

An exact table counts the documents that hold each line.  Cuckoo filters, one
per shard of the keys, hold the lines that enough documents share; they pick the
few lines of a document that are worth looking up in the exact table.  Adding or
removing documents changes the counts and moves keys in or out of the filters.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgraph.llm.cuckoo import CuckooFilter
from riskgraph.session import checkpoint_root

MIN_DOCS = 10
MIN_CHARS = 1
# Filters at least, and shared lines per filter at most; a filter takes about 3 bytes for each.
SHARDS = 256
SHARD_LINES = 1 << 20
# A line found everywhere is spread over so many tasks.
SPREAD = 16
BLANK = " \t\n\x0b\x0c\r"
_KEYS = "row bigint, hi bigint, lo bigint, at array<int>"


def _row(key: str, text: str) -> Column:
    """Tells documents apart; rows equal in both columns share it."""
    return F.xxhash64(F.col(key), F.length(text), F.col(text))


def line_keys(docs: DataFrame, key: str = "doc_id", text: str = "text", min_chars: int = MIN_CHARS) -> DataFrame:
    """``(row, hi, lo, at)``: for each document and different line, the line's 128-bit
    key and the positions where it stands.

    Lines are compared without ASCII white space at the ends and with A-Z in lower
    case; those left with fewer than ``min_chars`` characters are not listed.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, halves, places = [], [], []
            for row, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                found: dict[bytes, list[int]] = {}
                for at, line in enumerate((value.as_py() or "").split("\n")):
                    line = line.strip(BLANK)
                    if len(line) >= min_chars:
                        found.setdefault(xxhash.xxh3_128_digest(line.encode().lower()), []).append(at)
                rows += [row] * len(found)
                halves += found
                places += found.values()
            hi, lo = np.frombuffer(b"".join(halves), dtype="<i8").reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows, pa.int64()), pa.array(hi), pa.array(lo), pa.array(places, pa.list_(pa.int32()))],
                names=["row", "hi", "lo", "at"])

    return docs.select(_row(key, text).alias("row"), F.col(text).alias("text")).mapInArrow(run, _KEYS)


def _shard(shards: int) -> Column:
    return F.pmod(F.shiftright("hi", 32), F.lit(shards)).cast("int")


_FILTERS = "shard int, filter binary"


def _made_filters(keys: DataFrame) -> DataFrame:
    """Filters that hold the keys given with their ``shard``."""
    def make(held: pd.DataFrame) -> pd.DataFrame:
        table = CuckooFilter.holding(zip(held["hi"].tolist(), held["lo"].tolist()))
        return pd.DataFrame({"shard": held["shard"].iloc[:1], "filter": [table.to_bytes()]})

    return keys.select("shard", "hi", "lo").groupBy("shard").applyInPandas(make, _FILTERS)


def _changed_filters(changes: DataFrame, filters: DataFrame) -> DataFrame:
    """Filters after keys that became shared (+1) or no longer are (-1); null for a filter that has no room."""
    def update(moved: pd.DataFrame, old: pd.DataFrame) -> pd.DataFrame:
        if not len(old):
            table = CuckooFilter.holding(zip(moved["hi"].tolist(), moved["lo"].tolist()))
            return pd.DataFrame({"shard": moved["shard"].iloc[:1], "filter": [table.to_bytes()]})
        table, fits = CuckooFilter.from_bytes(old["filter"].iloc[0]), True
        for hi, lo, step in moved.sort_values("step")[["hi", "lo", "step"]].itertuples(index=False):
            if step < 0:
                table.remove(hi, lo)
            else:
                fits = fits and table.add(hi, lo)
        return pd.DataFrame({"shard": old["shard"].iloc[:1], "filter": [table.to_bytes() if fits else None]})

    return changes.groupBy("shard").cogroup(filters.groupBy("shard")).applyInPandas(update, _FILTERS)


@dataclass
class LineIndex:
    """Lines by the number of documents that hold them.

    ``counts`` has ``(hi, lo, n_docs)`` for every line, ``filters`` one cuckoo
    filter per shard with the ``n_shared`` lines of at least ``min_docs`` documents.
    """

    counts: DataFrame
    filters: DataFrame
    min_docs: int = MIN_DOCS
    n_shared: int = 0

    @property
    def shards(self) -> int:
        """As many as keep each small, doubled at a time."""
        return max(SHARDS, 1 << (self.n_shared // SHARD_LINES).bit_length())

    @classmethod
    def empty(cls, spark: SparkSession, min_docs: int = MIN_DOCS) -> "LineIndex":
        return cls(spark.createDataFrame([], "hi bigint, lo bigint, n_docs bigint"),
                   spark.createDataFrame([], "shard int, filter binary"), min_docs)

    def _moved(self, keys: DataFrame, step: int) -> "LineIndex":
        zero = F.lit(0).cast("long")
        old = self.counts.select("hi", "lo", F.col("n_docs").alias("before"), zero.alias("change"))
        new = keys.select("hi", "lo", zero.alias("before"), F.lit(step).cast("long").alias("change"))
        checkpoint_root(keys.sparkSession)
        counts = (old.unionByName(new).groupBy("hi", "lo")
                  .agg(F.sum("before").alias("before"), (F.sum("before") + F.sum("change")).alias("n_docs"))
                  .checkpoint())
        shared = (F.col("n_docs") >= self.min_docs).cast("int")
        step_of = shared - (F.col("before") >= self.min_docs).cast("int")
        changes = counts.select("hi", "lo", step_of.alias("step")).where("step != 0").checkpoint()
        n_shared = self.n_shared + (changes.agg(F.sum("step")).first()[0] or 0)
        new = LineIndex(counts.where("n_docs > 0").select("hi", "lo", "n_docs"), self.filters, self.min_docs, n_shared)
        held = new.counts.where(F.col("n_docs") >= self.min_docs).withColumn("shard", _shard(new.shards))
        if new.shards != self.shards:
            new.filters = _made_filters(held).checkpoint()
            return new
        filters = _changed_filters(changes.withColumn("shard", _shard(new.shards)), self.filters).checkpoint()
        full = filters.where("filter IS NULL").select("shard")
        if not full.isEmpty():
            # One row per shard at most.
            filters = filters.where("filter IS NOT NULL").unionByName(
                _made_filters(held.join(F.broadcast(full), "shard"))).checkpoint()
        new.filters = filters
        return new

    def add(self, keys: DataFrame) -> "LineIndex":
        """The index after adding the documents whose ``line_keys`` are given."""
        return self._moved(keys, 1)

    def remove(self, keys: DataFrame) -> "LineIndex":
        """The index after removing documents that were added before."""
        return self._moved(keys, -1)

    def shared(self, keys: DataFrame) -> DataFrame:
        """The rows of ``keys`` whose lines at least ``min_docs`` documents hold."""
        def probe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            # Each shard's filter comes before the keys to be tested against it.
            shard, table = None, CuckooFilter()
            for batch in batches:
                shards = batch.column("shard").to_numpy()
                given = batch.column("filter")
                hi, lo = (batch.column(c).fill_null(0).to_numpy() for c in ("hi", "lo"))
                passed = np.zeros(len(shards), dtype=bool)
                starts = np.flatnonzero(given.is_valid().to_numpy(zero_copy_only=False)
                                        | np.r_[True, shards[1:] != shards[:-1]])
                for start, end in zip(starts, [*starts[1:], len(shards)]):
                    if given[start].is_valid:
                        shard, table = shards[start], CuckooFilter.from_bytes(given[start].as_py())
                        start += 1
                    if start < end and shard == shards[start]:
                        passed[start:end] = table.holds(hi[start:end], lo[start:end])
                yield batch.select(["row", "hi", "lo", "at"]).filter(pa.array(passed))

        spread = F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("part")
        tests = keys.select(_shard(self.shards).alias("shard"), F.pmod("row", F.lit(SPREAD)).cast("int").alias("part"), "*")
        likely = (tests.unionByName(self.filters.select("shard", "filter", spread), allowMissingColumns=True)
                  .repartition("shard", "part").sortWithinPartitions("shard", "part", F.col("filter").isNull())
                  .mapInArrow(probe, _KEYS))
        exact = self.counts.where(F.col("n_docs") >= self.min_docs).select("hi", "lo")
        return likely.join(exact, ["hi", "lo"]).select("row", "hi", "lo", "at")

    def save(self, path: str) -> None:
        self.counts.write.parquet(f"{path}/counts")
        self.filters.write.parquet(f"{path}/filters")

    @classmethod
    def load(cls, spark: SparkSession, path: str, min_docs: int = MIN_DOCS) -> "LineIndex":
        counts = spark.read.parquet(f"{path}/counts")
        return cls(counts, spark.read.parquet(f"{path}/filters"), min_docs, counts.where(F.col("n_docs") >= min_docs).count())


def after_first(shared: DataFrame) -> DataFrame:
    """The rows of ``shared`` but for one text per line, which may keep it; a line's first text is the same for all orders."""
    first = shared.groupBy("hi", "lo").agg(F.min("row").alias("first"))
    return shared.join(first, ["hi", "lo"]).where("row != first").drop("first")


def drop_lines(docs: DataFrame, shared: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Add ``n_lines``, ``n_dropped`` and ``kept``, the text without the lines in ``shared``."""
    dropped = shared.groupBy(F.col("row").alias("__row")).agg(F.flatten(F.collect_list("at")).alias("__at"))
    lines = F.split(F.coalesce(text, F.lit("")), "\n")
    marked = (docs.drop("n_lines", "n_dropped", "kept").withColumn("__row", _row(key, text))
              .join(dropped, "__row", "left").withColumn("__lines", lines))
    left = F.array_except(F.sequence(F.lit(0), F.size("__lines") - 1), F.col("__at"))
    kept = F.array_join(F.transform(left, lambda k: F.get("__lines", k)), "\n")
    return (marked.withColumn("n_lines", F.size("__lines").cast("long"))
            .withColumn("n_dropped", F.coalesce(F.size(F.array_distinct("__at")), F.lit(0)).cast("long"))
            .withColumn("kept", F.when(F.col("__at").isNull(), F.coalesce(text, F.lit(""))).otherwise(kept))
            .drop("__row", "__at", "__lines"))


def drop_shared_lines(docs: DataFrame, key: str = "doc_id", text: str = "text",
                      min_docs: int = MIN_DOCS, min_chars: int = MIN_CHARS) -> DataFrame:
    """Drop every line that at least ``min_docs`` of the documents hold.

    Adds ``n_lines`` (before), ``n_dropped`` and ``kept``, the remaining lines
    joined by a line feed.  A null or empty text is one empty line and stays
    empty.  Each row counts as a document, so repeated rows count repeatedly;
    an empty table gives an empty result.
    """
    checkpoint_root(docs.sparkSession)
    keys = line_keys(docs, key, text, min_chars).checkpoint()
    index = LineIndex.empty(docs.sparkSession, min_docs).add(keys)
    return drop_lines(docs, index.shared(keys), key, text)
