"""Drawing documents that look like a target corpus, by importance resampling.

Runs of words are hashed into buckets.  A bucket's gain is the logarithm of how
much more often it is met in the target than in the documents; a document's
weight is the mean gain of its features.  Adding Gumbel noise to the weights and
taking the highest sums draws documents without replacement, each with a chance
that grows with its weight.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StructField, StructType

from riskgraph.llm.arrow_batches import text_groups
from riskgraph.llm.span_crc import Crc32
from riskgraph.session import checkpoint_root

MAX_RUN = 1
BUCKETS = 10_000
PERCENT = 10
MIN_WORDS = 20
SEED = 2024
ADDED = ["n_words", "n_features", "weight", "score", "rank"]

_BYTES = np.arange(256, dtype=np.uint8)
_LOWER = np.where((_BYTES >= ord("A")) & (_BYTES <= ord("Z")), _BYTES + 32, _BYTES).astype(np.uint8)
_IN_WORD = ((_BYTES >= ord("0")) & (_BYTES <= ord("9"))) | ((_BYTES >= ord("a")) & (_BYTES <= ord("z"))) | (_BYTES >= 128)


def hashed_features(texts: pa.Array, crc: Crc32, max_run: int = MAX_RUN,
                    buckets: int = BUCKETS) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """For ranges of texts: first and last row, each text's words, and each feature's text and bucket.

    Words are runs of digits, letters and characters beyond ASCII, A-Z in lower
    case.  Features are all runs of 1 to ``max_run`` consecutive words of a text,
    joined by a space; the bucket is their CRC-32 modulo ``buckets``.
    """
    for start, end, values in text_groups(texts):
        data = _LOWER[np.frombuffer(b"\n".join(values) + b"\n", dtype=np.uint8)]
        inside = _IN_WORD[data]
        after = np.zeros_like(inside)
        after[1:] = inside[:-1] & ~inside[1:]
        text_ends = np.cumsum([len(v) + 1 for v in values])
        words_until = np.cumsum(after)[text_ends - 1]
        words = np.diff(words_until, prepend=0)
        of_text = np.repeat(np.arange(end - start), words)
        # Words with one byte between them, so that a run of words is one span.
        data = np.where(inside, data, ord(" ")).astype(np.uint8)[inside | after]
        stops = np.flatnonzero(data == ord(" "))
        starts = np.concatenate([[0], stops[:-1] + 1]) if len(stops) else stops
        rows, found = [], []
        for run in range(1, min(max_run, len(stops)) + 1):
            last = len(stops) - run + 1
            whole = of_text[:last] == of_text[run - 1:]
            begins = starts[:last][whole]
            found.append(crc.of(data, begins, stops[run - 1:][whole] - begins) % buckets)
            rows.append(of_text[:last][whole])
        none = np.zeros(0, dtype=np.int64)
        yield start, end, words, np.concatenate([none, *rows]), np.concatenate([none, *found])


def bucket_counts(docs: DataFrame, text: str = "text", max_run: int = MAX_RUN, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        crc, counts = Crc32(), np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for *_, found in hashed_features(batch.column(0), crc, max_run, buckets):
                counts += np.bincount(found, minlength=buckets)
        some = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(counts[some])], names=["bucket", "n"])

    parts = docs.select(F.col(text).cast("string")).mapInArrow(run, "bucket long, n long")
    counts = np.zeros(buckets, dtype=np.int64)
    for row in parts.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # a row per bucket at most
        counts[row.bucket] = row.n
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, 1000 times the logarithm of its share in the target against that in the source, floored.

    Every bucket counts once more than it was met, so none has a share of 0.
    """
    buckets, n_source, n_target = len(source), int(source.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (n_source + buckets) / ((s + 1) * (n_target + buckets))))
                     for s, t in zip(source.tolist(), target.tolist())], dtype=np.int64)


def weighted(docs: DataFrame, gains: np.ndarray, text: str = "text", keep: list[str] | None = None,
             max_run: int = MAX_RUN) -> DataFrame:
    """The columns ``keep`` (default: all) with ``n_words``, ``n_features`` and ``weight``, the floored mean gain."""
    kept = [f for f in docs.schema if f.name in (docs.columns if keep is None else keep) and f.name not in ADDED]
    schema = StructType(kept + [StructField(name, LongType()) for name in ADDED[:3]])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        crc = Crc32()
        for batch in batches:
            for start, end, words, rows, found in hashed_features(batch.column(len(kept)), crc, max_run, len(gains)):
                features = np.bincount(rows, minlength=end - start)
                # Sums of whole numbers below 2^53 are exact.
                total = np.bincount(rows, weights=gains[found], minlength=end - start).astype(np.int64)
                passed = [batch.column(k).slice(start, end - start).cast(arrow.field(k).type) for k in range(len(kept))]
                made = [pa.array(x, pa.int64()) for x in (words, features, total // np.maximum(features, 1))]
                yield pa.RecordBatch.from_arrays(passed + made, schema=arrow)

    columns = [docs[f.name] for f in kept] + [docs[text].cast("string").alias("__text")]
    return docs.select(columns).mapInArrow(run, schema)


def draw_like(docs: DataFrame, target: DataFrame, key: str = "doc_id", text: str = "text", keep: list[str] | None = None,
              percent: int = PERCENT, min_words: int = MIN_WORDS, max_run: int = MAX_RUN, buckets: int = BUCKETS,
              seed: int = SEED) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``min_words`` words, preferring those like ``target``.

    Returns every row with the columns ``keep`` (default: all; those named like an
    added column give way to it) and

    - ``n_words``, ``n_features``: words and runs of words, 0 for a null or empty text;
    - ``weight``: mean gain of its features, 0 without any;
    - ``score``: the weight plus noise that depends on ``seed`` and the key alone;
    - ``rank``: 1 for the highest score and so on, ties to the smaller key; null if not drawn.

    A null key gives a null score and is never drawn.  Rows with the same key and text
    take ranks one after the other.  Without a target text, weights tell only how rare
    a document's words are.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    gains = bucket_gains(bucket_counts(docs, text, max_run, buckets), bucket_counts(target, "text", max_run, buckets))
    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((draw.cast("double") + 0.5) / 2.0**32)))
    scored = weighted(docs, gains, text, keep, max_run).withColumn("score", F.col("weight") + noise).checkpoint()

    # Gains lie within 1000 ln of the number of features and noise between -3,200 and 22,200,
    # so there are some ten thousand different scores, however many documents there are.
    in_draw = (F.col("n_words") >= min_words) & F.col("score").isNotNull()
    counts = scored.where(in_draw).groupBy("score").agg(F.count(F.lit(1)).alias("__rows"))
    higher = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    places = counts.select(
        "score", F.coalesce(F.sum("__rows").over(higher), F.lit(0)).alias("__above"),
        F.expr(f"{int(percent)} * sum(__rows) over () div 100").alias("__drawn"))
    within = Window.partitionBy("score", in_draw).orderBy(key, "weight", "n_features")
    rank = F.col("__above") + F.row_number().over(within)
    return (scored.join(F.broadcast(places), "score", "left")
            .withColumn("rank", F.when(in_draw & (rank <= F.col("__drawn")), rank).cast("long"))
            .select(*[c for c in scored.columns], "rank"))
