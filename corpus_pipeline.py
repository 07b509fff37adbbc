"""Preparation of a training corpus from the table ``documents``, in five stages.

Each stage takes all that its predecessor kept; its result is written as Parquet
before the next one reads it.  All stages but the last return the columns of
``documents``; the last returns packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgraph.llm import quality
from riskgraph.llm.line_dedup import LineIndex, after_first, drop_lines, line_keys
from riskgraph.llm.near_copies import near_copy_groups
from riskgraph.llm.packing import pack
from riskgraph.llm.personal_data import find_personal_data, redacted
from riskgraph.session import Materializer, checkpoint_root, remove_own_dir, scratch_dir

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _with_text(docs: DataFrame, text) -> DataFrame:
    """The documents with a new text and its length."""
    return docs.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the repetition and tokenizer rules."""
    # Measuring is the costly part, and the ranges need all measures first.
    measured, _ = Materializer(spark, "quality").write(quality.measure(docs.select(COLUMNS)))
    return quality.judge(measured, quality.typical_ranges(measured)).where("kept").select(COLUMNS)


def without_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that ten or more different texts share; one of these texts keeps the line.

    Copies of a text count as one and stay alike, so no text is lost for being copied.
    Documents of which nothing is left go; those that had no text before stay.
    """
    checkpoint_root(spark)
    keys = line_keys(docs.select("text").distinct(), key="text").checkpoint()
    repeated = after_first(LineIndex.empty(spark).add(keys).shared(keys))
    left = drop_lines(docs.select(COLUMNS), repeated, key="text").where("n_dropped = 0 OR trim(kept) != ''")
    return _with_text(left, F.when(F.col("n_dropped") > 0, F.col("kept")).otherwise(F.col("text")))


def one_per_near_copy_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-copies.

    Rows are told apart by id and text, so none is lost where ids are missing or repeated.
    """
    rows = docs.select(*COLUMNS, F.xxhash64("doc_id", "text").alias("row"))
    first = near_copy_groups(rows, key="row").where("row = component_id").select("row").distinct()
    return rows.join(first, "row", "left_semi").dropDuplicates(["row", "doc_id"]).select(COLUMNS)


def personal_data_redacted(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with personal data replaced by the name of its kind."""
    return _with_text(find_personal_data(docs.select(COLUMNS)), redacted("text", "spans"))


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sequences of one length for training, each with its documents' ids and places."""
    return pack(docs)


STAGES = [
    ("quality rules", good_quality),
    ("line dedup", without_shared_lines),
    ("near-copy dedup", one_per_near_copy_group),
    ("personal data", personal_data_redacted),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed sequences.

    Each stage's result lies in a new folder under the session's checkpoint folder until
    the next one is written.  Missing and repeated ids, null texts and repeated rows lose no
    text; extra columns are left out, and an empty table gives no sequences.
    """
    folder = scratch_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
        if number:
            remove_own_dir(spark, f"{folder}/{number - 1}")
    return docs
