"""One job per operator: each reads its whole table and returns one row per record."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgraph.llm import personal_data, pieces, quality, text_tree, web_archive
from riskgraph.llm.license_scan import scan_licences
from riskgraph.llm.line_dedup import drop_shared_lines
from riskgraph.llm.main_text import extract_main_text
from riskgraph.llm.near_copies import near_copy_groups
from riskgraph.llm.packing import pack
from riskgraph.llm.target_sampling import draw_like
from riskgraph.llm.word_model import score_texts
from riskgraph.session import checkpoint_root


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def piece_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of every document's SentencePiece ids and decoded text."""
    docs = _table(spark, data_dir, "documents")
    coded = pieces.encode_texts(docs, keep=["doc_id"])
    spaces = F.length("ids") - F.length(F.replace("ids", F.lit(" "), F.lit("")))
    return coded.select("doc_id", (spaces + 1).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-copy group of every document."""
    return near_copy_groups(_table(spark, data_dir, "documents"))


def shared_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that at least ten documents share."""
    cleaned = drop_shared_lines(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition, symbol and length counts of every document, and whether it is kept."""
    checkpoint_root(spark)
    measured = quality.measure(_table(spark, data_dir, "documents"), keep=["doc_id", "lang"]).checkpoint()
    judged = quality.judge(measured, quality.typical_ranges(measured))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "chars_per_token", "byte_share", "token_entropy")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of equal length."""
    return pack(_table(spark, data_dir, "documents"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts and places."""
    found = personal_data.find_personal_data(_table(spark, data_dir, "documents"), keep=["doc_id"])
    count = lambda kind: F.size(F.filter("base_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    places = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select("doc_id", *map(count, personal_data.BASE_KINDS),
                        F.sha2(places("base_spans"), 256).alias("base_sha256"), places("spans").alias("spans"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as a record of compressed web archives, read back from them."""
    return web_archive.archived_pages(_table(spark, data_dir, "pages"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    found = extract_main_text(_table(spark, data_dir, "pages"), keep=["page_id", "url"])
    return found.select("page_id", "url", F.col("main_text").alias("text"),
                        F.length("main_text").cast("long").alias("n_chars"))


def text_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tree fingerprints of every document and of an edited version of it, with their likeness."""
    compared = text_tree.compare_with_edits(_table(spark, data_dir, "documents"))
    return compared.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint",
                           "edited_fingerprint", "near_edited", "near_next")


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and detected licences of every document."""
    return scan_licences(_table(spark, data_dir, "documents").select("doc_id", "text")).drop("text")


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a model learnt from six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    scored = score_texts(_table(spark, data_dir, "documents"), ~held_out)
    return scored.select("doc_id", (~F.col("learnt")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight and score of every document by its likeness to the benchmark texts, and the tenth drawn by them."""
    drawn = draw_like(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), keep=["doc_id"])
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
