"""Fingerprints that tell where two texts differ: hash trees over their parts.

A text is cut into sections (at blank lines), a section into paragraphs (lines) and
a paragraph into passages of some words.  Passages end at words of certain endings,
so an edit moves no passage but its own.  Each hash covers those of the parts below
it, in 128 bits: equal roots mean equal texts, and the root can be checked from the
sections' hashes, and these from the paragraphs'.  Where roots differ, the sections,
paragraphs and passages with other hashes hold the edits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskgraph.operators.ranking import value_buckets

# Passages end after a word on s or d, or at this many characters.
LONGEST = 96
PASSAGE = f"(?s).{{0,{LONGEST - 3}}}?[sd][.,;:]? |.{{1,{LONGEST}}}"
# Documents whose order is settled in one task.
ROWS_PER_BUCKET = 20_000


def _over(parts: Column) -> Column:
    """The hash of a list of parts that each start with their own."""
    return F.md5(F.array_join(F.transform(parts, lambda part: F.left(part, F.lit(32))), ""))


def _named(parts: Column, mark: str, below) -> Column:
    """The hash over a list of parts, a mark and what is shown of the parts."""
    # A list of one list, so that the parts are worked out once.
    return F.get(F.transform(F.array(parts), lambda found: F.concat(_over(found), F.lit(mark), below(found))), F.lit(0))


def fingerprint(text: Column) -> Column:
    """``root:section/section...``, a section being ``hash=paragraph.paragraph...`` and a
    paragraph its hash, ``-`` and the first eight digits of its passages' hashes.  Null counts as empty."""
    def paragraph(line: Column) -> Column:
        passages = F.transform(F.regexp_extract_all(line, F.lit(PASSAGE), F.lit(0)), F.md5)
        return _named(passages, "-", lambda found: F.array_join(F.transform(found, lambda p: F.left(p, F.lit(8))), ""))

    def section(part: Column) -> Column:
        return _named(F.transform(F.split(part, "\n", -1), paragraph), "=", lambda found: F.array_join(found, "."))

    parts = F.split(F.coalesce(text, F.lit("")), "\n(?=\n)", -1)
    return _named(F.transform(parts, section), ":", lambda found: F.array_join(found, "/"))


def passages(fingerprint: Column) -> Column:
    """The distinct hashes of all passages in a fingerprint."""
    below = F.regexp_replace(fingerprint, "[0-9a-f]{32}[:=-]", "")
    return F.array_distinct(F.regexp_extract_all(below, F.lit("[0-9a-f]{8}"), F.lit(0)))


def likeness(a: Column, b: Column) -> Column:
    """1 for equal roots, else the share of passages that two fingerprints have in common."""
    one, other = passages(a), passages(b)
    most = F.greatest(F.size(one), F.size(other))
    return F.when(F.left(a, F.lit(32)) == F.left(b, F.lit(32)), 1.0).otherwise(
        F.coalesce(F.try_divide(F.size(F.array_intersect(one, other)), most), F.lit(0.0))).cast("double")


def changed_sections(a: Column, b: Column) -> Column:
    """Numbers (from 0) of the sections of ``a`` whose hashes ``b`` does not have."""
    names = lambda f: F.transform(F.split(F.substring(f, 34, 1 << 30), "/"), lambda s: F.left(s, F.lit(32)))
    return F.filter(F.transform(names(a), lambda s, k: F.when(~F.array_contains(names(b), s), k)),
                    lambda k: k.isNotNull())


def with_next(docs: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Add ``next_<column>``: the value of the row with the next larger ``key``; the last
    row is followed by the first.  Rows with equal keys follow each other in any order.

    Rows are ordered in ranges of the key.  Each range also gets a copy of the first
    row of the range after it, so no row has to see more than its own range.
    """
    ranged = value_buckets(docs, key, ROWS_PER_BUCKET)
    # One row per range of ROWS_PER_BUCKET documents.
    firsts = ranged.groupBy("_bucket").agg(F.min(key).alias("_first"))
    order = Window.orderBy("_bucket")
    last = F.max("_bucket").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    follows = firsts.select("_first", F.coalesce(F.lag("_bucket").over(order), last).alias("_into"))
    copies = (ranged.drop("_bucket").join(F.broadcast(follows), F.col(key).eqNullSafe(F.col("_first")))
              .withColumnRenamed("_into", "_bucket").drop("_first"))
    both = ranged.withColumn("_copy", F.lit(False)).unionByName(copies.withColumn("_copy", F.lit(True)))
    within = Window.partitionBy("_bucket").orderBy("_copy", F.col(key).asc_nulls_first())
    return (both.withColumns({f"next_{c}": F.lead(c).over(within) for c in columns})
            .where(~F.col("_copy")).drop("_copy", "_bucket"))


def compare_with_edits(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint every text, and the text after an edit of its last quarter.

    The last quarter of the characters is replaced by as many from the start of the
    next document.  Adds ``n_chars``, ``edited``, ``fingerprint``, ``edited_fingerprint`` and
    the likeness to the edited text (``near_edited``) and to the next one (``near_next``).
    """
    own = docs.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    own = with_next(own.withColumn("fingerprint", fingerprint(F.col("text"))), "key", ["text", "fingerprint"])
    length = F.length("text")
    changed = F.floor(length / 4).cast("int")
    edited = F.concat(F.left("text", length - changed), F.left("next_text", changed))
    made = own.withColumn("edited", edited).withColumn("edited_fingerprint", fingerprint(F.col("edited")))
    return made.select(F.col("key").alias(key), length.cast("long").alias("n_chars"), "edited", "fingerprint",
                       "edited_fingerprint",
                       likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
                       likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"))
