"""Quality rules: repetition, symbols, and how well a public tokenizer fits a text.

Text that people wrote in a language gives a typical number of characters per
token, a typical spread (entropy) of tokens for its length, and few characters
that only byte tokens can spell.  Typical ranges are measured per language and length;
the fewer documents share these, the more the ranges of the whole language count,
and those that the vocabulary allows for the script.  So every text is judged, and
those far outside their ranges are rejected.
"""

from __future__ import annotations

import base64
import hashlib
import os

import numpy as np
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskgraph.llm.arrow_batches import map_texts, sent_to_tasks

MIN_WORDS = 50
MAX_REPEATED_SHARE = 0.5
WINDOW = 3
SYMBOLS = "#*$%&|<>"
BLANK = " \t\n\x0b\x0c\r"
# A value may lie this many times the middle half's width beyond the middle half.
REACH = 3.0
# Measures with the least width taken for the middle half, so that many near-copies of
# one text don't make the range too narrow for others.
LEAST_WIDTH = {"chars_per_token": 0.05, "token_entropy": 0.08, "byte_share": 0.02}
# A wider range counts as much as this many documents of a narrower group.
PRIOR_DOCS = 30
# Entropy lost to a text's shortness is about this, over the root of its number of tokens.
SHORTNESS = 14.0
# Scripts by the first byte of their characters in UTF-8, with the ranges that hold for prose
# in any language: characters per token, entropy (without the loss), share of byte tokens.
SCRIPTS = {
    "latin": ((0x41, 0x5A), (0x61, 0x7A), (0xC3, 0xCA)),
    "greek or cyrillic": ((0xCD, 0xD3),),
    "semitic": ((0xD6, 0xDB),),
    "south asian": ((0xE0, 0xE1),),
    "east asian": ((0xE3, 0xED),),
}
SCRIPT_RANGES = {
    "latin": ((1.8, 7.0), (6.3, 12.0), (0.0, 0.15)),
    "greek or cyrillic": ((1.2, 6.0), (6.3, 12.0), (0.0, 0.25)),
    "semitic": ((1.0, 5.0), (6.3, 12.0), (0.0, 0.25)),
    "south asian": ((0.4, 4.0), (5.3, 12.0), (0.0, 0.6)),
    "east asian": ((0.4, 3.0), (6.3, 12.0), (0.0, 0.6)),
    "other": ((0.3, 7.0), (5.3, 12.0), (0.0, 1.0)),
}

MEASURES = ("n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
            "chars_per_token double, byte_share double, token_entropy double, length_class int, script string, text_hash binary")


class Vocabulary:
    """A public byte-level BPE vocabulary, read from a ``.tiktoken`` rank file."""

    PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")

    def __init__(self, path: str):
        with open(path, "rb") as file:
            self.ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, file)}
        self._open()

    def _open(self):
        self.encoding = tiktoken.Encoding("vocabulary", pat_str=self.PATTERN, mergeable_ranks=self.ranks,
                                          special_tokens={})
        # Tokens that are part of a character: the vocabulary has no piece for it.
        self.stray = np.zeros(max(self.ranks.values()) + 1, dtype=bool)
        self.stray[[self.ranks[bytes([b])] for b in range(128, 256)]] = True

    def __getstate__(self):
        return {"ranks": self.ranks}

    def __setstate__(self, state):
        self.ranks = state["ranks"]
        self._open()

    def tokens(self, text: str) -> np.ndarray:
        return np.array(self.encoding.encode_ordinary(text), dtype=np.int64)


def _repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words in windows of ``window`` words that occur at least twice."""
    count = len(words) - window + 1
    if count < 2:
        return 0
    # Windows with different hashes differ, which settles most texts.
    hashes = np.fromiter(map(hash, words), dtype=np.int64, count=len(words))
    mixed = hashes[:count].copy()
    for k in range(1, window):
        mixed = mixed * 1_000_003 + hashes[k:count + k]
    mixed.sort()
    if (mixed[1:] != mixed[:-1]).all():
        return 0
    times: dict[tuple, int] = {}
    windows = list(zip(*(words[k:] for k in range(window))))
    for w in windows:
        times[w] = times.get(w, 0) + 1
    starts = np.flatnonzero(np.fromiter(map(times.__getitem__, windows), dtype=np.int64, count=count) > 1)
    marked = np.zeros(len(words), dtype=bool)
    for k in range(window):
        marked[starts + k] = True
    return int(marked.sum())


def script_of(coded: bytes) -> str:
    """The script of ``SCRIPTS`` that most letters of a UTF-8 text have, or ``other``."""
    times = np.bincount(np.frombuffer(coded, dtype=np.uint8), minlength=256)
    letters = {name: sum(int(times[a:b + 1].sum()) for a, b in parts) for name, parts in SCRIPTS.items()}
    most = max(letters, key=letters.get)
    return most if letters[most] else "other"


def measure_text(text: str | None, vocabulary: Vocabulary) -> tuple:
    """The values named in ``MEASURES``; token measures are None without words."""
    text = text or ""
    coded = text.encode()
    words = coded.split()
    lines, seen, repeated = text.split("\n"), set(), 0
    for line in lines:
        if line in seen:
            repeated += 1
        elif line.strip(BLANK):
            seen.add(line)
    counts = (len(words), len(text) - sum(map(text.count, BLANK)), sum(map(text.count, SYMBOLS)),
              repeated, _repeated_words(words))
    if not words:
        return *counts, None, None, None, None, None, None
    tokens = vocabulary.tokens(b" ".join(words).decode())
    times = np.bincount(tokens)
    share = times[times > 0] / len(tokens)
    from_bytes = times[vocabulary.stray[:len(times)]].sum()
    # Half octaves: within one, the entropy hardly depends on the length.
    return (*counts, counts[1] / len(tokens), float(from_bytes / len(tokens)),
            float(-(share * np.log2(share)).sum()), int(2 * np.log2(len(tokens))), script_of(coded),
            hashlib.blake2b(coded, digest_size=16).digest())


def measure(docs: DataFrame, text: str = "text", keep: list[str] | None = None,
            ranks: str | None = None) -> DataFrame:
    """Add the columns of ``MEASURES``.

    ``ranks`` is the vocabulary's file, by default ``byte_bpe_multi_50k.tiktoken`` in ``TOKENIZER_DIR``.
    """
    ranks = ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    vocabulary = sent_to_tasks(docs.sparkSession, Vocabulary(ranks))  # a fixed vocabulary
    return map_texts(docs, text, lambda: lambda value: measure_text(value, vocabulary()), MEASURES, keep)


def base_failed():
    """Too short, or mostly made of repeated passages."""
    return (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEATED_SHARE * F.col("n_words"))


def _compared(name: str):
    """A measure as it is compared: the entropy without what it lost to the text's shortness."""
    lost = SHORTNESS * F.pow(F.lit(2.0), -F.col("length_class") / 4)
    return F.col(name) + lost if name == "token_entropy" else F.col(name)


def typical_ranges(measured: DataFrame, language: str = "lang") -> DataFrame:
    """``(language, length_class, script_share, <measure>_from, <measure>_to)`` over texts that pass the base rules.

    Copies of a text count once.  The bounds are sums of those of the language and length and those of the language,
    each with its share; ``script_share`` is left for the bounds of a text's script.
    """
    good = measured.where(~base_failed()).select(
        F.col(language).alias("__language"), F.col("length_class").alias("__class"),
        "text_hash", *[_compared(m).alias(m) for m in LEAST_WIDTH]).dropDuplicates(["__language", "__class", "text_hash"])
    quartiles = [F.percentile_approx(m, F.array(F.lit(0.25), F.lit(0.75)), 1000).alias(m) for m in LEAST_WIDTH]
    groups = (good.rollup("__language", "__class")
              .agg(F.grouping_id().alias("__level"), F.count(F.lit(1)).alias("docs"), *quartiles).where("__level < 2"))
    own = F.col("docs") / (F.col("docs") + PRIOR_DOCS)
    bounds = {"__own": own}
    for name, least in LEAST_WIDTH.items():
        low, high = F.get(name, F.lit(0)), F.get(name, F.lit(1))
        reach = REACH * F.greatest(high - low, F.lit(least))
        bounds |= {f"{name}_from": low - reach, f"{name}_to": high + reach}
    # One row per language and length, and one per language.
    whole = lambda name: F.max(F.when(F.col("__level") == 1, F.col(name))).over(Window.partitionBy("__language"))
    ranges = groups.withColumns(bounds)
    ranges = ranges.withColumns({f"__whole_{name}": whole(name) for name in bounds}).where("__level = 0")
    rest = 1 - F.col("__own")
    return ranges.select("__language", "__class", (rest * (1 - F.col("__whole___own"))).alias("script_share"), *[
        (F.col("__own") * F.col(b) + rest * F.col("__whole___own") * F.col(f"__whole_{b}")).alias(b)
        for b in bounds if b != "__own"])


def judge(measured: DataFrame, ranges: DataFrame, language: str = "lang") -> DataFrame:
    """Add ``base_failed`` and ``kept``.

    A document whose language and length are not in ``ranges`` is judged by its script's ranges.
    """
    typical = F.lit(True)
    for k, name in enumerate(LEAST_WIDTH):
        # In the order of LEAST_WIDTH: characters per token, entropy, share of byte tokens.
        bound = lambda side: F.element_at(F.create_map(*[
            F.lit(x) for script, values in SCRIPT_RANGES.items() for x in (script, values[k][side])]), F.col("script"))
        share = F.coalesce("script_share", F.lit(1.0))
        low, high = (F.coalesce(F.col(f"{name}_{end}"), F.lit(0.0)) + share * bound(side)
                     for side, end in enumerate(("from", "to")))
        typical &= F.coalesce(_compared(name).between(low, high), F.lit(True))
    same = measured[language].eqNullSafe(ranges["__language"]) & (measured["length_class"] == ranges["__class"])
    # One row per language and length class.
    return (measured.join(F.broadcast(ranges), same, "left").withColumn("base_failed", base_failed())
            .withColumn("kept", ~F.col("base_failed") & typical).drop(*ranges.columns))
