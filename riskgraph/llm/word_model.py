"""A language model over words: how likely is each text, given those learnt from?

A word's probability after another one is its count there, blended with its
frequency anywhere.  Pairs of words lie in tries of bounded size, each with a
range of the corpus' words.  A frequent word has its followers spread over as many
tries as it needs.  Texts ask each trie for their own pairs, and only sums per
text come back, so neither the tries nor the texts ever meet in one place.

Words are numbered by falling frequency.  Many words have the same count but few
counts differ, so a short table of steps gives every word's count by its number.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import _parse_datatype_string

from riskgraph.llm.arrow_batches import text_groups
from riskgraph.llm.successor_trie import SuccessorTrie
from riskgraph.session import Materializer

# No word holds white space, so this cannot be one.
END = b"\n"
# A word's frequency counts as so many sightings after every other word.
PRIOR = 300.0
# Tokens learnt from per trie, and tokens that one task looks up in it.
TRIE_TOKENS = 1 << 22
# Bytes of text whose words are numbered together.
SLICE_BYTES = 1 << 23
# Spreads the followers of a frequent word over its tries.
SPREAD = 0x9E3779B1


def packed(values: np.ndarray) -> bytes:
    """Whole numbers from 0 on, lowest bytes first, then all second bytes and so on: similar bytes compress well."""
    width = (int(values.max(initial=0)).bit_length() + 7) // 8
    return bytes([width]) + values.astype("<i8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def unpacked(data: bytes, size: int) -> np.ndarray:
    out = np.zeros((size, 8), dtype=np.uint8)
    out[:, :data[0]] = np.frombuffer(data, dtype=np.uint8, offset=1).reshape(data[0], size).T
    return out.view("<i8")[:, 0]


@dataclass
class Frequencies:
    """Counts of words numbered by falling frequency; the number after the last stands for all unknown words."""

    counts: np.ndarray  # the different counts, falling, then 0
    first: np.ndarray  # number of the first word with each count

    @property
    def tokens(self) -> int:
        return int((np.diff(self.first) * self.counts[:-1]).sum())

    def of(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each word's count, and the tokens of all more frequent words and of those before it."""
        step = np.searchsorted(self.first, words, side="right") - 1
        before = np.concatenate([[0], np.cumsum(np.diff(self.first) * self.counts[:-1])])
        return self.counts[step], before[step] + (words - self.first[step]) * self.counts[step]

    def log(self, counts: np.ndarray) -> np.ndarray:
        """log10 of the share of a word with this count; every word counts once more, and unknown ones once together."""
        return np.log10((counts + 1) / (self.tokens + self.first[-1] + 1))


def slices(docs: DataFrame, learn: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Texts cut into words, in slices of some megabytes; each slice numbers its own words.

    A slice has ``slice``, ``keys``, ``learnt`` and ``sizes`` per text, ``tokens`` and the
    lists ``words`` and ``counts``, the sightings in texts to learn from.
    """
    kind = docs.select(key).schema[0].dataType.simpleString()
    schema = _parse_datatype_string(f"keys array<{kind}>, learnt array<boolean>, sizes array<bigint>, tokens binary, "
                                    "words array<binary>, counts array<bigint>")
    arrow = to_arrow_schema(schema)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
        for batch in batches:
            for start, end, values in text_groups(batch.column(2), SLICE_BYTES):
                tokens, sizes = [], []
                for value in values:
                    words = value.lower().split()
                    tokens += words
                    tokens.append(END)
                    sizes.append(len(words) + 1)
                coded = pa.array(tokens, pa.binary()).dictionary_encode()
                del tokens
                at = coded.indices.to_numpy()
                learnt = batch.column(1).slice(start, end - start)
                seen = at[np.repeat(learnt.to_numpy(zero_copy_only=False), sizes)]
                counts = np.bincount(seen, minlength=len(coded.dictionary))
                columns = [one(batch.column(0).slice(start, end - start)), one(learnt), one(pa.array(sizes, pa.int64())),
                           pa.array([packed(at)]), one(coded.dictionary), one(pa.array(counts, pa.int64()))]
                yield pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(columns, arrow)], schema=arrow)

    given = docs.select(F.col(key), F.coalesce(learn, F.lit(False)), F.col(text).cast("string"))
    return given.mapInArrow(run, schema).withColumn("slice", F.monotonically_increasing_id())


def _numbered(ranked: DataFrame) -> DataFrame:
    """Replace ``at``, ascending but with gaps between partitions, by numbers from 0 on without gaps."""
    part = F.shiftright("at", 33)
    sizes = ranked.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("rows"))
    before = F.sum("rows").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("part", F.coalesce(before, F.lit(0)).alias("start"))  # one row per partition
    inside = F.col("at").bitwiseAND((1 << 33) - 1)
    return ranked.join(F.broadcast(starts), part == F.col("part")).select("word", "n", (F.col("start") + inside).alias("number"))


def _coded(cut: DataFrame, words: DataFrame, unknown: int) -> DataFrame:
    """Slices whose tokens are numbers of ``words``."""
    held = cut.select(F.col("slice").alias("of"), F.posexplode("words").alias("at", "word")).join(words.select("word", "number"), "word")
    schema = cut.select("slice", "keys", "learnt", "sizes", "tokens").schema

    def run(slice_: pa.Table, found: pa.Table) -> pa.Table:
        at = unpacked(slice_["tokens"][0].as_py(), sum(slice_["sizes"][0].as_py()))
        numbers = np.full(int(at.max()) + 1, unknown, dtype=np.int64)
        numbers[found["at"].to_numpy()] = found["number"].to_numpy()
        return slice_.set_column(4, "tokens", pa.array([packed(numbers[at])], slice_["tokens"].type))

    return (cut.select(*schema.fieldNames()).groupBy("slice")
            .cogroup(held.select("of", "at", "number").groupBy("of")).applyInArrow(run, schema))


def _pairs(slice_: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A slice's tokens, each with the one before it (for a text's first word: an end) and its text's place."""
    words = unpacked(slice_["tokens"], sum(slice_["sizes"]))
    return np.roll(words, 1), words, np.repeat(np.arange(len(slice_["sizes"])), slice_["sizes"])


def _tries_of(contexts: np.ndarray, words: np.ndarray, frequencies: Frequencies) -> np.ndarray:
    """The trie that holds a pair: tokens in order of their word's number, cut into equal parts."""
    counts, before = frequencies.of(contexts)
    return (before + words * SPREAD % np.maximum(counts, 1)) // TRIE_TOKENS


def _split(order: tuple[np.ndarray, ...], *columns: np.ndarray) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Rows sorted by ``order`` (its last array first), apart for each value of that array."""
    by = np.lexsort(order)
    group = order[-1][by]
    cuts = np.flatnonzero(np.diff(group)) + 1
    if len(group):
        yield from zip(group[np.append(0, cuts)].tolist(), zip(*(np.split(c[by], cuts) for c in columns)))


def _over_slices(coded: DataFrame, function, schema: str) -> DataFrame:
    """``function`` gives any number of rows for a slice."""
    arrow = to_arrow_schema(_parse_datatype_string(schema))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                rows = list(function(batch.slice(k, 1).to_pylist()[0]))
                yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], f.type) for i, f in enumerate(arrow)],
                                                 schema=arrow)

    return coded.mapInArrow(run, schema)


def _tries(coded: DataFrame, frequencies: Frequencies, prior: float) -> DataFrame:
    """``(trie, tokens, data)`` with every pair of words in the texts learnt from."""
    def count(slice_: dict):
        contexts, words, text = _pairs(slice_)
        learnt = np.array(slice_["learnt"])[text]
        contexts, words = contexts[learnt], words[learnt]
        by = np.lexsort((words, contexts))
        contexts, words = contexts[by], words[by]
        first = np.flatnonzero((np.diff(contexts, prepend=-1) != 0) | (np.diff(words, prepend=-1) != 0))
        n = np.diff(np.append(first, len(words)))
        contexts, words = contexts[first], words[first]
        for trie, columns in _split((words, contexts, _tries_of(contexts, words, frequencies)), contexts, words, n):
            yield trie, len(columns[0]), *map(packed, columns)

    def build(key: tuple, rows: pa.Table) -> pa.Table:
        contexts, words, n = (np.concatenate([unpacked(d, k) for d, k in zip(rows[c].to_pylist(), rows["size"].to_pylist())])
                              for c in ("contexts", "words", "n"))
        by = np.lexsort((words, contexts))
        contexts, words, n = contexts[by], words[by], n[by]
        first = np.flatnonzero((np.diff(contexts, prepend=-1) != 0) | (np.diff(words, prepend=-1) != 0))
        contexts, words, n = contexts[first], words[first], np.add.reduceat(n, first)
        share = 10 ** frequencies.log(frequencies.of(words)[0])
        logs = np.log10((n + prior * share) / (frequencies.of(contexts)[0] + prior))
        return pa.table({"trie": [key[0].as_py()], "tokens": [int(n.sum())],
                         "data": pa.array([SuccessorTrie.encode(contexts, words, logs)], pa.binary())})

    parts = _over_slices(coded, count, "trie bigint, size bigint, contexts binary, words binary, n binary")
    return parts.groupBy("trie").applyInArrow(build, "trie bigint, tokens bigint, data binary")


def _plain(coded: DataFrame, frequencies: Frequencies, prior: float) -> DataFrame:
    """Per slice, each text's tokens and scores as far as they need no pairs."""
    def measure(slice_: dict):
        contexts, words, text = _pairs(slice_)
        counts, context_counts = (frequencies.of(x)[0] for x in (words, contexts))
        log = frequencies.log(counts)
        alone = np.where((counts == 0) | (context_counts == 0), log + np.log10(prior / (context_counts + prior)), 0)
        total = lambda weights: np.bincount(text, weights=weights, minlength=len(slice_["sizes"]))
        yield (slice_["slice"], slice_["keys"], slice_["learnt"], slice_["sizes"], total(counts > 0).astype(np.int64),
               total(log), total(alone))

    kind = coded.schema["keys"].dataType.simpleString()
    return _over_slices(coded, measure, f"slice bigint, keys {kind}, learnt array<boolean>, sizes array<bigint>, "
                                        "known array<bigint>, base array<double>, score array<double>")


def _looked_up(coded: DataFrame, tries: DataFrame, frequencies: Frequencies, prior: float) -> DataFrame:
    """``(slice, score)``: per slice and trie, each text's sum over the pairs that belong to the trie."""
    def ask(slice_: dict):
        contexts, words, text = _pairs(slice_)
        known = (frequencies.of(words)[0] > 0) & (frequencies.of(contexts)[0] > 0)
        contexts, words, text = contexts[known], words[known], text[known]
        for trie, columns in _split((words, contexts, _tries_of(contexts, words, frequencies)), contexts, words, text):
            yield trie, slice_["slice"], len(slice_["sizes"]), len(columns[0]), *map(packed, columns)

    def answer(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, trie = None, None
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                if row["data"] is not None:  # comes before the pairs that are looked up in it
                    number, trie = row["trie"], SuccessorTrie.mapped(row["data"])
                    continue
                contexts, words, text = (unpacked(row[c], row["size"]) for c in ("contexts", "words", "text"))
                rest = frequencies.log(frequencies.of(words)[0]) + np.log10(prior / (frequencies.of(contexts)[0] + prior))
                logs = trie.logs(contexts, words) if number == row["trie"] else np.full(len(words), np.nan)
                score = np.bincount(text, weights=np.where(np.isnan(logs), rest, logs), minlength=row["texts"])
                yield pa.RecordBatch.from_arrays([pa.array([row["slice"]], pa.int64()), pa.array([score.tolist()], pa.list_(pa.float64()))],
                                                 names=["slice", "score"])

    asked = _over_slices(coded, ask, "trie bigint, slice bigint, texts bigint, size bigint, contexts binary, words binary, text binary")
    # Pairs that are frequent in themselves make a trie's share of tokens larger; it then goes to several tasks.
    parts = (F.floor(F.col("tokens") / TRIE_TOKENS) + 1).alias("parts")
    busy = F.broadcast(tries.select("trie", parts).where("parts > 1"))  # fewer than tokens / TRIE_TOKENS rows
    asked = asked.join(busy, "trie", "left").withColumn("part", F.pmod(F.hash("slice"), F.coalesce("parts", F.lit(1)))).drop("parts")
    given = tries.select("trie", "data", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("part"))
    return (asked.unionByName(given, allowMissingColumns=True).repartition("trie", "part")
            .sortWithinPartitions("trie", "part", F.col("data").isNull())
            .mapInArrow(answer, "slice bigint, score array<double>"))


def score_texts(docs: DataFrame, learn: Column, key: str = "doc_id", text: str = "text", prior: float = PRIOR) -> DataFrame:
    """The log10 probability of every text, learning from those for which ``learn`` is true.

    Tokens are words, runs without ASCII white space with A-Z in lower case, and an end
    per text; a null or empty text is an end alone.  Returns for each row its ``key``,
    ``learnt``, ``n_tokens``, ``n_known`` (tokens met in the texts learnt from),
    ``train_tokens`` (all tokens learnt from), ``base_score`` by single words' counts and
    ``score`` by pairs of words.  Rows with the same key are texts of their own.  If
    nothing is learnt from, all tokens are unknown; an empty table gives an empty result.
    Other columns are ignored.
    """
    spark: SparkSession = docs.sparkSession
    store = Materializer(spark, "word-model")
    cut, cut_path = store.write(slices(docs, learn, key, text), "slices")
    seen = cut.select(F.explode(F.arrays_zip("words", "counts")).alias("w")).select("w.words", "w.counts")
    counted = seen.groupBy(F.col("words").alias("word")).agg(F.sum("counts").alias("n")).where("n > 0")
    ranked, _ = store.write(counted.orderBy(F.desc("n"), "word").withColumn("at", F.monotonically_increasing_id()), "words")
    # Counts that differ are at most the square root of twice the tokens.
    steps = ranked.groupBy("n").agg(F.count(F.lit(1)).alias("words")).orderBy(F.desc("n")).collect()
    frequencies = Frequencies(np.array([r.n for r in steps] + [0]), np.cumsum([0] + [r.words for r in steps]))

    coded, _ = store.write(_coded(cut, _numbered(ranked), int(frequencies.first[-1])), "coded")
    store.release(cut_path)
    tries, _ = store.write(_tries(coded, frequencies, prior), "tries")

    def add_up(plain: pa.Table, found: pa.Table) -> pa.Table:
        row = plain.to_pylist()[0]
        score = np.sum([row["score"], *found["score"].to_pylist()], axis=0)
        n = len(score)
        return pa.table([plain["keys"].combine_chunks().flatten(), *(pa.array(x) for x in (
            row["learnt"], row["sizes"], row["known"], [frequencies.tokens] * n, row["base"], score))], names=names)

    names = [key, "learnt", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    kind = docs.select(key).schema[0].dataType.simpleString()
    plain = _plain(coded, frequencies, prior)
    found = _looked_up(coded, tries, frequencies, prior)
    return plain.groupBy("slice").cogroup(found.groupBy("slice")).applyInArrow(
        add_up, f"`{key}` {kind}, learnt boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double")
