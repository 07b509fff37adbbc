"""Word model, conversation tree and target sampling against brute force.

All texts and chat turns in this file are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskgraph.llm import conversation_trie, target_sampling, word_model
from riskgraph.llm.span_crc import Crc32
from riskgraph.llm.successor_trie import STEPS, Sequence, SuccessorTrie

WORDS = ["the", "The", "a", "é", "x1", "中文", "word", "|", "n" * 200]


def _texts(seed: int, n: int) -> list[str | None]:
    rnd = random.Random(seed)
    made = ["".join(rnd.choice(WORDS) + rnd.choice([" ", "\n", " \t", "-"]) for _ in range(rnd.randint(0, 60))) for _ in range(n)]
    return [None, "", " ", "word", "word", "the a " * 9000, *made]


@pytest.fixture(scope="module")
def docs(spark):
    # Columns named like those that the operators add.
    return spark.createDataFrame([(k, t, "r", k, "s") for k, t in enumerate(_texts(1, 60))],
                                 "doc_id long, text string, rank string, score long, slice string")


def test_crc_of_spans():
    rnd, crc = random.Random(1), Crc32()
    data = np.frombuffer(rnd.randbytes(200_000), dtype=np.uint8)
    sizes = np.array([1, 2, 63, 64, 65, 128, 1000, 90_000, *(rnd.randint(1, 300) for _ in range(2000))])
    starts = np.array([rnd.randrange(100_000) for _ in sizes])
    want = [zlib.crc32(data[a:a + n].tobytes()) for a, n in zip(starts, sizes)]
    assert crc.of(data, starts, sizes).tolist() == want
    assert len(crc.of(data, starts[:0], sizes[:0])) == 0


def _features(text: str | None, max_run: int) -> list[int]:
    words = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[k:k + n]) for n in range(1, max_run + 1) for k in range(len(words) - n + 1)]
    return [zlib.crc32(r.encode()) % 500 for r in runs]


@pytest.mark.parametrize("max_run", [1, 3])
def test_draw_like_a_target(docs, max_run):
    target = docs.where("doc_id % 3 = 0").select("text")
    got = {r.doc_id: r for r in target_sampling.draw_like(docs, target, percent=30, min_words=5, max_run=max_run, buckets=500,
                                                          keep=["doc_id", "slice"]).collect()}
    texts = {r.doc_id: r.text for r in docs.collect()}
    found = {k: _features(t, max_run) for k, t in texts.items()}
    words = {k: len(_features(t, 1)) for k, t in texts.items()}
    source, wanted = Counter(), Counter()
    for k, f in found.items():
        source.update(f)
        wanted.update(f if k % 3 == 0 else [])
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (source.total() + 500) / ((source[b] + 1) * (wanted.total() + 500))))
    noise = lambda k: (int(hashlib.sha256(f"2024:{k}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
    weight = {k: sum(map(gain, f)) // max(1, len(f)) for k, f in found.items()}
    score = {k: weight[k] + math.floor(-1000 * math.log(-math.log(noise(k)))) for k in texts}
    long = sorted((k for k in texts if words[k] >= 5), key=lambda k: (-score[k], k))
    rank = {k: n + 1 for n, k in enumerate(long[:30 * len(long) // 100])}
    assert len(rank) > 5 and set(got) == set(texts)
    for k, row in got.items():
        assert (row.n_features, row.weight, row.score, row["rank"], row.slice) == (len(found[k]), weight[k], score[k], rank.get(k), "s")


def test_draw_from_repeated_null_and_no_rows(spark, docs):
    again = docs.select("doc_id", "text").unionByName(docs.select("doc_id", "text")).unionByName(docs.selectExpr("null doc_id", "text"))
    rows = target_sampling.draw_like(again, docs, percent=100, min_words=1).collect()
    ranks = sorted(r["rank"] for r in rows if r["rank"])
    assert len(rows) == 3 * docs.count() and ranks == list(range(1, len(ranks) + 1))
    assert all(r["rank"] is None and r.score is None for r in rows if r.doc_id is None)
    none = docs.where("false")
    assert target_sampling.draw_like(none, docs).count() == 0 and target_sampling.draw_like(docs, none).count() == docs.count()


def test_sequences_and_successors():
    rnd = np.random.default_rng(1)
    for n, top in ((0, 1), (1, 1), (5, 3), (100, 10), (3000, 10**12), (64, 64)):
        values = np.sort(rnd.integers(0, top, n))
        kept = Sequence(Sequence.encode(values))
        assert kept.size == n
        if n:
            asked, begin = rnd.integers(0, top + 5, 2000), rnd.integers(0, n + 1, 2000)
            end = np.minimum(n, begin + rnd.integers(0, 50, 2000))
            assert (kept.values(np.arange(n)) == values).all()
            assert (kept.successors(asked, begin, end) == np.clip(np.searchsorted(values, asked), begin, end)).all()
    pairs = np.unique(rnd.integers(0, 300, 9000) * 1000 + rnd.zipf(1.3, 9000) % 1000)
    logs = -14 * rnd.random(len(pairs))
    trie = SuccessorTrie.mapped(SuccessorTrie.encode(pairs // 1000, pairs % 1000, logs))
    asked = np.arange(0, 310_000, 7)
    got = trie.logs(asked // 1000, asked % 1000)
    assert (np.isnan(got) == ~np.isin(asked, pairs)).all()
    assert np.abs(trie.logs(pairs // 1000, pairs % 1000) - logs).max() <= 0.51 / STEPS


@pytest.mark.parametrize("trie_tokens, slice_bytes", [(word_model.TRIE_TOKENS, word_model.SLICE_BYTES), (500, 2000)])
def test_text_likelihoods(spark, docs, monkeypatch, trie_tokens, slice_bytes):
    monkeypatch.setattr(word_model, "TRIE_TOKENS", trie_tokens)
    monkeypatch.setattr(word_model, "SLICE_BYTES", slice_bytes)
    rows = word_model.score_texts(docs, F.col("doc_id") % 4 > 0, prior=10.0).collect()
    tokens = {r.doc_id: [*(w.decode() for w in (r.text or "").encode().lower().split()), "\n"] for r in docs.collect()}
    learnt = {k for k in tokens if k % 4}
    pair = lambda k: zip(["\n", *tokens[k]], tokens[k])
    single, pairs = Counter(w for k in learnt for w in tokens[k]), Counter(p for k in learnt for p in pair(k))
    share = lambda w: (single[w] + 1) / (single.total() + len(single) + 1)
    assert sorted(r.doc_id for r in rows) == sorted(tokens)
    for r in rows:
        own = tokens[r.doc_id]
        assert (r.learnt, r.n_tokens, r.n_known) == (r.doc_id in learnt, len(own), sum(single[w] > 0 for w in own))
        assert r.train_tokens == single.total() and math.isclose(r.base_score, sum(math.log10(share(w)) for w in own), rel_tol=1e-9)
        score = sum(math.log10((pairs[h, w] + 10 * share(w)) / (single[h] + 10)) for h, w in pair(r.doc_id))
        assert abs(r.score - score) <= 0.51 / STEPS * len(own) + 1e-9
    # What may follow a word adds up to 1 together with all unknown words.
    vocabulary = [*single, "never met"]
    assert math.isclose(sum((pairs["the", w] + 10 * share(w)) / (single["the"] + 10) for w in vocabulary), 1)


def test_text_likelihoods_of_odd_tables(docs):
    assert word_model.score_texts(docs.where("false"), F.lit(True)).count() == 0
    nothing = word_model.score_texts(docs, F.lit(None).cast("boolean")).collect()
    assert len(nothing) == docs.count() and all(r.train_tokens == r.n_known == 0 for r in nothing)
    twice = docs.selectExpr("null doc_id", "text").unionByName(docs.select("doc_id", "text"))
    assert word_model.score_texts(twice, F.lit(True)).count() == 2 * docs.count()


def _tree(conversations: dict[int, list[tuple[str, str]]]) -> dict:
    members = defaultdict(list)
    for c, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(c)
    below = Counter(p[:-1] for p in members if p)
    want, leaves, saved = {}, Counter(), Counter()
    for p in sorted(members, key=len, reverse=True):
        leaves[p] += not below[p]
        saved[p] += (len(members[p]) - 1) * (len(p[-1][1]) if p else 0)
        if p:
            leaves[p[:-1]] += leaves[p]
            saved[p[:-1]] += saved[p]
        ends = ",".join(str(c) for c in sorted(members[p]) if len(conversations[c]) == len(p))
        want[min(members[p]), len(p)] = (min(members[p[:-1]]) if p else None, len(members[p]), below[p], leaves[p], saved[p],
                                         hashlib.sha256(ends.encode()).hexdigest())
    return want


@pytest.mark.parametrize("part, crowded", [(conversation_trie.PART, conversation_trie.CROWDED), (3, 2)])
def test_conversation_prefixes(spark, monkeypatch, part, crowded):
    monkeypatch.setattr(conversation_trie, "PART", part)
    monkeypatch.setattr(conversation_trie, "CROWDED", crowded)
    rnd = random.Random(4)
    made = {c: [(rnd.choice(["user", "assistant", None]), rnd.choice(["hi", "yes", "", None])) for _ in range(rnd.choice([1, 2, 5, 8, 9, 17]))]
            for c in range(120)}
    made |= {500 + c: [("user", "again")] * 60 + [("user", str(c % 3))] for c in range(9)}
    # The first turn's number is null; the others leave gaps.
    rows = [(c, None if k == 0 else k * 3 - 50, *turn, "x") for c, turns in made.items() for k, turn in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "lost", "x")], "conv_id long, turn long, role string, text string, node string")
    ids = spark.createDataFrame([(900,), (901,), (0,), (None,)], "conv_id long")
    got = {(r.conv_id, r.depth): tuple(r)[2:] for r in conversation_trie.shared_openings(turns, ids).collect()}
    plain = {c: [(role or "", text or "") for role, text in turns] for c, turns in made.items()}
    assert got == _tree(plain | {900: [], 901: []})
    assert conversation_trie.shared_openings(turns.where("false")).count() == 0


def test_equal_turn_numbers_give_one_order(spark):
    rows = [(c, 1, "user", text) for c, order in ((1, "abb"), (2, "bab")) for text in order]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    nodes = conversation_trie.prefix_trie(turns).nodes.collect()
    assert sorted((n.depth, n.n_convs) for n in nodes) == [(0, 2), (1, 2), (2, 2), (3, 2)]
