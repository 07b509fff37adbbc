"""Text operators against brute force, round trips and held-out examples.

All texts, addresses and numbers in this file are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import time
from collections import Counter

import numpy as np
import pytest
import regex
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from riskgraph.llm import license_scan, line_dedup, near_copies, packing, personal_data, pieces, quality, text_tree, web_archive
from riskgraph.llm.cuckoo import CuckooFilter
from riskgraph.llm.line_dedup import LineIndex, drop_shared_lines, line_keys
from riskgraph.llm.main_text import extract_main_text, main_text

LONG = "word and another\n" * 4000
TEXTS = [None, "", " ", "one", "One\n\none \n two", "same line\nx1", "same line\nx2", "Same Line \nx3", LONG, LONG,
         "call +1 (017) 555-7713 or a.b@mail.example.org from 10.0.0.1", "Zwölf Boxkämpfer 😀 jagen Viktor"]
# A column named like one that operators add or use.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, hi string, ids string, kept string"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(k, t, None if k % 3 else "en", None if k % 4 else "s", None, "h", "i", "k")
                                  for k, t in enumerate(TEXTS)], SCHEMA)


@pytest.fixture(scope="module")
def none(docs):
    return docs.where("doc_id < 0")


def test_pieces_equal_the_library(spark, docs, none):
    library = SentencePieceProcessor(model_proto=pieces.model_bytes())
    encoder = pieces.PieceEncoder(pieces.model_bytes())
    rnd = random.Random(1)
    parts = ["a", "th", "e", " ", "  ", "\n", "12", "é", "😀", ".", "ing", "▁", "\x00", "ß", "中", "http://", " " * 17]
    made = ["".join(rnd.choice(parts) for _ in range(rnd.randint(1, 15))) for _ in range(3000)]
    for text in [*made, *[t or "" for t in TEXTS], "ab" * 9000, "\n" * 3000]:
        ids = library.encode(text, add_eos=True)
        assert encoder.encode(text) == (" ".join(map(str, ids)), library.decode(ids))
        assert encoder.decode(ids) == library.decode(ids)
    coded = {r.doc_id: r.ids for r in pieces.encode_texts(docs).collect()}
    assert coded[0] == coded[1] == str(encoder.end_id) and len(coded) == len(TEXTS)
    assert pieces.encode_texts(none).count() == 0


def _without_shared(texts, least):
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").encode().lower()
    held = Counter(k for t in texts for k in {key(x) for x in (t or "").split("\n")})
    return ["\n".join(x for x in (t or "").split("\n") if not key(x) or held[key(x)] < least) for t in texts]


def test_shared_lines_go_and_come_back(spark, docs, none):
    got = {r.doc_id: r.kept for r in drop_shared_lines(docs, min_docs=3).collect()}
    assert [got[k] for k in range(len(TEXTS))] == _without_shared(TEXTS, 3)
    assert drop_shared_lines(none).count() == 0
    keys, fewer = line_keys(docs), line_keys(docs.where("doc_id != 7"))
    whole = LineIndex.empty(spark, 3).add(keys)
    back = whole.remove(line_keys(docs.where("doc_id = 7")))
    assert back.shared(fewer).count() == 0 < whole.shared(keys).count()
    assert back.add(line_keys(docs.where("doc_id = 7"))).shared(keys).count() == whole.shared(keys).count()


def test_cuckoo_filter_holds_and_forgets():
    rnd = np.random.default_rng(3)
    hi, lo = rnd.integers(-2**63, 2**63, (2, 180_000))
    keys = list(zip(hi[:60_000].tolist(), lo[:60_000].tolist()))
    table = CuckooFilter.from_bytes(CuckooFilter.holding(keys).to_bytes())
    assert table.holds(hi[:60_000], lo[:60_000]).all() and table.holds(hi[60_000:], lo[60_000:]).mean() < 0.01
    for key in keys[:30_000]:
        table.remove(*key)
    assert table.holds(hi[30_000:60_000], lo[30_000:60_000]).all() and table.holds(hi[:30_000], lo[:30_000]).mean() < 0.01
    added = 0
    while table.add(int(hi[60_000 + added]), int(lo[60_000 + added])):
        added += 1
    # A full filter stays as it was.
    assert added > 1000 and table.held == 30_000 + added and table.holds(hi[30_000:60_000 + added], lo[30_000:60_000 + added]).all()


def test_line_index_grows_and_shrinks(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "SHARDS", 2)
    monkeypatch.setattr(line_dedup, "SHARD_LINES", 1000)
    parts = [spark.createDataFrame([(k, "\n".join(f"line {n}" for n in range(k % 2, most, 1 + k % 2))) for k in range(4)],
                                   "doc_id long, text string") for most in (60, 900, 5000)]
    index = LineIndex.empty(spark, 2)
    for docs in parts:
        index = index.add(line_keys(docs))
        assert index.shared(line_keys(docs)).count() == line_keys(docs).count()
    assert index.shards > 2
    for docs in parts[:0:-1]:
        index = index.remove(line_keys(docs))
    assert index.n_shared == 60 and index.shared(line_keys(parts[2])).select("hi", "lo").distinct().count() == 60


def test_close_pairs_lose_none(spark, monkeypatch):
    rnd = random.Random(5)
    seeds = [rnd.getrandbits(64) for _ in range(20)]
    prints = sorted({s ^ sum(1 << b for b in rnd.sample(range(64), rnd.randint(0, 4))) for s in seeds for _ in range(12)})
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    want = {(min(a, b), max(a, b)) for k, a in enumerate(signed) for b in signed[:k] if ((a ^ b) % 2**64).bit_count() <= 3}
    table = spark.createDataFrame([(p,) for p in signed], "fp long")
    for crowded in (near_copies.CROWDED, 2):  # the refinement of crowded values finds the same
        monkeypatch.setattr(near_copies, "CROWDED", crowded)
        assert {tuple(r) for r in near_copies.close_pairs(table).collect()} == want


def test_near_copy_groups(docs, none):
    groups = {r.doc_id: r.component_id for r in near_copies.near_copy_groups(docs).collect()}
    assert len(groups) == len(TEXTS) and groups[0] == groups[1] == groups[2] == 0 and groups[8] == groups[9] == 8
    assert near_copies.near_copy_groups(none).count() == 0


def _plain_spans(text):
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": "[0-9]([\x20-]?[0-9])+", "phone": "\\+[0-9][\x20().0-9-]+[0-9]"}
    found = []
    for kind, pattern in patterns.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": kind == "ip" and all(int(p) < 256 for p in m[0].split(".")),
                    "card": 12 <= len(digits) <= 19 and personal_data.luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]:
                found.append((kind, m.start(), m.end()))
    return sorted(found, key=lambda s: (s[1], personal_data.KINDS.index(s[0])))


def test_personal_data(docs, none):
    rnd = random.Random(3)
    parts = ["a", "@", "@b.c", ".", "1", "22", "256", "0", "-", " ", "+", "(", ")", "4111111111111111", "_", "\n", "x@y.z", "1.2.3.4"]
    for _ in range(20000):
        text = "".join(rnd.choice(parts) for _ in range(rnd.randint(1, 16)))
        assert personal_data.base_spans(text) == _plain_spans(text)
    judge = personal_data.SpanJudge()
    held_out = personal_data.made_examples(2000, seed=99)
    scores = judge.model.log_odds(np.array([personal_data.features(*e[:4]) for e in held_out], dtype=float))
    right = [(s >= judge.least[e[1]]) == bool(e[4]) for s, e in zip(scores, held_out)]
    assert np.mean(right) > 0.95
    found = personal_data.find_personal_data(docs)
    text = found.select("doc_id", personal_data.redacted("text", "spans").alias("t"))
    clean = {r.doc_id: r.t for r in text.collect()}
    assert clean[10] == "call <PHONE> or <EMAIL> from <IP>" and clean[0] is None and clean[8] == LONG
    assert personal_data.find_personal_data(none).count() == 0


def test_personal_data_between_other_numbers():
    judge = personal_data.SpanJudge()
    found = lambda text: [(kind, text[start:end]) for kind, start, end in judge.select(text, [])]
    assert found("phone 202-555-0147 202-555-0188") == [("phone", "202-555-0147"), ("phone", "202-555-0188")]
    assert found("call 202-555-0147 24 hours") == [("phone", "202-555-0147")]
    rnd = random.Random(8)
    key = "".join(rnd.choice("ABCDEFabcdefghijkLMNOP0123456789") for _ in range(1500))
    assert found(f'token = "{key}"') == [("secret", key)]
    # Every run of whole groups with 7 to 19 digits.
    assert {"202-555-0147", "202-555-0188", "555-0147", "555-0147 202"} <= {
        "202-555-0147 202-555-0188"[s:e] for _, s, e in personal_data.proposals("202-555-0147 202-555-0188")}


def test_tables_of_numbers_are_quick():
    rnd = random.Random(4)
    judge, table = personal_data.SpanJudge(), " ".join(rnd.choice("0123456789") for _ in range(500_000))
    start = time.process_time()
    assert judge.select(table, []) == []
    assert time.process_time() - start < 10


def test_quality(docs, none):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    measured = quality.measure(docs, ranks=vocabulary)
    rows = {r.doc_id: r for r in quality.judge(measured, quality.typical_ranges(measured)).collect()}
    assert len(rows) == len(TEXTS) and rows[0].n_words == 0 and rows[0].base_failed
    assert rows[4].n_dup_lines == 0 and rows[8].n_dup_lines == 3999 and rows[8].n_repeat_words == 12000
    empty = quality.measure(none)
    assert quality.judge(empty, quality.typical_ranges(empty)).count() == 0


# Made-up prose: random common words.
def _prose(rnd, count):
    words = "the committee met on tuesday to discuss a new budget and most members agreed that its plan should change before " \
            "they send it back for one final vote next month while others asked how much each school would get this year " \
            "water food house river small large green light heavy story paper market number people family doctor winter summer " \
            "garden bridge travel letter answer simple common strong early never always under between against through because " \
            "children music picture window street village mountain history science language question morning evening".split()
    return " ".join(rnd.choice(words) for _ in range(count))


def _kept(spark, rows):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    table = spark.createDataFrame([(k, *row) for k, row in enumerate(rows)], "doc_id long, text string, lang string")
    measured = quality.measure(table, ranks=vocabulary)
    found = quality.judge(measured, quality.typical_ranges(measured)).collect()
    return [r.kept for r in sorted(found, key=lambda r: r.doc_id)]


def test_quality_judges_rare_languages_and_lengths(spark):
    rnd = random.Random(4)
    junk = "".join(rnd.choice("#*$%&|<>qxzjkv0123456789 ") for _ in range(3000))
    good = _prose(rnd, 400)
    assert _kept(spark, [(junk, "xx"), (good, "yy"), (good, None)]) == [False, True, True]
    many = [(_prose(rnd, 200), "en") for _ in range(60)]
    assert _kept(spark, [(junk, "xx"), (good, "yy"), (good, None), *many])[:3] == [False, True, True]
    assert _kept(spark, [(junk * 9, "en"), (good, "en"), *many])[:2] == [False, True]


def test_quality_counts_copies_once(spark):
    rnd = random.Random(6)
    texts = [(_prose(rnd, 200), "en") for _ in range(40)]
    # Shorter words than the copied text has, but still prose.
    other = " ".join(w for w in _prose(rnd, 420).split() if len(w) < 7)
    assert _kept(spark, [(other, "en"), *texts, *texts[:1] * 400])[:41] == _kept(spark, [(other, "en"), *texts]) == [True] * 41


def test_packing(spark, docs, none):
    size = {k: len((t or "").encode()) + 1 for k, t in enumerate(TEXTS)}
    packed = packing.pack(docs, capacity=1000).collect()
    placed = Counter()
    for row in packed:
        assert row.used == sum(row.lengths) <= 1000
        names = ["s" if k % 4 == 0 else None for k in row.doc_ids]
        assert len(set(names)) == len(names)
        placed.update(dict(zip(row.doc_ids, row.lengths)) if len(set(row.doc_ids)) == len(row.doc_ids) else {})
    assert placed == size and packing.pack(none).count() == 0
    rnd = random.Random(2)
    lengths, sources = [rnd.randint(1, 60) for _ in range(400)], [rnd.randint(0, 9) for _ in range(400)]
    bins: list[tuple[int, set]] = []
    for k in sorted(range(400), key=lambda i: -lengths[i]):  # the same rule, by looking at every bin
        fits = [b for b in bins if b[0] >= lengths[k] and sources[k] not in b[1]]
        best = min(fits, key=lambda b: b[0], default=(100, set()))
        if fits:
            bins.remove(best)
        bins.append((best[0] - lengths[k], best[1] | {sources[k]}))
    assert abs(len(set(packing.pack_lot(lengths, sources, list(range(400)), 100))) - len(bins)) <= 2


def test_archives_round_trip(spark, tmp_path):
    pages = [(k, f"http://example.org/{k}\n", h) for k, h in enumerate([None, "", "<p>same", "<p>same", "<p>é" * 90000, "x"] * 60)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    listed = web_archive.write_archives(table, str(tmp_path / "archives"))
    rows = {int(r.page_id): r for r in web_archive.read_archives(listed).collect()}
    last = {h or "": k for k, _, h in pages}
    assert len(rows) == len(pages)
    for k, _, h in pages:
        first = last[h or ""]
        assert rows[k].payload_bytes == len((h or "").encode())
        assert (rows[k].payload == (h or "").encode()) if k == first else (int(rows[k].refers_to) == first)
    good = web_archive.record(1, None, b"body", None, "2020-01-01T00:00:00Z")
    for bad in (good[:-1], good.replace(b"body", b"tidy"), good.replace(b"WARC-Type", b"WARC-Typo"), b"WARC/1.1"):
        with pytest.raises(web_archive.ArchiveError):
            web_archive.parse_record(bad)
    assert web_archive.archived_pages(table.where("page_id < 0")).count() == 0


def test_main_text(spark):
    page = """<html><head><title>t</title></head><body><header>Site</header><div class="cookie-notice">We use <b>cookies</b></div>
      <div id=sidebar><p>x<p>y</div><main><h2>T &amp; t</h2><p>a <a href="x">link</a>&nbsp; b<div class="ad"><div>buy</div></div>
      <ul><li>one<li>two</ul><script>"<p>"</script><section class="comments"><h3>Said</h3><p>lol</section></main><footer>f"""
    assert main_text(page) == "T & t\na link b\none\ntwo"
    assert main_text(None) == main_text("") == main_text("<nav>Home</nav>") == "" and main_text("a < b") == "a < b"
    table = spark.createDataFrame([(1, page), (2, None)], "page_id long, html string")
    assert {r.page_id: len(r.main_text) for r in extract_main_text(table).collect()} == {1: 22, 2: 0}


def test_main_text_inside_wrappers():
    story = "<p>" + "a long story " * 9
    want = ("a long story " * 9).strip()
    for page in (f"<form id=f><nav>Home</nav><article>{story}</article></form>", f"<div class='content has-sidebar'>{story}</div>x",
                 f"<div class='elementor-widget a'><div><article>{story}</article></div></div><footer>f</footer>",
                 f"<html><head><title>t</title><meta charset=a><body>{story}", f"<p class=ad>buy{story}"):
        assert main_text(page).split("\n")[0] == want
    comments = f"<div class=comments>{'<p>I say so' * 90}</div>"
    assert main_text(f"{story} <span class=ad>buy <b>now</b></span> more</p>{comments}") == want + " more"


_STORY = ["A long made-up story about rivers and stones, told slowly. " * n for n in (3, 5, 4)]
_PARTS = "".join(f"<p>{part}</p>" for part in _STORY)


@pytest.mark.parametrize("page, want", [
    (f"<article><h1><a href=x>Title</a></h1>{_PARTS}</article>", ["Title", *_STORY]),
    (f"<article>{_PARTS}<ul>{'<li><a href=y>part</a>' * 4}</ul>{_PARTS}</article>", [*_STORY, *["part"] * 4, *_STORY]),
    (f"<div>{_PARTS}<ul>{'<li><a href=y>part</a>' * 4}</ul>{_PARTS}</div>", [*_STORY, *["part"] * 4, *_STORY]),
    (f"<article>{_PARTS}<p><a href=z>Read on</a></p></article>", [*_STORY, "Read on"]),
    (f"<div>{_PARTS}<p><a href=z>Read on</a></p></div>", [*_STORY, "Read on"]),
    (f"<a name=top><article>{_PARTS}</article>", _STORY),
    (f"<main>{_PARTS}</main><article><p>A short card</article>", _STORY),
    (f"<div class=a>News</div><div class=b><h1>Title</h1></div><div class=c>{_PARTS}<p>End.</div><div class=bottom>Copyright 2020 all rights</div>",
     ["Title", *_STORY, "End."]),
    (f"<div class=links>{'<a href=q>some other page</a> ' * 9}</div><div>{_PARTS}</div>", _STORY),
])
def test_whole_articles(page, want):
    assert main_text(page) == "\n".join(part.strip() for part in want)


def test_licences(docs, spark):
    texts = ["Licensed under the MIT License.", "cc-by; CC BY\n(c) All rights reserved", "mit der Zeit", None, "",
             "This work is licensed under the GNU General Public License, version 3."]
    rows = license_scan.scan_licences(spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id long, text string"))
    got = {r.doc_id: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for r in rows.collect()}
    assert got[0] == (5, 0, None, None, "", "mit")
    assert got[1] == (8, 3, 0, 5, "cc-by,reserved", "cc-by,reserved")
    assert got[2][4:] == ("", "") and got[3] == got[4] == (0, 0, None, None, "", "")
    assert got[5] == (12, 1, 7, 7, "gpl", "gpl,gpl-3.0")
    assert license_scan.scan_licences(docs).count() == len(TEXTS)


def test_licence_names_that_mean_something_else(spark):
    texts = {"For details see MIT OpenCourseWare": "", "published under ISC rules": "", "This book is not in the public domain.": "",
             "see the MIT license": "mit", "SPDX-License-Identifier: ISC": "isc", "It is in the public domain": "public-domain"}
    rows = spark.createDataFrame([(t, "old") for t in texts], "text string, labels string")
    found = license_scan.scan_licences(rows)
    assert found.columns.count("labels") == 1 and {r.text: r.labels for r in found.collect()} == texts
    assert license_scan.scan_licences(rows.where("false")).count() == 0


def test_licence_phrases_by_hand(spark):
    rnd = random.Random(6)
    parts = ["cc", "by", "CC-BY", "general", "Public", "license", "all", "rights", "reserved", "é", "x", ".", "\n", "-"]
    texts = ["".join(rnd.choice(parts) + rnd.choice([" ", ",", "\n", ""]) for _ in range(rnd.randint(0, 25))) for _ in range(400)]
    rows = license_scan.scan_licences(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    for row in rows:
        words = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), row.text))
        starts = sorted((k, label) for phrase, label in license_scan.BASE_PHRASES.items() for k in range(len(words))
                        if words[k:k + len(phrase.split())] == phrase.split())
        want = (len(words), len(starts), starts[0][0] if starts else None, starts[-1][0] if starts else None,
                ",".join(sorted({label for _, label in starts})))
        assert (row.n_words, row.n_base, row.first_word, row.last_word, row.base_labels) == want


def _example(rnd, parts):
    """A random text that a parsed pattern matches."""
    made = ""
    for kind, value in parts:
        match str(kind):
            case "LITERAL":
                made += chr(value)
            case "ANY":
                made += "x"
            case "IN":
                made += chr(value[0][1] if isinstance(value[0][1], int) else value[0][1][0])
            case "SUBPATTERN":
                made += _example(rnd, value[-1])
            case "BRANCH":
                made += _example(rnd, rnd.choice(value[1]))
            case "MAX_REPEAT" | "MIN_REPEAT":
                least, most, inner = value
                made += "".join(_example(rnd, inner) for _ in range(rnd.randint(least, min(most, 3))))
    return made


def test_every_licence_rule_passes_its_keyword():
    rnd = random.Random(9)
    for label, keyword, _, pattern in license_scan.rules():
        parsed = re._parser.parse(pattern)
        for _ in range(40):
            assert f" {keyword}" in f" {_example(rnd, parsed)} ", (label, keyword, pattern)


def test_licence_wordings(spark):
    bsd = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
           "following conditions are met: 1. Redistributions of source code must retain the above copyright notice. ")
    end = "THIS SOFTWARE IS PROVIDED BY THE AUTHORS"
    published = "as published by the Free Software Foundation, either version"
    texts = {"SPDX-License-Identifier: 0BSD": "0bsd", "under the FreeBSD license": "bsd-2-clause", "under the Expat license": "mit",
             f"terms of the GNU General Public License {published} 3 of the License": "gpl-3.0",
             f"the GNU Lesser General Public License {published} 2.1 of the License": "lgpl-2.1",
             bsd + end: "bsd-2-clause", f"{bsd}3. Neither the name of the owner nor the names of others may be used. {end}": "bsd-3-clause",
             f"{bsd}3. All advertising materials mentioning features must say so. 4. Neither the name of X. {end}": "bsd-4-clause",
             "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
             "granted, provided that the above copyright notice appears": "isc"}
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.text: set(r.labels.split(",")) - {"gpl"} for r in license_scan.scan_licences(table).collect()}
    assert got == {text: {label} for text, label in texts.items()}


def test_text_trees(docs, none, monkeypatch):
    monkeypatch.setattr(text_tree, "ROWS_PER_BUCKET", 4)  # several ranges
    rows = {r.doc_id: r for r in text_tree.compare_with_edits(docs).collect()}
    for k, text in enumerate(TEXTS):
        text, other = text or "", TEXTS[(k + 1) % len(TEXTS)] or ""
        cut = len(text) // 4
        assert rows[k].edited == text[:len(text) - cut] + other[:cut]
        assert (rows[k].fingerprint == rows[k].edited_fingerprint) == (rows[k].edited == text)
    assert rows[8].near_next == 1.0 and rows[8].fingerprint == rows[9].fingerprint
    assert text_tree.compare_with_edits(none).count() == 0


def _tree_by_hand(text):
    """The fingerprint of a text, and its passages."""
    md5 = lambda parts: hashlib.md5("".join(parts).encode()).hexdigest()
    sections, every = [], []
    for section in regex.split("\n(?=\n)", text):
        paragraphs = []
        for line in section.split("\n"):
            leaves = [md5([p]) for p in regex.findall(text_tree.PASSAGE, line)]
            every += [leaf[:8] for leaf in leaves]
            paragraphs.append(f"{md5(leaves)}-{''.join(leaf[:8] for leaf in leaves)}")
        sections.append(f"{md5(p[:32] for p in paragraphs)}={'.'.join(paragraphs)}")
    return f"{md5(s[:32] for s in sections)}:{'/'.join(sections)}", set(every)


def test_text_tree_by_hand(spark):
    rnd = random.Random(5)
    line = _prose(rnd, 2000)
    texts = [line, "x" + line, line[:5000] + "q" + line[5000:], "", "\n\n", "a\n\nb\nc", "a\n\nb\nd", "é" * 300, _prose(rnd, 30) + "\n\n" + line]
    pairs = [(a, b) for a in texts for b in texts]
    likeness = text_tree.likeness(text_tree.fingerprint(F.col("a")), text_tree.fingerprint(F.col("b")))
    rows = spark.createDataFrame(pairs, "a string, b string").select("a", "b", text_tree.fingerprint(F.col("a")).alias("f"), likeness.alias("near"))
    for row in rows.collect():
        (print_, one), (_, other) = _tree_by_hand(row.a), _tree_by_hand(row.b)
        assert row.f == print_
        want = 1.0 if row.a == row.b else len(one & other) / max(len(one), len(other), 1)
        assert abs(row.near - want) < 1e-12
        if {row.a, row.b} <= set(texts[:3]):
            assert row.near > 0.9  # one inserted letter


def test_text_tree_roots_differ(spark):
    # Among so many texts, hashes of 32 bits would collide.  (Only half of each root is compared.)
    roots = spark.range(300_000).select(text_tree.fingerprint(F.concat(F.lit("text "), F.col("id").cast("string"))).alias("f"))
    assert roots.select(F.left("f", F.lit(16))).distinct().count() == 300_000
