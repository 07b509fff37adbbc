"""Stages of the corpus pipeline: what each one keeps.  All texts are made up for the tests."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string"


def _prose(rnd: random.Random, words: int = 90) -> str:
    return "\n".join(" ".join(rnd.choice("river stone window garden letter winter music paper road light".split())
                              + str(rnd.randrange(50)) for _ in range(10)) for _ in range(words // 10))


@pytest.fixture(scope="module")
def texts():
    rnd = random.Random(2)
    return [_prose(rnd) for _ in range(30)]


def _docs(spark, texts):
    return spark.createDataFrame([(k, t, "en", "s", len(t or ""), "r") for k, t in enumerate(texts)], SCHEMA)


def test_shared_lines_go_but_copied_texts_stay(spark, texts):
    copied, footer = texts[0], "\nall rights of this made-up site"
    docs = _docs(spark, [copied] * 25 + [t + footer for t in texts[1:]] + [None, "", footer.strip()])
    kept = {r.doc_id: r.text for r in pipeline.without_shared_lines(spark, docs, "").collect()}
    assert all(kept[k] == copied for k in range(25))
    assert sum(footer.strip() in (t or "") for t in kept.values()) == 1  # one text keeps the shared line
    assert all(kept[25 + k].removesuffix(footer) == t for k, t in enumerate(texts[1:]))
    assert kept[54] is None and kept[55] == ""


def test_one_of_each_group_stays_whatever_the_ids(spark, texts):
    rows = [(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (8, texts[2]), (9, texts[2]), (9, texts[2])]
    docs = spark.createDataFrame([(i, t, None, None, None, "r") for i, t in rows], SCHEMA)
    kept = sorted(r.text for r in pipeline.one_per_near_copy_group(spark, docs, "").collect())
    assert kept == sorted(texts[:4])


def test_stages_return_documents(spark, texts):
    for docs in (_docs(spark, texts), _docs(spark, texts).where("false")):
        for _, stage in pipeline.STAGES[:-1]:
            assert stage(spark, docs, "").columns == pipeline.COLUMNS


def test_whole_run(spark, texts, tmp_path):
    # Both tables have texts of good quality and one that is copied twenty times.
    folder = os.path.join(tmp_path, "documents.parquet")
    _docs(spark, texts[:6] + [texts[0]] * 20).write.parquet(folder)
    packed = pipeline.run(spark, str(tmp_path)).collect()
    held = [d for row in packed for d in row.doc_ids]
    assert len(set(held)) == 6
