"""The corpus pipeline on small tables made up for the test, with columns of unhandy names."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline

NAMES = ["id", "content", "text_key", "content_key", "_length", "draw", "kept", "row", "times", "log_weight"]


def _documents():
    rng = random.Random(6)
    words = [f"w{i}" for i in range(900)]
    rows = []
    for i in range(120):
        text = " ".join(rng.choices(words, k=rng.choice([60, 400, 900])))
        rows.append((i, text, "en", f"s{i % 3}", len(text)))
    rows += [(200, rows[0][1], "en", "s0", 1), (201, rows[1][1] + " end", "en", "s1", 1), (202, None, None, None, None), (203, "", "en", "s1", 0)]
    return rows


def test_stages_keep_columns_and_whole_documents(spark, scratch):
    rows = _documents()
    schema = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{n} string" for n in NAMES)
    docs = spark.createDataFrame([(*r, *[f"{n}{r[0]}" for n in NAMES]) for r in rows], schema)
    labels = spark.createDataFrame([(i, 1, 0) for i in range(100)], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{scratch}/labels.parquet")
    whole = {tuple(r) for r in docs.collect()}
    ids = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, scratch)
        assert out.columns == docs.columns
        found = [tuple(r) for r in out.collect()]
        assert set(found) <= whole, name
        ids.append(Counter(r[0] for r in found))
        out.write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
    assert len(ids[0]) > 110
    assert 0 not in ids[1] and ids[1][200] == 1
    assert ids[2][1] == 1 and 201 not in ids[2]
    assert max(ids[3].values()) == 2
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, scratch)
    assert {r.doc_id for r in packed.collect()} == set(ids[3])
