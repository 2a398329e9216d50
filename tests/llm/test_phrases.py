"""Phrase mining against a plain count of all phrases, on texts made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from dabba.llm import phrases

SCHEMA = "doc_id long, text string, lang string, phrase string, n long"
LOWER = {i: i + 32 for i in range(65, 91)}


def _brute(rows, min_count, top):
    counts, words = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", (text or "").translate(LOWER)):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(found)
            for size in range(1, 6):
                counts[lang].update(tuple(found[i : i + size]) for i in range(len(found) - size + 1))
    out = []
    for lang, f in counts.items():
        candidates = [p for p, a in f.items() if len(p) > 1 and a >= min_count]
        inner = {
            p[i:j] for p in candidates for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and f[p] >= f[p[i:j]]
        }
        ranked = []
        for p in set(candidates) - inner:
            a = f[p]
            score, k = min((1000 * a * words[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, text, left, right) in enumerate(sorted(ranked)[:top], 1):
            out.append((lang, rank, text.decode(), -a, left, right, words[lang], -score))
    return sorted(out)


def _rows():
    rng = random.Random(11)
    words = ["a", "B", "b", "é", "New", "york", "city x", "of", "the"]
    rows = [(" ".join(rng.choices(words, weights=range(1, 10), k=40)) + rng.choice([".", "\n", ""]), rng.choice(["en", "de", None, "und"])) for _ in range(60)]
    rows += [("one more Time, again and again", "en")] * 30
    return rows + [(None, "en"), ("", "en"), (" \t ", None), ("...", "fr"), ("x" * 100_000, "en"), ("go " * 5_000, "en"), ("cut", "en"), ("short", "en")]


@pytest.mark.parametrize("suffixes_per_task", [1_000_000, 40])
def test_phrases_match_brute_force(spark, monkeypatch, suffixes_per_task):
    monkeypatch.setattr(phrases, "SUFFIXES_PER_TASK", suffixes_per_task)
    rows = _rows()
    docs = spark.createDataFrame([(i, text, lang, "p", 1) for i, (text, lang) in enumerate(rows)], SCHEMA)
    got = phrases.collocations(docs, min_count=12, top=25).collect()
    assert sorted(tuple(r) for r in got) == _brute(rows, 12, 25)


def test_no_texts_give_no_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_quicksort_counts_equal_leading_words():
    rng = np.random.default_rng(1)
    words = np.unique(rng.integers(1, 4, (5, 400)), axis=1)
    counts = rng.integers(1, 5, words.shape[1])
    got = {(tuple(words[:size, row]), n) for row, size, n in phrases.frequent_prefixes(words, counts, 9)}
    every = Counter()
    for column, n in zip(words.T, counts):
        for size in range(2, 6):
            every[tuple(column[:size])] += n
    assert {(p, n) for p, n in every.items() if n >= 9} <= got <= set(every.items())
