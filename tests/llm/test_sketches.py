"""Text fingerprints against exact containment, on texts made up for the tests."""

from __future__ import annotations

import hashlib
import random

import pyarrow as pa

from dabba.llm import sketches

SCHEMA = "doc_id long, text string, task int, edge string, id long"


def _shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def _containment(a, b):
    a, b = _shingles(a), _shingles(b)
    return len(a & b) / min(len(a), len(b)) if a and b else float(len(a) == len(b))


def _text(rng, size):
    return " ".join(f"w{rng.randrange(5000)}" for _ in range(size))


def test_each_document_is_edited_with_the_next(spark):
    rng = random.Random(2)
    rows = [(i, _text(rng, rng.choice([0, 1, 4, 30, 60, 60])), 0, "e", 1) for i in range(200)] + [(500, None, 0, "e", 1), (None, "été À", 0, "e", 1)]
    got = {r.doc_id: r for r in sketches.edit_likeness(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()}
    assert len(got) == len(rows)
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0]), reverse=True)
    for row, after in zip(ordered, ordered[1:] + ordered[:1]):
        text, following = row[1] or "", after[1] or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        found = got[row[0]]
        assert (found.n_chars, found.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        # Short texts keep all their hashes, so their likeness is exact.
        assert abs(found.near_edited - _containment(text, edited)) < 1e-9
        assert abs(found.near_next - _containment(text, following)) < 1e-9


def test_repeated_rows_and_small_tables(spark):
    twice = sketches.edit_likeness(spark.createDataFrame([(1, "a b", 0, "e", 1)] * 2, SCHEMA)).collect()
    assert [r.near_next for r in twice] == [1.0, 1.0]
    alone = sketches.edit_likeness(spark.createDataFrame([(1, "a b c d", 0, "e", 1)], SCHEMA)).collect()
    assert alone[0].edited_sha256 == hashlib.sha256(b"a b a b").hexdigest()
    assert sketches.edit_likeness(spark.createDataFrame([], SCHEMA)).count() == 0


def test_estimates_of_unequal_texts_and_merging():
    rng = random.Random(4)
    long, short = _text(rng, 60_000), _text(rng, 3_000)
    both, a, b, part = sketches.sketches(pa.array([f"{long} {short}", long, short, " ".join(long.split()[:6_000])]))
    assert abs(sketches.likeness(a, part) - 1) < 0.01
    assert sketches.likeness(a, b) < 0.01
    joined = sketches.merged(a, b)
    # Only the four shingles across the seam can be missing.
    assert 0 <= len(both[0]) - len(joined[0]) <= 4
    assert sketches.likeness(both, joined) == 1.0
    again = sketches.from_fingerprint(sketches.packed(joined).hex())
    assert again[0].tolist() == joined[0].tolist() and again[1] == joined[1]
