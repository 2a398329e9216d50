"""Exact and near duplicates against brute force, on small texts made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

from dabba.llm import exact_dedup, minhash

SCHEMA = "doc_id long, text string, lang string, text_key string, id string"


def _docs(spark, rows):
    return spark.createDataFrame([(i, t, None, "k", "c") for i, t in rows], SCHEMA)


ODD = [(1, "a b c"), (2, "a b c"), (2, "a b c"), (3, ""), (4, None), (None, "x y"), (None, "x y"), (5, "a b d"), (6, " a b c"), (7, "z" * 300_000)]


def test_exact_groups_match_brute_force(spark):
    got = exact_dedup.mark_duplicates(_docs(spark, ODD)).collect()
    assert len(got) == len(ODD)
    sizes = Counter(t or "" for _, t in ODD)
    assert Counter(r.group_size for r in got) == Counter(sizes[t or ""] for _, t in ODD)
    assert sum(r.kept for r in got) == len(sizes)
    assert {r.keep_id for r in got if r.doc_id in (1, 2)} == {2}
    assert {r.keep_id for r in got if r.doc_id in (3, 4)} == {4}


def test_exact_drop_keeps_one_row_and_all_columns(spark):
    docs = _docs(spark, ODD)
    kept = exact_dedup.drop_duplicates(docs)
    assert kept.columns == docs.columns
    assert Counter(r.text or "" for r in kept.collect()) == Counter({t or "" for _, t in ODD})
    assert exact_dedup.drop_duplicates(docs.limit(0)).count() == 0


def _shingles(text, size):
    words = (text or "").lower().split()
    if len(words) < size:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)}


def _components(rows, size):
    sets = [_shingles(t, size) for _, t in rows]
    pairs = [
        (a, b) for a, x in enumerate(sets) for b, y in enumerate(sets[:a]) if x and y and 100 * len(x & y) >= 80 * len(x | y)
    ]
    least, before = [i for i, _ in rows], None
    while least != before:
        before = list(least)
        for a, b in pairs:
            least[a] = least[b] = min(least[a], least[b])
    return {i: c for (i, _), c in zip(rows, least)}


def test_near_groups_match_brute_force(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    rows = [(1, ""), (2, None), (3, "one two"), (4, "One TWO"), (5, "one")]
    for group in range(8):
        base = rng.choices(words, k=60)
        for copy in range(5):
            edited = list(base)
            for _ in range(copy // 2):
                edited[rng.randrange(60)] = f"edit{group}-{copy}"
            rows.append((10 + group * 10 + copy, " ".join(edited)))
    got = minhash.near_duplicates(_docs(spark, rows), shingle=4).collect()
    assert {r.doc_id: r.component_id for r in got} == _components(rows, 4)
    assert {r.doc_id: r.n_shingles for r in got} == {i: len(_shingles(t, 4)) for i, t in rows}


def test_near_groups_around_a_common_text_match_brute_force(spark):
    """Hundreds of copies a little above or below the limit, some sharing edits, some cut short."""
    rng = random.Random(8)
    base = [f"w{i}" for i in range(120)]
    second = base[:20] + [f"v{i}" for i in range(9)] + base[29:]
    rows = [(i, " ".join(base)) for i in range(5)]
    for i in range(5, 300):
        text = list(rng.choice([base, base, second]))
        for _ in range(rng.randrange(5)):
            at, length = rng.randrange(len(text)), rng.randrange(1, 4)
            text[at : at + length] = rng.choice([[], [f"e{i}"], ["same edit"], [f"e{i}", f"f{i}"]])
        rows.append((i, " ".join(text[: rng.choice([200, 200, 105, 100])])))
    got = minhash.near_duplicates(_docs(spark, rows), shingle=4).collect()
    expected = _components(rows, 4)
    assert {r.doc_id: r.component_id for r in got} == expected
    assert len(set(expected.values())) > 20


def test_near_drop_keeps_one_of_each_group(spark):
    text = " ".join(f"w{i}" for i in range(40))
    rows = [(3, text), (3, text), (2, text + " end"), (None, text), (8, None), (9, None), (7, "other words")]
    docs = _docs(spark, rows)
    kept = minhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 7, 8, 9]
    assert minhash.drop_near_duplicates(docs.limit(0)).count() == 0


def test_copies_with_edits_of_their_own_are_not_compared_in_pairs(spark, monkeypatch):
    # One text and copies of it that each change other words: nearer to the text than to each other.
    rng = random.Random(3)
    text = [f"w{i}" for i in range(150)]
    rows = [(0, " ".join(text))]
    for i in range(1, 81):
        copy = list(text)
        for at in rng.sample(range(5, 145), 1 + i % 3):
            copy[at] = f"edit{i}x{at}"
        rows.append((i, " ".join(copy)))
    compared = []
    whole = minhash._differences

    def counting(pairs, *rest):
        compared.append(pairs.count())
        return whole(pairs, *rest)

    monkeypatch.setattr(minhash, "_differences", counting)
    got = {r.doc_id: r.component_id for r in minhash.near_duplicates(_docs(spark, rows)).collect()}
    assert got == _components(rows, minhash.SHINGLE_WORDS)
    assert sum(compared) <= 2 * len(rows)
