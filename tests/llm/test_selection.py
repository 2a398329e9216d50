"""Quality selection, rules, mixing and sharding on small texts made up for the tests."""

from __future__ import annotations

import itertools
import math
import os
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from dabba.llm import mixing, outliers, packing, resampling, sharding

SCHEMA = "doc_id long, text string, lang string, source string"


def _docs(spark, n=300):
    rng = random.Random(3)
    words = [f"word{i}" for i in range(200)]
    rows = [(i, " ".join(rng.choices(words, k=rng.randint(60, 200))), "en", f"s{i % 4}") for i in range(n)]
    junk = [(1000 + i, " ".join(w + "&&&" for w in rng.choices(words, k=100)), "en", "s1") for i in range(20)]
    odd = [(2000, None, None, None), (2001, "", "en", None), (None, "a b", "en", "s1"), (5, rows[5][1], "en", "s1")]
    return spark.createDataFrame(rows + junk + odd, SCHEMA)


def test_resampling_separates_held_out_texts(spark):
    docs = _docs(spark)
    good = docs.where("doc_id < 300 and doc_id % 2 = 0").select("doc_id")
    kept = {r.doc_id: r.kept for r in resampling.resample(docs, good).select("doc_id", "kept").collect()}
    held_out = [kept[i] for i in range(1, 300, 2)]
    assert sum(held_out) / len(held_out) > 0.95
    assert not any(kept[1000 + i] for i in range(20))
    assert resampling.resample(docs.limit(0), good).count() == 0


def test_outliers_and_statistics(spark):
    counted = outliers.text_statistics(_docs(spark))
    one = outliers.text_statistics(
        spark.createDataFrame([(1, "a b c a b c\nx #\nx #\n \n", "en", "s")], SCHEMA)
    ).first()
    assert (one.n_words, one.word_chars, one.n_symbols, one.n_dup_lines, one.n_repeat_words) == (10, 10, 2, 1, 6)
    measured = outliers.distances(outliers.statistic_vector(counted)).collect()
    assert len(measured) == 324
    assert all(r.distance > outliers.CUTOFF for r in measured if 1000 <= (r.doc_id or 0) < 2000)
    assert all(r.distance < outliers.CUTOFF for r in measured if r.doc_id is not None and r.doc_id < 300)


def test_mix_meets_targets_and_never_takes_a_word_three_times(spark):
    docs = _docs(spark)
    taken = mixing.taken_words(docs, block_words=64)
    rows = taken.collect()
    assert len(rows) == docs.count() and all(r.taken <= 2 * r["size"] for r in rows)
    for source in taken.groupBy("source_size", "target").agg(F.sum("taken").alias("taken")).collect():
        assert abs(source.taken - source.target) <= 128
    assert sorted(map(str, rows)) == sorted(map(str, mixing.taken_words(docs.repartition(7), block_words=64).collect()))
    texts = mixing.mixed_documents(docs, block_words=64)
    assert texts.columns == docs.columns
    words = texts.select(F.sum(mixing.word_count(F.col("text")))).first()[0]
    # Whole documents come within a few of them of what the blocks take.
    assert abs(words - sum(r.taken for r in rows)) <= 0.02 * words


def test_shards_hold_the_drawn_blocks_in_gapless_places(spark):
    sizes = spark.createDataFrame([("a", 64 * 500), ("b", 64 * 90), (None, 64 * 40 + 1)], "source string, source_size long")
    counts = mixing.draw_counts(mixing.source_targets(sizes), 64, 5)
    drawn = {(r.source, r.shard): r["count"] for r in counts.collect()}
    slots = mixing.fill_shards(counts).collect()
    assert Counter((r.source, r.shard) for r in slots) == drawn
    for shard in range(5):
        assert sorted(r.place for r in slots if r.shard == shard) == list(range(sum(r.shard == shard for r in slots)))
    # No block comes twice in one pass over its source, and all come before the next pass starts.
    assert len({(r.source, r.turn, r.block) for r in slots}) == len(slots)
    for source, blocks in (("a", 500), ("b", 90), (None, 41)):
        of_source = [r for r in slots if r.source == source]
        assert sum(r.turn == 0 for r in of_source) == min(blocks, len(of_source))


def test_core_has_the_least_determinant_of_any_three_quarters(spark):
    # One group of 12 points in the plane of two statistics, three of them far off.
    rng = random.Random(4)
    points = [(rng.gauss(0, 1), rng.gauss(0, 1)) for _ in range(9)] + [(30.0, 28.0), (31.0, 33.0), (29.0, 30.0)]
    rows = [("", "", x, y, 0.0, 0.0, 0.0) for x, y in points]
    vectors = spark.createDataFrame(rows, ["_lang", "_source", *outliers.VECTOR])

    def log_det(subset):
        chosen = vectors.sparkSession.createDataFrame([rows[i] for i in subset], vectors.schema)
        return outliers._estimate(chosen.withColumn("_start", F.lit(0)), outliers.CORE_SHRINKS).first().log_det

    found = outliers.core_estimates(vectors).first()
    values = np.array(points)
    spread = [math.log(outliers.FLOORS[v] ** 2) for v in outliers.VECTOR[2:]]

    def brute(subset):
        cov = np.cov(values[list(subset)].T, bias=True) * outliers.CORE_SHRINKS
        cov += np.diag([outliers.FLOORS[v] ** 2 for v in outliers.VECTOR[:2]])
        return math.log(np.linalg.det(cov)) + sum(spread)

    least = min(itertools.combinations(range(12), 9), key=brute)
    assert math.isclose(log_det(least), brute(least), rel_tol=1e-9)
    assert math.isclose(found.log_det, brute(least), rel_tol=1e-6)


def test_a_page_of_one_repeated_line_is_an_outlier(spark):
    rng = random.Random(6)
    words = [f"word{i}" for i in range(300)]
    rows = [(i, "\n".join(" ".join(rng.choices(words, k=9)) for _ in range(12)), "en", "s") for i in range(200)]
    third = rows[0][1] + "\n" + "\n".join([rows[0][1].split("\n")[0]] * 6)
    repeated = "\n".join(" ".join(rng.choices(words, k=9)) + "\nmenu" * 14 for _ in range(5))
    docs = spark.createDataFrame([*rows, (900, third, "en", "s"), (901, repeated, "en", "s")], SCHEMA)
    far = outliers.distances(outliers.statistic_vector(outliers.text_statistics(docs)))
    assert {r.doc_id for r in far.where(F.col("distance") > outliers.CUTOFF).collect()} == {901}


def test_a_full_pass_over_a_source_gives_whole_documents(spark):
    texts = [" ".join(f"w{i}x{j}" for j in range(50 + 90 * i)) for i in range(12)]
    docs = spark.createDataFrame([(i, t, "en", "s") for i, t in enumerate(texts)], SCHEMA)
    mixed = mixing.mixed_documents(docs, block_words=64, share=2.0)
    assert sorted(r.text for r in mixed.collect()) == sorted(texts * 2)


def test_a_new_region_takes_rows_only_into_its_shard(spark):
    keys = spark.range(4000)
    tree = sharding.even_tree(24)
    both = sharding.assign_shards(sharding.assign_shards(keys, "id", tree), "id", sharding.with_new_region(tree, 24), "grown")
    rows = both.collect()
    assert {r.grown for r in rows if r.grown != r.shard} == {24}
    assert all(100 < sum(r.shard == s for r in rows) < 240 for s in range(24))
    slots = sharding.number_slots(both, ["id"]).collect()
    for s in range(24):
        assert sorted(r.slot for r in slots if r.shard == s) == list(range(sum(r.shard == s for r in rows)))


def test_weight_changes_move_keys_only_at_the_changed_subtree(spark):
    tree = [("a", [("r", [(0, 1.0), (1, 1.0)])]), ("b", [("q", [(2, 2.0)])])]
    lighter = [("a", [("r", [(0, 1.0), (1, 0.0)])]), ("b", [("q", [(2, 2.0)])])]
    rows = sharding.assign_shards(sharding.assign_shards(spark.range(2000), "id", tree), "id", lighter, "after").collect()
    assert all(r.after == 2 for r in rows if r.shard == 2)
    assert all(r.after != 1 for r in rows)


def test_packing_plan_places_every_piece_once():
    rng = random.Random(2)
    for _ in range(30):
        counts = {rng.randint(1, 64): rng.randint(1, 40) for _ in range(rng.randint(1, 30))}
        plan, used = packing.plan_sequences(counts, 64)
        fill = {}
        for length, n in counts.items():
            rows = [r for r in plan.tolist() if r[0] == length]
            for number in range(n):
                _, first, sequence, each, offset = [r for r in rows if r[1] <= number][-1]
                turn = number - first
                fill.setdefault(sequence + turn // each, []).append((offset + turn % each * length, length))
        assert len(fill) == used
        for pieces in fill.values():
            end = 0
            for offset, length in sorted(pieces):
                assert offset == end
                end += length
            assert end <= 64


def test_packed_documents_return_their_tokens(spark):
    from tokenizers import Tokenizer

    docs = spark.createDataFrame([(1, "Hello, World!! don't"), (2, None), (2, None), (3, "a\x1fb " * 30), (None, "x")], "doc_id long, text string")
    rows = packing.pack_documents(docs, capacity=16).collect()
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for doc, text in ((1, "Hello, World!! don't"), (3, "a\x1fb " * 30), (None, "x")):
        ids = [i for r in sorted((r for r in rows if r.doc_id == doc), key=lambda r: r.start) for i in r.ids]
        assert ids == plain.encode(text, add_special_tokens=False).ids + [packing.END_TOKEN]
    assert sum(r.doc_id == 2 for r in rows) == 2
    places = {(r.sequence_id, r.offset + i) for r in rows for i in range(r.length)}
    assert len(places) == sum(r.length for r in rows)


def test_word_lookup_equals_the_tokenizer_on_whole_texts():
    import pyarrow as pa

    words = packing.WordTokens(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = [
        "Don't stop...  it's 12,5! (yes)", None, "", " ", "J\u030c j\u030c \u0130 =\u0338 \u03a3\u03a3.", ".x. x.' x'. 'tis '",
        "a.\tb\u00a0c\x1cd \x00", "B", "foo_bar __x__ <b>x</b> 3.14%", "\u4e2d\u6587\u3002 hi\U0001f600!", "A." * 3000,
    ]
    for batch in (texts, texts + ["a<|endoftext|>b <|ENDOFTEXT|> x|>"], texts[::-1]):
        ids, starts = words.encode(pa.array(batch, pa.string()))
        for text, first, past in zip(batch, starts, starts[1:]):
            assert ids[first:past].tolist() == words._tokenizer.encode(text or "", add_special_tokens=False).ids


def test_tokens_leave_a_task_in_portions():
    import pyarrow as pa

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["some words " * 20_000, None, "", *["a few more words " * 2_000] * 60, "some words " * 200_000]
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), pa.array(texts, pa.string())], ["doc_id", "text"])
    parts = list(packing._cut(path, 2048, True)(iter([batch])))
    assert len(parts) > 3 and [i for p in parts for i in dict.fromkeys(p["id"].to_pylist())] == list(range(len(texts)))
    sizes = {i: len((t or "").encode()) for i, t in enumerate(texts)}
    for part in parts:
        held = set(part["id"].to_pylist())
        assert len(held) == 1 or sum(sizes[i] for i in held) <= packing.PORTION_BYTES
        assert [len(ids) for ids in part["ids"].to_pylist()] == part["length"].to_pylist()
