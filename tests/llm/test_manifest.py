"""The hash tree against a plain build with hashlib, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import Counter
from zlib import crc32

from pyspark.sql import functions as F

from dabba.llm import merkle, queries

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, position string, row long"


def _hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _leaf(*values) -> str:
    return _hash("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def _levels(nodes: list[str]) -> list[list[str]]:
    levels = [nodes]
    while len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([_hash("".join(below[i : i + 16])) for i in range(0, len(below), 16)])
    return levels


def _climb(levels: list[list[str]], at: int, digest: str) -> tuple[list[str], str]:
    """Siblings on the way up, and the top that results if the node ``at`` has ``digest``."""
    siblings = []
    for level in levels[:-1]:
        first = at // 16 * 16
        run = level[first : first + 16]
        siblings += run[: at - first] + run[at - first + 1 :]
        digest = _hash("".join(run[: at - first] + [digest] + run[at - first + 1 :]))
        at //= 16
    return siblings, digest


def _rows() -> list[tuple]:
    rng = random.Random(3)
    sources = ["big"] * 300 + ["é"] * 17 + [None] * 16 + ["one", ""]
    rows = [(i, rng.choice(["Text A", "", None, "ÄB c"]), None, source, i % 3 or None, "p", 1) for i, source in enumerate(sources)]
    return rows + [(None, "x" * 200_000, "en", "big", 1, "p", 1)] * 2


def test_leaves_prove_the_root_and_changes_show(spark):
    rows = _rows()
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("leaf", merkle.leaf_digest("doc_id", "text", "source"))
    proven = merkle.with_proofs(*merkle.build(docs, "source", ["doc_id"], "leaf"))
    changed = F.sha2(F.lit("changed"), 256)
    got = proven.select(
        "row.*", "digest", "subroot", "root", merkle.siblings(F.col("path")).alias("siblings"),
        merkle.folded_root(F.col("digest"), F.col("path")).alias("same"), merkle.folded_root(changed, F.col("path")).alias("other"),
    ).collect()

    groups: dict = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        groups.setdefault(row[3], []).append(_leaf(row[0], row[1], row[3]))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {name: _levels(groups[name]) for name in names}
    top = _levels([trees[name][-1][0] for name in names])
    expected = Counter()
    for g, name in enumerate(names):
        for i, leaf in enumerate(groups[name]):
            inner, subroot = _climb(trees[name], i, _hash("changed"))
            outer, other = _climb(top, g, subroot)
            expected[leaf, trees[name][-1][0], top[-1][0], "".join(inner + outer), top[-1][0], other] += 1
    assert Counter((r.digest, r.subroot, r.root, r.siblings, r.same, r.other) for r in got) == expected
    assert Counter((r.doc_id, r.position, r.row) for r in got) == Counter((r[0], r[5], r[6]) for r in rows)


def test_an_empty_table_has_no_leaves(spark):
    docs = spark.createDataFrame([], SCHEMA).withColumn("leaf", merkle.leaf_digest("doc_id"))
    assert merkle.with_proofs(*merkle.build(docs, "source", ["doc_id"], "leaf")).count() == 0


def test_only_documents_with_changed_letters_fail(spark, scratch):
    spark.createDataFrame(_rows()[:-2], SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    told = {r.doc_id: r for r in queries.dataset_manifest(spark, scratch).collect()}
    for doc_id, text, lang, source, n_chars, *_ in _rows()[:-2]:
        row = told[doc_id]
        assert row.leaf == _leaf(doc_id, source, lang, n_chars, text)
        tampered = crc32(str(doc_id).encode()) % 5 == 0 and text in ("Text A", "ÄB c")
        assert row.verified != tampered
