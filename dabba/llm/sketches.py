"""Fingerprints of texts by threshold-scaled sketches of their word shingles.

A text's sketch keeps the hash of every shingle (``SHINGLE_WORDS`` neighbouring words, A-Z lower-cased)
that lies below a fixed fraction of the hash range, so it grows with the text and two sketches can be
compared however unequal their texts are. A text with fewer words is one shingle. Texts too short to
leave enough hashes below the fraction also keep their ``LEAST`` smallest hashes.

Each sketch is complete up to a limit: the fraction, or its greatest hash if that is higher, or the whole
range if it holds every hash. Two sketches are compared below the lower of their limits. The sketch of
two texts joined is made from their sketches alone, by ``merged``.

A fingerprint is a sketch as hexadecimal text: ``01`` if it holds every hash, else ``00``, then eight
digits for each hash, ascending. Null texts and texts without words have the fingerprint ``01``. Texts
of any length are read whole; equal texts have equal fingerprints, and an empty table gives no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dabba.llm.storage import written
from dabba.llm.words import shingle_hashes, word_hashes

SHINGLE_WORDS = 5
FRACTION = 1 / 16
LEAST = 64
_RANGE = 2**32
_SCALED = int(FRACTION * _RANGE)
_ROWS = 512

Sketch = tuple[np.ndarray, bool]


def _retained(hashes: np.ndarray, every: bool) -> Sketch:
    """The sketch of distinct ascending ``hashes``; ``every`` tells whether they are all there are."""
    kept = hashes[: max(LEAST, int(np.searchsorted(hashes, _SCALED)))]
    return kept, every and len(kept) == len(hashes)


def sketches(texts: pa.Array) -> list[Sketch]:
    """The sketch of each text: its retained hashes, ascending, and whether they are all it has."""
    words, starts = word_hashes(texts, lower=True)
    runs = shingle_hashes(words, SHINGLE_WORDS) >> np.uint64(32)
    out = []
    for first, past in zip(starts[:-1].tolist(), starts[1:].tolist()):
        if past - first >= SHINGLE_WORDS:
            hashes = runs[first : past - SHINGLE_WORDS + 1]
        else:
            hashes = shingle_hashes(words[first:past], past - first) >> np.uint64(32) if past > first else words[:0]
        out.append(_retained(np.unique(hashes), True))
    return out


def merged(a: Sketch, b: Sketch) -> Sketch:
    """The sketch of all shingles of two texts."""
    limit = min(_limit(a), _limit(b))
    hashes = np.union1d(a[0], b[0])
    return _retained(hashes[hashes < limit], a[1] and b[1])


def _limit(sketch: Sketch) -> int:
    hashes, every = sketch
    return _RANGE if every else max(_SCALED, int(hashes[-1]) + 1)


def likeness(a: Sketch, b: Sketch) -> float:
    """Estimated share of the smaller text's shingles that the other one contains, from 0 to 1.

    Two texts without words are alike; a text with words and one without are not.
    """
    limit = min(_limit(a), _limit(b))
    left, right = a[0][: np.searchsorted(a[0], limit)], b[0][: np.searchsorted(b[0], limit)]
    fewer = min(len(left), len(right))
    if fewer == 0:
        return float(len(a[0]) == len(b[0]))
    return len(np.intersect1d(left, right, assume_unique=True)) / fewer


def packed(sketch: Sketch) -> bytes:
    hashes, every = sketch
    return bytes([every]) + hashes.astype(">u4").tobytes()


def from_fingerprint(fingerprint: str) -> Sketch:
    """The sketch that a fingerprint tells."""
    raw = bytes.fromhex(fingerprint)
    return np.frombuffer(raw[1:], ">u4").astype(np.uint64), raw[0] == 1


def edited_text(text: str, following: str) -> str:
    """``text`` with its second half replaced by the start of ``following``, as far as that goes."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


_RESULTS = {
    "n_chars": pa.int64(),
    "edited_sha256": pa.string(),
    "fingerprint": pa.binary(),
    "edited_fingerprint": pa.binary(),
    "near_edited": pa.float64(),
    "near_next": pa.float64(),
}
_TYPES = "n_chars long, edited_sha256 string, fingerprint binary, edited_fingerprint binary, near_edited double, near_next double"


def _compared(texts: list[str]) -> list[pa.Array]:
    """Results for all but the last of ``texts``, each edited with the text after it."""
    edited = [edited_text(a, b) for a, b in zip(texts, texts[1:])]
    own, other = sketches(pa.array(texts, pa.string())), sketches(pa.array(edited, pa.string()))
    columns = [
        [len(t) for t in texts[:-1]],
        [hashlib.sha256(t.encode()).hexdigest() for t in edited],
        [packed(s) for s in own[:-1]],
        [packed(s) for s in other],
        [likeness(a, b) for a, b in zip(own, other)],
        [likeness(a, b) for a, b in zip(own, own[1:])],
    ]
    return [pa.array(column, kind) for column, kind in zip(columns, _RESULTS.values())]


def _batch(ids: pa.Array, task: int | None, edge: str | None, texts: list, results: list[pa.Array]) -> pa.RecordBatch:
    n = len(ids)
    fixed = [ids, pa.array([task] * n, pa.int32()), pa.array([edge] * n, pa.string()), pa.array(texts, pa.string())]
    return pa.RecordBatch.from_arrays([*fixed, *results], ["id", "task", "edge", "text", *_RESULTS])


def _in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Results for a task's sorted rows but the last, and its first and last row for its neighbours."""
    task, nothing = TaskContext.get().partitionId(), [pa.nulls(1, kind) for kind in _RESULTS.values()]
    ids, texts = None, []
    for batch in batches:
        for at in range(0, batch.num_rows, _ROWS):
            part = batch.slice(at, _ROWS)
            texts += part.column(1).to_pylist()
            if ids is None:
                ids = part.column(0)
                yield _batch(ids[:1], task, "first", texts[:1], nothing)
            else:
                ids = pa.concat_arrays([ids, part.column(0)])
            yield _batch(ids[:-1], task, None, [None] * (len(ids) - 1), _compared(texts))
            ids, texts = ids[-1:], texts[-1:]
    if ids is not None:
        yield _batch(ids, task, "last", texts, nothing)


def _at_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Results for rows (id, text, next) that stand last in their task."""
    for batch in batches:
        for at in range(batch.num_rows):
            row = batch.slice(at, 1)
            texts = [row.column(1)[0].as_py(), row.column(2)[0].as_py()]
            yield _batch(row.column(0), None, None, [None], _compared(texts))


def edit_likeness(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of all texts and of an edited version of each, and how alike they are.

    Documents are taken by descending id; each one's second half is replaced by the start of the next
    document, and the last is followed by the first. Null ids come last; rows that repeat id and text
    follow each other. Columns: the id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next.

    Texts are shuffled once, by ranges of ids; tasks hand on only their first and last row.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    order = [F.desc_nulls_last("id"), F.xxhash64("text")]
    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, task int, edge string, text string, {_TYPES}"
    found = written(rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_in_order, schema))
    # One row for each task, so one task can sort them.
    tasks, every = found.where("edge = 'first'").select("task", F.col("text").alias("next")), Window.orderBy("task")
    first = F.first("next").over(every.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    follows = tasks.select("task", F.coalesce(F.lead("next").over(every), first).alias("next"))
    edges = found.where("edge = 'last'").select("task", "id", "text").join(follows, "task").select("id", "text", "next")
    results = found.where("edge is null").union(edges.mapInArrow(_at_edges, schema))
    prints = [F.lower(F.hex(c)).alias(c) for c in ("fingerprint", "edited_fingerprint")]
    return results.select(F.col("id").alias(id_col), "n_chars", "edited_sha256", *prints, "near_edited", "near_next")
