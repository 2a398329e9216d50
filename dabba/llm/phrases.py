"""Phrases of two to five words that occur more often than their parts suggest, per language.

Texts are lower-cased (A-Z), cut into pieces at punctuation and line ends, and into words at spaces.
A phrase's count is the number of places in all pieces where it starts; overlaps count.

1. Words are counted, then pairs of neighbouring frequent words. What is frequent is told to the next
   pass over the texts by a bitmap of fixed size: a false hit only costs work.
2. Every place where a frequent pair starts gives a suffix: its next five words, cut before the first
   infrequent pair. Equal suffixes are summed up, then dealt to tasks by ranges of their leading
   words, so a leading word or pair of any frequency is spread over as many tasks as it needs.
3. Each task sorts pointers to its suffixes by a multikey quicksort that splits them in three by one
   word at a time. The pointers equal in a word form a partition whose weight is a phrase's count; a
   partition that weighs less than the wanted count is abandoned. Only the phrases at both ends of a
   range can go on in the next task; they are always reported, and parts are summed up.

Null texts hold no words; a null language counts as ``und``. Texts of any length are read whole, equal
rows count each time, and an empty table gives no phrases. Words are told apart by 64-bit hashes. Other
columns are not read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dabba.llm.storage import stored
from dabba.llm.words import mix, span_hashes, text_bytes

MIN_COUNT = 100
LONGEST = 5
TOP = 2000
NO_LANGUAGE = "und"
BITS = 2**26
SUFFIXES_PER_TASK = 1_000_000
_ROWS = 2048
_SPREAD = 64

_BREAKS = np.zeros(256, bool)
_BREAKS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_OUTSIDE = _BREAKS.copy()
_OUTSIDE[[0x20, 0x09]] = True
_WORDS = [f"w{i}" for i in range(LONGEST)]


class _Words:
    """The words of a batch of texts: hash, language included, piece, and place in the bytes."""

    def __init__(self, langs: pa.Array, texts: pa.Array):
        self.raw, ends = text_bytes(texts)
        inside = np.zeros(len(self.raw) + 2, np.int8)
        inside[1:-1] = ~_OUTSIDE[self.raw]
        turns = np.diff(inside)
        turns_at_end = ends[1:-1]
        # Two texts that touch inside a word are still two texts.
        joined = turns_at_end[(turns_at_end > 0) & (turns_at_end < len(self.raw))]
        joined = np.unique(joined[(inside[joined] == 1) & (inside[joined + 1] == 1)])
        self.starts = np.sort(np.concatenate([np.flatnonzero(turns == 1), joined]))
        self.stops = np.sort(np.concatenate([np.flatnonzero(turns == -1), joined]))
        text = np.searchsorted(ends, self.starts, "right") - 1
        self.piece = np.concatenate([[0], np.cumsum(_BREAKS[self.raw])])[self.starts] + text
        codes = langs.dictionary_encode()
        names = [int.from_bytes(blake2b(name.encode(), digest_size=8).digest()) for name in codes.dictionary.to_pylist()]
        self.lang = codes.indices.to_numpy()[text]
        self.langs = codes.dictionary
        salt = np.array(names, np.uint64)[self.lang]
        self.keys = mix(span_hashes(self.raw, self.starts, self.stops, lower=True) ^ salt) | np.uint64(1)

    def pairs(self, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of neighbours in one piece that are both frequent, and where each pair starts."""
        known = _holds(frequent, self.keys)
        at = np.flatnonzero((self.piece[1:] == self.piece[:-1]) & known[1:] & known[:-1])
        return mix(self.keys[at] * np.uint64(3) + self.keys[at + 1]), at


def _bitmap(rows: DataFrame, key: str) -> np.ndarray:
    """A bitmap of ``BITS`` bits over the hashes in ``key``: at most 8 MB reach the driver."""
    slot = F.col(key).bitwiseAND(F.lit(BITS - 1))
    pieces = rows.groupBy(F.shiftright(slot, 15).alias("piece")).agg(
        F.bitmap_construct_agg(slot.bitwiseAND(F.lit(2**15 - 1))).alias("bits")
    )
    bits = np.zeros((BITS // 2**15, 2**12), np.uint8)
    for row in pieces.collect():
        bits[row["piece"]] = np.frombuffer(row["bits"], np.uint8)
    return bits.ravel()


def _holds(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    slot = keys & np.uint64(BITS - 1)
    return (bitmap[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _over_words(docs: DataFrame, found: Callable[[_Words], list], schema: str) -> DataFrame:
    """``found`` applied to the words of every batch of ``docs`` (lang, text); it returns columns."""
    names = [field.split()[0] for field in schema.split(", ")]

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            for at in range(0, batch.num_rows, _ROWS):
                part = batch.slice(at, _ROWS)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in found(_Words(part.column(0), part.column(1)))], names)

    return docs.mapInArrow(batches, schema)


def _count_words(words: _Words) -> list:
    keys, first, n = np.unique(words.keys, return_index=True, return_counts=True)
    raw = words.raw.tobytes().lower()
    texts = [raw[a:b].decode() for a, b in zip(words.starts[first].tolist(), words.stops[first].tolist())]
    # A row without a word carries the number of all words of a language.
    totals = np.bincount(words.lang, minlength=len(words.langs)).astype(np.int64)
    every = np.arange(len(words.langs))
    langs = words.langs.take(pa.array(np.concatenate([words.lang[first], every])))
    return [langs, texts + [""] * len(every), np.concatenate([keys.view(np.int64), every * 0]), np.concatenate([n, totals])]


def _suffixes(words: _Words, frequent: np.ndarray, pairs: np.ndarray) -> list:
    """Distinct suffixes (their words, 0 after the end) that start with a frequent pair, and their numbers."""
    hashes, at = words.pairs(frequent)
    at = at[_holds(pairs, hashes)]
    goes_on = np.zeros(len(words.keys) + LONGEST, bool)
    goes_on[at] = True
    rows = np.zeros((LONGEST, len(at)), np.uint64)
    rows[0] = words.keys[at]
    inside = np.ones(len(at), bool)
    whole = mix(rows[0])
    for i in range(1, LONGEST):
        inside &= goes_on[at + i - 1]
        rows[i, inside] = words.keys[at[inside] + i]
        whole = mix(whole * np.uint64(3) + rows[i])
    order = np.argsort(whole)
    rows = rows[:, order]
    new = np.ones(len(at), bool)
    new[1:] = (rows[:, 1:] != rows[:, :-1]).any(axis=0)
    first = np.flatnonzero(new)
    return [*rows[:, first].view(np.int64), np.diff(np.append(first, len(at)))]


def frequent_prefixes(words: np.ndarray, counts: np.ndarray, min_count: int) -> list[tuple[int, int, int]]:
    """(row, length, count) for each run of two or more leading words in columns of ``words``.

    Left out are those counted less than ``min_count`` that neither the least nor the greatest column
    starts with.
    """
    weights = counts.copy()
    for pick in (np.min, np.max):
        edge = np.arange(words.shape[1])
        for row in words:
            edge = edge[row[edge] == pick(row[edge])] if len(edge) else edge
        weights[edge] += min_count  # partitions with an end of the range are never abandoned
    found, work = [], [(np.arange(words.shape[1]), 0)]
    while work:
        rows, depth = work.pop()
        if weights[rows].sum() < min_count:
            continue
        keys = words[depth][rows]
        pivot = sorted((keys[0], keys[len(keys) // 2], keys[-1]))[1]
        work += [(rows[keys < pivot], depth), (rows[keys > pivot], depth)]
        equal = rows[keys == pivot]
        if pivot == 0 or weights[equal].sum() < min_count:
            continue
        if depth > 0:
            found.append((int(equal[0]), depth + 1, int(counts[equal].sum())))
        if depth + 1 < len(words):
            work.append((equal, depth + 1))
    return found


def _sorted_counts(min_count: int):
    schema = pa.schema([(name, pa.int64()) for name in [*_WORDS, "n"]])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches, schema)
        if table.num_rows == 0:
            return
        *words, counts = [column.to_numpy() for column in table.columns]
        words = np.stack(words)
        found = frequent_prefixes(words, counts, min_count)
        phrases = [words[:length, row] for row, length, _ in found]
        yield pa.RecordBatch.from_arrays(
            [pa.array(phrases, pa.list_(pa.int64())), pa.array([n for *_, n in found], pa.int64())], ["phrase", "n"]
        )

    return count


def _phrase_counts(docs: DataFrame, frequent: DataFrame, min_count: int) -> DataFrame:
    """(phrase, n): word keys and count of every phrase that occurs at least ``min_count`` times."""
    context = docs.sparkSession.sparkContext
    words = context.broadcast(_bitmap(frequent, "key"))

    def count_pairs(batch: _Words) -> list:
        pairs, n = np.unique(batch.pairs(words.value)[0], return_counts=True)
        return [pairs.view(np.int64), n]

    pairs = _over_words(docs, count_pairs, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    pairs = context.broadcast(_bitmap(pairs.where(F.col("n") >= min_count), "pair"))
    schema = ", ".join(f"{w} long" for w in [*_WORDS, "n"])
    suffixes = _over_words(docs, lambda batch: _suffixes(batch, words.value, pairs.value), schema)
    suffixes = stored(suffixes.groupBy(*_WORDS).agg(F.sum("n").alias("n")))
    tasks = suffixes.count() // SUFFIXES_PER_TASK + 1
    parts = suffixes.repartitionByRange(tasks, *_WORDS).mapInArrow(_sorted_counts(min_count), "phrase array<long>, n long")
    return parts.groupBy("phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _exact(column: str) -> Column:
    return F.col(column).cast("decimal(38,0)")


def _weakest_cuts(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """``phrases`` with ``cut`` (score, k, l, r), the cut with the least score, the earliest of equals."""
    cuts = phrases.select("phrase", "lang", "a", "total", F.explode(F.sequence(F.lit(1), F.size("phrase") - 1)).alias("k"))
    size = F.size("phrase")
    left = cuts.select(
        "*", F.slice("phrase", F.lit(1), F.col("k")).alias("left"), F.slice("phrase", F.col("k") + 1, size - F.col("k")).alias("right")
    )
    both = left.join(counts.select(F.col("phrase").alias("left"), F.col("n").alias("l")), "left").join(
        counts.select(F.col("phrase").alias("right"), F.col("n").alias("r")), "right"
    )
    exact = both.withColumn("above", F.lit(1000) * _exact("a") * _exact("total")).withColumn("below", _exact("l") * _exact("r"))
    scored = exact.withColumn("score", F.expr("above div below"))
    return scored.groupBy("phrase", "lang", "a", "total").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))


def _first_of_each(rows: DataFrame, order: list[Column], top: int) -> DataFrame:
    """The first ``top`` rows of each language and their ``rank``; no task sees more than it must."""
    spread = F.pmod(F.xxhash64("phrase"), F.lit(_SPREAD))
    best = rows.withColumn("rank", F.row_number().over(Window.partitionBy("lang", spread).orderBy(*order)))
    best = best.where(F.col("rank") <= top)
    return best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)


def collocations(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", min_count: int = MIN_COUNT, top: int = TOP
) -> DataFrame:
    """The phrases of each language that hold together best.

    A phrase cut in two scores ``floor(1000 * a * n / (l * r))``: its own count, the language's words
    and the counts of both parts. Its weakest cut counts. Phrases that only ever occur inside one longer
    phrase are left out. Rows: lang, rank, phrase, a, l, r, n, score, the first ``top`` of each language by
    score, count and phrase.
    """
    read = docs.select(
        F.coalesce(F.col(lang_col), F.lit(NO_LANGUAGE)).alias("lang"), F.coalesce(F.col(text_col), F.lit("")).alias("text")
    )
    words = _over_words(read, _count_words, "lang string, word string, key long, n long")
    words = words.groupBy("lang", "word", "key").agg(F.sum("n").alias("n"))
    words = stored(words.where((F.col("n") >= min_count) | (F.col("word") == "")))
    frequent, totals = words.where("word <> ''"), words.where("word = ''").select("lang", F.col("n").alias("total"))
    phrases = stored(_phrase_counts(read, frequent, min_count))
    counts = phrases.union(frequent.select(F.array("key"), "n"))

    longer = phrases.where(F.size("phrase") > 2)
    inner = F.array(F.slice("phrase", F.lit(1), F.size("phrase") - 1), F.slice("phrase", F.lit(2), F.size("phrase") - 1))
    inside = longer.select(F.explode(inner).alias("phrase"), "n").distinct()
    free = phrases.join(inside, ["phrase", "n"], "left_anti").withColumnRenamed("n", "a")

    spelled = free.select("phrase", "a", F.posexplode("phrase").alias("at", "key")).join(frequent.select("key", "lang", "word"), "key")
    spelled = spelled.groupBy("phrase", "a", "lang").agg(F.array_sort(F.collect_list(F.struct("at", "word"))).alias("words"))
    scored = _weakest_cuts(free.join(spelled.select("phrase", "lang"), "phrase").join(totals, "lang"), counts)
    scored = scored.join(spelled.select("phrase", F.array_join(F.col("words")["word"], " ").alias("text")), "phrase")
    flat = scored.select("lang", F.col("text").alias("phrase"), "a", "cut.l", "cut.r", F.col("total").alias("n"), "cut.score")
    first = _first_of_each(flat, [F.desc("score"), F.desc("a"), F.asc("phrase")], top)
    return first.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
