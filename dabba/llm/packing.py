"""Packing token sequences of fixed capacity, large documents first.

Lengths are whole numbers up to the capacity, so a corpus of any size has a bounded number of
different lengths. The plan is made on the number of pieces of each length alone; pieces, numbered
within their length, then look up their place in it.

Pieces above a third of the capacity are matched greedily, at most two to a sequence: the longest
with the longest partner that still fits. Smaller pieces, longest first, go to the fullest sequence
that has room for them, and open new sequences only when none has.

Only documents longer than the capacity are cut. A null text is an empty document and still has its
end token. An empty table gives an empty result; repeated rows are packed once each.
"""

from __future__ import annotations

import bisect
import os
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dabba.llm.numbering import running_start
from dabba.llm.storage import stored, written
from dabba.llm.words import span_hashes, text_bytes

CAPACITY = 2048
END_TOKEN = 0
CACHED_WORDS = 2_000_000
PORTION_BYTES = 2**20
# Byte classes: white space, letters and digits, punctuation that may end a word, and all else.
_CLASSES = np.array([
    0 if chr(b) in " \t\n\v\f\r" else 3 if b > 126 or b < 32 or chr(b) == "'" else 1 if chr(b).isalnum() else 2
    for b in range(256)
], np.uint8)


class WordTokens:
    """Token ids of texts under a lower-casing tokenizer that never joins characters across white space.

    Ids of a word do not depend on its neighbours, so each word is tokenized once and then looked up
    by the hash of its bytes. Punctuation that ends a word is a word of its own. Beyond
    ``CACHED_WORDS`` words, all are forgotten and learnt anew, which bounds the memory.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        # A special token between words keeps their ids apart when many are encoded as one text.
        special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values() if t.special]
        self._between = special[0]
        self._between_id = self._tokenizer.token_to_id(self._between)
        self._forget()

    def _forget(self) -> None:
        self._hashes = np.zeros(0, np.uint64)  # ascending
        self._starts, self._sizes = np.zeros(0, np.int64), np.zeros(0, np.int64)  # in ``_ids``
        self._ids = np.zeros(0, np.uint32)

    def _tokenize(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in one array, and the number of ids of each."""
        ids, sizes = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
        for at in range(0, len(words), 4096):
            part = words[at : at + 4096]
            if any("<|" in w for w in part):  # may hold special tokens itself
                each = [self._tokenizer.encode(w, add_special_tokens=False).ids for w in part]
                ids.extend(np.array(e, np.uint32) for e in each)
                sizes.append(np.array([len(e) for e in each], np.int64))
                continue
            # Short texts are tokenized fastest.
            lines = [self._between.join(part[i : i + 64]) + self._between for i in range(0, len(part), 64)]
            lines = self._tokenizer.encode_batch_fast(lines, add_special_tokens=False)
            coded = np.concatenate([np.array(line.ids, np.uint32) for line in lines])
            between = coded == self._between_id
            ids.append(coded[~between])
            sizes.append(np.diff(np.flatnonzero(between), prepend=-1) - 1)
        return np.concatenate(ids), np.concatenate(sizes)

    def _places(self, hashes: np.ndarray, word) -> np.ndarray:
        """Where different ``hashes`` stand among the known ones; ``word(i)`` gives the i-th as text."""
        if len(self._hashes) + len(hashes) > CACHED_WORDS:
            self._forget()
        at = np.searchsorted(self._hashes, hashes)
        new = np.append(self._hashes, np.uint64(0))[at] != hashes
        new |= at == len(self._hashes)
        if not new.any():
            return at
        ids, sizes = self._tokenize([word(i) for i in np.flatnonzero(new)])
        starts = len(self._ids) + np.cumsum(sizes) - sizes
        self._ids = np.concatenate([self._ids, ids])
        every = np.concatenate([self._hashes, hashes[new]])
        order = np.argsort(every, kind="stable")
        self._hashes = every[order]
        self._starts = np.concatenate([self._starts, starts])[order]
        self._sizes = np.concatenate([self._sizes, sizes])[order]
        return np.searchsorted(self._hashes, hashes)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and where each text's start; null texts have none."""
        raw, ends = text_bytes(texts)
        if len(raw) == 0:
            return np.zeros(0, np.uint32), np.zeros(len(ends), np.int64)
        special = bool(np.any((raw[:-1] == ord("<")) & (raw[1:] == ord("|"))))
        kind = _CLASSES[raw]
        # Runs of one class, cut at text ends too.
        cut = np.append(True, kind[1:] != kind[:-1])
        cut[ends[ends < len(raw)]] = True
        runs = np.flatnonzero(cut)
        of = np.concatenate([[0], kind[runs], [0]])
        text_start = np.append(np.isin(runs, ends), True)
        blank_before = (of[:-2] == 0) | text_start[:-1]
        blank_after = (of[2:] == 0) | text_start[1:]
        tail = (of[1:-1] == 2) & (of[:-2] == 1) & ~text_start[:-1] & blank_after & (not special)
        opens = (of[1:-1] != 0) & (blank_before | tail)
        closes = (of[1:-1] != 0) & (blank_after | np.append(tail[1:], False))
        starts, stops = runs[opens], np.append(runs[1:], len(raw))[closes]
        folded = raw
        if not special:
            # A capital before a non-ASCII byte stays: an accent may follow that joins with one case only.
            capital = (raw >= 65) & (raw <= 90) & (np.append(raw[1:], 0) < 128)
            folded = raw + capital * np.uint8(32)
        which, different = pd.factorize(span_hashes(folded, starts, stops))
        first = np.empty(len(different), np.int64)
        first[which[::-1]] = np.arange(len(which))[::-1]
        places = self._places(different, lambda i: raw[starts[first[i]] : stops[first[i]]].tobytes().decode())[which]
        sizes = self._sizes[places]
        upto = np.concatenate([[0], np.cumsum(sizes)])
        ids = self._ids[np.repeat(self._starts[places] - upto[:-1], sizes) + np.arange(upto[-1])]
        return ids, upto[np.searchsorted(starts, ends)]


_loaded: dict[str, WordTokens] = {}


def _tokens(path: str) -> WordTokens:
    if path not in _loaded:
        _loaded[path] = WordTokens(path)
    return _loaded[path]


def _portions(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Where to cut ``texts`` so that a portion holds at most ``PORTION_BYTES``, or one longer text."""
    upto = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    at, before = 0, 0
    while at < len(texts):
        past = max(at + 1, int(np.searchsorted(upto, before + PORTION_BYTES, "right")))
        yield at, past
        at, before = past, int(upto[past - 1])


def _cut(path: str, capacity: int, with_ids: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Pieces of batches of (id, text), given out portion by portion: no task holds the ids of a whole batch."""

    def pieces(keys: pa.Array, texts: pa.Array) -> pa.RecordBatch:
        coded, starts = _tokens(path).encode(texts)
        coded = np.insert(coded, starts[1:], END_TOKEN).astype("<u4")
        starts = (starts + np.arange(len(starts))).tolist()
        rows = []
        for text, (first, past) in enumerate(zip(starts, starts[1:])):
            for piece, start in enumerate(range(first, past, capacity)):
                part = coded[start : min(start + capacity, past)]
                rows.append((text, piece, start - first, len(part), zlib.crc32(part)))
        table = np.array(rows, np.int64).reshape(-1, 5)
        columns = [keys.take(pa.array(table[:, 0])), pa.array(table[:, 1], pa.int32()), *[pa.array(table[:, i]) for i in (2, 3, 4)]]
        names = ["id", "piece", "start", "length", "ids_crc32"]
        if with_ids:
            # The pieces follow each other without gaps.
            offsets = np.concatenate([[0], np.cumsum(table[:, 3])])
            columns.append(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(coded.view("<i4"))))
            names.append("ids")
        return pa.RecordBatch.from_arrays(columns, names)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, texts = batch.columns
            for at, past in _portions(texts):
                yield pieces(keys[at:past], texts[at:past])

    return cut


def tokenize_pieces(
    docs: DataFrame, tokenizer: str | None = None, id_col: str = "doc_id", text_col: str = "text",
    capacity: int = CAPACITY, with_ids: bool = True,
) -> DataFrame:
    """One row per piece: id, ``piece``, ``start``, ``length``, ``ids_crc32`` and, if wanted, ``ids``.

    ``tokenizer`` is the path of a tokenizer file that every executor can read; by default the
    lower-casing word tokenizer in the folder that ``TOKENIZER_DIR`` names.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, piece int, start long, length long, ids_crc32 long" + (", ids array<int>" if with_ids else "")
    return docs.select(id_col, text_col).mapInArrow(_cut(path, capacity, with_ids), schema).withColumnRenamed("id", id_col)


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> tuple[np.ndarray, int]:
    """Places for ``counts[length]`` pieces of each length, and the number of sequences used.

    A row (length, first, sequence, each, offset) places the pieces of a length numbered from
    ``first``: ``each`` at a time, side by side from ``offset`` on, in sequences from ``sequence``.
    """
    left = dict(counts)
    placed = dict.fromkeys(counts, 0)
    rows: list[tuple[int, int, int, int, int]] = []
    gaps: dict[int, list[tuple[int, int]]] = {}  # room left -> runs of sequences (first, number)
    rooms: list[int] = []  # the keys of ``gaps``, ascending
    opened = 0

    def put(length: int, sequence: int, sequences: int, each: int, offset: int) -> None:
        rows.append((length, placed[length], sequence, each, offset))
        placed[length] += sequences * each
        left[length] -= sequences * each

    def leave(room: int, sequence: int, sequences: int) -> None:
        if room not in gaps:
            gaps[room] = []
            bisect.insort(rooms, room)
        gaps[room].append((sequence, sequences))

    large = sorted(n for n in counts if 3 * n > capacity)
    for length in reversed(large):
        partners = large[: bisect.bisect_right(large, min(length, capacity - length))]
        while left[length]:
            while partners and not left[partners[-1]]:
                partners.pop()
            partner = partners[-1] if partners else None
            if partner == length and left[length] > 1:
                sequences, each, room = left[length] // 2, 2, capacity - 2 * length
            elif partner == length:
                partners.pop()
                continue
            else:
                sequences = min(left[length], left[partner]) if partner else left[length]
                each, room = 1, capacity - length - (partner or 0)
            put(length, opened, sequences, each, 0)
            if partner and partner != length:
                put(partner, opened, sequences, 1, length)
            leave(room, opened, sequences)
            opened += sequences

    for length in sorted((n for n in counts if 3 * n <= capacity), reverse=True):
        while left[length]:
            at = bisect.bisect_left(rooms, length)
            if at == len(rooms):
                each = min(capacity // length, left[length])
                leave(capacity, opened, left[length] // each)
                opened += left[length] // each
                continue
            room = rooms[at]
            first, sequences = gaps[room].pop()
            each = min(room // length, left[length])
            used = min(sequences, left[length] // each)
            if used < sequences:
                gaps[room].append((first + used, sequences - used))
            put(length, first, used, each, capacity - room)
            if not gaps[room]:
                del gaps[room]
                rooms.pop(at)
            leave(room - each * length, first, used)
    return np.array(sorted(rows), np.int64).reshape(-1, 5), opened


def _lookup(plan: np.ndarray) -> Column:
    # Length and number within the length, as one sorted key.
    keys = plan[:, 0].astype(object) * 2**50 + plan[:, 1]
    keys = keys.astype(np.int64)

    def lookup(length: pa.Array, number: pa.Array) -> pa.Array:
        size, rank = length.to_numpy(zero_copy_only=False), number.to_numpy(zero_copy_only=False)
        _, first, sequence, each, offset = plan[np.searchsorted(keys, size * 2**50 + rank, "right") - 1].T
        turn = rank - first
        return pa.StructArray.from_arrays(
            [pa.array(sequence + turn // each), pa.array(offset + turn % each * size)], ["sequence_id", "offset"]
        )

    return F.arrow_udf(lookup, "struct<sequence_id: long, offset: long>")


def pack(pieces: DataFrame, order: list[str], capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; ``length`` is at most ``capacity``.

    ``pieces`` is read several times and should be stored. ``order`` names its identifying columns.
    """
    # At most one row for each length reaches the driver.
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan, _ = plan_sequences(counts, capacity)
    numbered = running_start(pieces, ["length"], order, name="_number", buckets=64)
    placed = numbered.withColumn("_place", _lookup(plan)(F.col("length"), F.col("_number")))
    return placed.select(*pieces.columns, "_place.sequence_id", "_place.offset")


def pack_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", capacity: int = CAPACITY,
    tokenizer: str | None = None, with_ids: bool = True,
) -> DataFrame:
    """Pieces of all documents with their places in as few sequences as the plan finds.

    Places are found on short rows. ``with_ids`` adds each piece's token ids, which are written
    once and shuffled once.
    """
    pieces = tokenize_pieces(docs, tokenizer, id_col, text_col, capacity, with_ids)
    key = [id_col, "piece", "start", "length", "ids_crc32"]
    if not with_ids:
        return pack(stored(pieces), key, capacity)
    # Rows can repeat, so each gets a number of its own, fixed by the written table.
    pieces = written(pieces.withColumn("_row", F.monotonically_increasing_id()))
    places = pack(pieces.drop("ids"), key, capacity).select("_row", "sequence_id", "offset")
    return pieces.join(places, "_row").drop("_row")
