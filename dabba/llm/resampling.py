"""Quality selection by importance resampling.

Two generative models of hashed word n-grams are counted: one over texts known to be good, one
over the whole corpus. A document's weight is the ratio of its probabilities under the two. Adding
Gumbel noise to the log weights and keeping the largest k draws k documents without replacement in
proportion to their weights.

k follows from the corpus: it is the number of documents that the good model explains at least as
well as the raw one, up to the spread of the noise. A text without words has ratio 0 and is
treated like any other; null texts are empty; an empty table gives an empty result. Rows equal in
id and text get equal noise and stay or go together.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dabba.llm.numbering import kth_largest, uniform
from dabba.llm.storage import stored
from dabba.llm.words import PUNCTUATED, in_parts, mix, word_hashes

BUCKETS = 10_000
TARGET_ROWS = 20_000
# The good model starts from the corpus model, weighed as this many n-grams. A small set of good texts
# then says little about n-grams it lacks, and documents are rejected on clear evidence only.
PRIOR_NGRAMS = 1_000_000


def ngram_buckets(texts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every word and word pair, and the number of the text that each belongs to."""
    words, starts = word_hashes(texts, PUNCTUATED)
    owner = np.repeat(np.arange(len(texts)), np.diff(starts))
    pairs = mix(words[:-1] * np.uint64(3) + words[1:])[owner[:-1] == owner[1:]]
    pair_owner = owner[:-1][owner[:-1] == owner[1:]]
    both = np.concatenate([words, pairs]) % np.uint64(buckets)
    return both.astype(np.int64), np.concatenate([owner, pair_owner])


@dataclass(frozen=True)
class RatioModel:
    """Log ratio of the two models for each bucket."""

    log_ratio: np.ndarray

    def score(self, text: Column) -> Column:
        """Log weight of a text: the summed log ratios of its n-grams."""
        table = self.log_ratio

        def score(texts: pa.Array) -> pa.Array:
            bucket, owner = ngram_buckets(texts, len(table))
            return pa.array(np.bincount(owner, table[bucket], len(texts)), pa.float64())

        return F.arrow_udf(lambda texts: in_parts(score, texts), "double")(text)


def fit(docs: DataFrame, good_ids: DataFrame, id_col: str = "doc_id", text_col: str = "text",
        buckets: int = BUCKETS, target_rows: int = TARGET_ROWS) -> RatioModel:
    """Count both models in one pass over ``docs``.

    The corpus model counts every document. The good model counts the documents in ``good_ids``,
    at most ``target_rows`` of them, chosen by a hash of the id.
    """
    chosen = good_ids.select(F.col(id_col).alias("_good")).where("_good is not null").distinct()
    chosen = chosen.orderBy(F.xxhash64("_good"), "_good").limit(target_rows)
    marked = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text")).join(
        F.broadcast(chosen), F.col("_id") == F.col("_good"), "left"
    )

    def count(batches):
        raw, good = np.zeros(buckets, np.int64), np.zeros(buckets, np.int64)
        for batch in (whole.slice(at, 512) for whole in batches for at in range(0, whole.num_rows, 512)):
            bucket, owner = ngram_buckets(batch.column(0), buckets)
            is_good = np.asarray(batch.column(1).to_numpy(zero_copy_only=False), bool)
            raw += np.bincount(bucket, minlength=buckets)
            good += np.bincount(bucket[is_good[owner]], minlength=buckets)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(buckets)), pa.array(raw), pa.array(good)], ["b", "raw", "good"])

    parts = marked.select("text", F.col("_good").isNotNull().alias("good")).mapInArrow(count, "b long, raw long, good long")
    totals = parts.groupBy("b").agg(F.sum("raw").alias("raw"), F.sum("good").alias("good")).toPandas()
    raw, good = np.ones(buckets), np.zeros(buckets)  # no bucket is impossible
    raw[totals["b"]] += totals["raw"]
    good[totals["b"]] += totals["good"]
    share = raw / raw.sum()
    return RatioModel(np.log((good + PRIOR_NGRAMS * share) / (good.sum() + PRIOR_NGRAMS) / share))


def least_draw(drawn: DataFrame, margin: float = 5.0) -> float:
    """The k-th largest of column ``draw``; documents at or above it are selected.

    k counts the documents whose ``log_weight`` is at least ``-margin``, about as far below zero as
    the noise spreads.
    """
    k = drawn.where(F.col("log_weight") >= -margin).count()
    least = kth_largest(drawn, "draw", k)
    return float("inf") if least is None else least


def with_draw(docs: DataFrame, model: RatioModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with ``log_weight`` and ``draw``, the log weight with its Gumbel noise."""
    noise = -F.log(-F.log(uniform(id_col, F.xxhash64(text_col))))
    weighed = docs.withColumn("log_weight", model.score(F.col(text_col)))
    return weighed.withColumn("draw", F.col("log_weight") + noise)


def resample(docs: DataFrame, good_ids: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with ``log_weight``, ``draw`` and ``kept``."""
    model = fit(docs, good_ids, id_col, text_col)
    drawn = with_draw(docs, model, id_col, text_col)
    least = least_draw(stored(drawn.select("log_weight", "draw")))
    return drawn.withColumn("kept", F.col("draw") >= F.lit(least))


def chosen(docs: DataFrame, good_ids: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that resampling keeps; their columns may have any name."""
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col(id_col), F.col(text_col))
    return resample(rows, good_ids, id_col, text_col).where("kept").select("row.*")
