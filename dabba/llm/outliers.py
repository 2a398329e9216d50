"""Text quality rules, and robust multivariate outliers among text statistics.

Every document gets a short vector of transformed statistics. For each language and source, a
minimum-covariance-determinant estimate finds the centre and spread of the most concentrated three
quarters of the documents. From several first estimates it repeats: measure all distances, take the
nearest three quarters as the next core, estimate from that core. This goes on until no covariance
determinant falls any more, and each group keeps the estimate with the least. A document is rejected if
its squared Mahalanobis distance from its group's core lies beyond a chi-squared quantile.

Small groups borrow strength: each estimate is mixed with that of the whole language, which counts
as ``PRIOR`` documents, and a fixed floor is added to every variance, so that a statistic which is
constant in the core does not reject the first document that differs a little.

Null texts have no words. Null languages and sources form groups of their own. Repeated rows count
each time and get equal verdicts. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dabba.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
SPACE = " \t\n\x0b\f\r"
CORE = 0.75
PRIOR = 50.0
# The steps end when no determinant falls by more than a thousandth, or after this many.
MOST_STEPS = 12
LEAST_FALL = 1e-3
# For five statistics: the 0.99999 quantile of chi-squared, and the factor by which the covariance
# of the nearest three quarters of a normal sample falls short of the whole sample's.
CUTOFF = 30.9
CORE_SHRINKS = 1.41
# Standard deviation that every statistic has at least, in the order of ``VECTOR``.
FLOORS = {"v_length": 0.12, "v_symbols": 0.6, "v_repeats": 1.2, "v_lines": 0.8, "v_capitals": 0.5}
VECTOR = list(FLOORS)


def text_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with counts of its words and of what often marks poor text.

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_capitals``, ``n_lines`` (lines with a word),
    ``n_dup_lines`` (those equal to an earlier one) and ``n_repeat_words`` (words in three-word
    windows that the text holds more than once).
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    wide = F.call_function
    # Windows are sorted as one number each: hash bits above, the window's place in the low bits.
    out = docs.withColumn("_words", F.regexp_extract_all(text, F.lit(WORD), F.lit(0)))
    out = out.withColumn("_bits", F.length(F.bin(F.size("_words"))))

    def window(word: Column, at: Column) -> Column:
        hashed = F.xxhash64(word, F.get("_words", at + 1), F.get("_words", at + 2))
        return wide("shiftleft", hashed, F.col("_bits")).bitwiseOR(at.cast("long"))

    windows = F.slice(F.transform("_words", window), 1, F.greatest(F.size("_words") - 2, F.lit(0)))
    out = out.withColumn("_windows", F.sort_array(windows))

    def repeated(key: Column, at: Column) -> Column:
        own = wide("shiftright", key, F.col("_bits"))
        after = wide("shiftright", F.get("_windows", at + 1), F.col("_bits"))
        before = wide("shiftright", F.get("_windows", at - 1), F.col("_bits"))
        return F.coalesce(own == after, F.lit(False)) | F.coalesce(own == before, F.lit(False))

    place = wide("shiftleft", F.lit(1).cast("long"), F.col("_bits")) - 1
    out = out.withColumn("_repeated", F.filter("_windows", repeated))
    out = out.withColumn("_places", F.sort_array(F.transform("_repeated", lambda key: key.bitwiseAND(place))))
    covered = F.transform("_places", lambda p, i: F.least(F.coalesce(F.get("_places", i + 1) - p, F.lit(3)), F.lit(3)))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACE)) != "")
    return (
        out.withColumn("_lines", lines)
        .withColumn("n_words", F.size("_words").cast("long"))
        .withColumn("word_chars", F.length(F.array_join("_words", "")).cast("long"))
        .withColumn("n_symbols", F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long"))
        .withColumn("n_capitals", F.regexp_count(text, F.lit(r"[A-Z]")).cast("long"))
        .withColumn("n_lines", F.size("_lines").cast("long"))
        .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
        .withColumn("n_repeat_words", F.aggregate(covered, F.lit(0).cast("long"), lambda a, b: a + b))
        .drop("_words", "_bits", "_windows", "_repeated", "_places", "_lines")
    )


def statistic_vector(df: DataFrame) -> DataFrame:
    """``df`` with the transformed statistics named in ``VECTOR``."""

    def per(count: str, of: str, scale: float = 100.0) -> Column:
        return F.log1p(F.lit(scale) * F.col(count) / F.greatest(F.col(of), F.lit(1)))

    return df.withColumns(
        {
            "v_length": per("word_chars", "n_words", 1.0),
            "v_symbols": per("n_symbols", "n_words"),
            "v_repeats": per("n_repeat_words", "n_words"),
            "v_lines": per("n_dup_lines", "n_lines"),
            "v_capitals": per("n_capitals", "word_chars"),
        }
    )


def _pairs() -> list[tuple[int, int]]:
    return [(i, j) for i in range(len(VECTOR)) for j in range(i + 1)]


GROUP = ["_lang", "_source"]
ESTIMATE = [*[f"m{i}" for i in range(len(VECTOR))], *[f"l{i}{j}" for i, j in _pairs()]]


def _estimate(core: DataFrame, inflate: float) -> DataFrame:
    """Per group and start, the centre (m0, m1, ...), the Cholesky factor (l00, l10, ...) of the covariance
    and the logarithm of its determinant (``log_det``)."""
    sums = [F.sum(v).alias(f"s{i}") for i, v in enumerate(VECTOR)]
    squares = [F.sum(F.col(VECTOR[i]) * F.col(VECTOR[j])).alias(f"q{i}{j}") for i, j in _pairs()]
    out = core.groupBy(*GROUP, "_start").agg(F.count(F.lit(1)).alias("n"), *sums, *squares)
    whole = Window.partitionBy("_lang", "_start")
    n, all_n = F.col("n"), F.sum("n").over(whole)
    for i in range(len(VECTOR)):
        common = F.sum(f"s{i}").over(whole) / all_n
        out = out.withColumn(f"c{i}", common).withColumn(f"m{i}", (F.col(f"s{i}") + PRIOR * common) / (n + PRIOR))
    for i, j in _pairs():
        common = F.sum(f"q{i}{j}").over(whole) / all_n - F.col(f"c{i}") * F.col(f"c{j}")
        spread = F.col(f"q{i}{j}") - F.col(f"s{i}") * F.col(f"s{j}") / n
        floor = FLOORS[VECTOR[i]] ** 2 if i == j else 0.0
        out = out.withColumn(f"k{i}{j}", inflate * (spread + PRIOR * common) / (n + PRIOR) + floor)
    for i, j in _pairs():
        rest = F.col(f"k{i}{j}") - sum((F.col(f"l{i}{k}") * F.col(f"l{j}{k}") for k in range(j)), F.lit(0.0))
        out = out.withColumn(f"l{i}{j}", F.sqrt(F.greatest(rest, F.lit(1e-9))) if i == j else rest / F.col(f"l{j}{j}"))
    log_det = sum((2 * F.log(f"l{i}{i}") for i in range(len(VECTOR))), F.lit(0.0))
    return out.select(*GROUP, "_start", *ESTIMATE, log_det.alias("log_det"))


def _first_estimates(vectors: DataFrame) -> DataFrame:
    """Three starts per group: around the medians with the least spreads, with the spreads of the middle
    half, and the plain estimate from all rows."""
    quartiles = [F.percentile_approx(v, [0.25, 0.5, 0.75], 1000).alias(f"_q{i}") for i, v in enumerate(VECTOR)]
    ranges = vectors.groupBy(*GROUP).agg(*quartiles)

    def around_medians(start: int, spread) -> DataFrame:
        centre = {f"m{i}": F.get(f"_q{i}", F.lit(1)) for i in range(len(VECTOR))}
        factor = {f"l{i}{j}": spread(i) if i == j else F.lit(0.0) for i, j in _pairs()}
        found = ranges.withColumns({"_start": F.lit(start), **centre, **factor, "log_det": F.lit(float("inf"))})
        return found.select(*GROUP, "_start", *ESTIMATE, "log_det")

    def middle_half(i: int) -> Column:
        # The middle half of a normal sample is 1.35 standard deviations wide.
        return FLOORS[VECTOR[i]] + (F.get(f"_q{i}", F.lit(2)) - F.get(f"_q{i}", F.lit(0))) / 1.35

    least = around_medians(0, lambda i: F.lit(FLOORS[VECTOR[i]]))
    plain = _estimate(vectors.withColumn("_start", F.lit(2)), 1.0).withColumn("log_det", F.lit(float("inf")))
    return least.unionByName(around_medians(1, middle_half)).unionByName(plain)


def _measure(df: DataFrame, estimates: DataFrame) -> DataFrame:
    """``df`` with ``distance``, the squared Mahalanobis distance from its group's centre, for each start."""
    out = df.join(estimates, GROUP)
    for i, v in enumerate(VECTOR):
        rest = F.col(v) - F.col(f"m{i}") - sum((F.col(f"l{i}{k}") * F.col(f"z{k}") for k in range(i)), F.lit(0.0))
        out = out.withColumn(f"z{i}", rest / F.col(f"l{i}{i}"))
    total = sum((F.col(f"z{i}") * F.col(f"z{i}") for i in range(len(VECTOR))), F.lit(0.0))
    return out.select(*df.columns, "_start", total.alias("distance"))


def core_estimates(vectors: DataFrame) -> DataFrame:
    """Each group's estimate with the least determinant that the steps reach from any start."""
    found = stored(_first_estimates(vectors))
    for _ in range(MOST_STEPS):
        measured = _measure(vectors, found)
        reach = measured.groupBy(*GROUP, "_start").agg(F.percentile_approx("distance", CORE, 1000).alias("_reach"))
        core = measured.join(reach, [*GROUP, "_start"]).where(F.col("distance") <= F.col("_reach"))
        before = found.select(*GROUP, "_start", F.col("log_det").alias("_before"))
        found = stored(_estimate(core, CORE_SHRINKS))
        if found.join(before, [*GROUP, "_start"]).where(F.col("_before") - F.col("log_det") > LEAST_FALL).isEmpty():
            break
    least = F.row_number().over(Window.partitionBy(*GROUP).orderBy("log_det", "_start"))
    return found.withColumn("_rank", least).where("_rank = 1").drop("_rank")


def distances(df: DataFrame, lang: str = "lang", source: str = "source") -> DataFrame:
    """``df``, which has the columns of ``VECTOR``, with ``distance`` from its group's core."""
    keys = {"_lang": F.coalesce(F.concat(F.lit("="), lang), F.lit("")), "_source": F.coalesce(F.concat(F.lit("="), source), F.lit(""))}
    keyed = stored(df.withColumns(keys))
    estimates = stored(core_estimates(keyed.select(*GROUP, *VECTOR)))
    return _measure(keyed, estimates).drop(*GROUP, "_start")
