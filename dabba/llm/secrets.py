"""Finding secrets in text: known forms, and strings that pass tests of randomness.

Known forms are assignments to words such as ``password`` or ``token``, access key ids, and long
runs of lower-case hexadecimal digits. Beyond these, every long run of key characters is tested:

* its encoding is inferred from its characters (letters, hexadecimal, base 32 or base 64);
* chi-squared tests whether it uses that alphabet evenly, a runs test and the serial correlation
  whether neighbouring characters are independent. A string that fails any of them is no secret;
* a likelihood ratio compares ordinary text, which has frequent and rare letters and seldom changes
  between lower case, upper case, digits and signs, with even draws from that alphabet. Text reaches
  a ratio of x with a chance of x at most, so the ratio is a p-value. It also holds how unlikely text
  is to use hexadecimal characters only. The strings of each length class are then reported under
  false-discovery control over the whole corpus, so keys are found where they are rare.

Spans are (kind, start, end) in code points, end exclusive. A tested string that overlaps a known
form is not reported again. Null and empty texts have no spans, repeated rows have equal ones, and an
empty table gives an empty result. Texts are read whole, however many secrets they hold.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dabba.llm.storage import stored

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]{24,}"
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}"
KINDS = ("assign", "access", "hex", "random")

FALSE_SHARE = 0.01
# A test rejects randomness beyond this many standard deviations.
REJECTED = 3.3
# Shares in percent of the letters a to z in ordinary text.
LETTERS = (8.2, 1.5, 2.8, 4.3, 12.7, 2.2, 2.0, 6.1, 7.0, 0.15, 0.77, 4.0, 2.4, 6.7, 7.5, 1.9, 0.1, 6.0, 6.3, 9.1, 2.8, 0.98, 2.4, 0.15, 2.0, 0.07)
# Chance that a character of a path or name is of another class than the one before it.
TEXT_CHANGE = 0.2
# Lower and upper case letters, hexadecimal in either case, base 32 and base 64.
ENCODINGS = 6
BASE64 = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"


def _with(value: Column, use) -> Column:
    """``use`` of a value that is computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _total(lengths: Column) -> Column:
    return F.aggregate(lengths, F.lit(0), lambda total, n: total + n)


def _starts(lengths: Column) -> Column:
    """For each of ``lengths`` the sum of those before it.

    Sums are taken over stretches as long as there are stretches, so that a text with very many
    matches needs neither a growing array nor a sum from its beginning for each of them.
    """

    def by_stretch(t: Column) -> Column:
        n, size = t["lengths"], t["size"]
        numbers = F.sequence(F.lit(0), F.floor((F.size(n) - 1) / size).cast("int"))
        totals = F.transform(numbers, lambda s: _total(F.slice(n, s * size + 1, size)))
        before = _with(totals, lambda all_: F.transform(all_, lambda _, s: _total(F.slice(all_, F.lit(1), s))))

        def start(known: Column) -> Column:
            def one(_, i: Column) -> Column:
                return F.get(known, F.floor(i / size).cast("int")) + _total(F.slice(n, i - i % size + 1, i % size))

            return F.transform(n, one)

        return _with(before, start)

    size = F.greatest(F.ceil(F.sqrt(F.size(lengths))), F.lit(1)).cast("int")
    return _with(F.struct(lengths.alias("lengths"), size.alias("size")), by_stretch)


def find_spans(text: Column, pattern: str, value_group: int = 0) -> Column:
    """All leftmost non-overlapping matches: structs of start, end, the match and one group.

    Matches and the text between them alternate, so their lengths add up to positions.
    """
    found = F.arrays_zip(
        F.transform(F.split(text, pattern, -1), F.length).alias("gap"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(value_group)).alias("value"),
    )

    def place(hits: Column) -> Column:
        starts = _starts(F.transform(hits, lambda h: h["gap"] + F.length(h["match"])))

        def span(hit: Column, before: Column) -> Column:
            start = before + hit["gap"]
            return F.struct(
                start.alias("start"), (start + F.length(hit["match"])).alias("end"), hit["match"].alias("match"), hit["value"].alias("value")
            )

        return F.zip_with(hits, starts, span)

    kind = "array<struct<start: int, end: int, match: string, value: string>>"
    # The text after the last match has no match beside it.
    spans = _with(F.filter(found, lambda h: h["match"].isNotNull()), place).cast(kind)
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast(kind))


def _overlaps(spans: Column, one: Column) -> Column:
    """Whether ``one`` overlaps any of ``spans``, which are in order and do not overlap each other."""
    # Binary search for the number of spans that start before the end of ``one``.
    steps = F.array(*[F.lit(2**k) for k in reversed(range(28))])
    upto = F.aggregate(
        steps, F.lit(0), lambda n, step: F.when(F.get(spans, n + step - 1)["start"] < one["end"], n + step).otherwise(n)
    )
    return F.coalesce(F.get(spans, upto - 1)["end"] > one["start"], F.lit(False))


def _text_chance(token: Column) -> Column:
    """Logarithm of the chance that ordinary text has just these characters."""
    signs = "+/-_"
    # Places in BASE64, in steps of 26, tell the classes apart.
    own = [math.log(share / sum(LETTERS)) for share in LETTERS] * 2 + [math.log(1 / 10)] * 10 + [math.log(1 / len(signs))] * 2
    chances = F.array(*[F.lit(c) for c in own])
    stays, changes = math.log(1 - TEXT_CHANGE), math.log(TEXT_CHANGE / 3)

    def add(seen: Column, c: Column) -> Column:
        at = F.call_function("instr", F.lit(BASE64), c) - 1
        group = F.when(at < 26, 0).when(at < 52, 1).when(at < 62, 2).otherwise(3)
        moved = F.when(seen["group"] < 0, math.log(1 / 4)).when(seen["group"] == group, stays).otherwise(changes)
        return F.struct(group.alias("group"), (seen["chance"] + moved + F.get(chances, at)).alias("chance"))

    characters = F.regexp_extract_all(F.translate(token, "-_", "+/"), F.lit("."), F.lit(0))
    start = F.struct(F.lit(-1).alias("group"), F.lit(0.0).alias("chance"))
    return F.aggregate(characters, start, add, lambda seen: seen["chance"])


def _evidence(token: Column) -> Column:
    """Battery of tests for one string: ``p_value``, its length class, and ``random``."""
    n = F.length(token).cast("double")
    letters = token.rlike("^([a-z]+|[A-Z]+)$")
    hexadecimal = token.rlike("^([0-9a-f]+|[0-9A-F]+)$") & token.rlike("[A-Fa-f]")
    base32 = token.rlike("^[A-Z2-7]+$")
    sized = F.when(letters, 26.0).when(hexadecimal, 16.0).when(base32, 32.0).otherwise(64.0)
    alphabet = (
        F.when(letters, F.lit("abcdefghijklmnopqrstuvwxyz"))
        .when(hexadecimal, F.lit("0123456789abcdef"))
        .when(base32, F.lit("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"))
        .otherwise(F.lit(BASE64))
    )
    # In URL-safe base 64 the last two characters of the alphabet are - and _.
    plain = F.when(letters | hexadecimal, F.lower(token)).otherwise(F.translate(token, "-_", "+/"))

    def judge(t: Column) -> Column:
        k = t["k"]
        characters = F.regexp_extract_all(t["text"], F.lit("."), F.lit(0))
        squares = F.aggregate(
            F.array_distinct(characters),
            F.lit(0.0),
            lambda total, c: total + F.pow(n - F.length(F.replace(t["text"], c, F.lit(""))), F.lit(2.0)),
        )
        start = F.struct(F.lit(-1.0).alias("last"), F.lit(0.0).alias("runs"), F.lit(0.0).alias("high"), F.lit(0.0).alias("serial"))

        def step(seen: Column, c: Column) -> Column:
            at = (F.call_function("instr", t["alphabet"], c) - 1).cast("double")
            middle = (k - 1) / 2
            first = seen["last"] < 0
            other_side = first | ((at > middle) != (seen["last"] > middle))
            return F.struct(
                at.alias("last"),
                (seen["runs"] + F.when(other_side, 1.0).otherwise(0.0)).alias("runs"),
                (seen["high"] + F.when(at > middle, 1.0).otherwise(0.0)).alias("high"),
                (seen["serial"] + F.when(first, 0.0).otherwise((at - middle) * (seen["last"] - middle))).alias("serial"),
            )

        def conclude(seen: Column) -> Column:
            chi = k / n * squares - n
            z_chi = (chi - (k - 1)) / F.sqrt(2 * (k - 1) * (n - 1) / n)
            mixed = 2 * seen["high"] * (n - seen["high"])
            z_runs = (seen["runs"] - 1 - mixed / n) / F.sqrt(F.greatest(mixed * (mixed - n) / (n * n * (n - 1)), F.lit(1e-9)))
            z_serial = seen["serial"] / F.sqrt(n - 1) / ((k * k - 1) / 12)
            random = (z_chi < REJECTED) & (F.abs(z_runs) < REJECTED) & (F.abs(z_serial) < REJECTED)
            # The encoding is chosen by looking at the string, so each one tried counts.
            ratio = t["text_chance"] + n * F.log(k) + math.log(ENCODINGS)
            p = F.exp(F.greatest(F.least(ratio, F.lit(0.0)), F.lit(-600.0)))
            return F.struct(
                F.when(random, p).otherwise(1.0).alias("p_value"),
                F.floor(2 * F.log2(n)).cast("int").alias("length_class"),
                random.alias("random"),
            )

        return F.aggregate(characters, start, step, conclude)

    described = F.array(F.struct(plain.alias("text"), alphabet.alias("alphabet"), sized.alias("k"), _text_chance(token).alias("text_chance")))
    return F.get(F.transform(described, judge), F.lit(0))


def scan(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without their text and with ``known`` spans and tested ``candidates``."""
    text = F.coalesce(F.col(text_col), F.lit(""))

    def of_kind(rank: int, spans: Column, fits) -> Column:
        return F.transform(
            F.filter(spans, fits), lambda s: F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"))
        )

    kinds = {
        "_assign": of_kind(0, find_spans(text, ASSIGN, 2), lambda s: F.length(s["value"]) >= 6),
        "_access": of_kind(1, find_spans(text, ACCESS), lambda s: F.length(s["match"]) >= 20),
        "_hex": of_kind(2, find_spans(text, HEX), lambda s: F.length(s["match"]) >= 24),
    }
    found = docs.withColumns(kinds | {"_runs": find_spans(text, CANDIDATE)})
    found = found.withColumn("known", F.sort_array(F.concat(*kinds)))
    new = F.filter("_runs", lambda r: ~(_overlaps(F.col("_assign"), r) | _overlaps(F.col("_access"), r) | _overlaps(F.col("_hex"), r)))
    mixed = F.filter(new, lambda r: ~r["match"].rlike("^[0-9_/+-]*$"))
    tested = F.transform(
        mixed, lambda r: F.struct(r["start"].alias("start"), r["end"].alias("end"), _evidence(r["match"]).alias("test"))
    )
    return found.withColumn("candidates", tested).drop("_assign", "_access", "_hex", "_runs", text_col)


def discovery_limits(scanned: DataFrame, false_share: float = FALSE_SHARE) -> dict[int, float]:
    """For each length class the largest p-value that false-discovery control accepts.

    p-values are counted in bins of a tenth of a power of ten, so a few rows describe any corpus.
    """
    tests = scanned.select(F.explode("candidates.test").alias("t")).select("t.*")
    size = F.least(F.floor(-10 * F.log10("p_value")), F.lit(3000))
    counts = tests.groupBy("length_class", size.alias("bin")).agg(
        F.count(F.lit(1)).alias("n"), F.max("p_value").alias("p_value")
    )
    within = Window.partitionBy("length_class")
    ranked = counts.withColumn("rank", F.sum("n").over(within.orderBy(F.desc("bin")))).withColumn("all", F.sum("n").over(within))
    passed = ranked.where(F.col("p_value") <= false_share * F.col("rank") / F.col("all"))
    limits = passed.groupBy("length_class").agg(F.max("p_value").alias("limit"))
    return {r["length_class"]: r["limit"] for r in limits.collect()}


def find_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without their text and with ``known`` and ``spans``: structs (start, rank, end).

    ``rank`` is the kind's place in ``KINDS``; ``known`` holds the known forms, ``spans`` all finds.
    """
    scanned = stored(scan(docs, text_col))
    limits = discovery_limits(scanned)

    def accepted(c: Column) -> Column:
        allowed = F.lit(False)
        for length_class, most in limits.items():
            allowed = allowed | ((c["test"]["length_class"] == length_class) & (c["test"]["p_value"] <= most))
        return c["test"]["random"] & allowed

    extra = F.transform(
        F.filter("candidates", accepted),
        lambda c: F.struct(c["start"].alias("start"), F.lit(3).alias("rank"), c["end"].alias("end")),
    )
    return scanned.withColumn("spans", F.sort_array(F.concat("known", extra))).drop("candidates")


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` for each span, joined by commas."""
    kinds = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["rank"]), s["start"], s["end"])), ",")
