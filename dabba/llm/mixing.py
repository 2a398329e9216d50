"""Mixing sources to target weights in fixed-length blocks.

Every source is one long stream of words, its documents in a pseudorandom order, cut into blocks
of fixed length. A source's target gives its number of block slots. How many of them each output
shard takes is a multinomial draw. The shards take their slots from a source one after another;
slots are mapped through a pseudorandom permutation of the source's block indices, once per pass over
the source, and joining blocks by index gives the mix. No block is taken twice before all blocks of its source were taken once.

Rows without a word give nothing to the mix. A null source is a source of its own. Equal rows
are interchangeable, and the result depends only on the rows, not on their order or partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dabba.llm.numbering import running_start
from dabba.llm.storage import stored

BLOCK_WORDS = 256
WORD = r"[^\x20\x09-\x0D]+"
# Primes near the top of the 64-bit range. One that does not divide the number of blocks is
# coprime to it, which is what makes index -> index * prime + shift a permutation.
PRIMES = (9223372036854775783, 2305843009213693951)


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, cycle: tuple[int, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0
) -> DataFrame:
    """Rows (source, source_size) with ``target`` and ``weight`` added.

    Sources in code-point order, null last, weigh ``cycle``, repeating, and share ``share`` times
    all words. No target exceeds ``most`` times its source; what is left over goes to the other
    sources by weight. Sources in order of size per weight reach that limit first, so one running
    sum finds where it stops. One row per source is handled in one task.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    weights = F.array(*[F.lit(float(w)) for w in cycle])
    ranked = sizes.withColumn("weight", weights[(F.row_number().over(by_name) - 1) % len(cycle)])
    ranked = ranked.withColumn("_limit", F.col("source_size") * F.lit(float(most)))
    fill = Window.orderBy(F.col("_limit") / F.col("weight"), F.col("source").isNull(), "source")
    before, every = fill.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy(F.lit(1))
    left = F.sum("source_size").over(every) * F.lit(float(share)) - F.coalesce(F.sum("_limit").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    ranked = ranked.withColumn("_level", left / weight_left)
    ranked = ranked.withColumn("_over", F.when(F.col("_level") * F.col("weight") < F.col("_limit"), F.col("_level")))
    level = F.first("_over", ignorenulls=True).over(fill.rowsBetween(Window.unboundedPreceding, 0))
    target = F.coalesce(F.least(level * F.col("weight"), F.col("_limit")), F.col("_limit"))
    return ranked.select("source", "source_size", "weight", target.alias("target"))


def _permuted(index: Column, size: Column, *salt: Column | str) -> Column:
    """A pseudorandom permutation of 0 .. size - 1, another for each ``salt``."""
    wide = "decimal(19,0)"
    step = F.when(F.lit(PRIMES[0]) % size != 0, F.lit(PRIMES[0]) % size).otherwise(F.lit(PRIMES[1]) % size)
    shift = F.pmod(F.xxhash64(*salt), size)
    product = index.cast(wide) * step.cast(wide)
    return ((product + shift.cast(wide)) % size.cast(wide)).cast("long")


def _numbered(df: DataFrame, count: str) -> DataFrame:
    """Each row ``count`` times, with ``nth`` from 0 in place of ``count``."""
    # Numbers are generated in runs, so that one large source is spread over many tasks.
    run = 2**16
    runs = F.sequence(F.lit(0).cast("long"), F.floor((F.col(count) - 1) / run))
    spread = df.where(F.col(count) > 0).withColumn("_run", F.explode(runs)).repartition("source", "_run")
    nth = F.sequence(F.col("_run") * run, F.least((F.col("_run") + 1) * run, F.col(count)) - 1)
    return spread.withColumn("nth", F.explode(nth)).drop("_run", count)


def draw_counts(targets: DataFrame, block_words: int, output_shards: int) -> DataFrame:
    """How many blocks of each source every output shard takes: source, blocks, shard, ``count``.

    Each of a source's slots draws its shard, so the counts are a multinomial draw whose total is exact.
    """
    blocks = F.ceil(F.col("source_size") / block_words)
    wanted = F.round(F.col("target") * blocks / F.col("source_size")).cast("long")
    sized = targets.where("source_size > 0 and target > 0").select("source", blocks.alias("blocks"), wanted.alias("slots"))
    shard = F.pmod(F.xxhash64("source", "nth", F.lit("shard")), F.lit(output_shards))
    drawn = _numbered(sized, "slots").groupBy("source", "blocks", shard.alias("shard"))
    return drawn.agg(F.count(F.lit(1)).alias("count"))


def fill_shards(counts: DataFrame) -> DataFrame:
    """One row per slot of the mix: source, ``turn`` and ``block``, and its ``shard`` and ``place`` there.

    A shard takes the next ``count`` slots of each source, and its places are shuffled among the sources.
    """
    before = (Window.unboundedPreceding, -1)
    of_source = Window.partitionBy("source").orderBy("shard").rowsBetween(*before)
    of_shard = Window.partitionBy("shard")
    by_name = of_shard.orderBy(F.col("source").isNull(), "source").rowsBetween(*before)
    ranged = counts.select(
        "*",
        F.coalesce(F.sum("count").over(of_source), F.lit(0)).alias("_first"),
        F.coalesce(F.sum("count").over(by_name), F.lit(0)).alias("_shard_first"),
        F.sum("count").over(of_shard).alias("_shard_size"),
    )
    slot, blocks = F.col("_first") + F.col("nth"), F.col("blocks")
    slots = _numbered(ranged, "count").withColumn("turn", F.floor(slot / blocks))
    return slots.select(
        "source",
        "turn",
        _permuted(slot % blocks, blocks, "source", "turn").alias("block"),
        "shard",
        _permuted(F.col("_shard_first") + F.col("nth"), F.col("_shard_size"), "shard").alias("place"),
    )


def place_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One short row per document: id, source, ``size`` in words and ``start`` in its source's stream."""
    rows = docs.select(
        F.col(id_col).alias("id"),
        "source",
        word_count(F.col(text_col)).alias("size"),
        F.xxhash64(text_col).alias("content"),
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("stream"),
    )
    return running_start(stored(rows), ["stream"], ["id", "content", "size"], "size")


def mix(
    placed: DataFrame, block_words: int = BLOCK_WORDS, output_shards: int = 64, **weighing
) -> tuple[DataFrame, DataFrame]:
    """The mix of documents placed by ``place_documents``, and each source's target.

    The first result has a row for each stretch of a document in a block that the mix takes:
    the document's columns, ``first`` and ``past`` (its words from, up to), and where the mix
    puts them (``shard``, ``place``). ``weighing`` goes to ``source_targets``.
    """
    sizes = placed.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, **weighing)
    slots = fill_shards(draw_counts(targets, block_words, output_shards))
    slots = slots.withColumn("stream", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))).drop("source")
    end = F.col("start") + F.col("size")
    block = F.sequence(F.floor(F.col("start") / block_words), F.floor((end - 1) / block_words))
    spans = placed.where("size > 0").withColumn("block", F.explode(block))
    opens = F.col("block") * block_words
    spans = spans.withColumn("first", F.greatest(opens - F.col("start"), F.lit(0)))
    spans = spans.withColumn("past", F.least(opens + block_words - F.col("start"), F.col("size")))
    # Both sides grow with the corpus, though the slots come from a table of a few sources.
    return spans.join(slots.hint("merge"), ["stream", "block"]), targets


def taken_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **how) -> DataFrame:
    """One row per document: id, size, source_size, target and ``taken``, its words in the mix.

    ``shard`` and ``place`` tell where the mix puts the first of its stretches; null if it takes none.
    """
    placed = stored(place_documents(docs, id_col, text_col))
    mixed, targets = mix(placed, **how)
    # Documents with words never share a start, so stream and start name a row.
    taken = mixed.groupBy("stream", "start").agg(
        F.sum(F.col("past") - F.col("first")).alias("taken"), F.min(F.struct("shard", "place")).alias("_put")
    )
    worded = placed.where("size > 0").join(taken.hint("merge"), ["stream", "start"], "left")
    every = worded.unionByName(placed.where("size = 0"), allowMissingColumns=True)
    known = targets.select(F.col("source").alias("_source"), "source_size", "target")
    return every.join(known, F.col("source").eqNullSafe(F.col("_source"))).select(
        F.col("id").alias(id_col), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"), "_put.shard", "_put.place"
    )


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **how) -> DataFrame:
    """The mix as whole documents: rows of ``docs``, each as often as the mix takes it.

    Blocks end where documents end: the block that holds a document's first word takes all of it. A
    document is therefore never torn, and a source comes as near to its target as its documents allow.
    Columns of ``docs`` may have any name.
    """
    mixed, _ = mix(stored(place_documents(docs, id_col, text_col)), **how)
    # Rows equal in id and text share one count.
    times = mixed.where("first = 0").groupBy("id", "content").agg(F.count(F.lit(1)).alias("times"))
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col(id_col).alias("own_id"), F.xxhash64(text_col).alias("own"))
    same = F.col("own_id").eqNullSafe(F.col("id")) & (F.col("own") == F.col("content"))
    taken = rows.dropDuplicates(["own_id", "own"]).join(times.hint("merge"), same)
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("times")))).select("row.*")
