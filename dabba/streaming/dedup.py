"""Redelivery filter: keep a line unless its id was kept less than ``window`` earlier.

``kept_lines`` settles the rule over any set of stored lines. A stream has two ways to use it:

* ``live_filter`` gives out the lines that stay with every epoch. It remembers only the lines kept
  within the last window, so its state does not grow with the age of the stream.
* ``line_store`` stores all lines, to settle the rule over them later. The result is then the same
  however late a line comes.

Both keep each epoch in a folder of its own, which a replayed epoch replaces.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dabba.operators.repeats import repeated_keys, split_repeats
from dabba.schema import FEED_SCHEMA
from dabba.session import new_work_dir

KEPT_COLUMNS = ["batch_id", "line_no", "order_id", "received_at"]
DEFAULT_WINDOW_SECONDS = 24 * 3600
# Tasks that share the lines of one id within one window.
PARTS = 32


def _micros(at: Column) -> Column:
    """Microseconds since 1970 by the clock that ``at`` shows, in any session time zone."""
    minutes = F.unix_date(at.cast("date")).cast("long") * 1440 + F.hour(at) * 60 + F.minute(at)
    return minutes * 60_000_000 + (F.extract(F.lit("SECOND"), at) * 1_000_000).cast("long")


def kept_lines(lines: DataFrame, window_seconds: int = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    """The lines that stay, copies of a line (batch_id, line_no) counted once.

    Lines of one id are taken in order of (received_at, batch_id, line_no). The first stays, and each
    later one that arrives more than the window after the last that stayed. Lines without an id or an
    arrival time stay.

    Time is cut into slots as long as the window, so at most one line of an id stays in a slot, and
    only the slot before can decide which. The first slot after a pause of an id needs no other; the
    slots that follow it are settled one after the other, for all ids at once. Every line is read
    a fixed number of times, and an id may have any number of lines: no row or task holds them all.
    A line whose id comes only once stays whatever the rule says, so it is neither shuffled nor written.
    """
    repeated = repeated_keys(lines.select("order_id"))
    if repeated is None:
        return _settled(lines, window_seconds)
    several, alone = split_repeats(lines, ["order_id"], repeated)
    return _settled(several, window_seconds).unionByName(alone)


def _settled(lines: DataFrame, window_seconds: int) -> DataFrame:
    """``kept_lines`` by the rule itself, over every line given."""
    spark, window = lines.sparkSession, window_seconds * 1_000_000
    folder = new_work_dir(spark, "kept_lines")

    def written(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{name}")

    line = ["batch_id", "line_no"]
    ruled = F.col("order_id").isNotNull() & F.col("received_at").isNotNull()
    # Of the lines of an id that arrive at the same time only the first can stay.
    times = lines.where(ruled).groupBy("order_id", _micros(F.col("received_at")).alias("at")).agg(
        F.min(F.struct(*line, "received_at")).alias("line")
    )
    length = F.lit(window + 1)
    times = written(times.withColumn("slot", ((F.col("at") - F.pmod("at", length)) / length).cast("long")), "times")

    # One row for each slot of an id, however many lines it has.
    first = F.min(F.struct("at", "line")).alias("first")
    slots = times.groupBy("order_id", "slot").agg(first, F.max("at").alias("last"))
    by_id = Window.partitionBy("order_id").orderBy("slot")
    follows = (F.lag("slot").over(by_id) == F.col("slot") - 1) & (F.col("first.at") - F.lag("last").over(by_id) <= window)
    slots = slots.withColumn("follows", F.coalesce(follows, F.lit(False)))
    slots = slots.withColumn("run", F.sum(F.when(F.col("follows"), 0).otherwise(1)).over(by_id))
    # Only a slot that another one follows has to be told to that one's lines.
    slots = slots.withColumn("leads", F.coalesce(F.lead("follows").over(by_id), F.lit(False)))
    step = F.row_number().over(Window.partitionBy("order_id", "run").orderBy("slot")) - 1
    slots = written(slots.select("order_id", "slot", "first", "leads", step.alias("step")), "slots")

    free = slots.where("step = 0").select("order_id", "slot", "leads", "first")
    stay = free.select("order_id", "first.line.*")
    steps = slots.agg(F.max("step")).first()[0] or 0
    if steps:
        part = F.pmod(F.xxhash64("at"), F.lit(PARTS))
        later = times.join(slots.where("step > 0").select("order_id", "slot", "leads", "step"), ["order_id", "slot"])
        later.withColumn("part", part).hint("rebalance", "step").write.partitionBy("step").parquet(f"{folder}/later")
        later = spark.read.parquet(f"{folder}/later")
        before = free
        for n in range(1, steps + 1):
            known = before.where("leads").select(
                "order_id", (F.col("slot") + 1).alias("slot"), F.col("first.at").alias("kept_at"),
                F.explode(F.array(*[F.lit(p).cast("long") for p in range(PARTS)])).alias("part"),
            )
            open_lines = later.where(F.col("step") == n).join(known, ["order_id", "slot", "part"], "left")
            open_lines = open_lines.where(F.col("kept_at").isNull() | (F.col("at") - F.col("kept_at") > window))
            before = written(open_lines.groupBy("order_id", "slot", "leads").agg(first), f"settled/{n}")
            stay = stay.unionByName(before.select("order_id", "first.line.*"))
    if set(lines.columns) <= set(stay.columns):
        kept = stay.select(*lines.columns)
    else:
        kept = lines.join(stay, line, "left_semi").dropDuplicates(line)
    return kept.unionByName(lines.where(~ruled).dropDuplicates(line))


def live_filter(path: str, window_seconds: int = DEFAULT_WINDOW_SECONDS):
    """foreachBatch writer: give out each epoch's lines that stay, below ``path``/kept.

    Lines are expected in order of arrival, though not within an epoch; the result is then that of
    ``kept_lines`` over the whole stream. A line that comes after later ones stays if it is more than
    the window away from every line remembered, before or after it.

    What is remembered after an epoch stands in ``path``/recent: the kept lines of the last window.
    Only the newest such folder is ever read.
    """

    def write(lines: DataFrame, epoch_id: int) -> None:
        spark, lines = lines.sparkSession, lines.select(*KEPT_COLUMNS)
        recent = None
        if epoch_id > 0:
            recent = spark.read.schema(lines.schema).parquet(f"{path}/recent/epoch={epoch_id - 1}")
            past = recent.select(*[F.col(c).alias(f"past_{c}") for c in KEPT_COLUMNS])
            away = F.abs(_micros(F.col("received_at")) - _micros(F.col("past_received_at")))
            near = (F.col("order_id") == F.col("past_order_id")) & (away <= window_seconds * 1_000_000)
            lines = lines.join(past, near, "left_anti").join(recent, ["batch_id", "line_no"], "left_anti")
        kept_lines(lines, window_seconds).write.mode("overwrite").parquet(f"{path}/kept/epoch={epoch_id}")
        kept = spark.read.schema(lines.schema).parquet(f"{path}/kept/epoch={epoch_id}")
        known = kept if recent is None else recent.unionByName(kept)
        latest = known.agg(F.max(_micros(F.col("received_at")))).first()[0] or 0
        remembered = known.where(_micros(F.col("received_at")) >= latest - window_seconds * 1_000_000)
        remembered.write.mode("overwrite").parquet(f"{path}/recent/epoch={epoch_id}")

    return write


def line_store(path: str, columns: list[str] = KEPT_COLUMNS):
    """foreachBatch writer: store each epoch's lines; a replayed epoch replaces its own."""

    def write(lines: DataFrame, epoch_id: int) -> None:
        lines.select(*columns).write.mode("overwrite").option("compression", "zstd").parquet(f"{path}/epoch={epoch_id}")

    return write


def stored_lines(spark: SparkSession, path: str, columns: list[str] = KEPT_COLUMNS) -> DataFrame:
    """Every line that ``line_store`` or ``live_filter`` (in its folder ``kept``) wrote below ``path``."""
    fields = [FEED_SCHEMA[c].simpleString().replace(":", " ", 1) for c in columns]
    return spark.read.schema(", ".join([*fields, "epoch bigint"])).parquet(path).select(*columns)
