"""Continuous ingest: validate, transform and load each batch once all its lines arrived.

Each micro-batch of lines is appended to a staging area under ``epoch=<id>/batch_id=<id>``
(overwritten if the epoch is replayed after a restart), and its latest arrival time to a small
progress table. A batch is complete once the stream has passed the time its file was
received: all of its lines arrived before then. Processing a batch reads only its own staged
folders, so the work per epoch does not grow with the history. Complete batches not yet in
the ledger are then run, in ascending ``batch_id``, through the same ingest, transform and
keyed load as the batch jobs, and recorded in the ledger.

Restart safety: the stream's checkpoint replays an unfinished epoch; staging is idempotent;
a run notes its batches before it starts, and its decisions before the table changes. If it stops, it
is repeated first and appends only what is missing, so no batch is loaded twice and none is skipped.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from dabba.plans import warehouse
from dabba.plans.ingest import run_ingest
from dabba.plans.runs import RunLog
from dabba.plans.transform import run_transform
from dabba.schema import FEED_COLUMNS, FEED_SCHEMA

log = logging.getLogger(__name__)

LEDGER_SCHEMA = "batch_id string, outcome string, rows_added bigint"


class StreamIngest:
    """State and steps of one continuous ingest, rooted at ``work_dir``."""

    def __init__(
        self, spark: SparkSession, headers: DataFrame, table_path: str, work_dir: str,
        loaded_at: DataFrame | None = None,
    ):
        self.spark = spark
        self.headers = headers
        self.table_path = table_path
        self.work_dir = work_dir
        self.log = RunLog(spark, f"{work_dir}/log")
        self.loaded_at = loaded_at if loaded_at is not None else warehouse.default_loaded_at(headers)

    @property
    def staged(self) -> str:
        return f"{self.work_dir}/staged"

    @property
    def ledger(self) -> str:
        return f"{self.work_dir}/ledger"

    @property
    def progress(self) -> str:
        return f"{self.work_dir}/progress"

    def _read(self, path: str, schema) -> DataFrame | None:
        try:
            return self.spark.read.schema(schema).parquet(path)
        except AnalysisException:
            return None

    def done_batches(self) -> set[str]:
        led = self._read(self.ledger, LEDGER_SCHEMA)
        return set() if led is None else {r["batch_id"] for r in led.select("batch_id").distinct().collect()}

    def staged_lines(self, batch_ids: list[str]) -> DataFrame | None:
        """Staged lines of the given batches (the filter prunes to their folders)."""
        schema = T.StructType(
            [f for f in FEED_SCHEMA.fields if f.name != "batch_id"]
            + [T.StructField("epoch", T.LongType()), T.StructField("batch_id", T.StringType())]
        )
        df = self._read(self.staged, schema)
        if df is None:
            return None
        return df.where(F.col("batch_id").isin(*batch_ids)).select(*FEED_COLUMNS)

    def complete_batches(self, final: bool) -> list[str]:
        """Received batches whose lines have all arrived and that are not yet processed."""
        progress = self._read(self.progress, "max_received_at timestamp_ntz, epoch bigint")
        if progress is None:
            return []
        cands = self.headers.select("batch_id", "received_at")
        if not final:
            seen = progress.agg(F.max("max_received_at")).first()[0]
            if seen is None:
                return []
            cands = cands.where(F.col("received_at") <= F.lit(seen))
        done = self.done_batches()
        return sorted(r["batch_id"] for r in cands.collect() if r["batch_id"] not in done)

    def process(self, batch_ids: list[str]) -> None:
        """Load the given complete batches, after those of a run that stopped before it was recorded."""
        done = self.done_batches()
        for run, taken in self.log.unfinished().items():
            if not done.issuperset(taken):
                self._load(taken, run)
            self.log.end(taken, run)
            done.update(taken)
        fresh = sorted(set(batch_ids) - done)
        if fresh:
            run = f"{fresh[0]}-{fresh[-1]}"
            self.log.start(fresh, run)
            self._load(fresh, run)
            self.log.end(fresh, run)

    def _load(self, batch_ids: list[str], run: str) -> None:
        """Ingest, transform and load one run's batches, then record them."""
        run_dir = f"{self.work_dir}/runs/{run}"
        keep = self.spark.createDataFrame([(b,) for b in batch_ids], "batch_id string")
        lines = self.staged_lines(batch_ids)
        if lines is None:
            lines = self.spark.createDataFrame([], FEED_SCHEMA)
        headers = self.headers.join(keep, "batch_id", "left_semi")
        report = run_ingest(self.spark, lines, headers, f"{run_dir}/zones")
        transformed, _ = run_transform(self.spark, f"{run_dir}/zones", f"{run_dir}/transformed")

        stamps = self.loaded_at.join(keep, "batch_id", "left_semi")
        _, deltas, decision = warehouse.load_batches(
            self.spark, transformed, self.table_path, batch_ids, stamps, run_dir
        )
        added = {r["batch_id"]: r["new_rows"] for r in deltas.collect()}
        refused_header = {
            r["batch_id"] for r in report.where(F.size("missing_columns") > 0).collect()
        }
        rows = []
        for b in batch_ids:
            if b in refused_header:
                rows.append((b, "refused_header", 0))
            elif decision.get(b, True) is False:
                rows.append((b, "refused_key", 0))
            else:
                rows.append((b, "loaded", added.get(b, 0)))
        self.spark.createDataFrame(rows, LEDGER_SCHEMA).write.mode("append").parquet(self.ledger)
        log.info("stream ingest processed batches %s", ", ".join(batch_ids))

    def on_epoch(self, lines: DataFrame, epoch_id: int) -> None:
        staged = f"{self.staged}/epoch={epoch_id}"
        lines.select(*FEED_COLUMNS).write.mode("overwrite").partitionBy("batch_id").parquet(staged)
        latest = self.spark.read.schema(FEED_SCHEMA).parquet(staged).agg(
            F.max("received_at").alias("max_received_at")
        )
        latest.write.mode("overwrite").parquet(f"{self.progress}/epoch={epoch_id}")
        self.process(self.complete_batches(final=False))

    def flush(self) -> None:
        """After the feed ends, process the batches still waiting for later lines."""
        self.process(self.complete_batches(final=True))


def start_stream_ingest(
    ingest: StreamIngest, feed: DataFrame, checkpoint: str, available_now: bool = True,
):
    """Start the stream; ``available_now`` consumes what is there and stops."""
    writer = feed.writeStream.foreachBatch(ingest.on_epoch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
