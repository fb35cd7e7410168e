"""Exact repeated daily rows dropped from a stream before aggregation.

Repeats are identical in every column, ``loaded_at`` included, so a row can
only repeat one that was loaded at the same instant.  Each batch is compared with the
stored rows of its own span of ``loaded_at``, which the Parquet scan finds by its
statistics.  No watermark is involved: rows that arrive out of order, however
late, are kept.  A batch is stored as a version of its own, and a replayed
batch finds its version in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from promolift.sinks.store import committed_tags, committed_versions, write_tagged
from promolift.sources.tables import DAILY_SALES_COLUMNS
from promolift.streaming.batches import start_batches


def start_dedup_daily(stream: DataFrame, target: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append the stream's rows, each distinct row once, to the stored table ``target``."""

    def apply(batch: DataFrame, tag: str) -> None:
        spark = batch.sparkSession
        if tag in committed_tags(spark, target):
            return
        new = batch.distinct()
        if committed_versions(spark, target):
            first, last = batch.agg(F.min("loaded_at"), F.max("loaded_at")).first()
            loaded = F.col("loaded_at")
            stored = read_deduped(spark, target).where(loaded.isNull() | loaded.between(first, last))
            # Deliveries in order share no instant with the stored rows, which spares them a join on all columns.
            if not stored.isEmpty():
                new = new.subtract(stored)
        write_tagged(new.sortWithinPartitions("loaded_at"), target, tag)

    return start_batches(stream.select(*DAILY_SALES_COLUMNS), apply, checkpoint, available_now)


def read_deduped(spark: SparkSession, target: str) -> DataFrame:
    """The rows stored by the dedup stream."""
    return spark.read.parquet(*[f"{target}/{v}" for v in committed_versions(spark, target)]).select(*DAILY_SALES_COLUMNS)
