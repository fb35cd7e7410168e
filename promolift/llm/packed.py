"""Shuffle large numpy tables as compressed blocks rather than row by row.

Hash tables over all words of a corpus have far more rows than documents.  A
task cuts its part of such a table into buckets by a hash and sends one
compressed block for each bucket; ``by_bucket`` brings the blocks of a bucket
together and hands their columns to a function as numpy arrays.  Buckets are
as many as a small multiple of the shuffle partitions, so their size follows
the settings and not the corpus.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession

from promolift.sinks.store import shared_dir, store_and_reload

Table = dict[str, np.ndarray]

BLOCKS = "bucket int, block binary"
_BLOCK_SCHEMA = pa.schema([("bucket", pa.int32()), ("block", pa.binary())])


def bucket_count(spark: SparkSession) -> int:
    return 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))


def bucket_of(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Buckets by range of 64-bit hashes, so that bucket order is hash order."""
    return ((hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int32)


def to_blocks(table: Table, bucket: np.ndarray) -> pa.RecordBatch:
    """One compressed block for each bucket with rows; order within a bucket is kept."""
    order = np.argsort(bucket, kind="stable")
    found, starts = np.unique(bucket[order], return_index=True)
    compressor = zstandard.ZstdCompressor(level=1)
    columns = {name: values[order] for name, values in table.items()}
    blocks = []
    for a, b in zip(starts.tolist(), [*starts[1:].tolist(), len(order)]):
        head = np.array([b - a], np.int64).tobytes()
        blocks.append(compressor.compress(head + b"".join(v[a:b].tobytes() for v in columns.values())))
    return pa.RecordBatch.from_arrays([pa.array(found, pa.int32()), pa.array(blocks, pa.binary())], schema=_BLOCK_SCHEMA)


def from_blocks(blocks: pa.ChunkedArray | pa.Array, types: dict[str, type]) -> Table:
    """The columns of all blocks, one after the other."""
    parts: dict[str, list] = {name: [np.zeros(0, kind)] for name, kind in types.items()}
    decompressor = zstandard.ZstdDecompressor()
    for block in blocks:
        raw = decompressor.decompress(block.as_py())
        n, at = int(np.frombuffer(raw, np.int64, 1)[0]), 8
        for name, kind in types.items():
            parts[name].append(np.frombuffer(raw, kind, n, at))
            at += n * np.dtype(kind).itemsize
    return {name: np.concatenate(values) for name, values in parts.items()}


def by_bucket(
    blocks: DataFrame, types: dict[str, type], function: Callable[[Table], Iterator[pa.RecordBatch]], schema: str
) -> DataFrame:
    """Applies ``function`` to the whole table of each bucket."""

    def apply(groups: pa.Table) -> pa.Table:
        batches = [b for b in function(from_blocks(groups.column("block"), types)) if b.num_rows]
        return pa.Table.from_batches(batches) if batches else empty

    empty = _empty_table(blocks.sparkSession, schema)
    return blocks.groupBy("bucket").applyInArrow(apply, schema)


def _empty_table(spark: SparkSession, schema: str) -> pa.Table:
    return spark.createDataFrame([], schema).toArrow()


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back: later steps don't repeat it."""
    return store_and_reload(df.sparkSession, df, f"{shared_dir(df.sparkSession)}/{name}-{uuid.uuid4().hex}")
