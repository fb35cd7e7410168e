"""Remove byte strings that occur more than once, with a distributed suffix array.

The suffixes that matter are those of segments that share an anchor (see
``segments``).  Spark samples splitters and range-partitions the segments by the
leading bytes at their anchors, so neighbouring partitions hold neighbouring parts
of the order.  Equal windows have equal leading bytes there: they never lie on two sides
of a splitter, and nothing is left to compare across a boundary.  Within a partition a multikey
quicksort orders all suffixes by eight bytes at a time and drops those that
have become unique.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promolift.llm.segments import (
    Windows,
    covered,
    identified,
    repeats_by_document,
    segment_copies,
    shared_segments,
    whole_table,
)
from promolift.llm.text_arrays import TextSlice, mix, ranges, text_slices

REPEATED_BYTES = 200
ANCHOR_BYTES = 48

_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


def equal_suffixes(text: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Group numbers of suffixes equal in their first ``length`` bytes; -1 for unique ones.

    Multikey quicksort, one depth after the other: all groups that are equal so
    far are partitioned by their next eight bytes in one call, and groups of one are done.
    """
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    words = np.zeros(len(text) + 1, np.uint64)
    for i in range(8):
        words = (words << np.uint64(8)) | padded[i : i + len(words)]
    live = np.arange(len(starts))
    group = np.zeros(len(starts), np.int64)
    # The last step overlaps the one before it when 8 doesn't divide the length.
    for depth in [*range(0, length - 7, 8), *([length - 8] if length % 8 else [])]:
        word = words[starts[live] + depth]
        order = np.lexsort((word, group))
        live, group, word = live[order], group[order], word[order]
        new = np.append(True, (group[1:] != group[:-1]) | (word[1:] != word[:-1]))[: len(order)]
        group = np.cumsum(new)
        several = np.bincount(group)[group] > 1 if len(group) else new
        live, group = live[several], group[several]
    out = np.full(len(starts), -1)
    out[live] = group
    return out


def repeated_windows(shared: DataFrame, length: int) -> DataFrame:
    """Windows of single segments that also occur in other segments: ``ref``, ``start`` and ``n``."""

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = whole_table(batches)
        if table is None:
            return
        text = np.frombuffer(b"".join(table.column("units").to_pylist()), np.uint8)
        n = table.column("n").to_numpy().astype(np.int64)
        sizes = n - 1 + length
        starts = ranges(np.cumsum(sizes) - sizes, n)
        row = np.repeat(np.arange(len(n)), n)
        offset = ranges(np.zeros(len(n), np.int64), n)
        repeated = equal_suffixes(text, starts, length) >= 0
        repeated &= table.column("copies").to_numpy()[row] == 1  # the others are repeats as a whole
        # Runs of neighbouring windows become one row.
        edge = np.diff(np.concatenate([[0], repeated.view(np.int8), [0]]))
        edge_row = np.append(True, row[1:] != row[:-1])
        begins = np.flatnonzero(repeated & ((edge[:-1] == 1) | edge_row))
        ends = np.flatnonzero(repeated & ((edge[1:] == -1) | np.append(edge_row[1:], True))) + 1
        refs, first = table.column("ref").to_numpy(), table.column("start").to_numpy()
        yield pa.RecordBatch.from_pydict(
            {
                "ref": refs[row[begins]],
                "start": (first[row[begins]] + offset[begins]).astype(np.int32),
                "n": (ends - begins).astype(np.int32),
            }
        )

    partitions = int(shared.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return shared.repartitionByRange(partitions, "lead").mapInArrow(sort, "ref long, start int, n int")


def without_repeats(df: DataFrame, key: str = "doc_id", text: str = "text", length: int = REPEATED_BYTES) -> DataFrame:
    """Every row with the bytes that stay once all repeated strings of ``length`` bytes are gone.

    Columns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` (binary:
    a cut may fall inside a character).  All occurrences go, the first as well.  Null counts as empty.
    """
    windows = Windows(_byte_units, length, min(ANCHOR_BYTES, length // 2), first_stays=False)
    documents = identified(df, key, text)
    copies = segment_copies(documents, windows)
    found = repeated_windows(shared_segments(documents, copies, windows_as_bytes(windows)), length)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(1)):
                gone = covered(part, batch.column(2), part.offsets, length)
                total = np.concatenate([[0], np.cumsum(gone)])
                begins = gone.copy()
                begins[1:] &= ~gone[:-1]
                starts = part.offsets[:-1][np.diff(part.offsets) > 0]
                begins[starts] = gone[starts]
                spans = np.concatenate([[0], np.cumsum(begins)])
                bounds = list(zip(part.offsets[:-1].tolist(), part.offsets[1:].tolist()))
                kept = [part.data[a:b][~gone[a:b]].tobytes() for a, b in bounds]
                count = lambda sums: pa.array(sums[part.offsets[1:]] - sums[part.offsets[:-1]], pa.int64())
                ids = batch.column(0).slice(part.first, part.rows)
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(np.diff(part.offsets)), count(total), count(spans), pa.array(kept, pa.binary())],
                    names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
                )

    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    return repeats_by_document(documents, copies, found).mapInArrow(cut, schema)


def _byte_units(part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    return _BYTE_VALUES[part.data], part.offsets


def windows_as_bytes(windows: Windows) -> Windows:
    """The same windows with the bytes themselves as values."""
    return Windows(lambda part: (part.data, part.offsets), windows.window, windows.gram, windows.first_stays)


def repeated_strings_removed(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is repeated elsewhere, and a digest of what stays."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return without_repeats(documents).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
