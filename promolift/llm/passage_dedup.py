"""Remove passages that an earlier document already holds, with an FM-index per shard.

Segments that share an anchor (see ``segments``) meet in a shard, which indexes
them in document order.  Every window of their documents is then searched
backwards in the shard's index; a match as long as the window that begins at an
earlier place makes the window a repeat.  The index compares whole sequences
of words, each word standing for its 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promolift.llm.fm_index import FmIndex
from promolift.llm.segments import (
    Windows,
    covered,
    identified,
    repeats_by_document,
    segment_copies,
    shared_segments,
    whole_table,
)
from promolift.llm.text_arrays import TextSlice, ranges, split_words, text_slices

PASSAGE_WORDS = 20
ANCHOR_WORDS = 5

_SEARCHED_AT_ONCE = 1 << 16


def _word_units(part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(part)
    return words.hashes, words.rows


def later_windows(shared: DataFrame, length: int) -> DataFrame:
    """Windows of the given segments that also begin at an earlier place: ``ref``, ``start`` and ``n``."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = whole_table(batches)
        if table is None:
            return
        table = table.sort_by([("doc", "ascending"), ("ref", "ascending"), ("start", "ascending")])
        n = table.column("n").to_numpy().astype(np.int64)
        hashes = np.frombuffer(b"".join(table.column("units").to_pylist()), np.uint64)
        _, symbols = np.unique(hashes, return_inverse=True)
        # A separator goes before each segment, so no match spans two.
        sizes = n - 1 + length
        begins = np.cumsum(sizes + 1) - sizes
        text = np.zeros(int((sizes + 1).sum()), np.int64)
        text[ranges(begins, sizes)] = symbols + 1
        index = FmIndex(text, length)
        windows = ranges(begins, n)
        earliest = np.empty(len(windows), np.int64)
        for i in range(0, len(windows), _SEARCHED_AT_ONCE):
            at = windows[i : i + _SEARCHED_AT_ONCE]
            low, high = index.intervals(np.lib.stride_tricks.sliding_window_view(text, length)[at])
            # Intervals of different windows don't overlap, so each is reduced once.
            distinct, which = np.unique(low, return_inverse=True)
            last = np.zeros(len(distinct), np.int64)
            last[which] = high
            ends = np.minimum(np.stack([distinct, last], axis=1).ravel(), len(text))
            padded = np.append(index.positions, len(text))
            earliest[i : i + len(at)] = np.minimum.reduceat(padded, ends)[::2][which]
        found = np.flatnonzero(earliest < windows)
        row = np.repeat(np.arange(len(n)), n)
        offset = ranges(np.zeros(len(n), np.int64), n)
        yield pa.RecordBatch.from_pydict(
            {
                "ref": table.column("ref").to_numpy()[row[found]],
                "start": (table.column("start").to_numpy()[row[found]] + offset[found]).astype(np.int32),
                "n": np.ones(len(found), np.int32),
            }
        )

    partitions = int(shared.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return shared.repartition(partitions, "lead").mapInArrow(search, "ref long, start int, n int")


def without_repeated_passages(
    df: DataFrame, key: str = "doc_id", text: str = "text", length: int = PASSAGE_WORDS
) -> DataFrame:
    """Every row with the words that stay once later copies of passages of ``length`` words are gone.

    Columns ``doc_id``, ``n_words``, ``n_removed`` and ``kept`` (words joined by one
    space).  The occurrence with the smallest key, and the first within a
    document, stays.  Null has no words; null keys come last.  Rows equal in key
    and text count as one document.
    """
    windows = Windows(_word_units, length, min(ANCHOR_WORDS, length), first_stays=True)
    documents = identified(df, key, text)
    copies = segment_copies(documents, windows)
    found = later_windows(shared_segments(documents, copies, windows), length)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(1)):
                rows = split_words(part).rows
                stays = ~covered(part, batch.column(2), rows, length)
                removed = np.concatenate([[0], np.cumsum(~stays)])
                kept = [
                    b" ".join(compress(part.data[a:b].tobytes().split(), stays[i:j].tolist())).decode()
                    for a, b, i, j in zip(part.offsets[:-1], part.offsets[1:], rows[:-1], rows[1:])
                ]
                ids = batch.column(0).slice(part.first, part.rows)
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(np.diff(rows)), pa.array(removed[rows[1:]] - removed[rows[:-1]]), pa.array(kept, pa.string())],
                    names=["doc_id", "n_words", "n_removed", "kept"],
                )

    schema = "doc_id long, n_words long, n_removed long, kept string"
    return repeats_by_document(documents, copies, found).mapInArrow(cut, schema)


def repeated_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document stand in earlier passages, and a digest of the rest."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return without_repeated_passages(documents).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
