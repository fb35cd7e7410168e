"""Cut a corpus into segments such that equal windows fall into comparable segments.

To find every window of ``window`` units (bytes or words) that occurs twice,
not all windows need to travel.  Each window has an anchor: its leftmost run of
``gram`` units with the smallest hash.  Neighbouring windows with one anchor form a
segment, and equal windows have equal anchors at equal places.  So

* a segment whose anchor occurs nowhere else holds no repeated window,
* equal segments are counted instead of being compared,
* only distinct segments that share an anchor have to be indexed: a few percent
  of the corpus, which ``shared_segments`` returns with their units.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolift.llm import text_arrays
from promolift.llm.packed import BLOCKS, Table, bucket_count, bucket_of, by_bucket, stored, to_blocks
from promolift.llm.text_arrays import TextSlice, mix, text_slices

# Values of the units of a slice, and where each row's units begin and end.
Units = Callable[[TextSlice], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class Windows:
    """What is compared: ``window`` units at a time, anchored by runs of ``gram`` units."""

    units: Units
    window: int
    gram: int
    first_stays: bool  # the first of several equal windows isn't a repeat


_TYPES = {
    "key": np.uint64, "segment": np.uint64, "doc": np.int64, "ref": np.int64,
    "start": np.int32, "n": np.int32, "anchor": np.int32,
}


def cut(values: np.ndarray, rows: np.ndarray, window: int, gram: int) -> Table:
    """Segments of all rows: row, start and number of windows, anchor's offset, hashes of anchor and content."""
    n = len(values)
    text_arrays._grow_powers(n + 1)
    if n < window:
        return {k: np.zeros(0, np.int64) for k in ("row", "start", "n", "anchor")} | {
            k: np.zeros(0, np.uint64) for k in ("key", "segment")
        }
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(values * text_arrays._powers[:n], out=sums[1:])
    inverse = text_arrays._inverse_powers
    grams = mix((sums[gram:] - sums[:-gram]) * inverse[: n - gram + 1])
    place = np.uint64((1 << n.bit_length()) - 1)
    least = (grams & ~place) | np.arange(len(grams), dtype=np.uint64)
    span, width = 1, window - gram + 1
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < width:
        least = np.minimum(least[: len(least) - (width - span)], least[width - span :])
    anchors = (least & place).astype(np.int64)
    inside = np.zeros(len(anchors) + 1, np.int32)  # windows that don't leave their row
    whole = np.flatnonzero(np.diff(rows) >= window)
    np.add.at(inside, rows[whole], 1)
    np.add.at(inside, rows[whole + 1] - window + 1, -1)
    inside = np.cumsum(inside[:-1]) > 0
    change = np.ones(len(anchors), bool)
    change[1:] = (anchors[1:] != anchors[:-1]) | (inside[1:] != inside[:-1])
    change[rows[whole]] = True
    starts = np.flatnonzero(change)
    counts = np.diff(np.append(starts, len(anchors)))
    starts, counts = starts[inside[starts]], counts[inside[starts]]
    row = np.searchsorted(rows, starts, side="right") - 1
    ends = starts + counts - 1 + window
    return {
        "row": row, "start": starts - rows[row], "n": counts, "anchor": anchors[starts] - starts,
        "key": grams[anchors[starts]], "segment": mix((sums[ends] - sums[starts]) * inverse[starts] + counts.astype(np.uint64)),
    }


def identified(df: DataFrame, key: str, text: str) -> DataFrame:
    """Rows with ``doc_id``, ``text`` and ``ref``, a hash of both that later steps join on."""
    text = F.coalesce(F.col(text), F.lit("")).alias("text")
    return df.select(F.col(key).cast("long").alias("doc_id"), text).withColumn("ref", F.xxhash64("doc_id", "text"))


def segment_copies(documents: DataFrame, windows: Windows) -> DataFrame:
    """Segments that are repeats as a whole, and those that have to be looked at more closely.

    ``whole`` marks segments all of whose windows are repeats; ``asked`` one
    occurrence, the first, of each distinct segment that shares its anchor.
    """
    buckets = bucket_count(documents.sparkSession)
    last = np.iinfo(np.int64).max

    def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs = batch.column(0).fill_null(last).to_numpy()
            refs, tables = batch.column(1).to_numpy(), []
            for part in text_slices(batch.column(2)):
                table = cut(*windows.units(part), windows.window, windows.gram)
                row = table.pop("row") + part.first
                tables.append(table | {"doc": docs[row], "ref": refs[row]})
            if tables:
                table = {k: np.concatenate([t[k] for t in tables]).astype(kind) for k, kind in _TYPES.items()}
                yield to_blocks(table, bucket_of(table["key"], buckets))

    def compared(table: Table) -> Iterator[pa.RecordBatch]:
        order = np.lexsort((table["start"], table["ref"], table["doc"], table["segment"], table["key"]))
        table = {k: v[order] for k, v in table.items()}
        new_key = np.append(True, np.diff(table["key"]) != 0)[: len(order)]
        first = new_key | np.append(True, np.diff(table["segment"]) != 0)[: len(order)]
        starts = np.flatnonzero(first)
        copies = np.diff(np.append(starts, len(order)))
        group = np.cumsum(new_key)
        several = np.bincount(group[first])[group] > 1 if len(order) else first
        of_first = np.repeat(starts, copies)
        copies = np.repeat(copies, copies)
        same = (table["ref"] == table["ref"][of_first]) & (table["start"] == table["start"][of_first])
        whole = ~same if windows.first_stays else copies > 1
        asked = first & several
        chosen = whole | asked
        columns = {k: table[k][chosen] for k in ("ref", "doc", "start", "n", "anchor")}
        columns |= {"copies": copies[chosen].astype(np.int32), "whole": whole[chosen], "asked": asked[chosen]}
        yield pa.RecordBatch.from_pydict(columns)

    blocks = documents.select("doc_id", "ref", "text").mapInArrow(sent, BLOCKS)
    schema = "ref long, doc long, start int, n int, anchor int, copies int, whole boolean, asked boolean"
    return stored(by_bucket(blocks, _TYPES, compared, schema), "segments")


SHARED = "lead binary, units binary, ref long, doc long, start int, n int, copies int"


def shared_segments(documents: DataFrame, copies: DataFrame, windows: Windows) -> DataFrame:
    """The segments asked for with their unit values as bytes; ``lead`` holds those of the anchor."""
    wanted = F.struct("start", "n", "anchor", "copies", "doc")
    asked = copies.where("asked").groupBy("ref").agg(F.collect_list(wanted).alias("asked"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(2)):
                values, rows = windows.units(part)
                lists = batch.column(1).slice(part.first, part.rows)
                row = np.repeat(np.arange(part.rows), lists.value_lengths().to_numpy())
                fields = dict(zip(("start", "n", "anchor", "copies", "doc"), lists.flatten().flatten()))
                start, n, anchor = (fields[k].to_numpy().astype(np.int64) for k in ("start", "n", "anchor"))
                at = rows[row] + start
                cut_out = lambda a, b: pa.array([values[i:j].tobytes() for i, j in zip(a.tolist(), b.tolist())], pa.binary())
                refs = batch.column(0).slice(part.first, part.rows).take(pa.array(row))
                yield pa.RecordBatch.from_arrays(
                    [
                        cut_out(at + anchor, at + anchor + windows.gram), cut_out(at, at + n - 1 + windows.window),
                        refs, fields["doc"], fields["start"], fields["n"], fields["copies"],
                    ],
                    names=["lead", "units", "ref", "doc", "start", "n", "copies"],
                )

    return documents.select("ref", "text").join(asked, "ref").select("ref", "asked", "text").mapInArrow(read, SHARED)


def whole_table(batches: Iterator[pa.RecordBatch]) -> pa.Table | None:
    """All rows of a task's partition, each segment once."""
    found = [b for b in batches if b.num_rows]
    if not found:
        return None
    table = pa.Table.from_batches(found)
    places = np.rec.fromarrays([table.column("ref").to_numpy(), table.column("start").to_numpy()])
    return table.take(pa.array(np.sort(np.unique(places, return_index=True)[1])))


def repeats_by_document(documents: DataFrame, copies: DataFrame, found: DataFrame) -> DataFrame:
    """Every document with ``repeats``: starts and numbers of its repeated windows."""
    spans = copies.where("whole").select("ref", "start", "n").unionByName(found)
    spans = spans.groupBy("ref").agg(F.collect_set(F.struct("start", "n")).alias("repeats"))
    return documents.join(spans, "ref", "left").select("doc_id", "text", "repeats")


def covered(part: TextSlice, repeats: pa.Array, rows: np.ndarray, window: int) -> np.ndarray:
    """Whether each unit of a slice lies in a repeated window."""
    lists = repeats.slice(part.first, part.rows)
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    fields = lists.flatten()
    start, n = (fields.field(i).to_numpy().astype(np.int64) for i in (0, 1))
    at = np.repeat(rows[:-1], lengths) + start
    change = np.zeros(int(rows[-1]) + 1, np.int64)
    np.add.at(change, at, 1)
    np.add.at(change, at + n - 1 + window, -1)
    return np.cumsum(change[:-1]) > 0
