"""Benchmark passages in training text, found through a positional inverted index.

The index is a table of segments.  A segment covers about a megabyte of
documents and holds, for each distinct word, the ascending positions of that
word.  A passage is searched in every segment from its rarest word there: the
positions of that word, less its offset in the passage, are the candidate
starts, and each further word (rarest first) leaves those starts at which it
stands at its own offset.  Most passages end at a word that a segment lacks.
With a slack, words may stand that many places off, which finds edited copies.

Test items are packed into blocks of bounded size, and tasks search each block
in each segment, so neither side has to fit anywhere as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promolift.llm.packed import stored
from promolift.llm.text_arrays import split_words, text_slices
from promolift.llm.toxicity import NOT_WORD

PASSAGE_WORDS = 10
NEAR_SLACK = 2
ITEMS_PER_BLOCK = 2_000
SEGMENT_BYTES = 1 << 20

ITEM_BLOCK = "item_ids array<string>, words binary, item_starts binary"
SEGMENT = "doc_ids array<long>, word_starts binary, terms binary, term_starts binary, positions binary"


def _pack(values: np.ndarray, kind: type) -> bytes:
    return zstandard.ZstdCompressor(level=1).compress(values.astype(kind).tobytes())


def _unpack(blob: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(blob), kind)


def build_index(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Segments of a positional index over the lower-cased words of ``df``.

    Documents stand one after the other with a gap, so no passage spans two.
    ``key`` must be an integer column or null.
    """

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(1), SEGMENT_BYTES):
                words = split_words(part, NOT_WORD, lower=True)
                gap = PASSAGE_WORDS + NEAR_SLACK
                positions = np.arange(len(words.hashes)) + gap * words.row_of()
                order = np.argsort(words.hashes, kind="stable")
                ordered = words.hashes[order]
                first = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])[: len(ordered)])
                listed = positions[order]
                steps = np.diff(listed, prepend=0)
                steps[first] = listed[first]
                row = {
                    "doc_ids": batch.column(0).slice(part.first, part.rows).to_pylist(),
                    "word_starts": _pack(words.rows + gap * np.arange(part.rows + 1), np.int64),
                    "terms": ordered[first].tobytes(),
                    "term_starts": _pack(np.append(first, len(ordered)), np.int32),
                    "positions": _pack(steps, np.int32),
                }
                yield pa.RecordBatch.from_pylist([row], pa.schema(_ARROW_SEGMENT))

    return df.select(F.col(key).cast("long"), text).mapInArrow(segments, SEGMENT)


_ARROW_SEGMENT = [
    ("doc_ids", pa.list_(pa.int64())), ("word_starts", pa.binary()), ("terms", pa.binary()),
    ("term_starts", pa.binary()), ("positions", pa.binary()),
]


class Segment:
    """Postings of one segment, read back."""

    def __init__(self, row: dict):
        self.doc_ids = row["doc_ids"]
        self.word_starts = _unpack(row["word_starts"], np.int64)
        self.terms = np.frombuffer(row["terms"], np.uint64)
        self.term_starts = _unpack(row["term_starts"], np.int32)
        steps = _unpack(row["positions"], np.int32).astype(np.int64)
        sums = np.cumsum(steps)
        first = self.term_starts[:-1]
        before = sums[first] - steps[first]
        self.positions = sums - np.repeat(before, np.diff(self.term_starts))

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Numbers of the terms, -1 for those that the segment lacks."""
        at = np.searchsorted(self.terms, hashes)
        at[at == len(self.terms)] = 0
        return np.where(self.terms[at] == hashes, at, -1) if len(self.terms) else np.full(len(hashes), -1)

    def starts(self, terms: np.ndarray, slack: int = 0) -> np.ndarray:
        """Ascending positions at which the passage of these term numbers begins."""
        sizes = self.term_starts[terms + 1] - self.term_starts[terms]
        found = None
        for offset in np.argsort(sizes, kind="stable").tolist():
            term = terms[offset]
            postings = self.positions[self.term_starts[term] : self.term_starts[term + 1]] - offset
            if found is None:
                found = postings
            else:
                nearest = np.searchsorted(postings, found - slack)
                nearest[nearest == len(postings)] = len(postings) - 1
                found = found[np.abs(postings[nearest] - found) <= slack]
            if not len(found):
                break
        return found


def passages(item_hashes: np.ndarray) -> list[np.ndarray]:
    """Windows of ``PASSAGE_WORDS`` words; a shorter item is one window."""
    n = len(item_hashes)
    return [item_hashes[i : i + PASSAGE_WORDS] for i in range(max(1, n - PASSAGE_WORDS + 1))] if n else []


def packed_items(items: DataFrame, key: str = "item_id", text: str = "text") -> DataFrame:
    """Word hashes of the items in blocks of at most ``ITEMS_PER_BLOCK``; an empty block comes with every table."""

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, ITEMS_PER_BLOCK):
                some = batch.slice(first, ITEMS_PER_BLOCK)
                for part in text_slices(some.column(1)):
                    words = split_words(part, NOT_WORD, lower=True)
                    row = {
                        "item_ids": some.column(0).slice(part.first, part.rows).to_pylist(),
                        "words": words.hashes.tobytes(), "item_starts": words.rows.astype(np.int64).tobytes(),
                    }
                    yield pa.RecordBatch.from_pylist([row], pa.schema(_ARROW_ITEMS))

    named = items.select(F.coalesce(F.col(key).cast("string"), F.lit("")), text).where(F.col(text).isNotNull())
    nothing = items.sparkSession.createDataFrame([([], b"", np.zeros(1, np.int64).tobytes())], ITEM_BLOCK)
    return named.mapInArrow(packed, ITEM_BLOCK).unionByName(nothing)


_ARROW_ITEMS = [("item_ids", pa.list_(pa.string())), ("words", pa.binary()), ("item_starts", pa.binary())]


class ItemPassages:
    """The distinct passages of a block of items, padded to equal length, and the items they come from."""

    def __init__(self, row: dict):
        words, starts = np.frombuffer(row["words"], np.uint64), np.frombuffer(row["item_starts"], np.int64).tolist()
        items: dict[bytes, set] = {}
        for item, a, b in zip(row["item_ids"], starts, starts[1:]):
            for passage in passages(words[a:b]):
                items.setdefault(passage.tobytes(), set()).add(item)
        self.items = list(items.values())
        self.lengths = np.array([len(passage) // 8 for passage in items], int)
        self.hashes = np.zeros((len(items), PASSAGE_WORDS), np.uint64)
        for i, passage in enumerate(items):
            self.hashes[i, : self.lengths[i]] = np.frombuffer(passage, np.uint64)
        self.beyond = np.arange(PASSAGE_WORDS) >= self.lengths[:, None]


def search(index: DataFrame, items: DataFrame, slack: int = 0) -> DataFrame:
    """For every indexed document and block of items the words covered by passages and their items.

    ``hits`` lists the covered word numbers; ``near_items`` has items of which a
    passage stands with its words up to ``slack`` places off.  A document is named
    by its ``segment`` and ``row`` there.
    """
    schema = "segment long, row int, doc_id long, n_words long, hits array<int>, items array<string>, near_items array<string>"

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, block = None, None
        for batch in batches:
            for number in range(batch.num_rows):
                (row,) = batch.slice(number, 1).to_pylist()
                if block is None or key != (row["item_ids"], row["words"]):
                    key, block = (row["item_ids"], row["words"]), ItemPassages(row)
                segment = Segment(row)
                n = len(segment.doc_ids)
                terms = segment.find(block.hashes.ravel()).reshape(block.hashes.shape)
                possible = np.flatnonzero(((terms >= 0) | block.beyond).all(axis=1))
                hits: list[set] = [set() for _ in range(n)]
                exact: list[set] = [set() for _ in range(n)]
                near: list[set] = [set() for _ in range(n)]
                for i in possible.tolist():
                    passage = terms[i, : block.lengths[i]]
                    about = segment.starts(passage, slack).tolist()
                    for start in about:
                        near[np.searchsorted(segment.word_starts, start + slack, side="right") - 1].update(block.items[i])
                    for start in segment.starts(passage).tolist() if about else ():
                        doc = int(np.searchsorted(segment.word_starts, start, side="right")) - 1
                        first = start - int(segment.word_starts[doc])
                        hits[doc].update(range(first, first + len(passage)))
                        exact[doc].update(block.items[i])
                gap = PASSAGE_WORDS + NEAR_SLACK
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(n, row["segment"])),
                        pa.array(np.arange(n, dtype=np.int32)),
                        pa.array(segment.doc_ids, pa.int64()),
                        pa.array(np.diff(segment.word_starts) - gap),
                        pa.array([sorted(x) for x in hits], pa.list_(pa.int32())),
                        pa.array([sorted(x) for x in exact], pa.list_(pa.string())),
                        pa.array([sorted(x) for x in near], pa.list_(pa.string())),
                    ],
                    names=["segment", "row", "doc_id", "n_words", "hits", "items", "near_items"],
                )

    # The benchmark is a stated set of queries: each of its blocks is put to each segment.
    return index.crossJoin(items).mapInArrow(searched, schema)


def contaminated_words(
    documents: DataFrame, items: DataFrame, item_key: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """For every document its covered words, the items they come from and near matches.

    Null and wordless texts have no words and no hits; without items nothing is
    hit.  Rows that repeat a ``doc_id`` keep their own results.
    """
    index = stored(build_index(documents).withColumn("segment", F.monotonically_increasing_id()), "phrase-index")
    found = search(index, stored(packed_items(items, item_key, item_text), "phrase-items"), NEAR_SLACK)
    merged = lambda c: F.array_sort(F.array_distinct(F.flatten(F.collect_list(c)))).alias(c)
    return found.groupBy("segment", "row").agg(
        F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"), merged("hits"), merged("items"), merged("near_items")
    ).drop("segment", "row")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that stand in passages of the benchmark, and the items hit."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    items = spark.read.parquet(f"{folder}/benchmark.parquet").select("item_id", "text")
    return contaminated_words(documents, items).select(
        "doc_id",
        "n_words",
        F.size("hits").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
        F.size(F.array_except("near_items", "items")).cast("long").alias("n_near_items"),
    )
