"""Interpolated modified Kneser-Ney language model over words, for scoring texts.

Spark counts all word pairs of the training texts.  Each bucket of counts is
written once to the shared checkpoint folder as arrays ordered by hash, and the workers
that score map those files into memory: they read the pages they look at, and
workers of one machine share them.  The model may so be larger than any
worker's memory.

The chance of a word after another is its discounted pair count plus what the
discounts set aside, shared out by how many different words each word follows.
Discounts for counts of 1, 2 and 3 or more come from the counts of counts.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promolift.llm.language_id import held_out
from promolift.llm.packed import BLOCKS, Table, bucket_count, bucket_of, by_bucket, stored, to_blocks
from promolift.llm.text_arrays import TextSlice, mix, split_words, text_slices
from promolift.sinks.store import shared_dir

# Stand before the first and after the last word of every text.
START, END = np.uint64(0x517CC1B727220A95), np.uint64(0xA0761D6478BD642F)

SCORED_BYTES = 4 << 20
PAIRS_HELD = 1 << 20  # pairs that a counting task gathers before it sends them on

_PAIRS = {"before": np.uint64, "word": np.uint64, "count": np.int64}
_WORDS = {"word": np.uint64, "follows": np.int64, "count": np.int64}


def token_pairs(part: TextSlice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, previous word and word of every token; each text ends with one end token."""
    words = split_words(part, lower=True)
    rows = np.arange(part.rows)
    sizes = np.diff(words.rows) + 1
    ends = np.cumsum(sizes) - 1
    tokens = np.empty(int(sizes.sum()), np.uint64)
    is_word = np.ones(len(tokens), bool)
    is_word[ends] = False
    tokens[is_word], tokens[ends] = words.hashes, END
    before = np.append(START, tokens[:-1])
    before[ends - sizes + 1] = START
    return np.repeat(rows, sizes), before, tokens


def pair_hash(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    return mix(before * np.uint64(3) + word)


def _summed(keys: list[np.ndarray], values: list[np.ndarray]) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Distinct rows of ``keys`` in ascending order with the sums of ``values``."""
    order = np.lexsort(keys[::-1])
    keys = [k[order] for k in keys]
    new = np.zeros(len(order), bool)
    new[:1] = True
    for k in keys:
        new[1:] |= k[1:] != k[:-1]
    at = np.flatnonzero(new)
    sums = [np.add.reduceat(v[order], at) if len(at) else v for v in values]
    return [k[at] for k in keys], sums


class ModelFiles:
    """Arrays by name in a shared folder; local ones are mapped into memory where they lie."""

    def __init__(self, folder: str):
        self.folder = folder
        self.local = urlparse(folder).scheme in ("", "file")
        self.maps: dict[str, np.ndarray] = {}

    def _place(self, name: str) -> tuple[fs.FileSystem, str]:
        if self.local:
            return fs.LocalFileSystem(), f"{urlparse(self.folder).path}/{name}.npy"
        return fs.FileSystem.from_uri(f"{self.folder}/{name}.npy")

    def write(self, name: str, values: np.ndarray) -> None:
        """A repeated task writes the same file again; readers never see half of one."""
        system, path = self._place(name)
        system.create_dir(path.rpartition("/")[0], recursive=True)
        part = f"{path}.{uuid.uuid4().hex}"
        with system.open_output_stream(part) as out:
            np.save(out, values)
        system.move(part, path)

    def read(self, name: str) -> np.ndarray:
        if name not in self.maps:
            system, path = self._place(name)
            if system.get_file_info(path).type == fs.FileType.NotFound:  # a bucket without rows
                self.maps[name] = np.zeros(0, np.uint64)
            elif self.local:
                self.maps[name] = np.load(path, mmap_mode="r")
            else:
                with system.open_input_stream(path) as source:
                    self.maps[name] = np.load(io.BytesIO(source.read()))
        return self.maps[name]

    def look_up(self, kind: str, hashes: np.ndarray, fields: list[str], buckets: int, of: np.ndarray | None = None) -> list:
        """Values of ``fields`` for each hash, 0 where the model lacks it; ``of`` tells buckets if not the hashes do."""
        bucket = bucket_of(hashes if of is None else of, buckets)
        order = np.lexsort((hashes, bucket))
        found, starts = np.unique(bucket[order], return_index=True)
        out = [np.zeros(len(hashes), np.int64) for _ in fields]
        for b, first, last in zip(found.tolist(), starts.tolist(), [*starts[1:].tolist(), len(order)]):
            keys = self.read(f"{kind}-{b}-hash")
            if len(keys):
                wanted = hashes[order[first:last]]
                at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
                known = keys[at] == wanted
                for values, field in zip(out, fields):
                    values[order[first:last][known]] = self.read(f"{kind}-{b}-{field}")[at[known]]
        return out


@dataclass(frozen=True)
class KneserNey:
    """Where the counts lie and the few numbers that hold for all of them."""

    folder: str
    buckets: int
    tokens: int
    words: int
    pairs: int
    pair_discounts: tuple[float, float, float]
    word_discounts: tuple[float, float, float]
    set_aside: float  # share of the word level that goes to all words alike

    def log_chances(self, files: ModelFiles, before: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """log10 probability of each word after the one before it, and the word's training count."""
        words, which = np.unique(word, return_inverse=True)
        follows, count = files.look_up("words", words, ["follows", "count"], self.buckets)
        low = (follows - _discount(follows, self.word_discounts)) / max(self.pairs, 1) + self.set_aside / (self.words + 1)
        contexts, context = np.unique(before, return_inverse=True)
        total, n1, n2, n3 = files.look_up("contexts", contexts, ["total", "n1", "n2", "n3"], self.buckets)
        d1, d2, d3 = self.pair_discounts
        rest = np.where(total > 0, (d1 * n1 + d2 * n2 + d3 * n3) / np.maximum(total, 1), 1)
        hashes = pair_hash(before, word)
        pairs, at, pair = np.unique(hashes, return_index=True, return_inverse=True)
        (seen,) = files.look_up("pairs", pairs, ["count"], self.buckets, of=before[at])
        high = (seen - _discount(seen, self.pair_discounts))[pair] / np.maximum(total, 1)[context]
        return np.log10(high + rest[context] * low[which]), count[which]


def _discount(counts: np.ndarray, discounts: tuple[float, float, float]) -> np.ndarray:
    return np.array([0.0, *discounts])[np.minimum(counts, 3)]


def discounts(counts_of_counts: list[int]) -> tuple[float, float, float]:
    """Modified Kneser-Ney discounts from how many counts are 1, 2, 3 and 4; 0.5 where there are too few."""
    n1, n2, n3, n4 = counts_of_counts
    if not all((n1, n2, n3, n4)):
        return 0.5, 0.5, 0.5
    y = n1 / (n1 + 2 * n2)
    found = (1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3)
    return tuple(min(max(d, 0.05), i + 0.95) for i, d in enumerate(found))


def _count_of_counts(counts: np.ndarray) -> list[int]:
    return np.bincount(np.minimum(counts, 5), minlength=6)[1:5].tolist()


def _totals(numbers: list[int]) -> pa.RecordBatch:
    """A bucket's contribution to the model's few global numbers."""
    block = pa.array([np.array(numbers, np.int64).tobytes()], pa.binary())
    return pa.RecordBatch.from_arrays([pa.array([-1], pa.int32()), block], names=["bucket", "block"])


def fit(texts: DataFrame, text: str = "text") -> KneserNey:
    """A model of all texts given; null counts as the empty text."""
    buckets = bucket_count(texts.sparkSession)
    folder = f"{shared_dir(texts.sparkSession)}/language-model-{uuid.uuid4().hex}"

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def gathered() -> pa.RecordBatch:
            (before, word), (count,) = _summed([np.concatenate([h[i] for h in held]) for i in (0, 1)], [np.concatenate([h[2] for h in held])])
            held.clear()
            return to_blocks({"before": before, "word": word, "count": count}, bucket_of(before, buckets))

        held: list[tuple[np.ndarray, ...]] = []
        for batch in batches:
            for part in text_slices(batch.column(0)):
                _, before, word = token_pairs(part)
                (before, word), (count,) = _summed([before, word], [np.ones(len(before), np.int64)])
                held.append((before, word, count))
                if sum(len(h[0]) for h in held) > PAIRS_HELD:
                    yield gathered()
        if held:
            yield gathered()

    def count_pairs(table: Table) -> Iterator[pa.RecordBatch]:
        (before, word), (count,) = _summed([table["before"], table["word"]], [table["count"]])
        files, bucket = ModelFiles(folder), int(bucket_of(before[:1], buckets)[0])
        hashes = pair_hash(before, word)
        order = np.argsort(hashes)
        files.write(f"pairs-{bucket}-hash", hashes[order])
        files.write(f"pairs-{bucket}-count", _small(count[order]))
        levels = [count, *((count == i).astype(np.int64) for i in (1, 2)), (count > 2).astype(np.int64)]
        (context,), sums = _summed([before], levels)
        for name, values in zip(("hash", "total", "n1", "n2", "n3"), (context, *sums)):
            files.write(f"contexts-{bucket}-{name}", values)
        (word,), (follows, tokens) = _summed([word], [np.ones(len(word), np.int64), count])
        yield to_blocks({"word": word, "follows": follows, "count": tokens}, bucket_of(word, buckets))
        yield _totals([*_count_of_counts(count), len(count)])

    def count_words(table: Table) -> Iterator[pa.RecordBatch]:
        (word,), (follows, count) = _summed([table["word"]], [table["follows"], table["count"]])
        files, bucket = ModelFiles(folder), int(bucket_of(word[:1], buckets)[0])
        for name, values in (("hash", word), ("follows", follows), ("count", count)):
            files.write(f"words-{bucket}-{name}", values)
        levels = [int((follows == i).sum()) for i in (1, 2)] + [int((follows > 2).sum())]
        yield _totals([*_count_of_counts(follows), *levels, len(word), int(count.sum())])

    counted = stored(by_bucket(texts.select(text).mapInArrow(pairs, BLOCKS), _PAIRS, count_pairs, BLOCKS), "pair-counts")
    words = by_bucket(counted.where("bucket >= 0"), _WORDS, count_words, BLOCKS)
    pair_totals = _collected(counted.where("bucket < 0"), 5)
    word_totals = _collected(words, 9)
    word_discounts, n_pairs = discounts(word_totals[:4]), pair_totals[4]
    return KneserNey(
        folder, buckets, tokens=word_totals[8], words=word_totals[7], pairs=n_pairs,
        pair_discounts=discounts(pair_totals[:4]), word_discounts=word_discounts,
        set_aside=sum(d * n for d, n in zip(word_discounts, word_totals[4:7])) / n_pairs if n_pairs else 1.0,
    )


def _small(values: np.ndarray) -> np.ndarray:
    """The values as 32-bit numbers if they fit."""
    return values.astype(np.uint32) if values.max(initial=0) < 1 << 32 else values


def _collected(totals: DataFrame, size: int) -> list[int]:
    """Sums of the buckets' numbers: a handful from each bucket."""
    return sum((np.frombuffer(r.block, np.int64) for r in totals.select("block").collect()), np.zeros(size, np.int64)).tolist()


def score(df: DataFrame, model: KneserNey, text: str = "text") -> DataFrame:
    """``df`` with counts and log10 probabilities of each text in place of the text.

    ``base_score`` is that of single words with one added to each count.
    """
    kept = [c for c in df.columns if c != text]
    schema = df.select(*kept).schema.add("n_tokens", "long").add("n_known", "long").add("base_score", "double").add("score", "double")

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = ModelFiles(model.folder)
        for batch in batches:
            for part in text_slices(batch.column(text), SCORED_BYTES):
                rows, before, word = token_pairs(part)
                chances, count = model.log_chances(files, before, word)
                base = np.log10((count + 1) / (model.tokens + model.words + 1))
                some = batch.slice(part.first, part.rows)
                sums = [np.bincount(rows, w, part.rows) for w in (None, count > 0, base, chances)]
                results = [pa.array(sums[0].astype(np.int64)), pa.array(sums[1].astype(np.int64)), *map(pa.array, sums[2:])]
                yield pa.RecordBatch.from_arrays([*(some.column(c) for c in kept), *results], names=schema.names)

    return df.mapInArrow(scored, schema)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probabilities of every document, with the model learned from six sevenths of them."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", held_out("doc_id", 7, 2).alias("held_out"), "text")
    model = fit(documents.where("not held_out"))
    scored = score(documents, model).withColumn("perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")))
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score", "perplexity"
    )
