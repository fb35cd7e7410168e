"""Mix sources to target weights: which words of which documents a training run reads, and where.

The words of each source stand one after the other, in ``doc_id`` order, and
are cut into blocks of equal length.  A source's target says how many words the
mix takes from it; a target above the source's size reads it again, up to
``MOST_PASSES`` times.  The mix itself is a table of slots, dealt over output
shards: how many slots of a shard go to each source is drawn from a multinomial
over what is left of the targets, so shards are alike and the totals are exact.
Each pass over a source visits its blocks in a pseudorandom order of its own, a
keyed permutation that any task can compute for any slot; slots and blocks are
then joined by source and block number.

Only one row for each source and shard passes through Spark's driver.  A null
or empty text has no words and is never taken.  A null source is a source.
All draws depend on ``seed`` alone, so a rerun gives the same mix.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from promolift.llm.packed import stored
from promolift.llm.text_arrays import mix as spread

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 1024
SHARDS = 64
MOST_PASSES = 3
WEIGHTS = (5, 2, 1)
SLOTS_AT_ONCE = 1 << 16

SLOTS = "shard int, place long, source_number int, block long, words long"


@dataclass(frozen=True)
class Source:
    name: str | None
    size: int
    target: float


def source_targets(sizes: dict[str | None, int], weights: tuple[int, ...] = WEIGHTS, most_passes: int = MOST_PASSES) -> list[Source]:
    """Words to take from each source; together as many as there are.

    Sources in the order of their names, null last, weigh ``weights`` in turn.
    What a source can't give within ``most_passes`` is shared by the others.
    """
    names = sorted(sizes, key=lambda n: (n is None, n or ""))
    weight = {name: weights[i % len(weights)] for i, name in enumerate(names)}
    targets: dict[str | None, float] = {}
    left = float(sum(sizes.values()))
    while len(targets) < len(names):
        unit = left / sum(weight[n] for n in names if n not in targets)
        full = [n for n in names if n not in targets and unit * weight[n] > most_passes * sizes[n]]
        targets |= {n: float(most_passes * sizes[n]) for n in full}
        left -= sum(targets[n] for n in full)
        if not full:
            targets |= {n: unit * weight[n] for n in names if n not in targets}
    return [Source(n, sizes[n], targets[n]) for n in names]


def permuted(index: np.ndarray, size: np.ndarray | int, key: np.ndarray | int) -> np.ndarray:
    """Each ``index`` below ``size`` at its place in a pseudorandom order; ``key`` picks the order.

    Four Feistel rounds permute the numbers of an even count of bits; those that land at
    ``size`` or above go round again.
    """
    index, size, key = (np.array(a, np.uint64) for a in np.broadcast_arrays(index, size, key))
    half = np.uint64((int(size.max(initial=1)) - 1).bit_length() + 1) // np.uint64(2)
    low = (np.uint64(1) << half) - np.uint64(1)
    todo = np.arange(len(index))
    while len(todo):
        left, right = index[todo] >> half, index[todo] & low
        for turn in range(4):
            left, right = right, left ^ (spread(right + spread(key[todo] * np.uint64(4) + np.uint64(turn))) & low)
        index[todo] = left << half | right
        todo = todo[index[todo] >= size[todo]]
    return index.astype(np.int64)


@dataclass(frozen=True)
class Stream:
    """How often the blocks of one source are read: whole passes, then some blocks of one more."""

    size: int
    taken: int
    block_words: int

    @property
    def blocks(self) -> int:
        return -(-self.size // self.block_words)

    @property
    def slots(self) -> int:
        passes, rest = divmod(self.taken, self.size) if self.size else (0, 0)
        return passes * self.blocks + -(-rest // self.block_words)

    def at(self, slots: np.ndarray, key: int) -> tuple[np.ndarray, np.ndarray]:
        """Block and words of each slot.  A short last block stays last, so passes add up to the target."""
        turn, place = np.divmod(slots, self.blocks)
        whole = self.size // self.block_words
        block = np.full(len(slots), whole)
        inner = place < whole
        block[inner] = permuted(place[inner], whole, spread(turn[inner].astype(np.uint64) + np.uint64(key << 32)))
        words = np.where(inner, self.block_words, self.size % self.block_words)
        rest = self.taken % self.size
        if rest:  # the very last slot takes only the beginning of its block
            words[slots == self.slots - 1] = rest - (rest - 1) // self.block_words * self.block_words
        return block, words


def shard_counts(slots: list[int], shards: int, seed: int) -> np.ndarray:
    """Slots of each source in each shard: multinomial draws from what earlier shards left."""
    left = np.array(slots, np.int64)
    counts = np.zeros((shards, len(slots)), np.int64)
    sizes = np.diff(np.arange(shards + 1) * int(left.sum()) // shards)
    for shard, size in enumerate(sizes.tolist()):
        rng = np.random.default_rng([seed, shard])
        while missing := size - int(counts[shard].sum()):
            free = left - counts[shard]
            counts[shard] += np.minimum(rng.multinomial(missing, free / free.sum()), free)
        left -= counts[shard]
    return counts


def slot_table(spark: SparkSession, streams: list[Stream], shards: int = SHARDS, seed: int = 0) -> DataFrame:
    """The mix as slots: for each place of each shard a source, a block of it and how many of its words count."""
    counts = shard_counts([s.slots for s in streams], shards, seed)
    firsts = np.cumsum(counts, axis=0) - counts
    places = np.cumsum(counts, axis=1) - counts
    runs = [
        (shard, number, int(firsts[shard, number]), int(places[shard, number]), int(counts[shard, number]), int(counts[shard].sum()))
        for shard, number in np.argwhere(counts).tolist()
    ]
    schema = "shard int, source_number int, first long, place long, slots long, shard_slots long"
    pieces = spark.createDataFrame(runs, schema).withColumn("skip", F.explode(F.sequence(F.lit(0), F.col("slots") - 1, F.lit(SLOTS_AT_ONCE))))

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in batch.to_pylist():
                steps = run["skip"] + np.arange(min(SLOTS_AT_ONCE, run["slots"] - run["skip"]))
                block, words = streams[run["source_number"]].at(run["first"] + steps, (seed << 16) + run["source_number"])
                place = permuted(run["place"] + steps, run["shard_slots"], (seed << 16) + run["shard"])
                same = lambda name: pa.array(np.full(len(steps), run[name], np.int32))
                yield pa.RecordBatch.from_arrays(
                    [same("shard"), pa.array(place), same("source_number"), pa.array(block), pa.array(words)],
                    names=["shard", "place", "source_number", "block", "words"],
                )

    return pieces.repartition("shard", "source_number", "skip").mapInArrow(dealt, SLOTS)


def with_starts(sized: DataFrame) -> DataFrame:
    """``start``: words of the same source in documents before this one, by ``doc_id``.

    Documents are range-partitioned, so one large source is spread over many
    tasks; what earlier partitions hold of a source is added from one row for each.
    """
    order = [F.col("doc_id").asc_nulls_last(), F.col("size")]
    dealt = sized.repartitionByRange("source_number", *order).withColumn("part", F.spark_partition_id())
    dealt = stored(dealt, "mix-order")
    earlier = Window.partitionBy("source_number").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy("part", "source_number").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    sums = dealt.groupBy("part", "source_number").agg(F.sum("size").alias("_sum"))
    sums = sums.select("part", "source_number", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    counted = dealt.withColumn("_own", F.coalesce(F.sum("size").over(within), F.lit(0)))
    return counted.join(sums, ["part", "source_number"]).withColumn("start", F.col("_before") + F.col("_own")).drop("part", "_own", "_before")


def packed_blocks(placed: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The blocks of every source with the stretches of documents that they hold, in order."""
    first, last = F.expr(f"start div {block_words}"), F.expr(f"(start + size - 1) div {block_words}")
    pieces = placed.where("size > 0").withColumn("block", F.explode(F.sequence(first, last)))
    begin = F.greatest(F.col("start"), F.col("block") * block_words)
    end = F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * block_words)
    stretch = F.struct(
        (begin - F.col("block") * block_words).alias("at"), "doc_id", "start", (begin - F.col("start")).alias("from"), (end - begin).alias("words")
    )
    return pieces.groupBy("source_number", "block").agg(F.sort_array(F.collect_list(stretch)).alias("stretches"))


@dataclass(frozen=True)
class Mix:
    """``slots``: ``shard, place, source_number, block, words, stretches``; ``documents``: their sizes and places."""

    sources: list[Source]
    documents: DataFrame
    slots: DataFrame

    def stretches(self) -> DataFrame:
        """One row for each stretch of a document that a slot reads: words ``from`` to ``from + words``."""
        rows = self.slots.select("shard", "place", "source_number", F.col("words").alias("_limit"), F.inline("stretches"))
        read = F.least(F.col("words"), F.col("_limit") - F.col("at"))
        return rows.where("at < _limit").withColumn("words", read).drop("_limit")


def mix_sources(
    documents: DataFrame, block_words: int = BLOCK_WORDS, shards: int = SHARDS, seed: int = 0,
    weights: tuple[int, ...] = WEIGHTS, most_passes: int = MOST_PASSES,
) -> Mix:
    """A mix of all documents with as many words as they have, shared by the sources' weights."""
    spark = documents.sparkSession
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = stored(documents.select("doc_id", "source", size.alias("size")), "mix-sizes")
    sizes = {r["source"]: r["size"] for r in sized.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    sources = source_targets(sizes, weights, most_passes)
    streams = [Stream(s.size, round(s.target), block_words) for s in sources]
    numbers = spark.createDataFrame([(s.name, i) for i, s in enumerate(sources)], "_name string, source_number int")
    numbered = sized.join(numbers, sized["source"].eqNullSafe(numbers["_name"])).drop("_name")
    placed = stored(with_starts(numbered), "mix-documents")
    # Both sides grow with the documents, though Spark takes the slots for as few as the runs they come from.
    slots = slot_table(spark, streams, shards, seed).hint("merge").join(packed_blocks(placed, block_words), ["source_number", "block"])
    return Mix(sources, placed, slots)


def mixed_texts(mix: Mix, documents: DataFrame) -> DataFrame:
    """The words of each slot, joined by spaces: ``shard, place, text``.  ``doc_id`` must be unique."""
    texts = documents.select(F.col("doc_id").alias("_doc_id"), F.regexp_extract_all("text", F.lit(WORD), F.lit(0)).alias("_words"))
    stretches = mix.stretches()
    joined = stretches.join(texts, stretches["doc_id"].eqNullSafe(texts["_doc_id"]))
    piece = F.array_join(F.slice("_words", (F.col("from") + 1).cast("int"), F.col("words").cast("int")), " ")
    pieces = joined.select("shard", "place", F.struct("at", piece.alias("text")).alias("piece"))
    ordered = F.sort_array(F.collect_list("piece"))
    return pieces.groupBy("shard", "place").agg(F.array_join(ordered["text"], " ").alias("text"))


def _source_column(sources: list[Source], number: Column, value: str, kind: str) -> Column:
    return F.get(F.array(*[F.lit(getattr(s, value)) for s in sources]).cast(f"array<{kind}>"), number)


def document_shares(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes from every document, repeats counted."""
    mix = mix_sources(spark.read.parquet(f"{folder}/documents.parquet"))
    keys = ["source_number", "start"]  # documents with words differ in these, also where a doc_id repeats
    taken = mix.stretches().groupBy(*keys).agg(F.sum("words").alias("taken"))
    rows = mix.documents.withColumn("start", F.when(F.col("size") > 0, F.col("start"))).join(taken, keys, "left")
    return rows.select(
        "doc_id", "size",
        _source_column(mix.sources, F.col("source_number"), "size", "long").alias("source_size"),
        _source_column(mix.sources, F.col("source_number"), "target", "double").alias("target"),
        F.coalesce("taken", F.lit(0)).cast("long").alias("taken"),
    )
