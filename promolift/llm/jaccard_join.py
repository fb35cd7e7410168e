"""Near-duplicate documents: a join on parity sketches, exact for Jaccard similarity.

A document is the set of its distinct five-word shingles.  Each shingle flips
one bit of a long sketch, so two sketches differ in at most as many bits as the
sets differ in shingles.  Sets with similarity 0.8 or more differ in at most a
ninth of their summed sizes.  In each band of sizes the sketch is cut into more
blocks than that, so linked sets agree on some blocks exactly (pigeonhole).
Small sets have too few shingles to fill blocks; each shingle is a block there.

1. Every set sends its blocks, as hashes, to the blocks' buckets.
   Blocks that only one set has can't agree with anything; a set with more of
   those than it may differ in has no partner.  Most documents end here.
2. The others are joined on their rarest blocks, as many as needed to be sure.
   Very common blocks, from licence lines or shared passages, are rarely among them.
3. Candidates are verified on the full sets.  First each set is held against
   one partner; then only pairs that aren't connected yet are, and only if the
   Hamming distance of their sketches allows a link.  A group of thousands of
   edited copies so costs thousands of comparisons, not millions.

Equal sets count as one throughout, and all of their documents get its result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promolift.llm.components import connected_components
from promolift.llm.packed import BLOCKS, Table, bucket_count, bucket_of, by_bucket, stored, to_blocks
from promolift.llm.text_arrays import TextSlice, mix, ranges, rolling, split_words, text_slices

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80

# Smaller sets are one band, joined on single shingles.
SMALL_SET = 69
# Sizes in a higher band differ by less than this factor; blocks hold a few shingles each.
BAND_RATIO = 1.6
SKETCH_BITS_PER_BLOCK = 1 << 20

# Sets of one group that are compared with each other in one task.
GROUP_PART = 4096

_ALL_SHORT = np.uint64(0x5851F42D4C957F2D)


def shingle_sets(part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """Rows and hashes of the distinct shingles of a slice, ordered by row and hash.

    A text with fewer words than a shingle has one shingle: all its words.
    """
    words = split_words(part, lower=True)
    counts = np.diff(words.rows)
    shingles = rolling(words.hashes, SHINGLE_WORDS)
    firsts = ranges(words.rows[:-1], np.maximum(counts - SHINGLE_WORDS + 1, 0))
    rows = np.repeat(np.arange(part.rows), np.maximum(counts - SHINGLE_WORDS + 1, 0))
    hashes = shingles[firsts]
    for size in range(1, SHINGLE_WORDS):
        short = np.flatnonzero(counts == size)
        if len(short):
            rows = np.append(rows, short)
            hashes = np.append(hashes, mix(rolling(words.hashes, size)[words.rows[short]] ^ (_ALL_SHORT * np.uint64(size))))
    order = np.lexsort((hashes, rows))
    rows, hashes = rows[order], hashes[order]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])
    return rows[new], hashes[new]


def set_ids(rows: np.ndarray, hashes: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """A 63-bit id of each row's set, from all of its shingles, and the set sizes; id 0 is the empty set."""
    edges = np.searchsorted(rows, np.arange(count + 1))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(hashes + np.uint64(1)), dtype=np.uint64)])
    sizes = np.diff(edges)
    ids = mix(sums[edges[1:]] - sums[edges[:-1]] + sizes.astype(np.uint64)) >> np.uint64(1)
    return np.where(sizes > 0, ids, 0).astype(np.int64), sizes


def most_different(size: np.ndarray | int) -> np.ndarray | int:
    """The most shingles in which a set of this size and a linked one can differ, in all."""
    return _difference(size, size * 100 // SIMILARITY_PERCENT)


def _difference(size: np.ndarray | int, other: np.ndarray | int) -> np.ndarray | int:
    return (size + other) * (100 - SIMILARITY_PERCENT) // (100 + SIMILARITY_PERCENT)


def _band(size: np.ndarray) -> np.ndarray:
    return np.searchsorted(_BAND_STARTS, size, side="right") - 1


_BAND_STARTS = np.array([1, *(math.ceil(SMALL_SET * BAND_RATIO**i) for i in range(60))])


def block_keys(ids: np.ndarray, sizes: np.ndarray, shingles: np.ndarray) -> Table:
    """Keys of the sketch blocks of distinct sets, in each band where a partner may be.

    ``agree`` is how many of a set's keys a partner must share, ``keys`` how many
    it has.  Both follow from the band and the size alone.  Empty blocks have keys
    too: without them, a set whose shingles fell into few blocks could miss a partner.
    """
    band = _band(sizes)
    smallest = -(-sizes * SIMILARITY_PERCENT // 100)
    lower = np.flatnonzero(_band(smallest) < band)
    member = np.append(np.arange(len(ids)), lower)
    band = np.append(band, band[lower] - 1)
    size, small, highest = sizes[member], band == 0, _BAND_STARTS[band + 1] - 1
    # Partners of a set in its own band may come from the band above; in the band below they are that band's own.
    differ = np.where(np.arange(len(member)) < len(ids), most_different(size), _difference(size, highest))
    differ = np.where(small, size * (100 - SIMILARITY_PERCENT) // 100, differ)
    keys = np.where(small, size, most_different(highest) * 5 // 4 + 2)

    starts = np.cumsum(sizes) - sizes
    at = np.repeat(np.arange(len(member)), size)
    values = shingles[ranges(starts[member], size)]
    position = mix(values ^ np.uint64(0x1234567)) >> np.uint64(32)
    block = (position * keys[at].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
    block = np.where(small[at], np.arange(len(at)) - (np.cumsum(size) - size)[at], block)
    # The block's flipped bits as one number: bits flipped twice cancel out, as in the sketch.
    flips = np.where(small[at], values, mix((values & np.uint64(SKETCH_BITS_PER_BLOCK - 1)) + np.uint64(77)))
    first = np.cumsum(keys) - keys
    place = first[at] + block
    order = np.argsort(place, kind="stable")
    place, flips = place[order], flips[order]
    new = np.flatnonzero(np.append(True, place[1:] != place[:-1])[: len(place)])
    owner = np.repeat(np.arange(len(member)), keys)
    parity = np.zeros(len(owner), np.uint64)
    if len(new):
        parity[place[new]] = np.bitwise_xor.reduceat(flips, new)
    number = np.where(small[owner], 0, np.arange(len(owner)) - first[owner]).astype(np.uint64)
    return {
        "key": mix(parity + mix((band[owner].astype(np.uint64) << np.uint64(40)) + number)),
        "set": ids[member][owner],
        "band": band[owner].astype(np.uint8),
        "keys": keys[owner].astype(np.int32),
        "agree": (keys - differ)[owner].astype(np.int32),
    }


_KEY_TYPES = {"key": np.uint64, "set": np.int64, "band": np.uint8, "keys": np.int32, "agree": np.int32}
_SHARED_TYPES = _KEY_TYPES | {"sets": np.int32}


def _shared_keys(table: Table, buckets: int) -> Iterator[pa.RecordBatch]:
    """Keys that several sets have, sent on to the buckets of those sets."""
    order = np.lexsort((table["set"], table["key"]))
    table = {k: v[order] for k, v in table.items()}
    key, owner = table["key"], table["set"]
    once = np.append(True, (key[1:] != key[:-1]) | (owner[1:] != owner[:-1]))[: len(key)]
    table = {k: v[once] for k, v in table.items()}
    _, group, sizes = np.unique(table["key"], return_inverse=True, return_counts=True)
    shared = sizes[group] > 1
    table = {k: v[shared] for k, v in table.items()} | {"sets": sizes[group][shared].astype(np.int32)}
    yield to_blocks(table, bucket_of(mix(table["set"].astype(np.uint64)), buckets))


def _rarest_keys(table: Table) -> Iterator[pa.RecordBatch]:
    """For sets that can have a partner, enough of their rarest keys to meet it."""
    order = np.lexsort((table["key"], table["sets"], table["band"], table["set"]))
    table = {k: v[order] for k, v in table.items()}
    new = np.append(True, (np.diff(table["set"]) != 0) | (np.diff(table["band"]) != 0))[: len(order)]
    starts = np.flatnonzero(new)
    shared = np.diff(np.append(starts, len(order)))
    rank = np.arange(len(order)) - np.repeat(starts, shared)
    shared = np.repeat(shared, shared)
    # Keys of one set only come first in the order of rarity and take their places.
    places = table["keys"] - table["agree"] + 1 - (table["keys"] - shared)
    chosen = (shared >= table["agree"]) & (rank < places)
    yield pa.RecordBatch.from_arrays(
        [
            pa.array(table["key"][chosen].view(np.int64)),
            pa.array(table["set"][chosen]),
            pa.array((table["keys"] - shared)[chosen].astype(np.int32)),
        ],
        names=["key", "set_id", "own_keys"],
    )


def one_key_for_each_group(keys: DataFrame) -> DataFrame:
    """Only one of the keys that the very same sets share, with the number of these sets."""
    groups = keys.groupBy("key").agg(F.bit_xor(F.xxhash64("set_id")).alias("group"), F.count("*").alias("sets"))
    return keys.join(groups.groupBy("group", "sets").agg(F.min("key").alias("key")).drop("group"), "key")


def document_sets(df: DataFrame, key: str, text: str) -> DataFrame:
    """Set id and number of shingles of every row; the text goes."""

    def identified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sizes = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for part in text_slices(batch.column(1)):
                found = set_ids(*shingle_sets(part), part.rows)
                ids.append(found[0])
                sizes.append(found[1])
            arrays = [batch.column(0), pa.array(np.concatenate(ids)), pa.array(np.concatenate(sizes))]
            yield pa.RecordBatch.from_arrays(arrays, names=["doc_id", "set_id", "n_shingles"])

    return df.select(F.col(key).cast("long"), text).mapInArrow(identified, "doc_id long, set_id long, n_shingles long")


def _sketch_blocks(df: DataFrame, text: str, buckets: int) -> DataFrame:
    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tables: list[Table] = []
            seen: set[int] = set()
            for part in text_slices(batch.column(0)):
                rows, hashes = shingle_sets(part)
                ids, sizes = set_ids(rows, hashes, part.rows)
                first = np.zeros(part.rows, bool)
                first[np.unique(ids, return_index=True)[1]] = True
                first &= (sizes > 0) & ~np.isin(ids, np.fromiter(seen, np.int64, len(seen)))
                seen.update(ids[first].tolist())
                if first.any():
                    tables.append(block_keys(ids[first], sizes[first], hashes[first[rows]]))
            if tables:
                table = {k: np.concatenate([t[k] for t in tables]) for k in tables[0]}
                yield to_blocks(table, bucket_of(table["key"], buckets))

    return df.select(text).mapInArrow(sketched, BLOCKS)


def _sets_of(df: DataFrame, text: str) -> DataFrame:
    """Shingles of each row's text, as bytes, where the text is the one that ``set_id`` means."""

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(1)):
                rows, hashes = shingle_sets(part)
                edges = np.searchsorted(rows, np.arange(part.rows + 1))
                found = [hashes[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:])]
                sketches = [parity_sketch(hashes[a:b]) for a, b in zip(edges[:-1], edges[1:])]
                ids = batch.column(0).slice(part.first, part.rows)
                sets = pa.RecordBatch.from_arrays(
                    [ids, pa.array(found, pa.binary()), pa.array(sketches, pa.binary())], names=["set_id", "shingles", "sketch"]
                )
                yield sets.filter(pa.array(ids.to_numpy() == set_ids(rows, hashes, part.rows)[0]))

    return df.select("set_id", text).mapInArrow(listed, "set_id long, shingles binary, sketch binary")


def verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` of set ids that reach the similarity."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = np.frombuffer(x.as_py(), np.uint64), np.frombuffer(y.as_py(), np.uint64)
                both = len(np.intersect1d(x, y, assume_unique=True))
                linked.append(100 * both >= SIMILARITY_PERCENT * (len(x) + len(y) - both))
            yield batch.select([0, 1]).filter(pa.array(linked, pa.bool_()))

    left = sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("right"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right").mapInArrow(compare, "a long, b long")


def parity_sketch(shingles: np.ndarray) -> bytes:
    """One flipped bit for each shingle; a power of two of bits, at least twice as many as shingles.

    Longer sketches fold onto shorter ones by exclusive or, which keeps the bound.
    """
    bits = max(64, 1 << (2 * len(shingles) - 1).bit_length()) if len(shingles) else 64
    flips = np.bincount((mix(shingles + np.uint64(5)) & np.uint64(bits - 1)).astype(np.int64), minlength=bits)
    return np.packbits(flips & 1 == 1, bitorder="little").tobytes()


def folded_sketches(sketches: list[bytes]) -> np.ndarray:
    """Sketches of different lengths as rows of 64-bit numbers, folded to the shortest."""
    shortest = min(map(len, sketches)) // 8
    return np.stack([np.bitwise_xor.reduce(np.frombuffer(x, np.uint64).reshape(-1, shortest)) for x in sketches])


def _unconnected_pairs(group: pa.Table) -> pa.Table:
    """Pairs of a group that aren't in one component yet and whose sketches allow a link.

    ``left`` and ``right`` tell the parts of a large group that meet here.
    """
    ids, roots, sizes, parts = (group.column(c).to_numpy() for c in ("set_id", "root", "n_shingles", "part"))
    across = group.column("left")[0].as_py() != group.column("right")[0].as_py()
    a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    if (roots != roots[0]).any():
        sketches = folded_sketches(group.column("sketch").to_pylist())
        for i in range(len(ids) - 1):
            other = i + 1 + np.flatnonzero((roots[i + 1 :] != roots[i]) & ((parts[i + 1 :] != parts[i]) == across))
            distance = np.bitwise_count(sketches[other] ^ sketches[i]).sum(axis=1)
            other = other[distance <= _difference(sizes[other], sizes[i])]
            a.append(np.minimum(ids[other], ids[i]))
            b.append(np.maximum(ids[other], ids[i]))
    return pa.table({"a": np.concatenate(a), "b": np.concatenate(b)})


def open_pairs(keys: DataFrame, roots: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` that share a key, may be linked and aren't connected yet.

    Groups larger than ``GROUP_PART`` are cut into parts and every two parts
    meet in a task of their own, so no task holds more than two parts.
    """
    rooted = keys.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    mixed = rooted.groupBy("key").agg((F.min("root") != F.max("root")).alias("mixed")).where("mixed").select("key")
    count = F.ceil(F.col("sets") / GROUP_PART).cast("int")
    members = (
        rooted.join(mixed, "key")
        .withColumn("part", F.pmod(F.hash("set_id"), count))
        .withColumn("other", F.explode(F.sequence(F.lit(0), count - 1)))
        .select("key", "set_id", "root", "part", F.least("part", "other").alias("left"), F.greatest("part", "other").alias("right"))
        .join(sets.select("set_id", "sketch", (F.length("shingles") / 8).cast("long").alias("n_shingles")), "set_id")
    )
    return members.groupBy("key", "left", "right").applyInArrow(_unconnected_pairs, "a long, b long").distinct()


def linked_documents(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For every row its number of shingles and the smallest key reachable over links.

    Columns ``doc_id``, ``n_shingles`` and ``component_id``.  Rows without
    words have no links and stand for themselves.  A null key takes part in
    links, but is nobody's smallest key.
    """
    buckets = bucket_count(df.sparkSession)
    documents = stored(document_sets(df, key, text), "document-sets")
    shared = by_bucket(_sketch_blocks(df, text, buckets), _KEY_TYPES, lambda t: _shared_keys(t, buckets), BLOCKS)
    schema = "key long, set_id long, own_keys int"
    keys = stored(by_bucket(shared, _SHARED_TYPES, _rarest_keys, schema), "rare-keys")
    keys = stored(one_key_for_each_group(keys), "group-keys")

    # One text for each set that may have a partner.
    holders = documents.join(keys.select("set_id").distinct(), "set_id").groupBy("set_id").agg(F.min("doc_id").alias("holder"))
    texts = df.select(F.col(key).cast("long").alias("doc_id"), text)
    texts = texts.join(holders, texts.doc_id.eqNullSafe(holders.holder))
    sets = stored(_sets_of(texts, text).dropDuplicates(["set_id"]), "candidate-sets")

    # Each set against one partner: the one with the fewest keys of its own, as the
    # original of many edited copies has, among those that it shares a key with.
    plainest = keys.groupBy("key").agg(F.min(F.struct("own_keys", "set_id")).alias("plainest"))
    first = keys.join(plainest, "key").groupBy(F.col("set_id").alias("a")).agg(F.min("plainest")["set_id"].alias("b"))
    links = stored(verified(first.where("a <> b"), sets), "links")
    roots = connected_components(links)

    # Then all pairs that share a key, may be linked and aren't connected yet.
    more = verified(open_pairs(keys, roots, sets), sets)
    roots = connected_components(links.unionByName(more))

    rooted = documents.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    smallest = rooted.where("n_shingles > 0").groupBy("root").agg(F.min("doc_id").alias("smallest"))
    return rooted.join(smallest, "root", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("smallest")).otherwise(F.col("doc_id")).alias("component_id")
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return linked_documents(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
