"""Hard negatives from embeddings: rows of another label that score just below the positives.

Scores are integer inner products of vectors in steps of 1 / ``STEPS``.  To
leave out most products, each row keeps its angles to a few reference
directions.  By the triangle inequality, the angle between two rows lies
between the difference and the sum of their angles to a reference; times the
norms this bounds their score.  A score range so becomes a window of angles:
rows outside it are never scored, and whole blocks are passed over when no
window of an anchor reaches them.  Windows are a little too wide, never too
narrow, so rounding loses nothing, and what they hold is scored exactly.

Rows and anchors are packed into blocks of similar rows.  Every block of
anchors meets every block of rows in some task, joined on a group number;
neither side has to fit anywhere as a whole.  How much the windows leave out
depends on the data: much for clustered vectors, little for random ones.

Rows with a null id, label, vector or component, or with a component that isn't
finite, take no part.  Shorter vectors end in zeros.  Of rows that share an id,
the one with the smallest label and vector counts.  Scores beyond the range of
a long stay at its end.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from promolift.llm.packed import stored

STEPS = 256
POSITIVES = 5
NEGATIVES = 3
LOWEST, HIGHEST = 50, 95  # percent of the positive's score

REFERENCES = 8
REFERENCE_SAMPLE = 2048
ROWS_IN_BLOCK = 4096
ANCHORS_IN_BLOCK = 512
BLOCKS_IN_GROUP = 32
SLACK = 1e-6  # radians, far above the error of an angle

LONGEST = (1 << 63) - 1
NONE = -(1 << 63)  # stands for no score

BLOCK = (
    "first_label long, last_label long, main int, dims int, ids binary, labels binary, vectors binary, angles binary, "
    "positive_ids binary, positive_scores binary"
)


def whole_vectors(column: pa.Array) -> np.ndarray:
    """Components in whole steps, one row for each vector, with zeros after shorter ones."""
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), int(sizes.max(initial=0))))
    out[np.arange(out.shape[1]) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return np.clip(np.floor(out * STEPS), -(2.0**62), 2.0**62)


def angles_to(vectors: np.ndarray, references: np.ndarray) -> np.ndarray:
    """Radians between each vector and each reference; a zero vector is at right angles to all."""
    width = max(vectors.shape[1], references.shape[1])
    wide = lambda a: np.pad(a, ((0, 0), (0, width - a.shape[1])))
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.arccos(np.clip(wide(vectors / np.maximum(norms, 1)) @ wide(references).T, -1, 1))


def reference_directions(rows: DataFrame, count: int = REFERENCES) -> np.ndarray:
    """Directions far from each other, out of a sample of ``REFERENCE_SAMPLE`` rows.

    The choice changes how many rows are scored, not the result.
    """
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(REFERENCE_SAMPLE).select("embedding").toArrow()
    vectors = whole_vectors(sample.column(0).combine_chunks()) if sample.num_rows else np.zeros((0, 0))
    norms = np.linalg.norm(vectors, axis=1)
    units = vectors[norms > 0] / norms[norms > 0, None]
    if not len(units):
        return np.ones((1, 1))
    chosen = units[:1]
    while len(chosen) < min(count, len(units)):
        nearest = (units @ chosen.T).max(axis=1)
        chosen = np.vstack([chosen, units[nearest.argmin()]])
    return chosen


def packed_rows(rows: DataFrame, references: np.ndarray, size: int) -> DataFrame:
    """Blocks of at most ``size`` rows with neighbouring labels and directions.

    ``positives`` (array of ``score, id``) is packed too where ``rows`` has it.
    """
    goals = [c for c in ("positives",) if c in rows.columns]

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            angles = angles_to(whole_vectors(batch.column("embedding")), references)
            place = [pa.array(angles.argmin(axis=1).astype(np.int32)), pa.array(angles.min(axis=1))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *place], names=[*batch.schema.names, "home", "angle"])

    order = ["label", "home", "angle", "vec_id"]
    near = rows.mapInArrow(placed, rows.select("*").schema.add("home", "integer").add("angle", "double"))
    near = near.repartitionByRange(*order).sortWithinPartitions(*order).select("vec_id", "label", "embedding", "home", *goals)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= size:
                table = pa.Table.from_batches(held)
                whole = table.num_rows // size * size
                for first in range(0, whole, size):
                    yield block(table.slice(first, size))
                held = table.slice(whole).to_batches()
        if sum(b.num_rows for b in held):
            yield block(pa.Table.from_batches(held))

    def block(table: pa.Table) -> pa.RecordBatch:
        table = table.combine_chunks()
        vectors = whole_vectors(table.column("embedding").chunk(0))
        angles = angles_to(vectors, references)
        main = int(np.bincount(table.column("home").to_numpy()).argmax())
        order = np.argsort(angles[:, main], kind="stable")  # windows are then ranges of rows
        labels = table.column("label").to_numpy()
        small = vectors.astype(np.int16) if np.abs(vectors).max(initial=0) < 1 << 15 else vectors
        values = {
            "first_label": int(labels.min()), "last_label": int(labels.max()), "main": main, "dims": vectors.shape[1],
            "ids": table.column("vec_id").to_numpy()[order].tobytes(), "labels": labels[order].tobytes(),
            "vectors": small[order].tobytes(), "angles": angles[order].tobytes(), "positive_ids": None, "positive_scores": None,
        }
        if goals:
            ids, scores = (np.full((len(order), POSITIVES), NONE) for _ in range(2))
            for row, positives in enumerate(table.column("positives").take(pa.array(order)).to_pylist()):
                for i, positive in enumerate(positives):
                    ids[row, i], scores[row, i] = positive["id"], positive["score"]
            values |= {"positive_ids": ids.tobytes(), "positive_scores": scores.tobytes()}
        return pa.RecordBatch.from_pylist([values], schema)

    schema = pa.schema([(name, {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}[kind]) for name, kind in (c.split() for c in BLOCK.split(", "))])
    return near.mapInArrow(packed, BLOCK)


class Block:
    """A packed block, read back."""

    def __init__(self, row: dict):
        self.main = row["main"]
        self.ids = np.frombuffer(row["ids"], np.int64)
        self.labels = np.frombuffer(row["labels"], np.int64)
        n = len(self.ids)
        self.angles = np.frombuffer(row["angles"], np.float64).reshape(n, -1)
        kind = np.int16 if len(row["vectors"]) == 2 * n * row["dims"] else np.float64
        self.vectors = np.frombuffer(row["vectors"], kind).reshape(n, row["dims"]).astype(np.float64)
        self.norms = np.linalg.norm(self.vectors, axis=1)
        if row["positive_ids"]:
            self.positive_ids, self.positive_scores = (
                np.frombuffer(row[c], np.int64).reshape(n, POSITIVES) for c in ("positive_ids", "positive_scores")
            )


def products(anchors: Block, which: np.ndarray, rows: Block, window: slice) -> np.ndarray:
    """Exact inner products of some anchors with a range of rows."""
    a, b = anchors.vectors[which], rows.vectors[window]
    width = min(a.shape[1], b.shape[1])
    a, b = a[:, :width], b[:, :width]
    # Sums of whole numbers below 2^53 are exact in floating point, in any order.
    exact = anchors.norms[which].max(initial=0) * rows.norms[window] < 2.0**53
    if exact.all():
        return (a @ b.T).astype(np.int64)
    out = np.empty((len(a), len(b)), np.int64)
    out[:, exact] = a @ b[exact].T
    long = a.astype(np.int64).astype(object) @ b[~exact].astype(np.int64).astype(object).T
    out[:, ~exact] = np.clip(long, -LONGEST, LONGEST)
    return out


def windows(anchors: Block, rows: Block, lowest: np.ndarray, highest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last row (exclusive) that each anchor may score with between ``lowest`` and ``highest``."""
    least, most = rows.norms.min(), rows.norms.max()
    with np.errstate(divide="ignore", invalid="ignore"):
        cosine_from = np.nan_to_num(lowest / (anchors.norms * np.where(lowest > 0, most, least)), nan=-1)
        cosine_to = np.nan_to_num(highest / (anchors.norms * np.where(highest > 0, least, most)), nan=1)
    farthest = np.arccos(np.clip(cosine_from, -1, 1))[:, None] + SLACK
    nearest = np.arccos(np.clip(cosine_to, -1, 1))[:, None] - SLACK
    begin = np.maximum(anchors.angles - farthest, nearest - anchors.angles)
    end = np.minimum(anchors.angles + farthest, 2 * np.pi - nearest - anchors.angles)
    reached = ((begin <= rows.angles.max(axis=0)) & (end >= rows.angles.min(axis=0))).all(axis=1)
    main = np.ascontiguousarray(rows.angles[:, rows.main])
    first = np.searchsorted(main, begin[:, rows.main], "left")
    last = np.searchsorted(main, end[:, rows.main], "right")
    return first, np.where(reached, last, first)


class Best:
    """The highest scores of each line, ties by smaller id."""

    def __init__(self, lines: int, kept: int):
        self.scores = np.full((lines, kept), NONE)
        self.ids = np.full((lines, kept), LONGEST)

    def add(self, line: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        good = scores >= self.scores[line, -1]
        if not good.any():
            return
        lines, kept = self.scores.shape
        line = np.concatenate([np.repeat(np.arange(lines), kept), line[good]])
        ids = np.concatenate([self.ids.ravel(), ids[good]])
        scores = np.concatenate([self.scores.ravel(), scores[good]])
        order = np.lexsort((ids, ~scores, line))
        rank = np.arange(len(order)) - np.searchsorted(line[order], np.arange(lines))[line[order]]
        order = order[rank < kept]
        self.scores, self.ids = scores[order].reshape(lines, kept), ids[order].reshape(lines, kept)


def _add_positives(anchors: Block, rows: Block, best: Best) -> None:
    first, last = windows(anchors, rows, best.scores[:, -1].astype(float), np.full(len(anchors.ids), np.inf))
    which = np.flatnonzero(first < last)
    if len(which):
        window = slice(int(first[which].min()), int(last[which].max()))
        same = (anchors.labels[which, None] == rows.labels[window]) & (anchors.ids[which, None] != rows.ids[window])
        if same.any():
            at, row = np.nonzero(same)
            best.add(which[at], rows.ids[window][row], products(anchors, which, rows, window)[at, row])


def percent_of(scores: np.ndarray, percent: int) -> np.ndarray:
    """``scores * percent / 100`` rounded down, without leaving the range of a long."""
    return scores // 100 * percent + scores % 100 * percent // 100


def _add_negatives(anchors: Block, rows: Block, best: Best) -> None:
    """Line ``i * POSITIVES + j`` holds the negatives of anchor ``i`` and its positive ``j``."""
    scores = anchors.positive_scores
    low = np.where(scores == NONE, LONGEST, -percent_of(-scores, LOWEST))
    high = np.where(scores == NONE, NONE, percent_of(scores, HIGHEST))
    low = np.maximum(low, best.scores[:, -1].reshape(low.shape))
    open_ = low <= high
    first, last = windows(
        anchors, rows, np.where(open_, low, LONGEST).min(axis=1).astype(float), np.where(open_, high, NONE).max(axis=1).astype(float)
    )
    which = np.flatnonzero((first < last) & open_.any(axis=1))
    if len(which):
        window = slice(int(first[which].min()), int(last[which].max()))
        found = products(anchors, which, rows, window)
        other = anchors.labels[which, None] != rows.labels[window]
        for j in range(POSITIVES):
            at, row = np.nonzero(other & (found >= low[which, j, None]) & (found <= high[which, j, None]))
            best.add(which[at] * POSITIVES + j, rows.ids[window][row], found[at, row])


def _meetings(anchors: DataFrame, rows: DataFrame, groups: int) -> DataFrame:
    """Every block of anchors beside every block of rows, as structs ``a`` and ``r``."""
    pack = lambda df, name: F.struct(*df.columns).alias(name)
    dealt = rows.select(F.pmod(F.xxhash64("ids"), F.lit(groups)).cast("int").alias("group"), pack(rows, "r"))
    copied = anchors.select(F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"), pack(anchors, "a"))
    return copied.repartition(groups, "group").join(dealt.repartition(groups, "group"), "group").select("a", "r")


def _best_rows(meetings: DataFrame, lines: int, kept: int, add: Callable[[Block, Block, Best], None]) -> DataFrame:
    """The best rows of each anchor (``lines`` lists each) among the blocks that a task sees with it."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, anchors, best = None, None, None
        for batch in batches:
            for i in range(batch.num_rows):
                a, r = batch.column(0)[i].as_py(), batch.column(1)[i].as_py()
                if a["ids"] != key:
                    if key:
                        yield listed(anchors, best)
                    key, anchors = a["ids"], Block(a)
                    best = Best(len(anchors.ids) * lines, kept)
                add(anchors, Block(r), best)
        if key:
            yield listed(anchors, best)

    def listed(anchors: Block, best: Best) -> pa.RecordBatch:
        line, rank = np.nonzero(best.scores > NONE)
        positives = [anchors.positive_ids, anchors.positive_scores] if lines > 1 else [anchors.ids, anchors.ids]
        columns = [anchors.ids[line // lines], *(p.ravel()[line] for p in positives), best.ids[line, rank], best.scores[line, rank]]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=names)

    names = ["anchor_id", "positive_id", "positive_score", "id", "score"]
    return meetings.mapInArrow(found, ", ".join(f"{n} long" for n in names))


def _ranked(found: DataFrame, keys: list[str], kept: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= kept)


def hard_negatives(rows: DataFrame, is_anchor: str) -> DataFrame:
    """For each anchor and each of its best ``POSITIVES`` rows of the same label, the best ``NEGATIVES`` of other labels.

    ``rows`` has ``vec_id``, a whole-number ``label`` and ``embedding``; ``is_anchor`` is a condition on ``vec_id``.
    Negatives score between ``LOWEST`` and ``HIGHEST`` percent of the positive.
    """
    spark = rows.sparkSession
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rows = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
    rows = rows.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.min(F.struct(F.col("label").cast("long").alias("label"), "embedding")).alias("row")
    )
    rows = stored(rows.select("vec_id", "row.label", "row.embedding"), "vectors")
    references = reference_directions(rows)
    blocks = stored(packed_rows(rows, references, ROWS_IN_BLOCK), "vector-blocks")
    count = blocks.count()
    groups = max(1, min(count, max(int(spark.conf.get("spark.sql.shuffle.partitions")), count // BLOCKS_IN_GROUP)))

    anchors = rows.where(is_anchor)
    pairs = _meetings(packed_rows(anchors, references, ANCHORS_IN_BLOCK), blocks, groups)
    shared = pairs.where("a.first_label <= r.last_label and r.first_label <= a.last_label")
    positives = _ranked(_best_rows(shared, 1, POSITIVES, _add_positives), ["anchor_id"], POSITIVES)
    listed = positives.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("score", "id")).alias("positives"))

    pairs = _meetings(packed_rows(anchors.join(listed, "vec_id"), references, ANCHORS_IN_BLOCK), blocks, groups)
    others = pairs.where("a.first_label <> r.last_label or r.first_label <> a.last_label")
    found = _best_rows(others, POSITIVES, NEGATIVES, _add_negatives)
    return _ranked(found, ["anchor_id", "positive_id"], NEGATIVES).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
