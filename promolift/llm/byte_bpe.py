"""Byte-level BPE: encode texts to token ids and decode ids to bytes.

A text is cut by the vocabulary's split pattern and each piece is merged by
itself.  Over the byte positions of a piece lies a segment tree that stores
the leftmost minimum pair rank, so each merge reads the root and updates the
merged pair and its left neighbour in logarithmic time: a piece of a hundred
thousand bytes without a space costs n log n, not n squared.  Workers keep the
pieces they have met, up to a documented number, since words repeat.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from promolift.llm.text_arrays import text_slices

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"

# Contractions, words, numbers, symbols with a leading space; white space by
# itself.  White space is Unicode's White_Space property.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)

# The same pattern for texts up to U+024F, with their letters, numbers and white space written out.
_LETTERS = "A-Za-z\u00aa\u00b5\u00ba\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f"
_NUMBERS = "0-9\u00b2\u00b3\u00b9\u00bc-\u00be"
_WHITE = "\t-\r \u0085\u00a0"
LATIN_SPLIT_PATTERN = (
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{_LETTERS}]+| ?[{_NUMBERS}]+| ?[^{_WHITE}{_LETTERS}{_NUMBERS}]+"
    rf"|[{_WHITE}]+(?![^{_WHITE}])|[{_WHITE}]+"
)

# Pieces a worker remembers before it starts afresh; it changes memory, not results.
REMEMBERED_PIECES = 400_000

_NO_PAIR = 1 << 62
_TREE_CELLS = 1 << 19  # tree leaves held at once


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ids from a rank file (base64 token, space, id)."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Merges:
    """Merges pieces by a vocabulary's ranks, many pieces of similar length at a time.

    Over the byte positions of each piece lies a segment tree, a row of
    ``tree``, whose nodes hold the leftmost minimum pair rank below them.  A
    merge reads the root, joins two live neighbours and updates the paths of
    the positions whose pairs changed.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.size = max(ranks.values(), default=0) + 1
        self.single = np.array([ranks[bytes([b])] for b in range(256)])
        pairs = {
            ranks[token[:i]] * self.size + ranks[token[i:]]: rank
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        }
        self.pairs = np.array(sorted(pairs), np.int64)
        self.merged = np.array([pairs[p] for p in self.pairs.tolist()], np.int64)

    def _leaves(self, left: np.ndarray, right: np.ndarray, at: np.ndarray, width: int) -> np.ndarray:
        """rank * width + position of neighbouring tokens, so that minima are leftmost."""
        wanted = left * self.size + right
        found = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where((self.pairs[found] == wanted) & (right >= 0), self.merged[found] * width + at, _NO_PAIR)

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """Token ids of each piece as 32-bit numbers: lowest pair rank first, leftmost among equals."""
        out: list = [self.ranks[p].to_bytes(4, "little") if p in self.ranks else None for p in pieces]
        by_width: dict[int, list[int]] = {}
        for i, piece in enumerate(pieces):
            if out[i] is None:
                by_width.setdefault(1 << (len(piece) - 1).bit_length(), []).append(i)
        for width, at in by_width.items():
            step = max(1, _TREE_CELLS // width)
            for first in range(0, len(at), step):
                some = at[first : first + step]
                for i, ids in zip(some, self._merge_equal(width, [pieces[i] for i in some])):
                    out[i] = ids
        return out

    def _merge_equal(self, width: int, pieces: list[bytes]) -> list[bytes]:
        count, columns = len(pieces), np.arange(width)
        lengths = np.array([len(p) for p in pieces])
        padded = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8).reshape(count, width)
        live = columns < lengths[:, None]
        # The last column stands for the end: no token, and a neighbour that may be written to.
        ids = np.full((count, width + 1), -1)
        ids[:, :width][live] = self.single[padded[live]]
        after = np.tile(np.append(columns + 1, width), (count, 1))
        after[np.arange(count), lengths - 1] = width
        before = np.tile(np.append(columns - 1, width), (count, 1))
        tree = np.full((count, 2 * width), _NO_PAIR)
        tree[:, width:-1] = self._leaves(ids[:, : width - 1], ids[:, 1:width], columns[:-1], width)
        half = width
        while half > 1:
            tree[:, half // 2 : half] = np.minimum(tree[:, half : 2 * half : 2], tree[:, half + 1 : 2 * half : 2])
            half //= 2
        rows = np.flatnonzero(tree[:, 1] != _NO_PAIR)
        while len(rows):
            merged, i = np.divmod(tree[rows, 1], width)
            j = after[rows, i]
            k = after[rows, j]
            ids[rows, i] = merged
            live[rows, j] = False
            after[rows, i] = k
            before[rows, k] = i
            tree[rows, width + j] = _NO_PAIR
            tree[rows, width + i] = self._leaves(merged, ids[rows, k], i, width)
            inner = i > 0
            p = np.where(inner, before[rows, i], i)
            tree[rows[inner], width + p[inner]] = self._leaves(ids[rows, p], merged, p, width)[inner]
            changed = np.stack([i, j, p]) + width
            while changed[0, 0] > 1:
                changed >>= 1
                tree[rows, changed] = np.minimum(tree[rows, 2 * changed], tree[rows, 2 * changed + 1])
            rows = rows[tree[rows, 1] != _NO_PAIR]
        flat, ends = ids[:, :width][live].astype("<i4").tobytes(), (4 * np.cumsum(live.sum(axis=1))).tolist()
        return [flat[a:b] for a, b in zip([0, *ends], ends)]


class PieceIds:
    """Ids by piece; pieces not met before are merged together, and remembered."""

    def __init__(self, ranks: dict[bytes, int]):
        self.merges = Merges(ranks)
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.known: dict[str, bytes] = {}  # ids as consecutive 32-bit numbers

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        if len(self.known) > REMEMBERED_PIECES:
            self.known.clear()
        split = [split_pieces(text) if text else [] for text in texts]
        new = list(set().union(*split).difference(self.known))
        self.known.update(zip(new, self.merges.merge([piece.encode() for piece in new])))
        ids = self.known.__getitem__
        return [np.frombuffer(b"".join(map(ids, pieces)), np.int32) for pieces in split]


_split = regex.compile(SPLIT_PATTERN).findall
_latin_split = re.compile(LATIN_SPLIT_PATTERN).findall
_beyond_latin = re.compile("[^\0-\u024f]").search


def split_pieces(text: str) -> list[str]:
    """Matches of the split pattern; Latin text takes the faster of two equal patterns."""
    return _split(text) if _beyond_latin(text) else _latin_split(text)


_by_vocabulary: dict[int, PieceIds] = {}


def joined_tokens(tokens: dict[int, bytes], ids: np.ndarray) -> bytes:
    return b"".join(map(tokens.__getitem__, ids.tolist()))


def encode(
    df: DataFrame, ranks: dict[bytes, int], text: str = "text", ids: str = "ids", decoded: str | None = None
) -> DataFrame:
    """``df`` with its ``text`` column replaced by the token ids ``ids array<int>``.

    Null encodes as no ids, as the empty text does.  The text column goes, so
    that it isn't sent back from the workers; ``ids`` must be a new name.  With
    ``decoded``, a column of that name holds the bytes that the ids stand for.
    """
    kept = [c for c in df.columns if c != text]
    schema = df.select(*kept).schema.add(ids, ArrayType(IntegerType()))
    if decoded:
        schema = schema.add(decoded, "binary")
    vocabulary = hash(frozenset(ranks.items()))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if vocabulary not in _by_vocabulary:
            _by_vocabulary[vocabulary] = PieceIds(ranks)
        pieces = _by_vocabulary[vocabulary]
        for batch in batches:
            for part in text_slices(batch.column(text)):
                some = batch.slice(part.first, part.rows)
                rows = pieces.encode(some.column(text).to_pylist())
                out = _with_lists(some, kept, ids, rows)
                if decoded:
                    out = out.append_column(decoded, pa.array([joined_tokens(pieces.tokens, row) for row in rows], pa.binary()))
                yield out

    return df.mapInArrow(encoded, schema)


def decode(df: DataFrame, ranks: dict[bytes, int], ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """``df`` with its ``ids`` column replaced by the bytes they stand for; null gives null."""
    kept = [c for c in df.columns if c != ids]
    schema = df.select(*kept).schema.add(decoded, "binary")
    tokens = {rank: token for token, rank in ranks.items()}

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [None if row is None else joined_tokens(tokens, row) for row in _lists(batch.column(ids))]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(rows, pa.binary())], names=[*kept, decoded]
            )

    return df.mapInArrow(joined, schema)


def _with_lists(batch: pa.RecordBatch, kept: list[str], name: str, rows: list[np.ndarray]) -> pa.RecordBatch:
    offsets = np.concatenate([[0], np.cumsum([len(r) for r in rows], dtype=np.int64)]).astype(np.int32)
    lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(rows) if rows else [], pa.int32()))
    return pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), lists], names=[*kept, name])


def _lists(column: pa.ListArray) -> Iterator[np.ndarray | None]:
    for row in column:
        yield row.values.to_numpy(zero_copy_only=False) if row.is_valid else None


def token_round_trip(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of the ids and of the decoded bytes of every document."""
    ranks = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return encode(documents, ranks, decoded="decoded").select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
