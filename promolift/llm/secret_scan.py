"""Find keys, tokens and passwords in texts, and take them out.

Three formats are found by their pattern: ``assign`` (a name such as
``password`` with a value), ``access`` (``AKIA...`` key ids) and ``hex`` (long
runs of hexadecimal digits).  Other long unbroken strings go through a battery
of randomness tests.  The question asked of each is how likely ordinary
writing of that length would be to look this disordered:

* chi-squared uniformity over the inferred alphabet (digits, hex, base 32,
  base 64): writing repeats its frequent letters, keys don't;
* a runs test: keys change between digits, capitals and small letters all the time;
* serial correlation: writing alternates vowels and consonants, keys don't.

The combined p-values of the whole corpus are then held to one false-discovery
rate.  Longer strings carry more weight in that step, since short ones can't
give much evidence either way.  Strings that pass are spans of kind ``random``.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from promolift.llm.text_arrays import text_slices

KINDS = ["assign", "access", "hex", "random"]

ASSIGN = re.compile(
    r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
)
ASSIGN_NEEDS = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]"""
ASSIGN_VALUE = 6
ACCESS = re.compile("AKIA[A-Z0-9]+")
ACCESS_LENGTH = 20
HEX_LENGTH = 24

# Shortest string that the randomness tests look at, and the accepted share of false finds.
TESTED_LENGTH = 20
FALSE_DISCOVERY_RATE = 0.01

# What the tests expect of ordinary writing: chance that two letters are equal,
# share of neighbours of different classes, and lag-one correlation of vowels.
TEXT_COINCIDENCE = 0.066
TEXT_CLASS_CHANGES = 0.08
TEXT_VOWEL_CORRELATION = -0.35

# Weights of the length classes 20-31, 32-63 and 64 on; p-values are divided by them.
LENGTH_CLASSES = [32, 64]
LENGTH_WEIGHTS = [0.5, 1.0, 1.5]

# Evidence is -log10(p), counted in steps of a tenth up to this.
MOST_EVIDENCE = 30

_HEX = np.zeros(256, bool)
_HEX[list(b"0123456789abcdef")] = True
_KEY = np.zeros(256, bool)
_KEY[list(b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ+/_=-")] = True

SPAN_TYPE = "array<struct<kind: string, start: int, end: int>>"


def alphabet_size(token: str) -> int:
    """Size of the smallest usual encoding that holds all symbols of ``token``."""
    for size, symbols in ((10, r"\d+"), (16, r"[0-9a-f]+|[0-9A-F]+"), (26, r"[a-z]+|[A-Z]+"), (32, r"[A-Z2-7]+")):
        if re.fullmatch(symbols, token, re.ASCII):
            return size
    return 64


def evidence(token: str) -> float:
    """-log10 of the chance that ordinary writing looks as random as ``token``."""
    token = token.rstrip("=")
    n = len(token)
    if n < TESTED_LENGTH:
        return 0.0
    k = alphabet_size(token)
    squares = sum(c * c for c in Counter(token).values())
    chi2 = k * squares / n - n
    expected = k * (1 + (n - 1) * TEXT_COINCIDENCE) - n
    spread = k * (n - 1) * math.sqrt(2 * TEXT_COINCIDENCE * (1 - TEXT_COINCIDENCE) / (n * (n - 1)))
    uniform = (expected - chi2) / spread

    classes = ["d" if c.isdigit() else "u" if c.isupper() else "l" if c.islower() else "s" for c in token]
    changes = sum(a != b for a, b in zip(classes, classes[1:]))
    mean = (n - 1) * TEXT_CLASS_CHANGES
    runs = (changes - mean) / math.sqrt(mean * (1 - TEXT_CLASS_CHANGES))

    vowels = [c in "aeiouAEIOU" for c in token]
    share = sum(vowels) / n
    if 0 < share < 1:
        together = sum((a - share) * (b - share) for a, b in zip(vowels, vowels[1:])) / (n * share * (1 - share))
    else:
        together = 0.0
    serial = (together - TEXT_VOWEL_CORRELATION) * math.sqrt(n)

    z = (uniform + runs + serial) / math.sqrt(3)
    p = math.erfc(z / math.sqrt(2)) / 2
    return min(MOST_EVIDENCE, -math.log10(p)) if p > 0 else MOST_EVIDENCE


def _length_class(n: int) -> int:
    return sum(n >= edge for edge in LENGTH_CLASSES)


def _runs(inside: np.ndarray, offsets: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Byte ranges of maximal runs of ``inside`` of at least ``least`` bytes, never across rows."""
    if not len(inside):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    edge = np.zeros(len(inside) + 1, bool)
    edge[0] = edge[-1] = True
    edge[1:-1] = inside[1:] != inside[:-1]
    edge[offsets] = True
    at = np.flatnonzero(edge)
    keep = inside[at[:-1]] & (np.diff(at) >= least)
    return at[:-1][keep], at[1:][keep]


def column_spans(column: pa.Array) -> tuple[list[list], list[list]]:
    """For each text its pattern spans and its strings to test with their evidence.

    Both hold ``(start, order of the kind, end, ...)`` in code points.
    """
    spans: list[list] = [[] for _ in range(len(column))]
    tested: list[list] = [[] for _ in range(len(column))]
    for part in text_slices(column):
        points = np.concatenate([[0], np.cumsum((part.data & 0xC0) != 0x80)])
        row_points = points[part.offsets]
        for table, least in ((_HEX, HEX_LENGTH), (_KEY, TESTED_LENGTH)):
            starts, ends = _runs(table[part.data], part.offsets, least)
            rows = np.searchsorted(part.offsets, starts, side="right") - 1
            for row, a, b, start, end in zip(
                (rows + part.first).tolist(), starts.tolist(), ends.tolist(),
                (points[starts] - row_points[rows]).tolist(), (points[ends] - row_points[rows]).tolist(),
            ):
                if table is _HEX:
                    spans[row].append((start, KINDS.index("hex"), end))
                else:
                    tested[row].append((start, end, evidence(part.data[a:b].tobytes().decode())))
    for needs, pattern, kind in ((ASSIGN_NEEDS, ASSIGN, "assign"), ("AKIA", ACCESS, "access")):
        for row in np.flatnonzero(pc.fill_null(pc.match_substring_regex(column, needs), False)).tolist():
            for m in pattern.finditer(column[row].as_py()):
                if len(m[2]) >= ASSIGN_VALUE if kind == "assign" else len(m[0]) >= ACCESS_LENGTH:
                    spans[row].append((m.start(), KINDS.index(kind), m.end()))
    return spans, tested


def evidence_thresholds(df: DataFrame, text: str = "text", rate: float = FALSE_DISCOVERY_RATE) -> list[float]:
    """The least evidence that each length class needs for the corpus-wide false-discovery rate.

    The step-up rule of Benjamini and Hochberg over all tested strings of all
    texts, on p-values divided by the weight of their length class.  Spark sums
    a histogram; the driver sees a few hundred counts, whatever the corpus.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in batches:
            for row in column_spans(batch.column(0))[1]:
                found.update((_length_class(end - start), int(10 * e)) for start, end, e in row)
        keys = sorted(found)
        yield pa.RecordBatch.from_pydict(
            {
                "length_class": pa.array([k[0] for k in keys], pa.int32()),
                "tenths": pa.array([k[1] for k in keys], pa.int32()),
                "n": pa.array([found[k] for k in keys], pa.int64()),
            }
        )

    counts = (
        df.select(text)
        .mapInArrow(count, "length_class int, tenths int, n long")
        .groupBy("length_class", "tenths")
        .agg(F.sum("n").alias("n"))
        .collect()
    )
    total = sum(r.n for r in counts)
    weighted = sorted(
        ((r.tenths / 10 + math.log10(LENGTH_WEIGHTS[r.length_class]), r.n) for r in counts), reverse=True
    )
    least, found = math.inf, 0
    for strength, n in weighted:
        found += n
        if total * 10**-strength <= rate * found:
            least = strength
    return [least - math.log10(w) for w in LENGTH_WEIGHTS]


def find_secrets(df: DataFrame, text: str = "text", spans: str = "spans", redacted: str | None = None) -> DataFrame:
    """``df`` with all secret spans of its texts in place of the ``text`` column.

    ``spans`` is an array of (kind, start, end): code points, end exclusive,
    ordered by start and then kind.  With ``redacted``, a column of that name
    holds the text with each stretch of overlapping spans replaced by
    ``[secret]``.  Null has no spans and stays null.
    """
    kept = [c for c in df.columns if c != text]
    schema = df.select(*kept, F.lit(None).cast(SPAN_TYPE).alias(spans)).schema
    if redacted:
        schema = schema.add(redacted, "string")
    least = evidence_thresholds(df, text)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        struct = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
        for batch in batches:
            column = batch.column(text)
            found, tested = column_spans(column)
            for row, strings in zip(found, tested):
                taken = {(start, end) for start, _, end in row}
                row += [
                    (start, KINDS.index("random"), end)
                    for start, end, e in strings
                    if e >= least[_length_class(end - start)] and (start, end) not in taken
                ]
                row.sort()
            rows = [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in row] for row in found]
            arrays = [*(batch.column(c) for c in kept), pa.array(rows, pa.list_(struct))]
            if redacted:
                arrays.append(_without(column, found))
            yield pa.RecordBatch.from_arrays(arrays, names=schema.names)

    return df.mapInArrow(scan, schema)


def _without(column: pa.Array, found: list[list]) -> pa.Array:
    """The texts with their spans replaced; texts without spans are taken over as they are."""
    rows = [i for i, row in enumerate(found) if row]
    changed = []
    for i in rows:
        text, out, at = column[i].as_py(), [], 0
        for start, _, end in found[i]:
            if start >= at:
                out += [text[at:start], "[secret]"]
            at = max(at, end)
        changed.append("".join([*out, text[at:]]))
    mask = np.zeros(len(column), bool)
    mask[rows] = True
    return pc.replace_with_mask(column, pa.array(mask), pa.array(changed, column.type))


def _of_kinds(kinds: list[str]) -> Column:
    return F.filter("spans", lambda span: span.kind.isin(kinds))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secret spans of every document, with counts and a digest of those found by pattern."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    patterns = KINDS[:3]
    return find_secrets(documents).select(
        "doc_id",
        *(F.size(_of_kinds([kind])).cast("long").alias(f"n_{kind}") for kind in patterns),
        F.sha2(_joined(_of_kinds(patterns)), 256).alias("base_sha256"),
        _joined(F.col("spans")).alias("spans"),
    )
