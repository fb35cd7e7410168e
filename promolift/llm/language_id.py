"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads a text in windows of ``WINDOW`` bytes, forwards and
backwards, and labels every byte position from both states.  A document's
probabilities are the mean over all of its positions, so mixed texts get a
lower score than plain ones.  Training is plain numpy: backpropagation through
time with Adam on a bounded sample of excerpts; scoring reads every byte of
every text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from promolift.llm.text_arrays import TextSlice, text_slices

WINDOW = 64
HIDDEN = 8
UNDETERMINED = "und"

# The classifier is fitted on about this many excerpts of each language, each of this length.
EXCERPTS_PER_LANGUAGE = 500
EXCERPT_CHARS = 1000
TRAINING_STEPS = 300
TRAINING_BATCH = 256

_BLOCK = 2048  # windows scored at once; their states stay in the processor's cache


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return np.float32(0.5) * np.tanh(np.float32(0.5) * x) + np.float32(0.5)


class ByteGru:
    """Weights by name; arrays are (features, windows), so gates are contiguous."""

    def __init__(self, classes: int, hidden: int = HIDDEN, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.hidden, self.classes = hidden, classes
        self.weights = {"out": rng.normal(0, 0.3, (classes, 2 * hidden)), "bias": np.zeros((classes, 1))}
        for side in ("forward", "backward"):
            self.weights[f"{side} bytes"] = rng.normal(0, 0.3, (3 * hidden, 256))
            self.weights[f"{side} state"] = rng.normal(0, 0.3, (3 * hidden, hidden))
        self.weights = {k: v.astype(np.float32) for k, v in self.weights.items()}

    def _states(self, side: str, x: np.ndarray, trace: list | None = None) -> np.ndarray:
        """States after each step of ``x`` (steps, windows); ``trace`` gets what learning needs."""
        n, k = x.shape[1], self.hidden
        by_byte, by_state = self.weights[f"{side} bytes"], self.weights[f"{side} state"]
        state, states = np.zeros((k, n), np.float32), np.empty((len(x), k, n), np.float32)
        for t, step in enumerate(x):
            given, own = np.take(by_byte, step, axis=1), by_state @ state
            gates = _sigmoid(given[: 2 * k] + own[: 2 * k])
            keep, reset = gates[:k], gates[k:]
            new = np.tanh(given[2 * k :] + reset * own[2 * k :])
            if trace is not None:
                trace.append((state, gates, own[2 * k :], new))
            state = new + keep * (state - new)
            states[t] = state
        return states

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        """Class probabilities (steps, classes, windows) of every position of ``x``."""
        both = np.concatenate([self._states("forward", x), self._states("backward", x[::-1])[::-1]], axis=1)
        logits = self.weights["out"] @ both + self.weights["bias"]
        logits -= logits.max(axis=1, keepdims=True)
        np.exp(logits, out=logits)
        logits /= logits.sum(axis=1, keepdims=True)
        return logits

    def gradients(self, x: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy when all positions of a window have its label."""
        traces: dict[str, list] = {"forward": [], "backward": []}
        f = self._states("forward", x, traces["forward"])
        b = self._states("backward", x[::-1], traces["backward"])[::-1]
        both = np.concatenate([f, b], axis=1)
        error = self.weights["out"] @ both + self.weights["bias"]
        error = np.exp(error - error.max(axis=1, keepdims=True))
        error /= error.sum(axis=1, keepdims=True)
        error[:, labels, np.arange(x.shape[1])] -= 1
        error /= x.size
        grads = {"out": np.einsum("tcn,thn->ch", error, both), "bias": error.sum(axis=(0, 2))[:, None]}
        back = self.weights["out"].T @ error
        k = self.hidden
        for side, inputs, slope in (("forward", x, back[:, :k]), ("backward", x[::-1], back[::-1, k:])):
            by_state = self.weights[f"{side} state"]
            by_byte = np.zeros_like(self.weights[f"{side} bytes"])
            grads[f"{side} state"] = np.zeros_like(by_state)
            carried = np.zeros((k, x.shape[1]), np.float32)
            steps = np.empty((len(x), 3 * k, x.shape[1]), np.float32)
            for t in range(len(x) - 1, -1, -1):
                state, gates, own, new = traces[side][t]
                keep, reset = gates[:k], gates[k:]
                total = slope[t] + carried
                d_new = total * (1 - keep) * (1 - new * new)
                d_gates = np.concatenate([total * (state - new), d_new * own]) * gates * (1 - gates)
                d_own = np.concatenate([d_gates, d_new * reset])
                grads[f"{side} state"] += d_own @ state.T
                carried = total * keep + by_state.T @ d_own
                steps[t] = np.concatenate([d_gates, d_new])
            flat = inputs.ravel()
            for i in range(3 * k):
                by_byte[i] = np.bincount(flat, steps[:, i].ravel(), 256)
            grads[f"{side} bytes"] = by_byte
        return grads

    def fit(self, x: np.ndarray, labels: np.ndarray, steps: int = TRAINING_STEPS, seed: int = 1) -> None:
        """Adam on random batches of windows ``x`` (windows, steps), languages drawn equally often."""
        rng = np.random.default_rng(seed)
        share = 1 / np.bincount(labels, minlength=self.classes)[labels]
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for i in range(1, steps + 1):
            chosen = rng.choice(len(x), TRAINING_BATCH, p=share / share.sum())
            rate = 0.03 * (1 - i / (steps + 1)) + 0.001
            for k, g in self.gradients(np.ascontiguousarray(x[chosen].T), labels[chosen]).items():
                first[k] += 0.1 * (g - first[k])
                second[k] += 0.01 * (g * g - second[k])
                size = np.sqrt(second[k] / (1 - 0.99**i)) + 1e-8
                self.weights[k] -= (rate * first[k] / (1 - 0.9**i) / size).astype(np.float32)

    def pooled(self, part: TextSlice) -> np.ndarray:
        """Mean class probabilities over all bytes of each text; 0 for empty texts."""
        sizes = np.diff(part.offsets)
        total = np.zeros((part.rows, self.classes))
        windows, rows, lengths = _windows(part)
        for i in range(0, len(windows), _BLOCK):
            each = self.probabilities(np.ascontiguousarray(windows[i : i + _BLOCK].T))
            inside = np.arange(WINDOW)[:, None] < lengths[i : i + _BLOCK]
            sums = np.einsum("tcn,tn->cn", each, inside.astype(np.float32))
            for c in range(self.classes):
                total[:, c] += np.bincount(rows[i : i + _BLOCK], sums[c], part.rows)
        return total / np.maximum(sizes, 1)[:, None]


def _windows(part: TextSlice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All bytes of a slice in windows that end with spaces where a text ends; their rows and lengths."""
    sizes = np.diff(part.offsets)
    counts = -(-sizes // WINDOW)
    rows = np.repeat(np.arange(part.rows), counts)
    number = np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = part.offsets[rows] + number * WINDOW
    lengths = np.minimum(part.offsets[rows + 1] - starts, WINDOW)
    padded = np.concatenate([part.data, np.full(WINDOW, 0x20, np.uint8)])
    windows = np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[starts].copy()
    windows[np.arange(WINDOW) >= lengths[:, None]] = 0x20
    return windows, rows, lengths


def training_excerpts(labelled: DataFrame, key: str, text: str, lang: str) -> list:
    """About ``EXCERPTS_PER_LANGUAGE`` excerpts of each language, picked by a hash of the key.

    Excerpts start anywhere in their texts.  Sizes don't depend on the table.
    """
    labelled = labelled.where(F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}"))
    counts = {r[lang]: r["count"] for r in labelled.groupBy(lang).count().collect()}
    if not counts:
        return []
    draw = F.pmod(F.xxhash64(F.col(key), F.lit("excerpt")), F.lit(1 << 30)) / F.lit(1 << 30)
    share = F.create_map(*(F.lit(x) for k, n in counts.items() for x in (k, EXCERPTS_PER_LANGUAGE / n)))
    spare = F.greatest(F.length(text) - EXCERPT_CHARS, F.lit(0)) + 1
    start = F.pmod(F.xxhash64(F.col(key)), spare).cast("int") + 1
    excerpt = F.col(text).substr(start, F.lit(EXCERPT_CHARS))
    return labelled.where(draw < share[F.col(lang)]).select(F.col(lang), excerpt.alias(text)).collect()


def fit_language_model(
    labelled: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang"
) -> tuple[list[str], ByteGru | None]:
    """The languages found in ``labelled`` and a network fitted to tell them apart."""
    excerpts = sorted(training_excerpts(labelled, key, text, lang), key=lambda r: (r[0], r[1]))
    languages = sorted({r[0] for r in excerpts})
    if not languages:
        return [], None
    x, labels = [], []
    for part in text_slices(pa.array([r[1] for r in excerpts], pa.string())):
        windows, rows, lengths = _windows(part)
        full = lengths >= min(WINDOW, lengths.max())
        x.append(windows[full])
        labels += [languages.index(excerpts[part.first + r][0]) for r in rows[full].tolist()]
    network = ByteGru(len(languages))
    network.fit(np.concatenate(x), np.array(labels))
    return languages, network


def identify(
    df: DataFrame, languages: list[str], network: ByteGru | None, text: str = "text",
    predicted: str = "lang_pred", score: str = "score", keep_text: bool = False,
) -> DataFrame:
    """``df`` with the most probable language of each text and its probability.

    Null, empty and letterless texts get ``und`` with score 0, as all texts do
    when nothing was learned.  The text column goes unless ``keep_text``.
    """
    letters = "has letters: " + text
    marked = df.withColumn(letters, F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)))
    kept = [c for c in df.columns if keep_text or c != text]
    schema = df.select(*kept).schema.add(predicted, "string").add(score, "double")

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, chance = np.full(batch.num_rows, UNDETERMINED, object), np.zeros(batch.num_rows)
            known = batch.column(letters).to_numpy(zero_copy_only=False).astype(bool)
            if network:
                for part in text_slices(batch.column(text)):
                    pooled = network.pooled(part)
                    at = slice(part.first, part.first + part.rows)
                    best[at] = np.array(languages, object)[pooled.argmax(axis=1)]
                    chance[at] = np.minimum(pooled.max(axis=1), 1)
            best[~known], chance[~known] = UNDETERMINED, 0
            arrays = [*(batch.column(c) for c in kept), pa.array(best, pa.string()), pa.array(chance)]
            yield pa.RecordBatch.from_arrays(arrays, names=schema.names)

    return marked.mapInArrow(label, schema)


def held_out(key: str, parts: int, part: int) -> Column:
    """True for rows that learning must not see: crc32 of the key as text, modulo ``parts``."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % parts == part, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    model = fit_language_model(documents.where(~held_out("doc_id", 4, 2)))
    return identify(documents.select("doc_id", held_out("doc_id", 4, 2).alias("held_out"), "text"), *model)
