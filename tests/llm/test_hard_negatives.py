"""Hard negatives against scoring all pairs, on made-up vectors."""

import math

import numpy as np
import pytest

from promolift.llm import hard_negatives as hn

SCHEMA = "vec_id long, label int, embedding array<double>, score int, ids string"


def by_all_pairs(rows, step):
    valid = {}
    for i, label, vector, *_ in rows:
        if i is not None and label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            row = (label, vector)
            valid[i] = min(valid.get(i, row), row)
    whole = {i: [math.floor(256 * x) for x in vector] for i, (_, vector) in valid.items()}
    out = set()
    for anchor in valid:
        if anchor % step:
            continue
        scores = {i: max(-hn.LONGEST, min(hn.LONGEST, sum(a * b for a, b in zip(whole[anchor], v)))) for i, v in whole.items() if i != anchor}
        best = sorted(scores, key=lambda i: (-scores[i], i))
        label = valid[anchor][0]
        for positive in [i for i in best if valid[i][0] == label][:5]:
            p = scores[positive]
            fitting = [i for i in best if valid[i][0] != label and 50 * p <= 100 * scores[i] <= 95 * p]
            out |= {(anchor, positive, rank, i, p, scores[i]) for rank, i in enumerate(fitting[:3], 1)}
    return out


def made_up_vectors(kind):
    rng = np.random.default_rng(5)
    if kind == "random":
        vectors = rng.normal(size=(700, 16)) / 4
    elif kind == "clustered":
        centres = rng.normal(size=(12, 8))
        vectors = centres[rng.integers(0, 12, 700)] * rng.choice([0.1, 1, 3], (700, 1)) + rng.normal(size=(700, 8)) * 0.05
    else:  # few different values, so many ties
        vectors = rng.integers(-1, 2, size=(700, 3)) / 2
    rows = [(i, int(rng.integers(0, 4)), v.tolist()) for i, v in enumerate(vectors)]
    rows += [(None, 1, [1.0]), (900, None, [1.0]), (910, 1, None), (920, 1, [1.0, None]), (930, 1, [float("nan")]), (940, 1, [float("-inf"), 2.0])]
    rows += [(950, 2, []), (960, 3, [0.5]), (10, 0, [3.0, 1.0]), (10, 0, [3.0, 1.0]), (970, 9, [1.0, 1.0]), (980, 1, [0.0] * 3)]
    return [(*r, 0, "clash") for r in rows]


@pytest.mark.parametrize("kind", ["random", "clustered", "ties"])
def test_equals_all_pairs(spark, monkeypatch, kind):
    monkeypatch.setattr(hn, "ROWS_IN_BLOCK", 60)
    monkeypatch.setattr(hn, "ANCHORS_IN_BLOCK", 7)
    rows = made_up_vectors(kind)
    got = [tuple(r) for r in hn.hard_negatives(spark.createDataFrame(rows, SCHEMA), "vec_id % 10 = 0").collect()]
    want = by_all_pairs(rows, 10)
    assert len(got) == len(set(got)) and set(got) == want and len(want) > 100


def test_huge_components_score_exactly(spark):
    rows = [(0, 1, [2.0**12, 1.0]), (1, 1, [2.0**30, 3.0]), (2, 2, [2.0**29 + 0.25, 1.0]), (3, 2, [-(2.0**29), 1.0]), (4, 1, [1e300, 1.0]), (5, 2, [5e299, 0.0])]
    rows = [(*r, 0, "") for r in rows]
    got = {tuple(r) for r in hn.hard_negatives(spark.createDataFrame(rows, SCHEMA), "vec_id = 0").collect()}
    assert got == by_all_pairs(rows, 10) == {(0, 1, 1, 2, 2**58 + 256 * 768, 2**57 + 2**26 + 2**16)}


def test_windows_leave_out_far_rows():
    rng = np.random.default_rng(6)
    centres = np.eye(8) * 4
    vectors = np.floor(256 * (centres.repeat(50, 0) + rng.normal(size=(400, 8)) * 0.02))
    angles = hn.angles_to(vectors, centres / 4)
    order = np.argsort(angles[:, 0])

    def block(which):
        return hn.Block({
            "main": 0, "dims": 8, "ids": which.astype(np.int64).tobytes(), "labels": np.zeros(len(which), np.int64).tobytes(),
            "vectors": vectors[which].tobytes(), "angles": angles[which].tobytes(), "positive_ids": None,
        })

    anchors, rows = block(np.arange(5)), block(order)
    scores = anchors.vectors @ rows.vectors.T
    low = np.full(5, 0.5 * scores.max())
    first, last = hn.windows(anchors, rows, low, np.full(5, np.inf))
    for i in range(5):
        fitting = np.flatnonzero(scores[i] >= low[i])
        assert first[i] <= fitting.min() and fitting.max() < last[i]
        assert last[i] - first[i] == 50


def test_without_anchors_or_rows(spark):
    assert hn.hard_negatives(spark.createDataFrame([], SCHEMA), "vec_id % 2 = 0").collect() == []
    one = spark.createDataFrame([(1, 1, [1.0], 0, "")], SCHEMA)
    assert hn.hard_negatives(one, "vec_id % 2 = 0").collect() == []
