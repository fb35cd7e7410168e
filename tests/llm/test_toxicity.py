"""Learning on made-up texts: accuracy on rows that learning never saw, and odd rows."""

import random

import numpy as np

from promolift.llm import toxicity
from promolift.llm.text_arrays import text_slices

WORDS = [a + b for a in "ba de fi go lu ma no pe ri su ta ve".split() for b in "lo mi na re su ti".split()]


def made_up_rows(n):
    rng = random.Random(2)
    rows = []
    for i in range(n):
        words = [rng.choice(WORDS) for _ in range(rng.randrange(5, 120))]
        toxic = int(rng.random() < 0.2)
        if toxic:  # stand-ins for insults
            words.insert(rng.randrange(len(words)), rng.choice(["Grumbok!", "zarfol,", "you smell", "VLIM"]))
        rows.append((i, " ".join(words), toxic))
    return rows


def test_features_are_words_pairs_and_skips():
    import pyarrow as pa

    parts = list(text_slices(pa.array(["A b, c", None, "", "b c", "a"])))
    rows, at = toxicity.features(parts[0])
    assert np.bincount(rows, minlength=5).tolist() == [6, 0, 0, 3, 1]
    assert set(at[rows == 3]) < set(at[rows == 0])


def test_held_out_accuracy(spark, tmp_path):
    rows = made_up_rows(1500)
    odd = [(5000, None), (5001, ""), (None, "VLIM"), (5002, "balo " * 50000)]
    spark.createDataFrame([r[:2] for r in rows] + odd, "doc_id long, text string").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    labels = [(i, t) for i, _, t in rows] + [(None, 1), (5001, None), (3, rows[3][2])]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    got = {r.doc_id: r for r in toxicity.document_toxicity(spark, str(tmp_path)).collect()}
    assert len(got) == len(rows) + len(odd)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in got.values())
    assert got[5000].score == got[5001].score
    unseen = [(got[i].predicted, t) for i, _, t in rows if got[i].held_out]
    assert len(unseen) > 300
    assert np.mean([p == t for p, t in unseen]) > 0.95


def test_without_labels(spark, tmp_path):
    spark.createDataFrame([(1, "words")], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert [r.score for r in toxicity.document_toxicity(spark, str(tmp_path)).collect()] == [0.5]
