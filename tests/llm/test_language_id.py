"""Learning by backpropagation against numeric slopes, and accuracy on held-out texts."""

import random

import numpy as np

from promolift.llm import language_id
from promolift.llm.language_id import ByteGru

SYLLABLES = {"en": "the ing ion and er st wh".split(), "es": "os ción ñ rr que la ado".split(), "de": "sch ung ä ei ich".split()}


def made_up_text(rng, lang, words):
    return " ".join("".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randrange(1, 4))) for _ in range(words))


def test_gradients_equal_numeric_slopes():
    rng = np.random.default_rng(3)
    x, labels = rng.integers(0, 256, (6, 5)), np.array([0, 1, 2, 1, 0])
    network = ByteGru(3, hidden=4)
    loss = lambda: -np.log(network.probabilities(x)[:, labels, np.arange(5)]).mean()
    grads = network.gradients(x, labels)
    for name, weights in network.weights.items():
        at = np.unravel_index(np.abs(grads[name]).argmax(), weights.shape)
        before = weights[at]
        weights[at] = before + 1e-2
        above = loss()
        weights[at] = before - 1e-2
        below = loss()
        weights[at] = before
        assert abs((above - below) / 2e-2 - grads[name][at]) < 2e-3, name


def test_held_out_accuracy_and_odd_rows(spark, tmp_path):
    rng = random.Random(1)
    rows = [(i, made_up_text(rng, lang := rng.choice(list(SYLLABLES)), rng.randrange(3, 80)), lang) for i in range(600)]
    odd = [(1000, None, "en"), (1001, "", "en"), (1002, "12 34 !", "de"), (1003, "the " * 40000, None), (None, "la que", "es")]
    df = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    df.write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in language_id.document_languages(spark, str(tmp_path)).collect()}
    assert len(got) == len(rows) + len(odd)
    assert [got[i].lang_pred for i in (1000, 1001, 1002, 1003)] == ["und", "und", "und", "en"]
    assert all(0 <= r.score <= 1 for r in got.values())
    unseen = [(i, lang) for i, _, lang in rows if got[i].held_out]
    assert len(unseen) > 80
    assert np.mean([got[i].lang_pred == lang for i, lang in unseen]) > 0.97


def test_nothing_to_learn_from(spark, tmp_path):
    df = spark.createDataFrame([(1, "words", None)], "doc_id long, text string, lang string")
    df.write.parquet(f"{tmp_path}/documents.parquet")
    assert [r.lang_pred for r in language_id.document_languages(spark, str(tmp_path)).collect()] == ["und"]
