"""The index against a plain search, and kept words against a dictionary of all windows."""

import random
import re

import numpy as np
import pytest

from promolift.llm import passage_dedup
from promolift.llm.fm_index import FmIndex


def test_index_finds_every_occurrence():
    rng = np.random.default_rng(2)
    text = np.append(0, rng.integers(1, 4, 300))
    index = FmIndex(text, 5)
    patterns = np.concatenate([np.lib.stride_tricks.sliding_window_view(text[1:], 5)[:100], rng.integers(1, 4, (50, 5))])
    for pattern, low, high in zip(patterns, *index.intervals(patterns)):
        want = [i for i in range(len(text) - 4) if (text[i : i + 5] == pattern).all()]
        assert sorted(index.positions[low:high].tolist()) == want


def plain_result(rows, length):
    seen, out = set(), {}
    for doc, text in sorted(rows):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = [False] * len(words)
        for i in range(len(words) - length + 1):
            window = tuple(words[i : i + length])
            if window in seen:
                gone[i : i + length] = [True] * length
            seen.add(window)
        out[doc] = (len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g))
    return out


@pytest.mark.parametrize("length", [6, 20])
def test_equals_all_windows(spark, length):
    rng = random.Random(13)
    line = lambda n: " ".join(rng.choice("a b Cé d ê f\n g,".split(" ")) + str(rng.randrange(9)) for _ in range(n))
    passages = [line(rng.choice([length - 1, length, length + 1, 3 * length])) for _ in range(10)]
    texts = [None, "", "\t", "a", "a " * length, "a " * 3 * length, "b c " * length, line(50 * length)]
    for _ in range(80):
        texts.append(" ".join(rng.choice(passages) if rng.random() < 0.5 else line(rng.randrange(length)) for _ in range(6)))
    texts += [texts[-1], texts[-1]]
    rng.shuffle(texts)
    rows = [(3 * i, t) for i, t in enumerate(texts)]
    df = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, start int")
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in passage_dedup.without_repeated_passages(df, length=length).collect()}
    assert got == plain_result(rows, length)


def test_query_on_odd_rows(spark, tmp_path):
    text = " ".join(f"w{i}" for i in range(30))
    rows = [(2, text), (None, text), (1, "some " + text), (1, "some " + text)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = [(r.doc_id or 0, r.n_words, r.n_removed) for r in passage_dedup.repeated_passages_removed(spark, str(tmp_path)).collect()]
    assert sorted(got) == [(0, 30, 30), (1, 31, 0), (1, 31, 0), (2, 30, 30)]
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/empty/documents.parquet")
    assert passage_dedup.repeated_passages_removed(spark, f"{tmp_path}/empty").count() == 0
