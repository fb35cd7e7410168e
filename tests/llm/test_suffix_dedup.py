"""Removed bytes against a dictionary of all windows."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from promolift.llm import suffix_dedup


def plain_result(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = np.zeros(len(d) + 1, bool)
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone[i : i + length] = True
        spans = int((gone[1:] < gone[:-1]).sum())
        kept = bytes(b for b, g in zip(d, gone) if not g)
        out.append((len(d), int(gone.sum()), spans, kept))
    return out


def made_up_texts(length):
    rng = random.Random(11)
    line = lambda n: "".join(rng.choice("abcdé fgh") for _ in range(n))
    passages = [line(rng.choice([length - 1, length, length + 1, 2 * length])) for _ in range(12)]
    texts = [None, "", "a", "x" * (length + 1), "x" * (length - 1), "ab" * 2 * length, line(length), line(40 * length)]
    for _ in range(60):
        pieces = [rng.choice(passages)[rng.randrange(3) :] if rng.random() < 0.5 else line(rng.randrange(length)) for _ in range(6)]
        texts.append("".join(pieces))
    return [*texts, texts[-1], texts[-1]]


@pytest.mark.parametrize("length", [20, 200])
def test_equals_all_windows(spark, length):
    texts = made_up_texts(length)
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, ref string")
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in suffix_dedup.without_repeats(df, length=length).collect()}
    for i, want in enumerate(plain_result(texts, length)):
        assert got[i] == want, (i, texts[i])


def test_query_on_odd_rows(spark, tmp_path):
    text = "".join(random.Random(1).choice("abcdefgh ") for _ in range(250))
    rows = [(1, text), (1, text), (None, "b" + text[1:]), (2, "other")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = sorted((r.n_removed, r.kept_sha256) for r in suffix_dedup.repeated_strings_removed(spark, str(tmp_path)).collect())
    digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
    assert got == sorted([(250, digest("")), (250, digest("")), (249, digest("b")), (0, digest("other"))])
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/empty/documents.parquet")
    assert suffix_dedup.repeated_strings_removed(spark, f"{tmp_path}/empty").count() == 0
