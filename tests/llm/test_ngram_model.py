"""The model against one counted with dictionaries, and that its chances add up to one."""

import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from promolift.llm import ngram_model
from promolift.llm.text_arrays import split_words, text_slices


def tokens(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lower), None]


def made_up_rows():
    rng = random.Random(21)
    vocabulary = [f"w{i}" for i in range(60)]
    rows = []
    for i in range(400):
        at, words = rng.randrange(60), []
        for _ in range(rng.randrange(1, 60)):
            words.append(vocabulary[at].upper() if rng.random() < 0.1 else vocabulary[at])
            at = (at + int(rng.expovariate(0.5))) % 60 if rng.random() < 0.9 else rng.randrange(60)
        rows.append((i, " ".join(words)))
    return [*rows, (1000, None), (1001, ""), (1002, "never seen wordS é"), (1003, "w1 " * 30000), (None, "w2")]


def plain_model(texts):
    pairs, context, follows, levels = Counter(), Counter(), Counter(), defaultdict(Counter)
    count = Counter(t for text in texts for t in tokens(text))
    for text in texts:
        words = tokens(text)
        pairs.update(zip(["<s>", *words[:-1]], words))
    for (before, word), n in pairs.items():
        context[before] += n
        follows[word] += 1
        levels[before][min(n, 3)] += 1
    coc = lambda values: ngram_model.discounts([sum(v == i for v in values) for i in (1, 2, 3, 4)])
    d, e = [0, *coc(pairs.values())], [0, *coc(follows.values())]
    aside = sum(e[min(n, 3)] for n in follows.values()) / len(pairs)

    def chance(before, word):
        low = (follows[word] - e[min(follows[word], 3)]) / len(pairs) + aside / (len(follows) + 1)
        if before not in context:
            return low
        n = pairs[before, word]
        return (n - d[min(n, 3)] + sum(d[i] * c for i, c in levels[before].items()) * low) / context[before]

    return count, chance


def test_scores_equal_plain_counts(spark, tmp_path):
    rows = made_up_rows()
    spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, score int").write.parquet(f"{tmp_path}/documents.parquet")
    unseen = {i: i is not None and zlib.crc32(str(i).encode()) % 7 == 2 for i, _ in rows}
    count, chance = plain_model([t for i, t in rows if not unseen[i]])
    n, v = sum(count.values()), len(count)
    got = {r.doc_id: r for r in ngram_model.document_scores(spark, str(tmp_path)).collect()}
    assert len(got) == len(rows)
    for i, text in rows:
        words = tokens(text)
        r = got[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (unseen[i], len(words), sum(count[w] > 0 for w in words), n)
        assert r.base_score == pytest.approx(sum(math.log10((count[w] + 1) / (n + v + 1)) for w in words))
        assert r.score == pytest.approx(sum(math.log10(chance(b, w)) for b, w in zip(["<s>", *words[:-1]], words)))
    held = [r for r in got.values() if r.held_out and r.doc_id < 1000]
    assert sum(r.score for r in held) > 0.9 * sum(r.base_score for r in held)


def test_chances_add_up(spark):
    texts = [t for _, t in made_up_rows()[:100]]
    model = ngram_model.fit(spark.createDataFrame([(t,) for t in texts], "text string"))
    words = np.unique(np.concatenate([split_words(p, lower=True).hashes for p in text_slices(pa.array(texts))]))
    words = np.append(words, [ngram_model.END, np.uint64(12345)])  # the last stands for all unknown words
    files = ngram_model.ModelFiles(model.folder)
    for before in (words[3], ngram_model.START, np.uint64(999)):
        chances, _ = model.log_chances(files, np.full(len(words), before), words)
        assert (10**chances).sum() == pytest.approx(1)


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert ngram_model.document_scores(spark, str(tmp_path)).count() == 0
