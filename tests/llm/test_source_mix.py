"""Mixing sources to target weights, on made-up documents."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from promolift.llm import source_mix
from promolift.llm.source_mix import Stream, document_shares, mix_sources, mixed_texts, permuted, shard_counts, source_targets

SCHEMA = "doc_id long, text string, source string, size string, start int"


def test_targets_stop_at_three_passes():
    got = {s.name: s.target for s in source_targets({"b": 80, "a": 1000, None: 500, "c": 10})}
    # a, b, c and null weigh 5, 2, 1 and 5; b and c are full, a and null share the rest alike.
    assert got == {"a": 660.0, "b": 240.0, "c": 30.0, None: 660.0}
    assert source_targets({}) == []
    assert [s.target for s in source_targets({"a": 0, None: 0})] == [0, 0]


@pytest.mark.parametrize("size", [1, 2, 3, 17, 1000, 4097])
def test_permutations(size):
    orders = {tuple(permuted(np.arange(size), size, key).tolist()) for key in range(4)}
    assert all(sorted(o) == list(range(size)) for o in orders)
    assert len(orders) == 4 or size < 17


@pytest.mark.parametrize("size,taken,words", [(100, 100, 10), (105, 290, 10), (105, 105, 10), (105, 103, 10), (7, 21, 10), (7, 3, 10), (105, 0, 10), (0, 0, 10)])
def test_slots_take_the_target(size, taken, words):
    stream = Stream(size, taken, words)
    if stream.slots:
        block, length = stream.at(np.arange(stream.slots), 1)
        assert length.sum() == taken and length.min() > 0
        assert (block * words + length <= size).all() and max(Counter(block.tolist()).values()) <= -(-taken // size)


def test_shards_are_alike_and_use_every_slot():
    slots = [50_000, 20_000, 3, 0]
    counts = shard_counts(slots, 10, 7)
    assert counts.sum(axis=0).tolist() == slots and (counts.sum(axis=1) // 10 == 700).all()
    assert np.abs(counts[:, 0] - 5000).max() < 250 and len(set(counts[:, 0].tolist())) > 3
    assert (counts == shard_counts(slots, 10, 7)).all()


def made_up_documents():
    rng = random.Random(4)
    rows = [(5, None, "a"), (6, " \n", None), (7, "", "empty"), (8, "one word  ", "tiny"), (9, "x " * 40_000, "web"), (9, "y " * 3, "web"), (9, "y " * 3, "web")]
    rows += [(100 + i, " ".join(f"{i}.{j}" for j in range(rng.choice([1, 8, 70, 900]))), rng.choice(["web", "web", "a", "z", None])) for i in range(300)]
    return [(*r, "clash", 1) for r in rows]


def test_document_shares(spark, tmp_path):
    rows = made_up_documents()
    df = spark.createDataFrame(rows, SCHEMA)
    df.repartition(7).write.parquet(f"{tmp_path}/documents.parquet")
    got = document_shares(spark, str(tmp_path)).collect()
    sizes = Counter()
    for _, text, source, *_ in rows:
        sizes[source] += len((text or "").split())
    want = {s.name: s for s in source_targets(sizes)}
    assert sorted((r.doc_id, r.size) for r in got) == sorted((r[0], len((r[1] or "").split())) for r in rows)
    source_of = {r[0]: r[2] for r in rows}
    taken = Counter()
    for r in got:
        source = want[source_of[r.doc_id]]
        assert (r.source_size, r.target) == (source.size, source.target) and 0 <= r.taken <= 3 * r.size
        taken[source.name] += r.taken
    assert {n: taken[n] for n in want} == {n: round(s.target) for n, s in want.items()}
    assert sorted(map(tuple, document_shares(spark, str(tmp_path)).collect())) == sorted(map(tuple, got))


def test_mixed_texts_hold_whole_blocks(spark, monkeypatch):
    monkeypatch.setattr(source_mix, "SLOTS_AT_ONCE", 5)
    df = spark.createDataFrame([r for r in made_up_documents() if r[0] != 9], SCHEMA)
    mix = mix_sources(df, block_words=64, shards=3)
    texts = mixed_texts(mix, df).collect()
    assert sum(len(r.text.split(" ")) for r in texts) == sum(round(s.target) for s in mix.sources)
    places = defaultdict(list)
    for r in texts:
        places[r.shard].append(r.place)
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    # Numbers within a document stay in order inside a block.
    for r in texts:
        pairs = [tuple(w.split(".")) for w in r.text.split(" ") if "." in w]
        assert all(int(b[1]) == int(a[1]) + 1 for a, b in zip(pairs, pairs[1:]) if a[0] == b[0])


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert document_shares(spark, str(tmp_path)).collect() == []
