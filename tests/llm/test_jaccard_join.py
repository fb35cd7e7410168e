"""Groups of near-duplicates against a comparison of all pairs."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from promolift.llm import jaccard_join
from promolift.llm.text_arrays import text_slices


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def all_pairs_groups(rows):
    sets = [shingles(t) for _, t in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= 80 * len(sets[i] | sets[j]):
                root[find(i)] = find(j)
    least = {}
    for i, (doc, _) in enumerate(rows):
        least[find(i)] = min(least.get(find(i), doc), doc)
    return {doc: (len(sets[i]), least[find(i)]) for i, (doc, _) in enumerate(rows)}


def made_up_rows():
    rng = random.Random(9)
    vocabulary = [f"w{i}" for i in range(400)]
    line = " ".join(rng.choice(vocabulary) for _ in range(40))
    texts = [None, "", " \n", "one", "One", "one two", "one two three four", "a a a a a a a a a a a", "a " * 3000]
    for _ in range(60):
        words = [rng.choice(vocabulary) for _ in range(rng.choice([3, 6, 12, 30, 90, 400]))]
        if rng.random() < 0.4:
            words.insert(len(words) // 2, line)
        texts.append(" ".join(words))
        for _ in range(rng.choice([0, 0, 1, 4])):  # copies with a growing number of changed words
            for _ in range(rng.choice([0, 1, 1, 2, 5])):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            texts.append(" ".join(words[: len(words) - rng.choice([0, 0, 1, len(words) // 8])]))
    order = list(range(len(texts)))
    rng.shuffle(order)
    return [(10 + i, texts[j]) for i, j in enumerate(order)]


def test_folded_sketches_bound_the_difference():
    rng = np.random.default_rng(1)
    for sizes in ((3, 4), (100, 130), (60, 70), (1000, 1100)):
        common = rng.integers(0, 1 << 63, min(sizes) - 2, np.int64).astype(np.uint64)
        a, b = (np.append(common, rng.integers(0, 1 << 63, n - len(common), np.int64).astype(np.uint64)) for n in sizes)
        x, y = jaccard_join.folded_sketches([jaccard_join.parity_sketch(a), jaccard_join.parity_sketch(b)])
        assert 0 < np.bitwise_count(x ^ y).sum() <= sum(sizes) - 2 * len(common)


@pytest.mark.parametrize("group_part", [3, 4096])
def test_groups_equal_all_pairs(spark, tmp_path, monkeypatch, group_part):
    monkeypatch.setattr(jaccard_join, "GROUP_PART", group_part)
    rows = made_up_rows()
    spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, set_id int").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    want = all_pairs_groups(rows)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.near_duplicates(spark, str(tmp_path)).collect()}
    assert got == want
    assert len({c for _, c in want.values()}) < len(rows) - 20


def test_linked_sets_share_enough_keys():
    rng = random.Random(3)
    for size in (1, 2, 4, 5, 9, 33, 150, 1000):
        for _ in range(20):
            words = [str(rng.random()) for _ in range(size + 4)]
            other = words[rng.randrange(1 + size // 12) :] + [str(rng.random()) for _ in range(rng.randrange(1 + size // 12))]
            part = next(text_slices(pa.array([" ".join(words), " ".join(other)])))
            rows, hashes = jaccard_join.shingle_sets(part)
            a, b = hashes[rows == 0], hashes[rows == 1]
            both = len(np.intersect1d(a, b))
            if 100 * both < 80 * (len(a) + len(b) - both) or words == other:
                continue
            ids, sizes = jaccard_join.set_ids(rows, hashes, 2)
            table = jaccard_join.block_keys(ids, sizes, hashes)
            keys = [table["key"][table["set"] == i] for i in ids]
            common = np.isin(keys[0], keys[1]).sum()
            bands = [set(table["band"][table["set"] == i]) for i in ids]
            assert bands[0] & bands[1]
            least = [min(table["agree"][(table["set"] == i) & np.isin(table["band"], list(bands[0] & bands[1]))]) for i in ids]
            assert common >= max(least)


def test_a_partner_may_be_larger_than_the_band():
    values = np.random.default_rng(6).integers(0, 1 << 63, 2000, np.int64).astype(np.uint64)
    values = values[np.argsort(jaccard_join.mix(values ^ np.uint64(0x1234567)))][::100]  # evenly over all blocks
    added = np.arange(20) % 5 == 2
    table = jaccard_join.block_keys(np.array([1, 2]), np.array([16, 20]), np.concatenate([values[~added], values]))
    x, y = ((table["set"] == i) & (table["band"] == table["band"][0]) for i in (1, 2))
    assert np.isin(table["key"][x], table["key"][y]).sum() >= max(table["agree"][x | y])


def test_isolated_pairs_of_every_size_are_linked(spark):
    rng = random.Random(5)
    rows, want = [], {}
    # Shingles of the shorter text, and of the longer one that begins with it.
    for a, b in ((4, 5), (8, 10), (16, 20), (26, 28), (26, 32), (55, 68), (60, 75), (68, 85), (95, 118), (110, 137), (140, 175)):
        for _ in range(60):
            words = [f"{rng.getrandbits(40):x}" for _ in range(b + 4)]
            for n in (a, b):
                want[len(rows)] = len(rows) - (n == b)
                rows.append((len(rows), " ".join(words[: n + 4])))
    for size in (9, 10, 12, 30):  # the last word differs
        for _ in range(400):
            words = [f"{rng.getrandbits(40):x}" for _ in range(size + 4)]
            for last in ("here", "there"):
                want[len(rows)] = len(rows) - (last == "there")
                rows.append((len(rows), " ".join([*words[:-1], last])))
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in jaccard_join.linked_documents(df).collect()} == want


def test_sets_in_few_blocks_share_keys_with_their_partners():
    rng = np.random.default_rng(4)
    values = rng.integers(0, 1 << 63, 1000, np.int64).astype(np.uint64)
    # The first set leaves three tenths of the blocks empty, the other one has shingles there.
    low = jaccard_join.mix(values ^ np.uint64(0x1234567)) < np.uint64(7 * (1 << 64) // 10)
    a = values[low][:100]
    b = np.append(a[:90], values[~low][:10])
    table = jaccard_join.block_keys(np.array([1, 2]), np.array([100, 100]), np.concatenate([a, b]))
    assert len(table["key"])
    for band in np.unique(table["band"]):
        x, y = ((table["set"] == i) & (table["band"] == band) for i in (1, 2))
        assert np.isin(table["key"][x], table["key"][y]).sum() >= max(table["agree"][x | y])


def test_repeated_and_missing_keys(spark):
    text = "some words that are long enough to be compared here and there"
    rows = [(5, text), (5, "quite another text with enough words of its own to see"), (None, text), (7, text + " too"), (9, None), (5, text)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(tuple(r) for r in jaccard_join.linked_documents(df).fillna(-1).collect())
    assert got == [(-1, 8, 5), (5, 7, 5), (5, 8, 5), (5, 8, 5), (7, 9, 5), (9, 0, 9)]


def test_empty_table(spark):
    assert jaccard_join.linked_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
