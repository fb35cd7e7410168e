"""Covered words and hit items against a plain search in lists of words."""

import hashlib
import random
import re

from promolift.llm import benchmark_phrases


def words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def plain_result(text, items):
    doc, hit, found = words(text), set(), set()
    for item, item_text in items:
        own = words(item_text)
        for i in range(max(1, len(own) - 9) if own else 0):
            passage = own[i : i + 10]
            for start in range(len(doc) - len(passage) + 1):
                if doc[start : start + len(passage)] == passage:
                    hit.update(range(start, start + len(passage)))
                    found.add(str(item))
    return len(doc), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)


def made_up_tables():
    rng = random.Random(8)
    vocabulary = "a b c Ñu été 42 x-y don't the of".split()
    text = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    items = [(i, text(rng.choice([4, 9, 10, 11, 25]))) for i in range(25)] + [(90, None), (91, "..."), (None, text(12)), (7, text(14))]
    docs = [(i, text(rng.randrange(0, 60))) for i in range(120)]
    docs += [(200 + i, f"{text(5)} {t}, {text(3)} {t}") for i, (_, t) in enumerate(items) if t]
    docs += [(300, None), (301, ""), (302, "!?"), (303, "the " * 20000)]
    return docs, items


def test_equals_plain_search(spark, tmp_path):
    docs, items = made_up_tables()
    spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, items string").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    items = [("" if i is None else i, t) for i, t in items]
    got = {r.doc_id: tuple(r)[1:6] + (r.contaminated,) for r in benchmark_phrases.benchmark_contamination(spark, str(tmp_path)).collect()}
    assert len(got) == len(docs)
    for i, text in docs:
        n, hit, found, digest, any_hit = plain_result(text, items)
        assert got[i][:4] == (n, hit, found, digest) and got[i][4] == any_hit, (i, text)


def test_blocks_and_near_matches(spark, monkeypatch):
    passage = "one two three four five six seven eight nine ten eleven twelve"
    docs = spark.createDataFrame([(1, passage), (2, passage.replace("five", "five or")), (3, "other words")], "doc_id long, text string")
    items = spark.createDataFrame([(5, passage), (6, "words"), (7, "ten eleven")], "item_id long, text string")
    whole = {r.doc_id: r for r in benchmark_phrases.contaminated_words(docs, items).collect()}
    assert whole[1]["items"] == ["5", "7"] and whole[2]["items"] == ["7"] and whole[3]["items"] == ["6"]
    assert "5" in whole[2].near_items
    monkeypatch.setattr(benchmark_phrases, "ITEMS_PER_BLOCK", 1)
    for row in benchmark_phrases.contaminated_words(docs, items).collect():
        assert sorted(row["items"]) == whole[row.doc_id]["items"]
        assert sorted(row.hits) == whole[row.doc_id].hits


def test_rows_with_one_id_keep_their_own_results(spark, monkeypatch):
    monkeypatch.setattr(benchmark_phrases, "ITEMS_PER_BLOCK", 1)
    docs = spark.createDataFrame([(1, "red fox"), (1, "blue fox"), (None, "red"), (None, "grey")], "doc_id long, text string")
    items = spark.createDataFrame([(5, "red"), (6, "fox")], "item_id long, text string")
    got = benchmark_phrases.contaminated_words(docs.coalesce(1), items).collect()
    assert sorted((r.doc_id or 0, r.hits, r["items"]) for r in got) == [(0, [], []), (0, [0], ["5"]), (1, [0, 1], ["5", "6"]), (1, [1], ["6"])]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert benchmark_phrases.contaminated_words(docs, items).count() == 0
    one = spark.createDataFrame([(1, "word")], "doc_id long, text string")
    assert [r.hits for r in benchmark_phrases.contaminated_words(one, items).collect()] == [[]]
