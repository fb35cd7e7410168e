"""Fingerprints that follow edits and order."""

from pyspark.sql import functions as F

from promolift.llm import order_minhash

WORDS = [f"wörd{i}" for i in range(500)]


def test_elements_are_numbered_and_keep_their_order(spark):
    words = WORDS[:60]
    texts = [" ".join(words), " ".join(words[30:] + words[:30]), " ".join(words * 2), " ".join(words[:59] + ["new"])]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string")
    prints = {r.id: r for r in order_minhash.with_fingerprint(df, "text", "f").collect()}
    pairs = spark.createDataFrame([(0, i, prints[0].f, prints[i].f) for i in range(4)], "a int, b int, x array<int>, y array<int>")
    near = [r.n for r in pairs.select("b", order_minhash.likeness(F.col("x"), F.col("y")).alias("n")).orderBy("b").collect()]
    assert near[0] == 1 and near[1] < near[3] < 1 and near[2] < 1


def likeness_of(spark, pairs):
    df = spark.createDataFrame([(i, *p) for i, p in enumerate(pairs)], "i int, a string, b string")
    df = order_minhash.with_fingerprint(order_minhash.with_fingerprint(df, "a", "x"), "b", "y")
    return [r.near for r in df.select("i", order_minhash.likeness(F.col("x"), F.col("y")).alias("near")).orderBy("i").collect()]


def test_few_words_and_scripts_without_spaces(spark):
    """All texts are made up."""
    signs = "".join(chr(0x4E00 + i * 37 % 5000) for i in range(900))
    long_text = " ".join(WORDS[:70])
    short = long_text[: order_minhash.SHORT_TEXT]
    near = likeness_of(spark, [
        ("internationalization", "internationalisation"),
        ("one two", "six ten"),
        (signs, signs[:450] + "x" + signs[451:]),
        (signs, signs[::-1]),
        (short, short + " more"),  # only one of them is short: words decide
        (None, " \n"),
        ("", "word"),
    ])
    assert 0.2 < near[0] < 1 and near[1] == 0
    assert near[2] > 0.8 and near[3] == 0
    assert near[4] > 0.7 and near[5] == 1 and near[6] == 0


def test_report_on_edits(spark):
    text = " ".join(WORDS[:90])
    rows = [(1, 10, text, text, 2, 20), (2, 20, text, "other words", 3, 30), (3, 30, "", "", 1, 10), (3, 30, "", "", 1, 10)]
    df = spark.createDataFrame(rows, "key long, doc_id long, text string, edited string, next_key long, next_doc_id long")
    got = order_minhash.edit_report(df).orderBy("doc_id").collect()
    assert [(r.doc_id, r.near_edited, r.near_next, r.next_doc_id) for r in got] == [(10, 1, 1, 20), (20, 0, 0, 30), (30, 1, 0, 10), (30, 1, 0, 10)]
    assert got[0].fingerprint == got[0].edited_fingerprint == got[1].fingerprint != got[1].edited_fingerprint
    assert order_minhash.edit_report(df.limit(0)).count() == 0
