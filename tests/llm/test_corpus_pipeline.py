"""The pipeline on made-up documents, with one case for each stage's decision."""

import os
import random

import corpus_pipeline
from promolift.llm import byte_bpe

SYLLABLES = {"en": "the ing ion and er st wh".split(), "es": "os ción ñ rr que la ado".split()}


def test_each_decision_takes_effect(spark, tmp_path):
    rng = random.Random(3)
    word = lambda lang: "".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randrange(2, 5)))
    text = lambda lang, n=60: " ".join(word(lang) for _ in range(n))
    rows = [(i, text(lang := rng.choice(["en", "es"])), lang, "web") for i in range(80)]
    passage = text("en", 14)
    key = "AKIA" + "Q7ZX" * 5  # made up
    rows += [(100, None, "en", "web"), (101, "12 34", None, "web"), (102, rows[0][1], "en", "web"), (102, rows[0][1], "en", "web")]
    rows += [(103, f"{text('en')} {passage} {text('en')}", "en", None), (104, f"{text('es')} {key} fin", None, "web"), (None, text("en"), "en", "web")]
    documents = spark.createDataFrame([(*r, len(r[1] or "")) for r in rows], "doc_id long, text string, lang string, source string, n_chars long")
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(got) == {*range(80), 104, None}
    assert all(r.round_trip for r in got.values())
    ranks = byte_bpe.read_ranks(f"{os.environ['TOKENIZER_DIR']}/{byte_bpe.VOCABULARY_FILE}")
    tokens = {v: k for k, v in ranks.items()}
    decoded = b"".join(tokens[i] for i in got[104].input_ids).decode()
    assert key not in decoded and "[secret]" in decoded


def test_stages_on_empty_tables(spark, tmp_path):
    columns = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([], columns).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
