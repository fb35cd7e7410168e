"""Prepare a document table for training: five stages, each a filter or a rewrite.

``STAGES`` lists the stages in order.  Each takes ``(spark, docs, sf_dir)``,
works on all documents that the stage before kept, and returns a DataFrame.
``run`` applies them to the documents of a folder and stores each stage's
result in the shared checkpoint folder, so a lost executor costs part of a
stage and not the pipeline.

1. ``language``: null texts, texts without letters and texts that could be in any language go.
2. ``near_duplicates``: one document of each near-duplicate group stays.
3. ``decontaminate``: documents that hold a benchmark passage go.
4. ``redact_secrets``: keys, tokens and passwords are taken out of the texts.
5. ``tokenize``: texts become token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promolift.llm import benchmark_phrases, byte_bpe, jaccard_join, language_id, secret_scan
from promolift.llm.packed import stored

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

# A text goes if its likeliest language is hardly likelier than a blind guess.
LEAST_OVER_GUESS = 1.1


def language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text the network finds to be in some language; ``lang`` stays as it came.

    Texts in a language that it never saw resemble one that it knows, and stay.
    """
    docs = docs.select(*COLUMNS)
    languages, network = language_id.fit_language_model(docs)
    if not languages:  # without labels no language can be rejected, only missing text
        return docs.where(F.col("text").rlike(r"\p{L}"))
    named = language_id.identify(docs, languages, network, keep_text=True)
    least = LEAST_OVER_GUESS / len(languages) if len(languages) > 1 else 0
    return named.where((F.col("lang_pred") != language_id.UNDETERMINED) & (F.col("score") >= least)).select(*COLUMNS)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest ``doc_id`` of each group; rows without an id stay."""
    docs = docs.select(*COLUMNS)
    groups = jaccard_join.linked_documents(docs)
    staying = groups.where("component_id = doc_id").select("doc_id").distinct()
    kept = docs.join(staying, "doc_id").dropDuplicates(["doc_id"])
    return kept.select(*COLUMNS).unionByName(docs.where("doc_id is null"))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any passage of the benchmark."""
    docs = docs.select(*COLUMNS)
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet").select("item_id", "text")
    hit = benchmark_phrases.contaminated_words(docs, items).where(F.size("hits") > 0).select("doc_id")
    return docs.join(hit.distinct(), "doc_id", "left_anti").select(*COLUMNS)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets replaced in their texts and ``n_chars`` brought up to date."""
    clean = secret_scan.find_secrets(docs.select(*COLUMNS), spans="secret_spans", redacted="clean")
    return clean.withColumns({"text": F.col("clean"), "n_chars": F.length("clean").cast("long")}).select(*COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with those whose ids don't decode to the text marked."""
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.VOCABULARY_FILE))
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    encoded = byte_bpe.encode(docs.select("doc_id", "source", digest.alias("digest"), "text"), ranks, ids="input_ids", decoded="decoded")
    return encoded.select(
        "doc_id", "source", "input_ids", F.size("input_ids").alias("n_tokens"),
        (F.sha2("decoded", 256) == F.col("digest")).alias("round_trip"),
    )


STAGES = [
    ("language", language),
    ("near_duplicates", near_duplicates),
    ("decontaminate", decontaminate),
    ("redact_secrets", redact_secrets),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
