"""Token ids against the tiktoken library and decoding as an exact round trip."""

import hashlib
import os
import random

import pytest
import tiktoken

from promolift.llm import byte_bpe

TIKTOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.VOCABULARY_FILE))


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("test", pat_str=TIKTOKEN_PATTERN, mergeable_ranks=ranks, special_tokens={})


def odd_texts():
    rng = random.Random(4)
    letters = "abcdefgh eé ñ\n\t  0123'sll\x1c\x1d\x85\xa0​ 　漢字🙂́_-#<|endoftext|>"
    made = ["".join(rng.choice(letters) for _ in range(rng.randrange(1, 80))) for _ in range(500)]
    return ["", " ", "a", "  a  ", "x" * 3000, "ab" * 2500, "\n\n \n", "it's we'll I'D", *made]


def test_ids_equal_the_library(ranks, library):
    pieces = byte_bpe.PieceIds(ranks)
    texts = odd_texts()
    for text, ids in zip(texts, pieces.encode(texts)):
        assert ids.tolist() == library.encode_ordinary(text), repr(text)


def test_both_split_patterns_agree():
    every_latin = "".join(f"{chr(i)}{chr(i)} a{chr(i)}1 {chr(i)}" for i in range(0x250))
    for text in [every_latin, *odd_texts()]:
        latin = "".join(c for c in text if c < "\u0250")
        assert byte_bpe.split_pieces(latin) == byte_bpe._split(latin)


def test_query_digests(spark, library, tmp_path):
    texts = [None, *odd_texts()[:40], "again", "again"]
    rows = [(i, t, "extra") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, ids string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in byte_bpe.token_round_trip(spark, str(tmp_path)).collect()}
    assert len(got) == len(rows)
    for i, text, _ in rows:
        ids = library.encode_ordinary(text or "")
        assert got[i].n_tokens == len(ids)
        assert got[i].ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert got[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_empty_table(spark, ranks):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert byte_bpe.decode(byte_bpe.encode(empty, ranks), ranks).columns == ["doc_id", "decoded"]
    assert byte_bpe.encode(empty, ranks).count() == 0
