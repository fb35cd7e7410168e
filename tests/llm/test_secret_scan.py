"""Secret spans against plain regular expressions.  All keys and passwords here are made up for the tests."""

import hashlib
import random
import re

from promolift.llm import secret_scan

WORDS = "the quick brown fox jumps over lazy dogs near riverbank with considerable enthusiasm".split()


def made_up_texts():
    rng = random.Random(5)
    hexa = lambda n: "".join(rng.choice("0123456789abcdef") for _ in range(n))
    mixed = lambda n: "".join(
        rng.choice("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789") for _ in range(n)
    )
    texts = [None, "", " ", "é" * 30, "a" * 4000, "password=token=abcdef", 'Api_Key" : \'abc.def-1', "TOKEN=abc"]
    texts += ["AKIA" + "A" * 15, "AKIA" + "A" * 16, "XXAKIAAKIA" + "9" * 20, hexa(23), hexa(24) + "G", "ſecret=abcdefgh"]
    for _ in range(150):
        words = [rng.choice(WORDS) for _ in range(rng.randrange(5, 60))]
        for _ in range(rng.randrange(3)):
            secret = rng.choice(["ñ secret: " + mixed(9), "AKIA" + mixed(16).upper(), hexa(40), mixed(40)])
            words.insert(rng.randrange(len(words)), secret)
        texts.append(" ".join(words))
    return texts


def plain_spans(text):
    name = "(password|passwd|secret|token|api_?key)"
    letters = re.sub(r"[a-z]", lambda m: f"[{m[0]}{m[0].upper()}]", name)
    found = []
    for m in re.finditer(letters + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text):
        found += [(m.start(), 0, m.end())] if len(m[2]) >= 6 else []
    for kind, pattern, least in ((1, "AKIA[A-Z0-9]+", 20), (2, "[0-9a-f]+", 24)):
        found += [(m.start(), kind, m.end()) for m in re.finditer(pattern, text) if len(m[0]) >= least]
    return [f"{['assign', 'access', 'hex'][k]}:{a}:{b}" for a, k, b in sorted(found)]


def test_pattern_spans_equal_plain_search(spark, tmp_path):
    texts = made_up_texts()
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, spans string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in secret_scan.document_secrets(spark, str(tmp_path)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        want = plain_spans(text or "")
        assert got[i].base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest(), text
        assert set(want) <= set(got[i].spans.split(",")) | {""}
        assert got[i].n_assign + got[i].n_access + got[i].n_hex == len(want)


def test_random_keys_found_and_writing_left(spark):
    rng = random.Random(6)
    symbols = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    rows = []
    for i in range(300):
        word = "".join(rng.choice(WORDS) for _ in range(6))
        key = "".join(rng.choice(symbols) for _ in range(40)) if i % 10 == 0 else ""
        rows.append((i, f"{word} and {key} so"))
    df = spark.createDataFrame(rows, "id long, text string")
    for row in secret_scan.find_secrets(df, redacted="clean").collect():
        assert [s.kind for s in row.spans] == (["random"] if row.id % 10 == 0 else [])
        assert ("[secret]" in row.clean) == (row.id % 10 == 0)


def test_empty_table(spark):
    df = spark.createDataFrame([], "id long, text string")
    assert secret_scan.find_secrets(df, redacted="clean").columns == ["id", "spans", "clean"]
    assert secret_scan.find_secrets(df).count() == 0
