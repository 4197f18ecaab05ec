"""Secret spans against Python's regular expressions, and the randomness tests."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from rarecatch.llm import secrets

PATTERNS = {
    "assign": (
        re.compile(
            r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A
        ),
        2,
        6,
    ),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 24),
}


def slow_spans(text):
    found = []
    for rank, (pattern, group, least) in enumerate(PATTERNS.values()):
        found += [(m.start(), rank, m.end()) for m in pattern.finditer(text or "") if len(m[group]) >= least]
    return sorted(found)


def made_up_texts():
    """Credentials here are random letters and digits made up for the test."""
    rng = random.Random(3)
    draw = lambda letters, n: "".join(rng.choice(letters) for _ in range(n))
    parts = [
        lambda: f'password = "{draw("abcdef0123456789", 18)}"',
        lambda: f"API_KEY:{draw('abcXYZ09._=', rng.randint(3, 9))}",
        lambda: "AKIA" + draw("ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", rng.randint(10, 20)),
        lambda: draw("0123456789abcdef", rng.randint(18, 40)),
        lambda: "password=token: abcdefgh",
        lambda: "secrettoken='x' Ünïcode 😀 passwd\n=no",
        lambda: draw("abcdefghij klmno", 30),
    ]
    texts = [" ".join(rng.choice(parts)() for _ in range(rng.randint(0, 9))) for _ in range(150)]
    return [None, "", "a" * 50_000, "ab " * 40_000 + "AKIA" + "Q7" * 10, *texts, texts[0]]


def test_known_forms_equal_plain_search(spark):
    rows = list(enumerate(made_up_texts()))
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("secrets", F.lit(1))
    got = {r["doc_id"]: [tuple(s) for s in r["secrets"]] for r in secrets.scan_secrets(df).collect()}
    for i, text in rows:
        assert [s for s in got[i] if s[1] < 3] == slow_spans(text), text
        assert got[i] == sorted(got[i])


def test_random_tokens_stand_out_from_names(spark):
    rng = random.Random(1)
    draw = lambda letters, n: "".join(rng.choice(letters) for _ in range(n))
    keys = [draw(secrets.BASE64, 40) for _ in range(200)] + [draw(secrets.BASE32, 32) for _ in range(100)]
    keys = [k for k in keys if re.search(r"\d", k)]
    names = [f"{a}_{b}_settings_file_version_{i}" for i, (a, b) in enumerate([("user", "profile"), ("build", "index")] * 150)]
    rows = [(i, f"see {t} here") for i, t in enumerate(keys + names)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"] for r in secrets.scan_secrets(df).collect() if r["secrets"]}
    real = set(range(len(keys)))
    assert len(got & real) >= 0.85 * len(real)
    assert len(got - real) <= 0.02 * len(names)


def test_keys_without_digits_stand_out_from_long_words(spark):
    # keys made up for the test
    rng = random.Random(2)
    lower, upper = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    keys = ["".join(rng.choice(letters) for _ in range(32)) for letters in (lower, upper, lower + upper) for _ in range(60)]
    words = """internationalization electroencephalogram counterrevolutionaries Rechtsschutzversicherungen
        Geschwindigkeitsbegrenzung anticonstitutionnellement electroencefalografista user-profile-settings-page
        getUserAccountSettingsFromStore docs/getting-started/installation ------------------------ INTERNATIONALIZATION
        """.split()
    rows = [(i, f"see {t} here") for i, t in enumerate(keys + words * 20)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"] for r in secrets.scan_secrets(df).collect() if r["secrets"]}
    real = set(range(len(keys)))
    assert len(got & real) >= 0.85 * len(real)
    assert {rows[i][1] for i in got - real} == set()


def test_redaction_leaves_the_rest(spark):
    text = "ä password=abcdef0123456789abcdef0123 b AKIA" + "Z9" * 9 + " ç"
    df = spark.createDataFrame([(1, text, 99), (2, "nothing", 7), (3, None, None)], "doc_id long, text string, n_chars long")
    got = {r["doc_id"]: r for r in secrets.redact_secrets(df).collect()}
    assert got[1]["text"] == "ä [secret] b [secret] ç" and got[1]["n_chars"] == len(got[1]["text"])
    assert tuple(got[2]) == (2, "nothing", 7) and tuple(got[3]) == (3, None, None)


def test_digest_of_documents(spark, sf0001):
    docs = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    for r in secrets.secrets_from_tables(spark, sf0001).collect():
        spans = slow_spans(docs[r["doc_id"]])
        spelt = ",".join(f"{list(PATTERNS)[k]}:{s}:{e}" for s, k, e in spans)
        assert r["base_sha256"] == hashlib.sha256(spelt.encode()).hexdigest()
        assert [r["n_assign"], r["n_access"], r["n_hex"]] == [sum(k == i for _, k, _ in spans) for i in range(3)]


def test_empty_table(spark):
    assert secrets.scan_secrets(spark.createDataFrame([], "doc_id long, text string")).count() == 0
