"""Secrets by pattern against a version with Python's regular expressions; random tokens.

All credentials here are made up for the tests.
"""

import random
import re
import string

from logfan.llm.secrets import KINDS, find_secrets

ASSIGN = re.compile(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")


def brute(text):
    found = [(m.start(), "assign", m.end()) for m in ASSIGN.finditer(text or "") if len(m[2]) >= 12]
    found += [(m.start(), "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text or "") if len(m[0]) >= 18]
    found += [(m.start(), "hex", m.end()) for m in re.finditer("[0-9a-f]+", text or "") if len(m[0]) >= 16]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[1])))


def test_patterns_against_brute_force(spark):
    rng = random.Random(8)
    parts = ["é", "password", "Token", "API_KEY", "apikey", ": ", "=", "= '", '"', " ", "\n", "AKIA", "AKIAABCDEFGHIJKLMN", "0123456789abcdef", "deadbeef", "Zz9/+-_.=", "value-of-12ch", "𝄞"]
    rows = [(k, "".join(rng.choice(parts) for _ in range(rng.randrange(40))), k) for k in range(400)]
    rows += [(900, None, 1), (901, "", 1), (902, "password: token: abcdefghijkl", 1), (903, rows[5][1], 1), (904, rows[5][1], 1)]
    rows.append(rows[7])
    found = find_secrets(spark.createDataFrame(rows, "doc_id long, text string, start int")).collect()
    assert len(found) == len(rows)
    texts = {r[0]: r[1] for r in rows}
    for r in found:
        assert [(s.start, KINDS[s.kind], s.end) for s in r.spans if KINDS[s.kind] != "random"] == brute(texts[r.doc_id])


def test_random_tokens_are_told_from_words(spark):
    rng = random.Random(9)
    keys = ["".join(rng.choices(string.ascii_letters + string.digits, k=40)) for _ in range(60)]
    names = ["".join(rng.choices(["Request", "handler", "Service", "item", "list", "Page", "2", "user", "Error"], k=9)) + "1" for _ in range(300)]
    rows = [(k, f"see {x} here") for k, x in enumerate(keys + names)]
    found = {r.doc_id: bool(r.spans) for r in find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert sum(found[k] for k in range(60)) >= 54
    assert sum(found[k] for k in range(60, 360)) <= 30


def test_random_tokens_of_every_alphabet_are_found_whole(spark):
    rng = random.Random(11)
    letters, digits = string.ascii_letters, string.digits
    alphabets = [letters + digits + "-_", letters + digits + "+/", letters, string.ascii_lowercase, string.ascii_uppercase, digits]
    for length in (24, 43):
        keys = ["".join(rng.choices(alphabets[k % 6], k=length)) for k in range(600)]
        docs = spark.createDataFrame([(k, f"see {x} here") for k, x in enumerate(keys)], "doc_id long, text string")
        whole = {r.doc_id for r in find_secrets(docs).collect() if (4, KINDS.index("random"), 4 + length) in map(tuple, r.spans)}
        for k in range(6):
            assert sum(d % 6 == k for d in whole) >= 90, (length, alphabets[k])


def test_long_words_and_names_are_not_random(spark):
    rng = random.Random(12)
    words = "request handler service item list page user error internal connection station value reader".split()
    rows = []
    for k in range(600):
        some = rng.sample(words, 5)
        rows.append((k, ["-".join(some), "_".join(some).upper(), "".join(some), "".join(map(str.title, some)), "/".join(some), "-_="[k % 2] * 30][k % 6]))
    found = find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sum(bool(r.spans) for r in found) <= 30


def test_empty_table(spark):
    assert find_secrets(spark.createDataFrame([], "doc_id long, text string")).count() == 0
