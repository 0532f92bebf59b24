"""Quality measures and benchmark windows against brute-force versions; language on held-out text."""

import random
import re
from collections import Counter

from logfan.llm.decontaminate import find_contamination
from logfan.llm.language_id import predict, train
from logfan.llm.quality import measure_quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")
BENCH_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
DDL = "doc_id long, text string, lang string, kept string"


def odd_rows():
    return [(900, None, None, "x"), (901, "", None, None), (902, " \n\n ", "en", ""), (903, "mot\n\nmot\nmot \n", "fr", ""), (904, "é # | é", "fr", "")]


def covered_words(words, n, keep=lambda count: count > 1):
    grams = [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]
    count = Counter(grams)
    return {j for i, g in enumerate(grams) if keep(count[g]) for j in range(i, i + n)}


def test_quality_against_brute_force(spark):
    rng = random.Random(5)
    rows = odd_rows()
    for k in range(80):
        lines = [" ".join(rng.choice(["a", "bé", "c#", "d|", "word", f"w{rng.randrange(99)}"]) for _ in range(rng.randrange(9))) for _ in range(20)]
        rows.append((k, rng.choice(["\n", " "]).join(lines + rng.sample(lines, k % 5)), "en", "x"))
    found = {r.doc_id: r for r in measure_quality(spark.createDataFrame(rows, DDL)).collect()}
    assert len(found) == len(rows)
    for d, text, _, _ in rows:
        text, r = text or "", found[d]
        words = WORD.findall(text)
        chars = sum(map(len, words))
        lines = [x for x in text.split("\n") if WORD.search(x)]
        repeated = len(covered_words(words, 3))
        want = (len(words), chars, len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), repeated)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want, text
        assert r.base_failed == (len(words) < 50 or 100 * repeated > 50 * len(words))
        for n, share in ((5, r.share_5), (10, r.share_10)):
            assert abs(share - sum(len(words[i]) for i in covered_words(words, n)) / max(1, chars)) < 1e-9
        assert not (r.kept and r.base_failed)
    assert found[900].kept is False


def test_quality_keeps_plain_and_drops_repetitive_text(spark):
    rng = random.Random(6)
    plain = " ".join(f"w{rng.randrange(5000)}" for _ in range(300))
    passage = " ".join(f"p{k}" for k in range(30))
    rows = [(1, plain), (2, plain + " " + passage + " x " + passage), (3, " ".join(f"q{k}" for k in range(90)) + f" {passage} y {passage}"), (4, plain.replace(" ", " | "))]
    kept = {r.doc_id: r.kept for r in measure_quality(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert kept == {1: True, 2: True, 3: False, 4: False}


def brute_contamination(text, items, length):
    words = BENCH_WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hit, found = set(), set()
    for item_id, item in items:
        w = BENCH_WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), item or ""))
        n = min(length, len(w))
        windows = {tuple(w[i : i + n]) for i in range(len(w) - n + 1)} if n else set()
        for i in range(len(words) - n + 1):
            if tuple(words[i : i + n]) in windows:
                hit |= set(range(i, i + n))
                found.add(str(item_id)) if item_id is not None else None
    return len(words), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(words)


def test_contamination_against_brute_force(spark):
    rng = random.Random(7)
    prose = lambda n: [rng.choice(["The", "é", "x2", f"w{rng.randrange(60)}"]) for _ in range(n)]
    items = [(k, " ".join(prose(rng.choice([0, 1, 2, 3, 5, 13, 14, 30])))) for k in range(30)] + [(99, None), (None, " ".join(prose(20)))]
    items.append((40, items[5][1]))
    rows = odd_rows()
    for k in range(80):
        words = prose(rng.randrange(60))
        for _ in range(k % 3):
            part = (rng.choice(items)[1] or "").upper().split()
            words += part[rng.randrange(3) :][: rng.randrange(30)] + prose(rng.randrange(5))
        rows.append((k, rng.choice([" ", "-", ", "]).join(words), None, None))
    for length in (13, 5):
        some = [i for i in items if length == 5 or len((i[1] or "").split()) != 1]
        found = find_contamination(spark.createDataFrame(rows, DDL), spark.createDataFrame(some, "item_id long, text string"), length)
        got = {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in found.collect()}
        assert got == {d: brute_contamination(t, some, length) for d, t, _, _ in rows}


def test_contamination_with_empty_tables(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    docs = spark.createDataFrame([(1, "a b"), (1, "a b")], "doc_id long, text string")
    assert [r.n_hit for r in find_contamination(docs, none).collect()] == [0, 0]
    assert find_contamination(docs.limit(0), none).count() == 0


def test_language_of_held_out_text(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").where("length(text) > 100")
    model = train(docs.where("doc_id % 4 != 2"))
    test = docs.where("doc_id % 4 = 2 AND lang IS NOT NULL")
    rows = predict(test.drop("lang"), model).join(test.select("doc_id", "lang"), "doc_id").collect()
    assert sum(r.lang_pred == r.lang for r in rows) >= 0.97 * len(rows)
    assert all(0 <= r.score <= 1 for r in rows)


def test_language_of_odd_texts(spark):
    rows = [(1, "hello there", "en", ""), (2, "bonjour à tous", "fr", ""), *odd_rows(), (905, "12 34", "en", ""), (906, "à tous é", None, "")]
    docs = spark.createDataFrame(rows, DDL)
    found = {r.doc_id: r.lang_pred for r in predict(docs, train(docs)).collect()}
    assert found[1] == "en" and found[2] == "fr" and found[906] == "fr"
    assert [found[k] for k in (900, 901, 902, 905)] == ["und"] * 4
    nothing = predict(docs, train(docs.limit(0))).collect()
    assert {r.lang_pred for r in nothing} == {"und"} and len(nothing) == len(rows)


def test_every_language_is_learned(spark):
    rng = random.Random(10)
    rows = []
    for k in range(230):
        words = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(12)]
        rows += [(None if k % 9 == 0 else k, " ".join(rng.sample(words, 12)), f"l{k}", "") for _ in range(1 if k >= 200 else 2)]
    rows += [rows[-1], (999, "12 34", "l0", "")]
    docs = spark.createDataFrame(rows, DDL)
    want = sorted((-1 if d is None else d, "und" if d == 999 else lang) for d, _, lang, _ in rows)
    scores = []
    for size in (200, 1000):
        found = predict(docs, train(docs, size)).collect()
        assert sorted((-1 if r.doc_id is None else r.doc_id, r.lang_pred) for r in found) == want
        scores.append(sorted((r.lang_pred, r.score) for r in found))
    assert all(a[0] == b[0] and abs(a[1] - b[1]) < 1e-9 for a, b in zip(*scores, strict=True))
