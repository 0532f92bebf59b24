"""Repeated strings and passages against brute-force versions over small rows."""

import random
from collections import defaultdict

import numpy as np
import pytest

from logfan.llm.repeats import merged
from logfan.llm.substring_dedup import SuffixAutomaton, drop_repeated_passages
from logfan.llm.suffix_dedup import drop_repeated_bytes, tied_suffixes

DDL = "doc_id long, text string, start int, doc string"


def corpus(seed):
    """Made-up documents with shared passages, edited copies, periodic text and odd rows."""
    rng = random.Random(seed)
    vocabulary = [f"w{k}" for k in range(300)] + ["é", "ñandú"]
    prose = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    passages = [prose(rng.randint(15, 60)) for _ in range(5)]
    rows = []
    for k in range(60):
        text = prose(rng.randint(0, 80))
        for _ in range(rng.randint(0, 2)):
            text += rng.choice(passages)[rng.randint(0, 5) :] + prose(rng.randint(0, 9))
        if k % 7 == 0 and rows:
            text = rows[rng.randrange(len(rows))][1].split()
            if text:
                text[rng.randrange(len(text))] = "changed"
        rows.append((k, rng.choice([" ", "\n", "  "]).join(text), k, "x"))
    rows += [(90, None, None, None), (91, "", 1, ""), (92, "a" * 300, 1, "y"), (93, "la la " * 60, 1, "z"), (94, " \n ", 0, "")]
    rows += [(95, rows[3][1], 0, ""), (96, rows[3][1], 0, ""), (97, "word", 0, "")]
    rng.shuffle(rows)
    return rows


def brute_bytes(rows, length):
    texts = {r[0]: (r[1] or "").encode() for r in rows}
    places = defaultdict(list)
    for d, t in texts.items():
        for s in range(len(t) - length + 1):
            places[t[s : s + length]].append((d, s))
    gone = {d: [False] * len(t) for d, t in texts.items()}
    for found in places.values():
        if len(found) > 1:
            for d, s in found:
                gone[d][s : s + length] = [True] * length
    out = {}
    for d, t in texts.items():
        runs = sum(g and (i == 0 or not gone[d][i - 1]) for i, g in enumerate(gone[d]))
        out[d] = (len(t), sum(gone[d]), runs, bytes(b for b, g in zip(t, gone[d]) if not g))
    return out


def brute_words(rows, length):
    seen, out = set(), {}
    for d, text in sorted((r[0], r[1]) for r in rows):
        w = [x.decode() for x in (text or "").encode().split()]
        gone = [False] * len(w)
        for s in range(len(w) - length + 1):
            key = tuple(w[s : s + length])
            if key in seen:
                gone[s : s + length] = [True] * length
            seen.add(key)
        out[d] = (len(w), sum(gone), " ".join(x for x, g in zip(w, gone) if not g))
    return out


@pytest.mark.parametrize("group_pieces", [2, 8192])
def test_bytes_against_brute_force(spark, group_pieces):
    rows = corpus(1)
    for length in (40, 100):
        found = drop_repeated_bytes(spark.createDataFrame(rows, DDL), length, group_pieces).collect()
        assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found} == brute_bytes(rows, length)


@pytest.mark.parametrize("group_pieces", [2, 8192])
def test_passages_against_brute_force(spark, group_pieces):
    rows = corpus(2)
    for length in (4, 20):
        found = drop_repeated_passages(spark.createDataFrame(rows, DDL), length, group_pieces).collect()
        assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in found} == brute_words(rows, length)


def test_automaton_reports_longest_earlier_match():
    rng = random.Random(3)
    tokens = [rng.randrange(3) for _ in range(200)]
    automaton = SuffixAutomaton()
    for end in range(1, len(tokens) + 1):
        longest = max(
            n for n in range(end) if n == 0 or any(tokens[e - n : e] == tokens[end - n : end] for e in range(n, end))
        )
        assert automaton.extend(tokens[end - 1]) == longest


def test_rows_equal_in_id_and_text(spark):
    text = " ".join(f"w{k}" for k in range(40))
    df = spark.createDataFrame([(1, text), (1, text), (None, "short")], "doc_id long, text string")
    assert {(r.doc_id, r.n_removed) for r in drop_repeated_passages(df).collect()} == {(1, 0), (None, 0)}
    assert {(r.doc_id, r.n_removed) for r in drop_repeated_bytes(df, 50).collect()} == {(1, len(text)), (None, 0)}


def test_empty_table(spark):
    df = spark.createDataFrame([], DDL)
    assert drop_repeated_bytes(df).count() == 0 and drop_repeated_passages(df).count() == 0


def test_a_bucket_without_ties():
    one = np.array([1])
    assert not tied_suffixes(one, np.arange(50, dtype=np.uint8), np.array([50]), np.arange(3), np.zeros(3, int), 40).any()


def test_touching_spans_become_one(spark):
    spans = [(1, 0, 0, 5), (1, 0, 5, 8), (1, 0, 2, 3), (1, 0, 9, 12), (1, 7, 8, 9), (2, 0, 0, 9), (2, 0, 0, 4), (2, 0, 6, 9)]
    found = merged(spark.createDataFrame(spans, "doc long, tag long, start int, end int")).collect()
    assert sorted(map(tuple, found)) == [(1, 0, 0, 8), (1, 0, 9, 12), (1, 7, 8, 9), (2, 0, 0, 9)]
