"""Source divergence and phrase mining against plain Python, on whole small tables."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from logfan.llm import divergence, phrases

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(0x41, 0x5B)})
DDL = "doc_id long, text string, lang string, source string"
#: Made up for these tests: nulls, repeats, ties, an empty text, and words next to breaks and bounds.
ROWS = [
    *((k, "red fox, red fox jumps  over\tthe lazy dog. The lazy dog sleeps", "en", f"s{k % 3}") for k in range(12)),
    *((k, "der rote Fuchs über Öl der rote Fuchs\nrote Fuchs", "de", "s1") for k in range(12, 24)),
    *((k, "a a a a a b a b a b" + " z" * k, None, None) for k in range(24, 36)),
    (36, None, "en", "empty"),
    (37, "", "fr", "s0"),
    (38, ".,;:!?\n12 34 \x0b", "fr", "s2"),
    (38, "x" * 100_000 + " y", "en", "s0"),
    (None, "fox", None, "s0"),
    (None, "red fox", "en", None),
]


def expected_divergence(rows, min_documents, top):
    counts, docs, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, text, lang, source in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        counts[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
        sources[lang or ""].add(source or "")
    found = []
    for lang, names in sources.items():
        kept = sorted(t for t, n in docs[lang].items() if n >= min_documents)

        def share(n, total):
            return 1 + 10**9 * (n + 2) // (total + 2 * len(kept))

        whole = Counter()
        for s in names:
            whole.update(counts[lang, s])
        total = {s: sum(counts[lang, s][t] for t in kept) for s in names}
        shares = {s: [share(counts[lang, s][t], total[s]) for t in kept] for s in names}
        average = [share(whole[t], sum(total.values())) for t in kept]
        for s in names:
            pairs = [(-sum((p - q) ** 2 // (p + q) for p, q in zip(shares[s], shares[o])), o.encode()) for o in names - {s}]
            terms = [
                (-((p - q) ** 2 // (p + q)), t.encode()) for t, p, q in zip(kept, shares[s], average) if p > q and counts[lang, s][t]
            ]
            for part, items, n in (("pair", pairs, len(pairs)), ("term", terms, top)):
                found += [(lang, s, part, t.decode(), -v, k) for k, (v, t) in enumerate(sorted(items)[:n], 1)]
    return sorted(found)


def expected_phrases(rows, min_count, top):
    counts, total = defaultdict(Counter), Counter()
    for _, text, lang, _ in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for n in range(1, 6):
                counts[lang or "und"].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    found = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        inner = {p[i:j] for p, a in candidates.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and a >= f[p[i:j]]}
        scored = []
        for p in candidates.keys() - inner:
            score, _, l, r = min((1000 * f[p] * total[lang] // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            scored.append((-score, -f[p], " ".join(p).encode(), l, r))
        found += [(lang, k, p.decode(), -a, l, r, total[lang], -s) for k, (s, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(found)


@pytest.mark.parametrize(("min_documents", "top"), [(1, 3), (10, 10)])
def test_divergence(spark, min_documents, top):
    documents = spark.createDataFrame(ROWS, DDL).withColumns({"term": F.lit(1), "n": F.lit("x"), "value": F.lit(None)})
    found = divergence.audit_sources(documents, min_documents, top)
    assert sorted(map(tuple, found.collect())) == expected_divergence(ROWS, min_documents, top)
    assert divergence.audit_sources(documents.limit(0)).count() == 0


def test_divergence_of_a_corpus(spark, sf0001):
    documents = spark.read.parquet(f"{sf0001}/documents.parquet").repartition(5)
    rows = [(r.doc_id, r.text, r.lang, r.source) for r in documents.collect()]
    assert sorted(map(tuple, divergence.audit_sources(documents, 2, 5).collect())) == expected_divergence(rows, 2, 5)


def test_skyband_keeps_every_top_term(spark):
    """Counts that rise together, so that hardly any term dominates another."""
    terms = spark.range(5000).select(
        F.lit("en").alias("lang"),
        F.when(F.col("id") % 3 == 0, "a").otherwise("b").alias("source"),
        F.sha1(F.col("id").cast("string")).alias("term"),
        (F.col("id") % 700).alias("n"),
        (F.col("id") % 700 * 5 + F.col("id") % 11).alias("lang_n"),
        (F.col("id") % 700 * 1000 + 5).alias("p"),
        (F.col("id") % 700 * 990 + F.col("id") % 11).alias("q"),
    )
    rank = "row_number() OVER (PARTITION BY source ORDER BY (p - q) * (p - q) div (p + q) DESC, term) AS rank"
    expected = terms.where("p > q").selectExpr("source", "term", rank).where("rank <= 7")
    found = divergence.top_terms(terms.repartition(6), 7).select("source", "item", "rank")
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, expected.collect()))


@pytest.mark.parametrize(("min_count", "top", "n_shards"), [(2, 50, 4), (12, 3, 1), (40, 2000, 3)])
def test_collocations(spark, min_count, top, n_shards):
    documents = spark.createDataFrame(ROWS, DDL).withColumns({"phrase": F.lit(1), "shard": F.lit(2), "n": F.lit(None)})
    found = phrases.find_collocations(documents, min_count, top, n_shards=n_shards)
    assert sorted(map(tuple, found.collect())) == expected_phrases(ROWS, min_count, top)


def test_collocations_of_a_corpus(spark, sf0001):
    documents = spark.read.parquet(f"{sf0001}/documents.parquet").repartition(5)
    rows = [(r.doc_id, r.text, r.lang, r.source) for r in documents.collect()]
    found = phrases.find_collocations(documents, 15)
    assert sorted(map(tuple, found.collect())) == expected_phrases(rows, 15, 2000)
    assert phrases.find_collocations(documents.limit(0)).count() == 0


def test_shared_table_entries_change_no_count(spark, sf0001):
    """With 64 entries for all phrases, nearly everything counts as active."""
    documents = spark.read.parquet(f"{sf0001}/documents.parquet")
    expected = phrases.count_phrases(documents, 20)
    found = phrases.count_phrases(documents, 20, table_size=64)
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, expected.collect()))
