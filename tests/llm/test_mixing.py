"""Mixture weights against their targets."""

import random
from collections import Counter

import pytest
from pyspark.ml.feature import HashingTF
from pyspark.sql import functions as F

from logfan.llm.mixing import learn_topics, mix_documents

DDL = "doc_id long, text string, source string, lang string, copies string"


def rows():
    out, k = [], 0
    for source, lang, n in (("web", "en", 3000), ("web", "fr", 200), ("books", "en", 300), ("books", "fr", 100), (None, "en", 200)):
        for _ in range(n):
            out.append((k, "one two three four five" if k % 3 else "a | b", source, lang, "clash"))
            k += 1
    return [*out, (9000, None, "web", "en", ""), (9001, " ", None, None, None)]


def test_mixture_meets_targets(spark):
    targets = {"source": {"web": 0.5, "books": 0.3, "(none)": 0.2}, "lang": {"en": 0.6, "fr": 0.4}}
    drawn = mix_documents(spark.createDataFrame(rows(), DDL), targets, size=2.0).collect()
    tokens = {d: Counter() for d in ("source", "lang")}
    for r in drawn:
        tokens["source"][r.row.source or "(none)"] += r.copies * r.n_tokens
        tokens["lang"][r.row.lang] += r.copies * r.n_tokens
    for d, found in tokens.items():
        total = sum(found.values())
        for value, share in targets[d].items():
            assert abs(found[value] / total - share) < 0.03, (d, value)
    assert abs(sum(r.copies * r.n_tokens for r in drawn) - 2 * sum(len((r[1] or "").replace("|", "x").split()) for r in rows())) < 1500


def test_draws_repeat_and_leave_out_unwanted_values(spark):
    docs = spark.createDataFrame(rows(), DDL)
    first = {r.row.doc_id: r.copies for r in mix_documents(docs, {"source": {"books": 1.0}}).collect()}
    again = {r.row.doc_id: r.copies for r in mix_documents(docs.orderBy("text"), {"source": {"books": 1.0}}).collect()}
    assert first == again and first
    assert all(3200 <= d < 3600 for d in first)


def test_documents_without_an_id_of_their_own_are_drawn_one_by_one(spark):
    rows = [(None if k % 2 else 7, f"one two w{k}", "web", "en", "") for k in range(4000)]
    drawn = Counter(r.row.doc_id for r in mix_documents(spark.createDataFrame(rows, DDL), size=0.5, topic=F.lit("one")).collect())
    assert all(900 < drawn[doc_id] < 1100 for doc_id in (None, 7))


def test_topics_follow_the_words_of_texts(spark):
    """Made-up subjects with a vocabulary each, among words that all of them share."""
    rng = random.Random(1)
    common = [f"common{k}" for k in range(20)]
    rows = []
    for k in range(600):
        subject = [f"subject{k % 3}word{j}" for j in range(60)]
        rows.append((k, " ".join(rng.choice(common if rng.random() < 0.5 else subject) for _ in range(80)), str(k % 3), "en", ""))
    drawn = mix_documents(spark.createDataFrame(rows, DDL), n_topics=3, size=3.0).collect()
    topics = Counter((r.row.source, r.topic) for r in drawn)
    assert len(topics) == 3 and len({topic for _, topic in topics}) == 3


def test_topics_are_learned_from_all_texts(spark):
    """Made-up subjects, the second one so rare that no part of the corpus stands for the whole."""
    rows = [(k, " ".join(f"{'rare' if k % 8000 == 2704 else 'usual'}{j}" for j in range(12)), "web", "en", "") for k in range(24_000)]
    drawn = mix_documents(spark.createDataFrame(rows, DDL), n_topics=2).select("row.doc_id", "topic", "expected").collect()
    topics = {r.topic for r in drawn if r.doc_id % 8000 != 2704}
    rare = [r for r in drawn if r.doc_id % 8000 == 2704]
    assert len(topics) == 1 and len(rare) == 3 and not topics & {r.topic for r in rare}


def test_texts_are_dealt_out_once_to_learn_topics(spark):
    """Every text is read once to weigh words and once to cluster, however often clustering starts over."""
    read = spark.sparkContext.accumulator(0)

    def words(doc_id):
        read.add(1)
        return [f"w{doc_id % 7}", f"v{doc_id % 5}"]

    rows = spark.range(300).select(F.udf(words, "array<string>")("id").alias("words"), (F.col("id") / 300).alias("chance"))
    texts = HashingTF(inputCol="words", outputCol="counts", numFeatures=64).transform(rows).select("counts", "chance")
    assert learn_topics(texts, 3, 0) is not None
    assert read.value == 2 * 300


def test_weights_match_a_plain_fit(spark):
    """Expected draws against proportional fitting with plain dictionaries, topics given."""
    rng = random.Random(2)
    rows = [(k, "w " * rng.randrange(1, 9), rng.choice("aaab"), rng.choice("xxy"), rng.choice("pqqq")) for k in range(2000)]
    cells = Counter()
    for _, text, *cell in rows:
        cells[tuple(cell)] += len(text.split())
    total = sum(cells.values())
    targets = []
    for d in range(3):
        held = Counter()
        for cell, n in cells.items():
            held[cell[d]] += n
        lifted = {v: n**0.5 for v, n in held.items()}
        targets.append({v: x / sum(lifted.values()) for v, x in lifted.items()})
    weights = dict(cells)
    for _ in range(100):
        for d in range(3):
            held = Counter()
            for cell, w in weights.items():
                held[cell[d]] += w
            weights = {cell: w * targets[d][cell[d]] / held[cell[d]] for cell, w in weights.items()}
    drawn = mix_documents(spark.createDataFrame(rows, DDL), topic=F.col("copies"), tolerance=1e-9)
    for r in drawn.select("row.source", "row.lang", "topic", "expected").distinct().collect():
        assert r.expected == pytest.approx(weights[r.source, r.lang, r.topic] * total / cells[r.source, r.lang, r.topic], rel=1e-5)


def test_empty_table(spark):
    assert mix_documents(spark.createDataFrame([], DDL)).count() == 0
