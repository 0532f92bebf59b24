"""The stages of the corpus pipeline over small made-up documents."""

import random

from pyspark.sql import functions as F

import corpus_pipeline as pipeline

DDL = "doc_id long, text string, lang string, source string, n_chars long, copies string, row string"


def make_docs(spark):
    rng = random.Random(12)
    prose = lambda n: [f"w{rng.randrange(3000)}" for _ in range(n)]
    item = prose(20)
    texts = {k: prose(150) for k in range(40)}
    texts[40] = ["same"] * 200
    texts[41] = list(texts[3])
    texts[42] = list(texts[4])
    texts[42][5:5] = ["x"]
    texts[43] = prose(90) + item
    texts[44] = prose(3)
    rows = [(k, "\n".join(" ".join(t[i : i + 30]) for i in range(0, len(t), 30)), rng.choice(["en", None]), rng.choice(["a", "b", None]), 1, "c", "r") for k, t in texts.items()]
    rows += [(None, "\n".join([" ".join(prose(80))]), None, None, None, None, None), (50, None, "en", "a", 0, "", ""), (51, "", "", "", 0, "", "")]
    return spark.createDataFrame(rows, DDL), spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")


def ids(df):
    return {r.doc_id for r in df.select("doc_id").collect()}


def test_stages_drop_what_they_should(spark, scratch_dir):
    docs, benchmark = make_docs(spark)
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    benchmark.write.parquet(f"{scratch_dir}/benchmark.parquet")
    docs = spark.read.parquet(f"{scratch_dir}/documents.parquet")
    clean = set(range(40)) | {None}
    assert ids(pipeline.quality_rules(spark, docs, scratch_dir)) == clean | {41, 42, 43}
    lines = pipeline.line_dedup(spark, docs.where("doc_id < 44 AND doc_id <> 40"), scratch_dir)
    assert ids(lines) - {42} == set(range(40)) | {43}
    assert lines.where(F.length("text") != F.col("n_chars")).count() == 0
    assert ids(pipeline.near_dedup(spark, docs.where("doc_id <> 50 AND doc_id <> 51 OR doc_id IS NULL"), scratch_dir)) >= set(range(40)) | {43, 44}
    assert 41 not in ids(pipeline.near_dedup(spark, docs, scratch_dir))
    assert 43 not in ids(pipeline.decontamination(spark, docs, scratch_dir))
    for _, stage in pipeline.STAGES[:-1]:  # also with columns that the stages use themselves
        assert stage(spark, docs, scratch_dir).columns == docs.columns
        assert stage(spark, docs.limit(0), scratch_dir).count() == 0
    done = pipeline.run(spark, scratch_dir)
    assert done.columns == [*docs.columns, "use_copies"]
    assert ids(done) <= clean and done.count() > 10
    assert pipeline.source_mixing(spark, done, scratch_dir).columns == done.columns


def test_documents_without_an_id_of_their_own(spark, scratch_dir):
    """Rows that share an id, or have none, are judged each on its own text."""
    rng = random.Random(5)
    good = [" ".join(f"w{rng.randrange(3000)}" for _ in range(150)) for _ in range(4)]
    item = " ".join(f"q{k}" for k in range(20))
    near = good[0].replace(good[0].split()[70], "other", 1)
    rows = [(7, good[0]), (7, good[1]), (7, "too short"), (None, good[2]), (None, "short"), (None, near), (7, good[1]), (None, good[3] + " " + item)]
    docs = spark.createDataFrame([(d, t, "en", "a", len(t)) for d, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    texts = lambda df: sorted((r.doc_id or 0, r.text) for r in df.collect())
    kept = lambda stage: texts(stage(spark, docs, scratch_dir))
    assert kept(pipeline.quality_rules) == sorted((d or 0, t) for d, t in rows if "short" not in t)
    assert kept(pipeline.decontamination) == sorted((d or 0, t) for d, t in rows if item not in t)
    assert kept(pipeline.near_dedup).count((7, good[1])) == 1
    assert (0, near) not in kept(pipeline.near_dedup)
    assert {(7, good[0]), (0, good[2])} <= set(kept(pipeline.near_dedup))
