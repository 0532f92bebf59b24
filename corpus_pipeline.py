"""Prepare a corpus for training: filter, deduplicate, decontaminate and mix its documents.

``STAGES`` lists the stages in order.  Each takes ``(spark, docs, data_dir)`` and returns
the documents that go on, with the columns of ``docs``; the last adds how often to use each
document.  ``run`` writes every stage's result to the shared checkpoint folder and reads it
again, so a lost executor or a restart never recomputes earlier stages.

Documents have at least the columns ``doc_id``, ``text``, ``lang`` and ``source``; others are
carried along.  A stage's verdict belongs to an id and a text, so documents that share an id
or have none are judged each on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logfan.llm.decontaminate import find_contamination
from logfan.llm.line_dedup import drop_repeated_lines
from logfan.llm.mixing import mix_documents
from logfan.llm.quality import measure_quality
from logfan.llm.repeats import NO_ID
from logfan.llm.simhash import near_duplicate_groups
from logfan.sources.tables import table_path
from logfan.sources.work import new_run_dir

#: With so many fingerprints a document, more than nine in ten copies with a changed word are found.
FINGERPRINTS = 6


def _chosen(docs: DataFrame, verdicts: DataFrame, once: bool = False) -> DataFrame:
    """The rows of ``docs`` that ``verdicts`` lists by id and text; with ``once``, equal ones give one row."""
    doc = F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc")
    rows = docs.select(doc, F.xxhash64("text").alias("text_hash"), F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))
    found = rows.join(verdicts.select(doc, "text_hash"), ["doc", "text_hash"], "left_semi")
    return (found.dropDuplicates(["doc", "text_hash"]) if once else found).select("row.*")


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or full of symbols."""
    return _chosen(docs, measure_quality(docs).where("kept"))


def line_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop lines that repeat an earlier one, and documents of which nothing is left."""
    found = drop_repeated_lines(docs).where(r"text RLIKE '[^\\x20\\x09-\\x0D]'")
    columns = {c: F.col(f"rest.`{c}`") for c in docs.columns if c != "text"} | {"text": F.col("text")}
    if "n_chars" in columns:
        columns["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return found.select(*(columns[c].alias(c) for c in docs.columns))


def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, the one with the smallest id."""
    groups = near_duplicate_groups(docs, fingerprints=FINGERPRINTS)
    return _chosen(docs, groups.where("is_first"), once=True)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents with a notable share of benchmark text."""
    benchmark = spark.read.parquet(table_path(data_dir, "benchmark"))
    return _chosen(docs, find_contamination(docs, benchmark).where("NOT contaminated"))


def source_mixing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Draw documents so that rare sources, languages and topics weigh more.

    Adds ``use_copies``, how often to use each document, in place of an earlier such column.
    """
    return mix_documents(docs.drop("use_copies")).select("row.*", F.col("copies").alias("use_copies"))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("decontamination", decontamination),
    ("source mixing", source_mixing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the training mixture."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    folder = new_run_dir(spark, "corpus-pipeline")
    for name, stage in STAGES:
        path = f"{folder}/{name.replace(' ', '-')}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
