"""The corpus queries: each applies one operator, with production settings, to whole tables.

Every function takes ``(spark, data_dir)``; a data folder holds ``documents.parquet`` and,
for some queries, ``benchmark.parquet`` or ``conversations.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logfan.llm import (
    byte_bpe,
    chat_format,
    decontaminate,
    divergence,
    language_id,
    line_dedup,
    mixing,
    phrases,
    quality,
    secrets,
    simhash,
    substring_dedup,
    suffix_dedup,
)
from logfan.sources.tables import table_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without strings of 400 bytes that occur elsewhere too."""
    found = suffix_dedup.drop_repeated_bytes(_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of 20 words or more that occurred earlier."""
    found = substring_dedup.drop_repeated_passages(_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.encode("kept", "UTF-8"), 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint and group of near-duplicates."""
    found = simhash.near_duplicate_groups(_table(spark, data_dir, "documents"))
    return found.select("doc_id", "fingerprint", "component_id")


def repetition_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of each document and whether it is good enough to train on."""
    return quality.measure_quality(_table(spark, data_dir, "documents")).drop("text_hash")


def language_identification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of each document; a quarter of them, chosen by id, is held out of training."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 4 == 2
    documents = _table(spark, data_dir, "documents")
    model = language_id.train(documents.where(~held_out))
    return language_id.predict(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is text of benchmark items, and of which."""
    found = decontaminate.find_contamination(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.encode(F.array_join("items", ","), "UTF-8"), 256).alias("items_sha256"),
        "contaminated",
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations for training, read them back, and digest turns and learned text."""
    read = chat_format.read_turns(chat_format.format_conversations(conversations))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    digest = lambda text: F.sha2(F.encode(text, "UTF-8"), 256)
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        digest(turns).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        digest(F.col("learned")).alias("loss_sha256"),
        "formatted_chars",
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds credentials, by fixed patterns and by randomness."""
    found = secrets.find_secrets(_table(spark, data_dir, "documents"))
    names = F.array(*map(F.lit, secrets.KINDS))
    fixed = F.filter("spans", lambda s: s["kind"] != secrets.KINDS.index(secrets.RANDOM))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == secrets.KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *map(count, secrets.KINDS),
        F.sha2(F.encode(listed(fixed), "UTF-8"), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document without the lines that repeat an earlier line of the corpus."""
    found = line_dedup.drop_repeated_lines(_table(spark, data_dir, "documents"))
    return found.select("rest.doc_id", "n_lines", "n_removed", "text")


def balanced_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents drawn so that rare sources, languages and topics weigh more than they do in the corpus."""
    found = mixing.mix_documents(_table(spark, data_dir, "documents"))
    return found.select("row.doc_id", "row.source", "row.lang", "topic", "n_tokens", "expected", "copies")


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language lie apart, and the terms that set each one apart."""
    return divergence.audit_sources(_table(spark, data_dir, "documents"))


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's token ids, and of the text that they decode to."""
    model = byte_bpe.load_model(spark)
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    encoded = byte_bpe.encode_texts(_table(spark, data_dir, "documents"), model)
    encoded = encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids.cast("binary"), 256).alias("ids_sha256"), "ids")
    decoded = byte_bpe.decode_ids(encoded, model)
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each language's 2,000 phrases whose words belong together most."""
    return phrases.find_collocations(_table(spark, data_dir, "documents"))
