"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, tables_dir)`` and works on all that the stage before it
kept: documents without a recognizable language go, one document of each near-duplicate
group stays, contaminated documents go, secrets are blacked out, and what remains is packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visage.llm import decontaminate, language, packing, secrets, simhash
from visage.llm.common import broadcast_if_small, read, stored
from visage.session import job_dir
from visage.sources.store import write_table


def _without(docs: DataFrame, dropped: DataFrame, job: str, key: str = "doc_id") -> DataFrame:
    """``docs`` without those whose ``key`` is in ``dropped``."""
    return docs.join(broadcast_if_small(stored(dropped.select(key).distinct(), job)), key, "left_anti").select(docs.columns)


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Name the language of every document, learned from the rows that have one; documents
    without letters go."""
    return language.keep_identified(docs, language.train(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group, also where copies share an id or have none."""
    keyed = docs.withColumn("_key", F.xxhash64("doc_id", "text"))
    groups = simhash.near_duplicate_groups(keyed.select(F.col("_key").alias("doc_id"), "text"))
    kept = _without(keyed, groups.where("doc_id <> component_id").select(F.col("doc_id").alias("_key")), "near_duplicates", "_key")
    again = broadcast_if_small(stored(keyed.groupBy("_key").count().where("count > 1").select("_key"), "repeated_rows"))
    once = kept.join(again, "_key", "left_semi").dropDuplicates(["_key"])
    return kept.join(again, "_key", "left_anti").select(docs.columns).union(once.select(docs.columns))


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that copy enough of a benchmark item."""
    found = decontaminate.contamination(docs, read(spark, tables_dir, "benchmark"))
    return _without(docs, found.where("contaminated"), "contaminated")


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Black out secrets; every document stays, with ``n_chars`` as it is afterwards."""
    clean = secrets.redact(docs, secrets.train(docs))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenize all documents and pack them into training sequences, one row per piece."""
    return packing.pack_documents(docs)


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of ``tables_dir``, each stored before the next begins."""
    docs = read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, tables_dir), job_dir(spark, name))
    return docs
