"""Helpers shared by the corpus operators: stored intermediates, checked broadcasts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visage.session import job_dir, table_path
from visage.sources.store import write_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Rows of a few dozen bytes that may be sent to every executor (some tens of MB).
BROADCAST_ROWS = 500_000
BROADCAST_BYTES = 32 * 1024 * 1024


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The stored Parquet table ``name`` of ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is; null is empty."""
    return F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write an intermediate result to the shared folder and read it back, which cuts its
    lineage: a lost executor costs a re-read of these rows."""
    return write_table(df, job_dir(df.sparkSession, job))


def broadcast_if_small(df: DataFrame, payload: str | None = None) -> DataFrame:
    """Mark a stored table of narrow rows for broadcast if it holds at most
    ``BROADCAST_ROWS`` rows and, in its binary column ``payload``, ``BROADCAST_BYTES``; a
    larger one is returned as it is and takes part in a shuffled join."""
    if df.limit(BROADCAST_ROWS + 1).count() > BROADCAST_ROWS:
        return df
    if payload and (df.agg(F.sum(F.octet_length(payload))).first()[0] or 0) > BROADCAST_BYTES:
        return df
    return F.broadcast(df)


def most_frequent(counts: DataFrame, keep: int) -> DataFrame:
    """At most ``keep`` rows of stored ``counts``, those with the largest ``n``.

    A histogram of ``n`` gives the least count that still fits, so tasks return only rows
    that are kept. Rows about as frequent as one that does not fit (within one percent) go too.
    """
    level = F.floor(F.log2("n") * 64)
    least, total = None, 0
    for row in sorted(counts.groupBy(level.alias("level")).count().collect(), reverse=True):
        total += row["count"]
        if total > keep:
            break
        least = row["level"]
    return counts.where(level >= least) if least is not None else counts.limit(0)
