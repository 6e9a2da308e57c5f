"""Writing job outputs as Parquet tables and reading them back."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new Parquet table at ``path`` and return the stored table.

    Reading the table back cuts the lineage: later steps start from the stored rows,
    so a lost executor costs a re-read, not a re-run of the whole job.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
