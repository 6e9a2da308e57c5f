"""Face boxes ingested as they arrive, each joined to its (static) photo.

Repeated boxes are dropped by the stream's own deduplication state, keyed by photo and
box and kept without a watermark, so a copy arriving late is still recognised. Samples are
appended by Spark's Parquet file sink, which counts every micro-batch once: a restart
neither loses nor repeats samples.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from visage.operators import images


def append_stream(rows: DataFrame, table_dir: str, checkpoint_dir: str, available_now: bool = True, query_name: str | None = None, partition_by: list[str] | None = None) -> StreamingQuery:
    """Start appending a stream's rows to the Parquet table at ``table_dir``.

    With ``available_now`` the query ends once all input present at its start is read.
    """
    writer = rows.writeStream.format("parquet").option("path", table_dir).option("checkpointLocation", checkpoint_dir)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_ingest(boxes: DataFrame, photos: DataFrame, samples_dir: str, checkpoint_dir: str, available_now: bool = True, query_name: str | None = None) -> StreamingQuery:
    """Start turning a stream of boxes into samples appended to ``samples_dir``."""
    return append_stream(images.extract_samples(photos, boxes), samples_dir, checkpoint_dir, available_now, query_name)


def ingested_samples(spark: SparkSession, samples_dir: str) -> DataFrame:
    """Every sample ingested so far."""
    return spark.read.schema(images.SAMPLE_SCHEMA).parquet(samples_dir)
