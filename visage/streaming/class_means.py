"""Each person's face count and mean face, kept current while samples stream in.

Every task folds its share of a micro-batch into one row per person (count and element-wise
sum), which Spark's Parquet file sink appends to the class table. The sink counts each
micro-batch once, so a restart neither loses nor double-counts rows, and late rows simply add to
a later batch. Reading the table sums those rows: at most one per person, task and batch, and
never more than there were samples. Rows with an invalid vector are listed beside the sums.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from visage.functions.names import nfc
from visage.functions.vectors import element_mean
from visage.operators.arrow import list_to_matrix, pieces, vector_problems
from visage.operators.validate import DIM
from visage.session import bound_arrow_batches, keep_sums_in_memory
from visage.streaming.ingest import append_stream

# People whose sums a task holds before it passes them on (30 MB at 900 values).
PEOPLE_HELD = 4096
FOLDED_SCHEMA = "label string, n bigint, total array<double>, sample_id bigint, reason string, n_values int"
SUMS, INVALID = "sums", "invalid"


def _fold(d: int):
    """Batches of ``sample_id, label, pixels`` to sums per label and one row per invalid vector."""
    types = [pa.string(), pa.int64(), pa.list_(pa.float64()), pa.int64(), pa.string(), pa.int32()]
    names = ["label", "n", "total", "sample_id", "reason", "n_values"]

    def rows(**columns):
        count = len(next(iter(columns.values())))
        return pa.record_batch([pa.array(columns.get(n, [None] * count), t) for n, t in zip(names, types, strict=True)], names)

    def passed_on(sums):
        return rows(label=list(sums), n=[n for n, _ in sums.values()], total=[total for _, total in sums.values()])

    def run(batches):
        sums = {}
        for batch in pieces(batches):
            ids, labels, vectors = batch.columns
            reasons, lengths = vector_problems(vectors, d)
            bad = np.nonzero(np.not_equal(reasons, None))[0]
            if len(bad):
                n_values = [None if n < 0 else int(n) for n in lengths[bad]]
                yield rows(sample_id=ids.take(pa.array(bad)).to_pylist(), reason=list(reasons[bad]), n_values=n_values)
            good = pa.array(np.nonzero(np.equal(reasons, None))[0])
            x = list_to_matrix(vectors.take(good), d)
            coded = labels.take(good).dictionary_encode(null_encoding="encode")
            codes = coded.indices.to_numpy(zero_copy_only=False)
            for code, label in enumerate(coded.dictionary.to_pylist()):
                mine = x[codes == code]
                n, total = sums.get(label, (0, 0.0))
                sums[label] = n + len(mine), total + mine.sum(axis=0)
                if len(sums) == PEOPLE_HELD:
                    yield passed_on(sums)
                    sums = {}
        if sums:
            yield passed_on(sums)

    return run


def start_class_means(samples: DataFrame, table_dir: str, checkpoint_dir: str, d: int = DIM, available_now: bool = True, query_name: str | None = None) -> StreamingQuery:
    """Start folding a stream of face samples into the class table at ``table_dir``."""
    bound_arrow_batches(samples.sparkSession)
    folded = samples.select("sample_id", nfc("label").alias("label"), "pixels").mapInArrow(_fold(d), FOLDED_SCHEMA)
    kind = F.when(F.col("reason").isNull(), SUMS).otherwise(INVALID)
    return append_stream(folded.withColumn("kind", kind), table_dir, checkpoint_dir, available_now, query_name, ["kind"])


def _rows(spark: SparkSession, table_dir: str, kind: str) -> DataFrame:
    return spark.read.schema(f"{FOLDED_SCHEMA}, kind string").parquet(table_dir).where(F.col("kind") == kind)


def class_means(spark: SparkSession, table_dir: str) -> DataFrame:
    """``(label, n, mean)`` over all samples streamed so far."""
    keep_sums_in_memory(spark)
    total = vector_to_array(Summarizer.sum(array_to_vector("total"))).alias("total")
    summed = _rows(spark, table_dir, SUMS).groupBy("label").agg(F.sum("n").alias("n"), total)
    return summed.select("label", "n", element_mean("total", "n").alias("mean"))


def quarantined(spark: SparkSession, table_dir: str) -> DataFrame:
    """``(sample_id, reason, n_values)`` of the streamed rows left out."""
    return _rows(spark, table_dir, INVALID).select("sample_id", "reason", "n_values")
