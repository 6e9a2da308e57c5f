"""Benchmark decontamination: find documents that contain passages of test items.

A document word is *hit* when it lies inside a copy of a window of an item: 13 consecutive
words, or the whole item if it is shorter. The search is winnowing: of every window's
overlapping word k-grams only the one with the smallest hash is kept as a fingerprint, so
two texts that share a whole window always share a fingerprint, while a text keeps only
about two fingerprints for every ``WINDOW - GRAM + 2`` words. Fingerprints of documents are
joined with those of the items; around each match the surrounding windows are then compared
word for word, which extends the match to the exact span and discards chance matches.

Everything runs as Spark SQL functions inside the JVM. Arrays are unfolded by the outer forms
of ``explode`` and ``inline``: before the plain forms Spark puts a filter on the array's size,
which would compute the whole chain of expressions behind the array again.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visage.llm.common import broadcast_if_small, lower_ascii, read, stored

BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WINDOW = 13  # words of an item that count as a copied passage
GRAM = 6  # words per fingerprint, an even number
HITS_FOR_SHARE = 20  # contaminated: at least one word in twenty is hit


def words_of(text: Column) -> Column:
    """The lower-cased words of a text; none for null.

    The text is split between words: extracting them match by match copies the whole text
    for every word.
    """
    return F.array_remove(F.split(lower_ascii(text), BETWEEN_WORDS), "")


def _along(values: str, combine: Callable[..., Column], offsets: Sequence[int]) -> Column:
    """``combine`` of the entries at ``offsets`` from each place of an array, where all exist."""
    last = F.size(values) - 1 - max(offsets)
    at = F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))
    return F.transform(at, lambda i: combine(*[F.get(values, i + j) for j in offsets]))


def _with_grams(df: DataFrame) -> DataFrame:
    """Add ``grams``, the hash of the ``GRAM`` words from each position of ``words`` on."""
    hashed = df.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
    paired = hashed.withColumn("pairs", _along("hashes", F.xxhash64, (0, 1)))
    return paired.withColumn("grams", _along("pairs", F.xxhash64, range(0, GRAM, 2))).drop("hashes", "pairs")


def _with_fingerprints(df: DataFrame) -> DataFrame:
    """Add ``prints``, the smallest of ``grams`` in each window of words, without repeats.

    Minima of overlapping runs give those of runs up to twice as long.
    """
    covered, span = 1, WINDOW - GRAM + 1
    df = df.withColumn("prints", F.col("grams"))
    while covered < span:
        step = min(covered, span - covered)
        df = df.withColumn("prints", _along("prints", F.least, (0, step)))
        covered += step
    return df.withColumn("prints", F.array_distinct("prints"))


def _passages(starts: Column, length: int) -> Column:
    """The ``length`` words from each of ``starts`` (0-based) on, joined into one string."""
    return F.transform(
        starts,
        lambda s: F.struct(
            s.alias("start"), F.array_join(F.slice("words", s + 1, length), " ").alias("passage")
        ),
    )


def _all_starts(length: int) -> Column:
    return F.when(F.size("words") >= length, F.sequence(F.lit(0), F.size("words") - length))


def benchmark_windows(benchmark: DataFrame, item_id: str = "item_id", text: str = "text") -> DataFrame:
    """Every window of every item: ``(item_id, length, passage, words)``.

    Items without words have none. An item of fewer than 13 words is one window.
    """
    items = benchmark.select(F.col(item_id).alias("item_id"), words_of(F.col(text)).alias("words")).where(
        F.size("words") > 0
    )
    length = F.least(F.size("words"), F.lit(WINDOW))
    each = items.withColumn("length", length).withColumn(
        "start", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("length") + 1))
    )
    window = each.select("item_id", "length", F.slice("words", F.col("start"), F.col("length")).alias("words"))
    return window.withColumn("passage", F.array_join("words", " ")).distinct()


def _sampled(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Fingerprint every document once: ``(doc_id, n_words, seeds)``, ``seeds`` being the
    fingerprints that it shares with the items' full windows."""
    prints = stored(
        _with_fingerprints(_with_grams(windows.where(F.col("length") == WINDOW))).select(F.explode_outer("prints").alias("gram")).distinct(),
        "benchmark_fingerprints",
    )
    words = _with_fingerprints(_with_grams(docs.select("doc_id", words_of(F.col("text")).alias("words"))))
    each = words.select("doc_id", F.size("words").cast("long").alias("n_words"), F.posexplode_outer("prints"))
    joined = each.join(broadcast_if_small(prints), F.col("col") == F.col("gram"), "left")
    # a document's first row carries its word count; of the others only matches go on
    kept = joined.where("gram is not null or pos = 0 or pos is null")
    return stored(
        kept.groupBy("doc_id").agg(F.max("n_words").alias("n_words"), F.collect_set("gram").alias("seeds")),
        "shared_fingerprints",
    )


def _near_fingerprints(docs: DataFrame, sampled: DataFrame, windows: DataFrame) -> DataFrame:
    """Copies of full windows in ``docs``: ``(doc_id, start, length, item_id)``."""
    seeds = sampled.where(F.size("seeds") > 0).select("doc_id", "seeds")
    # back to the documents that share a fingerprint, and there to the windows around it
    suspects = docs.join(broadcast_if_small(seeds), "doc_id").select(
        "doc_id", "seeds", words_of(F.col("text")).alias("words")
    )
    back, last = WINDOW - GRAM, F.size("words") - WINDOW
    found = F.filter(
        F.sequence(F.lit(0), F.size("grams") - 1), lambda i: F.array_contains("seeds", F.get("grams", i))
    )
    around = F.transform(
        found, lambda p: F.sequence(F.greatest(p - back, F.lit(0)), F.greatest(F.least(p, last), F.greatest(p - back, F.lit(0))))
    )
    near = _with_grams(suspects).withColumn("starts", F.array_distinct(F.flatten(around)))
    candidates = near.select("doc_id", F.inline_outer(_passages(F.col("starts"), WINDOW)))
    return _matching(candidates, windows.where(F.col("length") == WINDOW), WINDOW)


def _matching(candidates: DataFrame, windows: DataFrame, length: int) -> DataFrame:
    known = stored(windows.select("item_id", "passage"), "benchmark_windows")
    return candidates.join(broadcast_if_small(known), "passage").select(
        "doc_id", "start", F.lit(length).alias("length"), "item_id"
    )


def _copied_spans(docs: DataFrame, sampled: DataFrame, windows: DataFrame) -> DataFrame:
    """Where ``docs`` copy windows: ``(doc_id, start, length, item_id)``, words counted from 0.

    Items shorter than a window carry no guaranteed fingerprint, so for each such length
    that occurs, all passages of that length are compared.
    """
    spans = _near_fingerprints(docs, sampled, windows)
    short = [r[0] for r in windows.where(F.col("length") < WINDOW).select("length").distinct().collect()]
    for length in sorted(short):
        words = docs.select("doc_id", words_of(F.col("text")).alias("words"))
        passages = words.select("doc_id", F.inline_outer(_passages(_all_starts(length), length)))
        spans = spans.union(_matching(passages, windows.where(F.col("length") == length), length))
    return spans


def contamination(
    documents: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per document: ``(doc_id, n_words, n_hit, items, contaminated)``.

    ``items`` holds the ids of the items with copied windows. A document is contaminated
    when at least one word in twenty is hit. A null or empty text has no words and is
    clean; an empty benchmark leaves every document clean; items that repeat count once
    per id, and an item without an id marks words but is not listed. Rows that repeat a
    ``doc_id`` give one row. Other columns of the inputs are ignored.
    """
    docs = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    windows = stored(benchmark_windows(benchmark), "benchmark_items")
    sampled = _sampled(docs, windows)
    spans = _copied_spans(docs, sampled, windows)
    ends = spans.groupBy("doc_id", "start").agg(
        F.max("length").alias("length"), F.collect_set("item_id").alias("ids")
    )
    marked = ends.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("start", (F.col("start") + F.col("length")).alias("end")))).alias("spans"),
        F.array_distinct(F.flatten(F.collect_list("ids"))).alias("items"),
    )
    covered = F.aggregate(
        "spans",
        F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n")),
        lambda acc, s: F.struct(
            F.greatest(acc["end"], s["end"]).alias("end"),
            (acc["n"] + F.greatest(s["end"] - F.greatest(s["start"], acc["end"]), F.lit(0))).alias("n"),
        ),
    )["n"]
    hits = stored(marked.select("doc_id", covered.alias("n_hit"), "items"), "benchmark_hits")
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return sampled.select("doc_id", "n_words").join(broadcast_if_small(hits), "doc_id", "left").select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.coalesce("items", F.array().cast(hits.schema["items"].dataType)).alias("items"),
        ((n_hit > 0) & (n_hit * HITS_FOR_SHARE >= F.col("n_words"))).alias("contaminated"),
    )


def contamination_report(spark, tables_dir: str) -> DataFrame:
    """Every document's share of words copied from the benchmark, with a digest of the items."""
    found = contamination(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))
    listed = F.array_join(F.sort_array(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(listed, 256).alias("items_sha256"),
        "contaminated",
    )
