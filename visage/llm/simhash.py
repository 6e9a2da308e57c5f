"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has a bit set where more than half of the text's word shingles have it set in
their 64-bit hash, so texts that share most shingles differ in few bits. Documents whose
fingerprints differ in at most ``MAX_BITS`` bits are linked, and linked documents form a
group.

Finding the links: equal fingerprints are joined first, so a text copied thousands of times
is one entry from there on. A fingerprint is cut into six parts; two that differ in four bits
or fewer agree on at least two parts, so only entries that agree on a pair of parts are
compared. Within such a bucket a table of distances to fixed reference fingerprints (the
pivots) discards most pairs: by the triangle inequality, two entries within four bits lie
within four bits of each other in every column of the table. The exact distance is computed
for the pairs that remain. A bucket returns links that connect its groups, never all pairs,
and a large bucket is compared block by block in separate tasks.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visage.llm.common import broadcast_if_small, read, stored
from visage.operators.groups import connected_components

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
PARTS = ((0, 11), (11, 11), (22, 11), (33, 11), (44, 10), (54, 10))  # (first bit, bits)
BLOCK_ROWS = 16_384  # entries of one bucket that a task compares with as many others
PIVOTS = 24

LANES = np.uint64(0x0101010101010101)


def text_fingerprint(text: str | None) -> int:
    """The SimHash of one text as an unsigned 64-bit number.

    Shingles are ``SHINGLE_WORDS`` consecutive words joined by spaces, repeats included; a
    shorter text is one shingle, and a text without words (or null) has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()  # bytes: only A-Z and ASCII white space
    if not words:
        return 0
    last = max(1, len(words) - SHINGLE_WORDS + 1)
    digest, join = xxhash.xxh64_intdigest, b" ".join
    hashes = np.array([digest(join(words[i : i + SHINGLE_WORDS]), HASH_SEED) for i in range(last)], np.uint64)
    return majority_bits(hashes)


def majority_bits(hashes: np.ndarray) -> int:
    """The number whose bits are set in more than half of ``hashes``."""
    counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 255):  # eight one-byte counters per sum hold up to 255
        part = hashes[start : start + 255]
        for shift in range(8):
            lanes = np.add.reduce((part >> np.uint64(shift)) & LANES)
            counts[shift::8] += np.frombuffer(np.uint64(lanes).tobytes(), np.uint8)
    return int(sum(1 << int(bit) for bit in np.nonzero(2 * counts > len(hashes))[0]))


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, bits)``: the fingerprint of every whole text as a signed long."""

    def run(batches):
        for batch in batches:
            prints = np.array([text_fingerprint(t.as_py()) for t in batch.column(1)], np.uint64)
            yield pa.record_batch([batch.column(0), pa.array(prints.view(np.int64))], ["doc_id", "bits"])

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, bits long")


def pivot_table(bits: np.ndarray) -> np.ndarray:
    """Bits by which each fingerprint differs from each of the reference fingerprints."""
    pivots = np.random.default_rng(HASH_SEED).integers(0, 2**64, PIVOTS, np.uint64, endpoint=False)
    return np.bitwise_count(bits[:, None] ^ pivots[None, :]).astype(np.int8)


def _within(bits, table, one, others):
    """Those of ``others`` that differ from ``one`` in at most ``MAX_BITS`` bits."""
    for column in range(0, PIVOTS, 8):
        gap = np.abs(table[others, column : column + 8] - table[one, column : column + 8])
        others = others[gap.max(axis=1, initial=0) <= MAX_BITS]
    return others[np.bitwise_count(bits[others] ^ bits[one]) <= MAX_BITS]


def bucket_links(bits: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect all entries of a bucket within ``MAX_BITS`` of each other, directly
    or through others: at most one per entry. Positions refer to ``bits``."""
    table = pivot_table(bits)
    left = np.arange(len(bits))
    links = []
    while len(left) > 1:
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            one = queue.pop()
            near = _within(bits, table, one, left)
            if len(near):
                links.extend((int(one), int(other)) for other in near)
                queue.extend(near)
                left = np.setdiff1d(left, near, assume_unique=True)
    return links


def _links_of_buckets(batches):
    """Links of every bucket in a partition sorted by bucket."""
    held: list[pa.RecordBatch] = []

    def links(rows: pa.Table):
        keys = [rows.column(c).to_numpy() for c in ("parts", "value", "block_a", "block_b")]
        bits = rows.column("bits").to_numpy().view(np.uint64)
        docs = rows.column("doc_id").to_numpy()
        new = np.any([k[1:] != k[:-1] for k in keys], axis=0)
        edges = np.concatenate([[0], np.nonzero(new)[0] + 1, [len(bits)]])
        found = []
        for start, stop in zip(edges[:-1], edges[1:], strict=True):
            if stop - start > 1:
                found += [(docs[start + i], docs[start + j]) for i, j in bucket_links(bits[start:stop])]
        a, b = (np.array(x, np.int64) for x in zip(*found, strict=True)) if found else (np.zeros(0, np.int64),) * 2
        return pa.record_batch([pa.array(a), pa.array(b)], ["a", "b"])

    def last_key(batch):
        return tuple(batch.column(c)[-1].as_py() for c in ("parts", "value", "block_a", "block_b"))

    for batch in batches:
        if not batch.num_rows:
            continue
        if held:
            # a bucket may go on in the next batch: complete it before comparing
            same = np.ones(batch.num_rows, bool)
            for name, value in zip(("parts", "value", "block_a", "block_b"), last_key(held[-1]), strict=True):
                same &= batch.column(name).to_numpy() == value
            upto = batch.num_rows if same.all() else int(np.argmin(same))
            held.append(batch.slice(0, upto))
            if upto == batch.num_rows:
                continue
            yield links(pa.Table.from_batches(held))
            held, batch = [], batch.slice(upto)
        held.append(batch)
    if held:
        yield links(pa.Table.from_batches(held))


def fingerprint_links(entries: DataFrame) -> DataFrame:
    """Links ``(a, b)`` between the ``doc_id`` of ``entries`` (one row per different ``bits``)
    that connect all entries within ``MAX_BITS`` bits of each other."""
    keys = []
    for number, pair in enumerate(itertools.combinations(PARTS, 2)):
        (first, n), (second, m) = pair
        part = [F.shiftrightunsigned("bits", at).bitwiseAND((1 << size) - 1) for at, size in ((first, n), (second, m))]
        value = F.shiftleft(part[0], m).bitwiseOR(part[1])
        keys.append(F.struct(F.lit(number).alias("parts"), value.alias("value")))
    spread = entries.select("doc_id", "bits", F.inline(F.array(*keys)))
    large = spread.groupBy("parts", "value").count().where(F.col("count") > BLOCK_ROWS)
    large = stored(large.withColumn("blocks", F.ceil(F.col("count") / BLOCK_ROWS).cast("int")).drop("count"), "large_buckets")
    blocks = F.coalesce("blocks", F.lit(1))
    placed = spread.join(broadcast_if_small(large), ["parts", "value"], "left").select(
        "doc_id",
        "bits",
        "parts",
        "value",
        F.pmod(F.xxhash64("bits"), blocks).cast("int").alias("own"),
        F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"),
    )
    bucket = ["parts", "value", "block_a", "block_b"]
    paired = placed.select(
        "doc_id", "bits", "parts", "value", F.least("own", "other").alias("block_a"), F.greatest("own", "other").alias("block_b")
    )
    return paired.repartition(*bucket).sortWithinPartitions(*bucket).mapInArrow(_links_of_buckets, "a long, b long")


def near_duplicate_groups(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, bits, component_id)`` for every document.

    ``component_id`` is the smallest ``doc_id`` reachable over links of at most ``MAX_BITS``
    differing bits, the document itself included. Null, empty and blank texts all have
    fingerprint 0 and are linked like any other. Rows that repeat a ``doc_id`` stay separate
    rows of one node; a null ``doc_id`` stays in the result and links nothing unless it is
    the only one of its fingerprint. Other columns are ignored.
    """
    prints = stored(fingerprints(documents, doc_id, text), "simhash")
    entries = stored(prints.groupBy("bits").agg(F.min("doc_id").alias("first_id")), "simhash_entries")
    named = entries.where("first_id is not null").select(F.col("first_id").alias("doc_id"), "bits")
    groups = connected_components(fingerprint_links(named), "simhash_groups")
    known = entries.join(groups, F.col("first_id") == F.col("node"), "left").select(
        "bits", F.coalesce("component", "first_id").alias("component_id")
    )
    return prints.join(known, "bits").select("doc_id", "bits", "component_id")


def near_duplicate_report(spark, tables_dir: str) -> DataFrame:
    """Every document with its fingerprint and the smallest id of its near-duplicate group."""
    groups = near_duplicate_groups(read(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")
