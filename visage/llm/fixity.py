"""Merkle audit of web archive replicas.

Every record of a WARC file is hashed, and the hashes of the records that begin in one range
of offsets are hashed together; sixteen such ranges make the next larger one, up to one root
per file. Two replicas are compared from the roots down, following only ranges whose hashes
differ, so intact files cost one comparison and damage is located to the record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visage.llm.common import stored

RANGE_BITS = 16  # the smallest ranges span 64 KiB
FANOUT_BITS = 4


def warc_record(url: Column, payload: Column) -> Column:
    """A WARC/1.0 response record for ``payload`` as bytes; nulls are empty."""
    body = F.coalesce(payload, F.lit("")).cast("binary")
    head = F.concat(
        F.lit("WARC/1.0\r\nWARC-Type: response\r\nWARC-Target-URI: "),
        F.coalesce(url, F.lit("")),
        F.lit("\r\nWARC-Payload-Digest: sha256:"),
        F.sha2(body, 256),
        F.lit("\r\nContent-Length: "),
        F.octet_length(body).cast("string"),
        F.lit("\r\n\r\n"),
    )
    return F.concat(head.cast("binary"), body, F.lit("\r\n\r\n").cast("binary"))


def record_hashes(records: DataFrame) -> DataFrame:
    """Leaves of the tree, ``(file, offset, record_id, length, hash)``, from records with
    ``file``, ``offset``, ``record_id`` and the bytes of ``record``. A null record hashes
    like an empty one."""
    content = F.coalesce("record", F.lit(b""))
    hashed = F.sha2(F.concat(F.col("offset").cast("string").cast("binary"), F.lit(b"\n"), content), 256)
    return records.select("file", "offset", "record_id", F.octet_length(content).cast("long").alias("length"), hashed.alias("hash"))


def _combined(nodes: DataFrame, bits: int) -> DataFrame:
    """Hash together, in offset order, what lies in each range of ``2 ** bits`` bytes."""
    part = F.struct("offset", "hash")
    ranged = nodes.groupBy("file", F.shiftright("offset", bits).alias("range")).agg(F.sort_array(F.collect_list(part)).alias("parts"))
    joined = F.array_join(F.transform("parts", lambda p: F.concat_ws(":", p["offset"].cast("string"), p["hash"])), ",")
    return ranged.select("file", F.shiftleft("range", bits).alias("offset"), F.sha2(joined, 256).alias("hash"))


def tree(leaves: DataFrame) -> list[DataFrame]:
    """Levels of the hash tree over stored leaves, from the leaves to one root per file."""
    levels = [leaves]
    end = leaves.agg(F.max("offset")).first()[0] or 0
    bits = RANGE_BITS
    while True:
        levels.append(stored(_combined(levels[-1].select("file", "offset", "hash"), bits), "merkle"))
        if end >> bits == 0:
            return levels
        bits += FANOUT_BITS


def _differing(ours: DataFrame, theirs: DataFrame) -> DataFrame:
    """Nodes whose hash differs or that only one side has."""
    keys = ["file", "offset"]
    both = ours.select(*keys, F.col("hash").alias("a")).join(theirs.select(*keys, F.col("hash").alias("b")), keys, "full")
    return both.where("not a <=> b").select(*keys).distinct()


def audit(ours: DataFrame, theirs: DataFrame) -> DataFrame:
    """Compare two replicas: ``(file, offset, record_id, length, fault)`` per damaged record.

    ``fault`` is ``changed``, ``missing`` (not in ``theirs``) or ``added`` (only there). Equal
    replicas, empty ones included, give no rows. Both are stored or cheap to read twice.
    """
    sides = [tree(stored(record_hashes(records), "record_hashes")) for records in (ours, theirs)]
    height = max(map(len, sides))
    for side in sides:  # a shorter replica: its root stands for the larger ranges as well
        while len(side) < height:
            side.append(_combined(side[-1], RANGE_BITS + FANOUT_BITS * (len(side) - 1)))
    open_ranges = None
    for level in range(height - 1, 0, -1):
        pair = [side[level] for side in sides]
        if open_ranges is not None:
            pair = [_inside(nodes, open_ranges, level + 1) for nodes in pair]
        open_ranges = stored(_differing(*pair), "open_ranges")
    a, b = (_inside(side[0], open_ranges, 1) for side in sides)
    keys = ["file", "offset"]
    both = a.alias("a").join(b.alias("b"), keys, "full").where("not a.hash <=> b.hash")
    fault = F.when(F.col("b.hash").isNull(), "missing").when(F.col("a.hash").isNull(), "added").otherwise("changed")
    return both.select(
        *keys,
        F.coalesce("a.record_id", "b.record_id").alias("record_id"),
        F.coalesce("a.length", "b.length").alias("length"),
        fault.alias("fault"),
    )


def _inside(nodes: DataFrame, ranges: DataFrame, level: int) -> DataFrame:
    """The nodes that lie in one of the open ranges of the level above."""
    bits = RANGE_BITS + FANOUT_BITS * (level - 1)
    above = ranges.select(F.col("file").alias("_file"), F.col("offset").alias("_range"))
    inside = (F.col("file") == F.col("_file")) & (F.shiftleft(F.shiftright("offset", bits), bits) == F.col("_range"))
    return nodes.join(above, inside, "left_semi")
