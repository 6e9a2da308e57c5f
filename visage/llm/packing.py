"""Packing tokenized documents into fixed-length training sequences.

Every document is cut into full sequences and one remainder; only the length of a piece
matters for packing, so the plan is made on the histogram of lengths, which has at most
``SEQUENCE`` entries however many documents there are. Shortest-pack-first places the
lengths longest first, each into the emptiest kind of pack that still has room for it, and
counts how often each pattern of lengths is used. The patterns then meet the documents by
rank: the i-th piece of a length takes the i-th place planned for that length.
"""

from __future__ import annotations

import base64
import json
import os
import re
import zlib

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visage.llm.common import read, stored

SEQUENCE = 2048
END_ID = 1  # closes every document
CACHED_CHUNKS = 300_000

# How the vocabulary splits text before merging bytes, as published with it.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The same splits at white space only. A chunk always ends where a piece of SPLIT ends, so
# chunks can be encoded one by one and remembered.
SPACE = r" \t-\r\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
CHUNK = re.compile(rf" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")


class Encoder:
    """Byte-level BPE over a rank file; returns ids as packed little-endian 32-bit numbers.

    The JSON file beside the rank file lists the added tokens, such as ``<|endoftext|>``.
    Where a text holds one literally it gets that token's id, and the text between two of
    them is encoded on its own.
    """

    def __init__(self, ranks_path: str):
        with open(ranks_path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._bpe = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        with open(os.path.splitext(ranks_path)[0] + ".json", encoding="utf-8") as vocabulary:
            added = {token["content"]: token["id"] for token in json.load(vocabulary)["added_tokens"]}
        self._added = {token: np.array([i], "<u4").tobytes() for token, i in added.items()}
        longest_first = "|".join(map(re.escape, sorted(added, key=len, reverse=True)))
        self._between = re.compile(f"({longest_first or '(?!)'})")
        self._known: dict[str, bytes] = {}

    def __call__(self, text: str) -> bytes:
        parts = self._between.split(text)  # every second part is an added token
        return b"".join(self._added[part] if i % 2 else self._plain(part) for i, part in enumerate(parts))

    def _plain(self, text: str) -> bytes:
        known, parts = self._known, []
        for chunk in CHUNK.findall(text):
            ids = known.get(chunk)
            if ids is None:
                ids = np.array(self._bpe.encode_ordinary(chunk), "<u4").tobytes()
                if len(known) < CACHED_CHUNKS and len(chunk) < 64:
                    known[chunk] = ids
            parts.append(ids)
        return b"".join(parts)


def pieces(documents: DataFrame, ranks_path: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokenize every whole text, end it with id 1 and cut it every ``SEQUENCE`` ids.

    One row per piece: ``(doc_id, start, length, ids_crc32, doc_tokens)``. A null text is
    empty and has one piece, the end id. The rank file and the JSON file of the same name must
    exist on every executor.
    """
    end = np.array([END_ID], "<u4").tobytes()

    def run(batches):
        encode = Encoder(ranks_path)
        for batch in batches:
            rows = []
            for key, value in zip(batch.column(0), batch.column(1), strict=True):
                key, ids = key.as_py(), encode(value.as_py() or "") + end
                total = len(ids) // 4
                for start in range(0, total, SEQUENCE):
                    part = ids[4 * start : 4 * (start + SEQUENCE)]
                    rows.append((key, start, len(part) // 4, zlib.crc32(part), total))
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            yield pa.record_batch(
                [pa.array(c, pa.int64()) for c in columns], ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
            )

    rows = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long")


def plan_packs(histogram: dict[int, int], size: int = SEQUENCE) -> list[tuple[int, tuple[int, ...]]]:
    """Shortest-pack-first over a histogram of lengths: ``(packs, lengths)`` patterns.

    Lengths are placed longest first. Each goes to the packs with the most room left, and
    to new ones if it fits nowhere, as many at a time as there are packs of one pattern.
    """
    by_room: dict[int, list[tuple[int, tuple[int, ...]]]] = {}
    full: list[tuple[int, tuple[int, ...]]] = []

    def put(count, lengths, room):
        (by_room.setdefault(room, []) if room else full).append((count, lengths))

    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left and (room := max(by_room, default=0)) >= length:
            count, lengths = by_room[room].pop()
            if not by_room[room]:
                del by_room[room]
            fit = min(room // length, max(1, left // count))
            used = min(count, left // fit)
            if used < count:
                put(count - used, lengths, room)
            put(used, lengths + (length,) * fit, room - fit * length)
            left -= used * fit
        fit = size // length
        for packs, each in ((left // fit, fit), (1, left % fit)):
            if packs and each:
                put(packs, (length,) * each, size - each * length)
    return full + [pack for packs in by_room.values() for pack in packs]


def places(patterns: list[tuple[int, tuple[int, ...]]]) -> dict[int, np.ndarray]:
    """Per length, its planned places in rank order: ``(first rank, first sequence, offset)``
    rows, each standing for one place in every pack of a pattern."""
    found: dict[int, list[tuple[int, int, int]]] = {}
    ranks: dict[int, int] = {}
    sequence = 0
    for packs, lengths in patterns:
        offset = 0
        for length in lengths:
            found.setdefault(length, []).append((ranks.get(length, 0), sequence, offset))
            ranks[length] = ranks.get(length, 0) + packs
            offset += length
        sequence += packs
    return {length: np.array(rows, np.int64) for length, rows in found.items()}


def pack(cut: DataFrame, size: int = SEQUENCE) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored pieces with ``doc_id``, ``start`` and ``length``.

    Ranks within a length are counted in many small groups, whose sizes are then added up,
    so a length that most pieces share is still numbered by many tasks.
    """
    spark = cut.sparkSession
    groups = max(64, int(spark.conf.get("spark.sql.shuffle.partitions")))
    dealt = cut.withColumn("_group", F.pmod(F.xxhash64("doc_id", "start"), F.lit(groups)))
    counts = sorted(dealt.groupBy("length", "_group").count().collect())  # at most size x groups rows
    histogram: dict[int, int] = {}
    firsts = {}
    for length, group, count in counts:
        firsts[length, group] = histogram.get(length, 0)
        histogram[length] = firsts[length, group] + count
    shared = spark.sparkContext.broadcast((places(plan_packs(histogram, size)), firsts))
    keys = ["length", "_group"]

    def run(batches):
        table, first = shared.value
        last, seen = None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            lengths, group = (batch.column(batch.schema.get_field_index(k)).to_numpy() for k in keys)
            sequences, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
            edges = np.nonzero((lengths[1:] != lengths[:-1]) | (group[1:] != group[:-1]))[0] + 1
            for start, stop in zip([0, *edges], [*edges, len(lengths)], strict=True):
                key = int(lengths[start]), int(group[start])
                seen = seen if key == last else 0
                ranks = first[key] + seen + np.arange(stop - start)
                last, seen = key, seen + stop - start
                place = table[key[0]]
                row = place[np.searchsorted(place[:, 0], ranks, "right") - 1]
                sequences[start:stop], offsets[start:stop] = row[:, 1] + ranks - row[:, 0], row[:, 2]
            kept = [c for i, c in enumerate(batch.columns) if batch.schema.names[i] != "_group"]
            names = [n for n in batch.schema.names if n != "_group"]
            yield pa.record_batch([*kept, pa.array(sequences), pa.array(offsets)], [*names, "sequence_id", "offset"])

    schema = ", ".join(f"`{n}` {t}" for n, t in cut.dtypes) + ", sequence_id long, offset long"
    return dealt.repartition(*keys).sortWithinPartitions(*keys, "doc_id", "start").mapInArrow(run, schema)


def pack_documents(documents: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Pack all ``documents`` (``doc_id``, ``text``) into sequences of at most ``SEQUENCE`` ids.

    One row per piece: ``(doc_id, start, length, ids_crc32, doc_tokens, sequence_id,
    offset)``. Repeated rows are packed once each; an empty table gives no rows; other
    columns are ignored. ``ranks_path`` defaults to the byte-level vocabulary in the folder
    that ``TOKENIZER_DIR`` names.
    """
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack(stored(pieces(documents, path), "token_pieces"))


def packing_report(spark, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed training sequences."""
    return pack_documents(read(spark, tables_dir, "documents"))
