"""Removing repeated passages by prefix-free parsing.

A byte is removed when a string of ``LENGTH`` bytes around it also starts earlier in the
corpus (in a document with a smaller id, or earlier in the same one). In a repetitive corpus
most such strings lie in passages that repeat as a whole, so they are not looked at one by
one:

1. *Parse.* A rolling hash picks a trigger in every string of ``LENGTH`` bytes: its
   ``GRAM``-byte part with the smallest hash. Consecutive strings with one trigger form a
   phrase. Equal strings have equal triggers at the same place, wherever they occur.
2. *Dictionary.* Equal phrases are one entry, kept with its first place in the corpus. Every
   later copy repeats in full.
3. *Suffixes.* Different entries can still share strings, where a copied passage begins or
   ends. That takes a common trigger, so only the suffixes of entries that share their
   trigger are sorted, by their first ``LENGTH`` bytes and then by corpus order; all but the
   first of equal ones repeat. Runs of ``RUN`` neighbouring suffixes come before single ones:
   most either repeat as a whole, or share what all of them cover with no other run.

Strings and phrases are compared by 64-bit hashes. Each step sends what it keeps through one
sorted shuffle; tasks stream over it and hold one batch at a time.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visage.llm.common import broadcast_if_small, read, stored

LENGTH = 100  # bytes that must repeat
GRAM = 32  # bytes of a trigger
WINDOW = LENGTH - GRAM + 1  # triggers to choose from in one string
RUN = 8  # suffixes compared together
CHUNK_BYTES = 1 << 20  # texts are hashed together up to this size; a longer one is hashed alone

BASE = 0x9E3779B97F4A7C15
SYMBOLS = np.random.default_rng(7).integers(1, 2**64, 256, np.uint64, endpoint=False)


class Rolling:
    """Hashes of any substrings of a byte string, from running sums of its weighted bytes."""

    def __init__(self, data: np.ndarray):
        powers = np.full(len(data) + 1, BASE, np.uint64)
        powers[0] = 1
        np.multiply.accumulate(powers, out=powers)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(SYMBOLS[data] * powers[:-1], out=self.sums[1:])
        self.inverse = np.full(len(data) + 1, pow(BASE, -1, 2**64), np.uint64)
        self.inverse[0] = 1
        np.multiply.accumulate(self.inverse, out=self.inverse)

    def __call__(self, start, stop) -> np.ndarray:
        value = (self.sums[stop] - self.sums[start]) * self.inverse[start]
        value ^= value >> np.uint64(32)
        value *= np.uint64(0xD6E8FEB86659FD93)
        value ^= value >> np.uint64(32)
        return value


def window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` consecutive values."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[: len(values) - (width - span)], values[width - span :]) if width > span else values


def parse(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Phrases of the texts: ``(text number, start, stop, anchor, trigger, phrase)``.

    ``start`` and ``stop`` bound where the phrase's strings of ``LENGTH`` bytes begin,
    ``anchor`` is the place of their trigger.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    ends = np.cumsum([len(t) for t in texts])
    if len(data) < LENGTH:
        return (np.zeros(0, np.int64),) * 4 + (np.zeros(0, np.uint64),) * 2
    rolling = Rolling(data)
    at = np.arange(len(data) - GRAM + 1, dtype=np.int64)
    grams = rolling(at, at + GRAM)
    # the position in the low bits makes the smallest value name its place, leftmost on ties
    bits = np.uint64(len(data).bit_length())
    first = window_minimum((grams >> bits << bits) | at.astype(np.uint64), WINDOW)
    inside = np.ones(len(first), bool)
    for end in ends[:-1]:
        inside[max(0, end - LENGTH + 1) : end] = False
    starts = np.nonzero(inside)[0]
    if not len(starts):
        return (np.zeros(0, np.int64),) * 4 + (np.zeros(0, np.uint64),) * 2
    triggers = (first[starts] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    new = np.concatenate([[0], np.nonzero(triggers[1:] != triggers[:-1])[0] + 1])
    low, high = starts[new], starts[np.concatenate([new[1:] - 1, [len(starts) - 1]])] + 1
    text = np.searchsorted(ends, low, "right")
    offset = ends[text] - np.array([len(t) for t in texts])[text]
    anchor = triggers[new]
    return text, low - offset, high - offset, anchor - offset, grams[anchor], rolling(low, high + LENGTH - 1)


def _chunks(ids, texts):
    """Texts of an Arrow batch as bytes, in groups of about ``CHUNK_BYTES``."""
    keys, group, size = [], [], 0
    for key, text in zip(ids, texts, strict=True):
        data = (text.as_py() or "").encode("utf-8", "surrogatepass")
        if group and size + len(data) > CHUNK_BYTES:
            yield np.array(keys, np.int64), group
            keys, group, size = [], [], 0
        keys.append(key.as_py())
        group.append(data)
        size += len(data)
    if group:
        yield np.array(keys, np.int64), group


# A phrase of a known text: its first string, how many begin in it, the trigger's distance.
PHRASE = np.dtype([("start", "<i4"), ("size", "u1"), ("anchor", "u1")])
SORTED = "trigger long, phrase long, doc_id long, start long, stop long, anchor long, repeated boolean"


def _rows(columns, repeated):
    """Rows of ``SORTED`` from its first six columns."""
    names = ["trigger", "phrase", "doc_id", "start", "stop", "anchor", "repeated"]
    longs = [pa.array(np.asarray(c).view(np.int64)) for c in columns]
    return pa.record_batch([*longs, pa.array(np.asarray(repeated, bool))], names)


def _later_copies(trigger, phrase, doc_id, start):
    """Sort keys and tell which rows repeat the phrase of a row before them."""
    order = np.lexsort((start, doc_id, phrase, trigger))
    trigger, phrase = trigger[order], phrase[order]
    same = (trigger[1:] == trigger[:-1]) & (phrase[1:] == phrase[:-1])
    return order, np.concatenate([[False], same]) if len(order) else np.zeros(0, bool)


def _parse_batches(batches):
    """Phrases of all texts. Copies within a chunk are marked at once and spread over all
    tasks, so a phrase that fills much of the corpus reaches its own task once per chunk."""
    for batch in batches:
        for keys, texts in _chunks(batch.column(0), batch.column(1)):
            text, start, stop, anchor, trigger, phrase = parse(texts)
            doc_id = keys[text]
            order, repeated = _later_copies(trigger, phrase, doc_id, start)
            trigger, phrase, doc_id, start, stop, anchor = (
                c[order] for c in (trigger, phrase, doc_id, start, stop, anchor)
            )
            trigger = np.where(repeated, trigger + doc_id.view(np.uint64) * np.uint64(BASE) + start.view(np.uint64), trigger)
            yield _rows((trigger, phrase, doc_id, start, stop, anchor), repeated)


def _merge(batches):
    """Stream over rows sorted by trigger, phrase and place; return what repeats, and the
    first places of different phrases with one trigger (``repeated`` false)."""
    held = None  # the last first place: the next batch tells if its trigger has another phrase
    last = None
    for batch in batches:
        known = batch.column("repeated").to_numpy(zero_copy_only=False)
        columns = [batch.column(i).to_numpy() for i in range(6)]
        yield _rows([c[known] for c in columns], known[known])
        columns = [c[~known] for c in columns]
        trigger, phrase = columns[:2]
        if not len(trigger):
            continue
        same = (trigger[1:] == trigger[:-1]) & (phrase[1:] == phrase[:-1])
        copy = np.concatenate([[(trigger[0], phrase[0]) == last], same])
        last = trigger[-1], phrase[-1]
        yield _rows([c[copy] for c in columns], copy[copy])
        firsts, shared_before = [c[~copy] for c in columns], False
        if held is not None:
            firsts = [np.concatenate([[h], c]) for h, c in zip(held[0], firsts, strict=True)]
            shared_before = held[1]
        if not len(firsts[0]):
            continue
        after = firsts[0][1:] == firsts[0][:-1]
        shared = np.concatenate([[shared_before], after]) | np.concatenate([after, [False]])
        held = [c[-1] for c in firsts], bool(shared[-1])
        yield _rows([c[:-1][shared[:-1]] for c in firsts], np.zeros(int(shared[:-1].sum()), bool))
    if held is not None and held[1]:
        yield _rows([np.array([v]) for v in held[0]], [False])


def _runs(width: int):
    """Cut the listed phrases of each text into runs of at most ``width`` suffixes that lie
    at the same distance from their trigger in every phrase with it."""

    def run(batches):
        for batch in batches:
            for doc_id, text, phrases in zip(*(batch.column(i) for i in range(3)), strict=True):
                data = np.frombuffer(text.as_py().encode("utf-8", "surrogatepass"), np.uint8)
                listed = np.frombuffer(phrases.as_py(), PHRASE)
                first, sizes = listed["start"].astype(np.int64), listed["size"].astype(np.int64)
                anchor = first + listed["anchor"]
                owner = np.repeat(np.arange(len(first)), sizes)
                start = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + first[owner]
                block = (anchor[owner] - start) // width
                new = np.nonzero(np.concatenate([[True], (block[1:] != block[:-1]) | (owner[1:] != owner[:-1])]))[0]
                low, high = start[new], start[np.concatenate([new[1:], [len(start)]]) - 1] + 1
                # the bytes that all suffixes of a full run cover
                core = anchor[owner[new]] - block[new] * width
                rolling = Rolling(data)
                trigger = rolling(core, core + LENGTH - width + 1)
                same = np.full(len(low), doc_id.as_py(), np.int64)
                columns = trigger, rolling(low, high + LENGTH - 1), same, low, high, anchor[owner[new]]
                yield _rows(columns, np.zeros(len(low), bool))

    return run


def _sorted_merge(rows: DataFrame) -> DataFrame:
    keys = ["trigger", "phrase", "doc_id", "start"]
    return rows.repartition("trigger").sortWithinPartitions(*keys).mapInArrow(_merge, SORTED)


def repeated_strings(docs: DataFrame) -> DataFrame:
    """``(doc_id, start, stop)``: ranges of ``docs`` (``doc_id``, ``text``) in which strings of
    ``LENGTH`` bytes begin that also begin earlier in the corpus."""
    found = []
    rows = docs.mapInArrow(_parse_batches, SORTED)
    for width in (RUN, 1):
        merged = stored(_sorted_merge(rows), "phrases")
        found.append(merged.where("repeated"))
        phrases = F.collect_list(F.struct("start", "stop", "anchor"))
        unsettled = merged.where("not repeated").groupBy("doc_id").agg(phrases)
        unsettled = stored(unsettled.mapInArrow(_packed(pack_phrases), "doc_id long, packed binary"), "shared_triggers")
        texts = docs.join(broadcast_if_small(unsettled, "packed"), "doc_id").select("doc_id", "text", "packed")
        rows = texts.mapInArrow(_runs(width), SORTED)
    found.append(_sorted_merge(rows).where("repeated"))
    ranges = [part.select("doc_id", "start", "stop") for part in found]
    return ranges[0].union(ranges[1]).union(ranges[2])


def _packed(pack):
    """Turn each document's list of structs into bytes, in which form lists are sent to texts."""

    def run(batches):
        for batch in batches:
            packed = [pack(np.array([tuple(p.values()) for p in listed.as_py()], np.int64)) for listed in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(packed, pa.binary())], ["doc_id", "packed"])

    return run


def pack_phrases(rows: np.ndarray) -> bytes:
    out = np.empty(len(rows), PHRASE)
    out["start"], out["size"], out["anchor"] = rows[:, 0], rows[:, 1] - rows[:, 0], rows[:, 2] - rows[:, 0]
    return out.tobytes()


def pack_runs(rows: np.ndarray) -> bytes:
    return np.array(covered_runs(rows.tolist()), "<i8").tobytes()


def covered_runs(starts: list) -> list[tuple[int, int]]:
    """Maximal runs of bytes covered by strings that begin in the given ranges."""
    runs: list[tuple[int, int]] = []
    for start, stop in sorted(starts):
        end = stop + LENGTH - 1
        if runs and start <= runs[-1][1]:
            runs[-1] = runs[-1][0], max(runs[-1][1], end)
        else:
            runs.append((start, end))
    return runs


def without_repeats(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, n_bytes, runs, kept)`` for every document with an id.

    ``runs`` lists the removed ranges of UTF-8 bytes, ``kept`` holds the remaining bytes. A
    null or empty text has no bytes, and a text under ``LENGTH`` bytes keeps them all. Ids
    must be unique, as they give the corpus order; other columns are ignored.
    """
    docs = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    docs = docs.where("doc_id is not null")
    ranges = repeated_strings(docs).groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")))
    found = stored(ranges.mapInArrow(_packed(pack_runs), "doc_id long, packed binary"), "repeated_ranges")

    def run(batches):
        for batch in batches:
            sizes, runs, kept = [], [], []
            for value, listed in zip(batch.column(1), batch.column(2), strict=True):
                data = (value.as_py() or "").encode("utf-8", "surrogatepass")
                spans = np.frombuffer(listed.as_py() or b"", "<i8").reshape(-1, 2).tolist()
                parts = zip([0, *(b for _, b in spans)], [*(a for a, _ in spans), len(data)], strict=True)
                sizes.append(len(data))
                runs.append([{"start": a, "stop": b} for a, b in spans])
                kept.append(b"".join(data[a:b] for a, b in parts))
            span = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
            yield pa.record_batch(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(runs, span), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "runs", "kept"],
            )

    schema = "doc_id long, n_bytes long, runs array<struct<start: long, stop: long>>, kept binary"
    return docs.join(broadcast_if_small(found, "packed"), "doc_id", "left").select("doc_id", "text", "packed").mapInArrow(run, schema)


def repeated_passage_report(spark, tables_dir: str) -> DataFrame:
    """How much of every document repeats earlier text, with a digest of what remains."""
    cleaned = without_repeats(read(spark, tables_dir, "documents"))
    removed = F.aggregate("runs", F.lit(0).cast("long"), lambda n, r: n + r["stop"] - r["start"])
    return cleaned.select(
        "doc_id",
        "n_bytes",
        removed.alias("n_removed"),
        F.size("runs").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
