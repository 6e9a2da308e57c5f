"""Numbering rows along a global order without funnelling them through one task.

A window with an ``ORDER BY`` and no ``PARTITION BY`` moves every row into a single task,
and a window partitioned by a class puts a hot class into one task. Instead the rows are
range-partitioned on the full order and sorted within partitions; the result is
checkpointed so that both passes below see the same partitions; a first pass returns one
small summary row per partition; the driver turns the summaries into one offset per
partition; and a second pass adds the offsets. Only ``O(partitions)`` values reach the
driver, and a class that spans many partitions is numbered by many tasks.

Plain row numbers stay in the JVM: a row's rank inside its partition is its position in
the stored, sorted partition, read from the low bits of ``monotonically_increasing_id``.
Run ids and per-group row numbers compare each row with the one before it; they run as
Arrow-batched tasks that compare whole columns at once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from visage.session import checkpoint_root

# Column holding each row's range partition inside the checkpointed data.
PART = "_range_part"
# ``monotonically_increasing_id`` keeps a row's position within its partition in its
# lower 33 bits.
POSITION_MASK = (1 << 33) - 1


def sorted_partitions(df: DataFrame, order_cols, partitions: int | None = None) -> DataFrame:
    """Range-partition and sort ``df`` on ``order_cols``, then checkpoint it."""
    checkpoint_root(df.sparkSession)
    n = partitions or max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    ordered = df.repartitionByRange(n, *order_cols).sortWithinPartitions(*order_cols)
    return ordered.withColumn(PART, F.spark_partition_id()).checkpoint(eager=True)


def with_row_index(df: DataFrame, order_cols, out: str = "row_index", partitions: int | None = None) -> DataFrame:
    """Add ``out``: the 0-based position of each row along ``order_cols``.

    Every row stays in the JVM; the only data that moves is one count per partition and a
    broadcast table of one offset per partition.
    """
    ordered = sorted_partitions(df, order_cols, partitions)
    spark = ordered.sparkSession
    counts = sorted(tuple(r) for r in ordered.groupBy(PART).count().collect())
    offsets, total = [], 0
    for pid, n in counts:
        offsets.append((pid, total))
        total += n
    table = spark.createDataFrame(offsets or [(0, 0)], f"{PART} int, _offset bigint")
    # the position is read on the stored partitions, before any other operator
    positioned = ordered.withColumn("_pos", F.monotonically_increasing_id().bitwiseAND(F.lit(POSITION_MASK)))
    names = [c for c in ordered.columns if c != PART]
    return positioned.join(F.broadcast(table), PART).select(
        *names, (F.col("_offset") + F.col("_pos")).alias(out)
    )


# -- comparisons with the previous row ------------------------------------------------


def _changed(batch: pa.RecordBatch, positions, previous: pa.RecordBatch | None) -> np.ndarray:
    """Per row: whether its ``positions`` columns differ from the previous row's (nulls
    equal to each other). The first row compares with the last row of ``previous``, or
    counts as unchanged when there is none."""
    n = batch.num_rows
    changed = np.zeros(n, dtype=bool)
    if n == 0:
        return changed
    for i in positions:
        col = batch.column(i)
        if previous is not None:
            col = pa.concat_arrays([previous.column(i).slice(previous.num_rows - 1, 1), col])
        a, b = col.slice(1), col.slice(0, len(col) - 1)
        a_null, b_null = pc.is_null(a), pc.is_null(b)
        differs = pc.if_else(pc.or_(a_null, b_null), pc.not_equal(a_null, b_null), pc.not_equal(a, b))
        flags = differs.to_numpy(zero_copy_only=False).astype(bool)
        if previous is not None:
            changed |= flags
        else:
            changed[1:] |= flags
    return changed


def _key_of(batch: pa.RecordBatch, row: int, positions) -> tuple:
    return tuple(batch.column(i)[row].as_py() for i in positions)


def _summaries(ordered: DataFrame, positions) -> list:
    """Per partition: (pid, rows, first key, rows in the leading run of it, last key,
    rows in the trailing run of it, key changes inside the partition)."""
    names = ordered.columns
    part_pos = names.index(PART)

    def run(batches):
        n = changes = first_n = last_n = 0
        first = last = None
        leading_open = True
        pid = -1
        previous = None
        for b in batches:
            if b.num_rows == 0:
                continue
            pid = int(b.column(part_pos)[0].as_py())
            changed = _changed(b, positions, previous)
            breaks = np.nonzero(changed)[0]
            if previous is None:
                first = _key_of(b, 0, positions)
            if leading_open:
                if len(breaks):
                    first_n += int(breaks[0])
                    leading_open = False
                else:
                    first_n += b.num_rows
            last_n = b.num_rows - int(breaks[-1]) if len(breaks) else last_n + b.num_rows
            changes += len(breaks)
            n += b.num_rows
            previous = b
        if previous is not None:
            last = _key_of(previous, previous.num_rows - 1, positions)
        yield pa.RecordBatch.from_pydict(
            {"pid": [pid], "n": [n], "first": [repr(first)], "first_n": [first_n], "last": [repr(last)], "last_n": [last_n], "changes": [changes]},
            schema=pa.schema([("pid", pa.int32()), ("n", pa.int64()), ("first", pa.string()), ("first_n", pa.int64()), ("last", pa.string()), ("last_n", pa.int64()), ("changes", pa.int64())]),
        )

    schema = "pid int, n bigint, first string, first_n bigint, last string, last_n bigint, changes bigint"
    rows = ordered.mapInArrow(run, schema).collect()
    return sorted((tuple(r) for r in rows if r["n"]), key=lambda r: r[0])


def _append(ordered: DataFrame, out: str, per_batch) -> DataFrame:
    """Add ``out`` to the checkpointed rows; ``per_batch(batch, pid, changed, state)``
    gives its values for one batch."""
    names = [c for c in ordered.columns if c != PART]
    part_pos = ordered.columns.index(PART)

    def run(batches):
        state = {}
        for b in batches:
            if b.num_rows == 0:
                continue
            pid = int(b.column(part_pos)[0].as_py())
            vals = per_batch(b, pid, state)
            cols = [b.column(b.schema.get_field_index(c)) for c in names]
            yield pa.RecordBatch.from_arrays(cols + [pa.array(vals, pa.int64())], names=names + [out])

    fields = [f for f in ordered.schema.fields if f.name != PART]
    return ordered.mapInArrow(run, T.StructType(fields + [T.StructField(out, T.LongType())]))


def with_run_ids(df: DataFrame, order_cols, value_cols, out: str = "run_id", partitions: int | None = None) -> DataFrame:
    """Add ``out``: 0 for the first row along ``order_cols``, rising by 1 at every row whose
    ``value_cols`` differ from the previous row's; a value that comes back gets a new id."""
    ordered = sorted_partitions(df, order_cols, partitions)
    positions = [ordered.columns.index(c) for c in value_cols]
    starts, run, prev_last = {}, 0, None
    for pid, n, first, first_n, last, last_n, changes in _summaries(ordered, positions):
        if prev_last is not None and first != prev_last:
            run += 1
        starts[pid] = run
        run += changes
        prev_last = last

    def per_batch(b, pid, state):
        changed = _changed(b, positions, state.get("previous"))
        ids = state.get("current", starts.get(pid, 0)) + np.cumsum(changed, dtype=np.int64)
        state["current"], state["previous"] = int(ids[-1]), b
        return ids

    return _append(ordered, out, per_batch)


def with_group_row_number(df: DataFrame, group_cols, order_cols, out: str = "row_number", partitions: int | None = None) -> DataFrame:
    """Add ``out``: the 1-based position of each row within its group along ``order_cols``."""
    group_cols, order_cols = list(group_cols), list(order_cols)
    ordered = sorted_partitions(df, group_cols + order_cols, partitions)
    positions = [ordered.columns.index(c) for c in group_cols]
    offsets, carry_key, carry_n = {}, None, 0
    for pid, n, first, first_n, last, last_n, changes in _summaries(ordered, positions):
        offsets[pid] = carry_n if first == carry_key else 0
        if changes == 0 and first == carry_key:
            carry_n += n
        else:
            carry_key, carry_n = last, last_n

    def per_batch(b, pid, state):
        first_batch = "previous" not in state
        changed = _changed(b, positions, state.get("previous"))
        idx = np.arange(b.num_rows, dtype=np.int64)
        numbers = idx - np.maximum.accumulate(np.where(changed, idx, 0)) + 1
        if not changed[0]:
            # the leading rows continue a group from the earlier batch or partitions
            carried = offsets.get(pid, 0) if first_batch else state["count"]
            head = np.cumsum(changed) == 0
            numbers[head] += carried
        state["count"], state["previous"] = int(numbers[-1]), b
        return numbers

    return _append(ordered, out, per_batch)
