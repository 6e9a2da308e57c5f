"""Global numbering helpers against pandas, with a hot group spread over many partitions."""

import numpy as np
import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from visage.operators.ordering import with_group_row_number, with_row_index, with_run_ids


def _frame(spark, n=500, seed=1):
    rng = np.random.default_rng(seed)
    # one label holds about a third of the rows, as a hot class would
    labels = np.where(rng.random(n) < 0.35, "hot", rng.choice(["a", "b", "c", "d"], n))
    pdf = pd.DataFrame({"id": rng.permutation(n).astype(np.int64), "t": rng.integers(0, 50, n), "label": labels})
    return pdf, spark.createDataFrame(pdf).repartition(7)


def test_row_index_is_the_global_rank(spark):
    pdf, df = _frame(spark)
    got = {r["id"]: r["pos"] for r in with_row_index(df, ["id"], "pos", partitions=6).collect()}
    assert got == {i: i for i in range(len(pdf))}


def test_run_ids_match_a_sequential_scan(spark):
    pdf, df = _frame(spark)
    got = {r["id"]: r["run"] for r in with_run_ids(df, ["t", "id"], ["label"], "run", partitions=9).collect()}
    ordered = pdf.sort_values(["t", "id"])
    expected = (ordered["label"] != ordered["label"].shift()).cumsum() - 1
    assert got == dict(zip(ordered["id"], expected))


def test_group_row_numbers_match_a_window(spark):
    pdf, df = _frame(spark)
    got = {r["id"]: r["rn"] for r in with_group_row_number(df, ["label"], ["t", "id"], "rn", partitions=11).collect()}
    ordered = pdf.sort_values(["label", "t", "id"])
    expected = ordered.groupby("label").cumcount() + 1
    assert got == dict(zip(ordered["id"], expected))


def test_numbering_across_small_batches_and_null_labels(spark):
    rng = np.random.default_rng(5)
    n = 400
    labels = rng.choice(["hot", "hot", "hot", "a", "b", None], n)
    pdf = pd.DataFrame({"id": rng.permutation(n).astype(np.int64), "t": rng.integers(0, 20, n), "label": labels})
    df = spark.createDataFrame(pdf, "id bigint, t bigint, label string").repartition(5)
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    old = spark.conf.get(key)
    spark.conf.set(key, "7")
    try:
        runs = {r["id"]: r["run"] for r in with_run_ids(df, ["t", "id"], ["label"], "run", partitions=4).collect()}
        rn = {r["id"]: r["rn"] for r in with_group_row_number(df, ["label"], ["t", "id"], "rn", partitions=6).collect()}
        pos = {r["id"]: r["pos"] for r in with_row_index(df, ["t", "id"], "pos", partitions=3).collect()}
    finally:
        spark.conf.set(key, old)
    ordered = pdf.sort_values(["t", "id"])
    lab = ordered["label"].fillna("\0null")
    assert runs == dict(zip(ordered["id"], (lab != lab.shift()).cumsum() - 1))
    assert pos == dict(zip(ordered["id"], range(n)))
    # nulls sort first, and rows with a null label form one group
    by_group = pdf.assign(g=pdf["label"].fillna("\0null")).sort_values(["g", "t", "id"])
    assert rn == dict(zip(by_group["id"], by_group.groupby("g").cumcount() + 1))


def test_row_index_survives_a_union_with_other_rows(spark):
    pdf, df = _frame(spark, n=300)
    numbered = with_row_index(df, ["id"], "pos", partitions=4)
    extra = spark.createDataFrame([(10_000, -1)], "id bigint, pos bigint")
    got = {r["id"]: r["pos"] for r in extra.unionByName(numbered.select("id", "pos")).collect()}
    assert got == {**{i: i for i in range(300)}, 10_000: -1}



@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    rows=st.lists(st.tuples(st.integers(0, 6), st.sampled_from(["a", "b", "hot", "hot", None])), min_size=1, max_size=60),
    partitions=st.integers(1, 5),
    batch=st.integers(1, 9),
)
def test_numbering_properties(spark, rows, partitions, batch):
    pdf = pd.DataFrame({"id": np.arange(len(rows), dtype=np.int64), "t": [r[0] for r in rows], "label": [r[1] for r in rows]})
    df = spark.createDataFrame(pdf, "id bigint, t bigint, label string").repartition(3)
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    old = spark.conf.get(key)
    spark.conf.set(key, str(batch))
    try:
        pos = {r["id"]: r["pos"] for r in with_row_index(df, ["t", "id"], "pos", partitions=partitions).collect()}
        runs = {r["id"]: r["run"] for r in with_run_ids(df, ["t", "id"], ["label"], "run", partitions=partitions).collect()}
        rn = {r["id"]: r["rn"] for r in with_group_row_number(df, ["label"], ["t", "id"], "rn", partitions=partitions).collect()}
    finally:
        spark.conf.set(key, old)
    ordered = pdf.sort_values(["t", "id"])
    lab = ordered["label"].fillna("\0")
    assert pos == dict(zip(ordered["id"], range(len(pdf))))
    assert runs == dict(zip(ordered["id"], (lab != lab.shift()).cumsum() - 1))
    grouped = pdf.assign(g=pdf["label"].fillna("\0")).sort_values(["g", "t", "id"])
    assert rn == dict(zip(grouped["id"], grouped.groupby("g").cumcount() + 1))
