"""The manifest against a plain tree built level by level."""

from hashlib import sha256
from itertools import groupby

from pyspark.sql import functions as F

from visage.llm import manifest

COLUMNS = "doc_id long, source string, lang string, n_chars int, text string, block string"


def digest(text):
    return sha256(text.encode()).hexdigest()


def leaf(row):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def climb(nodes):
    """The root over ``nodes`` and each one's siblings, level by level."""
    proofs, under = [""] * len(nodes), [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 8, len(nodes))) for i in range(0, len(nodes), 8)]
        for run in runs:
            for i in run:
                for at in under[i]:
                    proofs[at] += "".join(nodes[j] for j in run if j != i)
        under = [[at for i in run for at in under[i]] for run in runs]
        nodes = [digest("".join(nodes[i] for i in run)) for run in runs]
    return nodes[0], proofs


def expected(rows):
    def order(row):
        return (row[2] is not None, (row[2] or "").encode(), row[0] is not None, row[0] or 0, leaf(row))

    trees = []
    for _, own in groupby(sorted(rows, key=order), key=lambda r: r[2]):
        own = list(own)
        trees.append((own, *climb([leaf(r) for r in own])))
    root, upper = climb([subroot for _, subroot, _ in trees])
    return sorted(
        (str(r[0]), leaf(r), subroot, root, proof + above)
        for (own, subroot, proofs), above in zip(trees, upper, strict=True)
        for r, proof in zip(own, proofs, strict=True)
    )


def found(spark, rows):
    proofs = manifest.manifest(spark.createDataFrame(rows, COLUMNS), "block")
    assert proofs.where(manifest.fold(F.col("leaf"), F.col("path")) != F.col("root")).count() == 0
    columns = F.col("doc_id"), F.col("leaf"), F.col("subroot"), F.col("root"), manifest.neighbours(F.col("path"))
    return sorted((str(r[0]), *r[1:]) for r in proofs.select(*columns).collect())


def test_every_proof_of_small_trees(spark):
    sizes = {None: 3, "de": 1, "en": 73, "é": 9, "fr": 8, "": 2, "a": 1, "b": 1, "c": 1, "d": 1}
    rows = [(i * 7 % 101, None if i % 5 == 0 else "web", lang, i, "ä" * (i % 3) or None, "x") for lang, n in sizes.items() for i in range(n)]
    rows += [(None, None, "en", None, None, None)] * 2 + rows[:2]
    assert found(spark, rows) == expected(rows)
    assert found(spark, rows[:1]) == expected(rows[:1])
    assert manifest.manifest(spark.createDataFrame([], COLUMNS)).count() == 0


def test_trees_of_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(manifest, "DIGITS", 1)
    rows = [(i, "web", "en" if i % 9 else f"l{i}", i, f"text {i}", "") for i in range(150)]
    assert found(spark, rows) == expected(rows)
