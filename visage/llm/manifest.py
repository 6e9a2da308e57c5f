"""A Merkle manifest of a table of documents, with a proof of membership for every row.

Documents of one language, in the order of their ids, are the leaves of a tree in which eight
consecutive nodes hash to the next one; the languages' own trees meet in a last one. Each leaf's
rank is written in digits of base eight. Within blocks of 4096 leaves, one digit after the other
is grouped away, and each node keeps the nodes below it as nested structs; a block is then
unfolded again, and every step adds the neighbours met on the way to the path. The roots of all
blocks are the leaves of the next, far smaller tier, whose paths return to the blocks by grouping.
No tier is joined, and no row holds more than one block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visage.llm.common import stored
from visage.operators.ordering import with_group_row_number

DIGIT_BITS = 3  # eight nodes form one node of the next level
DIGITS = 4  # levels within a block
PATH = "array<struct<before: string, after: string>>"


def leaf_hash(*values: Column) -> Column:
    """SHA-256 of the values in turn: ``-`` for null, else its UTF-8 length, ``:`` and the value."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def document_hash(text: Column | None = None) -> Column:
    """The leaf of a ``documents`` row, by default with its own text."""
    return leaf_hash(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), F.col("text") if text is None else text)


def fold(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and the neighbours on its path."""
    return F.aggregate(path, leaf, lambda h, step: F.sha2(F.concat(step["before"], h, step["after"]), 256))


def neighbours(path: Column) -> Column:
    """The hashes on a path as one string, from the leaf up and from left to right."""
    return F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), "")


def _blocks(nodes: DataFrame) -> DataFrame:
    """Group away the rank digits of ``(part, rank, hash, item)``: ``(part, block, hash, below)``."""
    digits = [F.shiftright("rank", DIGIT_BITS * i).bitwiseAND((1 << DIGIT_BITS) - 1).cast("int").alias(f"digit{i}") for i in range(DIGITS)]
    block = F.shiftright("rank", DIGIT_BITS * DIGITS).alias("block")
    rows = nodes.select("part", block, *digits, "hash", F.col("item").alias("below")).repartition("part", "block")
    for i in range(DIGITS):
        keys = ["part", "block", *[f"digit{j}" for j in range(i + 1, DIGITS)]]
        run = rows.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct(f"digit{i}", "hash", "below"))).alias("below"))
        # a first run of one node holds all that is left, which needs no further hash
        only = (F.size("below") == 1) & (F.greatest(F.lit(0), *[F.col(key).cast("long") for key in keys[1:]]) == 0)
        joined = F.sha2(F.array_join(F.col("below")["hash"], ""), 256)
        rows = run.select(*keys, F.when(only, F.col("below")[0]["hash"]).otherwise(joined).alias("hash"), "below")
    return rows


def _unfolded(blocks: DataFrame) -> DataFrame:
    """Rows ``(item, hash, subroot, root, path)`` of all leaves, from blocks that know the path above them."""
    rows = blocks.select("hash", "below", "subroot", "root", "path")
    hashes = F.col("below")["hash"]

    def step(node, i):
        beside = F.struct(
            F.array_join(F.slice(hashes, F.lit(1), i), "").alias("before"),
            F.array_join(F.slice(hashes, i + 2, F.lit(1 << DIGIT_BITS)), "").alias("after"),
        )
        # a node that was alone was passed on as it is
        path = F.when(node["hash"] == F.col("hash"), F.col("path")).otherwise(F.concat(F.array(beside), F.col("path")))
        return F.struct(node["hash"].alias("hash"), node["below"].alias("below"), path.alias("path"))

    for _ in range(DIGITS):
        rows = rows.select("subroot", "root", F.explode(F.transform("below", step)).alias("node")).select("subroot", "root", "node.*")
    return rows.withColumnRenamed("below", "item")


def _proofs(nodes: DataFrame, languages: bool) -> DataFrame:
    """Rows ``(item, hash, subroot, root, path)`` for nodes ``(part, rank, hash, item)``.

    ``languages`` tells the trees of the languages from the one above them, whose leaves are
    their roots.
    """
    blocks = stored(_blocks(nodes), "manifest_blocks")
    key = F.struct("part", "block")
    if (blocks.agg(F.max("block")).first()[0] or 0) > 0:
        above = _proofs(blocks.select("part", F.col("block").alias("rank"), "hash", key.alias("item")), languages)
    elif languages:
        ranked = with_group_row_number(blocks.select("part", "hash"), [], ["part"], "rank")
        item = F.struct("part", F.lit(0).cast("long").alias("block")).alias("item")
        above = _proofs(ranked.select(F.lit(None).cast("string").alias("part"), F.col("rank") - 1, "hash", item).toDF("part", "rank", "hash", "item"), False)
        above = above.withColumn("subroot", F.col("hash"))
    else:
        top = blocks.select("hash", "below", F.lit(None).cast("string").alias("subroot"), F.col("hash").alias("root"), F.array().cast(PATH).alias("path"))
        return _unfolded(top)
    paths = above.select("item.part", "item.block", "subroot", "root", "path")
    both = blocks.unionByName(paths, allowMissingColumns=True)
    met = both.groupBy("part", "block").agg(*[F.any_value(c, F.lit(True)).alias(c) for c in ("hash", "below", "subroot", "root", "path")])
    return _unfolded(met)


def manifest(docs: DataFrame, *carried: str) -> DataFrame:
    """``(doc_id, leaf, subroot, root, path)`` of every document, and the ``carried`` columns.

    ``subroot`` is the root of the document's language, ``root`` that of the whole table, and
    ``path`` the neighbours that lead from the leaf to it (see :func:`fold`). Null ids come
    first; repeated rows are leaves of their own; an empty table gives no rows.
    """
    leaves = docs.select(
        F.col("lang").cast("string").alias("part"),
        F.struct("doc_id", *carried).alias("item"),
        F.col("doc_id").alias("id"),
        document_hash().alias("hash"),
    )
    # stored, as ordering them reads them twice
    ranked = with_group_row_number(stored(leaves, "manifest_leaves"), ["part"], ["id", "hash"], "rank")
    proofs = _proofs(ranked.select("part", (F.col("rank") - 1).alias("rank"), "hash", "item"), True)
    return proofs.select("item.*", F.col("hash").alias("leaf"), "subroot", "root", "path")
