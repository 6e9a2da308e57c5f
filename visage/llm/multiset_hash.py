"""Document fingerprints that add up: a homomorphic hash of a text's paragraphs.

Each paragraph is hashed to a wide vector and the fingerprint is the sum of these vectors,
taken modulo powers of two. So the order of paragraphs does not matter, and a paragraph is
inserted or deleted by adding or subtracting its vector. The first components come from the
whole paragraph and tell different texts apart. The others add up signs drawn from the
paragraph's word pairs: two texts are alike as far as these sums point the same way.

Spark SQL functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHOLE = 4  # components from whole paragraphs, modulo 2 ** WHOLE_BITS
WHOLE_BITS = 48
SIGNS = 64  # components from word pairs, two to a summed long
HALF = 32
PAIR_BITS = (1 << HALF) | 1


def paragraphs(text: Column) -> Column:
    """The lines of a text; null is empty."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _pair_hashes(lines: Column) -> Column:
    """A hash for each word of each paragraph together with the word after it."""

    def of(line):
        return F.transform(F.array(F.split(line, " ")), lambda words: F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1))))[0]

    return F.flatten(F.transform(lines, of))


def _whole(lines: Column, number: int) -> Column:
    """Sum of a 32-bit hash of every paragraph; far fewer than 2 ** 31 can't overflow it."""
    return F.aggregate(
        lines,
        F.lit(0).cast("long"),
        lambda total, line: total + F.shiftrightunsigned(F.xxhash64(line, F.lit(number)), HALF),
    ).bitwiseAND((1 << WHOLE_BITS) - 1)


def fingerprints(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, whole, signs)`` for every document.

    ``whole`` has the components that tell texts apart; ``signs`` the number of word pairs,
    then for each of ``SIGNS`` hash bits how many pairs have it set. A null text equals an
    empty one. Ids must be unique; other columns are ignored.
    """
    rows = documents.select(F.col(doc_id).alias("doc_id"), paragraphs(F.col(text)).alias("lines"))
    rows = rows.select("doc_id", F.array(*[_whole(F.col("lines"), i) for i in range(WHOLE)]).alias("whole"), _pair_hashes(F.col("lines")).alias("pairs"))
    rows = rows.select("doc_id", *[F.col("whole")[i].alias(f"whole{i}") for i in range(WHOLE)], F.explode("pairs").alias("h"))
    sums = [F.sum(F.shiftrightunsigned("h", i).bitwiseAND(PAIR_BITS)).alias(f"sum{i}") for i in range(HALF)]
    summed = rows.groupBy("doc_id").agg(
        *[F.max(f"whole{i}").alias(f"whole{i}") for i in range(WHOLE)], F.count("h").alias("n"), *sums
    )
    low = [F.col(f"sum{i}").bitwiseAND((1 << HALF) - 1) for i in range(HALF)]
    high = [F.shiftrightunsigned(f"sum{i}", HALF) for i in range(HALF)]
    return summed.select("doc_id", F.array(*[f"whole{i}" for i in range(WHOLE)]).alias("whole"), F.array("n", *low, *high).alias("signs"))


def combine(a: Column, b: Column, sign: int = 1) -> Column:
    """Components of a text after adding (or with ``sign`` -1 deleting) the paragraphs of another."""
    return F.zip_with(a, b, lambda x, y: F.pmod(x + sign * y, F.lit(1 << WHOLE_BITS)))


def as_text(whole: Column, signs: Column) -> Column:
    """The fingerprint as one hexadecimal string."""
    return F.lower(F.array_join(F.transform(F.concat(whole, signs), lambda x: F.hex(x)), "."))


def likeness(a: Column, b: Column) -> Column:
    """From 0 (nothing in common) to 1 (the same word pairs): the cosine between two ``signs``."""

    def centred(signs):
        return F.transform(F.slice(signs, 2, SIGNS), lambda c: (2 * c - signs[0]).cast("double"))

    def dot(x, y):
        return F.aggregate(F.zip_with(x, y, lambda p, q: p * q), F.lit(0.0), lambda s, v: s + v)

    x, y = centred(a), centred(b)
    size = F.sqrt(dot(x, x) * dot(y, y))
    cosine = F.when(size > 0, dot(x, y) / size).otherwise((a == b).cast("double"))
    return F.when(a == b, 1.0).otherwise(F.least(F.greatest(cosine, F.lit(0.0)), F.lit(1.0)))
