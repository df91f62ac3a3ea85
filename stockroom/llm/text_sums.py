"""Fingerprints of texts that are sums over their paragraphs.

A paragraph, which is what line feeds separate, is hashed to a wide vector: IDENTITY
lanes of its own hash, the number of its word pairs, and CONTENT lanes that each count
the pairs whose hash has one certain bit.  A text's fingerprint is the sum of its
paragraphs' vectors, lane by lane, modulo 2 ** 32.  So the order of paragraphs does not
matter, and a paragraph is inserted or deleted by adding or subtracting its vector.

Equal paragraphs in any order give equal fingerprints.  The content lanes also tell how
much two texts share: hashes split unrelated pairs evenly, so only pairs that both texts
hold make their lanes deviate from an even split alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MODULUS = 1 << 32
IDENTITY, CONTENT = 8, 64
# Two lanes share a 64-bit sum; a text has fewer than 2 ** 31 words, so the lower never reaches the upper.
TWO_LANES = MODULUS | 1


def _half(column: Column, upper: int) -> Column:
    return F.shiftrightunsigned(column, 32 * upper).bitwiseAND(F.lit(MODULUS - 1))


def fingerprints(df: DataFrame, by: list[str], text: str = "text") -> DataFrame:
    """(*by, lanes) for every text of ``df``: its fingerprint as numbers below 2 ** 32.

    The columns ``by`` tell texts apart: rows that agree in them must have equal texts, and
    give one result.  Null and empty texts are one empty paragraph.  Texts may be of any length.
    """
    lines = df.select(*by, F.posexplode(F.split(F.coalesce(F.col(text), F.lit("")), "\n")).alias("_line", "_text"))
    words = F.split("_text", " ")
    # Each word with the one before it; a paragraph's first and last word stand alone as well.
    pairs = F.arrays_zip(F.concat(F.array(F.lit("\n")), words).alias("a"), words.alias("b"))
    hashes = [f"_hash{i}" for i in range(IDENTITY // 2)]
    rows = lines.select(*by, "_line", *[F.xxhash64(F.lit(i), "_text").alias(h) for i, h in enumerate(hashes)],
                        F.posexplode(pairs).alias("_at", "_pair")).withColumn("_bits", F.xxhash64("_pair.a", "_pair.b"))
    once = F.col("_at") == 0
    sums = rows.groupBy(*by).agg(
        F.count_if(once & (F.col("_line") == 0)).alias("_copies"), F.count(F.lit(1)).alias("_pairs"),
        *[F.sum(F.when(once, _half(F.col(h), upper))).alias(f"{h}_{upper}") for h in hashes for upper in (0, 1)],
        *[F.sum(F.shiftrightunsigned("_bits", i).bitwiseAND(F.lit(TWO_LANES))).alias(f"_sum{i}")
          for i in range(CONTENT // 2)])
    totals = [F.col(f"{h}_{upper}") for h in hashes for upper in (0, 1)] + [F.col("_pairs")] + [
        _half(F.col(f"_sum{i}"), upper) for upper in (0, 1) for i in range(CONTENT // 2)]
    lanes = [F.call_function("div", total, F.col("_copies")) % MODULUS for total in totals]
    return sums.select(*by, F.array(*lanes).alias("lanes"))


def combined(one: Column, other: Column) -> Column:
    """The fingerprint of the paragraphs of both texts together."""
    return F.zip_with(one, other, lambda a, b: (a + b) % MODULUS)


def without(whole: Column, part: Column) -> Column:
    """The fingerprint that is left when the paragraphs of ``part`` are deleted."""
    return F.zip_with(whole, part, lambda a, b: (a - b + MODULUS) % MODULUS)


def likeness(one: Column, other: Column) -> Column:
    """How alike two texts are by their fingerprints: 1 for equal ones, about the share of
    word pairs that both hold for others, 0 where none is shared.  The estimate errs by
    about an eighth, the root of one in CONTENT."""
    # How far each content lane is from half of the pairs, doubled to stay whole.
    def tilt(lanes: Column) -> Column:
        return F.transform(F.slice(lanes, IDENTITY + 2, CONTENT), lambda n: (2 * n - lanes[IDENTITY]).cast("double"))

    total = lambda values: F.aggregate(values, F.lit(0.0), lambda a, b: a + b)
    a, b = tilt(one), tilt(other)
    shared, all_ = total(F.zip_with(a, b, lambda x, y: 2 * x * y)), total(F.zip_with(a, b, lambda x, y: x * x + y * y))
    return F.when(one == other, 1.0).when(all_ == 0, 0.0).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), shared / all_)))


def written(lanes: Column) -> Column:
    """A fingerprint as text: eight hex digits a lane."""
    return F.array_join(F.transform(lanes, lambda n: F.lpad(F.lower(F.hex(n)), 8, "0")), "")
