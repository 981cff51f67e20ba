"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

With at most three differing bits, one of a fingerprint's two 32-bit halves
differs by at most one bit. Each half is therefore indexed under its 32 variants
with one bit left out: halves that differ in one bit meet under the variant that
leaves that bit out. Candidates come from an equality join on these variants and
are verified on all 64 bits inside the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flockscope.llm.fingerprints import fingerprint
from flockscope.llm.rows import numbered
from flockscope.operators.components import connected_components
from flockscope.session import fresh_dir

#: Two segments with at most one differing bit in one of them allow this distance.
MAX_BITS = 3


def near_duplicates(rows: DataFrame, row_id: str, text: str, shingle_words: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per input row: ``row_id``, ``fingerprint`` (signed) and ``component_id``.

    Rows whose fingerprints differ in at most ``max_bits`` bits are linked, and
    ``component_id`` is the smallest id that links reach from a row, its own
    included. Other columns are ignored. A null text counts as an empty one; all
    texts without words share fingerprint 0. Rows with a null id take part, and
    a component of such rows alone has a null ``component_id``. Repeated rows are
    returned as often as they occur.

    Work grows with distinct fingerprints: copies are reduced to one before the
    join, however many there are.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must be between 0 and {MAX_BITS}")
    spark = rows.sparkSession
    prints = fresh_dir(spark, "fingerprints")
    rows.select(F.col(row_id).alias("id"), fingerprint(F.col(text), shingle_words).alias("print")).write.parquet(prints)
    prints = spark.read.parquet(prints)

    distinct = prints.groupBy("print").agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
    near = connected_components(_links(distinct.select("print"), max_bits), "a", "b")
    linked = distinct.join(near.withColumnRenamed("node", "print"), "print", "left")
    # A component's id needs an aggregate only where fingerprints are linked.
    lowest = (
        linked.where("component IS NOT NULL").groupBy("component").agg(F.min("first_id").alias("component_id"))
    )
    shared = (
        linked.where("component IS NOT NULL OR copies > 1")
        .join(lowest, "component", "left")
        .select("print", F.when(F.col("component").isNull(), F.col("first_id")).otherwise(F.col("component_id")).alias("component_id"), F.lit(True).alias("shared"))
    )
    return prints.join(shared, "print", "left").select(
        F.col("id").alias(row_id),
        F.col("print").alias("fingerprint"),
        F.when(F.col("shared"), F.col("component_id")).otherwise(F.col("id")).alias("component_id"),
    )


def drop_near_duplicates(documents: DataFrame, text: str, shingle_words: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """The documents with one row of each group of near duplicates, all columns unchanged."""
    rows, number = numbered(documents)
    near = near_duplicates(rows, number, text, shingle_words, max_bits)
    first = near.where(F.col(number) == F.col("component_id")).select(number)
    return rows.join(first, number, "left_semi").select(*[F.col(f"`{c}`") for c in documents.columns])


def _links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Pairs ``(a, b)`` of distinct fingerprints that differ in at most ``max_bits`` bits."""
    print_ = F.col("print")
    variants = F.array(*[_variant(print_, half, bit) for half in (0, 1) for bit in range(32)])
    keys = prints.select("print", F.posexplode(variants).alias("place", "key"))
    a, b = keys.alias("a"), keys.alias("b")
    differ = F.col("a.print").bitwiseXOR(F.col("b.print"))
    # Equal halves meet under all their variants: one of these is enough.
    left_out = F.expr("(shiftrightunsigned(a.print ^ b.print, a.place) & 1) = 1")
    once = left_out | (F.col("a.place") % 32 == 0)
    found = (
        (F.col("a.place") == F.col("b.place"))
        & (F.col("a.key") == F.col("b.key"))
        & (F.col("a.print") < F.col("b.print"))
        & (F.bit_count(differ) <= max_bits)
        & once
    )
    # Spark judges the keys by the size of the fingerprints, 64 times less, and would broadcast them through the driver.
    return a.join(b.hint("merge"), found).select(F.col("a.print").alias("a"), F.col("b.print").alias("b"))


def _variant(print_: Column, half: int, bit: int) -> Column:
    """One half of a fingerprint with one of its bits left out."""
    mask = 0xFFFFFFFF & ~(1 << bit)
    return F.shiftrightunsigned(print_, 32 * half).bitwiseAND(F.lit(mask)).cast("bigint")
