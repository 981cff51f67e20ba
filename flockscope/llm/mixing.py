"""Mix sources to target weights by apportioning equal blocks of words.

Each source aims at its share of all words, up to a number of repeats of what it
has. Its documents are dealt at random into shards, and each shard, in a seeded
order, is a stream of equal blocks of words. Blocks are handed out by the
Sainte-Laguë method: the next one goes where target blocks / (2 x blocks given + 1)
is highest. A shard that is given more blocks than it has is taken whole as often
as possible, and the rest are its first blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flockscope.llm.rows import free_name, numbered
from flockscope.session import fresh_dir

WORD = r"[^\x20\x09-\x0D]+"
#: Words and documents, counted together, that one shard of a source holds on average.
SHARD_SIZE = 1 << 18


def mix(
    documents: DataFrame,
    row_id: str,
    text: str,
    source: str,
    weights: tuple[int, ...] = (1, 2, 3),
    max_repeats: int = 3,
    block_words: int = 32,
    seed: int = 11,
) -> DataFrame:
    """One row per document: ``row_id``, ``size``, ``source_size``, ``target``, ``passes`` and ``extra``.

    ``size`` counts the document's words, ``target`` the words wanted of its source. The mix
    takes the whole text ``passes`` times and then its first ``extra`` words. Sources, in the
    order of their names with null last, weigh ``weights`` in turn; what a source
    cannot give within ``max_repeats`` of its words goes to the others by weight. Null and
    empty texts have no words and nothing to take. Repeated rows count as documents of
    their own; other columns are ignored. Reruns give the same mix.
    """
    spark = documents.sparkSession
    path = fresh_dir(spark, "document-sizes")
    words = F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("bigint")
    documents.select(F.col(row_id).alias("id"), F.col(source).alias("source"), words.alias("size")).write.parquet(path)
    sizes = spark.read.parquet(path)

    sources = _targets(sizes, weights, max_repeats)
    same_source = sizes["source"].eqNullSafe(sources["name"])
    placed = (
        sizes.join(sources, same_source)
        .withColumn("order", F.xxhash64(F.lit(seed), "id", "size"))
        .withColumn("shard", F.pmod("order", F.col("shards")))
        .drop("name", "shards")
    )
    quotas = _quotas(placed, max_repeats, block_words).withColumnsRenamed({"source": "name", "shard": "part"})
    stream = Window.partitionBy("source", "shard").orderBy("order", "id", "size")
    start = F.sum("size").over(stream.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    return (
        placed.withColumn("start", start)
        .join(quotas, F.col("source").eqNullSafe(F.col("name")) & (F.col("shard") == F.col("part")))
        .select(
            F.col("id").alias(row_id),
            "size",
            "source_size",
            "target",
            F.when(F.col("size") > 0, F.col("passes")).otherwise(0).alias("passes"),
            F.greatest(F.lit(0), F.least("size", F.col("cut") - F.col("start"))).cast("bigint").alias("extra"),
        )
    )


def mixed_documents(documents: DataFrame, text: str, source: str) -> DataFrame:
    """The mix itself: documents repeated or left out as ``mix`` decides, all other columns unchanged.

    At most one copy in each shard of a source is cut short.
    """
    rows, number = numbered(documents)
    taken_row = free_name(rows, "taken_row")
    taken = mix(rows, number, text, source).select(F.col(number).alias(taken_row), "size", "passes", "extra")
    names = {c: free_name(documents, c) for c in ("size", "passes", "extra", "copy")}
    taken = taken.where("passes > 0 OR extra > 0").withColumnsRenamed(names)
    size, passes, extra = (F.col(names[c]) for c in ("size", "passes", "extra"))
    whole = F.col(f"`{text}`")
    with_space = F.regexp_extract_all(whole, F.lit(rf"([\x20\x09-\x0D]*{WORD})"), F.lit(1))
    last = F.when(extra >= size, F.array(whole)).when(extra > 0, F.array(F.array_join(F.slice(with_space, F.lit(1), extra.cast("int")), "")))
    copies = F.concat(F.array_repeat(whole, passes.cast("int")), F.coalesce(last, F.array().cast("array<string>")))
    repeated = rows.join(taken, rows[number] == taken[taken_row]).withColumn(names["copy"], F.explode(copies))
    return repeated.select(*[F.col(names["copy"]).alias(c) if c == text else F.col(f"`{c}`") for c in documents.columns])


def _targets(sizes: DataFrame, weights: tuple[int, ...], max_repeats: int) -> DataFrame:
    """Words, target words and number of shards of each source.

    Every source gets its weight times a common rate, or its limit if that is less. With
    sources in the order of limit / weight, the rate follows from sums over those before and after.
    """
    spark = sizes.sparkSession
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.col("place") - 1, F.lit(len(weights))) + 1).cast("int"))
    # These windows see one row per source, not the documents.
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    sources = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("documents"))
        .withColumn("place", F.row_number().over(by_name))
        .withColumn("weight", weight.cast("double"))
        .withColumn("limit", F.col("source_size") * F.lit(float(max_repeats)))
    )
    path = fresh_dir(spark, "source-sizes")
    sources.write.parquet(path)
    sources = spark.read.parquet(path)
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), "place")
    before = F.coalesce(F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    after = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    rates = sources.select("limit", "weight", ((F.lit(float(total)) - before) / after).alias("rate"))
    rate = rates.where(F.col("rate") * F.col("weight") <= F.col("limit")).agg(F.max("rate")).first()[0] or 0.0
    shards = F.ceil((F.col("source_size") + F.col("documents")) / F.lit(SHARD_SIZE)).cast("bigint")
    return sources.select(
        F.col("source").alias("name"), "source_size", F.least("limit", F.col("weight") * F.lit(rate)).alias("target"), shards.alias("shards")
    )


def _quotas(placed: DataFrame, max_repeats: int, block_words: int) -> DataFrame:
    """For each shard of a source, how often to take it whole (``passes``) and where the extra blocks end (``cut``)."""
    spark = placed.sparkSession
    blocks = F.ceil(F.col("words") / F.lit(block_words))
    claims = (
        placed.groupBy("source", "shard")
        .agg(F.sum("size").alias("words"), F.first("source_size").alias("source_size"), F.first("target").alias("target"))
        .withColumn("blocks", blocks)
        .withColumn("claim", F.when(F.col("words") > 0, F.col("blocks") * F.col("target") / F.col("source_size")).otherwise(0.0))
        .drop("source_size", "target")
    )
    path = fresh_dir(spark, "block-claims")
    claims.write.parquet(path)
    claims = spark.read.parquet(path)
    quota = _apportioned(_divisor(claims, max_repeats), max_repeats)
    passes = F.floor(quota / F.greatest("blocks", F.lit(1)))
    rest = quota - passes * F.col("blocks")
    cut = F.round(rest * F.col("words") / F.greatest("blocks", F.lit(1))).cast("bigint")
    return claims.select("source", "shard", passes.alias("passes"), cut.alias("cut"))


def _apportioned(divisor: float, max_repeats: int) -> Column:
    """Blocks given to a claim when all quotients above half the divisor have won."""
    return F.least(F.floor(F.col("claim") / F.lit(divisor) + 0.5), F.col("blocks") * max_repeats).cast("bigint")


def _divisor(claims: DataFrame, max_repeats: int, points: int = 32, rounds: int = 8) -> float:
    """The least divisor, to double precision, that gives out no more blocks than are claimed.

    Each round tries many divisors in one pass. Claims that tie for the last blocks all go without.
    """
    claimed = round(claims.agg(F.sum("claim")).first()[0] or 0)
    low, high = 0.25, 4.0
    for _ in range(rounds):
        tried = [low * (high / low) ** (k / points) for k in range(points + 1)]
        given = claims.agg(*[F.sum(_apportioned(d, max_repeats)).alias(f"at_{k}") for k, d in enumerate(tried)]).first()
        fits = [d for d, n in zip(tried, given, strict=True) if (n or 0) <= claimed]
        if not fits or fits[0] == tried[0]:
            return fits[0] if fits else high
        high, low = fits[0], tried[tried.index(fits[0]) - 1]
    return high
