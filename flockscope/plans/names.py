"""Pairs of nearly equal screen names, as accounts made in series have them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flockscope.functions.text import trim_ctl
from flockscope.operators.skew import skew_split_join
from flockscope.session import fresh_dir

#: Names of up to so many pieces are compared if they have so many of their rarest pieces in common.
LONG, TOGETHER = 20, 3


def serial_user_names(profiles: DataFrame, least: float = 0.7) -> DataFrame:
    """``(name_a, name_b, similarity, accounts_a, accounts_b)`` of all pairs of different names at least that similar.

    A name's pieces are its pairs of adjacent characters, numbered where they repeat; similarity is the share of
    common pieces. Names that similar must share three of their few rarest pieces, so only those are joined; no pair is lost.
    """
    spark = profiles.sparkSession
    named = profiles.select(trim_ctl(F.col("user_id")).alias("user_id"), F.lower(trim_ctl(F.col("user_name"))).alias("name")).where("char_length(name) > 1")
    accounts = named.distinct().groupBy("name").agg(F.count(F.lit(1)).alias("accounts"))
    pieces = F.transform(F.sequence(F.lit(1), F.char_length("name") - 1), lambda i: F.substring("name", i, F.lit(2)))
    path = fresh_dir(spark, "names")
    accounts.withColumn("pieces", pieces).write.parquet(path)
    names = spark.read.parquet(path)

    # A repeated piece gets its number in the name, which makes shared pieces a plain set intersection.
    repeats = names.select("name", F.explode("pieces").alias("piece")).groupBy("name", "piece").agg(F.count(F.lit(1)).alias("times"))
    numbered = repeats.select("name", F.explode(F.transform(F.sequence(F.lit(1), F.col("times")), lambda i: F.concat("piece", i.cast("string")))).alias("piece"))
    common = numbered.groupBy(F.col("piece").alias("_piece")).agg(F.count(F.lit(1)).alias("names"))
    ordered = skew_split_join(numbered, common, "piece", "_piece").groupBy("name").agg(F.sort_array(F.collect_list(F.struct("names", "piece"))).alias("ordered"))
    path = fresh_dir(spark, "ordered-names")
    ordered.select("name", F.col("ordered.piece").alias("pieces")).join(accounts, "name").write.parquet(path)
    ordered = spark.read.parquet(path)

    side = lambda end: ordered.select(*[F.col(c).alias(f"{c}_{end}") for c in ordered.columns], F.explode(_meeting_keys(F.col("pieces"), least)).alias(f"key_{end}"))
    sizes = F.size("pieces_a"), F.size("pieces_b")
    longest = F.greatest(*sizes)
    met = skew_split_join(side("a"), side("b"), "key_a", "key_b").where((F.col("name_a") < F.col("name_b")) & (F.least(*sizes) >= least * longest - 1e-9))
    met = met.withColumn("common", F.array_intersect("pieces_a", "pieces_b"))
    shared = F.size("common")
    similar = met.withColumn("similarity", shared / (sizes[0] + sizes[1] - shared)).where(F.col("similarity") >= least)
    # A pair counts where its rarest common pieces meet.
    rarest = F.slice("common", F.lit(1), F.when(_by_threes(longest, least), TOGETHER).otherwise(1))
    return similar.where(F.col("key_a") == F.xxhash64(rarest)).select("name_a", "name_b", "similarity", "accounts_a", "accounts_b")


def _needed(size: Column, least: float) -> Column:
    """How many pieces a name of that many pieces has in common with any similar one."""
    return F.ceil(size * F.lit(least) - 1e-9).cast("int")


def _by_threes(longest: Column, least: float) -> Column:
    """Whether two names, the longer one with ``longest`` pieces, are found by three common pieces instead of one."""
    return (_needed(longest, least) >= TOGETHER) & (longest <= LONG)


def _meeting_keys(pieces: Column, least: float) -> Column:
    """Keys of which any two similar names have the one of their rarest common pieces in common.

    ``pieces`` are ordered from rare to frequent. Of n common pieces, the first k lie before a name's last n - k.
    Hardly any two names have three rare pieces in common by chance. Long names have too many threes and meet at single pieces.
    """
    size = F.size(pieces)
    needed = _needed(size, least)
    first = lambda k: size - F.greatest(needed, F.lit(k)) + k
    key = lambda *places: F.xxhash64(F.array(*[F.get(pieces, place) for place in places]))
    later = lambda start, stop, f: F.transform(F.sequence(start, stop), f)
    n = first(TOGETHER)
    threes = F.flatten(later(F.lit(0), n - 3, lambda i: F.flatten(later(i + 1, n - 2, lambda j: later(j + 1, n - 1, lambda k: key(i, j, k))))))
    singles = later(F.lit(0), first(1) - 1, lambda i: key(i))
    none = F.array().cast("array<bigint>")
    largest = F.floor(size / F.lit(least) + 1e-9).cast("int")
    meets_by_threes = (size >= TOGETHER) & (size <= LONG) & (_needed(largest, least) >= TOGETHER)
    meets_by_one = (needed < TOGETHER) | (largest > LONG)
    return F.array_distinct(F.concat(F.when(meets_by_threes, threes).otherwise(none), F.when(meets_by_one, singles).otherwise(none)))


def _serial_user_names_sql() -> str:
    from flockscope.plans.sql_parts import trim_sql

    return f"""
with named as (select distinct {trim_sql('user_id')} as user_id, lower({trim_sql('user_name')}) as name from profiles),
names as (select name, count(*) as accounts from named where length(name) > 1 group by name),
singles as (select name, substring(name, unnest(range(1, length(name))), 2) as piece from names),
pieces as (select name, piece, count(*) as n from singles group by all),
pairs as (
  select a.name as name_a, b.name as name_b, sum(least(a.n, b.n)) as shared
  from pieces a join pieces b on a.piece = b.piece and a.name < b.name group by all),
s as (select *, shared / (length(name_a) + length(name_b) - 2 - shared) as similarity from pairs)
select name_a, name_b, similarity, a.accounts as accounts_a, b.accounts as accounts_b
from s join names a on a.name = name_a join names b on b.name = name_b where similarity >= 0.7
"""


# Row-by-row SQL (DuckDB dialect) comparing all pairs that share a piece.
SERIAL_USER_NAMES_SQL = _serial_user_names_sql()
