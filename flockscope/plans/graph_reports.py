"""Reports on the follow graph: degrees, flows between places, mutual pairs, edge health.

Every report first reduces edges to one row per id or id pair with a grouped
count. Spark aggregates inside each map task before the shuffle, so a
celebrity followed by a tenth of all accounts costs one row per task, not a
tenth of the edges in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flockscope.functions.text import is_blank, is_padded, trim_ctl
from flockscope.operators.graph import (
    degree_distribution,
    edges_between_profiles,
    in_degree,
    mutual_pairs,
    out_degree,
)
from flockscope.operators.profiles import one_profile_per_user

__all__ = [
    "in_degree", "out_degree", "degree_distribution", "mutual_pairs", "follow_city_flows",
    "top_followed_accounts", "user_activity_summary", "edge_quality_report",
    "approx_distinct_followers_by_city", "approx_in_degree_percentiles", "approx_top_followees",
]


def _zero():
    return F.lit(0).cast("bigint")


def follow_city_flows(profiles: DataFrame, follows: DataFrame) -> DataFrame:
    """Edges and distinct followers between the home cities of both ends (null city as '')."""
    flows = edges_between_profiles(profiles, follows, lambda p: F.coalesce(F.col("city"), F.lit("")), "city")
    per_follower = flows.groupBy("follower_city", "followee_city", "follower_id").agg(
        F.sum("_edges").alias("_edges")
    )
    return per_follower.groupBy("follower_city", "followee_city").agg(
        F.sum("_edges").cast("bigint").alias("edges"),
        F.count(F.lit(1)).alias("distinct_followers"),
    )


def top_followed_accounts(profiles: DataFrame, follows: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` ids with the most distinct other followers, with city and state.

    The global top-``n`` runs as a per-partition top-``n`` and one merge of
    ``n`` rows per partition; those ``n`` rows are the only data brought to
    the driver. Only the profiles of those ``n`` ids are then deduplicated,
    found through a broadcast of the ``n`` ids.
    """
    a = trim_ctl(F.col("follower_id"))
    b = trim_ctl(F.col("followee_id"))
    pairs = (
        follows.select(a.alias("follower_id"), b.alias("user_id"))
        .where((F.col("follower_id") != "") & (F.col("user_id") != "") & (F.col("follower_id") != F.col("user_id")))
        .distinct()
    )
    counts = pairs.groupBy("user_id").agg(F.count(F.lit(1)).alias("followers"))
    # The top n rows (n fixed by the caller) are computed once and held as a
    # small table, so the edge aggregation is not run again for the second use.
    top_rows = counts.orderBy(F.desc("followers"), F.asc("user_id")).limit(n).collect()
    spark = follows.sparkSession
    top = spark.createDataFrame(
        [(i + 1, r.user_id, r.followers) for i, r in enumerate(top_rows)],
        "rank int, user_id string, followers bigint",
    )
    wanted = F.broadcast(top.select(F.col("user_id").alias("_id")))
    candidates = profiles.join(wanted, trim_ctl(F.col("user_id")) == F.col("_id"), "left_semi")
    chosen = one_profile_per_user(candidates).select("user_id", "city", "state")
    return top.join(chosen, "user_id", "left").select("rank", "user_id", "followers", "city", "state")


def user_activity_summary(profiles: DataFrame, follows: DataFrame, tweets: DataFrame) -> DataFrame:
    """One record per id seen as a profile, follower, followee or tweet author.

    Edges are reduced once to counts per id pair, from which both ends'
    counts follow (Spark reuses that shuffle); each source is reduced to one
    row per id, the four are stacked with a union and a single grouping on
    the id combines them.
    """
    null_l, null_i = F.lit(None).cast("bigint"), F.lit(None).cast("int")
    prof = profiles.groupBy("user_id").agg(F.count(F.lit(1)).alias("profile_rows"))
    pairs = follows.groupBy("followee_id", "follower_id").agg(F.count(F.lit(1)).alias("_n"))
    ins = pairs.groupBy(F.col("followee_id").alias("user_id")).agg(
        F.sum("_n").alias("in_degree"), F.count(F.lit(1)).alias("distinct_followers")
    )
    outs = pairs.groupBy(F.col("follower_id").alias("user_id")).agg(F.sum("_n").alias("out_degree"))
    tw = tweets.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("tweets"), F.max("retweet_count").alias("max_retweets")
    )
    cols = ("profile_rows", "in_degree", "distinct_followers", "out_degree", "tweets", "max_retweets")

    def widen(df: DataFrame) -> DataFrame:
        return df.select(
            "user_id",
            *[
                (F.col(c) if c in df.columns else (null_i if c == "max_retweets" else null_l)).alias(c)
                for c in cols
            ],
        )

    stacked = widen(prof).unionByName(widen(ins)).unionByName(widen(outs)).unionByName(widen(tw))
    return stacked.groupBy("user_id").agg(
        *[F.coalesce(F.sum(c), _zero()).cast("bigint").alias(c) for c in cols[:-1]],
        F.max("max_retweets").alias("max_retweets"),
    )


def edge_quality_report(follows: DataFrame, profiles: DataFrame) -> DataFrame:
    """One row: edges, distinct edges, self-follows, blank or padded ids, unknown ends.

    Edges are reduced to counts per id pair and per id; unknown ends come from
    stacking the per-id edge counts with the profile ids and grouping on the
    id, so no join sees the hot ids' edges. The partial results are stacked
    and summed into the single report row.
    """
    f, g = F.col("follower_id"), F.col("followee_id")
    zero = _zero()
    pairs = follows.groupBy("follower_id", "followee_id").agg(F.count(F.lit(1)).alias("_n"))
    metrics = ("edges", "distinct_edges", "self_follows", "blank_ids", "padded_ids",
               "unknown_followee", "unknown_follower")
    base = pairs.agg(
        F.sum("_n").cast("bigint").alias("edges"),
        F.count(F.lit(1)).alias("distinct_edges"),
        F.coalesce(F.sum(F.when(f == g, F.col("_n"))), zero).cast("bigint").alias("self_follows"),
        F.coalesce(F.sum(F.when(is_blank(f) | is_blank(g), F.col("_n"))), zero).cast("bigint").alias("blank_ids"),
        F.coalesce(F.sum(F.when(is_padded(f) | is_padded(g), F.col("_n"))), zero).cast("bigint").alias("padded_ids"),
    )
    as_followee = pairs.groupBy(g.alias("_id")).agg(F.sum("_n").alias("_in")).select(
        "_id", "_in", zero.alias("_out"), F.lit(0).alias("_known"))
    as_follower = pairs.groupBy(f.alias("_id")).agg(F.sum("_n").alias("_out")).select(
        "_id", zero.alias("_in"), "_out", F.lit(0).alias("_known"))
    known = profiles.select(F.col("user_id").alias("_id")).distinct().select(
        "_id", zero.alias("_in"), zero.alias("_out"), F.lit(1).alias("_known"))
    ids = as_followee.unionByName(as_follower).unionByName(known).groupBy("_id").agg(
        F.sum("_in").alias("_in"), F.sum("_out").alias("_out"), F.max("_known").alias("_known"))
    unknown = ids.agg(
        F.coalesce(F.sum(F.when(F.col("_known") == 0, F.col("_in"))), zero).cast("bigint").alias("unknown_followee"),
        F.coalesce(F.sum(F.when(F.col("_known") == 0, F.col("_out"))), zero).cast("bigint").alias("unknown_follower"),
    )

    def widen(df: DataFrame) -> DataFrame:
        return df.select(*[(F.col(m) if m in df.columns else zero).alias(m) for m in metrics])

    return widen(base).unionByName(widen(unknown)).agg(*[F.sum(m).cast("bigint").alias(m) for m in metrics])


def approx_distinct_followers_by_city(profiles: DataFrame, follows: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per city (null as ''), an estimate of the distinct accounts following its residents.

    Each followed id gets a HyperLogLog sketch of its followers (sketches
    merge inside map tasks, so a celebrity is cheap); the sketches of a
    city's residents are unioned. ``lg_k`` = 14 keeps the relative error near
    0.8%, and small counts are exact.
    """
    sketches = follows.groupBy(F.col("followee_id").alias("user_id")).agg(
        F.hll_sketch_agg("follower_id", lg_k).alias("_sketch")
    )
    residents = profiles.select("user_id", F.coalesce(F.col("city"), F.lit("")).alias("city")).distinct()
    joined = residents.join(sketches, "user_id", "inner")
    return joined.groupBy("city").agg(
        F.hll_sketch_estimate(F.hll_union_agg("_sketch", True)).alias("followers")
    )


# Quantiles the in-degree summary reports.
PERCENTILES = (0.5, 0.9, 0.99, 0.999)


def approx_in_degree_percentiles(follows: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate in-degree quantiles: rank error at most ``1 / accuracy`` of the ids."""
    deg = in_degree(follows)
    q = deg.agg(F.percentile_approx("in_degree", list(PERCENTILES), accuracy).alias("_q"))
    ps = F.array(*[F.lit(p) for p in PERCENTILES])
    return q.select(F.explode(F.arrays_zip(ps.alias("p"), F.col("_q").alias("in_degree"))).alias("_z")).select(
        F.col("_z.p").alias("p"), F.col("_z.in_degree").cast("bigint").alias("in_degree")
    )


def approx_top_followees(follows: DataFrame, share: float = 0.01) -> DataFrame:
    """Followed ids receiving at least ``share`` of all edges, with their edge counts.

    Counted exactly: per-id counts are combined map-side, so this costs one
    aggregation shuffle of the distinct ids and stays within any error bound.
    """
    total = follows.count()
    return in_degree(follows).where(F.col("in_degree") >= F.lit(total * share)).select(
        "user_id", F.col("in_degree").alias("edges")
    )


# Row-by-row SQL (DuckDB dialect) stating the reports row by row.
IN_DEGREE_SQL = "select followee_id as user_id, count(*) as in_degree from follows group by 1"
OUT_DEGREE_SQL = "select follower_id as user_id, count(*) as out_degree from follows group by 1"
IN_DEGREE_DISTRIBUTION_SQL = f"""
select in_degree, count(*) as accounts from ({IN_DEGREE_SQL}) group by in_degree
"""
MUTUAL_FOLLOW_PAIRS_SQL = """
select distinct least(a.follower_id, a.followee_id) as user_a, greatest(a.follower_id, a.followee_id) as user_b
from follows a join follows b on a.follower_id = b.followee_id and a.followee_id = b.follower_id
where a.follower_id <> a.followee_id
"""


def _labelled_edges_sql(label: str) -> str:
    from flockscope.plans.sql_parts import ONE_PROFILE_SQL, trim_sql

    return f"""
with one as ({ONE_PROFILE_SQL}),
lab as (select user_id, {label} as label from one),
e as (select {trim_sql('follower_id')} as follower_id, {trim_sql('followee_id')} as followee_id from follows)
select e.follower_id, a.label as follower_label, b.label as followee_label
from e join lab a on a.user_id = e.follower_id join lab b on b.user_id = e.followee_id
where a.label is not null and b.label is not null
"""


FOLLOW_CITY_FLOWS_SQL = f"""
select follower_label as follower_city, followee_label as followee_city, count(*) as edges,
       count(distinct follower_id) as distinct_followers
from ({_labelled_edges_sql("coalesce(city, '')")}) group by 1, 2
"""

ZONE_FLOW_MATRIX_SQL = f"""
select follower_label as follower_zone, followee_label as followee_zone, count(*) as edges
from ({_labelled_edges_sql('''case when longitude is null or isnan(longitude) then null
  when -longitude < 75 then 'east' when -longitude < 105 then 'central'
  when -longitude < 120 then 'mountain' else 'pacific' end''')}) group by 1, 2
"""


def _top_followed_sql() -> str:
    from flockscope.plans.sql_parts import ONE_PROFILE_SQL, trim_sql

    return f"""
with e as (select distinct {trim_sql('follower_id')} as a, {trim_sql('followee_id')} as b from follows),
c as (select b as user_id, count(*) as followers from e where a <> '' and b <> '' and a <> b group by b),
r as (select cast(row_number() over (order by followers desc, user_id) as integer) as rank, * from c)
select r.rank, r.user_id, r.followers, o.city, o.state
from r left join ({ONE_PROFILE_SQL}) o on o.user_id = r.user_id where r.rank <= 100
"""


TOP_FOLLOWED_ACCOUNTS_SQL = _top_followed_sql()

USER_ACTIVITY_SUMMARY_SQL = """
with ids as (
  select user_id from profiles union select follower_id from follows
  union select followee_id from follows union select user_id from tweets
), p as (select user_id, count(*) as n from profiles group by 1),
i as (select followee_id as user_id, count(*) as n, count(distinct follower_id) as d from follows group by 1),
o as (select follower_id as user_id, count(*) as n from follows group by 1),
t as (select user_id, count(*) as n, max(retweet_count) as m from tweets group by 1)
select ids.user_id, coalesce(p.n, 0) as profile_rows, coalesce(i.n, 0) as in_degree,
       coalesce(i.d, 0) as distinct_followers, coalesce(o.n, 0) as out_degree,
       coalesce(t.n, 0) as tweets, t.m as max_retweets
from ids left join p using (user_id) left join i using (user_id) left join o using (user_id)
left join t using (user_id)
"""


def _edge_quality_sql() -> str:
    from flockscope.plans.sql_parts import trim_sql

    def blank(c):
        return f"{trim_sql(c)} = ''"

    def padded(c):
        return f"{trim_sql(c)} <> {c}"

    return f"""
select count(*) as edges,
       (select count(*) from (select distinct follower_id, followee_id from follows)) as distinct_edges,
       count(*) filter (where follower_id = followee_id) as self_follows,
       count(*) filter (where {blank('follower_id')} or {blank('followee_id')}) as blank_ids,
       count(*) filter (where {padded('follower_id')} or {padded('followee_id')}) as padded_ids,
       count(*) filter (where followee_id not in (select user_id from profiles)) as unknown_followee,
       count(*) filter (where follower_id not in (select user_id from profiles)) as unknown_follower
from follows
"""


EDGE_QUALITY_REPORT_SQL = _edge_quality_sql()

APPROX_TOP_FOLLOWEES_SQL = """
select followee_id as user_id, count(*) as edges from follows group by 1
having count(*) >= 0.01 * (select count(*) from follows)
"""
