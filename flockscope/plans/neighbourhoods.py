"""Reports on who is close to whom in the follow graph: influence, suggestions, circles, likely home cities.

All of them read the follow edges as a plain graph: ids trimmed, each edge once,
no account following itself. A celebrity's edges are spread over many tasks by
the skew-splitting join, or combined inside each map task where they are only counted.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flockscope.functions.text import null_to_empty, trim_ctl
from flockscope.operators.components import connected_components
from flockscope.operators.graph import mutual_pairs, neighbour_lists, numbered_accounts
from flockscope.operators.profiles import one_profile_per_user
from flockscope.operators.skew import skew_split_join
from flockscope.session import fresh_dir, stored


def _trimmed(follows: DataFrame) -> DataFrame:
    """Edges between two different accounts, ids trimmed and not empty; repeats are kept."""
    a, b = F.col("follower_id"), F.col("followee_id")
    edges = follows.select(trim_ctl(a).alias("follower_id"), trim_ctl(b).alias("followee_id"))
    return edges.where((a != "") & (b != "") & (a != b))


def account_influence(follows: DataFrame, damping: float = 0.85, tolerance: float = 5e-5) -> DataFrame:
    """``(user_id, influence, followers)``: the share of a random reader's time that each account gets.

    The reader follows a random followed account with chance ``damping`` and otherwise, or where
    an account follows nobody, starts anew at any account. Up to a common factor, that share is
    1 plus ``damping`` times what the followers pass on, each dividing its own share among the accounts it follows.
    Rounds of this sum start at the mean that it has where everyone follows someone, and end when no
    account changes by more than ``tolerance`` of its value. Dividing by the total makes the shares sum to 1.
    What takes longest to settle is the level of all shares together, so three of the early rounds carry their
    changes on to where these lead if they go on shrinking at the same rate.
    """
    names, edges = numbered_accounts(stored(_trimmed(follows).distinct(), "follow-edges"))
    lists = neighbour_lists(edges, "follower", "followee", "follow-lists")
    one, none = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    ends = edges.select(F.col("follower").alias("number"), one.alias("follows"), none.alias("followers")).unionByName(
        edges.select(F.col("followee").alias("number"), none.alias("follows"), one.alias("followers"))
    )
    accounts = ends.groupBy("number").agg(F.sum("follows").alias("follows"), F.sum("followers").alias("followers"))
    accounts = stored(accounts, "follow-counts")
    shares = accounts.select("number", "follows", F.lit(1 / (1 - damping)).alias("share"), F.lit(0.0).alias("moved"))
    rounds, before, ahead = 0, 0.0, 0.0
    while True:
        start = F.col("share") + ahead * F.col("moved")
        passed = shares.where("follows > 0").select(F.col("number").alias("follower"), (start / F.col("follows")).alias("_passed"))
        received = lists.join(passed, "follower").select(F.explode("others").alias("number"), "_passed").groupBy("number")
        new = 1 + damping * F.coalesce("_received", F.lit(0.0))
        joined = shares.join(received.agg(F.sum("_passed").alias("_received")), "number", "left")
        shares = stored(joined.select("number", "follows", new.alias("share"), (new - start).alias("moved")), "shares")
        change, moved = shares.agg(F.max(F.abs("moved") / F.col("share")), F.sum("moved")).first()
        if (change or 0.0) <= tolerance:
            break
        rounds += 1
        ratio = moved / before if before else 0.0
        # A few times only: what swings to and fro grows when it is carried on.
        ahead = ratio / (1 - ratio) if rounds in (4, 8, 12) and 0 < ratio <= damping else 0.0
        before = moved
    total = shares.agg(F.sum("share")).first()[0] or 1.0
    scored = shares.select("number", (F.col("share") / total).alias("influence")).join(accounts.select("number", "followers"), "number")
    return scored.join(names, "number").select("user_id", "influence", "followers")


def follow_suggestions(follows: DataFrame, n: int = 10) -> DataFrame:
    """Up to ``n`` accounts for each account to follow: those that most of the accounts it follows do.

    Accounts are dealt to blocks. Each block gets the list of every account that someone in it follows, once however
    many do, and counts there whom these lists name. So the many paths of two edges are never written out, and
    what is moved grows with the edges.
    """
    edges = stored(_trimmed(follows).distinct(), "follow-edges")
    accounts, numbered = numbered_accounts(edges)
    blocks = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    block = F.pmod(F.xxhash64("follower"), F.lit(blocks)).cast("int")
    lists = stored(numbered.groupBy("follower").agg(F.sort_array(F.collect_list("followee")).alias("follows")), "follow-lists")
    readers = numbered.groupBy(F.col("followee").alias("follower")).agg(F.collect_set(block).alias("blocks"))
    read = lists.join(readers, "follower").select(F.explode("blocks").alias("block"), F.col("follower").alias("account"), F.lit(False).alias("asks"), "follows")
    asking = lists.select(block.alias("block"), F.col("follower").alias("account"), F.lit(True).alias("asks"), "follows")
    dealt = asking.unionByName(read).repartition(blocks, "block")
    found = dealt.groupBy("block").applyInPandas(lambda rows: _suggested(rows, n), "account int, rank int, suggested int, shared bigint")
    found = stored(found, "suggested-numbers")
    named = lambda end: accounts.select(F.col("number").alias(f"_{end}"), F.col("user_id").alias(f"{end}_id"))
    best = skew_split_join(found, named("suggested"), "suggested", "_suggested").join(named("user"), F.col("account") == F.col("_user"))
    return best.select("user_id", "rank", "suggested_id", "shared")


def _suggested(rows: pd.DataFrame, n: int) -> pd.DataFrame:
    """The first ``n`` suggestions to the accounts that ask, from the sorted lists of those they follow."""
    read = rows[~rows["asks"]]
    lists = dict(zip(read["account"].tolist(), read["follows"], strict=True))
    parts = []
    for account, follows in rows.loc[rows["asks"], ["account", "follows"]].itertuples(index=False):
        onward = [lists[via] for via in follows.tolist() if via in lists]
        if not onward:
            continue
        named, shared = np.unique(np.concatenate(onward), return_counts=True)
        new = ~np.isin(named, np.append(follows, account))
        named, shared = named[new], shared[new]
        if len(named) > n:
            # All above the n-th highest count, then the first ids of those that equal it.
            least = np.partition(shared, -n)[-n]
            above = np.flatnonzero(shared > least)
            kept = np.append(above, np.flatnonzero(shared == least)[: n - len(above)])
            named, shared = named[kept], shared[kept]
        order = np.lexsort((named, -shared))
        parts.append((np.full(len(order), account), np.arange(1, len(order) + 1), named[order], shared[order]))
    columns = zip(*parts, strict=True) if parts else [[np.empty(0, np.int64)]] * 4
    return pd.DataFrame(dict(zip(("account", "rank", "suggested", "shared"), map(np.concatenate, columns), strict=True)))


def infer_home_city(profiles: DataFrame, follows: DataFrame) -> DataFrame:
    """For each account without a city, the city most of its neighbours live in.

    Neighbours follow the account or are followed by it; those without a city do not vote. Ties go to
    the first city by code point. ``city`` is null where no neighbour votes.
    """
    chosen = one_profile_per_user(profiles).where("user_id <> ''")
    homes = chosen.select("user_id", trim_ctl(null_to_empty(F.col("city"))).alias("city"))
    path = fresh_dir(profiles.sparkSession, "home-cities")
    homes.write.parquet(path)
    homes = profiles.sparkSession.read.parquet(path)
    unknown = homes.where("city = ''").select("user_id")
    known = homes.where("city <> ''").select(F.col("user_id").alias("_neighbour"), "city")

    edges = _trimmed(follows)
    either_way = edges.select(F.col("follower_id").alias("_id"), F.col("followee_id").alias("_other")).unionByName(
        edges.select(F.col("followee_id").alias("_id"), F.col("follower_id").alias("_other"))
    )
    around = skew_split_join(either_way, unknown, "_id", "user_id").select("user_id", "_other").distinct()
    votes = skew_split_join(around, known, "_other", "_neighbour").groupBy("user_id", "city").agg(F.count(F.lit(1)).alias("_votes"))
    best = votes.groupBy("user_id").agg(F.min(F.struct((-F.col("_votes")).alias("_fewer"), "city")).alias("_best"), F.sum("_votes").alias("_all"))
    none = F.lit(0).cast("bigint")
    return unknown.join(best, "user_id", "left").select(
        "user_id",
        F.col("_best.city").alias("city"),
        F.coalesce(-F.col("_best._fewer"), none).alias("votes"),
        F.coalesce("_all", none).alias("neighbours"),
    )


def mutual_follow_circles(follows: DataFrame) -> DataFrame:
    """Accounts linked by chains of mutual follows, with their circle's first id and size and their own friends."""
    spark = follows.sparkSession
    path = fresh_dir(spark, "friends")
    mutual_pairs(_trimmed(follows)).write.parquet(path)
    pairs = spark.read.parquet(path)
    circles = connected_components(pairs, "user_a", "user_b").select(F.col("node").alias("user_id"), F.col("component").alias("circle_id"))
    sizes = circles.groupBy(F.col("circle_id").alias("_circle")).agg(F.count(F.lit(1)).alias("circle_size"))
    ends = pairs.select(F.explode(F.array("user_a", "user_b")).alias("user_id"))
    friends = ends.groupBy("user_id").agg(F.count(F.lit(1)).alias("friends"))
    sized = skew_split_join(circles, sizes, "circle_id", "_circle")
    return sized.join(friends, "user_id").select("user_id", "circle_id", "circle_size", "friends")


# Row-by-row SQL (DuckDB dialect) stating the reports row by row.
def _edges_sql() -> str:
    from flockscope.plans.sql_parts import trim_sql

    return f"""
edges as (
  select distinct * from (select {trim_sql('follower_id')} as a, {trim_sql('followee_id')} as b from follows)
  where a <> '' and b <> '' and a <> b)
"""


FOLLOW_SUGGESTIONS_SQL = f"""
with {_edges_sql()},
counted as (
  select x.a as user_id, y.b as suggested_id, count(*) as shared
  from edges x join edges y on y.a = x.b where x.a <> y.b group by all),
r as (
  select user_id, cast(row_number() over (partition by user_id order by shared desc, suggested_id) as integer) as rank,
         suggested_id, shared
  from counted c where not exists (select 1 from edges e where e.a = c.user_id and e.b = c.suggested_id))
select * from r where rank <= 10
"""


def _home_city_sql() -> str:
    from flockscope.plans.sql_parts import ONE_PROFILE_SQL, trim_sql

    return f"""
with {_edges_sql()},
homes as (select user_id, coalesce({trim_sql('city')}, '') as city from ({ONE_PROFILE_SQL}) where user_id <> ''),
near as (select a, b from edges union select b, a from edges),
votes as (
  select near.a as user_id, homes.city, count(*) as votes
  from near join homes on homes.user_id = near.b where homes.city <> '' group by all),
best as (
  select *, sum(votes) over (partition by user_id) as neighbours,
         row_number() over (partition by user_id order by votes desc, city) as place
  from votes)
select h.user_id, b.city, coalesce(b.votes, 0) as votes, coalesce(b.neighbours, 0) as neighbours
from homes h left join best b on b.user_id = h.user_id and b.place = 1 where h.city = ''
"""


INFER_HOME_CITY_SQL = _home_city_sql()

MUTUAL_FOLLOW_CIRCLES_SQL = f"""
with recursive {_edges_sql()},
friends as (select x.a, x.b from edges x join edges y on y.a = x.b and y.b = x.a),
reached(user_id, other) as (select a, a from friends union select r.user_id, f.b from reached r join friends f on f.a = r.other),
circles as (select user_id, min(other) as circle_id, count(*) as circle_size from reached group by user_id)
select c.*, (select count(*) from friends where a = c.user_id) as friends from circles c
"""
