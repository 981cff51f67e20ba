"""The nearest other accounts of every account, found through grids of several widths.

Positions become points on a sphere in space, where a cube's side is the same everywhere: neither the date line nor
the poles need rules of their own. Along a curve that fills space, accounts next to each other mostly live close together. They
tell how far each account has to look at most, so nobody is compared with a whole city.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flockscope.functions.geo import unit_vector
from flockscope.operators.profiles import one_profile_per_user
from flockscope.operators.ranking import top_n_per_group
from flockscope.operators.skew import skew_split_join
from flockscope.session import stored

EARTH_KM = 6371.0
#: Grids whose cubes are a quarter as wide from one to the next; the finest is less than a metre wide.
GRIDS = 9
#: Spots that are compared with each other along the curve.
RUN = 512


def _along_curve(axes: list[Column]) -> Column:
    """Position on a curve through space in Z order, in steps of about six metres."""
    spread = F.lit(0).cast("bigint")
    for place, axis in enumerate(axes):
        bits = F.floor((axis + EARTH_KM) / (2 * EARTH_KM) * (2**21 - 1))
        # Two empty bits after each, for those of the other axes.
        for shift, mask in ((32, 0x1F00000000FFFF), (16, 0x1F0000FF0000FF), (8, 0x100F00F00F00F00F), (4, 0x10C30C30C30C30C3), (2, 0x1249249249249249)):
            bits = bits.bitwiseOR(F.shiftleft(bits, shift)).bitwiseAND(F.lit(mask))
        spread = spread.bitwiseOR(F.shiftleft(bits, place))
    return spread


def _with_reach(batches: Iterator[pd.DataFrame], n: int, within_km: float) -> Iterator[pd.DataFrame]:
    """Adds to each spot a distance, ``reach``, that holds at least ``n`` other spots or else is ``within_km``."""
    for batch in batches:
        points, reach = batch[["x", "y", "z"]].to_numpy(), np.full(len(batch), within_km)
        for start in range(0, len(batch), RUN):
            run = points[start : start + RUN]
            if len(run) > n:
                squares = sum((axis[:, None] - axis[None, :]) ** 2 for axis in run.T)
                chord = np.sqrt(np.partition(squares, n, axis=1)[:, n])
                km = 2 * EARTH_KM * np.arcsin(np.minimum(chord / (2 * EARTH_KM), 1.0))
                # Distances that are equal when rounded to metres are ties.
                reach[start : start + RUN] = np.minimum(km + 0.0011, within_km)
        yield batch.assign(reach=reach)


def accounts_nearby(profiles: DataFrame, n: int = 5, within_km: float = 25.0) -> DataFrame:
    """``(user_id, rank, nearby_id, distance_km)``: up to ``n`` nearest other accounts at most ``within_km`` away.

    Of all accounts at one spot only the first ``n`` + 1 ids can be anyone's neighbours, and all of them
    have the same neighbours but for themselves, so spots are compared, not accounts. Each spot looks into the cubes
    that its reach touches, in the finest grid where these are at most two along each axis. Only accounts within its
    reach are offered to it: a few more than it needs, however many live around it.
    """
    usable = one_profile_per_user(profiles).where("user_id <> '' AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180")
    accounts = usable.select("user_id", (F.col("latitude") + 0.0).alias("lat"), (F.col("longitude") + 0.0).alias("lon"))
    accounts = stored(accounts.withColumn("spot", F.concat_ws(" ", "lat", "lon")), "located-accounts")

    first = top_n_per_group(accounts, ["spot"], ["user_id"], n + 1).groupBy("spot", "lat", "lon").agg(F.collect_list("user_id").alias("ids"))
    axes = [axis * EARTH_KM for axis in unit_vector(F.col("lat"), F.col("lon"))]
    spots = first.select("spot", "ids", *[axis.alias(name) for axis, name in zip(axes, "xyz", strict=True)])
    place = [F.col(name) for name in "xyz"]
    curve = stored(spots.withColumn("along", _along_curve(place)), "spots").repartitionByRange("along").sortWithinPartitions("along").drop("along")
    schema = "spot string, ids array<string>, x double, y double, z double, reach double"
    spots = stored(curve.mapInPandas(lambda batches: _with_reach(batches, n, within_km), schema), "spots-with-reach")

    # A little wider than the distance, so that no rounding loses a neighbour.
    widest, reach = 2 * within_km * 1.0001, F.col("reach") * 1.00001
    width = F.lit(widest) / F.pow(F.lit(4.0), F.col("grid"))
    placed = spots.withColumn("grid", F.explode(F.sequence(F.lit(0), F.lit(GRIDS - 1))))
    placed = placed.select(F.xxhash64("grid", *[F.floor(axis / width) for axis in place]).alias("cell"), "ids", *"xyz")

    finest = F.least(F.floor(F.log(widest / (2 * reach)) / F.log(F.lit(4.0))), F.lit(GRIDS - 1)).cast("int")
    asking = spots.withColumn("grid", F.greatest(finest, F.lit(0)))
    for axis in "xyz":
        low, high = [F.floor((F.col(axis) + side * reach) / width) for side in (-1, 1)]
        asking = asking.withColumn(f"cube_{axis}", F.explode(F.sequence(low, high)))
    cell = F.xxhash64("grid", "cube_x", "cube_y", "cube_z").alias("_cell")
    asking = asking.select(F.col("spot").alias("from"), *[F.col(a).alias(f"from_{a}") for a in "xyz"], "reach", cell)

    met = skew_split_join(placed, asking, "cell", "_cell", broadcast=False)
    chord = F.sqrt(sum((F.col(a) - F.col(f"from_{a}")) ** 2 for a in "xyz"))
    distance = 2 * EARTH_KM * F.asin(F.least(chord / (2 * EARTH_KM), F.lit(1.0)))
    met = met.select("from", "ids", "reach", distance.alias("km")).where(F.col("km") <= F.col("reach"))
    offered = met.select("from", F.round("km", 3).alias("distance_km"), F.explode("ids").alias("nearby_id"))
    best = top_n_per_group(offered, ["from"], ["distance_km", "nearby_id"], n + 1).groupBy("from").agg(F.sort_array(F.collect_list(F.struct("distance_km", "nearby_id"))).alias("near"))

    listed = skew_split_join(accounts.select("user_id", "spot"), best, "spot", "from")
    others = F.slice(F.filter("near", lambda x: x["nearby_id"] != F.col("user_id")), 1, n)
    ranked = listed.select("user_id", F.posexplode(others).alias("place", "found"))
    return ranked.select("user_id", (F.col("place") + 1).alias("rank"), "found.nearby_id", "found.distance_km")


def _accounts_nearby_sql() -> str:
    from flockscope.plans.sql_parts import ONE_PROFILE_SQL

    axes = "cos(radians(latitude)) * cos(radians(longitude)) as x, cos(radians(latitude)) * sin(radians(longitude)) as y, sin(radians(latitude)) as z"
    return f"""
with p as (
  select user_id, {axes} from ({ONE_PROFILE_SQL})
  where user_id <> '' and latitude between -90 and 90 and longitude between -180 and 180),
d as (
  select a.user_id, b.user_id as nearby_id, 2 * 6371.0 * asin(least(1.0, sqrt((a.x-b.x)**2 + (a.y-b.y)**2 + (a.z-b.z)**2) / 2)) as km
  from p a join p b on a.user_id <> b.user_id and abs(a.z - b.z) < 0.005),
r as (
  select user_id, cast(row_number() over (partition by user_id order by round(km, 3), nearby_id) as integer) as rank, nearby_id, round(km, 3) as distance_km
  from d where km <= 25)
select * from r where rank <= 5
"""


# Row-by-row SQL (DuckDB dialect) comparing all pairs.
ACCOUNTS_NEARBY_SQL = _accounts_nearby_sql()
