"""Good start centroids for the geographic clustering, chosen from the points themselves.

A few rounds draw candidates from the whole table, a point being likelier the farther it lies from those drawn
before. The candidates, some ten for each centroid, are clustered in memory with the number of points near each.
The centres found are moved to the means of their points over the whole table, and each then gives way to the
point nearest to it, which at most doubles the cost.

Draws depend on hashes of the positions and on exact sums, so the order and the files of the points change nothing.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flockscope.operators.kmeans import nearest, usable_points
from flockscope.session import stored

#: Rounds of drawing candidates, rounds of moving centres, and clusterings of the candidates to choose from.
DRAWS, MOVES, TRIES = 5, 20, 20
Place = tuple[float, float]


def _near(places: list[Place]) -> Column:
    """Struct ``(d, c)``: distance to the nearest of ``places`` and its number."""
    return nearest(F.col("latitude"), F.col("longitude"), dict(enumerate(places)))


def _exact(value: Column) -> Column:
    """Decimals, whose sums don't depend on the order of the rows."""
    return value.cast("decimal(38,12)")


def _candidates(spots: DataFrame, k: int) -> list[Place]:
    """About ``2 * k`` positions for each of the ``DRAWS`` rounds."""
    chance = lambda i: F.pmod(F.xxhash64("latitude", "longitude", F.lit(i)), F.lit(2**40)) / F.lit(float(2**40))
    first = spots.agg(F.min(F.struct(chance(0).alias("chance"), "latitude", "longitude")).alias("f")).first().f
    found = [(first.latitude, first.longitude)]
    for i in range(1, DRAWS + 1):
        costly = spots.withColumn("cost", F.col("points") * F.pow(_near(found)["d"], 2))
        total = float(costly.agg(F.sum(_exact(F.col("cost")))).first()[0])
        if total == 0:
            break
        drawn = costly.where(chance(i) * total < 2 * k * F.col("cost")).select("latitude", "longitude").collect()
        found += sorted((r.latitude, r.longitude) for r in drawn)
    return found


def _clustered(places: np.ndarray, points: np.ndarray, k: int) -> np.ndarray:
    """The cheapest of several clusterings of a few weighted places into at most ``k`` centres."""
    best, least = places[:1], np.inf
    for seed in range(TRIES):
        draw = np.random.default_rng(seed)
        centres = places[[draw.choice(len(places), p=points / points.sum())]]
        while len(centres) < k:
            cost = points * ((places[:, None] - centres) ** 2).sum(2).min(1)
            if cost.sum() == 0:
                break
            centres = np.vstack([centres, places[draw.choice(len(places), p=cost / cost.sum())]])
        for _ in range(MOVES):
            own = ((places[:, None] - centres) ** 2).sum(2).argmin(1)
            centres = np.array([np.average(places[own == c], axis=0, weights=points[own == c]) if (own == c).any() else centres[c] for c in range(len(centres))])
        cost = (points * ((places[:, None] - centres) ** 2).sum(2).min(1)).sum()
        if cost < least:
            best, least = centres, cost
    return best


def chosen_start_centroids(profiles: DataFrame, k: int) -> DataFrame:
    """``(cluster, latitude, longitude)``: ``k`` different positions of accounts to start the clustering from.

    Fewer different positions than ``k`` are all returned, and no usable account gives an empty table.
    """
    spark = profiles.sparkSession
    finite = F.greatest(F.abs("latitude"), F.abs("longitude")) < float("inf")
    spots = stored(usable_points(profiles).where(finite).groupBy("latitude", "longitude").agg(F.count(F.lit(1)).alias("points")), "positions")

    chosen: list[Place] = []
    if k > 0 and not spots.isEmpty():
        found = _candidates(spots, k)
        weights = dict(spots.groupBy(_near(found)["c"].alias("c")).agg(F.sum("points")).collect())
        kept = sorted(weights)
        centres = _clustered(np.array([found[c] for c in kept]), np.array([float(weights[c]) for c in kept]), k)
        places = [tuple(map(float, centre)) for centre in centres]
        for _ in range(MOVES):
            sums = [F.sum(_exact(F.col(c) * F.col("points"))).alias(c) for c in ("latitude", "longitude")]
            rows = spots.groupBy(_near(places)["c"].alias("c")).agg(F.sum("points").alias("n"), *sums).collect()
            means = {r.c: (float(r.latitude / r.n), float(r.longitude / r.n)) for r in rows}
            before, places = places, [means.get(c, place) for c, place in enumerate(places)]
            if places == before:
                break
        near = spots.withColumn("near", _near(places)).groupBy("near.c").agg(F.min(F.struct("near.d", "latitude", "longitude")).alias("p"))
        chosen = [(r.p.latitude, r.p.longitude) for r in near.collect()]
        # Centres without points leave room for the positions farthest from the others.
        while len(chosen) < k:
            far = spots.agg(F.max(F.struct(_near(chosen)["d"].alias("d"), "latitude", "longitude")).alias("p")).first().p
            if far.d == 0:
                break
            chosen.append((far.latitude, far.longitude))
    rows = [(i, *place) for i, place in enumerate(sorted(chosen))]
    return spark.createDataFrame(rows, "cluster int, latitude double, longitude double")
