"""Places where accounts live close together, found from their density alone.

Positions become points on a sphere in space, as for the nearest accounts. All accounts in a cube whose diagonal is
the given distance are near each other, so a crowded cube needs no comparison inside: its accounts are all
core accounts of one place. Only accounts in thinly settled cubes look for their neighbours one by one.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flockscope.functions.geo import unit_vector, vector_latitude, vector_longitude
from flockscope.operators.components import connected_components
from flockscope.operators.profiles import one_profile_per_user
from flockscope.operators.skew import skew_split_join
from flockscope.plans.nearby import EARTH_KM
from flockscope.session import stored, work_root

AXES = ("x", "y", "z")


def _cube(width: float, step: Column | None = None) -> Column:
    """Name of the cube of a given width that holds a point, or of the one ``step`` cubes away."""
    parts = [F.floor(F.col(axis) / width) + (step[i] if step is not None else 0) for i, axis in enumerate(AXES)]
    return F.concat_ws(",", *parts)


def _steps(most: int) -> list[tuple[int, int, int]]:
    reach = range(-most, most + 1)
    return [(i, j, k) for i in reach for j in reach for k in reach]


def _each(steps: list[tuple[int, int, int]]) -> Column:
    return F.explode(F.array(*[F.array(*[F.lit(s) for s in step]) for step in steps]))


def _within(spots: DataFrame, asking: DataFrame, chord: float) -> DataFrame:
    """For each spot of ``asking``, as ``from_spot``, all rows of ``spots`` at most ``chord`` away, with their ``apart``."""
    width = chord * 1.0001  # a little wider, so that no rounding loses a neighbour
    around = asking.withColumn("step", _each(_steps(1))).select(
        F.col("spot").alias("from_spot"), *[F.col(a).alias(f"from_{a}") for a in AXES], _cube(width, F.col("step")).alias("_area")
    )
    met = skew_split_join(spots.withColumn("area", _cube(width)), around, "area", "_area", broadcast=False)
    apart = F.sqrt(sum((F.col(a) - F.col(f"from_{a}")) ** 2 for a in AXES))
    return met.withColumn("apart", apart).where(F.col("apart") <= chord).drop("area", "_area", *[f"from_{a}" for a in AXES])


def _linked_cubes(cores: DataFrame, width: float, chord: float) -> DataFrame:
    """Pairs ``(a, b)`` of different cubes that hold points at most ``chord`` apart.

    Boxes drawn tightly around the points of two cubes often tell at once whether any two are near. Where they don't,
    both cubes are cut into cubes of half the width and these are compared, until every pair is decided. Two crowded
    cubes therefore never have all their points compared.
    """
    spark = cores.sparkSession
    work_root(spark)
    ahead = [step for step in _steps(2) if step > (0, 0, 0)]
    # Places of whole cubes, counted in cubes: each looks ahead once, however many points it holds.
    held = cores.select(*[F.floor(F.col(axis) / width).alias(axis) for axis in AXES]).distinct()
    pairs = held.withColumn("step", _each(ahead)).select(_cube(1).alias("a"), _cube(1, F.col("step")).alias("b"))
    pairs = pairs.join(held.select(_cube(1).alias("b")).hint("merge"), "b").select("a", "b", F.col("a").alias("left"), F.col("b").alias("right"))
    found = None
    while True:
        sides = [F.min(axis).alias(f"low_{axis}") for axis in AXES] + [F.max(axis).alias(f"high_{axis}") for axis in AXES]
        boxes = cores.groupBy(_cube(width).alias("cube")).agg(*sides)
        left, right = [boxes.select(*[F.col(c).alias(f"{side}_{c}") for c in boxes.columns]) for side in ("l", "r")]
        gap = [F.greatest(F.lit(0.0), F.col(f"l_low_{a}") - F.col(f"r_high_{a}"), F.col(f"r_low_{a}") - F.col(f"l_high_{a}")) for a in AXES]
        span = [F.greatest(F.col(f"l_high_{a}") - F.col(f"r_low_{a}"), F.col(f"r_high_{a}") - F.col(f"l_low_{a}")) for a in AXES]
        nearest, farthest = [F.sqrt(sum(side * side for side in sides)) for sides in (gap, span)]
        met = pairs.join(left, pairs["left"] == left["l_cube"]).join(right, pairs["right"] == right["r_cube"])
        judged = met.where(nearest <= chord).select("a", "b", "left", "right", (farthest <= chord).alias("near")).checkpoint()
        near = judged.where("near").select("a", "b").distinct()
        found = near if found is None else found.unionByName(near)
        unsure = judged.where("not near").join(near, ["a", "b"], "left_anti")
        if unsure.isEmpty():
            return found
        halves = cores.select(_cube(width).alias("cube"), _cube(width / 2).alias("half")).distinct()
        pairs = (
            unsure.join(halves.select(F.col("cube").alias("left"), F.col("half").alias("left_half")), "left")
            .join(halves.select(F.col("cube").alias("right"), F.col("half").alias("right_half")), "right")
            .select("a", "b", F.col("left_half").alias("left"), F.col("right_half").alias("right"))
        )
        width /= 2


def dense_places(profiles: DataFrame, within_km: float = 5.0, at_least: int = 5) -> DataFrame:
    """``(place_id, accounts, core_accounts, latitude, longitude)``: one row per place where accounts live close together.

    A core account has ``at_least`` accounts within ``within_km``, itself included. Core accounts that near to
    each other share a place, chains included; any other account belongs to the place of the nearest core account that near,
    if there is one. A place is named by the smallest id of its core accounts. Accounts without a valid position are left out.
    """
    chord = 2 * EARTH_KM * math.sin(within_km / (2 * EARTH_KM))
    width = chord / math.sqrt(3) * 0.999999
    usable = one_profile_per_user(profiles).where("user_id <> '' AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180")
    place = [(axis * EARTH_KM).alias(name) for axis, name in zip(unit_vector(F.col("latitude"), F.col("longitude")), AXES, strict=True)]
    # Accounts at one spot share all their neighbours; the smallest id names the spot.
    spots = usable.select("user_id", *place).groupBy(*AXES).agg(F.min("user_id").alias("spot"), F.count(F.lit(1)).alias("accounts"))
    spots = stored(spots.withColumn("cube", _cube(width)), "spots")

    held = spots.groupBy(F.col("cube").alias("_cube")).agg(F.sum("accounts").alias("held"))
    settled = stored(skew_split_join(spots, held, "cube", "_cube").withColumn("crowded", F.col("held") >= at_least).drop("_cube", "held"), "settled-spots")
    thin = settled.where("not crowded")
    busy = _within(settled.select("accounts", *AXES), thin, chord).groupBy("from_spot").agg(F.sum("accounts").alias("n")).where(F.col("n") >= at_least)
    core = F.col("crowded") | F.col("from_spot").isNotNull()
    judged = stored(settled.join(busy, settled["spot"] == busy["from_spot"], "left").withColumn("core", core).drop("crowded", "from_spot", "n"), "judged-spots")

    cores = judged.where("core")
    parts = connected_components(_linked_cubes(cores, width, chord), "a", "b")
    names = cores.groupBy("cube").agg(F.min("spot").alias("first")).join(parts, F.col("cube") == F.col("node"), "left")
    names = names.select(F.col("cube").alias("_cube"), F.coalesce("component", "cube").alias("part"), "first")
    # The nearest core account of every other account; distances equal to a millimetre are ties.
    nearest = F.min(F.struct(F.round("apart", 6).alias("apart"), "spot", "cube")).alias("to")
    joined = _within(cores.select("spot", "cube", *AXES), judged.where("not core"), chord).groupBy("from_spot").agg(nearest)
    edge = judged.join(joined, judged["spot"] == joined["from_spot"]).select(*AXES, "accounts", "core", F.col("to.cube").alias("cube"))

    # Sums per cube come first, so a large place meets its name as one row per cube.
    sums = [F.sum(F.col(axis) * F.col("accounts")).alias(axis) for axis in AXES]
    own = F.sum(F.when(F.col("core"), F.col("accounts")).otherwise(0)).alias("core_accounts")
    per_cube = cores.select(*AXES, "accounts", "core", "cube").unionByName(edge).groupBy("cube").agg(F.sum("accounts").alias("accounts"), own, *sums)
    totals = [F.sum(c).alias(c) for c in ("accounts", "core_accounts", *AXES)]
    found = per_cube.join(names, F.col("cube") == F.col("_cube")).groupBy("part").agg(F.min("first").alias("place_id"), *totals)
    x, y, z = [F.col(axis) for axis in AXES]
    return found.select("place_id", "accounts", "core_accounts", vector_latitude(x, y, z).alias("latitude"), vector_longitude(x, y).alias("longitude"))
