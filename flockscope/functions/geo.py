"""Geographic expressions: longitude zones, planar distance, unit vectors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Zone names and their western edges in degrees west (w = -longitude):
# east below 75, central from 75, mountain from 105, pacific from 120.
ZONES = ("east", "central", "mountain", "pacific")
ZONE_EDGES = (75.0, 105.0, 120.0)

HALF_OPEN = "half_open"
STRICT = "strict"


def degrees_west(lon: Column) -> Column:
    """Negated longitude (not its absolute value): east of 0 stays negative."""
    return -lon


def has_position(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c)


def zone(lon: Column, bounds: str = HALF_OPEN) -> Column:
    """Longitude zone of a point, or null when it has none.

    ``half_open`` puts each edge in the zone to its west, so no located
    account is lost. ``strict`` opens every zone at both ends, dropping
    accounts exactly on 75, 105 or 120 degrees west. Null and NaN longitudes
    never get a zone.
    """
    w = degrees_west(lon)
    ok = has_position(lon)
    a, b, c = ZONE_EDGES
    if bounds == HALF_OPEN:
        return (
            F.when(ok & (w < a), "east")
            .when(ok & (w < b), "central")
            .when(ok & (w < c), "mountain")
            .when(ok, "pacific")
        )
    if bounds == STRICT:
        return (
            F.when(ok & (w < a), "east")
            .when(ok & (w > a) & (w < b), "central")
            .when(ok & (w > b) & (w < c), "mountain")
            .when(ok & (w > c), "pacific")
        )
    raise ValueError(f"unknown zone bounds {bounds!r}")


def planar_distance(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """sqrt(dlat^2 + dlon^2) in degrees."""
    dlat = lat1 - lat2
    dlon = lon1 - lon2
    return F.sqrt(dlat * dlat + dlon * dlon)


def unit_vector(lat: Column, lon: Column) -> tuple[Column, Column, Column]:
    """(cos lat cos lon, cos lat sin lon, sin lat) for degrees."""
    la = F.radians(lat)
    lo = F.radians(lon)
    return F.cos(la) * F.cos(lo), F.cos(la) * F.sin(lo), F.sin(la)


def vector_latitude(x: Column, y: Column, z: Column) -> Column:
    return F.degrees(F.atan2(z, F.sqrt(x * x + y * y)))


def vector_longitude(x: Column, y: Column) -> Column:
    return F.degrees(F.atan2(y, x))


def zone_range(lon: Column, name: str) -> Column:
    """A plain range test on longitude covering the half-open zone ``name``.

    It is a superset of the zone (NaN passes some bounds), meant to be
    combined with ``zone``; being a simple comparison it reaches the Parquet
    scan, which can then skip row groups outside the zone.
    """
    a, b, c = ZONE_EDGES
    ranges = {
        "east": lon > -a,
        "central": (lon > -b) & (lon <= -a),
        "mountain": (lon > -c) & (lon <= -b),
        "pacific": lon <= -c,
    }
    return ranges[name]
