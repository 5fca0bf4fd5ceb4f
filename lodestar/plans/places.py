"""Neighbouring warehouse locations: who is nearest, and what is sold close by.

Coordinates become points on a sphere in space, so that neither the date line nor the poles are special.
Points within a radius lie in the same or an adjoining cell of a grid as wide as the radius, and
meet there by equal cell numbers.  Whoever has no neighbour yet looks again in a wider grid.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.functions.sums import exact_sum
from lodestar.session import materialize

EARTH_KM = 6371.0
_WIDER = 8
_POINT = ("x", "y", "z")


def _cells(points: DataFrame, radius_km: float, around: bool) -> DataFrame:
    """``points`` with the cell they lie in, or one row for each cell around them."""
    # Slightly wider than the straight line between points at that distance.
    width = 2 * math.sin(min(radius_km / EARTH_KM, math.pi) / 2) * (1 + 1e-6)
    cells: list[Column] = [F.floor(F.col(c) / width) for c in _POINT]
    if not around:
        return points.select("*", F.struct(*[c.alias(n) for c, n in zip(cells, _POINT, strict=True)]).alias("cell"))
    steps = F.array(*[F.struct(*[F.lit(s).alias(n) for s, n in zip((a, b, c), _POINT, strict=True)]) for a in (-1, 0, 1) for b in (-1, 0, 1) for c in (-1, 0, 1)])
    moved = F.transform(steps, lambda s: F.struct(*[(c + s[n]).alias(n) for c, n in zip(cells, _POINT, strict=True)]))
    return points.select("*", F.explode(moved).alias("cell"))


def _neighbours(some: DataFrame, everyone: DataFrame, radius_km: float, near_km: float) -> DataFrame:
    """For each of ``some`` with others within the radius: the nearest, and count and sales of those near."""
    others = _cells(everyone, radius_km, False).select("cell", *[F.col(c).alias(f"o_{c}") for c in (*_POINT, "latitude", "longitude", "sales")])
    pairs = _cells(some, radius_km, True).join(others, "cell")
    line = F.sqrt(sum((F.col(c) - F.col(f"o_{c}")) ** 2 for c in _POINT))
    km = (2 * EARTH_KM * F.asin(F.least(line / 2, F.lit(1.0)))).alias("km")
    pairs = pairs.where("latitude <> o_latitude OR longitude <> o_longitude").select("latitude", "longitude", "o_latitude", "o_longitude", "o_sales", km)
    near = F.col("km") <= near_km
    return (
        pairs.where(F.col("km") <= radius_km)
        .groupBy("latitude", "longitude")
        .agg(
            F.min(F.struct("km", "o_latitude", "o_longitude")).alias("nearest"),
            F.count_if(near).alias("nearby"),
            exact_sum(F.when(near, F.col("o_sales"))).alias("others_sales"),
        )
    )


def nearby_warehouse_locations(current: DataFrame, near_km: float = 1.0) -> DataFrame:
    """One row per location of current lines: its sales, the nearest other location, and what lies within ``near_km``.

    Lines without valid coordinates are left out.  A location that is the only one has no nearest.
    """
    valid = F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)
    sales = F.coalesce(exact_sum("sales"), F.lit(0.0)).alias("sales")
    lat, lon = F.radians("latitude"), F.radians("longitude")
    points = materialize(
        current.where(valid).groupBy("latitude", "longitude").agg(sales)
        .select("*", (F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z"))
    )
    place = ["latitude", "longitude"]
    radius = near_km
    found = materialize(_neighbours(points, points, radius, near_km))
    alone = materialize(points.join(found, place, "left_anti"))
    while radius < math.pi * EARTH_KM and not alone.isEmpty():
        radius = min(radius * _WIDER, math.pi * EARTH_KM)
        more = materialize(_neighbours(alone, points, radius, near_km))
        found = found.unionByName(more)
        alone = materialize(alone.join(more, place, "left_anti"))
    return points.join(found, place, "left").select(
        *place,
        "sales",
        F.col("nearest.km").alias("nearest_km"),
        F.col("nearest.o_latitude").alias("nearest_latitude"),
        F.col("nearest.o_longitude").alias("nearest_longitude"),
        F.coalesce("nearby", F.lit(0).cast("long")).alias("nearby_locations"),
        (F.col("sales") + F.coalesce("others_sales", F.lit(0.0))).alias("nearby_sales"),
    )
