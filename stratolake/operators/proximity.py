"""Spatial neighbours, without all-pairs joins.

Points are mapped to unit vectors in 3-D and bucketed into a grid whose cell
edge is the chord length of the search radius.  Any two points within the
radius lie in the same or adjacent cells, so one side of the join is
expanded to its 27 neighbouring cells and joined on the cell key; the exact
haversine distance then filters the candidates.  This works at the poles and
across the antimeridian, and each point meets only points of nearby cells.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratolake.functions.geo import haversine_km
from stratolake.schemas import EARTH_RADIUS_KM


def _cells(points: DataFrame, radius_km: float) -> DataFrame:
    chord = 2.0 * math.sin(min(radius_km / (2.0 * EARTH_RADIUS_KM), math.pi / 2))
    size = max(chord, 1e-9)
    lat, lon = F.radians("lat"), F.radians("lon")
    x = F.cos(lat) * F.cos(lon)
    y = F.cos(lat) * F.sin(lon)
    z = F.sin(lat)
    return points.select(
        "*",
        F.floor(x / size).alias("_cx"),
        F.floor(y / size).alias("_cy"),
        F.floor(z / size).alias("_cz"),
    )


def neighbour_pairs(points: DataFrame, radius_km: float, key: str = "city", equal: tuple[str, ...] = (), carry: tuple[str, ...] = ()) -> DataFrame:
    """Unordered pairs of distinct points within ``radius_km``: (city_a < city_b, distance_km).

    Only rows with the same ``equal`` columns meet.  Both points bring their
    ``carry`` columns along, as ``<column>_a`` and ``<column>_b``.
    """
    cells = _cells(points.select(key, "lat", "lon", *equal, *carry).where(F.col("lat").isNotNull() & F.col("lon").isNotNull()), radius_km)
    offsets = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    probe = (
        cells.withColumn("_dx", F.explode(offsets))
        .withColumn("_dy", F.explode(offsets))
        .withColumn("_dz", F.explode(offsets))
        .select(
            F.col(key).alias("city_a"),
            F.col("lat").alias("lat_a"),
            F.col("lon").alias("lon_a"),
            (F.col("_cx") + F.col("_dx")).alias("_cx"),
            (F.col("_cy") + F.col("_dy")).alias("_cy"),
            (F.col("_cz") + F.col("_dz")).alias("_cz"),
            *equal,
            *[F.col(c).alias(f"{c}_a") for c in carry],
        )
    )
    theirs = [F.col(c).alias(f"{c}_b") for c in carry]
    build = cells.select(F.col(key).alias("city_b"), F.col("lat").alias("lat_b"), F.col("lon").alias("lon_b"), "_cx", "_cy", "_cz", *equal, *theirs)
    joined = probe.join(build, ["_cx", "_cy", "_cz", *equal]).where(F.col("city_a") < F.col("city_b"))
    dist = haversine_km(F.col("lat_a"), F.col("lon_a"), F.col("lat_b"), F.col("lon_b"))
    carried = [f"{c}_{side}" for side in "ab" for c in carry]
    return joined.select("city_a", "city_b", dist.alias("distance_km"), *equal, *carried).where(F.col("distance_km") <= radius_km)
