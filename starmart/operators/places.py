"""Distances on the globe, and cells that bring near places together.

Places are put into cubes of a grid through the unit sphere.  Two places less than a
cube's side apart, straight through the globe, lie in the same or in adjacent cubes;
the poles and the 180th meridian need no care.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def on_globe(lat: Column, lon: Column) -> Column:
    """True for a latitude and longitude that exist, in degrees."""
    return F.coalesce(lat.between(-90, 90) & lon.between(-180, 180), F.lit(False))


def cube(lat: Column, lon: Column, side: float) -> list[Column]:
    """The three numbers of the cube that holds a place; ``side`` is in radii of the globe."""
    phi, theta = F.radians(lat), F.radians(lon)
    return [F.floor(x / side).cast("int") for x in (F.cos(phi) * F.cos(theta), F.cos(phi) * F.sin(theta), F.sin(phi))]


def cubes_around(lat: Column, lon: Column, side: float) -> Column:
    """An array with the place's cube and the 26 around it, as structs ``x``, ``y``, ``z``."""
    x, y, z = cube(lat, lon, side)
    steps = [(i, j, k) for i in (-1, 0, 1) for j in (-1, 0, 1) for k in (-1, 0, 1)]
    return F.array(*(F.struct((x + i).alias("x"), (y + j).alias("y"), (z + k).alias("z")) for i, j, k in steps))


def half_chord(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """Half the straight line between two places, in radii; it grows with their distance."""
    phi, other_phi = F.radians(lat), F.radians(other_lat)
    square = F.pow(F.sin((other_phi - phi) / 2), 2) + F.cos(phi) * F.cos(other_phi) * F.pow(
        F.sin((F.radians(other_lon) - F.radians(lon)) / 2), 2
    )
    return F.least(F.sqrt(square), F.lit(1.0))


def great_circle_km(half_chord: Column) -> Column:
    """The distance over ground that belongs to a half chord."""
    return 2 * EARTH_RADIUS_KM * F.asin(half_chord)
