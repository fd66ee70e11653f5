"""Planar distance between stations, in degrees of latitude and longitude."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def planar_distance(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """``sqrt(dlat^2 + dlon^2)`` with no correction for the earth's shape.

    Written out rather than with ``hypot`` so results match the plain formula
    bit for bit.
    """
    dlat = lat_a - lat_b
    dlon = lon_a - lon_b
    return F.sqrt(dlat * dlat + dlon * dlon)
