"""Planar point-set operators: all pairs, farthest pair and k nearest neighbours.

Points are rows with an integer id and ``lat``/``lon`` in degrees; distance is
the plain planar formula of :func:`velotags.functions.geo.planar_distance`.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotags.functions.geo import planar_distance
from velotags.operators.joins import bounded_broadcast
from velotags.operators.topk import arg_max, top_k_per_group
from velotags.sources.sinks import work_root


def _side(points: DataFrame, id_col: str, suffix: str) -> DataFrame:
    return points.select(
        F.col(id_col).alias(f"id_{suffix}"),
        F.col("lat").alias(f"lat_{suffix}"),
        F.col("lon").alias(f"lon_{suffix}"),
    )


def _distance() -> F.Column:
    return planar_distance(F.col("lat_a"), F.col("lon_a"), F.col("lat_b"), F.col("lon_b"))


def all_pairs(points: DataFrame, id_col: str = "station_id") -> DataFrame:
    """Every pair ``a < b`` with its distance: n(n-1)/2 rows.

    The output itself is quadratic, so this is meant for point sets of a known
    small size (one side is broadcast only behind a row-count check).
    """
    a = _side(points, id_col, "a")
    b = bounded_broadcast(_side(points, id_col, "b"))
    return a.join(b, F.col("id_a") < F.col("id_b")).select(
        F.col("id_a").alias("station_a"),
        F.col("id_b").alias("station_b"),
        _distance().alias("distance"),
    )


def farthest_pair(points: DataFrame, id_col: str = "station_id") -> DataFrame:
    """The pair ``a <= b`` with the largest distance, ties to the smallest (a, b).

    Exact pruning avoids comparing all pairs. One aggregate row holds the
    bounding box and the extreme points in latitude, longitude and both
    diagonals; the largest distance among those (at most eight) points is a
    lower bound L on the answer. A point whose farthest bounding-box corner is
    nearer than L cannot belong to the farthest pair, so only the survivors
    are paired. A single point pairs with itself at distance 0; no points give
    no row.
    """
    pts = points.select(F.col(id_col).alias("id"), "lat", "lon")
    pt = F.struct("id", "lat", "lon")
    ids = F.col("id")
    keys = [
        F.col("lat"),
        F.col("lon"),
        F.col("lat") + F.col("lon"),
        F.col("lat") - F.col("lon"),
    ]
    extremes = []
    for key in keys:
        extremes.append(F.min_by(pt, F.struct(key, ids)))
        extremes.append(F.max_by(pt, F.struct(key, -ids)))
    stats = pts.agg(
        F.min("lat").alias("min_lat"),
        F.max("lat").alias("max_lat"),
        F.min("lon").alias("min_lon"),
        F.max("lon").alias("max_lon"),
        F.array(*extremes).alias("extremes"),
    ).first()
    if stats is None or stats["min_lat"] is None:
        return _side(pts, "id", "a").limit(0).select(
            F.col("id_a").alias("station_a"), F.col("id_a").alias("station_b"), F.lit(0.0).alias("distance")
        )
    ext = [(p["lat"], p["lon"]) for p in stats["extremes"]]
    lower = max(
        math.sqrt((a[0] - b[0]) * (a[0] - b[0]) + (a[1] - b[1]) * (a[1] - b[1])) for a in ext for b in ext
    )
    far_lat = F.greatest(
        F.abs(F.col("lat") - F.lit(stats["min_lat"])), F.abs(F.col("lat") - F.lit(stats["max_lat"]))
    )
    far_lon = F.greatest(
        F.abs(F.col("lon") - F.lit(stats["min_lon"])), F.abs(F.col("lon") - F.lit(stats["max_lon"]))
    )
    reach = F.sqrt(far_lat * far_lat + far_lon * far_lon)
    candidates = pts.filter(reach >= F.lit(lower))
    pairs = _side(candidates, "id", "a").join(
        bounded_broadcast(_side(candidates, "id", "b")), F.col("id_a") <= F.col("id_b")
    )
    scored = pairs.select(
        F.col("id_a").alias("station_a"),
        F.col("id_b").alias("station_b"),
        _distance().alias("distance"),
    )
    return arg_max(scored, "distance", ["station_a", "station_b"])


# Finest grid tried when choosing the first cell size: extent / 2**MAX_DEPTH.
MAX_DEPTH = 20


def nearest_neighbors(points: DataFrame, k: int = 3, id_col: str = "station_id") -> DataFrame:
    """For each point its ``k`` nearest other points, ranked 1..k (ties to the smaller id).

    Exact grid search: points are hashed into square cells and each point is
    compared only with the points of its own and the eight surrounding cells.
    With cell size s, any point outside that block is farther than s, so a
    point whose k-th candidate is nearer than s is final. The rest retry with
    cells twice as large, until one block spans the whole extent.

    The first cell size is the coarsest one whose fullest cell holds at most
    8k points, measured in one aggregation over all candidate sizes. Points in
    a dense cluster are therefore settled among few neighbours in small cells,
    and only sparse points reach the coarse levels. Only one row of extent
    statistics and one row per candidate size reach the driver.
    """
    pts = points.select(F.col(id_col).alias("id"), "lat", "lon")
    stats = pts.agg(
        F.count("*").alias("n"),
        F.min("lat").alias("min_lat"),
        F.max("lat").alias("max_lat"),
        F.min("lon").alias("min_lon"),
        F.max("lon").alias("max_lon"),
    ).first()
    schema = "station_id INT, rank INT, neighbor_id INT, distance DOUBLE"
    spark = points.sparkSession
    if not stats or stats["n"] < 2:
        return spark.createDataFrame([], schema)
    work_root(spark)
    extent = max(stats["max_lat"] - stats["min_lat"], stats["max_lon"] - stats["min_lon"])
    if extent > 0:
        depth = _first_depth(pts, stats, extent, 8 * k)
        size = extent / (2**depth)
        levels = depth
    else:
        size, levels = 1.0, 0

    offsets = F.array(*[F.lit(d) for d in (-1, 0, 1)])
    found = []
    pending = pts
    for level in range(levels + 1):
        s = size * (2**level)
        last = level == levels

        def cell(c: str, lo: float, s: float = s) -> F.Column:
            return F.floor((F.col(c) - F.lit(lo)) / F.lit(s)).cast("long")

        probes = (
            pending.select(
                "id",
                "lat",
                "lon",
                cell("lat", stats["min_lat"]).alias("_cx"),
                cell("lon", stats["min_lon"]).alias("_cy"),
                F.explode(offsets).alias("_dx"),
            )
            .select("*", F.explode(offsets).alias("_dy"))
            .select(
                "id",
                "lat",
                "lon",
                (F.col("_cx") + F.col("_dx")).alias("cx"),
                (F.col("_cy") + F.col("_dy")).alias("cy"),
            )
        )
        grid = pts.select(
            F.col("id").alias("nid"),
            F.col("lat").alias("nlat"),
            F.col("lon").alias("nlon"),
            cell("lat", stats["min_lat"]).alias("cx"),
            cell("lon", stats["min_lon"]).alias("cy"),
        )
        pairs = probes.join(grid, ["cx", "cy"]).filter(F.col("nid") != F.col("id"))
        pairs = pairs.select(
            "id",
            "nid",
            planar_distance(F.col("lat"), F.col("lon"), F.col("nlat"), F.col("nlon")).alias("d"),
        )
        best = top_k_per_group(pairs, ["id"], ["d", "nid"], k)
        if last:
            done = best
        else:
            final = best.groupBy("id").agg(F.count("*").alias("_c"), F.max("d").alias("_kth"))
            final = final.filter((F.col("_c") >= k) & (F.col("_kth") < F.lit(s))).select("id")
            final = final.checkpoint(eager=True)
            done = best.join(final, "id", "left_semi")
            pending = pending.join(final, "id", "left_anti").checkpoint(eager=True)
        found.append(done)
        if not last and pending.isEmpty():
            break
    result = found[0]
    for part in found[1:]:
        result = result.unionByName(part)
    return result.select(
        F.col("id").cast("int").alias("station_id"),
        F.col("rank").cast("int").alias("rank"),
        F.col("nid").cast("int").alias("neighbor_id"),
        F.col("d").alias("distance"),
    )


def _first_depth(pts: DataFrame, stats, extent: float, most: int) -> int:
    """Smallest depth d whose cells of size extent / 2**d hold at most ``most`` points each."""
    depths = F.array(*[F.lit(d) for d in range(MAX_DEPTH + 1)])
    sized = pts.select(F.explode(depths).alias("d"), "lat", "lon").withColumn(
        "s", F.lit(extent) / F.pow(F.lit(2.0), F.col("d"))
    )
    cells = sized.groupBy(
        "d",
        F.floor((F.col("lat") - F.lit(stats["min_lat"])) / F.col("s")).alias("cx"),
        F.floor((F.col("lon") - F.lit(stats["min_lon"])) / F.col("s")).alias("cy"),
    ).agg(F.count("*").alias("c"))
    fullest = dict(cells.groupBy("d").agg(F.max("c")).collect())
    for d in range(MAX_DEPTH + 1):
        if fullest.get(d, 0) <= most:
            return d
    return MAX_DEPTH
