"""Spatial clustering of stations with above-average anomaly rates into hotspot zones."""

import itertools
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latewatch.functions.measures import event_counts, sums
from latewatch.functions.numbers import is_finite
from latewatch.operators.components import connected_components
from latewatch.workspace import checkpoint

EARTH_RADIUS_M = 6_371_000

# Radix used to encode a cell's three grid coordinates as a single cell ID.
_GRID_CELLS_PER_AXIS = 2**21
_MIN_LINK_DISTANCE_M = 15


def find_hotspot_zones(
    scored: DataFrame, stations: DataFrame, radius_m: float = 750
) -> DataFrame:
    """Assign each hotspot station to a ``zone``, named after its first station in sort order.

    A station is a hotspot if its anomaly rate exceeds the overall rate, including unmapped
    stations. Hotspots within ``radius_m`` metres of each other share a zone.
    """
    counts = checkpoint(scored.groupBy("station").agg(*event_counts()))
    events, anomalies = counts.agg(*sums("events", "anomalies")).first()
    dtype = "decimal(19,0)"
    is_hotspot = (
        F.col("anomalies").cast(dtype) * events
        > F.col("events").cast(dtype) * anomalies
    )
    hotspots = counts.filter(is_hotspot).join(stations, "station")

    clusters = _cluster_by_distance(
        hotspots.filter(is_finite("lat") & is_finite("lon")), radius_m
    )
    fallback_key = F.when(F.col("cluster").isNull(), F.col("station"))
    members = checkpoint(
        hotspots.join(clusters, "station", "left").withColumn(
            "cluster", F.struct("cluster", fallback_key)
        )
    )
    zones = members.groupBy("cluster").agg(
        F.min("station").alias("zone"),
        F.count("*").alias("zone_stations"),
        F.sum("anomalies").alias("zone_anomalies"),
    )
    return members.join(zones, "cluster").select(
        "station", "events", "anomalies", "zone", "zone_stations", "zone_anomalies"
    )


def _cluster_by_distance(stations: DataFrame, radius_m: float) -> DataFrame:
    """Assign each ``station`` a single-linkage ``cluster`` with distance threshold ``radius_m``.

    Stations are mapped to 3D points on the unit sphere, avoiding special cases at the antimeridian
    and poles. Points are bucketed into cubic cells small enough that all points in a cell are
    within the threshold. One close pair is enough to connect two cells, so a semi-join avoids
    materializing all pairs.
    """
    if radius_m < _MIN_LINK_DISTANCE_M:
        raise ValueError(f"link_m must be at least {_MIN_LINK_DISTANCE_M}")
    chord = 2 * math.sin(radius_m / EARTH_RADIUS_M / 2)
    cell_size = chord / 1.75
    lat, lon = F.radians("lat"), F.radians("lon")
    coords = [F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)]
    cell_id = sum(
        F.floor(coord / cell_size) * _GRID_CELLS_PER_AXIS**i
        for i, coord in enumerate(coords)
    )
    points = stations.select(
        "station", F.array(*coords).alias("point"), cell_id.alias("node")
    )

    offsets = (
        x + y * _GRID_CELLS_PER_AXIS + z * _GRID_CELLS_PER_AXIS**2
        for x, y, z in itertools.product(range(-2, 3), repeat=3)
    )
    positive_offset = F.explode(F.lit([offset for offset in offsets if offset > 0]))
    distinct_points = points.select("node", "point").distinct()
    probes = distinct_points.withColumn("move", positive_offset).select(
        F.col("node").alias("a"),
        (F.col("node") + F.col("move")).alias("b"),
        F.col("point").alias("origin"),
    )
    is_close = (
        sum((F.col("origin")[i] - F.col("point")[i]) ** 2 for i in range(3)) <= chord**2
    )
    edges = probes.join(
        distinct_points, (F.col("b") == F.col("node")) & is_close, "left_semi"
    )
    components = connected_components(edges.select("a", "b"))
    return points.join(components, "node", "left").select(
        "station", F.coalesce("component", "node").alias("cluster")
    )
