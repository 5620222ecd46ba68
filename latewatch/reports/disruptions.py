"""Reports on disruption duration and propagation through the network."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latewatch.functions.clock import minutes, seconds_between, time_slot
from latewatch.functions.columns import all_not_null
from latewatch.operators.components import connected_components
from latewatch.operators.timeline import with_next_occurrence
from latewatch.workspace import checkpoint


def compute_recovery_times(scored: DataFrame) -> DataFrame:
    """Compute the time from each anomaly to the next normal event at its stop, or null if none."""
    columns = ["id", "route", "station", "ts"]
    events = scored.select(*columns, "is_anomaly").filter(
        all_not_null(*columns, "is_anomaly")
    )
    anomalies = with_next_occurrence(
        events, ["route", "station"], ~F.col("is_anomaly"), F.col("id"), "recovered_at"
    )
    duration = seconds_between("ts", "recovered_at").alias("recovery_s")
    return anomalies.select(*columns, "recovered_at", duration)


def compute_knock_on_effects(scored: DataFrame, within_minutes: int = 15) -> DataFrame:
    """Count anomalies followed within ``within_minutes`` by another route's at the same station.

    To avoid a pairwise self-join, each anomaly does one forward as-of lookup per other route with
    anomalies at its station in the same or next time slot. Anomalies with the same timestamp are
    pre-aggregated, and any remaining skew is left to Spark's skew join optimization.
    """
    counts_by_ts = checkpoint(
        scored.filter("is_anomaly")
        .filter(all_not_null("ts", "route", "station"))
        .groupBy("station", "route", "ts")
        .count()
        .withColumn("slot", time_slot("ts", within_minutes))
    )
    sources = counts_by_ts.withColumnRenamed("route", "from_route")
    targets = counts_by_ts.withColumnRenamed("route", "to_route")
    source_slot = F.explode(F.array(F.col("slot") - 1, "slot")).alias("slot")
    candidate_routes = targets.select("station", "to_route", source_slot).distinct()
    probes = sources.join(candidate_routes, ["station", "slot"]).filter(
        "from_route != to_route"
    )

    matches = with_next_occurrence(
        probes.unionByName(targets, allowMissingColumns=True),
        ["station", "to_route"],
        is_occurrence=F.col("from_route").isNull(),
        tie_break=F.xxhash64("from_route"),
        name="followed_at",
    )
    total_gap = F.sum(seconds_between("ts", "followed_at") * F.col("count"))
    route_pairs = (
        matches.filter(F.col("followed_at") - F.col("ts") <= minutes(within_minutes))
        .groupBy("station", "from_route", "to_route")
        .agg(
            F.sum("count").alias("followed"),
            (total_gap / F.sum("count")).alias("avg_gap_s"),
        )
    )
    totals = sources.groupBy("station", "from_route").agg(
        F.sum("count").alias("anomalies")
    )
    return route_pairs.join(totals, ["station", "from_route"]).select(
        "station", "from_route", "to_route", "anomalies", "followed", "avg_gap_s"
    )


def cluster_incidents(
    scored: DataFrame, route_stops: DataFrame, within_minutes: int = 10
) -> DataFrame:
    """Cluster anomalies that are close in time at the same or adjacent stations into incidents.

    Time is bucketed into slots of ``within_minutes``. All anomalies in a (station, slot) cell are
    connected by definition, so each cell becomes a single node. The graph size is therefore
    bounded by the number of stations and slots, regardless of anomaly density.
    """
    cell_keys = ["station", "slot"]
    min_id = F.min("id").alias("id")
    time_bounds = [F.min("started").alias("started"), F.max("ended").alias("ended")]
    by_route = checkpoint(
        scored.filter("is_anomaly")
        .filter(all_not_null("ts", "station"))
        .withColumns({"started": F.col("ts"), "ended": F.col("ts")})
        .groupBy("station", time_slot("ts", within_minutes).alias("slot"), "route")
        .agg(min_id, *time_bounds, F.count("*").alias("anomalies"))
    )
    cells = (
        by_route.groupBy(*cell_keys)
        .agg(min_id, *time_bounds)
        .withColumnRenamed("id", "node")
    )
    components = connected_components(
        _build_cell_edges(cells, route_stops, within_minutes)
    )
    membership = cells.join(components, "node", "left").select(
        *cell_keys, F.coalesce("component", "node").alias("incident_id")
    )
    return (
        by_route.join(membership, cell_keys)
        .groupBy("incident_id")
        .agg(
            *time_bounds,
            F.sum("anomalies").alias("anomalies"),
            F.count_distinct("station").alias("stations"),
            F.count_distinct("route").alias("routes"),
        )
    )


def find_adjacent_stations(route_stops: DataFrame) -> DataFrame:
    """Return (``station``, ``neighbour``) pairs of consecutive route stops, in both directions."""
    next_stops = route_stops.select(
        "route",
        (F.col("stop_no") - 1).alias("stop_no"),
        F.col("station").alias("neighbour"),
    )
    edges = route_stops.join(next_stops, ["route", "stop_no"]).select(
        "station", "neighbour"
    )
    return edges.union(edges.select("neighbour", "station")).distinct()


def _build_cell_edges(
    cells: DataFrame, route_stops: DataFrame, within_minutes: int
) -> DataFrame:
    """Build edges between cells at most ``within_minutes`` apart.

    Candidates are cells in the same or next slot, at the same or an adjacent station.
    """
    neighbours = cells.join(find_adjacent_stations(route_stops), "station").unionByName(
        cells.withColumn("neighbour", F.col("station"))
    )
    candidates = neighbours.select(
        F.col("node").alias("a"),
        F.col("ended").alias("since"),
        F.col("neighbour").alias("station"),
        F.explode(F.array("slot", F.col("slot") + 1)).alias("slot"),
    )
    return (
        candidates.join(cells.withColumnRenamed("node", "b"), ["station", "slot"])
        .filter(F.col("started") - F.col("since") <= minutes(within_minutes))
        .filter("a != b")
        .select("a", "b")
    )
