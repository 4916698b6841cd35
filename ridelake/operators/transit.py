"""Rides beside public transit, and what changes between downloads of a transit feed."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.functions.columns import COMPLETED, clock_seconds, is_finite, status_is

EARTH_RADIUS_M = 6_371_000

#: Feed tables whose changes are listed: the entity's name, and its id.
ENTITIES = {"stops": ("stop", "stop_id"), "routes": ("route", "route_id"), "trips": ("trip", "trip_id")}


def valid_position(lat: Column, lon: Column) -> Column:
    return is_finite(lat) & is_finite(lon) & (F.abs(lat) <= 90) & (F.abs(lon) <= 180)


def distance_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance of two positions in degrees."""
    across = F.sin(F.radians(lat2 - lat1) / 2) ** 2
    along = F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.sin(F.radians(lon2 - lon1) / 2) ** 2
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(F.lit(1.0), across + along)))


class DistanceGrid:
    """Cells of the globe such that positions within ``max_m`` lie in the same or in touching cells.

    Rows are bands of latitude as high as ``max_m``.  Each row is cut into cells wide enough for
    two positions within ``max_m`` anywhere in it or next to it; near the poles a row is one cell.
    """

    def __init__(self, max_m: float):
        angle = min(max(max_m, 1.0) * 1.000001 / EARTH_RADIUS_M, math.pi)
        self.height = math.degrees(angle)
        self.half_chord = math.sin(angle / 2)

    def row(self, lat: Column) -> Column:
        return F.floor(lat / self.height).cast("int")

    def cells(self, row: Column) -> Column:
        """Number of cells in a row."""
        farthest = F.greatest(F.abs((row - 1) * self.height), F.abs((row + 2) * self.height))
        ratio = self.half_chord / F.greatest(F.cos(F.radians(F.least(farthest, F.lit(90.0)))), F.lit(1e-12))
        width = F.degrees(2 * F.asin(F.least(ratio, F.lit(1.0))))
        return F.greatest(F.lit(1), F.floor(360 / width)).cast("int")

    def cell(self, row: Column, lon: Column) -> Column:
        return F.pmod(F.floor((lon + 180) / 360 * self.cells(row)).cast("int"), self.cells(row))

    def near(self, lat: Column, lon: Column) -> Column:
        """All (row, cell) that can hold positions within reach."""
        rows = F.sequence(self.row(lat) - 1, self.row(lat) + 1)
        around = F.transform(
            rows,
            lambda row: F.array_distinct(
                F.transform(
                    F.array(F.lit(-1), F.lit(0), F.lit(1)),
                    lambda step: F.struct(
                        row.alias("row"), F.pmod(self.cell(row, lon) + step, self.cells(row)).alias("cell")
                    ),
                )
            ),
        )
        return F.flatten(around)


def latest_stops(stops: DataFrame) -> DataFrame:
    """One position per region and stop, from the region's latest feed: (region, stop_id, lat, lon)."""
    latest = stops.groupBy("region").agg(F.max("ingest_date").alias("ingest_date"))
    return (
        stops.join(latest, ["region", "ingest_date"])
        .where(F.col("stop_id").isNotNull() & valid_position(F.col("stop_lat"), F.col("stop_lon")))
        .groupBy("region", "stop_id")
        .agg(F.min(F.struct("stop_lat", "stop_lon")).alias("at"))
        .select("region", "stop_id", F.col("at.stop_lat").alias("lat"), F.col("at.stop_lon").alias("lon"))
    )


def _stops_by_cell(known: DataFrame, grid: DistanceGrid) -> DataFrame:
    """Each stop in every cell that can hold positions within reach of it."""
    lat, lon = F.col("lat"), F.col("lon")
    return known.select("region", "stop_id", lat.alias("stop_lat"), lon.alias("stop_lon"), F.inline(grid.near(lat, lon)))


def stop_ride_demand(trips: DataFrame, stops: DataFrame, max_m: float = 400) -> DataFrame:
    """Rides that begin and end nearest to each transit stop: (region, stop_id, pickups, dropoffs, avg_pickup_m).

    ``stops`` is the typed table of landed stops; each region's latest feed counts.  A pickup or
    dropoff belongs to the nearest stop of the region named like its market, the smallest stop_id
    among equals, if that is at most ``max_m`` metres away.  Positions that are not on the globe
    are ignored.

    Points meet only the stops in touching grid cells.  Equal points are counted before they are
    joined, so a place that many rides start from costs one row.
    """
    grid, known = DistanceGrid(max_m), latest_stops(stops)
    ends = F.explode(
        F.array(
            F.struct(F.col("pickup_lat").alias("lat"), F.col("pickup_lon").alias("lon"), F.lit(1).alias("pickup")),
            F.struct(F.col("dropoff_lat").alias("lat"), F.col("dropoff_lon").alias("lon"), F.lit(0).alias("pickup")),
        )
    )
    points = (
        trips.select(F.col("market").alias("region"), ends.alias("p"))
        .select("region", "p.*")
        .where(F.col("region").isNotNull() & valid_position(F.col("lat"), F.col("lon")))
        .groupBy("region", "lat", "lon")
        .agg(F.sum("pickup").alias("pickups"), F.sum(1 - F.col("pickup")).alias("dropoffs"))
        .withColumn("row", grid.row(F.col("lat")))
        .withColumn("cell", grid.cell(F.col("row"), F.col("lon")))
    )
    spread = _stops_by_cell(known, grid)
    metres = distance_m(F.col("lat"), F.col("lon"), F.col("stop_lat"), F.col("stop_lon"))
    served = (
        points.join(spread, ["region", "row", "cell"])
        .withColumn("metres", metres)
        .where(F.col("metres") <= max_m)
        .groupBy("region", "lat", "lon", "pickups", "dropoffs")
        .agg(F.min(F.struct("metres", "stop_id")).alias("nearest"))
        .groupBy("region", F.col("nearest.stop_id").alias("stop_id"))
        .agg(
            F.sum("pickups").alias("pickups"),
            F.sum("dropoffs").alias("dropoffs"),
            F.sum(F.col("nearest.metres") * F.col("pickups")).alias("metres"),
        )
    )
    return known.join(served, ["region", "stop_id"], "left").select(
        "region",
        "stop_id",
        F.coalesce("pickups", F.lit(0)).cast("bigint").alias("pickups"),
        F.coalesce("dropoffs", F.lit(0)).cast("bigint").alias("dropoffs"),
        F.try_divide("metres", "pickups").alias("avg_pickup_m"),
    )


def transit_alternatives(trips: DataFrame, stops: DataFrame, stop_times: DataFrame, max_m: float = 400) -> DataFrame:
    """The fastest direct transit trip for each completed ride: (market, trip_id, ts, duration_sec, transit_sec).

    ``stops`` and ``stop_times`` are the typed tables of landed feeds; each region's latest feed
    with stops counts.  A transit trip serves a ride if it leaves a stop within ``max_m`` metres of
    the pickup and later reaches one within ``max_m`` of the dropoff, on any day and at any time of
    day.  transit_sec is null where none does.  Rides outside the regions, or with a position that is
    not on the globe, are left out; repeated rows stay.

    Rides with equal ends are looked up once, and so is every pair of stops that rides ask for.
    """
    grid = DistanceGrid(max_m)
    latest = stops.groupBy("region").agg(F.max("ingest_date").alias("ingest_date")).where("region IS NOT NULL")
    ends = ["pickup_lat", "pickup_lon", "dropoff_lat", "dropoff_lon"]
    on_globe = valid_position(F.col(ends[0]), F.col(ends[1])) & valid_position(F.col(ends[2]), F.col(ends[3]))
    rides = (
        trips.where(status_is("status", COMPLETED) & on_globe)
        .select(F.col("market").alias("region"), "trip_id", "ts", "duration_sec", *ends)
        .join(latest, "region", "left_semi")
    )
    asked = rides.select("region", *ends).distinct()
    by_cell = _stops_by_cell(latest_stops(stops), grid)

    def near(rows: DataFrame, end: str) -> DataFrame:
        """``rows`` with each stop near one end of the ride."""
        lat, lon = F.col(f"{end}_lat"), F.col(f"{end}_lon")
        placed = rows.withColumn("row", grid.row(lat)).withColumn("cell", grid.cell(F.col("row"), lon))
        met = placed.join(by_cell, ["region", "row", "cell"])
        met = met.where(distance_m(lat, lon, F.col("stop_lat"), F.col("stop_lon")) <= max_m)
        return met.select(*rows.columns, F.col("stop_id").alias(f"{end}_stop"))

    pair = ["region", "pickup_stop", "dropoff_stop"]
    served = near(near(asked, "pickup"), "dropoff")
    calls = (
        stop_times.join(latest, ["region", "ingest_date"])
        .where("trip_id IS NOT NULL AND stop_id IS NOT NULL AND stop_sequence IS NOT NULL")
        .select("region", F.col("trip_id").alias("run"), "stop_id", "stop_sequence", "departure_time", "arrival_time")
    )
    leaves = calls.select(
        "region",
        "run",
        F.col("stop_id").alias("pickup_stop"),
        F.col("stop_sequence").alias("from_sequence"),
        clock_seconds("departure_time").alias("leaves"),
    ).distinct()
    reaches = calls.select(
        "region",
        "run",
        F.col("stop_id").alias("dropoff_stop"),
        F.col("stop_sequence").alias("to_sequence"),
        clock_seconds("arrival_time").alias("reaches"),
    ).distinct()
    direct = (
        served.select(*pair)
        .distinct()
        .join(leaves, ["region", "pickup_stop"])
        .join(reaches, ["region", "run", "dropoff_stop"])
        .where("to_sequence > from_sequence AND reaches >= leaves")
        .groupBy(*pair)
        .agg(F.min(F.col("reaches") - F.col("leaves")).alias("seconds"))
    )
    fastest = served.join(direct, pair).groupBy("region", *ends).agg(F.min("seconds").alias("transit_sec"))
    return rides.join(fastest, ["region", *ends], "left").select(
        F.col("region").alias("market"), "trip_id", "ts", "duration_sec", F.col("transit_sec").cast("int").alias("transit_sec")
    )


def feed_changes(members: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Stops, routes and trips that each feed adds, removes or changes: (region, archive_path, entity, id, change).

    ``members`` lists the files of every archive, and ``tables`` holds the typed rows of all
    archives by table, with archive_path.  A file is compared with the same file of the region's
    previous archive that has it.  An id is ``changed`` if its sets of distinct rows differ; null
    ids are ignored.

    Every row stands for its own archive as new and for the next one as old; grouping equal rows
    then shows which stand on one side only, without a join of two feeds.
    """
    order = Window.partitionBy("region", "file_name").orderBy("fetched_at", "archive_path")
    files = members.select(
        "region",
        "archive_path",
        "file_name",
        F.lag("archive_path").over(order).alias("previous"),
        F.lead("archive_path").over(order).alias("next"),
    )
    found = []
    for table, (entity, id_column) in ENTITIES.items():
        file = files.where(F.col("file_name") == f"{table}.txt").drop("file_name")
        columns = [c for c in tables[table].columns if c not in ("region", "ingest_date", "archive_path")]
        sides = F.array(
            F.struct(F.when(F.col("previous").isNotNull(), F.col("archive_path")).alias("newer"), F.lit(True).alias("new")),
            F.struct(F.col("next").alias("newer"), F.lit(False).alias("new")),
        )
        rows = (
            tables[table]
            .where(F.col(id_column).isNotNull())
            .select("archive_path", *columns)
            .join(file, "archive_path")
            .select("region", *columns, F.inline(sides))
            .where(F.col("newer").isNotNull())
        )
        found.append(
            rows.groupBy("region", "newer", *columns)
            .agg(F.bool_or("new").alias("new"), F.bool_or(~F.col("new")).alias("old"))
            .groupBy("region", F.col("newer").alias("archive_path"), F.lit(entity).alias("entity"), F.col(id_column).alias("id"))
            .agg(
                F.when(~F.bool_or("old"), "added")
                .when(~F.bool_or("new"), "removed")
                .when(~F.bool_and(F.col("new") & F.col("old")), "changed")
                .alias("change")
            )
            .where(F.col("change").isNotNull())
        )
    return found[0].union(found[1]).union(found[2])
