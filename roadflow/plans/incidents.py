"""Traffic jams: slow spells at nearby sensors joined into incidents."""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadflow.functions.time import MICROS_PER_HOUR, MICROS_PER_SECOND, epoch_micros, shift_seconds
from roadflow.operators.components import label_components
from roadflow.operators.merges import cut_lineage
from roadflow.plans.curated import KEY
from roadflow.plans.planning import EARTH_RADIUS_KM, cells_around

#: Width of the smallest cells; closer places count as one.
LEAST_KM = 1e-6


def number_runs(rows: DataFrame, group: list[str], gap: timedelta) -> DataFrame:
    """Add ``run``: rows of a group whose spans overlap or follow each other within ``gap``, directly or through others."""
    in_order = Window.partitionBy(*group).orderBy("start", "end")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("start") > shift_seconds("_reached", int(gap.total_seconds())), F.lit(True))
    marked = rows.withColumn("_reached", reached).withColumn("_opens", opens.cast("int"))
    return marked.withColumn("run", F.sum("_opens").over(in_order.rowsBetween(Window.unboundedPreceding, 0))).drop("_reached", "_opens")


def distance_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Great-circle distance of two places given in degrees."""
    lat_a, lon_a, lat_b, lon_b = (F.radians(c) for c in (lat_a, lon_a, lat_b, lon_b))
    h = F.sin((lat_a - lat_b) / 2) ** 2 + F.cos(lat_a) * F.cos(lat_b) * F.sin((lon_a - lon_b) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(F.lit(1.0), h)))


def cell_of(width_km: float) -> Column:
    """The cubic cell, ``width_km`` wide, in which a place on the globe lies."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    place = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    return F.struct(*[F.floor(value * EARTH_RADIUS_KM / width_km).alias(axis) for axis, value in place.items()])


def near_spells(spells: DataFrame, gap: timedelta, most_km: float) -> DataFrame:
    """Links (a, b) between the nodes of spells at most ``most_km`` and ``gap`` apart.

    The later of two such spells starts while the earlier one lasts or within ``gap`` after
    it.  So each spell looks, in the hour of its start, for those under way in its own and the
    neighbouring cells; only spells of one hour and neighbourhood are compared.  A longer
    ``gap`` makes these hours as long as itself.
    """
    seconds = int(gap.total_seconds())
    until = shift_seconds("end", seconds)
    first, last = (F.floor(epoch_micros(t) / max(MICROS_PER_HOUR, seconds * MICROS_PER_SECOND)) for t in ("start", until))
    placed = spells.withColumn("cell", cell_of(max(most_km, LEAST_KM)))
    under_way = placed.select("cell", F.explode(F.sequence(first, last)).alias("hour"), F.col("node").alias("b"), F.col("start").alias("_start"),
                              until.alias("_until"), F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon"))
    starting = placed.select(F.explode(cells_around(F.col("cell"))).alias("cell"), first.alias("hour"), F.col("node").alias("a"),
                             "start", "latitude", "longitude")
    near = distance_km(F.col("latitude"), F.col("longitude"), F.col("_lat"), F.col("_lon")) <= most_km
    at_once = (F.col("a") != F.col("b")) & F.col("start").between(F.col("_start"), F.col("_until"))
    return starting.join(under_way, ["cell", "hour"]).where(at_once & near).select("a", "b").distinct()


def congestion_incidents(
    episodes: DataFrame, positions: DataFrame, max_gap: timedelta = timedelta(minutes=30), max_distance_km: float = 10.0,
) -> DataFrame:
    """Where each traffic jam began, how long it lasted and how many sensors it reached.

    Slow spells belong together if they overlap or follow within ``max_gap``, at one sensor or
    at two at most ``max_distance_km`` apart.  Spells at one place are joined first, then those
    of an area so small that all its places are near each other.  Only what is left is linked
    across areas, so links grow with the spells and not with their pairs.  Sensors without a
    position only join their own spells.
    """
    known = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    alone = F.to_json(F.struct(*KEY))
    straight_km = 2 * EARTH_RADIUS_KM * math.sin(min(max_distance_km / EARTH_RADIUS_KM, math.pi) / 2)
    area = cell_of(max(0.999 * straight_km / math.sqrt(3), LEAST_KM))
    placed = episodes.join(positions.select(*KEY, "latitude", "longitude"), KEY, "left").withColumns({
        "site": F.when(known, F.concat_ws(" ", "latitude", "longitude")).otherwise(alone),
        "area": F.when(known, F.concat_ws(" ", area["x"], area["y"], area["z"])).otherwise(alone),
    })
    placed = number_runs(placed, ["site"], max_gap).withColumnRenamed("run", "spell")
    placed = cut_lineage(number_runs(placed, ["area"], max_gap).withColumn("node", F.struct("area", "run")).drop("area", "run"))
    spells = placed.where(known).groupBy("node", "site", "spell", "latitude", "longitude").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    labels = label_components(placed.select("node").distinct(), near_spells(spells, max_gap, max_distance_km))
    incident = placed.join(labels, "node").groupBy("label").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.min(F.struct("start", *KEY)).alias("_first"),
        F.count_distinct(F.struct(*KEY)).alias("sensors"), F.count("*").alias("episodes"),
        F.sum("slow_minutes").alias("slow_minutes"), F.min("lowest_speed").alias("lowest_speed"),
    )
    return incident.select("start", "end", *[F.col(f"_first.{k}") for k in KEY], "sensors", "episodes", "slow_minutes", "lowest_speed")
