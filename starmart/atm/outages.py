"""What an outage meant for customers: how far the next working machine was."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.atm.analytics import ATM_OUTAGE_RUNS_SQL, atm_outage_runs, machine_hours
from starmart.atm.schema import ACTIVE, INACTIVE
from starmart.atm.sql_helpers import hour_ts
from starmart.operators.asof import last_before
from starmart.operators.places import cube, cubes_around, great_circle_km, half_chord, on_globe
from starmart.session import store

# How far each round of the search looks, in earth radii (25 km at first), and at how many of the nearest places.
# The last round looks at all places on the globe.
ROUNDS = [(0.004, 12), (0.032, 96), (0.256, 768), (2.048, None)]

OUTAGE = ["atm_id", "outage_start", "outage_end"]


def next_at_work(active: DataFrame) -> DataFrame:
    """Per place and hour with an active machine, that machine and when the next other one works there.

    ``active`` has ``atm_id``, ``lat``, ``lon`` and ``hour``.  ``next`` holds ``who``,
    ``at`` (the hour itself) and ``other_at``, NULL if no other machine works there from
    then on.  So one row answers for every machine when the next one but itself works.
    """
    hours = active.groupBy("lat", "lon", "hour").agg(F.min("atm_id").alias("who"), F.max("atm_id").alias("last"))
    backwards = Window.partitionBy("lat", "lon").orderBy(F.desc("hour"))
    later = F.lag(F.struct("who", "last", "hour")).over(backwards)
    changes = F.when(F.col("who") != F.col("last"), F.col("hour")).when(
        (F.col("later.who") != F.col("who")) | (F.col("later.last") != F.col("who")), F.col("later.hour")
    )
    other_at = F.last("changes", ignorenulls=True).over(backwards.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (
        hours.withColumn("later", later)
        .withColumn("changes", changes)
        .select("lat", "lon", "hour", F.struct("who", F.col("hour").alias("at"), other_at.alias("other_at")).alias("next"))
    )


def nearest_places(asked: DataFrame, places: DataFrame, reach: float, most: int | None) -> DataFrame:
    """For each ``lat`` and ``lon`` of ``asked``, the ``most`` nearest of ``places`` within ``reach``.

    They come as ``other_lat`` and ``other_lon``, with half the straight line between as ``apart``.
    """
    here, there = (F.col("lat"), F.col("lon")), (F.col("other_lat"), F.col("other_lon"))
    x, y, z = cube(*there, reach)
    others = places.select(F.col("lat").alias("other_lat"), F.col("lon").alias("other_lon")).withColumn(
        "cube", F.struct(x.alias("x"), y.alias("y"), z.alias("z"))
    )
    near = asked.withColumn("cube", F.explode(cubes_around(*here, reach))).join(others.hint("merge"), "cube").drop("cube")
    near = near.withColumn("apart", half_chord(*here, *there))
    if most is None:
        return near
    nearest = Window.partitionBy("lat", "lon").orderBy("apart")
    return (
        near.where(2 * F.col("apart") <= reach * (1 - 1e-9))
        .withColumn("place", F.row_number().over(nearest))
        .where(F.col("place") <= most)
        .drop("place")
    )


def nearest_working_atm_in_outage(feed: DataFrame) -> DataFrame:
    """For every outage, how far its machine was from the nearest other one that worked meanwhile.

    Places are compared, not machines, and each only with the nearest ones.  Those
    include all that are nearer than the farthest of them, so an outage's place is settled once
    any has a machine at work; the few others go on with more places, at last with all.

    Whether a place had a working machine during an outage follows from its next active
    hour after the start, an as-of lookup that costs the same for long outages.
    NULL means that either side has no place.

    Outages are many and take little room in files, from which Spark judges whether a
    table is small enough to send to every task.  Their joins are therefore merges.
    """
    outages = store(atm_outage_runs(feed).select(*OUTAGE), "outages")
    on_map = machine_hours(feed).where(on_globe(F.col("atm_lat"), F.col("atm_lon")))

    def seen(status: str) -> DataFrame:
        """Where and when machines had rows of this status, as ``atm_id``, ``hour``, ``lat`` and ``lon``."""
        place = [F.col("ts").alias("hour"), F.col("atm_lat").alias("lat"), F.col("atm_lon").alias("lon")]
        return on_map.where(F.col("atm_status") == status).select("atm_id", *place)

    # An outage has inactive rows only, and a machine's outages don't overlap: an hour with such
    # rows can only belong to the last outage that began before it.
    began = outages.select("atm_id", F.col("outage_start").alias("hour"), F.struct("outage_start", "outage_end").alias("outage"))
    still_open = (
        last_before(began, seen(INACTIVE).distinct(), ["atm_id"], "hour", "outage")
        .where(F.col("hour") <= F.col("outage.outage_end"))
        .select("atm_id", "outage.*", "lat", "lon")
        .distinct()
    )
    # Counted backwards, the last hour not after a moment is the next one from it on.
    backwards = lambda hour: -F.unix_seconds(F.col(hour).cast("timestamp"))
    known = store(
        next_at_work(seen(ACTIVE)).select(
            F.col("lat").alias("other_lat"), F.col("lon").alias("other_lon"), backwards("hour").alias("from"), "next"
        ),
        "working-hours",
    )
    places = store(known.select(F.col("other_lat").alias("lat"), F.col("other_lon").alias("lon")).distinct(), "working-places")
    works_at = F.when(F.col("next.who") != F.col("atm_id"), F.col("next.at")).otherwise(F.col("next.other_at"))

    settled: list[DataFrame] = []
    for reach, most in ROUNDS:
        still_open = store(still_open, "open-outages")
        if still_open.isEmpty():
            break
        near = nearest_places(still_open.select("lat", "lon").distinct(), places, reach, most)
        pairs = still_open.join(near.hint("merge"), ["lat", "lon"]).withColumn("from", backwards("outage_start"))
        found = (
            last_before(known, pairs, ["other_lat", "other_lon"], "from", "next")
            .where(works_at <= F.col("outage_end"))
            .groupBy(*OUTAGE, "lat", "lon")
            .agg(F.min("apart").alias("apart"))
        )
        settled.append(store(found, "settled-outages"))
        still_open = still_open.join(settled[-1].hint("merge"), [*OUTAGE, "lat", "lon"], "left_anti")
    if not settled:
        return outages.select(*OUTAGE, F.lit(None).cast("double").alias("nearest_working_km"))
    nearest = reduce(DataFrame.unionByName, settled).groupBy(*OUTAGE).agg(great_circle_km(F.min("apart")).alias("nearest_working_km"))
    return outages.join(nearest.hint("merge"), OUTAGE, "left").select(*OUTAGE, "nearest_working_km")


# Reference SQL (DuckDB dialect): every outage with every place of every machine that worked meanwhile.

NEAREST_WORKING_ATM_IN_OUTAGE_SQL = f"""
WITH o AS ({ATM_OUTAGE_RUNS_SQL}),
p AS (SELECT DISTINCT atm_id, {hour_ts()} AS ts, atm_lat AS lat, atm_lon AS lon, COALESCE(atm_status = 'Active', false) AS active
      FROM atm_feed WHERE atm_id IS NOT NULL AND atm_lat BETWEEN -90 AND 90 AND atm_lon BETWEEN -180 AND 180),
mine AS (SELECT DISTINCT o.atm_id, outage_start, outage_end, lat, lon
         FROM o JOIN p ON p.atm_id = o.atm_id AND ts BETWEEN outage_start AND outage_end),
d AS (SELECT m.atm_id, outage_start, MIN(12742 * asin(least(1, sqrt(
               pow(sin(radians(p.lat - m.lat) / 2), 2)
               + cos(radians(m.lat)) * cos(radians(p.lat)) * pow(sin(radians(p.lon - m.lon) / 2), 2))))) AS km
      FROM mine m JOIN p ON p.active AND p.atm_id <> m.atm_id AND ts BETWEEN outage_start AND outage_end GROUP BY 1, 2)
SELECT o.atm_id, o.outage_start, o.outage_end, km AS nearest_working_km
FROM o LEFT JOIN d ON d.atm_id = o.atm_id AND d.outage_start = o.outage_start
"""
