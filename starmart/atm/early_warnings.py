"""Fault codes that announce an outage."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.atm.analytics import machine_hours
from starmart.atm.schema import INACTIVE
from starmart.atm.sql_helpers import hour_ts
from starmart.operators.asof import last_before
from starmart.session import store

# How long before an hour its sequence of faults may begin.
WITHIN_HOURS = 168

# Sequences before fewer outages than this are not reported.
LEAST_PERCENT = 1

CODES = ["first_code", "second_code", "third_code"]

# Running numbers of a machine's outages and working hours: up to an hour, up to the next
# hour with the same code, and up to ``WITHIN_HOURS`` after the hour.
NUMBERS = ["outages", "working"]
NEXT = [f"next_{n}" for n in NUMBERS]
IN_A_WEEK = [f"{n}_in_a_week" for n in NUMBERS]


def hours_with_faults(feed: DataFrame) -> DataFrame:
    """Per machine and hour (counted from 1970) its fault codes, with running numbers of outages and working hours."""
    hour = F.datediff(F.col("ts").cast("date"), F.lit("1970-01-01").cast("date")) * 24 + F.hour("ts")
    inactive = F.coalesce(F.col("atm_status") == INACTIVE, F.lit(False))
    hours = machine_hours(feed).groupBy("atm_id", hour.alias("hour")).agg(
        F.bool_and(inactive).alias("down"), F.collect_set("message_code").alias("codes")
    )
    in_order = Window.partitionBy("atm_id").orderBy("hour")
    begins = F.col("down") & ~F.coalesce(F.lag("down").over(in_order), F.lit(False))

    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    in_a_week = in_order.rangeBetween(Window.unboundedPreceding, WITHIN_HOURS)
    counts = [F.count_if("begins"), F.count_if(~F.col("down"))]
    return hours.withColumn("begins", begins).select(
        "atm_id", "hour", "codes", "begins", "down",
        *(count.over(so_far).alias(n) for count, n in zip(counts, NUMBERS)),
        *(count.over(in_a_week).alias(n) for count, n in zip(counts, IN_A_WEEK)),
    )


def support(found: DataFrame, codes: list[str], least: float) -> DataFrame:
    """``outages`` and ``working`` hours that each sequence precedes, for those before ``least`` outages.

    A row of ``found`` holds from the hour after its last fault until the same code
    comes again or its first fault is too old.  These stretches never overlap, so what
    lies in them is a difference of running numbers, and the lesser number belongs to
    the earlier end.  A row whose first fault was too old from the start adds nothing.
    """
    within = lambda n: F.greatest(F.least(f"next_{n}", f"{n}_in_a_week") - F.col(n), F.lit(0))
    sums = [F.sum(within(n)).alias(n) for n in NUMBERS]
    return found.groupBy(*codes).agg(*sums).where(F.col("outages") >= least)


def fault_sequences_before_outages(feed: DataFrame) -> DataFrame:
    """Sequences of two or three fault codes in the week before outages, and how often they precede working hours.

    The faults of a sequence lie in different hours, one after the other.  Of all
    ways to find a sequence before an hour, the one with the latest faults begins
    last, so only the last earlier occurrence of each code matters: an as-of lookup
    for two codes, and two such lookups chained for three.  Three codes are only
    tried where both pairs of neighbours are frequent enough themselves.  All steps
    run over machine hours, so a machine with very many transactions costs no more
    than its hours.
    """
    hours = store(hours_with_faults(feed), "fault-hours")
    outages, working = hours.agg(F.count_if("begins"), F.count_if(~F.col("down"))).first()
    least = max(outages * LEAST_PERCENT / 100, 1)

    faulty = hours.where(F.size("codes") > 0)
    faults = faulty.select("atm_id", "hour", *NUMBERS, *IN_A_WEEK, F.explode("codes").alias("code"))
    same_code = Window.partitionBy("atm_id", "code").orderBy("hour")
    again = [F.lead(n).over(same_code).alias(after) for n, after in zip(NUMBERS, NEXT)]
    last = faults.select("atm_id", "hour", *NUMBERS, F.col("code").alias("second_code"), *again)
    asked = faulty.select("atm_id", (F.col("hour") - 1).alias("hour")).join(faults.select("atm_id", "code").distinct(), "atm_id")
    known = faults.select("atm_id", "code", "hour", F.struct(F.col("hour").alias("start"), *IN_A_WEEK).alias("first"))
    earlier = last_before(known, asked, ["atm_id", "code"], "hour", "first").select(
        "atm_id", F.col("code").alias("first_code"), (F.col("hour") + 1).alias("hour"), "first.*"
    )
    recent = F.col("hour") - F.col("start") < WITHIN_HOURS
    pairs = store(earlier.where(recent).join(last, ["atm_id", "hour"]), "fault-pairs")
    two = store(support(pairs, CODES[:2], least), "frequent-pairs")

    frequent = pairs.join(two.select(*CODES[:2]), CODES[:2], "left_semi")
    ending = frequent.select(
        "atm_id", F.col("first_code").alias("second_code"), F.col("second_code").alias("third_code"),
        F.col("start").alias("middle"), *NUMBERS, *NEXT,
    )
    opening = frequent.select("atm_id", "first_code", "second_code", F.col("hour").alias("middle"), *IN_A_WEEK)
    three = support(opening.join(ending, ["atm_id", "second_code", "middle"]), CODES, least)

    both = reduce(DataFrame.unionByName, [two.withColumn("third_code", F.lit(None).cast("string")), three])
    return both.select(
        *CODES, F.col("outages").alias("outage_count"),
        (F.col("outages") * 100.0 / max(outages, 1)).alias("outage_percent"),
        (F.col("working") * 100.0 / max(working, 1)).alias("working_percent"),
    )


# Reference SQL (DuckDB dialect): every hour with all faults of the week before it.

FAULT_SEQUENCES_BEFORE_OUTAGES_SQL = f"""
WITH r AS (SELECT atm_id, {hour_ts()} AS ts, atm_status, message_code AS code FROM atm_feed),
h AS (SELECT atm_id, ts, bool_and(COALESCE(atm_status = 'Inactive', false)) AS down
      FROM r WHERE atm_id IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2),
t AS (SELECT *, down AND NOT COALESCE(lag(down) OVER (PARTITION BY atm_id ORDER BY ts), false) AS begins FROM h),
c AS (SELECT DISTINCT atm_id, ts, code FROM r WHERE atm_id IS NOT NULL AND ts IS NOT NULL AND code IS NOT NULL),
two AS (SELECT t.atm_id, t.ts, begins, a.code AS first_code, b.code AS second_code, b.ts AS second_ts
        FROM t JOIN c a ON a.atm_id = t.atm_id AND a.ts >= t.ts - INTERVAL {WITHIN_HOURS} HOUR AND a.ts < t.ts
        JOIN c b ON b.atm_id = t.atm_id AND b.ts > a.ts AND b.ts < t.ts WHERE begins OR NOT down),
s AS (SELECT DISTINCT atm_id, ts, begins, first_code, second_code, NULL AS third_code FROM two
      UNION ALL
      SELECT DISTINCT two.atm_id, two.ts, begins, first_code, second_code, c.code
      FROM two JOIN c ON c.atm_id = two.atm_id AND c.ts > second_ts AND c.ts < two.ts),
n AS (SELECT COUNT(*) FILTER (WHERE begins) AS outages, COUNT(*) FILTER (WHERE NOT down) AS working FROM t)
SELECT first_code, second_code, third_code, COUNT(*) FILTER (WHERE begins) AS outage_count,
       100.0::DOUBLE * COUNT(*) FILTER (WHERE begins) / ANY_VALUE(outages) AS outage_percent,
       COALESCE(100.0::DOUBLE * COUNT(*) FILTER (WHERE NOT begins) / NULLIF(ANY_VALUE(working), 0), 0) AS working_percent
FROM s, n GROUP BY 1, 2, 3 HAVING COUNT(*) FILTER (WHERE begins) * 100 >= {LEAST_PERCENT} * ANY_VALUE(outages)
   AND COUNT(*) FILTER (WHERE begins) > 0
"""
