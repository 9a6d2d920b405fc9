"""Cash planning: how long each machine's cash lasts, and whether refills came at the right time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.atm.schema import WITHDRAWAL
from starmart.atm.sql_helpers import hour_ts
from starmart.functions import timestamp_from_parts
from starmart.operators.asof import last_before

# Days before the planning date that the weekday forecast averages: eight of each weekday.
FORECAST_WEEKS = 8


def cash_out_risk_by_atm(
    feed: DataFrame, refills: DataFrame, cassettes: DataFrame, as_of: dt.date = dt.date(2017, 12, 31)
) -> DataFrame:
    """Cash left in each refilled machine at the end of ``as_of``, and the days it will last.

    The latest refill sets the cash to the amount loaded or, if that was not
    noted, to what the machine's cassettes hold.  Withdrawals since then come
    off.  A coming day is expected to cost the machine's mean over the same
    weekday of the last eight weeks.  ``days_left`` is NULL when the cash is
    unknown or will not run out.
    """
    today = F.lit(as_of.isoformat()).cast("date")
    last = (
        refills.where(F.col("atm_id").isNotNull() & (F.to_date("refilled_at") <= today))
        .groupBy("atm_id")
        .agg(F.max(F.struct("refilled_at", "refill_id", "amount_loaded")).alias("r"))
    )
    capacity = cassettes.groupBy("atm_id").agg(F.sum("capacity").alias("capacity"))
    cash = last.join(capacity, "atm_id", "left").select(
        "atm_id",
        F.col("r.refilled_at").cast("timestamp_ntz").alias("last_refill_at"),
        F.coalesce(F.col("r.amount_loaded").cast("long"), "capacity").alias("cash"),
    )
    # One row per machine and hour, however many transactions a machine has.
    hourly = hourly_withdrawals(feed).where(F.to_date("hour") <= today)
    ago = F.date_diff(today, F.to_date("hour"))
    # The n-th coming day falls on the weekday of every seventh day before it.
    week = [
        F.coalesce(F.sum(F.when((ago < 7 * FORECAST_WEEKS) & ((ago + n) % 7 == 0), F.col("amount"))), F.lit(0))
        for n in range(1, 8)
    ]
    spent = F.coalesce(F.sum(F.when(F.col("hour") >= F.col("last_refill_at"), F.col("amount"))), F.lit(0))
    left = cash.join(hourly, "atm_id", "left").groupBy("atm_id", "last_refill_at", "cash").agg(
        spent.alias("spent"), F.array(*week).alias("week")
    )
    # Sums over eight weeks are compared with eight times the cash, so no mean is rounded.
    total = F.aggregate("week", F.lit(0).cast("long"), lambda a, b: a + b)
    ran_up = F.transform(
        F.sequence(F.lit(1), F.lit(7)),
        lambda n: F.aggregate(F.slice("week", 1, n), F.lit(0).cast("long"), lambda a, b: a + b),
    )
    need = F.col("cash_left") * FORECAST_WEEKS
    whole_weeks = F.expr("(need - 1) div total")
    return (
        left.withColumn("cash_left", F.when(F.col("cash").isNotNull(), F.greatest(F.col("cash") - F.col("spent"), F.lit(0))))
        .select("atm_id", "last_refill_at", F.col("cash_left").cast("long"), need.alias("need"),
                total.alias("total"), ran_up.alias("ran_up"))
        .withColumn("rest", F.when(F.col("total") > 0, F.col("need") - whole_weeks * F.col("total")))
        .select(
            "atm_id",
            "last_refill_at",
            "cash_left",
            F.when(F.col("cash_left") == 0, F.lit(0))
            .when(F.col("total") > 0, whole_weeks * 7 + 1 + F.size(F.filter("ran_up", lambda s: s < F.col("rest"))))
            .cast("long")
            .alias("days_left"),
        )
    )


def hourly_withdrawals(feed: DataFrame) -> DataFrame:
    """``atm_id``, ``hour`` and the ``amount`` withdrawn in it, for hours with withdrawals."""
    return (
        feed.where((F.col("service") == F.lit(WITHDRAWAL)) & (F.col("transaction_amount") > 0))
        .select("atm_id", timestamp_from_parts("year", "month", "day", "hour").alias("hour"), "transaction_amount")
        .where(F.col("atm_id").isNotNull() & F.col("hour").isNotNull())
        .groupBy("atm_id", "hour")
        .agg(F.sum("transaction_amount").alias("amount"))
    )


def refill_cycle_review(feed: DataFrame, refills: DataFrame, cassettes: DataFrame) -> DataFrame:
    """What each refill was worth: cash loaded, withdrawn before the next refill, left over, and when it ran out.

    A visit that was entered again counts once, by its last entry.  An unnoted
    amount is what the machine's cassettes hold.  Withdrawals belong to the last
    refill before their hour began.  Everything runs over one row per machine and
    hour, however many transactions a machine has.
    """
    visits = (
        refills.where(F.col("atm_id").isNotNull() & F.col("refilled_at").isNotNull())
        .groupBy("atm_id", F.col("refilled_at").cast("timestamp_ntz").alias("refilled_at"))
        .agg(F.max_by("amount_loaded", "refill_id").cast("long").alias("amount_loaded"))
    )
    capacity = cassettes.groupBy("atm_id").agg(F.sum("capacity").alias("capacity"))
    next_visit = F.lead("refilled_at").over(Window.partitionBy("atm_id").orderBy("refilled_at"))
    cycles = visits.withColumn("next_refill_at", next_visit).join(capacity, "atm_id", "left").select(
        "atm_id", "refilled_at", "next_refill_at", F.coalesce("amount_loaded", "capacity").alias("cash_loaded")
    )
    known = visits.select("atm_id", F.col("refilled_at").alias("hour"), "refilled_at")
    hours = last_before(known, hourly_withdrawals(feed), ["atm_id"], "hour", "refilled_at").where(F.col("refilled_at").isNotNull())
    cycle = ["atm_id", "refilled_at"]
    so_far = F.sum("amount").over(Window.partitionBy(*cycle).orderBy("hour"))
    return (
        cycles.join(hours.withColumn("so_far", so_far), cycle, "left")
        .groupBy(*cycle, "next_refill_at", "cash_loaded")
        .agg(
            F.coalesce(F.sum("amount"), F.lit(0)).cast("long").alias("withdrawn"),
            F.min(F.when(F.col("so_far") >= F.col("cash_loaded"), F.col("hour"))).alias("emptied_at"),
        )
        .select(*cycle, "next_refill_at", "cash_loaded", "withdrawn", (F.col("cash_loaded") - F.col("withdrawn")).alias("cash_left"), "emptied_at")
    )


def refill_frequency_by_atm(feed: DataFrame, refills: DataFrame, cassettes: DataFrame, year: int = 2017) -> DataFrame:
    """Refills that each machine had in ``year`` against those that its withdrawals called for.

    The year is replayed date by date: when a machine's cash won't cover a date's
    withdrawals, it is filled to its capacity that morning, as many times as the
    date takes.  A machine has at most 366 dates, so one row holds them all.
    """
    days = (
        hourly_withdrawals(feed).where(F.year("hour") == year)
        .groupBy("atm_id", F.to_date("hour").alias("day"))
        .agg(F.sum("amount").alias("amount"))
        .groupBy("atm_id")
        .agg(F.array_sort(F.collect_list(F.struct("day", "amount"))).alias("days"), F.sum("amount").alias("withdrawal_amount"))
    )
    capacity = cassettes.groupBy("atm_id").agg(F.sum("capacity").alias("capacity")).where("capacity > 0")
    done = refills.where(F.year("refilled_at") == year).groupBy("atm_id").agg(F.count_distinct("refilled_at").alias("refills_done"))

    def next_day(state: Column, day: Column) -> Column:
        short = F.greatest(day["amount"] - state["cash"], F.lit(0).cast("long"))
        fills = F.when(short > 0, F.call_function("div", day["amount"] - 1, F.col("capacity")) + 1).otherwise(F.lit(0).cast("long"))
        cash = F.when(short > 0, fills * F.col("capacity")).otherwise(state["cash"]) - day["amount"]
        return F.struct(cash.alias("cash"), (state["fills"] + fills).alias("fills"))

    nothing = F.lit(0).cast("long")
    replayed = F.aggregate("days", F.struct(nothing.alias("cash"), nothing.alias("fills")), next_day)["fills"]
    return days.join(capacity, "atm_id", "left").join(done, "atm_id", "left").select(
        "atm_id", "capacity", "withdrawal_amount",
        F.coalesce("refills_done", nothing).alias("refills_done"),
        F.when(F.col("capacity").isNotNull(), replayed).alias("refills_needed"),
    )


# Reference SQL (DuckDB dialect): each coming day is added up in turn, for as long as any cash can last.

CASH_OUT_RISK_BY_ATM_SQL = f"""
WITH refill AS (
  SELECT * FROM atm_refills WHERE atm_id IS NOT NULL AND refilled_at < TIMESTAMP '2018-01-01'
  QUALIFY row_number() OVER (PARTITION BY atm_id ORDER BY refilled_at DESC, refill_id DESC) = 1),
w AS (
  SELECT atm_id, {hour_ts()} AS ts, transaction_amount AS amount FROM atm_feed
  WHERE service = 'Withdrawal' AND transaction_amount > 0),
cash AS (
  SELECT r.atm_id, r.refilled_at AS last_refill_at,
         COALESCE(r.amount_loaded, (SELECT SUM(capacity) FROM atm_cassettes c WHERE c.atm_id = r.atm_id)) AS loaded,
         (SELECT COALESCE(SUM(amount), 0) FROM w
          WHERE w.atm_id = r.atm_id AND ts >= r.refilled_at AND ts < TIMESTAMP '2018-01-01') AS spent
  FROM refill r),
cash_left AS (
  SELECT atm_id, last_refill_at, CASE WHEN loaded IS NOT NULL THEN CAST(greatest(loaded - spent, 0) AS BIGINT) END AS cash_left
  FROM cash),
weekday AS (
  SELECT atm_id, dayofweek(ts) AS wd, SUM(amount) AS amount FROM w
  WHERE ts >= TIMESTAMP '2017-11-06' AND ts < TIMESTAMP '2018-01-01' GROUP BY ALL),
ahead AS (
  SELECT atm_id, n, SUM(amount) OVER (PARTITION BY atm_id ORDER BY n) AS needed
  FROM range(1, 20000) d(n) JOIN weekday ON wd = dayofweek(DATE '2017-12-31' + CAST(n AS INTEGER)))
SELECT c.atm_id, c.last_refill_at, c.cash_left,
       CASE WHEN c.cash_left = 0 THEN 0
            ELSE (SELECT MIN(n) FROM ahead a WHERE a.atm_id = c.atm_id AND a.needed >= 8 * c.cash_left) END AS days_left
FROM cash_left c
"""

_WITHDRAWALS = f"""
w AS (SELECT atm_id, {hour_ts()} AS ts, transaction_amount AS amount FROM atm_feed
      WHERE service = 'Withdrawal' AND transaction_amount > 0 AND atm_id IS NOT NULL AND {hour_ts()} IS NOT NULL),
c AS (SELECT atm_id, SUM(capacity) AS capacity FROM atm_cassettes GROUP BY 1)"""

REFILL_CYCLE_REVIEW_SQL = f"""
WITH {_WITHDRAWALS},
v AS (SELECT atm_id, refilled_at, amount_loaded FROM atm_refills WHERE atm_id IS NOT NULL AND refilled_at IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY atm_id, refilled_at ORDER BY refill_id DESC) = 1),
r AS (SELECT v.atm_id, refilled_at, lead(refilled_at) OVER (PARTITION BY v.atm_id ORDER BY refilled_at) AS next_refill_at,
             CAST(COALESCE(amount_loaded, capacity) AS BIGINT) AS cash_loaded
      FROM v LEFT JOIN c ON v.atm_id = c.atm_id),
h AS (SELECT r.atm_id, r.refilled_at, w.ts, SUM(SUM(amount)) OVER (PARTITION BY r.atm_id, r.refilled_at ORDER BY w.ts) AS so_far
      FROM r JOIN w ON w.atm_id = r.atm_id AND w.ts >= r.refilled_at AND (r.next_refill_at IS NULL OR w.ts < r.next_refill_at)
      GROUP BY 1, 2, 3)
SELECT r.atm_id, r.refilled_at, next_refill_at, cash_loaded, CAST(COALESCE(MAX(so_far), 0) AS BIGINT) AS withdrawn,
       CAST(cash_loaded - COALESCE(MAX(so_far), 0) AS BIGINT) AS cash_left, MIN(ts) FILTER (WHERE so_far >= cash_loaded) AS emptied_at
FROM r LEFT JOIN h ON h.atm_id = r.atm_id AND h.refilled_at = r.refilled_at
GROUP BY r.atm_id, r.refilled_at, next_refill_at, cash_loaded
"""

REFILL_FREQUENCY_BY_ATM_SQL = f"""
WITH RECURSIVE {_WITHDRAWALS},
d AS (SELECT atm_id, CAST(SUM(amount) AS BIGINT) AS amount, row_number() OVER (PARTITION BY atm_id ORDER BY CAST(ts AS DATE)) AS n
      FROM w WHERE year(ts) = 2017 GROUP BY atm_id, CAST(ts AS DATE)),
k AS (SELECT atm_id, CAST(capacity AS BIGINT) AS capacity FROM c WHERE capacity > 0),
s AS (SELECT atm_id, CAST(0 AS BIGINT) AS n, CAST(0 AS BIGINT) AS cash, CAST(0 AS BIGINT) AS fills FROM k
      UNION ALL
      SELECT s.atm_id, d.n, CASE WHEN cash < amount THEN ((amount - 1) // capacity + 1) * capacity ELSE cash END - amount,
             fills + CASE WHEN cash < amount THEN (amount - 1) // capacity + 1 ELSE 0 END
      FROM s JOIN d ON d.atm_id = s.atm_id AND d.n = s.n + 1 JOIN k ON k.atm_id = s.atm_id)
SELECT d.atm_id, ANY_VALUE(capacity) AS capacity, CAST(SUM(amount) AS BIGINT) AS withdrawal_amount,
       (SELECT COUNT(DISTINCT refilled_at) FROM atm_refills r WHERE r.atm_id = d.atm_id AND year(refilled_at) = 2017) AS refills_done,
       (SELECT MAX(fills) FROM s WHERE s.atm_id = d.atm_id) AS refills_needed
FROM d LEFT JOIN k ON k.atm_id = d.atm_id GROUP BY d.atm_id
"""
