"""Reports computed directly on the transaction feed.

These answer operational questions (when and where machines are down, how
use varies over the week, what faults occur) without the star's surrogate
keys.  Each is one or two grouped aggregates with partial aggregation before
the shuffle; windows only run over already-aggregated rows, whose number is
bounded by machines times hours, never by transactions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.atm.schema import ADDRESS, INACTIVE, WITHDRAWAL
from starmart.atm.sql_helpers import INACTIVE_COUNTS, hour_ts, pct, valid_date
from starmart.atm.sql_helpers import month_name as sql_month_name
from starmart.atm.sql_helpers import month_number as sql_month_number
from starmart.atm.star import STAR_TABLES_SQL
from starmart.functions import (
    date_from_parts,
    month_name,
    month_number,
    percent,
    timestamp_from_parts,
)
from starmart.operators.aggregates import grouping_id_of, matches, rate_by
from starmart.operators.graph import connected_components, group_edges
from starmart.operators.ordering import asc, desc, sort_rows, top_per_group
from starmart.operators.sketches import approx_distinct, approx_quantiles, frequent_items
from starmart.session import cut_lineage

def is_inactive() -> Column:
    """Rows whose status is exactly 'Inactive' (a NULL status is not inactive)."""
    return F.col("atm_status") == F.lit(INACTIVE)


def is_withdrawal() -> Column:
    """Rows whose service is exactly 'Withdrawal'."""
    return F.col("service") == F.lit(WITHDRAWAL)


def _withdrawn() -> F.Column:
    """Sum of withdrawal amounts, NULL amounts ignored, 0 when there are none."""
    return F.coalesce(F.sum(F.when(is_withdrawal(), F.col("transaction_amount"))), F.lit(0)).cast("long")


def inactive_rate_by_month_chronological(feed: DataFrame) -> DataFrame:
    """Inactive share per year and calendar month in time order; month names in any case merge."""
    mn = month_number("month")
    complete = F.col("year").isNotNull() & mn.isNotNull()
    keyed = feed.select(
        F.when(complete, F.col("year")).alias("year"),
        F.when(complete, mn).alias("month_number"),
        "atm_status",
    )
    rates = rate_by(keyed, ["year", "month_number"], is_inactive())
    return sort_rows(
        rates.select(
            "year",
            "month_number",
            month_name("month_number").alias("month_name"),
            "total_transaction_count",
            "inactive_count",
            "inactive_count_percent",
        ),
        ["year", "month_number"],
    )


def inactive_rate_by_hour_of_day(feed: DataFrame) -> DataFrame:
    """Inactive share for each stored hour, NULL being one group."""
    return sort_rows(rate_by(feed, ["hour"], is_inactive()), ["hour"])


def inactive_rate_by_weekday(feed: DataFrame) -> DataFrame:
    """Inactive share for each stored weekday name."""
    return rate_by(feed, ["weekday"], is_inactive())


def _inactive_rate_with_machines(feed: DataFrame, key: str) -> DataFrame:
    """Inactive share and number of distinct machines per value of ``key``, highest share first.

    Rows are counted per key and machine first, then per key, so the distinct
    machine count needs no expanded copy of the feed and the second step sees
    one row per machine.  A NULL key is one group; NULL machines count as rows
    but not as machines.
    """
    per_machine = feed.groupBy(key, "atm_id").agg(
        F.count(F.lit(1)).alias("__n"),
        F.sum(matches(is_inactive())).alias("__inactive"),
    )
    counted = per_machine.groupBy(key).agg(
        F.count("atm_id").alias("machine_count"),
        F.sum("__n").cast("long").alias("total_transaction_count"),
        F.sum("__inactive").cast("long").alias("inactive_count"),
    )
    rated = counted.withColumn(
        "inactive_count_percent", percent("inactive_count", "total_transaction_count")
    )
    return sort_rows(rated, [desc("inactive_count_percent"), asc(key)])


def inactive_rate_by_manufacturer(feed: DataFrame) -> DataFrame:
    """Inactive share and number of distinct machines per maker."""
    return _inactive_rate_with_machines(feed, "atm_manufacturer")


def inactive_rate_by_location(feed: DataFrame) -> DataFrame:
    """Inactive share and number of distinct machines per place name, the least available places first."""
    return _inactive_rate_with_machines(feed, "atm_location")


def transactions_by_weekday_and_hour(feed: DataFrame) -> DataFrame:
    """Transactions, withdrawals and amount withdrawn for each weekday and hour."""
    return feed.groupBy("weekday", "hour").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.count_if(is_withdrawal()).cast("long").alias("withdrawal_count"),
        _withdrawn().alias("withdrawal_amount"),
    )


def withdrawal_totals_by_currency_month(feed: DataFrame) -> DataFrame:
    """Monthly withdrawal count and amount per currency, currencies kept apart."""
    return (
        feed.where(is_withdrawal())
        .groupBy("currency", "year", month_number("month").alias("month_number"))
        .agg(
            F.count(F.lit(1)).alias("withdrawal_count"),
            F.coalesce(F.sum("transaction_amount"), F.lit(0)).cast("long").alias("withdrawal_amount"),
        )
    )


def fault_code_frequency_by_manufacturer(repaired: DataFrame) -> DataFrame:
    """How often each message code occurs per maker, its share, and its most common text.

    One grouping-sets pass yields both the per-maker totals and the counts per
    maker, code and text.
    """
    columns = ["atm_manufacturer", "message_code", "message_text"]
    sets = [["atm_manufacturer"], columns]
    grouped = repaired.groupingSets(sets, *columns).agg(
        F.grouping_id().alias("__set"), F.count(F.lit(1)).alias("__n")
    )
    makers = grouped.where(F.col("__set") == grouping_id_of(columns, sets[0])).select(
        F.col("atm_manufacturer").alias("__maker"), F.col("__n").alias("maker_transaction_count")
    )
    texts = grouped.where(
        (F.col("__set") == grouping_id_of(columns, sets[1])) & F.col("message_code").isNotNull()
    )
    pairs = texts.groupBy("atm_manufacturer", "message_code").agg(
        F.sum("__n").cast("long").alias("code_count"),
        F.min_by(
            "message_text",
            F.when(F.col("message_text").isNotNull(), F.struct((-F.col("__n")).alias("n"), "message_text")),
        ).alias("message_text"),
    )
    joined = pairs.join(makers, pairs["atm_manufacturer"].eqNullSafe(makers["__maker"]), "left")
    return joined.select(
        "atm_manufacturer",
        "message_code",
        "message_text",
        "code_count",
        "maker_transaction_count",
        percent("code_count", "maker_transaction_count").alias("code_percent"),
    )


def top_inactive_atms_per_location(feed: DataFrame) -> DataFrame:
    """For each place name, the machine or machines with most inactive transactions there."""
    counts = feed.groupBy("atm_location", "atm_id").agg(
        F.sum(matches(is_inactive())).cast("long").alias("inactive_count"),
        F.count(F.lit(1)).alias("total_transaction_count"),
    )
    return top_per_group(counts, ["atm_location"], [F.col("inactive_count").desc()])


def ambiguous_location_names(feed: DataFrame) -> DataFrame:
    """Place names shared by two or more distinct addresses."""
    address = ADDRESS[1:]
    columns = ["atm_location", *address, "atm_id"]
    sets = [["atm_location", *address], ["atm_location", "atm_id"]]
    named = feed.where(F.col("atm_location").isNotNull())
    grouped = named.groupingSets(sets, *columns).agg(
        F.grouping_id().alias("__set"), F.count(F.lit(1)).alias("__n")
    )
    by_address = (
        grouped.where(F.col("__set") == grouping_id_of(columns, sets[0]))
        .groupBy("atm_location")
        .agg(F.count(F.lit(1)).alias("address_count"), F.sum("__n").cast("long").alias("row_count"))
    )
    machines = (
        grouped.where(
            (F.col("__set") == grouping_id_of(columns, sets[1])) & F.col("atm_id").isNotNull()
        )
        .groupBy(F.col("atm_location").alias("__loc"))
        .agg(F.count(F.lit(1)).alias("machine_count"))
    )
    found = by_address.where(F.col("address_count") >= 2)
    joined = found.join(machines, found["atm_location"] == machines["__loc"], "left")
    return joined.select(
        "atm_location",
        "address_count",
        F.coalesce("machine_count", F.lit(0)).cast("long").alias("machine_count"),
        "row_count",
    )


def atms_at_two_addresses(feed: DataFrame) -> DataFrame:
    """Machines seen at two or more addresses, with first and last use of each address."""
    ts = timestamp_from_parts("year", "month", "day", "hour")
    per_address = (
        feed.where(F.col("atm_id").isNotNull())
        .groupBy("atm_id", *ADDRESS)
        .agg(
            F.min(ts).alias("first_seen"),
            F.max(ts).alias("last_seen"),
            F.count(F.lit(1)).alias("row_count"),
        )
    )
    addresses = F.count(F.lit(1)).over(Window.partitionBy("atm_id"))
    return (
        per_address.withColumn("__addresses", addresses)
        .where(F.col("__addresses") >= 2)
        .drop("__addresses")
    )


def inactive_rate_by_cloud_cover_band(repaired: DataFrame) -> DataFrame:
    """Inactive share per ten-percent band of cloud cover (NULL cover is one band)."""
    banded = repaired.select(
        (F.floor(F.col("clouds_all") / 10) * 10).cast("int").alias("cloud_band"), "atm_status"
    )
    return rate_by(banded, ["cloud_band"], is_inactive())


def inactive_rate_by_weather_and_month(repaired: DataFrame) -> DataFrame:
    """Inactive share per weather class and calendar month."""
    keyed = repaired.select("weather_main", month_number("month").alias("month_number"), "atm_status")
    return rate_by(keyed, ["weather_main", "month_number"], is_inactive())


def busiest_hour_per_atm(feed: DataFrame) -> DataFrame:
    """For each machine, the hour or hours of the day with most transactions."""
    counts = (
        feed.where(F.col("atm_id").isNotNull() & F.col("hour").isNotNull())
        .groupBy("atm_id", "hour")
        .agg(F.count(F.lit(1)).alias("transaction_count"))
    )
    return top_per_group(counts, ["atm_id"], [F.col("transaction_count").desc()])


def daily_atm_summary(feed: DataFrame) -> DataFrame:
    """Transactions, inactive transactions and amount withdrawn per machine and day."""
    dated = feed.withColumn("txn_date", date_from_parts("year", "month", "day")).where(
        F.col("txn_date").isNotNull()
    )
    return dated.groupBy("atm_id", "txn_date").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum(matches(is_inactive())).cast("long").alias("inactive_count"),
        _withdrawn().alias("withdrawal_amount"),
    )


def weekly_active_machines(feed: DataFrame) -> DataFrame:
    """Machines in use, machines ever inactive, and transactions for each Monday-based week."""
    dated = feed.withColumn("__d", date_from_parts("year", "month", "day")).where(
        F.col("__d").isNotNull()
    )
    weekly = dated.select(
        F.date_trunc("week", F.col("__d")).cast("date").alias("week_start"), "atm_id", "atm_status"
    )
    per_machine = weekly.groupBy("week_start", "atm_id").agg(
        F.count(F.lit(1)).alias("__n"), F.max(matches(is_inactive())).alias("__inactive")
    )
    return per_machine.groupBy("week_start").agg(
        F.count("atm_id").alias("active_machines"),
        F.count(F.when(F.col("atm_id").isNotNull() & (F.col("__inactive") == 1), F.lit(1)))
        .alias("machines_with_inactive"),
        F.sum("__n").cast("long").alias("transaction_count"),
    )


def monthly_withdrawal_change_by_atm(feed: DataFrame) -> DataFrame:
    """Month-over-month change in amount withdrawn at each machine."""
    mn = month_number("month")
    monthly = (
        feed.where(is_withdrawal() & F.col("atm_id").isNotNull() & F.col("year").isNotNull() & mn.isNotNull())
        .groupBy("atm_id", "year", mn.alias("month_number"))
        .agg(F.coalesce(F.sum("transaction_amount"), F.lit(0)).cast("long").alias("withdrawal_amount"))
        .withColumn("__m", F.col("year") * 12 + F.col("month_number") - 1)
    )
    w = Window.partitionBy("atm_id").orderBy("__m")
    prev_m, prev_amount = F.lag("__m").over(w), F.lag("withdrawal_amount").over(w)
    with_prev = monthly.withColumn(
        "previous_amount", F.when(prev_m == F.col("__m") - 1, prev_amount)
    )
    return with_prev.select(
        "atm_id",
        "year",
        "month_number",
        "withdrawal_amount",
        "previous_amount",
        (F.col("withdrawal_amount") - F.col("previous_amount")).alias("amount_change"),
    )


# Reference SQL (DuckDB dialect) for the feed-level reports.

_VALID_DATE = valid_date()

INACTIVE_RATE_BY_MONTH_CHRONOLOGICAL_SQL = f"""
WITH k AS (
  SELECT CASE WHEN year IS NOT NULL AND {sql_month_number()} IS NOT NULL THEN year END AS year,
         CASE WHEN year IS NOT NULL THEN {sql_month_number()} END AS month_number, atm_status
  FROM atm_feed)
SELECT year, month_number, {sql_month_name("month_number")} AS month_name, {INACTIVE_COUNTS},
       {pct("CAST(COUNT(*) FILTER (WHERE atm_status = 'Inactive') AS BIGINT)", "COUNT(*)")}
         AS inactive_count_percent
FROM k GROUP BY year, month_number
ORDER BY year NULLS LAST, month_number NULLS LAST
"""

INACTIVE_RATE_BY_HOUR_OF_DAY_SQL = f"""
SELECT hour, {INACTIVE_COUNTS},
       {pct("COUNT(*) FILTER (WHERE atm_status = 'Inactive')", "COUNT(*)")} AS inactive_count_percent
FROM atm_feed GROUP BY hour ORDER BY hour NULLS LAST
"""

INACTIVE_RATE_BY_WEEKDAY_SQL = f"""
SELECT weekday, {INACTIVE_COUNTS},
       {pct("COUNT(*) FILTER (WHERE atm_status = 'Inactive')", "COUNT(*)")} AS inactive_count_percent
FROM atm_feed GROUP BY weekday
"""

INACTIVE_RATE_BY_MANUFACTURER_SQL = f"""
SELECT atm_manufacturer, COUNT(DISTINCT atm_id) AS machine_count, {INACTIVE_COUNTS},
       {pct("COUNT(*) FILTER (WHERE atm_status = 'Inactive')", "COUNT(*)")} AS inactive_count_percent
FROM atm_feed GROUP BY atm_manufacturer
"""

INACTIVE_RATE_BY_LOCATION_SQL = f"""
SELECT atm_location, COUNT(DISTINCT atm_id) AS machine_count, {INACTIVE_COUNTS},
       {pct("COUNT(*) FILTER (WHERE atm_status = 'Inactive')", "COUNT(*)")} AS inactive_count_percent
FROM atm_feed GROUP BY atm_location
"""

TRANSACTIONS_BY_WEEKDAY_AND_HOUR_SQL = """
SELECT weekday, hour, COUNT(*) AS transaction_count,
       CAST(COUNT(*) FILTER (WHERE service = 'Withdrawal') AS BIGINT) AS withdrawal_count,
       CAST(COALESCE(SUM(transaction_amount) FILTER (WHERE service = 'Withdrawal'), 0) AS BIGINT)
         AS withdrawal_amount
FROM atm_feed GROUP BY weekday, hour
"""

WITHDRAWAL_TOTALS_BY_CURRENCY_MONTH_SQL = f"""
SELECT currency, year, {sql_month_number()} AS month_number, COUNT(*) AS withdrawal_count,
       CAST(COALESCE(SUM(transaction_amount), 0) AS BIGINT) AS withdrawal_amount
FROM atm_feed WHERE service = 'Withdrawal' GROUP BY ALL
"""

FAULT_CODE_FREQUENCY_BY_MANUFACTURER_SQL = STAR_TABLES_SQL + f"""
, t AS (SELECT atm_manufacturer, message_code, message_text, COUNT(*) AS n FROM repaired
        WHERE message_code IS NOT NULL GROUP BY ALL),
p AS (SELECT atm_manufacturer, message_code, CAST(SUM(n) AS BIGINT) AS code_count,
             arg_min(message_text, (-n, message_text)) FILTER (WHERE message_text IS NOT NULL) AS message_text
      FROM t GROUP BY ALL),
m AS (SELECT atm_manufacturer, COUNT(*) AS maker_transaction_count FROM repaired GROUP BY ALL)
SELECT p.atm_manufacturer, p.message_code, p.message_text, p.code_count, m.maker_transaction_count,
       {pct("p.code_count", "m.maker_transaction_count")} AS code_percent
FROM p LEFT JOIN m ON p.atm_manufacturer IS NOT DISTINCT FROM m.atm_manufacturer
"""

TOP_INACTIVE_ATMS_PER_LOCATION_SQL = """
SELECT atm_location, atm_id, inactive_count, total_transaction_count FROM (
  SELECT atm_location, atm_id,
         CAST(COUNT(*) FILTER (WHERE atm_status = 'Inactive') AS BIGINT) AS inactive_count,
         COUNT(*) AS total_transaction_count,
         rank() OVER (PARTITION BY atm_location
                      ORDER BY COUNT(*) FILTER (WHERE atm_status = 'Inactive') DESC) AS r
  FROM atm_feed GROUP BY atm_location, atm_id)
WHERE r = 1
"""

AMBIGUOUS_LOCATION_NAMES_SQL = """
WITH a AS (SELECT atm_location, COUNT(*) AS address_count, CAST(SUM(n) AS BIGINT) AS row_count
           FROM (SELECT atm_location, atm_streetname, atm_street_number, atm_zipcode, atm_lat, atm_lon,
                        COUNT(*) AS n
                 FROM atm_feed WHERE atm_location IS NOT NULL GROUP BY ALL)
           GROUP BY atm_location),
m AS (SELECT atm_location, COUNT(DISTINCT atm_id) AS machine_count FROM atm_feed
      WHERE atm_location IS NOT NULL GROUP BY atm_location)
SELECT a.atm_location, a.address_count, COALESCE(m.machine_count, 0) AS machine_count, a.row_count
FROM a LEFT JOIN m USING (atm_location) WHERE a.address_count >= 2
"""

ATMS_AT_TWO_ADDRESSES_SQL = f"""
WITH p AS (SELECT atm_id, atm_location, atm_streetname, atm_street_number, atm_zipcode, atm_lat, atm_lon,
                  MIN({hour_ts()}) AS first_seen, MAX({hour_ts()}) AS last_seen, COUNT(*) AS row_count
           FROM atm_feed WHERE atm_id IS NOT NULL GROUP BY ALL)
SELECT * FROM p WHERE atm_id IN (SELECT atm_id FROM p GROUP BY atm_id HAVING COUNT(*) >= 2)
"""

INACTIVE_RATE_BY_CLOUD_COVER_BAND_SQL = STAR_TABLES_SQL + f"""
SELECT CAST(floor(clouds_all / 10) * 10 AS INTEGER) AS cloud_band, {INACTIVE_COUNTS},
       {pct("COUNT(*) FILTER (WHERE atm_status = 'Inactive')", "COUNT(*)")} AS inactive_count_percent
FROM repaired GROUP BY 1
"""

INACTIVE_RATE_BY_WEATHER_AND_MONTH_SQL = STAR_TABLES_SQL + f"""
SELECT weather_main, {sql_month_number()} AS month_number, {INACTIVE_COUNTS},
       {pct("COUNT(*) FILTER (WHERE atm_status = 'Inactive')", "COUNT(*)")} AS inactive_count_percent
FROM repaired GROUP BY 1, 2
"""

BUSIEST_HOUR_PER_ATM_SQL = """
SELECT atm_id, hour, transaction_count FROM (
  SELECT atm_id, hour, COUNT(*) AS transaction_count,
         rank() OVER (PARTITION BY atm_id ORDER BY COUNT(*) DESC) AS r
  FROM atm_feed WHERE atm_id IS NOT NULL AND hour IS NOT NULL GROUP BY atm_id, hour)
WHERE r = 1
"""

DAILY_ATM_SUMMARY_SQL = f"""
SELECT atm_id, {_VALID_DATE} AS txn_date, COUNT(*) AS transaction_count,
       CAST(COUNT(*) FILTER (WHERE atm_status = 'Inactive') AS BIGINT) AS inactive_count,
       CAST(COALESCE(SUM(transaction_amount) FILTER (WHERE service = 'Withdrawal'), 0) AS BIGINT)
         AS withdrawal_amount
FROM atm_feed WHERE {_VALID_DATE} IS NOT NULL GROUP BY 1, 2
"""

WEEKLY_ACTIVE_MACHINES_SQL = f"""
WITH d AS (SELECT CAST(date_trunc('week', {_VALID_DATE}) AS DATE) AS week_start, atm_id, atm_status
           FROM atm_feed WHERE {_VALID_DATE} IS NOT NULL)
SELECT week_start, COUNT(DISTINCT atm_id) AS active_machines,
       COUNT(DISTINCT atm_id) FILTER (WHERE atm_status = 'Inactive') AS machines_with_inactive,
       COUNT(*) AS transaction_count
FROM d GROUP BY week_start
"""

MONTHLY_WITHDRAWAL_CHANGE_BY_ATM_SQL = f"""
WITH m AS (SELECT atm_id, year, {sql_month_number()} AS month_number,
                  CAST(COALESCE(SUM(transaction_amount), 0) AS BIGINT) AS withdrawal_amount
           FROM atm_feed
           WHERE service = 'Withdrawal' AND atm_id IS NOT NULL AND year IS NOT NULL
             AND {sql_month_number()} IS NOT NULL
           GROUP BY ALL)
SELECT a.atm_id, a.year, a.month_number, a.withdrawal_amount, b.withdrawal_amount AS previous_amount,
       a.withdrawal_amount - b.withdrawal_amount AS amount_change
FROM m a LEFT JOIN m b ON a.atm_id = b.atm_id
  AND b.year * 12 + b.month_number = a.year * 12 + a.month_number - 1
"""


def machine_hours(feed: DataFrame) -> DataFrame:
    """Rows with a machine and a valid transaction hour, the hour as ``ts``."""
    return feed.withColumn("ts", timestamp_from_parts("year", "month", "day", "hour")).where(
        F.col("atm_id").isNotNull() & F.col("ts").isNotNull()
    )


def atm_outage_runs(feed: DataFrame) -> DataFrame:
    """Maximal runs of consecutive down hours per machine.

    An hour is down when all of the machine's rows in it are inactive.  Runs
    are taken over the machine's hours with transactions, so silent hours
    neither break nor extend a run.  The window runs over per-hour aggregates,
    at most one row per machine and hour.
    """
    hours = machine_hours(feed).groupBy("atm_id", "ts").agg(
        F.count(F.lit(1)).alias("__n"), F.min(matches(is_inactive())).alias("__down")
    )
    w = Window.partitionBy("atm_id").orderBy("ts")
    wd = Window.partitionBy("atm_id", "__down").orderBy("ts")
    islands = hours.withColumn("__run", F.row_number().over(w) - F.row_number().over(wd))
    return (
        islands.where(F.col("__down") == 1)
        .groupBy("atm_id", "__run")
        .agg(
            F.min("ts").alias("outage_start"),
            F.max("ts").alias("outage_end"),
            F.count(F.lit(1)).alias("down_hours"),
            F.sum("__n").cast("long").alias("transaction_count"),
        )
        .drop("__run")
    )


def atm_idle_gaps(feed: DataFrame) -> DataFrame:
    """Each machine's longest stretch between consecutive hours with transactions."""
    hours = machine_hours(feed).select("atm_id", "ts").distinct()
    w = Window.partitionBy("atm_id").orderBy("ts")
    gaps = hours.select(
        "atm_id",
        F.lag("ts").over(w).alias("gap_start"),
        F.col("ts").alias("gap_end"),
    ).where(F.col("gap_start").isNotNull())
    gaps = gaps.withColumn("gap_hours", F.timestamp_diff("HOUR", "gap_start", "gap_end").cast("long"))
    best = top_per_group(
        gaps, ["atm_id"], [F.col("gap_hours").desc(), F.col("gap_start").asc()]
    )
    return best.select("atm_id", "gap_start", "gap_end", "gap_hours")


def scd2_atm_location_history(feed: DataFrame) -> DataFrame:
    """Dated address versions per machine: a new version wherever the address changes.

    Rows are ordered by hour, then address; repeated (hour, address) rows are
    collapsed first, which keeps every change, so the windows run over at
    most one row per machine, hour and address.
    """
    rows = machine_hours(feed).groupBy("atm_id", "ts", *ADDRESS).agg(
        F.min("atm_manufacturer").alias("atm_manufacturer")
    )
    order = [F.col("ts").asc()] + [F.col(c).asc_nulls_first() for c in ADDRESS]
    w = Window.partitionBy("atm_id").orderBy(*order)
    same = None
    for c in ADDRESS:
        e = F.col(c).eqNullSafe(F.lag(c).over(w))
        same = e if same is None else same & e
    started = rows.withColumn("__new", F.when(same, F.lit(0)).otherwise(F.lit(1)))
    versioned = started.withColumn(
        "version",
        F.sum("__new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("int"),
    )
    versions = versioned.groupBy("atm_id", "version", *ADDRESS).agg(
        F.min("ts").alias("valid_from"),
        F.min_by("atm_manufacturer", "ts").alias("atm_manufacturer"),
    )
    wv = Window.partitionBy("atm_id").orderBy("version")
    nxt = F.lead("valid_from").over(wv)
    return versions.select(
        "atm_id",
        "version",
        "atm_manufacturer",
        *ADDRESS,
        "valid_from",
        nxt.alias("valid_to"),
        nxt.isNull().alias("is_current"),
    )


_HOUR_TS = hour_ts()

ATM_OUTAGE_RUNS_SQL = f"""
WITH h AS (SELECT atm_id, {_HOUR_TS} AS ts, COUNT(*) AS n,
                  bool_and(COALESCE(atm_status = 'Inactive', false)) AS down
           FROM atm_feed WHERE atm_id IS NOT NULL AND {_HOUR_TS} IS NOT NULL GROUP BY 1, 2),
i AS (SELECT *, row_number() OVER (PARTITION BY atm_id ORDER BY ts)
              - row_number() OVER (PARTITION BY atm_id, down ORDER BY ts) AS run FROM h)
SELECT atm_id, MIN(ts) AS outage_start, MAX(ts) AS outage_end, COUNT(*) AS down_hours,
       CAST(SUM(n) AS BIGINT) AS transaction_count
FROM i WHERE down GROUP BY atm_id, run
"""

ATM_IDLE_GAPS_SQL = f"""
WITH h AS (SELECT DISTINCT atm_id, {_HOUR_TS} AS ts FROM atm_feed
           WHERE atm_id IS NOT NULL AND {_HOUR_TS} IS NOT NULL),
g AS (SELECT atm_id, lag(ts) OVER (PARTITION BY atm_id ORDER BY ts) AS gap_start, ts AS gap_end FROM h),
r AS (SELECT atm_id, gap_start, gap_end, CAST(date_diff('hour', gap_start, gap_end) AS BIGINT) AS gap_hours,
             row_number() OVER (PARTITION BY atm_id ORDER BY date_diff('hour', gap_start, gap_end) DESC,
                                gap_start) AS rk
      FROM g WHERE gap_start IS NOT NULL)
SELECT atm_id, gap_start, gap_end, gap_hours FROM r WHERE rk = 1
"""

SCD2_ATM_LOCATION_HISTORY_SQL = f"""
WITH r AS (SELECT atm_id, {_HOUR_TS} AS ts, atm_location, atm_streetname, atm_street_number, atm_zipcode,
                  atm_lat, atm_lon, MIN(atm_manufacturer) AS atm_manufacturer
           FROM atm_feed WHERE atm_id IS NOT NULL AND {_HOUR_TS} IS NOT NULL GROUP BY ALL),
c AS (SELECT *, CASE WHEN
        atm_location IS NOT DISTINCT FROM lag(atm_location) OVER w AND
        atm_streetname IS NOT DISTINCT FROM lag(atm_streetname) OVER w AND
        atm_street_number IS NOT DISTINCT FROM lag(atm_street_number) OVER w AND
        atm_zipcode IS NOT DISTINCT FROM lag(atm_zipcode) OVER w AND
        atm_lat IS NOT DISTINCT FROM lag(atm_lat) OVER w AND
        atm_lon IS NOT DISTINCT FROM lag(atm_lon) OVER w AND
        lag(ts) OVER w IS NOT NULL THEN 0 ELSE 1 END AS new_version
      FROM r
      WINDOW w AS (PARTITION BY atm_id ORDER BY ts, atm_location NULLS FIRST, atm_streetname NULLS FIRST,
                   atm_street_number NULLS FIRST, atm_zipcode NULLS FIRST, atm_lat NULLS FIRST,
                   atm_lon NULLS FIRST)),
v AS (SELECT *, CAST(SUM(new_version) OVER (PARTITION BY atm_id ORDER BY ts, atm_location NULLS FIRST,
                   atm_streetname NULLS FIRST, atm_street_number NULLS FIRST, atm_zipcode NULLS FIRST,
                   atm_lat NULLS FIRST, atm_lon NULLS FIRST ROWS UNBOUNDED PRECEDING) AS INTEGER) AS version
      FROM c),
g AS (SELECT atm_id, version, atm_location, atm_streetname, atm_street_number, atm_zipcode, atm_lat, atm_lon,
             MIN(ts) AS valid_from, arg_min_null(atm_manufacturer, ts) AS atm_manufacturer
      FROM v GROUP BY ALL)
SELECT atm_id, version, atm_manufacturer, atm_location, atm_streetname, atm_street_number, atm_zipcode,
       atm_lat, atm_lon, valid_from, lead(valid_from) OVER (PARTITION BY atm_id ORDER BY version) AS valid_to,
       lead(valid_from) OVER (PARTITION BY atm_id ORDER BY version) IS NULL AS is_current
FROM g
"""


def location_history_changes_per_month(feed: DataFrame) -> DataFrame:
    """Address changes per calendar month, from the dated address history.

    Every version after a machine's first is one change, dated by the month
    of its ``valid_from``.  ``machines_moved`` counts the machines with at
    least one change that month and ``address_changes`` the changes.  Months
    without a change have no row.  The count of distinct machines is planned
    as a group-by on month and machine first, so no month gathers raw rows.
    """
    changes = scd2_atm_location_history(feed).where(F.col("version") > 1)
    return changes.groupBy(
        F.year("valid_from").alias("year"), F.month("valid_from").alias("month_number")
    ).agg(
        F.countDistinct("atm_id").alias("machines_moved"),
        F.count(F.lit(1)).alias("address_changes"),
    )


LOCATION_HISTORY_CHANGES_PER_MONTH_SQL = f"""
SELECT CAST(year(valid_from) AS INTEGER) AS year, CAST(month(valid_from) AS INTEGER) AS month_number,
       COUNT(DISTINCT atm_id) AS machines_moved, COUNT(*) AS address_changes
FROM ({SCD2_ATM_LOCATION_HISTORY_SQL}) history
WHERE version > 1
GROUP BY 1, 2
"""

def approx_distinct_atms_per_location_month(feed: DataFrame) -> DataFrame:
    """Estimated distinct machines per place name and calendar month, from mergeable sketches."""
    return feed.groupBy("atm_location", month_number("month").alias("month_number")).agg(
        approx_distinct("atm_id").alias("distinct_machines")
    )


def approx_amount_percentiles_by_service(feed: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile of amounts per service, with exact counts."""
    q = approx_quantiles("transaction_amount", [0.5, 0.9, 0.99])
    rows = feed.where(F.col("transaction_amount").isNotNull()).groupBy("service").agg(
        F.count(F.lit(1)).alias("n"), q.alias("__q")
    )
    return rows.select(
        "service", "n", *[F.get("__q", i).cast("int").alias(n) for i, n in enumerate(["p50", "p90", "p99"])]
    )


def approx_busiest_atms(feed: DataFrame, share: float = 0.01, tolerance: float = 0.001) -> DataFrame:
    """Machines carrying at least ``share`` of all rows, with counts within ``tolerance`` of N.

    One pass builds per-task frequent-item summaries sized so that estimates
    undercount by at most half of ``tolerance`` * N; a machine is listed when
    its estimate reaches ``share`` minus that bound.
    """
    capacity = int(2 / tolerance)
    merged = cut_lineage(frequent_items(feed, "atm_id", capacity))
    total = merged.where(F.col("atm_id").isNull()).agg(F.sum("estimated_count")).first()[0] or 0
    bound = total / (capacity + 1)
    return merged.where(
        F.col("atm_id").isNotNull() & (F.col("estimated_count") >= share * total - bound)
    ).select("atm_id", F.col("estimated_count").cast("double").alias("estimated_count"))


def site_clusters_by_moved_atms(dim_location: DataFrame, dim_atm: DataFrame) -> DataFrame:
    """Clusters of locations linked by machines that stood at several of them.

    Two locations are linked when the machine dimension has rows with the
    same machine number at both; clusters are the connected components.
    """
    members = dim_atm.where(F.col("atm_location_id").isNotNull()).select(
        "atm_number", "atm_location_id"
    )
    edges = group_edges(members, "atm_number", "atm_location_id")
    components = connected_components(dim_location, edges, vertex="location_id")
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return components.join(sizes, "component").select(
        "location_id", F.col("component").cast("int").alias("cluster_id"), "cluster_size"
    )


SITE_CLUSTERS_BY_MOVED_ATMS_SQL = STAR_TABLES_SQL + """
, links AS (SELECT DISTINCT a.atm_location_id AS src, r.root AS dst
            FROM dim_atm a JOIN (SELECT atm_number, MIN(atm_location_id) AS root FROM dim_atm
                                 WHERE atm_location_id IS NOT NULL GROUP BY atm_number) r
              ON a.atm_number = r.atm_number
            WHERE a.atm_location_id IS NOT NULL),
edges AS (SELECT src, dst FROM links UNION SELECT dst, src FROM links),
reach AS (SELECT * FROM (WITH RECURSIVE walk(node, root) AS (
            SELECT location_id, location_id FROM dim_location
            UNION SELECT e.dst, w.root FROM walk w JOIN edges e ON w.node = e.src)
          SELECT node, MIN(root) AS cluster_id FROM walk GROUP BY node))
SELECT node AS location_id, CAST(cluster_id AS INTEGER) AS cluster_id,
       COUNT(*) OVER (PARTITION BY cluster_id) AS cluster_size
FROM reach
"""


def repeated_fault_codes(repaired: DataFrame) -> DataFrame:
    """Per machine and day, fault codes that occurred two or more times, the usual run-up to an outage.

    Rows need a machine, a fault code and a valid date; ``first_hour`` and
    ``last_hour`` are the earliest and latest valid transaction hours of the
    code that day (NULL when no hour is valid).
    """
    rows = repaired.withColumn("fault_date", date_from_parts("year", "month", "day")).where(
        F.col("atm_id").isNotNull() & F.col("message_code").isNotNull() & F.col("fault_date").isNotNull()
    )
    ts = timestamp_from_parts("year", "month", "day", "hour")
    return (
        rows.groupBy("atm_id", "fault_date", "message_code")
        .agg(
            F.count(F.lit(1)).alias("occurrences"),
            F.min(ts).alias("first_hour"),
            F.max(ts).alias("last_hour"),
        )
        .where(F.col("occurrences") >= 2)
    )


REPEATED_FAULT_CODES_SQL = STAR_TABLES_SQL + f"""
SELECT atm_id, {_VALID_DATE} AS fault_date, message_code, COUNT(*) AS occurrences,
       MIN({_HOUR_TS}) AS first_hour, MAX({_HOUR_TS}) AS last_hour
FROM repaired
WHERE atm_id IS NOT NULL AND message_code IS NOT NULL AND {_VALID_DATE} IS NOT NULL
GROUP BY 1, 2, 3 HAVING COUNT(*) >= 2
"""
