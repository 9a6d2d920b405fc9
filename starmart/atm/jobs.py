"""Runnable jobs over a folder of cash-machine tables.

Every function here takes a session and the folder holding the Parquet
tables (``atm_feed``, ``feed_lines``, ``wh_location``, ``wh_atm``,
``wh_card_type``) and returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

from collections import OrderedDict

from pyspark.sql import DataFrame, SparkSession

from starmart.atm import analytics, cash, checks, early_warnings, landing, models, outages, publish, refresh, reports, upserts, weather
from starmart.atm.schema import DIM_DATE, FACT_ATM_TRANS
from starmart.atm.star import AtmStar, build_star, materialize, repair_feed
from starmart.atm.tables import SOURCE_POSITION, read_feed, read_lines, read_table, table_path, table_version
from starmart.operators.ordering import preview
from starmart.session import scratch_path

DEFAULT_LOCATION = reports.DEFAULT_LOCATION


# Stars built in this process, reused by later jobs of the same application.
_STARS: OrderedDict[tuple, AtmStar] = OrderedDict()
_KEEP = 4


def atm_star(spark: SparkSession, root: str) -> AtmStar:
    """The star built from the folder's feed; dimensions are numbered when it is built.

    Within one Spark application the star of an unchanged feed is built once,
    written to the shared folder, and reused by later jobs.
    """
    path = table_path(root, "atm_feed")
    key = (spark.sparkContext.applicationId, path, table_version(spark, path))
    star = _STARS.get(key)
    if star is None:
        built = build_star(read_feed(spark, root, with_position=True), tiebreak=SOURCE_POSITION)
        star = materialize(built, scratch_path(spark, "star-build"))
        _STARS[key] = star
        while len(_STARS) > _KEEP:
            _STARS.popitem(last=False)
    _STARS.move_to_end(key)
    return star


def build_dim_location(spark: SparkSession, root: str) -> DataFrame:
    """The dim_location table of the star built from the feed."""
    return atm_star(spark, root).dim_location


def build_dim_atm(spark: SparkSession, root: str) -> DataFrame:
    """The dim_atm table of the star built from the feed."""
    return atm_star(spark, root).dim_atm


def build_dim_date(spark: SparkSession, root: str) -> DataFrame:
    """The dim_date table of the star built from the feed."""
    return atm_star(spark, root).dim_date


def build_dim_card_type(spark: SparkSession, root: str) -> DataFrame:
    """The dim_card_type table of the star built from the feed."""
    return atm_star(spark, root).dim_card_type


def build_fact_atm_trans(spark: SparkSession, root: str) -> DataFrame:
    """The fact_atm_trans table of the star built from the feed."""
    return atm_star(spark, root).fact_atm_trans


def years_covered(spark: SparkSession, root: str) -> DataFrame:
    """Distinct years of the date dimension, a NULL year included."""
    return reports.years_covered(atm_star(spark, root))


def top_inactive_atms(spark: SparkSession, root: str) -> DataFrame:
    """The ``k`` machine-location pairs with most inactive transactions, labelled afterwards."""
    return reports.top_inactive_atms(atm_star(spark, root))


def top_inactive_atms_by_label(spark: SparkSession, root: str) -> DataFrame:
    """As :func:`top_inactive_atms`, but grouped by machine number, maker and place name."""
    return reports.top_inactive_atms_by_label(atm_star(spark, root))


def inactive_rate_by_weather(spark: SparkSession, root: str) -> DataFrame:
    """Inactive share per weather class; a NULL class is one group."""
    return reports.inactive_rate_by_weather(atm_star(spark, root))


def busiest_atms(spark: SparkSession, root: str) -> DataFrame:
    """The ``k`` machine-location pairs with most transactions, no year filter."""
    return reports.busiest_atms(atm_star(spark, root))


def inactive_rate_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Inactive share per stored year and month name, sorted by month name then year."""
    return reports.inactive_rate_by_month(atm_star(spark, root))


def top_withdrawal_atms(spark: SparkSession, root: str) -> DataFrame:
    """The ``k`` pairs with the highest withdrawn amount, currencies added as numbers."""
    return reports.top_withdrawal_atms(atm_star(spark, root))


def inactive_rate_by_card_type(spark: SparkSession, root: str) -> DataFrame:
    """Inactive share per card type key, labelled after aggregating."""
    return reports.inactive_rate_by_card_type(atm_star(spark, root))


def weekend_split_by_atm(spark: SparkSession, root: str) -> DataFrame:
    """Transactions per machine-location pair on weekdays and weekends."""
    return reports.weekend_split_by_atm(atm_star(spark, root))


def busiest_weekday_at_location(spark: SparkSession, root: str) -> DataFrame:
    """For each machine at the named place, its busiest weekday or weekdays."""
    return reports.busiest_weekday_at_location(atm_star(spark, root), DEFAULT_LOCATION)


def _feed(spark: SparkSession, root: str) -> DataFrame:
    return read_feed(spark, root)


def _repaired(spark: SparkSession, root: str) -> DataFrame:
    return repair_feed(read_feed(spark, root))


def inactive_rate_by_month_chronological(spark: SparkSession, root: str) -> DataFrame:
    """Inactive share per year and calendar month in time order; month names in any case merge."""
    return analytics.inactive_rate_by_month_chronological(_feed(spark, root))


def inactive_rate_by_hour_of_day(spark: SparkSession, root: str) -> DataFrame:
    """Inactive share for each stored hour, NULL being one group."""
    return analytics.inactive_rate_by_hour_of_day(_feed(spark, root))


def inactive_rate_by_weekday(spark: SparkSession, root: str) -> DataFrame:
    """Inactive share for each stored weekday name."""
    return analytics.inactive_rate_by_weekday(_feed(spark, root))


def inactive_rate_by_manufacturer(spark: SparkSession, root: str) -> DataFrame:
    """Inactive share and number of distinct machines per maker."""
    return analytics.inactive_rate_by_manufacturer(_feed(spark, root))


def inactive_rate_by_location(spark: SparkSession, root: str) -> DataFrame:
    """Inactive share and number of distinct machines per place name, the least available places first."""
    return analytics.inactive_rate_by_location(_feed(spark, root))


def transactions_by_weekday_and_hour(spark: SparkSession, root: str) -> DataFrame:
    """Transactions, withdrawals and amount withdrawn for each weekday and hour."""
    return analytics.transactions_by_weekday_and_hour(_feed(spark, root))


def withdrawal_totals_by_currency_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly withdrawal count and amount per currency, currencies kept apart."""
    return analytics.withdrawal_totals_by_currency_month(_feed(spark, root))


def fault_code_frequency_by_manufacturer(spark: SparkSession, root: str) -> DataFrame:
    """How often each message code occurs per maker, its share, and its most common text."""
    return analytics.fault_code_frequency_by_manufacturer(_repaired(spark, root))


def top_inactive_atms_per_location(spark: SparkSession, root: str) -> DataFrame:
    """For each place name, the machine or machines with most inactive transactions there."""
    return analytics.top_inactive_atms_per_location(_feed(spark, root))


def ambiguous_location_names(spark: SparkSession, root: str) -> DataFrame:
    """Place names shared by two or more distinct addresses."""
    return analytics.ambiguous_location_names(_feed(spark, root))


def atms_at_two_addresses(spark: SparkSession, root: str) -> DataFrame:
    """Machines seen at two or more addresses, with first and last use of each address."""
    return analytics.atms_at_two_addresses(_feed(spark, root))


def inactive_rate_by_cloud_cover_band(spark: SparkSession, root: str) -> DataFrame:
    """Inactive share per ten-percent band of cloud cover (NULL cover is one band)."""
    return analytics.inactive_rate_by_cloud_cover_band(_repaired(spark, root))


def inactive_rate_by_weather_and_month(spark: SparkSession, root: str) -> DataFrame:
    """Inactive share per weather class and calendar month."""
    return analytics.inactive_rate_by_weather_and_month(_repaired(spark, root))


def busiest_hour_per_atm(spark: SparkSession, root: str) -> DataFrame:
    """For each machine, the hour or hours of the day with most transactions."""
    return analytics.busiest_hour_per_atm(_feed(spark, root))


def daily_atm_summary(spark: SparkSession, root: str) -> DataFrame:
    """Transactions, inactive transactions and amount withdrawn per machine and day."""
    return analytics.daily_atm_summary(_feed(spark, root))


def weekly_active_machines(spark: SparkSession, root: str) -> DataFrame:
    """Machines in use, machines ever inactive, and transactions for each Monday-based week."""
    return analytics.weekly_active_machines(_feed(spark, root))


def monthly_withdrawal_change_by_atm(spark: SparkSession, root: str) -> DataFrame:
    """Month-over-month change in amount withdrawn at each machine."""
    return analytics.monthly_withdrawal_change_by_atm(_feed(spark, root))


def find_shifted_rows(spark: SparkSession, root: str) -> DataFrame:
    """Feed rows whose trailing fields were swallowed by message_text, with their token count."""
    return checks.find_shifted_rows(_feed(spark, root))


def repair_shifted_rows(spark: SparkSession, root: str) -> DataFrame:
    """The feed with column-shifted rows repaired."""
    return _repaired(spark, root)


def feed_null_counts(spark: SparkSession, root: str) -> DataFrame:
    """NULLs per feed column before and after the repair, from one pass over the feed."""
    return checks.feed_null_counts(_feed(spark, root))


def feed_value_domains(spark: SparkSession, root: str) -> DataFrame:
    """Distinct values and their row counts for the categorical columns after repair."""
    return checks.feed_value_domains(_repaired(spark, root))


def check_primary_keys(spark: SparkSession, root: str) -> DataFrame:
    """Duplicate and NULL primary keys of the loaded dimension tables."""
    return checks.check_primary_keys(
        read_table(spark, root, "wh_location"),
        read_table(spark, root, "wh_atm"),
        read_table(spark, root, "wh_card_type"),
    )


def check_star_keys(spark: SparkSession, root: str) -> DataFrame:
    """Duplicate and NULL primary keys of the star built from the feed, ``trans_id`` included; none are expected."""
    return checks.check_star_keys(atm_star(spark, root).tables())


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    """Orphan and NULL machine-to-location keys of the loaded tables."""
    return checks.check_foreign_keys(
        read_table(spark, root, "wh_atm"), read_table(spark, root, "wh_location")
    )


def star_key_coverage(spark: SparkSession, root: str) -> DataFrame:
    """NULL and orphan foreign keys of the built star, the fact's four checked in one pass."""
    return checks.star_key_coverage(atm_star(spark, root))


def stage_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the feed, the repaired feed, each dimension and the fact."""
    return checks.stage_row_counts(_feed(spark, root), atm_star(spark, root))


def conform_violations(spark: SparkSession, root: str) -> DataFrame:
    """Distinct text values of the star longer than the warehouse declares."""
    return checks.conform_violations(atm_star(spark, root))


def duplicate_transaction_rows(spark: SparkSession, root: str) -> DataFrame:
    """Feed rows identical in all 34 columns that occur more than once, and how often."""
    return checks.duplicate_transaction_rows(_feed(spark, root))


def calendar_consistency_check(spark: SparkSession, root: str) -> DataFrame:
    """Calendar tuples that cannot form a proper transaction hour, with the first reason."""
    return checks.calendar_consistency_check(_feed(spark, root))


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_lines(spark, root)


def ingest_landed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every non-empty landed line as a feed row; unreadable fields become NULL."""
    return landing.ingest_landed_lines(_lines(spark, root))


def quarantine_bad_lines(spark: SparkSession, root: str) -> DataFrame:
    """Split the landed lines into feed rows, quarantined lines and per-file counts; return the quarantine."""
    return landing.split_landed_lines(_lines(spark, root), scratch_path(spark, "landing-split"))["quarantine"]


def landing_file_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per landed file: lines, good and quarantined lines, and good lines that came late."""
    return landing.landing_file_summary(_lines(spark, root))


def land_source_to_text(spark: SparkSession, root: str) -> DataFrame:
    """Land a source table as headerless '|'-separated text and read the folder back."""
    return publish.land_source_to_text(_feed(spark, root), scratch_path(spark, "landed"))


def build_star_schema(spark: SparkSession, root: str) -> DataFrame:
    """Write the star and report each table's row count as read back."""
    return publish.build_star_schema(
        atm_star(spark, root), _feed(spark, root), scratch_path(spark, "star")
    )


def export_star_csv(spark: SparkSession, root: str) -> DataFrame:
    """Export the five tables as CSV folders with a header and count the rows read back."""
    return publish.export_star_csv(spark, atm_star(spark, root), scratch_path(spark, "export"))


def load_warehouse_from_csv(spark: SparkSession, root: str) -> DataFrame:
    """Export the star, create the typed warehouse and load it, parents before children."""
    return publish.load_warehouse_from_csv(
        spark, atm_star(spark, root), scratch_path(spark, "export"), scratch_path(spark, "warehouse")
    )


def drop_warehouse_tables(spark: SparkSession, root: str) -> DataFrame:
    """Store the star in the schema, drop the named tables children first, list what remains."""
    return publish.drop_warehouse_tables(
        spark, atm_star(spark, root), scratch_path(spark, "warehouse")
    )


def preview_fact_rows(spark: SparkSession, root: str) -> DataFrame:
    """Ten rows of the numbered fact table, for a quick look."""
    return preview(atm_star(spark, root).fact_atm_trans, 10)


def rerun_after_stop(spark: SparkSession, root: str) -> DataFrame:
    """Stop a build-and-load run midway, restart it, and report what each run wrote."""
    source = table_version(spark, table_path(root, "atm_feed"))
    return publish.rerun_after_stop(spark, atm_star(spark, root), scratch_path(spark, "rerun"), source)


def atm_report_suite(spark: SparkSession, root: str) -> DataFrame:
    """Run all nine reports on one star, publish each as a table, and count their rows."""
    return publish.atm_report_suite(spark, atm_star(spark, root), scratch_path(spark, "reports"))


def reports_on_loaded_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Store the star, then run and publish all nine reports on the stored tables alone."""
    folders = publish.write_star(atm_star(spark, root), scratch_path(spark, "warehouse"))
    return publish.reports_on_loaded_warehouse(spark, folders, scratch_path(spark, "reports"))


def star_from_landed_text(spark: SparkSession, root: str) -> DataFrame:
    """Carry the landed lines into stored star tables and return the fact with its labels."""
    return refresh.star_from_landed_text(read_lines(spark, root), scratch_path(spark, "text-star"))


def nightly_warehouse_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Load every landed night onto the loaded dimensions; returns what each night changed."""
    target = scratch_path(spark, "warehouse")
    loaded = [read_table(spark, root, name) for name in ("wh_location", "wh_atm", "wh_card_type")]
    refresh.create_loaded_warehouse(*loaded, target)
    return refresh.refresh_warehouse(read_lines(spark, root), target)


def restated_daily_totals(spark: SparkSession, root: str) -> DataFrame:
    """How late lines changed the totals of days that earlier nights had reported already."""
    return refresh.restated_daily_totals(read_lines(spark, root))


def cash_out_risk_by_atm(spark: SparkSession, root: str) -> DataFrame:
    """Days until each machine's cash runs out, seen from the last day of 2017."""
    return cash.cash_out_risk_by_atm(
        _feed(spark, root), read_table(spark, root, "atm_refills"), read_table(spark, root, "atm_cassettes")
    )


def refill_cycle_review(spark: SparkSession, root: str) -> DataFrame:
    """Cash withdrawn between refills, and when the machine ran empty."""
    return cash.refill_cycle_review(
        _feed(spark, root), read_table(spark, root, "atm_refills"), read_table(spark, root, "atm_cassettes")
    )


def refill_frequency_by_atm(spark: SparkSession, root: str) -> DataFrame:
    """Refills each machine had in 2017 against those it needed."""
    return cash.refill_frequency_by_atm(
        _feed(spark, root), read_table(spark, root, "atm_refills"), read_table(spark, root, "atm_cassettes")
    )


def restore_lost_weather(spark: SparkSession, root: str) -> DataFrame:
    """The feed with lost weather restored from messages, earlier readings and usual wordings."""
    return weather.restore_lost_weather(_feed(spark, root))


def _merged_locations(spark: SparkSession, root: str) -> DataFrame:
    return upserts.upsert_location_dimension(read_table(spark, root, "wh_location"), _feed(spark, root))


def upsert_location_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Loaded locations plus unseen feed addresses, written as the new dimension and read back."""
    return publish.replace_table(_merged_locations(spark, root), scratch_path(spark, "dim_location"))


def upsert_atm_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Loaded machines plus unseen (number, maker, location key) triples, written and read back."""
    merged = upserts.upsert_atm_dimension(
        read_table(spark, root, "wh_atm"), _merged_locations(spark, root), _feed(spark, root)
    )
    return publish.replace_table(merged, scratch_path(spark, "dim_atm"))


def upsert_card_type_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Loaded card types plus unseen feed card types, written and read back."""
    merged = upserts.upsert_card_type_dimension(read_table(spark, root, "wh_card_type"), _feed(spark, root))
    return publish.replace_table(merged, scratch_path(spark, "dim_card_type"))


def append_fact_increment(spark: SparkSession, root: str) -> DataFrame:
    """Merge the feed batch into the loaded dimensions and append its fact rows.

    The warehouse holds no fact table yet, so numbering starts after an
    empty loaded fact; the appended rows are written and read back.
    """
    feed = _feed(spark, root)
    locations = publish.replace_table(_merged_locations(spark, root), scratch_path(spark, "dim_location"))
    atms = publish.replace_table(
        upserts.upsert_atm_dimension(read_table(spark, root, "wh_atm"), locations, feed),
        scratch_path(spark, "dim_atm"),
    )
    cards = publish.replace_table(
        upserts.upsert_card_type_dimension(read_table(spark, root, "wh_card_type"), feed),
        scratch_path(spark, "dim_card_type"),
    )
    empty_dates = spark.createDataFrame([], DIM_DATE.schema)
    dates = publish.replace_table(
        upserts.upsert_date_dimension(empty_dates, feed), scratch_path(spark, "dim_date")
    )
    empty_fact = spark.createDataFrame([], FACT_ATM_TRANS.schema)
    increment = upserts.append_fact_increment(empty_fact, feed, locations, atms, dates, cards)
    return publish.replace_table(increment, scratch_path(spark, "fact_atm_trans"))


def atm_outage_runs(spark: SparkSession, root: str) -> DataFrame:
    """Maximal runs of consecutive down hours per machine."""
    return analytics.atm_outage_runs(_feed(spark, root))


def nearest_working_atm_in_outage(spark: SparkSession, root: str) -> DataFrame:
    """For every outage, the distance to the nearest other machine that worked meanwhile."""
    return outages.nearest_working_atm_in_outage(_feed(spark, root))


def fault_sequences_before_outages(spark: SparkSession, root: str) -> DataFrame:
    """Fault codes that came one after the other in the week before outages."""
    return early_warnings.fault_sequences_before_outages(_feed(spark, root))


def atm_idle_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Each machine's longest stretch between consecutive hours with transactions."""
    return analytics.atm_idle_gaps(_feed(spark, root))


def scd2_atm_location_history(spark: SparkSession, root: str) -> DataFrame:
    """Dated address versions per machine: a new version wherever the address changes."""
    return analytics.scd2_atm_location_history(_feed(spark, root))


def location_history_changes_per_month(spark: SparkSession, root: str) -> DataFrame:
    """How many machines changed address each month, and how many changes there were."""
    return analytics.location_history_changes_per_month(_feed(spark, root))

def approx_distinct_atms_per_location_month(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct machines per place name and calendar month, from mergeable sketches."""
    return analytics.approx_distinct_atms_per_location_month(_feed(spark, root))


def approx_amount_percentiles_by_service(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of amounts per service, with exact counts."""
    return analytics.approx_amount_percentiles_by_service(_feed(spark, root))


def approx_busiest_atms(spark: SparkSession, root: str) -> DataFrame:
    """Machines carrying at least ``share`` of all rows, with counts within ``tolerance`` of N."""
    return analytics.approx_busiest_atms(_feed(spark, root))


def site_clusters_by_moved_atms(spark: SparkSession, root: str) -> DataFrame:
    """Clusters of locations linked by machines that stood at several of them."""
    star = atm_star(spark, root)
    return analytics.site_clusters_by_moved_atms(star.dim_location, star.dim_atm)


def predict_inactive_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Train on January to October, score November and December, report the scored AUC."""
    return models.predict_inactive_transactions(_repaired(spark, root))


def forecast_daily_withdrawals(spark: SparkSession, root: str) -> DataFrame:
    """Forecast each machine's daily withdrawals for the days after the feed ends."""
    return models.forecast_daily_withdrawals(_feed(spark, root))


def cluster_atms_by_usage_profile(spark: SparkSession, root: str) -> DataFrame:
    """Group machines with k-means on their weekly usage profile (168 weekday-hour shares)."""
    return models.cluster_atms_by_usage_profile(_feed(spark, root))


def forecast_backtest_by_atm(spark: SparkSession, root: str) -> DataFrame:
    """Score the weekday forecast on the feed's last ``horizon_days`` days, held out."""
    return models.forecast_backtest_by_atm(_feed(spark, root))


def repeated_fault_codes(spark: SparkSession, root: str) -> DataFrame:
    """Per machine and day, fault codes that occurred two or more times, the usual run-up to an outage."""
    return analytics.repeated_fault_codes(_repaired(spark, root))
