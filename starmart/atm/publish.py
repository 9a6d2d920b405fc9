"""Publishing jobs: land the extract, write the star, export, load and tear down the warehouse.

Every writer replaces what it wrote before, so a rerun gives the same
tables.  Paths are arguments; the jobs in :mod:`starmart.atm.jobs` place them
under the session's shared folder.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.atm import checks, reports
from starmart.atm.schema import ATM_MODEL, FEED_SCHEMA
from starmart.atm.star import STAR_TABLES_SQL, AtmStar, stored_star
from starmart.operators.joins import AmbiguousDimensionRow
from starmart.sources import warehouse
from starmart.sources.delimited import read_landed, write_delimited

WAREHOUSE_DATABASE = "atm_model"


def land_source_to_text(source: DataFrame, folder: str) -> DataFrame:
    """Land a source table as headerless '|'-separated text and read the folder back.

    The source is read in parallel splits (a Parquet scan, or
    :func:`starmart.sources.jdbc.read_jdbc` with a split column); the folder's
    earlier contents are replaced.
    """
    write_delimited(source, folder, sep="|", line_sep="\n")
    return read_landed(source.sparkSession, folder, FEED_SCHEMA, sep="|")


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the cluster's file system."""
    p, fs = _hadoop_fs(spark, path)
    return bool(fs.exists(p))


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the Parquet table at ``path``, replacing it, and read it back.

    ``path`` must not be one that ``df`` reads from.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def _table_counts(spark: SparkSession, folders: Mapping[str, str], name: str) -> DataFrame:
    parts = [
        spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(table).alias(name), "row_count"
        )
        for table, path in folders.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def write_star(star: AtmStar, target: str) -> dict[str, str]:
    """Write the five typed star tables under ``target``, replacing earlier ones; returns their folders."""
    folders = {}
    for name, df in star.tables().items():
        folder = f"{target.rstrip('/')}/{name}"
        df.write.mode("overwrite").parquet(folder)
        folders[name] = folder
    return folders


def build_star_schema(star: AtmStar, feed: DataFrame, target: str) -> DataFrame:
    """Write the star and the repair's NULL counts; report each table's row count as read back."""
    folders = write_star(star, target)
    checks.feed_null_counts(feed).write.mode("overwrite").parquet(f"{target.rstrip('/')}/feed_null_counts")
    return _table_counts(feed.sparkSession, folders, "table_name")


def export_star_csv(spark: SparkSession, star: AtmStar, root: str) -> DataFrame:
    """Export the five tables as CSV folders with a header and count the rows read back."""
    folders = warehouse.export_csv(star.tables(), root)
    parts = [
        warehouse.read_csv_export(spark, folders[name], ATM_MODEL.table(name))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name.upper()).alias("folder"), "row_count")
        for name in ATM_MODEL.names
    ]
    return reduce(DataFrame.unionByName, parts)


def load_warehouse_from_csv(
    spark: SparkSession, star: AtmStar, export_root: str, location: str,
    database: str = WAREHOUSE_DATABASE,
) -> DataFrame:
    """Export the star, create the typed warehouse and load it, parents before children.

    A value longer than its declared length stops the job with an error
    naming table and column.
    """
    folders = warehouse.export_csv(star.tables(), export_root)
    warehouse.create_warehouse(spark, ATM_MODEL, database, location)
    warehouse.load_warehouse(spark, ATM_MODEL, folders, database)
    return warehouse.table_counts(spark, database, ATM_MODEL.load_order())


def drop_warehouse_tables(
    spark: SparkSession,
    star: AtmStar,
    location: str,
    names: list[str] | None = None,
    cascade: bool = False,
    database: str = WAREHOUSE_DATABASE,
) -> DataFrame:
    """Store the star in the schema, drop the named tables children first, list what remains."""
    warehouse.write_tables(spark, ATM_MODEL, star.tables(), database, location)
    warehouse.drop_tables(spark, ATM_MODEL, database, names, cascade)
    remaining = [n for n in warehouse.existing_tables(spark, database) if n in ATM_MODEL.names]
    return spark.createDataFrame([(n,) for n in remaining], "table_name string")


class StopRequested(RuntimeError):
    """Raised to stop a build-and-load run after a given number of tables."""


def run_build_and_load(
    spark: SparkSession,
    star: AtmStar,
    target: str,
    run_label: str,
    source_version: str,
    stop_after: int | None = None,
) -> dict[str, str]:
    """Write the star tables in load order, skipping those finished from the same source.

    Every finished table is marked with ``source_version``, which names the
    state of the input (:func:`starmart.atm.tables.table_version`).  After a
    stop, a restart on the same input goes on where the run ended and rewrites
    the table it was writing; on another input it replaces all tables.
    ``stop_after`` stops the run after that many tables.
    """
    root, written = target.rstrip("/"), 0
    folders = {name: f"{root}/{name}" for name in ATM_MODEL.load_order()}
    for name, folder in folders.items():
        mark = f"{root}/_runs/{name}"
        if path_exists(spark, f"{mark}/_SUCCESS") and spark.read.parquet(mark).first().source == source_version:
            continue
        if stop_after is not None and written >= stop_after:
            raise StopRequested(f"stopped before {name}")
        star.tables()[name].write.mode("overwrite").parquet(folder)
        spark.createDataFrame(
            [(name, run_label, source_version)], "table_name string, run string, source string"
        ).write.mode("overwrite").parquet(mark)
        written += 1
    return folders


def rerun_after_stop(
    spark: SparkSession, star: AtmStar, target: str, source_version: str, stop_after: int = 2
) -> DataFrame:
    """Stop a build-and-load run midway, restart it, and report what each run wrote.

    The result has one row per table: its row count and the run that wrote it.
    No table is written twice and none is left half-written.
    """
    try:
        run_build_and_load(spark, star, target, "first", source_version, stop_after=stop_after)
    except StopRequested:
        pass
    folders = run_build_and_load(spark, star, target, "restart", source_version)
    counts = _table_counts(spark, folders, "table_name")
    runs = spark.read.parquet(f"{target.rstrip('/')}/_runs/*")
    return counts.join(runs, "table_name", "left").select("table_name", "row_count", "run")


# The nine business reports, in the order they were asked.
REPORTS: dict[str, Callable[[AtmStar], DataFrame]] = {
    "top_inactive_atms": reports.top_inactive_atms,
    "top_inactive_atms_by_label": reports.top_inactive_atms_by_label,
    "inactive_rate_by_weather": reports.inactive_rate_by_weather,
    "busiest_atms": reports.busiest_atms,
    "inactive_rate_by_month": reports.inactive_rate_by_month,
    "top_withdrawal_atms": reports.top_withdrawal_atms,
    "inactive_rate_by_card_type": reports.inactive_rate_by_card_type,
    "weekend_split_by_atm": reports.weekend_split_by_atm,
    "busiest_weekday_at_location": lambda s: _weekday_report(s),
}


def _weekday_report(star: AtmStar) -> DataFrame:
    """The weekday report for the default place; a name shared by several addresses covers them all.

    Run alone the report refuses an ambiguous name; the scheduled suite keeps
    going and publishes the machines of every matching address instead.
    """
    try:
        return reports.busiest_weekday_at_location(star, reports.DEFAULT_LOCATION)
    except AmbiguousDimensionRow:
        return reports.busiest_weekday_at_location(star, reports.DEFAULT_LOCATION, many=True)


def publish_reports(star: AtmStar, target: str) -> dict[str, str]:
    """Run all nine reports on one star and write each as a table; returns their folders."""
    folders = {}
    for name, report in REPORTS.items():
        folder = f"{target.rstrip('/')}/{name}"
        report(star).write.mode("overwrite").parquet(folder)
        folders[name] = folder
    return folders


def atm_report_suite(spark: SparkSession, star: AtmStar, target: str) -> DataFrame:
    """Run all nine reports on one star, publish each as a table, and count their rows."""
    return _table_counts(spark, publish_reports(star, target), "report_name")


REPORT_COLUMNS = [
    "report", "atm_number", "atm_manufacturer", "location", "weather_main", "card_type", "year", "month",
    "weekday", "weekend_flag", "total_transaction_count", "inactive_count", "inactive_count_percent",
    "total_transaction_amount",
]


def reports_on_loaded_warehouse(spark: SparkSession, folders: Mapping[str, str], target: str) -> DataFrame:
    """Run and publish all nine reports on stored star tables, in a session of their own.

    ``folders`` holds each table's folder.  Returns the rows of all reports in
    one table, named in ``report``; columns that a report lacks are NULL.
    """
    analyst = spark.newSession()
    star = stored_star({name: analyst.read.parquet(folder) for name, folder in folders.items()})
    published = publish_reports(star, target)
    rows = [spark.read.parquet(folder).withColumn("report", F.lit(name)) for name, folder in published.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), rows).select(*REPORT_COLUMNS)


# Reference SQL (DuckDB dialect).

LAND_SOURCE_TO_TEXT_SQL = "SELECT * FROM atm_feed"

BUILD_STAR_SCHEMA_SQL = STAR_TABLES_SQL + " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, COUNT(*) AS row_count FROM {t}" for t in ATM_MODEL.names
)

EXPORT_STAR_CSV_SQL = STAR_TABLES_SQL + " UNION ALL ".join(
    f"SELECT '{t.upper()}' AS folder, COUNT(*) AS row_count FROM {t}" for t in ATM_MODEL.names
)

DROP_WAREHOUSE_TABLES_SQL = "SELECT CAST(NULL AS VARCHAR) AS table_name WHERE false"
