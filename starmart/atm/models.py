"""Learning from the feed: inactivity prediction, withdrawal forecasts, usage clusters.

Models are Spark ML pipelines trained on distributed DataFrames; features are
built with built-in column expressions, and evaluation runs on Spark too.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.atm.schema import INACTIVE, WITHDRAWAL
from starmart.functions import WEEKDAY_NAMES, date_from_parts, month_number
from starmart.session import cut_lineage

CATEGORICAL = ["atm_id", "atm_manufacturer", "weather_main", "card_type", "weekday", "hour_text"]
# Machines share this many categories, so the model's width does not grow with their number.
MACHINE_BUCKETS = 1024
NUMERIC = ["clouds_all", "rain_3h", "temp", "humidity", "wind_speed", "weather_id"]


def _features(df: DataFrame) -> DataFrame:
    """Model inputs: categorical columns as text, numeric columns with NULLs filled and flagged."""
    cols = [F.col(c).cast("string").alias(c) for c in CATEGORICAL if c not in ("atm_id", "hour_text")]
    cols.append(F.pmod(F.xxhash64("atm_id"), F.lit(MACHINE_BUCKETS)).cast("string").alias("atm_id"))
    cols.append(F.col("hour").cast("string").alias("hour_text"))
    for c in NUMERIC:
        cols.append(F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c))
        cols.append(F.col(c).isNull().cast("double").alias(f"{c}_missing"))
    return df.select(*cols, "label", "month_number")


def inactivity_pipeline() -> Pipeline:
    # One indexer over all categorical columns fits them in a single pass.
    indexer = StringIndexer(
        inputCols=CATEGORICAL, outputCols=[f"{c}_ix" for c in CATEGORICAL], handleInvalid="keep"
    )
    encoder = OneHotEncoder(
        inputCols=[f"{c}_ix" for c in CATEGORICAL],
        outputCols=[f"{c}_oh" for c in CATEGORICAL],
        handleInvalid="keep",
    )
    numeric = VectorAssembler(
        inputCols=NUMERIC + [f"{c}_missing" for c in NUMERIC], outputCol="numeric"
    )
    scaler = StandardScaler(inputCol="numeric", outputCol="numeric_scaled")
    assembler = VectorAssembler(
        inputCols=[f"{c}_oh" for c in CATEGORICAL] + ["numeric_scaled"], outputCol="features"
    )
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=25, regParam=0.01)
    return Pipeline(stages=[indexer, encoder, numeric, scaler, assembler, model])


def predict_inactive_transactions(repaired: DataFrame, last_training_month: int = 10) -> DataFrame:
    """Train on January to October, score November and December, report the scored AUC.

    The label is ``atm_status = 'Inactive'``; status and message columns are
    not features.  Rows need a known status and a valid month name.
    """
    labelled = repaired.where(F.col("atm_status").isin("Active", INACTIVE)).select(
        "*",
        (F.col("atm_status") == F.lit(INACTIVE)).cast("double").alias("label"),
        month_number("month").alias("month_number"),
    ).where(F.col("month_number").isNotNull())
    # The fitting passes (indexers, scaler, optimizer) reuse the prepared rows, spilling to disk.
    data = _features(labelled).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        train = data.where(F.col("month_number") <= last_training_month)
        test = data.where(F.col("month_number") > last_training_month)
        model = inactivity_pipeline().fit(train)
        scored = model.transform(test)
        auc = BinaryClassificationEvaluator(
            rawPredictionCol="rawPrediction", labelCol="label", metricName="areaUnderROC"
        ).evaluate(scored)
        counts = data.agg(
            F.count_if(F.col("month_number") <= last_training_month).cast("long").alias("train_rows"),
            F.count_if(F.col("month_number") > last_training_month).cast("long").alias("scored_rows"),
        ).first()
    finally:
        data.unpersist()
    spark = repaired.sparkSession
    return spark.createDataFrame(
        [(int(counts[0]), int(counts[1]), float(auc))], "train_rows long, scored_rows long, auc double"
    )


def daily_withdrawals(feed: DataFrame) -> DataFrame:
    """Amount withdrawn per machine and calendar day (days without withdrawals absent)."""
    dated = feed.where(
        (F.col("service") == F.lit(WITHDRAWAL)) & F.col("atm_id").isNotNull()
    ).withColumn("day_date", date_from_parts("year", "month", "day"))
    return (
        dated.where(F.col("day_date").isNotNull())
        .groupBy("atm_id", "day_date")
        .agg(F.coalesce(F.sum("transaction_amount"), F.lit(0)).cast("long").alias("amount"))
    )


def _weekday_forecast(
    daily: DataFrame, last, horizon_days: int, history_weeks: int
) -> DataFrame:
    """Per machine, a forecast for each of the ``horizon_days`` days after ``last``.

    The forecast for a day is the machine's average withdrawal on that weekday
    over the ``history_weeks`` weeks up to ``last``, days without withdrawals
    counting as zero; ``level_amount`` is its average over all days up to
    ``last``.  Only history up to ``last`` is read.
    """
    history = daily.where(F.col("day_date") <= last)
    recent = history.where(F.col("day_date") > F.date_sub(last, 7 * history_weeks))
    by_weekday = recent.groupBy("atm_id", F.dayofweek("day_date").alias("__dow")).agg(
        (F.sum("amount") / F.lit(float(history_weeks))).alias("forecast_amount")
    )
    span = history.groupBy("atm_id").agg(
        F.min("day_date").alias("__first"), F.sum("amount").alias("__total")
    )
    future = span.select(
        "atm_id",
        (F.col("__total") / (F.datediff(last, "__first") + 1)).alias("level_amount"),
        F.explode(F.sequence(F.date_add(last, 1), F.date_add(last, horizon_days))).alias("forecast_date"),
    )
    return future.join(
        by_weekday,
        (future["atm_id"] == by_weekday["atm_id"]) & (F.dayofweek("forecast_date") == by_weekday["__dow"]),
        "left",
    ).select(
        future["atm_id"],
        "forecast_date",
        F.coalesce("forecast_amount", F.lit(0.0)).alias("forecast_amount"),
        "level_amount",
    )


def _last_day(daily: DataFrame):
    last_day = daily.agg(F.max("day_date")).first()[0]
    return F.lit(last_day if last_day is not None else "1970-01-01").cast("date")


def forecast_daily_withdrawals(feed: DataFrame, horizon_days: int = 14, history_weeks: int = 8) -> DataFrame:
    """Forecast each machine's daily withdrawals for the days after the feed ends.

    The forecast for a day is the machine's average withdrawal on the same
    weekday over the last ``history_weeks`` weeks, days without withdrawals
    counting as zero.  It also carries the average over all history as a
    level for machines with a short record.
    """
    daily = daily_withdrawals(feed)
    forecast = _weekday_forecast(daily, _last_day(daily), horizon_days, history_weeks)
    return forecast.select(
        "atm_id",
        "forecast_date",
        F.date_format("forecast_date", "EEEE").alias("weekday"),
        F.round("forecast_amount", 2).alias("forecast_amount"),
        F.round("level_amount", 2).alias("level_amount"),
    )


def forecast_backtest_by_atm(feed: DataFrame, horizon_days: int = 14, history_weeks: int = 8) -> DataFrame:
    """Score the weekday forecast on the feed's last ``horizon_days`` days, held out.

    The forecast is made from history up to the cutoff only and compared with
    what each machine actually paid out on each held-out day (zero on days
    without withdrawals): per machine the held-out days, actual and forecast
    totals, and the mean absolute error per day.
    """
    daily = daily_withdrawals(feed)
    cutoff = F.date_sub(_last_day(daily), horizon_days)
    forecast = _weekday_forecast(daily, cutoff, horizon_days, history_weeks)
    actual = daily.select("atm_id", F.col("day_date").alias("forecast_date"), "amount")
    scored = forecast.join(actual, ["atm_id", "forecast_date"], "left").withColumn(
        "amount", F.coalesce("amount", F.lit(0)).cast("double")
    )
    return scored.groupBy("atm_id").agg(
        F.count(F.lit(1)).alias("days"),
        F.sum("amount").alias("actual_amount"),
        F.round(F.sum("forecast_amount"), 2).alias("forecast_amount"),
        F.round(F.avg(F.abs(F.col("amount") - F.col("forecast_amount"))), 2).alias("mean_absolute_error"),
    )


def usage_profiles(feed: DataFrame) -> DataFrame:
    """Per machine, its share of transactions in each of the 168 weekday-hour slots."""
    slot_of_day = F.array_position(F.array(*[F.lit(d) for d in WEEKDAY_NAMES]), F.col("weekday"))
    rows = feed.where(
        F.col("atm_id").isNotNull() & (slot_of_day > 0) & F.col("hour").between(0, 23)
    ).select("atm_id", ((slot_of_day - 1) * 24 + F.col("hour")).cast("int").alias("slot"))
    counts = rows.groupBy("atm_id", "slot").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy("atm_id"))
    shares = counts.select("atm_id", "slot", (F.col("n") / total).alias("share"), total.alias("transactions"))
    wide = shares.groupBy("atm_id").pivot("slot", list(range(168))).agg(F.first("share"))
    totals = shares.groupBy("atm_id").agg(F.first("transactions").alias("transaction_count"))
    slots = [str(i) for i in range(168)]
    return wide.na.fill(0.0, subset=slots).join(totals, "atm_id")


def cluster_atms_by_usage_profile(feed: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Group machines with k-means on their weekly usage profile (168 weekday-hour shares)."""
    profiles = usage_profiles(feed)
    slots = [str(i) for i in range(168)]
    # One row per machine, written to the shared folder so the k-means passes do not re-aggregate.
    vectors = cut_lineage(VectorAssembler(inputCols=slots, outputCol="features").transform(profiles))
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(vectors)
    clustered = model.transform(vectors)
    peak = F.array_position(F.array(*[F.col(s) for s in slots]), F.array_max(F.array(*[F.col(s) for s in slots])))
    return clustered.select(
        "atm_id",
        F.col("cluster").cast("int").alias("cluster"),
        "transaction_count",
        F.get(F.array(*[F.lit(d) for d in WEEKDAY_NAMES]), ((peak - 1) / 24).cast("int")).alias("peak_weekday"),
        ((peak - 1) % 24).cast("int").alias("peak_hour"),
    )
