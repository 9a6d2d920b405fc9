import datetime as dt

from pyspark.sql import functions as F

from starmart.functions import (
    month_name,
    month_number,
    parse_timestamp,
    percent,
    strict_double,
    strict_int,
    timestamp_from_parts,
    token_at,
)


def test_timestamp_from_unpadded_parts(spark):
    df = spark.createDataFrame(
        [(2017, "March", 5, 7), (2017, "february", 30, 7), (2017, "MARCH", 26, 2), (None, "March", 1, 1),
         (2017, "Mars", 1, 1), (2017, "March", 1, 24)],
        "year int, month string, day int, hour int",
    )
    got = [r[0] for r in df.select(timestamp_from_parts("year", "month", "day", "hour")).collect()]
    assert got == [dt.datetime(2017, 3, 5, 7), None, dt.datetime(2017, 3, 26, 2), None, None, None]


def test_timestamp_ignores_daylight_saving_gap(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Copenhagen")
    try:
        row = spark.range(1).select(
            timestamp_from_parts(F.lit(2017), F.lit("March"), F.lit(26), F.lit(2)).alias("t")
        ).first()
        assert row.t == dt.datetime(2017, 3, 26, 2)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_month_number_and_name(spark):
    df = spark.createDataFrame([("march",), ("MARCH",), ("Marts",), (None,)], "m string")
    got = [tuple(r) for r in df.select(month_number("m").alias("n"), month_name(month_number("m"))).collect()]
    assert got == [(3, "March"), (3, "March"), (None, None), (None, None)]


def test_percent_rounds_half_up_exactly(spark):
    df = spark.createDataFrame([(23, 160), (1, 8), (1, 3), (0, 5), (5, 0)], "p long, w long")
    got = [r[0] for r in df.select(percent("p", "w")).collect()]
    assert got == [14.38, 12.5, 33.33, 0.0, None]


def test_strict_literals_reject_spaces_and_fractions(spark):
    df = spark.createDataFrame([("7",), (" 7",), ("75.000",), ("N/A",), ("",), ("-3",)], "t string")
    ints = [r[0] for r in df.select(strict_int("t")).collect()]
    doubles = [r[0] for r in df.select(strict_double("t")).collect()]
    assert ints == [7, None, None, None, None, -3]
    assert doubles == [7.0, None, 75.0, None, None, -3.0]


def test_token_at_is_null_past_the_end(spark):
    df = spark.createDataFrame([("a|b",), ("a",), (None,)], "t string")
    got = [tuple(r) for r in df.select(token_at("t", "|", 0), token_at("t", "|", 1), token_at("t", "|", 5)).collect()]
    assert got == [("a", "b", None), ("a", None, None), (None, None, None)]


def test_parse_timestamp_reads_iso_and_spaced_text(spark):
    df = spark.createDataFrame([("2017-03-05T07:00:00",), ("2017-03-05 07:00:00",), ("soon",), (None,)], "t string")
    hour = dt.datetime(2017, 3, 5, 7)
    assert [r[0] for r in df.select(parse_timestamp("t")).collect()] == [hour, hour, None, None]
