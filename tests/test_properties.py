"""Properties: keys are exactly 1..N under any partitioning; a NULL-safe star rejoins to its feed."""

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from helpers import feed
from starmart.atm.schema import ADDRESS, DATE_PARTS, FACT_MEASURES
from starmart.atm.star import build_star, repair_feed
from starmart.operators.keys import number_rows

small = st.lists(
    st.tuples(st.one_of(st.none(), st.integers(0, 5)), st.one_of(st.none(), st.sampled_from("abAB"))),
    min_size=0,
    max_size=40,
)


def _nulls_first(row):
    return tuple((v is not None, v) for v in row)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=small, split=st.integers(1, 6), parts=st.integers(1, 5))
def test_keys_are_dense_for_any_partitioning(spark, rows, split, parts):
    df = spark.createDataFrame(rows, "a int, b string").repartition(split)
    keyed = number_rows(df, "k", ["a", "b"], num_partitions=parts)
    got = sorted(keyed.df.collect(), key=lambda r: r.k)
    assert [r.k for r in got] == list(range(1, len(rows) + 1))
    assert [(r.a, r.b) for r in got] == sorted(rows, key=_nulls_first)


def test_null_safe_star_rejoins_to_the_repaired_feed(spark):
    df = feed(
        spark,
        {},
        {"atm_street_number": None},
        {"card_type": None, "hour": None},
        {"atm_manufacturer": None, "message_text": "Fault 0|0.000"},
        {"atm_id": "10", "atm_lat": 55.123},
    )
    star = build_star(df, null_safe=True)
    fact = star.fact_atm_trans
    rejoined = (
        fact.join(star.dim_date, "date_id", "left")
        .join(star.dim_atm, "atm_id", "left")
        .join(star.dim_location, fact.weather_loc_id == star.dim_location.location_id, "left")
        .join(star.dim_card_type, "card_type_id", "left")
    )
    names = dict(zip(["location", "streetname", "street_number", "zipcode", "lat", "lon"], ADDRESS))
    got = rejoined.select(
        *DATE_PARTS,
        F.col("atm_number").alias("atm_id"),
        "atm_manufacturer",
        *[F.col(k).cast("double").alias(v) if k in ("lat", "lon") else F.col(k).alias(v) for k, v in names.items()],
        "card_type",
        *[F.col(c).cast("double").alias(c) if c == "rain_3h" else F.col(c) for c in FACT_MEASURES],
    )
    cols = got.columns
    expected = repair_feed(df).select(*cols)
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, expected.collect()))
    assert star.fact_atm_trans.where(F.col("atm_id").isNull() | F.col("weather_loc_id").isNull()).count() == 0


# Made-up message texts: random tokens joined by pipes, including empty, numeric and short tails.
token = st.one_of(st.just(""), st.text(alphabet="abc 7.0-", max_size=6), st.integers(-5, 500).map(str))
messages = st.one_of(st.none(), st.lists(token, min_size=1, max_size=17).map("|".join))


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=st.lists(messages, min_size=1, max_size=12))
def test_repair_is_idempotent_and_leaves_no_pipes(spark, texts):
    df = feed(spark, *[{"message_text": t} for t in texts])
    once = repair_feed(df)
    twice = repair_feed(once)
    assert Counter(map(tuple, once.collect())) == Counter(map(tuple, twice.collect()))
    assert once.where(F.col("message_text").contains("|")).count() == 0
    assert once.count() == len(texts)
