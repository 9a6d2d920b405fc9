"""Block and allow rules for urls, applied by a sort-merge range join.

A rule names a host, with all its subdomains, and the beginning of a path.
Written with the host's labels reversed, everything a rule covers starts with
its key, so a rule is an interval of the sorted keys, and intervals are either
nested or apart.  A url has one key for every domain above its host.  Rules and
urls are sorted together; wherever a rule opens or closes, the innermost rule
open from there on is known, and a url takes it from the last such place before
it: the top of the stack of open rules.

The urls are dealt evenly into lanes, whatever their hosts, and each lane
sweeps past its own copy of the rules, which are few beside the urls.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# (verdict, host, beginning of the path)
RULES = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
]


def url_host(url: str) -> Column:
    """What follows the first ``://``, up to ``/``, ``?`` or ``#``, with A-Z lower-cased; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, "://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def url_path(url: str) -> Column:
    """What follows the host, up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def range_key(labels: Column, path: Column) -> Column:
    """Reversed host and path as bytes; the byte between them ends the last label."""
    return F.concat(F.array_join(F.reverse(labels), "."), F.lit("\0"), path).cast("binary")


def rule_table(spark: SparkSession, rules: Sequence[tuple[str, str, str]]) -> DataFrame:
    """``rules`` as a table; of equal rules, a block wins."""
    rows = [F.struct(*(F.lit(v).alias(n) for n, v in zip(("verdict", "host", "path"), r))) for r in rules]
    if not rows:
        return spark.range(0).select(*(F.lit("").alias(n) for n in ("verdict", "host", "path")))
    return spark.range(1).select(F.inline(F.array(*rows)))


def rule_edges(rules: DataFrame) -> DataFrame:
    """``key`` and ``top``: where rules open or close, and the innermost rule open from there on."""
    rules = rules.groupBy("host", "path").agg(F.max("verdict").alias("verdict")).select(
        range_key(F.split("host", r"\."), F.col("path")).alias("key"),
        F.struct(
            F.concat("host", "path").alias("rule"),
            F.size(F.split("host", r"\.")).alias("labels"),
            "verdict",
        ).alias("top"),
    )
    shorter = F.expr("transform(sequence(1, length(key) - 1), n -> substring(key, 1, n))")
    inside = rules.select("key", F.explode(shorter).alias("outer_key"))
    outer = rules.select(F.col("key").alias("outer_key"), F.col("top").alias("outer_top"))
    parents = inside.join(outer, "outer_key").groupBy("key").agg(
        F.max_by("outer_top", F.length("outer_key")).alias("parent")
    )
    nothing = F.struct(
        F.lit(None).cast("string").alias("rule"),
        F.lit(None).cast("int").alias("labels"),
        F.lit(None).cast("string").alias("verdict"),
    )
    closing = rules.join(parents, "key", "left").select(
        F.concat("key", F.lit(b"\xff")).alias("key"), F.coalesce("parent", nothing).alias("top")
    )
    return rules.select("key", "top").unionByName(closing)


def judge_urls(
    pages: DataFrame, rules: DataFrame, otherwise: str = "allow", lanes: int | None = None
) -> DataFrame:
    """``page_id``, ``host``, ``path``, the longest fitting ``rule`` and its ``verdict`` for every row.

    ``rules`` has ``verdict``, ``host`` and ``path``.  Of equally long rules
    that fit, the one on the deeper host wins.  Where none fits, ``rule`` is
    NULL and the verdict is ``otherwise``.  A url that is NULL or has no
    ``://`` has an empty host and path.  Repeated rows are kept; other columns
    are left out.
    """
    if lanes is None:
        lanes = 4 * int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parsed = pages.select("page_id", url_host("url").alias("host"), url_path("url").alias("path"))
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.slice(labels, i, F.size(labels)))
    urls = parsed.select(
        F.pmod(F.xxhash64("page_id", "host", "path"), F.lit(lanes)).cast("int").alias("lane"),
        "page_id", "host", "path", F.explode(domains).alias("domain"),
    ).select(
        "lane", range_key(F.col("domain"), F.col("path")).alias("key"), F.lit(1).alias("is_url"),
        "page_id", "host", "path",
    )
    edges = rule_edges(rules).select(
        F.explode(F.sequence(F.lit(0), F.lit(lanes - 1))).alias("lane"), "key", F.lit(0).alias("is_url"), "top"
    )
    sweep = Window.partitionBy("lane").orderBy("key", "is_url").rowsBetween(Window.unboundedPreceding, 0)
    matched = urls.unionByName(edges, allowMissingColumns=True).withColumn(
        "top", F.last("top", ignorenulls=True).over(sweep)
    )
    longest = F.max(F.struct(F.length("top.rule").alias("n"), "top.labels", "top.verdict", "top.rule"))
    judged = (
        matched.where("is_url = 1")
        .groupBy("page_id", "host", "path")
        .agg(longest.alias("best"), F.count(F.lit(1)).alias("keys"))
    )
    copies = F.sequence(F.lit(1), (F.col("keys") / F.size(labels)).cast("int"))
    return judged.withColumn("copy", F.explode(copies)).select(
        "page_id", "host", "path", "best.rule", F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict")
    )


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """:func:`judge_urls` over the ``pages`` below ``root`` with :data:`RULES`."""
    return judge_urls(spark.read.parquet(f"{root}/pages.parquet"), rule_table(spark, RULES))
