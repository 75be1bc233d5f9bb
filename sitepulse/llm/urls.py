"""Allow and block rules over URLs by a sorted sweep.

A rule is ``host/path``; it fits the host itself and all its subdomains where the URL's
path starts with the rule's. Reversing a host's labels and appending the path makes a rule
a prefix, that is an interval of sorted keys; a URL has one key for each domain that holds
its host. Keys and intervals are sorted together: an interval's start makes its rule the
active one, its end makes the enclosing rule active again, so the last event before a key
is the top of the stack of nested rules.

Distinct URLs are spread over independent sweeps by their hash, whatever their hosts, and
each sweep gets the rules of one rule block, so neither a hot host nor a long rule table
meets in one task. The longest rule over all domains and rule blocks wins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Sorts after every character of a URL (a Unicode noncharacter).
LAST = "\U0010ffff"
RULES_PER_BLOCK = 10_000


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, url.substr(at + F.lit(3), F.length(url))).otherwise(F.lit(""))


def url_host(url: Column) -> Column:
    """From after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased;
    empty for null and for text without ``://``."""
    host = _after_scheme(url)
    for mark in "/?#":
        host = F.substring_index(host, mark, 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; may be empty."""
    rest = F.substring_index(F.substring_index(_after_scheme(url), "?", 1), "#", 1)
    at = F.instr(rest, "/")
    return F.when(at > 0, rest.substr(at, F.length(rest))).otherwise(F.lit(""))


def _key(labels: Column, path: Column) -> Column:
    """Reversed labels, a slash, the path: a host holds no slash, so hosts never run on."""
    return F.concat(F.array_join(labels, "."), F.lit("/"), path)


def rule_intervals(rules: DataFrame) -> DataFrame:
    """Rules (verdict, rule) with their sort key, rule block and number of host labels. A
    rule without a slash fits every path; of equal rules block wins; null rules are ignored."""
    host = F.lower(F.substring_index("rule", "/", 1))
    labels = F.reverse(F.split(host, r"\."))
    path = F.col("rule").substr(F.length(host) + 1, F.length("rule"))
    rules = rules.filter("rule IS NOT NULL").groupBy("rule").agg(F.max("verdict").alias("verdict"))
    blocks = -(-rules.count() // RULES_PER_BLOCK) or 1
    return rules.select(
        "rule", "verdict", _key(labels, path).alias("key"), F.size(labels).alias("labels"),
        F.pmod(F.hash("rule"), F.lit(blocks)).alias("rule_block"),
    )


def sweep_events(intervals: DataFrame) -> DataFrame:
    """Starts and ends of the intervals in key order, each with the rule active from there.

    The rule that encloses another one of its block is the longest whose key is a proper
    prefix of the other's."""
    inner = intervals.select(
        "rule_block", F.col("key").alias("inner"),
        F.explode(F.transform(F.sequence(F.lit(0), F.length("key") - 1), lambda n: F.col("key").substr(F.lit(1), n))).alias("key"),
    )
    rule = F.struct(F.length("rule").alias("length"), "rule", "verdict")
    outer = (
        inner.join(intervals, ["rule_block", "key"])
        .groupBy("rule_block", "inner").agg(F.max_by(rule, F.length("key")).alias("outer"))
        .withColumnRenamed("inner", "key")
    )
    none = F.struct(F.lit(0).alias("length"), F.lit(None).cast("string").alias("rule"), F.lit(None).cast("string").alias("verdict"))
    return intervals.join(outer, ["rule_block", "key"], "left").select(
        "rule_block",
        F.inline(F.array(
            F.struct(F.col("key").alias("key"), rule.alias("active")),
            F.struct(F.concat("key", F.lit(LAST)).alias("key"), F.coalesce("outer", none).alias("active")),
        )),
    )


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with host, path, rule and verdict (``default`` where no rule fits); columns
    of these names are replaced. ``rules`` has the columns verdict and rule.

    Null URLs and those without ``://`` have an empty host and path and fit no rule; every
    row of ``pages`` stays, repeated ones too."""
    sweeps = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions")) * 4
    pages = pages.drop("host", "path", "rule", "verdict").withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))})
    intervals = rule_intervals(rules)
    most, blocks = intervals.agg(F.coalesce(F.max("labels"), F.lit(1)), F.coalesce(F.max("rule_block"), F.lit(0)) + 1).first()

    labels = F.reverse(F.split("host", r"\."))
    keys = (
        pages.select("host", "path").distinct()
        .withColumn("sweep", F.pmod(F.xxhash64("host", "path"), F.lit(sweeps)))
        .withColumn("rule_block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
        .withColumn("key", F.explode(F.transform(
            F.sequence(F.lit(1), F.least(F.size(labels), F.lit(most))), lambda n: _key(F.slice(labels, 1, n), F.col("path")),
        )))
    )
    events = sweep_events(intervals).withColumn("sweep", F.explode(F.sequence(F.lit(0), F.lit(sweeps - 1)))).withColumn("sweep", F.col("sweep").cast("long"))
    order = Window.partitionBy("rule_block", "sweep").orderBy("key", F.col("host").isNotNull())
    top = F.last("active", ignorenulls=True).over(order)
    judged = (
        keys.unionByName(events, allowMissingColumns=True).withColumn("top", top)
        .filter("host IS NOT NULL").groupBy("host", "path").agg(F.max("top").alias("top"))
        .select("host", "path", F.col("top.rule").alias("rule"), F.coalesce("top.verdict", F.lit(default)).alias("verdict"))
    )
    return pages.join(judged, ["host", "path"], "left")
