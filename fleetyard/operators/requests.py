"""Edge request rules: sliding-window rate flags and first-match firewall labels."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RATE_LIMIT = 200
RATE_WINDOW_SECONDS = 60


def rate_window_counts(requests: DataFrame, key: str = "client_ip", seconds: int = RATE_WINDOW_SECONDS) -> DataFrame:
    """Add ``window_count``: requests of the same key with ts in (ts - seconds, ts].

    The window is evaluated per (key, period of ``seconds``), so an address
    sending a large share of all requests is spread over many tasks. Each
    request also appears once, as a look-back copy, in the following period,
    which is the only other period its trailing window can reach.
    """
    width = seconds * 1_000_000
    base = requests.withColumn("__us", F.unix_micros("ts")).withColumn("__p", F.floor(F.col("__us") / width))
    own = base.withColumn("__real", F.lit(True))
    ghost = base.withColumn("__p", F.col("__p") + 1).withColumn("__real", F.lit(False))
    frame = Window.partitionBy(key, "__p").orderBy("__us").rangeBetween(-(width - 1), 0)
    counted = own.unionByName(ghost).withColumn("window_count", F.count(F.lit(1)).over(frame))
    return counted.filter("__real").drop("__us", "__p", "__real")


def flag_rate_excess(requests: DataFrame, limit: int = RATE_LIMIT, key: str = "client_ip",
                     seconds: int = RATE_WINDOW_SECONDS) -> DataFrame:
    """Requests whose key sent more than ``limit`` requests in the trailing window."""
    return rate_window_counts(requests, key, seconds).filter(F.col("window_count") > limit)


@dataclass(frozen=True)
class Rule:
    """One firewall rule: lower priority numbers are evaluated first."""

    priority: int
    name: str
    action: str
    condition: Column


ALLOWED_COUNTRIES = ["US", "IN"]


def edge_rules(rate_flag: Column) -> list[Rule]:
    """The edge's rules: block outside the allowed countries, challenge inside, rate limit."""
    country = F.upper(F.col("country"))
    allowed = country.isin(*ALLOWED_COUNTRIES)
    return [
        Rule(0, "region-block", "block", F.coalesce(~allowed, F.lit(True))),
        Rule(1, "enable-captcha", "allow", F.coalesce(allowed, F.lit(False))),
        Rule(5, "rate-limit-rule", "block", F.coalesce(rate_flag, F.lit(False))),
    ]


def classify(requests: DataFrame, rules: Sequence[Rule], default: str = "allow") -> DataFrame:
    """Add ``rule`` and ``action`` from the first matching rule by priority; drop ``count`` rows."""
    ordered = sorted(rules, key=lambda r: r.priority)
    rule, action = None, None
    for r in ordered:
        rule = (F.when(r.condition, F.lit(r.name)) if rule is None else rule.when(r.condition, F.lit(r.name)))
        action = (F.when(r.condition, F.lit(r.action)) if action is None
                  else action.when(r.condition, F.lit(r.action)))
    rule = F.lit("default") if rule is None else rule.otherwise(F.lit("default"))
    action = F.lit(default) if action is None else action.otherwise(F.lit(default))
    return requests.withColumn("rule", rule).withColumn("action", action).filter(F.col("action") != "count")


def with_rate_flags(requests: DataFrame, limit: int = RATE_LIMIT) -> DataFrame:
    """Add ``rate_flagged`` (true when the request's address was over the limit)."""
    counted = rate_window_counts(requests.select("request_id", "client_ip", "ts"))
    flags = counted.select("request_id", (F.col("window_count") > limit).alias("rate_flagged"))
    return requests.join(flags, "request_id", "left")
