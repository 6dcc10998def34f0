"""URL verdicts from rules and lists of addresses.

Rules and listed addresses are keys such as ``example.com/en/``. A blocked Bloom
filter of all keys lets most addresses pass at once; what it may hold is looked
up by an exact hash join, which takes out the filter's false hits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from fleetyard.llm import bloom
from fleetyard.llm.text import lower_ascii

# Query parameters that only track where a visitor came from.
TRACKING = r"^(utm_\w+|ref|fbclid|gclid)="


def host(url: Column) -> Column:
    """Between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return lower_ascii(F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), F.lit("")))


def path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical(url: Column) -> Column:
    """One key for the ways to write an address: without scheme, ``www.``, fragment, tracking and closing slash.

    NULL and texts without ``://`` have none.
    """
    parameters = F.filter(F.split(F.regexp_extract(url, r"^(?s:.*?)://[^?#]*\?([^#]*)", 1), "&"),
                          lambda p: (p != "") & ~p.rlike(TRACKING))
    query = F.array_join(F.array_sort(parameters), "&")
    page = F.regexp_replace(path(url), r"(/|/index\.html?)$", "")
    key = F.concat(F.regexp_replace(host(url), r"^www\.", ""), page, F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))
    return F.when(host(url) != "", F.concat(F.lit("="), key))


def _rule_keys() -> Column:
    """Each suffix of ``host`` with each prefix of ``path`` that ends in a slash."""
    labels, parts = F.split("host", r"\."), F.split("path", "/")
    hosts = F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))
    paths = F.transform(F.slice(parts, 1, F.size(parts) - 1), lambda _, i: F.array_join(F.slice(parts, 1, i + 1), "/"))
    return F.flatten(F.transform(hosts, lambda h: F.transform(paths, lambda p: F.concat(h, p, F.lit("/")))))


def verdicts(pages: DataFrame, rules: DataFrame, blocked: DataFrame, id_column: str = "page_id", url: str = "url",
             default: str = "allow") -> DataFrame:
    """(page_id, host, path, rule, verdict, listed) for every row of ``pages``.

    ``rules`` has (rule, verdict): host and path in one, the path ending in a
    slash. A rule fits its host, all subdomains and all paths that start with its
    own; the longest fitting rule decides. Without one, addresses whose canonical
    form is among the ``url`` values of ``blocked`` are blocked, all others get
    ``default``. NULL and malformed addresses have an empty host and path.
    """
    parted = pages.select(F.col(id_column).alias("page_id"), F.col(url).alias("url")).withColumns(
        {"host": host(F.col("url")), "path": path(F.col("url")), "address": canonical(F.col("url"))})
    listed = (rules.select(F.col("rule").alias("key"), "verdict")
              .union(blocked.select(canonical(F.col("url")).alias("key"), F.lit("block").alias("verdict")))
              .where("key IS NOT NULL").groupBy("key").agg(F.max("verdict").alias("verdict")))
    known, blocks = bloom.build(listed.select(F.xxhash64("key").alias("hash")), "hash")
    # Many pages share an address, so each is judged once.
    addresses = parted.select("url", "host", "path", "address").where("address IS NOT NULL").distinct()
    asked = addresses.select("url", F.explode(F.concat(_rule_keys(), F.array("address"))).alias("key"))
    hits = asked.where(bloom.may_hold(known, blocks, F.xxhash64("key"))).join(listed, "key")
    exact = F.startswith("key", F.lit("="))
    best = hits.groupBy("url").agg(
        F.max(F.when(~exact, F.struct(F.length("key").alias("length"), "key", "verdict"))).alias("best"),
        F.coalesce(F.bool_or(exact), F.lit(False)).alias("listed"))
    return parted.join(best, "url", "left").select(
        "page_id", "host", "path", F.col("best.key").alias("rule"),
        F.coalesce("best.verdict", F.when(F.col("listed"), F.lit("block")), F.lit(default)).alias("verdict"),
        F.coalesce("listed", F.lit(False)).alias("listed"))
