"""URL filtering by the lists that were in force when a page was fetched.

Dated list entries become validity intervals. Each capture is then judged by
the intervals of its host and parent domains that cover its fetch time, so
filtering an old crawl again gives the answer of its day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Intervals and captures meet by domain and period of so many days, which also spreads a busy host over many tasks.
PERIOD_DAYS = 30
FOREVER = "9999-12-31"


def host_of(url: Column) -> Column:
    """Lower-cased host of a URL, without user, port and last dot; null if there is none.

    The scheme may be missing. An IPv6 address stays in its brackets.
    """
    before, host, after = r"(?:(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?)?", r"(\[[0-9a-f:.]+\]|[^/?#:@\s\[\]]+)", r"(?::[0-9]*)?(?:[/?#]|$)"
    host = F.regexp_extract(F.lower(F.trim(url)), f"^{before}{host}{after}", 1)
    return F.nullif(F.regexp_replace(host, r"\.+$", ""), F.lit(""))


def domains_of(host: Column) -> Column:
    """The host and each parent domain: a.b.c gives a.b.c, b.c and c. A numeric address has no parents."""
    labels = F.split(host, r"\.")
    return F.when(host.rlike(r"^\[|(^|\.)[0-9]+$"), F.array(host)).otherwise(F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), ".")))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Dated entries (list, domain, action 'add' or 'remove', at) as intervals (list, domain, valid_from, valid_to).

    An entry holds until the next one for its list and domain. Of entries at
    the same time, 'remove' wins. Repeated entries count once; those with a
    null field, or with another action, are left out.
    """
    dated = (entries.select("list", F.lower("domain").alias("domain"), "action", "at").dropna()
             .filter(F.col("action").isin("add", "remove"))
             .groupBy("list", "domain", "at").agg(F.max("action").alias("action")))
    until = F.lead("at").over(Window.partitionBy("list", "domain").orderBy("at"))
    return (dated.withColumn("valid_to", F.coalesce(until, F.lit(FOREVER).cast("timestamp"))).filter("action = 'add'")
            .select("list", "domain", F.col("at").alias("valid_from"), "valid_to"))


def _period(at: Column) -> Column:
    return F.floor(F.unix_seconds(at) / (PERIOD_DAYS * 86400))


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """``captures`` (url, fetched_at, ...) with ``host``, ``blocked`` and the ``matched`` list and domain.

    Of several matches the longest domain counts, then the first list by name.
    A capture without a host or fetch time is not blocked. Repeated captures
    all stay. Columns with these names are replaced. Each distinct pair of
    host and fetch time is looked up once.
    """
    named = captures.drop("blocked", "matched").withColumn("host", host_of(F.col("url")))
    asked = named.select("host", "fetched_at").dropna().distinct()
    asked = asked.select("*", F.explode_outer(domains_of(F.col("host"))).alias("domain"), _period(F.col("fetched_at")).alias("period"))
    last = named.agg(F.max("fetched_at").alias("last"))
    intervals = validity_intervals(entries).crossJoin(F.broadcast(last))  # the one latest fetch time
    periods = F.sequence(_period(F.col("valid_from")), _period(F.least("valid_to", "last")))
    intervals = (intervals.filter("valid_from <= last")
                 .select("list", "domain", "valid_from", "valid_to", F.explode_outer(periods).alias("period")))
    active = (F.col("fetched_at") >= F.col("valid_from")) & (F.col("fetched_at") < F.col("valid_to"))
    best = F.min(F.struct((-F.length("domain")).alias("rank"), "list", "domain"))
    found = (asked.join(intervals, ["domain", "period"]).filter(active).groupBy("host", "fetched_at").agg(best.alias("found"))
             .select("host", "fetched_at", F.struct("found.list", "found.domain").alias("matched")))
    return named.join(found, ["host", "fetched_at"], "left").withColumn("blocked", F.col("matched").isNotNull())
