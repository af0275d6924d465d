"""Filter captured URLs by dated lists, as the lists were when each page was fetched.

A list changes over time: entries are added and removed.  Judging an old
capture by today's list would drop pages that were fine when fetched and keep
pages whose site has only since been taken off.  Each entry's dated changes
become intervals in which it is active, and every capture is joined with the
entries active on the day of its fetch.

An entry without a slash is a site: ``example.org`` lists all pages of that host
and of its subdomains.  An entry with a slash is one page: ``example.org/`` lists
the home page alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Longest valid host name.
HOST_CHARS = 253


def host(url: Column) -> Column:
    """Lower-case host of a URL without user, port and final dot; null if there is none or it is too long."""
    name = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:@]+?)\.?(?::\d*)?(?:[/?#]|$)", 1))
    return F.when((name != "") & (F.length(name) <= HOST_CHARS), name)


def _path(path: Column) -> Column:
    """A path without final slashes; that of the home page is a single one."""
    path = F.regexp_replace(path, "/+$", "")
    return F.when(path == "", "/").otherwise(path)


def page(url: Column) -> Column:
    """Host and path of a URL, without query, fragment and final slashes; the home page is ``host/``."""
    return F.concat(host(url), _path(F.regexp_extract(url, r"^[^:]+://[^/?#]*([^?#]*)", 1)))


def domains(name: Column) -> Column:
    """A host and all its parent domains."""
    labels = F.split(name, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))


def listed(entry: Column) -> Column:
    """An entry as ``host`` and ``page`` write it: its host in lower case, its path as it is, without final slashes."""
    site = F.lower(F.substring_index(entry, "/", 1))
    return F.when(F.contains(entry, F.lit("/")), F.concat(site, _path(F.regexp_replace(entry, "^[^/]*", "")))).otherwise(site)


def active_intervals(changes: DataFrame) -> DataFrame:
    """Intervals (list, entry, since, until) in which entries are active; ``until`` is exclusive, null if open.

    ``changes`` has rows (list, entry, day, added); ``added`` is false for a
    removal.  If an entry is both added and removed on one day, it is active
    from that day.  Rows with a null in any of the four columns are left out.
    """
    days = (
        changes.select("list", listed(F.col("entry")).alias("entry"), F.to_date("day").alias("day"), "added").dropna()
        .groupBy("list", "entry", "day").agg(F.max("added").alias("added"))
    )
    later = Window.partitionBy("list", "entry").orderBy("day")
    return (
        days.withColumn("until", F.lead("day").over(later)).where("added")
        .select("list", "entry", F.col("day").alias("since"), "until")
    )


def filter_captures(captures: DataFrame, changes: DataFrame, url: str = "url", fetched: str = "fetched") -> DataFrame:
    """Judge every capture by the entries active on the day it was fetched.

    Returns one row per row of ``captures``: ``capture`` (the row as a
    struct), ``lists`` (names of the lists with an active entry for it, in
    order), ``entry`` (the longest such entry, the first in order of equally
    long ones) and ``kept``, true if there is none.  A capture without a valid
    URL or a day is on no list.

    Parent domains are looked up once for each host, not for each capture, so a
    top-level domain is no hot key.  Captures then meet one row for their host
    and one for their page, each with all its intervals.
    """
    address = F.col(url)
    rows = captures.select(
        F.struct("*").alias("capture"), F.to_date(fetched).alias("day"), host(address).alias("host"), page(address).alias("page")
    )
    active = active_intervals(changes)
    intervals = F.collect_list(F.struct("list", "entry", "since", "until"))
    hosts = captures.select(host(address).alias("host")).dropna().distinct()
    sites = (
        hosts.select("host", F.explode(domains(F.col("host"))).alias("entry")).join(active, "entry")
        .groupBy("host").agg(intervals.alias("sites"))
    )
    pages = active.where(F.contains("entry", F.lit("/"))).groupBy(F.col("entry").alias("page")).agg(intervals.alias("pages"))

    def on_day(one: Column) -> Column:
        return (one["since"] <= F.col("day")) & (one["until"].isNull() | (F.col("day") < one["until"]))

    none = F.array().cast(sites.schema["sites"].dataType)
    found = rows.join(sites, "host", "left").join(pages, "page", "left").select(
        "capture", F.filter(F.concat(F.coalesce("sites", none), F.coalesce("pages", none)), on_day).alias("found")
    )
    longest = F.array_min(F.transform("found", lambda one: F.struct((-F.length(one["entry"])).alias("size"), one["entry"].alias("entry"))))
    return found.select(
        "capture", F.array_sort(F.array_distinct(F.transform("found", lambda one: one["list"]))).alias("lists"),
        longest["entry"].alias("entry"), (F.size("found") == 0).alias("kept"),
    )
