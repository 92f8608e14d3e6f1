"""Resolving "not modified" captures of a web archive to the responses they stand for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Headers of a 304 answer that replace those of the stored response.
UPDATED_HEADERS = ("cache-control", "content-location", "date", "etag", "expires", "vary")


def canonical_url(url: Column) -> Column:
    """One form for addresses that lead to the same page: host in lower case, no scheme, default port or fragment."""
    part = lambda n: F.regexp_extract(F.trim(url), r"^(?i:https?://)?([^/?#:]*)(:(?!(?:80|443)(?:[/?#]|$))\d+)?(?::\d+)?([^?#]*)(\?[^#]*)?", n)
    path = F.when(part(3) == "", "/").otherwise(part(3))
    return F.concat(F.lower(part(1)), part(2), path, part(4))


def resolve_revisits(captures: DataFrame, slice_seconds: int = 86_400) -> DataFrame:
    """For every 304 capture, the latest earlier full response for its address.

    ``captures`` has ``record_id`` (long), ``url``, ``time`` (timestamp),
    ``status`` and ``headers`` (map, names in any case).  Returns ``record_id,
    url, refers_to, outcome, headers``: outcome is ``resolved``, ``changed``
    (the ETag, or without one the Last-Modified date, of the 304 is not that of
    the response) or ``missing`` (no earlier response).  ``headers`` are those of the response with the
    permitted ones of the 304, for resolved captures only.  Of captures at one time the
    smaller id is earlier.  Of header names that differ in case only, the last one counts.  Captures without url or time are missing theirs;
    rows that repeat a record are all answered.

    An address with very many captures is split by time: each slice is searched by
    itself, and the last response of every slice is carried to the next ones.
    """
    names = F.array_distinct(F.transform(F.map_keys("headers"), F.lower))
    lower = F.map_from_arrays(names, F.transform(names, lambda name: F.element_at(
        F.filter(F.map_entries("headers"), lambda e: F.lower(e["key"]) == name), -1)["value"]))
    rows = captures.select("record_id", "url", "time", "status", canonical_url(F.col("url")).alias("page"),
                           F.coalesce(lower, F.create_map().cast("map<string,string>")).alias("own"),
                           # captures without url have nothing in common: each stands in a slice of its own
                           F.when(F.col("url").isNull(), F.col("record_id")).otherwise(F.floor(F.unix_timestamp("time") / slice_seconds)).alias("slice"))
    full = F.when((F.col("status") == 200) & F.col("time").isNotNull() & F.col("page").isNotNull(), F.struct("time", "record_id", F.col("own").alias("stored")))
    before = Window.partitionBy("page", "slice").orderBy("time", "record_id").rowsBetween(Window.unboundedPreceding, -1)
    slices = rows.where("page is not null").groupBy("page", "slice").agg(
        F.max_by(full, F.when(full.isNotNull(), F.struct("time", "record_id"))).alias("last"))
    earlier = Window.partitionBy("page").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = slices.select(F.col("page").alias("p"), F.col("slice").alias("s"), F.last("last", ignorenulls=True).over(earlier).alias("carried"))
    within = rows.withColumn("near", F.last(full, ignorenulls=True).over(before)).where("status = 304")
    found = within.join(carried, (F.col("page") == F.col("p")) & (F.col("slice") == F.col("s")), "left").withColumn(
        "response", F.coalesce("near", "carried"))
    header = lambda of, name: F.regexp_replace(F.element_at(of, name), "^W/", "")
    stored = F.col("response.stored")
    same = F.when(header(F.col("own"), "etag").isNotNull(), header(F.col("own"), "etag").eqNullSafe(header(stored, "etag"))).otherwise(
        F.coalesce(header(F.col("own"), "last-modified") == header(stored, "last-modified"), F.lit(True)))
    outcome = F.when(F.col("response").isNull(), "missing").when(same, "resolved").otherwise("changed")
    fresh = F.map_filter("own", lambda k, v: k.isin(*UPDATED_HEADERS))
    merged = F.map_concat(F.map_filter(stored, lambda k, v: ~F.map_contains_key(fresh, k)), fresh)
    return found.select("record_id", "url", F.col("response.record_id").alias("refers_to"), outcome.alias("outcome"), merged.alias("merged")).select(
        "record_id", "url", "refers_to", "outcome", F.when(F.col("outcome") == "resolved", F.col("merged")).alias("headers"))
