"""Resolving not-modified revisits of a web archive to the responses they confirm."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Header fields of a not-modified response that never replace stored ones: those of
# the connection, and those that describe a body it doesn't have.
KEPT_FIELDS = [
    "connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive",
    "proxy-authenticate", "proxy-authentication-info", "proxy-authorization", "proxy-connection", "te", "trailer",
    "transfer-encoding", "upgrade",
]


def canonical_url(url: Column) -> Column:
    """Scheme and host in lower case, without default port and fragment; an empty
    path is ``/``. What isn't an absolute URL stays as it is."""
    parts = r"(?s)^([A-Za-z][A-Za-z0-9+.-]*://)([^/?#]*)([^#]*).*$"
    origin = F.lower(F.concat(F.regexp_extract(url, parts, 1), F.regexp_extract(url, parts, 2)))
    origin = F.regexp_replace(F.regexp_replace(origin, r"^(http://.*):(80)?$", "$1"), r"^(https://.*):(443)?$", "$1")
    rest = F.regexp_extract(url, parts, 3)
    return F.when(url.rlike(parts), F.concat(origin, F.when(rest.startswith("/"), rest).otherwise(
        F.concat(F.lit("/"), rest)))).otherwise(url)


def _lower_names(headers: Column) -> Column:
    """Header fields by lower-case name; of names that differ in case the last wins."""
    entries = F.filter(F.map_entries(headers), lambda e: e["key"].isNotNull())
    return F.aggregate(entries, F.expr("map()").cast("map<string,string>"),
                       lambda known, e: F.map_concat(
                           F.map_filter(known, lambda k, _: k != F.lower(e["key"])),
                           F.create_map(F.lower(e["key"]), e["value"])))


def same_version(stored: Column, confirmed: Column) -> Column:
    """Whether the validators of a not-modified response fit a stored one: the ETag
    if it has one (weak ones by their value), else Last-Modified; without either it fits."""
    tag, date = confirmed["etag"], confirmed["last-modified"]
    opaque = lambda t: F.regexp_replace(t, "^W/", "")
    fits = F.when(tag.isNotNull(), opaque(tag) == opaque(stored["etag"])).when(
        date.isNotNull(), date == stored["last-modified"]).otherwise(True)
    return F.coalesce(fits, F.lit(False))


def resolve_revisits(records: DataFrame, segment: str = "day") -> DataFrame:
    """One row per not-modified record (status 304) of ``records``, which has
    ``record_id``, ``url``, ``fetched`` (timestamp), ``status`` and ``headers`` (map).

    ``response_id`` is the latest full response (status 200) with the same canonical
    URL fetched before it, ``outcome`` says ``resolved``, ``changed`` (the validators
    don't fit, so that response isn't what was confirmed) or ``missing`` (there is
    none). ``headers`` are the response's, renewed by the permitted fields of the
    revisit, under lower-case names; null unless resolved.

    Of responses at the same time the largest record_id counts. Records without URL
    or time are never found and find nothing. Repeated rows give repeated results.

    A URL may hold a third of all records, so its history is cut into segments of
    time. Each is searched on its own, and only one response per segment is carried
    forward, over a window with one row per URL and segment.
    """
    known = records.select(
        F.col("record_id"), canonical_url(F.col("url")).alias("url"), F.col("fetched"), F.col("status"),
        F.unix_micros(F.col("fetched").cast("timestamp")).alias("micros"),
        F.date_trunc(segment, F.col("fetched")).alias("segment"),
        _lower_names(F.coalesce("headers", F.expr("map()").cast("map<string,string>"))).alias("headers"))
    known = known.where("status in (200, 304)")
    full = F.when((F.col("status") == 200) & F.col("url").isNotNull() & F.col("micros").isNotNull(),
                  F.struct("micros", "record_id"))
    response = F.struct(F.col("record_id").alias("id"), F.col("headers").alias("headers"))

    history = Window.partitionBy("url").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    carried = known.where("status = 200 and url is not null and micros is not null").groupBy("url", "segment").agg(
        F.max_by(response, F.struct("micros", "record_id")).alias("newest"))
    ends = known.select("url", "segment").where("url is not null and segment is not null").distinct().join(
        carried, ["url", "segment"], "left").select(
        "url", "segment", F.last("newest", ignorenulls=True).over(history).alias("carried"))

    earlier = Window.partitionBy("url", "segment").orderBy("micros").rangeBetween(Window.unboundedPreceding, -1)
    found = known.withColumn("near", F.max_by(response, full).over(earlier)).where("status = 304").join(
        ends, ["url", "segment"], "left")
    hit = F.when(F.col("micros").isNotNull() & F.col("url").isNotNull(), F.coalesce("near", "carried"))
    fits = same_version(F.col("response.headers"), F.col("headers"))
    renewed = F.map_filter("headers", lambda name, _: ~name.isin(KEPT_FIELDS))
    merged = F.map_concat(
        F.map_filter("response.headers", lambda name, _: ~F.map_contains_key(renewed, name)), renewed)
    return found.withColumn("response", hit).select(
        "record_id", "url", "fetched", F.col("response.id").alias("response_id"),
        F.when(F.col("response").isNull(), "missing").when(fits, "resolved").otherwise("changed").alias("outcome"),
        F.when(F.col("response").isNotNull() & fits, merged).alias("headers"))
