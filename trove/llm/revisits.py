"""Resolve "not modified" captures of a web crawl to the responses they stand for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Header fields of a "not modified" answer that update the stored response.
PERMITTED = ("cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary")
#: A URL with more than this share of all captures is cut into time slices; so at most 1000 URLs are.
HOT_SHARE = 1000
SLICES = 64


def canonical_url(url: Column) -> Column:
    """Key under which captures of one page meet.

    Scheme, user, ``www.``, default ports, fragment and a closing slash do not
    count; the host is in lower case and query fields are sorted.
    """
    bare = F.regexp_replace(F.regexp_replace(F.trim(url), r"#.*$", ""), r"^[A-Za-z][A-Za-z0-9+.-]*://", "")
    host = F.lower(F.regexp_extract(bare, r"^(?:[^/?@]*@)?([^/?]*)", 1))
    host = F.regexp_replace(F.regexp_replace(host, r":(80|443)$", ""), r"^www\d*\.", "")
    path = F.regexp_replace(F.regexp_extract(bare, r"^[^/?]*([^?]*)", 1), r"/$", "")
    query = F.array_join(F.array_sort(F.split(F.regexp_extract(bare, r"\?(.*)$", 1), "&")), "&")
    return F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))


def _same(field: str) -> Column:
    """Whether both captures name the same value; null if the revisit names none."""
    value, stored = (F.regexp_replace(F.trim(F.col(h)[field]), r"^W/", "") for h in ("headers", "stored_headers"))
    return F.when(value.isNotNull(), F.coalesce(value == stored, F.lit(False)))


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Find for every "not modified" capture the full response it confirms.

    ``captures``: ``record_id`` (distinct), ``url``, ``captured_at``, ``status``,
    ``headers`` (map with lower-case names) and ``payload``.  Returns one row per
    capture with status 304: ``record_id``, ``url_key``, ``captured_at``,
    ``outcome``, ``response_id``, ``headers`` and ``payload``.

    The response is the latest one with status 200 and the same canonical URL
    that is earlier in (``captured_at``, ``record_id``).  ``outcome`` is
    ``resolved``, ``changed`` (the ETag, or without one the Last-Modified date,
    is another than the response's) or ``missing`` (no earlier response, or the
    capture has no URL or time).  Only resolved captures get a payload and the
    response's headers, updated by the permitted ones of their own.

    Frequent URLs are cut into time slices, and what a slice ends with is carried
    on to the next, so one URL's captures need not fit into one task.
    """
    known = captures.where("status in (200, 304)").select(
        "record_id", canonical_url(F.col("url")).alias("url_key"), F.col("captured_at").cast("timestamp").alias("at"), "status")
    timed = known.where("url_key is not null and at is not null")
    most = max(1000, timed.count() // HOT_SHARE)
    cuts = F.percentile_approx(F.unix_micros("at"), [i / SLICES for i in range(1, SLICES)], 1000)
    hot = timed.groupBy("url_key").agg(F.count(F.lit(1)).alias("n"), cuts.alias("cuts")).where(F.col("n") > most).select("url_key", "cuts")
    sliced = timed.join(F.broadcast(hot), "url_key", "left").withColumn(
        "slice", F.coalesce(F.size(F.filter("cuts", lambda c: c < F.unix_micros("at"))), F.lit(0))).drop("cuts")
    full = F.when(F.col("status") == 200, F.col("record_id"))
    so_far = Window.partitionBy("url_key", "slice").orderBy("at", "record_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inside = sliced.withColumn("response_id", F.last(full, ignorenulls=True).over(so_far)).where("status = 304")
    ends = (sliced.join(F.broadcast(hot.select("url_key")), "url_key").groupBy("url_key", "slice")
            .agg(F.max(F.when(F.col("status") == 200, F.struct("at", "record_id"))).alias("end")))
    spread = ends.select("url_key").distinct().select("url_key", F.explode(F.sequence(F.lit(0), F.lit(SLICES))).alias("slice"))
    before = Window.partitionBy("url_key").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = (spread.join(ends, ["url_key", "slice"], "left")
               .select("url_key", "slice", F.last("end", ignorenulls=True).over(before)["record_id"].alias("carried_id")))
    found = (inside.join(F.broadcast(carried), ["url_key", "slice"], "left")
             .select("record_id", F.coalesce("response_id", "carried_id").alias("response_id")))

    stored = captures.where("status = 200").select(F.col("record_id").alias("response_id"), F.col("headers").alias("stored_headers"), "payload")
    revisits = (captures.where("status = 304").select("record_id", canonical_url(F.col("url")).alias("url_key"), "captured_at", "headers")
                .join(found, "record_id", "left").join(stored, "response_id", "left"))
    same = F.coalesce(_same("etag"), _same("last-modified"), F.lit(True))
    outcome = F.when(F.col("response_id").isNull(), "missing").when(same, "resolved").otherwise("changed")
    own = F.map_filter(F.coalesce("headers", F.create_map().cast("map<string,string>")), lambda k, v: k.isin(*PERMITTED))
    kept = F.map_filter(F.coalesce("stored_headers", F.create_map().cast("map<string,string>")), lambda k, v: ~F.map_contains_key(own, k))
    resolved = F.col("outcome") == "resolved"
    return revisits.withColumn("outcome", outcome).select(
        "record_id", "url_key", "captured_at", "outcome", F.when(F.col("outcome") != "missing", F.col("response_id")).alias("response_id"),
        F.when(resolved, F.map_concat(kept, own)).alias("headers"), F.when(resolved, F.col("payload")).alias("payload"))
