"""Give web-archive revisit records the response that they stand for.

A crawler that gets "304 Not Modified" stores a revisit record without a body. Its content is that of the
latest earlier full response for the same URL, if the validators of both agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Header fields that a 304 response does not change in the stored response.
KEPT_HEADERS = ["connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive", "transfer-encoding"]
PERIOD = 86_400


def canonical_url(url: str) -> Column:
    """URL without scheme, `www.`, default port, fragment and tracking parameters; host in lower case, parameters sorted."""
    bare = F.regexp_replace(F.regexp_replace(F.trim(F.col(url)), "#.*$", ""), "^(?i)[a-z][a-z0-9+.-]*://", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, "^[^/?]*", 0)), "^www\\d*\\.|:(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(bare, "^[^/?]*([^?]*)", 1), "/+$", "")
    query = F.array_sort(F.filter(F.split(F.regexp_extract(bare, "\\?(.*)$", 1), "&"), lambda p: (p != "") & ~p.rlike("^(?i)(utm_[a-z]+|fbclid|gclid)=")))
    return F.concat(host, path, F.when(F.size(query) > 0, F.concat(F.lit("?"), F.array_join(query, "&"))).otherwise(""))


def resolve_revisits(records: DataFrame, period: int = PERIOD) -> DataFrame:
    """Every revisit with its response: `record_id`, `url_key`, `fetched_at`, `source_id`, `outcome` and `headers`.

    `records` has `record_id`, `url`, `fetched_at`, `kind` (response or revisit), `status` and `headers`, a map with
    lower-case names. `outcome` is `resolved`, `mismatch` (the validators differ), `unverified` (the two share none) or
    `missing` (no full response is earlier). ETags are compared weakly and count before Last-Modified. Only a
    resolved revisit has a `source_id` and headers, the response's with the revisit's fields over them except
    those that a 304 may not change. Records without URL or time are `missing`. Of responses at one moment the
    largest id counts.

    A URL may hold a large share of all records. So the latest response is looked up within each `period` of
    seconds first, and only one row a period is carried on to later ones."""
    rows = records.select("record_id", canonical_url("url").alias("url_key"), "fetched_at", "kind", "status", "headers")
    rows = rows.withColumn("at", F.unix_micros(F.col("fetched_at").cast("timestamp"))).withColumn("period", F.floor(F.col("at") / (period * 1_000_000)))
    full = (F.col("kind") == "response") & (F.col("status") == 200)
    source = F.when(full, F.struct("at", F.col("record_id").alias("source_id"), F.col("headers")["etag"].alias("etag"), F.col("headers")["last-modified"].alias("modified")))
    dated = rows.where("url_key is not null and at is not null").withColumn("source", source)

    earlier = Window.partitionBy("url_key", "period").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    within = dated.withColumn("found", F.max("source").over(earlier)).where("kind = 'revisit'")
    periods = dated.groupBy("url_key", "period").agg(F.max("source").alias("last"))
    before = Window.partitionBy("url_key").orderBy("period").rowsBetween(Window.unboundedPreceding, -1)
    carried = periods.withColumn("carried", F.max("last").over(before)).select("url_key", "period", "carried")
    found = within.join(carried, ["url_key", "period"], "left").withColumn("found", F.coalesce("found", "carried"))

    tag = lambda c: F.regexp_replace(c, "^W/", "")
    own_tag, own_date = F.col("headers")["etag"], F.col("headers")["last-modified"]
    same = F.coalesce(tag(own_tag) == tag(F.col("found.etag")), own_date == F.col("found.modified"))
    outcome = F.when(F.col("found").isNull(), "missing").when(same.isNull(), "unverified").when(same, "resolved").otherwise("mismatch")
    judged = found.select("record_id", "url_key", "fetched_at", outcome.alias("outcome"), F.col("headers").alias("new"), F.col("found.source_id").alias("source_id"))
    undated = rows.where("kind = 'revisit' and (url_key is null or at is null)").select(
        "record_id", "url_key", "fetched_at", F.lit("missing").alias("outcome"), F.col("headers").alias("new"), F.lit(None).cast(records.schema["record_id"].dataType).alias("source_id"))
    judged = judged.union(undated).withColumn("source_id", F.when(F.col("outcome") == "resolved", F.col("source_id")))

    stored = rows.where(full).select(F.col("record_id").alias("source_id"), F.col("headers").alias("old")).dropDuplicates(["source_id"])
    update = F.map_filter("new", lambda k, v: ~k.isin(KEPT_HEADERS))
    kept = F.map_filter("old", lambda k, v: ~F.array_contains(F.map_keys(update), k))
    merged = judged.join(stored, "source_id", "left").withColumn("headers", F.map_concat(kept, update))
    return merged.select("record_id", "url_key", "fetched_at", "source_id", "outcome", "headers")
