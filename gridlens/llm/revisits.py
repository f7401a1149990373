"""Web-archive revisit records resolved to the response they stand for.

A crawler that is told "not modified" stores a revisit without a body. It is joined with the latest earlier
full response of the same canonical URL, if their validators agree, and gets that response's body and headers,
updated by those headers that a not-modified answer may change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Headers that a 304 answer may update, in lower case.
PERMITTED = ("cache-control", "content-location", "date", "etag", "expires", "vary")
#: Length of the time slices in which one URL's records are ordered, in microseconds.
SLICE = 3_600_000_000


def canonical_url(url: str) -> Column:
    """The URL without scheme, `www.`, default port, fragment, campaign parameters and final slash; the host in lower case."""
    rest = F.regexp_replace(F.trim(url), r"^(?i)https?://(www\.)?|#.*$", "")
    rest = F.regexp_replace(rest, r"([?&])(utm_\w+|ref)=[^&]*(?=&|$)", "$1")
    rest = F.regexp_replace(F.regexp_replace(rest, r"\?&+", "?"), r"&&+", "&")
    host = F.regexp_replace(F.lower(F.regexp_extract(rest, r"^[^/?]*", 0)), r":(80|443)$", "")
    return F.concat(host, F.regexp_replace(F.regexp_extract(rest, r"^[^/?]*(.*)$", 1), r"[/?&]+$", ""))


def _entries(headers: str) -> Column:
    """Header names in lower case with their values; of names that differ only in case, the first."""
    lowered = F.transform(F.coalesce(F.map_entries(headers), F.array().cast("array<struct<key:string,value:string>>")), lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    names = F.transform(lowered, lambda e: e["key"])
    return F.filter(lowered, lambda e, i: F.array_position(names, e["key"]) == i + 1)


def _value(entries: str, name: str) -> Column:
    return F.get(F.filter(entries, lambda e: e["key"] == name), F.lit(0))["value"]


def resolve_revisits(records: DataFrame) -> DataFrame:
    """One row per revisit record, with what it stands for.

    `records` has `record_id`, `kind` (`response` or `revisit`), `url`, `fetched_at`, `status`, `headers` (a map)
    and `payload`. The result has `record_id`, `url`, `fetched_at`, `response_id`, `outcome`, `headers` and
    `payload`. `outcome` is `resolved`; `missing` if no full response (status 200) is strictly earlier; or
    `changed` if both have an ETag, or else a Last-Modified, and they differ. Only resolved rows have a payload.
    Without common validators a revisit counts as resolved. Of responses at the same time the greatest id is
    taken; rows that repeat exactly count once. Records without URL or time resolve to nothing.
    Other columns are ignored.
    """
    full = (F.col("kind") == "response") & (F.col("status") == 200)
    rows = records.withColumns({"_url": canonical_url("url"), "_at": F.unix_micros(F.col("fetched_at").cast("timestamp"))})
    slim = rows.select("record_id", "_url", "_at", F.floor(F.col("_at") / SLICE).alias("_slice"), (F.col("kind") == "revisit").alias("_asks"), full.alias("_full"))
    slim = slim.where("_asks or _full").distinct()
    # Within a slice the records are ordered; between slices only each slice's last response counts.
    response = F.when(F.col("_full"), F.struct("_at", "record_id"))
    earlier = Window.partitionBy("_url", "_slice").orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)
    inside = slim.withColumn("_near", F.max(response).over(earlier)).where("_asks")
    slices = slim.groupBy("_url", "_slice").agg(F.max(response).alias("_last"))
    before = Window.partitionBy("_url").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("_far", F.max("_last").over(before)).select("_url", "_slice", "_far")
    matched = inside.join(slices, ["_url", "_slice"], "left").select(F.col("record_id").alias("_revisit"), F.coalesce("_near", "_far")["record_id"].alias("response_id"))

    asked = rows.where("kind = 'revisit'").select("record_id", "url", "fetched_at", _entries("headers").alias("_own"))
    asked = asked.distinct().join(matched.distinct(), F.col("record_id") == F.col("_revisit"), "left")
    stored = rows.where(full).select(F.col("record_id").alias("_id"), _entries("headers").alias("_theirs"), F.col("payload").alias("_payload"))
    joined = asked.join(stored.dropDuplicates(["_id"]), F.col("response_id") == F.col("_id"), "left")
    tags = [F.regexp_replace(_value(side, "etag"), "^W/", "") for side in ("_own", "_theirs")]
    dates = [_value(side, "last-modified") for side in ("_own", "_theirs")]
    agree = F.coalesce(tags[0] == tags[1], dates[0] == dates[1], F.lit(True))
    outcome = F.when(F.col("_id").isNull(), "missing").when(agree, "resolved").otherwise("changed")
    updates = F.filter("_own", lambda e: e["key"].isin(*PERMITTED))
    names = F.transform(updates, lambda e: e["key"])
    merged = F.map_from_entries(F.concat(F.filter("_theirs", lambda e: ~F.array_contains(names, e["key"])), updates))
    resolved = F.col("outcome") == "resolved"
    return joined.withColumn("outcome", outcome).select(
        "record_id", "url", "fetched_at", "response_id", "outcome", F.when(resolved, merged).alias("headers"), F.when(resolved, F.col("_payload")).alias("payload")
    )
