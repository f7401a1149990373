"""Dimension maintenance: calendar, type-1 price nodes, type-2 load zones.

Parquet has no MERGE, so every merge computes the next snapshot of the
dimension as a DataFrame; the caller stores it as a new table version.

Object snapshots may list one key twice with different attributes.  Such a
key is *ambiguous* in that snapshot: merging it would be a coin toss, so it is
skipped for that snapshot and reported instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlens.config import DEFAULT, MarketConfig
from gridlens.functions.expressions import date_parts
from gridlens.functions.keys import dense_ids
from gridlens.operators.staging import newest_snapshot
from gridlens.schemas import DIM_DDL

MEMBER_COLS = ["objectid", "objectname", "zone"]
SCD2_COLS = ["id", "objectid", "objectname", "zone", "valid_from", "valid_to", "is_current"]


# ---------------------------------------------------------------- calendar

def build_dim_datetime(stg_times: DataFrame) -> DataFrame:
    """One row per distinct calendar row, with calendar parts read from ``datetime``.

    ``marketday`` is copied from the feed: at midnight the calendar parts name
    the new date while the market day is still the previous one.
    """
    rows = stg_times.select(
        "datetime", "marketday", *date_parts("datetime"), "onpeak", "offpeak", "wepeak", "wdpeak"
    ).distinct()
    # The calendar has one row per market hour, so it is bounded by the length of
    # the time span, not by the data volume: one ordered numbering is cheap.
    ordered = Window.orderBy(*[F.asc_nulls_first(c) for c in
                               ["datetime", "marketday", "onpeak", "offpeak", "wepeak", "wdpeak"]])
    numbered = rows.withColumn("id", F.row_number().over(ordered).cast("bigint"))
    return numbered.select(*[c.split()[0] for c in DIM_DDL["dim_datetime"].split(", ")])


def dim_generation_type(spark: SparkSession, cfg: MarketConfig = DEFAULT) -> DataFrame:
    """The three fixed generation types, keyed by the ids the fact uses."""
    return spark.createDataFrame(cfg.generation_type_rows, DIM_DDL["dim_generation_type"])


# ---------------------------------------------------------------- members

def snapshot_members(objects: DataFrame, objecttype: str) -> DataFrame:
    """Distinct (as_of, objectid, objectname, zone) of one object type, all snapshots."""
    return objects.where(F.col("objecttype") == objecttype).select("as_of", *MEMBER_COLS).distinct()


def distinct_members(objects: DataFrame, objecttype: str = "price_node") -> DataFrame:
    """Distinct members of one type in the newest snapshot; text compared exactly."""
    return newest_snapshot(objects).where(F.col("objecttype") == objecttype).select(*MEMBER_COLS).distinct()


def flag_ambiguous(members: DataFrame) -> DataFrame:
    """Add ``variants``: distinct (objectname, zone) pairs of the key in its snapshot."""
    per_key = Window.partitionBy("as_of", "objectid")
    return members.withColumn("variants", F.count(F.lit(1)).over(per_key))


def ambiguous_keys(objects: DataFrame, objecttype: str) -> DataFrame:
    """Keys listed with more than one (objectname, zone) in a snapshot."""
    flagged = flag_ambiguous(snapshot_members(objects, objecttype))
    return (
        flagged.where(F.col("variants") > 1)
        .groupBy("as_of", "objectid")
        .agg(F.first("variants").alias("variants"))
        .withColumn("objecttype", F.lit(objecttype))
    )


def clean_members(objects: DataFrame, objecttype: str) -> DataFrame:
    """Snapshot members without ambiguous keys: at most one row per (as_of, objectid)."""
    flagged = flag_ambiguous(snapshot_members(objects, objecttype))
    return flagged.where(F.col("variants") == 1).drop("variants")


def newest_clean_members(objects: DataFrame, objecttype: str) -> tuple[DataFrame, Column]:
    """Members of the newest snapshot without ambiguous keys, and that snapshot's date."""
    latest = objects.agg(F.max("as_of").alias("_as_of"))
    members = clean_members(objects, objecttype)
    newest = members.join(F.broadcast(latest), members["as_of"] == latest["_as_of"]).drop("_as_of")
    return newest, latest


def before_newest(objects: DataFrame) -> DataFrame:
    """The object list without its newest snapshot (the state a merge starts from)."""
    latest = objects.agg(F.max("as_of").alias("_as_of"))
    return objects.join(F.broadcast(latest), objects["as_of"] < latest["_as_of"]).drop("_as_of")


# ---------------------------------------------------------------- type 1

def replay_scd1(objects: DataFrame, objecttype: str = "price_node") -> DataFrame:
    """Type-1 dimension after merging every snapshot in ``as_of`` order.

    Merging snapshot by snapshot leaves each key with the attributes of its last
    unambiguous listing, and keys never leave.  That closed form is one
    partially aggregated ``groupBy`` over all snapshots, however many there are.
    Ids are numbered per snapshot of first appearance, exactly as merging the
    snapshots one by one with :func:`scd1_merge` numbers them.
    """
    members = clean_members(objects, objecttype)
    per_key = members.groupBy("objectid").agg(
        F.max_by(F.struct("objectname", "zone"), "as_of").alias("last"),
        F.min("as_of").alias("first_seen"),
    )
    numbered = dense_ids(per_key, ["objectid"], segment="first_seen")
    return numbered.select("id", "objectid", "last.objectname", "last.zone")


def scd1_merge(target: DataFrame, source: DataFrame) -> DataFrame:
    """Merge a snapshot into a type-1 dimension.

    Matched keys keep their id and take the source's name and zone, even NULL;
    new keys get ids above the current maximum; keys missing from the source
    stay.  ``source`` must hold one row per key.
    """
    t = target.alias("t")
    s = source.select(*MEMBER_COLS).alias("s")
    joined = t.join(s, F.col("t.objectid") == F.col("s.objectid"), "full_outer")
    in_source = F.col("s.objectid").isNotNull()
    merged = joined.select(
        F.col("t.id").alias("id"),
        F.coalesce("t.objectid", "s.objectid").alias("objectid"),
        F.when(in_source, F.col("s.objectname")).otherwise(F.col("t.objectname")).alias("objectname"),
        F.when(in_source, F.col("s.zone")).otherwise(F.col("t.zone")).alias("zone"),
    )
    start = target.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_max")).first()["_max"] + 1
    new = dense_ids(merged.where(F.col("id").isNull()).drop("id"), ["objectid"], start=start)
    return merged.where(F.col("id").isNotNull()).unionByName(new.select("id", *MEMBER_COLS))


# ---------------------------------------------------------------- type 2

def differs(a: Column, b: Column, null_safe: bool) -> Column:
    """Whether two attribute values differ.

    By default a change to or from NULL does not count (plain ``!=``).  With
    ``null_safe`` exactly one NULL counts as a difference and two NULLs are equal.
    """
    if null_safe:
        return ~a.eqNullSafe(b)
    return F.coalesce(a != b, F.lit(False))


def scd2_close(target: DataFrame, source: DataFrame, as_of, null_safe: bool = False) -> DataFrame:
    """First step of a type-2 merge: close current versions the snapshot changes.

    ``source`` holds one row per key; ``as_of`` is a date or a one-row column
    frame's value.  A current version whose name or zone differs gets
    ``valid_to = as_of`` and ``is_current = false``; every other version stays.
    """
    t = target.alias("t")
    s = source.select(*MEMBER_COLS).alias("s")
    hit = F.col("t.is_current") & F.col("s.objectid").isNotNull() & (
        differs(F.col("t.objectname"), F.col("s.objectname"), null_safe)
        | differs(F.col("t.zone"), F.col("s.zone"), null_safe)
    )
    joined = t.join(s, (F.col("t.objectid") == F.col("s.objectid")) & F.col("t.is_current"), "left")
    as_of_col = as_of if isinstance(as_of, Column) else F.lit(as_of).cast("date")
    return joined.select(
        "t.id", "t.objectid", "t.objectname", "t.zone", "t.valid_from",
        F.when(hit, as_of_col).otherwise(F.col("t.valid_to")).alias("valid_to"),
        F.when(hit, F.lit(False)).otherwise(F.col("t.is_current")).alias("is_current"),
    )


def unmatched_members(closed: DataFrame, source: DataFrame) -> DataFrame:
    """Source rows whose key has no current version in the dimension."""
    current = closed.where(F.col("is_current")).select("objectid")
    return source.select(*MEMBER_COLS).join(current, "objectid", "left_anti")


def scd2_open(closed: DataFrame, source: DataFrame, as_of) -> DataFrame:
    """Second step: open a current version for every new or just-closed key.

    New ids start above the largest existing id, so they never collide with
    earlier versions (also across repeated loads).
    """
    as_of_col = as_of if isinstance(as_of, Column) else F.lit(as_of).cast("date")
    fresh = unmatched_members(closed, source).select(
        *MEMBER_COLS,
        as_of_col.alias("valid_from"),
        F.lit(None).cast("date").alias("valid_to"),
        F.lit(True).alias("is_current"),
    )
    start = closed.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_max")).first()["_max"] + 1
    opened = dense_ids(fresh, ["objectid"], start=start)
    return closed.select(*SCD2_COLS).unionByName(opened.select(*SCD2_COLS))


VERSION = "struct<objectname:string,zone:string,valid_from:date,valid_to:date,is_current:boolean>"


def _merge_listing(null_safe: bool):
    """Step of a fold over a key's listings in date order: the versions so far, after one more snapshot."""

    def merge(versions: Column, listing: Column) -> Column:
        last = F.get(versions, F.size(versions) - 1)
        opened = F.struct(
            listing["objectname"].alias("objectname"), listing["zone"].alias("zone"), listing["as_of"].alias("valid_from"),
            F.lit(None).cast("date").alias("valid_to"), F.lit(True).alias("is_current"),
        )
        closed = last.withField("valid_to", listing["as_of"]).withField("is_current", F.lit(False))
        changed = differs(last["objectname"], listing["objectname"], null_safe) | differs(last["zone"], listing["zone"], null_safe)
        earlier = F.slice(versions, 1, F.greatest(F.size(versions) - 1, F.lit(0)))
        return (
            F.when(F.size(versions) == 0, F.array(opened))
            .when(changed, F.concat(earlier, F.array(closed, opened)))
            .otherwise(versions)
        )

    return merge


def replay_scd2(objects: DataFrame, objecttype: str = "load_zone", null_safe: bool = False) -> DataFrame:
    """Type-2 history after merging every snapshot in ``as_of`` order.

    Equivalent to applying :func:`scd2_close` then :func:`scd2_open` once per
    snapshot, but done as one shuffle by key: each key's listings are folded
    in date order.  Versions are numbered per ``valid_from``, exactly as the
    step-by-step merge numbers the versions it opens, so ids never change when
    more snapshots are replayed and later versions have larger ids.  A key has at
    most one listing per snapshot, which bounds the arrays.
    """
    listings = clean_members(objects, objecttype).groupBy("objectid").agg(
        F.sort_array(F.collect_list(F.struct("as_of", "objectname", "zone"))).alias("listings")
    )
    history = F.aggregate("listings", F.array().cast(f"array<{VERSION}>"), _merge_listing(null_safe))
    versions = listings.select("objectid", F.inline(history))
    return dense_ids(versions, ["objectid"], segment="valid_from").select(*SCD2_COLS)
