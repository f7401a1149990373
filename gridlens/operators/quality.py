"""Data-quality checks on the raw feeds: repeats, conflicts, gaps, lateness, quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlens.config import DEFAULT, MarketConfig
from gridlens.functions.expressions import hour_ending, hours_between
from gridlens.operators.market import calendar_datetimes


def duplicate_source_rows(prices: DataFrame, keys: tuple[str, ...] = ("objectid", "datetime", "iso")) -> DataFrame:
    """Keys that occur more than once, with their row and distinct-row counts.

    Two partially aggregated levels: whole rows first (NULLs compare equal in
    grouping), then keys, so a key with a third of all rows is still spread.
    """
    whole = prices.groupBy(*prices.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_key = whole.groupBy(*keys).agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
    return per_key.where(F.col("rows") > 1)


def conflicting_object_keys(objects: DataFrame) -> DataFrame:
    """(as_of, objectid) listed with more than one distinct set of attributes."""
    whole = objects.groupBy("as_of", "objectid", "objectname", "objecttype", "zone", "iso").agg(
        F.count(F.lit(1)).alias("_n")
    )
    per_key = whole.groupBy("as_of", "objectid").agg(
        F.count(F.lit(1)).alias("variants"), F.sum("_n").alias("rows")
    )
    return per_key.where(F.col("variants") > 1)


ATTRS = ["objectname", "objecttype", "zone", "iso"]


def object_snapshot_changes(objects: DataFrame) -> DataFrame:
    """Objects added, removed or changed between consecutive snapshots.

    Keys ambiguous in either snapshot of a pair are left out.  Each snapshot is
    moved onto the date of the next one and compared with a full outer join on
    (as_of, objectid); the list of snapshot dates is tiny and broadcast.
    """
    listed = objects.select("as_of", "objectid", *ATTRS).distinct()
    listed = listed.withColumn("_variants", F.count(F.lit(1)).over(Window.partitionBy("as_of", "objectid")))
    dates = objects.select("as_of").distinct()
    pairs = dates.select(
        F.col("as_of").alias("prev"), F.lead("as_of").over(Window.orderBy("as_of")).alias("as_of")
    ).where(F.col("as_of").isNotNull())
    old = (
        listed.join(pairs, listed["as_of"] == pairs["prev"])
        .select(pairs["as_of"], "objectid", "_variants", *ATTRS)
        .alias("o")
    )
    new = listed.join(pairs.select("as_of"), "as_of").alias("n")
    joined = old.join(new, ["as_of", "objectid"], "full_outer")
    o_present = F.col("o._variants").isNotNull()
    n_present = F.col("n._variants").isNotNull()
    unambiguous = (F.coalesce(F.col("o._variants"), F.lit(1)) == 1) & (F.coalesce(F.col("n._variants"), F.lit(1)) == 1)
    changed = F.lit(False)
    for a in ATTRS:
        changed = changed | ~F.col(f"o.{a}").eqNullSafe(F.col(f"n.{a}"))
    change = F.when(~o_present, F.lit("added")).when(~n_present, F.lit("removed")).when(changed, F.lit("changed"))
    return (
        joined.where(unambiguous)
        .select(
            "as_of", "objectid", change.alias("change"),
            F.col("o.objectname").alias("old_name"), F.col("n.objectname").alias("new_name"),
            F.col("o.zone").alias("old_zone"), F.col("n.zone").alias("new_zone"),
        )
        .where(F.col("change").isNotNull())
    )


def calendar_position(ends: DataFrame, cal: DataFrame) -> DataFrame:
    """Per instant ``t``: calendar datetimes at or before it (``le``) and equal to it (``eq``).

    Calendar datetimes are counted per date, and a running total over the
    dates gives the datetimes of all earlier dates; it runs over one row per
    date, so it is bounded by the calendar's length.  Only the datetimes of
    ``t``'s own date (a day's hours) are compared with ``t``, so no instant
    meets the whole calendar.
    """
    cal_d = cal.select("datetime", F.to_date("datetime").alias("_day"))
    ends_d = ends.select("t", F.to_date("t").alias("_day"))
    per_day = (
        cal_d.groupBy("_day").agg(F.count(F.lit(1)).alias("_n"))
        .unionByName(ends_d.select("_day", F.lit(0).cast("bigint").alias("_n")))
        .groupBy("_day").agg(F.sum("_n").alias("_n"))
    )
    earlier = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    before = per_day.select("_day", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    same_day = ends_d.join(cal_d, "_day", "left").groupBy("t", "_day").agg(
        F.count(F.when(F.col("datetime") <= F.col("t"), 1)).alias("_le"),
        F.count(F.when(F.col("datetime") == F.col("t"), 1)).alias("eq"),
    )
    return same_day.join(before, "_day", "left").select(
        "t", (F.coalesce("_before", F.lit(0)) + F.col("_le")).alias("le"), "eq"
    )


def price_node_coverage(prices: DataFrame, times: DataFrame, cfg: MarketConfig = DEFAULT) -> DataFrame:
    """Per node: first and last hour, hours with a day-ahead price, calendar hours in between.

    The calendar position of an instant is looked up for the distinct span
    endpoints only (few, however many nodes there are).
    """
    main = prices.where(F.col("iso") == cfg.price_iso)
    cal = calendar_datetimes(times, cfg)
    spans = main.groupBy("objectid").agg(F.min("datetime").alias("first_hour"), F.max("datetime").alias("last_hour"))
    priced = (
        main.where(F.col("dalmp").isNotNull())
        .select("objectid", "datetime")
        .distinct()
        .join(cal, "datetime")
        .groupBy("objectid")
        .agg(F.count(F.lit(1)).alias("priced_hours"))
    )
    ends = spans.select(F.col("first_hour").alias("t")).union(spans.select(F.col("last_hour").alias("t"))).distinct()
    counted = calendar_position(ends, cal)
    lo = counted.select(F.col("t").alias("first_hour"), (F.col("le") - F.col("eq")).alias("_before"))
    hi = counted.select(F.col("t").alias("last_hour"), F.col("le").alias("_upto"))
    out = spans.join(lo, "first_hour").join(hi, "last_hour").join(priced, "objectid", "left")
    return out.select(
        "objectid", "first_hour", "last_hour",
        F.coalesce("priced_hours", F.lit(0)).cast("bigint").alias("priced_hours"),
        (F.col("_upto") - F.col("_before")).cast("bigint").alias("expected_hours"),
    )


def gen_reading_gaps(gen: DataFrame, times: DataFrame, start: str, end: str,
                     cfg: MarketConfig = DEFAULT) -> DataFrame:
    """Calendar hours in [start, end] where the system zone has no usable wind or solar reading."""
    hours = calendar_datetimes(times, cfg).where(
        (F.col("datetime") >= F.lit(start).cast("timestamp_ntz")) & (F.col("datetime") <= F.lit(end).cast("timestamp_ntz"))
    )
    series = [cfg.wind_actual_series, cfg.solar_actual_series]
    expected = hours.select("datetime", F.explode(F.array(*[F.lit(s).cast("bigint") for s in series])).alias("datatypeid"))
    labelled = (
        gen.where(
            (F.col("objectid") == cfg.zone_objectid) & F.col("datatypeid").isin(*series) & F.col("value").isNotNull()
        )
        .select(hour_ending("datetime").alias("datetime"), "datatypeid")
        .distinct()
    )
    return expected.join(labelled, ["datetime", "datatypeid"], "left_anti")


def late_arrival_report(prices: DataFrame, gen: DataFrame, late_after_hours: float = 24.0) -> DataFrame:
    """Per feed and day: rows, rows later than a day, and the largest delay in hours."""

    def per_day(df: DataFrame, feed: str) -> DataFrame:
        delay = hours_between("datetime", "received_at")
        return (
            df.select(F.to_date("datetime").alias("day"), delay.alias("delay"))
            .groupBy("day")
            .agg(
                F.count(F.lit(1)).alias("rows"),
                F.count(F.when(F.col("delay") > late_after_hours, 1)).alias("late_rows"),
                F.max("delay").alias("max_delay_hours"),
            )
            .select(F.lit(feed).alias("feed"), "day", "rows", "late_rows", "max_delay_hours")
        )

    return per_day(prices, "node_prices").unionByName(per_day(gen, "gen_readings"))


def null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, NULLs per column and exactly repeated rows of one table, one output row per column.

    One pass: whole rows are grouped (NULLs compare equal), and every figure is
    summed from those groups.
    """
    whole = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    totals = whole.agg(
        F.sum("_n").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        *[F.sum(F.when(F.col(c).isNull(), F.col("_n")).otherwise(0)).alias(f"nulls_{i}") for i, c in enumerate(df.columns)],
    )
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c.lower()).alias("column_name"), F.col(f"nulls_{i}").cast("bigint").alias("nulls"))
        for i, c in enumerate(df.columns)
    ]))
    return totals.select(
        F.lit(table_name).alias("table_name"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        "distinct_rows",
        stacked.alias("c"),
    ).select(
        "table_name", "c.column_name", "rows", "c.nulls",
        (F.col("rows") - F.col("distinct_rows")).cast("bigint").alias("repeated_rows"),
    )


def column_report(table: DataFrame, name: str, references: dict[str, DataFrame] | None = None) -> DataFrame:
    """Per column of a stored table: its type, rows, NULLs, repeated ids and references that lead nowhere.

    ``references`` names the dimension that a key column points to.  Keys are
    counted per value before they are looked up, so a dimension meets each key
    once, however many rows carry it.
    """
    types = F.create_map(*[F.lit(x) for f in table.schema.fields for x in (f.name, f.dataType.simpleString())])
    counted = table.agg(
        F.count(F.lit(1)).alias("rows"), *[F.count(F.when(F.col(c).isNull(), 1)).alias(f"null_{c}") for c in table.columns]
    )
    report = counted.select("rows", F.explode(F.create_map(
        *[x for c in table.columns for x in (F.lit(c), F.col(f"null_{c}"))]
    )).alias("column_name", "nulls"))
    parts = []
    if "id" in table.columns:
        ids = table.where(F.col("id").isNotNull()).groupBy("id").count()
        parts.append(ids.agg(F.lit("id").alias("column_name"), F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).alias("repeats")))
    for column, dimension in (references or {}).items():
        known = dimension.select(F.col("id").alias(column)).distinct()
        lost = table.groupBy(column).count().join(known, column, "left_anti")
        parts.append(lost.agg(F.lit(column).alias("column_name"), F.coalesce(F.sum("count"), F.lit(0)).alias("unresolved")))
    for part in parts:
        report = report.unionByName(part, allowMissingColumns=True)
    wanted = [F.max(c).alias(c) if c in report.columns else F.lit(None).cast("bigint").alias(c)
              for c in ("rows", "nulls", "repeats", "unresolved")]
    return report.groupBy("column_name").agg(*wanted).select(
        F.lit(name).alias("table_name"), "column_name", types[F.col("column_name")].alias("data_type"),
        "rows", "nulls", "repeats", "unresolved",
    )


def quarantine_prices(prices: DataFrame, times: DataFrame, objects: DataFrame,
                      cfg: MarketConfig = DEFAULT) -> DataFrame:
    """Main-market prices with ``reason``: NULL for loadable rows, else the first failing check.

    Checks in order: 'null_price' (no day-ahead price), 'unknown_hour' (not a
    calendar datetime), 'unknown_node' (never listed as a price node).
    """
    main = prices.where(F.col("iso") == cfg.price_iso)
    hours = calendar_datetimes(times, cfg).select("datetime", F.lit(True).alias("_known_hour"))
    nodes = (
        objects.where(F.col("objecttype") == cfg.price_node_type)
        .select("objectid").distinct().select("objectid", F.lit(True).alias("_known_node"))
    )
    tagged = main.join(hours, "datetime", "left").join(nodes, "objectid", "left")
    reason = (
        F.when(F.col("dalmp").isNull(), F.lit("null_price"))
        .when(F.col("_known_hour").isNull(), F.lit("unknown_hour"))
        .when(F.col("_known_node").isNull(), F.lit("unknown_node"))
    )
    return tagged.select("objectid", "datetime", "dalmp", "rtlmp", "iso", "received_at", reason.alias("reason"))
