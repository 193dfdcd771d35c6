"""Reports that read the change feed against the catalog's states over time.

``start`` is the snapshot that the feed applies to and ``events`` the feed's
rows, as in ``storelens.plans.changes``: events may repeat and arrive late, and
those with an unknown operation don't count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.parse import lenient_float, micros, normalized_op, seconds_between
from storelens.operators.sequence import sequence_within_groups
from storelens.plans.changes import STATE_COLUMNS, listing_history, unique_events


def _applied(events: DataFrame, *columns: str) -> DataFrame:
    """Each event that applies, once, with its operation as I, U or D."""
    once = unique_events(events.withColumn("op", normalized_op("op")).where("op IS NOT NULL"))
    return once.select("appId", "op", "changed_at", "change_id", *columns)


def feed_scrape_audit(raw: DataFrame, events: DataFrame) -> DataFrame:
    """Scraped values that differ from what the feed had last said at that moment.

    An as-of join: scrapes and events form one sequence per app in which each
    field's last setting is carried forward, up to the scrapes. A delete clears
    the fields, so only apps that the feed holds present are compared. The feed
    starts from nothing here; what it never mentioned gives no rows.
    """
    is_delete = F.col("op") == "D"
    said = _applied(events, *STATE_COLUMNS).select(
        "appId", F.col("changed_at").alias("at"), F.lit(0).alias("is_scrape"), F.col("change_id").alias("id"),
        *[F.when(is_delete | F.col(c).isNotNull(), F.struct(F.when(~is_delete, F.col(c)).alias("value"), "changed_at")).alias(c)
          for c in STATE_COLUMNS],
    )
    # One row for each scrape; copies of a row are equal in all fields.
    scrapes = raw.select("appId", "scrapedAt", *STATE_COLUMNS).dropDuplicates(["appId", "scrapedAt"])
    scrapes = scrapes.join(events.select("appId").distinct(), "appId", "left_semi").select(
        "appId", F.col("scrapedAt").try_cast("timestamp_ntz").alias("at"), F.lit(1).alias("is_scrape"), F.lit(0).alias("id"),
        F.struct(*STATE_COLUMNS).alias("scraped"),
    )
    both = said.unionByName(scrapes, allowMissingColumns=True)
    carried = sequence_within_groups(both, ["appId"], ["at", "is_scrape", "id"], fill_forward=STATE_COLUMNS)
    fields = F.array(*[
        F.struct(
            F.lit(c).alias("field"), F.col(f"scraped.{c}").alias("scraped_value"),
            F.col(f"fill_{c}.value").alias("feed_value"), F.col(f"fill_{c}.changed_at").alias("fed_at"),
        )
        for c in STATE_COLUMNS
    ])
    return carried.where("is_scrape = 1").select("appId", F.col("at").alias("scraped_at"), F.inline(fields)).where(
        F.col("feed_value").isNotNull() & ~F.col("feed_value").eqNullSafe(F.col("scraped_value"))
    )


def daily_catalog_size(start: DataFrame, events: DataFrame) -> DataFrame:
    """Apps in the catalog at the end of each day, gained and lost since the day before.

    Each app's events of a day shrink to whether it was present at the day's end.
    Only days on which that changed count, and their sums run over a full
    calendar from the feed's first day to its last. An app removed and back on
    the same day counts in neither.
    """
    at_end = F.max_by(F.col("op") != "D", F.struct("changed_at", "change_id"))
    days = _applied(events).groupBy("appId", F.to_date("changed_at").alias("day")).agg(at_end.alias("present"))
    known = start.select("appId", F.lit(None).cast("date").alias("day"), F.lit(True).alias("present"))
    before = F.lag("present", 1, False).over(Window.partitionBy("appId").orderBy(F.asc_nulls_first("day")))
    turns = days.unionByName(known).withColumn("before", before).where("day IS NOT NULL AND present != before")
    per_day = turns.groupBy("day").agg(
        F.count_if("present").alias("added"), F.count_if(~F.col("present")).alias("removed")
    )
    span = events.agg(F.to_date(F.min("changed_at")).alias("first"), F.to_date(F.max("changed_at")).alias("last"))
    calendar = span.where("first IS NOT NULL").select(F.explode(F.sequence("first", "last")).alias("day"))
    filled = calendar.join(per_day, "day", "left").na.fill(0, ["added", "removed"])
    # One row a day: the running sum is short, whatever the size of the catalog.
    gained = F.sum(F.col("added") - F.col("removed")).over(Window.partitionBy().orderBy("day"))
    return filled.select(
        "day", (start.agg(F.count(F.lit(1))).scalar() + gained).alias("live_apps"), "added", "removed"
    )


def app_outages(start: DataFrame, events: DataFrame) -> DataFrame:
    """Each period in which an app was gone, from the delete that removed it to its return.

    Events are numbered by how often the app had been present before, so the
    deletes between two such moments share a number: the first of them opens the
    outage and the next insert or update ends it. Deletes of an app that was
    never present have number 0 and open none.
    """
    changes = _applied(events)
    present = start.join(changes.select("appId").distinct(), "appId", "left_semi").select("appId", F.lit("S").alias("op"))
    rows = changes.unionByName(present, allowMissingColumns=True).select(
        "*", F.coalesce(micros("changed_at"), F.lit(-(2**62))).alias("t"), F.coalesce("change_id", F.lit(0)).alias("id"),
        F.when(F.col("op") != "D", 1).otherwise(0).alias("is_present"),
    )
    numbered = sequence_within_groups(rows, ["appId"], ["t", "id"], running_sums=["is_present"])
    event = F.struct("t", "id", "changed_at", "change_id")
    ends = numbered.select(
        "appId",
        F.when(F.col("is_present") == 0, F.col("cum_is_present")).otherwise(F.col("cum_is_present") - 1).alias("number"),
        F.when(F.col("is_present") == 0, event).alias("removal"),
        F.when(F.col("is_present") == 1, F.col("changed_at")).alias("returned_at"),
    ).where("number > 0")
    outages = ends.groupBy("appId", "number").agg(F.min("removal").alias("removal"), F.min("returned_at").alias("returned_at"))
    return outages.where("removal IS NOT NULL").select(
        "removal.change_id", "appId", F.col("removal.changed_at").alias("removed_at"), "returned_at",
        (seconds_between("removal.changed_at", "returned_at") / 3600).alias("hours_gone"),
    )


def catalog_diff(start: DataFrame, events: DataFrame, since: str, until: str) -> DataFrame:
    """What changed in the catalog between two instants: apps added and removed,
    and each field of the others that differs, with both values.

    Both states come from one aggregation over the feed. Apps that no event
    touches up to the later instant can't differ and are left out early.
    """
    instants = {"old": F.lit(since).cast("timestamp_ntz"), "new": F.lit(until).cast("timestamp_ntz")}
    changes = _applied(events, *STATE_COLUMNS).where(F.col("changed_at") <= F.greatest(*instants.values()))
    known = start.select("appId", *STATE_COLUMNS).join(changes.select("appId").distinct(), "appId", "left_semi")
    rows = changes.unionByName(known.withColumn("op", F.lit("S")), allowMissingColumns=True)
    order = F.struct(F.coalesce(micros("changed_at"), F.lit(-(2**62))), F.coalesce("change_id", F.lit(0)))
    sets_all = F.col("op").isin("S", "D")

    def last(value: Column, of: Column, at: Column) -> Column:
        seen = F.col("changed_at").isNull() | (F.col("changed_at") <= at)
        return F.max_by(value, F.when(seen & of, order))

    states = rows.groupBy("appId").agg(*[
        column
        for name, at in instants.items()
        for column in (
            F.coalesce(last(F.col("op") != "D", F.lit(True), at), F.lit(False)).alias(f"{name}_present"),
            *[last(F.when(F.col("op") != "D", F.col(c)), sets_all | F.col(c).isNotNull(), at).alias(f"{name}_{c}")
              for c in STATE_COLUMNS],
        )
    ])

    def row(change: str, field: Column, old: Column, new: Column) -> Column:
        return F.struct(F.lit(change).alias("change"), field.alias("field"), old.alias("old_value"), new.alias("new_value"))

    none = F.lit(None).cast("string")
    old, new = F.col("old_present"), F.col("new_present")
    found = [F.when(new & ~old, row("added", none, none, none)), F.when(old & ~new, row("removed", none, none, none))] + [
        F.when(old & new & ~F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}")),
               row("changed", F.lit(c), F.col(f"old_{c}"), F.col(f"new_{c}")))
        for c in STATE_COLUMNS
    ]
    return states.select("appId", F.inline(F.filter(F.array(*found), lambda r: r.isNotNull())))


def reconciled_catalog(raw: DataFrame, events: DataFrame) -> DataFrame:
    """One current record per app, each field from the source that saw it last.

    Scrapes and events are sightings of an app in one order of time, scrapes first
    at the same instant. A field keeps its latest value that isn't NULL; a delete
    clears all fields, and an app last seen deleted has no record. A scrape without
    a readable time counts as the earliest. One aggregation does it all, so repeated
    rows and busy apps need no care.
    """
    scrapes = raw.select(
        "appId", F.col("scrapedAt").try_cast("timestamp_ntz").alias("at"), F.lit(0).alias("is_event"),
        F.lit(0).cast("long").alias("id"), F.lit("S").alias("op"), *STATE_COLUMNS,
    )
    said = events.select(
        "appId", F.col("changed_at").cast("timestamp_ntz").alias("at"), F.lit(1).alias("is_event"),
        F.col("change_id").alias("id"), normalized_op("op").alias("op"), *STATE_COLUMNS,
    ).where("op IS NOT NULL")
    is_delete = F.col("op") == "D"
    latest = [
        F.max(F.when(
            is_delete | F.col(c).isNotNull(), F.struct("at", "is_event", "id", F.when(~is_delete, F.col(c)).alias("value"))
        )).alias(c)
        for c in STATE_COLUMNS
    ]
    apps = scrapes.unionByName(said).groupBy("appId").agg(F.max(F.struct("at", "is_event", "id", "op")).alias("last"), *latest)
    return apps.where("last.op != 'D'").select(
        "appId", *[F.col(f"{c}.value").alias(c) for c in STATE_COLUMNS], F.col("last.at").alias("last_seen_at"),
        F.when(F.col("last.is_event") == 1, "feed").otherwise("scrape").alias("last_source"),
    )


def app_price_index(start: DataFrame, events: DataFrame) -> DataFrame:
    """Monthly price index of paid apps, each compared only with itself.

    An app is matched in a month if it is in the catalog with a price above 0 at the
    end of this month and of the one before. ``price_change`` is the geometric mean
    of new price over old, and ``price_index`` chains the changes from 100. Months
    run from the first event to the last, in UTC, quiet ones included.

    Only versions that were current at some month's end count. One that lasted over
    several adds a gain and a loss to a running total, not a row for each month.
    """
    def month(c: str | Column) -> Column:
        return F.year(c) * 12 + F.month(c) - 1

    first, last = events.agg(F.min(month("changed_at")), F.max(month("changed_at"))).first()
    price = lenient_float("price", "double")
    versions = listing_history(start, events).select(
        "appId", F.coalesce(month("valid_from"), F.lit(first) - 1).alias("since"), F.coalesce(month("valid_to") - 1, F.lit(last)).alias("until"),
        F.when((price > 0) & (price < float("inf")), price).alias("price"),
    ).where("since <= until")
    # An app has one such version a month at most.
    following = Window.partitionBy("appId").orderBy("since")
    next_price = F.when(F.lead("since").over(following) == F.col("until") + 1, F.lead("price").over(following))
    none = F.lit(0.0)

    def step(month: Column, unchanged: int, changed: Column, growth: Column) -> Column:
        return F.struct(month.alias("month"), F.lit(unchanged).alias("unchanged"), changed.alias("changed"), growth.alias("growth"))

    growth = F.coalesce(F.log(F.col("next_price") / F.col("price")), none)
    steps = versions.withColumn("next_price", next_price).where("price IS NOT NULL").select(F.inline(F.array(
        step(F.col("since") + 1, 1, F.lit(0), none),
        step(F.col("until") + 1, -1, F.col("next_price").isNotNull().cast("int"), growth),
    )))
    calendar = events.sparkSession.range(first or 0, (last or -1) + 1).select(F.col("id").alias("month"))
    # From here on there is one row for each month.
    months = calendar.join(steps.groupBy("month").agg(*(F.sum(c).alias(c) for c in ("unchanged", "changed", "growth"))), "month", "left")
    so_far = Window.orderBy("month")
    matched = F.coalesce(F.sum("unchanged").over(so_far), F.lit(0)) + F.coalesce("changed", F.lit(0))
    change = F.when(F.col("matched_apps") > 0, F.coalesce("growth", none) / F.col("matched_apps"))
    return months.withColumn("matched_apps", matched).withColumn("change", change).select(
        F.make_date(F.floor(F.col("month") / 12).cast("int"), (F.col("month") % 12 + 1).cast("int"), F.lit(1)).alias("month"),
        "matched_apps", F.exp("change").alias("price_change"),
        (100 * F.exp(F.coalesce(F.sum("change").over(so_far), none))).alias("price_index"),
    )
