"""The listing change feed: merging, history, quarantine and monitors.

The feed delivers insert / update / delete events per app, some twice and
some late. Merging is expressed as one aggregation per app over the start
snapshot and the events together, so it needs one shuffle and Spark combines
each task's rows per app before the shuffle (a hot app costs one partial row
per task, not one task for all its events):

* a start row acts like an event ordered before every real event that sets
  every field, NULLs included;
* for each field the winner is the latest row that either sets it
  (non-NULL value) or deletes the app; a delete resets the field to NULL;
* the app exists at the end when its latest applied row is not a delete.

Exact repeats of an event do not change a maximum, so the merge needs no
separate de-duplication pass.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions.parse import micros, normalized_op, seconds_between
from storelens.operators.aggregate import top_n_per_group
from storelens.operators.sequence import sequence_within_groups
from storelens.sources.lasting import merge_into, read_lasting, table_exists

VALUE_COLUMNS = ("minInstalls", "score", "price", "free", "adSupported", "genre", "title")
STATE_COLUMNS = ("title", "genre", "minInstalls", "score", "price", "free", "adSupported")
EVENT_COLUMNS = ("change_id", "appId", "op", "changed_at", "received_at", *VALUE_COLUMNS)

_FIRST = -(2**63) + 1  # orders start rows before every event; negation stays in range


def unique_events(updates: DataFrame) -> DataFrame:
    """One row per ``change_id`` (repeats are identical copies)."""
    return updates.dropDuplicates(["change_id"])


def _as_rows(start: DataFrame, events: DataFrame) -> DataFrame:
    """Start snapshot and applicable events as one stream of ordered rows."""
    start_rows = start.select(
        "appId",
        F.lit("S").alias("__op"),
        F.lit(_FIRST).alias("__t"),
        F.lit(_FIRST).alias("__id"),
        F.lit(None).cast("timestamp").alias("__changed_at"),
        *[F.col(c) for c in STATE_COLUMNS],
    )
    ev = events.select(
        "appId",
        normalized_op(F.col("op")).alias("__op"),
        micros("changed_at").alias("__t"),
        F.col("change_id").alias("__id"),
        F.col("changed_at").alias("__changed_at"),
        *[F.col(c) for c in STATE_COLUMNS],
    ).where(F.col("__op").isNotNull())
    return start_rows.unionByName(ev)


def merge_state(start: DataFrame, events: DataFrame) -> DataFrame:
    """Apply the events to the start snapshot; one row per app present at the end.

    ``start`` holds appId and the seven state columns as text; ``events`` holds
    feed rows (repeats allowed, unknown ops ignored).
    """
    rows = _as_rows(start, events)
    order = F.struct(F.col("__t"), F.col("__id"))
    is_delete = F.col("__op") == "D"

    def field(c: str) -> Column:
        relevant = (F.col("__op") == "S") | is_delete | F.col(c).isNotNull()
        value = F.when(is_delete, F.lit(None).cast("string")).otherwise(F.col(c))
        return F.max_by(value, F.when(relevant, order)).alias(c)

    merged = rows.groupBy("appId").agg(
        F.max_by(F.col("__op"), order).alias("__last_op"),
        F.max("__changed_at").alias("last_changed_at"),
        *[field(c) for c in STATE_COLUMNS],
    )
    return merged.where(F.col("__last_op") != "D").select("appId", *STATE_COLUMNS, "last_changed_at")


def _app_states(rows: DataFrame) -> DataFrame:
    """Per app, its last event and the last setting of each field, each with its
    place in the order of events. Of two states of an app, the later of each
    column is the state after both, so states merge in any order, any number of
    times."""
    is_delete = F.col("__op") == "D"
    settings = [
        F.max(F.when(
            (F.col("__op") == "S") | is_delete | F.col(c).isNotNull(),
            F.struct("__t", "__id", F.when(~is_delete, F.col(c)).alias("value")),
        )).alias(c)
        for c in STATE_COLUMNS
    ]
    last = F.struct("__t", "__id", F.col("__op").alias("op"), F.col("__changed_at").alias("changed_at"))
    return rows.groupBy("appId").agg(F.max(last).alias("last"), *settings)


def _later_states(states: DataFrame) -> DataFrame:
    """One state of each app. A column that only stored states have is handed on."""
    return states.groupBy("appId").agg(*[F.max(c).alias(c) for c in states.columns if c != "appId"])


def _present_apps(states: DataFrame) -> DataFrame:
    return states.where("last.op != 'D'").select(
        "appId", *[F.col(f"{c}.value").alias(c) for c in STATE_COLUMNS],
        F.col("last.changed_at").alias("last_changed_at"),
    )


def update_catalog(start: DataFrame, events: DataFrame, catalog_dir: str) -> DataFrame:
    """Merge change events into the lasting catalog under ``catalog_dir`` and return it.

    The first run creates the catalog from the ``start`` snapshot; later ones
    need only events that are new, but events may repeat, overlap earlier runs
    and arrive late. Each change counts once, in its place. Removed apps stay in
    the stored table, as a late event may still refer to them. Events with an
    unknown operation are set aside in a table of their own (``read_unknown_ops``).
    """
    spark = events.sparkSession
    catalog = os.path.join(catalog_dir, "catalog")
    unknown = events.where(normalized_op("op").isNull())
    merge_into(unknown, os.path.join(catalog_dir, "unknown_ops"), "change_id", unique_events, parts=1)
    rows = _as_rows(start.limit(0) if table_exists(spark, catalog) else start, events)
    return _present_apps(merge_into(_app_states(rows), catalog, "appId", _later_states, keeps_hash=True))


def read_catalog(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """The apps present in the lasting catalog."""
    return _present_apps(read_lasting(spark, os.path.join(catalog_dir, "catalog")))


def read_unknown_ops(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """The events that ``update_catalog`` set aside; there must be some."""
    return read_lasting(spark, os.path.join(catalog_dir, "unknown_ops"))


def start_state(latest: DataFrame) -> DataFrame:
    """The merge's start snapshot: the state columns of each app's latest scrape."""
    return latest.select("appId", *STATE_COLUMNS)


def snapshot_as_of(start: DataFrame, events: DataFrame, as_of) -> DataFrame:
    """The catalog as it stood at ``as_of``: only events changed at or before it."""
    return merge_state(start, events.where(F.col("changed_at") <= F.lit(as_of).cast("timestamp")))


def _touched_fields(start: DataFrame, events: DataFrame) -> DataFrame:
    """Start rows and events in order, each field as (reset, value) where the row
    touches it: a start row sets every field (NULLs included), a delete resets
    all, an insert or update sets its non-NULL values."""
    rows = _as_rows(start, events)
    is_delete = F.col("__op") == "D"
    return rows.select(
        "appId", "__op", "__t", "__id", "__changed_at",
        *[F.when((F.col("__op") == "S") | is_delete | F.col(c).isNotNull(),
                 F.struct(is_delete.alias("reset"), F.col(c).alias("value"))).alias(c)
          for c in STATE_COLUMNS],
    )


def _with_versions(touched: DataFrame) -> DataFrame:
    """Add to each row the state it left each field in (``fill_<field>``, the last
    setting so far) and the time of the app's next row. Both come from one
    ``sequence_within_groups`` pass, which stays balanced when one app has a
    huge number of events."""
    once = touched.select("appId", "__op", "__t", "__id", "__changed_at", *STATE_COLUMNS).dropDuplicates(
        ["appId", "__t", "__id"]
    )
    return sequence_within_groups(
        once, ["appId"], ["__t", "__id"], fill_forward=list(STATE_COLUMNS), next_=["__changed_at"], position_col="__pos",
    )


def _versions(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("__op") != "D").select(
        "appId",
        F.when(F.col("__op") != "S", F.col("__id")).alias("change_id"),
        F.col("__changed_at").alias("valid_from"),
        F.col("next___changed_at").alias("valid_to"),
        *[F.when(~F.col(f"fill_{c}.reset"), F.col(f"fill_{c}.value")).alias(c) for c in STATE_COLUMNS],
        F.col("next___changed_at").isNull().alias("is_current"),
    )


def listing_history(start: DataFrame, events: DataFrame) -> DataFrame:
    """Every state each listing held: one version per start row and per
    applied insert or update; deletes close the previous version."""
    return _versions(_with_versions(_touched_fields(start, events)))


def update_history(start: DataFrame, events: DataFrame, history_dir: str) -> DataFrame:
    """Merge change events into the lasting history at ``history_dir`` and return it.

    Runs, repeats and late events work as in ``update_catalog``. New versions
    close those they follow; a late event also corrects the versions after it.
    """
    start = start.limit(0) if table_exists(events.sparkSession, history_dir) else start
    return _versions(merge_into(_touched_fields(start, events), history_dir, "appId", _with_versions))


def rejected_updates(updates: DataFrame) -> DataFrame:
    """Events that cannot be applied, each with the first reason it fails."""
    ev = unique_events(updates)
    op = normalized_op(F.col("op"))
    all_null = F.lit(True)
    for c in VALUE_COLUMNS:
        all_null = all_null & F.col(c).isNull()
    reason = (
        F.when(op.isNull(), F.lit("bad_op"))
        .when(F.col("appId").isNull() | (F.regexp_replace("appId", r"(?U)\s", "") == ""), F.lit("blank_app"))
        .when(F.col("received_at") < F.col("changed_at"), F.lit("arrived_early"))
        .when(op.isin("I", "U") & all_null, F.lit("empty_change"))
    )
    return ev.select("change_id", "appId", "op", "changed_at", "received_at", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def app_change_activity(updates: DataFrame) -> DataFrame:
    ev = unique_events(updates)
    is_delete = F.upper(F.trim(F.col("op"))).isin("D", "DELETE")
    return ev.groupBy("appId").agg(
        F.count(F.lit(1)).alias("changes"),
        F.count_if(is_delete).alias("deletes"),
        F.min("changed_at").alias("first_changed_at"),
        F.max("changed_at").alias("last_changed_at"),
    )


def change_sessions(updates: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Bursts of changes per app separated by ``gap_minutes`` of quiet."""
    ev = unique_events(updates).select("appId", "change_id", "changed_at")
    seq = sequence_within_groups(ev, ["appId"], ["changed_at", "change_id"], prev=["changed_at"])
    gap = micros("changed_at") - micros("prev_changed_at")
    starts = seq.withColumn(
        "__new", F.when(F.col("prev_changed_at").isNull() | (gap >= gap_minutes * 60 * 1_000_000), 1).otherwise(0)
    )
    numbered = sequence_within_groups(
        starts.select("appId", "change_id", "changed_at", "__new"),
        ["appId"], ["changed_at", "change_id"], running_sums=["__new"],
    )
    return numbered.groupBy("appId", "cum___new").agg(
        F.min("changed_at").alias("session_start"),
        F.max("changed_at").alias("session_last"),
        F.count(F.lit(1)).alias("changes"),
    ).drop("cum___new")


def late_arrivals(updates: DataFrame, late_seconds: int = 3600) -> DataFrame:
    ev = unique_events(updates)
    delay = seconds_between("changed_at", "received_at")
    return ev.groupBy(F.to_date("changed_at").alias("day")).agg(
        F.count(F.lit(1)).alias("changes"),
        F.count_if(delay > late_seconds).alias("late_changes"),
        F.max(delay).alias("max_delay_seconds"),
    )


def busiest_apps_per_day(updates: DataFrame, n: int = 3) -> DataFrame:
    ev = unique_events(updates)
    counts = ev.groupBy(F.to_date("changed_at").alias("day"), "appId").agg(F.count(F.lit(1)).alias("changes"))
    ranked = top_n_per_group(counts, ["day"], [F.desc("changes"), F.asc("appId")], n, "day_rank")
    return ranked.select("day", F.col("day_rank").cast("int"), "appId", "changes")


def update_delay_quantiles_approx(updates: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate delay percentiles per operation (rank error about 1/accuracy)."""
    ev = unique_events(updates).select(
        normalized_op(F.col("op")).alias("op"), seconds_between("changed_at", "received_at").alias("delay")
    ).where(F.col("op").isNotNull())
    q = F.percentile_approx("delay", [0.5, 0.9, 0.99], accuracy)
    per_op = ev.groupBy("op").agg(F.count(F.lit(1)).alias("events"), q.alias("__q"))
    return per_op.select(
        "op", "events",
        F.col("__q")[0].alias("p50_delay_seconds"),
        F.col("__q")[1].alias("p90_delay_seconds"),
        F.col("__q")[2].alias("p99_delay_seconds"),
    )


def current_apps_per_genre(current: DataFrame) -> DataFrame:
    return current.groupBy("genre").agg(F.count(F.lit(1)).alias("apps"))


def developer_churn(owners: DataFrame, current: DataFrame) -> DataFrame:
    """Publishers whose live app count fell between the start snapshot and
    the merged catalog.

    ``owners`` holds ``appId`` and ``developerId`` of every app in the start
    snapshot; ``current`` is the merged catalog. The feed carries no
    publisher, so apps it inserts are not counted for anyone, and an app
    deleted and inserted again is live. Both sides are keyed by ``appId``, so
    the left join lines up on that key; the per-publisher counts combine in
    each task before the shuffle, so a publisher owning a large share of the
    catalog stays one partial row per task.
    """
    live = current.select("appId", F.lit(True).alias("__live"))
    counts = (
        owners.where(F.col("developerId").isNotNull())
        .join(live, "appId", "left")
        .groupBy("developerId")
        .agg(F.count(F.lit(1)).alias("apps_before"), F.count("__live").alias("apps_after"))
    )
    return counts.where(F.col("apps_after") < F.col("apps_before")).select(
        "developerId", "apps_before", "apps_after",
        (F.col("apps_before") - F.col("apps_after")).alias("apps_dropped"),
    )
