"""Runnable jobs: each takes a SparkSession and the folder holding the input
tables (one ``<name>.parquet`` dataset per table) and returns a DataFrame.

These are the entry points a scheduler or a notebook calls. The plans they
wire together are pure ``DataFrame -> DataFrame`` functions in
``storelens.plans``; the jobs only read tables, and write the tables a job
is meant to produce (prepared catalog, snapshots, quarantines).
"""

from __future__ import annotations

import json
import logging
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.operators.aggregate import group_aggregate as grouped
from storelens.plans import app_pages, approx, changes, developers, feed_reports, genres, listings, loads, mining, star_schema, stats, suite
from storelens.plans import catalog as cat
from storelens.plans import reports as rep
from storelens.sources.keyvalue import read_lines, write_key_value
from storelens.sources.tables import lasting_dir, read_table, run_dir, shared_dir, write_table

LISTINGS = "app_listings"
UPDATES = "listing_updates"
ACCOUNTS = "developer_accounts"
GENRES = "genre_catalog"

# Columns of the listing state the change feed updates.
STATE = ["title", "genre", "minInstalls", "score", "price", "free", "adSupported"]


def raw_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, LISTINGS)


def prepared(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The prepared catalog, planned from the raw export (not materialized)."""
    return cat.prepare_catalog(raw_listings(spark, tables_dir))


def latest(spark: SparkSession, tables_dir: str, columns=None) -> DataFrame:
    """The current snapshot, carrying only ``columns`` (all when None)."""
    return cat.latest_listing_per_app(raw_listings(spark, tables_dir), columns)


# ---- preparation ----------------------------------------------------------

def typed_catalog(spark, tables_dir):
    return cat.typed_catalog(raw_listings(spark, tables_dir))


def drop_incomplete(spark, tables_dir):
    return cat.drop_incomplete(typed_catalog(spark, tables_dir))


def drop_duplicates(spark, tables_dir):
    return cat.drop_duplicates(drop_incomplete(spark, tables_dir))


def prepare_catalog(spark, tables_dir):
    """Prepare the catalog and write it as a table every report can read."""
    path = os.path.join(run_dir(spark, "prepared_catalog"), "prepared_catalog")
    return write_table(prepared(spark, tables_dir), path)


def rejected_listings(spark, tables_dir):
    """Quarantine the rows cleaning drops, written as a table."""
    path = os.path.join(run_dir(spark, "rejected_listings"), "rejected_listings")
    return write_table(cat.rejected_listings(typed_catalog(spark, tables_dir)), path)


def closed_range_bins(spark, tables_dir):
    return cat.closed_range_bins(prepared(spark, tables_dir))


def latest_listing_per_app(spark, tables_dir):
    """Write the current snapshot as a table, replaced on each run."""
    return write_table(latest(spark, tables_dir), lasting_dir(spark, tables_dir, "latest_listing_per_app"))


def rescrape_drift(spark, tables_dir):
    return cat.rescrape_drift(raw_listings(spark, tables_dir))


def conflicting_listings(spark, tables_dir):
    return cat.conflicting_listings(prepared(spark, tables_dir))


def column_quality_profile(spark, tables_dir):
    return stats.column_quality_profile(raw_listings(spark, tables_dir))


# ---- coded reports --------------------------------------------------------

def free_paid_install_distribution(spark, tables_dir):
    return rep.free_paid_install_distribution(prepared(spark, tables_dir))


def avg_iap_price(spark, tables_dir):
    return rep.avg_iap_price(prepared(spark, tables_dir))


def apps_per_genre(spark, tables_dir):
    return rep.apps_per_genre(prepared(spark, tables_dir))


def genre_install_distribution(spark, tables_dir):
    return rep.genre_install_distribution(prepared(spark, tables_dir))


def genre_avg_score(spark, tables_dir):
    return rep.genre_avg_score(prepared(spark, tables_dir))


def genre_by_year_band(spark, tables_dir):
    return rep.genre_by_year_band(prepared(spark, tables_dir))


def apps_per_developer(spark, tables_dir):
    return rep.apps_per_developer(prepared(spark, tables_dir))


def consistent_developers(spark, tables_dir):
    return rep.consistent_developers(prepared(spark, tables_dir))


def installs_by_ad_support(spark, tables_dir):
    return rep.installs_by_ad_support(prepared(spark, tables_dir))


def apps_by_ads_and_free(spark, tables_dir):
    return rep.apps_by_ads_and_free(prepared(spark, tables_dir))


def ad_genre_avg_installs(spark, tables_dir):
    return rep.ad_genre_avg_installs(prepared(spark, tables_dir))


def ad_support_by_genre(spark, tables_dir):
    return rep.ad_support_by_genre(prepared(spark, tables_dir))


# ---- titled and further reports -------------------------------------------

def genre_total_downloads(spark, tables_dir):
    return rep.genre_total_downloads(prepared(spark, tables_dir))


def top_genre_per_year(spark, tables_dir):
    return rep.top_genre_per_year(prepared(spark, tables_dir))


def top_developers(spark, tables_dir):
    return rep.top_developers(prepared(spark, tables_dir))


def five_star_developers(spark, tables_dir):
    return rep.five_star_developers(prepared(spark, tables_dir))


def iap_price_by_ad_support(spark, tables_dir):
    return rep.iap_price_by_ad_support(prepared(spark, tables_dir))


def top_ad_genres(spark, tables_dir):
    return rep.top_ad_genres(prepared(spark, tables_dir))


def major_genres(spark, tables_dir):
    return rep.major_genres(prepared(spark, tables_dir))


def install_band_rollup(spark, tables_dir):
    return rep.install_band_rollup(prepared(spark, tables_dir))


def genre_flag_cube(spark, tables_dir):
    return rep.genre_flag_cube(prepared(spark, tables_dir))


def genre_install_pivot(spark, tables_dir):
    return rep.genre_install_pivot(prepared(spark, tables_dir))


def genre_yearly_growth(spark, tables_dir):
    return rep.genre_yearly_growth(prepared(spark, tables_dir))


def top_apps_per_genre(spark, tables_dir):
    return rep.top_apps_per_genre(prepared(spark, tables_dir))


def group_aggregate(spark, tables_dir):
    """Example ad-hoc grouping: rows, mean score and total installs per genre
    and free flag, each measure named after its input column."""
    return grouped(
        prepared(spark, tables_dir),
        ["genre", "free"],
        {"appId": F.count, "score": F.avg, "minInstalls": lambda c: F.sum(c.cast("bigint"))},
    )


# ---- statistics -----------------------------------------------------------

def total_apps(spark, tables_dir):
    return stats.total_apps(prepared(spark, tables_dir))


def max_reviews(spark, tables_dir):
    return stats.max_reviews(prepared(spark, tables_dir))


def avg_ratings(spark, tables_dir):
    return stats.avg_ratings(prepared(spark, tables_dir))


def most_downloaded_app(spark, tables_dir):
    return stats.most_downloaded_app(prepared(spark, tables_dir))


def numeric_profile(spark, tables_dir):
    return stats.numeric_profile(prepared(spark, tables_dir))


def mean_stddev(spark, tables_dir):
    return stats.mean_stddev(prepared(spark, tables_dir))


def flag_counts(spark, tables_dir):
    return stats.flag_counts(prepared(spark, tables_dir))


# ---- publishers and genres ------------------------------------------------

def developer_portfolio(spark, tables_dir):
    return developers.developer_portfolio(latest(spark, tables_dir, ["developerId", "minInstalls"]), read_table(spark, tables_dir, ACCOUNTS))


def orphan_listings(spark, tables_dir):
    """Listings naming no known account, written to a quarantine table."""
    out = developers.orphan_listings(raw_listings(spark, tables_dir), read_table(spark, tables_dir, ACCOUNTS))
    return write_table(out, os.path.join(run_dir(spark, "orphan_listings"), "orphan_listings"))


def country_developer_summary(spark, tables_dir):
    accounts = read_table(spark, tables_dir, ACCOUNTS)
    return developers.country_developer_summary(developer_portfolio(spark, tables_dir), accounts)


def developer_name_variants(spark, tables_dir):
    return developers.developer_name_variants(raw_listings(spark, tables_dir))


def linked_developer_groups(spark, tables_dir):
    shared_dir(spark)  # the rounds checkpoint into the shared folder
    return developers.linked_developer_groups(read_table(spark, tables_dir, ACCOUNTS))


def genre_normalization(spark, tables_dir):
    return genres.genre_normalization(raw_listings(spark, tables_dir), read_table(spark, tables_dir, GENRES))


def family_install_share(spark, tables_dir):
    return genres.family_install_share(prepared(spark, tables_dir), read_table(spark, tables_dir, GENRES))


def genre_top_words(spark, tables_dir):
    return genres.genre_top_words(latest(spark, tables_dir, ["genre", "summary"]), read_table(spark, tables_dir, GENRES))


# ---- current snapshot views -----------------------------------------------

def iap_price_range(spark, tables_dir):
    return listings.iap_price_range(latest(spark, tables_dir, ["inAppProductPrice"]))


def implausible_listings(spark, tables_dir):
    return listings.implausible_listings(latest(spark, tables_dir, ["minInstalls", "ratings", "reviews", "score", "price", "free"]))


def score_rank_in_genre(spark, tables_dir):
    return listings.score_rank_in_genre(latest(spark, tables_dir, ["genre", "score"]))


def copycat_summaries(spark, tables_dir):
    return listings.copycat_summaries(latest(spark, tables_dir, ["summary", "developerId"]))


def developer_release_gaps(spark, tables_dir):
    return listings.developer_release_gaps(latest(spark, tables_dir, ["developerId", "ParseReleasedDayYear"]))


# ---- change feed ----------------------------------------------------------

def updates(spark, tables_dir):
    return read_table(spark, tables_dir, UPDATES)


def start_snapshot(spark, tables_dir):
    """The change feed's start state: each app's latest scrape, state columns only."""
    return changes.start_state(latest(spark, tables_dir, STATE))


def apply_listing_updates(spark, tables_dir):
    """Merge the feed into the lasting catalog, which starts from the current snapshot."""
    return changes.update_catalog(
        start_snapshot(spark, tables_dir), updates(spark, tables_dir), lasting_dir(spark, tables_dir, "listing_catalog")
    )


def listing_snapshot_as_of(spark, tables_dir, as_of: str = "2024-04-01 00:00:00"):
    return changes.snapshot_as_of(start_snapshot(spark, tables_dir), updates(spark, tables_dir), as_of)


def listing_history(spark, tables_dir):
    """Merge the feed into the lasting history of every listing."""
    return changes.update_history(
        start_snapshot(spark, tables_dir), updates(spark, tables_dir), lasting_dir(spark, tables_dir, "listing_history")
    )


def current_apps_per_genre(spark, tables_dir):
    merged = changes.merge_state(start_snapshot(spark, tables_dir), updates(spark, tables_dir))
    return changes.current_apps_per_genre(merged)


def developer_churn(spark, tables_dir):
    """Publishers that lost live apps over the whole change feed."""
    start = latest(spark, tables_dir, [*STATE, "developerId"])
    merged = changes.merge_state(changes.start_state(start), updates(spark, tables_dir))
    return changes.developer_churn(start.select("appId", "developerId"), merged)


def rejected_updates(spark, tables_dir):
    """Events that cannot be applied, written to a quarantine table."""
    out = changes.rejected_updates(updates(spark, tables_dir))
    return write_table(out, os.path.join(run_dir(spark, "rejected_updates"), "rejected_updates"))


def app_change_activity(spark, tables_dir):
    return changes.app_change_activity(updates(spark, tables_dir))


def change_sessions(spark, tables_dir):
    return changes.change_sessions(updates(spark, tables_dir))


def late_arrivals(spark, tables_dir):
    return changes.late_arrivals(updates(spark, tables_dir))


def busiest_apps_per_day(spark, tables_dir):
    return changes.busiest_apps_per_day(updates(spark, tables_dir))


def update_delay_quantiles_approx(spark, tables_dir):
    return changes.update_delay_quantiles_approx(updates(spark, tables_dir))


# ---- approximate aggregates -----------------------------------------------

def distinct_apps_approx(spark, tables_dir):
    return approx.distinct_apps_approx(prepared(spark, tables_dir))


def distinct_developers_per_genre_approx(spark, tables_dir):
    return approx.distinct_developers_per_genre_approx(prepared(spark, tables_dir))


def genre_score_median_approx(spark, tables_dir):
    return approx.genre_score_median_approx(prepared(spark, tables_dir))


def install_quantiles_approx(spark, tables_dir):
    return approx.install_quantiles_approx(prepared(spark, tables_dir))


def top_developers_approx(spark, tables_dir):
    return approx.top_developers_approx(raw_listings(spark, tables_dir))


# ---- mining ---------------------------------------------------------------

def app_segments(spark, tables_dir):
    shared_dir(spark)
    return mining.app_segments(latest(spark, tables_dir, ["minInstalls", "ratings", "score"]))


def score_model(spark, tables_dir):
    """Train, save the model under the shared folder, log holdout and baseline
    error next to it, and return the scored listings."""
    out = run_dir(spark, "score_model")
    cols = ["genre", "contentRating", "minInstalls", "ratings", "reviews", "price", "free", "adSupported",
            "containsAds", "ParseReleasedDayYear", "summary", "score"]
    scored, metrics = mining.score_model(latest(spark, tables_dir, cols), os.path.join(out, "model"))
    logging.getLogger("storelens").info("score model holdout metrics: %s", json.dumps(metrics))
    spark.createDataFrame([metrics]).write.mode("overwrite").json(os.path.join(out, "metrics"))
    return scored


def similar_summaries_approx(spark, tables_dir):
    shared_dir(spark)
    return mining.similar_summaries_approx(latest(spark, tables_dir, ["summary"]))


# ---- text reports ---------------------------------------------------------

def sink_key_value(spark, tables_dir):
    """Write the apps-per-genre report as key=value text and read it back."""
    path = os.path.join(run_dir(spark, "sink_key_value"), "number_of_apps_in_each_genre")
    write_key_value(apps_per_genre(spark, tables_dir), path)
    return read_lines(spark, path)


def report_suite(spark, tables_dir):
    """Run the batch report job and return every written line with its report."""
    out = run_dir(spark, "report_suite")
    names = suite.run_report_suite(raw_listings(spark, tables_dir), out)
    parts = [read_lines(spark, os.path.join(out, n)).select(F.lit(n).alias("report"), "line") for n in names]
    return reduce(DataFrame.unionByName, parts)


# ---- further catalog monitors ---------------------------------------------

def stale_listings(spark, tables_dir):
    return listings.stale_listings(latest(spark, tables_dir, ["dateUpdated", "scrapedAt"]))


def rating_inflation(spark, tables_dir):
    return listings.rating_inflation(raw_listings(spark, tables_dir))


def paid_price_by_genre(spark, tables_dir):
    return genres.paid_price_by_genre(prepared(spark, tables_dir), read_table(spark, tables_dir, GENRES))


# ---- the feed against the catalog over time ---------------------------------

def feed_scrape_audit(spark, tables_dir):
    return feed_reports.feed_scrape_audit(raw_listings(spark, tables_dir), updates(spark, tables_dir))


def reconciled_catalog(spark, tables_dir):
    """Write the catalog merged from scrapes and feed as a table, replaced on each run."""
    merged = feed_reports.reconciled_catalog(raw_listings(spark, tables_dir), updates(spark, tables_dir))
    return write_table(merged, lasting_dir(spark, tables_dir, "reconciled_catalog"))


def app_page_documents(spark, tables_dir):
    """Write the app pages' documents as JSON lines, replaced on each run."""
    documents = app_pages.app_page_documents(
        apply_listing_updates(spark, tables_dir), latest(spark, tables_dir, ["summary", "developerId"]), updates(spark, tables_dir),
        read_table(spark, tables_dir, ACCOUNTS), read_table(spark, tables_dir, GENRES),
    )
    return app_pages.write_documents(documents, lasting_dir(spark, tables_dir, "app_page_documents"))


def app_price_index(spark, tables_dir):
    return feed_reports.app_price_index(start_snapshot(spark, tables_dir), updates(spark, tables_dir))


def daily_catalog_size(spark, tables_dir):
    return feed_reports.daily_catalog_size(latest(spark, tables_dir, ["appId"]), updates(spark, tables_dir))


def app_outages(spark, tables_dir):
    return feed_reports.app_outages(latest(spark, tables_dir, ["appId"]), updates(spark, tables_dir))


def catalog_diff(spark, tables_dir, since: str = "2024-04-01 00:00:00", until: str = "2024-05-01 00:00:00"):
    return feed_reports.catalog_diff(start_snapshot(spark, tables_dir), updates(spark, tables_dir), since, until)


# ---- publishers, genres and cohorts of the current snapshot -------------------

def catalog_star_schema(spark, tables_dir):
    """Load the star schema and return its fact table."""
    columns = ["developerId", "genre", "ParseReleasedDayYear", "free", "adSupported", "minInstalls", "score"]
    return star_schema.load_star_schema(
        latest(spark, tables_dir, columns), read_table(spark, tables_dir, ACCOUNTS), read_table(spark, tables_dir, GENRES),
        lasting_dir(spark, tables_dir, "star_schema"),
    ).listings


def repair_orphan_listings(spark, tables_dir):
    """Match orphans to accounts and write the corrected snapshot as a table."""
    snapshot = latest(spark, tables_dir)
    repairs = write_table(
        developers.repair_orphan_listings(snapshot, read_table(spark, tables_dir, ACCOUNTS)),
        lasting_dir(spark, tables_dir, "orphan_repairs"),
    )
    write_table(developers.with_repaired_publishers(snapshot, repairs), lasting_dir(spark, tables_dir, "repaired_listings"))
    return repairs


def genre_concentration(spark, tables_dir):
    columns = ["genre", "developerId", "minInstalls"]
    return genres.genre_concentration(latest(spark, tables_dir, columns), read_table(spark, tables_dir, GENRES))


def genre_affinity(spark, tables_dir):
    return genres.genre_affinity(latest(spark, tables_dir, ["genre", "developerId"]), read_table(spark, tables_dir, GENRES))


def ad_install_effect(spark, tables_dir):
    return rep.ad_install_effect(prepared(spark, tables_dir))


def release_cohort_upkeep(spark, tables_dir):
    return listings.release_cohort_upkeep(latest(spark, tables_dir, ["ParseReleasedDayYear", "dateUpdated"]))


# ---- lasting prepared catalog ---------------------------------------------------

def incremental_catalog_load(spark, tables_dir):
    """Load what is new in the raw export into the lasting prepared catalog and
    write all coded reports from it; return the log of monthly loads."""
    place = lasting_dir(spark, tables_dir, "prepared_catalog")
    log = loads.load_listings(raw_listings(spark, tables_dir), place)
    suite.write_reports(loads.read_prepared_catalog(spark, place), os.path.join(place, "reports"))
    return log
