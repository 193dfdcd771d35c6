"""Publisher-level views: portfolios, orphans, name variants, linked accounts.

Listings name their publisher by ``developerId`` text; accounts carry a
``developer_id`` number. Listings are aggregated per publisher *before* they
meet the accounts, so the join runs on one row per publisher and a publisher
that owns a large share of the catalog never skews it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.functions.parse import first_digits
from storelens.functions.text import mail_domain, normalize_ws_lower, url_host
from storelens.operators.graph import connected_components
from storelens.operators.joins import broadcast_if_small
from storelens.sources.tables import materialize


def _account_key(accounts: DataFrame) -> DataFrame:
    return accounts.withColumn("__key", F.col("developer_id").cast("string"))


def developer_portfolio(latest: DataFrame, accounts: DataFrame) -> DataFrame:
    """Each account with its current listings' count and 64-bit install sum."""
    per_pub = latest.groupBy(F.trim(F.col("developerId")).alias("__key")).agg(
        F.count(F.lit(1)).alias("apps"),
        F.sum(first_digits(F.col("minInstalls"), "bigint")).alias("installs"),
    )
    joined = _account_key(accounts).join(per_pub, "__key", "left")
    return joined.select(
        "developer_id",
        "developer",
        "country",
        F.coalesce(F.col("apps"), F.lit(0)).cast("bigint").alias("apps"),
        F.coalesce(F.col("installs"), F.lit(0)).cast("bigint").alias("installs"),
    )


def unknown_publishers(listings: DataFrame, accounts: DataFrame) -> DataFrame:
    """The publisher ids, trimmed, that name no account (``publisher``)."""
    known = _account_key(accounts).select(F.col("__key").alias("publisher"))
    return listings.select(F.trim("developerId").alias("publisher")).distinct().join(known, "publisher", "left_anti")


def orphan_listings(raw: DataFrame, accounts: DataFrame) -> DataFrame:
    """Distinct (appId, developerId) pairs naming no known account.

    The anti-join runs on distinct publisher keys (one row per publisher id,
    not per listing), so a publisher owning a large share of the listings
    never forms a hot join partition; the few orphan keys then select their
    listing pairs with a semi-join that AQE can broadcast.
    """
    keyed = raw.select("appId", "developerId", F.trim("developerId").alias("publisher"))
    orphans = keyed.join(unknown_publishers(raw, accounts), "publisher", "left_semi")
    return orphans.select("appId", "developerId").distinct()


def _host_and_name(website: str, developer: str) -> list[Column]:
    name = normalize_ws_lower(F.col(developer))
    return [url_host(F.col(website)).alias("host"), F.when(name != "", name).alias("name")]


def repair_orphan_listings(latest: DataFrame, accounts: DataFrame) -> DataFrame:
    """For each orphan of the snapshot ``latest``, the account with the same
    website host and publisher name.

    ``candidates`` counts the accounts that match; ``developer_id`` is the
    account if there is exactly one, else NULL.
    """
    orphans = latest.select("appId", "developerId", F.trim("developerId").alias("publisher"),
                            *_host_and_name("developerWebsite", "developer"))
    orphans = orphans.join(unknown_publishers(latest, accounts), "publisher", "left_semi")
    matches = accounts.select("developer_id", *_host_and_name("website", "developer")).groupBy("host", "name").agg(
        F.count(F.lit(1)).alias("candidates"), F.min("developer_id").alias("developer_id")
    )
    return orphans.join(matches, ["host", "name"], "left").select(
        "appId", "developerId", F.coalesce("candidates", F.lit(0)).cast("bigint").alias("candidates"),
        F.when(F.col("candidates") == 1, F.col("developer_id")).cast("bigint").alias("developer_id"),
    )


def with_repaired_publishers(latest: DataFrame, repairs: DataFrame) -> DataFrame:
    """The snapshot with the publisher id of each repaired orphan corrected."""
    found = repairs.where("developer_id IS NOT NULL").select("appId", F.col("developer_id").cast("string").alias("__found"))
    corrected = latest.join(broadcast_if_small(found), "appId", "left")
    return corrected.withColumn("developerId", F.coalesce("__found", "developerId")).select(*latest.columns)


def app_publishers(latest: DataFrame, accounts: DataFrame) -> DataFrame:
    """Each app's publisher id as written, with the account's name and country."""
    known = _account_key(accounts).select("__key", "developer", "country")
    listed = latest.select("appId", "developerId", F.trim("developerId").alias("__key"))
    return listed.join(broadcast_if_small(known), "__key", "left").drop("__key")


def country_developer_summary(portfolio: DataFrame, accounts: DataFrame) -> DataFrame:
    """Accounts, verified accounts, apps and installs per account country."""
    verified = accounts.select("developer_id", "verified")
    rows = portfolio.join(verified, "developer_id", "left")
    return rows.groupBy("country").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.count_if(F.col("verified") == F.lit(True)).alias("verified_accounts"),
        F.sum("apps").cast("bigint").alias("apps"),
        F.sum("installs").cast("bigint").alias("installs"),
    )


def developer_name_variants(raw: DataFrame) -> DataFrame:
    """Distinct raw and normalized spellings of the name per publisher id."""
    return raw.groupBy("developerId").agg(
        F.count_distinct("developer").alias("raw_variants"),
        F.count_distinct(normalize_ws_lower(F.col("developer"))).alias("normalized_variants"),
    )


def linked_developer_groups(accounts: DataFrame) -> DataFrame:
    """Connected components of accounts linked by website host or mail domain.

    Accounts sharing a link key (host or mail domain) are joined as a star
    around the key's smallest account, one edge per (account, key), so a
    key shared by a huge number of accounts costs one row per account and no
    pairs of accounts are ever built. ``connected_components`` then needs a
    number of rounds that grows with the logarithm of the group size, not
    with the length of the longest chain of links, and runs until the
    groups stop changing.
    """
    links = accounts.select(
        F.col("developer_id").cast("bigint").alias("developer_id"),
        F.explode(F.array(
            F.concat(F.lit("h:"), url_host(F.col("website"))),
            F.concat(F.lit("m:"), mail_domain(F.col("email"))),
        )).alias("link"),
    ).where(F.col("link").isNotNull() & F.col("developer_id").isNotNull()).distinct()
    links = materialize(links, "account_links")
    hub = links.groupBy("link").agg(F.min("developer_id").alias("hub"))
    star = links.join(hub, "link").select("developer_id", "hub")
    groups = connected_components(star, "developer_id", "hub", "account_groups")
    labels = accounts.select(F.col("developer_id").cast("bigint").alias("developer_id")).join(
        groups.select(F.col("node").alias("developer_id"), "component"), "developer_id", "left"
    ).select("developer_id", F.coalesce("component", "developer_id").alias("label"))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "label").select(
        "developer_id", F.col("label").alias("group_id"), "group_size"
    )
