"""From raw listing export to the prepared catalog.

The raw export holds one nullable string per field. Preparation is four
pure steps, each a ``DataFrame -> DataFrame`` function:

1. ``typed_catalog``: pick the 19 required columns by name and type them;
2. ``drop_incomplete``: drop rows with a NULL or NaN anywhere (a failed parse
   therefore drops its row);
3. ``drop_duplicates``: whole-row distinct on the typed values;
4. ``add_half_open_bands``: four text band columns.

No key is enforced: two versions of one ``appId`` both survive when any typed
column differs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.functions.parse import (
    first_digits,
    lenient_date,
    lenient_float,
    lenient_int,
    round_to_int,
)
from storelens.operators.binning import CATALOG_BANDS, add_closed_bands, add_half_open_bands

# The 19 columns a raw export must carry, in their historical order.
REQUIRED_RAW_COLUMNS = (
    "appId", "developer", "developerWebsite", "free", "genre", "inAppProductPrice",
    "minInstalls", "ratings", "adSupported", "containsAds", "reviews", "score", "summary",
    "title", "ParseReleasedDayYear", "dateUpdated", "price", "maxprice", "minprice",
)

# Columns of the typed catalog, in order.
TYPED_COLUMNS = (
    "appId", "developer", "developerWebsite", "free", "genre", "inAppProductPrice",
    "minInstalls", "ratings", "adSupported", "containsAds", "reviews", "score", "summary",
    "title", "releasedDayYear", "dateUpdated", "price", "maxprice", "minprice",
    "newParseReleasedDayYear", "year",
)
FLOAT_COLUMNS = ("inAppProductPrice", "score")
NUMERIC_COLUMNS = ("inAppProductPrice", "minInstalls", "ratings", "score", "price", "maxprice",
                   "minprice", "year")

# Full raw export layout, including the columns the reports do not need.
RAW_COLUMNS = (
    "appId", "developer", "developerId", "developerWebsite", "free", "genre",
    "inAppProductPrice", "minInstalls", "ratings", "adSupported", "containsAds", "reviews",
    "score", "summary", "title", "ParseReleasedDayYear", "dateUpdated", "price", "maxprice",
    "minprice", "currency", "contentRating", "scrapedAt",
)


def require_columns(df: DataFrame, columns=REQUIRED_RAW_COLUMNS) -> None:
    """Fail fast, before any job runs, when a required column is missing."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"raw catalog lacks required columns: {missing}")


def typed_expressions() -> dict[str, Column]:
    """Name -> expression of the 21 typed columns, in order."""
    c = F.col
    released = lenient_date(c("ParseReleasedDayYear"))
    return {
        "appId": c("appId"),
        "developer": c("developer"),
        "developerWebsite": c("developerWebsite"),
        "free": c("free"),
        "genre": c("genre"),
        "inAppProductPrice": first_digits(c("inAppProductPrice"), "float"),
        "minInstalls": first_digits(c("minInstalls"), "int"),
        "ratings": lenient_int(c("ratings"), "int"),
        "adSupported": c("adSupported"),
        "containsAds": c("containsAds"),
        "reviews": c("reviews"),
        "score": lenient_float(c("score"), "float"),
        "summary": c("summary"),
        "title": c("title"),
        "releasedDayYear": c("ParseReleasedDayYear"),
        "dateUpdated": c("dateUpdated"),
        "price": round_to_int(c("price")),
        "maxprice": round_to_int(c("maxprice")),
        "minprice": first_digits(c("minprice"), "int"),
        "newParseReleasedDayYear": released,
        "year": F.year(released),
    }


def typed_catalog(raw: DataFrame, *others: Column) -> DataFrame:
    """Select the required raw columns by name and give them their types;
    ``others`` are added to them."""
    require_columns(raw)
    return raw.select(*[e.alias(n) for n, e in typed_expressions().items()], *others)


def _complete(df: DataFrame) -> Column:
    cond = F.lit(True)
    for name in TYPED_COLUMNS:
        cond = cond & F.col(name).isNotNull()
    for name in FLOAT_COLUMNS:
        cond = cond & ~F.isnan(F.col(name))
    return cond


def drop_incomplete(typed: DataFrame) -> DataFrame:
    """Keep rows with no NULL in any typed column and no NaN in a float one.

    Empty strings are values, not NULLs, and survive.
    """
    return typed.where(_complete(typed))


def drop_duplicates(complete: DataFrame) -> DataFrame:
    """One row per distinct combination of all typed column values.

    This is the catalog's one full-width shuffle; Spark's partial aggregation
    removes repeats inside each task before rows leave it.
    """
    return complete.distinct()


def prepare_catalog(raw: DataFrame) -> DataFrame:
    """Type, clean, deduplicate and band a raw export: 25 columns."""
    return add_half_open_bands(drop_duplicates(drop_incomplete(typed_catalog(raw))), CATALOG_BANDS)


def rejected_listings(typed: DataFrame) -> DataFrame:
    """Rows that ``drop_incomplete`` removes, with the first offending column."""
    reason = None
    for name in TYPED_COLUMNS:
        bad = F.col(name).isNull()
        if name in FLOAT_COLUMNS:
            bad = bad | F.isnan(F.col(name))
        reason = F.when(bad, F.lit(name)) if reason is None else reason.when(bad, F.lit(name))
    return (
        typed.select(F.col("appId"), reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def closed_range_bins(prepared: DataFrame) -> DataFrame:
    """The prepared catalog's four values with label-true closed bands."""
    banded = add_closed_bands(prepared.select("appId", "inAppProductPrice", "minInstalls",
                                              "ratings", "year"))
    return banded.select(
        "appId",
        "inAppProductPrice", "inAppProductPrice_closed_bin",
        "minInstalls", "minInstalls_closed_bin",
        "ratings", "ratings_closed_bin",
        "year", "year_closed_bin",
    )


def latest_listing_per_app(raw: DataFrame, columns=None) -> DataFrame:
    """The most recent scrape of each app, raw columns as text.

    ``max_by`` over a ``(scrapedAt, scrapedAt text)`` ordering is a plain
    aggregate, so Spark combines each task's rows per app before the
    shuffle: an app or a publisher that owns a large share of the rows never
    piles up in one task. Rows sharing ``appId`` and ``scrapedAt`` are
    identical copies, so the winner is unique. Pass ``columns`` to carry only
    the columns a caller needs through the shuffle (column pruning cannot see
    inside the aggregate).
    """
    wanted = [c for c in (columns or RAW_COLUMNS) if c != "appId"]
    ts = F.col("scrapedAt").try_cast("timestamp")
    latest = raw.groupBy("appId").agg(
        F.max_by(F.struct(*[F.col(c) for c in wanted]), F.struct(ts, F.col("scrapedAt"))).alias("r")
    )
    return latest.select("appId", *[F.col(f"r.{c}").alias(c) for c in wanted])


def rescrape_drift(raw: DataFrame) -> DataFrame:
    """First and last scrape of apps scraped at two or more distinct times."""
    ts = F.col("scrapedAt").try_cast("timestamp")
    order = F.struct(ts.alias("t"), F.col("scrapedAt"))
    per_app = raw.groupBy("appId").agg(
        F.count_distinct("scrapedAt").alias("scrapes"),
        F.min(ts).alias("first_scraped"),
        F.max(ts).alias("last_scraped"),
        F.min_by(F.struct("score", "price"), order).alias("first"),
        F.max_by(F.struct("score", "price"), order).alias("last"),
    )
    return per_app.where(F.col("scrapes") >= 2).select(
        "appId", "scrapes", "first_scraped", "last_scraped",
        F.col("first.score").alias("first_score"),
        F.col("last.score").alias("last_score"),
        F.col("first.price").alias("first_price"),
        F.col("last.price").alias("last_price"),
        (~F.col("first.score").eqNullSafe(F.col("last.score"))).alias("score_changed"),
        (~F.col("first.price").eqNullSafe(F.col("last.price"))).alias("price_changed"),
    )


def conflicting_listings(prepared: DataFrame) -> DataFrame:
    """Apps kept in two or more distinct versions in the prepared catalog."""
    return (
        prepared.groupBy("appId").agg(F.count(F.lit(1)).alias("versions"))
        .where(F.col("versions") >= 2)
    )

