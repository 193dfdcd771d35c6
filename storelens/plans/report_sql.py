"""Plain SQL statements of what the catalog reports return, in the DuckDB
dialect, over the raw tables registered as views under their own names.

They restate the typing, cleaning and banding rules independently of the
Spark code and serve as its test oracle.
"""

from __future__ import annotations


def _released(c: str) -> str:
    """Release date text -> DATE: yyyy, yyyy-m[m] or yyyy-m[m]-d[d], then a space or T and more."""
    return (r"""TRY_CAST(
      CASE WHEN regexp_matches({c}, '^\s*[0-9]{4}(-[0-9]{1,2}(-[0-9]{1,2})?)?([ T].*)?$')
      THEN printf('%s-%02d-%02d',
        regexp_extract({c}, '^\s*([0-9]{4})', 1),
        CAST(COALESCE(NULLIF(regexp_extract({c}, '^\s*[0-9]{4}-([0-9]{1,2})', 1), ''), '1') AS INTEGER),
        CAST(COALESCE(NULLIF(regexp_extract({c}, '^\s*[0-9]{4}-[0-9]{1,2}-([0-9]{1,2})', 1), ''), '1') AS INTEGER))
      END AS DATE)""").replace("{c}", c)


# Typed catalog: the 21 columns with their lenient parsing rules.
TYPED_CATALOG_SQL = r"""
SELECT
  appId, developer, developerWebsite, free, genre,
  TRY_CAST(COALESCE(regexp_extract(inAppProductPrice, '[0-9]+', 0), '0') AS FLOAT) AS inAppProductPrice,
  TRY_CAST(COALESCE(regexp_extract(minInstalls, '[0-9]+', 0), '0') AS INTEGER) AS minInstalls,
  TRY_CAST(regexp_extract(ratings, '^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$', 1) AS INTEGER) AS ratings,
  adSupported, containsAds, reviews,
  CASE
    WHEN regexp_matches(score, '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$')
      THEN TRY_CAST(regexp_replace(score, '^\s+|\s+$', '', 'g') AS FLOAT)
    WHEN lower(trim(score)) = 'nan' THEN CAST('NaN' AS FLOAT)
  END AS score,
  summary, title,
  ParseReleasedDayYear AS releasedDayYear,
  dateUpdated,
  TRY_CAST(round(TRY_CAST(price AS DOUBLE)) AS INTEGER) AS price,
  TRY_CAST(round(TRY_CAST(maxprice AS DOUBLE)) AS INTEGER) AS maxprice,
  TRY_CAST(COALESCE(regexp_extract(minprice, '[0-9]+', 0), '0') AS INTEGER) AS minprice,
  released AS newParseReleasedDayYear,
  CAST(year(released) AS INTEGER) AS year
FROM (
  SELECT *,
    """ + _released("ParseReleasedDayYear") + r""" AS released
  FROM app_listings
)
"""

# Prepared catalog: complete rows, distinct on all 21 columns, four bands.
PREPARED_CATALOG_SQL = r"""
SELECT *,
  CASE WHEN inAppProductPrice < 1 THEN '0-1' WHEN inAppProductPrice < 10 THEN '2-10'
       WHEN inAppProductPrice < 50 THEN '11-50' WHEN inAppProductPrice < 200 THEN '51-200'
       WHEN inAppProductPrice < 1000 THEN '201-1000' ELSE '5.0' END AS inAppProductPrice_bin,
  CASE WHEN minInstalls < 10000 THEN '0-10000' WHEN minInstalls < 100000 THEN '10001-100000'
       WHEN minInstalls < 1000000 THEN '100001-1000000' WHEN minInstalls < 10000000 THEN '1000001-10000000'
       WHEN minInstalls < 1000000000 THEN '4.0' ELSE '5.0' END AS minInstalls_bin,
  CASE WHEN ratings < 100 THEN '0-100' WHEN ratings < 10000 THEN '101-10000'
       WHEN ratings < 100000 THEN '10001-100000' WHEN ratings < 10000000 THEN '100001-10000000'
       ELSE '4.0' END AS ratings_bin,
  CASE WHEN year < 1999 THEN '1900-1999' WHEN year < 2005 THEN '2000-2005' WHEN year < 2010 THEN '2006-2010'
       WHEN year < 2015 THEN '2011-2015' WHEN year < 2020 THEN '2016-2020' WHEN year < 2025 THEN '2021-2025'
       ELSE '6.0' END AS year_bin
FROM (
  SELECT DISTINCT * FROM (""" + TYPED_CATALOG_SQL + r""") t
  WHERE appId IS NOT NULL AND developer IS NOT NULL AND developerWebsite IS NOT NULL AND free IS NOT NULL
    AND genre IS NOT NULL AND inAppProductPrice IS NOT NULL AND NOT isnan(inAppProductPrice)
    AND minInstalls IS NOT NULL AND ratings IS NOT NULL AND adSupported IS NOT NULL
    AND containsAds IS NOT NULL AND reviews IS NOT NULL AND score IS NOT NULL AND NOT isnan(score)
    AND summary IS NOT NULL AND title IS NOT NULL AND releasedDayYear IS NOT NULL
    AND dateUpdated IS NOT NULL AND price IS NOT NULL AND maxprice IS NOT NULL AND minprice IS NOT NULL
    AND newParseReleasedDayYear IS NOT NULL AND year IS NOT NULL
)
"""


def _over_prepared(body: str) -> str:
    return "WITH prepared AS (" + PREPARED_CATALOG_SQL + ")\n" + body


TRUE_FLAG = "lower(trim({c})) IN ('t', 'true', 'y', 'yes', '1')"

FREE_PAID_INSTALL_DISTRIBUTION_SQL = _over_prepared(
    "SELECT free, minInstalls_bin, count(appId) AS appId FROM prepared GROUP BY ALL")
AVG_IAP_PRICE_SQL = _over_prepared(
    "SELECT free, avg(inAppProductPrice) AS inAppProductPrice FROM prepared GROUP BY ALL")
APPS_PER_GENRE_SQL = _over_prepared("SELECT genre, count(appId) AS appId FROM prepared GROUP BY ALL")
GENRE_INSTALL_DISTRIBUTION_SQL = _over_prepared(
    "SELECT genre, minInstalls_bin, count(appId) AS appId FROM prepared GROUP BY ALL")
GENRE_AVG_SCORE_SQL = _over_prepared(
    "SELECT genre, avg(CAST(score AS DOUBLE)) AS score FROM prepared GROUP BY ALL")
GENRE_BY_YEAR_BAND_SQL = _over_prepared(
    "SELECT year_bin, genre, count(appId) AS appId FROM prepared GROUP BY ALL")
APPS_PER_DEVELOPER_SQL = _over_prepared("SELECT developer, count(appId) AS appId FROM prepared GROUP BY ALL")
CONSISTENT_DEVELOPERS_SQL = _over_prepared(
    "SELECT developer, CAST(sum(minInstalls) AS BIGINT) AS minInstalls, CAST(sum(ratings) AS BIGINT) AS ratings "
    "FROM prepared GROUP BY ALL HAVING sum(minInstalls) > 10000 AND sum(ratings) > 10000")
INSTALLS_BY_AD_SUPPORT_SQL = _over_prepared(
    "SELECT adSupported, CAST(sum(minInstalls) AS BIGINT) AS minInstalls FROM prepared GROUP BY ALL")
APPS_BY_ADS_AND_FREE_SQL = _over_prepared(
    "SELECT adSupported, free, count(inAppProductPrice_bin) AS inAppProductPrice_bin FROM prepared GROUP BY ALL")
AD_GENRE_AVG_INSTALLS_SQL = _over_prepared(
    "SELECT adSupported, genre, avg(minInstalls) AS minInstalls FROM prepared WHERE "
    + TRUE_FLAG.format(c="adSupported") + " GROUP BY ALL")
AD_SUPPORT_BY_GENRE_SQL = _over_prepared(
    "SELECT adSupported, genre, count(appId) AS appId FROM prepared GROUP BY ALL")
GENRE_TOTAL_DOWNLOADS_SQL = _over_prepared(
    "SELECT genre, CAST(sum(minInstalls) AS BIGINT) AS installs FROM prepared GROUP BY ALL")
TOP_GENRE_PER_YEAR_SQL = _over_prepared(
    "SELECT year, genre, apps FROM (SELECT year, genre, count(*) AS apps, "
    "max(count(*)) OVER (PARTITION BY year) AS top FROM prepared GROUP BY year, genre) WHERE apps = top")
TOP_DEVELOPERS_SQL = _over_prepared(
    "SELECT developer, count(*) AS apps FROM prepared GROUP BY ALL ORDER BY apps DESC, developer LIMIT 5")
FIVE_STAR_DEVELOPERS_SQL = _over_prepared(
    "SELECT developer, CAST(sum(minInstalls) AS BIGINT) AS installs FROM prepared GROUP BY ALL "
    "HAVING sum(minInstalls) > 10000 AND min(score) = 5.0")
IAP_PRICE_BY_AD_SUPPORT_SQL = _over_prepared(
    "SELECT adSupported, avg(inAppProductPrice) AS avg_price FROM prepared WHERE "
    + TRUE_FLAG.format(c="free") + " GROUP BY ALL")
TOP_AD_GENRES_SQL = _over_prepared(
    "SELECT genre, avg(minInstalls) AS avg_installs FROM prepared WHERE "
    + TRUE_FLAG.format(c="adSupported") + " GROUP BY ALL ORDER BY avg_installs DESC, genre LIMIT 5")
MAJOR_GENRES_SQL = _over_prepared(
    "SELECT genre, apps FROM (SELECT genre, count(*) AS apps, sum(count(*)) OVER () AS total "
    "FROM prepared GROUP BY genre) WHERE apps > 0.02 * total")
TOTAL_APPS_SQL = _over_prepared("SELECT count(*) AS total_apps FROM prepared")
AVG_RATINGS_SQL = _over_prepared("SELECT round(avg(ratings), 2) AS avg_ratings FROM prepared")
MOST_DOWNLOADED_APP_SQL = _over_prepared(
    "SELECT appId, minInstalls FROM prepared ORDER BY minInstalls DESC, appId LIMIT 1")
CONFLICTING_LISTINGS_SQL = _over_prepared(
    "SELECT appId, count(*) AS versions FROM prepared GROUP BY ALL HAVING count(*) >= 2")
TOP_APPS_PER_GENRE_SQL = _over_prepared(
    "SELECT genre, CAST(rank AS INTEGER) AS rank, appId, minInstalls FROM ("
    "SELECT genre, appId, max(minInstalls) AS minInstalls, row_number() OVER "
    "(PARTITION BY genre ORDER BY max(minInstalls) DESC, appId) AS rank FROM prepared GROUP BY genre, appId) "
    "WHERE rank <= 3")
FLAG_COUNTS_SQL = _over_prepared(
    "SELECT count_if(" + TRUE_FLAG.format(c="free") + ") AS free_count, "
    "count_if(lower(trim(free)) IN ('f', 'false', 'n', 'no', '0')) AS paid_count, "
    "count_if(" + TRUE_FLAG.format(c="adSupported") + ") AS ad_supported_count, "
    "count_if(" + TRUE_FLAG.format(c="containsAds") + ") AS contains_ads_count FROM prepared")

# Query name -> SQL.
REPORT_SQL = {
    "free_paid_install_distribution": FREE_PAID_INSTALL_DISTRIBUTION_SQL,
    "avg_iap_price": AVG_IAP_PRICE_SQL,
    "apps_per_genre": APPS_PER_GENRE_SQL,
    "genre_install_distribution": GENRE_INSTALL_DISTRIBUTION_SQL,
    "genre_avg_score": GENRE_AVG_SCORE_SQL,
    "genre_by_year_band": GENRE_BY_YEAR_BAND_SQL,
    "apps_per_developer": APPS_PER_DEVELOPER_SQL,
    "consistent_developers": CONSISTENT_DEVELOPERS_SQL,
    "installs_by_ad_support": INSTALLS_BY_AD_SUPPORT_SQL,
    "apps_by_ads_and_free": APPS_BY_ADS_AND_FREE_SQL,
    "ad_genre_avg_installs": AD_GENRE_AVG_INSTALLS_SQL,
    "ad_support_by_genre": AD_SUPPORT_BY_GENRE_SQL,
    "genre_total_downloads": GENRE_TOTAL_DOWNLOADS_SQL,
    "top_genre_per_year": TOP_GENRE_PER_YEAR_SQL,
    "top_developers": TOP_DEVELOPERS_SQL,
    "five_star_developers": FIVE_STAR_DEVELOPERS_SQL,
    "iap_price_by_ad_support": IAP_PRICE_BY_AD_SUPPORT_SQL,
    "top_ad_genres": TOP_AD_GENRES_SQL,
    "major_genres": MAJOR_GENRES_SQL,
    "total_apps": TOTAL_APPS_SQL,
    "avg_ratings": AVG_RATINGS_SQL,
    "most_downloaded_app": MOST_DOWNLOADED_APP_SQL,
    "conflicting_listings": CONFLICTING_LISTINGS_SQL,
    "top_apps_per_genre": TOP_APPS_PER_GENRE_SQL,
    "flag_counts": FLAG_COUNTS_SQL,
    "prepare_catalog": PREPARED_CATALOG_SQL,
    "typed_catalog": TYPED_CATALOG_SQL,
}


# ---- current snapshot, publishers, genres ---------------------------------

LATEST_LISTING_SQL = r"""
SELECT appId, developer, developerId, developerWebsite, free, genre, inAppProductPrice, minInstalls, ratings,
       adSupported, containsAds, reviews, score, summary, title, ParseReleasedDayYear, dateUpdated, price,
       maxprice, minprice, currency, contentRating, scrapedAt
FROM (
  SELECT *, row_number() OVER (PARTITION BY appId
    ORDER BY TRY_CAST(scrapedAt AS TIMESTAMP) DESC NULLS LAST, scrapedAt DESC) AS rn
  FROM app_listings
) WHERE rn = 1
"""


def _over_latest(body: str) -> str:
    return "WITH latest AS (" + LATEST_LISTING_SQL + ")\n" + body


RESCRAPE_DRIFT_SQL = r"""
SELECT appId, count(DISTINCT scrapedAt) AS scrapes,
       min(TRY_CAST(scrapedAt AS TIMESTAMP)) AS first_scraped, max(TRY_CAST(scrapedAt AS TIMESTAMP)) AS last_scraped,
       arg_min_null(score, TRY_CAST(scrapedAt AS TIMESTAMP)) AS first_score,
       arg_max_null(score, TRY_CAST(scrapedAt AS TIMESTAMP)) AS last_score,
       arg_min_null(price, TRY_CAST(scrapedAt AS TIMESTAMP)) AS first_price,
       arg_max_null(price, TRY_CAST(scrapedAt AS TIMESTAMP)) AS last_price,
       arg_min_null(score, TRY_CAST(scrapedAt AS TIMESTAMP)) IS DISTINCT FROM arg_max_null(score, TRY_CAST(scrapedAt AS TIMESTAMP)) AS score_changed,
       arg_min_null(price, TRY_CAST(scrapedAt AS TIMESTAMP)) IS DISTINCT FROM arg_max_null(price, TRY_CAST(scrapedAt AS TIMESTAMP)) AS price_changed
FROM (SELECT DISTINCT * FROM app_listings)
GROUP BY appId HAVING count(DISTINCT scrapedAt) >= 2
"""

DEVELOPER_PORTFOLIO_SQL = _over_latest(r"""
SELECT a.developer_id, a.developer, a.country,
       CAST(COALESCE(p.apps, 0) AS BIGINT) AS apps, CAST(COALESCE(p.installs, 0) AS BIGINT) AS installs
FROM developer_accounts a LEFT JOIN (
  SELECT trim(developerId) AS k, count(*) AS apps,
         sum(TRY_CAST(COALESCE(regexp_extract(minInstalls, '[0-9]+', 0), '0') AS BIGINT)) AS installs
  FROM latest GROUP BY 1
) p ON CAST(a.developer_id AS VARCHAR) = p.k
""")

ORPHAN_LISTINGS_SQL = r"""
SELECT DISTINCT appId, developerId FROM app_listings
WHERE trim(developerId) NOT IN (SELECT CAST(developer_id AS VARCHAR) FROM developer_accounts)
"""

COUNTRY_DEVELOPER_SUMMARY_SQL = "WITH portfolio AS (" + DEVELOPER_PORTFOLIO_SQL + r""")
SELECT p.country, count(*) AS accounts, count_if(a.verified) AS verified_accounts,
       CAST(sum(p.apps) AS BIGINT) AS apps, CAST(sum(p.installs) AS BIGINT) AS installs
FROM portfolio p JOIN developer_accounts a USING (developer_id)
GROUP BY p.country
"""

GENRE_LOOKUP_SQL = r"""
SELECT k, arg_min(genre_id, genre_id) AS genre_id, arg_min(genre, genre_id) AS genre,
       arg_min(family, genre_id) AS family
FROM (SELECT lower(trim(n)) AS k, genre_id, genre, family
      FROM (SELECT genre_id, genre, family, unnest(list_prepend(genre, aliases)) AS n FROM genre_catalog))
GROUP BY k
"""

GENRE_NORMALIZATION_SQL = "WITH lookup AS (" + GENRE_LOOKUP_SQL + r""")
SELECT r.raw_genre, l.genre_id, l.genre, l.family, r.listings
FROM (SELECT genre AS raw_genre, count(*) AS listings FROM app_listings WHERE genre IS NOT NULL GROUP BY 1) r
LEFT JOIN lookup l ON lower(trim(r.raw_genre)) = l.k
"""

FAMILY_INSTALL_SHARE_SQL = (
    "WITH prepared AS (" + PREPARED_CATALOG_SQL + "), lookup AS (" + GENRE_LOOKUP_SQL + r""")
SELECT family, apps, installs, CASE WHEN sum(installs) OVER () <> 0 THEN installs / sum(installs) OVER () END AS share
FROM (SELECT l.family, count(*) AS apps, CAST(sum(p.minInstalls) AS BIGINT) AS installs
      FROM prepared p LEFT JOIN lookup l ON lower(trim(p.genre)) = l.k GROUP BY l.family)
""")

SCORE_RANK_IN_GENRE_SQL = _over_latest(r"""
SELECT appId, genre, score, CAST(rank() OVER (PARTITION BY genre ORDER BY score DESC) AS INTEGER) AS score_rank,
       percent_rank() OVER (PARTITION BY genre ORDER BY score) AS percentile,
       count(*) OVER (PARTITION BY genre) AS genre_apps
FROM (SELECT appId, genre,
        CASE WHEN regexp_matches(score, '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$')
             THEN TRY_CAST(regexp_replace(score, '^\s+|\s+$', '', 'g') AS FLOAT)
             WHEN lower(trim(score)) = 'nan' THEN CAST('NaN' AS FLOAT) END AS score
      FROM latest)
WHERE score IS NOT NULL AND NOT isnan(score) AND genre IS NOT NULL
""")

DEVELOPER_RELEASE_GAPS_SQL = _over_latest(r"""
SELECT appId, developerId, released,
       CAST(row_number() OVER w AS INTEGER) AS release_no,
       lag(appId) OVER w AS prev_appId, lag(released) OVER w AS prev_released,
       CAST(released - lag(released) OVER w AS INTEGER) AS gap_days
FROM (SELECT appId, developerId, """ + _released("ParseReleasedDayYear") + r""" AS released FROM latest)
WHERE released IS NOT NULL
WINDOW w AS (PARTITION BY developerId ORDER BY released, appId)
""")

# ---- change feed ------------------------------------------------------------

_UNIQUE_EVENTS = "(SELECT DISTINCT * FROM listing_updates)"
_OP = ("CASE WHEN upper(trim(op)) IN ('I', 'INSERT') THEN 'I' WHEN upper(trim(op)) IN ('U', 'UPDATE') THEN 'U' "
       "WHEN upper(trim(op)) IN ('D', 'DELETE') THEN 'D' END")
_DELAY = "(epoch_us(received_at) - epoch_us(changed_at)) / 1000000.0"

APP_CHANGE_ACTIVITY_SQL = (
    "SELECT appId, count(*) AS changes, count_if(upper(trim(op)) IN ('D', 'DELETE')) AS deletes, "
    "min(changed_at) AS first_changed_at, max(changed_at) AS last_changed_at FROM " + _UNIQUE_EVENTS + " GROUP BY appId")

LATE_ARRIVALS_SQL = (
    "SELECT CAST(changed_at AS DATE) AS day, count(*) AS changes, count_if(" + _DELAY + " > 3600) AS late_changes, "
    "max(" + _DELAY + ") AS max_delay_seconds FROM " + _UNIQUE_EVENTS + " GROUP BY 1")

BUSIEST_APPS_PER_DAY_SQL = (
    "SELECT day, CAST(day_rank AS INTEGER) AS day_rank, appId, changes FROM ("
    "SELECT CAST(changed_at AS DATE) AS day, appId, count(*) AS changes, row_number() OVER "
    "(PARTITION BY CAST(changed_at AS DATE) ORDER BY count(*) DESC, appId) AS day_rank FROM " + _UNIQUE_EVENTS
    + " GROUP BY 1, 2) WHERE day_rank <= 3")

REJECTED_UPDATES_SQL = (
    "SELECT change_id, appId, op, changed_at, received_at, CASE "
    "WHEN " + _OP + " IS NULL THEN 'bad_op' "
    "WHEN appId IS NULL OR regexp_replace(appId, '\\s', '', 'g') = '' THEN 'blank_app' "
    "WHEN received_at < changed_at THEN 'arrived_early' "
    "WHEN " + _OP + " IN ('I', 'U') AND minInstalls IS NULL AND score IS NULL AND price IS NULL AND free IS NULL "
    "AND adSupported IS NULL AND genre IS NULL AND title IS NULL THEN 'empty_change' END AS reason "
    "FROM " + _UNIQUE_EVENTS + " WHERE reason IS NOT NULL")

CHANGE_SESSIONS_SQL = (
    "SELECT appId, min(changed_at) AS session_start, max(changed_at) AS session_last, count(*) AS changes FROM ("
    "SELECT *, sum(new) OVER (PARTITION BY appId ORDER BY changed_at, change_id) AS s FROM ("
    "SELECT appId, change_id, changed_at, CASE WHEN lag(changed_at) OVER (PARTITION BY appId ORDER BY changed_at, change_id) "
    "IS NULL OR changed_at - lag(changed_at) OVER (PARTITION BY appId ORDER BY changed_at, change_id) >= INTERVAL 30 MINUTE "
    "THEN 1 ELSE 0 END AS new FROM " + _UNIQUE_EVENTS + ")) GROUP BY appId, s")

# ---- profiles ---------------------------------------------------------------

NUMERIC_PROFILE_SQL = _over_prepared(" UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", CAST(max({c}) AS DOUBLE) AS max, CAST(min({c}) AS DOUBLE) AS min, "
    f"round(avg(CAST({c} AS DOUBLE)), 2) AS mean FROM prepared"
    for c in ("inAppProductPrice", "minInstalls", "ratings", "score", "price", "maxprice", "minprice", "year")))

MEAN_STDDEV_SQL = _over_prepared(
    "SELECT round(avg(minInstalls), 2) AS mean_num_of_installs, stddev_samp(minInstalls) AS "
    "standard_deviation_num_of_installs, round(avg(inAppProductPrice), 2) AS mean_inAppProductPrice, "
    "stddev_samp(inAppProductPrice) AS standard_deviation_inAppProductPrice FROM prepared")

MAX_REVIEWS_SQL = _over_prepared(
    r"SELECT max(TRY_CAST(regexp_extract(reviews, '^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$', 1) AS BIGINT)) AS max_reviews "
    "FROM prepared")

GENRE_INSTALL_PIVOT_SQL = _over_prepared(
    "SELECT genre, "
    + ", ".join(f"count_if(minInstalls_bin = '{b}') AS apps_{b.replace('-', '_').replace('.', '_')}"
                for b in ("0-10000", "10001-100000", "100001-1000000", "1000001-10000000", "4.0", "5.0"))
    + ", count(*) AS total FROM prepared GROUP BY genre")

INSTALL_BAND_ROLLUP_SQL = _over_prepared(
    "SELECT free, minInstalls_bin, count(*) AS apps FROM prepared GROUP BY ROLLUP (free, minInstalls_bin)")

GENRE_FLAG_CUBE_SQL = _over_prepared(
    "SELECT genre, free, adSupported, CAST(grouping(genre) * 4 + grouping(free) * 2 + grouping(adSupported) AS INTEGER) "
    "AS rollup, count(*) AS apps, CAST(sum(minInstalls) AS BIGINT) AS installs FROM prepared "
    "GROUP BY CUBE (genre, free, adSupported)")

GENRE_YEARLY_GROWTH_SQL = _over_prepared(
    "SELECT c.genre, c.year, c.apps, COALESCE(p.apps, 0) AS prev_apps, c.apps - COALESCE(p.apps, 0) AS change "
    "FROM (SELECT genre, year, count(*) AS apps FROM prepared GROUP BY ALL) c "
    "LEFT JOIN (SELECT genre, year, count(*) AS apps FROM prepared GROUP BY ALL) p "
    "ON c.genre IS NOT DISTINCT FROM p.genre AND c.year - 1 = p.year")

CLOSED_RANGE_BINS_SQL = _over_prepared(
    "SELECT appId, inAppProductPrice, CASE "
    + " ".join(f"WHEN inAppProductPrice BETWEEN {lo} AND {hi} THEN '{lo}-{hi}'"
               for lo, hi in ((0, 1), (2, 10), (11, 50), (51, 200), (201, 1000)))
    + " END AS inAppProductPrice_closed_bin, minInstalls, CASE "
    + " ".join(f"WHEN minInstalls BETWEEN {lo} AND {hi} THEN '{lo}-{hi}'"
               for lo, hi in ((0, 10000), (10001, 100000), (100001, 1000000), (1000001, 10000000)))
    + " END AS minInstalls_closed_bin, ratings, CASE "
    + " ".join(f"WHEN ratings BETWEEN {lo} AND {hi} THEN '{lo}-{hi}'"
               for lo, hi in ((0, 100), (101, 10000), (10001, 100000), (100001, 10000000)))
    + " END AS ratings_closed_bin, year, CASE "
    + " ".join(f"WHEN year BETWEEN {lo} AND {hi} THEN '{lo}-{hi}'"
               for lo, hi in ((1900, 1999), (2000, 2005), (2006, 2010), (2011, 2015), (2016, 2020), (2021, 2025)))
    + " END AS year_closed_bin FROM prepared")

_TYPED_NAMES = ("appId", "developer", "developerWebsite", "free", "genre", "inAppProductPrice", "minInstalls",
                "ratings", "adSupported", "containsAds", "reviews", "score", "summary", "title", "releasedDayYear",
                "dateUpdated", "price", "maxprice", "minprice", "newParseReleasedDayYear", "year")
REJECTED_LISTINGS_SQL = (
    "SELECT appId, CASE "
    + " ".join(
        f"WHEN {c} IS NULL{' OR isnan(' + c + ')' if c in ('inAppProductPrice', 'score') else ''} THEN '{c}'"
        for c in _TYPED_NAMES)
    + " END AS reason FROM (" + TYPED_CATALOG_SQL + ") WHERE reason IS NOT NULL")

REPORT_SQL.update({
    "latest_listing_per_app": LATEST_LISTING_SQL,
    "rescrape_drift": RESCRAPE_DRIFT_SQL,
    "developer_portfolio": DEVELOPER_PORTFOLIO_SQL,
    "orphan_listings": ORPHAN_LISTINGS_SQL,
    "country_developer_summary": COUNTRY_DEVELOPER_SUMMARY_SQL,
    "genre_normalization": GENRE_NORMALIZATION_SQL,
    "family_install_share": FAMILY_INSTALL_SHARE_SQL,
    "score_rank_in_genre": SCORE_RANK_IN_GENRE_SQL,
    "developer_release_gaps": DEVELOPER_RELEASE_GAPS_SQL,
    "app_change_activity": APP_CHANGE_ACTIVITY_SQL,
    "late_arrivals": LATE_ARRIVALS_SQL,
    "busiest_apps_per_day": BUSIEST_APPS_PER_DAY_SQL,
    "rejected_updates": REJECTED_UPDATES_SQL,
    "change_sessions": CHANGE_SESSIONS_SQL,
    "numeric_profile": NUMERIC_PROFILE_SQL,
    "mean_stddev": MEAN_STDDEV_SQL,
    "max_reviews": MAX_REVIEWS_SQL,
    "genre_install_pivot": GENRE_INSTALL_PIVOT_SQL,
    "install_band_rollup": INSTALL_BAND_ROLLUP_SQL,
    "genre_flag_cube": GENRE_FLAG_CUBE_SQL,
    "genre_yearly_growth": GENRE_YEARLY_GROWTH_SQL,
    "closed_range_bins": CLOSED_RANGE_BINS_SQL,
    "rejected_listings": REJECTED_LISTINGS_SQL,
})

# ---- text views -------------------------------------------------------------

# Unicode white space, as a character class (the engine's \s covers ASCII only).
_WS = r"[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def _normalized(c: str) -> str:
    return ("lower(regexp_replace(regexp_replace(" + c + ", '^" + _WS + "+|" + _WS + "+$', '', 'g'), '"
            + _WS + "+', ' ', 'g'))")


COPYCAT_SUMMARIES_SQL = _over_latest(
    "SELECT " + _normalized("summary") + " AS summary_key, count(DISTINCT appId) AS apps, "
    "count(DISTINCT developerId) AS publishers FROM latest WHERE summary IS NOT NULL GROUP BY 1 "
    "HAVING count(DISTINCT developerId) >= 2")

DEVELOPER_NAME_VARIANTS_SQL = (
    "SELECT developerId, count(DISTINCT developer) AS raw_variants, count(DISTINCT " + _normalized("developer")
    + ") AS normalized_variants FROM app_listings GROUP BY developerId")

GENRE_TOP_WORDS_SQL = (
    "WITH latest AS (" + LATEST_LISTING_SQL + "), lookup AS (" + GENRE_LOOKUP_SQL + r"""),
words AS (
  SELECT l.genre AS genre, x.appId AS appId,
         unnest(list_distinct(list_filter(list_transform(regexp_extract_all(x.summary, '\p{L}+'), lambda w: lower(w)),
                                          lambda w: length(w) >= 4))) AS word
  FROM latest x JOIN lookup l ON lower(trim(x.genre)) = l.k
  WHERE x.summary IS NOT NULL
)
SELECT genre, CAST(word_rank AS INTEGER) AS word_rank, word, apps FROM (
  SELECT genre, word, count(DISTINCT appId) AS apps,
         row_number() OVER (PARTITION BY genre ORDER BY count(DISTINCT appId) DESC, word) AS word_rank
  FROM words GROUP BY genre, word
) WHERE word_rank <= 10
""")

REPORT_SQL.update({
    "copycat_summaries": COPYCAT_SUMMARIES_SQL,
    "developer_name_variants": DEVELOPER_NAME_VARIANTS_SQL,
    "genre_top_words": GENRE_TOP_WORDS_SQL,
})

_INT_RULE = r"TRY_CAST(regexp_extract({c}, '^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$', 1) AS INTEGER)"

IMPLAUSIBLE_LISTINGS_SQL = _over_latest(r"""
SELECT appId, problem FROM (
  SELECT appId, unnest([
    CASE WHEN r > i AND i > 0 THEN 'ratings_over_installs' END,
    CASE WHEN v > r THEN 'reviews_over_ratings' END,
    CASE WHEN r = 0 AND s > 0 THEN 'unrated_scored' END,
    CASE WHEN r > 0 AND s = 0 THEN 'rated_unscored' END,
    CASE WHEN f AND p > 0 THEN 'free_with_price' END,
    CASE WHEN r < 0 OR v < 0 THEN 'negative_count' END
  ]) AS problem
  FROM (
    SELECT appId,
      TRY_CAST(COALESCE(regexp_extract(minInstalls, '[0-9]+', 0), '0') AS INTEGER) AS i,
      """ + _INT_RULE.format(c="ratings") + r""" AS r,
      """ + _INT_RULE.format(c="reviews") + r""" AS v,
      CASE WHEN regexp_matches(score, '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$')
           THEN TRY_CAST(regexp_replace(score, '^\s+|\s+$', '', 'g') AS FLOAT) END AS s0,
      CASE WHEN NOT isnan(s0) THEN s0 END AS s,
      TRY_CAST(round(TRY_CAST(price AS DOUBLE)) AS INTEGER) AS p,
      lower(trim(free)) IN ('1', 'true') AS f
    FROM latest
  )
) WHERE problem IS NOT NULL
""")

_AMOUNT = r"[0-9](?:[0-9,.]*[0-9])?"
IAP_PRICE_RANGE_SQL = _over_latest(r"""
SELECT appId,
  CASE WHEN has THEN list_min(nums) END AS iap_low,
  CASE WHEN has THEN list_max(nums) END AS iap_high,
  CASE WHEN has AND length(prefix) > 0 AND NOT regexp_matches(right(prefix, 1), '[\p{L}\p{Nd}]|""" + _WS + r"""')
       THEN right(prefix, 1) END AS iap_symbol
FROM (
  SELECT appId, nums, len(list_filter(nums, lambda x: x IS NOT NULL)) > 0 AS has,
         regexp_extract(inAppProductPrice, '^(.*?)""" + _AMOUNT + r"""', 1) AS prefix
  FROM (
    SELECT appId, inAppProductPrice, list_transform(regexp_extract_all(inAppProductPrice, '""" + _AMOUNT + r"""'),
      lambda a: CASE
        WHEN contains(a, '.') THEN TRY_CAST(replace(a, ',', '') AS DOUBLE)
        WHEN regexp_matches(a, ',[0-9]{2}$')
          THEN TRY_CAST(replace(replace(regexp_replace(a, ',([0-9]{2})$', '#\1'), ',', ''), '#', '.') AS DOUBLE)
        ELSE TRY_CAST(replace(a, ',', '') AS DOUBLE) END) AS nums
    FROM latest
  )
)
""")

REPORT_SQL.update({
    "implausible_listings": IMPLAUSIBLE_LISTINGS_SQL,
    "iap_price_range": IAP_PRICE_RANGE_SQL,
})


STALE_LISTINGS_SQL = _over_latest(r"""
SELECT appId, date_updated, scraped_on, CAST(scraped_on - date_updated AS INTEGER) AS days_stale FROM (
  SELECT appId, """ + _released("dateUpdated") + r""" AS date_updated,
         CAST(TRY_CAST(scrapedAt AS TIMESTAMP) AS DATE) AS scraped_on
  FROM latest)
WHERE scraped_on - date_updated > 365
""")

PAID_PRICE_BY_GENRE_SQL = (
    "WITH prepared AS (" + PREPARED_CATALOG_SQL + "), lookup AS (" + GENRE_LOOKUP_SQL + r""")
SELECT l.genre, count(*) AS paid_apps, min(p.price) AS min_price, max(p.price) AS max_price,
       sum(p.price) / count(*) AS avg_price
FROM prepared p LEFT JOIN lookup l ON lower(trim(p.genre)) = l.k
WHERE p.price > 0
GROUP BY l.genre
""")

REPORT_SQL.update({
    "stale_listings": STALE_LISTINGS_SQL,
    "paid_price_by_genre": PAID_PRICE_BY_GENRE_SQL,
})


# Successive readable scrapes of each app, paired in time order; the change
# is filed under the later scrape's genre.
RATING_INFLATION_SQL = r"""
WITH scrapes AS (
  SELECT appId, scrapedAt, max(t) AS t, max(genre) AS genre, max(s) AS s FROM (
    SELECT appId, scrapedAt, TRY_CAST(scrapedAt AS TIMESTAMP) AS t, genre,
           CASE WHEN regexp_matches(score, '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$')
                THEN TRY_CAST(regexp_replace(score, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS s
    FROM app_listings)
  WHERE t IS NOT NULL AND s IS NOT NULL AND NOT isnan(s)
  GROUP BY appId, scrapedAt
), pairs AS (
  SELECT genre, s - lag(s) OVER (PARTITION BY appId ORDER BY t, scrapedAt) AS change FROM scrapes
)
SELECT genre, count(*) AS pairs, avg(change) AS mean_score_change,
       count(*) FILTER (WHERE change > 0) AS rising_pairs,
       count(*) FILTER (WHERE change < 0) AS falling_pairs
FROM pairs WHERE change IS NOT NULL
GROUP BY genre HAVING avg(change) > 0
"""

REPORT_SQL["rating_inflation"] = RATING_INFLATION_SQL

# ---- star schema, orphans, concentration, upkeep ------------------------------


def _flag(c: str) -> str:
    return (f"CASE WHEN lower(trim({c})) IN ('t', 'true', 'y', 'yes', '1') THEN true "
            f"WHEN lower(trim({c})) IN ('f', 'false', 'n', 'no', '0') THEN false END")


CATALOG_STAR_SCHEMA_SQL = "WITH latest AS (" + LATEST_LISTING_SQL + "), lookup AS (" + GENRE_LOOKUP_SQL + r""")
SELECT t.appId, COALESCE(a.developer_id, -1) AS developer_id, COALESCE(l.genre_id, -1) AS genre_id,
       """ + _released("t.ParseReleasedDayYear") + " AS released, " + _flag("t.free") + " AS is_free, " + _flag("t.adSupported") + r""" AS ad_supported,
       TRY_CAST(COALESCE(regexp_extract(t.minInstalls, '[0-9]+', 0), '0') AS BIGINT) AS installs,
       CASE WHEN regexp_matches(t.score, '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$')
            THEN TRY_CAST(regexp_replace(t.score, '^\s+|\s+$', '', 'g') AS FLOAT) END AS score
FROM latest t
LEFT JOIN developer_accounts a ON trim(t.developerId) = CAST(a.developer_id AS VARCHAR)
LEFT JOIN lookup l ON lower(trim(t.genre)) = l.k
"""


def _host(c: str) -> str:
    return f"NULLIF(lower(regexp_extract({c}, '://([^/:]*)', 1)), '')"


REPAIR_ORPHAN_LISTINGS_SQL = _over_latest(r"""
SELECT o.appId, o.developerId, count(a.developer_id) AS candidates,
       CASE WHEN count(a.developer_id) = 1 THEN min(a.developer_id) END AS developer_id
FROM (SELECT * FROM latest WHERE trim(developerId) NOT IN (SELECT CAST(developer_id AS VARCHAR) FROM developer_accounts)) o
LEFT JOIN developer_accounts a ON """ + _host("o.developerWebsite") + " = " + _host("a.website")
    + " AND NULLIF(" + _normalized("o.developer") + ", '') = " + _normalized("a.developer") + r"""
GROUP BY o.appId, o.developerId
""")

GENRE_CONCENTRATION_SQL = "WITH latest AS (" + LATEST_LISTING_SQL + "), lookup AS (" + GENRE_LOOKUP_SQL + r"""),
held AS (
  SELECT l.genre, trim(t.developerId) AS publisher,
         sum(COALESCE(TRY_CAST(regexp_extract(t.minInstalls, '[0-9]+', 0) AS BIGINT), 0)) AS held
  FROM latest t JOIN lookup l ON lower(trim(t.genre)) = l.k GROUP BY ALL)
SELECT h.genre, count(*) AS publishers, CAST(any_value(t.total) AS BIGINT) AS installs,
       max(CASE WHEN t.total > 0 THEN h.held / t.total END) AS top_share,
       sum(CASE WHEN t.total > 0 THEN (h.held / t.total) ** 2 END) AS herfindahl
FROM held h JOIN (SELECT genre, sum(held) AS total FROM held GROUP BY genre) t USING (genre)
GROUP BY h.genre
"""

RELEASE_COHORT_UPKEEP_SQL = _over_latest(r"""
, apps AS (
  SELECT CAST(year(released) AS INTEGER) AS cohort, CAST(year(updated) - year(released) AS INTEGER) AS years
  FROM (SELECT """ + _released("ParseReleasedDayYear") + " AS released, " + _released("dateUpdated") + r""" AS updated FROM latest)
  WHERE updated >= released)
SELECT c.cohort, c.years_after, count(*) AS apps, count_if(a.years >= c.years_after) AS still_updated,
       count_if(a.years >= c.years_after) / count(*) AS share
FROM (SELECT cohort, CAST(unnest(range(max(years) + 1)) AS INTEGER) AS years_after FROM apps GROUP BY cohort) c
JOIN apps a USING (cohort)
GROUP BY c.cohort, c.years_after
""")

REPORT_SQL.update({
    "catalog_star_schema": CATALOG_STAR_SCHEMA_SQL,
    "repair_orphan_listings": REPAIR_ORPHAN_LISTINGS_SQL,
    "genre_concentration": GENRE_CONCENTRATION_SQL,
    "release_cohort_upkeep": RELEASE_COHORT_UPKEEP_SQL,
})

AD_INSTALL_EFFECT_SQL = _over_prepared("""
SELECT genre, CAST(sum(a) AS BIGINT) AS with_ads, CAST(sum(n - a) AS BIGINT) AS without_ads,
       10 ** (sum(a * gap) / sum(a)) AS install_ratio
FROM (SELECT genre, count(*) AS n, count_if(ads) AS a,
             avg(log10(1 + minInstalls)) FILTER (ads) - avg(log10(1 + minInstalls)) FILTER (NOT ads) AS gap
      FROM (SELECT *, """ + _flag("adSupported") + " AS ads, " + _flag("free") + """ AS is_free FROM prepared)
      WHERE ads IS NOT NULL AND is_free IS NOT NULL GROUP BY genre, is_free, year_bin)
WHERE gap IS NOT NULL GROUP BY genre
""")

GENRE_AFFINITY_SQL = "WITH latest AS (" + LATEST_LISTING_SQL + "), lookup AS (" + GENRE_LOOKUP_SQL + """),
works AS (SELECT DISTINCT l.genre, trim(t.developerId) AS publisher FROM latest t JOIN lookup l ON lower(trim(t.genre)) = l.k),
sizes AS (SELECT genre, count(*) AS n FROM works GROUP BY genre)
SELECT a.genre AS genre_a, b.genre AS genre_b, any_value(x.n) AS publishers_a, any_value(y.n) AS publishers_b,
       count(*) AS publishers_both,
       count(*) * (SELECT count(DISTINCT publisher) FROM works) / (any_value(x.n) * any_value(y.n)) AS lift
FROM works a JOIN works b ON a.publisher = b.publisher AND a.genre < b.genre
JOIN sizes x ON x.genre = a.genre JOIN sizes y ON y.genre = b.genre GROUP BY ALL
"""

_FIELDS = ("title", "genre", "minInstalls", "score", "price", "free", "adSupported")
RECONCILED_CATALOG_SQL = (
    "WITH seen AS (SELECT appId, CAST(scrapedAt AS TIMESTAMP) AS seen_at, 0 AS is_event, 0 AS id, 'S' AS op, " + ", ".join(_FIELDS)
    + " FROM app_listings UNION ALL SELECT appId, changed_at, 1, change_id, " + _OP + ", " + ", ".join(_FIELDS)
    + " FROM listing_updates WHERE " + _OP + """ IS NOT NULL),
placed AS (SELECT *, row_number() OVER (PARTITION BY appId ORDER BY seen_at, is_event, id) AS place FROM seen),
gone AS (SELECT appId, max(place) AS place FROM placed WHERE op = 'D' GROUP BY appId)
SELECT p.appId, """ + ", ".join(f"arg_max(p.{c}, p.place) AS {c}" for c in _FIELDS) + """,
       max(p.seen_at) AS last_seen_at, CASE WHEN arg_max(p.is_event, p.place) = 1 THEN 'feed' ELSE 'scrape' END AS last_source
FROM placed p LEFT JOIN gone g USING (appId) WHERE p.place > coalesce(g.place, 0) GROUP BY p.appId
""")

REPORT_SQL.update({
    "ad_install_effect": AD_INSTALL_EFFECT_SQL,
    "genre_affinity": GENRE_AFFINITY_SQL,
    "reconciled_catalog": RECONCILED_CATALOG_SQL,
})
