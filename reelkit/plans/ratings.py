"""Ratings jobs: per-film rating counts, summaries and audits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkit.operators.aggregate import pivot_column_name, pivot_counts
from reelkit.operators.profile import approx_quantiles, column_profile, describe_numeric, distinct_estimate, histogram
from reelkit.plans.catalog import clean_catalog

# The half-star rating scale, ascending.
RATING_VALUES = [0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0]

RATING_COLUMNS = [pivot_column_name("rating", v) for v in RATING_VALUES]


def rating_distribution(ratings: DataFrame) -> DataFrame:
    """Per film, the number of ratings of each value, one column per value.

    A cell counts rows with a non-null user; it is 0 when the film has
    rows of that value but none with a user, and NULL when it has none of
    that value.  One aggregation, combined map-side, so a film holding a
    large share of all ratings is reduced in every input task first.
    """
    return pivot_counts(ratings, key="movieId", pivot="rating", counted="userId",
                        values=RATING_VALUES, prefix="rating")


def describe_ratings(ratings: DataFrame) -> DataFrame:
    """Count, mean, deviation, extremes and exact quartiles of the ratings."""
    return describe_numeric(ratings, "rating")


def rating_histogram(ratings: DataFrame) -> DataFrame:
    """Ten equal-width bins of the ratings with their counts."""
    return histogram(ratings, "rating", bins=10)


def approx_rating_quartiles(ratings: DataFrame) -> DataFrame:
    """Rating quartiles from a quantile sketch, rank error well under 1%."""
    return approx_quantiles(ratings, "rating", [0.25, 0.5, 0.75], ["q25", "q50", "q75"], relative_error=0.001)


def approx_distinct_raters(ratings: DataFrame) -> DataFrame:
    """Estimated distinct users per film, within about 1%; only sketches are shuffled."""
    return ratings.where(F.col("movieId").isNotNull()).groupBy("movieId").agg(distinct_estimate(F.col("userId")).alias("raters"))


def _year(timestamp: Column) -> Column:
    """UTC calendar year of Unix seconds."""
    return F.year(F.date_from_unix_date(F.floor(timestamp / 86400).cast("int")))


def rating_counts_by_year(ratings: DataFrame) -> DataFrame:
    """:func:`rating_distribution` per film and UTC year; ratings without a time have year NULL."""
    dated = ratings.withColumn("year", _year(F.col("timestamp")))
    counts = pivot_counts(dated, key="movieId", pivot="rating", counted="userId",
                          values=RATING_VALUES, prefix="rating", extra_keys=["year"])
    return counts.select("movieId", "year", *RATING_COLUMNS)


def rating_value_drift(ratings: DataFrame) -> DataFrame:
    """Per UTC year, how many ratings have each value of the scale, and their share of the year."""
    rows = ratings.where(F.col("timestamp").isNotNull() & F.col("rating").isin(RATING_VALUES))
    years = rows.groupBy(_year(F.col("timestamp")).alias("year")).agg(
        F.count(F.lit(1)).alias("total"),
        *[F.count(F.when(F.col("rating") == v, 1)).alias(c) for v, c in zip(RATING_VALUES, RATING_COLUMNS)])
    values = F.array(*[F.struct(F.lit(v).alias("rating"), F.col(c).alias("count")) for v, c in zip(RATING_VALUES, RATING_COLUMNS)])
    return years.select("year", "total", F.inline(values)).select(
        "year", "rating", "count", (F.col("count") / F.col("total")).alias("share"))


def current_ratings(ratings: DataFrame) -> DataFrame:
    """Each user's latest rating of each film, and how many different ratings they gave it.

    Rows that repeat exactly are removed first, so blocks loaded twice change
    nothing.  Of ratings given at the same time the highest counts; one without a
    time is the earliest.
    """
    rows = ratings.dropna(subset=["userId", "movieId", "rating"]).select("userId", "movieId", "timestamp", "rating").distinct()
    latest = rows.groupBy("userId", "movieId").agg(
        F.max(F.struct("timestamp", "rating")).alias("last"), F.count(F.lit(1)).alias("times_rated"))
    return latest.select("userId", "movieId", "last.rating", "last.timestamp", "times_rated")


def ratings_column_profile(ratings: DataFrame) -> DataFrame:
    """Every ratings column: position, type and non-null count."""
    return column_profile(ratings, with_type=True)


def invalid_ratings(ratings: DataFrame) -> DataFrame:
    """Rows that are not a complete rating, with the first reason that applies."""
    reason = (
        F.when(F.col("userId").isNull(), "null_user")
        .when(F.col("movieId").isNull(), "null_movie")
        .when(F.col("rating").isNull(), "null_rating")
        .when(F.col("timestamp").isNull(), "null_timestamp")
        .when(~F.col("rating").isin(RATING_VALUES), "off_scale")
    )
    return ratings.select("userId", "movieId", "rating", "timestamp", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def rating_match_rate(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """How many ratings and rated films point to a cleaned catalogue film.

    Ratings are first reduced to one row per film (map-side combined), so
    the join to the catalogue ids is film-sized, not rating-sized.
    """
    per_film = ratings.where(F.col("movieId").isNotNull()).groupBy("movieId").agg(
        F.count(F.lit(1)).alias("rows")
    )
    ids = clean_catalog(catalog).where(F.col("id").isNotNull()).select(F.col("id").alias("movieId")).distinct()
    marked = per_film.join(ids.withColumn("matched", F.lit(True)), "movieId", "left")
    agg = marked.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("rating_rows"),
        F.coalesce(F.sum(F.when(F.col("matched"), F.col("rows"))), F.lit(0)).cast("bigint").alias("matched_rows"),
        F.count(F.lit(1)).alias("rated_films"),
        F.count_if(F.coalesce(F.col("matched"), F.lit(False))).alias("matched_films"),
    )
    return agg.select(
        "*",
        F.when(F.col("rating_rows") > 0, F.col("matched_rows") / F.col("rating_rows")).alias("row_rate"),
        F.when(F.col("rated_films") > 0, F.col("matched_films") / F.col("rated_films")).alias("film_rate"),
    )


# ---------------------------------------------------------------- expected-result SQL
# DuckDB SQL over the raw tables (registered as views under their names),
# stating what the jobs above return; the tests compare the two.

def _pivot_cells_sql() -> str:
    cells = []
    for v, name in zip(RATING_VALUES, RATING_COLUMNS):
        cells.append(
            f"CAST(CASE WHEN count(*) FILTER (WHERE rating = {v}) > 0 "
            f"THEN count(userId) FILTER (WHERE rating = {v}) END AS BIGINT) AS {name}"
        )
    return ",\n  ".join(cells)


RATING_DISTRIBUTION_SQL = f"""
SELECT movieId,
  {_pivot_cells_sql()}
FROM user_ratings
WHERE movieId IS NOT NULL AND rating IS NOT NULL
GROUP BY movieId
"""

DESCRIBE_RATINGS_SQL = """
SELECT CAST(count(rating) AS BIGINT) AS count, avg(rating) AS mean, stddev_samp(rating) AS std,
       min(rating) AS min, quantile_cont(rating, 0.25) AS q25, quantile_cont(rating, 0.5) AS q50,
       quantile_cont(rating, 0.75) AS q75, max(rating) AS max
FROM user_ratings WHERE rating IS NOT NULL
"""

RATING_HISTOGRAM_SQL = """
WITH v AS (SELECT rating AS x FROM user_ratings WHERE rating IS NOT NULL),
s AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM v),
b AS (SELECT CAST(least(floor(10.0 * (x - lo) / (hi - lo)) + 1, 10) AS INTEGER) AS bin FROM v, s),
bins AS (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 11))
SELECT bins.bin, lo + (bins.bin - 1) * (hi - lo) / 10 AS lower, lo + bins.bin * (hi - lo) / 10 AS upper,
       CAST(count(b.bin) AS BIGINT) AS count
FROM bins CROSS JOIN s LEFT JOIN b ON b.bin = bins.bin
WHERE s.lo IS NOT NULL
GROUP BY bins.bin, lo, hi
"""

INVALID_RATINGS_SQL = f"""
SELECT userId, movieId, rating, timestamp,
  CASE WHEN userId IS NULL THEN 'null_user' WHEN movieId IS NULL THEN 'null_movie'
       WHEN rating IS NULL THEN 'null_rating' WHEN timestamp IS NULL THEN 'null_timestamp'
       WHEN rating NOT IN ({", ".join(str(v) for v in RATING_VALUES)}) THEN 'off_scale' END AS reason
FROM user_ratings
WHERE userId IS NULL OR movieId IS NULL OR rating IS NULL OR timestamp IS NULL
   OR rating NOT IN ({", ".join(str(v) for v in RATING_VALUES)})
"""

RATINGS_COLUMN_PROFILE_SQL = """
SELECT * FROM (VALUES
  (1, 'userId', 'bigint', (SELECT CAST(count(userId) AS BIGINT) FROM user_ratings)),
  (2, 'movieId', 'bigint', (SELECT CAST(count(movieId) AS BIGINT) FROM user_ratings)),
  (3, 'rating', 'double', (SELECT CAST(count(rating) AS BIGINT) FROM user_ratings)),
  (4, 'timestamp', 'bigint', (SELECT CAST(count(timestamp) AS BIGINT) FROM user_ratings))
) AS t(position, "column", data_type, non_null)
"""

RATING_MATCH_RATE_SQL = """
WITH r AS (SELECT movieId FROM user_ratings WHERE movieId IS NOT NULL),
ids AS (SELECT DISTINCT TRY_CAST(id AS BIGINT) AS id FROM movie_catalog
        WHERE adult = 'False' AND TRY_CAST(id AS BIGINT) IS NOT NULL),
m AS (SELECT r.movieId, ids.id IS NOT NULL AS hit FROM r LEFT JOIN ids ON r.movieId = ids.id),
a AS (SELECT CAST(count(*) AS BIGINT) AS rating_rows, CAST(count(*) FILTER (WHERE hit) AS BIGINT) AS matched_rows,
             CAST(count(DISTINCT movieId) AS BIGINT) AS rated_films,
             CAST(count(DISTINCT movieId) FILTER (WHERE hit) AS BIGINT) AS matched_films FROM m)
SELECT *, CASE WHEN rating_rows > 0 THEN matched_rows / rating_rows END AS row_rate,
          CASE WHEN rated_films > 0 THEN matched_films / rated_films END AS film_rate
FROM a
"""
