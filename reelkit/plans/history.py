"""What changed over time: a film's facts from scrape to scrape, and opinion before each rating."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelkit.plans.infobox import CLEAN_COLUMNS, clean_records, quarantine_bad_records
from reelkit.plans.ratings import RATING_VALUES
from reelkit.sources.sinks import Target, replace_table

#: Seconds of a span; earlier spans of a large film or user count by their totals.
SPAN = 86_400

#: Share of all ratings from which a film or user is large: too much for one task.
LARGE = 0.01


def film_change_history(raw: DataFrame, deliveries: DataFrame, quarantine: Target) -> DataFrame:
    """One row per version of each film's facts: the first load, then what delivered records changed.

    A record that repeats its film's facts starts no version.  ``changed`` names the
    columns that differ from the version before, and ``until_arrival`` is the delivery
    that replaced the version.  A file delivered again counts once, at its first arrival.
    Bodies that are not JSON objects go to the table ``quarantine``.
    """
    first = deliveries.groupBy("src_file").agg(F.min("arrival").alias("arrival"))
    counted = deliveries.join(first, ["src_file", "arrival"], "left_semi")
    columns = ["rec_id", "src_file", "body"]
    records = raw.select(*columns, F.lit(0).cast("long").alias("arrival")).unionByName(counted.select(*columns, "arrival"))
    replace_table(quarantine_bad_records(records), quarantine)

    facts = [c for c in CLEAN_COLUMNS if c not in ("imdb_id", "rec_id")]
    films = clean_records(records, {"arrival": "arrival"}).where("imdb_id IS NOT NULL")
    in_order = Window.partitionBy("imdb_id").orderBy("arrival", "rec_id")
    before = films.withColumn("before", F.lag(F.struct(*facts)).over(in_order))
    differs = [F.when(~F.col(c).eqNullSafe(F.col(f"before.{c}")), F.lit(c)) for c in facts]
    changed = F.when(F.col("before").isNull(), F.array().cast("array<string>")).otherwise(F.array_compact(F.array(*differs)))
    starts = before.withColumn("changed", changed).where("before IS NULL OR size(changed) > 0")
    return starts.select(
        *CLEAN_COLUMNS, F.row_number().over(in_order).alias("version"), "arrival",
        F.lead("arrival").over(in_order).alias("until_arrival"), "changed",
    )


def _large_keys(ratings: DataFrame, *keys: str) -> list[list[int]]:
    """For each of ``keys``, the values that hold a share of about ``LARGE`` of all rows or more."""
    most = round(1 / LARGE)
    *tops, rows = ratings.agg(*(F.expr(f"approx_top_k({k}, {most}, {10 * most})") for k in keys), F.count("*")).first()
    return [[x["item"] for x in top if x["count"] >= LARGE * rows] for top in tops]


def _dealt(ratings: DataFrame, key: str, large: list[int]) -> DataFrame:
    """``ratings`` with each ``key`` in one task, but each ``span`` of time by itself if the key is ``large``."""
    span = F.when(F.col(key).isin(large), F.floor(F.col("timestamp") / SPAN)).otherwise(0)
    # Without large keys the span is a constant, which Spark drops from the windows: it would shuffle again for them.
    return ratings.withColumn("span", span).repartition(*([key, "span"] if large else [key]))


def _before(dealt: DataFrame, large: DataFrame, key: str, name: str) -> DataFrame:
    """``dealt`` with the number and sum of the ratings of the same ``key`` at earlier timestamps.

    One film can hold a tenth of all ratings, so no task sorts all ratings of such a key:
    each span of time is sorted by itself, and the spans before it count by their totals.
    ``large`` holds the ratings of these keys, without repeats.
    """
    span = F.floor(F.col("timestamp") / SPAN).alias("span")
    earlier = Window.partitionBy(key).orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    totals = large.groupBy(key, span).agg(F.count("*").alias("n"), F.sum("rating").alias("points")).select(
        key, "span", F.sum("n").over(earlier).alias("n"), F.sum("points").over(earlier).alias("points")
    )
    within = Window.partitionBy(key, "span").orderBy("timestamp").rangeBetween(Window.unboundedPreceding, -1)

    counted = dealt.withColumns({"n_within": F.count("*").over(within), "points_within": F.sum("rating").over(within)}).join(totals, [key, "span"], "left")
    count = F.col("n_within") + F.coalesce("n", F.lit(0))
    points = F.coalesce("points_within", F.lit(0.0)) + F.coalesce("points", F.lit(0.0))
    return counted.select(*dealt.columns, points.alias(f"{name}_points"), count.alias(f"{name}_count"))


def _previous(*keys: str) -> Column:
    """The rating at the latest earlier timestamp among rows of equal ``keys``, the highest of its second."""
    earlier = Window.partitionBy(*keys).orderBy("timestamp").rangeBetween(Window.unboundedPreceding, -1)
    return F.max(F.struct("timestamp", "rating")).over(earlier)["rating"]


def _mean(name: str) -> Column:
    count = F.col(f"{name}_count")
    return F.when(count > 0, F.col(f"{name}_points") / count).alias(f"{name}_mean")


def ratings_with_history(ratings: DataFrame) -> DataFrame:
    """Every complete rating on the half-star scale with what its film and its user had received and given until then.

    Exact repeats count as one row.  Ratings of the same second do not count for one
    another.  ``previous`` is the user's latest earlier rating of the film, the highest
    of its second.

    Ratings are shuffled twice, to their film and to their user, where ``previous`` is
    found too.  Only the ratings of large films and users, which are spread over several
    tasks, are shuffled once more, for their totals and for ``previous``.
    """
    columns = ["userId", "movieId", "rating", "timestamp"]
    sound = ratings.select(*columns).dropna().where(F.col("rating").isin(*RATING_VALUES))
    films, users = _large_keys(sound, "movieId", "userId")
    is_spread = F.col("userId").isin(users)
    spread = sound.where(is_spread).repartition("userId", "movieId").distinct().withColumn("previous", _previous("userId", "movieId"))
    rated = spread.unionByName(sound.where(~is_spread).withColumn("previous", F.lit(None).cast("double")))

    by_film = _before(_dealt(rated, "movieId", films).distinct(), sound.where(F.col("movieId").isin(films)).distinct(), "movieId", "film")
    by_user = _before(_dealt(by_film, "userId", users), sound.where(is_spread).distinct(), "userId", "user")
    previous = F.when(is_spread, F.col("previous")).otherwise(_previous("userId", "span", "movieId"))
    return by_user.select(*columns, "film_count", _mean("film"), "user_count", _mean("user"), previous.alias("previous"))
