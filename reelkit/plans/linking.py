"""Finding the catalogue film of an infobox from what both say, without its link.

Pairs worth comparing share a title, the start or end of a title and the year, or the
day of release.  Each pair is compared field by field.  How much an agreement or a
contradiction says about a match is learnt from the pairs themselves by expectation
maximisation, over the counts of each combination of outcomes, of which there are few.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkit.functions.json_values import json_type_sql
from reelkit.functions.sql import lit
from reelkit.operators import records as R
from reelkit.plans.catalog import clean_catalog
from reelkit.plans.infobox import DIRECTOR_KEYS, EPISODES_KEY, clean_records
from reelkit.sources.sinks import materialize

#: Letters of a title's start or end that a pair of the same year must share.
ENDS = 5
#: Share of a title's letters that may differ for titles to be similar.
SPELLING = 0.25
#: Share by which amounts of money may differ and still agree.
AMOUNTS = 0.05
#: Weight, in pairs, of the first guess about matches and others; it matters where few pairs are found.
GUESS = 20
#: Rounds of expectation maximisation.
ROUNDS = 50

# What a comparison of each field can give, from contradiction to agreement; the first stands for a missing value.
LEVELS = {"title": 4, "released": 5, "runtime": 4, "budget": 3, "revenue": 3, "country": 3, "company": 3}


def _letters(title: Column) -> Column:
    """A title's letters and digits in lower case, without a leading article; NULL when there are none."""
    plain = F.regexp_replace(F.lower(title), r"^\s*(the|an|a)\s+", "")
    return F.nullif(F.regexp_replace(plain, r"(?U)[^\p{L}\p{N}]+", ""), F.lit(""))


def _infobox_facts(raw: DataFrame) -> DataFrame:
    """What each film's infobox says, linked or not."""
    year = f"rec[{lit('year')}]"
    condition = R.keys_condition_sql("rec", any_of=DIRECTOR_KEYS, all_of=[], none_of=[EPISODES_KEY])
    number = f"CASE WHEN {json_type_sql(year)} = 'number' THEN try_variant_get({year}, '$', 'int') END"
    boxes = clean_records(raw, {"stated_year": number}, condition)
    return boxes.select(
        "rec_id", F.col("imdb_id").alias("linked_id"), _letters(F.col("title")).alias("title"), F.col("release_date").alias("released"),
        F.coalesce("stated_year", F.year("release_date")).alias("year"), F.expr("nullif(running_time, 0D)").alias("runtime"),
        "budget", F.col("box_office").alias("revenue"), "country", F.col("production_companies").alias("company"),
    )


def _film_facts(catalog: DataFrame) -> DataFrame:
    """What the catalogue says about each film; a row for each title, repeated rows once."""
    films = clean_catalog(catalog).where("imdb_id NOT IN ('', '0')")
    titles = F.array_distinct(F.array(_letters(F.col("title")), _letters(F.col("original_title"))))
    return films.select(
        "imdb_id", F.explode(F.when(F.size(F.array_compact(titles)) > 0, F.array_compact(titles)).otherwise(titles)).alias("film_title"),
        F.col("release_date").alias("film_released"), F.expr("nullif(runtime, 0D)").alias("film_runtime"),
        F.expr("nullif(budget, 0L)").cast("double").alias("film_budget"), F.expr("nullif(revenue, 0D)").alias("film_revenue"),
        F.nullif("production_countries", F.lit("[]")).alias("film_country"), F.nullif("production_companies", F.lit("[]")).alias("film_company"),
    ).distinct()


def _keys(title: str, released: str, years: list[Column]) -> Column:
    """The keys of which a pair must share one."""
    start, end = F.substring(title, 1, ENDS), F.expr(f"right({title}, {ENDS})")
    known = [F.concat(F.lit(side), year.cast("string"), F.lit(" "), part) for year in years for side, part in (("start ", start), ("end ", end))]
    whole = F.concat(F.lit("title "), title)
    day = F.concat(F.lit("day "), F.col(released).cast("string"))
    return F.array_distinct(F.array_compact(F.array(whole, day, *known)))


def _closeness(a: str, b: str, near: str) -> str:
    return f"CASE WHEN {a} IS NULL OR {b} IS NULL THEN 0 WHEN {near} THEN 2 ELSE 1 END"


def _outcomes() -> dict[str, str]:
    """SQL of the outcome of each comparison."""
    def amount(a: str) -> str:
        return _closeness(a, f"film_{a}", f"abs({a} - film_{a}) <= {AMOUNTS}D * greatest({a}, film_{a})")

    def named(a: str) -> str:
        return _closeness(a, f"film_{a}", f"exists({a}, name -> contains(film_{a}, name))")

    longest = "greatest(length(title), length(film_title))"
    return {
        "title": f"CASE WHEN title IS NULL OR film_title IS NULL THEN 0 WHEN title = film_title THEN 3 "
                 f"WHEN levenshtein(title, film_title) <= {SPELLING}D * {longest} OR (least(length(title), length(film_title)) > {ENDS} "
                 "AND (contains(title, film_title) OR contains(film_title, title))) THEN 2 ELSE 1 END",
        "released": "CASE WHEN film_released IS NULL OR (released IS NULL AND year IS NULL) THEN 0 WHEN released = film_released THEN 4 "
                    "WHEN trunc(released, 'month') = trunc(film_released, 'month') THEN 3 "
                    "WHEN abs(year - year(film_released)) <= 1 OR abs(year(released) - year(film_released)) <= 1 THEN 2 ELSE 1 END",
        "runtime": "CASE WHEN runtime IS NULL OR film_runtime IS NULL THEN 0 WHEN abs(runtime - film_runtime) < 1 THEN 3 "
                   "WHEN abs(runtime - film_runtime) <= 5 THEN 2 ELSE 1 END",
        "budget": amount("budget"), "revenue": amount("revenue"), "country": named("country"), "company": named("company"),
    }


def match_odds(outcomes: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """The odds that a pair with each combination of outcomes is a match.

    ``outcomes`` holds a column for each field of :data:`LEVELS` and ``pairs`` the number of
    pairs of each row.  Missing values say nothing.  Matches are first taken to agree
    mostly and others to agree rarely.
    """
    levels = list(LEVELS.values())
    # For matches and others, the share of each outcome among the known ones of a field.
    match = [np.array([0.0, *np.linspace(0.1, 1, n - 1) ** 2]) for n in levels]
    other = [np.array([0.0, *np.linspace(1, 0.1, n - 1) ** 2]) for n in levels]
    match, other = ([m / m.sum() for m in shares] for shares in (match, other))
    guesses = [list(match), list(other)]
    share = 0.5
    for _ in range(ROUNDS + 1):
        weights = np.zeros(len(outcomes))
        for field, (m, o) in enumerate(zip(match, other)):
            ratios = np.log(np.where(m > 0, m, 1) / np.where(o > 0, o, 1))
            weights += ratios[outcomes[:, field]]
        odds = np.exp(np.clip(weights, -50, 50)) * share / (1 - share)
        belief = odds / (1 + odds)
        share = float(((belief * pairs).sum() + GUESS / 2) / (pairs.sum() + GUESS))
        for shares, guess, counted in zip((match, other), guesses, (belief * pairs, (1 - belief) * pairs)):
            for field, n in enumerate(levels):
                counts = np.bincount(outcomes[:, field], counted, n) + GUESS * guess[field]
                counts[0] = 0
                shares[field] = counts / counts.sum()
    return odds


def link_films_by_evidence(raw: DataFrame, catalog: DataFrame) -> DataFrame:
    """The likeliest catalogue film of each infobox, where it is at least as likely as not.

    ``probability`` weighs the film against all others that were compared and against
    none being right.  ``linked_id`` is the film that the infobox links to, which plays no
    part in the search: a different one may be a wrong link, and none a missing one.
    """
    boxes, films = _infobox_facts(raw), _film_facts(catalog)
    year = F.col("year")
    left = boxes.withColumn("key", F.explode(_keys("title", "released", [year - 1, year, year + 1])))
    right = films.withColumn("key", F.explode(_keys("film_title", "film_released", [F.year("film_released")])))
    outcomes = F.struct(*[F.expr(sql).alias(field) for field, sql in _outcomes().items()])
    compared = left.join(right, "key").select("rec_id", "linked_id", "imdb_id", outcomes.alias("outcomes"))
    # Films with several titles or rows count by their best comparison.
    pairs = materialize(compared.groupBy("rec_id", "linked_id", "imdb_id").agg(F.max("outcomes").alias("outcomes")))

    # At most one row for each combination of outcomes, whatever the number of pairs.
    counts = pairs.groupBy("outcomes").agg(F.count("*").alias("pairs")).sort("outcomes").collect()
    if not counts:
        return pairs.select("rec_id", "imdb_id", F.lit(0.0).alias("probability"), "linked_id")
    odds = match_odds(np.array([list(r["outcomes"]) for r in counts]), np.array([r["pairs"] for r in counts], float))
    known = raw.sparkSession.createDataFrame([(r["outcomes"], float(o)) for r, o in zip(counts, odds)], f"outcomes {pairs.schema['outcomes'].dataType.simpleString()}, odds double")
    best = pairs.join(F.broadcast(known), "outcomes").groupBy("rec_id", "linked_id").agg(
        F.min(F.struct((-F.col("odds")).alias("less"), "imdb_id")).alias("best"), F.sum("odds").alias("all")
    )
    probability = -F.col("best.less") / (1 + F.col("all"))
    return best.select("rec_id", "best.imdb_id", probability.alias("probability"), "linked_id").where("probability >= 0.5")
