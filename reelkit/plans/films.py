"""Film tables for analysts: every film of either source, films recovered by
title and year, and the record of each credited person."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkit.functions import patterns as P
from reelkit.functions.json_values import json_type_sql, string_only_sql
from reelkit.functions.sql import expr, lit
from reelkit.operators import records as R
from reelkit.plans.catalog import clean_catalog
from reelkit.plans.infobox import (
    CLEAN_COLUMNS, DIRECTOR_KEYS, EPISODES_KEY, IMDB_ID_EXPR, film_records, valid_records, wiki_films,
)
from reelkit.plans.movies import movies_with_ratings, reconcile_sources
from reelkit.plans.ratings import RATING_COLUMNS, RATING_VALUES, rating_distribution
from reelkit.sources.tables import CATALOG_COLUMNS

# Columns that both sources have; they take the source as a suffix.
SHARED_COLUMNS = ["title", "budget", "release_date", "production_companies"]

# Columns of the movies table that credit people.
CREDIT_ROLES = ["director", "producers", "writers", "composers", "editors", "cinematography", "starring"]

# White space of any script, ASCII separator controls included.
_SPACES = r"(?U)[\s\x1c-\x1f]+"
_OUTER_SPACES = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+\z"


def complete_film_table(raw_infobox: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every cleaned infobox and every cleaned catalogue row, paired by imdb id where possible.

    Rows without a partner have NULL in the other side's columns; nothing is
    settled between the sources.  Catalogue ids that no infobox can have (NULL,
    empty, ``0``) get a join key of their own per row, so they spread evenly.
    """
    def named(column: str, side: str) -> str:
        return f"{column}_{side}" if column in SHARED_COLUMNS else "kaggle_id" if column == "id" else column

    wiki_columns = [c for c in CLEAN_COLUMNS if c != "imdb_id"] + ["alt_titles"]
    catalog_columns = [c for c in CATALOG_COLUMNS if c != "imdb_id"]
    wiki = wiki_films(raw_infobox).select(
        F.col("imdb_id").alias("wiki_id"), *[F.col(c).alias(named(c, "wiki")) for c in wiki_columns]
    )
    usable = F.col("imdb_id").rlike("^" + P.IMDB_ID + r"\z")
    films = clean_catalog(catalog).select(
        F.when(usable, F.col("imdb_id")).otherwise(F.concat(F.lit("line "), "src_line")).alias("key"),
        F.col("imdb_id").alias("catalog_id"), *[F.col(c).alias(named(c, "kaggle")) for c in catalog_columns],
    )
    joined = wiki.join(films, F.col("wiki_id") == F.col("key"), "full")
    return joined.select(
        F.coalesce("wiki_id", "catalog_id").alias("imdb_id"),
        *[named(c, "wiki") for c in wiki_columns], *[named(c, "kaggle") for c in catalog_columns],
    )


def _title_key(title: str) -> Column:
    """Title in lower case with single inner and no outer white space; NULL when blank."""
    return F.nullif(F.trim(F.regexp_replace(F.lower(title), _SPACES, " ")), F.lit(""))


def recover_unlinked_films(raw_infobox: DataFrame, catalog: DataFrame) -> DataFrame:
    """Catalogue films that match an infobox without imdb id by title and year.

    Only catalogue films that no infobox links to are considered.  ``candidates``
    is the number of distinct films that match the infobox; more than one needs review.
    """
    title, year = f"rec[{lit('title')}]", f"rec[{lit('year')}]"
    unlinked = valid_records(raw_infobox).where(
        expr(R.keys_condition_sql("rec", any_of=DIRECTOR_KEYS, all_of=[], none_of=[EPISODES_KEY]))
    ).where(expr(IMDB_ID_EXPR).isNull())
    boxes = unlinked.select(
        "rec_id", expr(string_only_sql(title, json_type_sql(title))).alias("title"),
        expr(f"CASE WHEN {json_type_sql(year)} = 'number' THEN try_variant_get({year}, '$', 'double') END").alias("number"),
    ).select("rec_id", "title", F.col("number").cast("int").alias("year"), "number", _title_key("title").alias("title_key"))
    boxes = boxes.where("title_key IS NOT NULL AND number = year").drop("number")

    linked = film_records(raw_infobox).where("imdb_id IS NOT NULL").select("imdb_id").distinct()
    films = (
        clean_catalog(catalog).where("imdb_id NOT IN ('', '0')")
        .select("imdb_id", _title_key("title").alias("title_key"), F.year("release_date").alias("year"))
        .where("title_key IS NOT NULL AND year IS NOT NULL").distinct()
        .join(linked, "imdb_id", "left_anti")
    )
    matches = films.join(films.groupBy("title_key", "year").agg(F.count("*").alias("candidates")), ["title_key", "year"])
    return boxes.join(matches, ["title_key", "year"]).select("rec_id", "imdb_id", "title", "year", "candidates")


def credit_track_record(raw_infobox: DataFrame, catalog: DataFrame, ratings: DataFrame) -> DataFrame:
    """Films, revenue and ratings of every person per role.

    A film counts once, by its catalogue row with the lowest id and then the
    highest revenue.  ``revenue`` sums known revenues (NULL when none is known);
    ``mean_rating`` weighs each film by its number of ratings.
    """
    order = F.struct(F.col("kaggle_id").isNull(), "kaggle_id", F.col("revenue").isNull(), -F.col("revenue"))
    movies = reconcile_sources(raw_infobox, catalog)
    once = movies.groupBy("imdb_id").agg(F.min_by(F.struct(*[c for c in movies.columns if c != "imdb_id"]), order).alias("film"))
    rated = movies_with_ratings(once.select("imdb_id", "film.*"), rating_distribution(ratings))
    films = rated.select(
        F.when(F.col("revenue") > 0, F.col("revenue")).alias("revenue"),
        expr(" + ".join(RATING_COLUMNS)).alias("ratings"),
        expr(" + ".join(f"{c} * {v}D" for c, v in zip(RATING_COLUMNS, RATING_VALUES))).alias("points"),
        F.inline(F.array(*[F.struct(F.lit(r).alias("role"), F.col(r).alias("names")) for r in CREDIT_ROLES])),
    )
    names = F.array_distinct(F.transform("names", lambda n: F.regexp_replace(n, _OUTER_SPACES, "")))
    credits = films.select("role", F.explode(names).alias("name"), "revenue", "ratings", "points").where("name <> ''")
    return credits.groupBy("role", "name").agg(
        F.count("*").alias("films"), F.sum("revenue").alias("revenue"), F.sum("ratings").alias("ratings"),
        expr("try_divide(sum(points), sum(ratings))").alias("mean_rating"),
    )
