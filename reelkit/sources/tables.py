"""Readers for the three raw film sources, with declared column types.

Each source is read from Parquet with an explicit schema, so columns bind
by name, only the columns a job uses are read, and filters reach the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

INFOBOX_SCHEMA = "rec_id bigint, src_file string, body string"

CATALOG_COLUMNS = [
    "src_line", "adult", "belongs_to_collection", "budget", "genres", "homepage", "id",
    "imdb_id", "original_language", "original_title", "overview", "popularity",
    "poster_path", "production_companies", "production_countries", "release_date",
    "revenue", "runtime", "spoken_languages", "status", "tagline", "title", "video",
    "vote_average", "vote_count",
]
CATALOG_SCHEMA = ", ".join(
    f"{c} {'bigint' if c == 'src_line' else 'string'}" for c in CATALOG_COLUMNS
)

RATINGS_SCHEMA = "userId bigint, movieId bigint, rating double, timestamp bigint"


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` stored as ``<folder>/<name>.parquet``."""
    return os.path.join(folder, f"{name}.parquet")


def read_infobox_records(spark: SparkSession, path: str) -> DataFrame:
    """Infobox records: ``rec_id`` (source order), ``src_file`` and JSON ``body``."""
    return spark.read.schema(INFOBOX_SCHEMA).parquet(path)


def read_movie_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Catalogue rows, every field as text, ``src_line`` giving source order."""
    return spark.read.schema(CATALOG_SCHEMA).parquet(path)


def read_user_ratings(spark: SparkSession, path: str) -> DataFrame:
    """User ratings: user, film, rating and Unix-seconds timestamp."""
    return spark.read.schema(RATINGS_SCHEMA).parquet(path)


def read_sources(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The infobox, catalogue and ratings tables stored in ``folder``."""
    return (
        read_infobox_records(spark, table_path(folder, "infobox_records")),
        read_movie_catalog(spark, table_path(folder, "movie_catalog")),
        read_user_ratings(spark, table_path(folder, "user_ratings")),
    )
