"""Keeping the published film tables current as source files arrive.

Each refresh parses only the new files.  New infoboxes are joined with all catalogue
rows and new catalogue rows with the infoboxes known before; pairs found earlier are
not joined again.  New ratings are counted and added to the stored counts.  Every
version of the tables also keeps what its refresh added, so films and pairs of all
versions together are the state that the next refresh builds on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkit.plans.infobox import ARRAY_COLUMNS, PARSED_COLUMNS, TEXT_COLUMNS, dense_columns, fill_counts, quarantine_bad_records, wiki_films
from reelkit.plans.loads import add_counts
from reelkit.plans.movies import join_films, linkable_catalog, movies_with_ratings, settle_fields
from reelkit.plans.ratings import rating_distribution
from reelkit.sources.sinks import NextVersion, TableSet

SOURCES = ("infobox", "catalog", "ratings")
#: Bits of a record number that tell records of one arrival apart; those above are the arrival.
RECORD_BITS = 42


def _all(tables: TableSet, name: str) -> DataFrame | None:
    """What all versions added to ``name``; None before the first."""
    folders = [f"{tables.folder(v)}/{name}" for v in tables.versions()]
    return tables.spark.read.parquet(*folders) if folders else None


def _with(known: DataFrame | None, new: DataFrame) -> DataFrame:
    return new if known is None else known.unionByName(new)


def _publish(tables: TableSet, infobox: DataFrame, catalog: DataFrame, ratings: DataFrame, files: DataFrame) -> None:
    """Publish the tables with the given new rows added to those of all versions."""
    known_films, known_catalog, known_pairs, known_fills = (_all(tables, n) for n in ("added_films", "added_catalog", "added_pairs", "added_fills"))
    version: NextVersion = tables.begin()
    version.write("added_files", files)
    version.write("quarantine", quarantine_bad_records(infobox))
    films = wiki_films(infobox, pruned=False)
    if known_films is not None:
        # A film keeps its earliest infobox; those without an id are one film.
        known = known_films.select(F.col("imdb_id").alias("known"))
        films = films.join(known, F.col("imdb_id").eqNullSafe(F.col("known")), "left_anti")
    films = version.write("added_films", films)
    rows = version.write("added_catalog", linkable_catalog(catalog))
    pairs = join_films(films, _with(known_catalog, rows))
    if known_films is not None:
        pairs = pairs.unionByName(join_films(known_films, rows))
    pairs = _with(known_pairs, version.write("added_pairs", pairs))
    dense = dense_columns(_with(known_fills, version.write("added_fills", fill_counts(films))))
    movies = version.write("movies", settle_fields(_pruned(pairs, dense)))
    counts = rating_distribution(ratings)
    if tables.versions():
        counts = add_counts(tables.read("ratings").unionByName(counts))
    counts = version.write("ratings", counts)
    version.write("movies_w_ratings", movies_with_ratings(movies, counts))
    version.publish()


def _pruned(pairs: DataFrame, dense: list[str]) -> DataFrame:
    """Pairs without the values of sparse infobox columns, whose share new films may have changed."""
    sparse = [c for c, _ in TEXT_COLUMNS + PARSED_COLUMNS + ARRAY_COLUMNS if c not in dense]
    places = [f"{c}_wiki" if f"{c}_wiki" in pairs.columns else c for c in sparse]
    return pairs.withColumns({c: F.lit(None).cast(pairs.schema[c].dataType) for c in places})


def publish_first_load(tables: TableSet, infobox: DataFrame, catalog: DataFrame, ratings: DataFrame) -> None:
    """Publish the film tables of the first load, ready to be refreshed."""
    none = infobox.sparkSession.createDataFrame([], "source string, src_file string, arrival long")
    _publish(tables, infobox, catalog, ratings, none)


def refresh_film_tables(tables: TableSet, infobox: DataFrame, catalog: DataFrame, ratings: DataFrame) -> bool:
    """Apply the delivered files not applied before; returns whether there were any.

    The deliveries have the columns of the first load, ``src_file`` and ``arrival``.  A
    file counts once, with the rows of its lowest arrival.  The tables then equal those
    built from all rows that count, infoboxes in the order of arrival and record.
    Several deliveries are applied together, with the same result as one by one.
    """
    spark = infobox.sparkSession
    deliveries = dict(zip(SOURCES, (infobox, catalog, ratings)))
    applied = {(r["source"], r["src_file"]) for r in _all(tables, "added_files").collect()}  # a row for each file
    new = [
        (source, r["src_file"], r["arrival"]) for source, rows in deliveries.items()
        for r in rows.groupBy("src_file").agg(F.min("arrival").alias("arrival")).collect() if (source, r["src_file"]) not in applied
    ]
    if not new:
        return False
    files = spark.createDataFrame(new, "source string, src_file string, arrival long")
    rows = {s: d.join(files.where(F.col("source") == s).drop("source"), ["src_file", "arrival"]) for s, d in deliveries.items()}
    ordered = rows["infobox"].withColumn("rec_id", F.shiftleft("arrival", RECORD_BITS) + F.col("rec_id"))
    _publish(tables, ordered.select("rec_id", "src_file", "body"), rows["catalog"], rows["ratings"], files)
    return True
