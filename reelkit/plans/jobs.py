"""Runnable jobs: each takes a Spark session and the folder holding the raw
tables (``infobox_records``, ``movie_catalog``, ``user_ratings`` as Parquet)
and returns its result as a DataFrame.

Jobs that write tables write them inside the cluster's shared output folder
(see :mod:`reelkit.sources.locations`) and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelkit.plans import attributes as AT
from reelkit.plans import catalog as C
from reelkit.plans import films as FT
from reelkit.plans import formats as FM
from reelkit.plans import history as H
from reelkit.plans import infobox as I
from reelkit.plans import linking as LK
from reelkit.plans import loads as L
from reelkit.plans import movies as M
from reelkit.plans import ratings as RT
from reelkit.plans import refresh as RF
from reelkit.plans import repairs as RP
from reelkit.plans import trust as TR
from reelkit.sources import sinks
from reelkit.sources.files import scan_csv, scan_json_records
from reelkit.sources.locations import job_folder
from reelkit.sources.tables import CATALOG_COLUMNS, read_infobox_records, read_movie_catalog, read_user_ratings, table_path
from reelkit.streaming import ratings as S


def _infobox(spark: SparkSession, folder: str) -> DataFrame:
    return read_infobox_records(spark, table_path(folder, "infobox_records"))


def _catalog(spark: SparkSession, folder: str) -> DataFrame:
    return read_movie_catalog(spark, table_path(folder, "movie_catalog"))


def _ratings(spark: SparkSession, folder: str) -> DataFrame:
    return read_user_ratings(spark, table_path(folder, "user_ratings"))


def _deliveries(spark: SparkSession, folder: str, source: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, f"{source}_deliveries"))


# ---------------------------------------------------------------- infobox jobs

def quarantine_bad_records(spark, folder):
    """Set aside bodies that are not JSON objects in a quarantine table."""
    out = job_folder(spark, "quarantine") + "/quarantine"
    sinks.replace_table(I.quarantine_bad_records(_infobox(spark, folder)), out)
    return spark.read.parquet(out)


def stage_row_counts(spark, folder):
    return I.stage_row_counts(_infobox(spark, folder))


def infobox_key_inventory(spark, folder):
    return I.infobox_key_inventory(_infobox(spark, folder))


def records_to_table(spark, folder):
    return I.records_to_table(_infobox(spark, folder))


def film_records(spark, folder):
    return I.film_records(_infobox(spark, folder)).select("rec_id", "imdb_id")


def merge_key_synonyms(spark, folder):
    return I.merge_key_synonyms(_infobox(spark, folder))


def fold_alt_titles(spark, folder):
    return I.fold_alt_titles(_infobox(spark, folder))


def dedup_infoboxes(spark, folder):
    return I.dedup_infoboxes(_infobox(spark, folder))


def prune_sparse_columns(spark, folder):
    return I.prune_sparse_columns(_infobox(spark, folder))


def synonym_conflicts(spark, folder):
    return I.synonym_conflicts(_infobox(spark, folder))


def truncated_imdb_ids(spark, folder):
    return I.truncated_imdb_ids(_infobox(spark, folder))


def duplicate_infobox_links(spark, folder):
    return I.duplicate_infobox_links(_infobox(spark, folder))


def clean_infoboxes(spark, folder):
    return I.clean_infoboxes(_infobox(spark, folder))


def infobox_column_profile(spark, folder):
    return I.infobox_column_profile(_infobox(spark, folder))


def non_string_values(spark, folder):
    return I.non_string_values(_infobox(spark, folder))


def parse_box_office(spark, folder):
    return I.parse_box_office(_infobox(spark, folder))


def parse_budget(spark, folder):
    return I.parse_budget(_infobox(spark, folder))


def parse_release_date(spark, folder):
    return I.parse_release_date(_infobox(spark, folder))


def parse_running_time(spark, folder):
    return I.parse_running_time(_infobox(spark, folder))


def box_office_pattern_coverage(spark, folder):
    return I.box_office_pattern_coverage(_infobox(spark, folder))


def budget_pattern_coverage(spark, folder):
    return I.budget_pattern_coverage(_infobox(spark, folder))


def running_time_pattern_coverage(spark, folder):
    return I.running_time_pattern_coverage(_infobox(spark, folder))


def release_date_pattern_coverage(spark, folder):
    return I.release_date_pattern_coverage(_infobox(spark, folder))


def box_office_unmatched(spark, folder):
    return I.box_office_unmatched(_infobox(spark, folder))


def budget_unmatched(spark, folder):
    return I.budget_unmatched(_infobox(spark, folder))


def running_time_unmatched(spark, folder):
    return I.running_time_unmatched(_infobox(spark, folder))


def delivery_format_check(spark, folder):
    deliveries = spark.read.parquet(table_path(folder, "infobox_deliveries"))
    return I.delivery_format_check(_infobox(spark, folder), deliveries)


def discover_unknown_formats(spark, folder):
    deliveries = spark.read.parquet(table_path(folder, "infobox_deliveries"))
    return FM.discover_unknown_formats(_infobox(spark, folder), deliveries)


def parse_failure_counts(spark, folder):
    return I.parse_failure_counts(_infobox(spark, folder))


# ---------------------------------------------------------------- catalogue jobs

def clean_catalog(spark, folder):
    return C.clean_catalog(_catalog(spark, folder))


def repair_shifted_catalog_rows(spark, folder):
    """Put the cells of shifted catalogue rows back in place; cells without a place go to a table."""
    return RP.repair_shifted_rows(_catalog(spark, folder), job_folder(spark, "repair_shifted_catalog_rows") + "/unplaced")


def adult_domain_violations(spark, folder):
    return C.adult_domain_violations(_catalog(spark, folder))


def adult_value_counts(spark, folder):
    return C.adult_value_counts(_catalog(spark, folder))


def video_value_counts(spark, folder):
    return C.video_value_counts(_catalog(spark, folder))


def catalog_column_profile(spark, folder):
    return C.catalog_column_profile(_catalog(spark, folder))


def duplicate_catalog_ids(spark, folder):
    return C.duplicate_catalog_ids(_catalog(spark, folder))


def approx_column_cardinality(spark, folder):
    return C.approx_column_cardinality(_catalog(spark, folder))


# ---------------------------------------------------------------- ratings jobs

def rating_distribution(spark, folder):
    return RT.rating_distribution(_ratings(spark, folder))


def describe_ratings(spark, folder):
    return RT.describe_ratings(_ratings(spark, folder))


def rating_histogram(spark, folder):
    return RT.rating_histogram(_ratings(spark, folder))


def approx_rating_quartiles(spark, folder):
    return RT.approx_rating_quartiles(_ratings(spark, folder))


def approx_distinct_raters(spark, folder):
    return RT.approx_distinct_raters(_ratings(spark, folder))


def ratings_column_profile(spark, folder):
    return RT.ratings_column_profile(_ratings(spark, folder))


def invalid_ratings(spark, folder):
    return RT.invalid_ratings(_ratings(spark, folder))


def rating_match_rate(spark, folder):
    return RT.rating_match_rate(_ratings(spark, folder), _catalog(spark, folder))


def rating_counts_by_year(spark, folder):
    return RT.rating_counts_by_year(_ratings(spark, folder))


def rating_value_drift(spark, folder):
    return RT.rating_value_drift(_ratings(spark, folder))


def current_ratings(spark, folder):
    return RT.current_ratings(_ratings(spark, folder))


def catalog_conversion_report(spark, folder, fail_on_strict=False):
    """Count the catalogue texts that do not fit their column's type; list each in a table.

    With ``fail_on_strict`` the job fails, once the table is written, when a column
    that the film job depends on holds such text.
    """
    catalog = _catalog(spark, folder)
    sinks.replace_table(C.catalog_conversion_failures(catalog), job_folder(spark, "catalog_conversion_report") + "/failures")
    return C.catalog_conversion_report(catalog, fail_on_strict)


def bulk_ratings_load(spark, folder):
    """Append the ratings file to a ratings table; returns the rows appended.

    A file is known by its path: loading it again replaces what it brought before.
    """
    target = job_folder(spark, "bulk_ratings_load") + "/ratings"
    _, loaded = L.bulk_ratings_load(_ratings(spark, folder), target, L.source_id(table_path(folder, "user_ratings")))
    return loaded


def rating_counts_upsert(spark, folder):
    path = job_folder(spark, "rating_counts_upsert") + "/rating_counts"
    return L.rating_counts_upsert(_ratings(spark, folder), path, L.source_id(table_path(folder, "user_ratings")))


def _stream_source(path: str) -> str:
    """A glob matching exactly one file, since file streams read folders or globs."""
    return path[:-1] + "[" + path[-1] + "]"


def stream_ratings_ingest(spark, folder):
    """Stream the ratings file into a typed Parquet table, exactly once; returns the table."""
    base = job_folder(spark, "stream_ratings_ingest")
    S.stream_ratings_ingest(spark, _stream_source(table_path(folder, "user_ratings")), base + "/ratings", base + "/checkpoint")
    return spark.read.parquet(base + "/ratings")


def stream_rating_counts(spark, folder):
    """Stream the ratings file into running per-film rating counts; returns the current counts."""
    base = job_folder(spark, "stream_rating_counts")
    S.stream_rating_counts(spark, _stream_source(table_path(folder, "user_ratings")), base + "/changes", base + "/checkpoint")
    return S.current_counts(spark, base + "/changes")


# ---------------------------------------------------------------- reconciliation jobs

def _two(spark, folder):
    return _infobox(spark, folder), _catalog(spark, folder)


def reconcile_sources(spark, folder):
    return M.reconcile_sources(*_two(spark, folder))


def reconcile_sources_date_filtered(spark, folder):
    """Write the date-filtered movies table, failing if the table exists."""
    out = job_folder(spark, "reconcile_sources_date_filtered") + "/movies"
    sinks.create_table(M.reconcile_sources_date_filtered(*_two(spark, folder)), out)
    return spark.read.parquet(out)


def film_etl(spark, folder, fail_on_strict=False):
    """Publish movies, ratings and movies_w_ratings together; returns movies_w_ratings.

    With ``fail_on_strict`` the job stops before it writes when a catalogue column
    that it depends on holds text that does not convert.
    """
    if fail_on_strict:
        C.catalog_conversion_report(_catalog(spark, folder), fail_on_strict)
    tables = sinks.TableSet(spark, job_folder(spark, "film_etl"))
    return M.publish_films(*_two(spark, folder), _ratings(spark, folder), tables)


def film_etl_from_files(spark, infoboxes, catalog, ratings):
    """Run :func:`film_etl` on raw files: JSON arrays of infoboxes, and CSVs of the catalogue and the ratings.

    Infobox files that are damaged, and bodies that are not JSON objects, are listed in
    the table ``quarantine``; a damaged CSV file or a missing column stops the job.
    """
    base = job_folder(spark, "film_etl_from_files")
    records = scan_json_records(spark, infoboxes)
    films = scan_csv(spark, catalog, {c: "string" for c in CATALOG_COLUMNS if c != "src_line"})
    given = scan_csv(spark, ratings, {"userId": "bigint", "movieId": "bigint", "rating": "double", "timestamp": "bigint"}, multi_line=False, number_as=None)
    sinks.replace_table(I.quarantine_bad_records(records), base + "/quarantine")
    return M.publish_films(records, films, given, sinks.TableSet(spark, base + "/tables"))


def refresh_film_tables(spark, folder):
    """Publish the film tables of the first load, unless they exist, and apply all deliveries; returns movies_w_ratings."""
    tables = sinks.TableSet(spark, job_folder(spark, "refresh_film_tables"))
    if not tables.versions():
        RF.publish_first_load(tables, *_two(spark, folder), _ratings(spark, folder))
    RF.refresh_film_tables(tables, *(_deliveries(spark, folder, name) for name in ("infobox", "catalog", "rating")))
    return tables.read("movies_w_ratings")


def films_without_ratings(spark, folder):
    return M.films_without_ratings(*_two(spark, folder), _ratings(spark, folder))


def head_movies(spark, folder):
    return M.head_movies(*_two(spark, folder))


def sample_movies(spark, folder):
    return M.sample_movies(*_two(spark, folder))


def movies_constant_columns(spark, folder):
    return M.movies_constant_columns(*_two(spark, folder))


def source_overlap(spark, folder):
    return M.source_overlap(*_two(spark, folder))


def release_date_conflicts(spark, folder):
    return M.release_date_conflicts(*_two(spark, folder))


def title_mismatches(spark, folder):
    return M.title_mismatches(*_two(spark, folder))


def blank_titles(spark, folder):
    return M.blank_titles(*_two(spark, folder))


def compare_runtime(spark, folder):
    return M.compare_runtime(*_two(spark, folder))


def compare_budget(spark, folder):
    return M.compare_budget(*_two(spark, folder))


def compare_revenue(spark, folder):
    return M.compare_revenue(*_two(spark, folder))


def compare_runtime_grid(spark, folder):
    return M.compare_runtime_grid(*_two(spark, folder))


def compare_budget_grid(spark, folder):
    return M.compare_budget_grid(*_two(spark, folder))


def compare_revenue_grid(spark, folder):
    return M.compare_revenue_grid(*_two(spark, folder))


def compare_release_dates(spark, folder):
    return M.compare_release_dates(*_two(spark, folder))


def compare_production_companies(spark, folder):
    return M.compare_production_companies(*_two(spark, folder))


def language_value_counts(spark, folder):
    return M.language_value_counts(*_two(spark, folder))


def original_language_value_counts(spark, folder):
    return M.original_language_value_counts(*_two(spark, folder))


def choose_source_automatically(spark, folder):
    return M.choose_source_automatically(*_two(spark, folder))


def reconcile_sources_by_quality(spark, folder):
    """The movies table settled by measured quality, which is kept in a table beside it."""
    report = job_folder(spark, "reconcile_sources_by_quality") + "/source_quality"
    return M.reconcile_sources_by_quality(*_two(spark, folder), report)


def complete_film_table(spark, folder):
    return FT.complete_film_table(*_two(spark, folder))


def recover_unlinked_films(spark, folder):
    return FT.recover_unlinked_films(*_two(spark, folder))


def credit_track_record(spark, folder):
    return FT.credit_track_record(*_two(spark, folder), _ratings(spark, folder))


def film_change_history(spark, folder):
    """What later scrapes changed in each film's facts, and when; damaged bodies go to a table beside it."""
    quarantine = job_folder(spark, "film_change_history") + "/quarantine"
    return H.film_change_history(_infobox(spark, folder), _deliveries(spark, folder, "infobox"), quarantine)


def ratings_with_history(spark, folder):
    return H.ratings_with_history(_ratings(spark, folder))


def settle_fields_by_trust(spark, folder):
    """Running time, budget and revenue of each film by the most reliable sources, whose trust goes to a table."""
    infobox, catalog = _two(spark, folder)
    claims = TR.source_claims(infobox, _deliveries(spark, folder, "infobox"), catalog, _deliveries(spark, folder, "catalog"))
    return TR.settle_by_trust(claims, job_folder(spark, "settle_fields_by_trust") + "/source_trust")


def catalog_attribute_links(spark, folder):
    """Genres, collections, companies, countries and languages as rows; unreadable texts go to a table."""
    return AT.catalog_attribute_links(_catalog(spark, folder), job_folder(spark, "catalog_attribute_links") + "/unreadable")


def link_films_by_evidence(spark, folder):
    return LK.link_films_by_evidence(*_two(spark, folder))


def _describe_jobs() -> None:
    """Give each job the description of the plan it runs, where it has none."""
    plans = (I, C, RT, M, L, FT, FM, H, LK)
    for name, job in list(globals().items()):
        if name.startswith("_") or not callable(job) or job.__doc__ or getattr(job, "__module__", "") != __name__:
            continue
        for plan in plans:
            target = getattr(plan, name, None)
            if callable(target) and target.__doc__:
                job.__doc__ = target.__doc__
                break


_describe_jobs()
