"""Each job against its DuckDB expected-result SQL, on the small and the odd tables."""

from __future__ import annotations

import pytest

from reelkit.plans import catalog as C
from reelkit.plans import infobox as I
from reelkit.plans import ratings as R
from reelkit.sources.tables import read_sources

from .conftest import assert_same_rows, data_dir, duck, rows_of

CASES = [
    # (job, expected-result SQL, inputs, ordered)
    (I.quarantine_bad_records, I.QUARANTINE_BAD_RECORDS_SQL, "i", False),
    (lambda i: I.film_records(i).select("rec_id", "imdb_id"), I.FILM_RECORDS_SQL, "i", False),
    (I.dedup_infoboxes, I.DEDUP_INFOBOXES_SQL, "i", False),
    (I.stage_row_counts, I.STAGE_ROW_COUNTS_SQL, "i", False),
    (I.infobox_key_inventory, I.INFOBOX_KEY_INVENTORY_SQL, "i", False),
    (I.truncated_imdb_ids, I.TRUNCATED_IMDB_IDS_SQL, "i", False),
    (I.duplicate_infobox_links, I.DUPLICATE_INFOBOX_LINKS_SQL, "i", False),
    (C.clean_catalog, C.CLEAN_CATALOG_SQL, "c", False),
    (C.adult_domain_violations, C.ADULT_DOMAIN_VIOLATIONS_SQL, "c", False),
    (C.adult_value_counts, C.ADULT_VALUE_COUNTS_SQL, "c", True),
    (C.video_value_counts, C.VIDEO_VALUE_COUNTS_SQL, "c", True),
    (C.catalog_column_profile, C.CATALOG_COLUMN_PROFILE_SQL, "c", False),
    (C.duplicate_catalog_ids, C.DUPLICATE_CATALOG_IDS_SQL, "c", False),
    (R.rating_distribution, R.RATING_DISTRIBUTION_SQL, "r", False),
    (R.describe_ratings, R.DESCRIBE_RATINGS_SQL, "r", False),
    (R.rating_histogram, R.RATING_HISTOGRAM_SQL, "r", False),
    (R.invalid_ratings, R.INVALID_RATINGS_SQL, "r", False),
    (R.ratings_column_profile, R.RATINGS_COLUMN_PROFILE_SQL, "r", False),
    (lambda r, c: R.rating_match_rate(r, c), R.RATING_MATCH_RATE_SQL, "rc", False),
]


NAMES = [
    "quarantine_bad_records", "film_records", "dedup_infoboxes", "stage_row_counts", "infobox_key_inventory",
    "truncated_imdb_ids", "duplicate_infobox_links", "clean_catalog", "adult_domain_violations",
    "adult_value_counts", "video_value_counts", "catalog_column_profile", "duplicate_catalog_ids",
    "rating_distribution", "describe_ratings", "rating_histogram", "invalid_ratings",
    "ratings_column_profile", "rating_match_rate",
]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,inputs,ordered", CASES, ids=NAMES)
def test_job_matches_expected_sql(spark, scale, job, sql, inputs, ordered):
    folder = data_dir(scale)
    infobox, catalog, ratings = read_sources(spark, folder)
    args = {"i": infobox, "c": catalog, "r": ratings}
    out = job(*[args[k] for k in inputs])
    expected = duck(folder).execute(sql).fetchall()
    assert_same_rows(rows_of(out), expected, ordered=ordered)
