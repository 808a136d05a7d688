"""Plan shape: no Python evaluation, no cartesian joins, pruned scans, few shuffles."""

from __future__ import annotations

import contextlib
import io

import pytest

from reelkit.plans import catalog as C
from reelkit.plans import infobox as I
from reelkit.plans import movies as M
from reelkit.plans import ratings as R
from reelkit.sources.tables import read_sources

from .conftest import data_dir


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def sources(spark):
    return read_sources(spark, data_dir("sf0.01"))


JOBS = {
    "clean_infoboxes": lambda i, c, r: I.clean_infoboxes(i),
    "stage_row_counts": lambda i, c, r: I.stage_row_counts(i),
    "prune_sparse_columns": lambda i, c, r: I.prune_sparse_columns(i),
    "parse_budget": lambda i, c, r: I.parse_budget(i),
    "duplicate_infobox_links": lambda i, c, r: I.duplicate_infobox_links(i),
    "clean_catalog": lambda i, c, r: C.clean_catalog(c),
    "approx_column_cardinality": lambda i, c, r: C.approx_column_cardinality(c),
    "rating_distribution": lambda i, c, r: R.rating_distribution(r),
    "rating_histogram": lambda i, c, r: R.rating_histogram(r),
    "rating_match_rate": lambda i, c, r: R.rating_match_rate(r, c),
    "reconcile_sources": lambda i, c, r: M.reconcile_sources(i, c),
    "films_without_ratings": lambda i, c, r: M.films_without_ratings(i, c, r),
    "source_overlap": lambda i, c, r: M.source_overlap(i, c),
    "movies_constant_columns": lambda i, c, r: M.movies_constant_columns(i, c),
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_python_and_no_cartesian(sources, name):
    plan = plan_of(JOBS[name](*sources))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "Window"):
        assert node not in plan, f"{name} plans {node}"


def test_rating_scan_is_pruned_and_single_shuffle(sources):
    plan = plan_of(R.rating_distribution(sources[2]))
    assert "ReadSchema: struct<userId:bigint,movieId:bigint,rating:double>" in plan
    tree = plan.split("\n\n")[0]
    assert tree.count("Exchange (") == 1
    assert "partial_count" in plan


def test_catalog_filter_reaches_the_scan(sources):
    plan = plan_of(C.clean_catalog(sources[1]))
    assert "PushedFilters: [IsNotNull(adult), EqualTo(adult,False)]" in plan


def test_dedup_combines_map_side(sources):
    plan = plan_of(I.first_films(sources[0]))
    assert "partial_min_by" in plan or "partial_min" in plan
    assert "Window" not in plan


def test_match_rate_joins_per_film_counts(sources):
    plan = plan_of(R.rating_match_rate(sources[2], sources[1]))
    first_join = plan.index("Join")
    assert "partial_count" in plan[first_join:]


def test_reconcile_reads_only_needed_catalog_columns(sources):
    plan = plan_of(M.reconcile_sources(sources[0], sources[1]))
    catalog_scan = [line for line in plan.splitlines() if "ReadSchema" in line and "imdb_id" in line and "adult" in line]
    assert catalog_scan
    for unused in ("homepage", "poster_path", "status", "src_line"):
        assert unused not in catalog_scan[0], unused
    assert "EqualTo(adult,False)" in plan


def test_infobox_scan_reads_only_position_and_body(sources):
    plan = plan_of(I.clean_infoboxes(sources[0]))
    assert "ReadSchema: struct<rec_id:bigint,body:string>" in plan
