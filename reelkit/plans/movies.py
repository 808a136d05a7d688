"""Reconciliation jobs: join the cleaned infoboxes to the cleaned catalogue,
settle the competing fields, add rating counts and publish the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkit.functions import patterns as P
from reelkit.functions.parsing import is_blank_sql
from reelkit.operators.audits import blank_values, column_mismatches
from reelkit.operators.columns import drop_conflicting_rows, fill_nulls
from reelkit.operators.joins import join_with_suffixes, left_join_counts
from reelkit.operators.profile import constant_columns, pair_grid, value_counts
from reelkit.operators.quantiles import exact_quantiles
from reelkit.operators.sampling import head_rows, sample_n
from reelkit.plans.catalog import catalog_ids, clean_catalog
from reelkit.plans.infobox import deduped_films, wiki_films
from reelkit.plans.ratings import RATING_COLUMNS, rating_distribution
from reelkit.sources.sinks import TableSet, Target, materialize, read_table, replace_table, replace_tables

SUFFIXES = ("_wiki", "_kaggle")

# The movies table: 31 columns in order.
MOVIE_COLUMNS = [
    "imdb_id", "kaggle_id", "title", "original_title", "tagline", "belongs_to_collection",
    "wikipedia_url", "imdb_link", "runtime", "budget", "revenue", "release_date", "popularity",
    "vote_average", "vote_count", "genres", "original_language", "overview", "spoken_languages",
    "country", "production_companies", "production_countries", "distributor", "producers",
    "director", "starring", "cinematography", "editors", "writers", "composers", "based_on",
]

# Dates that reveal a wrong match: wiki after the first, catalogue before the second.
CONFLICT_WIKI_AFTER = "1996-01-01"
CONFLICT_CATALOG_BEFORE = "1965-01-01"


def joined_sources(raw_infobox: DataFrame, catalog: DataFrame) -> DataFrame:
    """Inner join of cleaned infoboxes and cleaned catalogue on imdb id.

    One row per matching pair; clashing columns carry ``_wiki`` and
    ``_kaggle``.  Catalogue rows whose id cannot equal a wiki id (NULL,
    empty, ``0``, any text that is not tt plus seven digits) are dropped
    before the shuffle, so such junk values cannot pile up in one task.
    """
    return join_films(wiki_films(raw_infobox), linkable_catalog(catalog))


def linkable_catalog(catalog: DataFrame) -> DataFrame:
    """The cleaned catalogue rows whose imdb id can equal one of an infobox."""
    return clean_catalog(catalog).where(F.col("imdb_id").rlike("^" + P.IMDB_ID + r"\z"))


def join_films(wiki: DataFrame, cleaned_catalog: DataFrame) -> DataFrame:
    """Inner join of cleaned films of both sources on imdb id, clashing columns with suffixes."""
    return join_with_suffixes(wiki, cleaned_catalog, "imdb_id", SUFFIXES)


def settle_fields(joined: DataFrame, extra: list[str] = (), settled: dict[str, str] | None = None) -> DataFrame:
    """Settle the competing fields and project the 31 movie columns.

    Catalogue values win; runtime, budget and revenue fall back to the wiki
    value where the catalogue holds 0 (a NULL stays NULL).  ``settled`` gives
    other expressions for some columns.
    """
    def prefer_catalog(kaggle: str, wiki: str) -> str:
        return f"CAST(CASE WHEN {kaggle} = 0 THEN {wiki} ELSE {kaggle} END AS DOUBLE)"

    exprs = {
        "kaggle_id": "id",
        "title": "title_kaggle",
        "runtime": prefer_catalog("runtime", "running_time"),
        "budget": prefer_catalog("budget_kaggle", "budget_wiki"),
        "revenue": prefer_catalog("revenue", "box_office"),
        "release_date": "release_date_kaggle",
        "production_companies": "production_companies_kaggle",
    } | (settled or {})
    return joined.selectExpr(*[f"{exprs[c]} AS {c}" if c in exprs else c for c in MOVIE_COLUMNS], *extra)


def reconcile_sources(raw_infobox: DataFrame, catalog: DataFrame) -> DataFrame:
    """The 31-column movies table."""
    return settle_fields(joined_sources(raw_infobox, catalog))


def date_conflict(joined: DataFrame):
    """Wiki date after 1996-01-01 and catalogue date before 1965-01-01 (a wrong match)."""
    return (F.col("release_date_wiki") > F.lit(CONFLICT_WIKI_AFTER).cast("date")) & (
        F.col("release_date_kaggle") < F.lit(CONFLICT_CATALOG_BEFORE).cast("date")
    )


def reconcile_sources_date_filtered(raw_infobox: DataFrame, catalog: DataFrame) -> DataFrame:
    """The movies table without matches whose release dates disagree by decades."""
    joined = joined_sources(raw_infobox, catalog)
    return settle_fields(drop_conflicting_rows(joined, date_conflict(joined)))


def release_date_conflicts(raw_infobox: DataFrame, catalog: DataFrame) -> DataFrame:
    """Matched films whose release dates reveal a wrong match."""
    joined = joined_sources(raw_infobox, catalog)
    return joined.where(date_conflict(joined)).select(
        "imdb_id", F.col("id").alias("kaggle_id"),
        F.col("release_date_wiki").alias("wiki_release_date"),
        F.col("release_date_kaggle").alias("kaggle_release_date"),
        "title_wiki", "title_kaggle",
    )


def movies_with_ratings(movies: DataFrame, counts: DataFrame) -> DataFrame:
    """Movies with the per-film rating counts, missing counts as 0.

    A left join on the catalogue id; every movie row is kept exactly once.
    """
    joined = left_join_counts(movies, counts, "kaggle_id", "movieId")
    return fill_nulls(joined.select(*MOVIE_COLUMNS, *RATING_COLUMNS), RATING_COLUMNS, 0)


def film_etl(raw_infobox: DataFrame, catalog: DataFrame, ratings: DataFrame, targets: dict) -> DataFrame:
    """Build and publish ``movies``, ``ratings`` and ``movies_w_ratings``.

    ``targets`` maps each table name to a folder or JDBC table.  All three
    tables are computed and checkpointed, then replaced together.  Returns
    the published ``movies_w_ratings``.
    """
    movies = materialize(reconcile_sources(raw_infobox, catalog))
    counts = materialize(rating_distribution(ratings))
    joined = materialize(movies_with_ratings(movies, counts))
    replace_tables([(movies, targets["movies"]), (counts, targets["ratings"]), (joined, targets["movies_w_ratings"])])
    return joined


def publish_films(raw_infobox: DataFrame, catalog: DataFrame, ratings: DataFrame, tables: TableSet) -> DataFrame:
    """Build ``movies``, ``ratings`` and ``movies_w_ratings`` as one version of ``tables``; returns the last."""
    version = tables.begin()
    movies = version.write("movies", reconcile_sources(raw_infobox, catalog))
    counts = version.write("ratings", rating_distribution(ratings))
    version.write("movies_w_ratings", movies_with_ratings(movies, counts))
    version.publish()
    return tables.read("movies_w_ratings")


def films_without_ratings(raw_infobox: DataFrame, catalog: DataFrame, ratings: DataFrame) -> DataFrame:
    """Reconciled films whose rating counts are all 0."""
    joined = movies_with_ratings(reconcile_sources(raw_infobox, catalog), rating_distribution(ratings))
    cond = F.lit(True)
    for c in RATING_COLUMNS:
        cond = cond & (F.col(c) == 0)
    return joined.where(cond).select("imdb_id", "kaggle_id", "title")


def head_movies(raw_infobox: DataFrame, catalog: DataFrame) -> DataFrame:
    """The first five movies by imdb id and catalogue id."""
    return head_rows(reconcile_sources(raw_infobox, catalog), ["imdb_id", "kaggle_id"], 5)


def sample_movies(raw_infobox: DataFrame, catalog: DataFrame, seed: int | None = None) -> DataFrame:
    """Five movies drawn uniformly at random without replacement."""
    return sample_n(reconcile_sources(raw_infobox, catalog), 5, seed)


def movies_constant_columns(raw_infobox: DataFrame, catalog: DataFrame) -> DataFrame:
    """Columns of the movies table (plus adult and video) holding one value."""
    table = settle_fields(joined_sources(raw_infobox, catalog), extra=["adult", "video"])
    return constant_columns(table)


def source_overlap(raw_infobox: DataFrame, catalog: DataFrame) -> DataFrame:
    """Distinct imdb ids found only in the infoboxes, only in the catalogue, or both."""
    wiki = deduped_films(raw_infobox).where(F.col("imdb_id").isNotNull()).select(
        "imdb_id", F.lit(True).alias("w")
    )
    cat = catalog_ids(catalog).select("imdb_id", F.lit(True).alias("c"))
    both = wiki.join(cat, "imdb_id", "full")
    side = (
        F.when(F.col("w") & F.col("c"), "both")
        .when(F.col("w"), "wiki_only")
        .otherwise("catalog_only")
    )
    counts = both.groupBy(side.alias("side")).agg(F.count(F.lit(1)).alias("films"))
    frame = both.sparkSession.createDataFrame([("wiki_only",), ("catalog_only",), ("both",)], "side string")
    return frame.join(counts, "side", "left").select("side", F.coalesce("films", F.lit(0)).cast("bigint").alias("films"))


def _pairs(joined: DataFrame, wiki, kaggle) -> DataFrame:
    return joined.select("imdb_id", F.col("id").alias("kaggle_id"), wiki.alias("wiki"), kaggle.alias("kaggle"))


def compare_runtime(raw_infobox: DataFrame, catalog: DataFrame) -> DataFrame:
    """Wiki and catalogue running times of matched films, missing as 0."""
    j = joined_sources(raw_infobox, catalog)
    return _pairs(j, F.coalesce("running_time", F.lit(0.0)), F.coalesce("runtime", F.lit(0.0)))


def compare_budget(raw_infobox: DataFrame, catalog: DataFrame) -> DataFrame:
    """Wiki and catalogue budgets of matched films, missing as 0."""
    j = joined_sources(raw_infobox, catalog)
    return _pairs(j, F.coalesce("budget_wiki", F.lit(0.0)), F.coalesce(F.col("budget_kaggle").cast("double"), F.lit(0.0)))


def compare_revenue(raw_infobox: DataFrame, catalog: DataFrame) -> DataFrame:
    """Box office against revenue, for films grossing under a billion (wiki figure)."""
    j = joined_sources(raw_infobox, catalog)
    j = j.where(F.col("box_office").isNotNull() & (F.col("box_office") < 1e9))
    return _pairs(j, F.col("box_office"), F.coalesce("revenue", F.lit(0.0)))


def _grid(pairs: DataFrame) -> DataFrame:
    """Pairs on a 10 by 10 grid; they are joined once for its bounds and its cells."""
    return pair_grid(materialize(pairs.select("wiki", "kaggle")), "wiki", "kaggle", 10)


def compare_runtime_grid(raw_infobox: DataFrame, catalog: DataFrame) -> DataFrame:
    """Wiki against catalogue running times on a 10 by 10 grid, missing as 0."""
    return _grid(compare_runtime(raw_infobox, catalog))


def compare_budget_grid(raw_infobox: DataFrame, catalog: DataFrame) -> DataFrame:
    """Wiki against catalogue budgets on a 10 by 10 grid, missing as 0."""
    return _grid(compare_budget(raw_infobox, catalog))


def compare_revenue_grid(raw_infobox: DataFrame, catalog: DataFrame) -> DataFrame:
    """Box office against revenue (films under a billion) on a 10 by 10 grid."""
    return _grid(compare_revenue(raw_infobox, catalog))


def compare_release_dates(raw_infobox: DataFrame, catalog: DataFrame) -> DataFrame:
    """Wiki and catalogue release dates of matched films."""
    j = joined_sources(raw_infobox, catalog)
    return _pairs(j, F.col("release_date_wiki"), F.col("release_date_kaggle"))


def compare_production_companies(raw_infobox: DataFrame, catalog: DataFrame) -> DataFrame:
    """Wiki and catalogue production companies of matched films."""
    j = joined_sources(raw_infobox, catalog)
    return _pairs(j, F.col("production_companies_wiki"), F.col("production_companies_kaggle"))


def _titles(df: DataFrame) -> DataFrame:
    return df.select("imdb_id", F.col("id").alias("kaggle_id"), "title_wiki", "title_kaggle")


def title_mismatches(raw_infobox: DataFrame, catalog: DataFrame) -> DataFrame:
    """Matched films whose wiki and catalogue titles differ (NULL differs)."""
    return _titles(column_mismatches(joined_sources(raw_infobox, catalog), "title_wiki", "title_kaggle"))


def blank_titles(raw_infobox: DataFrame, catalog: DataFrame) -> DataFrame:
    """Matched films whose catalogue title is NULL or empty."""
    return _titles(blank_values(joined_sources(raw_infobox, catalog), "title_kaggle"))


def language_value_counts(raw_infobox: DataFrame, catalog: DataFrame) -> DataFrame:
    """Frequencies of the wiki Language value: shape (list or string) and elements."""
    j = joined_sources(raw_infobox, catalog)
    rows = j.select(F.col("language_is_list").alias("is_list"), F.col("language_value").alias("language"))
    return rows.groupBy("is_list", "language").agg(F.count(F.lit(1)).alias("count")).orderBy(
        F.col("count").desc(), "is_list", "language"
    )


def original_language_value_counts(raw_infobox: DataFrame, catalog: DataFrame) -> DataFrame:
    """Frequencies of the catalogue original language among matched films."""
    j = joined_sources(raw_infobox, catalog)
    return value_counts(j, "original_language", dropna=False)


def choose_source_automatically(raw_infobox: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per competing field, which source to keep, from measured fill rates.

    A value counts as filled when it is non-null, non-empty and, for
    numbers, non-zero.  The source filled on more matched rows wins; a tie
    keeps the catalogue, the more consistent source.  One aggregate over the
    joined rows.
    """
    j = joined_sources(raw_infobox, catalog)

    def filled_num(c):
        return F.col(c).isNotNull() & (F.col(c) != 0)

    def filled_text(c):
        return F.col(c).isNotNull() & (F.trim(F.col(c)) != "")

    def filled_array(c):
        return F.col(c).isNotNull() & (F.size(F.col(c)) > 0)

    fields = [
        ("title", filled_text("title_wiki"), filled_text("title_kaggle")),
        ("runtime", filled_num("running_time"), filled_num("runtime")),
        ("budget", filled_num("budget_wiki"), filled_num("budget_kaggle")),
        ("revenue", filled_num("box_office"), filled_num("revenue")),
        ("release_date", F.col("release_date_wiki").isNotNull(), F.col("release_date_kaggle").isNotNull()),
        ("language", filled_array("language"), filled_text("original_language")),
        ("production_companies", filled_array("production_companies_wiki"),
         filled_text("production_companies_kaggle") & (F.col("production_companies_kaggle") != "[]")),
    ]
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, (_, w, k) in enumerate(fields):
        aggs += [F.count_if(w).alias(f"w{i}"), F.count_if(k).alias(f"k{i}")]
    agg = j.agg(*aggs)
    rows = []
    for i, (name, _, _) in enumerate(fields):
        w, k = F.col(f"w{i}"), F.col(f"k{i}")
        rows.append(F.struct(
            F.lit(name).alias("field"),
            F.col("__rows").alias("matched_rows"),
            w.alias("wiki_filled"), k.alias("kaggle_filled"),
            F.when(w > k, "wiki").otherwise("kaggle").alias("chosen"),
        ))
    return agg.select(F.inline(F.array(*rows)))


# Fields settled by quality: their wiki and catalogue columns, when a value is
# filled, and the measure on which outliers are judged (titles have none).
QUALITY_FIELDS = {
    "title": ("title_wiki", "title_kaggle", lambda c: f"({c} IS NOT NULL AND NOT ({is_blank_sql(c)}))", lambda c: "0D"),
    "release_date": ("release_date_wiki", "release_date_kaggle", lambda c: f"{c} IS NOT NULL", lambda c: f"unix_date({c})"),
    "runtime": ("running_time", "runtime", lambda c: f"{c} > 0", lambda c: c),
    "budget": ("budget_wiki", "budget_kaggle", lambda c: f"{c} > 0", lambda c: f"ln({c})"),
    "revenue": ("box_office", "revenue", lambda c: f"{c} > 0", lambda c: f"ln({c})"),
}


def source_quality(joined: DataFrame) -> DataFrame:
    """Per competing field, the sound values of each source and the source that leads.

    A value is sound when it is filled and at most three interquartile ranges
    outside the quartiles of its source.  A tie goes to the catalogue.  The exact
    quartiles read ``joined`` several times.
    """
    sides = [(c, filled(c), measure(c)) for wiki, catalog, filled, measure in QUALITY_FIELDS.values() for c in (wiki, catalog)]
    quartiles = exact_quantiles(joined, [f"CASE WHEN {filled} THEN {measure} END" for _, filled, measure in sides], [0.25, 0.75])
    framed = joined.withColumn("q", F.array(*[F.array(*[F.lit(v).cast("double") for v in pair]) for pair in quartiles]))
    counts = framed.selectExpr(*[
        f"count_if({filled} AND {measure} BETWEEN q[{i}][0] - 3 * (q[{i}][1] - q[{i}][0]) AND q[{i}][1] + 3 * (q[{i}][1] - q[{i}][0])) AS n{i}"
        for i, (_, filled, measure) in enumerate(sides)
    ])
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(field).alias("field"), F.col(f"n{2 * i}").alias("wiki_sound"), F.col(f"n{2 * i + 1}").alias("kaggle_sound"),
                 F.when(F.col(f"n{2 * i}") > F.col(f"n{2 * i + 1}"), "wiki").otherwise("kaggle").alias("leading"))
        for i, field in enumerate(QUALITY_FIELDS)
    ])))


def reconcile_sources_by_quality(raw_infobox: DataFrame, catalog: DataFrame, report: Target) -> DataFrame:
    """The movies table with each competing field led by the source of more sound values.

    A row takes the leading source's value where it is filled, else the other's.
    The measured quality is written to the table ``report``, replacing it.
    """
    joined = materialize(joined_sources(raw_infobox, catalog))
    replace_table(source_quality(joined), report)
    leads = read_table(joined.sparkSession, report).selectExpr(
        "map_from_entries(collect_list(struct(field, leading = 'wiki')))"
    ).scalar()
    settled = {}
    for field, (wiki, kaggle, filled, _) in QUALITY_FIELDS.items():
        kind = {"title": "STRING", "release_date": "DATE"}.get(field, "DOUBLE")
        of_wiki, of_kaggle = (f"CASE WHEN {filled(c)} THEN CAST({c} AS {kind}) END" for c in (wiki, kaggle))
        settled[field] = f"CASE WHEN leads['{field}'] THEN coalesce({of_wiki}, {of_kaggle}) ELSE coalesce({of_kaggle}, {of_wiki}) END"
    return settle_fields(joined.select("*", leads.alias("leads")), settled=settled)
