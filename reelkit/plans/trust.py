"""Settling numbers that sources dispute, by how often each source agrees with the others.

Sources and values are judged in turn: a value is as credible as the sources that
state it, and a source as its values.  Only two things about a film matter to the
sources' trust: who makes claims, and which of them agree.  Films alike in this are
counted together first, so the rounds run over a small table instead of all claims.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkit.functions.sql import let
from reelkit.plans.catalog import clean_catalog
from reelkit.plans.infobox import clean_records
from reelkit.sources.sinks import Target, materialize, replace_table

#: Share of the larger value by which two claims may differ and still agree.
TOLERANCE = 0.05
#: Number of times that values and sources are judged.
ROUNDS = 20
#: Confidences that differ by less are equal.
EQUAL = 1e-9

# The disputed fields, and the infobox and catalogue columns that state them.
FIELDS = {"runtime": ("running_time", "runtime"), "budget": ("budget", "budget"), "revenue": ("box_office", "revenue")}


def _claims(rows: DataFrame, kind: str, columns: dict[str, str]) -> DataFrame:
    """One row for each number above 0 that a source states about a film."""
    cells = F.array(*[F.struct(F.lit(f).alias("field"), F.col(c).cast("double").alias("value")) for f, c in columns.items()])
    stated = rows.where("imdb_id NOT IN ('', '0')").select("imdb_id", F.lit(kind).alias("kind"), "source", F.inline(cells))
    return stated.where("value > 0")


def source_claims(infobox: DataFrame, later_infobox: DataFrame, catalog: DataFrame, later_catalog: DataFrame) -> DataFrame:
    """What every source file states about films: ``(imdb_id, kind, source, field, value)``.

    The first catalogue load, which names no files, is one source.
    """
    columns = ["rec_id", "src_file", "body"]
    records = clean_records(infobox.select(*columns).unionByName(later_infobox.select(*columns)), {"source": "src_file"})
    films = clean_catalog(catalog).withColumn("source", F.lit("movie_catalog")).unionByName(
        clean_catalog(later_catalog, ("src_file",)).withColumnRenamed("src_file", "source")
    )
    return _claims(records, "infobox", {f: c for f, (c, _) in FIELDS.items()}).unionByName(
        _claims(films, "catalog", {f: c for f, (_, c) in FIELDS.items()})
    )


def _agree(a: str, b: str) -> str:
    return f"abs({a}.value - {b}.value) <= {TOLERANCE}D * greatest({a}.value, {b}.value)"


def _confidences(claims: DataFrame, trust: np.ndarray) -> DataFrame:
    """``claims`` with the confidence of each claim in ``shape``, given the trust in every source."""
    known = claims.withColumn("trust", F.lit(trust))
    held = "aggregate({}, 0D, (total, c) -> total + trust[c.source])"
    agreeing = held.format("slice(shape, s.first, s.number)")
    return known.withColumn("confidences", F.expr(let(held.format("shape"), "every", f"transform(shape, s -> {agreeing} / every)"))).drop("trust")


def settle_by_trust(claims: DataFrame, trust_table: Target) -> DataFrame:
    """The most credible value of every claimed field of every film.

    ``claims`` are rows ``(imdb_id, kind, source, field, value)``; equal ones count once.
    The final trust in each source, by field, goes to the table ``trust_table``; a source
    that never competes with another keeps a trust of 1.  Among equally credible values
    one from the catalogue wins, then the lowest.

    The driver holds a number for each source file and field, as Spark does for the
    files it reads.  The distinct claims on one field of one film are held together.
    """
    spark = claims.sparkSession
    claims = materialize(claims)
    sources = [tuple(r) for r in claims.select("kind", "source", "field").distinct().sort("kind", "source", "field").collect()]
    numbers = spark.createDataFrame([(*s, i) for i, s in enumerate(sources)], "kind string, source string, field string, number int")
    stated = claims.join(F.broadcast(numbers), ["kind", "source", "field"]).groupBy("imdb_id", "field").agg(
        F.sort_array(F.collect_set(F.struct("value", (F.col("kind") != "catalog").alias("scraped"), F.col("number").alias("source")))).alias("claims")
    )
    # Claims are in the order of their values, so those that agree with one stand side by side.
    below = f"size(filter(claims, o -> o.value < c.value AND NOT {_agree('o', 'c')}))"
    above = f"size(filter(claims, o -> o.value > c.value AND NOT {_agree('o', 'c')}))"
    shape = f"transform(claims, c -> named_struct('source', c.source, 'first', {below} + 1, 'number', size(claims) - {below} - {above}))"
    films = materialize(stated.withColumn("shape", F.expr(shape)))
    disputed = films.where("size(array_distinct(shape.source)) > 1")
    alike = materialize(disputed.groupBy("shape").agg(F.count("*").alias("films")))

    trust = np.ones(len(sources))
    before = trust
    for _ in range(ROUNDS if sources else 0):
        before = trust
        judged = _confidences(alike, before).select("films", F.inline(F.arrays_zip("shape.source", "confidences"))).toDF("films", "source", "confidence")
        means = judged.groupBy("source").agg((F.sum(F.col("films") * F.col("confidence")) / F.sum("films")).alias("mean")).collect()
        trust = before.copy()
        for row in means:
            trust[row["source"]] = row["mean"]
    rows = [(*s, float(t)) for s, t in zip(sources, trust)]
    replace_table(spark.createDataFrame(rows, "kind string, source string, field string, trust double"), trust_table)

    best = f"filter(arrays_zip(claims, confidences), c -> c.confidences >= array_max(confidences) - {EQUAL}D)"
    chosen = f"array_min(transform({best}, c -> named_struct('scraped', c.claims.scraped, 'value', c.claims.value, 'confidence', c.confidences)))"
    settled = _confidences(films, before).select("imdb_id", "field", F.expr(chosen).alias("best"), F.size("claims").cast("long").alias("claims"))
    return settled.select("imdb_id", "field", "best.value", "best.confidence", "claims")
