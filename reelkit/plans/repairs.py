"""Repair of catalogue rows whose cells have slipped out of their columns.

A stray separator or line break in a text shifts the cells after it.  Such a row no
longer says True or False under ``adult``.  Its cells are put back in their order,
each under a column whose form it has, so that as many as possible find a place and
neighbours move alike.
"""

from __future__ import annotations

from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkit.functions.patterns import DAY, PLAIN_NUMBER
from reelkit.functions.sql import lit
from reelkit.sources.sinks import Target, materialize, replace_table
from reelkit.sources.tables import CATALOG_COLUMNS

CELLS = [c for c in CATALOG_COLUMNS if c != "src_line"]

# The form of each column's text; columns not named take any text.
FORMS = {
    "adult": r"^(True|False)\z", "video": r"^(True|False)\z",
    "budget": r"^[0-9]+\z", "id": r"^[0-9]+\z", "vote_count": r"^[0-9]+\z",
    "popularity": PLAIN_NUMBER, "revenue": PLAIN_NUMBER, "runtime": PLAIN_NUMBER, "vote_average": PLAIN_NUMBER,
    "release_date": DAY, "imdb_id": r"^tt[0-9]+\z", "original_language": r"^[a-z]{2}\z",
    "poster_path": "^/", "homepage": "^http", "belongs_to_collection": r"^\{",
    "genres": r"^\[", "production_companies": r"^\[", "production_countries": r"^\[", "spoken_languages": r"^\[",
}


@lru_cache(1 << 14)
def best_places(cells: tuple[tuple[int, int], ...]) -> tuple[int, ...]:
    """The new column of each cell, -1 for none, from its old column and the set of columns it fits (as bits).

    The most cells find a place; then the shifts of neighbouring placed cells differ
    least; then shifts are smallest; then the first column that differs is further left.
    """
    # For each last placed cell and its column: (cells, differences, shifts, columns, numbers of the cells).
    best: dict[tuple[int, int], tuple] = {}
    for at, (old, fits) in enumerate(cells):
        for new in range(len(CELLS)):
            if fits >> new & 1:
                shift = new - old
                choices = [(-1, 0, abs(shift), (new,), (at,))]
                for (before, column), (count, differences, shifts, columns, placed) in best.items():
                    if before < at and column < new:
                        other = column - cells[before][0]
                        choices.append((count - 1, differences + abs(shift - other), shifts + abs(shift), (*columns, new), (*placed, at)))
                best[at, new] = min(choices)
    *_, columns, placed = min(best.values(), default=(0, (), ()))
    places = dict(zip(placed, columns))
    return tuple(places.get(at, -1) for at in range(len(cells)))


def _placed(batches):
    """For each row the old column of the cell that each column takes, or -1, and the old columns left over."""
    for batch in batches:
        taken, left = [], []
        for cells in batch.column("cells").to_pylist():
            own = tuple((c["old"], c["fits"]) for c in cells)
            places = best_places(own)
            row = [-1] * len(CELLS)
            for (old, _), new in zip(own, places):
                if new >= 0:
                    row[new] = old
            taken.append(row)
            left.append([old for (old, _), new in zip(own, places) if new < 0])
        kind = pa.list_(pa.int32())
        yield pa.RecordBatch.from_arrays([batch.column("src_line"), batch.column("texts"), pa.array(taken, kind), pa.array(left, kind)], ["src_line", "texts", "taken", "left"])


def repair_shifted_rows(catalog: DataFrame, unplaced: Target) -> DataFrame:
    """Every catalogue row; those without True or False under ``adult`` with their cells back in place.

    Empty cells are dropped from such rows, and columns that no cell fits are NULL.
    Cells that found no place are listed in the table ``unplaced``: ``src_line``,
    ``column`` (where the cell stood) and ``value``.
    """
    sound = "adult IN ('True', 'False')"
    fits = " + ".join(f"CASE WHEN {f't RLIKE {lit(FORMS[c])}' if c in FORMS else 'true'} THEN {1 << i}L ELSE 0L END" for i, c in enumerate(CELLS))
    texts = F.array(*CELLS)
    cells = F.expr(f"filter(transform(texts, (t, i) -> named_struct('old', i, 'fits', CASE WHEN t <> '' THEN {fits} END)), c -> c.fits IS NOT NULL)")
    shifted = catalog.where(f"NOT coalesce({sound}, false)").select("src_line", texts.alias("texts")).select("src_line", "texts", cells.alias("cells"))
    placed = materialize(shifted.mapInArrow(_placed, "src_line long, texts array<string>, taken array<int>, left array<int>"))
    names = F.array(*map(F.lit, CELLS))
    rest = placed.select("src_line", "texts", F.explode("left").alias("old"))
    replace_table(rest.select("src_line", F.get(names, "old").alias("column"), F.get("texts", "old").alias("value")), unplaced)
    repaired = placed.select("src_line", *[F.get("texts", F.col("taken")[i]).alias(c) for i, c in enumerate(CELLS)])
    return catalog.where(sound).select("src_line", *CELLS).union(repaired)
