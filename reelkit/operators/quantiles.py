"""Exact quantiles of any columns, without holding their distinct values in one task.

The interval that holds a wanted rank is cut into bins, whose counts tell which bin to
look into next, until it holds a single value.  Each pass over the data narrows all
intervals together and returns a bounded number of counts.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bins between the ends of an interval; the ends have bins of their own.
BINS = 1000


def _bin_sql() -> str:
    """The bin of a value within its interval.

    Bins are equally wide, or grow with the magnitude of the values where the interval
    spans several magnitudes, so that few passes are needed whatever the distribution.
    An end that is infinite or NaN leaves one bin between the ends.
    """
    def place(of: str) -> str:
        # Logarithms of the smallest numbers are just above -745.
        return f"CASE WHEN wide THEN CASE WHEN {of} = 0 THEN 0D ELSE signum({of}) * (ln(abs({of})) + 746) END ELSE {of} / 2 END"

    share = f"(({place('value')}) - ({place('low')})) / (({place('high')}) - ({place('low')}))"
    return (f"CASE WHEN value = low THEN 0 WHEN value = high THEN {BINS + 1} WHEN high / 2 - low / 2 < double('Infinity') "
            f"THEN 1 + least({BINS - 1}, floor({share} * {BINS})) ELSE 1 END")


def _wide(low: float, high: float) -> bool:
    """Whether the interval spans several magnitudes."""
    return low <= 0 <= high or max(abs(low), abs(high)) > BINS * min(abs(low), abs(high))


def _same(a: float, b: float) -> bool:
    return a == b or (math.isnan(a) and math.isnan(b))


def _ranked(values: DataFrame, wanted: dict[int, set[int]], ends: dict[int, tuple[float, float]]) -> dict[tuple[int, int], float]:
    """The value at each wanted rank, from 0, of each measure, whose lowest and highest value are given."""
    found: dict[tuple[int, int], float] = {}
    # For each rank still sought: the interval that holds it and the number of values below.
    sought = {(m, rank): (*ends[m], 0) for m, ranks in wanted.items() for rank in ranks}
    while True:
        found |= {key: low for key, (low, high, _) in sought.items() if _same(low, high)}
        sought = {key: interval for key, interval in sought.items() if key not in found}
        if not sought:
            return found
        # Ranks often share an interval; NaN equals itself as text only.
        numbers = {name: i for i, name in enumerate(sorted({(m, repr(low), repr(high)) for (m, _), (low, high, _) in sought.items()}))}
        intervals = values.sparkSession.createDataFrame(
            [(i, m, float(low), float(high), _wide(float(low), float(high))) for (m, low, high), i in numbers.items()],
            "interval int, measure int, low double, high double, wide boolean",
        )
        inside = values.join(F.broadcast(intervals), "measure").where("value BETWEEN low AND high")
        bins = inside.groupBy("interval", F.expr(_bin_sql()).alias("bin")).agg(F.count("*").alias("n"), F.min("value").alias("low"), F.max("value").alias("high"))
        counts: dict[int, list] = {}
        for row in sorted(bins.collect(), key=lambda b: (b["interval"], b["bin"])):
            counts.setdefault(row["interval"], []).append(row)
        for (m, rank), (low, high, below) in sought.items():
            for row in counts[numbers[m, repr(low), repr(high)]]:
                if rank < below + row["n"]:
                    sought[m, rank] = (row["low"], row["high"], below)
                    break
                below += row["n"]


def exact_quantiles(df: DataFrame, measures: Sequence[str], probabilities: Sequence[float]) -> list[list[float | None]]:
    """The quantiles of each measure, given as SQL, interpolated like ``percentile``.

    NULL takes no part and NaN is the largest value; a measure without values has None
    for each quantile.  ``df`` is read several times, so it should be a table or a checkpoint.
    """
    cells = F.array(*[F.struct(F.lit(i).alias("measure"), F.expr(sql).cast("double").alias("value")) for i, sql in enumerate(measures)])
    values = df.select(F.inline(cells)).where("value IS NOT NULL")
    sizes = {r["measure"]: r for r in values.groupBy("measure").agg(F.count("*").alias("n"), F.min("value").alias("low"), F.max("value").alias("high")).collect()}
    places = {m: [p * (r["n"] - 1) for p in probabilities] for m, r in sizes.items()}
    wanted = {m: {f(at) for at in ats for f in (math.floor, math.ceil)} for m, ats in places.items()}
    ranked = _ranked(values, wanted, {m: (r["low"], r["high"]) for m, r in sizes.items()})

    def at(m: int, place: float) -> float:
        below, above = math.floor(place), math.ceil(place)
        low, high = ranked[m, below], ranked[m, above]
        return low if _same(low, high) else (above - place) * low + (place - below) * high

    return [[at(m, place) for place in places[m]] if m in places else [None] * len(probabilities) for m in range(len(measures))]
