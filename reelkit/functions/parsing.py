"""Typed parsing of free text with built-in Spark expressions.

Each ``*_sql`` function maps SQL text of a text column to SQL text of a
typed value; the plain functions take a column name and return a Column.
Text that does not match gives NULL (or 0 for running times), never an
error, so one bad cell cannot fail a job.
"""

from __future__ import annotations

from pyspark.sql import Column

from reelkit.functions import patterns as P
from reelkit.functions.sql import expr, ident, let, lit


def _nullif_empty(sql: str) -> str:
    return f"nullif({sql}, '')"


def collapse_ranges_sql(text: str) -> str:
    """Reduce a dollar range to its upper end ("$10–12 million" -> "$12 million")."""
    return f"regexp_replace({text}, {lit(P.MONEY_RANGE)}, {lit(chr(92) + '$')})"


def strip_citations_sql(text: str) -> str:
    """Remove citation marks such as "[3]" and the white space after them."""
    return f"regexp_replace({text}, {lit(P.CITATION)}, '')"


def money_text_box_office_sql(text: str) -> str:
    """Box-office text ready for matching: ranges collapsed."""
    return collapse_ranges_sql(text)


def money_text_budget_sql(text: str) -> str:
    """Budget text ready for matching: ranges collapsed, citations removed."""
    return strip_citations_sql(collapse_ranges_sql(text))


def money_match_sql(text: str, ignore_case: bool) -> str:
    """Leftmost match of money form A or B (A tried first at each position)."""
    flags = "(?iU)" if ignore_case else "(?U)"
    pattern = flags + "(" + P.MONEY_FORM_A + "|" + P.MONEY_FORM_B + ")"
    return _nullif_empty(f"regexp_extract({text}, {lit(pattern)}, 1)")


def money_value_sql(match: str) -> str:
    """Dollar amount of a money match.

    The number is the match without its dollar sign, commas, spaces and
    letters (a scaled match has no commas, a grouped one no letters); a
    scale word multiplies it by 10^6 or 10^9.  A grouped match with more
    than one point left does not read as a number and gives NULL.
    """
    number = f"try_cast(regexp_replace({match}, {lit(r'(?U)[$,\s]|[A-Za-z]')}, '') AS double)"
    scale = f"lower(regexp_extract({match}, {lit(r'(?i)([mb])illi?on$')}, 1))"
    return f"{number} * coalesce(map('m', 1000000D, 'b', 1000000000D)[{scale}], 1D)"


def parse_box_office_sql(text: str) -> str:
    """Dollar amount of a box-office text; money forms respect case."""
    return money_value_sql(money_match_sql(money_text_box_office_sql(text), ignore_case=False))


def parse_budget_sql(text: str) -> str:
    """Dollar amount of a budget text; citations removed, case ignored."""
    return money_value_sql(money_match_sql(money_text_budget_sql(text), ignore_case=True))


def release_date_match_sql(text: str) -> str:
    """The leftmost release-date form matched in the text."""
    return _nullif_empty(f"regexp_extract({text}, {lit(P.DATE_PARTS)}, 0)")


def release_date_of_match_sql(m: str) -> str:
    """Date of a release-date match; missing parts become 1.

    Impossible dates (month 13, February 30, year 0) give NULL.
    """
    months = "array(" + ", ".join(lit(x) for x in P.MONTHS) + ")"
    anchored = lit("^(?:" + P.DATE_PARTS + ")$")
    groups = "named_struct(" + ", ".join(
        f"'g{i}', nullif(regexp_extract(dm, {anchored}, {i}), '')" for i in range(1, 10)
    ) + ")"
    year = "coalesce(g.g3, g.g4, g.g8, g.g9)"
    month = (f"coalesce(nullif(array_position({months}, g.g1), 0), int(g.g5), "
             f"nullif(array_position({months}, g.g7), 0), 1)")
    day = "coalesce(int(g.g2), int(g.g6), 1)"
    ymd = f"named_struct('y', {year}, 'm', {month}, 'd', {day})"
    date = let(ymd, "p", "CASE WHEN int(p.y) >= 1 THEN try_to_date(concat_ws('-', p.y, string(p.m), string(p.d)), 'yyyy-M-d') END")
    return let(m, "dm", let(groups, "g", date))


def parse_release_date_sql(text: str) -> str:
    """Date of the leftmost release-date form in the text (see the date helpers above)."""
    return release_date_of_match_sql(release_date_match_sql(text))


def release_date_form_sql(text: str, form: str) -> str:
    """True when the text contains the release-date form anywhere."""
    return f"coalesce({text} RLIKE {lit('(?dU)' + form)}, false)"


def parse_running_time_sql(text: str) -> str:
    """Minutes of a running time: minutes-only when non-zero, else 60*h + m.

    Text that does not match gives 0; a missing text also gives 0.
    """
    def g(i: int) -> str:
        return f"coalesce(try_cast(nullif(regexp_extract({text}, {lit(P.DURATION)}, {i}), '') AS double), 0D)"

    return f"CASE WHEN {g(3)} != 0 THEN {g(3)} ELSE {g(1)} * 60 + {g(2)} END"


def running_time_matched_sql(text: str) -> str:
    """True when the running-time pattern matches somewhere in the text."""
    return f"coalesce({text} RLIKE {lit(P.DURATION)}, false)"


def extract_imdb_id_sql(link: str) -> str:
    """First "tt" plus seven digits in a link; NULL when there is none."""
    return f"regexp_substr({link}, {lit(P.IMDB_ID)})"


def cast_lenient_sql(text: str, to: str = "double") -> str:
    """Plain decimal text to a number; anything else gives NULL."""
    number = f"CASE WHEN {text} RLIKE {lit(P.PLAIN_NUMBER)} THEN try_cast({text} AS double) END"
    if to == "double":
        return number
    # Whole numbers are cast straight from text: a double keeps only 53 bits.
    return f"CASE WHEN {text} RLIKE {lit(P.WHOLE_NUMBER)} THEN try_cast({text} AS {to}) ELSE try_cast({number} AS {to}) END"


def is_blank_sql(text: str) -> str:
    """True when text is empty after removing white space; NULL for NULL."""
    return f"{text} RLIKE {lit(P.BLANK)}"


# Column forms over a named column.

def parse_box_office(column: str) -> Column:
    """Dollar amount of a box-office text column (money forms respect case)."""
    return expr(parse_box_office_sql(ident(column)))


def parse_budget(column: str) -> Column:
    """Dollar amount of a budget text column (citations removed, case ignored)."""
    return expr(parse_budget_sql(ident(column)))


def parse_release_date(column: str) -> Column:
    """Date of a release-date text column."""
    return expr(parse_release_date_sql(ident(column)))


def parse_running_time(column: str) -> Column:
    """Minutes of a running-time text column; unmatched text gives 0."""
    return expr(parse_running_time_sql(ident(column)))


def cast_lenient(column: str, to: str = "double") -> Column:
    """A text column of plain decimal numbers cast to ``to``; other text gives NULL."""
    return expr(cast_lenient_sql(ident(column), to))


def cast_whole(column: str) -> Column:
    """A text column of whole numbers cast to ``bigint``; other text gives NULL."""
    text = ident(column)
    return expr(f"CASE WHEN {text} RLIKE {lit(P.WHOLE_NUMBER)} THEN try_cast({text} AS bigint) END")


def parse_day(column: str) -> Column:
    """A text column of dates as YYYY-MM-DD; other text and impossible dates give NULL."""
    text = ident(column)
    return expr(f"CASE WHEN {text} RLIKE {lit(P.DAY)} THEN try_to_date({text}, 'yyyy-MM-dd') END")
