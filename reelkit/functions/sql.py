"""Small helpers to write Spark SQL expression text safely.

Column expressions used many times per row are written as SQL text and
turned into a Column with one ``F.expr`` call, which keeps plan building
fast for wide projections.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def lit(text: str) -> str:
    """A SQL string literal (backslashes and quotes escaped)."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def ident(name: str) -> str:
    """A quoted column name."""
    return "`" + name.replace("`", "``") + "`"


def expr(sql: str) -> Column:
    """A Column from SQL expression text."""
    return F.expr(sql)


def let(value: str, name: str, body: str) -> str:
    """SQL that evaluates ``value`` once, binds it to ``name`` and returns ``body``.

    Written as a lambda over a one-element array, so an expression used
    many times in ``body`` is neither recomputed nor copied into the plan.
    """
    return f"element_at(transform(array({value}), {name} -> {body}), 1)"
