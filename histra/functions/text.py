"""Name cleaning and display formatting.

Two forms of each rule live here: a Python one for column names (applied to
a schema on the driver) and a Column one for codebook cells (applied where
the data lives). Tests pin both to the same expected strings.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Literal header suffix that the export appends to month/year fields.
MONTH_YEAR_SUFFIX = "(month&year)"


def snake_name(name: str) -> str:
    """Blank to '_', lower case, then ONE left-to-right pass of '__' -> '_'.

    A single pass means '___' becomes '__', not '_'.
    """
    return name.replace(" ", "_").lower().replace("__", "_")


def export_name(name: str) -> str:
    """Header to export column name: :func:`snake_name`, drop the
    '(month&year)' suffix, then '/' -> '_'."""
    return snake_name(name).replace(MONTH_YEAR_SUFFIX, "").replace("/", "_")


def strip_rename_debris(name: str) -> str:
    """Undo reader auto-renames such as 'date...5': the last three
    characters before a final digit collapse to '_'.

    The three characters are wildcards, so 'county1' becomes 'cou_1' and
    'date...12' becomes 'date._2'; callers should only feed names that
    carry such debris.
    """
    return re.sub(r"(...)(\d)$", r"_\2", name)


def snake_name_col(c: Column) -> Column:
    """Column form of :func:`snake_name`."""
    return F.regexp_replace(F.lower(F.translate(c, " ", "_")), "__", "_")


def export_name_col(c: Column) -> Column:
    """Column form of :func:`export_name`."""
    no_suffix = F.replace(snake_name_col(c), F.lit(MONTH_YEAR_SUFFIX), F.lit(""))
    return F.translate(no_suffix, "/", "_")


def fixed_decimals(x: Column, places: int) -> Column:
    """Round half to even on the exact binary value and print ``places``
    decimals without grouping separators (as C ``printf('%.Nf')``)."""
    return F.regexp_replace(F.format_number(x, places), ",", "")


def drop_leading_zero(text: Column) -> Column:
    """'0.25' -> '.25', '-0.25' -> '-.25'; other text unchanged."""
    return F.regexp_replace(text, r"^(-?)0\.", "$1.")


def coefficient_text(x: Column) -> Column:
    """Two decimals, half to even, leading zero dropped, sign kept."""
    return drop_leading_zero(fixed_decimals(x, 2))


def significance_stars(p: Column) -> Column:
    """Right-closed significance bins: <= .001 '***', <= .01 '**',
    <= .05 '*', <= .10 '.', otherwise ''."""
    return (
        F.when(p <= 0.001, "***")
        .when(p <= 0.01, "**")
        .when(p <= 0.05, "*")
        .when(p <= 0.10, ".")
        .otherwise("")
    )


def percent_label(pct: Column) -> Column:
    """One decimal and a percent sign, as ``sprintf('%.1f%%')``."""
    return F.concat(fixed_decimals(pct, 1), F.lit("%"))


def right_align(text: Column, width: int) -> Column:
    """Left-pad to ``width`` with blanks; longer text is kept whole."""
    return F.when(F.length(text) >= width, text).otherwise(F.lpad(text, width, " "))


def p_value_label(p: Column) -> Column:
    """The bound that a p value keeps, as text."""
    label = F.when(p <= 0.001, "<=.001").when(p <= 0.01, "<=.01").when(p <= 0.05, "<=.05").when(p <= 0.10, "<=.10")
    return F.when(p.isNotNull(), label.otherwise("> .10"))
