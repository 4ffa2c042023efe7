"""The ordered ``rows`` aggregate that every report section is cut from.

A section lists a table's lines in report order: ascending period, ties broken by the other file columns in header
order, nulls before any text, all compared as stored text (UTF-8 byte order, which is code-point order). Collecting
structs and sorting the array fixes that order inside the aggregate, keeps null cells (``collect_list`` would drop a
null scalar and shift a series against its categories) and keeps every series aligned by position.

The struct fields are positional (``c0`` is the period) so awkward header names never appear inside expressions.
``collect_list`` aggregates partially on the map side, so each task ships one buffer per group to the shuffle, not
one record per line. A section holds every line of its group, however many. A report can set a limit, ``max_rows``,
which fails the query with an error naming the group rather than shortening a section.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendreport.functions.names import col

ROWS = "_rows"
ROW_COUNT = "_row_count"

# Most lines of one input that a report takes by default; beyond it a one-row report no longer fits a task comfortably.
DEFAULT_MAX_ROWS = 100_000


def field(i: int) -> str:
    return f"c{i}"


def line_struct(columns: Sequence[str]) -> Column:
    """The cells of one line as a struct with positional field names, in the given order."""
    return F.struct(*[col(c).alias(field(i)) for i, c in enumerate(columns)])


def size_guard(rows: Column, count: Column, max_rows: int | None, label: Column) -> Column:
    """``rows`` unchanged, or a runtime error naming ``label`` when ``count`` exceeds ``max_rows``."""
    if max_rows is None:
        return rows
    message = F.concat(F.lit("section of "), label.cast("string"), F.lit(" holds "), count.cast("string"),
                       F.lit(f" lines, over the limit of {max_rows}"))
    return F.when(count > F.lit(max_rows), F.raise_error(message)).otherwise(rows)


def collect_rows(df: DataFrame, columns: Sequence[str], by: Sequence[str] = (),
                 max_rows: int | None = None, keep: Column | None = None, name: str = "the table") -> DataFrame:
    """One row per ``by`` group with ``_rows``: its lines as positional structs in report order.

    ``columns`` starts with the period; the rest break ties in the order given. ``keep`` selects the lines that
    enter the rows while every group of ``df`` still gets a row, with an empty array when none is kept; that keeps
    groups without kept lines in one pass, with no join back. With no ``by`` the result is one row for the table, called ``name`` in errors.
    """
    grouped = df.groupBy(*[col(b) for b in by]) if by else df.groupBy()
    line = line_struct(columns)
    if keep is None:
        agg = grouped.agg(F.collect_list(line).alias(ROWS), F.count(F.lit(1)).alias(ROW_COUNT))
    else:
        agg = grouped.agg(F.collect_list(F.when(keep, line)).alias(ROWS),
                          F.count(F.when(keep, F.lit(1))).alias(ROW_COUNT))
    label = F.to_json(F.struct(*[col(b) for b in by])) if by else F.lit(name)
    return agg.select(*[col(b) for b in by],
                      size_guard(F.sort_array(F.col(ROWS)), F.col(ROW_COUNT), max_rows, label).alias(ROWS))


def first_per_period_rows(rows: Column) -> Column:
    """The elements of a sorted ``rows`` array that open a new period: the first line of each period."""
    return F.filter(rows, lambda r, i: (i == 0) | ~(rows[i - 1][field(0)].eqNullSafe(r[field(0)])))
