"""Reshaping an ordered ``rows`` array into records, series, points and per-period series.

All of these are higher-order array expressions evaluated inside the aggregate's output, so no table data reaches
the Python driver. Each takes the sorted ``rows`` column of :func:`trendreport.functions.rows.collect_rows` and the
positions of the cells it needs (``0`` is the period).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from trendreport.functions.rows import field, first_per_period_rows


def records(rows: Column, names: Sequence[str]) -> Column:
    """Each line as a name-to-value map, keys in the order given, null cells kept as null values."""
    return F.transform(rows, lambda r: F.create_map(
        *[part for i, name in enumerate(names) for part in (F.lit(name), r[field(i)])]))


def series(rows: Column, index: int) -> Column:
    """One cell of every line, in report order, nulls and repeats kept."""
    return F.transform(rows, lambda r: r[field(index)])


def points(rows: Column, x_index: int, y_index: int) -> Column:
    """``[x, y]`` pairs of every line, in report order; a null cell stays a null element of its pair."""
    return F.transform(rows, lambda r: F.array(r[field(x_index)], r[field(y_index)]))


def transpose_periods(rows: Column, value_indexes: Sequence[int]) -> Column:
    """A map from each period to the listed cells of its first line, in ascending period order.

    ``rows`` must be sorted; only the first line of each period is kept, so every key appears once (Spark
    refuses duplicate map keys). Lines with a null period are skipped, since a map key cannot be null.
    """
    firsts = F.filter(first_per_period_rows(rows), lambda r: r[field(0)].isNotNull())
    entries = F.transform(firsts, lambda r: F.struct(
        r[field(0)].alias("key"), F.array(*[r[field(i)] for i in value_indexes]).alias("value")))
    return F.map_from_entries(entries)
