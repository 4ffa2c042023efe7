"""Report sections: the table, bar-chart and line-chart data a monitoring report holds.

A section is one nested value built by one Spark expression, so its schema and its data come together. Chart values
stay text, exactly as the file holds them. Builders take the sorted ``rows`` column and ``labels``, the file's
header names in the order the ``rows`` structs hold them (period first).

Envelopes, in field order:

* bar: ``title``, ``x_axis_label``, ``y_axis_label``, ``rotated``, ``data`` (named series), ``categories``
* line: ``title``, ``x_axis_label``, ``y_axis_label``, ``data`` (named series of ``[x, y]`` pairs)
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from trendreport.functions.kinds import BAND_LABELS, PERIOD
from trendreport.operators import reshape

# Axis labels of the standard charts: every standard chart plots figures by year.
X_AXIS = "Year"
Y_AXIS = "Values"

# Suffixes that the standard charts add to the dataset name to form their section keys.
RANGE_SUFFIX = "_bar_graph"
COUNT_SUFFIX = "_count_x_year"
LINE_SUFFIX = "_line"
BANDS_SUFFIX = "_vertical_bar"


def _text(value: str | Column) -> Column:
    return value if isinstance(value, Column) else F.lit(value)


def bar_section(data: Mapping[str, Column], categories: Column, title: str | Column = "",
                x_axis_label: str | Column = "", y_axis_label: str | Column = "",
                rotated: bool = False) -> Column:
    """A bar chart: named series aligned by position with ``categories``; ``rotated`` means horizontal bars."""
    series = F.struct(*[values.alias(name) for name, values in data.items()])
    return F.struct(_text(title).alias("title"), _text(x_axis_label).alias("x_axis_label"),
                    _text(y_axis_label).alias("y_axis_label"), F.lit(rotated).alias("rotated"),
                    series.alias("data"), categories.alias("categories"))


def bar_section_map(data: Column, categories: Column, title: str | Column = "", x_axis_label: str | Column = "",
                    y_axis_label: str | Column = "", rotated: bool = False) -> Column:
    """A bar chart whose series names come from data values, given as a map from name to series."""
    return F.struct(_text(title).alias("title"), _text(x_axis_label).alias("x_axis_label"),
                    _text(y_axis_label).alias("y_axis_label"), F.lit(rotated).alias("rotated"),
                    data.alias("data"), categories.alias("categories"))


def line_section(data: Mapping[str, Column], title: str | Column = "", x_axis_label: str | Column = "",
                 y_axis_label: str | Column = "") -> Column:
    """A line chart: named series of ``[x, y]`` pairs. It has no ``rotated`` flag and no categories."""
    series = F.struct(*[values.alias(name) for name, values in data.items()])
    return F.struct(_text(title).alias("title"), _text(x_axis_label).alias("x_axis_label"),
                    _text(y_axis_label).alias("y_axis_label"), series.alias("data"))


def _index(labels: Sequence[str], name: str) -> int:
    try:
        return list(labels).index(name)
    except ValueError:
        raise ValueError(f"column {name!r} is missing; the file has {list(labels)}") from None


def table_section(rows: Column, labels: Sequence[str]) -> Column:
    """All lines as records keyed by the file's header names, in report order."""
    return reshape.records(rows, labels)


def range_bars(rows: Column, labels: Sequence[str], title: str | Column) -> Column:
    """Horizontal bars of the largest and smallest amounts (series ``max``, ``min``) by period."""
    period = _index(labels, PERIOD)
    data = {"max": reshape.series(rows, _index(labels, "Max")), "min": reshape.series(rows, _index(labels, "Min"))}
    return bar_section(data, reshape.series(rows, period), title, X_AXIS, Y_AXIS, rotated=True)


def count_bars(rows: Column, labels: Sequence[str], title: str | Column) -> Column:
    """Upright bars of the counts (series ``count``) by period."""
    period = _index(labels, PERIOD)
    data = {"count": reshape.series(rows, _index(labels, "Count"))}
    return bar_section(data, reshape.series(rows, period), title, X_AXIS, Y_AXIS, rotated=False)


def band_lines(rows: Column, labels: Sequence[str], title: str | Column,
               series_names: Sequence[str] = BAND_LABELS) -> Column:
    """One ``[period, value]`` series per rollover band, named ``series_names`` (the band labels by default)."""
    period = _index(labels, PERIOD)
    data = {name: reshape.points(rows, period, _index(labels, band)) for name, band in zip(series_names, BAND_LABELS)}
    return line_section(data, title, X_AXIS, Y_AXIS)


def band_bars(rows: Column, labels: Sequence[str], title: str | Column) -> Column:
    """Upright bars with one series per period holding its first line's five bands; categories are the bands.

    The series names are data values, so ``data`` is a map (ascending period order), which keeps the plan lazy
    and writes the same JSON object as a struct would; with no line it is the empty object.
    """
    if _index(labels, PERIOD) != 0:
        raise ValueError("band bars need the period as the first column of rows")
    data = reshape.transpose_periods(rows, [_index(labels, band) for band in BAND_LABELS])
    categories = F.array(*[F.lit(b) for b in BAND_LABELS])
    return bar_section_map(data, categories, title, X_AXIS, Y_AXIS, rotated=False)
