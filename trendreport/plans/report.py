"""Choosing a file's report sections from its columns and assembling them into one JSON report.

The choice needs only column names, never values, so it happens while the plan is built:

==============  ===============  ============================================
has ``Max``     has ``Count``    sections (keys)
==============  ===============  ============================================
yes             yes              N, N_bar_graph, N_count_x_year
no              yes              N, N_count_x_year
no              no               N, N_line, N_vertical_bar
yes             no               N, N_bar_graph, N_line, N_vertical_bar
==============  ===============  ============================================

``Max`` and ``Count`` are matched exactly (case counts). A file that picks a chart must have the columns it plots;
the check runs before any data is read and names the missing columns.

A report is a JSON object whose keys keep input order and section order. Each section is serialised by
``to_json`` next to its key, and the pieces are joined as text, so a report of many inputs never needs a schema
that depends on data and is built inside Spark as one string per report.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from trendreport.functions.kinds import BAND_LABELS, PERIOD
from trendreport.functions.names import json_key_prefix
from trendreport.operators import sections

JSON_OPTIONS = {"ignoreNullFields": "false"}


@dataclass(frozen=True)
class SectionSpec:
    """One section of a file's report: the suffix of its key and how to build it from sorted ``rows``."""

    suffix: str
    build: Callable[[Column, Sequence[str], Column], Column]


def _table(rows: Column, labels: Sequence[str], title: Column) -> Column:
    return sections.table_section(rows, labels)


TABLE = SectionSpec("", _table)
RANGE = SectionSpec(sections.RANGE_SUFFIX, sections.range_bars)
COUNT = SectionSpec(sections.COUNT_SUFFIX, sections.count_bars)
LINES = SectionSpec(sections.LINE_SUFFIX, lambda rows, labels, title: sections.band_lines(rows, labels, title))
BANDS = SectionSpec(sections.BANDS_SUFFIX, sections.band_bars)


def choose_sections(labels: Sequence[str]) -> list[SectionSpec]:
    """The sections a file with these header names gets, in output order; raises naming missing columns."""
    labels = list(labels)
    if PERIOD not in labels:
        raise ValueError(f"the period column {PERIOD!r} is missing; the file has {labels}")
    chosen = [TABLE]
    if "Max" in labels:
        if "Min" not in labels:
            raise ValueError(f"a file with 'Max' needs 'Min'; the file has {labels}")
        chosen.append(RANGE)
    if "Count" in labels:
        chosen.append(COUNT)
    else:
        missing = [b for b in BAND_LABELS if b not in labels]
        if missing:
            raise ValueError(f"a file without 'Count' needs the rollover bands; missing {missing}")
        chosen += [LINES, BANDS]
    return chosen


def section_keys(labels: Sequence[str], name: Column) -> Column:
    """The keys of a file's sections, in output order, for the dataset name ``name``."""
    return F.array(*[F.concat(name, F.lit(spec.suffix)) for spec in choose_sections(labels)])


def section_json(section: Column) -> Column:
    """A section as JSON text; null cells are written as null, never left out."""
    return F.to_json(section, JSON_OPTIONS)


def report_fragment(rows: Column, labels: Sequence[str], name: Column,
                    specs: Sequence[SectionSpec] | None = None) -> Column:
    """The ``"key":value`` pairs of one file's sections, joined by commas, in section order."""
    specs = choose_sections(labels) if specs is None else specs
    pieces = []
    for spec in specs:
        key = F.concat(name, F.lit(spec.suffix))
        value = section_json(spec.build(rows, labels, name))
        pieces.append(F.concat(json_key_prefix(key), value))
    return F.concat_ws(",", *pieces)


def wrap_report(fragments: Column) -> Column:
    """A JSON object from an array of fragments in key order."""
    return F.concat(F.lit("{"), F.array_join(fragments, ","), F.lit("}"))


def single_report(fragment: Column) -> Column:
    return F.concat(F.lit("{"), fragment, F.lit("}"))


# -- reference SQL -------------------------------------------------------------------------------------------------
# The ``json_object`` expression of one file's report sections, in standard SQL over a figure table. It expects the
# columns ``N`` (dataset name), ``keep`` (the line is after the start) and, for pool files, ``first_in_period`` (the
# line is the first of its period in band order), plus the stored cell columns; it aggregates one group per report.

HOME_CELLS_SQL = (("Year", "Year"), ("Count", "Count"), ("Max", "Max"), ("Min", "Min"), ("Note", "Note"))
CAR_CELLS_SQL = (("Year", "Year"), ("Count", "Count"), ("Note", "Note"))
POOL_CELLS_SQL = (("Year", "year"),) + tuple(zip(BAND_LABELS, ("rollover_le5pct", "rollover_le10pct",
                                                               "rollover_le15pct", "rollover_le25pct",
                                                               "rollover_gt25pct")))


def _sql_text(value: str) -> str:
    return "'" + value.replace("'", "''") + "'"


def _order_sql(cells) -> str:
    return ", ".join(f"{c} NULLS FIRST" for _, c in cells)


def _list_sql(expr: str, cells, element_type: str = "VARCHAR[]", where: str = "keep") -> str:
    return f"coalesce(list({expr} ORDER BY {_order_sql(cells)}) FILTER (WHERE {where}), []::{element_type})"


def _envelope_sql(rotated: bool | None, data: str, categories: str | None) -> str:
    parts = ["'title', N", "'x_axis_label', 'Year'", "'y_axis_label', 'Values'"]
    if rotated is not None:
        parts.append(f"'rotated', {'true' if rotated else 'false'}")
    parts.append(f"'data', {data}")
    if categories is not None:
        parts.append(f"'categories', {categories}")
    return "json_object(" + ", ".join(parts) + ")"


def report_json_sql(kind: str) -> str:
    """The report of one file of ``kind`` (``home``, ``car`` or ``pool``) as a SQL ``json_object`` aggregate."""
    cells = {"home": HOME_CELLS_SQL, "car": CAR_CELLS_SQL, "pool": POOL_CELLS_SQL}[kind]
    period = cells[0][1]
    record = "json_object(" + ", ".join(f"{_sql_text(label)}, {c}" for label, c in cells) + ")"
    parts = [f"N, {_list_sql(record, cells, 'JSON[]')}"]
    years = _list_sql(period, cells)
    if kind == "home":
        data = f"json_object('max', {_list_sql('Max', cells)}, 'min', {_list_sql('Min', cells)})"
        parts.append(f"N || '_bar_graph', {_envelope_sql(True, data, years)}")
    if kind in ("home", "car"):
        data = f"json_object('count', {_list_sql('Count', cells)})"
        parts.append(f"N || '_count_x_year', {_envelope_sql(False, data, years)}")
    if kind == "pool":
        series = ", ".join(f"{_sql_text(label)}, {_list_sql(f'[{period}, {c}]', cells, 'VARCHAR[][]')}"
                           for label, c in cells[1:])
        parts.append(f"N || '_line', {_envelope_sql(None, f'json_object({series})', None)}")
        bands = "[" + ", ".join(c for _, c in cells[1:]) + "]"
        entries = (f"list(struct_pack(k := {period}, v := {bands}) ORDER BY {period}) "
                   "FILTER (WHERE keep AND first_in_period)")
        data = f"coalesce(map_from_entries({entries}), MAP {{}}::MAP(VARCHAR, VARCHAR[]))"
        labels = "[" + ", ".join(_sql_text(label) for label, _ in cells[1:]) + "]"
        parts.append(f"N || '_vertical_bar', {_envelope_sql(False, data, labels)}")
    return "json_object(" + ", ".join(parts) + ")"


def first_in_period_sql(kind: str, group: str) -> str:
    """Whether a pool line is the first of its period within ``group`` in band order (true for other kinds)."""
    if kind != "pool":
        return "true"
    return (f"row_number() OVER (PARTITION BY {group}, year ORDER BY {_order_sql(POOL_CELLS_SQL[1:])}) = 1")
