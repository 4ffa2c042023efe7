"""Data-quality findings over all three figure tables, one row per kind and asset (or period label).

Each function takes ``(spark, folder)`` and unions the per-kind results of :mod:`trendreport.operators.quality`
with a ``kind`` column naming the figure table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendreport.functions.kinds import HOME, KINDS
from trendreport.operators import quality
from trendreport.plans.assets import DEFAULT_START
from trendreport.sources.tables import MonitorTables, load_tables

# Default bound on the lines of one report section.
DEFAULT_LIMIT = 100_000


def per_kind(tables: MonitorTables, check: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``check`` applied to each figure table in file form, with ``kind`` first."""
    parts = []
    for kind in KINDS:
        found = check(tables.file_lines(kind, keep=("asset_id", "delivered_at")))
        parts.append(found.select(F.lit(kind.name).alias("kind"), *found.columns))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def nonyear_periods(spark: SparkSession, folder: str, start: str = DEFAULT_START) -> DataFrame:
    """Period labels that are not plain four-digit years, per kind and asset, and whether the filter keeps them."""
    return per_kind(load_tables(spark, folder), lambda lines: quality.nonyear_periods(lines, start))


def filter_disagreements(spark: SparkSession, folder: str, start: str = DEFAULT_START) -> DataFrame:
    """Period labels that the text filter and a numeric filter treat differently."""
    found = per_kind(load_tables(spark, folder), lambda lines: quality.filter_disagreements(lines, start))
    return found.select("kind", "asset_id", "Year", "text_kept", "number_kept", "line_count")


def period_ties(spark: SparkSession, folder: str, start: str = DEFAULT_START) -> DataFrame:
    """Kept home-loan periods with several lines in one asset: lines, and distinct lines among them."""
    lines = load_tables(spark, folder).file_lines(HOME)
    return quality.period_ties(lines, HOME.labels, start)


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per kind and asset, lines that exactly repeat another line, delivery time included."""
    t = load_tables(spark, folder)
    parts = []
    for kind in KINDS:
        found = quality.repeated_lines(t.figures(kind))
        parts.append(found.select(F.lit(kind.name).alias("kind"), *found.columns))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def empty_sections(spark: SparkSession, folder: str, start: str = DEFAULT_START) -> DataFrame:
    """Assets whose report sections are all empty because no line comes after the start."""
    return per_kind(load_tables(spark, folder), lambda lines: quality.empty_sections(lines, start))


def section_size_check(spark: SparkSession, folder: str, start: str = DEFAULT_START,
                       limit: int = DEFAULT_LIMIT) -> DataFrame:
    """Per kind and asset, the lines its sections would hold and whether that exceeds ``limit``."""
    return per_kind(load_tables(spark, folder), lambda lines: quality.section_sizes(lines, start, limit))


def late_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per kind and asset, lines delivered after a line of a later period."""
    return per_kind(load_tables(spark, folder), quality.late_lines)


# -- reference SQL -------------------------------------------------------------------------------------------------
# Standard SQL over the same tables, registered as views under their table names. Text compares in code-point order.

FIGURE_TABLES_SQL = (("home", "home_loan_figures", "Year"), ("car", "car_loan_figures", "Year"),
                     ("pool", "pool_rollover_figures", "year"))


def _over_kinds(template: str) -> str:
    return " UNION ALL ".join(template.format(kind=k, table=t, year=y) for k, t, y in FIGURE_TABLES_SQL)


NONYEAR_PERIODS_SQL = _over_kinds("""
SELECT '{kind}' AS kind, asset_id, {year} AS Year, count(*) AS line_count, coalesce({year} > '2018', false) AS kept
FROM {table} WHERE {year} IS NULL OR NOT regexp_full_match({year}, '[0-9]{{4}}') GROUP BY asset_id, {year}""")

FILTER_DISAGREEMENTS_SQL = f"""
SELECT * FROM ({_over_kinds('''
SELECT '{kind}' AS kind, asset_id, {year} AS Year, coalesce({year} > '2018', false) AS text_kept,
       coalesce(regexp_full_match(trim({year}), '[0-9]+')
                AND (length(ltrim(trim({year}), '0')) > 4
                     OR (length(ltrim(trim({year}), '0')) = 4 AND ltrim(trim({year}), '0') > '2018')), false)
           AS number_kept,
       count(*) AS line_count
FROM {table} GROUP BY asset_id, {year}''')}) WHERE text_kept <> number_kept
"""

HOME_PERIOD_TIES_SQL = """
SELECT asset_id, Year, sum(n)::BIGINT AS line_count, count(*) AS distinct_count
FROM (SELECT asset_id, Year, Count, Max, Min, Note, count(*) AS n FROM home_loan_figures WHERE Year > '2018'
      GROUP BY asset_id, Year, Count, Max, Min, Note)
GROUP BY asset_id, Year HAVING sum(n) >= 2
"""

REPEATED_LINES_SQL = _over_kinds("""
SELECT '{kind}' AS kind, asset_id, sum(n)::BIGINT AS line_count, (sum(n) - count(*))::BIGINT AS repeat_count
FROM (SELECT *, count(*) AS n FROM {table} GROUP BY ALL) GROUP BY asset_id HAVING sum(n) > count(*)""")

EMPTY_SECTIONS_SQL = _over_kinds("""
SELECT '{kind}' AS kind, asset_id, count(*) AS line_count FROM {table} GROUP BY asset_id
HAVING count(*) FILTER (WHERE {year} > '2018') = 0""")

SECTION_SIZE_CHECK_SQL = _over_kinds("""
SELECT '{kind}' AS kind, asset_id, count(*) FILTER (WHERE {year} > '2018') AS kept_lines,
       count(*) FILTER (WHERE {year} > '2018') > 100000 AS over_limit
FROM {table} GROUP BY asset_id""")

LATE_LINES_SQL = _over_kinds("""
SELECT '{kind}' AS kind, asset_id, count(*) AS line_count, count(*) FILTER (WHERE late) AS late_count,
       min(delivered_at) FILTER (WHERE late) AS first_late_at
FROM (SELECT asset_id, delivered_at,
             coalesce({year} < max({year}) OVER (PARTITION BY asset_id ORDER BY delivered_at
                 RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING), false) AS late
      FROM {table})
GROUP BY asset_id HAVING count(*) FILTER (WHERE late) > 0""")
