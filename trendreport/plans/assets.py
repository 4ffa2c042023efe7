"""Report sections for every registered asset at once, straight from the figure tables.

Each figure table holds the lines of many files (assets). Instead of one job per file, these plans build every
asset's sections in one distributed pass per kind: one grouped aggregate collects each asset's kept lines in report
order (partial aggregation on the map side), the sections are expressions over that array, and only then is the
one-row-per-asset result joined with the asset catalogue for names and formats. Joining after the aggregate keeps
the large line tables out of any join and keeps a busy asset from skewing one.

Every function here takes ``(spark, folder)``, where ``folder`` holds the tables as Parquet, and returns a lazy
DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendreport.functions.kinds import BAND_COLUMNS, BAND_LABELS, CAR, HOME, KINDS, PERIOD, POOL, Kind
from trendreport.functions.names import col, dataset_name, name_ok, readable
from trendreport.functions.rows import ROWS, collect_rows
from trendreport.operators import reshape, sections
from trendreport.operators.periods import after, first_per_period, number_in_order, period_lookup, project_columns
from trendreport.operators.quality import assert_section_sizes, section_sizes
from trendreport.plans.period_texts import joined_fragments, period_texts
from trendreport.plans.report import (CAR_CELLS_SQL, HOME_CELLS_SQL, POOL_CELLS_SQL, first_in_period_sql, report_json_sql,
                                       section_keys, single_report)
from trendreport.sources.tables import MonitorTables, load_tables

# The start period of the standard monitoring reports: lines of later periods are reported.
DEFAULT_START = "2018"


def asset_names(assets: DataFrame) -> DataFrame:
    """Each registered asset's dataset name and declared format, with whether the job accepts them."""
    return assets.select("asset_id", "file_url", "file_format", dataset_name(F.col("file_url")).alias("dataset_name"),
                         name_ok(dataset_name(F.col("file_url"))).alias("name_ok"),
                         readable(F.col("file_format")).alias("readable"))


def catalog(tables: MonitorTables, share: bool = False) -> DataFrame:
    """One row per registered asset: dataset name, format checks and, with ``share``, ``name_share``, the number
    of assets with the same name (one grouped count joined back on the name)."""
    named = asset_names(tables.assets)
    if not share:
        return named
    shares = named.groupBy("dataset_name").agg(F.count(F.lit(1)).alias("name_share"))
    return named.join(shares, "dataset_name").select(
        "asset_id", "file_url", "file_format", "dataset_name", "name_ok", "readable", "name_share")


def asset_kinds(tables: MonitorTables) -> DataFrame:
    """Each asset with lines in a figure table, with its kind, or a null kind when several tables hold it."""
    present = None
    for kind in KINDS:
        ids = tables.figures(kind).select("asset_id").distinct().withColumn("kind", F.lit(kind.name))
        present = ids if present is None else present.unionByName(ids)
    return present.groupBy("asset_id").agg(
        F.count(F.lit(1)).alias("kind_count"), F.min("kind").alias("_kind")
    ).select("asset_id", F.when(F.col("kind_count") == 1, F.col("_kind")).alias("kind"), "kind_count")


def kept(kind: Kind, start: str | None) -> F.Column:
    """The kept-line predicate of a kind: period strictly after ``start`` as text."""
    return after(col(PERIOD), start) if start is not None else F.lit(True)


def asset_rows(tables: MonitorTables, kind: Kind, start: str | None = DEFAULT_START) -> DataFrame:
    """One row per asset in the kind's table: ``asset_id`` and ``_rows``, its kept lines in report order."""
    lines = tables.file_lines(kind)
    return collect_rows(lines, kind.labels, by=["asset_id"], keep=kept(kind, start))


def with_names(per_asset: DataFrame, tables: MonitorTables) -> DataFrame:
    """Attach dataset name and format to a one-row-per-asset frame; assets missing from the catalogue keep nulls."""
    names = catalog(tables).select("asset_id", "dataset_name", "file_format", "readable")
    return per_asset.join(names, "asset_id", "left")


def _read(spark: SparkSession, folder: str) -> MonitorTables:
    return load_tables(spark, folder)


# -- sources, filters, projections and orderings ---------------------------------------------------------------

def dataset_names(spark: SparkSession, folder: str) -> DataFrame:
    """Every registered file named by the last segment of its path, with the checks the job applies to it."""
    return catalog(_read(spark, folder), share=True).select("asset_id", "dataset_name", "name_ok", "readable",
                                                          "name_share")


def home_csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every home-loan line of a file the job reads (declared format not exactly ``JSON``), as stored text."""
    t = _read(spark, folder)
    names = catalog(t).where(F.col("readable")).select("asset_id", "dataset_name")
    return t.home.join(names, "asset_id").select("asset_id", "dataset_name", *HOME.columns)


def refused_assets(spark: SparkSession, folder: str) -> DataFrame:
    """The registered files the job refuses to read because they are declared as JSON."""
    return catalog(_read(spark, folder)).where(~F.col("readable")).select("asset_id", "file_url", "file_format")


def home_period_filter(spark: SparkSession, folder: str, start: str = DEFAULT_START) -> DataFrame:
    """Home-loan lines whose period is strictly after ``start``, compared as text."""
    home = _read(spark, folder).home
    return home.where(after(col(PERIOD), start))


def pool_period_lookup(spark: SparkSession, folder: str, period: str = "2019") -> DataFrame:
    """Pool-rollover lines of exactly one period."""
    return period_lookup(_read(spark, folder).pool, period, period=POOL.period_column)


def pool_band_projection(spark: SparkSession, folder: str) -> DataFrame:
    """The period and the five rollover bands of every pool line, in band order."""
    return project_columns(_read(spark, folder).pool, ["asset_id", POOL.period_column, *BAND_COLUMNS])


def home_period_sort(spark: SparkSession, folder: str, start: str = DEFAULT_START) -> DataFrame:
    """Each kept home-loan line with ``pos``, its 0-based place within its asset in report order."""
    home = _read(spark, folder).home.where(after(col(PERIOD), start))
    numbered = number_in_order(home.select("asset_id", *HOME.columns), HOME.columns, ["asset_id"])
    return numbered.select("asset_id", "pos", *HOME.columns)


def pool_first_per_period(spark: SparkSession, folder: str, start: str = DEFAULT_START) -> DataFrame:
    """One whole pool line per asset and kept period: the first in report order."""
    pool = _read(spark, folder).pool.where(after(col(POOL.period_column), start))
    return first_per_period(pool, POOL.columns, by=["asset_id"])


# -- collecting aggregations -----------------------------------------------------------------------------------

def home_collect_records(spark: SparkSession, folder: str, start: str = DEFAULT_START) -> DataFrame:
    """Each home-loan asset's kept lines as an ordered list of name-to-value records."""
    rows = asset_rows(_read(spark, folder), HOME, start)
    return rows.select("asset_id", reshape.records(F.col(ROWS), HOME.labels).alias("records"))


def car_collect_series(spark: SparkSession, folder: str, start: str = DEFAULT_START) -> DataFrame:
    """Each car-loan asset's counts and their periods for the kept lines, aligned by position."""
    rows = asset_rows(_read(spark, folder), CAR, start)
    return rows.select("asset_id", reshape.series(F.col(ROWS), 1).alias("counts"),
                       reshape.series(F.col(ROWS), 0).alias("periods"))


def pool_collect_points(spark: SparkSession, folder: str, start: str = DEFAULT_START) -> DataFrame:
    """Per pool asset and band, the ordered ``[period, value]`` pairs of the kept lines (five rows per asset)."""
    rows = asset_rows(_read(spark, folder), POOL, start)
    bands = F.array(*[F.struct(F.lit(name).alias("band"), reshape.points(F.col(ROWS), 0, i + 1).alias("points"))
                      for i, name in enumerate(BAND_COLUMNS)])
    return rows.select("asset_id", F.inline(bands))


def pool_transpose_periods(spark: SparkSession, folder: str, start: str = DEFAULT_START) -> DataFrame:
    """Per pool asset, a map from each kept period to the five bands of its first line.

    The first line per period comes from a grouped ``min`` (one small buffer per period and task), so only one
    line per period reaches the per-asset collect.
    """
    t = _read(spark, folder)
    pool = t.pool.where(after(col(POOL.period_column), start))
    firsts = first_per_period(pool, POOL.columns, by=["asset_id"])
    rows = collect_rows(firsts, POOL.columns, by=["asset_id"])
    everyone = t.pool.select("asset_id").distinct()
    data = everyone.join(rows, "asset_id", "left")
    periods = reshape.transpose_periods(F.coalesce(F.col(ROWS), F.array().cast(rows.schema[ROWS].dataType)),
                                        [1, 2, 3, 4, 5])
    return data.select("asset_id", periods.alias("periods"))


# -- sections ----------------------------------------------------------------------------------------------------

def _named_rows(t: MonitorTables, kind: Kind, start: str) -> DataFrame:
    return with_names(asset_rows(t, kind, start), t)


def _flatten(section: F.Column, fields: Sequence[str]) -> list[F.Column]:
    return [section[f].alias(f) for f in fields]


BAR_FIELDS = ("title", "x_axis_label", "y_axis_label", "rotated", "data", "categories")
LINE_FIELDS = ("title", "x_axis_label", "y_axis_label", "data")


def table_sections(spark: SparkSession, folder: str, start: str = DEFAULT_START) -> DataFrame:
    """The table section of every asset of every kind, keyed by its dataset name."""
    t = _read(spark, folder)
    parts = []
    for kind in KINDS:
        named = _named_rows(t, kind, start)
        parts.append(named.select("asset_id", F.lit(kind.name).alias("kind"), F.col("dataset_name").alias("section_key"),
                                  sections.table_section(F.col(ROWS), kind.labels).alias("records")))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def home_bar_section(spark: SparkSession, folder: str, start: str = DEFAULT_START) -> DataFrame:
    """A general bar section per home-loan asset: default envelope, one series per figure column."""
    rows = asset_rows(_read(spark, folder), HOME, start)
    r = F.col(ROWS)
    section = sections.bar_section({"Count": reshape.series(r, 1), "Max": reshape.series(r, 2),
                                    "Min": reshape.series(r, 3)}, reshape.series(r, 0))
    return rows.select("asset_id", *_flatten(section, BAR_FIELDS))


def home_line_section(spark: SparkSession, folder: str, start: str = DEFAULT_START) -> DataFrame:
    """A general line section per home-loan asset: default envelope, one series of ``[period, count]`` points."""
    rows = asset_rows(_read(spark, folder), HOME, start)
    section = sections.line_section({"Count": reshape.points(F.col(ROWS), 0, 1)})
    return rows.select("asset_id", *_flatten(section, LINE_FIELDS))


def home_range_bars(spark: SparkSession, folder: str, start: str = DEFAULT_START) -> DataFrame:
    """Per home-loan asset, horizontal bars of the largest and smallest amounts by period."""
    named = _named_rows(_read(spark, folder), HOME, start)
    name = F.col("dataset_name")
    section = sections.range_bars(F.col(ROWS), HOME.labels, name)
    return named.select("asset_id", F.concat(name, F.lit(sections.RANGE_SUFFIX)).alias("section_key"),
                        *_flatten(section, BAR_FIELDS))


def count_bars(spark: SparkSession, folder: str, start: str = DEFAULT_START) -> DataFrame:
    """Per home-loan and car-loan asset, upright bars of the counts by period."""
    t = _read(spark, folder)
    parts = []
    for kind in (HOME, CAR):
        named = _named_rows(t, kind, start)
        name = F.col("dataset_name")
        section = sections.count_bars(F.col(ROWS), kind.labels, name)
        parts.append(named.select(F.lit(kind.name).alias("kind"), "asset_id",
                                  F.concat(name, F.lit(sections.COUNT_SUFFIX)).alias("section_key"),
                                  *_flatten(section, BAR_FIELDS)))
    return parts[0].unionByName(parts[1])


def pool_band_lines(spark: SparkSession, folder: str, start: str = DEFAULT_START) -> DataFrame:
    """Per pool asset, one ``[period, value]`` line series per rollover band, named by the stored band column."""
    named = _named_rows(_read(spark, folder), POOL, start)
    name = F.col("dataset_name")
    section = sections.band_lines(F.col(ROWS), POOL.labels, name, series_names=BAND_COLUMNS)
    return named.select("asset_id", F.concat(name, F.lit(sections.LINE_SUFFIX)).alias("section_key"),
                        *_flatten(section, LINE_FIELDS))


def pool_band_bars(spark: SparkSession, folder: str, start: str = DEFAULT_START) -> DataFrame:
    """Per pool asset, upright bars with one series per kept period holding its first line's five bands."""
    named = _named_rows(_read(spark, folder), POOL, start)
    name = F.col("dataset_name")
    section = sections.band_bars(F.col(ROWS), POOL.labels, name)
    return named.select("asset_id", F.concat(name, F.lit(sections.BANDS_SUFFIX)).alias("section_key"),
                        *_flatten(section, BAR_FIELDS))


# -- composition ---------------------------------------------------------------------------------------------------

def auto_sections(spark: SparkSession, folder: str) -> DataFrame:
    """Per kind and asset with lines, the section keys its file columns call for, in output order."""
    t = _read(spark, folder)
    names = catalog(t).select("asset_id", "dataset_name")
    parts = []
    for kind in KINDS:
        ids = t.figures(kind).select("asset_id").distinct().withColumn("kind", F.lit(kind.name))
        named = ids.join(names, "asset_id", "left")
        parts.append(named.select("asset_id", "kind",
                                  section_keys(kind.labels, F.col("dataset_name")).alias("section_keys")))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def asset_reports(tables: MonitorTables, kind: Kind, start: str = DEFAULT_START, max_rows: int | None = None) -> DataFrame:
    """One consolidated JSON report per readable asset of a kind: ``asset_id``, ``report``.

    A report holds every kept line of its asset. With ``max_rows``, lines are counted first: if any asset has more of
    them, no report is built, and the error names every such asset.
    """
    if max_rows is not None:
        sizes = with_names(section_sizes(tables.file_lines(kind), start, max_rows), tables).where(F.col("readable"))
        assert_section_sizes(sizes.withColumn("kind", F.lit(kind.name)))
    # An asset that is registered twice has two reports, so each entry of the catalogue has a number.
    names = catalog(tables).where("readable").select("asset_id", "dataset_name", F.monotonically_increasing_id().alias("_entry"))
    texts = period_texts(tables.file_lines(kind), kind, kept(kind, start)).join(names, "asset_id")
    reports = joined_fragments(texts, kind, ["asset_id", "dataset_name", "_entry"])
    return reports.select("asset_id", single_report(F.col("fragment")).alias("report"))


def home_loan_report(spark: SparkSession, folder: str, start: str = DEFAULT_START) -> DataFrame:
    """One report per readable home-loan asset: its table, range bars and count bars."""
    return asset_reports(_read(spark, folder), HOME, start)


def car_loan_report(spark: SparkSession, folder: str, start: str = DEFAULT_START) -> DataFrame:
    """One report per readable car-loan asset: its table and count bars."""
    return asset_reports(_read(spark, folder), CAR, start)


def pool_rollover_report(spark: SparkSession, folder: str, start: str = DEFAULT_START) -> DataFrame:
    """One report per readable pool asset: its table, band lines and per-period band bars."""
    return asset_reports(_read(spark, folder), POOL, start)


# -- reference SQL -------------------------------------------------------------------------------------------------
# Standard SQL over the same tables, registered as views under their table names. Text compares in code-point order.

DATASET_NAME_SQL = "regexp_extract(regexp_replace(a.file_url, '/+$', ''), '[^/]*$')"

HOME_CSV_SCAN_SQL = f"""
SELECT h.asset_id, {DATASET_NAME_SQL} AS dataset_name, h.Year, h.Count, h.Max, h.Min, h.Note
FROM home_loan_figures h JOIN monitor_assets a ON a.asset_id = h.asset_id
WHERE a.file_format IS DISTINCT FROM 'JSON'
"""

DATASET_NAMES_SQL = f"""
WITH n AS (SELECT a.asset_id, a.file_format, {DATASET_NAME_SQL} AS dataset_name FROM monitor_assets a)
SELECT asset_id, dataset_name, dataset_name NOT IN ('', '.', '..') AS name_ok,
       file_format IS DISTINCT FROM 'JSON' AS readable,
       count(*) OVER (PARTITION BY dataset_name) AS name_share
FROM n
"""

HOME_PERIOD_FILTER_SQL = "SELECT * FROM home_loan_figures WHERE Year > '2018'"

POOL_PERIOD_LOOKUP_SQL = "SELECT * FROM pool_rollover_figures WHERE year = '2019'"

POOL_BAND_PROJECTION_SQL = """
SELECT asset_id, year, rollover_le5pct, rollover_le10pct, rollover_le15pct, rollover_le25pct, rollover_gt25pct
FROM pool_rollover_figures
"""

HOME_ORDER_SQL = "Year NULLS FIRST, Count NULLS FIRST, Max NULLS FIRST, Min NULLS FIRST, Note NULLS FIRST"
CAR_ORDER_SQL = "Year NULLS FIRST, Count NULLS FIRST, Note NULLS FIRST"
BAND_ORDER_SQL = ("rollover_le5pct NULLS FIRST, rollover_le10pct NULLS FIRST, rollover_le15pct NULLS FIRST, "
                  "rollover_le25pct NULLS FIRST, rollover_gt25pct NULLS FIRST")
POOL_ORDER_SQL = "year NULLS FIRST, " + BAND_ORDER_SQL

HOME_PERIOD_SORT_SQL = f"""
SELECT asset_id, CAST(row_number() OVER (PARTITION BY asset_id ORDER BY {HOME_ORDER_SQL}) - 1 AS INTEGER) AS pos,
       Year, Count, Max, Min, Note
FROM home_loan_figures WHERE Year > '2018'
"""

POOL_FIRST_PER_PERIOD_SQL = f"""
SELECT asset_id, year, rollover_le5pct, rollover_le10pct, rollover_le15pct, rollover_le25pct, rollover_gt25pct
FROM (SELECT *, row_number() OVER (PARTITION BY asset_id, year ORDER BY {BAND_ORDER_SQL}) AS rn
      FROM pool_rollover_figures WHERE year > '2018')
WHERE rn = 1
"""

CAR_COLLECT_SERIES_SQL = f"""
SELECT asset_id,
       coalesce(list(Count ORDER BY {CAR_ORDER_SQL}) FILTER (WHERE Year > '2018'), []::VARCHAR[]) AS counts,
       coalesce(list(Year ORDER BY {CAR_ORDER_SQL}) FILTER (WHERE Year > '2018'), []::VARCHAR[]) AS periods
FROM car_loan_figures GROUP BY asset_id
"""

POOL_COLLECT_POINTS_SQL = " UNION ALL ".join(f"""
SELECT asset_id, '{band}' AS band,
       coalesce(list([year, {band}] ORDER BY {POOL_ORDER_SQL}) FILTER (WHERE year > '2018'),
                []::VARCHAR[][]) AS points
FROM pool_rollover_figures GROUP BY asset_id""" for band in BAND_COLUMNS)


def _home_list(expr: str) -> str:
    return f"coalesce(list({expr} ORDER BY {HOME_ORDER_SQL}) FILTER (WHERE Year > '2018'), []::VARCHAR[])"


HOME_BAR_SECTION_SQL = f"""
SELECT asset_id, '' AS title, '' AS x_axis_label, '' AS y_axis_label, false AS rotated,
       struct_pack(Count := {_home_list('Count')}, Max := {_home_list('Max')}, Min := {_home_list('Min')}) AS data,
       {_home_list('Year')} AS categories
FROM home_loan_figures GROUP BY asset_id
"""

HOME_LINE_SECTION_SQL = f"""
SELECT asset_id, '' AS title, '' AS x_axis_label, '' AS y_axis_label,
       struct_pack(Count := coalesce(list([Year, Count] ORDER BY {HOME_ORDER_SQL}) FILTER (WHERE Year > '2018'),
                                     []::VARCHAR[][])) AS data
FROM home_loan_figures GROUP BY asset_id
"""

HOME_RANGE_BARS_SQL = f"""
SELECT h.asset_id, any_value({DATASET_NAME_SQL}) || '_bar_graph' AS section_key, any_value({DATASET_NAME_SQL}) AS title,
       'Year' AS x_axis_label, 'Values' AS y_axis_label, true AS rotated,
       struct_pack(max := {_home_list('Max')}, min := {_home_list('Min')}) AS data, {_home_list('Year')} AS categories
FROM home_loan_figures h LEFT JOIN monitor_assets a ON a.asset_id = h.asset_id GROUP BY h.asset_id
"""

COUNT_BARS_SQL = " UNION ALL ".join(f"""
SELECT '{kind}' AS kind, h.asset_id, any_value({DATASET_NAME_SQL}) || '_count_x_year' AS section_key,
       any_value({DATASET_NAME_SQL}) AS title, 'Year' AS x_axis_label, 'Values' AS y_axis_label, false AS rotated,
       struct_pack(count := coalesce(list(Count ORDER BY {order}) FILTER (WHERE Year > '2018'), []::VARCHAR[])) AS data,
       coalesce(list(Year ORDER BY {order}) FILTER (WHERE Year > '2018'), []::VARCHAR[]) AS categories
FROM {table} h LEFT JOIN monitor_assets a ON a.asset_id = h.asset_id GROUP BY h.asset_id"""
    for kind, table, order in (("home", "home_loan_figures", HOME_ORDER_SQL), ("car", "car_loan_figures", CAR_ORDER_SQL)))


def _pool_points(band: str) -> str:
    return (f"coalesce(list([year, {band}] ORDER BY {POOL_ORDER_SQL}) FILTER (WHERE year > '2018'), "
            "[]::VARCHAR[][])")


POOL_BAND_LINES_SQL = f"""
SELECT p.asset_id, any_value({DATASET_NAME_SQL}) || '_line' AS section_key, any_value({DATASET_NAME_SQL}) AS title,
       'Year' AS x_axis_label, 'Values' AS y_axis_label,
       struct_pack({', '.join(f'{b} := {_pool_points(b)}' for b in BAND_COLUMNS)}) AS data
FROM pool_rollover_figures p LEFT JOIN monitor_assets a ON a.asset_id = p.asset_id GROUP BY p.asset_id
"""

AUTO_SECTIONS_SQL = " UNION ALL ".join(f"""
SELECT f.asset_id, '{kind}' AS kind,
       [{', '.join(f"{DATASET_NAME_SQL} || '{suffix}'" for suffix in suffixes)}] AS section_keys
FROM (SELECT DISTINCT asset_id FROM {table}) f LEFT JOIN monitor_assets a ON a.asset_id = f.asset_id"""
    for kind, table, suffixes in (("home", "home_loan_figures", ("", "_bar_graph", "_count_x_year")),
                                  ("car", "car_loan_figures", ("", "_count_x_year")),
                                  ("pool", "pool_rollover_figures", ("", "_line", "_vertical_bar"))))


def _asset_report_sql(kind: str, table: str, period: str) -> str:
    return f"""
SELECT asset_id, {report_json_sql(kind)}::VARCHAR AS report
FROM (SELECT f.*, {DATASET_NAME_SQL} AS N, coalesce(f.{period} > '2018', false) AS keep,
             {first_in_period_sql(kind, 'f.asset_id, f.' + period + " > '2018'")} AS first_in_period
      FROM {table} f JOIN monitor_assets a ON a.asset_id = f.asset_id
      WHERE a.file_format IS DISTINCT FROM 'JSON')
GROUP BY asset_id, N
"""


HOME_LOAN_REPORT_SQL = _asset_report_sql("home", "home_loan_figures", "Year")
CAR_LOAN_REPORT_SQL = _asset_report_sql("car", "car_loan_figures", "Year")
POOL_ROLLOVER_REPORT_SQL = _asset_report_sql("pool", "pool_rollover_figures", "year")


def _records_sql(cells, where: str) -> str:
    record = "MAP {" + ", ".join(f"'{label}': {c}" for label, c in cells) + "}"
    order = ", ".join(f"{c} NULLS FIRST" for _, c in cells)
    return f"coalesce(list({record} ORDER BY {order}) FILTER (WHERE {where}), [])"


HOME_COLLECT_RECORDS_SQL = f"""
SELECT asset_id, {_records_sql(HOME_CELLS_SQL, "Year > '2018'")} AS records FROM home_loan_figures GROUP BY asset_id
"""

TABLE_SECTIONS_SQL = " UNION ALL ".join(f"""
SELECT f.asset_id, '{kind}' AS kind, any_value({DATASET_NAME_SQL}) AS section_key,
       {_records_sql(cells, f"f.{cells[0][1]} > '2018'")} AS records
FROM {table} f LEFT JOIN monitor_assets a ON a.asset_id = f.asset_id GROUP BY f.asset_id"""
    for kind, table, cells in (("home", "home_loan_figures", HOME_CELLS_SQL), ("car", "car_loan_figures", CAR_CELLS_SQL),
                               ("pool", "pool_rollover_figures", POOL_CELLS_SQL)))

_POOL_PERIODS_SQL = f"""
coalesce(map_from_entries(list(struct_pack(k := year, v := [{', '.join(BAND_COLUMNS)}]) ORDER BY year)
                          FILTER (WHERE keep AND first_in_period)), MAP {{}}::MAP(VARCHAR, VARCHAR[]))"""

_POOL_FIRSTS_SQL = f"""
SELECT f.*, coalesce(f.year > '2018', false) AS keep,
       {first_in_period_sql('pool', "f.asset_id, f.year > '2018'")} AS first_in_period
FROM pool_rollover_figures f"""

POOL_TRANSPOSE_PERIODS_SQL = f"""
SELECT asset_id, {_POOL_PERIODS_SQL} AS periods FROM ({_POOL_FIRSTS_SQL}) GROUP BY asset_id
"""

POOL_BAND_BARS_SQL = f"""
SELECT p.asset_id, any_value({DATASET_NAME_SQL}) || '_vertical_bar' AS section_key,
       any_value({DATASET_NAME_SQL}) AS title, 'Year' AS x_axis_label, 'Values' AS y_axis_label, false AS rotated,
       {_POOL_PERIODS_SQL} AS data, [{', '.join(f"'{b}'" for b in BAND_LABELS)}] AS categories
FROM ({_POOL_FIRSTS_SQL}) p LEFT JOIN monitor_assets a ON a.asset_id = p.asset_id GROUP BY p.asset_id
"""
