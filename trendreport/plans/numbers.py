"""Figure cells as numbers: one long table of them, and the yearly trend of the whole loan book.

Files hold figures as text, with thousands commas, currency signs and remarks such as ``n/a``. Reports show that text
unchanged; sums and comparisons need numbers. Files declared exactly ``JSON`` are left out, as in reports.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendreport.functions.kinds import CAR, HOME, KINDS, Kind
from trendreport.sources.outputs import fresh_folder
from trendreport.sources.tables import MonitorTables, load_tables

NUMBER = "decimal(24,6)"
# A sign, a currency sign, up to 18 digits with all thousands commas or none, up to 6 decimals, a percent sign.
NUMBER_PATTERN = r"-?\$?([0-9]{1,18}|[0-9]{1,3}(,[0-9]{3}){1,5})(\.[0-9]{1,6})?%?"


def number(cell: Column) -> Column:
    """The number that a cell shows, spaces around it aside; null for any other text."""
    text = F.trim(cell)
    return F.when(text.rlike(rf"\A({NUMBER_PATTERN})\z"), F.regexp_replace(text, "[$,%]", "").try_cast(NUMBER))


def readable_lines(tables: MonitorTables, kind: Kind) -> DataFrame:
    refused = tables.assets.where(F.col("file_format") == "JSON").select("asset_id")
    return tables.figures(kind).join(refused, "asset_id", "left_anti")


def figure_cells(tables: MonitorTables) -> DataFrame:
    """One row per figure cell that holds more than spaces, with its ``value``, which is null if it is no number."""
    parts = []
    for kind in KINDS:
        figures = [c for c in kind.columns[1:] if c != "Note"]
        cells = F.explode(F.array(*(F.struct(F.lit(c).alias("figure"), F.col(c).alias("cell")) for c in figures)))
        parts.append(readable_lines(tables, kind).select(
            F.lit(kind.name).alias("kind"), "asset_id", F.col(kind.period_column).alias("Year"), "delivered_at",
            cells.alias("_c")))
    return reduce(DataFrame.unionByName, parts).where(F.trim("_c.cell") != "").select(
        "kind", "asset_id", "Year", "_c.figure", "_c.cell", number(F.col("_c.cell")).alias("value"), "delivered_at")


def numeric_figures(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """All figure cells with their numbers. Cells that are not numbers are also written to the new folder
    ``quarantine`` (by default under the shared folder), for someone to look at."""
    cells = figure_cells(load_tables(spark, folder))
    cells.where("value IS NULL").write.parquet(quarantine or fresh_folder(spark, "cells-without-number"))
    return cells


def loan_book_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Per kind of loan and year: files, loans, and the largest and smallest amount over all files.

    Periods other than four digits, spaces around them aside, are left out. Lines are added up per file first, so no
    task has to tell the files of a year apart.
    """
    tables = load_tables(spark, folder)
    none = F.lit(None).cast(NUMBER)
    parts = []
    for kind in (HOME, CAR):
        amounts = [number(F.col(c)) if c in kind.columns else none for c in ("Max", "Min")]
        parts.append(readable_lines(tables, kind).where(F.trim("Year").rlike(r"\A[0-9]{4}\z")).select(
            F.lit(kind.name).alias("kind"), F.trim("Year").try_cast("int").alias("year"), "asset_id",
            number(F.col("Count")).alias("loans"), amounts[0].alias("largest"), amounts[1].alias("smallest")))
    of_file = parts[0].unionByName(parts[1]).groupBy("kind", "year", "asset_id").agg(
        F.sum("loans").alias("loans"), F.max("largest").alias("largest"), F.min("smallest").alias("smallest"))
    return of_file.groupBy("kind", "year").agg(
        F.count("*").alias("files"), F.sum("loans").cast("decimal(34,6)").alias("loans"),
        F.max("largest").alias("largest"), F.min("smallest").alias("smallest"))


# -- reference SQL -------------------------------------------------------------------------------------------------
# Standard SQL over the same tables, registered as views under their table names.

def number_sql(c: str) -> str:
    return (f"CASE WHEN regexp_full_match(trim({c}, ' '), '{NUMBER_PATTERN}') "
            f"THEN TRY_CAST(regexp_replace(trim({c}, ' '), '[$,%]', '', 'g') AS DECIMAL(24,6)) END")


READABLE_SQL = "asset_id NOT IN (SELECT asset_id FROM monitor_assets WHERE file_format = 'JSON')"

NUMERIC_FIGURES_SQL = " UNION ALL ".join(f"""
SELECT '{kind.name}' AS kind, asset_id, {kind.period_column} AS Year, '{c}' AS figure, {c} AS cell,
       {number_sql(c)} AS value, delivered_at
FROM {kind.table} WHERE trim({c}, ' ') <> '' AND {READABLE_SQL}"""
                                         for kind in KINDS for c in kind.columns[1:] if c != "Note")

LOAN_BOOK_BY_YEAR_SQL = f"""
SELECT kind, trim(Year, ' ')::INTEGER AS year, count(DISTINCT asset_id) AS files,
       sum({number_sql('Count')})::DECIMAL(34,6) AS loans, max({number_sql('Max')}) AS largest,
       min({number_sql('Min')}) AS smallest
FROM (SELECT 'home' AS kind, asset_id, Year, Count, Max, Min FROM home_loan_figures
      UNION ALL SELECT 'car', asset_id, Year, Count, NULL, NULL FROM car_loan_figures)
WHERE regexp_full_match(trim(Year, ' '), '[0-9]{{4}}') AND {READABLE_SQL}
GROUP BY kind, trim(Year, ' ')::INTEGER
"""
