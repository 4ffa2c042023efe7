"""How files develop from year to year: years that are missing, lines still to come, shifts between rollover bands.

A line's year is its period without surrounding spaces, if that is four digits; other lines are left out. Lines are first
added up per file or delivery year, so windows hold one row for each year, however many lines a file has.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendreport.functions.kinds import CAR, HOME, KINDS, POOL, Kind
from trendreport.plans.numbers import READABLE_SQL, number_sql, number, readable_lines
from trendreport.plans.quality import FIGURE_TABLES_SQL
from trendreport.sources.tables import load_tables

TOTAL = "decimal(34,6)"


def _with_year(lines: DataFrame, kind: Kind) -> DataFrame:
    """The lines that have a year, with it as the number ``year_number``."""
    period = F.trim(F.col(kind.period_column))
    return lines.where(period.rlike(r"\A[0-9]{4}\z")).withColumn("year_number", period.try_cast("int"))


def period_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Unbroken runs of years without a line, between years that have some; charts skip them without a sign."""
    tables = load_tables(spark, folder)
    years = reduce(DataFrame.unionByName, (
        _with_year(tables.figures(kind), kind).select(F.lit(kind.name).alias("kind"), "asset_id", "year_number").distinct()
        for kind in KINDS))
    following = F.lead("year_number").over(Window.partitionBy("kind", "asset_id").orderBy("year_number"))
    return years.withColumn("following", following).where("following > year_number + 1").select(
        "kind", "asset_id", (F.col("year_number") + 1).alias("first_missing"), (F.col("following") - 1).alias("last_missing"),
        (F.col("following") - F.col("year_number") - 1).alias("missing_years"))


def year_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Per kind of loan and year, how many of its loans were known by the end of each year with deliveries.

    ``share`` compares them with all loans known today.
    """
    tables = load_tables(spark, folder)
    lines = reduce(DataFrame.unionByName, (
        _with_year(readable_lines(tables, kind), kind).select(
            F.lit(kind.name).alias("kind"), F.col("year_number").alias("year"),
            F.year("delivered_at").alias("delivered_year"), number(F.col("Count")).alias("loans"))
        for kind in (HOME, CAR)))
    delivered = lines.groupBy("kind", "year", "delivered_year").agg(
        F.count("*").alias("new_lines"), F.sum("loans").cast(TOTAL).alias("loans"))
    of_year = Window.partitionBy("kind", "year")
    known = F.sum("loans").over(of_year.orderBy("delivered_year")).cast(TOTAL)
    total = F.sum("loans").over(of_year).cast(TOTAL)
    return delivered.select("kind", "year", "delivered_year", "new_lines", known.alias("loans_known"), total.alias("total")) \
        .withColumn("share", F.when(F.col("total") != 0, F.col("loans_known").cast("double") / F.col("total").cast("double"))) \
        .drop("total")


def pool_turnover_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Per pool file and year, the part of its addresses that changed rollover band since the year before it.

    That is half the sum of the differences between both years' shares of the bands: 0 for equal spreads, 1 for spreads
    without a common band. Years whose totals are all zero, or include a negative one, have no spread and are skipped.
    """
    bands = POOL.columns[1:]
    totals = _with_year(readable_lines(load_tables(spark, folder), POOL), POOL).groupBy("asset_id", "year_number").agg(
        F.array(*(F.coalesce(F.sum(number(F.col(band))).cast("double"), F.lit(0.0)) for band in bands)).alias("totals"))
    add = lambda values: F.aggregate(values, F.lit(0.0), lambda a, b: a + b)
    spreads = totals.where((F.array_min("totals") >= 0) & (F.array_max("totals") > 0)).select(
        "asset_id", F.col("year_number").alias("year"),
        F.transform("totals", lambda n: n / add(F.col("totals"))).alias("shares"))
    of_file = Window.partitionBy("asset_id").orderBy("year")
    change = lambda now, before: F.abs(now - before)
    pairs = spreads.withColumn("previous_year", F.lag("year").over(of_file)).withColumn("before", F.lag("shares").over(of_file))
    return pairs.where("previous_year IS NOT NULL").select(
        "asset_id", "year", "previous_year", F.round(add(F.zip_with("shares", "before", change)) / 2, 12).alias("drift"))


# -- reference SQL -------------------------------------------------------------------------------------------------
# Standard SQL over the same tables, registered as views under their table names.

def _year_sql(c: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({c}, ' '), '[0-9]{{4}}') THEN trim({c}, ' ')::INTEGER END"


# Every year between a file's first and last, less those it has; consecutive ones differ from their rank by a constant.
PERIOD_GAPS_SQL = f"""
WITH present AS ({" UNION ".join(f"SELECT '{kind}' AS kind, asset_id, {_year_sql(year)} AS y FROM {table}"
                                 for kind, table, year in FIGURE_TABLES_SQL)}),
missing AS (SELECT kind, asset_id, unnest(range(min(y), max(y)))::INTEGER AS y FROM present GROUP BY kind, asset_id
            EXCEPT SELECT * FROM present)
SELECT kind, asset_id, min(y) AS first_missing, max(y) AS last_missing, count(*)::INTEGER AS missing_years
FROM (SELECT *, y - row_number() OVER (PARTITION BY kind, asset_id ORDER BY y) AS run FROM missing)
GROUP BY kind, asset_id, run
"""

YEAR_COMPLETENESS_SQL = f"""
WITH lines AS (
    SELECT kind, {_year_sql('Year')} AS year, year(delivered_at)::INTEGER AS delivered_year, {number_sql('Count')} AS loans
    FROM (SELECT 'home' AS kind, asset_id, Year, Count, delivered_at FROM home_loan_figures
          UNION ALL SELECT 'car', asset_id, Year, Count, delivered_at FROM car_loan_figures)
    WHERE {READABLE_SQL}),
ends AS (SELECT kind, year, delivered_year, count(*) AS new_lines FROM lines WHERE year IS NOT NULL GROUP BY ALL)
SELECT e.kind, e.year, e.delivered_year, e.new_lines,
       (sum(l.loans) FILTER (WHERE l.delivered_year <= e.delivered_year))::DECIMAL(34,6) AS loans_known,
       (sum(l.loans) FILTER (WHERE l.delivered_year <= e.delivered_year))::DOUBLE / nullif(sum(l.loans)::DOUBLE, 0) AS share
FROM ends e JOIN lines l ON l.kind = e.kind AND l.year = e.year GROUP BY ALL
"""

_BANDS_SQL = [f"coalesce(sum({number_sql(c)})::DOUBLE, 0)" for c in POOL.columns[1:]]
POOL_TURNOVER_DRIFT_SQL = f"""
WITH totals AS (
    SELECT asset_id, {_year_sql('year')} AS y, [{", ".join(_BANDS_SQL)}] AS n
    FROM pool_rollover_figures WHERE {READABLE_SQL} GROUP BY ALL),
spreads AS (SELECT *, list_sum(n) AS size FROM totals WHERE y IS NOT NULL AND list_min(n) >= 0 AND list_max(n) > 0)
SELECT b.asset_id, b.y AS year, a.y AS previous_year,
       round(({" + ".join(f"abs(a.n[{i}] / a.size - b.n[{i}] / b.size)" for i in range(1, 6))}) / 2, 12) AS drift
FROM spreads a JOIN spreads b ON a.asset_id = b.asset_id AND a.y < b.y
WHERE NOT EXISTS (SELECT 1 FROM spreads c WHERE c.asset_id = a.asset_id AND c.y > a.y AND c.y < b.y)
"""
