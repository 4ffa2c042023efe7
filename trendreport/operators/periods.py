"""Filters, projections and orderings by period.

Periods of monitored files are text, and they are compared as text: with the start ``2018``, ``999``, ``FY19`` and
``Total`` come after it while ``10000``, `` 2019`` and ``02019`` do not. That is the behaviour every report relies
on, so the comparison is kept exactly; a typed period column (a date, an integer) compares natively instead.
The predicates compare the bare column with a literal, so they reach Parquet and CSV scans as pushed filters.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from trendreport.functions.kinds import PERIOD
from trendreport.functions.names import col
from trendreport.functions.rows import field

START_CONF = "spark.startDate"


def resolve_start(spark: SparkSession | None, start: str | None) -> str:
    """The start period: the argument, else the ``spark.startDate`` setting, else an error.

    An unset start would otherwise compare as null and silently drop every line.
    """
    if start is not None:
        return start
    if spark is not None:
        value = spark.conf.get(START_CONF, None) or spark.sparkContext.getConf().get(START_CONF, None)
        if value is not None:
            return value
    raise ValueError(f"no start period: pass start= or set {START_CONF}")


def after(period: Column, start: str | Column, period_type=StringType()) -> Column:
    """True when ``period`` comes strictly after ``start``; null periods never do."""
    bound = start if isinstance(start, Column) else F.lit(start)
    if not isinstance(period_type, StringType):
        bound = bound.cast(period_type)
    return period > bound


def period_filter(df: DataFrame, start: str | None = None, period: str = PERIOD) -> DataFrame:
    """Keep the lines whose period is strictly after ``start`` (text order for text periods)."""
    start = resolve_start(df.sparkSession, start)
    return df.where(after(col(period), start, df.schema[period].dataType))


def period_lookup(df: DataFrame, value: str, period: str = PERIOD) -> DataFrame:
    """Keep the lines of one period, matched exactly; the value is a literal, never pasted into SQL."""
    return df.where(col(period) == F.lit(value).cast(df.schema[period].dataType))


def project_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Keep the named columns in the order given; names may hold spaces, dots and operators."""
    return df.select(*[col(n) for n in names])


def drop_column(df: DataFrame, name: str) -> DataFrame:
    """Drop one column by its exact name."""
    return df.drop(df[name] if "." not in name else col(name))


def period_sort(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The whole table in report order: ``columns`` start with the period; nulls sort first."""
    return df.orderBy(*[col(c).asc_nulls_first() for c in columns])


def number_in_order(df: DataFrame, columns: Sequence[str], by: Sequence[str], pos: str = "pos") -> DataFrame:
    """Add the 0-based place of each line within its ``by`` group in report order.

    A plain ``row_number`` over ``by`` would sort a hot group in one task. Instead the lines are numbered within
    each (group, period), which spreads a hot group over its periods, and each period is offset by the line count
    of the earlier periods of its group, computed from a small per-period count table.
    """
    period, others = columns[0], list(columns[1:])
    keys = [*by, period]
    counts = df.groupBy(*[col(k) for k in keys]).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*[col(b) for b in by]).orderBy(col(period).asc_nulls_first()) \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*[col(k) for k in keys],
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(*[col(k) for k in keys]).orderBy(*[col(c).asc_nulls_first() for c in others])
    numbered = df.withColumn("_in_period", F.row_number().over(within) - 1)
    joined = numbered.join(offsets, on=[numbered[k].eqNullSafe(offsets[k]) for k in keys], how="inner")
    return joined.select(*[numbered[c] for c in df.columns],
                         (offsets["_offset"] + numbered["_in_period"]).cast("int").alias(pos))


def first_per_period(df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """One whole line per (group, period): the first in report order, ties broken by ``columns[1:]``.

    One grouped ``min`` over a struct of the other cells; it aggregates partially on the map side, so a hot
    period costs one small buffer per task.
    """
    period, others = columns[0], list(columns[1:])
    first = F.min(F.struct(*[col(c).alias(field(i)) for i, c in enumerate(others)])).alias("_first")
    grouped = df.groupBy(*[col(b) for b in by], col(period)).agg(first)
    return grouped.select(*[col(b) for b in by], col(period),
                          *[F.col("_first")[field(i)].alias(c) for i, c in enumerate(others)])
