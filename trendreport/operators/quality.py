"""Checks on figure lines that explain why a report looks the way it does.

Every function takes one figure table in file form (``asset_id``, the file columns, ``delivered_at``) and returns
one row per finding. All are grouped aggregates with partial aggregation, so a busy asset costs one small buffer per
task; the one ordering question (:func:`late_lines`) is split by delivery day so that no task sees a whole asset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendreport.functions.kinds import PERIOD
from trendreport.functions.names import col
from trendreport.operators.periods import after


def _is_four_digit_year(period: Column) -> Column:
    """Exactly four ASCII digits."""
    return (F.length(period) == 4) & (F.regexp_replace(period, "[0-9]", "") == F.lit(""))


def nonyear_periods(lines: DataFrame, start: str) -> DataFrame:
    """Per asset, each period label that is not a plain four-digit year, its line count and whether it is kept."""
    odd = lines.where(col(PERIOD).isNull() | ~_is_four_digit_year(col(PERIOD)))
    return odd.groupBy("asset_id", col(PERIOD).alias("Year")).agg(F.count(F.lit(1)).alias("line_count")) \
        .select("asset_id", "Year", "line_count", F.coalesce(after(F.col("Year"), start), F.lit(False)).alias("kept"))


def number_after(period: Column, start: int) -> Column:
    """True when the period, without surrounding spaces, is ASCII digits whose integer value exceeds ``start``.

    The comparison works on the digit text (leading zeros removed, then length, then text), so no value can
    overflow an integer type.
    """
    text = F.trim(period)
    digits = (F.length(text) > 0) & (F.regexp_replace(text, "[0-9]", "") == F.lit(""))
    stripped = F.regexp_replace(text, "^0+", "")
    bound = str(start)
    greater = (F.length(stripped) > len(bound)) | ((F.length(stripped) == len(bound)) & (stripped > F.lit(bound)))
    return F.coalesce(digits & greater, F.lit(False))


def filter_disagreements(lines: DataFrame, start: str) -> DataFrame:
    """Per asset and period label, where comparing as text and comparing as a number disagree about keeping it."""
    text_kept = F.coalesce(after(col(PERIOD), start), F.lit(False))
    number_kept = number_after(col(PERIOD), int(start))
    flagged = lines.select("asset_id", col(PERIOD).alias("Year"), text_kept.alias("text_kept"),
                           number_kept.alias("number_kept")).where(F.col("text_kept") != F.col("number_kept"))
    return flagged.groupBy("asset_id", "Year", "text_kept", "number_kept").agg(F.count(F.lit(1)).alias("line_count"))


def period_ties(lines: DataFrame, cells: Sequence[str], start: str) -> DataFrame:
    """Per asset and kept period with two or more lines: the line count and the number of distinct lines."""
    kept = lines.where(after(col(PERIOD), start))
    combos = kept.groupBy("asset_id", *[col(c) for c in cells]).agg(F.count(F.lit(1)).alias("_n"))
    return combos.groupBy("asset_id", col(PERIOD)).agg(
        F.sum("_n").alias("line_count"), F.count(F.lit(1)).alias("distinct_count")
    ).where(F.col("line_count") >= 2)


def repeated_lines(lines: DataFrame) -> DataFrame:
    """Per asset with exact repeats (delivery time included): its line count and how many lines repeat another."""
    combos = lines.groupBy(*[col(c) for c in lines.columns]).agg(F.count(F.lit(1)).alias("_n"))
    per_asset = combos.groupBy("asset_id").agg(F.sum("_n").alias("line_count"), F.count(F.lit(1)).alias("_distinct"))
    return per_asset.select("asset_id", "line_count", (F.col("line_count") - F.col("_distinct")).alias("repeat_count")) \
        .where(F.col("repeat_count") > 0)


def kept_counts(lines: DataFrame, start: str) -> DataFrame:
    """Per asset: all its lines and the lines a report with this start keeps."""
    return lines.groupBy("asset_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count(F.when(after(col(PERIOD), start), F.lit(1))).alias("kept_lines"))


def empty_sections(lines: DataFrame, start: str) -> DataFrame:
    """Assets whose sections are all empty because no line comes after the start."""
    return kept_counts(lines, start).where(F.col("kept_lines") == 0).select("asset_id", "line_count")


def section_sizes(lines: DataFrame, start: str, limit: int) -> DataFrame:
    """Per asset: the lines its sections would hold and whether that exceeds ``limit``."""
    return kept_counts(lines, start).select("asset_id", "kept_lines", (F.col("kept_lines") > limit).alias("over_limit"))


def assert_section_sizes(sizes: DataFrame) -> None:
    """Fail if any of ``sizes`` is over its limit, naming each such asset; only those rows reach the driver."""
    over = sizes.where("over_limit").select("kind", "asset_id", "kept_lines").collect()
    if over:
        named = ", ".join(f"{r.kind} asset_id {r.asset_id} ({r.kept_lines} lines)" for r in over)
        raise ValueError(f"sections over the row limit: {named}")


def late_lines(lines: DataFrame) -> DataFrame:
    """Per asset with late lines: a line is late when a line of a strictly greater period arrived strictly earlier.

    For each line this needs the greatest period delivered before it. The lines are split by delivery day: the
    greatest period of each earlier day comes from a small per-day table (a running maximum over days), and the
    lines of the same day are compared within their (asset, day) partition. No partition holds more than one
    asset's day, so a busy asset is spread over many tasks.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    micros = F.timestamp_diff("MICROSECOND", epoch, F.col("delivered_at").cast("timestamp_ntz"))
    dated = lines.select("asset_id", col(PERIOD).alias("_period"), "delivered_at",
                         F.to_date("delivered_at").alias("_day"), micros.alias("_t"))
    per_day = dated.groupBy("asset_id", "_day").agg(F.max("_period").alias("_day_max"))
    earlier_days = Window.partitionBy("asset_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_day.select("asset_id", "_day", F.max("_day_max").over(earlier_days).alias("_before_day"))
    same_day = Window.partitionBy("asset_id", "_day").orderBy("_t").rangeBetween(Window.unboundedPreceding, -1)
    joined = dated.join(carried, ["asset_id", "_day"])
    greatest_before = F.greatest(F.col("_before_day"), F.max("_period").over(same_day))
    flagged = joined.select("asset_id", "delivered_at",
                            F.coalesce(greatest_before > F.col("_period"), F.lit(False)).alias("_late"))
    return flagged.groupBy("asset_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count(F.when(F.col("_late"), F.lit(1))).alias("late_count"),
        F.min(F.when(F.col("_late"), F.col("delivered_at"))).alias("first_late_at"),
    ).where(F.col("late_count") > 0)
