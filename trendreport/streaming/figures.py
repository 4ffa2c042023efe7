"""Keeping report sections current while figure lines arrive as a stream.

Figure lines are read with Structured Streaming from the folder that holds a figure table. Sections are kept current
with a stateful streaming aggregation whose state is per (asset, kept period), never per whole asset, so a busy
asset's state is spread over its periods and a micro-batch rewrites only the periods it touched:

* table and count sections keep, per period, the list of that period's lines (``collect_list`` state);
* band bars keep, per period, only the first line in band order (``min`` of a struct), so a later line that sorts
  first replaces the earlier choice.

Each micro-batch's updated groups are appended to a changelog folder named by the batch id. A batch replayed after
a failure appends the same rows again, which leaves the latest version of every group unchanged. The stream's checkpoint records
which input files are done, so a restart resumes after them. The current sections are read from the changelog:
the latest version of each (asset, period), assembled per asset in report order by the same expressions the batch
queries use, so the result does not depend on arrival order or batch sizes.

Late-line alerts need the order of delivery, so they use ``applyInPandasWithState`` per asset: each micro-batch's
lines of one asset are compared, in delivery order, with the greatest period delivered strictly earlier.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from trendreport.functions.kinds import BAND_LABELS, CAR, HOME, PERIOD, POOL, Kind
from trendreport.functions.names import col
from trendreport.functions.rows import ROWS, field, line_struct
from trendreport.operators import sections
from trendreport.operators.periods import after
from trendreport.plans.assets import (BAR_FIELDS, COUNT_BARS_SQL, DEFAULT_START, POOL_BAND_BARS_SQL, TABLE_SECTIONS_SQL,
                                      asset_names)
from trendreport.plans.quality import LATE_LINES_SQL
from trendreport.sources.files import existing
from trendreport.sources.named_files import register_writer, write_named_files
from trendreport.sources.outputs import fresh_folder
from trendreport.sources.tables import read_table, stream_table

PERIOD_KEY = "_period"
BATCH = "batch_id"
_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def figure_stream(spark: SparkSession, folder: str, kind: Kind, files_per_trigger: int | None = None,
                  pattern: str | None = None) -> DataFrame:
    """The figure table of ``kind`` in ``folder`` as a stream of file-form lines (``asset_id``, cells, delivery).

    ``pattern`` selects files of ``folder`` by name instead of the whole table; new ones are picked up as well.
    """
    lines = stream_table(spark, folder, kind.table, files_per_trigger, pattern)
    return kind.as_file(lines, keep=("asset_id", "delivered_at"))


def start_changelog(updates: DataFrame, changelog: str, checkpoint: str, output_mode: str = "update") -> StreamingQuery:
    """Start a streaming query over its available input that appends each batch's rows to ``changelog``."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(f"{changelog}/{BATCH}={batch_id}")

    return updates.writeStream.outputMode(output_mode).foreachBatch(write_batch) \
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def run_to_changelog(updates: DataFrame, changelog: str, checkpoint: str, output_mode: str = "update") -> None:
    """Run a streaming query until its available input is processed, appending each batch's rows to ``changelog``."""
    start_changelog(updates, changelog, checkpoint, output_mode).awaitTermination()


def latest(spark: SparkSession, changelog: str, keys: list[str]) -> DataFrame:
    """The latest version of each ``keys`` group in a changelog (one ``max_by`` per group, aggregated map-side)."""
    log = spark.read.parquet(changelog)
    values = [c for c in log.columns if c not in keys and c != BATCH]
    newest = F.max_by(F.struct(*[F.col(c) for c in values]), F.col(BATCH)).alias("_v")
    return log.groupBy(*[F.col(k) for k in keys]).agg(newest).select(*keys, *[F.col("_v")[c].alias(c) for c in values])


def kept_period(kind: Kind, start: str) -> Column:
    """The line's period when it is kept, else null: the state key that splits an asset by period."""
    period = col(kind.labels[0])
    return F.when(after(period, start), period)


def period_lists(lines: DataFrame, kind: Kind, start: str) -> DataFrame:
    """Streaming state: per asset and kept period, the period's lines; kept-less lines only register the asset."""
    line = line_struct(kind.labels)
    return lines.groupBy("asset_id", kept_period(kind, start).alias(PERIOD_KEY)).agg(
        F.collect_list(F.when(after(col(kind.labels[0]), start), line)).alias(ROWS))


def rows_from_periods(per_period: DataFrame) -> DataFrame:
    """Per asset, the sorted ``_rows`` assembled from its latest per-period lists."""
    pieces = F.sort_array(F.collect_list(F.struct(F.col(PERIOD_KEY), F.sort_array(F.col(ROWS)).alias("r"))))
    return per_period.groupBy("asset_id").agg(pieces.alias("_p")).select(
        "asset_id", F.flatten(F.transform("_p", lambda p: p["r"])).alias(ROWS))


def first_lines(lines: DataFrame, start: str) -> DataFrame:
    """Streaming state for band bars: per pool asset and kept period, its first line in band order."""
    bands = F.struct(*[col(b).alias(field(i + 1)) for i, b in enumerate(BAND_LABELS)])
    return lines.groupBy("asset_id", kept_period(POOL, start).alias(PERIOD_KEY)).agg(
        F.min(F.when(after(col(POOL.labels[0]), start), bands)).alias("_first"))


def _stream_folders(spark: SparkSession, name: str, base: str | None = None) -> tuple[str, str]:
    """The changelog and checkpoint folders of a stream: under ``base`` to resume it, else under a fresh folder."""
    base = base or fresh_folder(spark, name)
    return f"{base}/changelog", f"{base}/checkpoint"


def _names(spark: SparkSession, folder: str) -> DataFrame:
    return asset_names(read_table(spark, folder, "monitor_assets")).select("asset_id", "dataset_name")


def stream_rows(spark: SparkSession, folder: str, kind: Kind, start: str = DEFAULT_START,
                files_per_trigger: int | None = None, pattern: str | None = None,
                state_folder: str | None = None) -> DataFrame:
    """Stream the figure lines of ``kind`` through per-period state and return each asset's current rows.

    With ``state_folder`` the stream keeps its checkpoint and changelog there, so a later call resumes after the
    files already processed.
    """
    changelog, checkpoint = _stream_folders(spark, f"{kind.name}_stream", state_folder)
    state = period_lists(figure_stream(spark, folder, kind, files_per_trigger, pattern), kind, start)
    run_to_changelog(state, changelog, checkpoint)
    return rows_from_periods(latest(spark, changelog, ["asset_id", PERIOD_KEY]))


def streaming_asset_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Every home-loan asset's table section, kept current while its lines stream in."""
    rows = stream_rows(spark, folder, HOME)
    named = rows.join(_names(spark, folder), "asset_id", "left")
    return named.select("asset_id", F.col("dataset_name").alias("section_key"),
                        sections.table_section(F.col(ROWS), HOME.labels).alias("records"))


def streaming_count_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Every car-loan asset's count bar section, kept current while its lines stream in."""
    rows = stream_rows(spark, folder, CAR)
    named = rows.join(_names(spark, folder), "asset_id", "left")
    name = F.col("dataset_name")
    section = sections.count_bars(F.col(ROWS), CAR.labels, name)
    return named.select("asset_id", F.concat(name, F.lit(sections.COUNT_SUFFIX)).alias("section_key"),
                        *[section[f].alias(f) for f in BAR_FIELDS])


def streaming_band_bars(spark: SparkSession, folder: str, start: str = DEFAULT_START,
                        files_per_trigger: int | None = None, pattern: str | None = None,
                        state_folder: str | None = None) -> DataFrame:
    """Every pool asset's per-period band bars, kept current while its lines stream in."""
    changelog, checkpoint = _stream_folders(spark, "pool_band_stream", state_folder)
    lines = figure_stream(spark, folder, POOL, files_per_trigger, pattern)
    run_to_changelog(first_lines(lines, start), changelog, checkpoint)
    firsts = latest(spark, changelog, ["asset_id", PERIOD_KEY])
    entries = F.sort_array(F.collect_list(F.when(
        F.col(PERIOD_KEY).isNotNull(),
        F.struct(F.col(PERIOD_KEY).alias("key"),
                 F.array(*[F.col("_first")[field(i + 1)] for i in range(len(BAND_LABELS))]).alias("value")))))
    data = firsts.groupBy("asset_id").agg(F.map_from_entries(entries).alias("_data"))
    named = data.join(_names(spark, folder), "asset_id", "left")
    name = F.col("dataset_name")
    section = sections.bar_section_map(F.col("_data"), F.array(*[F.lit(b) for b in BAND_LABELS]), name,
                                       sections.X_AXIS, sections.Y_AXIS, rotated=False)
    return named.select("asset_id", F.concat(name, F.lit(sections.BANDS_SUFFIX)).alias("section_key"),
                        *[section[f].alias(f) for f in BAR_FIELDS])


# -- late-line alerts ----------------------------------------------------------------------------------------------

LATE_STATE = ("max_period string, last_at timestamp_ntz, max_before_last string, line_count long, late_count long, "
              "first_late_at timestamp_ntz")
LATE_OUTPUT = ("asset_id long, line_count long, late_count long, first_late_at timestamp_ntz, alert boolean, "
               "late_years array<string>, newest_year string")


def track_late_lines(key: tuple, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """Per asset: count its lines and its late lines in delivery order; alert in the batch of its first late line.

    A line is late when a line of a strictly greater period was delivered strictly earlier. The state keeps the
    greatest period so far, the latest delivery time and the greatest period delivered before that time, which is
    enough to judge lines of the same delivery time that arrive in the next batch. The alert says which periods were late
    at the first late delivery, and the greatest period that had come before.
    """
    max_period, last_at, max_before_last, line_count, late_count, first_late_at = state.get if state.exists else (
        None, None, None, 0, 0, None)
    was_late = late_count > 0
    # Most assets have few lines, so data frames are made only where one is returned.
    parts = [(lines["delivered_at"].to_numpy(), lines["period"].to_numpy()) for lines in batches]
    at, periods = (column[0] if len(column) == 1 else np.concatenate(column) for column in zip(*parts))
    order = np.argsort(at, kind="stable")
    at, periods = at[order], periods[order].tolist()
    # Periods as numbers in text order; a missing one is below all.
    known = sorted({p for p in (*periods, max_period, max_before_last) if isinstance(p, str)})
    place = {p: i for i, p in enumerate(known)}
    codes = np.array([place.get(p, -1) for p in periods])
    so_far = np.maximum(np.maximum.accumulate(codes), place.get(max_period, -1))
    # The greatest period before each line's delivery time: what was reached when that time began.
    first = np.searchsorted(at, at)
    before = np.where(first > 0, so_far[first - 1], place.get(max_period, -1))
    if last_at is not None:
        before = np.where(at <= np.datetime64(last_at), place.get(max_before_last, -1), before)
    late = (codes >= 0) & (codes < before)
    late_years = newest_year = None
    if late.any():
        moment = at[late].min()
        now = late & (at == moment)
        if not was_late:
            late_years, newest_year = [known[i] for i in np.unique(codes[now])], known[before[now][0]]
            first_late_at = pd.Timestamp(moment).to_pydatetime()
    line_count, late_count = line_count + len(at), late_count + int(late.sum())
    name = lambda code: known[code] if code >= 0 else None
    state.update((name(so_far[-1]), pd.Timestamp(at[-1]).to_pydatetime(), name(before[-1]), line_count, late_count, first_late_at))
    if late_count > 0:
        yield pd.DataFrame({"asset_id": [key[0]], "line_count": [line_count], "late_count": [late_count], "first_late_at": [first_late_at],
                            "alert": [not was_late], "late_years": [late_years], "newest_year": [newest_year]})


def track_lines(lines: DataFrame) -> DataFrame:
    """Streaming per-asset late-line counts; ``alert`` is true in the batch holding an asset's first late line.

    The tracking function is sent to the Python workers by value, so they need not have this package installed.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    narrow = lines.select("asset_id", col(PERIOD).alias("period"), "delivered_at")
    return narrow.groupBy("asset_id").applyInPandasWithState(
        track_late_lines, outputStructType=LATE_OUTPUT, stateStructType=LATE_STATE, outputMode="update",
        timeoutConf=GroupStateTimeout.NoTimeout)


def streaming_late_lines(spark: SparkSession, folder: str, files_per_trigger: int | None = None,
                         patterns: dict[str, str] | None = None, state_folder: str | None = None) -> DataFrame:
    """Late-line counts per kind and asset after streaming every figure table, in delivery order per batch.

    ``patterns`` maps a kind's name to the pattern of its files; ``state_folder`` keeps the streams resumable.
    """
    changelogs, queries = {}, []
    try:
        # The streams run side by side, so none waits for the busiest asset of another.
        for kind in (HOME, CAR, POOL):
            base = f"{state_folder}/{kind.name}" if state_folder else None
            changelogs[kind.name], checkpoint = _stream_folders(spark, f"{kind.name}_late_stream", base)
            lines = figure_stream(spark, folder, kind, files_per_trigger, (patterns or {}).get(kind.name))
            queries.append(start_changelog(track_lines(lines), changelogs[kind.name], checkpoint))
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
    parts = [latest(spark, changelog, ["asset_id"]).select(F.lit(name).alias("kind"), "asset_id", "line_count", "late_count", "first_late_at")
             for name, changelog in changelogs.items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


_ALERT = "kind string, asset_id long, file_url string, alerted_at timestamp_ntz, late_years array<string>, newest_year string"


def publish_alerts(lines: DataFrame, assets: DataFrame, kind: Kind, root: str, checkpoint: str) -> None:
    """Write an alert for each asset of a stream of ``lines``, once, in the batch of its first late line.

    A batch's alerts appear all at once in ``<root>/batch=<id>``, one line of JSON each. When a batch is repeated after a
    stop, its alerts are the same, and those that are there already stay as they are.
    """
    def publish(batch: DataFrame, batch_id: int) -> None:
        folder = f"{root}/{BATCH}={batch_id}"
        if existing(batch.sparkSession, [folder]):
            return
        named = batch.where("alert").join(assets.select("asset_id", "file_url"), "asset_id", "left").select(
            F.lit(kind.name).alias("kind"), "asset_id", "file_url", F.col("first_late_at").alias("alerted_at"), "late_years",
            "newest_year")
        path = F.concat(F.lit("part-"), F.pmod("asset_id", F.lit(16)), F.lit(".alerts"))
        write_named_files(named.select(path.alias("path"), F.array().cast("array<string>").alias("cells"),
                                       F.to_json(F.struct("*"), {"timestampNTZFormat": _MICROS}).alias("text")), folder)

    register_writer(lines.sparkSession)
    track_lines(lines).writeStream.outputMode("update").foreachBatch(publish).option("checkpointLocation", checkpoint) \
        .trigger(availableNow=True).start().awaitTermination()


def late_line_alerts(spark: SparkSession, folder: str, files_per_trigger: int | None = None,
                     patterns: dict[str, str] | None = None, state_folder: str | None = None) -> DataFrame:
    """Stream every figure table and return the alerts written: which file had a late line first, when, and which periods."""
    base = state_folder or fresh_folder(spark, "late_alerts")
    assets = read_table(spark, folder, "monitor_assets")
    for kind in (HOME, CAR, POOL):
        lines = figure_stream(spark, folder, kind, files_per_trigger, (patterns or {}).get(kind.name))
        publish_alerts(lines, assets, kind, f"{base}/alerts/{kind.name}", f"{base}/checkpoint/{kind.name}")
    written = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "part-*.alerts").text(f"{base}/alerts")
    return written.select(F.from_json("value", _ALERT, {"timestampNTZFormat": _MICROS}).alias("alert")).select("alert.*")


# -- reference SQL -------------------------------------------------------------------------------------------------
# Once every line is processed, each streamed result equals its batch form, stated here in standard SQL.

STREAMING_ASSET_TABLES_SQL = f"SELECT asset_id, section_key, records FROM ({TABLE_SECTIONS_SQL}) WHERE kind = 'home'"
STREAMING_COUNT_BARS_SQL = f"SELECT * EXCLUDE (kind) FROM ({COUNT_BARS_SQL}) WHERE kind = 'car'"
STREAMING_BAND_BARS_SQL = POOL_BAND_BARS_SQL
STREAMING_LATE_LINES_SQL = LATE_LINES_SQL

LATE_LINE_ALERTS_SQL = """
WITH lines AS (
    SELECT 'home' AS kind, asset_id, Year, delivered_at FROM home_loan_figures
    UNION ALL SELECT 'car', asset_id, Year, delivered_at FROM car_loan_figures
    UNION ALL SELECT 'pool', asset_id, year, delivered_at FROM pool_rollover_figures),
judged AS (
    SELECT *, max(Year) OVER (PARTITION BY kind, asset_id ORDER BY delivered_at
                              RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS newest_year
    FROM lines),
late AS (SELECT *, min(delivered_at) OVER (PARTITION BY kind, asset_id) AS alerted_at FROM judged WHERE Year < newest_year)
SELECT l.kind, l.asset_id, any_value(a.file_url) AS file_url, l.alerted_at, list_sort(list(DISTINCT l.Year)) AS late_years,
       max(l.newest_year) AS newest_year
FROM late l LEFT JOIN monitor_assets a ON a.asset_id = l.asset_id
WHERE l.delivered_at = l.alerted_at GROUP BY l.kind, l.asset_id, l.alerted_at
"""
