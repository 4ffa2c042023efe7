"""Run requests: validating them, resolving their inputs and building the reports and copies they ask for.

A run request names its inputs by asset id, in order, with its own start period and output folders. Instead of one
Spark job per request, every request is handled in a few distributed passes:

* the input lists are exploded to one row per (run, position) and joined with the asset catalogue and the kinds;
* the report fragment of an input depends only on its asset and the run's start (and, when runs are replayed as
  they were requested, the request time), so each distinct pair is computed once from one grouped aggregate over the
  figure lines, however many runs ask for it;
* each run's report is its fragments in input order, joined as JSON text; the lines of busy files are put in only when
  the report is read (see :mod:`trendreport.plans.busy_files`).

The line tables are joined only with the small table of distinct (asset, start) pairs, and lines are counted per
(asset, period) before any join where only counts are needed, so a busy asset shuffles a few rows per period.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendreport.functions.kinds import KINDS, PERIOD, Kind
from trendreport.functions.names import col, trim_slashes
from trendreport.operators.periods import after
from trendreport.plans.assets import asset_kinds, catalog
from trendreport.plans.busy_files import PIECES, busy_assets, store_lines, with_reports
from trendreport.plans.period_texts import COUNT, joined_fragments, period_texts, report_frame
from trendreport.plans.report import choose_sections, first_in_period_sql, report_json_sql
from trendreport.sources.outputs import fresh_folder, shared_folder
from trendreport.sources.tables import MonitorTables, load_tables

# Refusal reasons of a run request, in the order they are checked; the first that applies is reported.
REASONS = ("no_start", "no_output_dir", "no_output_url", "no_inputs", "unknown_asset", "json_format", "bad_name",
           "duplicate_name", "unknown_kind")


def _blank(c: Column) -> Column:
    return c.isNull() | (c == F.lit(""))


def resolved_inputs(tables: MonitorTables) -> DataFrame:
    """One row per run and input position: the asset, its dataset name, kind and declared format.

    ``known`` is false for an id that no asset has; ``name_ok`` and ``readable`` are the catalogue's checks.
    """
    listed = tables.runs.select("run_id", F.posexplode("input_ids").alias("pos", "asset_id"))
    names = catalog(tables).select("asset_id", "dataset_name", "file_format", "name_ok", "readable",
                                   F.lit(True).alias("known"))
    kinds = asset_kinds(tables).select("asset_id", "kind")
    return listed.join(names, "asset_id", "left").join(kinds, "asset_id", "left").select(
        "run_id", F.col("pos").cast("int").alias("pos"), "asset_id", "dataset_name", "kind", "file_format",
        F.coalesce("known", F.lit(False)).alias("known"), "name_ok", "readable")


def validation(tables: MonitorTables, inputs: DataFrame | None = None) -> DataFrame:
    """One row per run: ``accepted`` and ``reason``, the first refusal reason in :data:`REASONS` order, or null.

    All checks are per-run aggregates over the resolved inputs, so nothing is written or read from a file first.
    """
    inputs = resolved_inputs(tables) if inputs is None else inputs
    per_run = inputs.groupBy("run_id").agg(
        F.bool_or(~F.col("known")).alias("unknown_asset"),
        F.bool_or(F.col("known") & ~F.col("readable")).alias("json_format"),
        F.bool_or(F.col("known") & ~F.col("name_ok")).alias("bad_name"),
        (F.count(F.lit(1)) > F.count_distinct("dataset_name")).alias("duplicate_name"),
        F.bool_or(F.col("kind").isNull()).alias("unknown_kind"))
    r = tables.runs.join(per_run, "run_id", "left")
    checks = [
        ("no_start", _blank(F.col("start_date"))),
        ("no_output_dir", _blank(F.col("output_dir"))),
        ("no_output_url", _blank(F.col("output_url"))),
        ("no_inputs", F.size("input_ids") == 0),
        ("unknown_asset", F.col("unknown_asset")),
        ("json_format", F.col("json_format")),
        ("bad_name", F.col("bad_name")),
        ("duplicate_name", F.col("duplicate_name")),
        ("unknown_kind", F.col("unknown_kind")),
    ]
    reason = F.lit(None).cast("string")
    for name, failed in reversed(checks):
        reason = F.when(F.coalesce(failed, F.lit(False)), F.lit(name)).otherwise(reason)
    return r.select("run_id", reason.isNull().alias("accepted"), reason.alias("reason"))


def accepted_inputs(tables: MonitorTables, checked: DataFrame | None = None) -> DataFrame:
    """The inputs of accepted runs with the run's settings: one row per run and position.

    Every run-level plan starts from this table and uses it several times, so it is computed once and checkpointed to
    the shared checkpoint folder. ``checked`` is the runs' :func:`validation`, if it was made before.
    """
    inputs = resolved_inputs(tables)
    checked = validation(tables, inputs) if checked is None else checked
    ok = checked.where("accepted").select("run_id")
    settings = tables.runs.select("run_id", "requested_at", "entry", "start_date", "output_dir", "output_url")
    accepted = inputs.join(ok, "run_id").join(settings, "run_id").select(
        "run_id", "pos", "asset_id", "dataset_name", "kind", "file_format", "requested_at", "entry", "start_date",
        "output_dir", "output_url")
    shared_folder(accepted.sparkSession)
    return accepted.checkpoint()


def _kind_fragments(tables: MonitorTables, keys: DataFrame, kind: Kind, as_of: bool) -> DataFrame:
    """Report fragments of one kind, and their number of lines, for distinct (asset, name, start[, requested_at]) keys."""
    by = _fragment_key(as_of)
    lines = tables.file_lines(kind, keep=("asset_id", "delivered_at"))
    joined = lines.join(keys.where(F.col("kind") == kind.name).select(*by), "asset_id")
    keep = after(col(PERIOD), F.col("start_date"))
    if as_of:
        keep = keep & (F.col("delivered_at") <= F.col("requested_at"))
    return joined_fragments(period_texts(joined, kind, keep, by), kind, by)


def _fragment_key(as_of: bool) -> list[str]:
    return ["asset_id", "dataset_name", "start_date"] + (["requested_at"] if as_of else [])


def report_pieces(tables: MonitorTables, inputs: DataFrame, folder: str, as_of: bool = False,
                  max_rows: int | None = None) -> DataFrame:
    """One row per run of ``inputs``: ``run_id``, the ``pieces`` of its report in input order, and ``error``.

    The lines of busy files are written below the new ``folder``, where :func:`trendreport.plans.busy_files.with_reports`
    finds them. See :func:`reports` for the other arguments.
    """
    by = _fragment_key(as_of)
    keys = inputs.select(*by, "kind").distinct()
    if max_rows is None:
        busy = busy_assets(tables).join(inputs.select("asset_id"), "asset_id", "left_semi").checkpoint()
        store_lines(tables, busy, folder)
        keys = keys.join(F.broadcast(busy), "asset_id", "left_anti")
    fragments = None
    for kind in KINDS:
        part = _kind_fragments(tables, keys, kind, as_of)
        fragments = part if fragments is None else fragments.unionByName(part)
    frame = F.lit(None)
    for kind in KINDS:
        frame = F.when(F.col("kind") == kind.name, report_frame(kind, F.col("dataset_name"))).otherwise(frame)
    until = F.col("requested_at") if as_of else F.lit(None).cast("timestamp_ntz")
    piece = F.struct("pos", "fragment", "asset_id", "kind", "start_date", until.alias("until"), F.lit(folder).alias("lines"),
                     F.when(F.col("fragment").isNull(), frame).alias("frame"))
    over = F.lit(False) if max_rows is None else F.col(COUNT) > max_rows
    error = F.when(over, F.format_string(f"asset_id %d has %d lines, over the limit of {max_rows}", "asset_id", COUNT))
    placed = inputs.select("run_id", "pos", "kind", *by).join(fragments, by, "left")
    errors = F.nullif(F.array_join(F.array_sort(F.collect_set(error)), "; "), F.lit(""))
    runs = placed.groupBy("run_id").agg(F.sort_array(F.collect_list(piece)).alias(PIECES), errors.alias("error"))
    return runs.select("run_id", F.when(F.col("error").isNull(), F.col(PIECES)).alias(PIECES), "error")


def reports(tables: MonitorTables, inputs: DataFrame, as_of: bool = False, max_rows: int | None = None) -> DataFrame:
    """One row per run of ``inputs`` (accepted inputs): ``run_id``, ``error``, and its consolidated JSON ``report``.

    A report holds every kept line of its inputs. With ``max_rows``, a run with an asset of more kept lines has no report:
    ``error`` names every such asset. With ``as_of`` each input only sees lines delivered at or before its run's request time.
    """
    spark = inputs.sparkSession
    folder = fresh_folder(spark, "run_reports")
    report_pieces(tables, inputs, f"{folder}/lines", as_of, max_rows).write.parquet(f"{folder}/runs")
    return with_reports(spark.read.parquet(f"{folder}/runs"))


def kept_counts(tables: MonitorTables, keys: DataFrame) -> DataFrame:
    """For distinct (asset, start) keys: ``row_count``, the asset's lines with a period strictly after the start.

    Lines are first counted per (asset, period), so the join moves a few rows per period, not every line.
    """
    parts = []
    for kind in KINDS:
        lines = tables.file_lines(kind)
        per_period = lines.groupBy("asset_id", col(PERIOD).alias("_period")).agg(F.count(F.lit(1)).alias("_n"))
        wanted = keys.where(F.col("kind") == kind.name).select("asset_id", "start_date")
        joined = per_period.join(wanted, "asset_id")
        parts.append(joined.groupBy("asset_id", "start_date").agg(
            F.coalesce(F.sum(F.when(after(F.col("_period"), F.col("start_date")), F.col("_n"))), F.lit(0))
            .cast("bigint").alias("row_count")))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def copy_folder(output_dir: Column, dataset_name: Column) -> Column:
    """The folder an input's CSV copy replaces: the output folder without trailing ``/``, then the name."""
    return F.concat(trim_slashes(output_dir), F.lit("/"), dataset_name)


def csv_copies(tables: MonitorTables, inputs: DataFrame | None = None) -> DataFrame:
    """Per accepted run and input: the copy's folder and how many lines it holds (header-only copies count 0)."""
    inputs = accepted_inputs(tables) if inputs is None else inputs
    counts = kept_counts(tables, inputs.select("asset_id", "kind", "start_date").distinct())
    return inputs.join(counts, ["asset_id", "start_date"]).select(
        "run_id", "pos", copy_folder(F.col("output_dir"), F.col("dataset_name")).alias("folder"), "row_count")


def _last(order: list[str], fields: list[str]) -> Column:
    """The fields of the latest row by ``order``, as a struct (one max per group, aggregated map-side)."""
    return F.max(F.struct(*[F.col(c) for c in order + fields]))


def last_copies(inputs: DataFrame) -> DataFrame:
    """Per copy folder, the input that wrote it last once all runs ran in request order, and how many wrote it."""
    fields = ["pos", "asset_id", "kind", "start_date"]
    per_folder = inputs.groupBy(trim_slashes(F.col("output_dir")).alias("output_dir"), "dataset_name").agg(
        F.count(F.lit(1)).alias("write_count"), _last(["requested_at", "run_id"], fields).alias("_last"))
    return per_folder.select("output_dir", "dataset_name", "write_count", *[F.col("_last")[c].alias(c) for c in ("run_id", *fields)])


def csv_final_state(tables: MonitorTables, inputs: DataFrame | None = None) -> DataFrame:
    """Which run's copy each output folder holds once all accepted runs ran in request order."""
    last = last_copies(accepted_inputs(tables) if inputs is None else inputs)
    counts = kept_counts(tables, last.select("asset_id", "kind", "start_date").distinct())
    return last.join(counts, ["asset_id", "start_date"]).select(
        "output_dir", "dataset_name", "write_count", "run_id", "asset_id", "row_count")


def section_count(kind: Column) -> Column:
    """Top-level report keys an input of this kind contributes."""
    expr = F.lit(None).cast("int")
    for k in KINDS:
        expr = F.when(kind == k.name, F.lit(len(choose_sections(k.labels)))).otherwise(expr)
    return expr


def report_final_state(tables: MonitorTables, inputs: DataFrame | None = None) -> DataFrame:
    """Which run's report each report folder holds once all accepted runs ran in request order."""
    inputs = accepted_inputs(tables) if inputs is None else inputs
    per_run = inputs.groupBy("run_id", "requested_at", "output_url").agg(
        F.sum(section_count(F.col("kind"))).cast("int").alias("section_count"))
    last = per_run.groupBy("output_url").agg(_last(["requested_at", "run_id"], ["section_count"]).alias("_last"))
    return last.select("output_url", F.col("_last")["run_id"].alias("run_id"),
                       F.col("_last")["section_count"].alias("section_count"))


def stale_reports(tables: MonitorTables) -> DataFrame:
    """For each report folder's final report: lines delivered after its run that it would now include."""
    inputs = accepted_inputs(tables)
    final = report_final_state(tables, inputs).select("output_url", "run_id")
    final_inputs = inputs.join(final.select("run_id"), "run_id").select(
        "output_url", "asset_id", "kind", "requested_at", "start_date")
    parts = []
    for kind in KINDS:
        lines = tables.file_lines(kind, keep=("asset_id", "delivered_at")).select(
            "asset_id", col(PERIOD).alias("_period"), "delivered_at")
        wanted = final_inputs.where(F.col("kind") == kind.name)
        fresh = lines.join(wanted, "asset_id").where(
            (F.col("delivered_at") > F.col("requested_at")) & after(F.col("_period"), F.col("start_date")))
        parts.append(fresh.select("output_url", "delivered_at"))
    fresh = parts[0].unionByName(parts[1]).unionByName(parts[2]).groupBy("output_url").agg(
        F.count(F.lit(1)).alias("_fresh"), F.max("delivered_at").alias("last_delivered_at"))
    joined = final.join(fresh, "output_url", "left")
    fresh_lines = F.coalesce(F.col("_fresh"), F.lit(0)).cast("bigint")
    return joined.select("output_url", "run_id", (fresh_lines > 0).alias("stale"),
                         fresh_lines.alias("fresh_lines"), "last_delivered_at")


def section_keys(inputs: DataFrame) -> DataFrame:
    """Per run: the keys of its consolidated report, in input order and then section order."""
    keys = F.lit(None).cast("array<string>")
    for k in KINDS:
        suffixes = [spec.suffix for spec in choose_sections(k.labels)]
        keys = F.when(F.col("kind") == k.name,
                      F.array(*[F.concat(F.col("dataset_name"), F.lit(s)) for s in suffixes])).otherwise(keys)
    ordered = F.sort_array(F.collect_list(F.struct(F.col("pos"), keys.alias("keys"))))
    return inputs.groupBy("run_id").agg(ordered.alias("_k")).select(
        "run_id", F.flatten(F.transform("_k", lambda k: k["keys"])).alias("section_keys"))


# -- queries over a folder of tables -------------------------------------------------------------------------------

def run_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """Each run's inputs in order: asset, dataset name, kind and declared format."""
    return resolved_inputs(load_tables(spark, folder)).select(
        "run_id", "pos", "asset_id", "dataset_name", "kind", "file_format")


def run_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Every run request with whether it is accepted and the first reason it is refused."""
    return validation(load_tables(spark, folder))


def consolidate_report(spark: SparkSession, folder: str) -> DataFrame:
    """The ordered section keys of each accepted run's consolidated report."""
    return section_keys(accepted_inputs(load_tables(spark, folder)))


def run_reports_as_requested(spark: SparkSession, folder: str) -> DataFrame:
    """Each accepted run's report from the lines delivered by its request time."""
    t = load_tables(spark, folder)
    return reports(t, accepted_inputs(t), as_of=True).drop("error")


def run_report_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """The lines each accepted run's report will hold over all its inputs, counted before any report is built."""
    copies = csv_copies(load_tables(spark, folder))
    return copies.groupBy("run_id").agg(F.sum("row_count").alias("report_lines"))


def csv_copy_final_state(spark: SparkSession, folder: str) -> DataFrame:
    """The run whose copy each output folder holds after all accepted runs, and its line count."""
    return csv_final_state(load_tables(spark, folder))


def report_folders_final_state(spark: SparkSession, folder: str) -> DataFrame:
    """The run whose report each report folder holds after all accepted runs, and its section count."""
    return report_final_state(load_tables(spark, folder))


def stale_report_folders(spark: SparkSession, folder: str) -> DataFrame:
    """Whether lines delivered after each final report's run would change it, and how many."""
    return stale_reports(load_tables(spark, folder))



# -- reference SQL -------------------------------------------------------------------------------------------------
# Standard SQL over the same tables, registered as views under their table names. Text compares in code-point order.

RESOLVED_INPUTS_SQL = """
WITH listed AS (
    SELECT run_id, pos::INTEGER AS pos, input_ids[pos + 1] AS asset_id
    FROM (SELECT run_id, input_ids, unnest(range(len(input_ids))) AS pos FROM monitor_runs)),
kinds AS (
    SELECT asset_id, CASE WHEN count(*) = 1 THEN min(kind) END AS kind
    FROM (SELECT DISTINCT asset_id, 'home' AS kind FROM home_loan_figures
          UNION ALL SELECT DISTINCT asset_id, 'car' FROM car_loan_figures
          UNION ALL SELECT DISTINCT asset_id, 'pool' FROM pool_rollover_figures)
    GROUP BY asset_id)
SELECT l.run_id, l.pos, l.asset_id,
       regexp_extract(regexp_replace(a.file_url, '/+$', ''), '[^/]*$') AS dataset_name, k.kind, a.file_format,
       a.asset_id IS NOT NULL AS known
FROM listed l LEFT JOIN monitor_assets a ON a.asset_id = l.asset_id LEFT JOIN kinds k ON k.asset_id = l.asset_id
"""

RUN_INPUTS_SQL = f"SELECT run_id, pos, asset_id, dataset_name, kind, file_format FROM ({RESOLVED_INPUTS_SQL})"

RUN_VALIDATION_SQL = f"""
WITH inputs AS ({RESOLVED_INPUTS_SQL}),
per_run AS (
    SELECT run_id, bool_or(NOT known) AS unknown_asset, bool_or(file_format = 'JSON') AS json_format,
           bool_or(dataset_name IN ('', '.', '..')) AS bad_name,
           count(*) > count(DISTINCT dataset_name) AS duplicate_name, bool_or(kind IS NULL) AS unknown_kind
    FROM inputs GROUP BY run_id),
reasons AS (
    SELECT r.run_id,
           CASE WHEN r.start_date IS NULL OR r.start_date = '' THEN 'no_start'
                WHEN r.output_dir IS NULL OR r.output_dir = '' THEN 'no_output_dir'
                WHEN r.output_url IS NULL OR r.output_url = '' THEN 'no_output_url'
                WHEN len(r.input_ids) = 0 THEN 'no_inputs'
                WHEN p.unknown_asset THEN 'unknown_asset'
                WHEN p.json_format THEN 'json_format'
                WHEN p.bad_name THEN 'bad_name'
                WHEN p.duplicate_name THEN 'duplicate_name'
                WHEN p.unknown_kind THEN 'unknown_kind' END AS reason
    FROM monitor_runs r LEFT JOIN per_run p ON p.run_id = r.run_id)
SELECT run_id, reason IS NULL AS accepted, reason FROM reasons
"""

ACCEPTED_INPUTS_SQL = f"""
SELECT i.*, r.requested_at, r.entry, r.start_date, r.output_dir, r.output_url
FROM ({RESOLVED_INPUTS_SQL}) i JOIN ({RUN_VALIDATION_SQL}) v ON v.run_id = i.run_id AND v.accepted
JOIN monitor_runs r ON r.run_id = i.run_id
"""

CONSOLIDATE_REPORT_SQL = f"""
SELECT run_id, flatten(list(CASE kind
    WHEN 'home' THEN [dataset_name, dataset_name || '_bar_graph', dataset_name || '_count_x_year']
    WHEN 'car' THEN [dataset_name, dataset_name || '_count_x_year']
    ELSE [dataset_name, dataset_name || '_line', dataset_name || '_vertical_bar'] END ORDER BY pos)) AS section_keys
FROM ({ACCEPTED_INPUTS_SQL}) GROUP BY run_id
"""

ALL_PERIODS_SQL = """
SELECT asset_id, Year FROM home_loan_figures UNION ALL SELECT asset_id, Year FROM car_loan_figures
UNION ALL SELECT asset_id, year FROM pool_rollover_figures
"""

RUN_CSV_COPIES_SQL = f"""
SELECT i.run_id, i.pos, regexp_replace(i.output_dir, '/+$', '') || '/' || i.dataset_name AS folder,
       count(*) FILTER (WHERE l.Year > i.start_date) AS row_count
FROM ({ACCEPTED_INPUTS_SQL}) i LEFT JOIN ({ALL_PERIODS_SQL}) l ON l.asset_id = i.asset_id
GROUP BY i.run_id, i.pos, folder
"""

RUN_REPORT_SIZES_SQL = f"""
SELECT run_id, sum(row_count)::BIGINT AS report_lines FROM ({RUN_CSV_COPIES_SQL}) GROUP BY run_id
"""

CSV_COPY_FINAL_STATE_SQL = f"""
WITH w AS (
    SELECT regexp_replace(output_dir, '/+$', '') AS output_dir, dataset_name, run_id, asset_id, start_date,
           count(*) OVER (PARTITION BY regexp_replace(output_dir, '/+$', ''), dataset_name) AS write_count,
           row_number() OVER (PARTITION BY regexp_replace(output_dir, '/+$', ''), dataset_name
                              ORDER BY requested_at DESC, run_id DESC) AS rn
    FROM ({ACCEPTED_INPUTS_SQL}))
SELECT w.output_dir, w.dataset_name, w.write_count, w.run_id, w.asset_id,
       count(*) FILTER (WHERE l.Year > w.start_date) AS row_count
FROM w LEFT JOIN ({ALL_PERIODS_SQL}) l ON l.asset_id = w.asset_id
WHERE w.rn = 1 GROUP BY ALL
"""

FINAL_REPORT_RUNS_SQL = f"""
SELECT output_url, run_id, section_count, requested_at, start_date FROM (
    SELECT output_url, run_id, requested_at, start_date,
           sum(CASE kind WHEN 'car' THEN 2 ELSE 3 END)::INTEGER AS section_count,
           row_number() OVER (PARTITION BY output_url ORDER BY requested_at DESC, run_id DESC) AS rn
    FROM ({ACCEPTED_INPUTS_SQL}) GROUP BY output_url, run_id, requested_at, start_date)
WHERE rn = 1
"""

REPORT_FINAL_STATE_SQL = f"SELECT output_url, run_id, section_count FROM ({FINAL_REPORT_RUNS_SQL})"

STALE_REPORTS_SQL = f"""
WITH lines AS (
    SELECT asset_id, Year, delivered_at FROM home_loan_figures
    UNION ALL SELECT asset_id, Year, delivered_at FROM car_loan_figures
    UNION ALL SELECT asset_id, year, delivered_at FROM pool_rollover_figures),
fresh AS (
    SELECT f.output_url, l.delivered_at
    FROM ({FINAL_REPORT_RUNS_SQL}) f JOIN ({ACCEPTED_INPUTS_SQL}) i ON i.run_id = f.run_id
    JOIN lines l ON l.asset_id = i.asset_id AND l.delivered_at > f.requested_at AND l.Year > f.start_date)
SELECT f.output_url, f.run_id, count(x.delivered_at) > 0 AS stale, count(x.delivered_at) AS fresh_lines,
       max(x.delivered_at) AS last_delivered_at
FROM ({FINAL_REPORT_RUNS_SQL}) f LEFT JOIN fresh x ON x.output_url = f.output_url GROUP BY f.output_url, f.run_id
"""


def _run_reports_sql(as_of: bool, where: str = "true") -> str:
    cutoff = " AND f.delivered_at <= i.requested_at" if as_of else ""
    fragments = []
    for kind, table, period in (("home", "home_loan_figures", "Year"), ("car", "car_loan_figures", "Year"),
                                ("pool", "pool_rollover_figures", "year")):
        fragments.append(f"""
SELECT run_id, pos, {report_json_sql(kind)}::VARCHAR AS fragment
FROM (SELECT *, {first_in_period_sql(kind, 'run_id, pos, keep')} AS first_in_period
      FROM (SELECT i.run_id, i.pos, i.dataset_name AS N, f.*,
                   coalesce(f.{period} > i.start_date{cutoff}, false) AS keep
            FROM inputs i JOIN {table} f ON f.asset_id = i.asset_id WHERE i.kind = '{kind}'))
GROUP BY run_id, pos, N""")
    return f"""
WITH inputs AS ({ACCEPTED_INPUTS_SQL} WHERE {where})
SELECT run_id, '{{' || string_agg(substr(fragment, 2, length(fragment) - 2), ',' ORDER BY pos) || '}}' AS report
FROM ({' UNION ALL '.join(fragments)}) GROUP BY run_id
"""


MONITOR_SCORE_SQL = _run_reports_sql(as_of=False)
MONITOR_METRICS_ENTRY_SQL = _run_reports_sql(as_of=False, where="r.entry = 'metrics'")
RUN_REPORTS_AS_REQUESTED_SQL = _run_reports_sql(as_of=True)
