"""The monitoring job for one run request: CSV files in, CSV copies and one consolidated JSON report out.

Per input: scan the headered CSV as text, keep the lines whose period comes after the start, order them by period
and the other columns, and build the sections its columns call for. All inputs' sections go side by side, in input
order, into one JSON report. Each filtered table is also written as a CSV copy to ``<output_dir>/<dataset name>``.

Everything that can be checked is checked before the first write: the start and output settings, every input's
format, name and columns, output paths that would overwrite an input or each other, and output folders that
already exist (outputs are only ever added, never replaced). Section sizes are checked
while the report is computed, and the report is written first, so an over-size input also leaves nothing behind.
The caller owns the Spark session; the job never stops it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendreport.functions.rows import DEFAULT_MAX_ROWS, ROWS, collect_rows
from trendreport.operators.periods import period_filter, resolve_start
from trendreport.plans.report import choose_sections, report_fragment, wrap_report
from trendreport.sources.files import csv_sink, existing, json_sink, named_inputs

OUTPUT_DIR_CONF = "spark.outputDir"


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    if output_dir is None:
        output_dir = spark.conf.get(OUTPUT_DIR_CONF, None) or spark.sparkContext.getConf().get(OUTPUT_DIR_CONF, None)
    if not output_dir:
        raise ValueError(f"no output folder: pass output_dir= or set {OUTPUT_DIR_CONF}")
    return output_dir.rstrip("/")


def _inside(path: str, folder: str) -> bool:
    path, folder = path.rstrip("/"), folder.rstrip("/")
    return path == folder or path.startswith(folder + "/")


def _check_paths(inputs: Sequence[Mapping[str, str]], copies: Sequence[str], report_folder: str) -> None:
    """Refuse outputs that an overwrite would destroy: an input or another output inside a written folder."""
    written = list(copies) + [report_folder]
    for i, target in enumerate(written):
        for d in inputs:
            if _inside(d["fileUrl"], target):
                raise ValueError(f"writing {target!r} would overwrite the input {d['fileUrl']!r}")
        for j, other in enumerate(written):
            if i != j and _inside(other, target):
                raise ValueError(f"writing {target!r} would overwrite the output {other!r}")


def build_report(tables: Mapping[str, DataFrame], start: str, max_rows: int | None = DEFAULT_MAX_ROWS) -> DataFrame:
    """One row, one column ``report``: the consolidated JSON report of the filtered tables, keys in input order.

    Each input contributes one aggregate (its sorted ``rows``) and one text fragment; the fragments are unioned
    with their input position and joined in order, so the report plan scans each input once.
    """
    fragments = None
    for position, (name, df) in enumerate(tables.items()):
        labels = df.columns
        specs = choose_sections(labels)
        kept = period_filter(df, start)
        rows = collect_rows(kept, labels, max_rows=max_rows, name=name)
        piece = rows.select(F.lit(position).alias("position"),
                            report_fragment(F.col(ROWS), labels, F.lit(name), specs).alias("fragment"))
        fragments = piece if fragments is None else fragments.unionByName(piece)
    ordered = F.sort_array(F.collect_list(F.struct("position", "fragment")))
    return fragments.groupBy().agg(ordered.alias("pieces")) \
        .select(wrap_report(F.transform("pieces", lambda p: p["fragment"])).alias("report"))


def monitor_job(spark: SparkSession, inputs: Sequence[Mapping[str, str]], outputs: Sequence[Mapping[str, str]],
                start: str | None = None, output_dir: str | None = None,
                max_rows: int | None = DEFAULT_MAX_ROWS, single_file: bool = True) -> DataFrame:
    """Run the whole job for one request and return the report that was written (one row, column ``report``)."""
    start = resolve_start(spark, start)
    output_dir = resolve_output_dir(spark, output_dir)
    if not outputs or not outputs[0].get("fileUrl"):
        raise ValueError("no output for the report")
    report_folder = outputs[0]["fileUrl"]
    tables = named_inputs(spark, inputs)
    for df in tables.values():
        choose_sections(df.columns)
    copies = {name: f"{output_dir}/{name}" for name in tables}
    _check_paths(inputs, list(copies.values()), report_folder)
    taken = existing(spark, [report_folder, *copies.values()])
    if taken:
        raise ValueError(f"output folders already exist and are never replaced: {taken}")

    report = build_report(tables, start, max_rows)
    json_sink(report, report_folder)
    for name, df in tables.items():
        csv_sink(period_filter(df, start), copies[name], df.columns, single_file=single_file)
    return spark.read.text(report_folder).withColumnRenamed("value", "report")


def score(spark: SparkSession, external_inputs: Sequence[Mapping[str, str]],
          external_outputs: Sequence[Mapping[str, str]], external_model_assets: Sequence | None = None,
          **options) -> DataFrame:
    """The score entry point: the whole job. ``external_model_assets`` is accepted and not used."""
    return monitor_job(spark, external_inputs, external_outputs, **options)


def metrics(spark: SparkSession, external_inputs: Sequence[Mapping[str, str]],
            external_outputs: Sequence[Mapping[str, str]], external_model_assets: Sequence | None = None,
            **options) -> DataFrame:
    """The metrics entry point: the same job as :func:`score`, with the same arguments and results."""
    return score(spark, external_inputs, external_outputs, external_model_assets, **options)
