"""What would be lost if runs replaced their output folders: input files and other outputs that lie inside them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendreport.functions.names import trim_slashes
from trendreport.plans.runs import ACCEPTED_INPUTS_SQL, accepted_inputs, copy_folder
from trendreport.sources.tables import load_tables


def _up_to(path: Column) -> Column:
    """The path itself and every folder above it, so that "lies inside" becomes an equality to join on."""
    parts = F.split(path, "/")
    return F.transform(parts, lambda _, i: F.array_join(F.slice(parts, 1, i + 1), "/"))


def overwrite_safety(spark: SparkSession, folder: str) -> DataFrame:
    """Per accepted run, the registered files and the output folders inside the folders that it replaces.

    A report folder that is also one of the run's own copy folders is lost as well. Paths are compared as text, without
    trailing ``/``. What a folder holds is found once, however many runs write to it.
    """
    tables = load_tables(spark, folder)
    inputs = accepted_inputs(tables)
    report = trim_slashes(F.col("output_url"))
    copies = inputs.select("run_id", copy_folder(F.col("output_dir"), F.col("dataset_name")).alias("folder"), report.alias("report"))
    written = copies.select("run_id", "folder").union(copies.select("run_id", "report")).distinct()
    folders = written.select("folder").distinct()

    files = tables.assets.select(trim_slashes(F.col("file_url")).alias("path")).distinct()
    inside = files.select(F.lit("input").alias("what"), "path", F.explode(_up_to(F.col("path"))).alias("folder")).union(
        folders.select(F.lit("output"), F.col("folder").alias("path"), F.explode(_up_to(F.col("folder"))).alias("f"))
        .where("f <> path"))
    lost = written.join(inside.join(folders, "folder", "left_semi"), "folder").select("run_id", "what", "path").union(
        copies.where("folder = report").select("run_id", F.lit("output"), "report"))
    paths = lambda what: F.array_sort(F.collect_set(F.when(F.col("what") == what, F.col("path"))))
    of_run = lost.groupBy("run_id").agg(paths("input").alias("lost_inputs"), paths("output").alias("lost_outputs"))
    none = F.array().cast("array<string>")
    return inputs.select("run_id").distinct().join(of_run, "run_id", "left").select(
        "run_id", F.col("lost_inputs").isNull().alias("safe"), F.coalesce("lost_inputs", none).alias("lost_inputs"),
        F.coalesce("lost_outputs", none).alias("lost_outputs"))


# Standard SQL over the same tables, registered as views under their table names.
OVERWRITE_SAFETY_SQL = f"""
WITH copies AS (
    SELECT run_id, regexp_replace(output_dir, '/+$', '') || '/' || dataset_name AS folder,
           regexp_replace(output_url, '/+$', '') AS report FROM ({ACCEPTED_INPUTS_SQL})),
written AS (SELECT run_id, folder FROM copies UNION SELECT run_id, report FROM copies),
folders AS (SELECT DISTINCT folder FROM written),
files AS (SELECT DISTINCT regexp_replace(file_url, '/+$', '') AS path FROM monitor_assets),
inside AS (
    SELECT 'input' AS what, path, folder FROM files JOIN folders ON path = folder OR starts_with(path, folder || '/')
    UNION ALL SELECT 'output', a.folder, b.folder FROM folders a JOIN folders b ON starts_with(a.folder, b.folder || '/')),
lost AS (SELECT run_id, what, path FROM written JOIN inside USING (folder)
         UNION SELECT run_id, 'output', report FROM copies WHERE folder = report)
SELECT run_id, count(what) = 0 AS safe,
       coalesce(list(path ORDER BY path) FILTER (WHERE what = 'input'), []) AS lost_inputs,
       coalesce(list(path ORDER BY path) FILTER (WHERE what = 'output'), []) AS lost_outputs
FROM (SELECT DISTINCT run_id FROM copies) LEFT JOIN lost USING (run_id) GROUP BY run_id
"""
