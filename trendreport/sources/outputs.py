"""Folders for outputs, and reading back the copies and reports that :mod:`trendreport.sources.named_files` writes.

Every data file is called ``part-<key>`` with the key of what it holds: an asset, or a run and the place of its input. So
files are told apart by their names, whatever folders they are in, and one scan reads the files of all folders. A
line's place in its file is rebuilt from the file's split offsets (``_metadata.file_block_start``) and the line's position
inside its split, so no task ever has to hold a whole file.
"""

from __future__ import annotations

import io
import tempfile
import time
import uuid
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from trendreport.functions.names import col

CHECKPOINT_CONF = "spark.checkpoint.dir"
VERSION = "version"


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; in local mode a fresh local folder is set when none is configured."""
    folder = spark.sparkContext.getCheckpointDir() or spark.conf.get(CHECKPOINT_CONF, None)
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder every executor can reach")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="trendreport-"))
        folder = spark.sparkContext.getCheckpointDir()
    return folder.rstrip("/")


def version_folder(root: str) -> str:
    """A new version folder under ``root``; names sort by creation time, so the newest version sorts last."""
    return f"{root.rstrip('/')}/{VERSION}={time.time_ns():020}-{uuid.uuid4().hex[:12]}"


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared folder for one run of one job."""
    return f"{shared_folder(spark)}/{purpose}/{uuid.uuid4().hex}"


def _key(path: Column) -> Column:
    """The key in a data file's name."""
    return F.regexp_extract(path, r"part-([^/]*)\.[a-z]+$", 1)


def _files(spark: SparkSession, suffix: str):
    return spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", f"part-*.{suffix}")


def read_copies(spark: SparkSession, root: str, cells: Sequence[str]) -> DataFrame:
    """All CSV copies below ``root`` as rows: ``key``, ``pos`` (0-based line of its file) and the cells.

    Cells are read as text with Spark's CSV defaults: spaces around a cell are dropped and an empty cell reads as null.
    """
    schema = StructType([StructField(c, StringType(), True) for c in cells])
    raw = _files(spark, "csv").schema(schema).option("header", "true").option("multiLine", "true").csv(root)
    located = raw.select("*", F.col("_metadata.file_path").alias("_file"),
                         F.col("_metadata.file_block_start").alias("_block"),
                         F.monotonically_increasing_id().alias("_seq"))
    within = Window.partitionBy("_file", "_block").orderBy("_seq")
    numbered = located.withColumn("_in_block", F.row_number().over(within) - 1)
    blocks = numbered.groupBy("_file", "_block").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select("_file", "_block", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return numbered.join(offsets, ["_file", "_block"]).select(
        _key(F.col("_file")).alias("key"), (F.col("_offset") + F.col("_in_block")).cast("int").alias("pos"), *[col(c) for c in cells])


def read_first_lines(files: DataFrame, root: str) -> DataFrame:
    """``files(path, ...)`` with the ``header`` of each file below ``root``, its first line, and whether ``more`` follows.

    Only the beginning of each file is read.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, folder = FileSystem.from_uri(root)
        for batch in batches:
            headers, more = [], []
            for path in batch["path"].to_pylist():
                with system.open_input_file(f"{folder}/{path}") as file, io.BufferedReader(file) as lines:
                    headers.append(lines.readline().decode().rstrip("\r\n"))
                    more.append(bool(lines.read(1)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(headers, pa.string()), pa.array(more, pa.bool_())],
                                             names=[*batch.schema.names, "header", "more"])

    schema = StructType([*files.schema.fields, StructField("header", StringType()), StructField("more", BooleanType())])
    tasks = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return files.repartition(tasks, "path").mapInArrow(read, schema)


def read_reports(spark: SparkSession, root: str) -> DataFrame:
    """Per report below ``root``: ``key``, ``line`` (its single line) and ``file_count`` (its data files)."""
    raw = _files(spark, "json").text(root).select("value", F.col("_metadata.file_path").alias("file"))
    return raw.groupBy(_key(F.col("file")).alias("key")).agg(
        F.max("value").alias("line"), F.count_distinct("file").cast("int").alias("file_count"))


def current_reports(spark: SparkSession, root: str) -> DataFrame:
    """Per key, ``line``: the report in the newest version folder under ``root`` that holds the key, and that ``version``.

    One aggregate over all versions; no version is removed or rewritten.
    """
    raw = _files(spark, "json").text(root).select("value", F.col("_metadata.file_path").alias("file"))
    version = F.regexp_extract("file", f"/{VERSION}=([^/]*)/", 1)
    return raw.select(_key(F.col("file")).alias("key"), "value", version.alias(VERSION)).groupBy("key").agg(
        F.max_by("value", VERSION).alias("line"), F.max(VERSION).alias(VERSION))
