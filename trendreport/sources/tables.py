"""Loading the monitoring tables: registered assets, figure lines per kind and run requests.

Every table is a lazy Parquet scan; filters and projections written later reach the scan as pushed filters and a
pruned read schema.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from trendreport.functions.kinds import CAR, HOME, KINDS, POOL, Kind


@dataclass
class MonitorTables:
    """The registered assets, the three figure tables and the run requests."""

    assets: DataFrame
    home: DataFrame
    car: DataFrame
    pool: DataFrame
    runs: DataFrame

    def figures(self, kind: Kind) -> DataFrame:
        return {HOME.name: self.home, CAR.name: self.car, POOL.name: self.pool}[kind.name]

    def file_lines(self, kind: Kind, keep: tuple[str, ...] = ("asset_id",)) -> DataFrame:
        """A figure table with its cells under the file's header names."""
        return kind.as_file(self.figures(kind), keep)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stream_table(spark: SparkSession, folder: str, name: str, files_per_trigger: int | None = None,
                 pattern: str | None = None) -> DataFrame:
    """A table as a stream, whether it is one file or a folder of part files; files added to it later follow.

    ``pattern`` selects other files of ``folder`` instead.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{name}.parquet")
    system = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if pattern is None and system.getFileStatus(path).isDirectory():
        folder, pattern = path.toString(), "*"
    pattern = pattern or path.getName()
    schema = spark.read.option("pathGlobFilter", pattern).parquet(folder).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def load_tables(spark: SparkSession, folder: str) -> MonitorTables:
    """Scan the monitoring tables stored as ``<folder>/<table>.parquet``."""
    return MonitorTables(
        assets=read_table(spark, folder, "monitor_assets"),
        home=read_table(spark, folder, HOME.table),
        car=read_table(spark, folder, CAR.table),
        pool=read_table(spark, folder, POOL.table),
        runs=read_table(spark, folder, "monitor_runs"),
    )


__all__ = ["KINDS", "MonitorTables", "load_tables", "read_table", "stream_table"]
