"""Which cells count as numbers; every cell here is made up for the test."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from trendreport.plans.numbers import number

CELLS = {"$750,000.00": "750000", "007": "7", "12%": "12", " -1,204.5 ": "-1204.5", "-$5": "-5", "0": "0",
         "999999999999999999.999999": "999999999999999999.999999", "n/a": None, "-": None, "1,2": None, "1,2345": None,
         "1234,567": None, "1.": None, ".5": None, "1\n": None, "\t1": None, "1234567890123456789": None, "": None,
         "٣": None, "5 %": None, "$-5": None}


def test_cells_are_numbers_only_in_the_written_forms(spark):
    rows = spark.createDataFrame([(c,) for c in [*CELLS, None]], "cell string").select("cell", number(F.col("cell")).alias("n"))
    want = {cell: value and Decimal(value) for cell, value in CELLS.items()} | {None: None}
    assert {r.cell: r.n for r in rows.collect()} == want
