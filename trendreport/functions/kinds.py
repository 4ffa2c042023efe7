"""The three kinds of monitored file and how their stored tables map to file columns.

A monitored file is a headered CSV of yearly figures. Its kind decides which report sections it gets, and the kind
of a registered asset is given by the figure table that holds its lines. Each figure table stores the file's cells
under table-safe column names; ``labels`` are the file's own header names, which reports and CSV copies show.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from trendreport.functions.names import col

# The period column of every monitored file.
PERIOD = "Year"

# Header names of the five rollover bands of an address-pool file, in band order. The first band name ends in
# a space before "<=", exactly as the files spell it.
BAND_LABELS = (
    "Rollover Current Year <=5%",
    "Rollover Current Year <=10%",
    "Rollover Current Year <=15%",
    "Rollover Current Year <=25%",
    "Rollover Current Year >25%",
)

# Stored column names of the same five bands in the pool figure table, in band order.
BAND_COLUMNS = ("rollover_le5pct", "rollover_le10pct", "rollover_le15pct", "rollover_le25pct", "rollover_gt25pct")


@dataclass(frozen=True)
class Kind:
    """One kind of monitored file: its figure table, stored cell columns and file header labels."""

    name: str
    table: str
    columns: tuple[str, ...]
    labels: tuple[str, ...]

    @property
    def period_column(self) -> str:
        return self.columns[0]

    def as_file(self, df: DataFrame, keep: tuple[str, ...] = ("asset_id",)) -> DataFrame:
        """The stored table with its cells renamed to the file's header labels, plus the ``keep`` columns."""
        cells = [col(c).alias(label) for c, label in zip(self.columns, self.labels)]
        return df.select(*[col(k) for k in keep], *cells)


HOME = Kind("home", "home_loan_figures", ("Year", "Count", "Max", "Min", "Note"),
            ("Year", "Count", "Max", "Min", "Note"))
CAR = Kind("car", "car_loan_figures", ("Year", "Count", "Note"), ("Year", "Count", "Note"))
POOL = Kind("pool", "pool_rollover_figures", ("year",) + BAND_COLUMNS, (PERIOD,) + BAND_LABELS)

KINDS = (HOME, CAR, POOL)
KIND_BY_NAME = {k.name: k for k in KINDS}
