"""Exact duplicates found by merging sorted runs of digests over a tree.

Every input partition starts with one run: its texts' digests, each with the smallest id and the number of rows that
have it. In each round, groups of ``fan_in`` runs exchange slices of the digest range, so that after the last round
each run holds one slice of it from every partition. Whatever meets in a run is merged at once: equal digests become
one entry. So a text that a third of all rows share never has more than ``fan_in`` entries in one place.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ENTRY = "run int, digest binary, length int, keep_id long, group_size long"


def normalised(text: Column) -> Column:
    """The text with every run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge entries that arrive sorted by run, digest, length and id: the first of equal ones stays, counts add up.

    Equality is verified on the whole digest and the text's length. The last entry is held back, as its equals may
    follow in the next batch.
    """
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks()
        if not table.num_rows:
            continue
        new = np.ones(table.num_rows, bool)
        new[1:] = False
        for name in ("run", "digest", "length"):
            column = table[name].combine_chunks()
            column = column.chunk(0) if isinstance(column, pa.ChunkedArray) else column
            new[1:] |= pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
        first = np.flatnonzero(new)
        sizes = np.add.reduceat(table["group_size"].to_numpy(), first)
        merged = table.take(first).set_column(4, table.schema.field("group_size"), pa.array(sizes)).combine_chunks().to_batches()[0]
        yield merged.slice(0, merged.num_rows - 1)
        held = merged.slice(merged.num_rows - 1)
    if held is not None:
        yield held


def digest_groups(digests: DataFrame, fan_in: int | None = None, rounds: int = 2) -> DataFrame:
    """Per different ``digest, length``: ``keep_id``, the smallest id that has it, and ``group_size``.

    ``digests`` has columns ``id, digest, length``. There are ``fan_in ** rounds`` runs: the last round's tasks, which
    hold equal slices of all digests. By default that is about the session's number of shuffle partitions. Input
    partitions beyond it share starting runs.
    """
    fan_in = fan_in or math.ceil(int(digests.sparkSession.conf.get("spark.sql.shuffle.partitions")) ** (1 / rounds))
    runs = fan_in ** rounds
    slice_of = F.pmod(F.xxhash64("digest"), F.lit(runs)).cast("int")
    entries = digests.select((F.spark_partition_id() % runs).cast("int").alias("run"), "digest", "length",
                             F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    order = ["run", "digest", "length", "keep_id"]
    entries = entries.sortWithinPartitions(*order).mapInArrow(_merge, _ENTRY)
    for round_ in range(rounds):
        # The run's digit of this round, in base fan_in, becomes that of the digest's own slice.
        place = fan_in ** round_
        digit = lambda run: F.floor(run / place) % fan_in
        moved = F.col("run") + (digit(slice_of) - digit(F.col("run"))) * place
        entries = entries.withColumn("run", moved.cast("int")).repartitionById(runs, "run") \
            .sortWithinPartitions(*order).mapInArrow(_merge, _ENTRY)
    return entries.select("digest", "length", "keep_id", "group_size")


def exact_copies(docs: DataFrame, fan_in: int | None = None, rounds: int = 2) -> DataFrame:
    """Per row of ``docs(doc_id, text)``: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal if they are the same after white space is normalised; null equals the empty text. Of equal texts
    the row with the smallest id is kept. Rows without an id come after all others: they are kept only if no row
    of their group has one, and have ``keep_id`` null then. Rows that repeat the smallest id are all kept.
    """
    text = normalised(F.col("text"))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text")).select(
        "doc_id", F.unhex(F.sha2(F.col("text").cast("binary"), 256)).alias("digest"),
        F.octet_length("text").alias("length"))
    last = 2 ** 63 - 1
    groups = digest_groups(rows.withColumn("id", F.coalesce("doc_id", F.lit(last))), fan_in, rounds)
    keep_id = F.when(F.col("keep_id") != last, F.col("keep_id"))
    # A frequent text makes a skewed join key; its rows can be split, as each meets a single group.
    return rows.join(groups, ["digest", "length"]).select(
        "doc_id", keep_id.alias("keep_id"), "group_size", F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def documents_with_copies(spark, folder: str) -> DataFrame:
    """Every document with its group of exact copies and whether it is the one to keep."""
    return exact_copies(spark.read.parquet(f"{folder}/documents.parquet"))


#: The same result in standard SQL.
DOCUMENTS_WITH_COPIES_SQL = r"""
WITH texts AS (
  SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
  FROM documents)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept, text_sha256
FROM texts WINDOW same AS (PARTITION BY text_sha256)
"""
