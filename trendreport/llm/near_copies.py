"""Near-duplicate texts by b-bit MinHash.

A text is the set of its runs of ``size`` words. The minima of many hash functions over a set make its signature.
Texts that agree in all minima of a band become candidates; of the signature only the lowest bits are kept, and from
the share of equal ones the similarity of two candidates is estimated, corrected for values that agree by chance.
A parity bit for each of 512 slots of runs gives a bound as well: two sets differ in at least as many runs as bits.
What neither rules out is compared in full. Both are part of the join that finds candidates, so pairs that they rule
out are never written or shuffled.

Large groups of copies are kept small in three steps: texts with equal sets are one node; in each band, nodes are first
compared with one leader only, the node with the most neighbours in all bands; after that, only nodes that are still in
different components are compared with each other. So no link between components is lost, and a group of n near copies
costs about n comparisons.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendreport.llm.components import connected_components
from trendreport.llm.words import mixed, shingle_sets, slices
from trendreport.sources.outputs import fresh_folder

#: With 32 bands of 5 minima, two texts at a similarity of 0.8 miss each other with a chance of 3 in a million.
BANDS, ROWS = 32, 5
_MINIMA = BANDS * ROWS
# Two planes of one bit for each minimum.
_WORDS = -(-_MINIMA // 64)
_SLOTS = 512
_MULTIPLIERS = np.random.default_rng(11).integers(1, 2**32, _MINIMA, dtype=np.uint32) | np.uint32(1)
_FINGERPRINT = "doc_id long, text_key long, n_shingles long, node long, bits array<long>, parity array<long>, bands array<long>"


def _text_key(text: Column) -> Column:
    return F.xxhash64(text)


def _fingerprints(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        runs, first = shingle_sets(batch["text"], size)
        n = np.diff(first)
        some = np.flatnonzero(n)
        minima = np.zeros((_MINIMA, len(n)), np.uint32)
        node = np.zeros(len(n), np.uint64)
        if len(some):
            node[some] = mixed(np.add.reduceat(mixed(runs), first[some]) + n[some].astype(np.uint64))
            short = (runs >> np.uint64(32)).astype(np.uint32)
            for i, multiplier in enumerate(_MULTIPLIERS):
                value = short * multiplier
                value ^= value >> np.uint32(15)
                minima[i, some] = np.minimum.reduceat(value * np.uint32(0x2C1B3C6D), first[some])
        bands = np.zeros((len(n), BANDS), np.uint64)
        for band in range(BANDS):
            key = np.full(len(n), band + 1, np.uint64)
            for row in minima[band * ROWS:(band + 1) * ROWS]:
                key = mixed(key + row)
            bands[:, band] = key
        padded = np.zeros((len(n), _WORDS * 64), np.uint32)
        padded[:, :_MINIMA] = minima.T
        planes = [np.packbits((padded >> np.uint32(bit)).astype(np.uint8) & 1).view("<i8").reshape(len(n), _WORDS)
                  for bit in (0, 1)]
        slot = np.repeat(np.arange(len(n)), n) * _SLOTS + (runs & np.uint64(_SLOTS - 1)).astype(np.int64)
        odd = np.packbits(np.bincount(slot, minlength=len(n) * _SLOTS).astype(np.uint8) & 1).view("<i8")
        lists = lambda values: pa.ListArray.from_arrays(
            pa.array(np.arange(len(n) + 1) * values.shape[1], pa.int32()), pa.array(values.ravel().view(np.int64)))
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["text_key"], pa.array(n, pa.int64()), pa.array(node.view(np.int64), mask=n == 0),
             lists(np.ascontiguousarray(np.hstack(planes))), lists(odd.reshape(len(n), -1)), lists(bands)],
            names=[field.split()[0] for field in _FINGERPRINT.split(", ")])


def _maybe_similar(a: str, b: str, percent: int) -> Column:
    """Whether two signatures leave it open that their texts are similar enough.

    The similarity is estimated by the share of minima whose two lowest bits agree, less what agrees by chance. Six
    standard deviations are allowed for its error. The bound by parity bits has none.
    """
    different = " + ".join(f"bit_count(({a}.bits[{i}] ^ {b}.bits[{i}]) | ({a}.bits[{i + _WORDS}] ^ {b}.bits[{i + _WORDS}]))"
                           for i in range(_WORDS))
    apart = " + ".join(f"bit_count({a}.parity[{i}] ^ {b}.parity[{i}])" for i in range(_SLOTS // 64))
    similarity = 1 - F.expr(different) / _MINIMA / (1 - 0.25)
    return (similarity >= percent / 100 - 0.25) & (
        F.expr(apart) * (100 + percent) <= (100 - percent) * F.expr(f"{a}.n_shingles + {b}.n_shingles"))


def _similar(batches: Iterator[pa.RecordBatch], size: int, percent: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(slices(batches, "text_a"), "text_b"):
        (a, first_a), (b, first_b) = (shingle_sets(batch[name], size) for name in ("text_a", "text_b"))
        pair = np.concatenate([np.repeat(np.arange(batch.num_rows), np.diff(first)) for first in (first_a, first_b)])
        runs = np.concatenate([a, b])
        order = np.lexsort((runs, pair))
        runs, pair = runs[order], pair[order]
        common = np.bincount(pair[1:][(runs[1:] == runs[:-1]) & (pair[1:] == pair[:-1])], minlength=batch.num_rows)
        every = np.diff(first_a) + np.diff(first_b) - common
        yield batch.filter(pa.array(100 * common >= percent * every)).select(["a", "b"])


def near_copies(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Per row of ``docs(doc_id, text)``: ``doc_id, text_key, n_shingles, component_id, kept``.

    Texts are linked if their sets of runs of ``size`` words have at least ``percent`` of their union in common.
    ``component_id`` is the smallest id that can be reached over links, the row's own included. A text without words
    is linked with nothing. ``text_key`` tells apart rows that share an id. Ids that are null come last: such a row is
    kept only if no other row of its component has an id.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), _text_key(F.col("text")).alias("text_key"), "text")
    path = fresh_folder(spark, "near-copies")
    texts.mapInArrow(lambda batches: _fingerprints(batches, size), _FINGERPRINT).write.parquet(f"{path}/fingerprints")
    prints = spark.read.parquet(f"{path}/fingerprints")

    # One node for each different set. Its first row stands for it.
    nodes = prints.where("node IS NOT NULL").groupBy("node").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_key")).alias("row"))
    firsts = nodes.select("node", "row.doc_id", "row.text_key")
    standing = prints.join(firsts.select("node", F.col("doc_id").alias("d"), F.col("text_key").alias("t")), "node") \
        .where("doc_id <=> d AND text_key = t").dropDuplicates(["node"]) \
        .select("node", F.struct("n_shingles", "bits", "parity").alias("signature"), "bands")
    standing.write.parquet(f"{path}/nodes")
    standing = spark.read.parquet(f"{path}/nodes")
    in_bands = standing.select("node", F.explode("bands").alias("band"))
    sizes = in_bands.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    in_bands.join(sizes, "band").write.parquet(f"{path}/shared-bands")
    shared = spark.read.parquet(f"{path}/shared-bands")
    # A text that others were copied from shares more bands with them than they do with each other, so it should lead.
    near = shared.groupBy("node").agg(F.sum("n").alias("near"))
    leaders = shared.join(near, "node").groupBy("band").agg(F.max(F.struct("near", "node")).alias("leader"))
    shared.join(leaders.select("band", F.col("leader.node").alias("leader")), "band").drop("n") \
        .write.parquet(f"{path}/led-bands")
    shared = spark.read.parquet(f"{path}/led-bands")

    signatures = standing.select("node", "signature")

    def linked(likely: DataFrame, name: str) -> DataFrame:
        """Those of ``likely(a, b)`` that are similar enough, written to a table."""
        likely.write.parquet(f"{path}/{name}-likely")
        likely = spark.read.parquet(f"{path}/{name}-likely")
        needed = likely.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(firsts, "node")
        same_row = texts.doc_id.eqNullSafe(needed.doc_id) & (texts.text_key == needed.text_key)
        of_nodes = texts.join(needed, same_row).dropDuplicates(["node"]).select("node", "text")
        of_nodes.write.parquet(f"{path}/{name}-texts")
        of_nodes = spark.read.parquet(f"{path}/{name}-texts")
        likely.join(of_nodes.toDF("a", "text_a"), "a").join(of_nodes.toDF("b", "text_b"), "b") \
            .mapInArrow(lambda batches: _similar(batches, size, percent), "a long, b long") \
            .write.parquet(f"{path}/{name}-links")
        return spark.read.parquet(f"{path}/{name}-links")

    led = shared.where("node <> leader").select(F.col("leader").alias("a"), F.col("node").alias("b")).distinct()
    links = linked(led.join(signatures.toDF("a", "of_a"), "a").join(signatures.toDF("b", "of_b"), "b")
                   .where(_maybe_similar("of_a", "of_b", percent)).select("a", "b"), "first")
    components = connected_components(links)
    # What is left to compare: nodes that share a band, but not yet a component.
    placed = shared.join(components, "node", "left").select("band", "node", "leader",
                                                            F.coalesce("component", "node").alias("component"))
    apart = placed.groupBy("band").agg(F.min_by("component", F.struct(F.col("node") != F.col("leader"))).alias("of_leader"),
                                       F.min("component").alias("low"), F.max("component").alias("high")) \
        .where("low <> high").select("band", "of_leader")
    placed = placed.join(apart, "band").join(signatures, "node")
    outside = placed.where("component <> of_leader").select("band", F.struct("node", "component", "signature.*").alias("a"))
    others = placed.where("node <> leader").select("band", F.struct("node", "component", "signature.*").alias("b"))
    more = outside.join(others, "band").where((F.col("a.component") != F.col("b.component")) & _maybe_similar("a", "b", percent)) \
        .select(F.least("a.node", "b.node").alias("a"), F.greatest("a.node", "b.node").alias("b")).distinct()
    components = connected_components(links.union(linked(more, "second")))

    of_node = firsts.join(components, "node", "left").select(
        "node", F.coalesce("component", "node").alias("component"), "doc_id")
    # As a table, this is a side of its own in the join, whose other side can then be split at large components.
    of_node.groupBy("component").agg(F.min("doc_id").alias("component_id")).write.parquet(f"{path}/smallest")
    of_node = of_node.join(spark.read.parquet(f"{path}/smallest"), "component").select("node", "component_id")
    component_id = F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return prints.select("doc_id", "text_key", "n_shingles", "node").join(of_node, "node", "left").select(
        "doc_id", "text_key", "n_shingles", component_id.alias("component_id"),
        F.col("doc_id").eqNullSafe(component_id).alias("kept"))


def documents_with_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of near copies, by pairs of words, and whether it is the one to keep."""
    return near_copies(spark.read.parquet(f"{folder}/documents.parquet"), size=2).drop("text_key")


def without_near_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are not a near copy of one with a smaller id."""
    kept = near_copies(docs).where("kept").select("doc_id", "text_key").distinct()
    return docs.alias("d").join(kept, F.col("d.doc_id").cast("long").eqNullSafe(kept.doc_id)
                                & (_text_key(F.col("d.text")) == kept.text_key), "left_semi")
