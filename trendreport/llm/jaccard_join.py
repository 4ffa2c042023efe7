"""Which texts share nearly all of their word runs: a join on Jaccard similarity that misses no pair.

A text is the set of its runs of ``size`` words. Two sets that are similar enough have nearly all of either one in
common, and there are two ways to find such a partner:

- **Light** (small) sets list all their subsets of each size that a partner could share. Two sets are similar exactly if
  they meet in a subset that is large enough, so nothing else has to be compared.
- **Heavy** (large) sets would have far too many subsets. Their rarest runs are put into inverted lists instead, as
  many as it takes for any two similar sets to meet in one. What meets in a list is compared in full.

Where light ends is chosen by cost: the number of subsets against the number of list entries.

No list or subset is expanded into all its pairs. Equal sets are one node. Whoever meets in a subset is linked to the
smallest set there, which links everything that the subset can prove. In a list, nodes are first compared with one
leader; after that, only nodes that are still in different components are compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendreport.llm.components import connected_components
from trendreport.llm.words import mixed, shingle_sets, slices
from trendreport.sources.outputs import fresh_folder

#: Runs are counted in this many slots (2 ** 21), 8 MB in all, to tell rare ones from frequent ones.
SLOT_BITS = 21
_CHUNKS = 16
#: No set above this size is light, whatever the cost.
MOST_LIGHT = 40
# A list entry goes through four times as many joins as a subset, and what it meets there is compared in full.
_ENTRY_COST = 12
# A bit for each of these slots says whether an odd number of a set's runs fall into it.
_PARITY_BITS = 512
# Parquet readers hold a row group at a time, and sets are long rows: with groups of this size tasks need little memory.
_GROUP_BYTES = 4 << 20
_SETS = "doc_id long, n_shingles long, digest binary, parity array<long>, shingles array<long>"


def _least_common(n: int | np.ndarray, percent: int):
    """The fewest elements that a set of ``n`` has in common with any set that is similar enough."""
    return -(-n * percent // 100)


def _lists(values: np.ndarray, ends: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))


def _smaller(batches: Iterator[pa.RecordBatch], most: int = 250_000) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each piece has about ``most`` runs, or one longer set."""
    for batch in batches:
        piece = np.cumsum(batch["n_shingles"].to_numpy()) // most
        cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), batch.num_rows]
        yield from (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if a < b)


def _sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Each text's runs as sorted hashes, and a 128-bit digest by which equal sets are found."""
    for batch in slices(batches, "text", 2_000_000):
        runs, first = shingle_sets(batch["text"], size)
        n = np.diff(first)
        some = np.flatnonzero(n)
        digest = np.zeros((len(n), 2), np.uint64)
        for half, salt in enumerate((0x2545F4914F6CDD1D, 0x6A09E667F3BCC909)):
            if len(some):
                digest[some, half] = np.add.reduceat(mixed(runs ^ np.uint64(salt)), first[some])
        slot = np.repeat(np.arange(len(n)), n) * _PARITY_BITS + (runs & np.uint64(_PARITY_BITS - 1)).astype(np.int64)
        parity = np.packbits(np.bincount(slot, minlength=len(n) * _PARITY_BITS).astype(np.uint8) & 1).view("<i8")
        digests = [row.tobytes() if k else None for row, k in zip(digest, n.tolist())]
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(n, pa.int64()), pa.array(digests, pa.binary()),
             _lists(parity, np.arange(len(n) + 1) * (_PARITY_BITS // 64)), _lists(runs.view(np.int64), first)],
            names=[field.split()[0] for field in _SETS.split(", ")])


def _slot(runs: np.ndarray) -> np.ndarray:
    return (runs >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often the runs of one task fall into each slot, in compressed chunks of slots."""
    counts = np.zeros(1 << SLOT_BITS, np.uint32)
    for batch in _smaller(batches):
        np.add.at(counts, _slot(batch["shingles"].flatten().to_numpy().view(np.uint64)), 1)
    chunks = [zstandard.compress(chunk.tobytes(), 1) for chunk in np.split(counts, _CHUNKS)]
    yield pa.RecordBatch.from_arrays([pa.array(range(_CHUNKS), pa.int32()), pa.array(chunks, pa.binary())],
                                     names=["chunk", "counts"])


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the tasks' counts of each chunk."""
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for chunk, counts in zip(batch["chunk"].to_pylist(), batch["counts"].to_pylist()):
            totals[chunk] = totals.get(chunk, 0) + np.frombuffer(zstandard.decompress(counts), np.uint32).astype(np.int64)
    yield pa.RecordBatch.from_arrays(
        [pa.array(totals.keys(), pa.int32()),
         pa.array([np.minimum(counts, 2 ** 32 - 1).astype("<u4").tobytes() for counts in totals.values()], pa.binary())],
        names=["chunk", "counts"])


def run_frequencies(sets: DataFrame) -> np.ndarray:
    """For each slot, how many runs of all ``sets(n_shingles, shingles)`` fall into it."""
    schema = "chunk int, counts binary"
    parts = sets.select("n_shingles", "shingles").mapInArrow(_count, schema).repartition(_CHUNKS, "chunk").mapInArrow(_add_up, schema)
    found = {row.chunk: np.frombuffer(row.counts, "<u4") for row in parts.collect()}
    empty = np.zeros((1 << SLOT_BITS) // _CHUNKS, "<u4")
    return np.concatenate([found.get(chunk, empty) for chunk in range(_CHUNKS)])


def light_up_to(sizes: dict[int, int], percent: int) -> int:
    """The largest size of a light set for which subsets and list entries cost least; ``sizes`` counts the sets of each."""
    def subsets(n: int) -> int:
        return sum(comb(n, left_out) for left_out in range(n - _least_common(n, percent) + 1))

    def entries(n: int) -> int:
        return _ENTRY_COST * (n - _least_common(n, percent) + 1)

    def cost(light: int) -> int:
        # Light sets that a heavy one may be similar to are in the lists as well.
        return sum(k * (subsets(n) * (n <= light) + entries(n) * (n >= _least_common(light + 1, percent)))
                   for n, k in sizes.items() if n <= MOST_LIGHT)

    return min(range(MOST_LIGHT + 1), key=cost)


def _subsets(batches: Iterator[pa.RecordBatch], light: int, percent: int) -> Iterator[pa.RecordBatch]:
    """The hash and size of every subset that a light set may share with a similar one."""
    for batch in batches:
        sizes = batch["n_shingles"].to_numpy()
        runs, node = batch["shingles"], batch["node"].to_numpy()
        for n in range(1, light + 1):
            for left_out in range(n - _least_common(n, percent) + 1):
                chosen = np.array(list(combinations(range(n), left_out)), np.int64).reshape(comb(n, left_out), left_out)
                some = max(1, 500_000 // len(chosen))
                of_size = np.flatnonzero(sizes == n)
                for own in (of_size[a:a + some] for a in range(0, len(of_size), some)):
                    values = mixed(runs.take(pa.array(own)).flatten().to_numpy().view(np.uint64)).reshape(-1, n)
                    keys = values.sum(axis=1, dtype=np.uint64)[:, None] - values[:, chosen].sum(axis=2, dtype=np.uint64)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(mixed(keys.ravel() + np.uint64(n - left_out)).view(np.int64)),
                         pa.array(np.full(keys.size, n - left_out, np.int64)), pa.array(np.full(keys.size, n, np.int64)),
                         pa.array(np.repeat(node[own], len(chosen)))], names=["subset", "common", "n", "node"])


def _rarest(batches: Iterator[pa.RecordBatch], frequencies: np.ndarray, percent: int) -> Iterator[pa.RecordBatch]:
    """The rarest runs of every set, from rare to frequent: so many that similar sets have one of them in common."""
    for batch in _smaller(batches):
        lists = batch["shingles"]
        runs, n = lists.flatten().to_numpy().view(np.uint64), batch["n_shingles"].to_numpy()
        of = np.repeat(np.arange(len(n)), n)
        order = np.lexsort((runs, frequencies[_slot(runs)], of))
        listed = np.minimum(n, n - _least_common(n, percent) + 1)
        kept = np.arange(len(runs)) - np.repeat(np.cumsum(n) - n, n) < listed[of]
        yield pa.RecordBatch.from_arrays(
            [batch["node"], batch["n_shingles"], _lists(runs[order[kept]].view(np.int64), np.append(0, np.cumsum(listed)))],
            names=["node", "n", "runs"])


def _may_link(a: str, b: str, percent: int) -> Column:
    """Whether two sets that meet in a list can be similar, by their sizes and by what is left of either after the run."""
    common = F.least(F.col(f"{a}.n") - F.col(f"{a}.place"), F.col(f"{b}.n") - F.col(f"{b}.place"))
    return (100 + percent) * common >= percent * (F.col(f"{a}.n") + F.col(f"{b}.n"))


def _may_be_similar(a: str, b: str, percent: int) -> Column:
    """Whether two sets can be similar by their parity bits: they have at least as many different runs as different bits."""
    apart = F.expr(" + ".join(f"bit_count({a}.parity[{i}] ^ {b}.parity[{i}])" for i in range(_PARITY_BITS // 64)))
    return (100 + percent) * apart <= (100 - percent) * (F.col(f"{a}.n_shingles") + F.col(f"{b}.n_shingles"))


def jaccard_components(docs: DataFrame, size: int = 3, percent: int = 90) -> DataFrame:
    """Per row of ``docs(doc_id, text)``: ``doc_id, n_shingles, component_id``.

    Texts are linked if their sets of runs of ``size`` words, with A-Z in lower case, have at least ``percent`` of
    their union in common. ``component_id`` is the smallest id that can be reached over links, the row's own included. A text of
    fewer words is one run; a text without words, or null, is linked with nothing. Rows without an id take part, but
    never name a component: one that has no other rows is null. Rows that share an id are texts of their own.
    """
    spark = docs.sparkSession
    path = fresh_folder(spark, "jaccard-join")

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.option("parquet.block.size", _GROUP_BYTES).parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sets = stored(texts.mapInArrow(lambda batches: _sets(batches, size), _SETS)
                  .withColumn("node", F.monotonically_increasing_id()), "sets")
    # One node for each different set: that of its first row.
    firsts = stored(sets.where("digest IS NOT NULL").groupBy("digest").agg(
        F.min("node").alias("node"), F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"),
        F.first("parity").alias("parity")), "nodes")
    light = light_up_to({row.n: row["count"] for row in firsts.where(F.col("n") <= MOST_LIGHT).groupBy("n").count().collect()},
                        percent)
    nodes = firsts.select("node")

    # Light sets: whoever shares a subset is linked to the smallest set that has it.
    subsets = stored(sets.where(F.col("n_shingles").between(1, light)).join(nodes, "node", "left_semi")
                     .select("node", "n_shingles", "shingles")
                     .mapInArrow(lambda batches: _subsets(batches, light, percent), "subset long, common long, n long, node long"),
                     "subsets")
    smallest = subsets.groupBy("subset", "common").agg(F.min(F.struct("n", "node")).alias("least"), F.count("*").alias("k")) \
        .where("k > 1")
    met = subsets.join(smallest, ["subset", "common"]).where(F.col("node") != F.col("least.node")) \
        .where(100 * F.col("common") >= percent * (F.col("n") + F.col("least.n") - F.col("common"))) \
        .select(F.col("least.node").alias("a"), F.col("node").alias("b"))

    # Heavy sets, and the light ones that they may be similar to: inverted lists of rare runs.
    frequencies = spark.sparkContext.broadcast(run_frequencies(sets))
    heavy = sets.where(F.col("n_shingles") >= _least_common(light + 1, percent)).select("node", "n_shingles", "shingles")
    rarest = heavy.mapInArrow(lambda batches: _rarest(batches, frequencies.value, percent), "node long, n long, runs array<long>")
    # The place of a run among all runs of its set tells how many the set can have in common with another from there on.
    entries = stored(rarest.join(nodes, "node", "left_semi").select("node", "n", F.posexplode("runs").alias("place", "run")), "entries")
    frequencies.unpersist()
    lengths = entries.groupBy("run").agg(F.count("*").alias("length")).where("length > 1")
    listed = stored(entries.join(lengths, "run"), "shared-entries")
    # A text that others were copied from meets more of them than they meet each other, so it should lead.
    met_by = listed.groupBy("node").agg(F.sum("length").alias("met"))
    leaders = listed.join(met_by, "node").groupBy("run").agg(
        F.max(F.struct("met", "node", "place", "n")).alias("leader"))
    listed = stored(listed.drop("length").join(leaders.select("run", "leader"), "run"), "led-entries")

    marks = firsts.select("node", F.struct(F.col("n").alias("n_shingles"), "parity").alias("mark"))

    def similar(pairs: DataFrame, name: str) -> DataFrame:
        """Those of ``pairs(a, b)`` whose whole sets have enough in common; most others differ in too many parity bits."""
        pairs = stored(pairs.distinct().join(marks.toDF("a", "of_a"), "a").join(marks.toDF("b", "of_b"), "b")
                       .where(_may_be_similar("of_a", "of_b", percent)).select("a", "b"), f"{name}-pairs")
        needed = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
        whole = stored(sets.join(needed, "node", "left_semi").select("node", "n_shingles", "shingles"), f"{name}-sets")
        common = F.size(F.array_intersect("runs_a", "runs_b"))
        return stored(pairs.join(whole.toDF("a", "n_a", "runs_a"), "a").join(whole.toDF("b", "n_b", "runs_b"), "b")
                      .where((100 + percent) * common >= percent * (F.col("n_a") + F.col("n_b"))).select("a", "b"), f"{name}-links")

    entry = F.struct("node", "n", "place")
    led = listed.where(F.col("node") != F.col("leader.node")).select(entry.alias("own"), "leader") \
        .where(_may_link("own", "leader", percent)).select(F.col("leader.node").alias("a"), F.col("own.node").alias("b"))
    links = similar(met.union(led), "first")
    components = connected_components(links)

    # What is left to compare: nodes of a list that are not yet in one component.
    placed = listed.join(components, "node", "left").select(
        "run", entry.alias("own"), F.coalesce("component", "node").alias("component"),
        (F.col("node") == F.col("leader.node")).alias("leads"))
    apart = placed.groupBy("run").agg(F.max(F.when(F.col("leads"), F.col("component"))).alias("of_leader"),
                                      F.min("component").alias("low"), F.max("component").alias("high")) \
        .where("low <> high").select("run", "of_leader")
    placed = placed.where("NOT leads").join(apart, "run")
    outside = placed.where("component <> of_leader").select("run", F.col("own").alias("a"), F.col("component").alias("of_a"))
    others = placed.select("run", F.col("own").alias("b"), F.col("component").alias("of_b"))
    more = outside.join(others, "run").where((F.col("of_a") != F.col("of_b")) & _may_link("a", "b", percent)) \
        .select(F.least("a.node", "b.node").alias("a"), F.greatest("a.node", "b.node").alias("b"))
    components = connected_components(links.union(similar(more, "second")))

    of_node = firsts.join(components, "node", "left").select(
        "digest", "doc_id", F.coalesce("component", "node").alias("component"))
    # As a table, this is a side of its own in the join, whose other side can then be split at large components.
    least = stored(of_node.groupBy("component").agg(F.min("doc_id").alias("component_id")), "components")
    named = of_node.join(least, "component").select("digest", "component_id")
    return sets.select("doc_id", "n_shingles", "digest").join(named, "digest", "left").select(
        "doc_id", "n_shingles", F.when(F.col("digest").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))


def documents_with_similar_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the group of texts that share 90% of its runs of three words."""
    return jaccard_components(spark.read.parquet(f"{folder}/documents.parquet"))
