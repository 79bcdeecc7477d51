"""Near-duplicate documents by fast similarity sketches, banding and exact checks."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trove.llm.components import connected_components
from trove.llm.texthash import mix64, random_words, shingle_sets
from trove.session import cut_lineage, read_table

#: Coordinates of a sketch that make up one band.
ROWS = 6
PERCENT = 85
#: Two sets that are just similar enough share no band with at most this probability.
MISSED = 3e-7
#: Documents that one task compares with each other.
GROUP_ROWS = 2000


def bands_for(percent: int) -> int:
    """Bands that a sketch needs to miss at most ``MISSED`` of the pairs that are ``percent`` % alike."""
    return math.ceil(math.log(MISSED) / math.log(max(MISSED, 1 - (percent / 100) ** ROWS)))


def slack(percent: int) -> float:
    """How far a sketch's share of equal coordinates lies below ``percent`` % similarity, but for one case in a million."""
    return 5 * (percent / 100 * (1 - percent / 100) / (bands_for(percent) * ROWS)) ** 0.5


def sketches(sets: list[np.ndarray], coordinates: int = bands_for(PERCENT) * ROWS) -> np.ndarray:
    """Similarity sketch of each set: the share of equal coordinates estimates Jaccard similarity.

    Round ``i`` throws every element into a bin chosen by its hash; from round
    ``coordinates`` on, all elements go to bin ``i - coordinates``, so that every
    bin is filled after at most ``2 * coordinates`` rounds.  A bin keeps the
    least (round, hash) that fell into it.  Sets without elements keep all ones.
    """
    t = np.uint64(coordinates)
    out = np.full((len(sets), coordinates), np.iinfo(np.uint64).max, dtype=np.uint64)
    flat = out.reshape(-1)
    seeds = random_words(2 * coordinates, 3)
    open_sets = np.array([i for i, s in enumerate(sets) if len(s)], dtype=np.int64)
    values = np.concatenate([sets[i] for i in open_sets]) if len(open_sets) else np.zeros(0, np.uint64)
    owner = np.repeat(open_sets, [len(sets[i]) for i in open_sets]) if len(open_sets) else open_sets
    for i in range(2 * coordinates):
        if not len(values):
            break
        h = mix64(values ^ seeds[i])
        if i < coordinates:
            cell = ((h >> np.uint64(32)) * t >> np.uint64(32)).astype(np.int64)
        else:
            cell = np.int64(i - coordinates)
        np.minimum.at(flat, owner * coordinates + cell, (h & np.uint64(0xFFFFFFFF)) | np.uint64(i << 32))
        gaps = (out == np.iinfo(np.uint64).max).any(axis=1)
        keep = gaps[owner]
        if not keep.all():
            values, owner = values[keep], owner[keep]
    return out


def _describe(bands: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Set size, a 128-bit digest of the set and the band keys of each text."""
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                sets = shingle_sets(part.column(1))
                size = np.array([len(s) for s in sets], dtype=np.int64)
                digest = [np.array([mix64(s ^ x).sum(dtype=np.uint64) for s in sets], dtype=np.uint64) for x in random_words(2, 4)]
                place = random_words(ROWS, 5) | np.uint64(1)
                keys = mix64((sketches(sets, bands * ROWS).reshape(-1, bands, ROWS) * place).sum(axis=2, dtype=np.uint64))
                keys = keys.view(np.int64).reshape(-1)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(size), *(pa.array(d.view(np.int64)) for d in digest),
                     pa.ListArray.from_arrays(np.arange(0, len(keys) + 1, bands, dtype=np.int32), pa.array(keys))],
                    names=["id", "n", "d1", "d2", "bands"])

    return run


def _links(ids: np.ndarray, side: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Edges that join the linked documents of one group, without listing all pairs.

    With two sides only pairs across them are compared.  Sketches rule out
    clearly different pairs; the others are decided on the full sets unless
    links found earlier connect them already.
    """
    m, size = len(ids), np.array([len(s) for s in sets])
    root, edges, across = np.arange(m), [], len(np.unique(side)) > 1
    sketch = mix64(sketches(sets, bands_for(percent) * ROWS)).astype(np.uint8) if m > 32 else None
    for i in range(m - 1):
        j = np.arange(i + 1, m)
        near = (root[j] != root[i]) & (np.minimum(size[j], size[i]) * 100 >= percent * np.maximum(size[j], size[i]))
        if across:
            near &= side[j] != side[i]
        j = j[near]
        if sketch is not None and len(j):
            j = j[(sketch[j] == sketch[i]).mean(axis=1) >= percent / 100 - slack(percent)]
        for k in j:
            if root[k] != root[i]:
                both = len(np.intersect1d(sets[i], sets[k], assume_unique=True))
                if 100 * both >= percent * (size[i] + size[k] - both):
                    edges.append((ids[i], ids[k]))
                    root[root == root[k]] = root[i]
    return edges


def _compare(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by group; the last group of a batch may go on in the next."""
        held: pa.Table | None = None

        def done(rows: pa.Table) -> pa.RecordBatch:
            group, ids, side = (rows.column(c).to_numpy() for c in ("grp", "id", "side"))
            sets = shingle_sets(rows.column("text"))
            cuts = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1], [True]]))
            edges = [e for a, b in zip(cuts[:-1], cuts[1:]) for e in _links(ids[a:b], side[a:b], sets[a:b], percent)]
            return pa.RecordBatch.from_arrays([pa.array([e[k] for e in edges], pa.int64()) for k in (0, 1)], names=["a", "b"])

        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = pa.concat_tables([held, rows]) if held is not None else rows
            if not rows.num_rows:
                continue
            group = rows.column("grp").to_numpy()
            start = int(np.flatnonzero(group != group[-1])[-1]) + 1 if group[0] != group[-1] else 0
            held = rows.slice(start)
            if start:
                yield done(rows.slice(0, start))
        if held is not None:
            yield done(held)

    return run


def _groups(members: DataFrame, percent: int) -> DataFrame:
    """Deal the members of candidate groups out to comparisons of bounded size.

    ``members``: ``id``, ``n`` (set size), ``component``.  A small group is one
    comparison.  A large one is cut by set size into classes so wide that linked
    documents lie in the same or the next class, and each class into cells of
    bounded size; every two cells that can hold a link meet once.
    """
    step = float(np.log(100 / (percent - 0.5)))
    counted = members.join(members.groupBy("component").agg(F.count(F.lit(1)).alias("rows")), "component")
    small = counted.where(F.col("rows") <= GROUP_ROWS).select("id", F.xxhash64("component").alias("grp"), F.lit(0).alias("side"))
    large = counted.where(F.col("rows") > GROUP_ROWS).withColumn("cls", F.floor(F.log("n") / step).cast("int"))
    cells = large.groupBy("component", "cls").agg(F.ceil(F.count(F.lit(1)) / (GROUP_ROWS / 2)).cast("int").alias("cells"))
    near = (cells.select("component", "cls", F.explode(F.expr("array(cls - 1, cls, cls + 1)")).alias("other"), F.col("cells").alias("own"))
            .join(cells.select("component", F.col("cls").alias("other"), "cells"), ["component", "other"]))
    pairs = (large.join(near, ["component", "cls"])
             .withColumn("cell", F.struct("cls", F.pmod(F.xxhash64("id"), F.col("own")).cast("int").alias("part")))
             .select("id", "component", "cell", "other", F.explode(F.sequence(F.lit(0), F.col("cells") - 1)).alias("part"))
             .withColumn("meets", F.expr("struct(other as cls, part)"))
             .select("id", F.xxhash64("component", F.least("cell", "meets"), F.greatest("cell", "meets")).alias("grp"),
                     F.when(F.col("cell") > F.col("meets"), 1).otherwise(0).alias("side")))
    return small.unionByName(pairs)


def near_duplicates(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Group documents whose word-shingle sets are at least ``percent`` % alike (Jaccard).

    Reads ``doc_id`` (long) and ``text`` of ``docs`` and returns, per row,
    ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ``doc_id`` that
    links lead to) and ``kept`` (whether the row is that document).

    1. Equal shingle sets become one class, whatever the number of copies.
    2. Classes that share a band of their sketches are candidates.  Two sets of
       ``percent`` % similarity miss each other in all bands once in over three million cases.
    3. Candidates are compared on their full sets in groups of bounded size,
       which give links, not pairs; links give the components.

    A document without words (null, empty, blanks) stays alone.  A row without
    ``doc_id`` stays alone too: its ``component_id`` is null and it is kept.
    Rows that repeat a ``doc_id`` get that document's component.  Other columns
    are not read, so their names do not matter.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string").alias("text"))
    described = cut_lineage(docs.mapInArrow(_describe(bands_for(percent)), "id long, n long, d1 long, d2 long, bands array<long>"))
    full = described.where("n > 0 and id is not null")
    classes = full.groupBy("d1", "d2").agg(F.min_by(F.struct("n", "bands"), "id").alias("first"), F.min("id").alias("rep"))
    bands = classes.select("rep", F.posexplode("first.bands").alias("band", "key"))
    buckets = bands.groupBy("band", "key").agg(F.min("rep").alias("hub"), F.count(F.lit(1)).alias("rows")).where("rows > 1")
    stars = bands.join(buckets, ["band", "key"]).where("rep <> hub").select(F.col("rep").alias("a"), F.col("hub").alias("b"))
    candidates = connected_components(stars)
    members = candidates.unionByName(candidates.select(F.col("component").alias("node"), "component").distinct())
    members = members.join(full.select(F.col("id").alias("node"), "n").distinct(), "node").withColumnRenamed("node", "id")
    rows = (_groups(members, percent).join(docs, "id")
            .repartition("grp").sortWithinPartitions("grp").select("grp", "id", "side", "text"))
    linked = connected_components(rows.mapInArrow(_compare(percent), "a long, b long"))
    found = (classes.select("d1", "d2", "rep").join(linked, F.col("rep") == F.col("node"), "left")
             .select("d1", "d2", F.coalesce("component", "rep").alias("component_id")))
    joined = described.select("id", "n", "d1", "d2").join(
        found, (described.d1 == found.d1) & (described.d2 == found.d2) & (described.n > 0) & described.id.isNotNull(), "left")
    component = F.coalesce("component_id", "id")
    return joined.select(F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), component.alias("component_id"),
                         F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicates(read_table(spark, folder, "documents"))
