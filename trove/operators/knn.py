"""Exact k-nearest-neighbour join and voting.

Exact k-NN is quadratic in the worst case; this join bounds the work without
emitting all pairs:

1. **Collapse duplicates.**  Candidates with the same vector (and group) keep
   only their ``k + 1`` smallest ids: ties are broken by id, so no other copy
   can ever be chosen.  Queries with the same vector (and group) are solved
   once.  A vector held by a third of all rows therefore costs ``k + 1`` rows.
2. **Median-split cells.**  A tree built from a bounded sample halves the space
   at medians, so a tight cluster is cut into as many small cells as its share
   of the points demands.
3. **Bounds.**  A query first searches its own cell.  The ``k``-th distance found
   there bounds the search: only cells whose box reaches into it are looked at,
   and they are known before any point is read.  A query whose cell has too few
   candidates first widens to the cells of an ancestor.

Queries and candidates of a cell meet in groups of bounded size, whatever the
number of either.  Distances are compared after rounding to ``1e-9``, ties by
candidate id.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trove.operators.cells import MedianCells
from trove.session import cut_lineage

#: Distinct candidate vectors that a cell holds on average, and the sample that the tree is built from.
CELL_POINTS, SAMPLE = 256, 1 << 19
#: Queries and candidates of one group.
GROUP_ROWS = 20_000
#: Levels that a query climbs when the cells below hold too few candidates.
CLIMB = 3


def _collapse_candidates(cands: DataFrame, keep: int) -> DataFrame:
    key = ["__v", "__g"]
    w = Window.partitionBy(*key).orderBy("cid")
    # row_number <= keep plans a partial per-partition limit before the shuffle
    kept = cands.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") <= keep)
    return kept.groupBy(*key).agg(F.sort_array(F.collect_list("cid")).alias("cids"))


def _matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _cell_column(tree: MedianCells) -> Column:
    @F.arrow_udf("long")
    def cell(vectors: pa.Array) -> pa.Array:
        return pa.array(tree.cell_of(_matrix(vectors)) if len(vectors) else [], pa.int64())

    return cell(F.col("__v"))


def _build_cells(cands: DataFrame, n: int) -> tuple[MedianCells, DataFrame]:
    """The tree over ``n`` distinct candidates, and the candidates with their ``cell``."""
    lot = F.pmod(F.xxhash64("__v"), F.lit(1 << 30)) < int(min(1.0, SAMPLE / max(n, 1)) * (1 << 30))
    sample = cands.where(lot).select("__v").toArrow().column(0)
    if not len(sample):
        sample = cands.select("__v").limit(1).toArrow().column(0)
    levels = max(0, min(n // CELL_POINTS, len(sample) // 8).bit_length() - 1)
    tree = MedianCells(_matrix(sample), levels)
    celled = cut_lineage(cands.withColumn("cell", _cell_column(tree)))
    width = tree.width
    # one row per cell
    ends = [F.array(*[f(F.get("__v", F.lit(i))) for i in range(width)]).alias(name) for f, name in ((F.min, "low"), (F.max, "high"))]
    boxes = celled.groupBy("cell").agg(*ends).toArrow()
    tree.bound(boxes.column("cell").to_numpy(), _matrix(boxes.column("low")), _matrix(boxes.column("high")))
    return tree, celled


def _nearest(keep: int):
    def run(queries: pa.Table, cands: pa.Table) -> pa.Table:
        """The nearest candidates of each query of one group, block by block."""
        found = [[], [], []]
        if queries.num_rows and cands.num_rows:
            q, c = _matrix(queries.column("__v")), _matrix(cands.column("__v"))
            lists = cands.column("cids").combine_chunks()
            ids, start = lists.flatten().to_numpy(), np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
            key, q_group, c_group = queries.column("__qk").to_numpy(), queries.column("__g").to_numpy(), cands.column("__g").to_numpy()
            step = max(1, 2_000_000 // len(c))
            for at in range(0, len(q), step):
                part = q[at:at + step]
                distance = np.zeros((len(part), len(c)))
                for d in range(q.shape[1]):
                    distance += (part[:, d, None] - c[None, :, d]) ** 2
                distance = np.round(np.sqrt(distance), 9)
                # equal groups are told apart only if there are groups; then none is negative
                distance[(q_group[at:at + step, None] == c_group[None, :]) & (c_group >= 0)] = np.inf
                last = np.partition(distance, keep - 1, axis=1)[:, keep - 1] if len(c) > keep else np.full(len(part), np.finfo(float).max)
                row, col = np.nonzero(distance <= np.minimum(last, np.finfo(float).max)[:, None])
                # each vector stands for all its ids
                n = np.diff(start)[col]
                cid = ids[np.repeat(start[col] - np.cumsum(n) + n, n) + np.arange(n.sum())]
                row, near = np.repeat(row, n), np.repeat(distance[row, col], n)
                order = np.lexsort((cid, near, row))
                row, near, cid = row[order], near[order], cid[order]
                first = np.flatnonzero(np.diff(row, prepend=-1))
                place = np.arange(len(row)) - np.repeat(first, np.diff(np.append(first, len(row))))
                for out, values in zip(found, (key[at:at + step][row], near, cid)):
                    out.append(values[place < keep])
        return pa.table([np.concatenate(x) if x else np.zeros(0, t) for x, t in zip(found, (np.int64, float, np.int64))], names=["__qk", "distance", "cid"])

    return run


def _search(visits: DataFrame, celled: DataFrame, keep: int) -> DataFrame:
    """``(__qk, near)``: nearest candidates of each query among those of the cells it visits."""
    parts = lambda rows, name: rows.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / GROUP_ROWS).cast("int").alias(name))
    # one row per cell
    size = F.broadcast(parts(visits, "q_parts").join(parts(celled, "c_parts"), "cell"))
    some = lambda key, parts: F.pmod(F.xxhash64(key), F.col(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.col(parts) - 1))
    q = visits.join(size, "cell").withColumn("q_part", some("__qk", "q_parts")).withColumn("c_part", every("c_parts")).select("cell", "q_part", "c_part", "__qk", "__v", "__g")
    c = celled.join(size, "cell").withColumn("c_part", some("__v", "c_parts")).withColumn("q_part", every("q_parts")).select("cell", "q_part", "c_part", "__v", "__g", "cids")
    key = ["cell", "q_part", "c_part"]
    found = q.groupBy(*key).cogroup(c.groupBy(*key)).applyInArrow(_nearest(keep), "__qk long, distance double, cid long")
    return _best(found, keep)


def _best(found: DataFrame, keep: int) -> DataFrame:
    top = found.withColumn("__r", F.row_number().over(Window.partitionBy("__qk").orderBy("distance", "cid"))).where(F.col("__r") <= keep)
    return top.groupBy("__qk").agg(F.sort_array(F.collect_list(F.struct("distance", "cid"))).alias("near"))


def _cells_above(tree: MedianCells, height: int) -> Column:
    """All cells below the ancestor ``height`` levels over the own one."""
    shift = min(height, tree.levels)
    first = F.shiftleft(F.shiftright("cell", shift), shift)
    return F.sequence(first, first + F.lit((1 << shift) - 1))


def _cells_within(tree: MedianCells) -> Column:
    @F.arrow_udf("array<long>")
    def reach(vectors: pa.Array, radius: pa.Array) -> pa.Array:
        if not len(vectors):
            return pa.array([], pa.list_(pa.int64()))
        # a margin for rounded distances
        point, cell = tree.within(_matrix(vectors), radius.to_numpy() + 1e-8)
        order = np.argsort(point, kind="stable")
        ends = np.concatenate([[0], np.cumsum(np.bincount(point, minlength=len(vectors)))])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(cell[order]))

    return reach(F.col("__v"), F.col("__radius"))


def knn_join(queries: DataFrame, cands: DataFrame, k: int, exclude_self: bool = True,
             group: str | None = None) -> DataFrame:
    """``(qid, rank, cid, distance)``: the k nearest candidates of each query.

    ``queries``: ``qid, vec[, group]``; ``cands``: ``cid, vec[, group]``.
    With ``exclude_self`` a candidate with ``cid == qid`` is skipped; with
    ``group`` only candidates of another group qualify (cross-validation folds,
    numbered from 0).
    """
    keep = k + 1 if exclude_self else k
    number = (F.col(group).cast("long") if group else F.lit(-1).cast("long")).alias("__g")
    q = queries.select("qid", F.col("vec").alias("__v"), number)
    distinct = _collapse_candidates(cands.select("cid", F.col("vec").alias("__v"), number), keep).persist()
    n = distinct.count()
    if not n:
        distinct.unpersist()
        return queries.limit(0).selectExpr("qid", "1 as rank", "cast(null as long) as cid", "0d as distance")
    tree, celled = _build_cells(distinct, n)
    distinct.unpersist()
    # one exact long id per distinct query (fixed by the checkpoint)
    asked = cut_lineage(q.select("__v", "__g").distinct().withColumn("__qk", F.monotonically_increasing_id()).withColumn("cell", _cell_column(tree)))

    height, pending, found = 0, asked, None
    while True:
        near = _search(pending.withColumn("cell", F.explode(_cells_above(tree, height))), celled, keep)
        tried = cut_lineage(pending.join(near, "__qk", "left").withColumn("__height", F.lit(height)))
        enough = F.coalesce(F.size("near") >= keep, F.lit(False)) if height < tree.levels else F.lit(True)
        found = tried.where(enough) if found is None else found.unionByName(tried.where(enough))
        pending = tried.where(~enough).drop("near", "__height")
        if height >= tree.levels or pending.isEmpty():
            break
        height += CLIMB

    # what is closer than the last neighbour so far may also lie in other cells
    open_ones = found.where(F.col("__height") < tree.levels).withColumn("__radius", F.element_at("near", -1)["distance"])
    own, other = (F.expr(f"shiftright({c}, __height)") for c in ("cell", "__other"))
    beyond = open_ones.withColumn("__other", F.explode(_cells_within(tree))).where(own != other)
    more = _search(beyond.select("__qk", "__v", "__g", F.col("__other").alias("cell")), celled, keep).withColumnRenamed("near", "__more")
    merged = F.slice(F.array_sort(F.concat("near", F.coalesce("__more", F.array().cast("array<struct<distance: double, cid: long>>")))), 1, keep)
    solved = found.join(more, "__qk", "left").select("__v", "__g", merged.alias("near"))
    # back to individual queries; drop the query itself
    others = F.filter("near", lambda n: n["cid"] != F.col("qid")) if exclude_self else F.col("near")
    return (q.join(solved, ["__v", "__g"]).select("qid", F.posexplode(F.slice(others, 1, k)).alias("at", "n"))
            .select("qid", (F.col("at") + 1).cast("int").alias("rank"), F.col("n.cid").alias("cid"), F.col("n.distance").alias("distance")))


def vote(neighbors: DataFrame, labels: DataFrame, ks, tie: str = "nearest", class_order=None) -> DataFrame:
    """``(qid, k, pred)`` for each k in ``ks``: the most frequent label among the
    first k neighbours.  Ties go to the tied label whose nearest member ranks
    first (``tie='nearest'``) or to the smallest position in ``class_order``
    (``tie='order'``)."""
    nb = neighbors.join(labels.select(F.col("id").alias("cid"), "label"), "cid")
    kk = nb.sparkSession.createDataFrame([(int(x),) for x in ks], "k int")
    per = nb.crossJoin(F.broadcast(kk)).filter(F.col("rank") <= F.col("k"))
    counts = per.groupBy("qid", "k", "label").agg(F.count("*").alias("n"), F.min("rank").alias("first"))
    if tie == "order":
        order = F.create_map(*[x for i, c in enumerate(class_order) for x in (F.lit(c), F.lit(i))])
        tiebreak = order[F.col("label")]
    else:
        tiebreak = F.col("first")
    best = counts.groupBy("qid", "k").agg(
        F.min(F.struct((-F.col("n")).alias("a"), tiebreak.alias("b"), F.col("label").alias("l"))).getField("l").alias("pred")
    )
    return best
