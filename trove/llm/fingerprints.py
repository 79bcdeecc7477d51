"""Fingerprints of texts that can be subtracted: invertible Bloom lookup tables of paragraph digests."""

from __future__ import annotations

import base64
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trove.llm.texthash import mix64, piece_hashes, placed_words, random_words, text_bytes
from trove.session import read_table

#: Mean length of the pieces into which long paragraphs are cut.
PIECE_WORDS = 4
#: Each digest lies in one cell of each of three tables of so many cells.
CELLS = 12
TABLES = 3
ROWS_PER_RANGE, MOST_RANGES, MOST_CUTS = 5000, 100_000, 200


def paragraph_digests(texts: pa.Array) -> list[np.ndarray]:
    """Digests of the paragraphs (lines) of each text, long ones cut into pieces.

    One word in ``PIECE_WORDS`` starts a new piece.  Its hash decides, not its
    place, so words inserted before it leave later pieces as they are.  A digest
    covers the exact bytes of its piece, letter case and white space included.  A
    piece that repeats gets another digest each time, so that every digest of a
    text is different and repeats count.
    """
    data, offsets = text_bytes(texts)
    words, at = placed_words(data, offsets)
    line = np.searchsorted(np.flatnonzero(data == 10), at)
    new = np.concatenate([[True], line[1:] != line[:-1]]) if len(line) else np.zeros(0, bool)
    starts = np.union1d(offsets[:-1][np.diff(offsets) > 0], at[new | (words % np.uint64(PIECE_WORDS) == 0)])
    owner = np.searchsorted(offsets, starts, side="right") - 1
    pieces = piece_hashes(data, starts)
    order = np.lexsort((pieces, owner))
    p, o = pieces[order], owner[order]
    new = np.concatenate([[True], (p[1:] != p[:-1]) | (o[1:] != o[:-1])]) if len(p) else np.zeros(0, bool)
    again = np.arange(len(p)) - np.maximum.accumulate(np.where(new, np.arange(len(p)), 0))
    p = np.where(again > 0, mix64(p + again.astype(np.uint64)), p)
    return np.split(p, np.cumsum(np.bincount(o, minlength=len(texts)))[:-1]) if len(texts) else []


def _places(digests: np.ndarray, cells: int) -> list[np.ndarray]:
    return [k * cells + (mix64(digests ^ s) % np.uint64(cells)).astype(np.int64) for k, s in enumerate(random_words(TABLES, 7))]


def _check(digests: np.ndarray) -> np.ndarray:
    return mix64(digests * np.uint64(0x9E3779B97F4A7C15) + np.uint64(1))


def sketch(sets: list[np.ndarray], cells: int = CELLS) -> np.ndarray:
    """One table per set: (sets, cells, 3) sums of 1, of digests and of their checks."""
    out = np.zeros((len(sets), TABLES * cells, 3), dtype=np.uint64)
    if sets:
        d = np.concatenate(sets)
        owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets]) * TABLES * cells
        flat = out.reshape(-1, 3)
        check = _check(d)
        for at in _places(d, cells):
            for column, values in enumerate((np.ones(len(d), np.uint64), d, check)):
                np.add.at(flat[:, column], owner + at, values)
    return out


def peel(difference: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Recover the digests left in subtracted tables.

    Returns for each table how many digests only the first and only the second
    set holds (-1 if some could not be recovered) and, per round, the owning
    table and the value of the digests recovered.
    """
    left = difference.copy()
    n, width, _ = left.shape
    flat, cells = left.reshape(-1, 3), width // TABLES
    more, fewer, found = np.zeros(n, np.int64), np.zeros(n, np.int64), []
    one, minus = np.uint64(1), np.uint64(2**64 - 1)
    for _ in range(4 * width):
        count = flat[:, 0]
        at = np.flatnonzero((count == one) | (count == minus))
        sign = flat[at, 0]
        digest = flat[at, 1] * sign
        pure = _check(digest) == flat[at, 2] * sign
        if not pure.any():
            break
        owner, digest, sign = at[pure] // width, digest[pure], sign[pure]
        _, once = np.unique(mix64(owner.astype(np.uint64)) + digest, return_index=True)
        owner, digest, sign = owner[once], digest[once], sign[once]
        found.append(np.stack([owner.astype(np.uint64), digest]))
        np.add.at(more, owner, (sign == one).astype(np.int64))
        np.add.at(fewer, owner, (sign == minus).astype(np.int64))
        check = _check(digest)
        for place in _places(digest, cells):
            for column, values in enumerate((sign, digest * sign, check * sign)):
                np.subtract.at(flat[:, column], owner * width + place, values)
    failed = left.any(axis=(1, 2))
    return np.where(failed, -1, more), np.where(failed, -1, fewer), found


def likeness(a: list[np.ndarray], b: list[np.ndarray], first: tuple[np.ndarray, np.ndarray] | None = None) -> np.ndarray:
    """Share of equal digests (Jaccard) of each pair of sets, from the tables' difference.

    ``first``: the tables of ``CELLS`` cells if there are any already.  Where
    peeling fails, larger tables of both sets are tried until it succeeds; from
    there on they are sized for the most digests that the sets could differ by.
    """
    size_a, size_b = (np.array([len(s) for s in x], dtype=np.int64) for x in (a, b))
    out, todo, cells = np.zeros(len(a)), np.arange(len(a)), CELLS
    while len(todo):
        x, y = first if first and cells == CELLS else (sketch([s[i] for i in todo], cells) for s in (a, b))
        more, fewer, _ = peel(x - y)
        done = more >= 0
        at = todo[done]
        union = size_a[at] + fewer[done]
        out[at] = np.where(union > 0, (size_a[at] - more[done]) / np.maximum(union, 1), 1.0)
        todo, cells = todo[~done], cells * 4
    return out


def fingerprint_pairs(rows: DataFrame) -> DataFrame:
    """Fingerprint ``text``, ``edited`` and ``next`` and compare the first with the others.

    Adds ``fingerprint`` and ``edited_fingerprint`` (tables in base 64),
    ``near_edited`` and ``near_next`` (0 to 1; two empty texts are alike).
    The three text columns are dropped; nulls count as empty.
    """
    texts = ["text", "edited", "next"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                sets = [paragraph_digests(part.column(c)) for c in texts]
                tables = [sketch(s) for s in sets]
                near = [likeness(sets[0], sets[k], (tables[0], tables[k])) for k in (1, 2)]
                prints = [pa.array([base64.b64encode(_packed(t)).decode() for t in x]) for x in tables[:2]]
                kept = [c for c in part.schema.names if c not in texts]
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), *prints, *map(pa.array, near)],
                                                 names=[*kept, "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name not in texts)
    return rows.mapInArrow(run, f"{kept}, fingerprint string, edited_fingerprint string, near_edited double, near_next double")


def _packed(table: np.ndarray) -> bytes:
    """Counts in 4 bytes, digest sums in 8 and check sums in 4."""
    return table[:, 0].astype("<u4").tobytes() + table[:, 1].astype("<u8").tobytes() + table[:, 2].astype("<u4").tobytes()


def with_next(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``next``, the text of the following document by ``doc_id``.

    The first document follows the last.  Null texts are empty; rows without
    ``doc_id`` are left out, and rows with equal ids follow each other in any order.

    Quantiles, and equal steps between them, cut the ids into ranges of bounded
    size.  Each range's first text is also sent to the end of the range before,
    so texts are shuffled once and no task needs more than its range.  The table
    of ranges has at most ``MOST_RANGES`` rows, so it is broadcast.
    """
    docs = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).where("doc_id is not null")
    ends = docs.agg(F.count(F.lit(1)), F.min("doc_id"), F.max("doc_id")).first()
    ranges = min(max(1, math.ceil(ends[0] / ROWS_PER_RANGE)), MOST_RANGES)
    parts = min(ranges, MOST_CUTS)
    inner = docs.approxQuantile("doc_id", [i / parts for i in range(1, parts)], 0.2 / parts) if parts > 1 else []
    cuts = sorted({ends[1] or 0, *map(int, inner), (ends[2] or 0) + 1})
    steps = math.ceil(ranges / parts)
    part = F.size(F.filter(F.lit(cuts[1:]), lambda c: c <= F.col("doc_id")))
    low, high = (F.element_at(F.lit(x), part + 1) for x in (cuts[:-1], cuts[1:]))
    step = F.floor((F.col("doc_id") - low) * steps / (high - low))
    dealt = docs.withColumn("range", part.cast("long") * steps + F.least(step, F.lit(steps - 1)))
    order = Window.orderBy("range")
    heads = dealt.groupBy("range").agg(F.min("doc_id").alias("head"))
    heads = heads.select("range", "head", F.coalesce(F.lag("range").over(order), F.max("range").over(Window.partitionBy(F.lit(0)))).alias("before"))
    own = F.struct(F.col("range"), F.lit(False).alias("copy"))
    copied = F.when(F.col("doc_id") == F.col("head"), F.array(own, F.struct(F.col("before").alias("range"), F.lit(True).alias("copy")))).otherwise(F.array(own))
    sent = dealt.join(F.broadcast(heads), "range").select("doc_id", "text", F.explode(copied).alias("to"))
    following = F.lead("text").over(Window.partitionBy("to.range").orderBy("to.copy", "doc_id"))
    return sent.withColumn("next", following).where("not to.copy").select("doc_id", "text", "next")


def fingerprint_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every document and a version whose second half is replaced.

    The last half of the characters gives way to as many from the start of the
    next document; likeness to that version and to the next document is given.
    """
    docs = with_next(read_table(spark, folder, "documents")).withColumn("n_chars", F.char_length("text").cast("long"))
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = F.concat(F.left("text", F.col("n_chars").cast("int") - half), F.left("next", half))
    rows = docs.withColumn("edited", edited).withColumn("edited_sha256", F.sha2("edited", 256))
    return fingerprint_pairs(rows.select("doc_id", "n_chars", "edited_sha256", "text", "edited", "next"))
