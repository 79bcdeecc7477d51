"""Language of texts by prediction by partial matching over byte contexts."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trove.llm.held import held
from trove.llm.texthash import mix64, text_bytes
from trove.session import cut_lineage, read_table

#: Longest context in bytes.
ORDER = 4
#: Most counts, strings times languages, that a model is built from.
MOST_COUNTS = 1 << 23
BLOCK_BYTES = 1 << 18
#: Texts are strange when their best code needs this many times the bits of nearly all labelled texts.
STRANGE, NEARLY_ALL = 1.25, 0.999
#: Shorter texts are never strange: a few rare words decide their code length.
LEAST_CHARS = 200

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] = _FOLD[97:123]


@dataclass
class Level:
    """What was seen after contexts of one length, in any language; one column for each language.

    ``strings``: sorted contexts, each with the byte after it (last byte lowest);
    ``bits``: their code lengths.  ``contexts`` and ``escapes``: the contexts
    alone, and the bits that lead from there to the next shorter context.
    """

    strings: np.ndarray
    bits: np.ndarray
    contexts: np.ndarray
    escapes: np.ndarray


@dataclass
class Model:
    """Frozen statistics of each language, from the longest contexts to none, and the most bits a byte that known texts need."""

    languages: list[str]
    levels: list[Level]
    most_bits: float = np.inf


def build_levels(strings: np.ndarray, counts: np.ndarray) -> list[Level]:
    """Code lengths from the counts of all strings of ``ORDER`` + 1 bytes (one column of counts for each language).

    A byte seen after a context is coded by its share there; else an escape,
    weighted by the number of different bytes seen, leads to the next shorter
    context, and at last to equal shares of all 256 values.
    """
    levels: list[Level] = []
    for order in range(ORDER + 1):
        mask = np.uint64((1 << 8 * (order + 1)) - 1)
        seen, at = np.unique(strings & mask, return_inverse=True)
        n = np.stack([np.bincount(at, weights=c, minlength=len(seen)) for c in counts.T], axis=1)
        contexts, at = np.unique(seen >> np.uint64(8), return_inverse=True)
        sums = lambda x: np.stack([np.bincount(at, weights=c, minlength=len(contexts)) for c in x.T], axis=1)
        kinds = sums(n > 0)
        total = sums(n) + kinds
        # a context that a language never saw costs it nothing
        escape = np.where(total > 0, kinds, 1) / np.maximum(total, 1)
        shorter = np.full(n.shape, 8.0)
        if levels:
            # the string was seen after the shorter context too
            shorter = levels[-1].bits[np.searchsorted(levels[-1].strings, seen & (mask >> np.uint64(8)))]
        bits = np.where(n > 0, -np.log2(np.maximum(n, 1) / np.maximum(total[at], 1)), shorter - np.log2(escape[at]))
        levels.append(Level(seen, bits.astype(np.float32), contexts, -np.log2(escape).astype(np.float32)))
    return levels[::-1]


class _Places:
    """Finds keys by hashing; a quarter of the slots is used at most."""

    def __init__(self, keys: np.ndarray):
        self.mask = np.uint64((1 << (4 * len(keys) + 4).bit_length()) - 1)
        self.slot, self.keys = np.full(int(self.mask) + 1, -1, dtype=np.int32), keys
        at, left = mix64(keys) & self.mask, np.arange(len(keys))
        while len(left):
            free = self.slot[at[left]] < 0
            self.slot[at[left[free]]] = left[free]
            left = left[self.slot[at[left]] != left]
            at[left] = (at[left] + np.uint64(1)) & self.mask

    def find(self, wanted: np.ndarray) -> np.ndarray:
        """The index of each wanted key, or -1."""
        at = mix64(wanted) & self.mask
        found = self.slot[at]
        open_ones = np.flatnonzero((found >= 0) & (self.keys[found] != wanted))
        while len(open_ones):
            at[open_ones] = (at[open_ones] + np.uint64(1)) & self.mask
            found[open_ones] = now = self.slot[at[open_ones]]
            open_ones = open_ones[(now >= 0) & (self.keys[now] != wanted[open_ones])]
        return found


class Coder:
    """Adds up code lengths under the statistics of every language."""

    def __init__(self, model: Model):
        self.levels = [(_Places(x.strings), x.bits, _Places(x.contexts), x.escapes) for x in model.levels]
        self.languages = len(model.languages)

    def bits(self, strings: np.ndarray) -> np.ndarray:
        """Bits of the last byte of each string, one column for each language."""
        out = np.zeros((len(strings), self.languages), dtype=np.float32)
        left = np.arange(len(strings))
        for order, (places, bits, contexts, escapes) in zip(range(ORDER, -1, -1), self.levels):
            wanted = strings[left] & np.uint64((1 << 8 * (order + 1)) - 1)
            found = places.find(wanted)
            known = found >= 0
            out[left[known]] += bits[found[known]]
            left, wanted = left[~known], wanted[~known]
            if not len(left):
                return out
            found = contexts.find(wanted >> np.uint64(8))
            out[left[found >= 0]] += escapes[found[found >= 0]]
        out[left] += 8
        return out

    def text_bits(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Bits of each whole text by language, and its bytes."""
        total, sizes = np.zeros((len(texts), self.languages)), np.zeros(len(texts), dtype=np.int64)
        for owner, strings in _blocks(texts):
            cuts = np.flatnonzero(np.diff(owner, prepend=-1))
            total[owner[cuts]] += np.add.reduceat(self.bits(strings), cuts, axis=0, dtype=np.float64)
            sizes += np.bincount(owner, minlength=len(texts))
        return total, sizes


def _blocks(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Owner text of every byte, and the byte with the ``ORDER`` bytes before it, block by block; a text starts as if after blanks."""
    data, offsets = text_bytes(texts)
    for at in range(0, len(data), BLOCK_BYTES):
        earlier = data[max(0, at - ORDER):at]
        block = _FOLD[np.concatenate([np.full(ORDER - len(earlier), 32, np.uint8), earlier, data[at:at + BLOCK_BYTES]])].astype(np.uint64)
        strings = block[ORDER:].copy()
        in_block = np.clip(offsets, at, at + len(strings))
        place = np.arange(at, at + len(strings)) - np.repeat(offsets[:-1], np.diff(in_block))
        for k in range(1, ORDER + 1):
            strings |= np.where(place < k, np.uint64(32), block[ORDER - k:len(block) - k]) << np.uint64(8 * k)
        yield np.repeat(np.arange(len(offsets) - 1), np.diff(in_block)), strings


def _fitting(counts: DataFrame, most: int) -> DataFrame:
    """At most about ``most`` rows of ``counts`` (``key``, ``n``), so that a model fits in memory however large the corpus.

    While there are more, the rarest strings lose their first bytes and are added up
    again: they still count after shorter contexts.
    """
    language = -1 << 8 * (ORDER + 1)
    for order in range(ORDER, 0, -1):
        rows = counts.count()
        if rows <= most:
            break
        rare = counts.agg(F.percentile_approx("n", 1 - most / 2 / rows, 10_000)).head()[0]
        shorter = F.col("key").bitwiseAND(F.lit(language | (1 << 8 * order) - 1))
        counts = cut_lineage(counts.groupBy(F.when(F.col("n") > rare, F.col("key")).otherwise(shorter).alias("key")).agg(F.sum("n").alias("n")))
    return counts


def fit(labelled: DataFrame, most_counts: int = MOST_COUNTS) -> Model:
    """Count byte contexts by language over all texts of ``labelled`` (``text``, ``lang``).

    Each half of the texts, dealt by a hash of the text, is also coded by what the other
    half teaches.  This shows how many bits a byte unseen texts of these languages need;
    see :func:`predict`.  Only the counts of distinct strings reach the driver, at most
    about ``most_counts`` over all languages.
    """
    rows = labelled.select(F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang")).where("text is not null and lang is not null")
    languages = sorted(r["lang"] for r in rows.select("lang").distinct().collect())
    if not languages:
        return Model([], [])
    half = F.pmod(F.xxhash64("text"), F.lit(2))
    column = F.create_map(*[F.lit(x) for i, k in enumerate(languages) for x in (k, 2 * i)])[F.col("lang")] + half

    def count_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.column(1).to_numpy().astype(np.uint64)
            for owner, strings in _blocks(batch.column(0)):
                key, n = np.unique(strings | place[owner] << np.uint64(8 * (ORDER + 1)), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(n)], names=["key", "n"])

    counts = rows.select("text", column.cast("long").alias("place")).mapInArrow(count_contexts, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    counts = _fitting(cut_lineage(counts), most_counts // (2 * len(languages))).toArrow()
    key, n = counts.column("key").to_numpy().view(np.uint64), counts.column("n").to_numpy()
    strings, at = np.unique(key & np.uint64((1 << 8 * (ORDER + 1)) - 1), return_inverse=True)
    table = np.zeros((len(strings), 2 * len(languages)))
    table[at, (key >> np.uint64(8 * (ORDER + 1))).astype(np.int64)] = n
    long_ones = rows.where(F.char_length("text") >= LEAST_CHARS)
    coders = [coder_of(labelled.sparkSession, Model(languages, build_levels(strings, table[:, k::2]))) for k in range(2)]
    others = [long_ones.where(half == 1 - k).select(code("text").alias("found")) for k, code in enumerate(coders)]
    usual = others[0].unionByName(others[1]).agg(F.percentile_approx("found.bits_per_byte", NEARLY_ALL, 10_000)).head()[0]
    return Model(languages, build_levels(strings, table[:, ::2] + table[:, 1::2]), usual * STRANGE if usual is not None else np.inf)


def coder_of(spark: SparkSession, model: Model) -> Callable[[Column], Column]:
    """Column function: a text's ``language`` (the best one's number), ``score`` and ``bits_per_byte``.

    Only texts go to Python; the rows that hold them stay where they are.
    """
    name = hash((tuple(model.languages), *(x.strings.tobytes() for x in model.levels)))
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("language int, score double, bits_per_byte double")
    def code(texts: pa.Array) -> pa.Array:
        bits, sizes = held(("language", name), lambda: Coder(shared.value)).text_bits(texts)
        score = 1 / np.exp2(np.maximum(bits.min(axis=1, keepdims=True) - bits, -1000)).sum(axis=1)
        found = [pa.array(bits.argmin(axis=1).astype(np.int32)), pa.array(score), pa.array(bits.min(axis=1) / np.maximum(sizes, 1))]
        return pa.StructArray.from_arrays(found, names=["language", "score", "bits_per_byte"])

    # else a filter on the result would code each text again
    return code.asNondeterministic()


def predict(docs: DataFrame, model: Model) -> DataFrame:
    """Name the language of every row of ``docs`` by its whole ``text``.

    Returns ``row`` (all columns of ``docs``), ``lang_pred``, ``score`` and
    ``strange``.  The language whose contexts code the text in the fewest bits
    wins; ``score`` is its probability if all were equally likely before.  A text
    without a letter (or null, or any text if nothing was learned) is ``und`` with
    score 0.  ``strange``: even the best language needs far more bits than nearly
    all labelled texts do, so the text is noise or in a language not learned; texts
    of under ``LEAST_CHARS`` characters never are.
    """
    letter = F.coalesce(F.col("row.text").cast("string").rlike(r"\p{L}"), F.lit(False))
    if not model.languages:
        return docs.select(F.struct("*").alias("row"), F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(False).alias("strange"))
    found = docs.select(F.struct("*").alias("row"), coder_of(docs.sparkSession, model)(F.col("text").cast("string")).alias("found"))
    language = F.get(F.array(*map(F.lit, model.languages)), F.col("found.language"))
    return found.select("row", F.when(letter, language).otherwise("und").alias("lang_pred"), F.when(letter, F.col("found.score")).otherwise(0.0).alias("score"),
                        F.coalesce((F.col("found.bits_per_byte") > model.most_bits) & (F.char_length("row.text") >= LEAST_CHARS), F.lit(False)).alias("strange"))


def held_out(docs: DataFrame) -> DataFrame:
    """Add ``held_out``: whether a document is kept from training (one in five)."""
    return docs.withColumn("held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False)))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document of the whole table."""
    docs = read_table(spark, folder, "documents")
    model = fit(held_out(docs.select("doc_id", "text", "lang")).where("not held_out"))
    found = predict(docs.select("doc_id", "text"), model)
    return held_out(found.select("row.doc_id", "lang_pred", "score")).select("doc_id", "held_out", "lang_pred", "score")
