"""Mine phrases whose words keep company, by counting word runs in burst tries.

Counting goes from short phrases to long ones, because a phrase is at most as
frequent as each phrase inside it: first all words, then pairs of frequent words,
then runs of three and four words whose pairs are all frequent.  Tasks learn what
is frequent from a bit table of bounded size.  It has no gaps, only false hits,
and those are counted and dropped like any rare phrase.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trove.session import cut_lineage, read_table

LEAST = 30
MOST_WORDS = 4
#: Bits of the largest table of frequent phrases: 16 MB.
MOST_BITS = 1 << 27

#: A first word with so many phrases gets a hash container of its own.
BURST = 20_000
#: Phrases that a task's trie holds before it spills its largest subtrees.
HELD = 600_000
#: Words that are counted at a time, and words that a task remembers.
PORTION, KNOWN = 250_000, 1_000_000

#: First words that make up at least one in so many words have their phrases dealt to eight partitions.
BUSY = 2_000

BREAK = b"\xff"
_FOLD = bytearray(range(256))
_FOLD[65:91] = bytes(range(97, 123))
_FOLD[9] = 32
for _mark in b".,;:!?\n\x0b\x0c\r":
    _FOLD[_mark] = BREAK[0]
_FOLD = bytes(_FOLD)


def split_words(text: bytes) -> list[bytes]:
    """Words of a text with A-Z in lower case; ``BREAK`` stands for each mark or line break between them."""
    return text.translate(_FOLD).replace(BREAK, b" \xff ").split(b" ")


class PhraseTrie:
    """Counts phrases, given as rows of word numbers.

    Hash containers count whole phrases.  All first words share one container at
    first; when it grows too large it bursts, and each first word with many
    phrases becomes a node with a container of its own.
    """

    def __init__(self):
        self.shared: Counter = Counter()
        self.own: dict[int, Counter] = {}
        self.burst_at = BURST

    def __len__(self) -> int:
        return len(self.shared) + sum(map(len, self.own.values()))

    def add(self, phrases: np.ndarray) -> None:
        """Count the rows of an array of 32-bit word numbers."""
        if self.own:
            first = phrases[:, 0]
            has_own = np.isin(first, np.fromiter(self.own, np.int32, len(self.own)))
            for word, part in _by_first(phrases[has_own]):
                self.own[word].update(_keys(part))
            phrases = phrases[~has_own]
        self.shared.update(_keys(phrases))
        if len(self.shared) > self.burst_at:
            self._burst(phrases.shape[1])

    def _burst(self, width: int) -> None:
        held, counts = _rows(self.shared, width)
        words, size = np.unique(held[:, 0], return_counts=True)
        heavy = np.isin(held[:, 0], words[size > BURST // 16])
        for word in words[size > BURST // 16].tolist():
            at = held[:, 0] == word
            self.own[word] = Counter(dict(zip(_keys(held[at]), counts[at].tolist())))
        self.shared = Counter(dict(zip(_keys(held[~heavy]), counts[~heavy].tolist())))
        self.burst_at = max(BURST, 2 * len(self.shared))

    def spill(self, most: int, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Remove the largest subtrees until at most ``most`` phrases are left; gives their rows and counts."""
        left, gone = len(self), []
        for word, size in sorted([(None, len(self.shared)), *((w, len(c)) for w, c in self.own.items())], key=lambda x: -x[1]):
            if left <= most:
                break
            left -= size
            gone.append(_rows(self.shared if word is None else self.own.pop(word), width))
            if word is None:
                self.shared = Counter()
        rows, counts = zip(*gone) if gone else ([np.zeros((0, width), np.int32)], [np.zeros(0, np.int64)])
        return np.concatenate(rows), np.concatenate(counts)


def _keys(phrases: np.ndarray) -> list[bytes]:
    """The rows of an array as byte strings."""
    return np.ascontiguousarray(phrases).view(f"V{4 * phrases.shape[1]}").ravel().tolist()


def _rows(counts: Counter, width: int) -> tuple[np.ndarray, np.ndarray]:
    """A container's phrases as rows of word numbers, and their counts."""
    return np.frombuffer(b"".join(counts), np.int32).reshape(-1, width), np.fromiter(counts.values(), np.int64, len(counts))


def _by_first(phrases: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each first word with its rows."""
    phrases = phrases[np.argsort(phrases[:, 0], kind="stable")]
    cuts = np.flatnonzero(np.diff(phrases[:, 0], prepend=-1)).tolist()
    for a, b in zip(cuts, [*cuts[1:], len(phrases)]):
        yield int(phrases[a, 0]), phrases[a:b]


#: The place of a pair in the table of frequent phrases comes from those of its words.
PAIR = 1_000_003


class FrequentPhrases:
    """Tells which words and pairs of a language may be frequent; it never misses one that is."""

    def __init__(self, phrases: DataFrame):
        """``phrases``: ``lang`` and ``phrase`` (one or two words), distinct."""
        self.mask = min(MOST_BITS, 1 << max(16, (64 * phrases.count()).bit_length())) - 1
        words = F.split(F.col("phrase").cast("string"), " ", -1)
        sums = F.transform(words, lambda w: F.crc32(F.concat("lang", F.lit(b"\0"), w.cast("binary"))))
        place = F.when(F.size(words) == 1, sums[0]).otherwise(sums[0] * PAIR + F.get(sums, F.lit(1))).bitwiseAND(F.lit(self.mask))
        cells = (phrases.select(place.alias("place")).groupBy(F.shiftright("place", 6).alias("cell"))
                 .agg(F.bit_or(F.expr("shiftleft(1L, cast(place & 63 as int))")).alias("bits")).toArrow())
        table = np.zeros((self.mask + 1) // 64, dtype=np.int64)
        table[cells.column("cell").to_numpy()] = cells.column("bits").to_numpy()
        self.bits = table.view(np.uint8)

    def hold(self, place: np.ndarray | int) -> np.ndarray | int:
        """Whether the table has the words (by ``word_place``) or pairs (place of the first times ``PAIR`` plus that of the second)."""
        place = place & self.mask
        return self.bits[place >> 3] >> (place & 7).astype(np.uint8) & 1 if isinstance(place, np.ndarray) else int(self.bits[place >> 3]) >> (place & 7) & 1


def busy_words(words: DataFrame) -> np.ndarray:
    """Places of the words that are at least one in ``BUSY`` of all; reads ``lang``, ``phrase`` and ``n``."""
    whole = words.where("phrase = x''").agg(F.sum("n").alias("whole"))  # one row
    busy = words.where("phrase <> x''").crossJoin(F.broadcast(whole)).where(F.col("n") * BUSY >= F.col("whole"))
    return busy.select(F.crc32(F.concat("lang", F.lit(b"\0"), "phrase")).alias("place")).toArrow()["place"].to_numpy()


def word_place(lang: bytes, word: bytes) -> int:
    return crc32(lang + b"\0" + word)


class _Numbers(dict):
    """Numbers of a language's frequent words, given as they are met; 0 for all others and between pieces."""

    def __init__(self, lang: bytes, counter: PhraseCounter):
        super().__init__({BREAK: 0, b"": -1})
        self.lang, self.counter = lang, counter

    def __missing__(self, word: bytes) -> int:
        self[word] = number = self.counter.number(self.lang, word)
        return number


class PhraseCounter:
    """Counts the phrases of a task's texts: pairs, or runs of three and four words."""

    def __init__(self, frequent: FrequentPhrases, busy: np.ndarray, pairs: bool):
        self.frequent, self.busy, self.pairs, self.width = frequent, busy, pairs, 2 if pairs else MOST_WORDS
        self.start_over()

    def start_over(self) -> None:
        self.trie, self.words, self.langs, self.places = PhraseTrie(), [b""], [b""], [0]
        self.numbers: dict[bytes, _Numbers] = {}
        self.waiting: list[np.ndarray] = []
        self.n_waiting = 0

    def number(self, lang: bytes, word: bytes) -> int:
        place = word_place(lang, word)
        if not self.frequent.hold(place):
            return 0
        self.words.append(word)
        self.langs.append(lang)
        self.places.append(place)
        return len(self.words) - 1

    def read(self, lang: bytes, text: bytes) -> Iterator[pa.RecordBatch]:
        """Take in a whole text; gives sorted runs of counts when memory is full."""
        if lang not in self.numbers:
            self.numbers[lang] = _Numbers(lang, self)
        words = split_words(text)
        number = np.fromiter(map(self.numbers[lang].__getitem__, words), np.int32, len(words))
        self.waiting += [number[number >= 0], np.zeros(1, np.int32)]
        self.n_waiting += len(words)
        if self.n_waiting > PORTION:
            yield from self.count()

    def count(self, most: int = HELD) -> Iterator[pa.RecordBatch]:
        """Count the waiting texts and keep at most ``most`` phrases in memory."""
        a = np.concatenate([*self.waiting, np.zeros(MOST_WORDS, np.int32)])
        self.waiting, self.n_waiting = [], 0
        at = np.flatnonzero((a[:-1] > 0) & (a[1:] > 0))
        if self.pairs:
            self.trie.add(np.stack([a[at], a[at + 1]], axis=1))
        else:
            place, fine = np.array(self.places), np.zeros(len(a), dtype=bool)
            fine[at] = self.frequent.hold(place[a[at]] * PAIR + place[a[at + 1]])
            three = np.flatnonzero(fine[:-1] & fine[1:])
            four = three[fine[three + 2]]
            self.trie.add(np.stack([a[three], a[three + 1], a[three + 2], np.zeros(len(three), np.int32)], axis=1))
            self.trie.add(np.stack([a[four], a[four + 1], a[four + 2], a[four + 3]], axis=1))
        full = sum(map(len, self.numbers.values())) > KNOWN
        if len(self.trie) > most or full:
            yield from self._subtrees(*self.trie.spill(0 if full or not most else most // 2, self.width))
        if full:
            self.start_over()

    def _subtrees(self, phrases: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
        """The phrases of each first word as one sorted run; those of busy words in eight parts by the second word."""
        place = np.array(self.places)
        part = np.where(np.isin(place, self.busy)[phrases[:, 0]], place[phrases[:, 1]] & 7, 0)
        order = np.lexsort((phrases[:, 1], part, phrases[:, 0]))
        phrases, part, counts = phrases[order], part[order], counts[order]
        cuts = np.flatnonzero(np.diff(phrases[:, 0].astype(np.int64) << 3 | part, prepend=-1))
        words = pa.array(self.words, pa.binary())
        rest = [words.take(pa.array(phrases[:, k], mask=phrases[:, k] == 0)) for k in range(1, self.width)]
        first = pa.array(phrases[cuts, 0])
        tails = pc.binary_join_element_wise(*rest, b" ", null_handling="skip")
        yield from subtree_rows(pa.array(self.langs, pa.binary()).take(first), words.take(first), part[cuts], np.append(cuts, len(phrases)), tails, counts)


def subtree_rows(lang: pa.Array, first: pa.Array, part: np.ndarray, ends: np.ndarray, tails: pa.Array, counts: np.ndarray) -> list[pa.RecordBatch]:
    """Rows of ``COUNTS``: a language and first word, and what follows it in each phrase, on lines, with the counts."""
    ends = pa.array(ends, pa.int32())
    columns = {"head": pc.binary_join_element_wise(lang, first, b"\0"), "part": pa.array(part, pa.int32()),
               "tails": pc.binary_join(pa.ListArray.from_arrays(ends, tails), b"\n"), "counts": pa.ListArray.from_arrays(ends, pa.array(counts, pa.int64()))}
    return pa.table(columns).to_batches(max_chunksize=20_000)


COUNTS = "head binary, part int, tails binary, counts array<long>"


def _rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bytes, bytes]]:
    """Language and text of each row, of which few are in memory twice."""
    for batch in batches:
        for at in range(0, batch.num_rows, 200):
            yield from zip(*(c.to_pylist() for c in batch.slice(at, 200).columns))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of every word by language; the empty phrase counts all of them."""
    counts: dict[bytes, Counter] = {}

    def run() -> Iterator[pa.RecordBatch]:
        for lang, n in counts.items():
            del n[BREAK], n[b""]
            n[b""] = n.total()
            size = len(n)
            yield from subtree_rows(pa.array([lang] * size, pa.binary()), pa.array(n.keys(), pa.binary()), np.zeros(size), np.arange(size + 1),
                                    pa.array([b""] * size, pa.binary()), np.fromiter(n.values(), np.int64, size))
        counts.clear()

    for lang, text in _rows_of(batches):
        counts.setdefault(lang, Counter()).update(split_words(text))
        if sum(map(len, counts.values())) > HELD:
            yield from run()
    yield from run()


def _frequent(runs: DataFrame, least: int) -> DataFrame:
    """Merge the tasks' counts and keep phrases with at least ``least`` occurrences, and the totals.

    The runs of a first word meet in one partition, those of each part.
    """
    dealt = runs.repartition("head", "part").selectExpr("head", "part", "inline(arrays_zip(split(cast(tails as string), '\\n', -1), counts)) as (tail, n)")
    merged = dealt.groupBy("head", "part", "tail").agg(F.sum("n").alias("n"))
    # a word may hold a zero byte, the name of a language does not
    lang = F.substring_index(F.col("head").cast("string"), "\0", 1)
    first = F.substring(F.col("head").cast("string"), F.char_length(lang) + 2, F.octet_length("head"))
    phrase = F.when(F.col("tail") == "", first).otherwise(F.concat_ws(" ", first, "tail")).cast("binary")
    named = merged.select(lang.cast("binary").alias("lang"), phrase.alias("phrase"), "n")
    return cut_lineage(named.where((F.col("n") >= least) | (F.col("phrase") == F.lit(b""))))


def frequent_phrases(docs: DataFrame, least: int = LEAST) -> DataFrame:
    """Phrases of one to four words that occur at least ``least`` times in a language.

    Reads ``text`` and ``lang`` of ``docs`` (null: empty, ``und``) and returns
    ``lang``, ``phrase`` (its words joined by spaces) and ``n``; the row with the
    empty phrase has the number of all words.  A-Z count as a-z.  Words are
    parted by spaces and tabs; no phrase reaches over a mark of ``.,;:!?`` or a
    line break, nor from one row to the next.  Repeated rows count each time.
    """
    texts = docs.select(F.replace(F.coalesce(F.col("lang").cast("string"), F.lit("und")), F.lit("\0"), F.lit("")).cast("binary").alias("lang"),
                        F.col("text").cast("string").cast("binary").alias("text")).where("text is not null")

    def counted(frequent: FrequentPhrases, pairs: bool) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counter = PhraseCounter(frequent, busy, pairs)
            for lang, text in _rows_of(batches):
                yield from counter.read(lang, text)
            yield from counter.count(most=0)

        return _frequent(texts.mapInArrow(run, COUNTS), least)

    words = _frequent(texts.mapInArrow(_count_words, COUNTS), least)
    busy = busy_words(words)
    pairs = counted(FrequentPhrases(words), pairs=True)
    longer = counted(FrequentPhrases(words.unionByName(pairs)), pairs=False)
    return words.unionByName(pairs).unionByName(longer).select(F.col("lang").cast("string"), F.col("phrase").cast("string"), "n")


def collocations(docs: DataFrame, least: int = LEAST, inside_percent: int = 80) -> DataFrame:
    """Phrases of two to four words whose parts rarely stand alone, for each ``lang``.

    Cutting a phrase in two gives the counts ``l`` and ``r`` of its parts; with
    its own count ``a`` the score is ``floor(2000000 * a / (l + r))``, a million
    if neither part occurs without the other.  The cut with the lowest score
    counts, the first of equal ones.  ``n``: all words of the language.

    Phrases inside a longer one that has at least ``inside_percent`` % of their
    occurrences are left out.
    """
    counts = cut_lineage(frequent_phrases(docs, least))
    phrases = counts.withColumn("words", F.split("phrase", " ", -1)).where(F.size("words") > 1)
    part = lambda start, length: F.array_join(F.slice("words", start, length), " ")
    cut = phrases.select("lang", "phrase", "words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cut = cut.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("first"), part(F.col("k") + 1, F.size("words")).alias("rest"))
    scored = (cut.join(counts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
              .join(counts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
              .withColumn("score", F.expr("cast(a as decimal(20, 0)) * 2000000 div (l + r)"))
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    # every shorter phrase inside a phrase, with the count of the most frequent one around it
    size = F.size("words")
    inner = (phrases.where(size > 2).select("lang", "n", "words", F.explode(F.sequence(F.lit(2), size - 1)).alias("width"))
             .select("lang", "n", "words", "width", F.explode(F.sequence(F.lit(1), size - F.col("width") + 1)).alias("at"))
             .groupBy("lang", part(F.col("at"), F.col("width")).alias("phrase")).agg(F.max("n").alias("around")))
    free = F.expr(f"around is null or cast(around as decimal(20, 0)) * 100 < cast(a as decimal(20, 0)) * {inside_percent}")
    totals = counts.where("phrase = ''").select("lang", F.col("n").alias("total"))
    return (scored.join(inner, ["lang", "phrase"], "left").where(free).join(F.broadcast(totals), "lang")
            .select("lang", "phrase", "a", "cut.l", "cut.r", F.col("total").alias("n"), "cut.score"))


def best_collocations(phrases: DataFrame, most: int) -> DataFrame:
    """The first ``most`` phrases of each language by score, count and text, with their ``rank``."""
    order = (F.col("score").desc(), F.col("a").desc(), "phrase")
    salted = phrases.withColumn("salt", F.pmod(F.xxhash64("phrase"), F.lit(64)))
    # each share of a large language first drops what cannot be among the best
    few = salted.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "salt").orderBy(*order))).where(F.col("rank") <= most)
    ranked = few.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= most)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def mine_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of every language of the whole ``documents`` table."""
    return best_collocations(collocations(read_table(spark, folder, "documents")), 2000)
